"""Join helpers for cases Spark lacks or handles poorly: skewed lookups and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from airside.functions.columns import all_of, all_not_null
from airside.operators.windows import last_before, with_window_measures

# Narrow tables of up to this many rows (tens of megabytes) are small enough to broadcast.
MAX_BROADCAST_ROWS = 1_000_000


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a narrow projection of ``rows`` can be broadcast. Triggers a count."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if :func:`is_broadcastable`; otherwise joins will shuffle."""
    return broadcast(rows) if is_broadcastable(rows) else rows


def prefilter_by_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose ``key`` may occur in ``other``, without shuffling ``rows``.

    Use before a join to avoid shuffling wide rows that the join would drop. The keys are broadcast
    as a Bloom filter of at most ``MAX_BROADCAST_ROWS`` 64-bit words, regardless of key count. There
    are no false negatives; the false positive rate is about 6% at ten million keys and approaches
    100% at a hundred million.
    """
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType))
    word_index = pmod(key_hash, lit(MAX_BROADCAST_ROWS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft", lit(1).cast("long"), shiftright(key_hash, shift).cast("int")
        )
        for shift in (46, 52, 58)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(bitmask) == bitmask
    )
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def skew_safe_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``rows``, which may have hot keys, to a table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
    shuffle and no downstream operator relies on their partitioning. Grouping by the join key before
    or after the join prevents this. Null-safe equality gives the join its own partitioning, so AQE
    can still split it. Null keys still never match.
    """
    key_aliases = {name: f"_other_{name}" for name in on}
    other = other.filter(all_not_null(*on)).withColumnsRenamed(key_aliases)
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return rows.join(other, join_condition, how).drop(*key_aliases.values())


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    key: Sequence[str],
    as_of_col: str,
    valid_from_col: str,
    tie_break: str | None = None,
) -> DataFrame:
    """Join each distinct probe row to its key's latest version with ``valid_from_col <= as_of_col``.

    Version columns are null if there is no match; a null key or timestamp never matches. Versions
    with equal timestamps are resolved by the highest value of the ``bigint`` column ``tie_break``.

    Probes and versions are unioned into one timeline per key and versions are forward-filled, so
    the cost scales with the sum of their row counts rather than the product.
    """
    probe_columns = [name for name in probes.columns if name not in (*key, as_of_col)]
    version_columns = [name for name in versions.columns if name not in key]
    timeline = (
        versions.filter(all_not_null(*key, valid_from_col))
        .select(
            *key,
            col(valid_from_col).alias(as_of_col),
            lit(False).alias("_is_probe"),
            (col(tie_break) if tie_break else lit(0)).cast("long").alias("_tie_break"),
            struct(*version_columns).alias("_version"),
        )
        .unionByName(
            probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
        )
    )
    forward_filled = with_window_measures(
        timeline,
        key,
        [as_of_col, "_is_probe", "_tie_break", *probe_columns],
        {"_in_force": last_before("_version")},
        drop_repeats=True,
    )
    return forward_filled.filter("_is_probe").select(*probes.columns, "_in_force.*")
