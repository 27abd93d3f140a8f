"""Picking, flattening and stacking rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, posexplode, struct, when

from airside.functions.columns import all_not_null


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack one or more tables by column name, keeping repeats. Absent columns are null."""
    return reduce(
        lambda upper, lower: upper.unionByName(lower, allowMissingColumns=True), tables
    )


def keep_first_per_key(rows: DataFrame, key: Sequence[str], row_id: str) -> DataFrame:
    """Each key's row with the lowest value of the unique column ``row_id``.

    As under a unique constraint, a key with a null in it clashes with no other, so such rows all
    stay. Being an aggregate, this shrinks a hot key before the shuffle, and columns that the caller
    does not use are never read.
    """
    others = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(*key, when(~all_not_null(*key), col(row_id)).alias("_keyless_id"))
        .agg(*(min_by(name, row_id).alias(name) for name in others))
        .select(*rows.columns)
    )


def keep_last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each key's last row in ascending ``order``. Rows that tie must be copies of each other."""
    others = [name for name in rows.columns if name not in (*key, *order)]
    return (
        rows.groupBy(*key)
        .agg(F.max(struct(*order, *others)).alias("_last"))
        .select(*key, "_last.*")
        .select(*rows.columns)
    )


def sum_per_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key, with the sum of each other column."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sums)


def explode_struct_array(rows: DataFrame, entries: str, *keep: str) -> DataFrame:
    """One row per entry of a list of structs: ``keep``, its ``position`` from 1 and its fields.

    A null list has no entries, and a null entry reads as one whose fields are all null.
    """
    return rows.select(*keep, posexplode(entries).alias("_index", "_entry")).select(
        *keep, (col("_index") + 1).alias("position"), "_entry.*"
    )
