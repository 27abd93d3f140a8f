"""Filter and deduplicate text tables by id without shuffling the full table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct

from airside.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    prefilter_by_keys,
)
from airside.sources.scratch import materialize


def with_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` appears in ``ids`` (left semi join)."""
    ids = ids.select(key)
    if is_broadcastable(ids):
        return rows.join(broadcast(ids), key, "left_semi")
    return prefilter_by_keys(rows, ids, key).join(ids, key, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or does not appear in ``ids`` (left anti join)."""
    ids = broadcast_if_small(ids.select(key).toDF(key))
    return rows.join(ids, rows[key] == ids[key], "left_anti")


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep one row per ``key``, choosing a row with the greatest ``order_by`` values.

    All rows with a null key are kept. Only rows with duplicate keys are aggregated, and usually
    there are none.
    """
    key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = materialize(key_counts.filter(col("count") > 1).select(key))
    if duplicate_keys.isEmpty():
        return rows
    deduplicated = (
        rows.select(key, struct(*order_by).alias("rank"), struct("*").alias("row"))
        .join(duplicate_keys, key)
        .groupBy(key)
        .agg(max_by("row", "rank").alias("row"))
    )
    return without_ids(rows, duplicate_keys, key).union(
        materialize(deduplicated).select("row.*")
    )
