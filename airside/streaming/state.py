"""Table-backed streaming state that persists across micro-batches.

Rows can arrive arbitrarily late, so state can never be evicted. Spark's state stores would grow
without bound on the executors' local disks. Tables grow in shared storage instead, and a batch
reads only the buckets that it touches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from airside.functions.columns import all_of
from airside.operators.joins import is_broadcastable
from airside.sources.buckets import BucketedTable, position_by_time
from airside.sources.mart import Mart


def is_batch_committed(table: BucketedTable, batch_id: int) -> bool:
    """Return whether the metadata of the table's last write records this ``batch_id``."""
    return table.notes().get("batch_id") == batch_id


class DeduplicationState:
    """Stores a stream's distinct rows, each with the id of the batch in which it first appeared."""

    def __init__(self, mart: Mart, name: str, schema: StructType, time_column: str):
        self._columns = schema.names
        state_schema = StructType([*schema, StructField("batch_id", LongType())])
        self._table = BucketedTable(
            mart, name, state_schema, position_by_time(time_column, *schema.names)
        )

    def first_seen_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record and return the distinct rows not seen in any earlier batch. Idempotent on replay."""
        buckets = self._table.buckets_of(batch)
        if not is_batch_committed(self._table, batch_id):
            new_df = batch.distinct()
            if self._table.exists():
                new_df = self._without(new_df, self._possible_repeats(batch, buckets))
            tagged_df = new_df.withColumn("batch_id", lit(batch_id).cast("long"))
            buckets = self._table.append(buckets, tagged_df, batch_id=batch_id)
        return (
            self._table.read(buckets)
            .filter(col("batch_id") == batch_id)
            .drop("batch_id")
        )

    def _possible_repeats(self, batch: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Return the stored rows that may duplicate rows in the batch.

        Stored rows outnumber a small batch, so in that case they are prefiltered with a broadcast
        semi join on the row hash instead of being shuffled.
        """
        seen_df = self._table.read(buckets)
        if not is_broadcastable(batch):
            return seen_df
        row_hash = xxhash64(*self._columns)
        batch_hashes = broadcast(batch.select(row_hash.alias("digest")))
        return seen_df.join(batch_hashes, row_hash == col("digest"), "left_semi")

    def _without(self, df: DataFrame, seen_df: DataFrame) -> DataFrame:
        join_condition = all_of(
            col(f"new.{n}").eqNullSafe(col(f"old.{n}")) for n in self._columns
        )
        return df.alias("new").join(seen_df.alias("old"), join_condition, "left_anti")
