"""Helpers for running vectorised Python over a DataFrame in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.llm.arrays import group_offsets
from airside.session import get_shuffle_partitions

BATCH_BYTES = 1 << 20

# Smaller groups do not justify the overhead of a separate task.
MIN_GROUP_BYTES = 1 << 18

Values = pa.Array | pa.ChunkedArray | np.ndarray | list


def arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def build_arrow_table(columns: Iterable[Values], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from columns, using the names and types in ``schema``."""
    return pa.Table.from_arrays(list(columns), schema=schema)


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most ``batch_bytes`` of ``column``, plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(group_offsets(np.cumsum(sizes) // batch_bytes)):
            yield batch.slice(start, end - start)


def choose_group_count(spark: SparkSession, total_bytes: int, group_bytes: int) -> int:
    """Choose a group count that keeps each group within ``group_bytes``.

    Given enough data, the count is raised to the number of shuffle partitions for parallelism.
    """
    parallelism = min(get_shuffle_partitions(spark), total_bytes // MIN_GROUP_BYTES)
    return max(1, parallelism, ceil(total_bytes / group_bytes))


def shuffle_group_bytes(total_bytes: int) -> int:
    """Return the bytes of text per group for an all-to-all shuffle of packed word arrays.

    The size grows with the square root of the corpus size, from 4 MB up to 64 MB at 10 TB, so that
    each array still holds dozens of words. A worker needs about 20 times this much memory.
    """
    return min(max(isqrt(400 * total_bytes), 4 << 20), 64 << 20)


class ColumnAppender:
    """Appends computed columns and passes input columns through Python, regardless of their names.

    A computed column replaces any input column with the same name (case-insensitive).
    """

    def __init__(self, rows: DataFrame, reads: Sequence[str], added_ddl: str):
        added_schema = StructType.fromDDL(added_ddl)
        replaced = {name.lower() for name in added_schema.names}
        self._inputs = [
            n if n in reads else f"_carried_{i}" for i, n in enumerate(rows.columns)
        ]
        passthrough = {
            a: f
            for a, f in zip(self._inputs, rows.schema)
            if f.name.lower() not in replaced
        }
        self._carried = list(passthrough)
        self._names = [
            field.name for field in passthrough.values()
        ] + added_schema.names
        self.schema = StructType()
        for name, field in [
            *passthrough.items(),
            *zip(added_schema.names, added_schema),
        ]:
            self.schema.add(name, field.dataType)
        self._arrow_schema = arrow_schema(self.schema)

    def enter(self, rows: DataFrame) -> DataFrame:
        """Rename the columns that are only passed through to safe temporary aliases."""
        return rows.toDF(*self._inputs)

    def attach(
        self, batch: pa.RecordBatch | pa.Table, columns: Sequence[Values]
    ) -> pa.Table:
        """Combine the passthrough columns of ``batch`` with computed ones. Runs on executors."""
        return build_arrow_table(
            [*(batch[name] for name in self._carried), *columns], self._arrow_schema
        )

    def leave(self, rows: DataFrame) -> DataFrame:
        """Restore the original column names in the output."""
        return rows.toDF(*self._names)


def append_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence[Values]],
    added_ddl: str,
    reads: Sequence[str] = ("text",),
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Append the columns in ``added_ddl`` by applying ``compute`` to the Arrow columns ``reads``.

    Batches are sized by the first column in ``reads``. No shuffle is required.
    """
    appender = ColumnAppender(rows, reads, added_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, reads[0], batch_bytes):
            columns = compute(*(batch[name] for name in reads))
            yield from appender.attach(batch, columns).to_batches()

    return appender.leave(
        appender.enter(rows).mapInArrow(process_batches, appender.schema)
    )


def split_for_broadcast(
    rows: DataFrame, key: Column, size: Column, shard_size: int
) -> list[DataFrame]:
    """Hash-partition ``rows`` by ``key`` so that ``size`` sums to about ``shard_size`` or less.

    A model of any size can then be applied one shard at a time. Returns at least one shard.
    """
    num_shards = max(1, ceil((rows.agg(F.sum(size)).first()[0] or 0) / shard_size))
    return [
        rows.where(pmod(xxhash64(key), lit(num_shards)) == i) for i in range(num_shards)
    ]


class WorkerSingleton:
    """An object lazily built from broadcast arguments and cached once per Python worker.

    The arguments must be plain data, such as strings and Arrow tables; code belongs in ``factory``.
    """

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: object):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use. Runs on executors."""
        cache = self._slot.value
        if "instance" not in cache:
            cache["instance"] = self._build(*cache["arguments"])
        return cache["instance"]
