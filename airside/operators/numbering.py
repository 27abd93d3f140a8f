"""Generate row numbers and surrogate keys without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
)

from airside.functions.columns import nulls_last_sort_key
from airside.operators.slices import (
    SortedValues,
    encode,
    compute_rows_per_slice,
    sample_slice_boundaries,
)
from airside.session import get_shuffle_partitions
from airside.sources.literals import create_literal_df


def with_unique_ids(df: DataFrame, output_col: str, start: int = 1) -> DataFrame:
    """Add unique, non-consecutive ids from ``start`` upwards, without a shuffle.

    The ids depend on the partitioning, so materialize the result before reusing it.
    """
    return df.withColumn(output_col, monotonically_increasing_id() + start)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers in ascending ``order_by`` order, nulls last.

    The remaining columns break ties and duplicate rows get consecutive numbers, so the result does
    not depend on input order or partitioning. Rows are range-partitioned into slices, a first pass
    counts each slice, and each is then numbered from the cumulative count of the preceding slices.
    ``df`` is read several times, so materialize it first if it is expensive or non-deterministic.
    """
    spark = df.sparkSession
    order_by = [*order_by, *(column for column in df.columns if column not in order_by)]
    rows_per_slice = compute_rows_per_slice(spark, df.count())
    sort_key = nulls_last_sort_key(*order_by)
    boundaries_df = sample_slice_boundaries(df, sort_key, rows_per_slice)
    boundaries = {
        boundary for (boundary,) in boundaries_df.select(encode(col("cut"))).collect()
    }
    sliced_df = SortedValues(boundaries, boundaries_df.schema["cut"].dataType).locate(
        df, sort_key, "_slice"
    )

    slice_sizes = sorted(sliced_df.groupBy("_slice").count().collect())
    slice_starts = accumulate((size for _, size in slice_sizes), initial=start)
    ranges = [
        (slice_id, first, first + size - 1)
        for (slice_id, size), first in zip(slice_sizes, slice_starts)
    ]
    ranges_df = broadcast(
        create_literal_df(spark, ranges, "_slice int, _first bigint, _last bigint")
    )

    # An odd-numbered slice contains only duplicates of one row. If it is too large for one task,
    # deduplicate it and regenerate the duplicates in parallel.
    skewed_slices = [
        slice_id
        for slice_id, size in slice_sizes
        if slice_id % 2 and size > rows_per_slice
    ]
    is_skewed = col("_slice").isin(skewed_slices)
    slice_window = Window.partitionBy("_slice").orderBy(
        *(asc_nulls_last(c) for c in order_by)
    )
    numbered_df = (
        sliced_df.filter(~is_skewed)
        .withColumn("_offset", row_number().over(slice_window) - 1)
        .join(ranges_df, "_slice")
        .select((col("_first") + col("_offset")).alias(output_col), *df.columns)
    )
    if not skewed_slices:
        return numbered_df

    deduplicated_df = sliced_df.filter(is_skewed).distinct().join(ranges_df, "_slice")
    exploded_df = explode_range(
        deduplicated_df, col("_first"), col("_last"), output_col
    )
    return numbered_df.unionByName(exploded_df.select(output_col, *df.columns))


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, inclusive.

    Requires ``first <= last``. Long ranges are distributed across tasks in chunks instead of being
    built as one array.
    """
    chunk_start = col("_chunk_start")
    chunk_end = least(chunk_start + chunk - 1, last)
    return (
        df.withColumn("_chunk_start", explode(sequence(first, last, lit(chunk))))
        .repartition(get_shuffle_partitions(df.sparkSession), "_chunk_start")
        .withColumn(output_col, explode(sequence(chunk_start, chunk_end)))
        .drop("_chunk_start")
    )
