"""Range-partition rows into slices of roughly equal size.

Ordered operations (windows, row numbering) normally need all rows of a group in one task. Sampled
range boundaries let each slice be sorted in a separate task, regardless of key or time skew.
Sampling affects only how balanced the slices are, never the result. Boundaries are embedded in the
plan as literals, so a retried task assigns every row to the same slice.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    from_json,
    get,
    lit,
    posexplode,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from airside.functions.columns import with_pushdown_barrier
from airside.session import get_shuffle_partitions

MIN_ROWS_SETTING = "spark.airside.minRowsPerSlice"
DEFAULT_MIN_ROWS_PER_SLICE = 3_000
SLICES_PER_PARTITION = 8
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 12

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_slices_per_partition(spark: SparkSession) -> float:
    """Return the number of slices per shuffle partition for a large table."""
    return min(SLICES_PER_PARTITION, MAX_SLICES / get_shuffle_partitions(spark))


def compute_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return a slice size giving several slices per shuffle partition, subject to a minimum."""
    num_slices = round(get_shuffle_partitions(spark) * get_slices_per_partition(spark))
    min_rows = int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS_PER_SLICE)))
    return max(min_rows, total_rows // num_slices + 1)


def sample_slice_boundaries(
    df: DataFrame, sort_key: Column, rows_per_slice: int
) -> DataFrame:
    """Sample values of the struct ``sort_key`` about ``rows_per_slice`` rows apart, as ``cut``.

    With a size from :func:`compute_rows_per_slice`, the sample is bounded by
    ``MAX_SLICES * SAMPLES_PER_SLICE`` rows regardless of table size.
    """
    fraction = min(1.0, SAMPLES_PER_SLICE / rows_per_slice)
    stride = min(SAMPLES_PER_SLICE, rows_per_slice)
    sample_df = df.sample(fraction=fraction, seed=0).select(sort_key.alias("cut"))
    return (
        sample_df.agg(sort_array(collect_list("cut")).alias("sample"))
        .select(posexplode("sample").alias("rank", "cut"))
        .filter(col("rank") % stride == stride - 1)
        .select("cut")
    )


def encode(value: Column) -> Column:
    """Serialize a struct to the JSON format expected by :class:`SortedValues`."""
    return to_json(value, _JSON_OPTIONS)


@dataclass(frozen=True)
class SortedValues:
    """Distinct struct values of one type, embedded in the plan as a sorted array literal."""

    encoded: Collection[str]
    type: StructType

    def locate(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the position of ``value`` among the sorted values, using null-safe comparison.

        Positions are monotonic in ``value``. An odd position is an exact match; an even position
        means that it falls before, between or after the values.
        """
        json_array = lit(f"[{','.join(sorted(self.encoded))}]")
        values = sort_array(from_json(json_array, ArrayType(self.type), _JSON_OPTIONS))
        # Parsed fields are all nullable. Cast to match, or every comparison copies the struct.
        nullable_value = value.cast(self.type.toNullable())

        # Binary search, unrolled into one projection per step. Unlike ``aggregate``, this supports
        # code generation and is about 30x faster.
        target = col("_sought")
        lower_bound = col("_below")
        search_df = df.withColumns({"_sought": nullable_value, "_below": lit(0)})
        for bit in reversed(range(len(self.encoded).bit_length())):
            probe = lower_bound + (1 << bit)
            is_less = get(values, probe - 1) < target
            search_df = search_df.withColumn(
                "_below", when(is_less, probe).otherwise(lower_bound)
            )
        position = lower_bound * 2 + get(values, lower_bound).eqNullSafe(target).cast(
            "int"
        )
        return search_df.select(
            *df.columns, with_pushdown_barrier(position).alias(output_col)
        )
