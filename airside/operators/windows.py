"""Window functions that handle skewed partition keys.

Spark processes each window partition in a single task. :func:`with_window_measures` first detects
hot keys that would overload a task and range-partitions them into slices along the sort order. Each
slice is processed independently and then combined with the carryover from the key's other slices,
which is precomputed from one summary row per slice. The result is identical to that of a plain
window, and its plan reads and shuffles the input once.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType

from airside.functions.columns import ColumnOrName, all_of, as_column, zero_if_null
from airside.operators.slices import (
    SortedValues,
    encode,
    compute_rows_per_slice,
    sample_slice_boundaries,
    get_slices_per_partition,
)
from airside.sources.scratch import materialize

# Below this many slices, sorting the table is faster than detecting its hot keys.
MIN_SLICES = 32


@dataclass(frozen=True, eq=False)
class WindowMeasure:
    """A window function and the steps needed to compute it slice by slice.

    ``across(value, window)`` is the window function itself. ``summarize(value, sort_key)``
    aggregates a slice to the single value used when ``across`` runs over slices instead of rows.
    ``complete(local, carryover, window)`` combines the within-slice result with the carryover from
    other slices. ``counts_repeats`` is true if duplicate rows would change a slice's summary.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    complete: Callable[[Column, Column, WindowSpec], Column]
    counts_repeats: bool = False


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _build_offset_measure(
    value: ColumnOrName, shift: Callable, agg: Callable
) -> WindowMeasure:
    def complete(local: Column, carryover: Column, window: WindowSpec) -> Column:
        at_boundary = shift("_slice").over(window).isNull()
        return when(at_boundary, carryover).otherwise(local)

    return WindowMeasure(
        as_column(value), lambda v, window: shift(v).over(window), agg, complete
    )


def previous(value: ColumnOrName) -> WindowMeasure:
    """Build a lag measure: ``value`` from the previous row, or null for a key's first row."""
    return _build_offset_measure(value, lag, max_by)


def following(value: ColumnOrName) -> WindowMeasure:
    """Build a lead measure: ``value`` from the next row, or null for a key's last row."""
    return _build_offset_measure(value, lead, min_by)


def sum_before(value: ColumnOrName) -> WindowMeasure:
    """Build a running sum of ``value`` over preceding rows, defaulting to 0."""
    return WindowMeasure(
        as_column(value),
        across=lambda v, window: zero_if_null(
            F.sum(v).over(_preceding_rows_frame(window))
        ),
        summarize=lambda v, _: F.sum(v),
        complete=lambda local, carryover, _: local + zero_if_null(carryover),
        counts_repeats=True,
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Build a running maximum of ``value`` over preceding rows, defaulting to null."""
    return WindowMeasure(
        as_column(value),
        across=lambda v, window: F.max(v).over(_preceding_rows_frame(window)),
        summarize=lambda v, _: F.max(v),
        complete=lambda local, carryover, _: greatest(local, carryover),
    )


def last_before(value: ColumnOrName) -> WindowMeasure:
    """Build a measure for the last non-null ``value`` in preceding rows, defaulting to null."""
    return WindowMeasure(
        as_column(value),
        across=lambda v, window: last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        complete=lambda local, carryover, _: coalesce(local, carryover),
    )


def with_window_measures(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    *,
    drop_repeats: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``measures``, partitioned by ``key`` and sorted by ascending ``order_by`` (nulls first).

    Rows that tie on ``key`` and ``order_by`` stay in the same slice, so either end ``order_by``
    with a unique column or pass ``drop_repeats`` to deduplicate on those columns.

    Hot key detection triggers a count and, for large tables, a scan of the key and sort columns.
    If ``df`` is expensive to compute, set ``sample_from`` to a cheaper DataFrame with the same
    columns and at least the same hot keys. If hot keys are found, one more pass aggregates only
    their rows.
    """
    hot_keys = _find_hot_keys(df if sample_from is None else sample_from, key, order_by)
    if hot_keys is None:
        return _apply_unsliced_window(df, key, order_by, measures, drop_repeats)

    hot_df = hot_keys.with_slices(
        df.filter(hot_keys.may_include()), key, order_by
    ).filter("_slice > 0")
    if drop_repeats and any(measure.counts_repeats for measure in measures.values()):
        hot_df = hot_df.dropDuplicates([*key, *order_by])
    # At most a few rows per slice boundary, so bounded by MAX_SLICES and safe to broadcast.
    carryover_df = broadcast(
        materialize(_compute_slice_carryover(hot_df, key, order_by, measures))
    )

    # Deduplicate within each slice, unless there are enough duplicates to overload one.
    if drop_repeats and hot_keys.has_large_ties:
        df = df.dropDuplicates([*key, *order_by])
        drop_repeats = False
    slice_window = Window.partitionBy(*key, "_slice").orderBy(*order_by)
    df = hot_keys.with_slices(df, key, order_by)
    if drop_repeats:
        df = _deduplicate_ties(df, order_by, slice_window)
    measure_cols = {
        name: m.complete(
            m.across(m.value, slice_window), col("_inherited")[name], slice_window
        )
        for name, m in measures.items()
    }
    joined_df = df.join(carryover_df, "_slice", "left")
    return joined_df.withColumns(measure_cols).drop("_slice", "_inherited")


@dataclass(frozen=True)
class _HotKeys:
    """Hot keys, their slice boundaries, and whether any group of tied rows would fill a slice."""

    keys: SortedValues
    cuts: SortedValues
    has_large_ties: bool

    def may_include(self) -> Column:
        """Return a pushdown-friendly predicate that matches a superset of the hot-key rows."""
        keys = [json.loads(key) for key in self.keys.encoded]
        predicates = [lit(True)]
        for field in self.keys.type:
            if isinstance(field.dataType, (IntegralType, StringType)):
                values = {key.get(field.name) for key in keys}
                column = col(field.name)
                in_values = column.isin(sorted(values - {None}))
                predicates.append(
                    in_values | column.isNull() if None in values else in_values
                )
        return all_of(predicates)

    def with_slices(
        self, df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Add a ``_slice`` ID that increases in sort order for hot keys and is 0 for all others."""
        is_hot = col("_key") % 2 == 1
        indexed_df = self.keys.locate(df, struct(*key), "_key")
        indexed_df = self.cuts.locate(
            indexed_df, when(is_hot, _position(key, order_by)), "_cut"
        )
        # The end of one hot key and the start of the next fall between the same two boundaries.
        # Both positions are monotonic in sort order, so their sum gives distinct slice IDs.
        slice_id = when(is_hot, col("_key") + col("_cut")).otherwise(0)
        return indexed_df.select(*df.columns, slice_id.alias("_slice"))


def _position(key: Sequence[str], order_by: Sequence[str]) -> Column:
    return struct(*key, *order_by)


def _find_hot_keys(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> _HotKeys | None:
    total_rows = df.count()
    slice_size = compute_rows_per_slice(df.sparkSession, total_rows)
    if total_rows < MIN_SLICES * slice_size:
        return None

    key_struct = struct(*(col("cut")[name].alias(name) for name in key))
    sample_df = sample_slice_boundaries(
        df, _position(key, order_by), slice_size
    ).withColumn("owner", key_struct)
    samples = sample_df.select(encode(col("owner")), encode(col("cut"))).collect()
    boundary_counts = Counter(key_json for key_json, _ in samples)
    # A key is hot if it would fill a shuffle partition by itself, and at least one whole slice.
    hot_threshold = max(get_slices_per_partition(df.sparkSession), 2)
    hot_keys = {
        key_json
        for key_json, count in boundary_counts.items()
        if count >= hot_threshold
    }
    if not hot_keys:
        return None

    boundaries = [boundary for key_json, boundary in samples if key_json in hot_keys]
    return _HotKeys(
        SortedValues(hot_keys, sample_df.schema["owner"].dataType),
        SortedValues(set(boundaries), sample_df.schema["cut"].dataType),
        has_large_ties=len(set(boundaries)) < len(boundaries),
    )


def _deduplicate_ties(
    df: DataFrame, order_by: Sequence[str], window: WindowSpec
) -> DataFrame:
    """Keep the first of each group of tied rows, reusing the sort the window already requires."""
    matches_previous = (
        lag(name).over(window).eqNullSafe(col(name)) for name in order_by
    )
    is_duplicate = (row_number().over(window) > 1) & all_of(matches_previous)
    return (
        df.withColumn("_is_repeat", is_duplicate)
        .filter("NOT _is_repeat")
        .drop("_is_repeat")
    )


def _apply_unsliced_window(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
    drop_repeats: bool,
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_by)
    if drop_repeats:
        df = _deduplicate_ties(df, order_by, window)
    return df.withColumns(
        {name: m.across(m.value, window) for name, m in measures.items()}
    )


def _compute_slice_carryover(
    hot_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Compute each measure's carryover into each slice from the other slices of the same key."""
    summary_df = hot_df.groupBy(struct(*key).alias("_key"), "_slice").agg(
        *(
            m.summarize(m.value, struct(*order_by)).alias(name)
            for name, m in measures.items()
        )
    )
    key_window = Window.partitionBy("_key").orderBy("_slice")
    carryover_cols = (
        m.across(col(name), key_window).alias(name) for name, m in measures.items()
    )
    return summary_df.select("_slice", struct(*carryover_cols).alias("_inherited"))
