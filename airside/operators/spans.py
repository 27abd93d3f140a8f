"""Overlap removal and range joins on half-open intervals (spans) ``[start, end)``.

The joins take integer coordinates on one axis and a ``cell`` size close to the typical span length.
They bin the axis into grid cells and equi-join on key and cell, so each row is compared only with
nearby rows and hot keys are distributed across the cluster. Unusually long spans use coarser grids,
so none is replicated more than about ``GRID_FACTOR`` times. Each matching pair is returned once.
The two sides of a join must not share column names other than the join key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
)

from airside.functions.columns import floor_div
from airside.operators.windows import max_before, with_window_measures

# Ratio between the cell widths of consecutive grid levels.
GRID_FACTOR = 64

Span = tuple[str, str]

_GRID_CELL_COLUMNS = ("_width", "_cell")


def remove_span_overlaps(
    df: DataFrame, key: Sequence[str], start: str, end: str
) -> DataFrame:
    """Trim each span's overlap with earlier spans of the same key, dropping spans left empty.

    The output spans are disjoint and cover the same time as the input, so their lengths can be
    summed without double counting.
    """
    coverage_df = with_window_measures(
        df.select(*key, start, end).filter(col(end) > col(start)),
        key,
        [start, end],
        {"_covered_until": max_before(end)},
        drop_repeats=True,
    )
    trimmed_df = coverage_df.select(
        *key, greatest(start, "_covered_until").alias(start), end
    )
    return trimmed_df.filter(col(end) > col(start))


def _assign_grid_widths(
    df: DataFrame, span: Span, cell: int
) -> tuple[DataFrame, Column]:
    """Return the non-empty spans with their cell ``_width``, and an array of distinct widths."""
    start, end = map(col, span)
    length_in_cells = greatest((end - start) / cell, lit(1.0))
    scale = F.pow(lit(GRID_FACTOR), floor(log(float(GRID_FACTOR), length_in_cells)))
    df = df.filter(end > start).withColumn("_width", scale.cast("long") * cell)
    # Safe to collect: widths grow geometrically, so at most 11 fit in a 64-bit integer.
    widths = [width for (width,) in df.select("_width").distinct().collect()]
    return df, lit(widths).cast("array<long>")


def _explode_grid_cells(df: DataFrame, first: Column, last: Column) -> DataFrame:
    cells = sequence(floor_div(first, col("_width")), floor_div(last, col("_width")))
    return df.withColumn("_cell", explode(cells))


def join_points_to_spans(
    points_df: DataFrame,
    spans_df: DataFrame,
    key: Sequence[str],
    point_col: str,
    span: Span,
    cell: int,
    last: int | None = None,
) -> DataFrame:
    """Join each point to the spans with the same key that contain it.

    If ``last``, the maximum point value, is given, spans are not replicated to cells beyond it.
    """
    point, start, end = map(col, (point_col, *span))
    inclusive_end = end - 1
    if last is not None:
        spans_df = spans_df.filter(start <= last)
        inclusive_end = least(inclusive_end, lit(last))
    spans_df, widths = _assign_grid_widths(spans_df, span, cell)
    return (
        points_df.withColumn("_width", explode(widths))
        .withColumn("_cell", floor_div(point, col("_width")))
        .join(
            _explode_grid_cells(spans_df, start, inclusive_end),
            [*key, *_GRID_CELL_COLUMNS],
        )
        .filter((start <= point) & (point < end))
        .drop(*_GRID_CELL_COLUMNS)
    )


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_span: Span,
    right_span: Span,
    cell: int,
) -> DataFrame:
    """Join rows that have the same key and whose spans overlap by a positive length.

    Two spans are matched on the coarser of their grids, so each row is replicated once per grid
    used by the other side. To avoid duplicates, a pair is kept only in the cell where its overlap
    starts.
    """
    left, left_widths = _assign_grid_widths(left, left_span, cell)
    right, right_widths = _assign_grid_widths(right, right_span, cell)
    left = left.withColumn("_left_width", col("_width"))
    right = right.withColumn("_right_width", col("_width"))
    width_cols = ("_left_width", "_right_width")

    def explode_shared_grid(df: DataFrame, span: Span) -> DataFrame:
        start, end = map(col, span)
        coarse_df = df.withColumn("_width", greatest(*width_cols))
        return _explode_grid_cells(coarse_df, start, end - 1).drop("_width")

    left = explode_shared_grid(
        left.withColumn("_right_width", explode(right_widths)), left_span
    )
    right = explode_shared_grid(
        right.withColumn("_left_width", explode(left_widths)), right_span
    )
    start_cols, end_cols = zip(left_span, right_span)
    return (
        left.join(right, [*key, *width_cols, "_cell"])
        .filter(greatest(*start_cols) < least(*end_cols))
        .filter(floor_div(greatest(*start_cols), greatest(*width_cols)) == col("_cell"))
        .drop(*width_cols, "_cell")
    )


def find_overlapping_pairs(
    df: DataFrame, key: Sequence[str], span: Span, cell: int
) -> DataFrame:
    """Find each pair of distinct rows with the same key whose spans overlap by a positive length.

    Returns one row per pair with the key, both rows' other columns as the structs ``earlier`` and
    ``later``, and the ``overlap`` length.
    """
    start, end = span
    other_cols = [name for name in df.columns if name not in (*key, start)]
    df = df.filter(col(end) > col(start)).withColumn("_row", struct(start, *other_cols))
    earlier_df = df.select(*key, start, end, col("_row").alias("earlier"))
    later_df = df.select(*key, col(start).alias("_at"), col("_row").alias("later"))
    overlap = least(col(end), col("later")[end]) - col("_at")
    return (
        join_points_to_spans(later_df, earlier_df, key, "_at", span, cell)
        .filter(col("earlier") < col("later"))
        .select(*key, "earlier", "later", overlap.alias("overlap"))
    )
