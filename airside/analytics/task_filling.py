"""Assign rostered staff to flight tasks without double-booking anyone.

Staff are hash-partitioned into groups (the ``crew`` column), each person with all of their shifts,
and open positions are distributed across the groups. Each group is assigned greedily in a single
sweep-line pass. The remainder is repartitioned for another round, after filtering out tasks that
fit no free interval and free intervals that fit no task. It shrinks quickly, because at any given
time a group runs out of either staff or tasks. Iteration stops when no open position can be filled.
"""

import sys
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from airside.functions.columns import floor_div, all_not_null
from airside.functions.times import epoch_micros
from airside.operators.rows import union_all
from airside.operators.windows import max_before, with_window_measures
from airside.session import get_shuffle_partitions
from airside.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of rows (tasks and free intervals) per group.
ROWS_PER_GROUP = 10_000


class _Span(NamedTuple):
    """An open task (null ``staff_id``), a free interval (null ``req_id``) or an assignment."""

    start: int
    end: int
    role: str
    req_id: int | None
    places: int | None
    roster_id: int | None
    staff_id: int | None


def fill_tasks(
    requirements: DataFrame, rosters: DataFrame, crew_rows: int = ROWS_PER_GROUP
) -> DataFrame:
    """Return a maximal assignment of staff to tasks, with one row per task and assigned person.

    A task must have a role, a positive ``required_staff`` and a positive duration. A person is
    eligible if a shift of theirs in that role covers the whole task. The result is deterministic.
    """
    tasks = requirements.where(
        "role IS NOT NULL AND required_staff > 0 AND end_time > start_time"
    )
    shifts = rosters.where(
        all_not_null("role", "staff_id") & expr("shift_end > shift_start")
    )

    def to_spans(df: DataFrame, start_col: str, end_col: str, *exprs: str) -> DataFrame:
        time_cols = epoch_micros(start_col).alias("start"), epoch_micros(end_col).alias(
            "end"
        )
        return df.select(*time_cols, "role", *map(expr, exprs))

    task_spans = to_spans(
        tasks, "start_time", "end_time", "req_id", "required_staff AS places"
    )
    shift_spans = to_spans(shifts, "shift_start", "shift_end", "roster_id", "staff_id")
    unmatched = union_all([task_spans, shift_spans])
    is_assignment = all_not_null("req_id", "staff_id")
    assignments = [unmatched.limit(0)]
    for seed in count():
        unmatched = materialize(_filter_feasible_spans(unmatched))
        if not (row_count := unmatched.count()):
            break
        result = materialize(
            _run_assignment_round(unmatched, ceil(row_count / crew_rows), seed)
        )
        assignments.append(result.where(is_assignment))
        unmatched = result.where(~is_assignment)

    details = tasks.selectExpr(
        "req_id",
        "flight_id",
        "role",
        "start_time AS assigned_start",
        "end_time AS assigned_end",
    )
    return (
        union_all(assignments)
        .select("req_id", "staff_id", "roster_id")
        .join(details, "req_id")
    )


def _filter_feasible_spans(spans: DataFrame) -> DataFrame:
    """Keep tasks contained in a free interval of the same role, and the intervals containing them."""
    is_task = all_not_null("req_id")
    end = col("end")
    timeline = spans.withColumns(
        {"is_task": is_task, "is_free": ~is_task, "backwards": -col("start")}
    )
    tiebreakers = ("req_id", "roster_id")
    free_until = {"free_until": max_before(when(~is_task, end))}
    tasks = with_window_measures(
        timeline, ["role"], ["start", "is_task", *tiebreakers], free_until
    )
    min_end = {"negated_end": max_before(when(is_task, -end))}
    free = with_window_measures(
        timeline, ["role"], ["backwards", "is_free", *tiebreakers], min_end
    )
    return union_all(
        df.select(*_Span._fields)
        for df in (
            tasks.where(is_task & (end <= col("free_until"))),
            free.where(~is_task & (end >= -col("negated_end"))),
        )
    )


def _run_assignment_round(spans: DataFrame, num_groups: int, seed: int) -> DataFrame:
    """Run one round and return its assignments, unfilled tasks and remaining free intervals."""
    # Split each task's positions across consecutive groups so that large tasks are spread out.
    splits = least(coalesce("places", lit(1)), lit(num_groups))
    first_group = pmod(xxhash64(lit(seed), "req_id", "staff_id"), lit(num_groups))
    exploded = spans.withColumn(
        "share", explode(sequence(lit(0), splits - 1))
    ).withColumns(
        {
            "crew": (first_group + col("share")) % num_groups,
            "places": floor_div(col("places").cast("long") + col("share"), splits).cast(
                "int"
            ),
        }
    )
    schema = spans.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def assign_group(table: pa.Table) -> pa.Table:
        group_spans = [_Span(**row) for row in table.select(_Span._fields).to_pylist()]
        return pa.Table.from_pylist(
            [span._asdict() for span in _assign_greedily(group_spans)], arrow_schema
        )

    # Repartition explicitly: groups are slow to process, but so small that Spark would coalesce them.
    partitioned = exploded.repartition(
        get_shuffle_partitions(spans.sparkSession), "crew"
    )
    return (
        partitioned.groupBy("crew")
        .applyInArrow(assign_group, schema)
        .groupBy(*(name for name in _Span._fields if name != "places"))
        .agg(F.sum("places").cast("int").alias("places"))
    )


def _assign_greedily(spans: list[_Span]) -> Iterator[_Span]:
    """Assign tasks in start-time order, preferring staff whose free interval ends earliest."""
    tasks = sorted(span for span in spans if span.staff_id is None)
    free_spans = [span for span in spans if span.req_id is None]
    pending = [(free_span.start, free_span) for free_span in free_spans]
    heapify(pending)
    available_by_role: dict[str, list[tuple[int, _Span]]] = defaultdict(list)
    assignments_by_staff: dict[int, list[_Span]] = defaultdict(list)

    for task in tasks:
        while pending and pending[0][0] <= task.start:
            _, free_span = heappop(pending)
            insort(available_by_role[free_span.role], (free_span.end, free_span))
        open_positions = task.places
        candidates = available_by_role[task.role]
        first_eligible = bisect_left(candidates, (task.end,))
        while open_positions and first_eligible < len(candidates):
            _, free_span = candidates.pop(first_eligible)
            assignments = assignments_by_staff[free_span.staff_id]
            # This shift is available, but the person may be busy through an overlapping shift.
            if not assignments or assignments[-1].end <= task.start:
                assignments.append(
                    task._replace(
                        roster_id=free_span.roster_id, staff_id=free_span.staff_id
                    )
                )
                open_positions -= 1
            heappush(pending, (assignments[-1].end, free_span))
        if open_positions:
            yield task._replace(places=open_positions)

    for assignments in assignments_by_staff.values():
        yield from assignments
    for free_span in free_spans:
        yield from _remaining_free_spans(
            free_span, assignments_by_staff.get(free_span.staff_id, [])
        )


def _remaining_free_spans(
    free_span: _Span, assignments: list[_Span]
) -> Iterator[_Span]:
    """Subtract a person's assignments, which must be sorted by time, from a free interval."""
    start = free_span.start
    for assignment in assignments[
        bisect_left(assignments, start, key=lambda span: span.end) :
    ]:
        if assignment.start >= free_span.end:
            break
        if assignment.start > start:
            yield free_span._replace(start=start, end=assignment.start)
        start = assignment.end
    if start < free_span.end:
        yield free_span._replace(start=start)
