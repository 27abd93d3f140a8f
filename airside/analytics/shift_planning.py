"""Propose shift changes that close staffing coverage gaps with few extra working hours.

Moving a shift from overstaffed to understaffed hours adds no working time, so it is tried first.
Short gaps are then closed by extending shifts, which costs only the added hours, and any remaining
shortfall is covered by new shifts. Spark aggregates tasks and rosters into hourly shortfalls and
counts of interchangeable shifts. Each role and week is then planned independently from a few
hundred values, regardless of headcount.

Planning runs in two passes. The second builds on the first and offsets the weeks by half a week.
A week boundary in one pass is therefore midweek in the other, so shifts that cross a boundary can
be moved like any other.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, floor, least, lit, sequence

from airside.analytics.staffing import (
    MIN_REST_HOURS,
    shortfall,
    staffing_levels,
    with_hour_span,
    with_rest_hours,
)
from airside.functions.columns import floor_div, zero_if_null
from airside.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    add_hours,
    epoch_hour_to_timestamp,
)
from airside.operators.joins import skew_safe_join
from airside.operators.rows import union_all
from airside.operators.windows import sum_before, with_window_measures
from airside.session import get_shuffle_partitions
from airside.sources.literals import empty_table
from airside.sources.scratch import materialize

# Pickle the planning functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIRST_MONDAY_HOUR = 4 * HOURS_PER_DAY
WEEK_START_OFFSETS = (FIRST_MONDAY_HOUR, FIRST_MONDAY_HOUR + HOURS_PER_WEEK // 2)
# New shifts start only in the middle half of a week. The other pass covers the remaining hours.
MIDWEEK_HOURS = range(HOURS_PER_WEEK // 4, 3 * HOURS_PER_WEEK // 4)
SPAN_COLUMNS = ("from_hour", "until_hour")
# Shifts with the same values in these columns are interchangeable in a plan.
SHIFT_PATTERN_KEY = ("role", *SPAN_COLUMNS, "leeway_before", "leeway_after")
STEP_SCHEMA = (
    "role string, action string, from_hour bigint, until_hour bigint, shifts bigint, "
    "leeway_before int, leeway_after int, start_by int, end_by int, first_rank bigint"
)


@dataclass(frozen=True)
class ShiftRules:
    """Scheduling constraints, in hours. ``max_move`` applies to either end of a shift."""

    max_move: int = 3
    min_rest: int = MIN_REST_HOURS
    shortest_shift: int = 4
    longest_shift: int = 8
    longest_extended_shift: int = 10


class _ShiftPool(NamedTuple):
    """A group of shifts with the same pattern. Hours are relative to the start of the week."""

    from_hour: int
    until_hour: int
    shifts: int
    leeway_before: int
    leeway_after: int


class _PlanStep(NamedTuple):
    """An addition of new shifts, or a change to ``shifts`` pool members from ``first_rank`` on."""

    action: str
    from_hour: int
    until_hour: int
    shifts: int
    leeway_before: int = 0
    leeway_after: int = 0
    start_by: int = 0
    end_by: int = 0
    first_rank: int = 0


def plan_shift_changes(
    requirements: DataFrame, rosters: DataFrame, rules: ShiftRules = ShiftRules()
) -> DataFrame:
    """Return shift changes that eliminate every hourly shortfall, with their ``extra_hours``.

    A MOVE or EXTEND row identifies an existing shift with its old and new times. An ADD row
    requests ``shifts`` new shifts with the given times.
    """
    movable_shifts = materialize(shifts_with_slack(rosters, rules))
    levels = staffing_levels(requirements, rosters).where(shortfall() != 0)
    gaps = materialize(
        levels.select("role", *SPAN_COLUMNS, shortfall().alias("shortfall"))
    )
    steps = empty_table(rosters.sparkSession, STEP_SCHEMA)
    for week_offset in WEEK_START_OFFSETS:
        steps = materialize(
            steps.unionByName(
                _plan_weeks(gaps, movable_shifts, steps, week_offset, rules)
            )
        )

    ranked = with_window_measures(
        movable_shifts, SHIFT_PATTERN_KEY, ["roster_id"], {"rank": sum_before(lit(1))}
    )
    changes = (
        skew_safe_join(
            ranked, steps.where("action != 'ADD'"), SHIFT_PATTERN_KEY, "inner"
        )
        .where("rank >= first_rank AND rank < first_rank + shifts")
        .select(
            "role",
            "action",
            "roster_id",
            "staff_id",
            col("shift_start").alias("old_start"),
            col("shift_end").alias("old_end"),
            add_hours("shift_start", "start_by").alias("shift_start"),
            add_hours("shift_end", "end_by").alias("shift_end"),
            lit(1).alias("shifts"),
            expr("end_by - start_by").alias("extra_hours"),
        )
    )
    additions = steps.where("action = 'ADD'").select(
        "role",
        "action",
        epoch_hour_to_timestamp("from_hour").alias("shift_start"),
        epoch_hour_to_timestamp("until_hour").alias("shift_end"),
        "shifts",
        expr("shifts * (until_hour - from_hour)").alias("extra_hours"),
    )
    return changes.unionByName(additions, allowMissingColumns=True)


def shifts_with_slack(rosters: DataFrame, rules: ShiftRules) -> DataFrame:
    """Return shifts with the number of whole hours each may start earlier and end later.

    Rest above the minimum is split equally between a person's consecutive shifts, so both can be
    adjusted independently. Shifts that already violate the minimum rest are excluded.
    """

    def slack_hours(rest_column: str) -> Column:
        return least(
            floor((col(rest_column) - rules.min_rest) / 2), lit(rules.max_move)
        )

    return (
        with_hour_span(with_rest_hours(rosters), "shift_start", "shift_end")
        .withColumns(
            {
                "leeway_before": slack_hours("rest_before"),
                "leeway_after": slack_hours("rest_after"),
            }
        )
        .where("role IS NOT NULL AND leeway_before >= 0 AND leeway_after >= 0")
        .select(*SHIFT_PATTERN_KEY, "roster_id", "staff_id", "shift_start", "shift_end")
    )


def _remaining_gaps(gaps: DataFrame, steps: DataFrame) -> DataFrame:
    """Return spans whose ``shortfall`` sums to the shortfall left after applying ``steps``."""
    removed_spans = steps.where("action != 'ADD'").selectExpr(
        "role", *SPAN_COLUMNS, "shifts AS shortfall"
    )
    added_spans = steps.selectExpr(
        "role",
        "from_hour + start_by AS from_hour",
        "until_hour + end_by AS until_hour",
        "-shifts AS shortfall",
    )
    return union_all([gaps, removed_spans, added_spans])


def _plan_weeks(
    gaps: DataFrame,
    movable_shifts: DataFrame,
    prior_steps: DataFrame,
    week_offset: int,
    rules: ShiftRules,
) -> DataFrame:
    """Plan the steps that follow ``prior_steps``, for weeks aligned to hour ``week_offset``."""
    first_week = floor_div(col("from_hour") - week_offset, HOURS_PER_WEEK)
    last_week = floor_div(col("until_hour") - 1 - week_offset, HOURS_PER_WEEK)
    weekly_gaps = (
        _remaining_gaps(gaps, prior_steps)
        .withColumn("week", explode(sequence(first_week, last_week)))
        .withColumn(
            "worst", F.max("shortfall").over(Window.partitionBy("role", "week"))
        )
        .where("worst > 0")
    )
    prior_changes = prior_steps.where("action != 'ADD'").select(
        *SHIFT_PATTERN_KEY, col("shifts").alias("changed")
    )
    patterns = (
        union_all([movable_shifts, prior_changes])
        .where(first_week == last_week)
        .groupBy(*SHIFT_PATTERN_KEY, first_week.alias("week"))
        .agg(
            count("roster_id").alias("shifts"),
            zero_if_null(F.sum("changed")).alias("changed"),
        )
    )

    def plan_role_week(
        key: tuple, gaps_pdf: pd.DataFrame, patterns_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        role, week = key
        week_start = int(week) * HOURS_PER_WEEK + week_offset
        hourly_shortfall = np.zeros(HOURS_PER_WEEK, dtype=np.int64)
        for start, end, span_shortfall in gaps_pdf[
            [*SPAN_COLUMNS, "shortfall"]
        ].to_numpy():
            hourly_shortfall[
                max(start - week_start, 0) : end - week_start
            ] += span_shortfall
        changed_counts = {
            _ShiftPool(start - week_start, end - week_start, *pool_fields): num_changed
            for start, end, *pool_fields, num_changed in patterns_pdf[
                [*_ShiftPool._fields, "changed"]
            ]
            .to_numpy()
            .tolist()
        }
        steps = [
            *_plan_adjustments(hourly_shortfall, changed_counts, rules),
            *_plan_new_shifts(hourly_shortfall, rules),
        ]
        steps_pdf = pd.DataFrame(steps, columns=_PlanStep._fields)
        steps_pdf[list(SPAN_COLUMNS)] += week_start
        return steps_pdf.assign(role=role)

    # Repartition explicitly: the groups are slow to plan but so small that Spark would coalesce them.
    num_partitions = get_shuffle_partitions(gaps.sparkSession)
    left, right = (
        df.repartition(num_partitions, "role", "week").groupBy("role", "week")
        for df in (weekly_gaps, patterns)
    )
    return left.cogroup(right).applyInPandas(plan_role_week, STEP_SCHEMA)


def _candidate_changes(rules: ShiftRules) -> Iterator[tuple[str, int, int, int]]:
    """Yield ``(action, start_delta, end_delta, min_gap_hours)`` candidates, most beneficial first.

    ``min_gap_hours`` is the number of understaffed hours that the change must cover.
    """
    hours_descending = range(rules.max_move, 0, -1)
    for min_gap_hours in hours_descending:
        for hours in range(min_gap_hours, rules.max_move + 1):
            yield from (
                ("MOVE", delta, delta, min_gap_hours) for delta in (-hours, hours)
            )
    for idle_hours in (0, 1):
        for hours in hours_descending[: len(hours_descending) - idle_hours]:
            yield from (
                ("EXTEND", *deltas, hours - idle_hours)
                for deltas in ((-hours, 0), (0, hours))
            )


def _plan_adjustments(
    hourly_shortfall: np.ndarray,
    changed_counts: dict[_ShiftPool, int],
    rules: ShiftRules,
) -> Iterator[_PlanStep]:
    """Yield MOVE and EXTEND steps that change each shift at most once and create no new gaps.

    Mutates ``hourly_shortfall`` and ``changed_counts`` (changed shifts per pool) in place.
    """
    pools = sorted(changed_counts)
    for action, start_delta, end_delta, min_gap_hours in _candidate_changes(rules):
        for pool in pools:
            old_span = range(pool.from_hour, pool.until_hour)
            new_span = range(old_span.start + start_delta, old_span.stop + end_delta)
            if (
                new_span.start < max(old_span.start - pool.leeway_before, 0)
                or new_span.stop
                > min(old_span.stop + pool.leeway_after, len(hourly_shortfall))
                or len(new_span) > max(len(old_span), rules.longest_extended_shift)
            ):
                continue
            removed_hours, added_hours = [h for h in old_span if h not in new_span], [
                h for h in new_span if h not in old_span
            ]
            while (
                len(
                    gaps := [
                        hourly_shortfall[h]
                        for h in added_hours
                        if hourly_shortfall[h] > 0
                    ]
                )
                >= min_gap_hours
            ):
                num_shifts = min(
                    pool.shifts - changed_counts[pool],
                    *gaps,
                    *-hourly_shortfall[removed_hours],
                )
                if num_shifts <= 0:
                    break
                yield _PlanStep(
                    action,
                    *pool._replace(shifts=num_shifts),
                    start_delta,
                    end_delta,
                    changed_counts[pool],
                )
                changed_counts[pool] += num_shifts
                hourly_shortfall[removed_hours] += num_shifts
                hourly_shortfall[added_hours] -= num_shifts


def _plan_new_shifts(
    hourly_shortfall: np.ndarray, rules: ShiftRules
) -> Iterator[_PlanStep]:
    """Yield ADD steps that greedily cover the remaining midweek shortfall, earliest gap first.

    Each shift uses the length with the lowest share of idle hours, preferring the longest on ties.
    """
    hourly_shortfall = np.pad(hourly_shortfall, (0, rules.longest_shift))
    lengths = range(rules.longest_shift, rules.shortest_shift - 1, -1)
    for start in MIDWEEK_HOURS:
        upcoming_shortfall = hourly_shortfall[start:]
        while upcoming_shortfall[0] > 0:
            length = lengths[
                int(np.argmax([np.mean(upcoming_shortfall[:n] > 0) for n in lengths]))
            ]
            shift_shortfall = upcoming_shortfall[:length]
            num_shifts = shift_shortfall[shift_shortfall > 0].min()
            shift_shortfall -= num_shifts
            yield _PlanStep("ADD", start, start + length, num_shifts)
