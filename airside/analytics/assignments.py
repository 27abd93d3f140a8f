"""Staff assignment analytics: scheduling conflicts, staffing shortfalls and utilization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct, when

from airside.analytics.flights import (
    FLIGHT_KEY,
    FLIGHT_NATURAL_KEY,
    with_operating_date,
)
from airside.functions.columns import all_of, zero_if_null, all_not_null
from airside.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    micros_between,
    week_start,
)
from airside.operators.graph import connected_components
from airside.operators.joins import skew_safe_join
from airside.operators.rows import explode_struct_array
from airside.operators.spans import (
    remove_span_overlaps,
    overlap_join,
    find_overlapping_pairs,
)
from airside.operators.windows import (
    following,
    max_before,
    previous,
    with_window_measures,
)
from airside.sources.scratch import materialize

TYPICAL_TASK_MICROS = 4 * MICROS_PER_HOUR


def task_assignments(rosters: DataFrame, *shift_columns: str) -> DataFrame:
    """Explode ``assignments`` into one row per entry, keyed by ``roster_id`` and ``position``."""
    return explode_struct_array(
        rosters, "assignments", "roster_id", "staff_id", *shift_columns
    )


def _valid_assignments(rosters: DataFrame) -> DataFrame:
    """Return assignments with a non-null staff ID and flight key and a positive duration."""
    return (
        task_assignments(rosters)
        .filter(
            all_not_null("staff_id", *FLIGHT_NATURAL_KEY)
            & expr("assigned_end > assigned_start")
        )
        .withColumns(
            {
                "flight": struct("op_date", "flight_number"),
                "start": epoch_micros("assigned_start"),
                "end": epoch_micros("assigned_end"),
            }
        )
    )


def _overlapping_assignments(assignments: DataFrame) -> DataFrame:
    """Return assignments that overlap another assignment of the same staff member.

    Ordered by start time, an assignment overlaps if it starts before an earlier one ends or ends
    after the next one starts. Duplicates after the first are flagged with ``is_copy``.
    """
    dedup_columns = ("start", "end", "flight")
    entry_key = ("roster_id", "position")
    windowed = with_window_measures(
        assignments,
        ["staff_id"],
        [*dedup_columns, *entry_key],
        {
            "booked_until": max_before("end"),
            "next_start": following("start"),
            **{f"previous_{name}": previous(name) for name in dedup_columns},
        },
    )
    is_duplicate = all_of(
        col(name).eqNullSafe(col(f"previous_{name}")) for name in dedup_columns
    )
    return windowed.filter("start < booked_until OR next_start < end").select(
        "staff_id", *dedup_columns, *entry_key, is_duplicate.alias("is_copy")
    )


def assignment_conflicts(rosters: DataFrame) -> DataFrame:
    """Find pairs of overlapping assignments that put one staff member on different flights."""
    # Non-overlapping assignments cannot conflict, so filter them out before the joins.
    overlapping = materialize(_overlapping_assignments(_valid_assignments(rosters)))
    # Duplicates do not conflict with each other, so find conflicts among the deduplicated
    # assignments and then join them back to the original roster entries.
    deduplicated = overlapping.filter("NOT is_copy").select(
        "staff_id", "start", "end", "flight"
    )
    conflicts = find_overlapping_pairs(
        deduplicated, ["staff_id"], ("start", "end"), TYPICAL_TASK_MICROS
    ).filter("earlier.flight != later.flight")
    for side in ("earlier", "later"):
        entries = overlapping.select(
            "staff_id",
            struct("start", "end", "flight").alias(side),
            struct("roster_id", "position").alias(f"{side}_entry"),
        )
        conflicts = conflicts.join(entries, ["staff_id", side])

    entry_a = least("earlier_entry", "later_entry")
    entry_b = greatest("earlier_entry", "later_entry")
    return conflicts.select(
        "staff_id",
        entry_a["roster_id"].alias("roster_id_a"),
        entry_a["position"].alias("position_a"),
        entry_b["roster_id"].alias("roster_id_b"),
        entry_b["position"].alias("position_b"),
        (col("overlap") / MICROS_PER_MINUTE).alias("overlap_min"),
    )


def double_booking_clusters(rosters: DataFrame) -> DataFrame:
    """Cluster flights connected by double-booked staff, labelling each cluster by its first flight.

    Linking each assignment to the earlier one that ends last yields the same connected components
    as linking every conflicting pair, with at most one edge per assignment.
    """
    edges = (
        with_window_measures(
            _valid_assignments(rosters).select("staff_id", "start", "end", "flight"),
            ["staff_id"],
            ["start", "end", "flight"],
            {"longest": max_before(struct("end", "flight"))},
            drop_repeats=True,
        )
        .filter(col("longest.end") > col("start"))
        .select(col("flight").alias("a"), col("longest.flight").alias("b"))
    )
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("cluster_size")
    )
    return skew_safe_join(members, clusters, ["component"], "inner").select(
        "node.op_date",
        "node.flight_number",
        col("first.op_date").alias("cluster_date"),
        col("first.flight_number").alias("cluster_flight"),
        "cluster_size",
    )


def _with_previous_max_end(
    assignments: DataFrame, duty_key: Sequence[str]
) -> DataFrame:
    """Deduplicate by staff member, duty and span, and replace ``staff_id`` with ``booked_until``.

    ``booked_until`` is the latest end of their earlier assignments on that duty, or null if none.
    """
    windowed = with_window_measures(
        assignments,
        duty_key,
        ["staff_id", "start", "end"],
        {"earlier": max_before(struct("staff_id", "end"))},
        drop_repeats=True,
    )
    booked_until = when(col("earlier.staff_id") == col("staff_id"), col("earlier.end"))
    return windowed.select(
        *duty_key, "start", "end", booked_until.alias("booked_until")
    )


def requirement_fulfilment(
    requirements: DataFrame, flights: DataFrame, rosters: DataFrame
) -> DataFrame:
    """Return each task's assigned staff count and shortfall, matching on flight, role and time."""
    duty_key = (*FLIGHT_NATURAL_KEY, "role")
    span_columns = ("needed_from", "needed_until")
    tasks = materialize(
        requirements.filter("end_time > start_time")
        .join(with_operating_date(flights), list(FLIGHT_KEY))
        .withColumns(
            {
                span_columns[0]: epoch_micros("start_time"),
                span_columns[1]: epoch_micros("end_time"),
            }
        )
        .select("req_id", *FLIGHT_KEY, "required_staff", *duty_key, *span_columns)
    )
    assignments = (
        _valid_assignments(rosters)
        .filter(all_not_null("role"))
        .select(*duty_key, "staff_id", "start", "end")
    )
    # Deduplicate both sides so that repeated tasks and assignments are matched only once.
    matched = overlap_join(
        tasks.select(*duty_key, *span_columns).distinct(),
        materialize(_with_previous_max_end(assignments, duty_key)),
        duty_key,
        span_columns,
        ("start", "end"),
        TYPICAL_TASK_MICROS,
    )
    # Count each staff member once per task by keeping only their first overlapping assignment.
    first_assignments = matched.filter(
        "booked_until IS NULL OR booked_until <= needed_from"
    )
    staff_counts = first_assignments.groupBy(*duty_key, *span_columns).agg(
        count("*").alias("crew")
    )
    assigned_staff = zero_if_null("crew")
    shortfall = col("required_staff") - assigned_staff
    return skew_safe_join(tasks, staff_counts, [*duty_key, *span_columns]).select(
        "req_id",
        *FLIGHT_KEY,
        "role",
        "required_staff",
        assigned_staff.alias("assigned_staff"),
        when(shortfall < 0, 0).otherwise(shortfall).alias("shortfall"),
    )


def staff_utilization(rosters: DataFrame) -> DataFrame:
    """Compute each staff member's weekly rostered minutes and the share spent on flight tasks.

    A shift is attributed entirely to the week it starts in. Overlapping time is counted once, and
    tasks are clipped to their own shift.
    """
    staff_week_key = ("staff_id", "week_start")
    shifts = rosters.filter(
        "staff_id IS NOT NULL AND shift_end > shift_start"
    ).withColumn("week_start", week_start("shift_start"))

    def select_spans(
        df: DataFrame, is_task: bool, start: Column, end: Column
    ) -> DataFrame:
        return df.select(
            *staff_week_key,
            lit(is_task).alias("is_task"),
            start.alias("start"),
            end.alias("end"),
        )

    shift_spans = select_spans(shifts, False, col("shift_start"), col("shift_end"))
    task_spans = select_spans(
        task_assignments(shifts, "week_start", "shift_start", "shift_end").filter(
            all_not_null("assigned_start", "assigned_end")
        ),
        True,
        greatest("assigned_start", "shift_start"),
        least("assigned_end", "shift_end"),
    )
    disjoint_spans = remove_span_overlaps(
        shift_spans.union(task_spans), [*staff_week_key, "is_task"], "start", "end"
    )
    spans_and_shifts = disjoint_spans.withColumn(
        "micros", micros_between("start", "end")
    ).unionByName(shifts.select(*staff_week_key, "roster_id"), allowMissingColumns=True)

    def sum_minutes(condition: Column) -> Column:
        return zero_if_null(F.sum(when(condition, col("micros")))) / MICROS_PER_MINUTE

    return (
        spans_and_shifts.groupBy(*staff_week_key)
        .agg(
            count("roster_id").alias("shifts"),
            sum_minutes(~col("is_task")).alias("rostered_min"),
            sum_minutes(col("is_task")).alias("assigned_min"),
        )
        .withColumn("utilization", col("assigned_min") / col("rostered_min"))
    )
