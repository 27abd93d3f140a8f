"""Compare ground staff requirements with rostered staff.

There are two views. The *gap* counts a task or shift only in its starting hour, which is how shift
starts are matched to flight waves. *Coverage* counts it in every hour it overlaps.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from airside.functions.columns import zero_if_null, all_not_null
from airside.functions.times import (
    date_of,
    epoch_hour,
    epoch_hour_ceil,
    hour_slot,
    epoch_hour_to_timestamp,
    hours_between,
    start_of_day,
)
from airside.operators.numbering import explode_range
from airside.operators.spans import remove_span_overlaps
from airside.operators.windows import (
    following,
    max_before,
    sum_before,
    with_window_measures,
)

SLOT_KEY = ("ops_date", "hour_slot", "role")
CRITICAL_GAP = -2
MIN_REST_HOURS = 10


def with_time_buckets(df: DataFrame, time_column: str) -> DataFrame:
    """Add the date and truncated hour of ``time_column`` as ``ops_date`` and ``hour_slot``."""
    return df.withColumns(
        {"ops_date": date_of(time_column), "hour_slot": hour_slot(time_column)}
    )


def staffing_demand(requirements: DataFrame) -> DataFrame:
    """Sum the staff required by the tasks starting in each hour, per role."""
    return (
        with_time_buckets(requirements, "start_time")
        .groupBy(*SLOT_KEY)
        .agg(F.sum("required_staff").alias("total_required_staff"))
    )


def staffing_supply(rosters: DataFrame) -> DataFrame:
    """Count the distinct staff starting a shift in each hour, per role."""
    return (
        with_time_buckets(rosters, "shift_start")
        .groupBy(*SLOT_KEY)
        .agg(count_distinct("staff_id").alias("available_staff"))
    )


def _with_staffing_gap(slots: DataFrame) -> DataFrame:
    available = zero_if_null("available_staff")
    return slots.select(
        *SLOT_KEY,
        "total_required_staff",
        available.alias("available_staff"),
        (available - col("total_required_staff")).alias("staffing_gap"),
    )


def slot_gaps(requirements: DataFrame, rosters: DataFrame) -> DataFrame:
    """Compute supply minus demand per hour and role with a task. Null join keys match no shift."""
    slots = staffing_demand(requirements).join(
        staffing_supply(rosters), list(SLOT_KEY), "left"
    )
    return _with_staffing_gap(slots)


def staffing_gap(requirements: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return :func:`slot_gaps` sorted by hour and role for display to planners."""
    sort_order = (asc_nulls_last("hour_slot"), asc_nulls_last("role"))
    return slot_gaps(requirements, rosters).orderBy(*sort_order)


def staffing_status(gaps: DataFrame, critical_gap: int = CRITICAL_GAP) -> DataFrame:
    """Add a ``status`` of CRITICAL, UNDER, BALANCED or SURPLUS, or null if the gap is null."""
    gap = col("staffing_gap")
    status = (
        when(gap <= critical_gap, "CRITICAL")
        .when(gap < 0, "UNDER")
        .when(gap == 0, "BALANCED")
        .when(gap > 0, "SURPLUS")
    )
    return gaps.withColumn("status", status)


def with_hour_span(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Keep rows of positive duration and add the hours they span as ``[from_hour, until_hour)``."""
    return df.filter(col(end_column) > col(start_column)).withColumns(
        {
            "from_hour": epoch_hour(start_column),
            "until_hour": epoch_hour_ceil(end_column),
        }
    )


def _explode_span_boundaries(
    start_column: str, end_column: str, output_column: str
) -> Column:
    """Explode a span into two boundary rows, with ``sign`` 1 at its start and -1 at its end."""
    boundaries = [
        struct(col(name).alias(output_column), lit(sign).alias("sign"))
        for name, sign in ((start_column, 1), (end_column, -1))
    ]
    return inline(array(*boundaries))


def staffing_levels(requirements: DataFrame, rosters: DataFrame) -> DataFrame:
    """Split each role's timeline into spans ``[from_hour, until_hour)`` of constant staffing.

    Each span has its number of ``tasks``, their ``total_required_staff`` (null if no task specifies
    it) and the ``available_staff`` on shift. A sweep line sums only the span boundaries, so the
    cost does not depend on span length.
    """
    sign = col("sign")
    task_boundaries = (
        with_hour_span(
            requirements.filter(all_not_null("role")), "start_time", "end_time"
        )
        .select(
            "role",
            "required_staff",
            _explode_span_boundaries("from_hour", "until_hour", "hour"),
        )
        .select(
            "role",
            "hour",
            sign.alias("tasks"),
            when(all_not_null("required_staff"), sign).alias("stated"),
            (sign * col("required_staff").cast("long")).alias("required"),
        )
    )
    # Remove overlaps between each person's shifts so that the shift count equals the headcount.
    shifts = with_hour_span(
        rosters.filter(all_not_null("role", "staff_id")), "shift_start", "shift_end"
    )
    shift_boundaries = (
        remove_span_overlaps(shifts, ["staff_id", "role"], "from_hour", "until_hour")
        .select("role", _explode_span_boundaries("from_hour", "until_hour", "hour"))
        .withColumnRenamed("sign", "available")
    )
    counter_columns = ("tasks", "stated", "required", "available")
    deltas = (
        task_boundaries.unionByName(shift_boundaries, allowMissingColumns=True)
        .groupBy("role", "hour")
        .agg(*(F.sum(name).alias(name) for name in counter_columns))
    )

    # There is at most one row per role and hour, so the time range bounds the window partition size.
    role_window = Window.partitionBy("role").orderBy("hour")
    running_totals = {
        name: zero_if_null(F.sum(name).over(role_window)) for name in counter_columns
    }
    return deltas.select(
        "role",
        col("hour").alias("from_hour"),
        lead("hour").over(role_window).alias("until_hour"),
        running_totals["tasks"].alias("tasks"),
        when(running_totals["stated"] > 0, running_totals["required"]).alias(
            "total_required_staff"
        ),
        running_totals["available"].alias("available_staff"),
    ).filter(all_not_null("until_hour"))


def shortfall() -> Column:
    """Return required minus available staff for :func:`staffing_levels`; negative for a surplus."""
    return zero_if_null("total_required_staff") - col("available_staff")


def staffing_coverage(levels: DataFrame) -> DataFrame:
    """Compute available minus required staff for every hour and role with an active task."""
    hourly_levels = explode_range(
        levels.filter("tasks > 0"), col("from_hour"), col("until_hour") - 1, "hour"
    )
    hour_start = epoch_hour_to_timestamp("hour")
    return _with_staffing_gap(
        hourly_levels.withColumns(
            {"ops_date": date_of(hour_start), "hour_slot": hour_start}
        )
    )


def understaffed_periods(levels: DataFrame) -> DataFrame:
    """Return each role's periods of consecutive understaffed hours."""
    role_window = Window.partitionBy("role").orderBy("from_hour")
    duration_hours = col("until_hour") - col("from_hour")
    # Gaps and islands: end hour minus cumulative understaffed hours is constant within a period.
    island_id = col("until_hour") - F.sum(duration_hours).over(role_window)
    return (
        levels.withColumn("shortfall", shortfall())
        .filter("shortfall > 0")
        .withColumn("run", island_id)
        .groupBy("role", "run")
        .agg(
            epoch_hour_to_timestamp(F.min("from_hour")).alias("period_start"),
            epoch_hour_to_timestamp(F.max("until_hour")).alias("period_end"),
            F.max("shortfall").alias("worst_shortfall"),
            F.sum(col("shortfall") * duration_hours).alias("missing_staff_hours"),
        )
        .drop("run")
    )


def peak_demand(requirements: DataFrame) -> DataFrame:
    """Compute the peak concurrent staff demand per role and day, and when it first occurs."""
    tasks = requirements.filter(
        "role IS NOT NULL AND required_staff > 0 AND end_time > start_time"
    )
    boundaries = tasks.select(
        "role",
        "required_staff",
        _explode_span_boundaries("start_time", "end_time", "instant"),
    )
    deltas = boundaries.groupBy("role", "instant").agg(
        F.sum(col("sign") * col("required_staff")).alias("step")
    )
    demand_spans = (
        with_window_measures(
            deltas,
            ["role"],
            ["instant"],
            {"before": sum_before("step"), "until": following("instant")},
            sample_from=boundaries,
        )
        .withColumn("demand", col("before") + col("step"))
        .filter("demand > 0")
    )
    last_day = date_of(col("until") - expr("INTERVAL 1 MICROSECOND"))
    clipped_start = greatest("instant", start_of_day("ops_date"))
    return (
        demand_spans.withColumn(
            "ops_date", explode(sequence(date_of("instant"), last_day))
        )
        .groupBy("role", "ops_date")
        .agg(
            F.max("demand").alias("peak_staff"),
            min_by(clipped_start, struct(-col("demand"), "instant")).alias("peak_at"),
        )
    )


def with_rest_hours(rosters: DataFrame) -> DataFrame:
    """Add ``rest_before`` and ``rest_after`` hours, keeping only valid shifts.

    A valid shift has a staff id and a positive duration. Rest is negative where shifts overlap,
    and null before a person's first shift and after their last.
    """
    shifts = with_window_measures(
        rosters.filter("staff_id IS NOT NULL AND shift_end > shift_start"),
        ["staff_id"],
        ["shift_start", "roster_id"],
        {"free_since": max_before("shift_end"), "free_until": following("shift_start")},
    )
    return shifts.select(
        *rosters.columns,
        hours_between("free_since", "shift_start").alias("rest_before"),
        hours_between("shift_end", "free_until").alias("rest_after"),
    )


def find_rest_violations(
    rosters: DataFrame, min_hours: float = MIN_REST_HOURS
) -> DataFrame:
    """Return the shifts preceded by less than ``min_hours`` of rest."""
    return (
        with_rest_hours(rosters)
        .filter(col("rest_before") < min_hours)
        .selectExpr(
            "roster_id", "staff_id", "role", "shift_start", "rest_before AS rest_hours"
        )
    )
