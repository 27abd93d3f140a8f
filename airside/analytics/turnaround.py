"""Ground operations metrics: turnaround times, handling phases, punctuality and stand conflicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    grouping_id,
    least,
    struct,
    when,
)

from airside.analytics.flights import (
    FLIGHT_KEY,
    FLIGHT_NATURAL_KEY,
    with_operating_date,
)
from airside.functions.columns import all_not_null
from airside.functions.quantiles import minute_percentiles
from airside.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    minutes_between,
)
from airside.operators.joins import skew_safe_join
from airside.operators.spans import find_overlapping_pairs

# Maps each handling phase to its start and end milestones.
PHASES = {
    "ground_min": ("DOCK_ON", "DOORS_CLOSED"),
    "unload_min": ("FIRST_BAG_OFF", "LAST_BAG_OFF"),
    "cleaning_min": ("CLEANING_ON", "CLEANING_COMPLETE"),
    "boarding_min": ("BOARDING_START", "BOARDING_COMPLETE"),
}
ON_TIME_LIMIT_MIN = 15
TYPICAL_STAY_MICROS = 4 * MICROS_PER_HOUR


def turnaround_minutes() -> Column:
    """Return the signed minutes from a flight's actual arrival to its actual departure."""
    return minutes_between("ata", "atd")


def _turnarounds(flights: DataFrame) -> DataFrame:
    return flights.filter(all_not_null("ata", "atd")).withColumn(
        "minutes", turnaround_minutes()
    )


def _departures(flights: DataFrame) -> DataFrame:
    departed = with_operating_date(flights.filter(all_not_null("std", "atd")))
    return departed.withColumn("delay_min", minutes_between("std", "atd")).withColumn(
        "is_late", col("delay_min") > ON_TIME_LIMIT_MIN
    )


def turnaround_stats(flights: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum turnaround per airline, sorted by ascending mean.

    Includes every flight with both actual times, even if its turnaround is zero or negative.
    """
    return (
        _turnarounds(flights)
        .groupBy("airline_code")
        .agg(
            count("*").alias("flights"),
            avg("minutes").alias("avg_turnaround_min"),
            F.min("minutes").alias("min_turnaround_min"),
            F.max("minutes").alias("max_turnaround_min"),
        )
        .orderBy("avg_turnaround_min", asc_nulls_last("airline_code"))
    )


def turnaround_quantiles(flights: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile turnaround per airline."""
    return (
        _turnarounds(flights)
        .groupBy("airline_code")
        .agg(count("*").alias("flights"), *minute_percentiles("minutes"))
    )


def turnaround_timeline(events: DataFrame) -> DataFrame:
    """Return each phase's duration in minutes per flight natural key.

    A phase is measured from its earliest start event to its latest end event.
    """

    def milestone_time(milestone: str) -> Column:
        return when(col("event_type") == milestone, col("event_time"))

    phases = [
        minutes_between(F.min(milestone_time(start)), F.max(milestone_time(end))).alias(
            phase
        )
        for phase, (start, end) in PHASES.items()
    ]
    return (
        events.filter(all_not_null(*FLIGHT_NATURAL_KEY))
        .groupBy(*FLIGHT_NATURAL_KEY)
        .agg(*phases)
    )


def phases_by_punctuality(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Return the mean duration of each phase per airline, split into late and on-time flights."""
    return (
        skew_safe_join(
            _departures(flights), turnaround_timeline(events), FLIGHT_NATURAL_KEY
        )
        .groupBy("airline_code", "is_late")
        .agg(count("*").alias("flights"), *(avg(p).alias(f"avg_{p}") for p in PHASES))
    )


def departure_punctuality(flights: DataFrame) -> DataFrame:
    """Roll up the on-time rate and mean delay by terminal, airline and day.

    ``level`` is the number of grouping columns in a row's grouping set, which distinguishes a
    subtotal or the grand total from a null code.
    """
    dimensions = ("terminal_code", "airline_code", "op_date")
    # Pre-aggregate at the finest grain so that the rollup does not copy each flight once per level.
    daily_totals = (
        _departures(flights)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("departures"),
            count_if(~col("is_late")).alias("on_time"),
            F.sum("delay_min").alias("delay_min"),
        )
    )
    departures = F.sum("departures")
    return (
        daily_totals.rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("level"),
            departures.alias("flights"),
            (F.sum("on_time") / departures).alias("on_time_rate"),
            (F.sum("delay_min") / departures).alias("avg_delay_min"),
        )
        .select("level", *dimensions, "flights", "on_time_rate", "avg_delay_min")
    )


def stand_conflicts(flights: DataFrame) -> DataFrame:
    """Find pairs of flights that overlap on a stand, flagging those also scheduled to overlap."""
    occupancy = flights.filter(
        all_not_null("stand") & (col("atd") > col("ata"))
    ).select(
        "stand",
        *FLIGHT_KEY,
        "sta",
        "std",
        epoch_micros("ata").alias("on_stand"),
        epoch_micros("atd").alias("off_stand"),
    )
    sta_cols = ("earlier.sta", "later.sta")
    std_cols = ("earlier.std", "later.std")
    is_planned = all_not_null(*sta_cols, *std_cols) & (
        greatest(*sta_cols) < least(*std_cols)
    )
    return find_overlapping_pairs(
        occupancy, ["stand"], ("on_stand", "off_stand"), TYPICAL_STAY_MICROS
    ).select(
        "stand",
        least("earlier.flight_id", "later.flight_id").alias("flight_id_a"),
        greatest("earlier.flight_id", "later.flight_id").alias("flight_id_b"),
        (col("overlap") / MICROS_PER_MINUTE).alias("overlap_min"),
        is_planned.alias("planned"),
    )


def latest_milestones(events: DataFrame, flights: DataFrame) -> DataFrame:
    """Return the latest ``(flight_id, event_type, event_time)`` for each flight and milestone."""
    latest = (
        events.filter(all_not_null("event_type", "event_time"))
        .groupBy(*FLIGHT_NATURAL_KEY, "event_type")
        .agg(F.max("event_time").alias("event_time"))
    )
    joined = skew_safe_join(
        with_operating_date(flights), latest, FLIGHT_NATURAL_KEY, "inner"
    )
    return joined.select(*FLIGHT_KEY, "event_type", "event_time")


def handling_progress(milestones: DataFrame) -> DataFrame:
    """Summarise each flight's handling progress, given one row per flight and milestone."""
    latest_event = F.max(struct("event_time", "event_type"))
    return milestones.groupBy(*FLIGHT_KEY).agg(
        count("*").alias("milestones"),
        latest_event["event_type"].alias("last_event_type"),
        latest_event["event_time"].alias("last_event_time"),
        bool_or(col("event_type") == "DOORS_CLOSED").alias("doors_closed"),
    )
