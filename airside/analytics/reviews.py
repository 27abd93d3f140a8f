"""Summary views that combine schedule, ground handling, baggage and staffing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, max_by, struct, when

from airside.analytics.baggage import incident_count, scanned_bags
from airside.analytics.flights import (
    FLIGHT_KEY,
    FLIGHT_NATURAL_KEY,
    with_operating_date,
)
from airside.analytics.turnaround import turnaround_minutes
from airside.functions.columns import zero_if_null, all_not_null
from airside.functions.times import operating_date, week_start
from airside.operators.history import CHANGE_ORDER_COLUMNS
from airside.operators.joins import skew_safe_join


def flight_operations_summary(
    flights: DataFrame,
    changes: DataFrame,
    events: DataFrame,
    scans: DataFrame,
    requirements: DataFrame,
) -> DataFrame:
    """Build one wide row per flight, aggregating each source to flight grain before joining."""
    versions = (
        changes.select(*FLIGHT_KEY, *CHANGE_ORDER_COLUMNS, "status_code")
        .distinct()
        .groupBy(*FLIGHT_KEY)
        .agg(
            count("*").alias("versions"),
            max_by("status_code", struct(*CHANGE_ORDER_COLUMNS)).alias("last_status"),
        )
    )
    staff = requirements.groupBy(*FLIGHT_KEY).agg(
        F.sum("required_staff").alias("required_staff")
    )
    milestones = events.groupBy(*FLIGHT_NATURAL_KEY).agg(
        count_distinct("event_type").alias("milestones")
    )

    summary = with_operating_date(flights).select(
        *FLIGHT_KEY,
        *FLIGHT_NATURAL_KEY,
        turnaround_minutes().alias("turnaround_min"),
        incident_count().alias("incidents"),
    )
    summary = skew_safe_join(summary, milestones, FLIGHT_NATURAL_KEY)
    for flight_metrics in (versions, scanned_bags(scans), staff):
        summary = summary.join(flight_metrics, list(FLIGHT_KEY), "left")
    return summary.select(
        *FLIGHT_KEY,
        "flight_number",
        "turnaround_min",
        zero_if_null("versions").alias("versions"),
        "last_status",
        *(
            zero_if_null(name).alias(name)
            for name in ("scanned_bags", "required_staff", "milestones")
        ),
        "incidents",
    )


def airline_weekly_review(flights: DataFrame, stability_fact: DataFrame) -> DataFrame:
    """Compute mean stability score, mean turnaround and bag incident rate per airline and week."""
    has_bags = col("total_bags") > 0
    flight_metrics = flights.select(
        *FLIGHT_KEY,
        "airline_code",
        week_start(operating_date()).alias("week_start"),
        turnaround_minutes().alias("turnaround_min"),
        when(has_bags, col("total_bags")).alias("bags"),
        when(has_bags, incident_count()).alias("incidents"),
    )
    return (
        flight_metrics.filter(all_not_null("airline_code", "week_start"))
        .join(
            stability_fact.select(*FLIGHT_KEY, "stability_score"),
            list(FLIGHT_KEY),
            "left",
        )
        .groupBy("airline_code", "week_start")
        .agg(
            count("*").alias("flights"),
            avg("stability_score").alias("avg_stability_score"),
            avg("turnaround_min").alias("avg_turnaround_min"),
            (F.sum("incidents") * 1000 / F.sum("bags")).alias(
                "incidents_per_1000_bags"
            ),
        )
    )
