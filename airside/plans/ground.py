"""Jobs for turnaround, punctuality and stand metrics, plus cross-domain operations reports."""

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import reviews, turnaround
from airside.plans.stability import compute_scores_from_feed
from airside.sources.raw import Sources


def turnaround_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return minutes from actual arrival to actual departure per airline, fastest first."""
    return turnaround.turnaround_stats(Sources(spark, source_dir).read("flights"))


def turnaround_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate quantiles for each airline's typical and worst-case turnaround time."""
    return turnaround.turnaround_quantiles(Sources(spark, source_dir).read("flights"))


def turnaround_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duration of each ground handling phase per flight."""
    return turnaround.turnaround_timeline(
        Sources(spark, source_dir).read("turnaround_events")
    )


def turnaround_phases_by_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare handling phase durations between late and on-time departures, per airline."""
    sources = Sources(spark, source_dir)
    return turnaround.phases_by_punctuality(
        sources.read("flights"), sources.read("turnaround_events")
    )


def departure_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up on-time departures by terminal, airline and day, with subtotals and a grand total."""
    return turnaround.departure_punctuality(Sources(spark, source_dir).read("flights"))


def stand_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return pairs of flights whose recorded times on the same stand overlap."""
    return turnaround.stand_conflicts(Sources(spark, source_dir).read("flights"))


def flight_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize changes, milestones, bags, incidents and required staff in one row per flight."""
    sources = Sources(spark, source_dir)
    return reviews.flight_operations_summary(
        sources.read("flights"),
        sources.read("flight_changes"),
        sources.read("turnaround_events"),
        sources.read("baggage_scans"),
        sources.read("flight_task_requirements"),
    )


def airline_weekly_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate schedule stability, turnaround time and bag incidents by airline and week."""
    sources = Sources(spark, source_dir)
    return reviews.airline_weekly_review(
        sources.read("flights"), compute_scores_from_feed(sources)
    )
