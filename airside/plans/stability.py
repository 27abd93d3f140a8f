"""Jobs that score the stability of estimated departure times (ETDs)."""

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import stability
from airside.operators.quality import (
    find_duplicate_keys,
    count_nulls,
    assert_no_violations,
)
from airside.plans.flights import get_or_build_history
from airside.plans.live import LiveFlights
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import materialize
from airside.sources.spec import TableSpec
from airside.sources.tables import FLIGHT_STABILITY, LIVE_STABILITY

AIRLINE_SCORECARD = "airline_scorecard"
LIVE_SCORECARD = "live_airline_scorecard"


def compute_scores_from_feed(sources: Sources) -> DataFrame:
    """Compute stability scores directly from the change feed, without writing any tables."""
    return stability.flight_stability(
        stability.estimate_history(sources.read("flight_changes"))
    )


def refresh_fact(
    mart: Mart,
    fact: DataFrame,
    spec: TableSpec = FLIGHT_STABILITY,
    report_name: str = "repeated_flight_names",
) -> DataFrame:
    """Overwrite the fact table, or raise if the new data has nulls in a required column.

    Flights with the same date and flight number are reported as duplicates but not deduplicated.
    """

    def validate(written_df: DataFrame) -> None:
        null_counts = count_nulls(written_df, spec.required_columns).filter(
            "violations > 0"
        )
        assert_no_violations(null_counts, "The stability fact lacks required values")
        mart.warn_of(report_name, find_duplicate_keys(written_df, spec.natural_key))

    return mart.table(spec).replace(fact, check=validate)


def etd_change_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of ETD changes and the ETD range for each flight."""
    history = stability.estimate_history(
        Sources(spark, source_dir).read("flight_changes")
    )
    return stability.etd_change_metrics(history).drop("flight_number")


def flight_stability(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the stability fact table (one score per flight) from the change feed."""
    return refresh_fact(
        Mart(spark, target_dir), compute_scores_from_feed(Sources(spark, source_dir))
    )


def rescore_stored_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    points_per_change: float = stability.ScoreWeights.per_change,
    points_per_minute: float = stability.ScoreWeights.per_minute,
) -> DataFrame:
    """Refresh the fact table from the stored history, after a merge or with different weights."""
    mart = Mart(spark, target_dir)
    history = get_or_build_history(mart, Sources(spark, source_dir))
    weights = stability.ScoreWeights(
        per_change=points_per_change, per_minute=points_per_minute
    )
    return refresh_fact(mart, stability.flight_stability(history, weights))


def airline_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ETD stability metrics per airline, least stable first."""
    return stability.airline_scorecard(
        compute_scores_from_feed(Sources(spark, source_dir))
    )


def flight_stability_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all flights from least to most stable."""
    return stability.stability_ranking(
        materialize(compute_scores_from_feed(Sources(spark, source_dir)))
    )


def least_stable_flights_daily(
    spark: SparkSession, source_dir: str, per_day: int = 5
) -> DataFrame:
    """Return the ``per_day`` least stable flights of each day, for the operations review."""
    return stability.least_stable_daily(
        compute_scores_from_feed(Sources(spark, source_dir)), per_day
    )


def airline_stability_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each airline's daily stability score and its seven-day moving average."""
    return stability.airline_trend(compute_scores_from_feed(Sources(spark, source_dir)))


def build_flight_stability_mart(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Run the end-to-end scoring pipeline on the schedule and the airlines' delay messages.

    Writes the history, the live table with all messages applied, the fact table and the airline
    scorecard, and returns the fact table. All four have "live" in their names, so the tables built
    from the change feed are not affected.
    """
    return score_live_flights(
        Mart(spark, target_dir), Sources(spark, source_dir).read("flights")
    )


def score_live_flights(mart: Mart, schedule: DataFrame) -> DataFrame:
    """Rebuild all live tables from a schedule and its ``updates``, and return the fact table."""
    live_flights = LiveFlights(mart)
    live_flights.seed(schedule, with_listed_updates=True)
    scores = stability.flight_stability(live_flights.history.read())
    fact = refresh_fact(mart, scores, LIVE_STABILITY, "repeated_live_flight_names")
    mart.table(LIVE_SCORECARD).replace(stability.airline_scorecard(fact))
    return fact
