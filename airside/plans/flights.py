"""Batch jobs for live flight state and SCD Type 2 flight history."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by

from airside.analytics import flights
from airside.analytics.flights import FLIGHT_KEY
from airside.functions.times import timestamp_literal
from airside.operators.history import (
    KEPT,
    count_history_violations,
    classify_merge_actions,
)
from airside.operators.loading import conform_to_schema
from airside.plans.stored_history import StoredHistory
from airside.sources.literals import create_literal_df
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.tables import FLIGHT_HISTORY, FLIGHTS_LIVE


def flight_live_state(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Seed the live flight table from the schedule, adding the run timestamp.

    Flights missing a date, number, airline or route are quarantined with a rejection reason.
    """
    live_df, rejected_df = flights.seed_live_flights(
        Sources(spark, source_dir).read("flights")
    )
    Mart(spark, target_dir).rejected(FLIGHTS_LIVE.name).replace(rejected_df)
    return conform_to_schema(live_df, FLIGHTS_LIVE)


def apply_flight_updates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each flight's ETD and status initially and after each delay message."""
    live_df = flights.initial_state(Sources(spark, source_dir).read("flights"))
    return flights.apply_listed_updates(live_df).select(
        *FLIGHT_KEY,
        "version_no",
        "flight_number",
        "etd",
        "status_code",
        "change_ts",
        "changed_by",
    )


def scd2_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the full SCD2 history of every flight, optimized for lookups by flight and time."""
    changes_df = Sources(spark, source_dir).read("flight_changes")
    return StoredHistory(Mart(spark, target_dir)).rebuild(changes_df)


def scd2_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    received_since: datetime = datetime(2026, 4, 6),
) -> DataFrame:
    """Merge changes received at or after ``received_since`` into the stored history.

    If no history exists, it is first built from the changes received before that time. Returns the
    merged history with a ``merge_action`` for each version.
    """
    history = StoredHistory(Mart(spark, target_dir))
    changes_df = Sources(spark, source_dir).read("flight_changes")
    is_new = col("received_ts") >= timestamp_literal(received_since)
    if not history.exists():
        history.rebuild(changes_df.filter(~is_new))

    affected_buckets, before_df = history.merge(changes_df.filter(is_new))
    unaffected_df = history.read(history.buckets().difference(affected_buckets))
    return classify_merge_actions(
        before_df, history.read(affected_buckets), FLIGHT_KEY
    ).unionByName(unaffected_df.withColumn("merge_action", lit(KEPT)))


def get_or_build_history(mart: Mart, sources: Sources) -> DataFrame:
    """Return the mart's flight history, building it from the change feed if it does not exist."""
    history = StoredHistory(mart)
    return (
        history.read()
        if history.exists()
        else history.rebuild(sources.read("flight_changes"))
    )


def flight_versions(
    spark: SparkSession, target_dir: str, flight_ids: Sequence[int]
) -> DataFrame:
    """Return all stored versions of the given flights in order, using file pruning."""
    history = StoredHistory(Mart(spark, target_dir))
    if not history.exists():
        raise FileNotFoundError(f"No history has been stored in {target_dir}")
    keys_df = create_literal_df(
        spark, ([flight_id] for flight_id in flight_ids), "flight_id bigint"
    )
    # The literal filter is pushed down so Parquet can also skip row groups in the selected files.
    versions_df = history.versions_of(keys_df).filter(
        col("flight_id").isin(list(flight_ids))
    )
    return versions_df.orderBy(*FLIGHT_HISTORY.layout.sort_by)


def lookup_flight_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the history, then look up the flights with the first and last change in the feed."""
    mart = Mart(spark, target_dir)
    changes_df = Sources(spark, source_dir).read("flight_changes")
    StoredHistory(mart).rebuild(changes_df)
    flight_ids = changes_df.agg(
        *(fn("flight_id", "change_seq") for fn in (min_by, max_by))
    ).first()
    return flight_versions(
        spark, mart.root, [id_ for id_ in flight_ids if id_ is not None]
    )


def audit_flight_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Check the stored history for gaps or overlaps left by merges and streaming updates."""
    history_df = get_or_build_history(
        Mart(spark, target_dir), Sources(spark, source_dir)
    )
    return count_history_violations(history_df, FLIGHT_KEY)


def classify_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the audit trail: each distinct change with its timestamp, author and single reason."""
    history_df = flights.flight_history(
        Sources(spark, source_dir).read("flight_changes")
    )
    return history_df.selectExpr(
        "history_id AS change_seq",
        *FLIGHT_KEY,
        "valid_from AS change_ts",
        "changed_by",
        "change_reason",
    )


def change_reason_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count changes per day, author and change reason."""
    history_df = flights.flight_history(
        Sources(spark, source_dir).read("flight_changes")
    )
    return flights.change_reason_summary(history_df)


def history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each ground task to its flight's state as of the task's scheduled start time."""
    sources = Sources(spark, source_dir)
    tasks_df = sources.read("flight_task_requirements").select(
        "req_id", *FLIGHT_KEY, "start_time"
    )
    changes_df = sources.read("flight_changes")
    return flights.join_state_as_of(
        tasks_df, "start_time", changes_df, "etd", "status_code", "gate"
    )


def open_flights_board(
    spark: SparkSession, source_dir: str, at: datetime = datetime(2026, 3, 23, 8)
) -> DataFrame:
    """Return a snapshot of the flights that were neither departed nor cancelled as of ``at``."""
    return flights.open_flights_board(
        Sources(spark, source_dir).read("flight_changes"), at
    )


def etd_net_shift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the net change between each flight's first and last ETD."""
    return flights.etd_net_shift(Sources(spark, source_dir).read("flight_changes"))


def etd_estimate_error(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each airline's ETD error at lead times of 30 minutes to 6 hours before departure."""
    return flights.etd_estimate_error(Sources(spark, source_dir).read("flight_changes"))


def time_in_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the time flights spend in each status (delayed, boarding, etc.) per airline."""
    history_df = flights.flight_history(
        Sources(spark, source_dir).read("flight_changes")
    )
    return flights.time_in_status(history_df)


def feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute change feed latency and the number of out-of-order changes per author."""
    return flights.feed_latency(Sources(spark, source_dir).read("flight_changes"))
