"""Streaming jobs that apply the change feed to flight history, live flights and stability scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airside.analytics import stability
from airside.analytics.flights import FLIGHT_KEY
from airside.operators.rows import keep_last_per_key
from airside.plans.stored_history import StoredHistory
from airside.sources.buckets import BucketedTable, position_by_flight
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.tables import ESTIMATE_HISTORY, FLIGHT_STABILITY, FLIGHTS_LIVE
from airside.streaming.runner import Pace, run_stream


def stream_flight_history(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Merge the change feed into the versioned flight history.

    A late-arriving change is inserted in event-time order and corrects the adjacent versions; a
    duplicate is a no-op. The stream can therefore also take over a history built by a batch job.
    """
    mart = Mart(spark, target_dir)
    history = StoredHistory(mart)
    change_feed = Sources(spark, source_dir).stream(
        "flight_changes", pace.files_per_batch
    )
    run_stream(
        change_feed,
        mart,
        "flight_history",
        lambda changes, _: history.merge(changes),
        pace,
    )
    return history.read()


def stream_live_flights(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the latest state of each flight. An older change never overwrites a newer one."""
    mart = Mart(spark, target_dir)
    updates = (
        Sources(spark, source_dir)
        .stream("flight_changes", pace.files_per_batch)
        .withColumnRenamed("change_ts", "last_update_ts")
        .select(
            *FLIGHT_KEY,
            "change_seq",
            *(c for c in FLIGHTS_LIVE.columns if c not in FLIGHT_KEY)
        )
    )
    live_flights = BucketedTable(
        mart, "current_flights", updates.schema, position_by_flight(), FLIGHT_KEY
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        buckets = live_flights.buckets_of(batch)
        candidates = live_flights.read(buckets).unionByName(batch)
        live_flights.rewrite(
            buckets,
            keep_last_per_key(candidates, FLIGHT_KEY, ["last_update_ts", "change_seq"]),
        )

    run_stream(updates, mart, "live_flights", process_batch, pace)
    return live_flights.read()


def stream_airline_scorecard(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the stability fact table and publish the airline scorecard after each batch.

    The scorecard is built from stored partial aggregates per airline and bucket, so a batch rarely
    reads a bucket that it does not modify.
    """
    mart = Mart(spark, target_dir)
    history = StoredHistory(mart, ESTIMATE_HISTORY, stability.ESTIMATE_REASONS)
    fact = BucketedTable(
        mart, "current_flight_stability", FLIGHT_STABILITY.ddl, position_by_flight()
    )
    totals = mart.table("current_airline_totals")
    scorecard = mart.table("current_airline_scorecard")

    def process_batch(changes: DataFrame, _: int) -> None:
        history.merge(changes)
        changed_keys = changes.select(*FLIGHT_KEY).distinct()
        rescored = stability.flight_stability(history.versions_of(changed_keys))
        buckets = fact.buckets_of(changed_keys)
        unchanged = fact.read(buckets).join(changed_keys, list(FLIGHT_KEY), "left_anti")
        buckets = fact.rewrite(buckets, unchanged.unionByName(rescored))

        # A split moves rows between buckets, so any boundary change invalidates the stored sums.
        boundaries = fact.notes()["borders"]
        can_reuse_totals = totals.version().notes.get("borders") == boundaries
        fact_df = fact.with_bucket(fact.read(buckets if can_reuse_totals else None))
        partial_sums = stability.airline_totals(fact_df, col("bucket"))
        if can_reuse_totals:
            partial_sums = partial_sums.unionByName(
                totals.read().filter(~col("bucket").isin(buckets))
            )
        partial_sums = totals.replace(partial_sums, notes={"borders": boundaries})
        scorecard.replace(stability.scorecard_from_totals(partial_sums))

    change_feed = Sources(spark, source_dir).stream(
        "flight_changes", pace.files_per_batch
    )
    run_stream(
        change_feed.select(*stability.ESTIMATE_COLUMNS),
        mart,
        "airline_scorecard",
        process_batch,
        pace,
    )
    return (
        scorecard.read()
        if scorecard.exists()
        else stability.airline_scorecard(fact.read())
    )
