"""Streaming jobs that maintain reader throughput, transfer alerts and bag journeys from scans."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from airside.analytics import bag_flow, baggage
from airside.analytics.baggage import BAG_KEY
from airside.functions.columns import all_not_null
from airside.functions.times import timestamp_literal
from airside.operators.joins import skew_safe_join
from airside.operators.rows import sum_per_key, union_all
from airside.sources.buckets import BucketedTable, position_by_flight, position_by_time
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.streaming.runner import Pace, run_stream
from airside.streaming.state import DeduplicationState, is_batch_committed

MAX_TRANSFER_TIME = timedelta(minutes=90)

TRANSFER_SCAN_SCHEMA = (
    "flight_id bigint, bag_tag string, scan_time timestamp_ntz, is_reload boolean"
)
WATCHLIST_SCHEMA = (
    "flight_id bigint, bag_tag string, offload_time timestamp_ntz, reload_time timestamp_ntz, "
    "alert string"
)


def _read_timestamped_scans(
    spark: SparkSession, source_dir: str, pace: Pace
) -> DataFrame:
    scans = Sources(spark, source_dir).stream("baggage_scans", pace.files_per_batch)
    return scans.filter(all_not_null("scan_time"))


def stream_scan_throughput(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain scan counts per reader and 15-minute window. Redelivered rows are deduplicated."""
    mart = Mart(spark, target_dir)
    key = ["window_start", "location"]
    scans = _read_timestamped_scans(spark, source_dir, pace)
    dedup_state = DeduplicationState(
        mart, "scans_seen_for_throughput", scans.schema, "scan_time"
    )
    schema = bag_flow.scan_throughput(scans).schema
    counts = BucketedTable(
        mart, "current_scan_throughput", schema, position_by_time("window_start"), key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(counts, batch_id):
            return
        batch_counts = bag_flow.scan_throughput(
            dedup_state.first_seen_in(batch, batch_id)
        )
        buckets = counts.buckets_of(batch_counts)
        totals = sum_per_key(counts.read(buckets).unionByName(batch_counts), key)
        counts.rewrite(buckets, totals, batch_id=batch_id)

    run_stream(scans, mart, "scan_throughput", process_batch, pace)
    return counts.read()


class TransferMonitor:
    """Tracks transfer bags that missed their reload deadline or are still awaiting a reload.

    Deadlines are checked against event time (the latest transfer scan), so replaying old scans
    raises the alerts that were due at the time. A bag whose deadline has not yet passed is on the
    watchlist with a null ``alert``.
    """

    def __init__(self, mart: Mart, max_transfer_time: timedelta = MAX_TRANSFER_TIME):
        self._limit = lit(max_transfer_time)
        by_bag = position_by_flight("bag_tag")
        by_offload = position_by_time("offload_time")
        self._moves = BucketedTable(
            mart, "current_transfer_moves", TRANSFER_SCAN_SCHEMA, by_bag
        )
        self._watchlist = BucketedTable(
            mart, "current_transfer_watchlist", WATCHLIST_SCHEMA, by_offload, ["alert"]
        )

    def alerts(self) -> DataFrame:
        """Return the bags with a LATE or NOT_RELOADED alert."""
        return self._watchlist.read().filter(all_not_null("alert"))

    def absorb(self, scans: DataFrame, batch_id: int) -> None:
        """Process a batch of transfer scans idempotently. Late data can retract an alert."""
        if is_batch_committed(self._watchlist, batch_id):
            return
        max_scan_time = scans.agg(F.max("scan_time")).first()[0]
        previous_time = datetime.fromisoformat(
            self._watchlist.notes().get("clock", str(max_scan_time))
        )
        current_time = max(previous_time, max_scan_time)

        new_scans = baggage.transfer_scans(scans)
        scan_buckets = self._moves.buckets_of(new_scans)
        if not is_batch_committed(self._moves, batch_id):
            scan_buckets = self._moves.append(
                scan_buckets, new_scans, batch_id=batch_id
            )

        stored_scans = self._moves.read(scan_buckets)
        buckets = {0}
        unchanged_dfs = []
        if self._watchlist.exists():
            changed_bags = new_scans.select(*BAG_KEY).distinct()
            stored_scans = skew_safe_join(
                stored_scans, changed_bags, BAG_KEY, "left_semi"
            )
            # A bag's row is bucketed by one of its offload times, both before and after this batch.
            offloads = stored_scans.filter(~col("is_reload")).selectExpr(
                "scan_time AS offload_time"
            )
            expiry_bounds = (
                position_by_time(timestamp_literal(time) - self._limit)
                for time in (previous_time, current_time)
            )
            buckets = {
                *self._watchlist.buckets_of(offloads),
                *self._watchlist.buckets_between(
                    scans.sparkSession.range(1), *expiry_bounds
                ),
            }
            unchanged_dfs = [
                self._watchlist.read(buckets).join(
                    changed_bags, list(BAG_KEY), "left_anti"
                )
            ]

        deadline = col("offload_time") + self._limit
        watchlist_df = union_all(
            [baggage.transfer_dwell(stored_scans), *unchanged_dfs]
        ).filter(isnull("reload_time") | (col("reload_time") > deadline))
        is_overdue = timestamp_literal(current_time) > deadline
        alert = when(all_not_null("reload_time"), "LATE").when(
            is_overdue, "NOT_RELOADED"
        )
        watchlist_df = watchlist_df.withColumn("alert", alert)
        self._watchlist.rewrite(
            buckets, watchlist_df, clock=str(current_time), batch_id=batch_id
        )


def stream_transfer_alerts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain alerts for transfer bags that were not reloaded within 90 minutes of offload."""
    mart = Mart(spark, target_dir)
    monitor = TransferMonitor(mart)
    transfers = (
        _read_timestamped_scans(spark, source_dir, pace)
        .filter("is_transfer")
        .drop("location")
    )
    run_stream(transfers, mart, "transfer_alerts", monitor.absorb, pace)
    return monitor.alerts()


def stream_bag_journeys(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Sessionize each reused tag's scans into journeys, splitting at gaps of more than six hours.

    A late-arriving scan can merge two stored journeys into one.
    """
    mart = Mart(spark, target_dir)
    scans = _read_timestamped_scans(spark, source_dir, pace).filter(
        all_not_null("bag_tag")
    )
    dedup_state = DeduplicationState(
        mart, "scans_seen_for_journeys", scans.schema, "scan_time"
    )
    schema = bag_flow.scans_to_journeys(scans).schema
    journeys = BucketedTable(
        mart, "current_bag_journeys", schema, position_by_time("last_scan")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(journeys, batch_id):
            return
        partial_journeys = bag_flow.scans_to_journeys(
            dedup_state.first_seen_in(batch, batch_id)
        )
        _merge_journeys(journeys, partial_journeys, batch_id)

    run_stream(scans, mart, "bag_journeys", process_batch, pace)
    return journeys.read()


def _merge_journeys(
    journeys: BucketedTable, partial_journeys: DataFrame, batch_id: int
) -> None:
    """Merge new partial journeys with stored journeys of the same tag within the maximum gap."""
    max_gap = lit(bag_flow.MAX_JOURNEY_GAP)
    tag_ranges = partial_journeys.groupBy("bag_tag").agg(
        (F.min("first_scan") - max_gap).alias("since"),
        (F.max("last_scan") + max_gap).alias("until"),
    )
    overlaps_range = expr("(last_scan >= since AND first_scan <= until) IS TRUE")

    def read_with_ranges(buckets: list[int]) -> DataFrame:
        return skew_safe_join(journeys.read(buckets), tag_ranges, ["bag_tag"])

    recent_buckets = journeys.buckets_between(
        tag_ranges,
        position_by_time("since"),
        position_by_time(timestamp_literal(datetime.max)),
    )
    partial_journeys = (
        read_with_ranges(recent_buckets)
        .filter(overlaps_range)
        .select(*partial_journeys.columns)
        .unionByName(partial_journeys)
    )
    buckets = journeys.buckets_of(partial_journeys)
    unchanged = (
        read_with_ranges(buckets)
        .filter(~overlaps_range)
        .select(*partial_journeys.columns)
    )
    journeys.rewrite(
        buckets,
        unchanged.unionByName(bag_flow.merge_journeys(partial_journeys)),
        batch_id=batch_id,
    )
