"""Streaming jobs that maintain turnaround progress and staffing gaps from milestones, tasks and shifts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from airside.analytics import turnaround
from airside.analytics.flights import FLIGHT_KEY, filter_scheduled_between
from airside.functions.columns import all_not_null
from airside.functions.times import hour_slot
from airside.operators.joins import skew_safe_join
from airside.operators.rows import sum_per_key, union_all
from airside.sources.buckets import BucketedTable, position_by_flight, position_by_time
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import cached
from airside.streaming.runner import Pace, run_stream
from airside.streaming.state import DeduplicationState, is_batch_committed

MILESTONE_SCHEMA = "flight_id bigint, event_type string, event_time timestamp_ntz"
GAP_SCHEMA = (
    "hour_slot timestamp_ntz, role string, tasks bigint, total_required_staff bigint, "
    "available_staff bigint, staffing_gap bigint"
)


def stream_turnaround_progress(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of each flight's ground handling progress."""
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)
    milestones = BucketedTable(
        mart, "current_milestones", MILESTONE_SCHEMA, position_by_flight(), FLIGHT_KEY
    )
    progress_schema = turnaround.handling_progress(milestones.read([])).schema
    turnarounds = BucketedTable(
        mart, "current_turnarounds", progress_schema, position_by_flight(), FLIGHT_KEY
    )

    def process_batch(events: DataFrame, _: int) -> None:
        min_date, max_date = events.agg(F.min("op_date"), F.max("op_date")).first()
        flights = filter_scheduled_between(sources.read("flights"), min_date, max_date)
        with cached(turnaround.latest_milestones(events, flights)) as updates:
            buckets = milestones.buckets_of(updates)
            grouped = (
                milestones.read(buckets)
                .unionByName(updates)
                .groupBy(*FLIGHT_KEY, "event_type")
            )
            latest = grouped.agg(F.max("event_time").alias("event_time"))
            stored = milestones.read(milestones.rewrite(buckets, latest))

            progress = turnaround.handling_progress(
                skew_safe_join(stored, updates, FLIGHT_KEY, "left_semi")
            )
            buckets = turnarounds.buckets_of(updates)
            unchanged = skew_safe_join(
                turnarounds.read(buckets), updates, FLIGHT_KEY, "left_anti"
            )
            turnarounds.rewrite(buckets, unchanged.unionByName(progress))

    events = sources.stream("turnaround_events", pace.files_per_batch).drop(
        "workgroup", "source"
    )
    run_stream(
        events.filter(all_not_null("op_date")),
        mart,
        "turnaround_progress",
        process_batch,
        pace,
    )
    return turnarounds.read()


def stream_staffing_gap(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the hourly staffing gap as tasks and shifts arrive, in either order.

    Both streams are aggregated into one stored row per hour and role. Hours that have shifts but no
    tasks yet are also stored, with ``tasks`` set to 0, and are filtered out of the result.
    """
    sources = Sources(spark, source_dir)
    mart = Mart(spark, target_dir)
    key = ["hour_slot", "role"]
    tasks = sources.stream("flight_task_requirements", pace.files_per_batch).select(
        hour_slot("start_time").alias("hour_slot"), "role", "req_id", "required_staff"
    )
    shifts = (
        sources.stream("rosters", pace.files_per_batch)
        .filter(all_not_null("shift_start", "role", "staff_id"))
        .select(hour_slot("shift_start").alias("hour_slot"), "role", "staff_id")
    )
    dedup_state = DeduplicationState(
        mart, "shift_starts_seen", shifts.schema, "hour_slot"
    )
    gaps = BucketedTable(
        mart, "current_staffing_gap", GAP_SCHEMA, position_by_time("hour_slot"), key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if is_batch_committed(gaps, batch_id):
            return
        shift_starts = batch.filter(all_not_null("staff_id")).select(*shifts.columns)
        batch_totals = (
            union_all(
                [
                    batch.filter(all_not_null("req_id")),
                    dedup_state.first_seen_in(shift_starts, batch_id),
                ]
            )
            .groupBy(*key)
            .agg(
                count("req_id").alias("tasks"),
                F.sum("required_staff").alias("total_required_staff"),
                count("staff_id").alias("available_staff"),
            )
        )
        buckets = gaps.buckets_of(batch)
        totals = sum_per_key(
            gaps.read(buckets).drop("staffing_gap").unionByName(batch_totals), key
        )
        gap = col("available_staff") - col("total_required_staff")
        gaps.rewrite(buckets, totals.withColumn("staffing_gap", gap), batch_id=batch_id)

    run_stream(union_all([tasks, shifts]), mart, "staffing_gap", process_batch, pace)
    return gaps.read().filter("tasks > 0").drop("tasks")
