"""Streaming tests covering multiple micro-batches, late and duplicate rows, and crash recovery."""

import os
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from airside.operators import joins
from airside.plans.flights import scd2_history
from airside.plans.flights_sql import FLIGHT_HISTORY
from airside.plans.stability_sql import AIRLINE_SCORECARD
from airside.sources import buckets
from airside.sources.buckets import ROWS_PER_BUCKET_SETTING
from airside.sources.literals import create_literal_df
from airside.sources.mart import Mart
from airside.sources.store import StoredTable
from airside.streaming import (
    baggage,
    baggage_sql,
    flights,
    flights_sql,
    ground,
    ground_sql,
)
from airside.streaming.runner import Pace
from airside.streaming.state import DeduplicationState
from tests.support import (
    assert_same_rows,
    at,
    append_source_file,
    run_sql,
    settings,
    make_source_df,
    collect_sorted_tuples,
    write_sources,
)
from tests.tangled import generate_edge_case_tables

STREAMS = {
    flights.stream_flight_history: (FLIGHT_HISTORY, ["flight_changes"]),
    flights.stream_live_flights: (flights_sql.LIVE_FLIGHTS, ["flight_changes"]),
    flights.stream_airline_scorecard: (AIRLINE_SCORECARD, ["flight_changes"]),
    ground.stream_turnaround_progress: (
        ground_sql.TURNAROUND_PROGRESS,
        ["turnaround_events"],
    ),
    ground.stream_staffing_gap: (
        ground_sql.HOURLY_STAFFING_GAP,
        ["rosters", "flight_task_requirements"],
    ),
    baggage.stream_scan_throughput: (baggage_sql.SCAN_THROUGHPUT, ["baggage_scans"]),
    baggage.stream_transfer_alerts: (baggage_sql.TRANSFER_ALERTS, ["baggage_scans"]),
    baggage.stream_bag_journeys: (baggage_sql.BAG_JOURNEYS, ["baggage_scans"]),
}


@pytest.fixture(autouse=True)
def narrow_buckets(spark):
    with settings(
        spark, {ROWS_PER_BUCKET_SETTING: 12, "spark.sql.shuffle.partitions": 2}
    ):
        yield


def make_transfer_scan(
    bag_tag: str, scan_type: str, time_str: str, flight_id: int = 1
) -> dict:
    return {
        "bag_tag": bag_tag,
        "flight_id": flight_id,
        "scan_type": scan_type,
        "scan_time": at(time_str),
        "is_transfer": True,
    }


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_crash_on_each_table(
    spark, tmp_path, monkeypatch, job
):
    reference_sql, streamed_tables = STREAMS[job]
    tables = generate_edge_case_tables(seed=1)
    source_dir = write_sources(
        tmp_path / "in",
        **{**tables, **{name: tables[name][0::3] for name in streamed_tables}},
    )
    job(spark, source_dir, tmp_path / "mart")

    for name in streamed_tables:
        append_source_file(tmp_path / "in", name, tables[name][1::3])
        append_source_file(tmp_path / "in", name, tables[name][2::3])
    original_replace_partitions = StoredTable.replace_partitions
    written_paths = set()

    def crash_after_first_write(table, *args):
        original_replace_partitions(table, *args)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise ConnectionError("cluster lost")

    monkeypatch.setattr(StoredTable, "replace_partitions", crash_after_first_write)
    for crash_count in count():
        try:
            result_df = job(
                spark, source_dir, tmp_path / "mart", Pace(files_per_batch=1)
            )
            break
        except StreamingQueryException as error:
            assert "cluster lost" in str(error)

    assert crash_count == len(written_paths) > 0
    assert_same_rows(result_df, run_sql(source_dir, reference_sql))


def test_micro_batch_rewrites_only_affected_history_versions(spark, tmp_path):
    def make_change(change_seq: int, flight_id: int, day: int) -> dict:
        return {
            "change_seq": change_seq,
            "flight_id": flight_id,
            "change_ts": at("8:00", days=day),
        }

    changes = [
        make_change(1, 1, day=0),
        make_change(2, 1, day=1),
        make_change(3, 1, day=2),
        make_change(4, 20, day=2),
    ]
    source_dir = write_sources(tmp_path / "in", flight_changes=changes)
    with settings(spark, {ROWS_PER_BUCKET_SETTING: 1}):
        before_df = flights.stream_flight_history(spark, source_dir, tmp_path / "mart")

    append_source_file(tmp_path / "in", "flight_changes", [make_change(5, 1, day=4)])
    with settings(spark, {ROWS_PER_BUCKET_SETTING: 1_000}):
        after_df = flights.stream_flight_history(spark, source_dir, tmp_path / "mart")

    new_files = set(after_df.inputFiles()).difference(before_df.inputFiles())
    assert collect_sorted_tuples(spark.read.parquet(*new_files), "history_id") == [
        (3,),
        (5,),
    ]
    assert_same_rows(after_df, run_sql(source_dir, FLIGHT_HISTORY))


def test_stream_continues_history_built_by_batch_job(spark, tmp_path):
    changes = generate_edge_case_tables(seed=1)["flight_changes"]
    source_dir = write_sources(tmp_path / "in", flight_changes=changes[::2])
    scd2_history(spark, source_dir, tmp_path / "mart")
    append_source_file(tmp_path / "in", "flight_changes", changes[1::2])
    append_source_file(tmp_path / "new", "flight_changes", changes[1::2])

    history_df = flights.stream_flight_history(
        spark, tmp_path / "new", tmp_path / "mart"
    )

    assert_same_rows(history_df, run_sql(source_dir, FLIGHT_HISTORY))


def test_event_time_timeout_raises_alert_and_late_scan_retracts_it(spark, tmp_path):
    def ingest_and_get_alerts(*scans: dict) -> dict[str, str]:
        append_source_file(tmp_path / "in", "baggage_scans", scans)
        alerts_df = baggage.stream_transfer_alerts(
            spark, tmp_path / "in", tmp_path / "mart"
        )
        return dict(collect_sorted_tuples(alerts_df, "bag_tag", "alert"))

    offloads = [
        make_transfer_scan("A", "OFFLOAD", "8:00"),
        make_transfer_scan("B", "OFFLOAD", "8:00"),
    ]
    other_flight_scan = make_transfer_scan("D", "SORT", "9:31", flight_id=99)
    reloads = [
        make_transfer_scan("A", "ONLOAD_TRANS", "9:30"),
        make_transfer_scan("B", "ONLOAD_TRANS", "9:30:01"),
    ]

    assert (
        ingest_and_get_alerts(*offloads, make_transfer_scan("C", "SORT", "9:30")) == {}
    )
    assert ingest_and_get_alerts(other_flight_scan) == {
        "A": "NOT_RELOADED",
        "B": "NOT_RELOADED",
    }
    assert ingest_and_get_alerts(*reloads) == {"B": "LATE"}


def test_transfer_monitor_is_idempotent_on_batch_replay(spark, tmp_path):
    mart = Mart(spark, tmp_path)
    batch_df = make_source_df(
        spark, "baggage_scans", [make_transfer_scan("A", "OFFLOAD", "8:00")]
    )

    def process_batch_and_collect_tables() -> dict[str, list]:
        baggage.TransferMonitor(mart).absorb(batch_df, batch_id=0)
        return {
            name: collect_sorted_tuples(mart.table(name).read())
            for name in mart.table_names()
        }

    assert (
        process_batch_and_collect_tables() == process_batch_and_collect_tables() != {}
    )


def test_late_scan_merges_two_journeys(spark, tmp_path):
    def ingest_and_get_journeys(*scan_times: str) -> list[tuple]:
        append_source_file(
            tmp_path / "in",
            "baggage_scans",
            [make_transfer_scan("A", "SORT", time_str) for time_str in scan_times],
        )
        return collect_sorted_tuples(
            baggage.stream_bag_journeys(spark, tmp_path / "in", tmp_path / "mart").drop(
                "bag_tag"
            )
        )

    assert ingest_and_get_journeys("1:00", "13:00") == [
        (at("1:00"), at("1:00"), 1),
        (at("13:00"), at("13:00"), 1),
    ]
    assert ingest_and_get_journeys("7:00", "1:00", "19:00:01") == [
        (at("1:00"), at("13:00"), 3),
        (at("19:00:01"), at("19:00:01"), 1),
    ]


@pytest.mark.parametrize(
    "broadcast_limit", [0, 100], ids=["large batches", "small batches"]
)
def test_deduplicates_across_batches_and_compaction(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(buckets, "MAX_FOLDERS_PER_BUCKET", 2)

    def make_batch_df(*tags: str | None):
        rows = [(tag, at("8:00")) for tag in tags]
        return create_literal_df(spark, rows, "tag string, time timestamp_ntz")

    mart = Mart(spark, tmp_path)
    dedup_state = DeduplicationState(mart, "seen", make_batch_df().schema, "time")

    def deduplicate_tags(batch_id: int, *tags: str | None) -> list:
        return [
            tag
            for tag, _ in collect_sorted_tuples(
                dedup_state.first_seen_in(make_batch_df(*tags), batch_id)
            )
        ]

    assert deduplicate_tags(0, "A", "A", None) == ["A", None]
    assert deduplicate_tags(1, None, "B") == deduplicate_tags(1, None, "B") == ["B"]
    assert deduplicate_tags(2, "A", "C") == ["C"]
    assert list(mart.table("seen").partitions().values()) == [1]
    assert deduplicate_tags(3, "A", "B", "C") == []


def test_new_file_with_old_modification_time_is_ingested(spark, tmp_path):
    append_source_file(
        tmp_path / "in", "baggage_scans", [make_transfer_scan("A", "SORT", "8:00")]
    )
    baggage.stream_scan_throughput(spark, tmp_path / "in", tmp_path / "mart")

    append_source_file(
        tmp_path / "in", "baggage_scans", [make_transfer_scan("B", "SORT", "8:01")]
    )
    backdated_file = max((tmp_path / "in").glob("*/*.parquet"))
    one_year_ago = backdated_file.stat().st_mtime - 365 * 24 * 3600
    os.utime(backdated_file, (one_year_ago, one_year_ago))
    counts_df = baggage.stream_scan_throughput(
        spark, tmp_path / "in", tmp_path / "mart"
    )

    assert collect_sorted_tuples(counts_df, "scans") == [(2,)]


@pytest.mark.parametrize("first", ["rosters", "flight_task_requirements"])
def test_tasks_and_shifts_can_arrive_in_either_order(spark, tmp_path, first):
    tables = generate_edge_case_tables(seed=1)
    (second,) = {"rosters", "flight_task_requirements"} - {first}
    source_dir = write_sources(tmp_path / "in", **{first: tables[first]})
    partial_gaps_df = ground.stream_staffing_gap(spark, source_dir, tmp_path / "mart")
    assert_same_rows(
        partial_gaps_df, run_sql(source_dir, ground_sql.HOURLY_STAFFING_GAP)
    )

    append_source_file(tmp_path / "in", second, tables[second])
    gaps_df = ground.stream_staffing_gap(spark, source_dir, tmp_path / "mart")
    assert_same_rows(gaps_df, run_sql(source_dir, ground_sql.HOURLY_STAFFING_GAP))


def test_turnaround_progress_tolerates_sentinel_dates(spark, tmp_path):
    dock_event = {
        "flight_number": "AB1",
        "event_type": "DOCK_ON",
        "event_time": at("8:00"),
    }
    op_dates = (date.min, at("8:00").date(), date.max)
    source_dir = write_sources(
        tmp_path,
        flights=[{"flight_id": 1, "flight_number": "AB1", "sta": at("23:59")}],
        turnaround_events=[{**dock_event, "op_date": op_date} for op_date in op_dates],
    )
    progress_df = ground.stream_turnaround_progress(spark, source_dir)
    assert collect_sorted_tuples(progress_df, "flight_id", "milestones") == [(1, 1)]
