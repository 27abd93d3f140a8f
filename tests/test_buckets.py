"""Tests that bucketing limits I/O for lookups and small batches under the default settings."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from airside.plans.flights import flight_versions
from airside.plans.stored_history import StoredHistory
from airside.sources.buckets import BucketedTable, position
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.store import StoredTable
from airside.streaming import baggage, flights
from tests.support import (
    assert_same_rows,
    get_data_dir,
    append_source_file,
    run_sql,
    collect_sorted_tuples,
    write_sources,
)
from tests.test_streams import STREAMS


def rows_in(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def test_dense_and_sparse_ids_have_same_bucket_count_and_lookups_prune_files(
    spark, supplied, tmp_path
):
    changes_df = Sources(spark, supplied).read("flight_changes")
    bucket_counts = set()
    for stride in (1, 1_000_003):
        history = StoredHistory(Mart(spark, tmp_path / str(stride)))
        stored_df = history.rebuild(
            changes_df.withColumn("flight_id", col("flight_id") * stride)
        )
        bucket_counts.add(len(history.buckets()))

        versions_df = flight_versions(spark, tmp_path / str(stride), [300 * stride] * 2)

        actual_order = [
            (row.valid_from, row.history_id) for row in versions_df.collect()
        ]
        expected_df = stored_df.filter(col("flight_id") == 300 * stride)
        assert (
            actual_order
            == collect_sorted_tuples(expected_df, "valid_from", "history_id")
            != []
        )
        assert rows_in(versions_df.inputFiles()) < stored_df.count() / 5
    assert len(bucket_counts) == 1


def test_appends_split_buckets_without_losing_rows(spark, tmp_path):
    table = BucketedTable(Mart(spark, tmp_path), "numbers", "id bigint", position("id"))
    for start in range(0, 12_000, 3_000):
        batch_df = spark.range(start, start + 3_000)
        batch_buckets = table.append(table.buckets_of(batch_df), batch_df, last=start)
        assert table.read(batch_buckets).filter(col("id") >= start).count() == 3_000

    bucket_sizes = Counter(
        bucket for _, bucket in collect_sorted_tuples(table.with_bucket(table.read()))
    )
    assert bucket_sizes.total() == 12_000 and max(bucket_sizes.values()) < 3_000
    assert table.notes()["last"] == 9_000


def test_table_with_incompatible_layout_requires_rebuild(spark, tmp_path):
    mart, df = Mart(spark, tmp_path), spark.range(3)
    mart.table("numbers").replace(df)
    table = BucketedTable(mart, "numbers", "id bigint", position("id"))

    with pytest.raises(ValueError, match="rebuild"):
        table.buckets_of(df)
    table.replace(df)
    assert (
        collect_sorted_tuples(table.read(table.buckets_of(df)))
        == collect_sorted_tuples(table.read())
        == collect_sorted_tuples(df)
    )


@pytest.mark.parametrize(
    ("job", "time"),
    [
        (flights.stream_flight_history, "change_ts"),
        (flights.stream_live_flights, "change_ts"),
        (baggage.stream_transfer_alerts, "scan_time"),
        (baggage.stream_bag_journeys, "scan_time"),
    ],
)
def test_hourly_micro_batch_reads_and_writes_few_rows_per_table(
    spark, tmp_path, monkeypatch, job, time
):
    expected_sql, (source_name,) = STREAMS[job]
    hour_offset_expr = f"date_diff('hour', TIMESTAMP '2026-04-10 08:00', {time})"
    initial_rows, batch_rows = (
        run_sql(
            get_data_dir("sf0.1"), f"FROM {source_name} WHERE {hour_offset_expr} {op} 0"
        )
        for op in "<="
    )
    source_dir = write_sources(tmp_path / "in", **{source_name: initial_rows})
    job(spark, source_dir, tmp_path / "mart")
    initial_files = set((tmp_path / "mart").rglob("*.parquet"))

    original_read = StoredTable.read
    files_read_by_table = defaultdict(set)

    def read_and_track_files(table: StoredTable, partitions=None):
        df = original_read(table, partitions)
        if spark.sparkContext.getLocalProperty("streaming.sql.batchId"):
            files_read_by_table[table.path].update(
                Path.from_uri(file) for file in df.inputFiles()
            )
        return df

    monkeypatch.setattr(StoredTable, "read", read_and_track_files)
    append_source_file(tmp_path / "in", source_name, batch_rows)
    assert_same_rows(
        job(spark, source_dir, tmp_path / "mart"), run_sql(source_dir, expected_sql)
    )

    assert len(files_read_by_table) == len(Mart(spark, tmp_path / "mart").table_names())
    for path, files_read in files_read_by_table.items():
        table_files = set(Path(path).rglob("*.parquet"))
        row_limit = max(rows_in(table_files & initial_files) / 4, 2_500)
        assert (
            rows_in(files_read & initial_files) < row_limit
            and 0 < rows_in(table_files - initial_files) < row_limit
        ), path
