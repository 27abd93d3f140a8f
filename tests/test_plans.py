"""Physical plan tests for what matters most at scale: shuffles, pruning and predicate pushdown."""

import re
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from airside.operators.slices import MIN_ROWS_SETTING
from airside.plans import (
    baggage,
    flights,
    ground,
    lifecycle,
    procurement,
    stability,
    staffing,
)
from airside.plans.operations_desk import departure_timetable
from airside.sources.mart import Mart
from tests.support import get_physical_plan, settings


def get_scanned_columns(plan: str) -> list[set[str]]:
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (lifecycle.lcc_cashflows, 0),
        (lifecycle.lcc_sensitivity, 0),
        (flights.classify_changes, 1),
        (flights.history_as_of, 1),
        (stability.etd_change_metrics, 1),
        (baggage.baggage_dwell, 1),
        (procurement.open_order_backlog, 1),
        (baggage.scans_by_flight_status, 2),
        (baggage.bag_route_transitions, 2),
        (procurement.rolling_part_reliability, 2),
    ],
)
def test_number_of_shuffles(spark, supplied, job, shuffles):
    assert get_physical_plan(job(spark, supplied)).count("Exchange") == shuffles


def test_scorecard_scans_change_feed_once_with_column_pruning(spark, supplied):
    plan = get_physical_plan(stability.airline_scorecard(spark, supplied))
    assert get_scanned_columns(plan) == [
        {"flight_id", "change_ts", "change_seq", "airline_code", "etd"}
    ]


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (flights.open_flights_board, "LessThanOrEqual(change_ts"),
        (ground.turnaround_stats, "IsNotNull(ata)"),
        (procurement.avg_contract_price, "IsNotNull(contract_id)"),
    ],
)
def test_filters_are_pushed_down(spark, supplied, job, pushed):
    assert (
        pushed in get_physical_plan(job(spark, supplied)).partition("PushedFilters")[2]
    )


def test_date_filter_prunes_roster_partitions(spark, tangled, tmp_path):
    staffing.write_staffing_tables(spark, tangled, tmp_path)
    one_day_df = (
        Mart(spark, tmp_path)
        .table("rosters_by_hour")
        .read()
        .filter("ops_date = '2026-03-08'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*ops_date#\d+ = 2026-03-08",
        get_physical_plan(one_day_df),
    )


@pytest.mark.parametrize(
    ("job", "tables", "shuffles"),
    [
        (stability.airline_scorecard, ["flight_changes"], 4),
        (flights.history_as_of, ["flight_changes", "flight_task_requirements"], 1),
        (baggage.scans_by_flight_status, ["flight_changes", "baggage_scans"], 3),
        (procurement.effective_contract_price, ["contract_prices", "po_lines"], 1),
    ],
)
def test_hot_key_slicing_scans_each_source_once(spark, supplied, job, tables, shuffles):
    cluster_config = {MIN_ROWS_SETTING: 10, "spark.sql.shuffle.partitions": 200}
    with settings(
        spark, {**cluster_config, "spark.sql.maxMetadataStringLength": 1_000}
    ):
        plan = get_physical_plan(job(spark, supplied))

    assert "_slice" in plan
    assert Counter(
        re.findall(rf"{re.escape(supplied)}/(\w+)\.parquet", plan)
    ) == Counter(tables)
    assert len(re.findall(r"\bExchange", plan)) == shuffles


def test_timetable_is_sorted_with_unscheduled_flights_last(spark, tangled):
    rows = departure_timetable(spark, tangled).collect()
    sort_keys = [(row.std is None, row.std, row.flight_id) for row in rows]
    assert sort_keys == sorted(sort_keys) and not sort_keys[0][0] and sort_keys[-1][0]


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (baggage.store_scans_by_tag, ["bag_tag", "scan_time"]),
        (lifecycle.store_lcc_report, ["part_number", "supplier_name"]),
    ],
)
def test_clustered_files_are_sorted_with_non_overlapping_ranges(
    spark, supplied, job, key
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        files = sorted(job(spark, supplied).inputFiles())

    rows = [
        row for file in files for row in pq.read_table(file, columns=key).to_pylist()
    ]
    sort_keys = [[(value is not None, value) for value in row.values()] for row in rows]
    assert len(files) > 4 and all(a <= b for a, b in pairwise(sort_keys))
