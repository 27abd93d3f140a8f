"""Tests for the output and rerun behaviour of the load and data quality jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct

from airside.operators.loading import conform_to_schema
from airside.operators.quality import (
    DataQualityError,
    find_duplicate_keys,
    find_orphan_keys,
)
from airside.plans import flights, lifecycle, loads, procurement, quality, staffing
from airside.sources import tables
from airside.sources.literals import create_literal_df
from airside.sources.mart import Mart
from tests.support import (
    assert_same_rows,
    at,
    append_source_file,
    collect_sorted_tuples,
    write_sources,
)

VALID_FLIGHT = {
    "flight_number": "AB1",
    "airline_code": "AB",
    "origin": "A",
    "destination": "B",
    "std": at("9:00"),
}
CHECKS = [
    quality.check_not_null,
    quality.check_unique,
    quality.check_domains,
    quality.check_foreign_keys,
]


def test_operations_load_overwrites_with_unique_ids_and_no_orphans(
    spark, tangled, tmp_path
):
    first_counts = collect_sorted_tuples(
        loads.load_airport_operations(spark, tangled, tmp_path)
    )
    assert (
        collect_sorted_tuples(loads.load_airport_operations(spark, tangled, tmp_path))
        == first_counts
    )

    mart = Mart(spark, tmp_path)
    flights_df = mart.table(tables.FLIGHTS).read()
    surrogate_key_tables = (
        tables.TURNAROUND_EVENTS,
        tables.BAGGAGE_FLIGHTS,
        tables.BAGGAGE_INCIDENTS,
        tables.TASK_ASSIGNMENTS,
    )
    for spec in surrogate_key_tables:
        stored_df = mart.table(spec).read()
        assert stored_df.columns == spec.columns
        assert find_duplicate_keys(stored_df, spec.primary_key).isEmpty()
        assert find_orphan_keys(stored_df, flights_df, ["flight_id"]).isEmpty()
    for table, reason in (
        ("baggage_scans", "unknown flight_id"),
        ("task_assignments", "unknown flight_number and op_date"),
    ):
        assert collect_sorted_tuples(
            mart.rejected(table).read().select("reject_reason").distinct()
        ) == [(reason,)]


def test_procurement_load_is_idempotent(spark, tangled, tmp_path):
    mart = Mart(spark, tmp_path)
    first_counts = collect_sorted_tuples(
        loads.load_procurement_tables(spark, tangled, tmp_path)
    )
    snapshots = {name: mart.table(name).read() for name in mart.table_names()}

    second_counts = collect_sorted_tuples(
        loads.load_procurement_tables(spark, tangled, tmp_path)
    )

    assert second_counts == [
        (name, 0, loaded + skipped, rejected)
        for name, loaded, skipped, rejected in first_counts
    ]
    assert len(snapshots) == 9
    for name, snapshot_df in snapshots.items():
        assert_same_rows(mart.table(name).read(), snapshot_df)


def test_appended_milestones_get_unique_ids(spark, tangled, tmp_path):
    first_count = loads.load_with_key_lookup(spark, tangled, tmp_path).count()
    reloaded_df = loads.load_with_key_lookup(spark, tangled, tmp_path)
    assert collect_sorted_tuples(
        reloaded_df.agg(count("*"), count_distinct("event_id"))
    ) == [(2 * first_count, 2 * first_count)]


def test_usage_batch_load_is_idempotent(spark, tangled, tmp_path):
    first_df = loads.insert_if_absent(spark, tangled, tmp_path)
    assert_same_rows(loads.insert_if_absent(spark, tangled, tmp_path), first_df)


def test_missing_column_gets_default_and_explicit_null_is_preserved(spark):
    required_schema = (
        "contract_id int, contract_code string, start_date date, currency string"
    )
    common_values = ("C", date(2026, 1, 1), "USD")
    old_schema_df = create_literal_df(spark, [(1, *common_values)], required_schema)
    new_schema_df = create_literal_df(
        spark,
        [(2, *common_values, None), (3, *common_values, True)],
        f"{required_schema}, pbth_flag boolean",
    )

    stored_df = loads.load_batches(
        Mart(spark), tables.CONTRACTS, old_schema_df, new_schema_df
    )

    assert stored_df.columns == tables.CONTRACTS.columns
    assert collect_sorted_tuples(stored_df, "contract_id", "pbth_flag", "remarks") == [
        (1, False, None),
        (2, None, None),
        (3, True, None),
    ]
    with pytest.raises(ValueError, match="currency"):
        conform_to_schema(old_schema_df.drop("currency"), tables.CONTRACTS)


def test_flights_missing_required_values_are_rejected_with_all_reasons(spark, tmp_path):
    overrides = [
        {},
        {"std": None, "sta": at("8:00")},
        {"std": None},
        {"airline_code": None, "origin": None},
    ]
    rows = [
        {"flight_id": n, **VALID_FLIGHT, **override}
        for n, override in enumerate(overrides)
    ]

    live_df = flights.flight_live_state(
        spark, write_sources(tmp_path / "in", flights=rows), tmp_path / "mart"
    )

    (first_id, first_ts), (second_id, second_ts) = collect_sorted_tuples(
        live_df, "flight_id", "last_update_ts"
    )
    assert (first_id, second_id, first_ts) == (0, 1, second_ts)
    rejected_df = Mart(spark, tmp_path / "mart").rejected("flights_live").read()
    assert collect_sorted_tuples(rejected_df, "flight_id", "reject_reason") == [
        (2, "missing op_date"),
        (3, "missing airline_code; missing origin"),
    ]


@pytest.mark.parametrize(
    "job", [lifecycle.lcc_npv, lifecycle.lcc_report, lifecycle.lcc_discounted_schedule]
)
def test_scenarios_that_would_divide_by_zero_are_rejected(spark, tmp_path, job):
    rows = [
        {"scenario_id": 1, "fh_per_failure": 0},
        {"scenario_id": 2, "discount_rate": -1},
        {"scenario_id": 3},
    ]
    job(spark, write_sources(tmp_path / "in", lcc_scenarios=rows), tmp_path / "mart")

    rejected_df = Mart(spark, tmp_path / "mart").rejected(job.__name__).read()
    assert collect_sorted_tuples(rejected_df, "scenario_id", "reject_reason") == [
        (1, "fh_per_failure is 0"),
        (2, "discount_rate is -1"),
    ]


def test_parts_with_removals_but_no_hours_are_reported(spark, tmp_path, caplog):
    usage_rows = [
        {
            "report_id": n,
            "part_id": n,
            "year_month": date(2026, 1, 1),
            "flight_hours": hours,
            "removals": removals,
        }
        for n, (hours, removals) in enumerate([(0, 2), (0, 0), (10, 1)])
    ]
    source_dir = write_sources(tmp_path / "in", part_usage_monthly=usage_rows)
    procurement.maintenance_cost_per_hour(spark, source_dir, tmp_path / "mart")

    report_df = Mart(spark, tmp_path / "mart").report("removals_without_hours").read()
    assert collect_sorted_tuples(report_df, "part_id", "removals") == [(0, 2)]
    assert "removals_without_hours: 1 found" in caplog.text


def test_staffing_tables_are_partitioned_by_date_and_sorted(spark, tangled, tmp_path):
    first_df = staffing.write_staffing_tables(spark, tangled, tmp_path)
    files = list(tmp_path.glob("rosters_by_hour/*/ops_date=2026-03-08/*.parquet"))

    assert files
    for file in files:
        rows = pq.ParquetFile(file).read(["hour_slot", "role"])
        sorted_rows = rows.sort_by(
            [("hour_slot", "ascending"), ("role", "ascending")],
            null_placement="at_start",
        )
        assert rows.equals(sorted_rows)
        assert {slot.date() for slot in rows["hour_slot"].to_pylist()} == {
            date(2026, 3, 8)
        }
    assert_same_rows(staffing.write_staffing_tables(spark, tangled, tmp_path), first_df)


@pytest.mark.parametrize("check", CHECKS)
def test_strict_check_raises_only_on_violations(spark, tangled, tmp_path, check):
    check(
        spark,
        write_sources(tmp_path, flights=[{"flight_id": 1, **VALID_FLIGHT}]),
        strict=True,
    )
    with pytest.raises(DataQualityError, match="for example"):
        check(spark, tangled, strict=True)


@pytest.mark.parametrize(
    ("job", "table", "row", "complaint"),
    [
        (
            loads.load_airport_operations,
            "baggage_scans",
            {"flight_id": 2},
            "without a parent",
        ),
        (
            loads.load_airport_operations,
            "flights",
            {"flight_id": 2, "stand": "x" * 11},
            "limits",
        ),
        (loads.load_airport_operations, "flights", {"flight_id": 1}, "unique key"),
        (
            loads.load_procurement_tables,
            "suppliers",
            {"supplier_id": 1},
            "required values",
        ),
    ],
)
def test_strict_load_does_not_write_table_with_invalid_row(
    spark, tmp_path, job, table, row, complaint
):
    source_dir = write_sources(
        tmp_path / "in", flights=[{"flight_id": 1, **VALID_FLIGHT}]
    )
    append_source_file(tmp_path / "in", table, [row])

    with pytest.raises(DataQualityError, match=f"{table} .*{complaint}"):
        job(spark, source_dir, tmp_path / "mart", strict=True)

    written_tables = Mart(spark, tmp_path / "mart").table_names()
    assert table not in written_tables
    # Flights are loaded first so that child tables are never written without their parent.
    assert bool(written_tables) == (table != "flights")


def test_orphan_rows_are_rejected(spark, tmp_path):
    source_dir = write_sources(
        tmp_path / "in",
        suppliers=[{"supplier_id": 1}],
        po_lines=[
            {"po_line_id": 1, "supplier_id": 1},
            {"po_line_id": 2, "supplier_id": 1, "part_id": 1},
            {"po_line_id": 3, "supplier_id": 2, "part_id": 1},
        ],
    )
    quality.check_foreign_keys(spark, source_dir, tmp_path / "mart")

    orphans_df = Mart(spark, tmp_path / "mart").rejected("po_lines_orphans").read()
    assert collect_sorted_tuples(orphans_df, "po_line_id", "reject_reason") == [
        (2, "unknown part_id"),
        (3, "unknown part_id; unknown supplier_id"),
    ]
