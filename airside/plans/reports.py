"""End-to-end pipeline from raw files to reports, using only rows that pass load validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from airside.analytics import lifecycle, reliability, staffing, turnaround
from airside.analytics.flights import FLIGHT_KEY
from airside.concurrency import run_concurrently
from airside.operators.loading import conform_to_schema
from airside.operators.quality import build_health_report
from airside.operators.rows import union_all
from airside.plans import loads, quality, stability
from airside.sources import tables
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.spec import Layout, TableSpec

# ``build_mart`` uses the unprefixed names for tables derived from raw files, whose rows differ.
REPORT_TABLE_PREFIX = "checked_"

# Report name -> (table name, key columns, primary metric column).
REPORTS = {
    "build_flight_stability_mart": (
        tables.LIVE_STABILITY.name,
        FLIGHT_KEY,
        "stability_score",
    ),
    "turnaround_stats": (
        f"{REPORT_TABLE_PREFIX}turnaround_stats",
        ("airline_code",),
        "avg_turnaround_min",
    ),
    "staffing_gap": (
        f"{REPORT_TABLE_PREFIX}staffing_gap",
        ("hour_slot", "role"),
        "staffing_gap",
    ),
    "maintenance_cost_per_hour": (
        f"{REPORT_TABLE_PREFIX}maintenance_cost_per_hour",
        ("part_id", "supplier_id"),
        "dmc_per_fh",
    ),
    "lcc_report": (
        f"{REPORT_TABLE_PREFIX}lcc_report",
        ("scenario_id",),
        "npv_total_cost",
    ),
}


def load_to_report(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the operations and procurement tables, then build five reports from the loaded data.

    Rejected and skipped rows are excluded from the reports. A failed step aborts the run with its
    error, and reruns are idempotent. Health checks run on the stored tables at the end. Returns
    the union of all report rows, each with its key and its primary metric as ``value``.
    """
    mart = Mart(spark, target_dir)
    schedule = Sources(spark, source_dir).read("flights")

    def run_operations_pipeline() -> None:
        loads.load_airport_operations(spark, source_dir, mart.root)
        _build_operations_reports(mart, schedule.select(*FLIGHT_KEY, "updates"))

    def run_procurement_pipeline() -> None:
        loads.load_procurement_tables(spark, source_dir, mart.root)
        _build_procurement_reports(mart)

    run_concurrently(spark, [run_operations_pipeline, run_procurement_pipeline])
    quality.store_and_log_health(
        mart, f"{REPORT_TABLE_PREFIX}health", _run_health_checks(mart)
    )
    metrics = union_all(
        mart.table(table)
        .read()
        .select(
            lit(report).alias("report"),
            col(metric_col).cast("double").alias("value"),
            *key,
        )
        for report, (table, key, metric_col) in REPORTS.items()
    )
    return metrics.select(*metrics.drop("value").columns, "value")


def _write_report(
    mart: Mart, name: str, df: DataFrame, layout: Layout | None = None
) -> None:
    mart.table(f"{REPORT_TABLE_PREFIX}{name}", layout).replace(df)


def _build_operations_reports(mart: Mart, flight_updates: DataFrame) -> None:
    flights, tasks, rosters = (
        mart.table(spec).read()
        for spec in (tables.FLIGHTS, tables.FLIGHT_TASK_REQUIREMENTS, tables.ROSTERS)
    )
    steps = [
        lambda: stability.score_live_flights(
            mart, flights.join(flight_updates, list(FLIGHT_KEY))
        ),
        lambda: _write_report(
            mart, "turnaround_stats", turnaround.turnaround_stats(flights)
        ),
        lambda: _write_report(
            mart, "staffing_gap", staffing.staffing_gap(tasks, rosters)
        ),
    ]
    run_concurrently(mart.spark, steps)


def _build_procurement_reports(mart: Mart) -> None:
    def read_table(spec: TableSpec) -> DataFrame:
        return mart.table(spec).read()

    parts = read_table(tables.AIRCRAFT_PARTS)
    suppliers = read_table(tables.SUPPLIERS)
    contracts = read_table(tables.CONTRACTS).select("contract_id", "supplier_id")
    prices = read_table(tables.CONTRACT_PRICES).join(contracts, "contract_id")
    reliability_df = reliability.part_reliability(read_table(tables.PART_USAGE_MONTHLY))
    hourly_costs = reliability.maintenance_cost_per_hour(
        reliability_df, prices, parts, suppliers
    )
    scenarios = read_table(tables.LCC_SCENARIOS)
    npv_df = conform_to_schema(lifecycle.with_npv(scenarios), tables.LCC_NPV)
    npv_report = lifecycle.npv_report(scenarios, parts, suppliers)
    steps = [
        lambda: _write_report(mart, "maintenance_cost_per_hour", hourly_costs),
        lambda: _write_report(mart, "lcc_npv", npv_df, tables.LCC_NPV.layout),
        lambda: _write_report(mart, "lcc_report", npv_report, tables.LCC_REPORT.layout),
    ]
    run_concurrently(mart.spark, steps)


def _run_health_checks(mart: Mart) -> DataFrame:
    """Reconcile row counts and check the sentinel flight's score.

    Every loaded flight must be scored or rejected, and every scenario with a computable NPV must
    have one stored.
    """
    fact = mart.table(tables.LIVE_STABILITY).read()
    dfs_to_count = {
        "flights": mart.table(tables.FLIGHTS).read(),
        "kept_aside": mart.rejected(tables.FLIGHTS_LIVE.name).read(),
        "scored": fact,
        "costable": lifecycle.with_npv(mart.table(tables.LCC_SCENARIOS).read()),
        "costed": mart.table(f"{REPORT_TABLE_PREFIX}lcc_npv").read(),
    }
    metrics = [df.agg(count("*").alias(name)) for name, df in dfs_to_count.items()]
    checks = {
        "flight_count": ("flights", col("scored") + col("kept_aside")),
        "scenario_count": ("costable", "costed"),
        "catch_all_stability": (lit(quality.SENTINEL_SCORE), "catch_all_score"),
    }
    return build_health_report([*metrics, quality.catch_all_score(fact)], checks)
