"""Batch job that rebuilds every derived table in the data mart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from airside.analytics.stability import airline_scorecard, flight_stability
from airside.concurrency import run_concurrently
from airside.operators.rows import union_all
from airside.plans import (
    flights,
    ground,
    lifecycle,
    procurement,
    quality,
    stability,
    staffing,
)
from airside.sources.mart import Mart
from airside.sources.raw import Sources

# Maps each derived table to the column summed as its control total for reconciling builds.
CONTROL_TOTAL_COLUMNS = {
    "scd2_history": None,
    "flight_stability": "total_etd_shift_min",
    "airline_scorecard": "flights",
    "turnaround_stats": "flights",
    "staffing_gap": "total_required_staff",
    "maintenance_cost_per_hour": "dmc_per_fh",
    "lcc_npv": "npv_total_cost",
    "lcc_report": "npv_total_cost",
}


def build_mart(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild all derived tables and return the row count and control total of each.

    The history, fact and scorecard tables are built in dependency order, while the other tables are
    built concurrently. Each table is replaced atomically, so a failed or interrupted build is safe
    to rerun. Health checks are reported at the end.
    """
    mart = Mart(spark, target_dir)
    job_args = (spark, source_dir, mart.root)

    def build_flight_tables() -> None:
        fact_df = stability.refresh_fact(
            mart, flight_stability(flights.scd2_history(*job_args))
        )
        write(stability.AIRLINE_SCORECARD, airline_scorecard(fact_df))

    def write(table_name: str, df: DataFrame) -> None:
        mart.table(table_name).replace(df)

    steps = [
        build_flight_tables,
        lambda: write("turnaround_stats", ground.turnaround_stats(spark, source_dir)),
        lambda: write("staffing_gap", staffing.staffing_gap(spark, source_dir)),
        lambda: write(
            "maintenance_cost_per_hour",
            procurement.maintenance_cost_per_hour(*job_args),
        ),
        lambda: lifecycle.lcc_npv(*job_args),
        lambda: lifecycle.store_lcc_report(*job_args),
    ]
    run_concurrently(spark, steps)
    fact_df = mart.table("flight_stability").read()
    checks_df = quality.compute_mart_health(
        Sources(spark, source_dir), fact_df, fact_df
    )
    quality.store_and_log_health(mart, "health_checks", checks_df)
    return compute_control_totals(mart)


def compute_control_totals(mart: Mart) -> DataFrame:
    """Return ``(table_name, row_count, control_total)`` for each stored derived table."""
    return union_all(
        mart.table(table_name)
        .read()
        .agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast("double")
            .alias("control_total"),
        )
        for table_name, column in CONTROL_TOTAL_COLUMNS.items()
    )
