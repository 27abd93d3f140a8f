"""Jobs for analyzing part reliability, contract prices, orders and suppliers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import purchasing, reliability
from airside.functions.columns import all_not_null
from airside.sources.mart import Mart
from airside.sources.raw import Sources
from airside.sources.scratch import materialize


def read_deduplicated_usage(sources: Sources) -> DataFrame:
    """Read the monthly usage reports, deduplicated by part and month."""
    return reliability.deduplicate_usage_reports(sources.read("part_usage_monthly"))


def part_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute flight hours per unscheduled removal for each part."""
    return reliability.part_reliability(
        read_deduplicated_usage(Sources(spark, source_dir))
    )


def rolling_part_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling 3- and 12-month flight hours per removal to identify degrading parts."""
    return reliability.rolling_reliability(
        read_deduplicated_usage(Sources(spark, source_dir))
    )


def annual_interruptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the delays and cancellations caused by each part per year."""
    parts = Sources(spark, source_dir).read("aircraft_parts")
    return reliability.annual_interruptions(reliability.interruptions(parts))


def avg_contract_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean price per part and supplier, excluding rows with a null contract ID."""
    prices = Sources(spark, source_dir).read("contract_prices")
    return purchasing.mean_prices(prices.filter(all_not_null("contract_id")))


def maintenance_cost_per_hour(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compute direct maintenance cost per flight hour for each priced part and supplier pair.

    Parts with removals but no flight hours cannot be costed and are reported as warnings.
    """
    sources = Sources(spark, source_dir)
    reliability_df = materialize(
        reliability.part_reliability(read_deduplicated_usage(sources))
    )
    parts_without_hours = reliability.removals_without_hours(reliability_df)
    Mart(spark, target_dir).warn_of("removals_without_hours", parts_without_hours)
    prices, parts, suppliers = map(
        sources.read, ("contract_prices", "aircraft_parts", "suppliers")
    )
    return reliability.maintenance_cost_per_hour(
        reliability_df, prices, parts, suppliers
    )


def part_cost_of_ownership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return annual spend per part alongside its flight hours, removals and interruptions."""
    sources = Sources(spark, source_dir)
    return reliability.cost_of_ownership(
        sources.read("po_lines"),
        read_deduplicated_usage(sources),
        sources.read("aircraft_parts"),
    )


def supplier_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute spend and on-time delivery metrics for each supplier."""
    return purchasing.supplier_performance(Sources(spark, source_dir).read("po_lines"))


def store_supplier_performance(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write supplier metrics to a table so that dashboards can avoid scanning the order lines."""
    table = Mart(spark, target_dir).table("supplier_performance")
    return table.replace(supplier_performance(spark, source_dir))


def supplier_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how heavily each part depends on a single supplier."""
    return purchasing.supplier_concentration(
        Sources(spark, source_dir).read("po_lines")
    )


def price_period_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed date ranges in each contract's price periods."""
    return purchasing.find_price_period_issues(
        Sources(spark, source_dir).read("contract_prices")
    )


def effective_contract_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line to the contract price effective on its order date."""
    sources = Sources(spark, source_dir)
    po_lines = sources.read("po_lines").select(
        "po_line_id", "contract_id", "part_id", "po_date", "unit_price"
    )
    priced_lines = purchasing.with_contract_price(
        po_lines, sources.read("contract_prices")
    )
    return priced_lines.drop("contract_id")


def contract_price_leakage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum off-contract spend and overpayments against contract prices by supplier and year."""
    sources = Sources(spark, source_dir)
    return purchasing.price_leakage(
        sources.read("po_lines"), sources.read("contract_prices")
    )


def open_order_backlog(
    spark: SparkSession,
    source_dir: str,
    first_month: date = date(2023, 1, 1),
    last_month: date = date(2026, 3, 1),
) -> DataFrame:
    """Return month-end snapshots of each supplier's open and overdue order lines."""
    po_lines = Sources(spark, source_dir).read("po_lines")
    return purchasing.open_order_backlog(po_lines, first_month, last_month)


def fit_price_escalation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate annual price escalation per part and supplier for use in cost scenarios."""
    return purchasing.price_escalation(
        Sources(spark, source_dir).read("contract_prices")
    )
