"""Routine reports and aggregations for the procurement desk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    get,
    isnull,
    lit,
    sequence,
    split,
    when,
    year,
)

from airside.analytics import lifecycle, purchasing, reliability
from airside.functions.columns import all_not_null, safe_divide
from airside.functions.finance import CostModel
from airside.operators.joins import skew_safe_join
from airside.plans.loads import extract_headers
from airside.plans.procurement import read_deduplicated_usage
from airside.sources.raw import Sources
from airside.sources.tables import LCC_SCENARIOS


def undelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-cancelled order lines that have a promised date but no delivery date."""
    po_lines = Sources(spark, source_dir).read("po_lines")
    is_expected = all_not_null("promised_date") & ~purchasing.is_cancelled()
    undelivered = po_lines.filter(is_expected & isnull("delivered_date"))
    return undelivered.select(
        "po_line_id", "supplier_id", "part_id", "quantity", "promised_date"
    )


def delivery_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each order line as CANCELLED, PENDING, UNPROMISED, EARLY, ON_TIME or LATE."""
    delivered_date = col("delivered_date")
    promised_date = col("promised_date")
    outcome = (
        when(purchasing.is_cancelled(), "CANCELLED")
        .when(delivered_date.isNull(), "PENDING")
        .when(promised_date.isNull(), "UNPROMISED")
        .when(delivered_date < promised_date, "EARLY")
        .when(delivered_date == promised_date, "ON_TIME")
        .otherwise("LATE")
    )
    po_lines = Sources(spark, source_dir).read("po_lines")
    return po_lines.select("po_line_id", "supplier_id", outcome.alias("outcome"))


def invoice_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order line's absolute amount rounded to cents, flagging returns as credits."""
    line_value = purchasing.line_value()
    po_lines = Sources(spark, source_dir).read("po_lines")
    return po_lines.select(
        "po_line_id",
        "currency",
        F.abs(F.round(line_value, 2)).alias("amount"),
        (line_value < 0).alias("is_credit"),
    )


def regional_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate spend by region, supplier type (OEM or repair shop) and currency."""
    sources = Sources(spark, source_dir)
    return (
        purchasing.supplier_performance(sources.read("po_lines"))
        .join(sources.read("suppliers"), "supplier_id")
        .groupBy("region", "oem_flag", "currency")
        .agg(F.sum("lines").alias("lines"), F.sum("spend").alias("spend"))
    )


def supplier_order_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the min and max order date, order number and unit price per supplier and currency."""
    min_max_exprs = [
        agg_func(column).alias(f"{prefix}_{column}")
        for column in ("po_date", "po_number", "unit_price")
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]
    po_lines = Sources(spark, source_dir).read("po_lines")
    return po_lines.groupBy("supplier_id", "currency").agg(*min_max_exprs)


def net_contract_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the exact net price after contract discount and the net price per warranty month."""
    discount_pct = coalesce("discount_pct", lit(0).cast("decimal(5,2)"))
    net_price = (col("unit_price") * (100 - discount_pct) / 100).cast("decimal(22,8)")
    prices = Sources(spark, source_dir).read("contract_prices")
    return prices.select(
        "contract_price_id",
        "currency",
        net_price.alias("net_price"),
        safe_divide(net_price, "warranty_months").alias("net_per_warranty_month"),
    )


def contract_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode each fixed-term contract into one row per calendar year it covers."""
    prices = Sources(spark, source_dir).read("contract_prices")
    years = sequence(year("start_date"), year("end_date"))
    return (
        extract_headers(prices, "contract_id", "contract_price_id")
        .filter("end_date >= start_date")
        .select("contract_id", "supplier_id", explode(years).alias("year"))
    )


def fleet_usage_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate part count, removals and mean flight hours by aircraft family and month."""
    usage = read_deduplicated_usage(Sources(spark, source_dir))
    return usage.groupBy("aircraft_family", "year_month").agg(
        count("*").alias("parts"),
        F.sum("removals").alias("removals"),
        avg(col("flight_hours").cast("double")).alias("avg_flight_hours"),
    )


def chapter_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute flight hours per unscheduled removal for each aircraft system (ATA chapter)."""
    sources = Sources(spark, source_dir)
    return (
        reliability.part_reliability(read_deduplicated_usage(sources))
        .join(sources.read("aircraft_parts"), "part_id")
        .groupBy("ata_chapter")
        .agg(
            count("*").alias("parts"),
            F.sum("removals").alias("removals"),
            safe_divide(F.sum("fh"), F.sum("removals")).alias("fh_per_failure"),
        )
    )


def scenario_price_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each scenario's base unit price alongside its supplier's mean price for the part."""
    sources = Sources(spark, source_dir)
    avg_prices = purchasing.mean_prices(sources.read("contract_prices"))
    return (
        skew_safe_join(
            sources.read("lcc_scenarios"),
            avg_prices,
            ["part_id", "supplier_id"],
            "inner",
        )
        .join(sources.read("aircraft_parts"), "part_id")
        .join(sources.read("suppliers"), "supplier_id")
        .select(
            "scenario_id",
            "part_number",
            "supplier_name",
            "base_unit_price",
            "avg_price",
        )
    )


def resolve_scenario_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve part and supplier IDs from each scenario name and check them against its own IDs.

    Scenario names have the format "<part number> <supplier code> <option>". A duplicate number or
    code resolves to the lowest ID. An unknown one resolves to null, which counts as a mismatch.
    """
    sources = Sources(spark, source_dir)
    name_tokens = split("scenario_name", " ")
    scenarios = sources.read("lcc_scenarios").withColumns(
        {"part_number": get(name_tokens, 0), "supplier_code": get(name_tokens, 1)}
    )
    for table, join_key, id_col in (
        ("aircraft_parts", "part_number", "part_id"),
        ("suppliers", "supplier_code", "supplier_id"),
    ):
        id_lookup = (
            sources.read(table)
            .groupBy(join_key)
            .agg(F.min(id_col).alias(f"named_{id_col}"))
        )
        scenarios = skew_safe_join(scenarios, id_lookup, [join_key])
    return scenarios.selectExpr(
        "scenario_id",
        "named_part_id",
        "named_supplier_id",
        "(named_part_id = part_id AND named_supplier_id = supplier_id) IS TRUE AS ids_agree",
    )


def storable_discount_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each discount rate cast to the mart's type (null on overflow) and as a percentage."""
    (field,) = LCC_SCENARIOS.pick("discount_rate")
    rate = col(field.name).try_cast(field.must_fit)
    scenarios = Sources(spark, source_dir).read("lcc_scenarios")
    return scenarios.select(
        "scenario_id",
        rate.alias("stored_rate"),
        (rate * 100).cast("double").alias("rate_pct"),
    )


def final_year_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the nominal unit price in each scenario's final year and its present value."""
    model = CostModel.of_scenario()
    final_price = model.unit_price_in(model.years)
    discount_factor = F.pow(col("discount_rate").cast("double") + 1, -model.years)
    scenarios = Sources(spark, source_dir).read("lcc_scenarios")
    return lifecycle.validate_scenarios(scenarios).accepted.select(
        "scenario_id",
        final_price.alias("final_price"),
        (final_price * discount_factor).alias("discounted_price"),
    )


def cumulative_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each scenario's cumulative expected failures at the end of each year."""
    schedule = lifecycle.discounted_schedule(
        Sources(spark, source_dir).read("lcc_scenarios")
    )
    return schedule.selectExpr(
        "scenario_id", "year", "year * failures_per_year AS failures_so_far"
    )


def costliest_scenarios(
    spark: SparkSession, source_dir: str, top: int = 5
) -> DataFrame:
    """Return the ``top`` scenarios by life-cycle cost (NPV), in descending order."""
    return (
        lifecycle.with_npv(Sources(spark, source_dir).read("lcc_scenarios"))
        .select("scenario_id", "scenario_name", "npv_total_cost")
        .orderBy(desc_nulls_last("npv_total_cost"), "scenario_id")
        .limit(top)
    )
