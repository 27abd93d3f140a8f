"""Component reliability and maintenance cost metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, trunc, when, year

from airside.analytics.purchasing import active_order_lines, mean_prices, total_value
from airside.functions.columns import zero_if_null, safe_divide
from airside.functions.times import month_index
from airside.operators.joins import skew_safe_join
from airside.operators.rows import (
    keep_first_per_key,
    explode_struct_array,
    sum_per_key,
    union_all,
)
from airside.sources.tables import PART_USAGE_MONTHLY

ROLLING_MONTHS = (3, 12)


def deduplicate_usage_reports(reports: DataFrame) -> DataFrame:
    """Keep the first usage report received for each part and month."""
    return keep_first_per_key(reports, PART_USAGE_MONTHLY.natural_key, "report_id")


def _usage_totals(usage: DataFrame, *extra_keys: Column) -> DataFrame:
    return usage.groupBy("part_id", *extra_keys).agg(
        F.sum("flight_hours").alias("fh"), F.sum("removals").alias("removals")
    )


def part_reliability(usage: DataFrame) -> DataFrame:
    """Compute each part's flight hours per unscheduled removal, or null if it has no removals."""
    return _usage_totals(usage).withColumn(
        "fh_per_failure", safe_divide("fh", "removals")
    )


def removals_without_hours(reliability: DataFrame) -> DataFrame:
    """Return the parts that have reported removals but zero flight hours."""
    return reliability.filter("fh = 0 AND removals != 0").drop("fh_per_failure")


def rolling_reliability(usage: DataFrame) -> DataFrame:
    """Compute rolling 3- and 12-month removals and hours per removal for each reported month."""
    # Deduplicated usage has one report per part and date, so partitioning by part has bounded skew.
    monthly = _usage_totals(
        usage.repartition("part_id"), trunc("year_month", "month").alias("month_start")
    ).withColumn("month", month_index("month_start"))
    removal_columns, rate_columns = [], []
    for months in ROLLING_MONTHS:
        window = (
            Window.partitionBy("part_id").orderBy("month").rangeBetween(1 - months, 0)
        )
        removals, flight_hours = (
            zero_if_null(F.sum(name).over(window)) for name in ("removals", "fh")
        )
        removal_columns.append(removals.alias(f"removals_{months}m"))
        rate_columns.append(
            safe_divide(flight_hours, removals).alias(f"fh_per_failure_{months}m")
        )
    return monthly.select("part_id", "month_start", *removal_columns, *rate_columns)


def interruptions(parts: DataFrame) -> DataFrame:
    """Explode parts into one row per flight interruption, keyed by ``part_id`` and ``position``."""
    return explode_struct_array(parts, "interruptions", "part_id")


def annual_interruptions(events: DataFrame) -> DataFrame:
    """Aggregate interruptions, delay minutes and cancellations per part and year."""
    return events.groupBy("part_id", year("event_date").alias("year")).agg(
        count("*").alias("events"),
        F.sum("delay_minutes").alias("delay_minutes"),
        count_if("cancellation").alias("cancellations"),
    )


def observed_rates(usage: DataFrame, events: DataFrame) -> DataFrame:
    """Compute ``annual_fh``, ``fh_per_failure`` and ``interruptions_per_year`` for failed parts.

    Only interruptions in months with reported hours count, since those hours are the denominator.
    """
    month = trunc("year_month", "month").alias("month")
    usage_rows = usage.select("part_id", month, "flight_hours", "removals")
    event_rows = events.select(
        "part_id", trunc("event_date", "month").alias("month"), "position"
    )
    monthly = (
        union_all([usage_rows, event_rows])
        .groupBy("part_id", "month")
        .agg(
            F.sum("flight_hours").alias("fh"),
            count("flight_hours").alias("reports"),
            F.sum("removals").alias("removals"),
            when(count("flight_hours") > 0, count("position"))
            .otherwise(0)
            .alias("events"),
        )
    )
    annual_fh = 12 * safe_divide("fh", "reports")
    return (
        sum_per_key(monthly.drop("month"), ["part_id"])
        .filter("fh > 0 AND removals > 0")
        .select(
            "part_id",
            annual_fh.alias("annual_fh"),
            safe_divide("fh", "removals").alias("fh_per_failure"),
            (annual_fh * safe_divide("events", "fh")).alias("interruptions_per_year"),
        )
    )


def maintenance_cost_per_hour(
    reliability: DataFrame, prices: DataFrame, parts: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compute the direct maintenance cost per flight hour for each part and supplier.

    The cost is the supplier's mean price divided by the part's flight hours per failure. The
    latter is a fleet-wide metric, so it is the same for all suppliers of a part.
    """
    part_numbers = parts.select("part_id", "part_number")
    part_lifetimes = reliability.filter("fh_per_failure != 0").join(
        part_numbers, "part_id"
    )
    return (
        skew_safe_join(mean_prices(prices), part_lifetimes, ["part_id"], "inner")
        .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .select(
            "part_id",
            "supplier_id",
            "part_number",
            "supplier_name",
            "fh_per_failure",
            "avg_price",
            safe_divide("avg_price", "fh_per_failure").alias("dmc_per_fh"),
        )
    )


def cost_of_ownership(
    lines: DataFrame, usage: DataFrame, parts: DataFrame
) -> DataFrame:
    """Compute annual spend per known part and currency, with hours, removals and interruptions."""
    join_keys = ["part_id", "year"]
    spend = (
        active_order_lines(lines)
        .groupBy("part_id", year("po_date").alias("year"), "currency")
        .agg(total_value().alias("spend"))
        .join(parts, "part_id", "left_semi")
    )
    return (
        spend.join(
            _usage_totals(usage, year("year_month").alias("year")), join_keys, "left"
        )
        .join(annual_interruptions(interruptions(parts)), join_keys, "left")
        .select(
            *join_keys,
            "currency",
            "spend",
            "fh",
            "removals",
            zero_if_null("events").alias("interruptions"),
            safe_divide("spend", "fh").alias("spend_per_fh"),
        )
    )
