"""Predict each bag's risk of being reported as mishandled from its scan history.

The main risk factors are a missing exit scan, a tight connection and repeated passes through the
sorters.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, least, lit, when

from airside.analytics.baggage import BAG_KEY, bag_incidents
from airside.analytics.flights import FLIGHT_KEY
from airside.functions.columns import all_not_null
from airside.functions.times import minutes_between, timestamp_literal
from airside.models.regression import fit_linear, logistic
from airside.sources.scratch import materialize

EXIT_SCAN_TYPES = ("ONLOAD_TRANS", "ONLOAD_LOCAL", "RECLAIM")
TIGHT_CONNECTION_THRESHOLDS_MIN = (30, 40, 50)
HIGH_SORT_COUNT_THRESHOLD = 10


def _aggregate_scans_per_bag(scans: DataFrame, flights: DataFrame) -> DataFrame:
    """Aggregate scans to one row per bag, for flights with a non-null ``total_bags``.

    Duplicate scans do not affect the result.
    """
    scan_type = col("scan_type")

    def any_scan_matches(condition: Column) -> Column:
        return count_if(condition) > 0

    scan_summary = (
        scans.filter(all_not_null(*BAG_KEY, "scan_time"))
        .groupBy(*BAG_KEY)
        .agg(
            F.min("scan_time").alias("first_scan"),
            minutes_between(F.min("scan_time"), F.max("scan_time")).alias("minutes"),
            any_scan_matches(col("is_transfer")).alias("is_transfer"),
            any_scan_matches(scan_type == "CHECKIN").alias("checked_in"),
            any_scan_matches(scan_type.isin(*EXIT_SCAN_TYPES)).alias("has_left"),
            count_distinct(when(scan_type == "SORT", col("scan_time"))).alias("sorts"),
        )
    )
    mishandled_bags = (
        bag_incidents(flights)
        .select(*BAG_KEY, lit(True).alias("mishandled"))
        .distinct()
    )
    return (
        scan_summary.join(mishandled_bags, list(BAG_KEY), "left")
        .join(flights.filter(all_not_null("total_bags")), list(FLIGHT_KEY), "left_semi")
        .withColumn("mishandled", all_not_null("mishandled"))
    )


def predict_bag_mishandling(
    scans: DataFrame, flights: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on bags first scanned before ``cutoff`` and score the remaining bags."""
    is_transfer = col("is_transfer")
    no_exit_scan = ~col("has_left")
    features = {
        "transfer": is_transfer,
        "departing": col("checked_in"),
        "stranded": no_exit_scan,
        "stranded_transfer": no_exit_scan & is_transfer,
        "stranded_departing": no_exit_scan & col("checked_in"),
        "sorter_turns": least("sorts", lit(HIGH_SORT_COUNT_THRESHOLD)),
    }
    for limit in TIGHT_CONNECTION_THRESHOLDS_MIN:
        features[f"connection_under_{limit}"] = (
            is_transfer & ~no_exit_scan & (col("minutes") < limit)
        )

    bags = materialize(_aggregate_scans_per_bag(scans, flights))
    is_training = col("first_scan") < timestamp_literal(cutoff)
    log_odds = fit_linear(
        bags.filter(is_training), features, col("mishandled"), "binomial"
    )
    return bags.filter(~is_training).select(
        *BAG_KEY, "mishandled", logistic(log_odds).alias("risk")
    )
