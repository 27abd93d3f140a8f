"""Forecast each part's unscheduled removals from its flight hours.

Removals are modelled as Poisson with a per-part rate. The estimate weights recent months more
heavily to account for wear, and a Gamma prior shrinks it towards the fleet rate when the part has
little history. A part with no history gets the fleet rate.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from airside.functions.columns import zero_if_null, all_not_null, safe_divide
from airside.functions.times import month_index
from airside.models.regression import ROUNDING_DECIMALS
from airside.sources.scratch import materialize

HALF_LIFE_MONTHS = 12
# Prior strength: the fleet rate has the same weight as this many observed removals of the part.
PRIOR_REMOVALS = 0.5


def forecast_part_removals(usage: DataFrame, cutoff: date) -> DataFrame:
    """Train on months before ``cutoff`` and forecast the remaining months, one row per part."""
    is_training = col("year_month") < cutoff
    age_months = month_index(lit(cutoff)) - month_index("year_month")
    decay_weight = F.pow(0.5, age_months / HALF_LIFE_MONTHS)

    def weighted_train_sum(col_name: str) -> Column:
        return zero_if_null(F.sum(when(is_training, decay_weight * col(col_name))))

    def test_sum(col_name: str) -> Column:
        return F.sum(when(~is_training, col(col_name)))

    part_totals = materialize(
        usage.filter("flight_hours > 0 AND removals >= 0")
        .groupBy("part_id")
        .agg(
            weighted_train_sum("flight_hours").alias("past_hours"),
            weighted_train_sum("removals").alias("past_removals"),
            test_sum("flight_hours").alias("fh"),
            test_sum("removals").alias("actual_removals"),
        )
    )
    fleet_rate = part_totals.agg(
        zero_if_null(safe_divide(F.sum("past_removals"), F.sum("past_hours")))
    ).scalar()
    relative_rate = (col("past_removals") + PRIOR_REMOVALS) / (
        col("past_hours") * col("fleet_rate") + PRIOR_REMOVALS
    )
    expected_removals = F.round(
        col("fh") * col("fleet_rate") * relative_rate, ROUNDING_DECIMALS
    )
    return (
        part_totals.filter(all_not_null("fh"))
        .withColumn("fleet_rate", fleet_rate)
        .select(
            "part_id",
            "fh",
            "actual_removals",
            expected_removals.alias("expected_removals"),
        )
    )
