"""Predict, at order time, the risk that a purchase order line arrives after its promised date.

A logistic regression uses the promised lead time and the supplier's on-time rating. A per-supplier
effect then adjusts the prediction for suppliers with delivery history.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnull, log1p

from airside.functions.columns import all_not_null
from airside.models.regression import clip, fit_linear, logistic, with_group_effect
from airside.operators.joins import broadcast_if_small, skew_safe_join

NEUTRAL_RATING = 3
MAX_LEAD_DAYS = 365
# The precision of the prior on a supplier's effect: a standard deviation of 0.5 in log-odds.
SUPPLIER_PRIOR = 4.0


def predict_late_delivery(
    po_lines: DataFrame, suppliers: DataFrame, cutoff: date
) -> DataFrame:
    """Train on lines ordered and delivered before ``cutoff``; score those ordered on or after it."""
    delivered_lines = skew_safe_join(
        po_lines.filter(all_not_null("po_date", "promised_date", "delivered_date")),
        broadcast_if_small(suppliers.select("supplier_id", "on_time_rating")),
        ["supplier_id"],
    ).withColumn("is_late", col("delivered_date") > col("promised_date"))
    train_df = delivered_lines.filter(
        (col("po_date") < cutoff) & (col("delivered_date") < cutoff)
    )
    lead_days = clip(datediff("promised_date", "po_date"), 0, MAX_LEAD_DAYS)
    features = {
        "log_lead_days": log1p(lead_days),
        "rating": col("on_time_rating") - NEUTRAL_RATING,
        "unrated": isnull("on_time_rating"),
    }
    log_odds = fit_linear(train_df, features, col("is_late"), "binomial")

    base_probability = col("expected")
    test_df = with_group_effect(
        delivered_lines.filter(col("po_date") >= cutoff),
        train_df.withColumn("expected", logistic(log_odds)),
        "supplier_id",
        residual=col("is_late").cast("double") - base_probability,
        information=base_probability * (1 - base_probability),
        prior=SUPPLIER_PRIOR,
    )
    risk = logistic(log_odds + col("supplier_id_effect"))
    return test_df.select("po_line_id", "is_late", risk.alias("risk"))
