"""Predict a flight's departure delay at arrival time.

An aircraft needs a minimum turnaround time. If more than that remains until scheduled departure,
the delay is the airline's baseline; otherwise each minute of shortfall adds about one minute of
delay. A linear spline learns the breakpoint from the data.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, hour, lit

from airside.functions.columns import all_not_null
from airside.functions.times import minutes_between, timestamp_literal
from airside.models.regression import clip, fit_linear, with_group_effect

# Spline knots, in minutes from actual arrival to scheduled departure.
SPLINE_KNOTS_MIN = (20, 45, 60, 75, 100)
# Delays are clipped to this in training so that a mistyped date cannot distort the fit.
MAX_DELAY_MIN = 24 * 60
# Residuals are clipped to this so that group effects reflect typical flights, not outliers.
TYPICAL_ERROR_MIN = 15
PRIOR_FLIGHTS = 5


def predict_departure_delay(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on flights scheduled to depart before ``cutoff`` and score the remaining flights."""
    minutes_left = floor(minutes_between("ata", "std"))
    turnarounds = flights.filter(
        all_not_null("sta", "std") & (col("atd") > col("ata"))
    ).select(
        "flight_id",
        "airline_code",
        hour("std").alias("hour"),
        clip(minutes_left, -MAX_DELAY_MIN, max(SPLINE_KNOTS_MIN)).alias("minutes_left"),
        minutes_between("std", "atd").alias("actual_delay_min"),
        (col("std") < timestamp_literal(cutoff)).alias("is_training"),
    )
    hinge_features = {
        f"short_of_{knot}": greatest(knot - col("minutes_left"), lit(0))
        for knot in SPLINE_KNOTS_MIN
    }
    delay = clip(col("actual_delay_min"), -MAX_DELAY_MIN, MAX_DELAY_MIN)
    base_prediction = fit_linear(
        turnarounds.filter("is_training"), hinge_features, delay, "gaussian"
    )

    turnarounds = turnarounds.withColumn("predicted", base_prediction)
    residual = clip(delay - col("predicted"), -TYPICAL_ERROR_MIN, TYPICAL_ERROR_MIN)
    for group_col in ("airline_code", "hour"):
        turnarounds = with_group_effect(
            turnarounds,
            turnarounds.filter("is_training"),
            group_col,
            residual,
            lit(1),
            PRIOR_FLIGHTS,
        ).withColumn("predicted", col("predicted") + col(f"{group_col}_effect"))
    return turnarounds.filter("NOT is_training").select(
        "flight_id", "actual_delay_min", col("predicted").alias("predicted_delay_min")
    )
