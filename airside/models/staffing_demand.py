"""Forecast a week of hourly staff demand per role.

Demand follows the peaks of the flight schedule. Each hour's forecast starts from the hour-of-day
mean and is adjusted towards the hour-of-week mean, to the extent that differences between weekdays
exceed sampling noise (James-Stein shrinkage).
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    greatest,
    lit,
    max_by,
    pmod,
    variance,
    when,
)

from airside.functions.columns import zero_if_null, safe_divide
from airside.functions.times import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    epoch_hour,
    epoch_hour_to_timestamp,
    timestamp_literal,
)
from airside.models.regression import ROUNDING_DECIMALS

ROLES = ("RAMP_AGENT", "BAGGAGE_AGENT", "SUPERVISOR", "CABIN_CLEANER")


def _compute_hourly_demand(
    requirements: DataFrame, roles: Sequence[str], start: datetime, end: datetime
) -> DataFrame:
    """Sum required staff per role and hour in the period, filling hours without tasks with 0."""
    task_start = col("start_time")
    tasks = requirements.filter(
        col("role").isin(*roles)
        & (task_start >= timestamp_literal(start))
        & (task_start < timestamp_literal(end))
    ).select("role", epoch_hour(task_start).alias("hour"), "required_staff")
    hour_spine = requirements.sparkSession.range(
        (end - start) // timedelta(hours=1)
    ).select(
        explode(lit(list(roles))).alias("role"),
        (epoch_hour(timestamp_literal(start)) + col("id")).alias("hour"),
    )
    return (
        tasks.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("role", "hour")
        .agg(zero_if_null(F.sum("required_staff")).alias("staff"))
    )


def forecast_staffing_demand(
    requirements: DataFrame,
    week_start: datetime,
    training_weeks: int,
    roles: Sequence[str] = ROLES,
) -> DataFrame:
    """Return forecast and actual demand per role for the 168 hours from ``week_start``.

    The forecast is trained on the preceding ``training_weeks`` weeks.
    """
    demand = _compute_hourly_demand(
        requirements,
        roles,
        week_start - timedelta(weeks=training_weeks),
        week_start + timedelta(weeks=1),
    )
    train_demand = when(
        col("hour") < epoch_hour(timestamp_literal(week_start)), col("staff")
    )
    hourly_stats = demand.groupBy("role", pmod("hour", HOURS_PER_WEEK)).agg(
        F.max("hour").alias("hour"),
        max_by("staff", "hour").alias("actual_staff"),
        avg(train_demand).alias("weekday_mean"),
        (variance(train_demand) / training_weeks).alias("chance"),
    )

    # Each role now has only 168 rows, so these window partitions are small.
    hour_of_day_window = Window.partitionBy("role", pmod("hour", HOURS_PER_DAY))
    role_window = Window.partitionBy("role")
    deviation = col("weekday_mean") - col("daily_mean")
    # Bessel's correction: seven deviations from their own mean have six degrees of freedom.
    observed_variance = avg(deviation * deviation).over(role_window) * 7 / 6
    weekday_weight = greatest(
        1 - safe_divide(avg("chance").over(role_window), observed_variance), lit(0.0)
    )
    return hourly_stats.withColumn(
        "daily_mean", avg("weekday_mean").over(hour_of_day_window)
    ).select(
        "role",
        epoch_hour_to_timestamp("hour").alias("hour_slot"),
        "actual_staff",
        greatest(
            F.round(col("daily_mean") + weekday_weight * deviation, ROUNDING_DECIMALS),
            lit(0.0),
        ).alias("forecast_staff"),
    )
