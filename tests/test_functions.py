from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from airside.functions import times
from airside.functions.columns import floor_div
from airside.functions.finance import geometric_sum
from airside.sources.literals import create_literal_df
from tests.support import settings, collect_sorted_tuples


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_time_functions_are_independent_of_session_time_zone(spark, zone):
    # This local time does not exist in New York because it falls in the DST gap.
    timestamp = times.timestamp_literal(datetime(2026, 3, 8, 2, 44, 30))
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = spark.range(1).select(
            times.hour_slot(timestamp),
            times.quarter_hour_slot(timestamp),
            times.epoch_hour_to_timestamp(times.epoch_hour_ceil(timestamp)),
            times.epoch_hour_to_timestamp(
                times.epoch_hour_ceil(times.hour_slot(timestamp))
            ),
            times.minutes_between(timestamp, times.start_of_day(timestamp)),
            times.week_start(timestamp),
        )
        assert [column[0].as_py() for column in result_df.toArrow().columns] == [
            datetime(2026, 3, 8, 2),
            datetime(2026, 3, 8, 2, 30),
            datetime(2026, 3, 8, 3),
            datetime(2026, 3, 8, 2),
            -164.5,
            date(2026, 3, 2),
        ]


def test_floor_div_is_exact_across_bigint_range(spark):
    values = [-(2**63), -8, -7, -1, 0, 6, 7, 2**63 - 1]
    df = create_literal_df(spark, [(value,) for value in values], "value bigint")
    assert collect_sorted_tuples(df.select("value", floor_div("value", 7))) == [
        (value, value // 7) for value in values
    ]


def test_geometric_sum_is_numerically_stable(spark):
    growth_rates = [-2.5, -1.0, -0.5, -1e-15, 0.0, 1e-12, 0.08, 3.0]
    df = create_literal_df(
        spark, [(growth,) for growth in growth_rates], "growth double"
    )
    actual = dict(
        collect_sorted_tuples(
            df.select("growth", geometric_sum(col("growth"), lit(25)))
        )
    )
    assert actual == pytest.approx(
        {g: sum((1 + g) ** n for n in range(25)) for g in growth_rates}, rel=1e-13
    )
