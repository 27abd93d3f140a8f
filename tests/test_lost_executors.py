"""Operators that rely on sampling must return the same result when some tasks are recomputed."""

import pytest
from pyspark.sql import SparkSession

from airside.operators.numbering import with_row_numbers
from airside.operators.windows import previous, sum_before, with_window_measures
from tests.support import assert_same_rows

OPERATORS = {
    "numbering": lambda df: with_row_numbers(df, ["name"], "number"),
    "window": lambda df: with_window_measures(
        df,
        ["name"],
        ["step"],
        {"before": previous("step"), "total": sum_before("step")},
        drop_repeats=True,
    ),
}


class ShuffleOutputTracker:
    """Wraps Spark's MapOutputTracker for shuffles registered after this object is created."""

    def __init__(self, spark: SparkSession):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self._tracker = spark_env.mapOutputTracker()
        self._executor = spark_env.blockManager().blockManagerId()
        self._earlier = self._all()

    def _all(self) -> set[int]:
        return set(
            map(int, self._tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def available(self) -> int:
        return sum(
            map(self._tracker.getNumAvailableOutputs, self._all() - self._earlier)
        )

    def lose_every_other_task(self) -> None:
        for shuffle_id in self._all() - self._earlier:
            for map_index in range(
                0, self._tracker.getNumAvailableOutputs(shuffle_id), 2
            ):
                self._tracker.unregisterMapOutput(shuffle_id, map_index, self._executor)


@pytest.mark.parametrize("operator", OPERATORS)
def test_result_is_unchanged_after_losing_half_of_shuffle_output(
    spark, tiny_slices, operator
):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS name", "if(id % 4 = 0, 0, hash(id)) AS step"
    )
    result_df = OPERATORS[operator](df.repartition(8))
    tracker = ShuffleOutputTracker(spark)
    expected = result_df.toArrow()

    tracker.lose_every_other_task()
    remaining_outputs = tracker.available()
    recomputed = result_df.toArrow()

    assert tracker.available() > remaining_outputs > 0
    assert_same_rows(recomputed, expected)
