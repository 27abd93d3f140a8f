import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from airside.operators.numbering import explode_range, with_row_numbers
from airside.sources.literals import create_literal_df
from tests.support import get_max_partition_fraction, collect_sorted_tuples


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_with_nulls_last_and_duplicates_adjacent(
    spark, tiny_slices, partitions
):
    rng = random.Random(partitions)
    words = ("a", "B", "b ", "", "￿", "\U0001f6eb", None)
    rows = [
        (rng.choice((True, False, None)), rng.choice(words), rng.randrange(30))
        for _ in range(600)
    ]
    rows += [(True, "a", 7)] * 300
    df = create_literal_df(spark, rows, "flag boolean, word string, rest int")

    numbered_df = with_row_numbers(
        df.repartition(partitions), ["word", "flag"], "number", start=10
    )

    sorted_rows = sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in (1, 0, 2)]
    )
    assert collect_sorted_tuples(numbered_df) == [
        (number, *row) for number, row in enumerate(sorted_rows, start=10)
    ]


def test_row_numbering_spreads_duplicates_across_partitions(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 > 0, 5, id) AS value")
    numbered_df = with_row_numbers(df, ["value"], "number")

    assert get_max_partition_fraction(numbered_df) < 0.25
    stats_df = numbered_df.agg(
        F.min("number"), F.max("number"), count_distinct("number")
    )
    assert collect_sorted_tuples(stats_df) == [(1, 600_000, 600_000)]


def test_explode_range_returns_all_values_across_chunk_boundaries(spark):
    ranges = [(-3, -3), (0, 3), (0, 4), (10, 30)]
    df = create_literal_df(spark, ranges, "low int, high int")
    exploded_df = explode_range(df, col("low"), col("high"), "n", chunk=4)
    assert collect_sorted_tuples(exploded_df) == [
        (low, high, n) for low, high in ranges for n in range(low, high + 1)
    ]
