import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from airside.operators.spans import remove_span_overlaps
from airside.operators.windows import (
    following,
    last_before,
    max_before,
    previous,
    sum_before,
    with_window_measures,
)
from airside.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_tuples,
)

SCHEMA = "name string, step int, value bigint"
WINDOW_FUNCTIONS = {
    "previous": previous,
    "following": following,
    "max_before": max_before,
    "last_before": last_before,
    "sum_before": sum_before,
}


def generate_skewed_rows() -> list[tuple]:
    """Generate three hot keys (one null) with long runs of null values, plus many small keys."""
    rng = random.Random(1)
    rows_per_key = {
        None: 150,
        'hot "é"\n': 200,
        "hotter": 300,
        **{f"key {n}": n % 4 + 1 for n in range(40)},
    }
    return [
        (
            name,
            step or None,
            rng.randint(-9, 9) if step % 60 < 25 and rng.random() < 0.8 else None,
        )
        for name, row_count in rows_per_key.items()
        for step in range(row_count)
    ]


def compute_reference_windows(rows: list[tuple]) -> list[tuple]:
    result = []
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        values = [None, *(row[2] for row in group), None]
        for index, row in enumerate(group, start=1):
            prior_non_null = [value for value in values[:index] if value is not None]
            lag_and_lead = (values[index - 1], values[index + 1])
            result.append(
                (
                    *row,
                    *lag_and_lead,
                    max(prior_non_null, default=None),
                    (prior_non_null or [None])[-1],
                    sum(prior_non_null),
                )
            )
    return result


@pytest.mark.parametrize(
    "names",
    [list(WINDOW_FUNCTIONS), list(WINDOW_FUNCTIONS)[:-1]],
    ids=["with sum", "without"],
)
@pytest.mark.parametrize("repeats", ["none", "scattered", "crowded"])
def test_slicing_hot_keys_preserves_window_results(spark, tiny_slices, names, repeats):
    distinct_rows = generate_skewed_rows()
    duplicates = {
        "none": [],
        "scattered": distinct_rows[::3],
        "crowded": [distinct_rows[400]] * 300,
    }
    input_rows = distinct_rows + duplicates[repeats]
    random.Random(2).shuffle(input_rows)
    measures = {name: WINDOW_FUNCTIONS[name]("value") for name in names}

    df = create_literal_df(spark, input_rows, SCHEMA)
    result_df = with_window_measures(
        df, ["name"], ["step"], measures, drop_repeats=repeats != "none"
    )

    schema = ", ".join([SCHEMA, *(f"{name} bigint" for name in WINDOW_FUNCTIONS)])
    expected_df = create_literal_df(
        spark, compute_reference_windows(distinct_rows), schema
    )
    assert_same_rows(result_df, expected_df.select(result_df.columns))
    assert "_slice" in get_physical_plan(result_df)


def test_hot_key_is_split_across_partitions_despite_tied_timestamps(spark):
    df = spark.range(200_000).selectExpr(
        "if(id % 4 > 0, 0, id) AS name", "0 AS time", "id"
    )
    result_df = with_window_measures(
        df, ["name"], ["time", "id"], {"before": previous("id")}
    )
    assert get_max_partition_fraction(result_df) < 0.25


def test_dedup_window_and_aggregate_share_one_shuffle_without_hot_keys(spark):
    df = spark.range(200_000).selectExpr("id % 5000 AS name", "id")
    windowed_df = with_window_measures(
        df, ["name"], ["id"], {"before": previous("id")}, drop_repeats=True
    )
    result_df = windowed_df.groupBy("name").agg(F.max("before"))
    assert get_physical_plan(result_df).count("Exchange") == 1


def test_remove_span_overlaps_covers_each_instant_once(spark, tiny_slices):
    rng = random.Random(3)
    starts = [rng.randrange(3000) for _ in range(400)]
    spans = [
        (rng.choice("aab"), start, start + rng.choice((-2, 0, 1, 5, 60)))
        for start in starts
    ]
    df = create_literal_df(
        spark, [*spans, *spans[:9], ("a", None, 5)], "name string, start int, end int"
    )

    disjoint_spans = collect_sorted_tuples(
        remove_span_overlaps(df, ["name"], "start", "end")
    )

    def expand_to_instants(span_rows: list[tuple]) -> list[tuple]:
        return [
            (name, instant)
            for name, start, end in span_rows
            for instant in range(start, end)
        ]

    assert expand_to_instants(disjoint_spans) == sorted(set(expand_to_instants(spans)))
