import random
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from airside.operators.joins import as_of_join, skew_safe_join, prefilter_by_keys
from airside.operators.spans import (
    join_points_to_spans,
    overlap_join,
    find_overlapping_pairs,
)
from airside.sources.literals import create_literal_df
from tests.support import (
    get_physical_plan,
    count_shuffled_rows,
    settings,
    collect_sorted_tuples,
)

JOIN_KEYS = ("a", "a", "a", "b", None)


def generate_random_intervals(seed: int, count: int) -> list[tuple]:
    """Return ``(key, id, start, end)`` tuples, including reversed, empty and huge intervals.

    The longest intervals cover billions of range join bins.
    """
    rng = random.Random(seed)
    starts = [rng.randrange(-300, 300, 5) for _ in range(count)]
    lengths = (-5, 0, 1, 5, 10, 10, 30, 639, 640, 641, 10**11)
    return [
        (rng.choice(JOIN_KEYS), n, start, start + rng.choice(lengths))
        for n, start in enumerate(starts)
    ]


def get_overlap_length(left: tuple, right: tuple) -> int:
    same_key = left[0] is not None and left[0] == right[0]
    return max(min(left[3], right[3]) - max(left[2], right[2]), 0) if same_key else 0


def test_skew_safe_join_does_not_match_null_keys(spark):
    df = create_literal_df(spark, [(1,), (2,), (None,)], "name int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "name int, label string"
    )
    assert collect_sorted_tuples(skew_safe_join(df, lookup_df, ["name"])) == [
        (1, "one"),
        (2, None),
        (None, None),
    ]
    assert collect_sorted_tuples(skew_safe_join(df, lookup_df, ["name"], "inner")) == [
        (1, "one")
    ]


def test_skew_safe_join_with_aggregate_lets_aqe_split_hot_key(spark):
    cluster_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 4 > 0, 0, id) AS name", "hash(id) AS n"
    )
    with settings(spark, cluster_config):
        joined_df = skew_safe_join(
            df, df.groupBy("name").agg(F.max("n").alias("top")), ["name"]
        )
        result_df = joined_df.groupBy("name").agg(count_if(col("n") < col("top")))
        result_df.collect()
    assert "skew=true" in get_physical_plan(result_df)


def test_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(-1_000_000, 1_000_000).toDF("name")
    int_keys_df = df.filter("name % 2 = 0").select(col("name").cast("int"))

    filtered_df = prefilter_by_keys(df, int_keys_df, "name")

    match_count, row_count = filtered_df.agg(
        count_if(col("name") % 2 == 0), F.count("*")
    ).first()
    assert match_count == 1_000_000 and row_count < 1_002_000
    assert prefilter_by_keys(df, int_keys_df.limit(0), "name").isEmpty()


def test_as_of_join_finds_latest_version_at_or_before_each_probe(spark, tiny_slices):
    rng, times = random.Random(4), [None, *range(40)]
    versions = [
        (rng.choice(JOIN_KEYS), rng.choice(times[:1] + times[5:]), n)
        for n in range(150)
    ]
    probes = [(n, rng.choice(JOIN_KEYS), rng.choice(times)) for n in range(300)]

    joined_df = as_of_join(
        create_literal_df(
            spark, probes + probes[:5], "probe int, name string, time int"
        ),
        create_literal_df(
            spark, versions + versions[:5], "name string, since int, version bigint"
        ),
        ["name"],
        "time",
        "since",
        tie_break="version",
    )

    def get_version_as_of(name: str | None, time: int | None) -> tuple:
        candidates = [
            v[1:]
            for v in versions
            if None not in (name, time, v[1]) and v[0] == name and v[1] <= time
        ]
        return max(candidates, default=(None, None))

    assert collect_sorted_tuples(joined_df) == [
        (*probe, *get_version_as_of(*probe[1:])) for probe in probes
    ]


def test_points_join_only_to_containing_spans(spark):
    spans = generate_random_intervals(5, 150)
    points = [row[:3] for row in generate_random_intervals(6, 150)]
    joined_df = join_points_to_spans(
        create_literal_df(
            spark, [*points, ("a", -1, None)], "name string, point int, time bigint"
        ),
        create_literal_df(
            spark,
            [*spans, ("a", -1, 0, None)],
            "name string, span int, start bigint, end bigint",
        ),
        ["name"],
        "time",
        ("start", "end"),
        cell=10,
    )
    expected = [
        (p[1], s[1])
        for p in points
        for s in spans
        if get_overlap_length((*p, p[2] + 1), s)
    ]
    assert collect_sorted_tuples(joined_df, "point", "span") == expected


def test_spans_are_not_exploded_past_last_point(spark):
    points_df = create_literal_df(
        spark, [("a", 3), ("a", 10)], "name string, time bigint"
    )
    spans_df = create_literal_df(
        spark,
        [("a", start, 600) for start in (0, 10, 95)],
        "name string, start bigint, end bigint",
    )
    joined_df = join_points_to_spans(
        points_df, spans_df, ["name"], "time", ("start", "end"), 10, last=10
    )
    assert collect_sorted_tuples(joined_df, "time", "start") == [
        (3, 0),
        (10, 0),
        (10, 10),
    ]
    assert count_shuffled_rows(joined_df) <= 5


def test_overlap_join_finds_each_overlapping_pair_once(spark):
    left = generate_random_intervals(7, 120)
    right = generate_random_intervals(8, 120)
    joined_df = overlap_join(
        create_literal_df(
            spark, left, "name string, a int, a_start bigint, a_end bigint"
        ),
        create_literal_df(
            spark, right, "name string, b int, b_start bigint, b_end bigint"
        ),
        ["name"],
        ("a_start", "a_end"),
        ("b_start", "b_end"),
        cell=10,
    )
    assert collect_sorted_tuples(joined_df, "a", "b") == [
        (a[1], b[1]) for a in left for b in right if get_overlap_length(a, b)
    ]


def test_overlap_join_shuffles_single_bin_spans_once(spark):
    left_df = spark.range(100).selectExpr(
        "0 AS name", "id * 10 AS start", "id * 10 + 5 AS end"
    )
    right_df = left_df.toDF("name", "opens", "closes")
    joined_df = overlap_join(
        left_df, right_df, ["name"], ("start", "end"), ("opens", "closes"), cell=10
    )
    assert joined_df.count() == 100 and count_shuffled_rows(joined_df) == 200


def test_finds_overlapping_pairs_within_one_table(spark):
    spans = generate_random_intervals(9, 150)
    spans_df = create_literal_df(
        spark, spans, "name string, id int, start bigint, end bigint"
    )
    pairs_df = find_overlapping_pairs(
        spans_df, ["name"], ("start", "end"), cell=10
    ).selectExpr(
        "least(earlier.id, later.id)", "greatest(earlier.id, later.id)", "overlap"
    )
    expected = [
        (a[1], b[1], get_overlap_length(a, b))
        for a, b in combinations(spans, 2)
        if get_overlap_length(a, b)
    ]
    assert collect_sorted_tuples(pairs_df) == expected
