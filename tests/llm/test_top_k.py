import numpy as np
import pyarrow as pa
import pytest

from airside.llm import top_k as search
from airside.llm.jobs import nearest_vectors
from airside.llm.jobs_sql import NEAREST_VECTORS
from airside.llm.top_k import segment_statistics, top_k
from airside.sources.literals import create_literal_df
from tests.llm.support import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_tuples

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def test_lower_bounds_tighten_with_shorter_segments_and_never_exceed_distance():
    a, b = np.random.default_rng(0).normal(size=(2, 500, 37))
    levels = [(segment_statistics(a, n), segment_statistics(b, n)) for n in (32, 8, 2)]
    distances = [np.linalg.norm(x - y, axis=1) for x, y in [*levels, (a, b)]]
    assert (np.diff(distances, axis=0) > -1e-9).all()


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_blocked_search_matches_brute_force_including_ties(spark, metric):
    vectors = np.random.default_rng(1).integers(-3, 4, size=(400, 20)).cumsum(axis=1)
    vectors[::3] = vectors[0]
    expected = []
    for query_id in range(0, len(vectors), 10):
        scores = vectors @ vectors[query_id]
        if metric == "euclidean":
            scores = -((vectors - vectors[query_id]) ** 2).sum(axis=1)
        neighbor_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][
            :7
        ]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids, 1)
        ]

    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    result = top_k(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, metric, block_values=2_000
    )
    assert collect_sorted_tuples(result) == expected


def test_smooth_vectors_are_mostly_pruned_before_exact_scoring(monkeypatch):
    random_walks = np.random.default_rng(2).normal(size=(4_000, 64)).cumsum(axis=1)
    table = pa.table({"id": range(len(random_walks)), "vector": random_walks.tolist()})
    candidate_counts = []
    original_products = search._products

    def products_spy(left, right, candidate_mask):
        candidate_counts.append(candidate_mask.sum())
        return original_products(left, right, candidate_mask)

    monkeypatch.setattr(search, "_products", products_spy)
    blocks = (
        search._VectorBlock(t, 64, "euclidean", t is not table)
        for t in (table[:50], table)
    )
    search._search_block_pair(*blocks, k=5)

    total_pairs, *_, exactly_scored_pairs = np.reshape(candidate_counts, (-1, 4)).sum(
        axis=0
    )
    assert exactly_scored_pairs < 0.03 * total_pairs


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [-3.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 0.0]),
        (7, [float("-inf"), 0.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        create_literal_df(spark, rows, EMBEDDING_SCHEMA)
    )
    assert collect_sorted_tuples(
        top_k(vectors_df.filter("vec_id != 2"), vectors_df, 20)
    ) == [
        (1, 1, 2, 3),
        (1, 2, 3, 0),
        (3, 1, 1, 0),
        (3, 2, 2, 0),
    ]
    assert top_k(vectors_df, vectors_df.limit(0), 3).isEmpty()


def test_job_matches_reference_sql(spark, supplied):
    assert_same_rows(
        nearest_vectors(spark, supplied), run_sql(supplied, NEAREST_VECTORS)
    )
