import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from airside.llm.arrays import sizes_to_offsets, mix64
from airside.llm.darts import dart_signatures
from airside.llm.jobs import duplicate_classes
from airside.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from airside.sources.literals import create_literal_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def compute_signatures(
    weighted_sets: list[np.ndarray], signature_size: int
) -> np.ndarray:
    elements = [
        mix64(np.flatnonzero(weights).astype(np.uint64)) for weights in weighted_sets
    ]
    weights = np.concatenate([weights[weights > 0] for weights in weighted_sets])
    offsets = sizes_to_offsets(list(map(len, elements)))
    return dart_signatures(np.concatenate(elements), weights, offsets, signature_size)


def replace_random_words(original: list[str], num_edits: int, seed: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(original)), num_edits)
    return [
        f"edit{seed}" if i in positions else word for i, word in enumerate(original)
    ]


def brute_force_clusters(texts: list[list[str]]) -> dict[int, int]:
    shingles = [
        Counter(tuple(t[i : i + 5]) for i in range(max(len(t) - 4, 1))) for t in texts
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shorter, longer = sorted((len(texts[a]), len(texts[b])))
        if shorter < 0.75 * longer or shingles[a].keys().isdisjoint(shingles[b]):
            continue
        if (shingles[a] & shingles[b]).total() / (
            shingles[a] | shingles[b]
        ).total() >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(cluster_ids))


@pytest.mark.parametrize("elements", [3, 40, 3_000])
def test_signature_match_rate_approximates_weighted_jaccard(elements):
    rng = np.random.default_rng(elements)
    a = rng.exponential(2, elements)
    b = a * rng.choice([0, 0.5, 1, 1, 3], elements)

    signature_a, signature_b = compute_signatures([a, b], 4_096)

    jaccard = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert np.mean(signature_a == signature_b) == pytest.approx(jaccard, abs=0.03)


def test_signature_is_independent_of_other_sets_in_batch():
    weighted_sets = [np.ones(900), np.zeros(0), np.array([1.0, 2.5])]
    assert (
        compute_signatures(weighted_sets, 128)[2]
        == compute_signatures(weighted_sets[2:], 128)[0]
    ).all()


@pytest.mark.parametrize(
    "tile_bytes", [16_000, 1_000_000], ids=["grids", "single tiles"]
)
def test_clusters_match_brute_force(spark, tile_bytes):
    base = words(120, seed=0)
    shared_prefix = words(90, seed=1)
    # These are near the similarity threshold, so some match each other but not the original.
    variants = [replace_random_words(base, 1 + seed % 4, seed) for seed in range(50)]
    variants += [
        replace_random_words(variant, 1, 100 + seed)
        for seed, variant in enumerate(variants[:20])
    ]
    chain = [words(120, seed=2)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], 2, 200 + seed))
    boilerplate = [shared_prefix + words(30, 300 + seed) for seed in range(20)]
    at_threshold = [words(14, seed=3), words(12, seed=3), words(10, seed=3)]
    repetitive = [["la"] * 30, ["la"] * 33, ["la"] * 90]
    texts = [base, base, *variants, *chain, *boilerplate, *at_threshold, *repetitive]
    random.Random(4).shuffle(texts)

    clusters = near_duplicate_classes(
        documents(spark, map(" ".join, texts)), tile_bytes=tile_bytes
    )

    assert collect_by_id(clusters, "class_id") == brute_force_clusters(texts)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_text(40_000, seed=0)
    expected = [
        (1, None),
        (3, "Two words"),
        (5, "Other words"),
        (6, long_text),
        (None, "Two words"),
    ]
    duplicates = [
        (2, " "),
        (3, "Two words"),
        (4, "two\nWORDS"),
        (5, "An id clash"),
        (7, long_text[9:]),
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, expected + duplicates, DOCUMENT_SCHEMA).coalesce(2)
    )

    result = drop_near_duplicates(docs)

    assert (
        result.columns == docs.columns
        and collect_sorted_tuples(result, "doc_id", "text") == expected
    )


def test_duplicate_classes_match_brute_force_on_sample_data(spark, supplied):
    sample = run_sql(supplied, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    ids, texts = sample.to_pydict().values()
    expected = brute_force_clusters([text.lower().split() for text in texts])
    clusters = collect_by_id(duplicate_classes(spark, supplied), "class_id")
    assert clusters == {
        ids[member]: ids[representative] for member, representative in expected.items()
    }
