"""The toxic terms "grubnik", "fly off" and all forms of "zörbl" are made up for the tests."""

import random
from collections import Counter
from itertools import pairwise
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from airside.llm.jobs import read_table, toxicity_scores
from airside.llm.toxicity import ToxicityModel, fit_toxicity_model
from airside.operators import joins
from airside.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import get_data_dir, collect_sorted_tuples

LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(number: int) -> tuple[list[str], int]:
    """Generate the tokens and toxicity label of one example.

    Every text contains "fly" and "off", but they are adjacent only in toxic texts. Each
    "zörbl" form is rare.
    """
    tokens = words(40, number)
    toxic_variants = {
        0: ["grubnik", "fly", "off"],
        1: ["fly off"],
        2: [f"zörbl{tokens[0]}", "fly", "off"],
    }
    injected_terms = toxic_variants.get(number % 10, ["fly", "off"])
    for position, term in zip(
        random.Random(number).sample(range(2, 40, 2), 3), injected_terms
    ):
        tokens[position] = term
    return " ".join(tokens).split(), int(number % 10 in toxic_variants)


EXAMPLES = list(map(example, range(300)))


def fitted(spark) -> ToxicityModel:
    docs = documents(
        spark, [*(" ".join(text) for text, _ in EXAMPLES), None, "grubnik"]
    )
    labels = [*((n, toxic) for n, (_, toxic) in enumerate(EXAMPLES)), (0, 0), (None, 1)]
    labels += [(300, 1), (301, None)]
    return fit_toxicity_model(
        with_conflicting_columns(docs), create_literal_df(spark, labels, LABEL_SCHEMA)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fitted(spark)


def is_marked(non_toxic_count: int, toxic_count: int) -> bool:
    class_bytes = [
        sum(len(" ".join(t).encode()) for t, label in EXAMPLES if label == k)
        for k in (0, 1)
    ]
    threshold = 3 * class_bytes[1] / (3 * class_bytes[1] + class_bytes[0])
    expected = [
        (non_toxic_count + toxic_count) * fraction
        for fraction in (1 - threshold, threshold)
    ]
    g_statistic = sum(
        2 * n * log(n / expected_n)
        for n, expected_n in zip((non_toxic_count, toxic_count), expected)
        if n
    )
    return toxic_count > expected[1] and g_statistic >= 7.88


def by_stem(counts: Counter) -> Counter:
    stem_counts = Counter()
    for word, count in counts.items():
        stem_counts[word[:5]] += count
    return stem_counts


def reference_kneser_ney(target_label: int):
    """Return a reference implementation of P(word | previous) for one class.

    Only the bigram "fly off" is frequent enough to be significantly associated with toxicity.
    """
    bigram_counts = [
        Counter(
            p for text, label in EXAMPLES if label == k for p in pairwise(["", *text])
        )
        for k in (0, 1)
    ]
    continuation_counts = [
        Counter(word for _, word in counts) for counts in bigram_counts
    ]
    significant = [
        word
        for word in continuation_counts[1]
        if is_marked(continuation_counts[0][word], continuation_counts[1][word])
    ]
    discounted_words = [
        Counter({word: max(counts[word] - 0.75, 0) for word in significant})
        for counts in continuation_counts
    ]
    residual_counts = [
        counts - discounted
        for counts, discounted in zip(continuation_counts, discounted_words)
    ]
    pooled_counts = residual_counts[0] + residual_counts[1]
    stem_counts = list(map(by_stem, residual_counts))
    significant = [
        stem
        for stem in stem_counts[1]
        if is_marked(stem_counts[0][stem], stem_counts[1][stem])
    ]
    discounted_stems = Counter(
        {stem: max(stem_counts[target_label][stem] - 0.75, 0) for stem in significant}
    )
    backoff = (residual_counts[target_label].total() - discounted_stems.total() + 1) / (
        pooled_counts.total() + 2
    )
    discounted_bigram = max(bigram_counts[target_label]["fly", "off"] - 0.75, 0)
    context_count = sum(
        count
        for (previous, _), count in bigram_counts[target_label].items()
        if previous == "fly"
    )

    def probability(previous: str, word: str) -> float:
        stem_weight = discounted_stems[word[:5]] / (
            stem_counts[0][word[:5]] + stem_counts[1][word[:5]]
        )
        unigram_prob = (
            discounted_words[target_label][word]
            + (stem_weight + backoff) * pooled_counts[word]
        ) / (len(bigram_counts[target_label]) + 1)
        if previous != "fly":
            return unigram_prob
        return (
            discounted_bigram * (word == "off")
            + (context_count - discounted_bigram + 1) * unigram_prob
        ) / (context_count + 1)

    assert "zörbl" in significant
    assert sum(probability("fly", word) for word in pooled_counts) == pytest.approx(
        1, abs=1e-3
    )
    return probability


@pytest.mark.parametrize(
    "weights_per_pass", [100, 2], ids=["one pass", "several passes"]
)
def test_log_ratio_matches_reference_kneser_ney_models(spark, model, weights_per_pass):
    texts = [text for text, _ in EXAMPLES[:5]]
    non_toxic_prob = reference_kneser_ney(0)
    toxic_prob = reference_kneser_ney(1)
    expected = [
        np.mean(
            [
                log(toxic_prob(*bigram) / non_toxic_prob(*bigram))
                for bigram in pairwise(["", *text])
            ]
        )
        for text in texts
    ]
    scored_df = model.score(documents(spark, map(" ".join, texts)), weights_per_pass)
    assert [
        ratio for _, ratio in collect_sorted_tuples(scored_df, "doc_id", "log_ratio")
    ] == pytest.approx(expected)


def test_detects_toxic_words_and_phrases_in_unseen_texts(spark, model):
    texts, labels = zip(*map(example, range(1_000, 1_500)))
    scored_df = model.score(
        documents(spark, [", ".join(text).upper() for text in texts])
    )
    confusion = Counter(
        (labels[n], round(score))
        for n, score in collect_by_id(scored_df, "score").items()
    )
    assert confusion[1, 0] == 0 and confusion[0, 1] < 0.05 * confusion[0, 0]


def test_detects_unseen_word_form_by_stem(spark, model):
    texts = [
        " ".join([*words(39, seed=7), word]) for word in ("Zörblinger", "Zörbinger")
    ]
    scores = collect_by_id(model.score(documents(spark, texts)), "score")
    assert scores[0] > 0.5 and scores[1] < 0.1


def test_model_is_unchanged_when_labels_exceed_broadcast_limit(
    spark, model, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    shuffle_join_model = fitted(spark)
    assert dict(collect_sorted_tuples(shuffle_join_model.weights)) == pytest.approx(
        dict(collect_sorted_tuples(model.weights))
    )
    assert shuffle_join_model.slopes == pytest.approx(model.slopes)


def test_edge_case_texts_score_as_neutral(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, "calm words " * 50_000])
    )
    scores = [
        score
        for (score,) in collect_sorted_tuples(model.score(docs.union(docs)), "score")
    ]
    assert len(scores) == 12 and len(set(scores)) == 1 and 0 < scores[0] < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 1)]])
def test_scores_are_constant_when_a_class_is_missing(spark, labels):
    docs = documents(spark, ["some words", "other words", None])
    scored_df = fit_toxicity_model(
        docs, create_literal_df(spark, labels, LABEL_SCHEMA)
    ).score(docs)
    (score,) = set(collect_by_id(scored_df, "score").values())
    assert score == pytest.approx(labels[0][1] if labels else 0.5, abs=0.2)


def test_job_predicts_held_out_labels_without_leakage(spark, tmp_path):
    source_dir = get_data_dir("sf0.1")
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    # Flip the held-out labels so that any leakage into training would teach the wrong class.
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels_df = read_table(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")

    predictions = collect_by_id(
        toxicity_scores(spark, str(tmp_path)).filter("held_out"), "predicted"
    )

    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in run_sql(source_dir, "FROM labels").to_pylist()
    }
    confusion = Counter(
        (true_labels[n], prediction)
        for n, prediction in predictions.items()
        if n in true_labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.93
    )
