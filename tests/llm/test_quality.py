import numpy as np
import pytest

from airside.llm.jobs import quality_scores
from airside.llm.labellers import ABSTAIN, CLEAN, JUNK
from airside.llm.quality import LabelModel, fit_quality_model
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
    words,
)
from tests.support import collect_sorted_tuples


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruption patterns."""
    tokens = words(60, seed)
    return [
        " | ".join(tokens),
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(f"{word}$$$" for word in tokens),
        " ".join(sorted(tokens[:4] * 15)),
    ][seed % 4]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(5 + n, n) for n in range(200)),
        *map(junk, range(40)),
        None,
        "",
    ]
    return fit_quality_model(
        with_conflicting_columns(documents(spark, texts)), max_training_docs=200
    )


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.75, 0.6, 0.55])
    true_labels = rng.choice([JUNK, CLEAN], size=(30_000, 1), p=[0.3, 0.7])
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, -true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN

    label_model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))

    assert label_model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert label_model.class_shares == pytest.approx([0.3, 0.7], abs=0.02)
    is_clean = true_labels.ravel() == CLEAN
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 0) == is_clean)
    assert (
        np.mean((label_model.posterior(votes) > 0.5) == is_clean)
        > majority_vote_accuracy + 0.03
    )


def test_classifies_unseen_texts(spark, model):
    clean_texts = [
        generate_text(size, 1_000 + size) for size in (1, 3, 30, 300, 50_000)
    ]
    docs = documents(spark, [*clean_texts, *map(junk, range(100, 108))])
    assert [
        keep for _, keep in collect_sorted_tuples(model.score(docs), "doc_id", "keep")
    ] == [1] * 5 + [0] * 8


def test_filter_drops_blank_text_and_preserves_duplicates_and_columns(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(20, 0), None, "", " \n"])
    )
    filtered_df = model.filter(docs.union(docs))
    assert (
        filtered_df.columns == docs.columns
        and collect_sorted_tuples(filtered_df) == collect_sorted_tuples(docs)[:1] * 2
    )


@pytest.mark.parametrize("count", [0, 1, 50])
def test_filter_keeps_all_rows_of_clean_corpus(spark, count):
    docs = documents(spark, [generate_text(1 + n, n) for n in range(count)])
    assert fit_quality_model(docs).filter(docs).count() == count


def test_job_matches_held_out_labels(spark, supplied):
    keep_by_id = collect_by_id(quality_scores(spark, supplied), "keep")
    labels = run_sql(supplied, "FROM labels").to_pylist()
    keep_rates = [
        np.mean([keep_by_id[x["doc_id"]] for x in labels if x["quality"] == q])
        for q in (0, 1)
    ]
    assert keep_rates[0] < 0.05 and keep_rates[1] > 0.99
