"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation over the vote counts
estimates each function's confusion matrix (Dawid and Skene, 1979). The posteriors are then used as
soft labels to train a linear model on hashed features, which can also score texts on which every
labelling function abstains.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from airside.llm.arrays import from_binary, mix64, segment_sums, sigmoid, to_binary
from airside.llm.batches import append_arrow_columns
from airside.llm.labellers import (
    CLEAN,
    JUNK,
    LABELLING_FUNCTIONS,
    LabellingFunction,
    WordShapeFeatures,
    apply_labelling_functions,
    count_per_text,
)

# Hash buckets per feature family: words, word shapes and shape bigrams.
NUM_HASH_BUCKETS = 2048
NUM_FEATURES = 3 * NUM_HASH_BUCKETS

MAX_TRAINING_DOCS = 10_000

# Pseudo-counts (junk, abstain, clean) for each labelling function on junk and on clean text. They
# keep the two classes distinct when the corpus has few or no examples of one.
_PRIOR_VOTES = np.array([[[3.0, 6.9, 0.1]], [[0.1, 6.9, 3.0]]])

_STEPS = 2_000
_DOCS_PER_STEP = 64
_STEP_SIZE = 2.0
_DECAY = 1e-4


@dataclass(frozen=True)
class LabelModel:
    """Class priors (junk, clean) and each labelling function's vote probabilities per class."""

    class_shares: np.ndarray
    vote_chances: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 200
    ) -> "LabelModel":
        """Fit by expectation-maximisation on distinct vote patterns weighted by ``counts``."""
        one_hot_votes = np.eye(3)[votes + 1]
        p_clean = 1 - np.minimum((votes == JUNK).sum(axis=1) / 2, 1)
        for _ in range(max_iter):
            responsibilities = counts * np.stack([1 - p_clean, p_clean])
            vote_counts = (
                np.einsum("cp,plv->clv", responsibilities, one_hot_votes) + _PRIOR_VOTES
            )
            class_counts = responsibilities.sum(axis=1) + 1
            model = cls(
                class_counts / class_counts.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_clean = p_clean
            p_clean = model.posterior(votes)
            if np.allclose(prev_p_clean, p_clean, rtol=0, atol=1e-7):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is clean."""
        return float(np.log(self.class_shares[1] / self.class_shares[0]))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the clean class for each row of votes."""
        log_ratios = np.log(self.vote_chances[1] / self.vote_chances[0])
        total_log_ratio = log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=1)
        return sigmoid(self.prior_log_odds + total_log_ratio)

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labelling function, excluding abstentions."""
        p_junk, p_clean = self.vote_chances * self.class_shares[:, None, None]
        p_correct = p_junk[:, JUNK + 1] + p_clean[:, CLEAN + 1]
        return p_correct / (p_correct + p_junk[:, CLEAN + 1] + p_clean[:, JUNK + 1])


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over hashed features, with the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``quality``, the probability that ``text`` is clean, and a ``keep`` flag.

        Existing columns with these names are replaced. Text that is null or has no words scores 0.
        Each row is scored independently, including duplicates.
        """

        def score_batch(texts: pa.Array) -> list:
            features, values, offsets = hashed_features(texts)
            logits = self.bias + segment_sums(self.weights[features] * values, offsets)
            quality = np.where(np.diff(offsets) > 0, sigmoid(logits), 0.0)
            return [quality, quality >= threshold]

        return append_arrow_columns(docs, score_batch, "quality double, keep boolean")

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving the input columns."""
        temp_names = [
            name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns)
        ]
        filtered_df = self.score(docs.toDF(*temp_names), threshold).filter("keep")
        return filtered_df.select(*temp_names).toDF(*docs.columns)


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> QualityModel:
    """Fit a quality model using only the ``text`` column of ``docs``.

    The label model is fitted on the votes for all documents, aggregated to one row per vote
    pattern. The classifier is trained on up to ``max_training_docs`` distinct texts sampled by
    hash, so it is not biased by partitioning or heavy duplication. Texts without words are ignored.
    If no training text has words, the model scores every text that does as 0.5.
    """
    texts_df = docs.select("text").filter(col("text").rlike(r"\S"))

    def compute_votes(batch: pa.Array) -> list:
        votes = apply_labelling_functions(batch, labelling_functions)
        return [
            to_binary(
                votes.ravel(), np.arange(len(votes) + 1) * len(labelling_functions)
            )
        ]

    def featurize(batch: pa.Array) -> list:
        features, values, offsets = hashed_features(batch)
        return [
            *compute_votes(batch),
            to_binary(features, offsets),
            to_binary(values, offsets),
        ]

    def decode_votes(table: pa.Table) -> np.ndarray:
        return from_binary(table["votes"], np.int8)[0].reshape(
            -1, len(labelling_functions)
        )

    vote_patterns = (
        append_arrow_columns(texts_df, compute_votes, "votes binary")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    vote_patterns = vote_patterns.sort_by("votes")
    counts = vote_patterns["count"].to_numpy()
    label_model = LabelModel.fit(decode_votes(vote_patterns), counts)

    sampled_df = texts_df.withColumn("draw", xxhash64("text"))
    sampled_df = sampled_df.filter(
        pmod("draw", lit(max(int(counts.sum()), 1))) < max_training_docs
    )
    features_df = append_arrow_columns(
        sampled_df, featurize, "votes binary, features binary, values binary"
    )
    sample = (
        features_df.drop("text")
        .distinct()
        .orderBy("draw")
        .limit(max_training_docs)
        .toArrow()
    )
    features, offsets = from_binary(sample["features"], np.uint16)
    values, _ = from_binary(sample["values"], np.float32)
    targets = label_model.posterior(decode_votes(sample))
    # The intercept is fixed so that texts with only unseen features fall back to the prior.
    bias = label_model.prior_log_odds
    return QualityModel(
        label_model,
        _train_logistic_regression(features, values, offsets, targets, bias),
        bias,
    )


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed features in CSR form, as (feature indices, values, row offsets).

    Each value is the square root of the feature's count divided by the text's word count.
    """
    shapes = WordShapeFeatures(texts)
    words = shapes.words
    word_text_indices = shapes.words.owners()
    shape_codes = shapes.kinds.astype(np.uint64)
    for attribute in (shapes.last, shapes.is_stutter, shapes.is_echo):
        shape_codes = (shape_codes << 8) | attribute
    families = (
        shapes.hashes,
        mix64(shape_codes),
        mix64((words.before(shape_codes) << 32) | shape_codes),
    )
    buckets = [
        i * NUM_HASH_BUCKETS + family % NUM_HASH_BUCKETS
        for i, family in enumerate(families)
    ]

    text_indices, features, counts = count_per_text(
        np.tile(word_text_indices, len(buckets)), np.concatenate(buckets)
    )
    values = np.sqrt(counts / words.counts[text_indices]).astype(np.float32)
    return (
        features.astype(np.uint16),
        values,
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _train_logistic_regression(
    features: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Fit logistic regression to soft targets with mini-batch SGD. Rows must be pre-shuffled."""
    weights = np.zeros(NUM_FEATURES)
    num_batches = -(-len(targets) // _DOCS_PER_STEP)
    for step in range(_STEPS if num_batches else 0):
        start, end = (
            len(targets) * (step % num_batches + i) // num_batches for i in (0, 1)
        )
        batch_offsets = offsets[start : end + 1] - offsets[start]
        batch_slice = slice(offsets[start], offsets[end])
        logits = bias + segment_sums(
            weights[features[batch_slice]] * values[batch_slice], batch_offsets
        )
        errors = (sigmoid(logits) - targets[start:end]) / (end - start)
        gradients = np.repeat(errors, np.diff(batch_offsets)) * values[batch_slice]
        learning_rate = _STEP_SIZE * min(1, 2 - 2 * step / _STEPS)
        weights -= learning_rate * (
            np.bincount(features[batch_slice], gradients, NUM_FEATURES)
            + _DECAY * weights
        )
    return weights
