"""Toxicity scoring with two Kneser-Ney bigram models, one for toxic and one for ordinary text.

For class k and a word w with stem s, where own_k is a discounted class-specific count:

    P_k(w | v) = (own_k(v, w) + (freed_k(v) + 1) * P_k(w)) / (count_k(v) + 1)
    P_k(w)     = (own_k(w)    + backoff_k(s) * shared(w))  / (count_k    + 1)
    backoff_k(s) = own_k(s) / shared(s) + freed_k + 1

The second line uses Kneser-Ney continuation counts: the number of distinct words that precede w.
An n-gram or stem only has class-specific counts if it is "marked", meaning significantly more
frequent in toxic text. Residual word counts are pooled over both classes into ``shared`` and passed
on to their stems, whose own residual becomes the backoff mass ``freed``. As a result, a word that
happens to occur in one toxic text carries no signal, polite filler cannot outweigh an insult, and a
rare or unseen form of an insult is still recognised by its stem.

Shared terms cancel in the likelihood ratio. What remains is a sum of weights for the marked stems,
words and bigrams, and the contexts of those bigrams, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    octet_length,
    shiftleft,
    try_divide,
    when,
)

from airside.llm.arrays import (
    GOLDEN_GAMMA,
    from_binary,
    group_offsets,
    mix64,
    segment_sums,
    sigmoid,
    to_binary,
)
from airside.llm.batches import (
    WorkerSingleton,
    append_arrow_columns,
    arrow_schema,
    split_batches_by_bytes,
    split_for_broadcast,
    shuffle_group_bytes,
    choose_group_count,
    build_arrow_table,
)
from airside.llm.words import ALPHANUMERIC_BYTE_MASK, TokenizedTexts
from airside.operators.joins import is_broadcastable, skew_safe_join, prefilter_by_keys
from airside.session import get_shuffle_partitions
from airside.sources.scratch import materialize

# Maximum number of weights a worker holds in memory at once, at about 50 bytes each.
WEIGHTS_PER_PASS = 2_000_000

_CLASSES = ("ordinary", "toxic")
# Word ids are 32-bit hashes. Two values are reserved as sentinels: no word, and start of text.
_NO_WORD, _START = 0, 1
# The word before a bigram is hashed into this many buckets. Counting distinct buckets (the
# ``*_company`` columns) distinguishes a common phrase from a duplicated passage.
_CONTEXT_HASH_BUCKETS = 64
# Words are truncated to this many characters as a language-independent form of stemming.
_STEM_CHARACTERS = 5
# How far the log ratio must exceed the neutral baseline before it starts to matter, in nats per
# word and per text. The latter is about what one marked word adds.
_WORD_SCALE, _TEXT_SCALE = 1e-3, 5.0

_BATCH_COUNTS_SCHEMA = (
    "bucket int, pairs binary, stems binary, tags binary, counts binary"
)
_BUCKET_COUNTS_SCHEMA = """
    previous bigint, word bigint, stem bigint, ordinary bigint, toxic bigint,
    ordinary_company bigint, toxic_company bigint, ordinary_followed bigint, toxic_followed bigint
"""


@dataclass(frozen=True)
class SmoothingConfig:
    """The Kneser-Ney discount and the thresholds for giving an n-gram class-specific counts.

    An n-gram is marked if a likelihood-ratio test (G at least ``min_evidence``) finds it more than
    ``min_ratio`` times as frequent in toxic text as in ordinary text.
    """

    discount: float = 0.75
    min_ratio: float = 3.0
    min_evidence: float = 7.88

    def limit(self, toxic_share: float) -> float:
        """Return the threshold that the toxic fraction of an n-gram's occurrences must exceed."""
        return (
            self.min_ratio
            * toxic_share
            / (self.min_ratio * toxic_share + 1 - toxic_share)
        )

    def fewest_occurrences(self, toxic_share: float) -> float:
        """Return the minimum count needed to mark an n-gram that occurs only in toxic text."""
        return self.min_evidence / (-2 * log(self.limit(toxic_share)))

    def is_marked(
        self, ordinary_col: str, toxic_col: str, toxic_share: float
    ) -> Column:
        """Return a boolean column that applies the G-test to two count columns."""
        threshold = self.limit(toxic_share)
        total = col(ordinary_col) + col(toxic_col)
        g_statistic = sum(
            when(
                count > 0, 2 * count * F.log(try_divide(count, total * share))
            ).otherwise(0)
            for count, share in (
                (col(toxic_col), threshold),
                (col(ordinary_col), 1 - threshold),
            )
        )
        return (col(toxic_col) > threshold * total) & (g_statistic >= self.min_evidence)


@dataclass(frozen=True)
class ToxicityModel:
    """The log-likelihood ratio of the two models, with a logistic calibration to a probability.

    Each word contributes ``neutral``, plus the ``weight`` of every ``key`` in ``weights`` that
    matches the word, its stem, its context (the previous word) or the bigram of context and word.
    """

    weights: DataFrame
    neutral: float
    intercept: float = 0.0
    slopes: tuple[float, ...] = (0.0, 0.0)

    def score(
        self, docs: DataFrame, weights_per_pass: int = WEIGHTS_PER_PASS
    ) -> DataFrame:
        """Add ``n_words``, ``log_ratio`` (toxic minus ordinary log-likelihood per word), ``score``.

        ``score`` is the probability of being toxic. Only ``text`` is read, lowercased and without
        ASCII punctuation. A null text or one without words gets the neutral score. Existing columns
        with these names are replaced, and each row is scored independently. A model with more than
        ``weights_per_pass`` weights is applied in several passes, with the same result.
        """
        *earlier_chunks, last_chunk = split_for_broadcast(
            self.weights, col("key"), lit(1), weights_per_pass
        )
        docs = docs.drop("log_ratio", "score").withColumn(
            "log_ratio", lit(self.neutral)
        )
        for chunk in earlier_chunks:
            docs = materialize(_add_mean_word_weights(docs, chunk))
        log_odds = self.intercept + sum(
            slope * x for slope, x in zip(self.slopes, self.signals())
        )
        return _add_mean_word_weights(docs, last_chunk).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )

    def signals(self) -> list[Column]:
        """Return the calibration features: the asinh-scaled excess of ``log_ratio`` over neutral.

        The per-word excess measures how toxic a text is. Its sum over the text measures confidence,
        since one outlier word raises the mean of a short text as much as many do in a long one.
        """
        excess = greatest(col("log_ratio") - self.neutral, lit(0.0))
        return [
            asinh(excess / _WORD_SCALE),
            asinh(excess * col("n_words") / _TEXT_SCALE),
        ]


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, smoothing: SmoothingConfig = SmoothingConfig()
) -> ToxicityModel:
    """Fit a model on every ``text`` whose ``doc_id`` has a ``toxic`` label (0 or 1).

    Null ids and null labels are ignored, and an id with conflicting labels counts as toxic. If
    either class has no text, the model gives every text the same score.
    """
    labels = labels.where(col("toxic").isNotNull()).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
    texts = docs.select("doc_id", "text")
    if is_broadcastable(labels):
        examples = texts.join(broadcast(labels), "doc_id").drop("doc_id")
    else:
        examples = prefilter_by_keys(texts, labels, "doc_id").join(labels, "doc_id")
        examples = materialize(examples.drop("doc_id"))

    bytes_by_class = dict(
        examples.groupBy("is_toxic").agg(F.sum(octet_length("text"))).collect()
    )
    ordinary_bytes, toxic_bytes = (
        bytes_by_class.get(is_toxic) or 0 for is_toxic in (False, True)
    )
    toxic_share = (toxic_bytes + 1) / (ordinary_bytes + toxic_bytes + 2)
    min_count = smoothing.fewest_occurrences(toxic_share)
    counts = materialize(
        _count_ngrams(examples, ordinary_bytes + toxic_bytes, min_count)
    )
    return _calibrate_model(
        _fit_log_ratio_model(counts, smoothing, toxic_share), examples
    )


def _extract_bigrams(
    texts: pa.Array,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize ``texts`` and return the words, previous-word ids, word ids and stem ids."""
    words = TokenizedTexts(pc.utf8_lower(texts), ALPHANUMERIC_BYTE_MASK)
    hashes = words.hashes(), words.stem_hashes(_STEM_CHARACTERS)
    ids, stems = (np.maximum(hashed >> 32, _START + 1) for hashed in hashes)
    return words, words.before(ids, _START), ids, stems


def _count_ngrams(examples: DataFrame, total_bytes: int, min_count: float) -> DataFrame:
    """Return partial counts for every word and full counts for the bigrams that could be marked.

    Bigrams are pre-aggregated per batch, shuffled as packed arrays and then merged per bucket.
    """
    batch_bytes = shuffle_group_bytes(total_bytes)
    num_buckets = choose_group_count(
        examples.sparkSession, total_bytes, 2 * batch_bytes
    )
    batch_schema = arrow_schema(_BATCH_COUNTS_SCHEMA)
    bucket_schema = arrow_schema(_BUCKET_COUNTS_SCHEMA)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", batch_bytes):
            yield from build_arrow_table(
                _count_batch_bigrams(batch, num_buckets), batch_schema
            ).to_batches()

    num_partitions = min(num_buckets, get_shuffle_partitions(examples.sparkSession))
    return (
        examples.mapInArrow(count_batches, _BATCH_COUNTS_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: build_arrow_table(
                _merge_bucket_counts(table, min_count), bucket_schema
            ),
            _BUCKET_COUNTS_SCHEMA,
        )
    )


def _count_batch_bigrams(batch: pa.RecordBatch, num_buckets: int) -> list:
    """Count each bigram per tag, which packs the class label and the preceding word's hash bucket."""
    words, previous_ids, ids, stems = _extract_bigrams(batch["text"])
    bigrams = (previous_ids << 32) | ids
    is_toxic = np.repeat(batch["is_toxic"].to_numpy(zero_copy_only=False), words.counts)
    tags = ((words.before(previous_ids) % _CONTEXT_HASH_BUCKETS) << 1) | is_toxic

    keys = mix64(bigrams) + tags * GOLDEN_GAMMA
    order = np.argsort(keys)
    offsets = group_offsets(keys[order])
    first_indices = order[offsets[:-1]]
    counts = np.diff(offsets).astype(np.uint32)

    # Each word's stem is only needed once. Zeroing the duplicates improves compression.
    is_duplicate = pd.Index(((stems << 32) | ids)[first_indices]).duplicated()
    stems = np.where(is_duplicate, _NO_WORD, stems[first_indices]).astype(np.uint32)

    bucket_ids = (mix64(bigrams[first_indices]) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_offsets = group_offsets(bucket_ids[order])
    columns = (
        bigrams[first_indices],
        stems,
        tags[first_indices].astype(np.uint8),
        counts,
    )
    return [
        bucket_ids[order[bucket_offsets[:-1]]],
        *(to_binary(column[order], bucket_offsets) for column in columns),
    ]


def _merge_bucket_counts(table: pa.Table, min_count: float) -> list:
    """Merge one bucket's partial counts into columns. Unigram rows have ``previous == _NO_WORD``."""
    bigrams, _ = from_binary(table["pairs"], np.uint64)
    order = np.argsort(bigrams)
    tags = from_binary(table["tags"], np.uint8)[0][order]
    counts = from_binary(table["counts"], np.uint32)[0][order]
    offsets = group_offsets(bigrams[order])
    bigrams = bigrams[order[offsets[:-1]]]
    stems = np.maximum.reduceat(
        from_binary(table["stems"], np.uint32)[0][order], offsets[:-1]
    )

    bigram_counts = pd.DataFrame(
        {"previous": bigrams >> 32, "word": bigrams & 0xFFFFFFFF, "stem": stems}
    )
    for label, name in enumerate(_CLASSES):
        bigram_counts[name] = segment_sums(counts * (tags & 1 == label), offsets)
    for label, name in enumerate(_CLASSES):
        context_bits = (tags & 1 == label).astype(np.uint64) << (tags >> 1)
        bigram_counts[f"{name}_company"] = np.bitwise_count(
            np.bitwise_or.reduceat(context_bits, offsets[:-1])
        )

    by_class = bigram_counts[list(_CLASSES)]
    continuation_counts = (by_class > 0).groupby(bigram_counts["word"]).sum()
    continuation_counts["stem"] = bigram_counts.groupby("word")["stem"].max()
    context_counts = (
        by_class.groupby(bigram_counts["previous"].rename("word"))
        .sum()
        .add_suffix("_followed")
    )
    word_counts = continuation_counts.join(context_counts, how="outer").reset_index()
    combined = pd.concat(
        [
            bigram_counts[bigram_counts["toxic_company"] >= min_count].astype(float),
            word_counts.astype(float),
        ]
    )
    return list(combined.fillna(_NO_WORD).to_numpy(np.int64).T)


def _fit_log_ratio_model(
    counts: DataFrame, smoothing: SmoothingConfig, toxic_share: float
) -> ToxicityModel:
    """Compute the log-likelihood ratio weights using the formulas in the module docstring."""

    def discounted_count(name: str) -> Column:
        return greatest(col(name) - smoothing.discount, lit(0.0))

    def own_count(name: str) -> Column:
        return when(col("is_marked"), discounted_count(name)).otherwise(0.0)

    def log_ratio(by_class: dict[str, Column]) -> Column:
        return F.log(by_class["toxic"] / by_class["ordinary"])

    is_marked = smoothing.is_marked(*_CLASSES, toxic_share)
    count_aggs = (
        F.sum(name).alias(name) for k in _CLASSES for name in (k, f"{k}_followed")
    )
    words = counts.where(col("previous") == _NO_WORD).groupBy("word")
    words = words.agg(F.max("stem").alias("stem"), *count_aggs)
    words = materialize(words.withColumn("is_marked", is_marked))
    residual_aggs = (F.sum(col(k) - own_count(k)).alias(k) for k in _CLASSES)
    stems = words.groupBy("stem").agg(
        *residual_aggs, *(F.sum(k).alias(f"{k}_total") for k in _CLASSES)
    )
    stems = materialize(stems.withColumn("is_marked", is_marked))

    sums = (
        F.sum(x) for k in _CLASSES for x in (f"{k}_total", k, col(k) - own_count(k))
    )
    sums = [(x or 0) + 1 for x in stems.agg(*sums).first()]
    total, pooled, freed = (dict(zip(_CLASSES, sums[i::3])) for i in range(3))
    neutral = log(freed["toxic"] / total["toxic"]) - log(
        freed["ordinary"] / total["ordinary"]
    )

    shared_stem = sum(map(col, _CLASSES)) / sum(pooled.values())
    backoff_cols = (
        (own_count(k) / shared_stem + freed[k]).alias(f"{k}_backoff") for k in _CLASSES
    )
    stems = stems.where("is_marked").select("stem", *backoff_cols)
    backoff = {k: coalesce(f"{k}_backoff", lit(freed[k])) / total[k] for k in _CLASSES}
    shared = sum(col(k) - own_count(k) for k in _CLASSES) / sum(pooled.values())
    unigram_prob = {k: own_count(k) / total[k] + backoff[k] * shared for k in _CLASSES}
    words_with_backoff = skew_safe_join(words, stems, ["stem"])

    bigrams = counts.where(
        (col("previous") != _NO_WORD)
        & is_marked
        & smoothing.is_marked("ordinary_company", "toxic_company", toxic_share)
    ).select(
        "previous", "word", *(discounted_count(k).alias(f"{k}_own") for k in _CLASSES)
    )
    bigrams = materialize(bigrams)
    contexts = (
        bigrams.groupBy("previous")
        .agg(*(F.sum(f"{k}_own").alias(f"{k}_kept") for k in _CLASSES))
        .join(words.withColumnRenamed("word", "previous"), "previous")
    )
    context_total = {k: col(f"{k}_followed") + 1 for k in _CLASSES}
    context_freed = {k: context_total[k] - col(f"{k}_kept") for k in _CLASSES}
    word_probs = words_with_backoff.select(
        "word", *(unigram_prob[k].alias(f"{k}_chance") for k in _CLASSES)
    )
    bigrams = skew_safe_join(
        skew_safe_join(bigrams, word_probs, ["word"], "inner"),
        contexts,
        ["previous"],
        "inner",
    )
    lift = {
        k: 1 + col(f"{k}_own") / (context_freed[k] * col(f"{k}_chance"))
        for k in _CLASSES
    }

    context_key = shiftleft("previous", 32)
    stem_key = shiftleft("stem", 32).bitwiseOR(_START)
    weights = (
        words_with_backoff.where("is_marked")
        .select("word", log_ratio(unigram_prob) - log_ratio(backoff))
        .union(stems.select(stem_key, log_ratio(backoff) - neutral))
        .union(
            contexts.select(
                context_key,
                log_ratio({k: context_freed[k] / context_total[k] for k in _CLASSES}),
            )
        )
        .union(bigrams.select(context_key.bitwiseOR(col("word")), log_ratio(lift)))
    )
    return ToxicityModel(materialize(weights.toDF("key", "weight")), neutral)


def _add_mean_word_weights(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each text's mean per-word weight to its ``log_ratio``, and set ``n_words``."""

    def build_lookup(table: pa.Table) -> tuple[pd.Index, np.ndarray]:
        # Missing keys get index -1, which selects the appended zero weight.
        return pd.Index(table["key"].to_numpy()), np.append(
            table["weight"].to_numpy(), 0.0
        )

    lookup = WorkerSingleton(docs.sparkSession, build_lookup, weights.toArrow())

    def score_batch(texts: pa.Array, log_ratios: pa.Array) -> list:
        key_index, values = lookup.get()
        words, previous_ids, ids, stems = _extract_bigrams(texts)
        keys = (
            ids,
            (stems << 32) | _START,
            previous_ids << 32,
            (previous_ids << 32) | ids,
        )
        word_weights = sum(
            values[key_index.get_indexer(key.view(np.int64))] for key in keys
        )
        means = segment_sums(word_weights, words.bounds) / np.maximum(words.counts, 1)
        return [words.counts, log_ratios.to_numpy() + means]

    return append_arrow_columns(
        docs,
        score_batch,
        "n_words bigint, log_ratio double",
        reads=["text", "log_ratio"],
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on the examples' signals, aggregated into a few thousand bins."""
    histogram = (
        model.score(examples)
        .groupBy(*(F.round(signal, 1) for signal in model.signals()))
        .agg(F.count("*"), count_if("is_toxic"))
    )
    *signals, bin_counts, toxic_counts = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    features = np.column_stack([np.ones_like(bin_counts), *signals])
    # Newton steps with a fixed Hessian bound cannot overshoot, even if the classes are separable.
    l2_penalty = 0.1
    inv_hessian = np.linalg.inv(
        features.T * bin_counts / 4 @ features + l2_penalty * np.eye(3)
    )
    coefs = np.zeros(3)
    for _ in range(2_000):
        coefs += inv_hessian @ (
            features.T @ (toxic_counts - bin_counts * sigmoid(features @ coefs))
            - l2_penalty * coefs
        )
    return replace(model, intercept=float(coefs[0]), slopes=tuple(coefs[1:].tolist()))
