"""Deduplicate repeated passages across a corpus by iteratively doubling the window length.

A window of words can only be a duplicate if every shorter window inside it is. The search starts
with short windows, which need only a few bytes each, and doubles the length only where all of them
are duplicated. Each round prunes the candidates, and a chunk with none left sends no more requests.
Doubling stops at the target window length, since any longer repeat is a union of such windows.

The texts are shuffled once, into chunks. In each round, a chunk hash-partitions its distinct
windows into buckets, so even a passage found in a third of all documents adds only one entry per
chunk to its bucket. A bucket responds with one bit per window, in request order, so positions are
never shuffled. Every step is deterministic, so Spark can safely retry or recompute it.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from airside.llm.arrays import from_binary, group_offsets, to_binary, find_true_runs
from airside.llm.batches import (
    ColumnAppender,
    arrow_schema,
    shuffle_group_bytes,
    choose_group_count,
    build_arrow_table,
)
from airside.llm.words import (
    SPANS_SCHEMA,
    TokenizedTexts,
    merged,
    compute_rolling_hashes,
)
from airside.session import get_shuffle_partitions

# ``candidates`` holds a chunk's state. It is attached to one request and echoed in the response.
_LOOKUP_REQUEST_SCHEMA = (
    "chunk int, bucket int, keys binary, doc_ids binary, candidates binary"
)
_LOOKUP_RESPONSE_SCHEMA = "chunk int, bucket int, bits binary, candidates binary"


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    initial_length: int = 5,
    chunk_bytes: int | None = None,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id`` and then by start position, and the first is kept. Words
    are split on ASCII whitespace and compared without normalisation, using two independent hashes.
    All windows are evaluated against the original input. ``chunk_bytes`` limits the text held by a
    worker, and by default scales with the corpus size.

    Returns every row with its ``text`` deduplicated, plus ``n_words``, ``n_removed`` and the
    ``removed`` word ranges. Existing columns with these names are replaced, and all others are
    kept. Text that is null, empty or shorter than a window is unchanged. Rows with the same id are
    ordered by text, so a duplicate row has its words removed. Rows with a null id sort last.
    """
    if window < 2 or initial_length < 1:
        raise ValueError("A window needs two words, and the first level one")
    spark = docs.sparkSession
    added_schema = (
        f"text string, n_words bigint, n_removed bigint, removed {SPANS_SCHEMA}"
    )
    appender = ColumnAppender(docs, ["doc_id", "text"], added_schema)
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_groups = choose_group_count(
        spark, total_bytes, chunk_bytes or shuffle_group_bytes(total_bytes)
    )
    rounds = [
        _LookupRound(length, window, num_groups)
        for length in _lengths(initial_length, window)
    ]
    request_schema = arrow_schema(_LOOKUP_REQUEST_SCHEMA)
    response_schema = arrow_schema(_LOOKUP_RESPONSE_SCHEMA)

    def repartition_and_group(rows: DataFrame, column: str) -> GroupedData:
        return rows.repartitionById(
            min(num_groups, get_shuffle_partitions(spark)), column
        ).groupBy(column)

    def run_lookup(requests_df: DataFrame, lookup_round: _LookupRound) -> GroupedData:
        responses_df = repartition_and_group(requests_df, "bucket").applyInArrow(
            lambda requests: build_arrow_table(
                lookup_round.answer(requests), response_schema
            ),
            _LOOKUP_RESPONSE_SCHEMA,
        )
        return repartition_and_group(responses_df, "chunk")

    def build_initial_requests(rows: pa.Table) -> pa.Table:
        chunk = _DocumentChunk(rows)
        return build_arrow_table(
            rounds[0].ask(chunk, chunk.words.remaining() >= window), request_schema
        )

    def make_request_builder(
        current_round: _LookupRound, next_round: _LookupRound
    ) -> Callable:
        def build_next_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
            chunk = _DocumentChunk(rows)
            return build_arrow_table(
                next_round.ask(chunk, current_round.survivors(chunk, responses)),
                request_schema,
            )

        return build_next_requests

    def remove_duplicate_spans(rows: pa.Table, responses: pa.Table) -> pa.Table:
        chunk = _DocumentChunk(rows)
        is_duplicate = rounds[-1].survivors(chunk, responses)
        return appender.attach(chunk.rows, chunk.cut(is_duplicate, window))

    chunk_id = pmod(xxhash64("doc_id"), lit(num_groups)).cast("int")
    chunks = repartition_and_group(
        appender.enter(docs).withColumn("chunk", chunk_id), "chunk"
    )
    requests_df = chunks.applyInArrow(build_initial_requests, _LOOKUP_REQUEST_SCHEMA)
    for current_round, next_round in pairwise(rounds):
        cogrouped = chunks.cogroup(run_lookup(requests_df, current_round))
        requests_df = cogrouped.applyInArrow(
            make_request_builder(current_round, next_round), _LOOKUP_REQUEST_SCHEMA
        )
    cogrouped = chunks.cogroup(run_lookup(requests_df, rounds[-1]))
    return appender.leave(
        cogrouped.applyInArrow(remove_duplicate_spans, appender.schema)
    )


def _lengths(initial_length: int, window: int) -> list[int]:
    lengths = [min(initial_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


class _DocumentChunk:
    """A group of documents, sorted by id and tokenized into words."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["chunk"][0].as_py()
        self.words = TokenizedTexts(self.rows["text"])
        self.hashes = self.words.hashes()

    def doc_ids(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the id of the document that contains each of the given words."""
        ids = self.rows["doc_id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        return np.repeat(ids.to_numpy(), self.words.counts)[word_indices]

    def cut(self, is_start: np.ndarray, window: int) -> list:
        """Remove the windows whose starts are flagged in ``is_start``; return the output columns."""
        run_starts, run_ends = find_true_runs(is_start)
        text_indices = self.words.owners()[run_starts]
        spans = (
            np.column_stack([run_starts, run_ends + window - 1])
            - self.words.bounds[text_indices, None]
        )
        removed = [[] for _ in range(len(self.rows))]
        for text_index, span in zip(text_indices, spans.tolist()):
            removed[text_index].append(span)
        removed = list(map(merged, removed))
        deduped_texts = self.words.without(
            {
                text_index: text_spans
                for text_index, text_spans in enumerate(removed)
                if text_spans
            }
        )
        n_removed = [
            sum(end - start for start, end in text_spans) for text_spans in removed
        ]
        return [deduped_texts, self.words.counts, n_removed, removed]


class _DistinctWindows:
    """The distinct windows of a given length among those that begin at ``starts``.

    ``asked`` holds their indices sorted by bucket, the order used in requests and responses.
    """

    def __init__(
        self, chunk: _DocumentChunk, starts: np.ndarray, length: int, num_buckets: int
    ):
        keys = compute_rolling_hashes(chunk.hashes, starts, length)
        order = np.argsort(keys)
        keys, self.starts = keys[order], starts
        offsets = group_offsets(keys)
        self.keys = keys[offsets[:-1]]
        self.sizes = np.diff(offsets)
        self.firsts = np.minimum.reduceat(starts[order], offsets[:-1])

        bucket_ids = (
            compute_rolling_hashes(chunk.hashes, self.firsts, length, family=1)
            % num_buckets
        )
        bucket_ids = bucket_ids.astype(np.min_scalar_type(num_buckets))
        self.asked = np.argsort(bucket_ids, kind="stable")
        self.buckets = bucket_ids[self.asked]


class _LookupRound:
    """One round of duplicate lookups for the ``length``-word windows within the candidates.

    A candidate is a position where a full-length duplicate window may still start. Rounds below the
    full length check whether a window occurs anywhere else. False positives only add a little work
    later, so 32-bit keys are enough. The full-length round checks whether a window occurs earlier.
    """

    def __init__(self, length: int, window: int, num_buckets: int):
        self._length, self._buckets = length, num_buckets
        self._slack = window - length
        self._key_type = np.uint32 if self._slack else np.uint64

    def _windows(
        self, chunk: _DocumentChunk, candidates: np.ndarray
    ) -> _DistinctWindows:
        is_needed = candidates.copy()
        for shift in range(1, self._slack + 1):
            is_needed[shift:] |= candidates[:-shift]
        return _DistinctWindows(
            chunk, np.flatnonzero(is_needed), self._length, self._buckets
        )

    def ask(self, chunk: _DocumentChunk, candidates: np.ndarray) -> list:
        """Build the request columns for a chunk, with one row per bucket."""
        windows = self._windows(chunk, candidates)
        offsets = group_offsets(windows.buckets)
        buckets = windows.buckets[offsets[:-1]]
        keys = to_binary(windows.keys[windows.asked].astype(self._key_type), offsets)
        doc_ids = [None] * len(buckets)
        if not self._slack:
            doc_ids = to_binary(chunk.doc_ids(windows.firsts[windows.asked]), offsets)
        states = [None] * len(buckets)
        if states:
            states[chunk.number % len(states)] = np.packbits(candidates).tobytes()
        return [[chunk.number] * len(buckets), buckets, keys, doc_ids, states]

    def answer(self, requests: pa.Table) -> list:
        """Build the response columns for a bucket, with one row per chunk."""
        keys, request_offsets = from_binary(requests["keys"], self._key_type)
        order = np.argsort(keys)
        key_offsets = group_offsets(keys[order])
        sizes = np.diff(key_offsets)
        is_match = np.empty(len(keys), bool)
        if self._slack:
            is_match[order] = np.repeat(sizes > 1, sizes)
        else:
            doc_ids = from_binary(requests["doc_ids"], np.int64)[0][order]
            is_match[order] = doc_ids > np.repeat(
                np.minimum.reduceat(doc_ids, key_offsets[:-1]), sizes
            )
        bits = [
            np.packbits(is_match[start:end]).tobytes()
            for start, end in pairwise(request_offsets)
        ]
        return [requests["chunk"], requests["bucket"], bits, requests["candidates"]]

    def survivors(self, chunk: _DocumentChunk, responses: pa.Table) -> np.ndarray:
        """Return the mask of a chunk's candidates that remain after applying the responses."""
        if not len(responses):
            return np.zeros(len(chunk.hashes), bool)
        candidates = _unpack_bits(
            responses["candidates"].drop_null()[0].as_py(), len(chunk.hashes)
        )
        windows = self._windows(chunk, candidates)
        bitmaps = responses.sort_by("bucket")["bits"].to_pylist()
        is_match = np.empty(len(windows.asked), bool)
        is_match[windows.asked] = np.concatenate(
            list(map(_unpack_bits, bitmaps, np.diff(group_offsets(windows.buckets))))
        )

        # Any occurrence after the first in a chunk has an earlier copy, so it needs no lookup.
        is_duplicate = np.zeros(len(candidates), bool)
        is_duplicate[windows.starts] = True
        is_duplicate[windows.firsts] = (
            (is_match | (windows.sizes > 1)) if self._slack else is_match
        )
        for shift in range(self._slack + 1):
            candidates[: len(is_duplicate) - shift] &= is_duplicate[shift:]
        return candidates


def _unpack_bits(bits: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=count).view(bool)
