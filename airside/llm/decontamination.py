"""Remove benchmark text from training documents.

The benchmark items are compiled into a generalised suffix automaton that is broadcast to every
worker. Documents are matched within their partitions, so the corpus is never shuffled.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, octet_length, struct

from airside.llm.arrays import find_true_runs
from airside.llm.batches import (
    WorkerSingleton,
    append_arrow_columns,
    split_for_broadcast,
)
from airside.llm.suffix_automaton import SuffixAutomaton
from airside.llm.words import (
    ALPHANUMERIC_BYTE_MASK,
    SPANS_SCHEMA,
    Span,
    TokenizedTexts,
    merged,
)
from airside.sources.scratch import materialize

# Bytes of benchmark text per automaton. The automaton needs roughly 100 times as much memory.
AUTOMATON_BYTES = 2 << 20


@dataclass(frozen=True)
class MatchThresholds:
    """A match must be at least ``words`` long or cover the fraction ``coverage`` of its item."""

    words: int = 10
    coverage: float = 1.0

    def window(self, item_words: int) -> int:
        """Return the minimum match length for an item with ``item_words`` words."""
        return max(1, min(self.words, ceil(self.coverage * item_words)))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchThresholds = MatchThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove spans of ``text`` that match a benchmark item (``item_id``, ``text``) per ``limits``.

    Words are runs of digits, letters and non-ASCII characters; matching ignores ASCII case.
    Every row is returned with its cleaned ``text``, plus ``n_words``, ``n_hit``, the matched word
    ranges ``hits`` and the sorted, distinct matched ``item_ids`` (as strings). These overwrite any
    existing columns of the same names; all other columns are preserved.

    Null and empty texts have no words, in both documents and items. Duplicate documents are
    processed independently. Matches of an item with a null id are removed but not listed, and an
    empty benchmark removes nothing. A benchmark larger than ``automaton_bytes`` is processed in
    multiple passes, with the same result.
    """
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    *leading_chunks, last_chunk = split_for_broadcast(
        items, struct("item_id", "text"), octet_length("text"), automaton_bytes
    )
    docs = docs.drop("hits", "item_ids").withColumns(
        {"hits": array().cast(SPANS_SCHEMA), "item_ids": array().cast("array<string>")}
    )
    for chunk in leading_chunks:
        docs = materialize(_add_matches(docs, chunk, limits, cut=False))
    return _add_matches(docs, last_chunk, limits, cut=True)


def _add_matches(
    docs: DataFrame, items: DataFrame, limits: MatchThresholds, cut: bool
) -> DataFrame:
    """Merge the matches against ``items`` with those from earlier passes."""
    matcher = WorkerSingleton(
        docs.sparkSession, partial(_BenchmarkMatcher, limits=limits), items.toArrow()
    )

    def match_batch(
        texts: pa.Array, existing_hits: pa.Array, existing_ids: pa.Array
    ) -> list:
        words = _tokenize(texts)
        hits = [
            [tuple(span.values()) for span in spans]
            for spans in existing_hits.to_pylist()
        ]
        item_ids = existing_ids.to_pylist()
        for text_idx, (spans, matched_ids) in matcher.get().find(words).items():
            hits[text_idx] = merged(hits[text_idx] + spans)
            item_ids[text_idx] = sorted(matched_ids.union(item_ids[text_idx]) - {None})
        n_hit = [sum(end - start for start, end in spans) for spans in hits]
        return [
            _without(texts, hits) if cut else texts,
            words.counts,
            n_hit,
            hits,
            item_ids,
        ]

    added_schema = f"text string, n_words bigint, n_hit bigint, hits {SPANS_SCHEMA}, item_ids array<string>"
    return append_arrow_columns(
        docs, match_batch, added_schema, reads=["text", "hits", "item_ids"]
    )


def _tokenize(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    return TokenizedTexts(pc.ascii_lower(texts), ALPHANUMERIC_BYTE_MASK)


def _without(texts: pa.Array, hits: list[list[Span]]) -> pa.Array:
    has_hits = pa.array([bool(spans) for spans in hits])
    cleaned = TokenizedTexts(texts.filter(has_hits), ALPHANUMERIC_BYTE_MASK).without(
        dict(enumerate(filter(None, hits)))
    )
    return pc.replace_with_mask(texts, has_hits, cleaned)


class _BenchmarkMatcher:
    """Match texts against benchmark items using a suffix automaton over their vocabulary."""

    def __init__(self, items: pa.Table, limits: MatchThresholds):
        words = _tokenize(items["text"])
        symbols, vocabulary = pd.factorize(words.hashes())
        sequences = [
            (item_id, symbols[start:end].tolist(), limits.window(end - start))
            for item_id, (start, end) in zip(
                items["item_id"].to_pylist(), pairwise(words.bounds)
            )
            if end > start
        ]
        self._vocabulary = pd.Index(vocabulary)
        self._automaton = SuffixAutomaton(sequences)
        self._shortest = min((window for _, _, window in sequences), default=1)

    def find(self, words: TokenizedTexts) -> dict[int, tuple[list[Span], set]]:
        """Return the matched word ranges and item ids for each text that has a match.

        The automaton resets at each out-of-vocabulary word and at the start of each text, so only
        runs between resets that reach the minimum match length need to be scanned.
        """
        symbols = np.insert(
            self._vocabulary.get_indexer(words.hashes()), words.bounds[:-1], -1
        )
        text_starts = words.bounds[:-1] + np.arange(1, len(words.bounds))
        run_starts, run_ends = find_true_runs(symbols >= 0)
        is_long_enough = run_ends - run_starts >= self._shortest
        run_starts = run_starts[is_long_enough]
        run_ends = run_ends[is_long_enough]
        text_indices = np.searchsorted(text_starts, run_starts, side="right") - 1

        matches = defaultdict(lambda: ([], set()))
        offsets = run_starts - text_starts[text_indices]
        for text_idx, offset, run_start, run_end in zip(
            text_indices.tolist(), offsets.tolist(), run_starts, run_ends
        ):
            for start, stop, item_ids in self._automaton.occurrences(
                symbols[run_start:run_end].tolist()
            ):
                matches[text_idx][0].append((offset + start, offset + stop))
                matches[text_idx][1].update(item_ids)
        return matches
