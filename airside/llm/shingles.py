"""Bags of word shingles, and exact weighted Jaccard similarity within a small group of texts."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airside.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    group_offsets,
    segment_sums,
    segment_indices,
)
from airside.llm.words import TokenizedTexts, compute_rolling_hashes

# Elements found in more than this fraction of a group's bags are compared using a dense matrix,
# and the rest using an inverted index.
_FREQUENT_SHINGLE_SHARE = 1 / 16


class Bags(NamedTuple):
    """Shingle multisets in CSR layout.

    Bag ``i`` has the distinct ``shingles[bounds[i]:bounds[i + 1]]``, with frequencies in ``counts``.
    """

    shingles: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "Bags":
        """Build bags of hashed shingles from lowercased texts.

        A text with fewer than ``shingle_size`` words produces a single shingle.
        """
        words = TokenizedTexts(pc.utf8_lower(texts))
        sizes = np.maximum(words.counts - shingle_size + 1, 1)
        text_indices, positions = segment_indices(sizes)
        lengths = np.minimum(words.counts, shingle_size)[text_indices]
        shingles = compute_rolling_hashes(
            words.hashes(), words.bounds[text_indices] + positions, lengths
        )
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        run_starts = np.flatnonzero(
            (positions == 0) | (shingles != np.roll(shingles, 1))
        )
        counts = np.diff(run_starts, append=len(shingles))
        return cls(shingles[run_starts], counts, np.searchsorted(run_starts, offsets))

    def batches(self, batch_size: int) -> Iterator["Bags"]:
        """Yield the bags in batches of up to ``batch_size``."""
        for start in range(0, len(self.bounds) - 1, batch_size):
            offsets = self.bounds[start : start + batch_size + 1]
            batch_slice = slice(offsets[0], offsets[-1])
            yield Bags(
                self.shingles[batch_slice],
                self.counts[batch_slice],
                offsets - offsets[0],
            )

    def similarities(self, query_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the weighted Jaccard similarity of each query bag to every bag."""
        # Convert multisets to sets by treating each occurrence of a shingle as a distinct element.
        shingle_indices, occurrences = segment_indices(self.counts)
        elements = (
            self.shingles[shingle_indices] + occurrences.view(np.uint64) * GOLDEN_GAMMA
        )
        sizes = segment_sums(self.counts, self.bounds)
        order = np.argsort(elements)
        posting_offsets = group_offsets(elements[order])
        postings = segment_indices(sizes)[0][order]
        frequencies = np.diff(posting_offsets)

        is_frequent = frequencies > max(1, _FREQUENT_SHINGLE_SHARE * len(sizes))
        matrix = np.zeros((len(sizes), is_frequent.sum()), np.float32)
        matrix[
            postings[np.repeat(is_frequent, frequencies)],
            segment_indices(frequencies[is_frequent])[0],
        ] = 1
        sparse_frequencies = np.where(is_frequent, 0, frequencies)
        element_ids = np.empty(len(order), np.int64)
        element_ids[order] = segment_indices(frequencies)[0]

        bag_offsets = sizes_to_offsets(sizes)
        for query, dense_overlap in zip(
            query_indices, matrix[query_indices] @ matrix.T
        ):
            query_elements = element_ids[bag_offsets[query] : bag_offsets[query + 1]]
            element_indices, positions = segment_indices(
                sparse_frequencies[query_elements]
            )
            sparse_overlap = np.bincount(
                postings[posting_offsets[query_elements][element_indices] + positions],
                minlength=len(sizes),
            )
            intersection = sparse_overlap + dense_overlap
            yield intersection / (sizes[query] + sizes - intersection)
