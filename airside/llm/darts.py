"""DartMinHash signatures for estimating weighted Jaccard similarity (Christiani, 2020).

Each element maps to a strip of the weight-rank plane, in which hashing generates points ("darts")
as a unit-rate Poisson process. A dart hits a set if it lies below the weight of its element. Each
dart is hashed to one signature bucket, and each bucket keeps its lowest-ranked hit. Two sets agree
in a bucket with probability equal to their weighted Jaccard similarity.

Only darts of low enough rank to matter are generated. A signature of length k over n elements
therefore costs about O(n + k log k), compared with O(nk) for k independent MinHashes.
"""

from math import exp, factorial, log

import numpy as np

from airside.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    segment_sums,
    segment_indices,
)

# Poisson(1) CDF of the number of darts in a unit cell, scaled to 32 bits.
_POISSON_CDF = (
    np.cumsum([exp(-1) / factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)

# The low bits of a dart's hash are the fractional part of its rank; the high bits select its bucket.
_FRACTION_BITS = 40
_FRACTION_MASK = (1 << _FRACTION_BITS) - 1
_NO_DART = np.iinfo(np.uint64).max


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one signature of length ``num_hashes`` per weighted set.

    Each value is the minimum dart rank in its bucket, which also identifies the dart. Set ``i``
    consists of the distinct 64-bit ``elements[offsets[i]:offsets[i + 1]]``, with positive weights.
    Strips are divided into unit cells, which suits weights on the scale of counts. All empty sets
    get the same signature.
    """
    # Each grid column spans one unit of an element's weight; the last may be only partly covered.
    columns_per_element = np.ceil(weights).astype(np.int64)
    element_idx, unit_idx = segment_indices(columns_per_element)
    column_hashes = mix64(
        elements[element_idx] + unit_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    coverage = weights[element_idx] - unit_idx
    column_offsets = sizes_to_offsets(columns_per_element)[offsets]
    columns_per_set = np.diff(column_offsets)
    total_weights = segment_sums(weights, offsets)

    signatures = np.full((len(total_weights), num_hashes), _NO_DART, np.uint64)
    next_rank = np.zeros(len(total_weights), np.int64)
    pending = np.flatnonzero(columns_per_set)
    target_darts = num_hashes * (log(num_hashes) + 0.5)
    while len(pending):
        rank_steps = np.ceil(target_darts / total_weights[pending]).astype(np.int64)
        pending_idx, step = segment_indices(rank_steps)
        set_ids = pending[pending_idx]
        ranks = (next_rank[set_ids] + step).view(np.uint64)

        row, column = segment_indices(columns_per_set[set_ids])
        column += column_offsets[set_ids][row]
        cell, darts = _generate_darts(
            mix64(column_hashes[column] ^ mix64(ranks + GOLDEN_GAMMA)[row])
        )
        if coverage.min() < 1:
            is_hit = mix64(darts) / 2.0**64 < coverage[column[cell]]
            cell, darts = cell[is_hit], darts[is_hit]

        row = row[cell]
        buckets = ((darts >> _FRACTION_BITS) * num_hashes) >> (64 - _FRACTION_BITS)
        dart_ranks = (ranks << _FRACTION_BITS)[row] | (darts & _FRACTION_MASK)
        np.minimum.at(
            signatures.ravel(),
            (set_ids * num_hashes)[row] + buckets.view(np.int64),
            dart_ranks,
        )

        next_rank[pending] += rank_steps
        pending = pending[(signatures[pending] == _NO_DART).any(axis=1)]
        target_darts = 1.5 * num_hashes
    return signatures


def _generate_darts(cell_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Generate the darts in the given unit cells and return each dart's cell index and hash."""
    draws = cell_hashes.astype(np.uint32)
    counts = np.zeros(len(cell_hashes), np.uint8)
    for threshold in _POISSON_CDF:
        counts += draws > threshold
    cell, dart_idx = segment_indices(counts)
    return cell, mix64(
        cell_hashes[cell] + (dart_idx + 1).view(np.uint64) * GOLDEN_GAMMA
    )
