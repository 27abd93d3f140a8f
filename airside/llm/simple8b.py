"""Simple-8b integer compression: pack as many ids as fit per 64-bit word (Anh and Moffat, 2010).

The top four bits of a word are a selector that determines how the other 60 are split into slots.
Words never cross block boundaries, so each block can be decoded independently and encoding is
vectorised across blocks.

Each slot stores an id plus one. Zero is an escape code that refers to the next id in a separate
exception list. Rare large ids are stored there so they do not force wider slots for adjacent ids.
"""

from dataclasses import dataclass

import numpy as np

from airside.llm.arrays import sizes_to_offsets

BLOCK_IDS = 1024
MAX_ESCAPED_SHARE = 1 / 16

# Slots per word and bits per slot for each of the 16 selectors.
SLOTS_PER_SELECTOR = np.array(
    [240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
)
BITS_PER_SLOT = 60 // SLOTS_PER_SELECTOR

_WIDEST_SELECTOR = len(SLOTS_PER_SELECTOR) - 1


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded ids, in blocks of ``BLOCK_IDS``.

    Block ``b`` starts at ``words[word_offsets[b]]`` and ``escaped[escape_offsets[b]]``. Both offset
    arrays end with the total length.
    """

    words: np.ndarray
    word_offsets: np.ndarray
    escaped: np.ndarray
    escape_offsets: np.ndarray

    def unpack(self, start: int, end: int) -> np.ndarray:
        """Return the ids at positions ``[start, end)``, decoding only the blocks that hold them."""
        start_block = start // BLOCK_IDS
        end_block = -(-end // BLOCK_IDS)
        slots = _unpack_words(
            self.words[self.word_offsets[start_block] : self.word_offsets[end_block]]
        )
        ids = slots - np.uint32(1)
        ids[slots == 0] = self.escaped[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS]


def pack(ids: np.ndarray) -> PackedIds:
    """Encode unsigned ids of up to 32 bits."""
    slots = ids.astype(np.uint32) + np.uint32(1)
    escape_indices = np.flatnonzero(ids >= _escape_threshold(ids))
    slots[escape_indices] = 0

    block_offsets = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    selectors = _densest_selectors(slots)
    word_starts = _find_word_starts(selectors, block_offsets)
    return PackedIds(
        words=_pack_words(slots, word_starts, selectors[word_starts]),
        word_offsets=np.searchsorted(word_starts, block_offsets),
        escaped=ids[escape_indices],
        escape_offsets=np.searchsorted(escape_indices, block_offsets),
    )


def _escape_threshold(ids: np.ndarray) -> int:
    """Return the smallest id that overflows the narrowest slot able to hold nearly all ids."""
    threshold = (1 << 32) - 1
    for bits in BITS_PER_SLOT[-2:1:-1].tolist():
        if np.count_nonzero(ids >= (1 << bits) - 1) > MAX_ESCAPED_SHARE * len(ids):
            break
        threshold = (1 << bits) - 1
    return threshold


def _densest_selectors(slots: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values starting there."""
    selectors = np.full(len(slots), _WIDEST_SELECTOR, np.uint8)
    rolling_max = slots
    for selector in reversed(range(_WIDEST_SELECTOR)):
        step = SLOTS_PER_SELECTOR[selector] - SLOTS_PER_SELECTOR[selector + 1]
        rolling_max = np.maximum(rolling_max[:-step], rolling_max[step:])
        fits = rolling_max < (1 << int(BITS_PER_SLOT[selector]))
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return each word's start position. Selectors that would overrun a block are widened in place."""
    min_selector_by_remaining = np.searchsorted(
        -SLOTS_PER_SELECTOR, -np.arange(BLOCK_IDS + 1)
    )
    is_start = np.zeros(len(selectors), bool)
    positions = block_offsets[:-1]
    block_ends = block_offsets[1:]
    while len(positions):
        word_selectors = np.maximum(
            selectors[positions], min_selector_by_remaining[block_ends - positions]
        )
        selectors[positions], is_start[positions] = word_selectors, True
        positions = positions + SLOTS_PER_SELECTOR[word_selectors]
        has_remaining = positions < block_ends
        positions = positions[has_remaining]
        block_ends = block_ends[has_remaining]
    return np.flatnonzero(is_start)


def _pack_words(
    slots: np.ndarray, word_starts: np.ndarray, selectors: np.ndarray
) -> np.ndarray:
    words = np.zeros(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for slot in range(SLOTS_PER_SELECTOR[selector]):
            packed |= slots[slot:][starts].astype(np.uint64) << int(
                slot * BITS_PER_SLOT[selector]
            )
        words[word_indices] = packed
    return words


def _unpack_words(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    offsets = sizes_to_offsets(SLOTS_PER_SELECTOR[selectors])
    slots = np.zeros(offsets[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS_PER_SLOT[selector])
        starts = offsets[word_indices]
        packed = words[word_indices]
        for slot in range(SLOTS_PER_SELECTOR[selector]):
            slots[slot:][starts] = (packed >> slot * bits) & ((1 << bits) - 1)
    return slots
