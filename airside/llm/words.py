"""Vectorised word tokenization into flat arrays, without creating a Python object per word."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airside.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    from_binary,
    mix64,
    find_true_runs,
)

# Lookup tables for which UTF-8 bytes belong to a word: everything except ASCII whitespace, or only
# digits, letters and non-ASCII bytes.
NON_SPACE_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTE_MASK = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"
Span = tuple[int, int]

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_LENGTH = 40
# Byte length of a UTF-8 character, indexed by its leading byte.
_UTF8_CHAR_LENGTHS = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0]).astype(np.uint8)


class TokenizedTexts:
    """A batch of texts split into words, indexed across the whole batch. A null text has no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` has ``counts[t]`` words, starting at word
    index ``bounds[t]``.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_byte_mask: bytes = NON_SPACE_BYTE_MASK,
    ):
        self._texts = (
            texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        )
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        separated = pc.binary_join_element_wise(self._texts.fill_null(""), empty, space)
        data, self._text_bounds = from_binary(separated, np.uint8)
        # Pad the buffer so that an 8-byte read from the start of any word stays in bounds.
        self.data = b"".join([data.data, b" " * 8])
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data.translate(word_byte_mask), bool)
        )
        self.bounds = np.searchsorted(self.starts, self._text_bounds)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.starts))

    def before(self, values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        """Lag ``values`` by one word, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = fill_value
        return shifted

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        return self._hashes_up_to(self.ends)

    def stem_hashes(self, num_chars: int) -> np.ndarray:
        """Return a 64-bit hash of each word truncated to at most ``num_chars`` characters."""
        char_lengths = _UTF8_CHAR_LENGTHS[np.frombuffer(self.data, np.uint8)]
        ends = self.starts
        for _ in range(num_chars):
            ends = np.minimum(ends + char_lengths[ends], self.ends)
        return self._hashes_up_to(ends)

    def _hashes_up_to(self, ends: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.view(np.uint64) * GOLDEN_GAMMA)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORISED_LENGTH, 8):
            remaining_bytes = lengths[pending] - offset
            chunks = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : ends[word_idx]]
            )
        return hashes

    def without(self, spans: Mapping[int, list[Span]]) -> pa.Array:
        """Return the texts with the given word spans and their trailing separators removed.

        ``spans`` maps a text index to sorted, disjoint ranges of word indices within that text.
        """
        has_spans = np.zeros(len(self.counts), bool)
        has_spans[list(spans)] = True
        replacements = [
            self._rest(text_idx, spans[text_idx]) for text_idx in sorted(spans)
        ]
        return pc.replace_with_mask(
            self._texts, has_spans, pa.array(replacements, self._texts.type)
        )

    def _rest(self, text_idx: int, spans: list[Span]) -> str:
        position = self._text_bounds[text_idx]
        text_end = self._text_bounds[text_idx + 1] - 1
        starts = self.starts[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        parts = []
        for start, end in spans:
            parts.append(self.data[position : starts[start]])
            position = starts[end] if end < len(starts) else text_end
        return b"".join([*parts, self.data[position:text_end]]).decode(errors="replace")


def compute_rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray, family: int = 0
) -> np.ndarray:
    """Hash the window of ``length`` word hashes at each start. Families 0 and 1 are independent.

    Uses a polynomial hash modulo 2**64 over prefix sums, so the cost does not grow with ``length``.
    """
    base = MIX_MULTIPLIERS[family]
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), base)), out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(prefix_sums), inverse))
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts]) * inverse_powers[starts]
    )


def merged(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans into a sorted list of disjoint spans."""
    result = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(result[-1][1], end))
        else:
            result.append((start, end))
    return result
