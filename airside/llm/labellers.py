"""Heuristic labelling functions that vote on whether a text is clean prose or junk.

No single function is reliable. They overlap by design: each common type of junk triggers several,
and the label model estimates each function's accuracy from their agreement.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from airside.llm.arrays import group_offsets, segment_sums
from airside.llm.words import TokenizedTexts, compute_rolling_hashes

JUNK, ABSTAIN, CLEAN = -1, 0, 1

# Byte classes as bit flags. OTHER covers non-ASCII bytes, which mostly encode letters.
LOWER, UPPER, OTHER, DIGIT, PAUSE, STRESS, SYMBOL = (1 << bit for bit in range(7))
_LETTER = LOWER | UPPER | OTHER

# Minimum flagged words for a junk vote, so one unusual word cannot mark a short text as junk.
MIN_FLAGGED_WORDS = 2


@dataclass(frozen=True)
class LabellingFunction:
    """Vote on the fraction of flagged words: junk if high, clean if low, otherwise abstain."""

    fault: str
    junk_above: float
    clean_below: float = 0.0


LABELLING_FUNCTIONS = (
    LabellingFunction("bare_marks", junk_above=0.2),
    LabellingFunction("symbols", junk_above=0.2),
    LabellingFunction("piled_marks", junk_above=0.2),
    LabellingFunction("exclamations", junk_above=0.4),
    LabellingFunction("capitals", junk_above=0.4),
    LabellingFunction("irregular_words", junk_above=0.35, clean_below=0.1),
    LabellingFunction("stutter", junk_above=0.25),
    LabellingFunction("echoes", junk_above=0.3),
    LabellingFunction("commonest_word", junk_above=0.3),
    LabellingFunction("repeated_phrases", junk_above=0.5),
    LabellingFunction("any_fault", junk_above=0.4, clean_below=0.2),
)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F:
        return OTHER
    if character.isalnum():
        return DIGIT if character.isdigit() else UPPER if character.isupper() else LOWER
    if character in " \t\n\v\f\r":
        return 0
    return (
        PAUSE if character in ".,;:'\"()-" else STRESS if character in "!?" else SYMBOL
    )


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


class WordShapeFeatures:
    """Language-independent word shape features for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts(texts)
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
        self.kinds = np.bitwise_or.reduceat(byte_classes, words.starts)
        self.last = byte_classes[words.ends - 1]
        self.last_but_one = byte_classes[words.ends - 2]
        previous_hashes = words.before(self.hashes)
        self.is_stutter = self.hashes == previous_hashes
        self.is_echo = self.is_stutter | (self.hashes == words.before(previous_hashes))

    def faults(self) -> dict[str, np.ndarray]:
        """Return the number of flagged words per text for each heuristic."""
        has_symbol = self.kinds & SYMBOL > 0
        has_repeated_punct = (self.last == self.last_but_one) & (self.last >= STRESS)
        is_all_caps = (self.kinds & (UPPER | LOWER) == UPPER) & (self.lengths > 2)
        is_punct_only = self.kinds & (_LETTER | DIGIT) == 0
        is_irregular = has_symbol | has_repeated_punct | is_all_caps | is_punct_only
        flags = {
            "bare_marks": is_punct_only,
            "symbols": has_symbol,
            "piled_marks": has_repeated_punct,
            "exclamations": self.last == STRESS,
            "capitals": is_all_caps,
            "irregular_words": is_irregular,
            "stutter": self.is_stutter,
            "echoes": self.is_echo,
            "any_fault": is_irregular | self.is_echo,
        }
        flag_counts = {
            name: segment_sums(flag, self.words.bounds) for name, flag in flags.items()
        }
        return flag_counts | self._repetition()

    def _repetition(self) -> dict[str, np.ndarray]:
        text_indices = self.words.owners()
        n_texts = len(self.words.counts)
        text_idx, _, counts = count_per_text(text_indices, self.hashes)
        top_word_repeats = np.zeros(n_texts, np.int64)
        np.maximum.at(top_word_repeats, text_idx, counts - 1)

        starts = np.flatnonzero(self.words.remaining() >= 3)
        text_idx, _, counts = count_per_text(
            text_indices[starts], compute_rolling_hashes(self.hashes, starts, 3)
        )
        trigram_repeats = np.bincount(text_idx, counts - 1, n_texts)
        return {"commonest_word": top_word_repeats, "repeated_phrases": trigram_repeats}


def count_per_text(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, low 32 bits of value) pairs and their counts."""
    keys = np.sort((text_indices << 32) | values.astype(np.uint32))
    offsets = group_offsets(keys)
    distinct_keys = keys[offsets[:-1]]
    return distinct_keys >> 32, distinct_keys & 0xFFFFFFFF, np.diff(offsets)


def apply_labelling_functions(
    texts: pa.Array, labellers: tuple[LabellingFunction, ...] = LABELLING_FUNCTIONS
) -> np.ndarray:
    """Return a vote matrix with one row per text. All functions abstain on texts with no words."""
    features = WordShapeFeatures(texts)
    flag_counts = features.faults()
    n_words = features.words.counts
    votes = np.full((len(texts), len(labellers)), ABSTAIN, np.int8)
    for column, labeller in enumerate(labellers):
        n_flagged = flag_counts[labeller.fault]
        votes[n_flagged < labeller.clean_below * n_words, column] = CLEAN
        votes[
            (n_flagged > labeller.junk_above * n_words)
            & (n_flagged >= MIN_FLAGGED_WORDS),
            column,
        ] = JUNK
    return votes
