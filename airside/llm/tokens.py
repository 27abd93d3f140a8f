"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airside.llm.arrays import sizes_to_offsets, from_binary, to_binary, to_list_array
from airside.llm.batches import WorkerSingleton

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Bytes of text to encode per batch. Larger batches have more repeated words to deduplicate.
ENCODING_BATCH_BYTES = 8 << 20

# Maximum size of each worker's cache of words and their token ids.
MEMORY_BYTES = 48 << 20

_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PROBE_TEXT = " It's  1,024 (or\tso)\nÉtés, NOW?! . . The dogs' end... a b "


def default_vocabulary() -> str:
    """Return the path of the default vocabulary file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError("Pass the path of a vocabulary file, or set TOKENIZER_DIR")
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


def broadcast_encoder(
    spark: SparkSession, vocabulary: str | None, end_id: int
) -> WorkerSingleton:
    """Provide one :class:`Encoder` per worker. Only the driver needs the vocabulary file."""
    tokenizer_json = Path(vocabulary or default_vocabulary()).read_text(
        encoding="utf-8"
    )
    return WorkerSingleton(spark, Encoder, tokenizer_json, end_id)


class Encoder:
    """Encodes whole texts without special tokens and appends ``end_id`` to each.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes each word
    independently of its neighbours and of any trailing punctuation. For such tokenizers, token ids
    are cached per word, which gives the same result several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        fits_uint16 = max(self._tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
        self._dtype = np.dtype("<u2" if fits_uint16 else "<u4")
        self._separator = self._encode([_SEPARATOR]).flatten().to_pylist()
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = self._encode([])
        self._is_wordwise = (
            bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
            and len(self._separator) == 1
            and self._encode([_PROBE_TEXT])
            == self._by_words(pa.array([_PROBE_TEXT], pa.large_string()))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets. Null or empty text gives only ``end_id``."""
        texts = texts.cast(pa.large_string()).fill_null("")
        encoded = (
            self._by_words(texts)
            if self._is_wordwise
            else self._encode(texts.to_pylist())
        )
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], self._end_id)
        return ids, offsets + np.arange(len(offsets))

    def _encode(self, texts: Sequence[str]) -> pa.Array:
        sizes, ids = [], [np.zeros(0, self._dtype)]
        for batch in batched(texts, 16):
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            sizes += map(len, encodings)
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), self._dtype)
            )
        return to_list_array(np.concatenate(ids), sizes_to_offsets(sizes))

    def _by_words(self, texts: pa.Array) -> pa.Array:
        """Like :meth:`_encode`, but look up each distinct word's stem and trailing punctuation."""
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        distinct_words = dict_encoded.dictionary
        trimmed = pc.ascii_rtrim(distinct_words, punctuation)
        is_latin_word = pc.match_substring_regex(trimmed, _LATIN_WORD_PATTERN)
        stems = pc.if_else(is_latin_word, pc.ascii_lower(trimmed), distinct_words)
        data, offsets = from_binary(distinct_words, np.uint8)
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(stems).to_numpy()
        word_parts = to_binary(data, split_offsets).cast(pa.large_string())
        suffixes = word_parts.take(np.arange(1, len(word_parts), 2))

        pieces = pa.concat_arrays([stems, suffixes]).dictionary_encode()
        interleaved = pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        ids_per_word = _concat_lists(
            self._recall(pieces.dictionary).take(interleaved), slice(None, None, 2)
        )
        return _concat_lists(
            ids_per_word.take(dict_encoded.indices), words.offsets.to_numpy()
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Like :meth:`_encode`, but join words with a separator to avoid one call per word."""
        delimiter = f" {_SEPARATOR} "
        texts = [
            delimiter.join(batch) + delimiter
            for batch in batched(words, _WORDS_PER_CALL)
        ]
        ids = self._encode(texts).flatten().to_numpy()
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            return self._encode(words)
        return to_list_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, encoding any cache misses.

        The cache never evicts, because frequent words tend to be seen first.
        """
        word_indices = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known_words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(new_words.to_pylist())]
        )
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= MEMORY_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(cache_indices)


def _concat_lists(lists: pa.Array, offsets: np.ndarray | slice) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])
