import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm.batches import split_batches_by_bytes
from airside.llm.words import (
    ALPHANUMERIC_BYTE_MASK,
    NON_SPACE_BYTE_MASK,
    TokenizedTexts,
    merged,
    compute_rolling_hashes,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab É.\t\n\x0b\x00 🙂", max_size=120), max_size=6
)
PATTERNS = {
    NON_SPACE_BYTE_MASK: r"[^ \t-\r]+",
    ALPHANUMERIC_BYTE_MASK: r"[0-9A-Za-z\x80-\U0010ffff]+",
}


@given(TEXTS_STRATEGY, st.sampled_from(list(PATTERNS)))
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_and_only_equal_words_share_a_hash(texts, byte_mask):
    expected = [re.findall(PATTERNS[byte_mask], text or "") for text in texts]
    all_words = [word for matches in expected for word in matches]

    tokenized = TokenizedTexts(
        pa.array(["cut off", *texts], pa.string())[1:], byte_mask
    )

    assert tokenized.counts.tolist() == list(map(len, expected))
    assert [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ] == all_words
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@given(TEXTS_STRATEGY, st.integers(1, 12))
@settings(deadline=None, database=None)
def test_stem_hash_equals_hash_of_truncated_word(texts, stem_length):
    prefixes = [
        word[:stem_length]
        for t in texts
        for word in re.findall(PATTERNS[NON_SPACE_BYTE_MASK], t or "")
    ]
    stem_hashes = TokenizedTexts(pa.array(texts, pa.string())).stem_hashes(stem_length)
    assert (
        stem_hashes.tolist()
        == TokenizedTexts(pa.array(prefixes, pa.string())).hashes().tolist()
    )


def test_hash_depends_on_every_byte_of_long_word():
    variants = ["a" * position + "b" + "a" * (99 - position) for position in range(100)]
    assert len(set(TokenizedTexts(pa.array(variants)).hashes())) == 100


def test_rolling_hash_depends_on_word_order_but_not_offset():
    hashes = TokenizedTexts(pa.array(["a b c b a b c"])).hashes()
    abc, bcb, cba, bab, abc_again = compute_rolling_hashes(hashes, np.arange(5), 3)
    assert abc == abc_again and len({abc, bcb, cba, bab}) == 4


def test_removing_spans_preserves_remaining_whitespace():
    tokenized = TokenizedTexts(
        pa.array([None, "one two\n\nthrée  four five", "untouched  text"])
    )
    result = tokenized.without({1: merged([(4, 5), (2, 3), (2, 3)])})
    assert result.to_pylist() == [None, "one two\n\nfour ", "untouched  text"]


def test_split_batches_by_bytes_preserves_all_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "bbbb", "c" * 50, "d"]})
    assert [
        len(part) for part in split_batches_by_bytes([batch, batch[:0]], "text", 10)
    ] == [3, 2]
