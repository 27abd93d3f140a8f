from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from airside.llm import tokens
from airside.llm.jobs import store_token_ids
from airside.llm.simple8b import BITS_PER_SLOT, SLOTS_PER_SELECTOR, pack
from airside.llm.token_files import Segment, read_token_files, write_token_files
from airside.llm.tokens import Encoder, default_vocabulary
from airside.sources.literals import create_literal_df
from tests import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8)
TOKENIZER_EDGE_CASES = [
    "It's 'S <|ENDOFTEXT|>. €. é! ́a ΟΔΟΣ. İ,",
    "dogs'' a.b... 12,5% ×? 中文。",
]


@given(RUNS_STRATEGY, st.randoms())
@settings(deadline=None, database=None)
def test_pack_unpack_round_trips_any_range(runs, rng):
    np_rng = np.random.default_rng(0)
    parts = [np_rng.integers(0, 2**bits, length) for bits, length in runs]
    ids = np.concatenate([*parts, [2**32 - 1] * len(runs)]).astype(np.uint32)
    start, end = sorted(rng.randint(0, len(ids)) for _ in range(2))

    packed = pack(ids)

    assert np.array_equal(packed.unpack(0, len(ids)), ids)
    assert np.array_equal(packed.unpack(start, end), ids[start:end])


@pytest.mark.parametrize("selector", range(2, 16))
def test_max_ids_for_selector_pack_into_one_word(selector):
    max_id = 2 ** min(int(BITS_PER_SLOT[selector]), 32) - 2
    (word,) = pack(np.full(SLOTS_PER_SELECTOR[selector], max_id, np.uint32)).words
    assert word >> 60 == selector


def test_outlier_id_is_escaped_without_increasing_bit_width():
    packed = pack(np.array([5] * 10 + [4_000_000] + [5] * 9, np.uint32))
    assert len(packed.words) == 1 and packed.escaped.tolist() == [4_000_000]


@pytest.mark.parametrize("memory", [0, tokens.MEMORY_BYTES])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name, memory):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", memory)
    tokenizer_json = Path(default_vocabulary()).with_name(name).read_text()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, end_id=1)

    for texts in (
        [None],
        EDGE_CASE_TEXTS,
        TOKENIZER_EDGE_CASES,
        [generate_text(600, 0)],
        [generate_text(900, 0), *TOKENIZER_EDGE_CASES],
    ):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_documents_round_trip_in_order_across_files(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(30, n) for n in range(40)),
    ]
    rows = [(7 * n - 20, text) for n, text in enumerate(texts)]
    rows.append(rows[-1])
    docs = create_literal_df(spark, [(None, "No id"), *reversed(rows)], DOCUMENT_SCHEMA)
    with_conflicting_columns(docs).write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    expected = []
    start = 0
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)

    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        stored_df = store_token_ids(spark, str(tmp_path), str(tmp_path / "tokens"))

    assert support.collect_sorted_tuples(stored_df) == expected
    files = sorted((tmp_path / "tokens").glob("*.s8b"))
    stored_doc_ids = [
        n for file in files for n in Segment.from_bytes(file.read_bytes()).doc_ids
    ]
    assert len(files) > 1 and stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_writes_empty_table_and_refuses_to_overwrite_completed_output(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), end_id=1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(documents(spark, ["More"]), str(tmp_path), end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_segment_rejects_invalid_bytes():
    with pytest.raises(ValueError, match="Not a segment"):
        Segment.from_bytes(b"PAR1" * 20)
