from collections import Counter, defaultdict
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airside.llm.jobs import packed_pieces
from airside.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from airside.llm.tokens import default_vocabulary
from airside.sources.literals import create_literal_df
from tests import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_sql,
    with_conflicting_columns,
)

SOURCED_DOCUMENT_SCHEMA = "doc_id bigint, source string, text string"
QUEUES_STRATEGY = st.lists(
    st.tuples(st.integers(1, 60), st.integers(1, 50)), min_size=1, max_size=5
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_vocabulary())
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
    )


def get_sequence_lengths(pieces: list) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return [lengths[sequence_id] for sequence_id in range(len(lengths))]


@given(QUEUES_STRATEGY, st.integers(1, 20))
@settings(deadline=None, database=None)
def test_schedule_fills_each_position_once_and_resumes_from_any_offset(
    queues, sequence_length
):
    token_counts, weights = zip(*queues)
    schedule = DeficitRoundRobin(token_counts, weights, sequence_length)

    def get_positions(queue: int, start: int) -> list[int]:
        turns = schedule.turns(queue, start)
        return [
            s * sequence_length + offset + n
            for s, offset, length in turns
            for n in range(length)
        ]

    all_positions = [get_positions(queue, 0) for queue in range(len(queues))]
    assert sorted(sum(all_positions, [])) == list(range(sum(token_counts)))
    for queue, size in enumerate(token_counts):
        assert all(
            get_positions(queue, start) == all_positions[queue][start:]
            for start in range(size)
        )


def test_fractional_token_share_accumulates_as_deficit():
    turns = DeficitRoundRobin([3, 1_000], [1, 39], sequence_length=10).turns(0, 0)
    assert [sequence_id for sequence_id, _, _ in turns] == [3, 7, 11]


def test_sequences_match_mixture_regardless_of_partitioning(spark):
    rows = [(n, "aaabc"[n % 5], generate_text(40, n)) for n in range(100)]
    docs = create_literal_df(spark, rows, SOURCED_DOCUMENT_SCHEMA)
    mixture = {"b": 0.5, "absent": 0.1}

    pieces = pack_documents(docs.coalesce(1), 2, 100, mixture).collect()
    with support.settings(spark, {"spark.sql.shuffle.partitions": 9}):
        repartitioned_pieces = pack_documents(
            docs.repartition(3), 2, 100, mixture
        ).collect()

    assert sorted(pieces) == sorted(repartitioned_pieces)
    token_counts = defaultdict(Counter)
    for piece in pieces:
        token_counts[piece.sequence_id][piece.source] += piece.length
    last_b_sequence = max(
        sequence_id for sequence_id in token_counts if token_counts[sequence_id]["b"]
    )
    for sequence_id in set(range(max(token_counts))) - {last_b_sequence}:
        expected = [37.5, 50, 12.5] if sequence_id < last_b_sequence else [75, 0, 25]
        assert [token_counts[sequence_id][source] for source in "abc"] == pytest.approx(
            expected, abs=1.5
        )


def test_packs_edge_case_documents_losslessly_with_more_sources_than_queues(
    spark, ids_of
):
    texts = [*EDGE_CASE_TEXTS, generate_text(5_000, seed=0)]
    rows = [
        (n or None, f"site {n}" if n % 2 else None, text)
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_literal_df(spark, [*rows, rows[1]], SOURCED_DOCUMENT_SCHEMA).coalesce(1)
    )

    packed = pack_documents(docs, 2, 256, max_queues=2)
    pieces = sorted(
        packed.collect(), key=lambda piece: (piece.doc_id or 0, piece.start)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 256, 7).collect()
    }

    reassembled = [
        b"".join(p.ids for p in doc_pieces)
        for _, doc_pieces in groupby(pieces, lambda p: p.doc_id)
    ]
    assert reassembled == [
        ids_of(text).tobytes() * (1 + (n == 1)) for n, text in enumerate(texts)
    ]
    *full_lengths, last_length = get_sequence_lengths(pieces)
    assert set(full_lengths) == {256}
    for piece in pieces:
        assert (
            sequences[piece.sequence_id].ids[4 * piece.offset :].startswith(piece.ids)
        )
    assert np.frombuffer(sequences[len(full_lengths)].ids, "<u4")[
        last_length:
    ].tolist() == [7] * (256 - last_length)
    assert pack_documents(docs.limit(0), 2).isEmpty()


def test_packed_pieces_cover_each_sample_token_exactly_once(spark, ids_of):
    data_dir = support.get_data_dir("sf0.001")
    tokens_by_doc = {
        d["doc_id"]: ids_of(d["text"])
        for d in run_sql(data_dir, "FROM documents").to_pylist()
    }
    pieces = sorted(packed_pieces(spark, data_dir).collect())
    packed_counts = Counter()

    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert set(get_sequence_lengths(pieces)[:-1]) == {4096}
