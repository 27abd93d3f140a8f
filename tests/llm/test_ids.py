import pytest

from airside.llm.ids import deduplicate_by_key, with_ids, without_ids
from airside.operators import joins
from airside.sources.literals import create_literal_df
from tests.llm.support import DOCUMENT_SCHEMA
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("broadcast_rows", [1_000, 2], ids=["few ids", "many ids"])
def test_with_ids_and_without_ids_are_complementary(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = create_literal_df(
        spark, [(n, str(n)) for n in [None, *range(200)]], DOCUMENT_SCHEMA
    )
    ids = create_literal_df(
        spark, [(n,) for n in [None, 0, *range(0, 200, 2)]], "doc_id int"
    )

    matched, unmatched = (
        collect_sorted_tuples(f(docs, ids, "doc_id"), "text")
        for f in (with_ids, without_ids)
    )

    assert matched == sorted((str(n),) for n in range(0, 200, 2))
    assert unmatched == sorted((str(n),) for n in [None, *range(1, 200, 2)])


def test_deduplicate_keeps_max_row_per_id_and_all_null_ids(spark):
    rows = [(1, None), (1, "a"), (1, "b"), (1, "b"), (2, "c"), (None, "d"), (None, "d")]
    deduplicated = deduplicate_by_key(
        create_literal_df(spark, rows, DOCUMENT_SCHEMA), "doc_id", "text"
    )
    assert collect_sorted_tuples(deduplicated, "text") == [
        ("b",),
        ("c",),
        ("d",),
        ("d",),
    ]
