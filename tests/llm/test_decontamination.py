import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from airside.llm.decontamination import MatchThresholds, decontaminate
from airside.llm.jobs import benchmark_overlap
from airside.llm.jobs_sql import BENCHMARK_OVERLAP
from airside.llm.suffix_automaton import SuffixAutomaton
from airside.sources.literals import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
# A synthetic benchmark question written for these tests.
QUESTION = "Which gate is nearest to the lounge in the north terminal at noon today?"


@given(
    st.lists(st.tuples(st.text("abc", min_size=1), st.integers(1, 5)), max_size=5),
    st.text("abcd", max_size=60),
)
@settings(deadline=None, database=None, max_examples=500)
def test_automaton_matches_naive_substring_search(items, text):
    windows = [
        (item_id, item, min(size, len(item)))
        for item_id, (item, size) in enumerate(items)
    ]
    automaton = SuffixAutomaton(windows)

    matches = {
        (a, b, item_id)
        for a, b, item_ids in automaton.occurrences(text)
        for item_id in item_ids
    }
    assert matches == {
        (start, start + size, item_id)
        for item_id, item, size in windows
        for start in range(len(text) - size + 1)
        if text[start : start + size] in item
    }
    for end, (_, match_length) in enumerate(automaton.longest_matches(text), 1):
        suffix_lengths = [
            n for n in range(end + 1) if any(text[end - n : end] in i for i, _ in items)
        ]
        assert match_length == max(suffix_lengths, default=0)


@pytest.mark.parametrize(
    "automaton_bytes", [1_000, 70], ids=["one pass", "several passes"]
)
def test_removes_matches_from_edge_case_documents(spark, automaton_bytes):
    items = [
        (10, QUESTION),
        (10, QUESTION),
        (9, QUESTION),
        (2, "Été 42"),
        (None, "zulu"),
    ]
    benchmark = create_literal_df(
        spark, [*items, (3, None), (4, "?!")], BENCHMARK_SCHEMA
    )
    filler = generate_text(40_000, seed=0)
    cases = [
        (f"{filler} {QUESTION.upper()} End.", f"{filler} End.", 14, ["10", "9"]),
        (
            "So: gate-is, nearest to the lounge in the north\nterminal",
            "So: ",
            10,
            ["10", "9"],
        ),
        ("ÉTé_42, but not été 42. Zulu!", "but not été 42. ", 3, ["2"]),
        *(
            (text, text, 0, [])
            for text in [QUESTION[:37], QUESTION[37:], *EDGE_CASE_TEXTS]
        ),
    ]
    docs = with_conflicting_columns(documents(spark, [text for text, *_ in cases]))

    result = decontaminate(docs.union(docs), benchmark, automaton_bytes=automaton_bytes)

    assert collect_sorted_tuples(
        result, "doc_id", "text", "n_hit", "item_ids", "keep"
    ) == [
        (n, *expected, "mine")
        for n, (_, *expected) in enumerate(cases)
        for _ in range(2)
    ]


def test_lower_coverage_threshold_detects_partial_match(spark):
    docs = documents(
        spark, ["gate is nearest to the lounge in", "gate is nearest to the lounge"]
    )
    benchmark = create_literal_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    assert collect_by_id(
        decontaminate(docs, benchmark, MatchThresholds(coverage=0.5)), "n_hit"
    ) == {0: 7, 1: 0}
    assert collect_by_id(decontaminate(docs, benchmark.limit(0)), "n_hit") == {
        0: 0,
        1: 0,
    }


def test_benchmark_overlap_matches_reference_sql(spark, supplied):
    assert_same_rows(
        benchmark_overlap(spark, supplied), run_sql(supplied, BENCHMARK_OVERLAP)
    )
