import random

import pytest

from airside.llm.jobs import repeated_passages
from airside.llm.jobs_sql import REPEATED_PASSAGES
from airside.llm.repeats import remove_repeats
from airside.sources.literals import create_literal_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_tuples
from tests.test_lost_executors import ShuffleOutputTracker


def reference_deduplicate_passages(
    texts: list[list[str]], window: int
) -> list[list[str]]:
    seen, result = set(), []
    for text in texts:
        removed_positions = set()
        for start in range(len(text) - window + 1):
            passage = tuple(text[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        result.append(
            [
                word
                for position, word in enumerate(text)
                if position not in removed_positions
            ]
        )
    return result


@pytest.mark.parametrize(("window", "first_length"), [(20, 5), (7, 1), (4, 9)])
def test_window_doubling_across_chunks_matches_brute_force(spark, window, first_length):
    # The tiny vocabulary makes short windows repeat by chance, so every level prunes candidates.
    rng, texts = random.Random(window), [[]]
    for _ in range(60):
        source = rng.choice(texts)
        start = rng.randint(0, len(source))
        copied_words = source[
            start : start + rng.choice([window - 1, window, 3 * window])
        ]
        random_words = rng.choices(
            ["a", "A", "b", "é", "c,", "c"], k=rng.randint(0, 90)
        )
        texts.append(
            random_words[:30] + copied_words * rng.randint(1, 2) + random_words[30:]
        )
    rng.shuffle(texts)
    docs = documents(
        spark, [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]
    )

    rows = collect_sorted_tuples(
        remove_repeats(docs, window, first_length, chunk_bytes=2_000)
    )

    expected = reference_deduplicate_passages(texts, window)
    assert [text.split() for _, text, *_ in rows] == expected
    assert [n_words - n_removed for _, _, n_words, n_removed, _ in rows] == list(
        map(len, expected)
    )


def test_handles_edge_case_rows(spark):
    text = generate_text(50_000, seed=0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (7, text),
        (7, text),
        (8, "la " * 100),
        (None, text + " More"),
    ]
    docs = with_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))

    result = remove_repeats(docs, chunk_bytes=200_000)

    assert collect_sorted_tuples(
        result, "doc_id", "text", "n_removed", "chunk", "`a.b`"
    ) == [
        (*row, "mine", "mine")
        for row in [
            *((n, edge_case, 0) for n, edge_case in enumerate(EDGE_CASE_TEXTS)),
            (7, "", 50_000),
            (7, text, 0),
            (8, "la ", 99),
            (None, "More", 50_000),
        ]
    ]


def test_recovers_from_partial_shuffle_output_loss(spark):
    docs = documents(
        spark,
        [generate_text(30, n) + "\n" + generate_text(30, n % 7) for n in range(100)],
    )
    result = remove_repeats(docs, chunk_bytes=5_000).drop("removed")
    tracker = ShuffleOutputTracker(spark)
    expected = result.toArrow()

    tracker.lose_every_other_task()
    remaining_outputs = tracker.available()

    assert_same_rows(result.toArrow(), expected)
    assert tracker.available() > remaining_outputs > 0


def test_job_matches_reference_sql(spark, supplied):
    assert_same_rows(
        repeated_passages(spark, supplied), run_sql(supplied, REPEATED_PASSAGES)
    )
