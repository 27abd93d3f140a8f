"""Tests for reply linking and thread ordering. All messages are synthetic."""

import random

from airside.llm.quotations import build_chats, with_thread_order, link_replies
from airside.sources.literals import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples

MESSAGE_SCHEMA = "message_id bigint, role string, text string"


def test_build_chats_links_replies_strips_quotes_and_orders_depth_first(spark):
    texts = [
        "Is the gate open? I have\nbeen waiting for an hour.",
        "A new topic: lunch.",
        "On Monday, Kim wrote:\r\n> IS THE GATE\r\n> open?\r\n\r\nNot yet, sorry.",
        "> I have been waiting for an hour.\nMe too.",
        "Sam wrote:\n> > Is the gate open?\n>\n> Not yet, sorry.\nWhen?\n> Unknown.\nPlease say.",
        ">> A new topic: lunch.\n> This reply is not in the archive.\nNoon, then.",
        "> Me too. But all the rest of this long quotation comes from elsewhere.\nAgreed.",
    ]
    messages = create_literal_df(
        spark, [(n, "user", text) for n, text in enumerate(texts)], MESSAGE_SCHEMA
    )

    chats = build_chats(messages, max_turns=3).collect()

    assert {
        (chat.thread_id, chat.part): [
            (t.message_id, t.depth, t.text) for t in chat.turns
        ]
        for chat in chats
    } == {
        (0, 0): [
            (0, 0, texts[0]),
            (2, 1, "Not yet, sorry."),
            (4, 2, "When?\n\nPlease say."),
        ],
        (0, 1): [(3, 1, "Me too.")],
        (1, 0): [(1, 0, texts[1]), (5, 1, "Noon, then.")],
        (6, 0): [(6, 0, "Agreed.")],
    }


def test_frequent_quote_links_to_latest_preceding_occurrence(spark, tiny_slices):
    rows = [
        (n, "user", "> Any news?\nAny news?" if n % 3 else "Any news?")
        for n in range(300)
    ]
    linked_df = link_replies(create_literal_df(spark, rows, MESSAGE_SCHEMA))
    assert collect_sorted_tuples(linked_df, "message_id", "parent_id") == [
        (n, n - 1 if n % 3 else None) for n in range(300)
    ]


def test_thread_order_matches_recursive_traversal(spark):
    rng, parents = random.Random(0), {}
    for n in range(200):
        parents[n] = rng.choice([n - 1, n - 1, 0, rng.randrange(n)]) if n % 70 else None

    def traverse(message_id: int, depth: int):
        yield message_id, depth
        for child in (n for n, parent in parents.items() if parent == message_id):
            yield from traverse(child, depth + 1)

    expected = [
        (message_id, root, depth, position)
        for root in (0, 70, 140)
        for position, (message_id, depth) in enumerate(traverse(root, 0))
    ]
    ordered_df = with_thread_order(
        create_literal_df(spark, parents.items(), "message_id int, parent_id int")
    )
    assert collect_sorted_tuples(
        ordered_df, "message_id", "thread_id", "depth", "position"
    ) == sorted(expected)


def test_handles_edge_case_messages(spark):
    long_text = generate_text(30_000, seed=1)
    rows = [
        (1, None, None),
        (2, "user", ""),
        (3, "user", long_text),
        (3, "user", long_text),
        (4, "user", ">" * 3_000 + " " + long_text),
        (None, "user", "No id."),
    ]
    messages = with_conflicting_columns(create_literal_df(spark, rows, MESSAGE_SCHEMA))
    assert collect_sorted_tuples(link_replies(messages)) == [
        (1, None, "", None),
        (2, "user", "", None),
        (3, "user", long_text, None),
        (4, "user", "", 3),
    ]
    assert build_chats(messages.limit(0)).isEmpty()
