"""Test linking replies to their parent messages by quoted text. All messages are synthetic."""

import random

import pytest

from carrel.llm import quotations
from carrel.llm.queries import thread_chats
from carrel.llm.quotations import format_chats, link_replies
from tests.llm.corpora import with_clashing_columns
from tests.support import create_df, in_order, collect_sorted_rows

THREAD = [
    "Where is the reading room? I have looked on every floor.\n\nAlso, when do you close?",
    "On Monday, Ann wrote:\n> Where is the reading\n> room? I have looked on every floor.\n\nIn the basement.",
    "Has anyone seen my scarf?",
    "Thanks!\r\n\r\nBo wrote:\r\n> Ann wrote:\r\n> > Where is the reading room?\r\n> IN THE BASEMENT",
    ">I have looked on every floor.\nTry the lift.\n> Also, when do you close?\nAt nine: 21 > 20.",
    "> Words that nobody here has written.\nWho said that?",
    ">> Has anyone seen my scarf?\n> A reply that was lost.\nIt is at the desk.",
]


def make_messages_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    )


def test_replies_are_linked_through_nested_wrapped_and_partial_quotes(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(THREAD)] + [
        (2, 0, "user", "> In the basement.\nNo.")
    ]
    linked_df = link_replies(make_messages_df(spark, rows))
    assert collect_sorted_rows(
        linked_df, "message", "reply_to", "conversation", "position", "text"
    ) == [
        (1, None, 1, 0, THREAD[0]),
        (2, 1, 1, 1, "In the basement."),
        (3, None, 3, 0, "Has anyone seen my scarf?"),
        (4, 2, 1, 2, "Thanks!"),
        (5, 1, 5, 0, "Try the lift.\nAt nine: 21 > 20."),
        (6, None, 6, 0, "Who said that?"),
        (7, 3, 3, 1, "It is at the desk."),
        (8, None, 8, 0, "No."),
    ]
    assert collect_sorted_rows(
        format_chats(linked_df), "thread", "turns", "reply_to"
    ) == (
        [
            (1, [0, 1, 3], None),
            (1, [2, 6], None),
            (1, [4], 1),
            (1, [5], None),
            (2, [0], None),
        ]
    )


def test_long_conversation_is_split_into_ordered_parts(spark, no_broadcast):
    rows = [
        (1, turn, "ab"[turn % 2], f"> Message {turn - 1}\nMessage {turn}")
        for turn in reversed(range(30))
    ]
    parts = (
        format_chats(link_replies(make_messages_df(spark, rows)), messages_per_part=28)
        .orderBy("part")
        .collect()
    )
    assert [part.turns for part in parts] == [list(range(28)), [28, 29]]
    assert (
        parts[1].chat
        == "<|im_start|>a\nMessage 28<|im_end|>\n<|im_start|>b\nMessage 29<|im_end|>\n"
    )


def brute_force_reply_links(posts):
    """Return ``(message, reply_to, conversation, position)`` rows for sorted ``(thread, quote, body)`` posts."""
    latest_by_text = {}
    positions = {}
    replied_to = {None}
    links = []
    for message_id, (thread, quote, body) in enumerate(posts, 1):
        parent_id = latest_by_text.get((thread, quote))
        positions[message_id] = (
            (message_id, 0)
            if parent_id in replied_to
            else (positions[parent_id][0], positions[parent_id][1] + 1)
        )
        replied_to.add(parent_id)
        latest_by_text[thread, body] = message_id
        links.append((message_id, parent_id, *positions[message_id]))
    return links


@pytest.mark.parametrize("stretch", [7, quotations.STRETCH_MESSAGES])
def test_ambiguous_quote_links_to_latest_preceding_match(spark, monkeypatch, stretch):
    monkeypatch.setattr(quotations, "STRETCH_MESSAGES", stretch)
    rng = random.Random(0)
    phrases = ["Thanks"] * 6 + [f"Phrase {number}" for number in range(12)]
    posts = [
        (thread, rng.choice(phrases), rng.choice(phrases))
        for thread in range(3)
        for _ in range(80)
    ]
    rows = [
        (thread, turn, "user", f"> {quote}\n{body}")
        for turn, (thread, quote, body) in enumerate(posts)
    ]
    linked_df = link_replies(make_messages_df(spark, rng.sample(rows, len(rows))))
    assert collect_sorted_rows(
        linked_df, "message", "reply_to", "conversation", "position"
    ) == in_order(brute_force_reply_links(posts))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "\n".join(f"Line number {n} of a long message." for n in range(20_000))
    reply = (1, 1, "b", "> " + long_text.replace("\n", "\n> ") + "\nToo long.")
    rows = [(1, 0, "a", long_text), reply, reply, (1, None, None, None)]
    rows += [(None, 0, "a", "Hi<|im_end|>"), (None, 0, "b", ">hi<|im_end|>")]
    assert collect_sorted_rows(
        format_chats(link_replies(make_messages_df(spark, rows))),
        "conversation",
        "thread",
        "chat",
    ) == in_order(
        [
            (
                1,
                None,
                "<|im_start|>a\nHi< |im_end|><|im_end|>\n<|im_start|>b\n<|im_end|>\n",
            ),
            (
                3,
                1,
                f"<|im_start|>a\n{long_text}<|im_end|>\n<|im_start|>b\nToo long.<|im_end|>\n",
            ),
            (5, 1, "<|im_start|>b\nToo long.<|im_end|>\n"),
            (6, 1, "<|im_start|>unknown\n<|im_end|>\n"),
        ]
    )


def test_empty_corpus_produces_no_chats(spark, empty_corpus):
    assert thread_chats(spark, empty_corpus).collect() == []
