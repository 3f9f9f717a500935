"""Tests for quote-based conversation threading. All messages and chat turns are synthetic."""

import random

from ledgerlens.llm import quotations
from ledgerlens.llm.quotations import build_conversations
from tests.llm.corpus import with_conflicting_columns


def messages(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def collect_turns(conversations) -> list[list[int]]:
    """Return the turn numbers of each conversation, concatenating its parts in order."""
    turns_by_id = {}
    for row in sorted(conversations, key=lambda row: row.part):
        turns_by_id.setdefault(row.conversation_id, []).extend(
            msg.turn for msg in row.messages
        )
    return sorted(turns_by_id.values())


def test_links_replies_by_quote_and_strips_quoted_text(spark):
    texts = [
        "How do I prune roses? Mine are\nvery tall this year.",
        "Which soil suits ferns?",
        "On Monday, Sam wrote:\r\n> MINE are very\r\n> tall this year.\r\n\r\nCut them in March.",
        "Thanks.\n\n> Cut them in March.\n> > Which soil suits ferns? How do I prune roses?",
        "> Which soil suits ferns?\nA damp one.\n> Nobody wrote this.\nIn the shade.",
        "> A lost message.\n>> How do I prune roses?\nAbove a bud.",
        "> A later message.\nToo early.",
        "A later message.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    rows.append((2, 8, "user", "> Which soil suits ferns?\nAnother list."))
    actual = build_conversations(messages(spark, rows), follow_order=False).collect()
    assert collect_turns(actual) == [[0, 2, 3], [0, 5], [1, 4], [6], [7], [8]]
    contents = {msg.turn: msg.content for row in actual for msg in row.messages}
    assert [contents[turn] for turn in (0, 2, 3, 4)] == [
        texts[0],
        "Cut them in March.",
        "Thanks.",
        "A damp one.\nIn the shade.",
    ]
    assert "<|im_start|>user\nAnother list.<|im_end|>\n" in [row.text for row in actual]


def test_full_quote_does_not_match_later_message_with_same_footer(spark):
    footer = "This list is run by volunteers of the garden society."
    texts = [
        f"Roses? {footer}",
        f"Ferns? {footer}",
        f"In March.\n > ROSES?\n> {footer}",
    ]
    texts += ["...", "Only marks are quoted.\n> !!!"]
    rows = [(None, turn, "user", text) for turn, text in enumerate(texts)]
    actual = build_conversations(messages(spark, rows), follow_order=False).collect()
    assert collect_turns(actual) == [[0, 2], [1], [3], [4]]


def test_reconstructs_large_reply_tree_across_small_slices(spark, monkeypatch):
    monkeypatch.setattr(quotations, "MAX_BROADCAST_IDS", 10)
    rng = random.Random(0)
    parents = [None] + [
        rng.choice([prev, prev, max(prev - 6, 0), 0]) for prev in range(149)
    ]
    texts = [f"Message number {turn}. Regards." for turn in range(150)]
    quotes = [
        rng.choice([text, text.removesuffix(" Regards."), f"{text} Sic."])
        for text in texts
    ]
    rows = [
        (
            1,
            turn,
            "user",
            texts[turn] if parent is None else f"{texts[turn]}\n> {quotes[parent]}",
        )
        for turn, parent in enumerate(parents)
    ]
    chains = [[0]]
    for turn, parent in list(enumerate(parents))[1:]:
        if parents.index(parent) == turn:
            next(chain for chain in chains if chain[-1] == parent).append(turn)
        else:
            chains.append([parent, turn])
    rng.shuffle(rows)
    actual = build_conversations(
        messages(spark, rows), max_turns=3, slice_messages=4
    ).collect()
    assert collect_turns(actual) == sorted(chains)
    assert max(row.n_turns for row in actual) == 3


def test_edge_case_rows_fall_back_to_turn_order(spark):
    long_text = "word " * 50_000 + "end"
    rows = [
        (None, None, None, None),
        (None, 1, "user", ""),
        (None, 0, "user", long_text),
    ]
    rows += [(5, 1, "user", "Again.")] * 2 + [(5, 1, "assistant", ">" * 20_000)]
    actual = {
        row.conv_id: row for row in build_conversations(messages(spark, rows)).collect()
    }
    assert actual[None].messages == [
        (0, "user", long_text),
        (1, "user", ""),
        (None, "unknown", ""),
    ]
    assert actual[5].messages == [(1, "assistant", ""), *[(1, "user", "Again.")] * 2]
    assert actual[5].n_quoting == 0


def test_build_conversations_handles_empty_input(spark):
    assert build_conversations(messages(spark, [])).collect() == []
