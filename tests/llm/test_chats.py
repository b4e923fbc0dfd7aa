"""Tests for chat snapshot deduplication and rendering. All inline chat turns are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq

from railclock.llm import queries
from railclock.llm.chats import ChatTemplate, format_chats
from tests.llm.corpus import with_conflicting_columns
from tests.rows import only, table, values

MESSAGES_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MINIMAL_TEMPLATE = ChatTemplate("[", "]", ";", trained_role="bot")


def make_messages_df(spark, chats):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in chats.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, MESSAGES_SCHEMA, random.Random(0).sample(rows, len(rows)))


def maximal_conversation_ids(chats):
    """Return the smallest id of each distinct conversation that is not a prefix of a longer one."""
    return {
        conv_id
        for conv_id, turns in chats.items()
        if not any(
            other_turns[: len(turns)] == turns
            and (len(other_turns) > len(turns) or other_id < conv_id)
            for other_id, other_turns in chats.items()
        )
    }


def test_snapshot_deduplication_matches_brute_force(sliced_spark):
    rng = random.Random(5)
    turns = [("user", "a"), ("user", "b"), ("bot", "a")]
    chats = {
        conv_id: rng.choices(turns, [4, 1, 1], k=rng.randint(1, 7))
        for conv_id in range(400)
    }
    texts = defaultdict(str)
    result_df = format_chats(
        make_messages_df(sliced_spark, chats), MINIMAL_TEMPLATE, turns_per_part=3
    )
    for conv_id, _, text, n_copies in values(
        result_df, "conv_id", "part", "text", "n_copies"
    ):
        texts[conv_id] += text
        assert n_copies == list(chats.values()).count(chats[conv_id])
    assert texts == {
        i: "".join(f"[{role}]{msg};" for role, msg in chats[i])
        for i in maximal_conversation_ids(chats)
    }


def test_trained_spans_cover_assistant_text_and_end_markers(spark):
    turns = [
        ("user", "\U0001f686?"),
        ("assistant", "Été"),
        ("user", ""),
        ("assistant", "no"),
    ]
    row = only(format_chats(make_messages_df(spark, {1: turns})))
    assert row["text"].startswith(
        "<|im_start|>user\n\U0001f686?<|im_end|>\n<|im_start|>assistant"
    )
    span_texts = [
        row["text"][span["start"] : span["stop"]] for span in row["trained_spans"]
    ]
    assert span_texts == ["Été<|im_end|>\n", "no<|im_end|>\n"]


def test_splits_long_conversation_into_parts_and_drops_its_snapshot(sliced_spark):
    turns = [("user", str(i % 7)) for i in range(5000)]
    result_df = format_chats(
        make_messages_df(sliced_spark, {1: turns[:3000], 2: turns})
    )
    assert values(result_df, "conv_id", "part", "n_turns") == [
        *((2, part, 1024) for part in range(4)),
        (2, 4, 904),
    ]


def test_detects_snapshot_regardless_of_part_boundaries(large_spark):
    rows = [(1, turn, "user", text) for turn, text in zip((-9, 4, 5), "aab")]
    rows += [(2, turn, "user", text) for turn, text in zip((0, 1, 2, 30), "aabc")]
    rows += [(3, turn, "user", text) for turn, text in enumerate("aba")]
    rows += [(4, 0, "user", "b")]
    result_df = format_chats(
        table(large_spark, MESSAGES_SCHEMA, rows), MINIMAL_TEMPLATE, turns_per_part=2
    )
    assert set(values(result_df, "conv_id")) == {2, 3, 4}


def test_messages_with_same_turn_are_compared_in_render_order(spark):
    rows = [(0, 0, "user", text) for text in "abc"]
    rows += [(conv_id, 0, "user", text) for conv_id, text in enumerate("abc", 1)]
    texts = dict(
        values(
            format_chats(table(spark, MESSAGES_SCHEMA, rows), MINIMAL_TEMPLATE),
            "conv_id",
            "text",
        )
    )
    longest = texts.pop(0)
    assert len(texts) == 2 and not any(map(longest.startswith, texts.values()))


def test_handles_edge_case_rows(spark):
    rows = [(1, 0, "user", "same"), (1, 0, "user", "same"), (1, None, None, None)]
    rows += [(2, 70, "user", "same"), (None, 0, "user", "in no conversation")]
    rows += [
        (3, -1, "user", "tie"),
        (3, -1, "bot", "tie"),
        (4, 0, "user", "x" * 300_000),
    ]
    result_df = format_chats(
        with_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows)), MINIMAL_TEMPLATE
    )
    assert [
        (conv_id, text)
        for conv_id, _, text in values(result_df, "conv_id", "part", "text")
    ] == [
        (1, "[user]same;"),
        (1, "[unknown];"),
        (3, "[bot]tie;[user]tie;"),
        (4, f"[user]{'x' * 300_000};"),
    ]
    assert format_chats(table(spark, MESSAGES_SCHEMA, [])).isEmpty()


def test_sample_conversations_match_brute_force(spark, sample_dir):
    chats = defaultdict(list)
    for row in (
        pq.read_table(Path(sample_dir, "conversations.parquet"))
        .sort_by("turn")
        .to_pylist()
    ):
        chats[row["conv_id"]].append(
            f"<|im_start|>{row['role']}\n{row['text']}<|im_end|>\n"
        )
    actual = dict(values(queries.training_chats(spark, sample_dir), "conv_id", "text"))
    assert actual == {
        conv_id: "".join(chats[conv_id]) for conv_id in maximal_conversation_ids(chats)
    }
