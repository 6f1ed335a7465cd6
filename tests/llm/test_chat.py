"""Tests for chat formatting with black-box templates. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs
from tablegate.llm.chat import (
    Turn,
    chatml,
    digest_conversations,
    escape_chatml,
    format_conversations,
    locate_turns,
    parse_chatml,
)
from tests.compare import collect_sorted_rows

FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "assistant",
    "<",
    "|",
    "\\",
    "n",
    "\n",
    " ",
    "😀",
    chr(0xE000),
    "[/Q]",
]


def random_turns(rng: random.Random, count: int) -> list[Turn]:
    roles = ["user", "assistant", "assistant", "", "to\nol<|im_end|>"]
    return [
        Turn(rng.choice(roles), "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))))
        for _ in range(count)
    ]


def numbered(turns) -> str:
    return "<s>" + "".join(f"[Q{i}] {text} [/Q]" for i, (_, text) in enumerate(turns))


def compute_expected_digests(turns: list[Turn]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    turns_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    turns_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns_text, loss_text)
    )
    return (
        len(turns),
        turns_digest,
        len(loss_text),
        loss_digest,
        len(chatml([escape_chatml(turn) for turn in turns])),
        False,
    )


def test_escaping_prevents_turn_injection():
    turns = random_turns(random.Random(1), 3000)
    formatted = chatml([escape_chatml(turn) for turn in turns])
    assert formatted.count("<|") == 2 * len(turns)
    assert parse_chatml(formatted) == turns


@pytest.mark.parametrize("template", [chatml, numbered])
def test_spans_cover_output_contiguously_and_match_turn_texts(template):
    turns = random_turns(random.Random(2), 200)
    text, spans, rewrites_history = locate_turns(template, turns)
    assert text == template(turns) and not rewrites_history
    assert [0, *[span.end for span in spans]] == [
        *[span.start for span in spans],
        len(text),
    ]
    assert [text[span.text_start : span.text_end] for span in spans] == [
        turn.text for turn in turns
    ]
    assert all(
        span.start <= span.text_start <= span.text_end <= span.end for span in spans
    )


def test_detects_history_rewrite_and_preserves_loss_mask(spark):
    def render_without_earlier_reasoning(turns) -> str:
        history = [
            f"{role}: {re.sub('<think>.*</think>', '', text)}\n"
            for role, text in turns[:-1]
        ]
        return "".join(history) + f"{turns[-1].role}: {turns[-1].text}\n"

    messages = [
        ("user", "q"),
        ("assistant", "<think>hm</think>yes"),
        ("user", "why"),
        ("assistant", "<think>so</think>ok"),
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id in (2, 4)
        for i, turn in enumerate(messages[:conv_id])
    ]
    turns_df = create_summary_df(spark, rows, jobs.SCHEMAS["conversations"])
    short_conv, long_conv = sorted(
        format_conversations(turns_df, render_without_earlier_reasoning).collect()
    )
    assert (short_conv.rewrites_history, long_conv.rewrites_history) == (False, True)
    loss_texts = [
        long_conv.text[span.text_start : span.text_end]
        for span in long_conv.spans
        if span.in_loss
    ]
    assert loss_texts == ["yes", "<think>so</think>ok"]


def test_splitting_long_conversation_into_parts_preserves_digests(large):
    rng = random.Random(3)
    conversations = {
        None: random_turns(rng, 2),
        1: random_turns(rng, 500),
        2: random_turns(rng, 16),
    }
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = create_summary_df(
        large, rng.sample(rows, len(rows)), jobs.SCHEMAS["conversations"]
    )
    formatted_df = format_conversations(
        turns_df.withColumns({"part": F.lit("own"), "key": F.lit(0)}), part_turns=16
    )
    assert formatted_df.agg(F.max(F.size("spans")), F.count("*")).first() == (16, 34)
    assert collect_sorted_rows(digest_conversations(formatted_df)) == [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in conversations.items()
    ]


def test_long_conversation_matches_full_template_rendering(spark):
    def render_numbered(turns) -> str:
        return "<s>" + "".join(f"[{i}] {text}\n" for i, (_, text) in enumerate(turns))

    def render_with_old_roles_replaced(turns) -> str:
        return "".join(
            f"{'old' if len(turns) - i > 100 else role}: {text}\n"
            for i, (role, text) in enumerate(turns)
        )

    def render_plain(turns) -> str:
        return "".join(f"{role}: {text}\n" for role, text in turns)

    # The turns are synthetic test data.
    messages = random_turns(random.Random(5), 150)
    turns_df = create_summary_df(
        spark,
        [(1, i, *turn) for i, turn in enumerate(messages)][::-1],
        jobs.SCHEMAS["conversations"],
    )
    for template, options, n_parts in [
        (render_numbered, {}, 1),
        (render_with_old_roles_replaced, {}, 1),
        (render_plain, {"turnwise": True}, 3),
    ]:
        parts = sorted(format_conversations(turns_df, template, **options).collect())
        escaped_turns = [escape_chatml(turn) for turn in messages]
        assert "".join(part.text for part in parts) == template(escaped_turns)
        assert [part.rewrites_history for part in parts] == [
            template is render_with_old_roles_replaced
        ] * n_parts
        span_texts = [
            part.text[span.text_start : span.text_end]
            for part in parts
            for span in part.spans
        ]
        assert span_texts == [turn.text for turn in escaped_turns]


def test_typical_conversations_use_one_shuffle_regardless_of_part_count(spark):
    rng = random.Random(4)
    conversations = {count: random_turns(rng, count) for count in (1, 3, 4, 5, 8, 9)}
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        create_summary_df(spark, rows, jobs.SCHEMAS["conversations"]), part_turns=4
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange ")
        == 1
    )
    assert collect_sorted_rows(digest_conversations(formatted_df)) == [
        (conv_id, *compute_expected_digests(turns))
        for conv_id, turns in conversations.items()
    ]


def test_formatted_conversations_round_trip(spark, any_corpus):
    turns_df = jobs.read_table(spark, any_corpus, "conversations")
    rows = sorted(
        (conv_id, turn is None, turn, Turn(role or "", text or ""))
        for conv_id, turn, role, text in turns_df.collect()
    )
    expected = [
        (conv_id, *compute_expected_digests([row[3] for row in group]))
        for conv_id, group in groupby(rows, lambda row: row[0])
    ]
    assert (
        collect_sorted_rows(digest_conversations(format_conversations(turns_df)))
        == expected
    )
