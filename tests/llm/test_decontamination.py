"""Tests for the q-gram filter against brute-force alignment. All texts and benchmark items are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs
from tablegate.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tablegate.llm.qgrams import PatternIndex, edit_budget, normalise_text
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    generate_text,
    create_documents_df,
)


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from ``pattern`` to any substring of ``text``, using the full DP matrix."""
    code_points = np.array([ord(character) for character in text], int)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (code_points != ord(character)), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(row - offsets) + offsets
    return costs.min()


def apply_edits(rng: random.Random, text: str, edits: int) -> str:
    """Apply evenly spaced edits of one type, the worst case for q-gram loss and alignment drift."""
    replacement = rng.choice(["", "ж", "{}ж"])
    positions = {(i + 1) * len(text) // (edits + 1) for i in range(edits)}
    return "".join(
        replacement.format(character) if position in positions else character
        for position, character in enumerate(text)
    )


@pytest.mark.parametrize("max_hits", [50, 10**6])
def test_filter_finds_all_matches_within_edit_budget(max_hits):
    rng = random.Random(1)
    patterns = [
        generate_text(rng, 40)[:length].strip()
        for length in (30, 47, 64, 81, 100, 100, 100)
    ] + ["la " * 20 + "la"]
    texts = [
        "",
        "la " * 200 + "la",
        patterns[4][:55],
        patterns[4][55:],
        patterns[5][7:],
        patterns[6][:-10],
    ]
    for pattern in patterns:
        for edits in range(13):
            texts.append(
                f"{generate_text(rng, rng.randrange(9))} {apply_edits(rng, pattern, edits)} {generate_text(rng, edits % 3)}"
            )
    texts = [normalise_text(text) for text in texts]

    budgets = edit_budget(np.array([len(pattern) for pattern in patterns]), 0.1)
    distances = {
        (t, p): min_substring_edit_distance(patterns[p], texts[t])
        for t, p in np.ndindex(len(texts), len(patterns))
    }
    matches = np.transpose(PatternIndex(patterns, 0.1).search(texts, max_hits)).tolist()
    actual = {
        (text, pattern): edits for text, pattern, edits in sorted(matches, reverse=True)
    }
    assert actual == {
        pair: edits for pair, edits in distances.items() if edits <= budgets[pair[1]]
    }
    assert max(actual.values()) == 10


@pytest.mark.parametrize("shard_windows", [4, 1000])
def test_detects_partial_reformatted_and_edited_quotes(spark, shard_windows):
    rng = random.Random(2)
    long_item = generate_text(rng, 70)
    short_item = "Wie groß ist die Straße, über die wir gehen?"
    expected_ids_by_text = {
        f"{LONG_TEXT} {long_item}": [1],
        f"{generate_text(rng, 9)} {long_item[120:280]} {generate_text(rng, 9)}": [1],
        apply_edits(rng, long_item, 20): [1],
        short_item.upper().replace(" ", "!!\n") + long_item: [1, 2],
        long_item[:60]: [],
        " ".join(rng.sample(long_item.split(), 70)): [],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    items = [
        (1, long_item),
        (1, long_item),
        (2, short_item),
        (3, "one two three"),
        (4, None),
        (5, ""),
    ]
    docs_df = create_documents_df(spark, expected_ids_by_text).withColumns(
        {"edits": F.lit("own"), "item_id": F.lit("own")}
    )
    leaks_df = find_leaks(
        docs_df,
        create_summary_df(spark, items, jobs.SCHEMAS["benchmark"]),
        shard_windows=shard_windows,
    )
    assert collect_column_by_doc_id(
        flag_contaminated(docs_df, leaks_df), "item_ids"
    ) == list(expected_ids_by_text.values())
    assert collect_column_by_doc_id(drop_contaminated(docs_df, leaks_df), "text") == [
        text for text, item_ids in expected_ids_by_text.items() if not item_ids
    ]


def test_detects_single_window_quote_at_every_item_offset(spark):
    item = normalise_text(generate_text(random.Random(3), 400))
    assert len(item) > 1700
    quotes = [f"жж{item[start : start + 100]}жж" for start in range(len(item) - 99)]
    docs_df = create_documents_df(spark, quotes)
    leaks_df = find_leaks(
        docs_df, create_summary_df(spark, [(1, item)], jobs.SCHEMAS["benchmark"])
    )
    assert collect_column_by_doc_id(flag_contaminated(docs_df, leaks_df), "edits") == [
        0
    ] * len(quotes)


def test_edited_quotes_report_minimum_edit_distance_across_windows():
    rng = random.Random(4)
    items = [normalise_text(generate_text(rng, 60))[:170], "la " * 36 + "la"]
    texts = ["", items[0][:85], items[0][85:]]
    for item in items:
        for edits in [*range(14)] * 2:
            start = rng.randrange(len(item) - 99)
            quote = apply_edits(
                rng, item[start : start + rng.choice([95, 100, 120])], edits
            )
            texts.append(
                f"{generate_text(rng, edits % 3)} {quote} {generate_text(rng, edits % 2)}"
            )
    texts = [normalise_text(text) for text in texts]

    windows = [
        {item[start : start + 100] for start in range(len(item) - 99)} for item in items
    ]
    pairs = np.ndindex(len(texts), len(items))
    distances = {
        (t, i): min(
            min_substring_edit_distance(window, texts[t]) for window in windows[i]
        )
        for t, i in pairs
    }
    for max_hits in (50, 10**6):
        matches = np.transpose(
            PatternIndex(items, 0.1, 100).search(texts, max_hits)
        ).tolist()
        actual = {
            (text, item): edits for text, item, edits in sorted(matches, reverse=True)
        }
        assert actual == {
            pair: edits for pair, edits in distances.items() if edits <= 10
        }


def test_job_flags_documents_containing_benchmark_items(spark, any_corpus):
    benchmark_df = jobs.read_table(spark, any_corpus, "benchmark").where(
        "length(text) > 30"
    )
    items = [text.lower() for _, text in collect_sorted_rows(benchmark_df)]
    texts = collect_column_by_doc_id(
        jobs.read_table(spark, any_corpus, "documents"), "text"
    )
    expected = [any(item in (text or "").lower() for item in items) for text in texts]
    assert (
        collect_column_by_doc_id(
            jobs.benchmark_leaks(spark, any_corpus), "contaminated"
        )
        == expected
    )
