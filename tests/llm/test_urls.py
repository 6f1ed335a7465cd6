"""Tests for URL filtering with site rules and mined association rules. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs, jobs_sql
from tablegate.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls, mine_url_rules
from tests.compare import assert_same_rows, get_executed_plan, collect_sorted_rows
from tests.llm.corpus import query_duckdb


def labelled_urls() -> list[tuple[str, bool]]:
    """Generate URLs labelled unwanted if they contain "casino" or both "free" and "pills", with 2% label noise."""
    rng, examples = random.Random(1), []
    for i in range(1500):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        topic = rng.choice(["pills", "books", "games", "maps"])
        is_unwanted = host == "casino" or (host, topic) == ("free", "pills")
        url = f"https://{host}.{rng.choice(['test', 'example'])}/{topic}/{i}{rng.choice(['', '?ref'])}"
        examples.append((url, is_unwanted != (rng.random() < 0.02)))
    return examples


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        *labelled_urls(),
        *labelled_urls()[:99],
        (None, True),
        ("https://wiki.test/", None),
    ]
    return mine_url_rules(
        create_summary_df(spark, rows, "url string, unwanted boolean")
    )


def test_mined_rules_match_brute_force(mined):
    match_counts = Counter()
    unwanted_counts = Counter()
    for url, label in labelled_urls():
        parts = zip(
            ["host", "path", "query"],
            re.match(r"https://([^/]*)([^?]*)(.*)", url).groups(),
            strict=True,
        )
        tokens = sorted(
            f"{name}:{word}"
            for name, part in parts
            for word in re.findall("[a-z]+", part)
        )
        subsets = [
            subset for size in range(1, 5) for subset in combinations(tokens, size)
        ]
        match_counts.update(subsets)
        unwanted_counts.update(subsets * label)
    strong_rules = [
        rule
        for rule, support in unwanted_counts.items()
        if support >= 10 and support / match_counts[rule] >= 0.9
    ]
    minimal_rules = sorted(
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    )
    assert minimal_rules == [("host:casino",), ("host:free", "path:pills")]
    expected = [
        (list(rule), unwanted_counts[rule], unwanted_counts[rule] / match_counts[rule])
        for rule in minimal_rules
    ]
    assert (
        collect_sorted_rows(mined.select("tokens", "support", "confidence")) == expected
    )


@pytest.mark.parametrize("long_share", [0.5, 1])
def test_mined_rules_match_brute_force_for_long_urls(spark, long_share):
    rng = random.Random(2)
    rows = []
    match_counts = Counter()
    unwanted_counts = Counter()
    for i in range(160):
        host, topic = rng.choice(["free", "news"]), rng.choice(["pills", "books"])
        is_spam = (host, topic) == ("free", "pills")
        is_long = rng.random() < long_share * (1 if is_spam else 0.2)
        slug = rng.sample("abcdefghijklmno", 12 if is_long else 2)
        label = is_spam or rng.random() < 0.03
        rows.append((f"https://{host}.test/{topic}/{'-'.join(slug)}/{i}", label))
        tokens = sorted(
            [f"host:{host}", "host:test", *[f"path:{word}" for word in (topic, *slug)]]
        )
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in combinations(tokens, size + 1)
        ]
        match_counts.update(subsets)
        unwanted_counts.update(subsets * label)
    strong_rules = [
        rule
        for rule, support in unwanted_counts.items()
        if support >= 10 and support / match_counts[rule] >= 0.9
    ]
    minimal_rules = {}
    for rule in sorted(strong_rules, key=len):
        if not any(map(set(rule).issuperset, minimal_rules.values())):
            minimal_rules[rule] = set(rule)
    assert ("host:free", "path:pills") in minimal_rules
    rules_df = mine_url_rules(
        create_summary_df(spark, rows, "url string, unwanted boolean")
    )
    actual = collect_sorted_rows(rules_df.select("tokens", "support", "confidence"))
    assert len(actual) == len(minimal_rules)
    assert sorted(actual) == [
        (list(rule), unwanted_counts[rule], unwanted_counts[rule] / match_counts[rule])
        for rule in sorted(minimal_rules)
    ]


def test_finds_all_rules_when_many_tokens_co_occur(spark):
    tracking_query = "&".join(f"{a}{b}=1" for a, b in combinations("abcdefghij", 2))
    url_parts = [
        ("free", "pills", tracking_query),
        ("free", "books", ""),
        ("news", "pills", ""),
    ] * 3
    url_parts.append(("news", "books", tracking_query))
    rows = [
        (f"https://{host}.test/{topic}/{i}?{query}", (host, topic) == ("free", "pills"))
        for i, (host, topic, query) in enumerate(url_parts * 10)
    ]
    rules_df = mine_url_rules(
        create_summary_df(spark, rows, "url string, unwanted boolean")
    )
    actual = [tokens for (tokens,) in collect_sorted_rows(rules_df.select("tokens"))]
    assert ["host:free", "path:pills"] in actual and len(actual) == 1 + 2 * 45


def test_site_rules_take_precedence_over_mined_rules(spark, mined):
    site_rules = [
        SiteRule(BLOCK, "bad.test"),
        SiteRule(ALLOW, "bad.test", "/ok/"),
        SiteRule(ALLOW, "casino.example"),
    ]
    expected = {
        "http://FREE.other/cheap-pills": (None, "host:free path:pills", BLOCK),
        "http://free.other/books?pills": (None, None, ALLOW),
        "http://casino7.test": (None, "host:casino", BLOCK),
        "http://casino.example/": ("casino.example/", "host:casino", ALLOW),
        "http://www.Bad.test/x": ("bad.test/", None, BLOCK),
        "http://bad.test/ok/x": ("bad.test/ok/", None, ALLOW),
        "http://notbad.test/x": (None, None, ALLOW),
        "http://a.test/" + "x/" * 50_000: (None, None, ALLOW),
        "casino": (None, None, ALLOW),
        None: (None, None, ALLOW),
    }
    pages_df = create_summary_df(spark, [(url,) for url in expected] * 2, "url string")
    colliding_df = pages_df.withColumns(
        dict.fromkeys(["host", "key", "basket", "mined_rule"], F.lit(0))
    )
    classified_df = classify_urls(colliding_df, mined, site_rules).select(
        "url", "rule", "mined_rule", "verdict"
    )
    assert Counter(collect_sorted_rows(classified_df)) == {
        (url, *verdict): 2 for url, verdict in expected.items()
    }
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(classified_df)
    )


def test_job_site_rule_verdicts_match_sql(spark, any_corpus):
    site_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict"))
    classified_df = (
        jobs.url_verdicts(spark, any_corpus)
        .withColumn("verdict", site_verdict)
        .drop("mined_rule")
    )
    assert_same_rows(
        classified_df, query_duckdb(any_corpus, jobs_sql.MATCHING_SITE_RULES)
    )
