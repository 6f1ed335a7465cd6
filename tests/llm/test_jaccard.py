"""Tests for the Jaccard join against brute-force pairwise comparison. All texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import create_summary_df
from tablegate.llm import jobs, jobs_sql
from tablegate.llm.count_tree import CountTree, count_vectors, is_similar
from tablegate.llm.jaccard import drop_near_duplicates, jaccard_join
from tablegate.llm.shingles import count_shared_shingles
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    query_duckdb,
    generate_text,
    create_documents_df,
    words,
)


def cluster_by_brute_force(
    texts: list[str | None], threshold: Fraction, width: int
) -> list[tuple]:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in token_lists
    ]
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            degrees,
            strict=True,
        )
    )


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate exact and near-duplicate clusters, a chain of overlapping texts, boilerplate and borderline pairs."""
    rng = random.Random(2)
    base_words = words(rng, 90)
    chain_words = words(rng, 200)
    boilerplate = generate_text(rng, 60)

    def replace_random_words(count: int) -> str:
        replacements = dict(
            zip(
                rng.sample(range(len(base_words)), count),
                words(rng, count),
                strict=True,
            )
        )
        return " ".join(replacements.get(i, word) for i, word in enumerate(base_words))

    texts = [replace_random_words(rng.randint(0, 5)) for _ in range(110)]
    texts += [" ".join(chain_words[start : start + 64]) for start in range(0, 130, 8)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(0, 40))}" for _ in range(60)
    ]
    texts += [" ".join(f"w{i}" for i in range(count)) for count in (33, 34, 44)]
    texts += [generate_text(rng, 40)] * 40 + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "width", "slice_sets"), [("3/4", 5, 16), ("1/2", 2, 512)]
)
def test_join_matches_brute_force(large, threshold, width, slice_sets):
    texts = generate_near_duplicate_texts()
    threshold = Fraction(threshold)
    docs_df = (
        create_documents_df(large, texts)
        .repartition(3)
        .withColumns({"block": F.lit(1), "n_shingles": F.lit("clash")})
    )
    result_df = jaccard_join(docs_df, float(threshold), width, slice_sets=slice_sets)
    assert collect_sorted_rows(result_df) == cluster_by_brute_force(
        texts, threshold, width
    )


def test_large_cluster_differing_only_by_id_suffix_avoids_pairwise_comparison(spark):
    base_text = generate_text(random.Random(4), 30)
    docs_df = spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        F.concat_ws(" ", F.lit(base_text), "id").alias("text"),
    )
    assert collect_sorted_rows(
        jaccard_join(docs_df).groupBy("component_id", "n_links").count()
    ) == [(0, 59_999, 60_000)]


def test_shared_passage_yields_one_row_per_document_in_large_and_small_groups(spark):
    rng = random.Random(5)
    passage = " ".join(f"common{i}" for i in range(104))
    docs_df = create_documents_df(
        spark, [f"{passage} own{i} {generate_text(rng, 3)}" for i in range(43)]
    )
    partitioned_df = docs_df.repartitionById(3, (F.col("doc_id") / 20).cast("int"))
    with ScratchSpace(spark, "shingles") as scratch:
        shared_df = count_shared_shingles(partitioned_df, 5, 5000, scratch)
        assert collect_sorted_rows(shared_df.drop("checksum")) == [
            (doc_id, (43).bit_length(), 0, 100) for doc_id in range(43)
        ]
        assert shared_df.select("checksum").distinct().count() == 1


def test_count_tree_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(1)
    threshold = Fraction(3, 4)
    base_sets = [
        rng.integers(0, 2**63, size, np.uint64) for size in rng.integers(1, 150, 100)
    ]
    token_sets = [
        tokens[: len(tokens) - len(tokens) * tenths_removed // 10]
        for tokens in base_sets
        for tenths_removed in (0, 1, 3)
    ]
    points = count_vectors(
        np.concatenate(token_sets),
        np.repeat(np.arange(300), [len(token_set) for token_set in token_sets]),
        300,
    )
    sizes = points.sum(axis=1, dtype=int)
    bounds = np.minimum(points[:, None], points).sum(axis=2, dtype=int)
    expected = np.argwhere(
        is_similar(bounds, sizes[:, None] + sizes, threshold)
    ).tolist()
    actual = [
        pair
        for pairs in CountTree(points).search(points, threshold)
        for pair in np.transpose(pairs).tolist()
    ]
    assert sorted(actual) == expected
    assert len(actual) < 0.02 * len(token_sets) ** 2


def test_job_matches_sql(spark, any_corpus):
    assert_same_rows(
        jobs.near_copy_groups(spark, any_corpus),
        query_duckdb(any_corpus, jobs_sql.NEAR_COPY_GROUPS),
    )


def test_keeps_one_row_per_cluster_even_with_duplicate_rows(spark):
    text = generate_text(random.Random(3), 50)
    rows = [
        (5, text),
        (5, text),
        (-7, f"{text} more"),
        (-7, f"{text} more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = create_summary_df(spark, rows, "doc_id long, text string").withColumn(
        "component_id", F.lit("own")
    )
    assert collect_sorted_rows(drop_near_duplicates(docs_df).drop("text")) == [
        (-7, "own"),
        (8, "own"),
        (9, "own"),
    ]
