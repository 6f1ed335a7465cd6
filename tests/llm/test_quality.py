"""Tests for quality metrics and the false rejection rate guarantee. All texts are synthetic."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs, jobs_sql
from tablegate.llm.quality import (
    COUNT_COLUMNS,
    OFF,
    apply_cutoffs,
    binomial_cdf,
    calibrate,
    evaluate_quality,
    clopper_pearson_upper_bound,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import query_duckdb, generate_text


def test_base_counts_match_sql(spark, any_corpus):
    verdicts_df = jobs.quality_verdicts(spark, any_corpus)
    expected = query_duckdb(any_corpus, jobs_sql.BASE_QUALITY_COUNTS)
    assert_same_rows(verdicts_df.select(expected.column_names), expected)
    assert verdicts_df.where("kept IS NULL OR (base_failed AND kept)").isEmpty()


@pytest.mark.parametrize(
    ("successes", "trials"), [(0, 1), (0, 90), (3, 200), (40, 500), (7, 7)]
)
def test_binomial_cdf_and_upper_bound_are_exact(successes, trials):
    def exact_cdf(rate: float) -> float:
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(successes + 1)
        )

    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(exact_cdf(0.05))
    assert exact_cdf(
        clopper_pearson_upper_bound(successes, trials, 0.01)
    ) == pytest.approx(0.01 if successes < trials else 1, abs=1e-6)


def create_quality_metrics_df(
    spark, stratum: str, num_rows: int, is_good: bool, symbol_range: range, seed: int
):
    """Create metrics for 1,000-character documents with symbol counts uniformly distributed over `symbol_range`."""
    text_hash = F.xxhash64("id", F.lit(f"{stratum} {is_good} {seed}"))
    counts = dict.fromkeys(COUNT_COLUMNS, F.lit(0)) | {
        "n_words": F.lit(200),
        "word_chars": F.lit(1000),
    }
    counts["n_symbols"] = symbol_range.start + F.pmod(
        F.hash(text_hash), F.lit(len(symbol_range))
    )
    metadata = {
        "stratum": F.lit(stratum),
        "good": F.lit(is_good),
        "text_hash": text_hash,
        "base_failed": F.lit(False),
    }
    return spark.range(0, num_rows, 1, 1).withColumns(counts | metadata)


def test_per_stratum_cutoffs_retain_held_out_good_documents(spark):
    def create_good_docs_df(sizes: list[int], seed: int):
        plain_df = create_quality_metrics_df(
            spark, "plain", sizes[0], True, range(100), seed
        )
        code_df = create_quality_metrics_df(
            spark, "code", sizes[1], True, range(450), seed
        )
        return plain_df.union(code_df).union(
            create_quality_metrics_df(spark, "rare", sizes[2], True, range(100), seed)
        )

    low_quality_df = create_quality_metrics_df(
        spark, "plain", 3000, False, range(80, 900), 1
    )
    cutoffs_df = calibrate(
        create_good_docs_df([3000, 600, 40], 1).union(low_quality_df),
        max_false_rejection=0.05,
    )
    by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    assert (
        by_stratum["plain"].cutoffs["symbols"]
        < 30
        < by_stratum["code"].cutoffs["symbols"]
        < OFF
    )
    assert set(by_stratum["rare"].cutoffs.values()) == {OFF}
    assert all(row.risk_bound <= 0.05 for row in by_stratum.values())

    retention_rate = F.avg(F.col("kept").cast("int"))
    held_out_rates_df = (
        apply_cutoffs(create_good_docs_df([5000] * 3, 2), cutoffs_df)
        .groupBy("stratum")
        .agg(retention_rate)
    )
    assert all(rate >= 0.95 for _, rate in held_out_rates_df.collect())
    assert (
        apply_cutoffs(low_quality_df, cutoffs_df).agg(retention_rate).first()[0] < 0.1
    )


def test_more_strata_require_more_distinct_samples(spark):
    def calibrate_symbol_cutoff(labelled_df) -> int:
        return (
            calibrate(labelled_df).where("stratum = 'main'").first().cutoffs["symbols"]
        )

    main_df = create_quality_metrics_df(spark, "main", 105, True, range(10), 1)
    main_df = main_df.union(
        create_quality_metrics_df(spark, "main", 50, False, range(500, 600), 1)
    )
    other_strata_df = create_quality_metrics_df(
        spark, "other", 400, True, range(10), 1
    ).withColumn("stratum", F.expr("string(id % 40)"))
    assert calibrate_symbol_cutoff(main_df) < OFF
    assert calibrate_symbol_cutoff(main_df.union(main_df).union(other_strata_df)) == OFF


def test_handles_inconsistent_labels_duplicate_rows_and_column_collisions(spark):
    text = generate_text(random.Random(1), 60)
    rows = [(1, text, None, "x", 0), (1, text, None, "x", 0), (None, None, "a", "x", 0)]
    docs_df = create_summary_df(
        spark, rows, "doc_id long, text string, lang string, stratum string, kept long"
    )
    labels_df = create_summary_df(
        spark,
        [(1, True), (1, False), (1, None), (None, True)],
        "doc_id long, good boolean",
    )
    result_df = evaluate_quality(docs_df, labels_df, stratum="lang").select(
        "doc_id", "stratum", "n_words", "kept"
    )
    assert collect_sorted_rows(result_df) == [
        (None, "a", 0, False),
        (1, "", 60, True),
        (1, "", 60, True),
    ]


def test_rejects_low_quality_and_retains_good_documents(spark, larger_sample_dir):
    verdicts_df = jobs.quality_verdicts(spark, larger_sample_dir).where(
        "NOT base_failed"
    )
    labelled_df = verdicts_df.join(
        jobs.read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    retention_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_by_label[1] >= 0.98 and retention_by_label[0] <= 0.02
