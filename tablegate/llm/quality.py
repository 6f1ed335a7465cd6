"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule measures a ratio, such as symbols to characters, and rejects documents above a cutoff. The labelled
documents are split into a tuning set and a holdout set. The tuning set yields a sequence of increasingly
strict candidate cutoffs. These are tested in order on each stratum's holdout with an exact binomial test, and
the stratum gets the last candidate that passes. Fixed-sequence testing needs no multiple-testing correction,
and a Bonferroni correction is applied across strata (Angelopoulos et al., "Learn then Test", 2021).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.functions.logic import any_of
from tablegate.llm.arrays import (
    GOLDEN_RATIO_64,
    Spans,
    TextBuffer,
    find_runs,
    window_hashes,
)
from tablegate.llm.tasks import annotate, map_records

SYMBOLS = b"#*$%&|<>"
REPEAT_WIDTH = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The numerator and denominator columns of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "letterless_words": ("n_letterless_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
}
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_letterless_words",
]

# Cutoffs are integer percentages. No ratio exceeds 100%, so this value disables a rule.
OFF = 100

# Bad documents a cutoff must reject for each good one it rejects. Each cost yields one candidate.
FALSE_REJECTION_COSTS = (1024, 256, 64, 16, 8, 4, 2, 1)


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    text_col: str = "text",
) -> DataFrame:
    """Compute quality metrics, calibrate the rules on ``labels`` (``doc_id``, ``good``) and apply them.

    Returns one row per input row: ``doc_id``, ``stratum`` as a string, and the columns added by
    :func:`add_quality_metrics` and :func:`apply_cutoffs`. A null stratum becomes the empty string. Null labels
    are ignored, and a document with conflicting labels counts as good. Without labels only the base rules apply.
    """
    input_cols = [
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.col(text_col).alias("text"),
    ]
    metrics = add_quality_metrics(
        docs.select("doc_id", *input_cols, F.xxhash64(text_col).alias("text_hash"))
    )
    metrics = keep(metrics.drop("text"), "measured")
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("good").cast("boolean")).alias("good")
    )
    cutoffs = calibrate(
        metrics.join(doc_labels, "doc_id"), max_false_rejection, confidence
    )
    return apply_cutoffs(metrics.drop("text_hash"), cutoffs)


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``COUNT_COLUMNS`` for each full text, and ``base_failed`` to flag short or mostly repetitive texts.

    Words are split on ASCII whitespace, and only lines that contain a word are counted. Capitals and non-letters
    count ASCII characters only. A null or empty text has zero counts and fails.
    """
    with_counts = annotate(
        docs,
        text_col,
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    words = F.col("n_words")
    repeated = F.col("n_repeat_words")
    return with_counts.withColumn(
        "base_failed",
        (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words),
    )


def calibrate(
    labelled: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    tuning_percent: int = 30,
) -> DataFrame:
    """Select cutoffs per stratum from rows with quality metrics, ``stratum``, ``text_hash`` and ``good``.

    With probability ``confidence``, simultaneously for all strata, the rules reject at most ``max_false_rejection``
    of the good documents that pass the base rules. This assumes independent samples, so the labelled texts are
    deduplicated. Returns one row per stratum with ``cutoffs`` by rule, ``holdout_size``, the holdout's
    ``false_rejections`` and the exact upper ``risk_bound``. If no candidate passes, the stratum's rules are disabled.
    """
    percents = [F.first(_percent(rule)).alias(rule) for rule in RULES]
    eligible = labelled.where(F.col("good").isNotNull() & ~F.col("base_failed"))
    is_tuning = F.pmod("text_hash", F.lit(100)) < tuning_percent
    with ScratchSpace(labelled.sparkSession, "calibration") as scratch:
        samples = scratch.save(
            eligible.groupBy("stratum", "text_hash").agg(
                F.max("good").alias("good"), *percents
            )
        )
        candidates = _propose_cutoffs(samples.where(is_tuning))
        rejection_counts = [
            F.count_if(any_of(F.col(rule) > cutoff for rule, cutoff in c.items()))
            for c in candidates
        ]
        holdouts = samples.where(~is_tuning & F.col("good")).groupBy("stratum")
        trials = scratch.save(
            holdouts.agg(
                F.count("*").alias("size"), F.array(*rejection_counts).alias("losses")
            )
        )
        level = (1 - confidence) / max(trials.count(), 1)
        schema = "stratum string, cutoffs map<string,int>, holdout_size long, false_rejections long, risk_bound double"
        return keep(
            map_records(
                trials,
                partial(_certify_cutoffs, candidates, max_false_rejection, level),
                schema,
            ),
            "cutoffs",
        )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add ``failed_rules``, ``kept``, and the stratum's ``cutoffs`` and ``risk_bound``.

    A ratio equal to its cutoff passes. Only the base rules apply to a stratum without cutoffs.
    """
    stratum_cutoffs = cutoffs.select("stratum", "cutoffs", "risk_bound")
    failures = [F.when(_percent(rule) > F.col("cutoffs")[rule], rule) for rule in RULES]
    return (
        lookup(metrics.drop("cutoffs", "risk_bound"), stratum_cutoffs, "stratum")
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return the exact binomial probability ``P(X <= successes)``."""
    k = np.arange(successes)
    log_ratios = (
        np.log((trials - k) / (k + 1))
        + math.log(probability)
        - math.log1p(-probability)
    )
    log_pmf = trials * math.log1p(-probability) + np.concatenate(
        [[0], np.cumsum(log_ratios)]
    )
    return float(np.exp(log_pmf).sum())


def clopper_pearson_upper_bound(successes: int, trials: int, level: float) -> float:
    """Return the Clopper-Pearson upper bound, which the true rate exceeds with probability at most ``level``."""
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(successes, trials, middle) > level
            else (low, middle)
        )
    return high


def _percent(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.ceil(100 * F.col(numerator) / F.greatest(denominator, F.lit(1))).cast(
        "int"
    )


def _propose_cutoffs(tuning: DataFrame) -> list[dict[str, int]]:
    """Return candidate cutoffs for all rules, from lenient to strict. Only a fixed-size histogram is collected."""
    exploded = tuning.select(
        F.posexplode(F.array(*RULES)).alias("rule", "percent"),
        F.col("good").cast("int"),
    )
    histogram = np.zeros((2, len(RULES), OFF + 1), np.int64)
    for good, rule, percent, count in (
        exploded.groupBy("good", "rule", "percent").count().collect()
    ):
        histogram[good, rule, percent] = count
    true_pos, false_pos = histogram.sum(axis=2, keepdims=True) - histogram.cumsum(
        axis=2
    )

    def select_cutoff(gains: np.ndarray) -> int:
        ties = np.flatnonzero(gains == gains.max())
        return ties[len(ties) // 2] if gains.max() > 0 else OFF

    cutoffs = np.minimum.accumulate(
        [
            [select_cutoff(gains) for gains in true_pos - cost * false_pos]
            for cost in FALSE_REJECTION_COSTS
        ]
    )
    # Interpolate from disabled to the first cutoffs, so a stratum with atypical good documents may still pass.
    lenient = np.linspace(OFF, cutoffs[0], 8, endpoint=False).astype(int)[1:]
    return [
        dict(zip(RULES, candidate, strict=True))
        for candidate in np.vstack([lenient, cutoffs]).tolist()
    ]


def _certify_cutoffs(
    candidates: Sequence[dict[str, int]], max_risk: float, level: float, trial: dict
) -> dict:
    holdout_size, last_passed = trial["size"], None
    for candidate, false_rejections in zip(candidates, trial["losses"], strict=True):
        if binomial_cdf(false_rejections, holdout_size, max_risk) > level:
            break
        last_passed = candidate, false_rejections
    cutoffs, false_rejections = last_passed or (dict.fromkeys(RULES, OFF), 0)
    return {
        "stratum": trial["stratum"],
        "cutoffs": list(cutoffs.items()),
        "holdout_size": holdout_size,
        "false_rejections": false_rejections,
        "risk_bound": (
            clopper_pearson_upper_bound(false_rejections, holdout_size, level)
            if last_passed
            else 0.0
        ),
    }


def _compute_text_counts(chunk: pa.Array) -> dict[str, np.ndarray]:
    texts = TextBuffer(chunk)
    in_words = texts.in_words()
    capitals = texts.between("A", "Z")
    letters = capitals | texts.between("a", "z") | (texts.data >= 0x80)
    words = texts.spans(in_words)
    n_lines, n_dup_lines = _count_lines(texts, words)
    has_letter = np.logical_or.reduceat(letters, words.starts)
    return {
        "n_words": words.counts,
        "word_chars": texts.count(in_words & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.count(
            np.logical_or.reduce([texts.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(texts, words),
        "n_lines": n_lines,
        "n_capitals": texts.count(capitals),
        "n_non_letters": texts.count(in_words & ~letters),
        "n_letterless_words": np.bincount(
            words.owners[~has_letter], minlength=len(chunk)
        ),
    }


def _count_lines(texts: TextBuffer, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = texts.spans(texts.data != ord("\n"))
    has_word = (
        np.diff(np.searchsorted(words.starts, lines.starts), append=len(words.starts))
        > 0
    )
    text_ids = lines.owners[has_word]
    keys = (
        texts.hashes(lines.starts[has_word], lines.lengths[has_word])
        + text_ids.astype(np.uint64) * GOLDEN_RATIO_64
    )
    _, first_idx = np.unique(keys, return_index=True)
    total, distinct = (
        np.bincount(ids, minlength=len(words.counts))
        for ids in (text_ids, text_ids[first_idx])
    )
    return total, total - distinct


def _count_repeated_words(texts: TextBuffer, words: Spans) -> np.ndarray:
    """Count the words in each text that belong to a repeated n-gram of ``REPEAT_WIDTH`` words."""
    text_ids = words.owners
    starts = np.flatnonzero(
        np.arange(len(text_ids)) + REPEAT_WIDTH <= words.bounds[text_ids + 1]
    )
    ngram_hashes = window_hashes(
        texts.hashes(words.starts, words.lengths), REPEAT_WIDTH
    )
    keys = (ngram_hashes + text_ids.astype(np.uint64) * GOLDEN_RATIO_64)[starts]
    order = np.argsort(keys)
    _, counts = find_runs(keys[order])
    repeat_starts = starts[order[np.repeat(counts > 1, counts)]]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WIDTH)] = True
    return np.bincount(text_ids[is_repeated], minlength=len(words.counts))
