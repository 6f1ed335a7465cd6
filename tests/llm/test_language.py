"""Tests for language identification. The two languages defined here are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablegate.core.session import create_summary_df
from tablegate.llm import jobs
from tablegate.llm.language import MAX_LANGUAGES, identify_languages, train_dictionaries
from tests.compare import collect_sorted_rows
from tests.llm.corpus import SYLLABLES, generate_text, create_documents_df

LANGUAGES = {"aa": SYLLABLES, "bb": "ört ish eng ulm arp ext oth yll".split()}


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 80, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for _ in range(60)
    ]
    return create_summary_df(
        spark,
        [*rows, (None, "cc"), ("", "cc"), ("unlabelled", None)],
        "text string, lang string",
    )


def test_dictionaries_respect_size_limit_and_ignore_row_order_and_duplicates(training):
    dictionaries = train_dictionaries(training, dictionary_bytes=4096)
    assert {lang: len(content) for lang, content in dictionaries.items()} == {
        "aa": 4096,
        "bb": 4096,
    }
    assert (
        train_dictionaries(
            training.union(training).repartition(3), dictionary_bytes=4096
        )
        == dictionaries
    )


def test_identifies_unambiguous_texts_and_marks_others_undetermined(spark, training):
    rng = random.Random(2)
    expected = {
        generate_text(rng, 12).upper(): ("aa", "aa"),
        generate_text(rng, 12, LANGUAGES["bb"]) + " 123 !!!": ("bb", "bb"),
        f"{generate_text(rng, 30_000)} {generate_text(rng, 90_000, LANGUAGES['bb'])}": (
            "bb",
            "bb",
        ),
        "漢字だけの文です": ("aa", "und"),
        "12 + 34 = 😀": ("und", "und"),
        "": ("und", "und"),
        None: ("und", "und"),
    }
    docs_df = create_documents_df(spark, expected).withColumns(
        {"score": F.lit("clash"), "language": F.lit(0)}
    )
    predictions = sorted(
        identify_languages(docs_df, train_dictionaries(training)).collect()
    )
    assert [(row.closest, row.language) for row in predictions] == list(
        expected.values()
    )
    assert [round(row.score, 2) for row in predictions] == [1, 1, 1, 0.5, 0, 0, 0]


def test_rejects_high_cardinality_language_column(spark):
    with pytest.raises(ValueError, match="more than"):
        train_dictionaries(
            spark.range(MAX_LANGUAGES + 1).selectExpr("id AS lang", "'a' AS text")
        )


def test_predicts_known_language_unless_document_has_no_letters(spark, any_corpus):
    docs = collect_sorted_rows(jobs.read_table(spark, any_corpus, "documents"))
    known_languages = {row[2] for row in docs} - {None}
    for doc, row in zip(
        docs,
        collect_sorted_rows(jobs.predicted_languages(spark, any_corpus)),
        strict=True,
    ):
        assert row[2] in (
            known_languages if any(map(str.isalpha, doc[1] or "")) else {"und"}
        )
        assert 0 <= row[3] <= 1


def test_held_out_accuracy(spark, sample_dir):
    predictions_df = jobs.predicted_languages(spark, sample_dir).where("held_out")
    joined_df = predictions_df.join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] >= 0.98
