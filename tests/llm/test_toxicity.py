"""Tests for toxicity classification with positive-unlabelled (PU) learning. All texts and insults are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablegate.llm import jobs
from tablegate.llm.toxicity import (
    SparseVectors,
    fit_non_negative,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
    words,
    write_corpus,
)

INSULTS = ["grubnik", "snorfle", "xalquor", "yobberty"]


def labelled_texts(seed: int, count: int) -> list[tuple[str, bool]]:
    rng = random.Random(seed)

    def generate_text(is_toxic: bool) -> str:
        all_words = words(rng, rng.randint(30, 120)) + rng.choices(
            INSULTS, k=3 * is_toxic
        )
        return " ".join(rng.sample(all_words, len(all_words)))

    return [(generate_text(i % 5 == 1), i % 5 == 1) for i in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model with a third of the toxic documents labelled positive and the rest left unlabelled."""
    docs_df = create_documents_df(spark, [text for text, _ in labelled_texts(1, 900)])
    return train_toxicity(
        docs_df.union(docs_df.limit(50)), docs_df.where("doc_id % 15 = 1"), prior=0.2
    )


def test_classifies_unseen_texts_accurately(model):
    texts, labels = zip(*labelled_texts(2, 500), strict=True)
    assert ((model.scores(pa.array(texts)) >= 0.5) == labels).mean() >= 0.99


def test_detects_insults_despite_case_punctuation_and_suffixes(model):
    assert model.scores(pa.array(["ba «GRUBNIKS»!! de snorfled, (Xalquor)"]))[0] >= 0.5


def test_edge_case_texts_are_non_toxic_and_score_column_is_overwritten(spark, model):
    docs_df = create_documents_df(spark, [*EDGE_CASE_TEXTS, LONG_TEXT]).withColumn(
        "score", F.lit("clash")
    )
    scores = collect_column_by_doc_id(score_toxicity(docs_df, model), "score")
    assert scores[0] == scores[1] and all(0 <= score < 0.5 for score in scores)


def test_detects_toxicity_at_end_of_long_text(model):
    clean_score, toxic_score = model.scores(
        pa.array([LONG_TEXT, " ".join([LONG_TEXT, *INSULTS * 1500])])
    )
    assert clean_score < 0.5 <= toxic_score


def test_clean_class_risk_stays_non_negative_when_model_can_overfit():
    toxic = SparseVectors(np.arange(20), np.arange(20), np.ones(20), 20)
    unlabelled = SparseVectors(np.empty(0, int), np.empty(0, int), np.empty(0), 200)
    weights = fit_non_negative(toxic, unlabelled, 20, prior=0.3, weight_variance=1e9)
    risks = [
        np.logaddexp(0, vectors.times(weights)).mean()
        for vectors in (unlabelled, toxic)
    ]
    assert risks[0] - 0.3 * risks[1] > -0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    examples = list(enumerate(labelled_texts(3, 300)))

    def train_weights(flip_labels: bool) -> list[float]:
        is_held_out = [
            zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id, _ in examples
        ]
        tables = {
            "documents": [
                (doc_id, text, None, None, None) for doc_id, (text, _) in examples
            ],
            "labels": [
                (doc_id, 1, int(is_toxic ^ (flip_labels and is_held_out[doc_id])))
                for doc_id, (_, is_toxic) in examples
            ],
        }
        return jobs.train_toxicity_model(
            spark, write_corpus(tmp_path_factory.mktemp("corpus"), tables)
        ).weights.tolist()

    assert train_weights(flip_labels=False) == train_weights(flip_labels=True)


def test_job_scores_every_document(spark, any_corpus):
    rows = jobs.toxicity_scores(spark, any_corpus).collect()
    assert len(rows) == jobs.read_table(spark, any_corpus, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_held_out_precision_and_recall(spark, larger_sample_dir):
    scores_df = jobs.toxicity_scores(spark, larger_sample_dir).where("held_out")
    labelled_df = scores_df.join(
        jobs.read_table(spark, larger_sample_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = labelled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.95 * predicted_positives
        and true_positives >= 0.88 * actual_positives
    )
