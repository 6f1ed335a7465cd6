"""Predefined corpus jobs. Each takes a SparkSession and a corpus folder, and returns a DataFrame.

The folder contains the tables in ``SCHEMAS``, each as ``<name>.parquet``. A job requires only the tables it reads.
"""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.decontamination import find_leaks, flag_contaminated
from tablegate.llm.jaccard import jaccard_join
from tablegate.llm.language import identify_languages, train_dictionaries
from tablegate.llm.pieces import encode_pieces
from tablegate.llm.quality import evaluate_quality
from tablegate.llm.surrogates import replace_personal_data
from tablegate.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tablegate.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_url_rules,
    url_path,
)
from tablegate.llm.wrappers import extract_main_text

log = logging.getLogger(__name__)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

KEY_SETTING = "spark.tablegate.surrogates.secret"
MODEL_SETTING = "spark.tablegate.pieces.model"
MODEL_FILE = "piece_bpe_32k.model"

TOXICITY_THRESHOLD = 0.5

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or reject each document using quality rules with thresholds certified for its language."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    evaluated = evaluate_quality(
        read_table(spark, folder, "documents"), labels, stratum="lang"
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "risk_bound"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the documents from training."""
    scored = score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with the SentencePiece model, and check the ids and their decoding."""
    encoded = encode_pieces(
        read_table(spark, folder, "documents"), get_piece_model_path(spark)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "parity", "round_trip")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates into connected components and count each document's links."""
    return jaccard_join(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to rules mined from the labels.

    The trailing number in a page's path is its document id. A page is unwanted if that document is
    labelled toxic or low quality.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:\.html|/)?\z", 1).try_cast(
        "long"
    )
    labelled = pages.withColumn("doc_id", doc_id).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    mined_rules = mine_url_rules(
        labelled.select("url", F.expr("quality = 0 OR toxic = 1").alias("unwanted"))
    )
    return classify_urls(pages, mined_rules, SITE_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def texts_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in each document with surrogate values and count the replacements."""
    replaced = replace_personal_data(
        read_table(spark, folder, "documents"), get_surrogate_key(spark)
    )
    return replaced.select("doc_id", "text", "n_entities")


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, folder, "pages"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_dictionaries(docs.where(~is_held_out)))
    lang_pred = F.col("closest").alias("lang_pred")
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        lang_pred,
        "score",
        "margin",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each document and list the matching items."""
    docs = read_table(spark, folder, "documents")
    flagged = flag_contaminated(
        docs, find_leaks(docs, read_table(spark, folder, "benchmark"))
    )
    return flagged.select("doc_id", "contaminated", "item_ids", "edits")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Fit the model on the training split. Non-toxic labels are used only to estimate the class prior."""
    docs, labels = (
        read_table(spark, folder, name).where(~_in_fold(0, of=5))
        for name in ("documents", "labels")
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train_toxicity(docs, labels.where(F.col("toxic") == 1), prior)


def get_piece_model_path(spark: SparkSession) -> str:
    """Return the model path from the Spark config, falling back to the default model in ``TOKENIZER_DIR``."""
    if path := spark.conf.get(MODEL_SETTING, None):
        return path
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set {MODEL_SETTING} to a model file, or TOKENIZER_DIR to a folder with {MODEL_FILE}."
        )
    return f"file:{Path(os.environ['TOKENIZER_DIR'], MODEL_FILE).resolve()}"


def get_surrogate_key(spark: SparkSession) -> str:
    if key := spark.conf.get(KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set, so surrogates are drawn with a key that anyone can read.",
        KEY_SETTING,
    )
    return "trial"


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
