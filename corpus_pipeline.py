"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, PII masking and tokenization.

Each stage takes a session, the previous stage's output, and the corpus directory, from which it reads
labels or the benchmark. All stages except the last preserve the input columns. Null or empty texts pass
every stage and get no token ids, duplicate rows are deduplicated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.core.scratch import keep
from tablegate.llm import jobs
from tablegate.llm.columns import temp_column_name
from tablegate.llm.decontamination import drop_contaminated, find_leaks
from tablegate.llm.jaccard import drop_near_duplicates
from tablegate.llm.pieces import encode_pieces
from tablegate.llm.surrogates import replace_personal_data
from tablegate.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus documents and labels."""
    score_col = temp_column_name()
    scored_df = score_toxicity(
        docs, jobs.train_toxicity_model(spark, corpus_dir), score=score_col
    )
    return scored_df.where(F.col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that contain text from the corpus's benchmark table."""
    return drop_contaminated(
        docs, find_leaks(docs, jobs.read_table(spark, corpus_dir, "benchmark"))
    )


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for the modified texts."""
    count_col = temp_column_name()
    masked_df = replace_personal_data(
        docs, jobs.get_surrogate_key(spark), count=count_col
    )
    n_chars = F.when(F.col(count_col) > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop(count_col)


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids."""
    return encode_pieces(docs, jobs.get_piece_model_path(spark)).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = jobs.read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, corpus_dir), name)
    return docs
