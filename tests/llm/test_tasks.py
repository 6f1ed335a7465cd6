"""Tests for the helpers shared by all operators."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tablegate.llm.arrays import TextBuffer
from tablegate.llm.screens import screen
from tablegate.llm.tasks import annotate
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
)


def test_annotate_preserves_rows_and_overwrites_only_colliding_columns(spark):
    extra_columns = {"LENGTH": F.lit("clash"), "a.b": F.create_map(F.lit(1), F.lit(2))}
    docs_df = (
        create_documents_df(spark, EDGE_CASE_TEXTS)
        .withColumns(extra_columns)
        .coalesce(1)
    )
    annotated_df = annotate(
        docs_df,
        "text",
        lambda texts: {"length": pc.utf8_length(texts)},
        "length long",
        chunk_bytes=20,
    )
    assert annotated_df.columns == ["doc_id", "text", "length", "a.b"]
    assert collect_column_by_doc_id(annotated_df, "text") == EDGE_CASE_TEXTS
    assert collect_column_by_doc_id(annotated_df, "length") == [
        len(text or "") for text in EDGE_CASE_TEXTS
    ]


def test_word_hashes_match_iff_words_are_equal():
    stems = [
        stem * repeats for stem in ("a", "\0", "abcdefgh") for repeats in range(1, 20)
    ]
    similar_words = [stem + suffix for stem in stems for suffix in ("", "b", "\0")]
    permuted_words = [
        "aaaaaaaabbbbbbbbcccccccc",
        "aaaaaaaaccccccccbbbbbbbb",
        "bbbbbbbbaaaaaaaacccccccc",
    ]
    texts = [" ".join(similar_words), "", "\t".join(permuted_words), LONG_TEXT]
    buffer = TextBuffer(pa.array(["skipped", *texts])[1:])
    spans = buffer.spans(buffer.in_words())
    words = " ".join(texts).split()
    hashes = buffer.hashes(spans.starts, spans.lengths).tolist()
    assert spans.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_invalid_utf8_is_passed_to_python_as_replacement_characters(spark):
    # Synthetic input, truncated in the middle of a multi-byte character.
    docs_df = spark.range(1).select(F.unhex(F.lit("61C3")).cast("string").alias("text"))
    assert (
        annotate(
            docs_df, "text", lambda texts: {"seen": texts.to_pylist()}, "seen string"
        )
        .first()
        .seen
        == "a\ufffd"
    )


def test_screen_preserves_all_rows_and_has_no_false_negatives(large):
    df = large.range(-1, 5000).select(F.nullif("id", F.lit(-1)).cast("int").alias("id"))
    candidate_ids, unmatched_ids = (
        {key for (key,) in split_df.collect()}
        for split_df in screen(df, large.range(0, 5000, 50), "id")
    )
    assert set(range(0, 5000, 50)) <= candidate_ids and len(candidate_ids) < 400
    assert (
        len(candidate_ids) + len(unmatched_ids)
        == len(candidate_ids | unmatched_ids)
        == 5001
    )
