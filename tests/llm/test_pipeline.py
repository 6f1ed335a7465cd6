"""End-to-end tests for the corpus pipeline. The texts, insults and email address are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tablegate.core.scratch import keep
from tablegate.llm import jobs
from tablegate.llm.pieces import decode_pieces
from tests.llm.corpus import LONG_TEXT, generate_text, write_corpus


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    base_text = generate_text(rng, 100)
    benchmark_text = generate_text(rng, 30)
    texts = {
        doc_id: generate_text(rng, 60) + " grubnik snorfle xalquor" * (doc_id < 40)
        for doc_id in range(300)
    }
    texts |= {
        300: f"{base_text} grubnik snorfle xalquor",
        301: base_text,
        302: f"{base_text} again",
        303: base_text.upper(),
    }
    texts |= {
        304: f"{generate_text(rng, 50)} {benchmark_text}",
        305: "Write to ann@shop.test",
        306: None,
        307: "",
        308: LONG_TEXT,
    }
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or ""))
            for doc_id, text in [*texts.items(), (99, texts[99])]
        ],
        "labels": [(doc_id, 1, int(doc_id < 40)) for doc_id in range(0, 300, 2)],
        "benchmark": [(1, benchmark_text)],
    }
    corpus_dir = write_corpus(tmp_path, tables)
    conflicting_columns = dict.fromkeys(
        ["score", "component_id", "edits", "n_entities"], F.lit("own")
    )
    docs_df = input_df = jobs.read_table(spark, corpus_dir, "documents").withColumns(
        conflicting_columns
    )

    remaining_ids = set(texts)
    dropped_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = keep(stage(spark, docs_df, corpus_dir), name)
        dropped_ids_by_stage.append(
            remaining_ids - {doc_id for (doc_id,) in docs_df.select("doc_id").collect()}
        )
        remaining_ids -= dropped_ids_by_stage[-1]
    assert dropped_ids_by_stage == [{*range(40), 300}, {302, 303}, {304}, set(), set()]

    decoded_rows = (
        decode_pieces(docs_df, jobs.get_piece_model_path(spark))
        .select("doc_id", "decoded")
        .collect()
    )
    assert len(decoded_rows) == len(remaining_ids)
    assert [
        doc_id for doc_id, text in decoded_rows if text != (texts[doc_id] or "")
    ] == [305]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    result_df = corpus_pipeline.run(spark, empty_corpus)
    assert result_df.isEmpty() and {"doc_id", "ids", "n_tokens"} <= set(
        result_df.columns
    )
