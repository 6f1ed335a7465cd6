"""Tests that results stay correct when tasks are retried, e.g. after executor loss. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction

from tablegate.core import scratch
from tablegate.llm.jaccard import jaccard_join
from tests.compare import collect_sorted_rows
from tests.llm.corpus import create_documents_df
from tests.llm.test_jaccard import cluster_by_brute_force, generate_near_duplicate_texts
from tests.test_recovery import drop_first_shuffle_map_outputs


def test_jaccard_join_recovers_from_shuffle_output_loss_at_every_step(
    large, monkeypatch
):
    original_save, dropped_counts = scratch.save, []

    def save_after_shuffle_loss(df, path):
        rdd = df.rdd
        rdd.count()
        dropped_counts.append(drop_first_shuffle_map_outputs(large))
        return original_save(large.createDataFrame(rdd, df.schema), path)

    large.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false")
    texts = generate_near_duplicate_texts()
    docs_df = scratch.keep(
        create_documents_df(large, texts).repartition(3), "documents"
    )
    monkeypatch.setattr(scratch, "save", save_after_shuffle_loss)
    assert collect_sorted_rows(jaccard_join(docs_df)) == cluster_by_brute_force(
        texts, Fraction(3, 4), 5
    )
    assert sum(dropped_counts) > 10
