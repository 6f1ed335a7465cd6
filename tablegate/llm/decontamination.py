"""Detect benchmark contamination in documents, including partial, case-insensitive and fuzzy matches.

A broadcast :class:`PatternIndex` matches every sliding window of a benchmark item against the documents
map-side, so the corpus is never shuffled. The size of the broadcast index is capped. Larger benchmarks are
split into shards, and the corpus is scanned once per shard.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import create_empty_df, union_all
from tablegate.llm.qgrams import PatternIndex, Q, normalise_text
from tablegate.llm.screens import screen
from tablegate.llm.tasks import Columns, annotate, map_texts

# Amount of text per shard, as a multiple of the window length.
SHARD_WINDOWS = 20_000

# Stride between the passages of a long item, in window lengths. Passages overlap so that no window is missed.
PASSAGE_WINDOWS = 8

OCCURRENCES_SCHEMA = "doc_id long, item_id long, edits int"


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 100,
    error_rate: float = 0.1,
    min_chars: int = 30,
    text_col: str = "text",
    shard_windows: int = SHARD_WINDOWS,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and ``item_id``, with the minimum ``edits`` across windows.

    ``benchmark_df`` must have ``item_id`` and ``text``. Matching ignores case, punctuation and spacing. Items
    are matched by sliding windows of ``window`` characters, and a shorter item is a single window. A window
    matches if it occurs in the document within its :func:`~tablegate.llm.qgrams.edit_budget`.

    Items under ``min_chars`` are too short to indicate a leak, and null or empty texts never match. Duplicate
    rows have no effect, documents with a null id are skipped, and items without an id are reported under null.
    """
    if not Q <= min_chars <= window:
        raise ValueError(f"min_chars must lie between {Q} and the window's length.")
    spark = docs_df.sparkSession
    items_df = benchmark_df.select(F.col("item_id").cast("long"), "text")
    split_df = annotate(
        items_df,
        "text",
        partial(_split_passages, window, min_chars),
        "passages array<string>",
    )
    with ScratchSpace(spark, "leaks") as scratch:
        passages_df = scratch.save(
            split_df.select(
                "item_id", F.explode("passages").alias("passage")
            ).distinct()
        )
        total_chars = passages_df.agg(F.sum(F.length("passage"))).first()[0] or 0
        n_shards = math.ceil(total_chars / (window * shard_windows))
        match_dfs = [create_empty_df(spark, StructType.fromDDL(OCCURRENCES_SCHEMA))]
        for shard in range(n_shards):
            shard_table = passages_df.where(
                F.pmod(F.xxhash64("item_id", "passage"), F.lit(n_shards)) == shard
            ).toArrow()
            if len(shard_table):
                index = PatternIndex(
                    shard_table["passage"].to_pylist(), error_rate, window
                )
                broadcast_index = spark.sparkContext.broadcast(
                    (index, shard_table["item_id"].combine_chunks())
                )
                match_dfs.append(
                    scratch.save(
                        map_texts(
                            docs_df,
                            text_col,
                            partial(_find_occurrences, broadcast_index),
                            OCCURRENCES_SCHEMA,
                        )
                    )
                )
                broadcast_index.destroy()
        return keep(
            union_all(match_dfs)
            .groupBy("doc_id", "item_id")
            .agg(F.min("edits").alias("edits")),
            "leaks",
        )


def flag_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the minimum ``edits`` (null if no match)."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    summary_df = leaks_df.groupBy("doc_id").agg(item_ids, F.min("edits").alias("edits"))
    joined_df = docs_df.drop("item_ids", "edits").join(summary_df, "doc_id", "left")
    return joined_df.withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array()),
            "contaminated": F.col("edits").isNotNull(),
        }
    )


def drop_contaminated(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the documents that do not match any benchmark item."""
    candidates_df, clean_df = screen(docs_df, leaks_df, "doc_id")
    return clean_df.unionByName(
        candidates_df.join(leaks_df.select("doc_id"), "doc_id", "left_anti")
    )


def _split_passages(window: int, min_chars: int, texts: pa.Array) -> Columns:
    stride = PASSAGE_WINDOWS * window

    def split_item(item: str) -> list[str]:
        starts = (
            range(0, max(len(item) - window, 0) + 1, stride)
            if len(item) >= min_chars
            else []
        )
        return [item[start : start + stride + window - 1] for start in starts]

    return {
        "passages": [split_item(normalise_text(text)) for text in texts.to_pylist()]
    }


def _find_occurrences(shared: Broadcast, ids: np.ndarray, texts: pa.Array) -> Columns:
    index, item_ids = shared.value
    text_idx, passage_idx, edits = np.unique(
        np.stack(index.search(texts.to_pylist())), axis=1
    )
    return {
        "doc_id": ids[text_idx],
        "item_id": item_ids.take(passage_idx),
        "edits": edits,
    }
