"""Exact Jaccard similarity self-join of documents on word shingles, using count-vector R-trees.

1. Documents with identical shingles are deduplicated into one *set*, identified by its minimum ``doc_id``.
   Equally sized sets that differ only in shingles unique to them, such as one page with many timestamps,
   have the same *profile* and the same matches, so only one representative is compared.
2. Sets are assigned to *blocks* such that any two similar sets share a block. With shingles ordered by
   ascending frequency, two similar sets share one of their first few (prefix filtering), and the blocking key
   is the minimum id of the documents containing that shingle. A cluster of near-duplicates therefore needs
   only a few blocks, and boilerplate creates none unless a document is mostly boilerplate.
3. Large blocks are split into *slices*, and each pair of slices forms a *tile* of bounded size.
4. Each tile indexes one slice in a :class:`CountTree`, queries it with the other, and verifies the candidate
   pairs. It returns each set's link count and a spanning forest rather than the pairs themselves.
5. A connected components pass merges the forests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import default_settings
from tablegate.functions.numbers import zero_if_null
from tablegate.llm.count_tree import CountTree, count_vectors, is_similar
from tablegate.llm.screens import screen
from tablegate.llm.shingles import count_shared_shingles, with_shingles
from tablegate.llm.tasks import Columns, map_batches
from tablegate.operators.components import connected_components

SLICE_SETS = 512
SLICE_SHINGLES = 250_000

# Number of 64-bit words compared per batch during verification.
BITMAP_WORDS_PER_BATCH = 1 << 20

TILE_KEYS = ["block", "left", "right"]

# Each step materialises a table, after which its shuffle files only waste disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A retried task packs its rows differently if their order changes, so Spark must not mix output across attempts.
FULL_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    text: str = "text",
    slice_sets: int = SLICE_SETS,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component) and
    ``n_links`` (the number of directly linked documents, including exact duplicates).

    Text is split on ASCII whitespace, and only A to Z are lowercased. Null or blank text has no shingles and
    no links. Duplicate rows count once, rows with a null id are dropped, and an id with several different
    texts gets a row for each. Other columns are ignored.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle needs a word."
        )
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col(text).alias("text")).dropna(
        subset="doc_id"
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONF), ScratchSpace(
        spark, "jaccard"
    ) as scratch:
        members = scratch.save(
            with_shingles(docs, width, hashes=False).drop("text").distinct()
        )
        by_fingerprint = members.where(F.col("n_shingles") > 0).groupBy(
            "fingerprint", "n_shingles"
        )
        sets = scratch.save(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
            )
        )
        (total_shingles,) = members.agg(zero_if_null(F.sum("n_shingles"))).first()
        with default_settings(spark, FULL_RETRY_CONF):
            shared_counts = count_shared_shingles(docs, width, total_shingles, scratch)
        shared_counts = scratch.save(shared_counts)
        candidates = scratch.save(_find_candidates(sets, shared_counts, ratio))
        representatives = _select_representatives(candidates)
        set_blocks = scratch.save(
            _slice_blocks(
                scratch.save(
                    _assign_blocking_keys(representatives, shared_counts, ratio)
                ),
                slice_sets,
            )
        )
        tiles = (
            _assign_tiles(docs, set_blocks, width)
            .repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS)
        )
        tile_links = scratch.save(
            map_batches(
                tiles, partial(_join_tiles, ratio), "doc_id long, root long, links long"
            )
        )
        candidate_results = lookup(
            candidates,
            _summarise_profiles(representatives, tile_links, scratch),
            "profile",
        )
        return keep(
            _build_document_results(members, sets, candidate_results, scratch),
            "near-copies",
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, text: str = "text"
) -> DataFrame:
    """Keep one row per :func:`jaccard_join` component, the one with the minimum id. Null ids are dropped."""
    components = jaccard_join(docs, threshold, width, text)
    duplicate_ids = components.where(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    non_unique_ids = (
        docs.groupBy("doc_id").count().where(F.col("count") > 1).select("doc_id")
    )
    candidates, unique_docs = screen(
        docs.dropna(subset="doc_id"),
        keep(duplicate_ids.union(non_unique_ids), "copies"),
        "doc_id",
    )
    return unique_docs.unionByName(
        candidates.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    )


def _find_candidates(
    sets: DataFrame, shared_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return sets with enough shared shingles to match. ``is_clique`` means a ``profile``'s sets match each other."""
    totals = shared_counts.groupBy("doc_id").agg(
        F.sum("n").alias("n_shared"), F.bit_xor("checksum").alias("checksum")
    )
    n_shared = F.col("n_shared")
    size = F.col("n_shingles")
    shared_hash = F.unhex(F.md5(F.concat_ws(":", size, n_shared, "checksum")))
    profile = (
        F.when(n_shared < size, shared_hash)
        .otherwise(F.col("fingerprint"))
        .alias("profile")
    )
    candidates = sets.join(totals, "doc_id").where(
        is_similar(n_shared, size + n_shared, threshold)
    )
    return candidates.select(
        *sets.columns,
        profile,
        is_similar(n_shared, 2 * size, threshold).alias("is_clique"),
    )


def _select_representatives(candidates: DataFrame) -> DataFrame:
    """Return the set with the minimum id in each profile, with the profile's total ``copies``."""
    representative = F.min(F.struct("doc_id", "fingerprint", "n_shingles")).alias(
        "first"
    )
    profiles = candidates.groupBy("profile").agg(
        representative, F.sum("copies").alias("copies")
    )
    return profiles.select("profile", "first.*", "copies")


def _assign_blocking_keys(
    sets: DataFrame, shared_counts: DataFrame, threshold: Fraction
) -> DataFrame:
    """Block on prefix shingles. The rest are under ``threshold`` of the set, so any match shares a prefix shingle."""
    frequency_window = Window.partitionBy("doc_id", "fingerprint").orderBy(
        F.desc("commonness"), F.desc("anchor")
    )
    running_totals = shared_counts.join(sets, "doc_id").withColumn(
        "so_far", F.sum("n").over(frequency_window)
    )
    in_prefix = (
        F.col("so_far") * threshold.denominator
        >= F.col("n_shingles") * threshold.numerator
    )
    block = F.col("anchor").alias("block")
    return (
        running_totals.where(in_prefix)
        .select("doc_id", "fingerprint", "n_shingles", "copies", block)
        .distinct()
    )


def _slice_blocks(entries: DataFrame, slice_sets: int) -> DataFrame:
    """Collect each set's ``blocks`` with their slice counts, excluding singleton blocks."""
    load = F.greatest(F.count("*") / slice_sets, F.sum("n_shingles") / SLICE_SHINGLES)
    n_slices = F.least(F.ceil(load), F.count("*")).cast("int").alias("slices")
    blocks = (
        entries.groupBy("block")
        .agg(n_slices, F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
    )
    by_set = lookup(entries, blocks.drop("sets"), "block", "inner").groupBy(
        "doc_id", "fingerprint", "copies"
    )
    return by_set.agg(F.collect_list(F.struct("block", "slices")).alias("blocks"))


def _assign_tiles(docs: DataFrame, set_blocks: DataFrame, width: int) -> DataFrame:
    """Return one row per set and tile. The ``earlier`` blocks identify pairs handled by another tile."""
    candidate_docs = screen(docs, set_blocks, "doc_id").suspects.join(
        set_blocks.withColumnRenamed("fingerprint", "wanted"), "doc_id"
    )
    sets = with_shingles(candidate_docs, width).where(
        F.col("fingerprint") == F.col("wanted")
    )
    entries = sets.select(
        "doc_id", "fingerprint", "copies", "shingles", "blocks", F.inline("blocks")
    ).withColumns(
        {
            "earlier": F.filter("blocks.block", lambda block: block < F.col("block")),
            "slice": F.pmod(F.hash("doc_id"), "slices"),
        }
    )
    slice_pairs = entries.drop("blocks").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    tile_cols = {
        "left": F.least("slice", "other"),
        "right": F.greatest("slice", "other"),
    }
    return slice_pairs.withColumns(tile_cols).drop("slices", "other")


def _join_tiles(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for (_, left, right), rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter(*TILE_KEYS)
    ):
        unique_rows = {(row["doc_id"], row["fingerprint"]): row for row in rows}
        yield _join_tile(
            [unique_rows[key] for key in sorted(unique_rows)], left, right, threshold
        )


def _join_tile(
    sets: Sequence[dict], left: int, right: int, threshold: Fraction
) -> Columns:
    """Find links between two slices, or within one. ``sets`` must be sorted by ascending id."""
    ids, copies, slices = (
        np.array([row[name] for row in sets]) for name in ("doc_id", "copies", "slice")
    )
    shingles = _OverlapCounter(
        [np.frombuffer(row["shingles"], np.uint64) for row in sets]
    )
    earlier_blocks = _OverlapCounter(
        [np.array(row["earlier"], np.int64) for row in sets]
    )
    vectors = count_vectors(shingles.tokens, shingles.owners, len(sets))
    query_rows = np.flatnonzero(slices == left)
    indexed_rows = np.flatnonzero(slices == right)

    links = np.zeros(len(sets), np.int64)
    roots = np.arange(len(sets))
    for query_idx, match_idx in CountTree(vectors[indexed_rows]).search(
        vectors[query_rows], threshold
    ):
        a = query_rows[query_idx]
        b = indexed_rows[match_idx]
        if left == right:
            a, b = a[a < b], b[a < b]
        is_first_shared_block = earlier_blocks.count(a, b) == 0
        a = a[is_first_shared_block]
        b = b[is_first_shared_block]
        is_link = is_similar(
            shingles.count(a, b), shingles.sizes[a] + shingles.sizes[b], threshold
        )
        a, b = a[is_link], b[is_link]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        roots = _union_components(roots, a, b)
    return {
        "doc_id": ids[links > 0],
        "root": ids[roots[links > 0]],
        "links": links[links > 0],
    }


class _OverlapCounter:
    """Computes exact set intersection sizes using bitmaps over the tokens that occur in more than one set."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self.sizes = np.array([len(members) for members in sets])
        self.tokens, self.owners = np.concatenate(sets), np.repeat(
            np.arange(len(sets)), self.sizes
        )
        _, token_ids, frequencies = np.unique(
            self.tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[token_ids] > 1
        word, bit = np.divmod(np.cumsum(frequencies > 1)[token_ids[is_shared]] - 1, 64)
        self._bitmaps = np.zeros((len(sets), word.max(initial=0) + 1), np.uint64)
        np.add.at(
            self._bitmaps,
            (self.owners[is_shared], word),
            np.uint64(1) << bit.astype(np.uint64),
        )

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        counts = np.empty(len(a), np.int64)
        batch_size = max(BITMAP_WORDS_PER_BATCH // self._bitmaps.shape[1], 1)
        for start in range(0, len(a), batch_size):
            batch = slice(start, start + batch_size)
            counts[batch] = np.bitwise_count(
                self._bitmaps[a[batch]] & self._bitmaps[b[batch]]
            ).sum(axis=1)
        return counts


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find with path compression on the edges, so every node points to its component's minimum."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _summarise_profiles(
    representatives: DataFrame, tile_links: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each profile's ``delegate`` and ``size``, plus ``links`` and ``lowest`` id if it links to other profiles."""
    labels = connected_components(
        tile_links.select("doc_id", "root").toDF("a", "b"), scratch
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    components = lookup(labels, min_ids, "component", "inner").select(
        F.col("node").alias("doc_id"), "lowest"
    )
    link_counts = tile_links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    profiles = representatives.join(
        components.join(link_counts, "doc_id"), "doc_id", "left"
    )
    return scratch.save(
        profiles.selectExpr(
            "profile", "doc_id AS delegate", "copies AS size", "lowest", "links"
        )
    )


def _build_document_results(
    members: DataFrame,
    sets: DataFrame,
    candidate_results: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    is_clique = F.col("is_clique")
    set_results = sets.join(
        candidate_results.drop("doc_id", "copies"), "fingerprint", "left"
    ).select(
        "fingerprint",
        F.coalesce("lowest", F.when(is_clique, F.col("delegate")), "doc_id").alias(
            "lowest"
        ),
        (
            F.when(is_clique, F.col("size")).otherwise(F.col("copies"))
            - 1
            + zero_if_null("links")
        ).alias("links"),
    )
    return lookup(
        members, scratch.save(set_results.where(F.col("links") > 0)), "fingerprint"
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("lowest", "doc_id").alias("component_id"),
        zero_if_null("links").alias("n_links"),
    )
