"""Word shingle sets and the corpus-wide document frequency of each shingle.

Shingles are identified by 64-bit hashes. Nearly all occur only once, so they are shuffled as packed arrays,
at under seven bytes each. Shared shingles are aggregated into a few rows per document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.scratch import ScratchSpace
from tablegate.core.session import get_shuffle_partitions
from tablegate.llm.arrays import (
    TextBuffer,
    mix_hashes,
    concat_ranges,
    find_runs,
    window_hashes,
)
from tablegate.llm.tasks import BATCH_BYTES, Columns, annotate, map_batches, map_texts

# A task sorts one bucket at a time in memory.
SHINGLES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
BUCKET_BITS = 16

# A shingle in at least this many documents of a chunk is aggregated map-side, and only its count goes to its bucket.
HOT_SHINGLE_THRESHOLD = 8

SUMMARY_FIELDS = {
    "doc_id": "long",
    "commonness": "long",
    "anchor": "long",
    "n": "long",
    "checksum": "long",
}
BUCKET_RESULT_FIELDS = SUMMARY_FIELDS | {
    "chunk": "long",
    "shingle": "long",
    "crowds": "binary",
}


def with_shingles(
    docs: DataFrame, width: int, text_col: str = "text", hashes: bool = True
) -> DataFrame:
    """Add ``n_shingles``, the shingle set's ``fingerprint`` and, if ``hashes`` is true, its sorted ``shingles``."""

    def compute_shingle_columns(texts):
        sets = shingle_sets(texts, width)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets] if hashes else None,
        }

    return annotate(
        docs,
        text_col,
        compute_shingle_columns,
        "n_shingles long, fingerprint binary" + ", shingles binary" * hashes,
    )


def shingle_sets(chunk: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than ``width`` words forms one shingle."""
    texts = TextBuffer(pc.ascii_lower(chunk))
    words = texts.spans(texts.in_words())
    # Zeros between the texts pad a short text's only shingle to full width.
    offsets = words.bounds[:-1] + width * np.arange(len(chunk))
    padded = np.zeros(len(words.starts) + width * len(chunk), np.uint64)
    padded[concat_ranges(offsets, words.counts)] = texts.hashes(
        words.starts, words.lengths
    )
    shingles = window_hashes(padded, width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    bounds = list(zip(offsets.tolist(), (offsets + counts).tolist(), strict=True))
    for start, stop in bounds:
        shingles[start:stop].sort()
    is_first = np.append(True, shingles[1:] != shingles[:-1])
    is_first[offsets] = True
    return [shingles[start:stop][is_first[start:stop]] for start, stop in bounds]


def count_shared_shingles(
    docs: DataFrame, width: int, total_shingles: int, scratch: ScratchSpace
) -> DataFrame:
    """Count shared shingles (``n``) by ``doc_id``, ``commonness`` and ``anchor``.

    ``commonness`` is the bit length of a shingle's document frequency, ``anchor`` is the lowest id of a document
    containing it, and ``checksum`` is the XOR of the group's shingles. Shingles unique to one document are
    excluded. Among documents with identical shingle sets, the lowest id is always included and others may be.
    ``total_shingles`` is an estimate that determines the number of buckets.
    """
    n_buckets = max(MIN_BUCKETS, total_shingles // SHINGLES_PER_BUCKET)
    schema = "bucket int, chunk long, postings binary, crowds binary"
    packed = map_texts(
        docs, "text", partial(_pack_postings, width, n_buckets), schema, BATCH_BYTES
    )
    partitioned = packed.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")
    bucket_results = scratch.save(
        map_batches(partitioned, _count_buckets, _to_ddl(BUCKET_RESULT_FIELDS))
    )

    # Each chunk only collects the totals of its own hot shingles, so the chunk size bounds these groups.
    totals = F.collect_set(
        F.when(
            F.col("shingle").isNotNull(), F.struct("shingle", "commonness", "anchor")
        )
    )
    by_chunk = bucket_results.where(F.col("chunk").isNotNull()).groupBy("chunk")
    chunk_totals = by_chunk.agg(
        F.collect_set("crowds").alias("crowds"), F.sort_array(totals).alias("totals")
    )
    hot_summaries = map_batches(
        chunk_totals, _summarise_hot_shingles, _to_ddl(SUMMARY_FIELDS)
    )
    cold_summaries = bucket_results.where(F.col("chunk").isNull()).select(
        *SUMMARY_FIELDS
    )
    grouped = cold_summaries.union(hot_summaries).groupBy(
        "doc_id", "commonness", "anchor"
    )
    return grouped.agg(F.sum("n").alias("n"), F.bit_xor("checksum").alias("checksum"))


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(map(" ".join, columns.items()))


def _pack_postings(
    width: int, n_buckets: int, ids: np.ndarray, texts: pa.Array
) -> Columns:
    """Pack a chunk's (shingle, document id, weight) postings into one row per bucket.

    To avoid skew from very common shingles, only the first posting of a hot shingle goes to its bucket, weighted
    by the count. One row also carries all hot postings in ``crowds``, to be joined with their totals later.
    """
    sets = shingle_sets(texts, width)
    row_by_fingerprint = {
        xxhash.xxh3_128_digest(sets[row]): row for row in np.argsort(ids)[::-1].tolist()
    }
    rows = sorted(row_by_fingerprint.values(), key=ids.__getitem__)
    shingles = np.concatenate([sets[row] for row in rows])
    doc_ids = np.repeat(ids[rows], [len(sets[row]) for row in rows])
    # The bucket and high bits identify a shingle. The low bits repeat the bucket id so that they compress away.
    bucket_ids = shingles % n_buckets
    shingles = (
        shingles >> BUCKET_BITS << BUCKET_BITS | bucket_ids % (1 << BUCKET_BITS)
    ).view(np.int64)

    order = np.argsort(shingles)
    starts, counts = find_runs(shingles[order])
    starts, counts = (
        starts[counts >= HOT_SHINGLE_THRESHOLD],
        counts[counts >= HOT_SHINGLE_THRESHOLD],
    )
    hot_idx = order[concat_ranges(starts, counts)]
    weights = np.ones(len(shingles), np.int64)
    weights[hot_idx] = 0
    weights[np.minimum.reduceat(hot_idx, np.cumsum(counts) - counts)] = counts
    compress = zstandard.ZstdCompressor(level=1).compress

    def pack(indices: np.ndarray) -> bytes:
        return compress(
            _to_byte_planes(
                [
                    shingles[indices],
                    np.diff(doc_ids[indices], prepend=0),
                    weights[indices],
                ]
            )
        )

    output_idx = np.flatnonzero(weights)
    output_idx = output_idx[
        np.argsort(
            bucket_ids[output_idx].astype(np.min_scalar_type(n_buckets)), kind="stable"
        )
    ]
    starts, _ = find_runs(bucket_ids[output_idx])
    hot_postings = pack(np.sort(hot_idx)) if len(hot_idx) else None
    chunk_id = xxhash.xxh3_64_intdigest(hot_postings) >> 1 if hot_postings else 0
    return {
        "bucket": bucket_ids[output_idx[starts]],
        "chunk": np.full(len(starts), chunk_id),
        "postings": [
            pack(output_idx[start:stop])
            for start, stop in pairwise([*starts.tolist(), len(output_idx)])
        ],
        "crowds": [
            hot_postings if row == chunk_id % len(starts) else None
            for row in range(len(starts))
        ],
    }


def _to_byte_planes(columns: Sequence[np.ndarray]) -> bytes:
    """Byte-shuffle each column (all first bytes, then all second bytes, etc.) so that small integers compress well."""
    return (
        np.stack(columns)
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
        .swapaxes(1, 2)
        .tobytes()
    )


def _unpack_postings(packed: bytes, chunk_id: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(3, 8, -1)
    shingles, doc_id_deltas, weights = (
        planes.swapaxes(1, 2).copy().view(np.int64).reshape(3, -1)
    )
    return np.stack(
        [shingles, np.cumsum(doc_id_deltas), weights, np.full_like(weights, chunk_id)]
    )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the hot postings unchanged, the totals for each chunk's hot shingles, and summaries of other postings."""

    def build_rows(n_rows: int, **columns: Sequence) -> Columns:
        return dict.fromkeys(BUCKET_RESULT_FIELDS, pa.nulls(n_rows)) | columns

    for _, records in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("bucket")
    ):
        postings = []
        for record in records:
            postings.append(_unpack_postings(record["postings"], record["chunk"]))
            if record["crowds"]:
                yield build_rows(1, chunk=[record["chunk"]], crowds=[record["crowds"]])
        postings = np.hstack(postings)

        shingles, doc_ids, weights, chunk_ids = _drop_singletons(postings)
        starts, lengths = find_runs(shingles)
        commonness = np.repeat(np.frexp(np.add.reduceat(weights, starts))[1], lengths)
        anchors = np.repeat(np.minimum.reduceat(doc_ids, starts), lengths)
        is_hot = weights > 1
        totals = {
            "chunk": chunk_ids,
            "shingle": shingles,
            "commonness": commonness,
            "anchor": anchors,
        }
        yield build_rows(
            is_hot.sum(), **{name: values[is_hot] for name, values in totals.items()}
        )
        summary = _summarise_postings(
            np.stack([doc_ids, commonness, anchors, shingles])[:, ~is_hot]
        )
        yield build_rows(len(summary["n"]), **summary)


def _summarise_hot_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk_id, hot_postings, totals in zip(*batch.columns, strict=True):
            hot_shingles, commonness, anchors = (
                field.to_numpy() for field in totals.values.flatten()
            )
            for packed in hot_postings.as_py():
                shingles, doc_ids, *_ = _unpack_postings(packed, chunk_id.as_py())
                indices = np.searchsorted(hot_shingles, shingles)
                yield _summarise_postings(
                    np.stack([doc_ids, commonness[indices], anchors[indices], shingles])
                )


def _summarise_postings(postings: np.ndarray) -> Columns:
    """Aggregate postings into one row per ``doc_id``, ``commonness`` and ``anchor``."""
    doc_ids, commonness, anchors, shingles = postings[:, np.lexsort(postings[2::-1])]
    starts, lengths = find_runs(doc_ids, commonness, anchors)
    checksums = np.bitwise_xor.reduceat(shingles, starts)
    return dict(
        zip(
            SUMMARY_FIELDS,
            [doc_ids[starts], commonness[starts], anchors[starts], lengths, checksums],
            strict=True,
        )
    )


def _drop_singletons(postings: np.ndarray) -> np.ndarray:
    """Return the postings of shingles that occur in multiple documents, sorted by shingle."""
    shingles, _, weights, _ = postings
    order = np.argsort(shingles)
    _, lengths = find_runs(shingles[order])
    return postings[:, order[np.repeat(lengths > 1, lengths) | (weights[order] > 1)]]
