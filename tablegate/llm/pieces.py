"""SentencePiece encoding and decoding with the ``tokenizers`` library, validated against SentencePiece itself.

In most models, pieces never cross word boundaries. For those, a task encodes, validates and decodes each distinct
word once per batch, then assembles each text's ids from the word ids in Arrow. Other models encode full texts.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablegate.core import files
from tablegate.llm.arrays import string_buffers
from tablegate.llm.piece_model import SPACE_MARKER, PieceModel
from tablegate.llm.tasks import BATCH_BYTES, annotate, prepare_workers

# Concatenate distinct words into lines, since per-word call overhead would exceed the encoding cost.
WORDS_PER_LINE = 64
TEXTS_PER_CALL = 256


class EncodedBatch(NamedTuple):
    ids: pa.ListArray
    parity: np.ndarray
    round_trip: np.ndarray


def encode_pieces(
    docs: DataFrame, model_path: str, text: str = "text", threads: int | None = None
) -> DataFrame:
    """Add each full text's token ``ids``, their count ``n_tokens``, and two validation flags.

    ``parity`` is true if SentencePiece produces the same ids. ``round_trip`` is true if they decode to the input,
    which fails if the model normalises it or it contains the marker ``▁``. Null or empty text has no ids
    and passes both checks. Each task uses ``threads`` threads, defaulting to ``spark.task.cpus``; a Python
    worker's thread count is fixed after its first encode call.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_path, threads)
    schema = "ids array<int>, parity boolean, round_trip boolean"
    encoded = annotate(
        docs,
        text,
        lambda texts: get_codec().encode(texts)._asdict(),
        schema,
        BATCH_BYTES,
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


def decode_pieces(
    df: DataFrame, model_path: str, ids: str = "ids", threads: int | None = None
) -> DataFrame:
    """Decode each array of token ids into a ``decoded`` text column.

    A null array decodes to an empty string. Null elements, control ids and out-of-vocabulary ids are skipped.
    """
    prepare_workers(df.sparkSession)
    get_codec = _broadcast_codec(df.sparkSession, model_path, threads)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_CALL):
                yield pa.array(
                    get_codec().decode(batch.slice(start, TEXTS_PER_CALL).to_pylist()),
                    pa.string(),
                )

    valid_ids = F.filter(
        F.col(ids).try_cast("array<int>"), lambda token_id: token_id >= 0
    )
    decode_udf = F.arrow_udf(decode, "string")
    return df.withColumn("decoded", decode_udf(F.coalesce(valid_ids, F.array())))


class PieceCodec:
    """Wraps a converted tokenizer and the reference SentencePiece processor used to validate it."""

    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._tokenizer = model.tokenizer()
        self._is_wordwise = model.is_wordwise
        self._original = SentencePieceProcessor(model_proto=content)
        self._opens_with_space = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._ends_with_space = np.array(
            [piece.text.endswith(SPACE_MARKER) for piece in model.pieces]
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        texts = texts.cast(pa.string())
        has_text = pc.any(pc.not_equal(texts, "")).as_py()
        return (
            self._encode_by_words(texts)
            if self._is_wordwise and has_text
            else self._encode_whole(texts)
        )

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)

    def _encode_whole(self, texts: pa.StringArray) -> EncodedBatch:
        ids, parity, round_trip = [], [], []
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts.slice(start, TEXTS_PER_CALL).to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(pa.array(batch_ids, pa.list_(pa.int32())))
            parity += map(
                list.__eq__, batch_ids, self._original.encode(batch, num_threads=1)
            )
            round_trip += map(str.__eq__, batch, self.decode(batch_ids))
        return EncodedBatch(
            pa.concat_arrays(ids), np.array(parity), np.array(round_trip)
        )

    def _encode_by_words(self, texts: pa.StringArray) -> EncodedBatch:
        words, text_offsets = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        word_ids, passed = self._encode_words(dict_encoded.dictionary)
        expanded_ids = word_ids.take(dict_encoded.indices)
        ids = pa.ListArray.from_arrays(
            expanded_ids.offsets.take(text_offsets), expanded_ids.values
        )

        parity, round_trip = np.ones((2, len(texts)), bool)
        if not passed.all():
            recheck_idx = np.flatnonzero(~passed[dict_encoded.indices.to_numpy()])
            recheck_idx = np.unique(
                np.searchsorted(text_offsets, recheck_idx, side="right") - 1
            )
            reencoded = self._encode_whole(texts.take(recheck_idx))
            ids_match = np.array(
                [
                    actual == expected
                    for actual, expected in zip(
                        ids.take(recheck_idx), reencoded.ids, strict=True
                    )
                ]
            )
            parity[recheck_idx], round_trip[recheck_idx] = (
                reencoded.parity & ids_match,
                reencoded.round_trip & ids_match,
            )
        return EncodedBatch(ids, parity, round_trip)

    def _encode_words(self, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and whether its line passed the parity and round-trip checks."""
        # A word with markers or non-leading spaces gets its own line, since its boundaries can't be inferred from ids.
        needs_own_line = pc.match_substring_regex(
            words, f"{SPACE_MARKER}|[^ ] | $"
        ).to_numpy(zero_copy_only=False)
        is_line_start = (
            needs_own_line
            | np.roll(needs_own_line, 1)
            | (np.arange(len(words)) % WORDS_PER_LINE == 0)
        )
        data, offsets = string_buffers(words)
        lines = _build_string_array(
            data, np.append(offsets[:-1][is_line_start], offsets[-1])
        )
        encoded = self._encode_whole(pc.utf8_slice_codeunits(lines, 1))

        ids = encoded.ids.values.to_numpy()
        line_starts = encoded.ids.offsets.to_numpy()
        is_word_start = self._opens_with_space[ids] & ~np.roll(
            self._ends_with_space[ids], 1
        )
        is_word_start &= np.repeat(~needs_own_line[is_line_start], np.diff(line_starts))
        is_word_start[line_starts[:-1]] = True
        word_starts = np.append(np.flatnonzero(is_word_start), len(ids)).astype(
            np.int32
        )
        passed = (encoded.parity & encoded.round_trip)[np.cumsum(is_line_start) - 1]
        return pa.ListArray.from_arrays(word_starts, encoded.ids.values), passed


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words with their leading spaces, and each text's word offset. First words get a prefix space."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
    )
    data, offsets = string_buffers(prefixed)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (data[1:] == ord(" "))
        & (data[:-1] != ord(" "))
        & (data[:-1] != SPACE_MARKER.encode()[-1])
    )
    # Keep a single trailing space with its word; on its own it would be mistaken for the prefix space.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _build_string_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _broadcast_codec(
    spark: SparkSession, model_path: str, threads: int | None
) -> Callable[[], PieceCodec]:
    """Read and broadcast the model once, and return a function that gets the worker's cached codec."""
    content = files.read_bytes(spark, model_path)
    PieceModel.parse(content)
    model_broadcast = spark.sparkContext.broadcast(content)
    threads = threads or int(spark.conf.get("spark.task.cpus", "1"))
    return lambda: _load_codec(model_broadcast.value, threads)


@lru_cache(maxsize=1)
def _load_codec(content: bytes, threads: int) -> PieceCodec:
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    return PieceCodec(content)
