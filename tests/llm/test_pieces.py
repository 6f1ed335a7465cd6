"""Parity tests for the rebuilt tokenizer against SentencePiece. The small models are handwritten, not trained."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablegate.llm import jobs, piece_model
from tablegate.llm.piece_model import Algorithm, PieceType, PieceModel
from tablegate.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_column_by_doc_id,
    create_documents_df,
)

FRAGMENTS = [
    *"abct  \n\t▁ÁéӁ😀梦",
    "the",
    "ab",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "<sep>",
    " " * 7,
    " " * 16,
]


def random_texts(count: int, fragments: list[str] = FRAGMENTS) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


def field(field_number: int, value: int | float | bytes) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return (
            encode_varint(8 * field_number + piece_model.DELIMITED)
            + encode_varint(len(value))
            + value
        )
    if isinstance(value, float):
        return encode_varint(8 * field_number + piece_model.FIXED_32) + struct.pack(
            "<f", value
        )
    return encode_varint(8 * field_number) + encode_varint(value)


def build_small_model(
    algorithm: Algorithm,
    byte_fallback: bool,
    add_prefix: bool,
    collapse_spaces: bool,
    add_user_symbol: bool,
) -> bytes:
    vocab = "▁ a b c t h e ab th ▁a ▁th the ▁the abc é < > 0 x 4 1".split()
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        ("</s>", 0.0, PieceType.CONTROL),
    ]
    pieces += [("<sep>", 0.0, PieceType.USER_DEFINED)] * add_user_symbol
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -2.0 - i**0.5, PieceType.NORMAL) for i, text in enumerate(vocab)]
    piece_protos = [
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    trainer_spec = field(piece_model.ALGORITHM, algorithm) + field(
        piece_model.BYTE_FALLBACK, byte_fallback
    )
    normaliser_spec = field(piece_model.ADD_PREFIX, add_prefix) + field(
        piece_model.SQUEEZE_SPACES, collapse_spaces
    )
    return b"".join(
        [
            *[field(1, piece) for piece in piece_protos],
            field(2, trainer_spec),
            field(3, normaliser_spec),
        ]
    )


@pytest.fixture(scope="module")
def model_path(spark) -> str:
    return jobs.get_piece_model_path(spark)


@pytest.fixture(scope="module")
def content(model_path) -> bytes:
    return Path(model_path.removeprefix("file:")).read_bytes()


def test_edge_case_token_ids_match_sentencepiece(content):
    texts = [*random_texts(3000), *[f"a{' ' * count}b" for count in range(70)]]
    reference = SentencePieceProcessor(model_proto=content)
    encoded = PieceCodec(content).encode(pa.array(texts))
    assert encoded.ids.to_pylist() == reference.encode(texts)
    assert encoded.parity.all()
    assert encoded.round_trip.tolist() == ["▁" not in text for text in texts]


@pytest.mark.parametrize("algorithm", Algorithm)
@pytest.mark.parametrize(
    "options",
    [
        (True, True, False, False),
        (False, True, False, False),
        (True, True, True, False),
        (True, False, False, True),
    ],
    ids=[
        "byte fallback",
        "unknown piece",
        "squeezed spaces",
        "own symbol and no prefix",
    ],
)
def test_model_variants_match_sentencepiece(algorithm, options):
    model_proto = build_small_model(algorithm, *options)
    texts = random_texts(1000, [fragment for fragment in FRAGMENTS if fragment != "▁"])
    reference = SentencePieceProcessor(model_proto=model_proto)
    codec = PieceCodec(model_proto)
    ids = codec.encode(pa.array(texts)).ids.to_pylist()
    assert ids == reference.encode(texts)
    assert codec.decode(ids) == [
        reference.decode(token_ids) if token_ids else "" for token_ids in ids
    ]


def test_mismatched_tokenizer_fails_parity_only_for_affected_texts():
    codec = PieceCodec(build_small_model(Algorithm.UNIGRAM, True, True, False, False))
    modified_proto = build_small_model(
        Algorithm.UNIGRAM, True, True, False, False
    ).replace(b"abc", b"cba")
    codec._original = SentencePieceProcessor(model_proto=modified_proto)
    assert codec.encode(pa.array(["the a", "the tabc", ""])).parity.tolist() == [
        True,
        False,
        True,
    ]


def test_parse_rejects_non_sentencepiece_file():
    with pytest.raises(ValueError, match="no SentencePiece model"):
        PieceModel.parse(b'{"version": "1.0"}')


def test_edge_case_rows_round_trip(spark, model_path, content):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
    encoded_df = encode_pieces(
        create_documents_df(spark, texts).withColumn("ids", F.lit("clash")),
        model_path,
        threads=2,
    )
    rows = sorted(decode_pieces(encoded_df, model_path).collect())
    expected_texts = [text or "" for text in texts]
    assert [row.ids for row in rows] == SentencePieceProcessor(
        model_proto=content
    ).encode(expected_texts)
    assert [row.decoded for row in rows] == expected_texts
    assert all(
        row.parity and row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )


def test_decode_skips_null_control_and_out_of_range_ids(spark, model_path, content):
    ids = SentencePieceProcessor(model_proto=content).encode("a b")
    rows = [(0, None), (1, []), (2, [1, None, -4, *ids, 2, 10**6, 2**40])]
    ids_df = spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)
    assert collect_column_by_doc_id(decode_pieces(ids_df, model_path), "decoded") == [
        "",
        "",
        "a b",
    ]


def test_job_encodes_every_document(spark, any_corpus, content):
    reference = SentencePieceProcessor(model_proto=content)
    docs = collect_sorted_rows(
        jobs.read_table(spark, any_corpus, "documents").select("doc_id", "text")
    )
    result_df = jobs.piece_ids(spark, any_corpus).drop("n_tokens")
    assert collect_sorted_rows(result_df) == [
        (doc_id, reference.encode(text or ""), True, True) for doc_id, text in docs
    ]
