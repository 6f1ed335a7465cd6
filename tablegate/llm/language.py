"""Compression-based language identification.

Each language's model is a sample of its text, used as a Zstandard raw-content dictionary. A document
compresses best with the dictionary of its own language. If the margin over the runner-up is too small, the
prediction is rejected.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.llm.arrays import counts_to_offsets
from tablegate.llm.tasks import Columns, annotate

UNDETERMINED = "und"

MAX_LANGUAGES = 256

# The lowest level that uses lazy matching. Greedier levels waste a good dictionary on short matches.
COMPRESSION_LEVEL = 6

# Compress in blocks, since a long text would soon act as its own dictionary.
BLOCK_BYTES = 2048

# Dictionaries are built from mostly alphabetic line snippets sampled across many documents.
SNIPPET_PATTERN = r"\S[^\n]{0,199}"
MAX_NON_LETTER_RATIO = 0.15

_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()


def train_dictionaries(
    docs: DataFrame,
    language: str = "lang",
    dictionary_bytes: int = 64 << 10,
    sample_docs: int = 2000,
    text: str = "text",
) -> dict[str, bytes]:
    """Build a dictionary of at most ``dictionary_bytes`` per language from about ``sample_docs`` of its texts.

    Texts and snippets are sampled by hash, so duplicates count once and row order does not matter. Rows with
    a null language or text are ignored. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    docs = (
        docs.select(F.col(language).cast("string"), text)
        .toDF("language", "text")
        .dropna(subset="language")
    )
    doc_counts = dict(docs.groupBy("language").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column {language} has more than {MAX_LANGUAGES} values.")
    if not doc_counts:
        return {}
    sample_modulus = F.map_from_arrays(
        F.lit(list(doc_counts)),
        F.lit([max(n // sample_docs, 1) for n in doc_counts.values()]),
    )
    sample = docs.where(
        F.pmod(F.xxhash64("text"), sample_modulus[F.col("language")]) == 0
    )

    snippets = sample.select(
        "language",
        F.explode(F.regexp_extract_all("text", F.lit(SNIPPET_PATTERN), 0)).alias(
            "snippet"
        ),
    )
    is_noisy = F.regexp_count(
        "snippet", F.lit(r"[^\p{L}\p{M} ]")
    ) > MAX_NON_LETTER_RATIO * F.length("snippet")
    sort_key = F.struct(
        is_noisy.alias("is_noisy"), F.xxhash64("snippet").alias("rank"), "snippet"
    )
    buckets = snippets.groupBy(
        "language", F.pmod(F.hash("snippet"), F.lit(dictionary_bytes // 64))
    )
    selected = (
        buckets.agg(F.min(sort_key).alias("drawn"))
        .select("language", "drawn.*")
        .toArrow()
    )

    selected = selected.sort_by([("is_noisy", "ascending"), ("rank", "ascending")])
    dictionaries: dict[str, bytearray] = {}
    for lang, snippet in zip(
        selected["language"].to_pylist(),
        _normalise_texts(selected["snippet"]),
        strict=True,
    ):
        dictionaries.setdefault(lang, bytearray()).extend(snippet + b" ")
    return {
        lang: bytes(dictionaries[lang][:dictionary_bytes])
        for lang in sorted(dictionaries)
    }


def identify_languages(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    text: str = "text",
) -> DataFrame:
    """Add each full text's ``closest`` language, and ``language``, which is ``und`` if the match is ``rejected``.

    ``margin`` is the fraction of bytes saved relative to the runner-up; matches below ``min_margin`` are rejected.
    ``score``, from 0 to 1, is the closest language's base-2 softmax over the negated compressed sizes.
    Ties are broken by language name. If the text is null or has no letters, or there are no dictionaries,
    the result is ``und`` and rejected, with a margin and score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        tuple(sorted(dictionaries.items()))
    )
    scored = annotate(
        docs,
        text,
        partial(_classify, shared),
        "closest string, margin double, score double",
    )
    is_rejected = (F.col("margin") < min_margin) | (F.col("closest") == UNDETERMINED)
    language = F.when(is_rejected, UNDETERMINED).otherwise(F.col("closest"))
    return scored.withColumns({"rejected": is_rejected, "language": language})


def _classify(shared: Broadcast, texts: pa.Array) -> Columns:
    closest = np.full(len(texts), UNDETERMINED, object)
    margin, score = np.zeros((2, len(texts)))
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if shared.value and has_letter.any():
        sizes = _compressed_sizes(
            _normalise_texts(texts.filter(has_letter)), _build_compressors(shared.value)
        )
        sorted_sizes = np.sort(sizes, axis=0)
        closest[has_letter] = [
            shared.value[lang_idx][0] for lang_idx in sizes.argmin(axis=0)
        ]
        margin[has_letter] = (
            1 - sorted_sizes[0] / sorted_sizes[1] if len(sorted_sizes) > 1 else 1
        )
        score[has_letter] = 1 / np.exp2(sorted_sizes[0] - sorted_sizes).sum(axis=0)
    return {"closest": closest, "margin": margin, "score": score}


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase and space-pad each text, removing ASCII digits and punctuation, which all languages share."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        b" %b " % text.translate(_WHITESPACE_TO_SPACE, _NON_LETTER_BYTES)
        for text in lowercased
    ]


def _compressed_sizes(
    texts: list[bytes], compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return a matrix of compressed sizes, with one row per dictionary and one column per text."""
    block_starts = [range(0, len(text), BLOCK_BYTES) for text in texts]
    blocks = [
        text[start : start + BLOCK_BYTES]
        for text, starts in zip(texts, block_starts, strict=True)
        for start in starts
    ]
    sizes = np.array(
        [
            [len(compressor.compress(block)) for block in blocks]
            for compressor in compressors
        ]
    )
    return np.add.reduceat(
        sizes, counts_to_offsets([len(starts) for starts in block_starts])[:-1], axis=1
    )


@lru_cache(maxsize=1)
def _build_compressors(
    dictionaries: tuple[tuple[str, bytes], ...],
) -> list[zstandard.ZstdCompressor]:
    max_size = max(len(content) for _, content in dictionaries)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL, source_size=BLOCK_BYTES, dict_size=max_size
    )

    def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        return zstandard.ZstdCompressor(
            compression_params=parameters, dict_data=dictionary
        )

    return [build_compressor(content) for _, content in dictionaries]
