"""A toxicity classifier trained with positive-unlabelled (PU) learning, so it needs no negative examples.

Unlabelled text is a mixture of toxic and clean text in a known proportion, the class prior. The risk on
clean text can therefore be estimated as the risk on unlabelled text minus the toxic contribution. Overfitting
drives that estimate below zero, in which case training takes a gradient ascent step (Kiryo et al.,
"Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017).

The model is linear in word and stem features. Spark selects the terms that are significantly more frequent in
toxic text and converts a bounded sample to sparse vectors. NumPy fits the weights, and Spark scores all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablegate.core.scratch import ScratchSpace
from tablegate.llm.arrays import TextBuffer, find_in_sorted, find_runs
from tablegate.llm.tasks import BATCH_BYTES, annotate, map_texts

# Prefix lengths used as stems, so that inflections and compounds of a word share a feature.
STEM_BYTES = (4, 6)

# A term is the high bits of a hash. The remaining bits of a 64-bit key hold the row index of its text.
TERM_BITS = 40
SCREEN_BITS = 20

# Added to the word count in square-root length normalisation, so a single word cannot dominate a short text.
SMOOTHING_WORDS = 100

MIN_EXAMPLES = 2
MAX_CANDIDATES = 200_000
MIN_TOXIC_RATIO = 0.5
MIN_LOG_LIKELIHOOD_RATIO = 3.0


class SparseVectors(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + weights[-1]
        )

    def gradient(self, logit_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Return the gradient for the weights and bias, given the loss gradient for each row's logit."""
        return np.append(
            np.bincount(self.columns, self.values * logit_grads[self.rows], n_features),
            logit_grads.sum(),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over sorted ``terms``. ``weights`` has one entry per term, followed by the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(_vectorise(self.terms, texts).times(self.weights))


def train_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_toxic: int = 10_000,
    max_unlabelled: int = 40_000,
    max_terms: int = 4096,
    text: str = "text",
) -> ToxicityModel:
    """Train a model using documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. At most ``max_toxic`` positive and
    ``max_unlabelled`` unlabelled documents are sampled by id hash, and at most ``max_terms`` feature values per
    document are collected to the driver. Duplicate ids count once and null ids are ignored. If there are no
    toxic examples, the model predicts the prior for every text.
    """
    ids = docs.select("doc_id")
    sampled_ids = [
        _sample_ids(ids.join(toxic_ids, "doc_id", "left_semi"), max_toxic, True),
        _sample_ids(ids, max_unlabelled, False),
    ]
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        sampled_ids = scratch.save(sampled_ids[0].union(sampled_ids[1]))
        sizes = dict(sampled_ids.groupBy("confirmed").count().collect())
        if not sizes.get(True) or not 0 < prior < 1:
            return ToxicityModel(np.empty(0, np.int64), np.array([_logit(prior)]))
        texts = docs.select("doc_id", F.col(text).alias("text"))
        sample = scratch.save(texts.join(F.broadcast(sampled_ids), "doc_id"))
        toxic = sample.where("confirmed")
        unlabelled = sample.where("NOT confirmed")
        terms = _select_terms(
            toxic, unlabelled, sizes[True] / sizes[False], prior, max_terms
        )
        vectors = _collect_vectors(toxic, terms, sizes[True]), _collect_vectors(
            unlabelled, terms, sizes[False]
        )
    return ToxicityModel(terms, fit_non_negative(*vectors, len(terms), prior))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1. Null or empty text scores the same as text with no toxic terms."""
    return annotate(
        docs, text, lambda texts: {score: model.scores(texts)}, f"`{score}` double"
    )


def fit_non_negative(
    toxic: SparseVectors,
    unlabelled: SparseVectors,
    n_features: int,
    prior: float,
    steps: int = 400,
    learning_rate: float = 0.1,
    weight_variance: float = 10.0,
) -> np.ndarray:
    """Minimise the non-negative estimate of the logistic risk with Adam. Returns the weights and the bias."""
    weights = np.append(np.zeros(n_features), _logit(prior))
    weight_decay = np.append(
        np.full(n_features, prior / toxic.size / weight_variance), 0
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, steps + 1):
        toxic_logits = toxic.times(weights)
        unlabelled_logits = unlabelled.times(weights)
        negative_risk = (
            np.logaddexp(0, unlabelled_logits).mean()
            - prior * np.logaddexp(0, toxic_logits).mean()
        )
        gradient = unlabelled.gradient(
            _sigmoid(unlabelled_logits) / unlabelled.size, n_features
        )
        gradient -= toxic.gradient(
            _sigmoid(toxic_logits) * prior / toxic.size, n_features
        )
        if negative_risk < 0:
            gradient = -gradient
        else:
            gradient -= toxic.gradient(
                _sigmoid(-toxic_logits) * prior / toxic.size, n_features
            )
        gradient += weight_decay * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= learning_rate * (1 - (step - 1) / steps) * direction
        # Clip weights at zero: every term was selected as a toxicity indicator, so it must never lower a score.
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def _sample_ids(ids: DataFrame, sample_size: int, confirmed: bool) -> DataFrame:
    # Downsample first, because orderBy + limit sends the top rows of every partition to a single task.
    downsampled = ids.where(
        F.pmod(F.hash("doc_id"), F.lit(max(ids.count() // (2 * sample_size), 1))) == 0
    )
    sample = (
        downsampled.dropna()
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    return sample.withColumn("confirmed", F.lit(confirmed))


def _select_terms(
    toxic: DataFrame,
    unlabelled: DataFrame,
    size_ratio: float,
    prior: float,
    max_terms: int,
) -> np.ndarray:
    """Select statistically significant terms whose documents are mostly toxic according to Bayes' rule.

    ``size_ratio`` is the toxic sample size divided by the unlabelled sample size.
    """
    candidates, observed = _document_frequencies(toxic, None, MIN_EXAMPLES)
    unlabelled_terms, unlabelled_counts = _document_frequencies(
        unlabelled, candidates, 1
    )
    expected = np.full(len(candidates), size_ratio)
    expected[np.searchsorted(candidates, unlabelled_terms)] = (
        size_ratio * unlabelled_counts
    )
    llr = observed * np.log(observed / expected) - (observed - expected)
    significant = np.flatnonzero(
        (prior * observed >= MIN_TOXIC_RATIO * expected)
        & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    return np.sort(
        candidates[
            significant[np.argsort(-llr[significant], kind="stable")[:max_terms]]
        ]
    )


def _document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray | None, min_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent terms, sorted by term, and the document frequency of each."""

    def count_docs(_, texts):
        terms, counts = np.unique(
            _term_counts(texts, vocabulary)[1], return_counts=True
        )
        return {"term": terms, "docs": counts}

    partial_counts = map_texts(
        docs, "text", count_docs, "term long, docs long", BATCH_BYTES // 2
    )
    totals = partial_counts.groupBy("term").agg(F.sum("docs").alias("docs"))
    top_terms = (
        totals.where(F.col("docs") >= min_docs)
        .orderBy(F.desc("docs"), "term")
        .limit(MAX_CANDIDATES)
    )
    table = top_terms.toArrow().sort_by("term")
    return table["term"].to_numpy(), table["docs"].to_numpy()


def _collect_vectors(
    docs: DataFrame, vocabulary: np.ndarray, n_docs: int
) -> SparseVectors:
    def vectorise_chunk(ids, texts):
        vectors = _vectorise(vocabulary, texts)
        return {
            "doc_id": ids[vectors.rows],
            "term": vectors.columns,
            "value": vectors.values,
        }

    entries = map_texts(
        docs, "text", vectorise_chunk, "doc_id long, term int, value double"
    )
    table = (
        entries.groupBy("doc_id", "term").agg(F.max("value").alias("value")).toArrow()
    )
    table = table.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    _, rows = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
    return SparseVectors(
        rows, table["term"].to_numpy(), table["value"].to_numpy(), n_docs
    )


def _vectorise(vocabulary: np.ndarray, texts: pa.Array) -> SparseVectors:
    rows, terms, counts, n_words = _term_counts(texts, vocabulary)
    values = np.sqrt(counts * SMOOTHING_WORDS / (n_words[rows] + SMOOTHING_WORDS))
    return SparseVectors(rows, np.searchsorted(vocabulary, terms), values, len(texts))


def _term_counts(
    chunk: pa.Array, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the row index, term and count of each (text, term) pair, plus the word count of every text."""
    texts = TextBuffer(
        pc.replace_substring_regex(pc.utf8_lower(chunk), r"[^\x00-\x7F\pL\pN\pM]", " ")
    )
    words = texts.spans(
        texts.between("a", "z") | texts.between("0", "9") | (texts.data >= 0x80)
    )
    rows = [words.owners]
    hashes = [texts.hashes(words.starts, words.lengths)]
    for stem_length in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= stem_length)
        rows.append(rows[0][long_words])
        hashes.append(
            ~texts.hashes(
                words.starts[long_words], np.full(len(long_words), stem_length)
            )
        )
    rows = np.concatenate(rows)
    terms = (np.concatenate(hashes) >> (64 - TERM_BITS)).astype(np.int64)
    if vocabulary is not None:
        prefilter = np.zeros(1 << SCREEN_BITS, bool)
        prefilter[vocabulary >> (TERM_BITS - SCREEN_BITS)] = True
        candidates = np.flatnonzero(prefilter[terms >> (TERM_BITS - SCREEN_BITS)])
        rows, terms = rows[candidates], terms[candidates]
    keys = np.sort(rows << TERM_BITS | terms)
    starts, counts = find_runs(keys)
    rows, terms = np.divmod(keys[starts], 1 << TERM_BITS)
    in_vocabulary = (
        slice(None) if vocabulary is None else find_in_sorted(vocabulary, terms)[0]
    )
    return (
        rows[in_vocabulary],
        terms[in_vocabulary],
        counts[in_vocabulary],
        words.counts,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _logit(probability: float) -> float:
    probability = min(max(probability, 1e-6), 1 - 1e-6)
    return np.log(probability / (1 - probability))
