"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

Abusive text often mentions identity groups, so a plain classifier learns to flag the identity terms
themselves. Here every labelled sentence with an identity term is paired with counterfactuals that
substitute other groups, and training penalises the squared difference between their logits.

The model is a sparse logistic regression on words and word stems. A text is scored by its most
toxic window of a few hundred words, so that weak signals do not accumulate over a long document.
Spark counts the features of the labelled sample, selects all the significant ones, and aggregates
the pairing penalty into a small matrix. Only those results, computed from a bounded sample, are
collected to fit the model on the driver. Scoring needs no shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    concat_ranges,
    add_package_to_worker_path,
    map_batches,
    to_utf8_bytes,
)
from cardtide.llm.frames import unpack, pack_row
from cardtide.llm.identity_terms import IdentityTermSwapper
from cardtide.llm.words import WordSpans, distinct, make_fold_table
from cardtide.scratch import staged
from cardtide.session import run_concurrently

THRESHOLD = 0.5

# Words per segment. A scoring window is two adjacent segments.
SEGMENT_WORDS = 256

_STEM_BYTES = (4, 5, 6, 7)
_PUNCTUATION_FOLD_TABLE = make_fold_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_UNICODE_PUNCTUATION = re.compile("[\u0080-\u00bf\u2000-\u206f\u3000-\u303f]")
_PAIRS_PER_BATCH = 64
_ENTRIES_PER_BATCH = 2**18
_WHOLE_TEXT_SPAN = 2**31


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids.
    Feature selection keeps every feature that is positively associated with the toxic class and has
    a G statistic of at least ``min_evidence``. ``pairing`` is the weight of the mean squared logit
    change under the substitutions of ``swapper``, relative to the mean log loss; 0 gives a plain
    classifier. ``l1`` and ``l2`` are regularisation strengths, relative to the summed log loss.
    """

    max_examples: int = 20_000
    min_evidence: float = 3.84
    pairing: float = 1.0
    swapper: IdentityTermSwapper = field(default_factory=IdentityTermSwapper)
    l1: float = 0.3
    l2: float = 0.02
    steps: int = 600


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray, n_rows: int) -> np.ndarray:
        product = np.zeros(n_rows)
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            rows, columns, values = (
                array[start : start + _ENTRIES_PER_BATCH] for array in self
            )
            product += np.bincount(rows, values * vector.take(columns), n_rows)
        return product

    def transposed(self) -> _SparseMatrix:
        return _SparseMatrix(self.columns, self.rows, self.values)


class _EncodedTexts(NamedTuple):
    """Feature counts per segment, plus segment and word counts per text."""

    counts: _SparseMatrix
    segments: np.ndarray
    words: np.ndarray

    def damped(self) -> _SparseMatrix:
        return self.counts._replace(values=np.log1p(self.counts.values, dtype=float))

    def lengths(self) -> np.ndarray:
        """Return each text's log-scaled word count, capped at the window size."""
        return np.log1p(np.minimum(self.words, 2 * SEGMENT_WORDS))

    def worst_windows(self, segment_scores: np.ndarray) -> _SparseMatrix:
        """Return an indicator matrix of each text's highest-scoring pair of adjacent segments."""
        segments = RaggedArray.of_sizes(segment_scores, self.segments)
        has_next = np.diff(segments.owners, append=-1) == 0
        window_scores = segment_scores + np.roll(segment_scores, -1) * has_next
        starts = np.lexsort((-window_scores, segments.owners))[segments.bounds[:-1]]
        selected = np.concatenate([starts, starts[has_next[starts]] + 1])
        return _SparseMatrix(
            segments.owners[selected], selected, np.ones(len(selected))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted feature hashes, their weights, a window-length weight and a bias."""

    features: np.ndarray
    weights: np.ndarray
    length_weight: float
    bias: float

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        encoded = _encode(texts, self.features)
        segment_scores = encoded.damped().times(self.weights, encoded.segments.sum())
        text_scores = encoded.worst_windows(segment_scores).times(
            segment_scores, len(texts)
        )
        lengths = encoded.lengths()
        return _sigmoid(text_scores + self.length_weight * lengths + self.bias) * (
            lengths > 0
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Labels with a null id or value are ignored. Identical texts are deduplicated, and count as toxic
    if any of their labels is toxic. Without toxic examples, the model flags nothing.
    """
    sampled_labels = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    sample = (
        docs.select("doc_id", to_utf8_bytes().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    with staged(sample) as examples:
        features = _select_features(examples, config)
        encoded, penalty = run_concurrently(
            docs.sparkSession,
            lambda: _encode_examples(examples, features),
            lambda: _build_pair_penalty(examples, features, config.swapper),
        )
    return _fit(features, *encoded, penalty, config)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the toxicity of each row's full text, from 0 to 1.

    A text that is null or has no words scores 0. Long texts are not truncated: every window is
    evaluated and the highest score is used. Duplicate rows are kept and get the same score. Empty
    input gives empty output, and an existing ``score`` column is replaced.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts})])
        scores = [model.probabilities(chunk["text"].to_pylist()) for chunk in chunks]
        return pa.array(np.concatenate([[], *scores]))

    add_package_to_worker_path(docs.sparkSession)
    return docs.withColumn("score", F.arrow_udf(score_texts, "double")(to_utf8_bytes()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose :func:`score` is below the threshold, unchanged."""
    scored = score(docs.select(pack_row(), "text"), model)
    return unpack(scored.where(F.col("score") < threshold))


def _split_words(texts: Sequence[bytes]) -> WordSpans:
    return WordSpans(
        [text if text.isascii() else _normalize_unicode(text) for text in texts],
        _PUNCTUATION_FOLD_TABLE,
    )


def _hashed_features(words: WordSpans) -> Iterator[RaggedArray]:
    """Yield the hashes of the lowercased words, then those of their stems of each length."""
    yield words.hashes()
    yield from map(words.stems, _STEM_BYTES)


def _normalize_unicode(text: bytes) -> bytes:
    return _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace").lower()).encode()


def _encode(
    texts: Sequence[bytes], features: np.ndarray, segment_size: int = SEGMENT_WORDS
) -> _EncodedTexts:
    """Count features per segment of ``segment_size`` words. A text without words has one segment."""
    words = _split_words(texts)
    word_counts = np.diff(words.bounds)
    segment_counts = np.maximum(-(-word_counts // segment_size), 1)
    segment_ids = (
        np.repeat(np.cumsum(segment_counts) - segment_counts, word_counts)
        + concat_ranges(word_counts) // segment_size
    )
    flat_indices = []
    prefilter = np.zeros(2**16, bool)
    prefilter[features.astype(np.uint16)] = True
    for tokens, min_bytes in zip(_hashed_features(words), (0, *_STEM_BYTES)):
        candidates = np.flatnonzero(prefilter[tokens.values.astype(np.uint16)])
        hashes = tokens.values[candidates]
        rows = segment_ids[words.lengths >= min_bytes][candidates]
        columns = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        flat_indices.append(
            (rows * len(features) + columns)[features[columns] == hashes]
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return _EncodedTexts(
        _SparseMatrix(*np.divmod(flat_indices, max(len(features), 1)), counts),
        segment_counts,
        word_counts,
    )


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    def count_documents(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
            for tokens in map(
                distinct, _hashed_features(_split_words(chunk["text"].to_pylist()))
            ):
                features, inverse = np.unique(
                    tokens.values.view(np.int64), return_inverse=True
                )
                toxic = np.bincount(
                    inverse[is_toxic[tokens.owners]], minlength=len(features)
                )
                clean = np.bincount(inverse) - toxic
                yield pa.record_batch(
                    {"feature": features, "toxic": toxic, "clean": clean}
                )

    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    selected = (
        map_batches(examples, count_documents, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(
            (toxic * n_clean > clean * n_toxic) & (g_statistic >= config.min_evidence)
        )
        .select("feature")
    )
    return np.sort(selected.toArrow()["feature"].to_numpy().view(np.uint64))


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    terms = (
        F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0.0)
        for n in (toxic, clean)
    )
    return sum(terms)


def _encode_examples(
    examples: DataFrame, features: np.ndarray
) -> tuple[_EncodedTexts, np.ndarray]:
    """Collect the encoded examples and their labels, in an order independent of partitioning."""

    def encode(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            counts, segments, words = _encode(chunk["text"].to_pylist(), features)
            ends = np.searchsorted(counts.rows, np.cumsum(segments))
            entries = np.array(counts, np.int32)
            entries[0] -= np.repeat(
                np.cumsum(segments) - segments, np.diff(ends, prepend=0)
            )
            compressed = [
                zlib.compress(text_entries.tobytes(), 1)
                for text_entries in np.split(entries, ends[:-1], 1)
            ]
            columns = {"segments": segments, "words": words, "entries": compressed}
            yield pa.record_batch(
                {"draw": chunk["draw"], "toxic": chunk["toxic"], **columns}
            )

    schema = "draw long, toxic boolean, segments long, words long, entries binary"
    encoded = map_batches(
        examples.withColumn("draw", F.xxhash64("text")), encode, schema
    )
    table = encoded.toArrow().sort_by("draw")
    toxic, segments, words = (
        table[name].to_numpy() for name in ("toxic", "segments", "words")
    )
    entries = [np.empty((3, 0), np.int32)]
    for compressed, row_offset in zip(
        table["entries"].to_pylist(), np.cumsum(segments) - segments
    ):
        text_entries = np.frombuffer(zlib.decompress(compressed), np.int32).reshape(
            3, -1
        )
        entries.append(text_entries + np.int32([[row_offset], [0], [0]]))
    return _EncodedTexts(
        _SparseMatrix(*np.hstack(entries)), segments, words
    ), toxic.astype(float)


def _build_pair_penalty(
    examples: DataFrame, features: np.ndarray, swapper: IdentityTermSwapper
) -> _SparseMatrix:
    """Build the matrix G such that w'Gw is the mean squared logit change over all sentence pairs."""

    def sum_outer_products(batches: Batches) -> Batches:
        texts = (
            text for chunk in iter_chunks(batches) for text in chunk["text"].to_pylist()
        )
        pairs = (
            pair
            for text in texts
            for pair in swapper.pairs(text.decode(errors="replace"))
        )
        for pair_batch in batched(pairs, _PAIRS_PER_BATCH):
            sides = (
                [sentence.encode() for sentence in side] for side in zip(*pair_batch)
            )
            original, swapped = (
                _encode(side, features, _WHOLE_TEXT_SPAN).damped() for side in sides
            )
            # Append a column of ones so that the last entry of the product is the pair count.
            feature_ids = np.unique(
                [*original.columns, *swapped.columns, len(features)]
            )
            deltas = np.zeros((len(pair_batch), len(feature_ids)))
            deltas[
                original.rows, np.searchsorted(feature_ids, original.columns)
            ] += original.values
            deltas[
                swapped.rows, np.searchsorted(feature_ids, swapped.columns)
            ] -= swapped.values
            deltas[:, -1] = 1
            feature_ids = feature_ids[deltas.any(axis=0)]
            deltas = deltas[:, deltas.any(axis=0)]
            gram = deltas.T @ deltas
            rows, columns = np.nonzero(gram)
            yield pa.record_batch(
                {
                    "row": feature_ids[rows],
                    "column": feature_ids[columns],
                    "value": gram[rows, columns],
                }
            )

    entries = (
        map_batches(examples, sum_outer_products, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.sum(F.col("value").cast("decimal(28, 9)")).cast("double").alias("value"))
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    rows, columns, values = (column.to_numpy() for column in entries.columns)
    is_feature = np.maximum(rows, columns) < len(features)
    return _SparseMatrix(
        rows[is_feature],
        columns[is_feature],
        values[is_feature] / (values[-1] if len(values) else 1),
    )


def _fit(
    features: np.ndarray,
    encoded: _EncodedTexts,
    labels: np.ndarray,
    penalty: _SparseMatrix,
    config: TrainingConfig,
) -> ToxicityModel:
    """Minimise the regularised log loss with Adam.

    Feature weights are constrained to be non-negative, so that no word can offset toxic content.
    """
    counts = encoded.damped()
    lengths = encoded.lengths()
    n_segments = encoded.segments.sum()
    n_examples = len(labels)
    n_features = len(features)
    parameters, first_moment, second_moment = np.zeros((3, n_features + 2))
    weights = parameters[:n_features]
    parameters[-1] = np.log((labels.sum() + 0.5) / (n_examples - labels.sum() + 1))
    for step in range(1, config.steps + 1):
        segment_scores = counts.times(weights, n_segments)
        window_mask = encoded.worst_windows(segment_scores)
        logits = (
            window_mask.times(segment_scores, n_examples)
            + parameters[-2] * lengths
            + parameters[-1]
        )
        errors = _sigmoid(logits) - labels
        segment_grad = window_mask.transposed().times(errors, n_segments)
        weight_grad = (
            counts.transposed().times(segment_grad, n_features)
            + config.l1
            + config.l2 * weights
        )
        weight_grad += (
            2 * config.pairing * n_examples * penalty.times(weights, n_features)
        )
        gradient = np.append(
            weight_grad, [errors @ lengths + parameters[-2], errors.sum()]
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        learning_rate = 0.3 * (1 - step / (config.steps + 1))
        parameters -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-3)
        )
        np.maximum(weights, 0, out=weights)
    is_nonzero = weights > 0
    return ToxicityModel(
        features[is_nonzero], weights[is_nonzero], *map(float, parameters[-2:])
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
