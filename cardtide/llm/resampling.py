"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Word n-grams are hashed into buckets. A bucket's *log ratio* is the log of its target probability
over its corpus probability, and a document's *weight* is the mean log ratio of its features. Adding
Gumbel noise and taking the top scores gives a weighted sample without replacement.

Log ratios are fixed-point integers (thousandths) summed on bit planes, so weights are exact and
results do not depend on partitioning. The texts are scanned twice and never shuffled. Only one
count per bucket is collected to the driver.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    map_batches,
    to_utf8_bytes,
)
from cardtide.llm.bit_planes import (
    encode_count_planes,
    dot_products,
    encode_signed_planes,
)
from cardtide.llm.frames import document_key, unpack, pack_row, with_running_total
from cardtide.llm.words import make_fold_table
from cardtide.operators.skew import broadcast_if_small, join_skewed
from cardtide.scratch import materialize
from cardtide.session import run_concurrently

# Fixed-point scale: logarithms are stored as integer multiples of 1 / SCALE.
SCALE = 1000

_MAX_BUCKETS = 2**17
_PUNCTUATION_FOLD_TABLE = make_fold_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)


@dataclass(frozen=True)
class NgramFeatures:
    """Hashed n-gram features: 1 to ``longest`` words, joined by spaces and bucketed by CRC-32.

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
    """

    buckets: int = 10_000
    longest: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.buckets <= _MAX_BUCKETS or self.longest < 1:
            raise ValueError(
                f"buckets must be from 1 to {_MAX_BUCKETS}, and longest positive"
            )

    def of(self, texts: Sequence[bytes]) -> tuple[RaggedArray, list[int]]:
        """Return the feature bucket ids and the word count of each text."""
        hashes, word_counts = [], []
        for text in texts:
            words = text.translate(_PUNCTUATION_FOLD_TABLE).split()
            ngrams = (
                zip(*(words[i:] for i in range(n))) for n in range(2, self.longest + 1)
            )
            features = chain(words, map(b" ".join, chain.from_iterable(ngrams)))
            hashes.append(np.fromiter(map(zlib.crc32, features), np.int64))
            word_counts.append(len(words))
        bucket_ids = np.concatenate(hashes) % self.buckets
        return RaggedArray.of_sizes(bucket_ids, list(map(len, hashes))), word_counts


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents with at least ``min_words`` words, rounding down."""

    percent: float = 10
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("percent must be from 0 to 100")


def resample(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return each row's doc_id, n_words, n_features, weight and score, and its ``rank`` if sampled.

    Texts are never truncated. A null text has no features, and a row without features has weight 0.
    Ties are broken by ascending id, nulls last. Duplicate rows are counted and ranked separately.
    An empty target is treated as uniform over the buckets, and an empty corpus returns no rows.
    Other columns of either table are ignored.
    """
    return rank_samples(
        compute_importance_weights(docs, fit(docs, target, features), features), config
    )


def sample_documents(
    docs: DataFrame,
    target: DataFrame,
    config: SamplingConfig = SamplingConfig(),
    features: NgramFeatures = NgramFeatures(),
) -> DataFrame:
    """Return the full rows sampled by :func:`resample`, each with its ``rank``.

    Sampled rows with the same id and text all take their values from one representative row. All
    columns pass through, except that an existing ``rank`` column is replaced.
    """
    keyed = docs.select("doc_id", "text", document_key().alias("doc"))
    weighted = compute_importance_weights(
        keyed, fit(docs, target, features), features, keep=["doc"]
    )
    ranks = (
        rank_samples(weighted, config).where("rank IS NOT NULL").select("doc", "rank")
    )
    ranks = materialize(ranks, "ranks")
    packed = docs.select(pack_row(), document_key().alias("doc"))
    sampled = join_skewed(
        packed, broadcast_if_small(ranks.select("doc").distinct()), ["doc"], "semi"
    )
    return unpack(
        join_skewed(ranks, sampled.dropDuplicates(["doc"]), ["doc"]), rank=F.col("rank")
    )


def fit(
    docs: DataFrame, target: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Estimate each bucket's log ratio from all corpus and target texts."""
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession,
        lambda: count_features_by_bucket(docs, features),
        lambda: count_features_by_bucket(target, features),
    )
    return compute_log_ratios(target_counts, corpus_counts)


def count_features_by_bucket(
    texts: DataFrame, features: NgramFeatures = NgramFeatures()
) -> np.ndarray:
    """Count the features in each bucket across all texts. Each task emits at most one row per bucket."""

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(features.buckets, np.int64)
        for chunk in iter_chunks(batches):
            bucket_ids, _ = features.of(chunk["text"].to_pylist())
            totals += np.bincount(bucket_ids.values, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = map_batches(
        texts.select(to_utf8_bytes().alias("text")),
        count_partition,
        "bucket long, n long",
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(features.buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def compute_log_ratios(
    target_counts: np.ndarray, corpus_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's fixed-point target-to-corpus log ratio, with add-one smoothing."""
    target = target_counts + 1.0
    corpus = corpus_counts + 1.0
    ratios = target * corpus.sum() / (corpus * target.sum())
    return np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios])


def compute_importance_weights(
    docs: DataFrame,
    log_ratios: np.ndarray,
    features: NgramFeatures = NgramFeatures(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (rounded down).

    The columns listed in ``keep`` are passed through after these.
    """
    if len(log_ratios) != features.buckets:
        raise ValueError("there must be one gain per bucket")
    ratio_planes = encode_signed_planes(log_ratios)

    def compute_batch_weights(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            bucket_ids, word_counts = features.of(chunk["text"].to_pylist())
            sums = dot_products(
                encode_count_planes(bucket_ids, features.buckets),
                ratio_planes,
                chunk.num_rows,
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": word_counts,
                    "n_features": bucket_ids.sizes,
                    "weight": sums // np.maximum(bucket_ids.sizes, 1),
                    **{name: chunk[name] for name in keep},
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"), *keep
    )
    passthrough_fields = (f"`{name}` {dtype}" for name, dtype in texts.dtypes[2:])
    schema = ", ".join(
        ["doc_id long, n_words long, n_features long, weight long", *passthrough_fields]
    )
    return map_batches(texts, compute_batch_weights, schema)


def rank_samples(
    weighted: DataFrame, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Add a noisy ``score`` to the output of :func:`compute_importance_weights` and rank the sample.

    A histogram gives the cutoff score, so only the rows at or above it need to be sorted.
    """
    noisy = weighted.withColumn("score", F.col("weight") + _gumbel_noise(config.seed))
    scored = materialize(
        noisy.withColumn("row_id", F.monotonically_increasing_id()), "scores"
    )
    is_eligible = F.col("n_words") >= config.min_words
    sample_size, cutoff = _find_score_cutoff(scored.where(is_eligible), config.percent)
    is_candidate = is_eligible & (F.col("score") >= cutoff)
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features", "row_id"]
    ranked = with_running_total(scored.where(is_candidate), "rank", F.lit(1), order)
    return (
        ranked.withColumn("rank", F.when(F.col("rank") <= sample_size, F.col("rank")))
        .unionByName(scored.where(~is_candidate), allowMissingColumns=True)
        .drop("row_id")
    )


def _gumbel_noise(seed: int) -> Column:
    hash_key = F.concat_ws(":", F.lit(str(seed)), "doc_id")
    hash_value = F.conv(F.substring(F.sha2(hash_key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((hash_value + 0.5) / 2**32)))


def _find_score_cutoff(eligible: DataFrame, percent: float) -> tuple[int, int]:
    """Return the sample size and the lowest sampled score.

    Scores are logarithms of longs in thousandths, so there are fewer than 120,000 distinct values.
    """
    histogram = (
        eligible.groupBy("score").count().toArrow().sort_by([("score", "descending")])
    )
    if not histogram.num_rows:
        return 0, 0
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    sample_size = int(cumulative_counts[-1]) * Fraction(str(percent)) // 100
    return (
        sample_size,
        histogram["score"][
            int(np.searchsorted(cumulative_counts, sample_size))
        ].as_py(),
    )
