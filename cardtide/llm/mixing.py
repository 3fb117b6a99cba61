"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents in pseudorandom order, traversed once per epoch. A document's
virtual finish time is the source's cumulative word count, including that document, divided by the
source's target. Sorting by finish time interleaves the sources so that every segment of the stream
has the target proportions. The stream is truncated at the word budget.

Only ids and sizes are queued, and all running totals are computed per range partition, so no source
has to fit in a single task and the number of sources is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.frames import pack_side_columns, unpack, pack_row, with_running_total
from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize, staged

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of copies of a row to join in a single task before switching to a skew-aware join.
_FEW_REPEATS = 1000


@dataclass(frozen=True)
class MixConfig:
    """Source weights and limits for a data mix.

    ``weights`` maps each source, which may be ``None``, to its weight; unlisted sources are
    excluded. A sequence of weights is assigned round-robin to the sources, sorted by code point
    with nulls last. The total budget is ``volume`` times the corpus word count. Each source is
    capped at ``max_epochs`` times its own word count, and any shortfall is redistributed among the
    other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a volume of 0 or more, and an epoch"
            )


class MixSchedule(NamedTuple):
    """``documents`` has one row per input row; ``stream`` has one per scheduled occurrence."""

    documents: DataFrame
    stream: DataFrame


def build_schedule(docs: DataFrame, config: MixConfig) -> MixSchedule:
    """Determine which documents are sampled, how many times and in what order.

    A document's ``size`` is its word count. Documents are never split, so the stream stays within
    the budget and a source can miss its target by about one document. Null and blank texts have
    size 0 and are never sampled. A null source is treated like any other. Duplicate rows count as
    separate documents. Ties are broken by hash, so the result is deterministic regardless of input
    partitioning. A very long text is scheduled only once its source's share covers its full size.
    """
    sizes = docs.select(
        "doc_id",
        F.struct("source").alias("queue"),
        F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size"),
        _row_hash(docs, config.seed).alias("row_key"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    with staged(sizes) as doc_sizes:
        source_targets, budget = _compute_source_targets(doc_sizes, config)
        queued = with_running_total(
            doc_sizes, "words", F.col("size"), ["row_key", "row_id"], ["queue"]
        )
    documents = materialize(join_skewed(queued, source_targets, ["queue"]), "queues")
    occurrences = (
        documents.where("size > 0 AND target > 0")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumn("finish", F.expr("(epoch * source_size + words) / target"))
        .select("row_key", "row_id", "epoch", "size", "finish")
    )
    stream = with_running_total(
        occurrences, "position", F.col("size"), ["finish", "row_key", "row_id"]
    )
    return MixSchedule(documents, stream.where(F.col("position") <= budget))


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows sampled by :func:`build_schedule`, once per occurrence, in stream order.

    Adds a zero-based ``epoch`` and a ``position``, the stream's cumulative word count including
    that row. These overwrite columns of the same name; other columns pass through. Empty input
    gives empty output.
    """
    rows = docs.select(pack_row(), _row_hash(docs, config.seed).alias("row_key"))
    rows = rows.dropDuplicates(["row_key"])
    documents, stream = build_schedule(docs, config)
    occurrences = stream.select("row_key", "epoch", "position")
    # The skew-aware join costs an extra shuffle of the texts, so use it only if there are hot keys.
    if (
        documents.groupBy("row_key")
        .count()
        .where(F.col("count") > _FEW_REPEATS)
        .isEmpty()
    ):
        joined = rows.join(occurrences, "row_key")
    else:
        joined = join_skewed(occurrences, rows, ["row_key"])
    return unpack(
        joined.orderBy("position"), epoch=F.col("epoch"), position=F.col("position")
    )


def account(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Report each row's ``size`` and sampled words (``taken``), with its source's size and target."""
    documents, stream = build_schedule(docs, config)
    sampled_words = stream.groupBy("row_id").agg(F.sum("size").alias("taken"))
    return documents.join(sampled_words, "row_id", "left").selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "queue.source",
    )


def _row_hash(docs: DataFrame, seed: int) -> Column:
    """Hash the whole row, for use as the queue sort key and the join key from stream to rows."""
    return F.xxhash64(
        F.lit(seed), "text", F.to_json(pack_side_columns(docs), {"timeZone": "UTC"})
    )


def _compute_source_targets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return each queue's ``source_size`` and ``target``, and the total word budget."""
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(_with_weights(sources, config.weights), "sources")
    budget = config.volume * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = (config.max_epochs * F.col("source_size")).cast("double")
    target = F.least(
        capacity, _solve_words_per_weight(sources, capacity, budget) * F.col("weight")
    )
    return sources.select("queue", "source_size", target.alias("target")), math.floor(
        budget
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        rows = [((source,), float(weight)) for source, weight in weights.items()]
        schema = "queue struct<source: string>, weight double"
        weights_df = sources.sparkSession.createDataFrame(rows, schema)
        return sources.join(weights_df, "queue", "left").fillna({"weight": 0.0})
    source_order = [F.col("queue.source").asc_nulls_last()]
    numbered = with_running_total(sources, "number", F.lit(1), source_order)
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(F.lit([float(weight) for weight in weights]), weight_index)
    )


def _solve_words_per_weight(
    sources: DataFrame, capacity: Column, budget: float
) -> float:
    """Share out the budget, again and again without the sources that have run dry."""
    words_per_weight = 0.0
    while True:
        is_exhausted = capacity <= words_per_weight * F.col("weight")
        exhausted_words, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        next_estimate = (
            (budget - (exhausted_words or 0)) / active_weight
            if active_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate
