"""Deduplicate blocks of lines across documents using pairwise alignment.

1. Lines are grouped by hash across the corpus. Lines that occur in only one document cannot match
   another document, so they are excluded from the remaining steps.
2. A minimal block of one or more lines is an *anchor* if it also occurs in an earlier document. Its
   *partner* is always the first document that contains it, so n documents produce n - 1 candidate
   pairs instead of n squared.
3. The slices around each pair's anchors are aligned with patience diff, and the common blocks are
   removed from the later document. Only those partner slices are joined to the document, so the
   cost scales with the number of anchors.

Only hashes are shuffled until the final step. The first document to contain a line always keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardtide.llm.batches import Batches, map_batches, iter_rows
from cardtide.llm.frames import document_key, unpack, pack_row
from cardtide.llm.patience import (
    LineFingerprints,
    find_common_blocks,
    hash_shortest_blocks,
)
from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize, staged

_DOCUMENT = pa.struct(
    [("unnamed", pa.bool_()), ("doc_id", pa.int64()), ("text_key", pa.int64())]
)
_BLOCK = pa.struct(
    [("block", pa.int64()), ("number", pa.int32()), ("length", pa.int32())]
)
_BLOCKS = pa.schema([("doc", _DOCUMENT), ("blocks", pa.list_(_BLOCK))])
_CUTS = pa.schema(
    [
        ("doc", _DOCUMENT),
        ("is_removed", pa.list_(pa.bool_())),
        ("removed_lines", pa.list_(pa.int32())),
        ("overlaps", pa.list_(pa.int64())),
    ]
)


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for duplicate block detection.

    A block must have at least ``min_block_bytes``, so short lines that match by chance are kept.
    There is no frequency cap: a block is deduplicated even if it occurs thousands of times.

    Partner documents are joined in slices of ``slice_lines`` lines; this does not affect results.
    """

    min_block_bytes: int = 40
    slice_lines: int = 16

    def __post_init__(self) -> None:
        if self.slice_lines < 1:
            raise ValueError("slice_lines must be positive")


def remove_duplicate_blocks(
    docs: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return every row, removing from ``text`` the blocks it shares with earlier documents.

    ``removed_lines`` lists the zero-based numbers of the removed lines, and ``overlaps`` lists the
    ids of the documents they matched. Lines are split on line feeds and compared without leading
    or trailing whitespace. Documents are ordered by ``doc_id`` with nulls last, and different texts
    with the same id are ordered by hash. Rows with the same id and text are treated as one document
    and get the same result. Null text stays null, a full duplicate becomes an empty string, and
    empty input gives empty output. Other columns pass through unless they share a name with an
    output column. Long texts are not split, so the hashes of a document's shared lines must fit in
    memory.
    """
    with staged(_explode_lines(docs)) as lines, staged(
        _find_shared_lines(lines)
    ) as first_occurrences:
        with staged(lines.join(first_occurrences, ["line", "size"])) as shared:
            with staged(_find_previously_seen_lines(shared, overlap)) as seen:
                with staged(_build_candidate_blocks(seen, overlap)) as blocks:
                    partner_slices = _find_partner_slices(
                        _find_anchors(seen, blocks), overlap
                    )
                    candidates = _meetings(seen, shared, partner_slices, overlap)
                    removals = map_batches(
                        candidates,
                        partial(_compute_batch_removals, overlap),
                        from_arrow_schema(_CUTS),
                    )
                    removals = materialize(removals, "cuts")
    # Force a sort-merge join to prevent a broadcast: the removals grow with the corpus and use
    # far more memory than their file size suggests.
    rows = docs.select(pack_row(), document_key().alias("doc"))
    rows = rows.join(removals.hint("merge"), "doc", "left")
    retained_lines = F.filter(
        F.split("row.text", "\n"),
        lambda _, index: ~F.get("is_removed", index).eqNullSafe(True),
    )
    return unpack(
        rows,
        text=F.when(F.isnull("is_removed"), F.col("row.text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        removed_lines=F.coalesce("removed_lines", F.array()),
        overlaps=F.coalesce("overlaps", F.array()),
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    content = F.btrim("content", F.lit(" \t\r"))
    return (
        docs.select(document_key().alias("doc"), F.split("text", "\n").alias("lines"))
        .select("doc", F.posexplode_outer("lines").alias("number", "content"))
        .withColumns({"line": F.xxhash64(content), "size": F.octet_length(content)})
        .drop("content")
    )


def _find_shared_lines(lines: DataFrame) -> DataFrame:
    first_occurrence = F.min(F.struct("doc", "number")).alias("first")
    return (
        lines.groupBy("line", "size")
        .agg(first_occurrence, F.max("doc").alias("last"))
        .where("first.doc != last")
        .drop("last")
    )


def _find_previously_seen_lines(shared: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Collect each document's previously seen lines (``outline``) and the ``anchors`` among them.

    ``runs`` holds the shared lines, previously seen or not, that may belong to a multi-line block.
    Each array is bounded by the document's line count.
    """
    doc_window = Window.partitionBy("doc").orderBy("number")
    run_window = Window.partitionBy("doc", "run")
    min_bytes = max(overlap.min_block_bytes, 1)
    is_seen = "first.doc != doc"
    aggregations = {
        "outline": ("number, line, size", is_seen),
        "anchors": ("number, 1 AS length, first", f"{is_seen} AND size >= {min_bytes}"),
        "runs": ("number, line, size", "run_lines > 1"),
    }
    return (
        shared.repartition("doc")
        .distinct()
        .withColumn("run", F.col("number") - F.row_number().over(doc_window))
        .withColumns(
            {
                "run_bytes": F.sum("size").over(run_window),
                "run_lines": F.count("*").over(run_window),
            }
        )
        .where(F.col("run_bytes") >= min_bytes)
        .groupBy("doc")
        .agg(
            *(
                F.expr(
                    f"collect_list(struct({fields})) FILTER (WHERE {condition}) AS {name}"
                )
                for name, (fields, condition) in aggregations.items()
            )
        )
        .where("size(outline) > 0 OR size(runs) > 0")
    )


def _build_candidate_blocks(seen: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return the hash, start line and length of every minimal multi-line block of shared lines."""
    runs = seen.where("size(runs) > 0").select(
        "doc", "runs.number", "runs.line", "runs.size"
    )
    hash_batches = partial(_hash_blocks, overlap.min_block_bytes)
    return map_batches(runs, hash_batches, from_arrow_schema(_BLOCKS)).select(
        "doc", F.inline("blocks")
    )


def _hash_blocks(min_bytes: int, batches: Batches) -> Batches:
    for rows in batched(iter_rows(batches), 256):
        for row in rows:
            blocks = hash_shortest_blocks(_build_outline([row]), min_bytes)
            row["blocks"] = [
                (block_hash, span.start, len(span))
                for span, block_hash in blocks
                if len(span) > 1
            ]
        yield pa.RecordBatch.from_pylist(list(rows), _BLOCKS)


def _find_anchors(seen: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the line ``number``, ``length`` and ``first`` occurrence of previously seen blocks."""
    first_occurrences = blocks.groupBy("block").agg(
        F.min(F.struct("doc", "number")).alias("first")
    )
    block_anchors = (
        join_skewed(blocks, first_occurrences, ["block"])
        .where("first.doc != doc")
        .drop("block")
    )
    return seen.select("doc", F.inline("anchors")).unionByName(block_anchors)


def _find_partner_slices(anchors: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Pair each ``doc`` with every ``partner`` ``slice`` that contains one of its anchors.

    ``shifts`` holds the anchors' line offsets in the document relative to the partner. Overlapping
    anchors request each slice only once, regardless of how many lines they span.
    """
    shift_window = Window.partitionBy("doc", "partner", "shift").orderBy("head", "tail")
    prev_max_tail = F.max("tail").over(
        shift_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        anchors.selectExpr(
            "doc",
            "first.doc AS partner",
            "number - first.number AS shift",
            f"first.number div {overlap.slice_lines} AS head",
            f"(first.number + length - 1) div {overlap.slice_lines} AS tail",
        )
        .repartition("doc")
        .withColumn("head", F.greatest("head", prev_max_tail + 1))
        .where("head <= tail")
        .withColumn("slice", F.explode(F.sequence("head", "tail")))
        .groupBy("doc", "partner", "slice")
        .agg(F.collect_list("shift").alias("shifts"))
    )


def _meetings(
    seen: DataFrame, shared: DataFrame, wanted: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return each document's own outline followed by its partners' slices, sorted by partner."""
    outline = F.collect_set(F.struct("number", "line", "size")).alias("outline")
    slice_keys = F.col("doc").alias("partner"), F.expr(
        f"number div {overlap.slice_lines} AS slice"
    )
    doc_outlines = seen.where("size(outline) > 0").selectExpr(
        "doc", "doc AS partner", "outline"
    )
    return (
        join_skewed(
            wanted,
            shared.groupBy(*slice_keys).agg(outline).hint("merge"),
            ["partner", "slice"],
        )
        .unionByName(doc_outlines, allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (outline)", "outline.number", "outline.line", "outline.size"
        )
        .repartition("doc")
        .sortWithinPartitions("doc", F.desc("partner"))
    )


def _compute_batch_removals(overlap: OverlapConfig, batches: Batches) -> Batches:
    rows_by_doc = groupby(iter_rows(batches), itemgetter("doc"))
    removals = (_compute_document_removals(rows, overlap) for _, rows in rows_by_doc)
    for chunk in batched(
        (removal for removal in removals if removal["removed_lines"]), 256
    ):
        yield pa.RecordBatch.from_pylist(list(chunk), _CUTS)


def _build_outline(rows: list[dict]) -> LineFingerprints:
    columns = zip(*map(itemgetter("number", "line", "size"), rows))
    return LineFingerprints(*(list(chain.from_iterable(parts)) for parts in columns))


def _compute_document_removals(rows: Iterator[dict], overlap: OverlapConfig) -> dict:
    doc_row = next(rows)
    removed_lines = set()
    partner_ids = set()
    doc_lines = _build_outline([doc_row])
    slice_lines = overlap.slice_lines
    for partner, slices in groupby(rows, itemgetter("partner")):
        slices = list(slices)
        starts = (
            row["slice"] * slice_lines + shift
            for row in slices
            for shift in row["shifts"]
        )
        candidate_lines = doc_lines.only(
            {number for start in starts for number in range(start, start + slice_lines)}
        )
        for block in find_common_blocks(
            candidate_lines, _build_outline(slices), overlap.min_block_bytes
        ):
            removed_lines.update(block)
            partner_ids.add(partner["doc_id"])
    return {
        "doc": doc_row["doc"],
        "is_removed": [
            number in removed_lines
            for number in range(max(removed_lines, default=-1) + 1)
        ],
        "removed_lines": sorted(removed_lines),
        "overlaps": sorted(partner_ids - {None}),
    }
