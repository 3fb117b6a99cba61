"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Identical texts are deduplicated into one shingle set. Sets with too many unique shingles to
   reach the threshold with any other set are pruned, which eliminates most of a corpus.
2. PartEnum signatures are computed for the remaining sets. Each set drops as many of its most
   frequent signatures as it safely can, so that shared boilerplate does not produce candidates.
3. Sets that share a signature are assigned to one *neighbourhood*. Overlapping neighbourhoods are
   merged, so that a set is shuffled to one or two of them rather than once per signature.
4. Neighbourhoods are verified exactly, in *cells* of bounded size, without emitting candidate
   pairs. A neighbourhood with many unconnected sets, such as documents generated from a template,
   is first split by :mod:`cardtide.llm.crowds`.

Texts and shingles are identified by 64-bit hashes. Barring collisions, there are no false positives
or false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm import crowds, partenum
from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    map_batches,
    iter_rows,
    to_utf8_bytes,
)
from cardtide.llm.components import connected_components, find_component_roots
from cardtide.llm.frames import document_key, releasing_shuffles, unpack, pack_row
from cardtide.llm.words import SHINGLE_WORDS, shingle_sets, unpack_sets
from cardtide.operators.skew import broadcast_if_small, join_skewed, with_group_totals
from cardtide.scratch import materialize, staged

# A set's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT = 1024
# Number of 64-bit words in a bitmap tile, multiplied by ``tile_sets`` to get the tile's capacity.
_WORDS_PER_SET = 256
# The fraction of shingles probed is this multiple of the fraction that a matching set may lack.
_PROBE_MARGIN = 1.6
# Probes are truncated to 48 bits. A collision only retains a set that could have been pruned.
_PROBE_MASK = np.uint64(2**48 - 1)
_DENSE_ENTRIES = 2**21
_LINKS_PER_BATCH = 4096
_LINKS = ("left", "right", "intersection", "union")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Documents are linked if their sets of ``width``-word shingles are at least ``percent`` similar.
    Each cell compares roughly ``tile_sets`` sets against the same number of other sets.
    """

    percent: int = 75
    width: int = SHINGLE_WORDS
    tile_sets: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.width < 1 or self.tile_sets < 1:
            raise ValueError(
                "percent must be from 1 to 100, and width and tile_sets positive"
            )

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.percent, 100)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component. A text shorter than the
    shingle width counts as one shingle. Null and blank texts have no shingles and never match.
    Duplicate rows each produce an output row. Rows with a null id are matched normally, and a group
    of only such rows has a null ``component_id``. Other columns are ignored, and empty input gives
    empty output. Very long texts are not truncated: they take eight bytes per shingle and share
    their cell with proportionally fewer sets.
    """
    return _assign_groups(docs, similarity).selectExpr(
        "doc.doc_id", "size AS n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Ties are broken by text hash, and null ids sort last. Null and blank texts are kept. Rows with
    the same id and text are deduplicated to one; they are identified by key, so no other texts are
    grouped. All columns pass through, regardless of their names.
    """
    doc_counts_df = _assign_groups(docs, similarity).groupBy("doc", "first").count()
    duplicates_df = doc_counts_df.selectExpr("doc", "doc = first AS stays", "count")
    duplicates_df = materialize(
        duplicates_df.where("count > 1 OR NOT stays"), "duplicates"
    )
    keyed_df = docs.select(pack_row(), document_key().alias("doc"))
    deduplicated_df = join_skewed(
        keyed_df, broadcast_if_small(duplicates_df), ["doc"], "anti"
    )
    repeated_keys_df = duplicates_df.where("stays")
    if not repeated_keys_df.isEmpty():
        exact_duplicates_df = join_skewed(
            keyed_df, broadcast_if_small(repeated_keys_df), ["doc"], "semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates_df.dropDuplicates(["doc"])
        )
    return unpack(deduplicated_df)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct texts as ``doc_id``, a larger ``other_id`` and ``jaccard``.

    Identical texts are represented by their smallest id. A group of n near-duplicates produces
    O(n^2) pairs, so prefer :func:`find_near_duplicate_groups` when only the groups are needed.
    """
    with _build_candidate_neighbourhoods(docs, similarity) as (
        sizes_df,
        sets,
        members_df,
    ):
        cells = crowds.assign_grid_cells(
            members_df.selectExpr("*", "true AS asks", "tiles AS rows")
        )
        links_df = materialize(
            _check(cells, sets, similarity, every_link=True).distinct(), "links"
        )
    doc_ids_df = sizes_df.groupBy("key").agg(F.min("doc.doc_id"))
    for side in ("left", "right"):
        links_df = join_skewed(links_df, doc_ids_df.toDF(side, f"{side}_id"), [side])
    return links_df.select(
        F.least("left_id", "right_id").alias("doc_id"),
        F.greatest("left_id", "right_id").alias("other_id"),
        (F.col("intersection") / F.col("union")).alias("jaccard"),
    )


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each ``doc`` with its shingle set's ``size`` and the ``first`` document of its group."""
    with _build_candidate_neighbourhoods(docs, similarity) as (
        sizes_df,
        sets,
        members_df,
    ):
        labelled_df = _assign_component_labels(
            sizes_df, _find_components(members_df, sets, similarity)
        )
    grouped_df = with_group_totals(
        labelled_df, ["component"], F.min("doc").alias("first")
    )
    return grouped_df.selectExpr("doc", "size", "if(size = 0, doc, first) AS first")


@contextmanager
def _build_candidate_neighbourhoods(
    docs: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield all set sizes, the candidate shingle sets and their neighbourhood memberships.

    The last two are only valid inside the ``with`` block. Probes and signatures are never
    materialized, because they are as large as the texts and cheap to recompute.
    """
    texts = docs.select(document_key().alias("doc"), to_utf8_bytes().alias("text"))
    texts = texts.withColumn("key", F.col("doc.text_key"))
    with releasing_shuffles(docs.sparkSession), ExitStack() as stack:
        sizes_df = materialize(_compute_set_sizes(texts, similarity), "set-sizes")
        candidates_df = _filter_candidate_docs(
            sizes_df, _sample_probe_shingles(texts, similarity), similarity
        )
        candidates_df = stack.enter_context(staged(candidates_df))
        candidate_texts_df = (
            texts.join(
                broadcast_if_small(candidates_df),
                F.xxhash64("doc") == F.col("suspect"),
                "semi",
            )
            .select("key", "text")
            .dropDuplicates(["key"])
        )
        shingles_df = map_batches(
            candidate_texts_df,
            partial(_shingle_batches, similarity),
            "key long, shingles binary",
        )
        sets = stack.enter_context(staged(shingles_df))
        signatures_df = _compute_signatures(sets, similarity)
        with staged(_find_shared_buckets(signatures_df)) as buckets, staged(
            _meetings(signatures_df, buckets)
        ) as assignments_df:
            members_df = stack.enter_context(
                staged(_merge_buckets(assignments_df, similarity))
            )
        yield sizes_df, sets, members_df


def _compute_set_sizes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def count_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"].to_pylist(), similarity.width)
            yield pa.record_batch(
                {"doc": chunk["doc"], "key": chunk["key"], "size": sets.sizes}
            )

    return map_batches(
        texts, count_shingles, f"doc {dict(texts.dtypes)['doc']}, key long, size long"
    )


def _sample_probe_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sample the shingles of each set that fall within a fixed slice of the hash range."""
    sample_fraction = min(_PROBE_MARGIN * float(1 - similarity.threshold), 1)
    max_hash = np.uint64(max(int(sample_fraction * 2**64) - 1, 0))

    def sample_probes(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"].to_pylist(), similarity.width)
            probes = RaggedArray(sets.values & _PROBE_MASK, sets.bounds).where(
                sets.values <= max_hash
            )
            yield pa.record_batch({"key": chunk["key"], "probe": probes.to_arrow()})

    probes_df = map_batches(
        texts.select("key", "text"), sample_probes, "key long, probe array<long>"
    )
    return probes_df.withColumn("probe", F.explode("probe"))


def _filter_candidate_docs(
    sizes_df: DataFrame, probes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one document per set, pruning sets with too many unshared probes to have a match."""
    unshared_counts_df = (
        probes_df.groupBy("probe")
        .agg(F.min("key").alias("key"), F.max("key").alias("last"))
        .where("key = last")
        .groupBy("key")
        .agg(F.count("*").alias("unshared"))
    )
    return (
        sizes_df.where("size > 0")
        .groupBy("key")
        .agg(F.min("size").alias("size"), F.min(F.xxhash64("doc")).alias("suspect"))
        .join(unshared_counts_df, "key", "left")
        .where(f"100 * (size - coalesce(unshared, 0)) >= {similarity.percent} * size")
        .select("suspect")
    )


def _shingle_batches(similarity: SimilarityConfig, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        sets = shingle_sets(chunk["text"].to_pylist(), similarity.width)
        packed_sets = [shingles.tobytes() for shingles in sets.split()]
        yield pa.record_batch({"key": chunk["key"], "shingles": packed_sets})


def _compute_signatures(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def compute_batch_signatures(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "shingles"):
            shingles = unpack_sets(chunk["shingles"].to_pylist())
            result = partenum.compute_signatures(shingles, similarity.threshold)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(result.sets),
                    "weight": -(-shingles.sizes[result.sets] // _SHINGLES_PER_WEIGHT),
                    "band": result.bands,
                    "spare": result.spare,
                    "signature": result.signatures.to_arrow(),
                }
            )

    schema = "key long, weight long, band long, spare long, signature array<long>"
    return map_batches(sets, compute_batch_signatures, schema).withColumn(
        "signature", F.explode("signature")
    )


def _find_shared_buckets(signatures_df: DataFrame) -> DataFrame:
    """Return signatures shared by multiple sets, with the set count and smallest key (``leader``)."""
    return (
        signatures_df.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min("key").alias("leader"))
        .where("holders > 1")
    )


def _meetings(signatures_df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign each set to its buckets' leaders, skipping its ``spare`` most frequent signatures per band."""
    frequency_window = Window.partitionBy("key", "band").orderBy(
        F.desc("holders"), "leader"
    )
    return (
        signatures_df.join(buckets, "signature")
        .groupBy("key", "weight", "band", "spare", "holders", "leader")
        .count()
        .withColumn("passed", F.sum("count").over(frequency_window))
        .where("passed > spare")
        .select("key", "weight", "leader")
    )


def _merge_buckets(
    assignments_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge buckets into neighbourhoods by following each leader's smallest leader for two hops.

    All sets in a bucket follow the same path, so they stay together. Two hops are enough to collect
    a group of near-duplicates without chaining groups together across the corpus.
    """
    min_leaders_df = assignments_df.groupBy("key").agg(F.min("leader").alias("home"))
    two_hop_df = join_skewed(
        min_leaders_df, min_leaders_df.toDF("home", "further"), ["home"], "left"
    )
    two_hop_df = two_hop_df.selectExpr(
        "key AS leader", "coalesce(further, home) AS home"
    )
    members_df = (
        join_skewed(assignments_df, two_hop_df, ["leader"], "left")
        .select(F.coalesce("home", "leader").alias("home"), "key", "weight")
        .distinct()
    )
    aggregates = F.count("*").alias("members"), _count_tiles(
        F.col("weight"), similarity
    ).alias("tiles")
    return (
        with_group_totals(members_df, ["home"], *aggregates)
        .where("members > 1")
        .drop("members")
    )


def _find_components(
    members_df: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component of every set that has a link.

    Large neighbourhoods are hash-partitioned into tiles twice, with different salts, which connects
    most of a near-duplicate group at linear cost. Only sets left outside the largest component can
    have undiscovered links that affect the result. If they fit in one tile, they are compared with
    the whole neighbourhood; otherwise, only with the sets that pass the bitmap filter.
    """
    salted_df = members_df.withColumn(
        "deal", _explode_range(F.least("tiles", F.lit(2)))
    )
    tile = F.pmod(F.xxhash64("key", "deal"), "tiles")
    cells = salted_df.select(F.struct("home", "deal", tile).alias("cell"), "key")
    multi_tile_df = members_df.where("tiles > 1")
    components_df = connected_components(_check(cells, sets, similarity))
    if multi_tile_df.isEmpty():
        return components_df
    with staged(
        _mark_outsiders(
            _assign_component_labels(multi_tile_df, components_df), similarity
        )
    ) as flagged_df:
        extra_links_df = _check(
            crowds.assign_grid_cells(flagged_df.where("rows = 1")), sets, similarity
        )
        oversized_df = flagged_df.where("rows > 1")
        if not oversized_df.isEmpty():
            cells = crowds.assign_grid_cells(
                _split_large_neighbourhoods(oversized_df, sets, similarity)
            )
            extra_links_df = extra_links_df.union(_check(cells, sets, similarity))
        return connected_components(extra_links_df.union(components_df))


def _mark_outsiders(members_df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Set the ``asks`` flag on members outside their neighbourhood's largest component.

    ``rows`` is the number of tiles needed to hold a neighbourhood's flagged members.
    """
    component_weights_df = members_df.groupBy("home", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components_df = component_weights_df.groupBy("home").agg(
        F.expr("max(struct(weight, component)).component AS core"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {similarity.tile_sets}) AS rows"),
        _count_tiles(F.col("weight"), similarity).alias("tiles"),
    )
    joined_df = join_skewed(
        members_df.select("home", "key", "weight", "component"),
        largest_components_df,
        ["home"],
    )
    return joined_df.withColumn("asks", F.col("component") != F.col("core"))


def _split_large_neighbourhoods(
    flagged_df: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Regroup members that may still gain a link into smaller neighbourhoods and flag them again."""
    neighbourhoods_df = crowds.split(
        flagged_df, sets, similarity.threshold, similarity.tile_sets * _WORDS_PER_SET
    )
    members_df = (
        flagged_df.select("key", "weight", "component")
        .distinct()
        .join(neighbourhoods_df, "key")
    )
    return materialize(_mark_outsiders(members_df, similarity), "neighbourhoods")


def _count_tiles(weight: Column, similarity: SimilarityConfig) -> Column:
    return F.ceil(F.sum(weight) / similarity.tile_sets)


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _assign_component_labels(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    labelled_df = join_skewed(rows, components_df, ["key"], "left")
    return labelled_df.withColumn("component", F.coalesce("component", "key"))


def _check(
    cells: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Compare the sets in each cell and return all links, or just enough to preserve connectivity."""
    column_names = list(_LINKS if every_link else _LINKS[:2])

    def verify_cells(batches: Batches) -> Batches:
        link_buffer, buffered_count = [], 0
        for _, rows in groupby(iter_rows(batches), itemgetter("cell")):
            shingles_by_key = {row["key"]: row["shingles"] for row in rows}
            link_buffer.append(
                _find_links(shingles_by_key, similarity.percent, every_link)
            )
            buffered_count += link_buffer[-1].shape[1] + 1
            if buffered_count >= _LINKS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(link_buffer)), column_names)
                link_buffer, buffered_count = [], 0
        if link_buffer:
            yield pa.record_batch(list(np.hstack(link_buffer)), column_names)

    cell_sets_df = cells.select("cell", "key").join(sets, "key")
    partitioned_df = cell_sets_df.repartition("cell").sortWithinPartitions(
        "cell", "key"
    )
    return map_batches(
        partitioned_df,
        verify_cells,
        ", ".join(f"`{name}` long" for name in column_names),
    )


def _find_links(
    shingles_by_key: dict[int, bytes], percent: int, every_link: bool
) -> np.ndarray:
    keys = np.array(list(shingles_by_key))
    sets = unpack_sets(list(shingles_by_key.values()))
    intersection_sizes = _compute_intersection_sizes(sets)
    union_sizes = sets.sizes[:, None] + sets.sizes - intersection_sizes
    left, right = np.nonzero(
        np.triu(100 * intersection_sizes >= percent * union_sizes, 1)
    )
    if every_link:
        return np.stack(
            [
                keys[left],
                keys[right],
                intersection_sizes[left, right],
                union_sizes[left, right],
            ]
        )
    roots = keys[find_component_roots(left, right, len(keys))]
    return np.stack([keys, roots])[:, keys != roots]


def _compute_intersection_sizes(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary matrices of the shared shingles."""
    order = np.argsort(sets.values)
    is_repeat = np.diff(sets.values[order]) == 0
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    rows = sets.owners[order[equals_prev | equals_next]]
    columns = np.cumsum(~equals_prev[equals_prev | equals_next])
    num_sets = len(sets.sizes)
    block_width = max(_DENSE_ENTRIES // num_sets, 1)
    intersection_sizes = np.zeros((num_sets, num_sets), np.int64)
    for block in np.split(
        np.arange(len(rows)), np.flatnonzero(np.diff(columns // block_width)) + 1
    ):
        block_columns = columns[block] % block_width
        dense = np.zeros((num_sets, block_columns.max(initial=0) + 1), np.float32)
        dense[rows[block], block_columns] = 1
        intersection_sizes += (dense @ dense.T).astype(np.int64)
    return intersection_sizes
