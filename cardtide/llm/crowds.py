"""Split large buckets of similar shingle sets into small groups of candidate matches.

Documents generated from one template share signatures even though few of them match. Two sets match
only if their symmetric difference is at most a fixed fraction of their combined size, so each set
contributes a budget of differences. A *private* shingle, found in no other set in the bucket, uses
one unit of that budget in every comparison. The remaining budget is the set's *slack*.

The other shingles are XORed into a short bitmap (Sandes et al., 2020). The Hamming distance between
two bitmaps is a lower bound on the symmetric difference of their sets, so a pair can be pruned if
that distance exceeds its combined slack. Only bitmaps are compared across the bucket, and the
filter has no false negatives.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    iter_chunks,
    map_batches,
    iter_rows,
)
from cardtide.llm.components import connected_components, find_component_roots
from cardtide.llm.words import unpack_sets
from cardtide.operators.skew import with_group_totals
from cardtide.scratch import staged

_WORD_BITS = 64
_MIN_BITMAP_WORDS = 4
# Bitmap bits per unit of slack; enough that differences rarely collide and cancel out.
_BITS_PER_SLACK = 24
_WORDS_PER_CHUNK = 2**19


class BitmapSketches(NamedTuple):
    """Each set's bitmap of 64-bit words, its slack, and its currently known component."""

    bitmaps: np.ndarray
    slacks: np.ndarray
    components: np.ndarray


def split(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction, tile_words: int
) -> DataFrame:
    """Assign a new bucket (``home``) to each ``key`` that may match a set in another ``component``.

    A pair is considered if it currently shares a bucket and at least one side is a probe (``asks``).
    Any such pair that meets the threshold shares a new bucket. Each task holds two tiles of about
    ``tile_words`` bitmap words.
    """
    with staged(_with_slack(members_df, sets_df, threshold)) as slack_df:
        with staged(_build_sketches(slack_df, sets_df)) as sketches_df:
            cells_df = (
                _build_cells(sketches_df, tile_words)
                .repartition("cell")
                .sortWithinPartitions("cell")
            )
            groups_df = connected_components(
                map_batches(cells_df, _screen_candidate_pairs, "left long, right long")
            )
    return groups_df.selectExpr("key", "component AS home")


def assign_grid_cells(members_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Replicate members to grid cells that cross each bucket's probe ``rows`` with its ``tiles``."""

    def assign_cells(
        df: DataFrame, row_expr: str, column_expr: str, in_row: bool
    ) -> DataFrame:
        df = df.selectExpr(
            "home",
            f"{row_expr} AS row",
            f"{column_expr} AS column",
            "key",
            *passthrough_cols,
        )
        cell = F.struct("home", "row", "column").alias("cell")
        return df.select(cell, F.lit(in_row).alias("in_row"), "key", *passthrough_cols)

    hash_index = "pmod(xxhash64(key), {})".format
    all_indices = "explode(sequence(0, {} - 1))".format
    probe_df = assign_cells(
        members_df.where("asks"), hash_index("rows"), all_indices("tiles"), True
    )
    return probe_df.union(
        assign_cells(
            members_df.where("rows > 0"),
            all_indices("rows"),
            hash_index("tiles"),
            False,
        )
    )


def build_parity_bitmaps(sets: RaggedArray, word_counts: np.ndarray) -> RaggedArray:
    """Build a bitmap per set, sized by ``word_counts``, by toggling one bit for each element."""
    bitmaps = RaggedArray.of_sizes(np.zeros(word_counts.sum(), np.uint64), word_counts)
    set_indices = sets.owners
    word_hashes, bit_offsets = np.divmod(sets.values, np.uint64(_WORD_BITS))
    word_indices = (
        bitmaps.bounds[set_indices]
        + word_hashes.astype(np.int64) % word_counts[set_indices]
    )
    np.bitwise_xor.at(bitmaps.values, word_indices, np.uint64(1) << bit_offsets)
    return bitmaps


def find_candidate_groups(
    sketches: BitmapSketches, probe_indices: np.ndarray, target_indices: np.ndarray
) -> np.ndarray:
    """Label each sketch with the smallest index reachable through candidate probe-target pairs.

    Bitmaps XOR-folded into one word still give a lower bound on distance, which prunes most pairs.
    """
    bitmaps, slacks, components = sketches
    folded = np.bitwise_xor.reduce(bitmaps, axis=1)
    groups = np.arange(len(bitmaps))
    target_folded = folded[target_indices]
    target_slacks = slacks[target_indices]
    chunk_size = max(
        _WORDS_PER_CHUNK // (len(target_indices) * bitmaps.shape[1] + 1), 1
    )
    for start in range(0, len(probe_indices), chunk_size):
        probe_chunk = probe_indices[start : start + chunk_size]
        required_slack = (
            np.bitwise_count(folded[probe_chunk, None] ^ target_folded) - target_slacks
        )
        rows, columns = np.divmod(
            np.flatnonzero(required_slack <= slacks[probe_chunk, None]),
            len(target_indices),
        )
        pairs = np.stack([probe_chunk[rows], target_indices[columns]])
        pairs = pairs[
            :, np.not_equal(*components[pairs]) & np.not_equal(*groups[pairs])
        ]
        distances = np.bitwise_count(np.bitwise_xor(*bitmaps[pairs])).sum(
            axis=1, dtype=np.int64
        )
        pairs = pairs[:, distances <= slacks[pairs].sum(axis=0)]
        if pairs.size:
            groups = find_component_roots(*groups[pairs], len(groups))[groups]
    return groups


def _with_slack(
    members_df: DataFrame, sets_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add ``private`` shingles and ``slack``. Template shingles are pre-aggregated per task."""

    def unpack_shingles(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "shingles"):
            shingle_lists = unpack_sets(chunk["shingles"].to_pylist()).to_arrow()
            yield pa.record_batch(
                {"home": chunk["home"], "key": chunk["key"], "shingle": shingle_lists}
            )

    member_sets_df = members_df.join(sets_df, "key")
    private_df = (
        map_batches(
            member_sets_df, unpack_shingles, "home long, key long, shingle array<long>"
        )
        .withColumn("shingle", F.explode("shingle"))
        .groupBy("home", "shingle")
        .agg(F.min("key").alias("key"), F.count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("home", "key")
        .agg(F.collect_list("shingle").alias("private"))
    )
    numerator, denominator = ((1 - threshold) / (1 + threshold)).as_integer_ratio()
    diff_budget = f"((length(shingles) div 8) * {numerator} + {denominator - 1}) div {denominator}"
    return (
        member_sets_df.join(private_df, ["home", "key"], "left")
        .withColumn("private", F.expr("coalesce(private, array())"))
        .withColumn("slack", F.expr(f"int({diff_budget} - size(private))"))
        .select("home", "key", "component", "asks", "private", "slack")
    )


def _build_sketches(slack_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Build each member's ``bitmap``, sized according to the mean slack of its bucket."""
    passthrough_cols = ["home", "key", "component", "asks", "slack"]

    def sketch_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches, "shingles"):
            word_counts = chunk["words"].to_numpy()
            private_lists = chunk["private"]
            values = private_lists.flatten().to_numpy()
            sizes = private_lists.value_lengths().to_numpy()
            bitmaps = build_parity_bitmaps(
                unpack_sets(chunk["shingles"].to_pylist()), word_counts
            )
            private_bitmaps = build_parity_bitmaps(
                RaggedArray.of_sizes(values.view(np.uint64), sizes), word_counts
            )
            shared_bitmaps = RaggedArray(
                bitmaps.values ^ private_bitmaps.values, bitmaps.bounds
            )
            packed_bitmaps = pa.array(
                [bitmap.tobytes() for bitmap in shared_bitmaps.split()]
            )
            yield chunk.select(passthrough_cols).append_column("bitmap", packed_bitmaps)

    required_words = f"ceil(avg(greatest(slack, 0)) * {_BITS_PER_SLACK} / {_WORD_BITS})"
    num_words = F.expr(f"greatest({required_words}, {_MIN_BITMAP_WORDS})").alias(
        "words"
    )
    sized_df = with_group_totals(slack_df, ["home"], num_words).join(sets_df, "key")
    schema = (
        "home long, key long, component long, asks boolean, slack int, bitmap binary"
    )
    return map_batches(sized_df, sketch_batches, schema)


def _build_cells(sketches_df: DataFrame, tile_words: int) -> DataFrame:
    num_rows = F.expr(
        f"ceil(sum(if(asks, length(bitmap), 0)) / {8 * tile_words}) AS rows"
    )
    num_tiles = F.expr(f"ceil(sum(length(bitmap)) / {8 * tile_words}) AS tiles")
    tiled_df = with_group_totals(sketches_df, ["home"], num_rows, num_tiles)
    return assign_grid_cells(tiled_df, "component", "slack", "bitmap")


def _screen_candidate_pairs(batches: Batches) -> Batches:
    """Yield, for each cell, the minimal set of edges that connects its candidate matches."""
    get_fields = itemgetter("key", "in_row", "bitmap", "slack", "component")
    for _, rows in groupby(iter_rows(batches, 1024), itemgetter("cell")):
        keys, in_row, bitmaps, slacks, components = zip(*map(get_fields, rows))
        keys, in_row = np.array(keys), np.array(in_row)
        bitmaps = np.frombuffer(b"".join(bitmaps), np.uint64).reshape(len(keys), -1)
        sketches = BitmapSketches(
            bitmaps, np.array(slacks, np.int32), np.array(components)
        )
        roots = keys[
            find_candidate_groups(
                sketches, np.flatnonzero(in_row), np.flatnonzero(~in_row)
            )
        ]
        yield pa.record_batch(
            {"left": keys[keys != roots], "right": roots[keys != roots]}
        )
