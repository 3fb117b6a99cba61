"""Exact top-k search by inner product.

The top level of the M-tree is distributed across the cluster: candidates are partitioned into
*regions* around sampled pivots, each with a covering radius. A query first searches the region with
the highest-scoring pivot, then only those whose upper bound reaches its current k-th best score.

Each region is hash-partitioned into shards of bounded size, so that duplicate vectors do not cause
skew, and its queries into blocks. A task builds the M-tree of one shard and searches it for one
block. Only ``k`` hits per query and shard are shuffled, and only the pivots are sent to every task.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.llm.batches import (
    Batches,
    RaggedArray,
    add_package_to_worker_path,
    map_batches,
)
from cardtide.llm.mtree import NO_SCORE, PAGE_SIZE, DISTANCE_TOLERANCE, MTree
from cardtide.scratch import materialize

SHARD_ROWS = 16_384
BLOCK_ROWS = 16_384

_REGIONS_PER_SHARD = 8
_MAX_REGIONS = 4096
_ROWS_AT_ONCE = 1024
_HITS = pa.schema(
    [(name, pa.int64()) for name in ("number", "query_id", "vec_id", "score")]
)
_VECTORS = "vec_id long, vector array<long>, number long"


class Regions(NamedTuple):
    """The pivot, covering radius and candidate count of each region."""

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pivot's score and an upper bound on candidate scores, per query and region."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        padded_radii = self.radii + DISTANCE_TOLERANCE * (
            self.radii + np.linalg.norm(self.pivots, axis=1)
        )
        scores = np.where(
            self.sizes > 0, _inner_products(queries, self.pivots), -np.inf
        )
        return scores, scores + norms * padded_radii


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id, and vectors that are null or contain a null or non-finite component.
    A finite component that overflows a long after scaling raises an error.
    """
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    scaled = f"double(x) * {scale}"
    quantized = f"""if({scaled} >= -pow(2, 63) AND {scaled} < pow(2, 63), floor({scaled}),
        raise_error(concat('a component of vector ', vec_id, ' does not fit a long')))"""
    valid_df = embeddings.where(f"vec_id IS NOT NULL AND {is_finite}")
    return valid_df.selectExpr(
        "bigint(vec_id)", f"transform(embedding, x -> {quantized}) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, as query_id, rank, vec_id and score.

    Both inputs must have the schema that :func:`quantize` returns. Ties go to the smaller
    ``vec_id``, and candidates with the query's own id are excluded. Shorter vectors are zero-padded.
    Inputs are not deduplicated: each duplicate candidate row takes its own rank, and each duplicate
    query row gets its own ranking. A score that overflows a long raises an error. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries = materialize(_with_row_id(queries), "queries")
    placed, regions = _assign_regions(
        materialize(_with_row_id(candidates), "vectors"), shard_rows
    )

    def search(visits: DataFrame) -> DataFrame:
        return _search(
            visits, placed, -(-regions.sizes // shard_rows), block_rows, k, page_size
        )

    initial_queries = queries.withColumn("floor", F.lit(None).cast("long"))
    if len(regions.sizes) == 1:
        return _keep_top_k(
            search(initial_queries.withColumn("region", F.lit(0))), k
        ).drop("number")
    initial_hits = materialize(
        _keep_top_k(search(_route_queries(initial_queries, regions, to_best=True)), k),
        "hits",
    )
    min_scores = initial_hits.where(F.col("rank") == k).selectExpr(
        "number", "score AS floor"
    )
    remaining_hits = search(
        _route_queries(
            queries.join(min_scores, "number", "left"), regions, to_best=False
        )
    )
    return _keep_top_k(remaining_hits.unionByName(initial_hits.drop("rank")), k).drop(
        "number"
    )


def _with_row_id(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        "vec_id", "vector", F.monotonically_increasing_id().alias("number")
    )


def _assign_regions(
    candidates: DataFrame, shard_rows: int
) -> tuple[DataFrame, Regions]:
    """Assign each candidate to the ``region`` of its nearest pivot.

    If all candidates fit in one shard, they share a single unbounded region.
    """
    count = candidates.count()
    if count <= shard_rows:
        single_region = Regions(
            np.zeros((1, 0)), np.full(1, np.inf), np.full(1, max(count, 1))
        )
        return candidates.withColumn("region", F.lit(0)), single_region
    n_pivots = min(_REGIONS_PER_SHARD * math.ceil(count / shard_rows), _MAX_REGIONS)
    sample = candidates.orderBy(F.xxhash64("vec_id", "number")).limit(n_pivots)
    pivots = _to_matrix(sample.toArrow()["vector"]).astype(float)
    pivot_sq_norms = np.square(pivots).sum(axis=1)

    def assign_nearest_pivot(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            points = _to_matrix(batch["vector"]).astype(float)
            sq_distances = (
                np.square(points).sum(axis=1)[:, None]
                + pivot_sq_norms
                - 2 * _inner_products(points, pivots)
            )
            batch = batch.append_column(
                "region", pa.array(sq_distances.argmin(axis=1), pa.int32())
            )
            yield batch.append_column(
                "distance", pa.array(np.sqrt(sq_distances.min(axis=1).clip(0)))
            )

    placed = map_batches(
        candidates, assign_nearest_pivot, f"{_VECTORS}, region int, distance double"
    )
    placed = materialize(placed, "candidates")
    radii = np.zeros(len(pivots))
    sizes = np.zeros(len(pivots), int)
    for region, *stats in (
        placed.groupBy("region").agg(F.max("distance"), F.count("*")).collect()
    ):
        radii[region], sizes[region] = stats
    return placed, Regions(pivots, radii, sizes)


def _route_queries(queries: DataFrame, regions: Regions, to_best: bool) -> DataFrame:
    """Return one row per query and ``region`` to search.

    With ``to_best``, a query is routed to the region with the highest-scoring pivot. Otherwise it
    is routed to every other region whose upper bound reaches its minimum score, ``floor``.
    """

    def route(batches: Batches) -> Batches:
        for batch in _slice_batches(batches):
            scores, upper_bounds = regions.bounds(
                _to_matrix(batch["vector"]).astype(float)
            )
            region_mask = (
                np.arange(len(regions.sizes)) == scores.argmax(axis=1)[:, None]
            )
            if not to_best:
                min_scores = batch["floor"].fill_null(NO_SCORE).to_numpy()
                region_mask = ~region_mask & (upper_bounds >= min_scores[:, None])
            region_ids = RaggedArray.of_sizes(
                np.nonzero(region_mask)[1].astype(np.int32), region_mask.sum(axis=1)
            )
            yield batch.append_column("to", region_ids.to_arrow())

    query_vectors = queries.select("vec_id", "vector", "number", "floor")
    routed = map_batches(query_vectors, route, f"{_VECTORS}, floor long, to array<int>")
    routed = materialize(routed, "routes")
    return routed.withColumn("region", F.explode("to")).drop("to")


def _search(
    visits: DataFrame,
    placed: DataFrame,
    shards: np.ndarray,
    block_rows: int,
    k: int,
    page_size: int,
) -> DataFrame:
    """Return the top ``k`` hits of each routed query in each shard of its region.

    ``visits`` holds the routed queries, ``placed`` the candidates with their regions, and
    ``shards`` the number of shards per region.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [_HITS.empty_table()]
        if block.num_rows and shard.num_rows:
            shard_vectors = _to_matrix(shard["vector"])
            tree = MTree(shard["vec_id"].to_numpy(), shard_vectors, page_size)
            for batch in _slice_batches(block.combine_chunks().to_batches()):
                row_ids = batch["number"].to_numpy()
                query_ids = batch["vec_id"].to_numpy()
                min_scores = batch["floor"].fill_null(NO_SCORE).to_numpy()
                hits = tree.search(
                    query_ids,
                    _to_matrix(batch["vector"], shard_vectors.shape[1]),
                    k,
                    min_scores,
                )
                columns = [
                    row_ids[hits.queries],
                    query_ids[hits.queries],
                    hits.ids,
                    hits.scores,
                ]
                results.append(pa.table(columns, schema=_HITS))
        return pa.concat_tables(results)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        count_exprs = {
            name: f"array({', '.join(map(str, bucket_counts[name]))})[region]"
            for name in bucket_counts
        }
        return df.where(f"{count_exprs[replica_col]} > 0").selectExpr(
            "*",
            f"int(pmod(xxhash64(number), {count_exprs[salt_col]})) AS {salt_col}",
            f"explode(sequence(0, {count_exprs[replica_col]} - 1)) AS {replica_col}",
        )

    bucket_counts = {"shard": shards, "block": np.zeros_like(shards)}
    for region, n_queries in visits.groupBy("region").count().collect():
        bucket_counts["block"][region] = math.ceil(n_queries / block_rows)
    add_package_to_worker_path(visits.sparkSession)
    query_groups = salt_and_replicate(visits, "block", "shard").groupBy(
        "region", "block", "shard"
    )
    candidate_groups = salt_and_replicate(placed, "shard", "block").groupBy(
        "region", "block", "shard"
    )
    schema = ", ".join(f"{name} long" for name in _HITS.names)
    return query_groups.cogroup(candidate_groups).applyInArrow(search_shard, schema)


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("number", "query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    width = min(left.shape[1], right.shape[1])
    return left[:, :width] @ right[:, :width].T


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding or truncating each row to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
