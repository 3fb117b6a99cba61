"""Connected components over long keys, using per-partition union-find and graph contraction.

Each task runs union-find on a bounded subset of the edges, and every node is assigned the root with
the smallest hash that any task found for it. Edges between different roots form the smaller graph
for the next iteration.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.llm.batches import Batches, map_batches
from cardtide.llm.words import hash_with_tags
from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize, staged

LINKS_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = LINKS_PER_TASK, seed: int = 0
) -> DataFrame:
    """Label each ``key`` in a ``left``/``right`` edge list with its ``component``'s root key."""
    with staged(edges_df.select("left", "right")) as graph_df:
        num_partitions = max(math.ceil(graph_df.count() / links_per_task), 1)
        local_roots_df = map_batches(
            graph_df.repartition(num_partitions),
            partial(_find_partition_roots, seed),
            "key long, root long, bid long",
        )
        if num_partitions == 1:
            return materialize(
                local_roots_df.selectExpr("key", "root AS component"), "roots"
            )
        roots_df = local_roots_df.groupBy("key").agg(
            F.min_by("root", "bid").alias("component")
        )
        roots_df = materialize(roots_df, "roots")
        for endpoint in graph_df.columns:
            graph_df = join_skewed(
                graph_df, roots_df.toDF(endpoint, "root"), [endpoint]
            )
            graph_df = graph_df.withColumn(endpoint, F.col("root")).drop("root")
        contracted_df = graph_df.where(F.col("left") != F.col("right")).distinct()
        contracted_roots_df = connected_components(
            contracted_df, links_per_task, seed + 1
        )
    resolved_df = join_skewed(
        roots_df, contracted_roots_df.toDF("component", "later"), ["component"], "left"
    )
    return materialize(
        resolved_df.selectExpr("key", "coalesce(later, component) AS component"),
        "roots",
    )


def find_component_roots(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _find_partition_roots(seed: int, batches: Batches) -> Batches:
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        keys = np.concatenate(edge_arrays, axis=1).ravel()
        hashes = hash_with_tags(keys.view(np.uint64), np.array([seed])).view(np.int64)
        unique_hashes, first_indices, node_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = find_component_roots(*node_ids.reshape(2, -1), len(unique_hashes))
        yield pa.record_batch(
            {
                "key": keys[first_indices],
                "root": keys[first_indices][roots],
                "bid": unique_hashes[roots],
            }
        )
