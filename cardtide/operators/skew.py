"""Data skew handling: joins and exact medians for hot keys, and repartitioning of dense input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide import files

# Groups up to this size use Spark's median directly, which holds a group's values in memory.
SMALL_GROUP_ROWS = 100_000

# Narrow tables (a few numeric columns) are broadcast up to this many rows, and shuffled above it.
BROADCAST_ROWS = 1_000_000

# Target number of rows per sort or aggregation task.
TASK_ROWS = 250_000

_SKETCH_ACCURACY = 10_000
_MEDIAN_QUANTILE_BOUNDS = (0.5 - 2 / _SKETCH_ACCURACY, 0.5 + 2 / _SKETCH_ACCURACY)

# Below the target size per core, a scan has too few row groups to keep all cores busy. Below the
# minimum size, a task is not worth its scheduling overhead.
_TARGET_TASK_BYTES = 16 * 2**20
_MIN_TASK_BYTES = 64 * 2**10


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition input from a few small files across all cores. Larger input is left unchanged.

    Useful before work with a high cost per byte: JSON bodies compress tenfold, so a few megabytes
    take seconds to parse.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = files.get_scan_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if (
        size_bytes < num_cores * _TARGET_TASK_BYTES
        and 0 < len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions, key)
    return df


def repartition_micro_batch(batch_df: DataFrame, key: str) -> DataFrame:
    """Repartition a streaming micro-batch across all cores, unless it is very small.

    A micro-batch consists of whichever files have arrived, often a few of uneven size, so the task
    parsing the largest would otherwise be a straggler that stalls the stream.
    """
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_cores, files.get_scan_size_bytes(batch_df) // _MIN_TASK_BYTES
    )
    return batch_df.repartition(num_partitions, key) if num_partitions > 1 else batch_df


def num_partitions_for(row_count: int) -> int:
    """Return the number of partitions needed for ``row_count`` rows."""
    return max(-(-row_count // TASK_ROWS), 1)


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated row count."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, num_partitions_for(row_count)), *keys)


def repartition_by_group_number(
    df: DataFrame, row_count: int, group_id_col: str
) -> DataFrame:
    """Like :func:`repartition_by_row_count`, but assign a few large groups round-robin by id.

    Hash partitioning would give some partitions several groups and leave others empty.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionById(
        max(num_cores, num_partitions_for(row_count)), group_id_col
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow scratch table, and add a broadcast hint only if it is small enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_skewed(
    many: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` so adaptive query execution (AQE) can split a hot key of ``many``.

    Spark broadcasts a side it estimates to be small, and otherwise splits skewed partitions. But it
    splits only if both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. An aggregation on the same keys, before or after, silently disables that.
    Adding the keys' hash as a join key forces dedicated shuffles and gives a cheap sort prefix.
    """
    key_hash = F.xxhash64(*keys)
    joined = many.withColumn("key_hash", key_hash).join(
        lookup.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined.drop("key_hash")


def join_dense(many: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner :func:`join_skewed` for highly compressible rows, whose byte size is misleading.

    AQE would give one task millions of such rows and fail to detect a hot key. Instead, a narrow
    ``lookup`` with one row per key is broadcast based on its row count. If it is too large, only
    the hot keys (fewer than the number of tasks) are broadcast, and the remaining rows are
    shuffle-joined in partitions of bounded size.
    """
    if many.isStreaming:
        return join_skewed(many, lookup, keys)
    if (lookup_count := lookup.count()) <= BROADCAST_ROWS:
        return join_skewed(many, F.broadcast(lookup), keys)
    key_hash = F.xxhash64(*keys)
    key_counts = many.groupBy(key_hash.alias("key_hash")).agg(
        F.count("*").alias("size")
    )
    hot_hashes, cold_row_count = key_counts.selectExpr(
        f"collect_list(key_hash) FILTER (WHERE size > {TASK_ROWS})",
        f"coalesce(sum(size) FILTER (WHERE size <= {TASK_ROWS}), 0)",
    ).first()
    is_hot = key_hash.isin(hot_hashes)
    hot_joined = join_skewed(
        many.where(is_hot), F.broadcast(lookup.where(is_hot)), keys
    )
    left, right = (
        repartition_by_row_count(
            side.where(~is_hot), cold_row_count + lookup_count, *keys
        )
        for side in (many, lookup)
    )
    return hot_joined.unionByName(left.join(right, list(keys)))


def with_group_totals(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """Add group-level aggregates to every row; rows with a null key get nulls.

    Uses map-side partial aggregation, whereas a window would send each group through one task.
    """
    return join_skewed(df, df.groupBy(*keys).agg(*aggs), keys, "left")


def aggregate_with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *other_aggs: Column,
    small_group: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Group by ``keys`` and compute the exact ``median`` of ``value_col`` plus ``other_aggs``.

    Spark's median collects a group's distinct values in one task. For large groups, a quantile
    sketch with a guaranteed rank error first finds lower and upper bounds for the median. Clipping
    values to those bounds preserves the median and reduces the number of distinct values to under
    a thousandth of the group's row count.
    """
    df = df.withColumns(
        {"group": F.struct(*keys), "sample": F.col(value_col).cast("double")}
    )
    bounds = F.percentile_approx(
        "sample", list(_MEDIAN_QUANTILE_BOUNDS), _SKETCH_ACCURACY
    )
    group_bounds = (
        df.groupBy("group")
        .agg(F.count("sample").alias("samples"), bounds.alias("bracket"))
        .where(F.col("samples") > small_group)
        .selectExpr("group", "bracket[0] AS low", "bracket[1] AS high")
    )
    clipped = F.expr("if(sample < low, low, if(sample > high, high, sample))")
    return (
        join_skewed(df, group_bounds, ["group"], "left")
        .groupBy(*keys)
        .agg(F.median(clipped).alias("median"), *other_aggs)
    )
