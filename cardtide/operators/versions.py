"""Build each key's version history from a write log (a type 2 slowly changing dimension)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.scratch import materialize


def build_version_history(
    writes: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive writes with unchanged ``tracked_cols``.

    The result has a 1-based ``version``, the tracked columns, ``valid_from`` and ``valid_to``
    (values of the first ``order_by`` column) and the number of ``writes``.

    A hot key may account for a third of the log, so no window spans all of a key's writes. The log
    is range-partitioned evenly, runs are detected within each partition, and one summary row per
    key and partition is enough to merge runs across partition boundaries.
    """
    runs = materialize(
        _find_unchanged_runs(writes, key, order_by, tracked_cols, num_partitions),
        "stretches",
    )

    key_window = Window.partitionBy(key).orderBy("slice")
    continues_run = (
        F.col("opening").eqNullSafe(F.lag("closing").over(key_window)).cast("int")
    )
    last_version = F.sum(F.col("stretches") - continues_run).over(key_window)
    version_offsets = (
        runs.groupBy(key, "slice")
        .agg(
            F.count("*").alias("stretches"),
            F.min_by("content", "stretch").alias("opening"),
            F.max_by("content", "stretch").alias("closing"),
        )
        .select(key, "slice", (last_version - F.col("stretches")).alias("offset"))
    )

    # Each run emits one row for its own version and one that sets the previous version's valid_to.
    version_rows_sql = """inline(array(
        struct(offset + stretch AS version, content, since, writes),
        struct(offset + stretch - 1 AS version, NULL AS content, since, 0L AS writes)))"""
    return (
        runs.join(version_offsets, [key, "slice"])
        .selectExpr(key, version_rows_sql)
        .groupBy(key, "version")
        .agg(
            F.any_value("content", ignoreNulls=True).alias("content"),
            F.expr("min(since) FILTER (WHERE writes > 0) AS valid_from"),
            F.expr("min(since) FILTER (WHERE writes = 0) AS valid_to"),
            F.sum("writes").alias("writes"),
        )
        .where("version > 0")
        .select(key, "version", "content.*", "valid_from", "valid_to", "writes")
    )


def _find_unchanged_runs(
    writes: DataFrame,
    key: str,
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    num_partitions: int | None,
) -> DataFrame:
    write_log = writes.select(key, *order_by, F.struct(*tracked_cols).alias("content"))
    repartition_args = (
        [num_partitions, key, *order_by] if num_partitions else [key, *order_by]
    )
    partition_window = Window.partitionBy(key, "slice").orderBy(*order_by)
    is_changed = ~F.col("content").eqNullSafe(F.lag("content").over(partition_window))
    return (
        write_log.repartitionByRange(*repartition_args)
        .withColumn("slice", F.spark_partition_id())
        .withColumn("stretch", F.count_if(is_changed).over(partition_window))
        .groupBy(key, "slice", "stretch", "content")
        .agg(F.min(order_by[0]).alias("since"), F.count("*").alias("writes"))
    )
