"""Find possible duplicates in daily time series without shuffling the remaining rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.skew import BROADCAST_ROWS, repartition_by_row_count
from cardtide.scratch import materialize


def split_possible_duplicates(
    df: DataFrame, key: str, date_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``key`` and ``date_col``, and known unique rows.

    Each key's dates are recorded in one bitmask per 64-day bucket, so a bucket has duplicates if it
    has more rows than set bits. The first result is repartitioned by key and date into partitions
    of bounded size that can be deduplicated independently. It contains all rows if there are too
    many buckets with duplicates to broadcast.
    """
    bucket = F.xxhash64(key, F.shiftright(F.unix_date(date_col), 6))
    distinct_days_sql = f"coalesce(bit_count(bit_or(shiftleft(1L, unix_date({date_col}) & 63))), 0) AS ticks"
    bucket_counts = df.groupBy(bucket.alias("stretch")).agg(
        F.count("*").alias("size"), F.expr(distinct_days_sql)
    )
    duplicate_buckets = materialize(bucket_counts.where("size > ticks"), "repeats")
    num_buckets, row_count = duplicate_buckets.selectExpr(
        "count(*)", "coalesce(sum(size), 0)"
    ).first()
    if num_buckets > BROADCAST_ROWS:
        return repartition_by_row_count(df, df.count(), key, date_col), df.limit(0)
    bucket_ids = F.broadcast(duplicate_buckets.select("stretch"))
    join_condition = bucket == F.col("stretch")
    candidates = repartition_by_row_count(
        df.join(bucket_ids, join_condition, "semi"), row_count, key, date_col
    )
    return candidates, df.join(bucket_ids, join_condition, "anti")
