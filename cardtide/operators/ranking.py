"""Top-N, deduplication and ranking without sorting a whole group or table in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions import ColumnOrName
from cardtide.operators.skew import join_skewed


def top_n(df: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top ``n`` rows with a leading ``rank``. Each task emits only its local top N."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank"), "*")


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the first row per key. Spark reduces each key to one row before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where("place = 1").drop("place")


def latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return the most recently fetched row per key, breaking ties by highest ``ingest_seq``."""
    return first_per_key(df, keys, F.desc("fetched_at"), F.desc("ingest_seq"))


def rank_by_count(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Add ``rank``: one more than the number of rows in the group with a greater ``count_col``.

    The window runs over distinct counts only, which are few: k distinct non-negative integers sum
    to at least k(k-1)/2, so a total of one trillion allows at most 1.5 million of them.
    """
    window = Window.partitionBy(group_col).orderBy(F.desc(count_col))
    ranks = (
        df.groupBy(group_col, count_col)
        .agg(F.count("*").alias("tied"))
        .select(
            group_col,
            count_col,
            (F.sum("tied").over(window) - F.col("tied") + 1).alias("rank"),
        )
    )
    return join_skewed(df, ranks, [group_col, count_col])
