"""Pair each document with the next one by id, without using an unpartitioned window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANGES_PER_PARTITION = 16
_MAX_ID = 2**63 - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """Return each document with the ``next_text`` in id order, wrapping from last to first.

    Null texts become empty strings. Null ids sort last, and ties are broken by text. The table is
    range-partitioned using a bounded sample of ids. The first document of each range is also
    replicated to the end of the previous range (``guest = 1``), so the texts are shuffled only once
    and no window spans the whole table.
    """
    sort_key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID)).alias("place")
    df = docs.select("doc_id", sort_key, F.coalesce("text", F.lit("")).alias("text"))
    range_starts = _sample_range_starts(df.select("place"))
    boundaries = F.split(F.lit(",".join(map(str, range_starts))), ",").cast(
        "array<long>"
    )
    df = df.withColumn(
        "home", _binary_search_floor(boundaries, len(range_starts), F.col("place"))
    )
    is_range_start = F.get(boundaries, F.col("home")) == F.col("place")
    df = df.withColumn(
        "guest", F.explode(F.sequence(F.lit(0), is_range_start.cast("int")))
    )
    df = df.withColumn(
        "range", F.pmod(F.col("home") - F.col("guest"), F.lit(len(range_starts)))
    )
    range_window = Window.partitionBy("range").orderBy("guest", "place", "text")
    return (
        df.withColumn("next_text", F.lead("text").over(range_window))
        .where("guest = 0")
        .select("doc_id", "text", "next_text")
    )


def _sample_range_starts(sort_keys: DataFrame) -> list[int]:
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = sort_keys.orderBy(F.xxhash64("place")).limit(
        _RANGES_PER_PARTITION * num_partitions
    )
    min_key = sort_keys.agg(F.min("place")).first()[0] or 0
    return sorted({min_key, *(row.place for row in sample.collect())})


def _binary_search_floor(sorted_array: Column, size: int, value: Column) -> Column:
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index),
    )
