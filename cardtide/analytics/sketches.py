"""Approximate aggregations that scan the history once and shuffle only mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.analytics.history import filter_priced_rows
from cardtide.operators.series import series_window

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 1000

# 2**14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def estimate_monthly_quantiles(
    prices: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``quotes`` count and approximate price percentiles per grade and month."""
    estimates = F.percentile_approx(
        "median_usd", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        filter_priced_rows(prices)
        .groupBy("grade", F.trunc("captured_on", "month").alias("month_start"))
        .agg(F.count("*").alias("quotes"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS p{p}_usd" for i, p in enumerate(percentiles)),
        )
    )


def estimate_rolling_distinct_cards(
    prices: DataFrame, window_sizes: Sequence[int]
) -> DataFrame:
    """Return the card count and approximate rolling distinct counts per grade and capture date.

    ``window_sizes`` are trailing window lengths in days. The input is scanned once to build daily
    HyperLogLog sketches, which are then merged over each window.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("tcgplayer_id"), DISTINCT_SKETCH_BITS)

    def estimate_distinct(days: int) -> Column:
        merged = F.hll_union_agg("sketch").over(
            series_window("grade").rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged).alias(f"cards_{days}d")

    return (
        filter_priced_rows(prices)
        .groupBy("grade", "captured_on")
        .agg(F.count("*").alias("cards_today"), sketch.alias("sketch"))
        .select(
            "grade", "captured_on", "cards_today", *map(estimate_distinct, window_sizes)
        )
    )
