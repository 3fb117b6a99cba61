"""Signals derived from price history: extremes, volatility, trends, indices and rebounds."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.operators.series import compare_captures, series_window, with_previous
from cardtide.operators.skew import aggregate_with_median

INDEX_BASE = 100
MIN_TREND_POINTS = 5


def filter_positive_prices(prices: DataFrame) -> DataFrame:
    """Keep rows with a positive median price, which is safe to use in ratios and logarithms."""
    return prices.where("median_usd > 0")


def compute_price_extremes(prices: DataFrame, today: date) -> DataFrame:
    """Compare today's price with the prior high and low, for each series that has both."""
    median = F.col("median_usd")
    is_today = F.col("captured_on") == today
    return (
        filter_positive_prices(prices)
        .groupBy(*GRADE_SERIES)
        .agg(
            F.max(F.when(is_today, median)).alias("median_usd"),
            F.max(F.when(~is_today, median)).alias("prior_high_usd"),
            F.min(F.when(~is_today, median)).alias("prior_low_usd"),
        )
        .where("median_usd IS NOT NULL AND prior_high_usd IS NOT NULL")
        .selectExpr(
            "*",
            "median_usd > prior_high_usd AS new_high",
            "median_usd < prior_low_usd AS new_low",
        )
    )


def compute_volatility(prices: DataFrame) -> DataFrame:
    """Compute the count (``moves``) and root mean square of log returns per series."""
    return (
        with_previous(filter_positive_prices(prices), GRADE_SERIES, "median_usd")
        .selectExpr("*", "ln(double(median_usd) / double(previous)) AS move")
        .groupBy(*GRADE_SERIES)
        .agg(
            F.expr("int(count(move)) AS moves"),
            F.expr("sqrt(avg(move * move)) AS volatility"),
        )
    )


def detect_spikes(prices: DataFrame, factor: int) -> DataFrame:
    """Return prices at least ``factor`` times above or below both neighbours in their series.

    Real price moves persist, so a spike that reverts by the next capture is almost always a feed
    error and is marked ``confirmed``. The first and last prices of a series are compared with their
    two nearest observations. These may be real moves, but are still reported because the latest
    price drives the top mover rankings.
    """
    window = series_window(*GRADE_SERIES)
    neighbours = {
        offset: F.lead("median_usd", offset).over(window) for offset in (1, 2)
    }
    neighbours |= {
        -offset: F.lag("median_usd", offset).over(window) for offset in (1, 2)
    }
    direction_expr = f"""CASE WHEN median_usd >= {factor} * greatest(one, other) THEN 'up'
        WHEN {factor} * median_usd <= least(one, other) THEN 'down' END"""
    return (
        filter_positive_prices(prices)
        .select(
            *GRADE_SERIES,
            "captured_on",
            "median_usd",
            neighbours[-1].alias("before_usd"),
            neighbours[1].alias("after_usd"),
            F.coalesce(neighbours[-1], neighbours[2]).alias("one"),
            F.coalesce(neighbours[1], neighbours[-2]).alias("other"),
        )
        .selectExpr(
            "* EXCEPT (one, other)",
            f"{direction_expr} AS direction",
            "before_usd IS NOT NULL AND after_usd IS NOT NULL AS confirmed",
        )
        .where("direction IS NOT NULL")
    )


def forecast_trends(prices: DataFrame, today: date, days_ahead: int) -> DataFrame:
    """Forecast each series that has enough points by linear regression on its log prices.

    Day offsets are relative to the forecast date, so the intercept is the forecast log price.
    """
    day_offset = F.date_diff("captured_on", F.lit(today + timedelta(days=days_ahead)))
    log_price = F.ln("median_usd")
    return (
        filter_positive_prices(prices)
        .groupBy(*GRADE_SERIES)
        .agg(
            F.expr("int(count(*)) AS points"),
            F.exp(F.regr_slope(log_price, day_offset)).alias("daily_factor"),
            F.exp(F.regr_intercept(log_price, day_offset)).alias("forecast_usd"),
        )
        .where(f"points >= {MIN_TREND_POINTS}")
    )


def compute_premium_by_set(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the median PSA 10 to PSA 9 price ratio per set and day."""
    ratios = (
        filter_positive_prices(prices)
        .where("grade IN ('psa10', 'psa9')")
        .groupBy("tcgplayer_id", "captured_on")
        .agg(
            F.expr("max(median_usd) FILTER (WHERE grade = 'psa10') AS psa10"),
            F.expr("max(median_usd) FILTER (WHERE grade = 'psa9') AS psa9"),
        )
        .where("psa10 IS NOT NULL AND psa9 IS NOT NULL")
        .join(cards, "tcgplayer_id")
        .selectExpr("set_name", "captured_on", "double(psa10) / double(psa9) AS ratio")
    )
    return aggregate_with_median(
        ratios,
        ["set_name", "captured_on"],
        "ratio",
        F.count("*").alias("cards"),
        F.expr("count_if(ratio < 1) AS inverted"),
    ).selectExpr(
        "set_name", "captured_on", "cards", "median AS median_ratio", "inverted"
    )


def compute_set_price_index(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a chained price index per set, starting at 100.

    Each day is linked to the set's previous day by the geometric mean of the price ratios of the
    series priced on both, so cards that enter or leave the captures do not move the index.
    """
    card_sets = catalog.select("card_id", "set_id").where("set_id IS NOT NULL")
    daily_links = compare_captures(
        prices.where("market_usd > 0").join(card_sets, "card_id"),
        "set_id",
        ["card_id", "variant"],
        "market_usd",
        matched="count(previous)",
        log_link="avg(ln(double(market_usd) / double(previous)))",
    )
    log_level = F.sum("log_link").over(series_window("set_id"))
    return daily_links.fillna(0, ["matched", "log_link"]).select(
        "set_id",
        "captured_on",
        "matched",
        (F.exp(log_level) * INDEX_BASE).alias("price_index"),
    )


def compute_rebound_stats(prices: DataFrame, window_days: int) -> DataFrame:
    """Summarize the outcomes of price drops by grade and drop depth, in ten percent buckets.

    A drop is a price below its baseline, the earliest price in the preceding ``window_days``. Its
    outcome is the latest price in the following ``window_days``.
    """
    window = series_window(*GRADE_SERIES)
    return (
        filter_positive_prices(prices)
        .withColumns(
            {
                "baseline": F.first("median_usd").over(
                    window.rangeBetween(-window_days, 0)
                ),
                "outcome": F.last("median_usd").over(
                    window.rangeBetween(1, window_days)
                ),
            }
        )
        .where("median_usd < baseline")
        .selectExpr(
            "*", "int(10 * (baseline - median_usd) div baseline) * 10 AS depth_pct"
        )
        .groupBy("grade", "depth_pct")
        .agg(
            F.count("*").alias("drops"),
            F.count("outcome").alias("followed"),
            F.expr("count_if(outcome > median_usd) AS rebounded"),
            F.expr("count_if(outcome >= baseline) AS recovered"),
            F.expr("exp(avg(ln(double(outcome) / double(median_usd)))) AS mean_ratio"),
        )
    )
