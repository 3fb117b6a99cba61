"""The eleven mover lists, computed from stored price history rather than fetched from the feed."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics import (
    GRADE_SERIES,
    MONTH_LOOKBACK_DAYS,
    WEEK_LOOKBACK_DAYS,
    signals,
)
from cardtide.analytics.changes import MIN_START_PRICE_USD
from cardtide.operators.ranking import first_per_key
from cardtide.operators.series import with_previous

# SQL score expression per category. Series with a positive score qualify; the highest ranks first.
SCORE_EXPRESSIONS = {
    "mostActive": "sales_count",
    "volumeMovers": "bigint(sales_count) - week_ago_sales",
    "percentageGainers": "week_pct",
    "percentageDroppers": "-week_pct",
    "dollarGainers": "median_usd - week_ago_usd",
    "dollarDroppers": "week_ago_usd - median_usd",
    "newHighs": "100 * (double(median_usd) / double(prior_high_usd) - 1)",
    "newLows": "100 * (1 - double(median_usd) / double(prior_low_usd))",
    "volatilityLeaders": "100 * volatility",
    "risingStars": "if(week_pct > 0, trend_pct, NULL)",
    "fallingKnives": "if(week_pct < 0, -trend_pct, NULL)",
}


def compute_series_metrics(prices: DataFrame, today: date) -> DataFrame:
    """Compute weekly, monthly and all-time price metrics for each series priced today.

    ``trend_pct`` is the month's fitted daily growth rate. Both it and ``volatility`` are null for
    series with fewer than ``signals.MIN_TREND_POINTS`` data points in the month.
    """
    month_prices = signals.filter_positive_prices(prices).where(
        F.col("captured_on") >= today - timedelta(MONTH_LOOKBACK_DAYS)
    )
    week_filter = f"FILTER (WHERE day >= -{WEEK_LOOKBACK_DAYS})"
    has_min_points = f"count(*) >= {signals.MIN_TREND_POINTS}"
    agg_exprs = (
        "max(median_usd) FILTER (WHERE day = 0) AS median_usd",
        "max(sales_count) FILTER (WHERE day = 0) AS sales_count",
        f"min_by(median_usd, day) {week_filter} AS week_ago_usd",
        f"min_by(sales_count, day) {week_filter} AS week_ago_sales",
        f"if({has_min_points}, sqrt(avg(move * move)), NULL) AS volatility",
        f"if({has_min_points}, 100 * expm1(regr_slope(ln(median_usd), day)), NULL) AS trend_pct",
    )
    week_pct_sql = "100 * (double(median_usd) / double(week_ago_usd) - 1)"
    return (
        with_previous(month_prices, GRADE_SERIES, "median_usd")
        .withColumn("day", F.date_diff("captured_on", F.lit(today)))
        .withColumn("move", F.expr("ln(double(median_usd) / double(previous))"))
        .groupBy(*GRADE_SERIES)
        .agg(*map(F.expr, agg_exprs))
        .where("median_usd IS NOT NULL")
        .withColumn(
            "week_pct",
            F.expr(f"if(week_ago_usd >= {MIN_START_PRICE_USD}, {week_pct_sql}, NULL)"),
        )
        .join(
            signals.compute_price_extremes(prices, today).drop("median_usd"),
            list(GRADE_SERIES),
            "left",
        )
    )


def build_mover_lists(metrics: DataFrame, cards: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` cards per category, each at its highest-scoring grade.

    Scores are rounded to six decimal places so that floating-point error cannot affect the ranking.
    """
    stack_args = ", ".join(
        f"'{name}', round(double({sql}), 6)" for name, sql in SCORE_EXPRESSIONS.items()
    )
    scored_series = (
        metrics.join(cards, "tcgplayer_id", "left_semi")
        .selectExpr(
            "*", f"stack({len(SCORE_EXPRESSIONS)}, {stack_args}) AS (category, score)"
        )
        .where("score > 0")
    )
    best_grades = first_per_key(
        scored_series, ["tcgplayer_id", "category"], F.desc("score"), "grade"
    )
    rank_window = Window.partitionBy("category").orderBy(
        F.desc("score"), "tcgplayer_id"
    )
    return (
        best_grades.withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= limit)
        .join(cards, "tcgplayer_id")
        .select(
            "category",
            "rank",
            *GRADE_SERIES,
            "name",
            "set_name",
            "median_usd",
            "week_ago_usd",
            "sales_count",
            "score",
        )
    )
