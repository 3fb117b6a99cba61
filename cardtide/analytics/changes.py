"""Price changes over a period and between consecutive captures."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.analytics.quotes import (
    filter_by_grade,
    is_price_between,
    with_company_and_score,
)
from cardtide.functions.money import ExchangeRates, percent_change, price_text
from cardtide.operators.ranking import top_n
from cardtide.operators.series import first_and_last_values, with_previous

# Below one dollar, a one-cent move produces a large but meaningless percentage change.
MIN_START_PRICE_USD = 1

ALERT_PRICE_RATIO = Decimal("0.90")


def compute_variant_changes(
    prices: DataFrame, catalog: DataFrame, variant: str
) -> DataFrame:
    """Compute one variant's price change from first to last capture for each ungraded card.

    Null prices are not skipped: a null start drops the card and a null end gives a null percentage.
    """
    endpoints = first_and_last_values(
        prices.where(F.col("variant") == variant), ["card_id"], "market_usd"
    )
    return (
        endpoints.where(
            f"first_day < last_day AND first_value >= {MIN_START_PRICE_USD}"
        )
        .join(catalog, "card_id")
        .selectExpr(
            "card_id",
            "name",
            "set_name",
            "first_day",
            "last_day",
            "first_value AS start_usd",
            "last_value AS end_usd",
        )
        .withColumn("change_pct", percent_change("start_usd", "end_usd"))
    )


def rank_gainers_and_losers(changes: DataFrame, limit: int) -> DataFrame:
    """Rank the ``limit`` largest percentage changes in each ``direction`` in a single pass."""
    rank_window = Window.partitionBy("direction").orderBy(
        F.abs("change_pct").desc(), "card_id"
    )
    return (
        changes.where("change_pct != 0")
        .withColumn("direction", F.expr("if(change_pct > 0, 'up', 'down')"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= limit)
        .select("direction", "rank", *changes.columns)
        .orderBy(F.desc("direction"), "rank")
        .limit(2 * limit)
    )


def compute_grade_changes(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute the change from the earliest to the latest median price per card and grade.

    Null prices are skipped, and a series with a single price is compared with itself.
    """
    return (
        first_and_last_values(
            prices.where("median_usd IS NOT NULL"), GRADE_SERIES, "median_usd"
        )
        .join(cards, "tcgplayer_id")
        .selectExpr(
            *GRADE_SERIES,
            "name",
            "set_name",
            "first_day AS before_day",
            "last_day AS now_day",
            "first_value AS before_usd",
            "last_value AS now_usd",
        )
        .withColumn("change_pct", percent_change("before_usd", "now_usd"))
    )


def get_steepest_drops(
    changes: DataFrame,
    company: str | None,
    score: str | None,
    min_price: float,
    max_price: float,
    limit: int,
) -> DataFrame:
    """Return the largest percentage drops, filtered by grade and current price range."""
    drops = changes.where(
        (F.col("change_pct") < 0) & is_price_between("now_usd", min_price, max_price)
    )
    matching_drops = filter_by_grade(with_company_and_score(drops), company, score)
    return top_n(matching_drops, limit, "change_pct", *GRADE_SERIES)


def detect_sudden_drops(prices: DataFrame) -> DataFrame:
    """Return positive prices that fell sharply from the previous positive price in their series."""
    return (
        with_previous(prices.where("median_usd > 0"), GRADE_SERIES, "median_usd")
        .withColumnRenamed("previous", "previous_usd")
        .where(_is_sharp_drop())
        .withColumn("change_pct", percent_change("previous_usd", "median_usd"))
    )


def get_last_two_prices(prices: DataFrame) -> DataFrame:
    """Return the latest and previous positive price of each series, regardless of age."""
    recency_rank = F.row_number().over(
        Window.partitionBy(*GRADE_SERIES).orderBy(F.desc("captured_on"))
    )
    return (
        prices.where("median_usd > 0")
        .withColumn("age", recency_rank)
        .where("age <= 2")
        .groupBy(*GRADE_SERIES)
        .agg(
            F.max("captured_on").alias("captured_on"),
            F.expr("max(median_usd) FILTER (WHERE age = 1) AS median_usd"),
            F.expr("max(captured_on) FILTER (WHERE age = 2) AS previous_on"),
            F.expr("max(median_usd) FILTER (WHERE age = 2) AS previous_usd"),
        )
    )


def update_last_two_prices(
    changed_prices: DataFrame, existing_quotes: DataFrame
) -> DataFrame:
    """Incrementally update :func:`get_last_two_prices` from ``existing_quotes`` and ``changed_prices``.

    Each series also includes its ``old`` quote, the ``first_changed`` date, and all positive
    ``prices`` from both inputs, newest first. The array is bounded by the number of capture dates.
    """
    quote_cols = "captured_on", "median_usd", "previous_on", "previous_usd"
    old_rows = existing_quotes.select(*GRADE_SERIES, F.struct(*quote_cols).alias("old"))
    new_rows = changed_prices.select(
        *GRADE_SERIES, F.struct(*quote_cols[:2]).alias("new")
    )
    old_prices_sql = """array(
        struct(old.captured_on AS captured_on, old.median_usd AS median_usd),
        struct(old.previous_on AS captured_on, old.previous_usd AS median_usd))"""
    unchanged_prices_sql = f"filter({old_prices_sql}, p -> NOT array_contains(news.captured_on, p.captured_on))"
    merged_prices_sql = f"sort_array(filter(concat(news, {unchanged_prices_sql}), p -> p.median_usd > 0), false)"
    last_two_exprs = (
        f"get(prices, {index}).{field}" for index in (0, 1) for field in quote_cols[:2]
    )
    return (
        old_rows.unionByName(new_rows, allowMissingColumns=True)
        .groupBy(*GRADE_SERIES)
        .agg(
            F.collect_list("new").alias("news"),
            F.expr("get(collect_list(old), 0) AS old"),
        )
        .selectExpr(
            "*",
            f"{merged_prices_sql} AS prices",
            "array_min(news.captured_on) AS first_changed",
        )
        .selectExpr(
            "* EXCEPT (news)",
            *(f"{sql} AS {name}" for sql, name in zip(last_two_exprs, quote_cols)),
        )
    )


def quote_board(quotes: DataFrame, cards: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Enrich :func:`get_last_two_prices` with card names, drop alerts and prices in three currencies."""
    return quotes.join(cards, "tcgplayer_id", "left").select(
        *GRADE_SERIES,
        "name",
        "captured_on",
        "median_usd",
        "previous_on",
        "previous_usd",
        _is_sharp_drop().eqNullSafe(True).alias("alert"),
        price_text("median_usd", rates).alias("price_text"),
    )


def _is_sharp_drop() -> Column:
    return F.col("median_usd") <= F.col("previous_usd") * F.lit(ALERT_PRICE_RATIO)
