"""Queries for current prices and recent price changes."""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.analytics import (
    GRADE_SERIES,
    MONTH_LOOKBACK_DAYS,
    WEEK_LOOKBACK_DAYS,
    advice,
    changes,
    quotes,
)
from cardtide.feeds.rates import load_current_rates
from cardtide.functions.grades import grade_label
from cardtide.functions.money import format_percent, price_text, convert_to_whole_units
from cardtide.operators.ranking import top_n
from cardtide.scratch import materialize
from cardtide.session import run_concurrently
from cardtide.sources import Location, open_tables
from cardtide.streaming.board import latest_quotes
from cardtide.tables import CATALOG_CARDS, GRADE_PRICES, GRADED_CARDS, VARIANT_PRICES

log = logging.getLogger(__name__)

MAX_CANDIDATES = 45
MAIN_VARIANT = "holofoil"
SHORTEST_WINDOW, LONGEST_WINDOW = 2, 180


def latest_graded_quotes(spark: SparkSession, location: Location) -> DataFrame:
    """Return today's priced graded quotes with card, set, grading company and score."""
    tables = open_tables(spark, location)
    return quotes.get_graded_quotes(
        tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS)
    )


def grade_facets(spark: SparkSession, location: Location) -> DataFrame:
    """Return the grading companies and scores available today, with their filter display order."""
    return quotes.compute_facets(latest_graded_quotes(spark, location))


def budget_screen(
    spark: SparkSession,
    location: Location,
    company: str | None = None,
    score: str | None = None,
    min_usd: float = 1,
    max_usd: float = 100,
) -> DataFrame:
    """Return today's quotes within budget for one grading company and score, best sellers first."""
    tables = open_tables(spark, location)
    graded_quotes = latest_graded_quotes(spark, tables)
    return quotes.filter_within_budget(
        graded_quotes, company, score, min_usd, max_usd
    ).select(
        *graded_quotes.drop("captured_on").columns,
        price_text("median_usd", load_current_rates(tables)).alias("price_text"),
    )


def grade_ladder(spark: SparkSession, location: Location) -> DataFrame:
    """Return each card's PSA 8, 9 and 10 prices, sales count and PSA 10 premium over PSA 9."""
    tables = open_tables(spark, location)
    ladder = quotes.ladder(tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS))
    return ladder.orderBy(*quotes.ladder_sort_order())


def best_seller_board(
    spark: SparkSession, location: Location, count: int = 12, with_prices: bool = False
) -> DataFrame:
    """Return the best-selling graded cards with their top PSA prices in three currencies."""
    tables = open_tables(spark, location)
    ladder = quotes.ladder(tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS))
    rates = load_current_rates(tables)
    return top_n(ladder, count, *quotes.ladder_sort_order()).select(
        "rank",
        *quotes.LOOKALIKE_COLUMNS,
        "sales",
        *(
            price_text(grade, rates).alias(f"{grade}_text")
            for grade in quotes.LADDER_GRADES
        ),
        "premium_pct",
        *(quotes.LADDER_GRADES if with_prices else ()),
    )


def best_variant(spark: SparkSession, location: Location) -> DataFrame:
    """Return today's highest-priced print variant for each ungraded card."""
    tables = open_tables(spark, location)
    return quotes.get_highest_priced_variants(
        tables.recent(VARIANT_PRICES), tables.read(CATALOG_CARDS)
    )


def most_valuable_cards(
    spark: SparkSession, location: Location, count: int = 9
) -> DataFrame:
    """Return today's most valuable ungraded cards, ranked by their highest-priced variant."""
    return top_n(best_variant(spark, location), count, F.desc("market_usd"), "card_id")


def multi_currency_prices(spark: SparkSession, location: Location) -> DataFrame:
    """Return each graded card's market price in USD, MXN and JPY, as numbers and formatted text."""
    tables = open_tables(spark, location)
    rates = load_current_rates(tables)
    return tables.read(GRADED_CARDS).select(
        "tcgplayer_id",
        "market_usd",
        convert_to_whole_units("market_usd", rates.mxn).alias("price_mxn"),
        convert_to_whole_units("market_usd", rates.jpy).alias("price_jpy"),
        price_text("market_usd", rates).alias("price_text"),
    )


def arbitrage_candidates(
    spark: SparkSession,
    location: Location,
    min_usd: float = 1,
    max_usd: float = 100,
    count: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return the most traded top-grade cards within a budget, with target purchase ranges."""
    tables = open_tables(spark, location)
    return quotes.get_resale_candidates(
        tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS), min_usd, max_usd, count
    )


def arbitrage_backtest(
    spark: SparkSession,
    location: Location,
    min_usd: float = 1,
    max_usd: float = 100,
    count: int = MAX_CANDIDATES,
    days: int = WEEK_LOOKBACK_DAYS,
) -> DataFrame:
    """Backtest the profit from reselling each day's arbitrage candidates within ``days`` days."""
    tables = open_tables(spark, location)
    history = tables.read(GRADE_PRICES)
    cards = tables.read(GRADED_CARDS)
    purchases = materialize(
        quotes.get_daily_resale_candidates(history, cards, min_usd, max_usd, count),
        "bought",
    )
    return quotes.with_resale_profit(purchases, history, days)


def candidate_digest(
    spark: SparkSession, location: Location, min_usd: float = 1, max_usd: float = 100
) -> DataFrame:
    """Format the arbitrage candidates as a single text summary for an adviser."""
    return advice.digest(arbitrage_candidates(spark, location, min_usd, max_usd))


def buy_advice(
    spark: SparkSession,
    location: Location,
    min_usd: float = 1,
    max_usd: float = 100,
    picks: int = 10,
) -> DataFrame:
    """Generate advice on the arbitrage candidates: best buys, turnover risk and a closing tip."""
    tables = open_tables(spark, location)
    today = tables.today(GRADE_PRICES)
    cards = tables.read(GRADED_CARDS)
    latest_prices = tables.since(GRADE_PRICES, today)
    candidates = quotes.get_resale_candidates(
        latest_prices, cards, min_usd, max_usd, MAX_CANDIDATES
    )
    materialized_candidates, slow_sales_threshold = run_concurrently(
        spark,
        lambda: materialize(candidates, "candidates"),
        lambda: advice.compute_slow_sales_threshold(latest_prices),
    )
    last_week_prices = tables.since(GRADE_PRICES, today - timedelta(WEEK_LOOKBACK_DAYS))
    return advice.build_buying_advice(
        materialized_candidates.limit(MAX_CANDIDATES),
        last_week_prices,
        picks,
        slow_sales_threshold,
    )


def window_price_change(
    spark: SparkSession,
    location: Location,
    days: int = MONTH_LOOKBACK_DAYS,
    variant: str = MAIN_VARIANT,
) -> DataFrame:
    """Return each ungraded card's price change from its first to last snapshot in the window."""
    tables = open_tables(spark, location)
    prices = tables.recent(VARIANT_PRICES, _validate_window(days))
    return changes.compute_variant_changes(prices, tables.read(CATALOG_CARDS), variant)


def price_movers_board(
    spark: SparkSession,
    location: Location,
    days: int = MONTH_LOOKBACK_DAYS,
    count: int = 10,
) -> DataFrame:
    """Return the top gainers and losers among ungraded cards over the last ``days`` days."""
    tables = open_tables(spark, location)
    today = tables.today(VARIANT_PRICES)
    prices = tables.since(VARIANT_PRICES, today - timedelta(_validate_window(days)))
    if prices.where(F.col("captured_on") < today).isEmpty():
        log.warning(
            "the last %d days hold fewer than two capture days, so nothing has moved",
            days,
        )
    price_changes = changes.compute_variant_changes(
        prices, tables.read(CATALOG_CARDS), MAIN_VARIANT
    )
    return changes.rank_gainers_and_losers(
        price_changes.drop("first_day", "last_day"), count
    )


def weekly_price_change(spark: SparkSession, location: Location) -> DataFrame:
    """Return the price change over the last week for each card and grade."""
    tables = open_tables(spark, location)
    return changes.compute_grade_changes(
        tables.recent(GRADE_PRICES, WEEK_LOOKBACK_DAYS), tables.read(GRADED_CARDS)
    )


def weekly_grade_facets(spark: SparkSession, location: Location) -> DataFrame:
    """Return the grading companies and scores priced this week, for filtering the weekly drops."""
    price_changes = quotes.with_company_and_score(weekly_price_change(spark, location))
    return quotes.compute_facets(price_changes).drop("is_default")


def weekly_drops(
    spark: SparkSession,
    location: Location,
    company: str | None = None,
    score: str | None = None,
    min_usd: float = 0,
    max_usd: float = 1000,
    count: int = 30,
) -> DataFrame:
    """Return this week's largest graded price drops, with prices in three currencies."""
    tables = open_tables(spark, location)
    price_changes = weekly_price_change(spark, tables)
    rates = load_current_rates(tables)
    return changes.get_steepest_drops(
        price_changes, company, score, min_usd, max_usd, count
    ).select(
        "rank",
        *GRADE_SERIES,
        "name",
        "set_name",
        grade_label("grade").alias("grade_label"),
        "before_usd",
        "now_usd",
        "change_pct",
        price_text("before_usd", rates).alias("before_text"),
        price_text("now_usd", rates).alias("now_text"),
        format_percent("change_pct").alias("change_text"),
    )


def quote_board(spark: SparkSession, location: Location) -> DataFrame:
    """Return the two latest prices per card and grade, with drop alerts, in three currencies."""
    tables = open_tables(spark, location)
    cards = tables.read(GRADED_CARDS)
    rates = load_current_rates(tables)
    return changes.quote_board(latest_quotes(tables), cards, rates)


def _validate_window(days: int) -> int:
    if not SHORTEST_WINDOW <= days <= LONGEST_WINDOW:
        raise ValueError(
            f"days must be from {SHORTEST_WINDOW} to {LONGEST_WINDOW}, not {days}"
        )
    return days
