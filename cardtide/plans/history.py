"""Queries over the full price history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardtide.analytics import (
    GRADE_SERIES,
    MONTH_LOOKBACK_DAYS,
    WEEK_LOOKBACK_DAYS,
    history,
    mover_scores,
    signals,
    sketches,
)
from cardtide.loads.history import read_card_prices
from cardtide.sources import Location, open_tables
from cardtide.tables import CATALOG_CARDS, GRADE_PRICES, GRADED_CARDS, VARIANT_PRICES

PIVOT_GRADES = ("psa10", "psa9", "psa8", "cgc10", "cgc95", "bgs10", "bgs95", "sgc10")


def price_history_chart(
    spark: SparkSession,
    location: Location,
    card_ids: Sequence[str] | None = None,
    grades: Sequence[str] | None = None,
) -> DataFrame:
    """Return each card's price history in the given or default grades, with a chartable flag."""
    tables = open_tables(spark, location)
    priced_df = history.filter_priced_rows(read_card_prices(tables, card_ids))
    return history.build_chart_data(priced_df, tables.read(GRADED_CARDS), grades)


def card_price_history(
    spark: SparkSession,
    location: Location,
    card_ids: Sequence[str] | None = None,
    grades: Sequence[str] | None = None,
) -> DataFrame:
    """Return non-null prices for the given cards (default: all), sorted by card, date and grade."""
    prices_df = read_card_prices(open_tables(spark, location), card_ids)
    return history.filter_priced_rows(prices_df, grades=grades).orderBy(
        *GRADE_PRICES.key
    )


def default_grades(spark: SparkSession, location: Location) -> DataFrame:
    """Return each card's default chart grades, with the first and last priced date per grade."""
    tables = open_tables(spark, location)
    defaults_df = history.filter_default_grades(
        history.spans(history.filter_priced_rows(tables.read(GRADE_PRICES)))
    )
    return defaults_df.join(tables.read(GRADED_CARDS), "tcgplayer_id", "semi")


def price_history_pivot(
    spark: SparkSession, location: Location, grades: Sequence[str] = PIVOT_GRADES
) -> DataFrame:
    """Pivot the price history to one row per card and date, with one column per grade."""
    return history.pivot_prices_by_grade(
        open_tables(spark, location).read(GRADE_PRICES), grades
    )


def history_directory(spark: SparkSession, location: Location) -> DataFrame:
    """List the cards that have a price history, with labels and captured and priced day counts."""
    tables = open_tables(spark, location)
    return history.directory(tables.read(GRADE_PRICES), tables.read(GRADED_CARDS))


def capture_calendar(spark: SparkSession, location: Location) -> DataFrame:
    """Return each source's capture dates, with coverage and days since the previous capture."""
    tables = open_tables(spark, location)
    catalog_df = tables.read(VARIANT_PRICES).selectExpr(
        "'catalog'", "captured_on", "card_id"
    )
    graded_df = tables.read(GRADE_PRICES).selectExpr(
        "'graded'", "captured_on", "tcgplayer_id"
    )
    return history.build_capture_calendar(
        catalog_df.union(graded_df).toDF("source", "captured_on", "card")
    )


def latest_priced(spark: SparkSession, location: Location) -> DataFrame:
    """Return the latest non-null price and its age per card and grade, with no lookback limit."""
    tables = open_tables(spark, location)
    return history.get_last_known_prices(
        tables.read(GRADE_PRICES), tables.today(GRADE_PRICES)
    )


def daily_price_fill(
    spark: SparkSession, location: Location, days: int = WEEK_LOOKBACK_DAYS
) -> DataFrame:
    """Resample irregular snapshots to daily prices, forward-filling for up to ``days`` days."""
    tables = open_tables(spark, location)
    return history.forward_fill_prices(
        tables.read(GRADE_PRICES), tables.today(GRADE_PRICES), days
    )


def price_signals(
    spark: SparkSession, location: Location, days: int = MONTH_LOOKBACK_DAYS
) -> DataFrame:
    """Compute new highs, new lows and recent volatility for each card and grade priced today."""
    tables = open_tables(spark, location)
    today = tables.today(GRADE_PRICES)
    volatility_df = signals.compute_volatility(
        tables.since(GRADE_PRICES, today - timedelta(days))
    )
    return signals.compute_price_extremes(tables.read(GRADE_PRICES), today).join(
        volatility_df, list(GRADE_SERIES)
    )


def price_spikes(
    spark: SparkSession, location: Location, factor: int = 10
) -> DataFrame:
    """Detect single-snapshot outliers (off by ``factor`` or more) that would skew mover lists."""
    return signals.detect_spikes(
        open_tables(spark, location).read(GRADE_PRICES), factor
    )


def price_trend_fit(
    spark: SparkSession,
    location: Location,
    days: int = MONTH_LOOKBACK_DAYS,
    days_ahead: int = 7,
) -> DataFrame:
    """Fit a trend to recent prices per card and grade, and forecast ``days_ahead`` days out."""
    tables = open_tables(spark, location)
    today = tables.today(GRADE_PRICES)
    return signals.forecast_trends(
        tables.since(GRADE_PRICES, today - timedelta(days)), today, days_ahead
    )


def mover_scoring(
    spark: SparkSession, location: Location, count: int = 250
) -> DataFrame:
    """Compute all eleven mover lists from the stored history instead of fetching them."""
    tables = open_tables(spark, location)
    metrics_df = mover_scores.compute_series_metrics(
        tables.read(GRADE_PRICES), tables.today(GRADE_PRICES)
    )
    return mover_scores.build_mover_lists(metrics_df, tables.read(GRADED_CARDS), count)


def drop_rebound_backtest(
    spark: SparkSession, location: Location, days: int = WEEK_LOOKBACK_DAYS
) -> DataFrame:
    """Backtest over the full history whether weekly graded price drops rebounded the next week."""
    return signals.compute_rebound_stats(
        open_tables(spark, location).read(GRADE_PRICES), days
    )


def grade_premium_history(spark: SparkSession, location: Location) -> DataFrame:
    """Compute the median PSA 10 to PSA 9 price ratio per set and date."""
    tables = open_tables(spark, location)
    return signals.compute_premium_by_set(
        tables.read(GRADE_PRICES), tables.read(GRADED_CARDS)
    )


def set_price_index(spark: SparkSession, location: Location) -> DataFrame:
    """Compute a price index per set, chain-linked so that coverage changes do not distort it."""
    tables = open_tables(spark, location)
    return signals.compute_set_price_index(
        tables.read(VARIANT_PRICES), tables.read(CATALOG_CARDS)
    )


def approx_price_quantiles(
    spark: SparkSession,
    location: Location,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Estimate price quantiles per grade and month, to guide budget ranges."""
    return sketches.estimate_monthly_quantiles(
        open_tables(spark, location).read(GRADE_PRICES), percentiles
    )


def approx_cards_tracked(
    spark: SparkSession, location: Location, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate distinct priced cards per grade over rolling windows ending on each capture date."""
    return sketches.estimate_rolling_distinct_cards(
        open_tables(spark, location).read(GRADE_PRICES), window_days
    )
