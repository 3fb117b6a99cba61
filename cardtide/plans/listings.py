"""Queries over marketplace listings.

Each reads the stored listing tables if the location has them, or falls back to the raw results.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.analytics import listings
from cardtide.analytics.listings import SALES_WINDOW_DAYS
from cardtide.feeds import watchlists
from cardtide.feeds.rates import load_current_rates
from cardtide.functions.dates import start_of
from cardtide.operators.ranking import latest_per_key
from cardtide.sources import Location, Tables, open_store, open_tables
from cardtide.sources.folder import last_day
from cardtide.tables import (
    CATALOG_WATCH_SETS,
    GRADE_PRICES,
    GRADED_CARDS,
    KEYWORD_STATS,
    LISTING_RESULTS,
    LISTING_SIGHTINGS,
    LISTING_SNAPSHOTS,
    LISTINGS,
    TERM_STATS,
    TRENDS_WATCH_TERMS,
)


def listing_units_sold(
    spark: SparkSession, location: Location, days: int = SALES_WINDOW_DAYS
) -> DataFrame:
    """Compute units sold per listing as its sold counter's increase over the last ``days`` days."""
    tables = open_tables(spark, location)
    return _compute_units_sold(
        tables, _get_latest_capture_date(tables) - timedelta(days)
    )


def term_daily_stats(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Compute and store the daily listing count, median price and units sold per search term."""
    tables = open_tables(spark, location)
    if tables.has(LISTING_SIGHTINGS):
        sightings_df = tables.read(LISTING_SIGHTINGS)
    else:
        sightings_df = latest_per_key(
            _read_listing_results(tables), *LISTING_SIGHTINGS.key
        )
    target = open_store(tables, store)
    target.replace(TERM_STATS, listings.compute_term_stats(sightings_df))
    return target.read(TERM_STATS)


def keyword_ranking(
    spark: SparkSession,
    location: Location,
    store: str | None = None,
    days: int = SALES_WINDOW_DAYS,
) -> DataFrame:
    """Rank watched terms and sets by units sold under matching titles, and store the result."""
    tables = open_tables(spark, location)
    today = _get_latest_capture_date(tables)
    keywords_df = listings.keywords(
        watchlists.active_terms(tables.read(TRENDS_WATCH_TERMS)),
        watchlists.active_sets(tables.read(CATALOG_WATCH_SETS)),
    )
    units_sold_df = _compute_units_sold(tables, today - timedelta(days))
    ranking_df = listings.compute_keyword_stats(
        _get_current_offers(tables), units_sold_df, keywords_df
    )
    target = open_store(tables, store)
    target.replace(
        KEYWORD_STATS, ranking_df.withColumn("captured_on", F.lit(today)), also=[today]
    )
    return (
        target.read(KEYWORD_STATS)
        .where(F.col("captured_on") == today)
        .drop("captured_on")
    )


def listing_price_check(spark: SparkSession, location: Location) -> DataFrame:
    """Match listings to graded quotes and check whether each price is in the purchase range."""
    tables = open_tables(spark, location)
    matches_df = listings.match_quotes(
        _get_current_offers(tables),
        tables.recent(GRADE_PRICES),
        tables.read(GRADED_CARDS),
    )
    return listings.evaluate_offers(matches_df, load_current_rates(tables))


def _read_listing_results(tables: Tables) -> DataFrame:
    return listings.with_capture_date(tables.read(LISTING_RESULTS))


def _get_latest_capture_date(tables: Tables) -> date:
    if tables.has(LISTING_SNAPSHOTS):
        return tables.today(LISTING_SNAPSHOTS)
    return last_day(_read_listing_results(tables), "captured_on")


def _get_current_offers(tables: Tables) -> DataFrame:
    if tables.has(LISTING_SNAPSHOTS):
        return listings.get_stored_offers(
            tables.read(LISTINGS), tables.read(LISTING_SNAPSHOTS)
        )
    return listings.get_current_offers(_read_listing_results(tables))


def _compute_units_sold(tables: Tables, start_date: date) -> DataFrame:
    if tables.has(LISTING_SNAPSHOTS):
        return listings.units_sold(tables.since(LISTING_SNAPSHOTS, start_date))
    recent_df = _read_listing_results(tables).where(
        F.col("fetched_at") >= start_of(start_date)
    )
    return listings.units_sold(latest_per_key(recent_df, *LISTING_SNAPSHOTS.key))
