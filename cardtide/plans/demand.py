"""Queries about sales and search interest."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardtide.analytics import demand, popularity
from cardtide.feeds import interest
from cardtide.functions.text import search_term
from cardtide.sources import Location, open_tables
from cardtide.sources.folder import first_day
from cardtide.tables import GRADE_PRICES, GRADED_CARDS, INTEREST_FRAMES, MARKET_INTEREST


def sales_by_card(spark: SparkSession, location: Location) -> DataFrame:
    """Return today's sales for each graded card at its best-selling grade."""
    tables = open_tables(spark, location)
    return demand.aggregate_sales_by_card(
        tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS)
    )


def sales_by_name(spark: SparkSession, location: Location) -> DataFrame:
    """Aggregate today's sales by card name across sets."""
    return demand.aggregate_sales_by_name(sales_by_card(spark, location))


def top_sellers(
    spark: SparkSession, location: Location, count: int = demand.BEST_SELLER_COUNT
) -> DataFrame:
    """Return the top ``count`` graded cards by today's sales."""
    return demand.get_best_sellers(sales_by_card(spark, location), count)


def search_terms(spark: SparkSession, location: Location) -> DataFrame:
    """Normalise each card name into a short search term."""
    cards = open_tables(spark, location).read(GRADED_CARDS)
    return cards.select(
        "tcgplayer_id", "name", search_term("name").alias("search_term")
    )


def term_request_plan(
    spark: SparkSession, location: Location, count: int = demand.BEST_SELLER_COUNT
) -> DataFrame:
    """Plan the search-interest requests: one term per best seller, in batches of five."""
    return demand.term_requests(top_sellers(spark, location, count))


def mean_interest(spark: SparkSession, location: Location) -> DataFrame:
    """Return the mean search interest per card name in the latest snapshot."""
    return demand.mean_interest(open_tables(spark, location).recent(MARKET_INTEREST))


def demand_interest_ranking(spark: SparkSession, location: Location) -> DataFrame:
    """Rank cards by search interest, joined with their sales."""
    return demand.join_interest_with_sales(
        mean_interest(spark, location), sales_by_name(spark, location)
    )


def interest_comparison(
    spark: SparkSession,
    location: Location,
    card_names: Sequence[str] | None = None,
    matrix: bool = False,
) -> DataFrame:
    """Return daily search interest for up to five cards, in long format or pivoted for charting."""
    snapshot = open_tables(spark, location).recent(MARKET_INTEREST)
    if not matrix:
        return demand.get_comparison_series(snapshot, card_names)
    names = (
        demand.get_default_card_names(snapshot) if card_names is None else card_names
    )
    return demand.pivot_interest_by_name(
        demand.get_comparison_series(snapshot, names), names
    )


def interest_price_correlation(
    spark: SparkSession, location: Location, lags: Sequence[int] = (0, 7)
) -> DataFrame:
    """Correlate each card's search interest with its PSA 10 price at the given lags in days."""
    tables = open_tables(spark, location)
    snapshot = tables.recent(MARKET_INTEREST)
    start_date = first_day(snapshot, "trend_date") + timedelta(min(lags))
    return demand.correlate_interest_with_price(
        snapshot, tables.since(GRADE_PRICES, start_date), lags
    )


def interest_revisions(spark: SparkSession, location: Location) -> DataFrame:
    """Return each snapshot's revisions per term and the factor to rescale to the previous one."""
    return demand.compute_interest_revisions(
        open_tables(spark, location).read(MARKET_INTEREST)
    )


def interest_common_scale(
    spark: SparkSession, location: Location, sweeps: int = 10
) -> DataFrame:
    """Fit a common popularity scale across comparison groups using their overlapping terms."""
    frames = interest.filter_by_job(
        open_tables(spark, location).read(INTEREST_FRAMES), interest.MARKET_JOB
    )
    points = interest.get_distinct_points(
        frames, borrow=False, columns=popularity.POINT_COLUMNS
    )
    return popularity.fit_common_scale(points, sweeps, distinct=True)
