"""Load jobs exposed as queries: each merges landed data into a store and returns the result.

``location`` provides the landed data, watchlists and initial tables, and is never modified.
``store`` is the output path; if omitted, results go to shared scratch space as a dry run. For
production loads that fail on validation errors, use ``cardtide load`` or ``refresh``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.analytics import MONTH_LOOKBACK_DAYS, history, search
from cardtide.feeds import catalog, graded, watchlists
from cardtide.functions.grades import RESALE_GRADES
from cardtide.loads import archive
from cardtide.loads.cards import load_catalog, load_graded
from cardtide.loads.change_log import load_by_day
from cardtide.loads.history import load_history
from cardtide.loads.interest import load_market_interest, load_term_interest
from cardtide.loads.listings import load_listings, refresh_marketplace
from cardtide.loads.refresh import Refresh
from cardtide.loads.reports import raise_if_incomplete
from cardtide.scratch import staged
from cardtide.sources import Location, Store, Tables, open_store, open_tables
from cardtide.tables import (
    CARD_HISTORY,
    CARD_LANGUAGES,
    CATALOG_CARDS,
    CATALOG_WATCH_SETS,
    CHANGE_LOG,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    GRADED_WATCH,
    KEYWORD_HISTORY,
    LISTING_SNAPSHOTS,
    LISTINGS,
    MARKET_INTEREST,
    TERM_INTEREST,
    VARIANT_PRICES,
    WATCH_MATCHES,
    Table,
)

_SCAN_COLUMNS = (*GRADE_PRICES.key, "median_usd", "sales_count")


def catalog_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load the catalog pages of watched sets; return the catalog with each card's price totals."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_catalog(landing, target)
    return _with_price_totals(
        target,
        CATALOG_CARDS,
        VARIANT_PRICES,
        "price_rows",
        "sum(market_usd) AS market_total",
    )


def watched_cards_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load lookup responses for watched graded cards; return the cards with their price totals."""
    return _ingest_graded(*_open_tables_and_store(spark, location, store), "watch")


def movers_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load detail responses for listed movers; return the cards with their price totals."""
    return _ingest_graded(*_open_tables_and_store(spark, location, store), "movers")


def graded_sets_ingest(
    spark: SparkSession,
    location: Location,
    store: str | None = None,
    sets: Sequence[str] | None = None,
) -> DataFrame:
    """Load the given graded card sets (default: all); return the cards with their price totals."""
    return _ingest_graded(*_open_tables_and_store(spark, location, store), "sets", sets)


def search_archive_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Archive every card in the search results; return the cards with their price totals."""
    return _ingest_graded(*_open_tables_and_store(spark, location, store), "search")


def term_interest_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load interest frames for watched terms; return the updated history."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_term_interest(landing, target)
    return target.read(TERM_INTEREST)


def market_interest_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load interest frames for best-seller search terms; return all snapshots of each series."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_market_interest(landing, target)
    return target.read(MARKET_INTEREST)


def listing_ingest(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load marketplace search results; return the daily snapshots joined to their listings."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_listings(landing, target)
    return target.read(LISTING_SNAPSHOTS).join(target.read(LISTINGS), "listing_id")


def marketplace_refresh(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load listings, snapshots and keyword metrics; return the daily keyword rankings."""
    landing, target = _open_tables_and_store(spark, location, store)
    refresh_marketplace(landing, target)
    return target.read(KEYWORD_HISTORY).select(
        *KEYWORD_HISTORY.key, "listings", "median_price_mxn", "units_sold", "rank"
    )


def daily_refresh(
    spark: SparkSession,
    location: Location,
    store: str | None = None,
    full: bool = False,
) -> DataFrame:
    """Run all card and interest loads as one restartable refresh; return changes per table."""
    landing, target = _open_tables_and_store(spark, location, store)
    refresh = Refresh(landing, target, full)
    raise_if_incomplete(refresh.run())
    return refresh.changes()


def store_change_log(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load cards and prices one capture date at a time; return each load's inserts and updates."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_by_day(landing, target)
    return target.read(CHANGE_LOG).drop("table_version")


def archive_search(
    spark: SparkSession, location: Location, store: str | None = None, count: int = 5
) -> DataFrame:
    """Archive and index cards from search results; return substring matches for each search."""
    landing, target = _open_tables_and_store(spark, location, store)
    archive.load_archive(landing, target)
    search_requests = search.extract_search_requests(landing.read(FEED_RESPONSES))
    cards = target.read(GRADED_CARDS)
    languages = target.read(CARD_LANGUAGES)
    return search.find_cards_by_substring(
        search_requests, cards, archive.get_text_index(target), languages, count
    )


def watchlist_price_report(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Load per-card price history; return each watched card's latest price and historical range."""
    landing, target = _open_tables_and_store(spark, location, store)
    load_history(landing, target)
    watched_cards = watchlists.get_watched_card_ids(
        target.read(GRADED_WATCH), target.read(WATCH_MATCHES)
    )
    prices = target.matching(
        CARD_HISTORY, watched_cards.select("tcgplayer_id").distinct()
    )
    return history.compute_watchlist_price_ranges(
        watched_cards, history.filter_priced_rows(prices)
    )


def merge_catalog(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Upsert only the catalog; existing cards update just name, rarity, URL and ``last_seen``."""
    landing, target = _open_tables_and_store(spark, location, store)
    active_sets = watchlists.active_sets(landing.read(CATALOG_WATCH_SETS))
    with staged(catalog.parse(landing.read(FEED_RESPONSES), prices=False)) as entries:
        target.upsert(CATALOG_CARDS, catalog.card_writes(entries, active_sets))
    return target.read(CATALOG_CARDS)


def merge_variant_prices(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Upsert only the daily variant prices, keeping the latest fetch per key and day."""
    landing, target = _open_tables_and_store(spark, location, store)
    active_sets = watchlists.active_sets(landing.read(CATALOG_WATCH_SETS))
    with staged(catalog.parse(landing.read(FEED_RESPONSES))) as entries:
        target.upsert(
            VARIANT_PRICES,
            catalog.build_price_writes(catalog.card_writes(entries, active_sets)),
        )
    return target.read(VARIANT_PRICES)


def merge_graded_cards(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Upsert only the graded cards, from all four feeds; ``number`` is set on insert only."""
    landing, target = _open_tables_and_store(spark, location, store)
    active_cards = watchlists.active_cards(landing.read(GRADED_WATCH))
    with staged(graded.parse(landing.read(FEED_RESPONSES), grades=False)) as entries:
        target.upsert(GRADED_CARDS, graded.card_writes(entries, active_cards))
    return target.read(GRADED_CARDS)


def merge_grade_prices(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Upsert only the daily grade prices, from all four feeds, keeping each day's latest write."""
    landing, target = _open_tables_and_store(spark, location, store)
    active_cards = watchlists.active_cards(landing.read(GRADED_WATCH))
    with staged(graded.parse(landing.read(FEED_RESPONSES))) as entries:
        target.upsert(
            GRADE_PRICES, graded.price_writes(graded.card_writes(entries, active_cards))
        )
    return target.read(GRADE_PRICES)


def snapshot_store_scan(
    spark: SparkSession,
    location: Location,
    store: str | None = None,
    columns: Sequence[str] = _SCAN_COLUMNS,
    first_day: date | None = None,
    grades: Sequence[str] = RESALE_GRADES,
) -> DataFrame:
    """Copy grade prices to a date-partitioned store; read back the given columns, days and grades.

    Defaults to the last month. Earlier partitions are pruned without listing their directories.
    """
    source, target = _open_tables_and_store(spark, location, store)
    target.replace(GRADE_PRICES, source.read(GRADE_PRICES))
    reopened_store = Store(spark, target.path)
    prices = reopened_store.since(
        GRADE_PRICES,
        first_day
        or reopened_store.today(GRADE_PRICES) - timedelta(MONTH_LOOKBACK_DAYS),
    )
    return prices.where(F.col("grade").isin(list(grades))).select(*columns)


def _open_tables_and_store(
    spark: SparkSession, location: Location, store: str | None
) -> tuple[Tables, Store]:
    tables = open_tables(spark, location)
    return tables, open_store(tables, store)


def _ingest_graded(
    landing: Tables, target: Store, job: str, sets: Sequence[str] | None = None
) -> DataFrame:
    load_graded(landing, target, [job], sets)
    return _with_price_totals(
        target,
        GRADED_CARDS,
        GRADE_PRICES,
        "grade_rows",
        "sum(median_usd) AS median_total",
    )


def _with_price_totals(
    store: Store,
    cards_table: Table,
    prices_table: Table,
    count_alias: str,
    total_expr: str,
) -> DataFrame:
    """Return each stored card with its price row count and total, to reconcile the two tables."""
    totals = (
        store.read(prices_table)
        .groupBy(*cards_table.key)
        .agg(F.count("*").alias(count_alias), F.expr(total_expr))
    )
    return (
        store.read(cards_table)
        .join(totals, list(cards_table.key), "left")
        .fillna(0, [count_alias])
    )
