"""Incrementally update the daily keyword ranking from the stored listings and watchlists."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.analytics import listings
from cardtide.analytics.listings import SALES_WINDOW_DAYS
from cardtide.feeds import watchlists
from cardtide.functions.dates import utc_date
from cardtide.journal import Journal
from cardtide.loads.reports import JobReport
from cardtide.operators.skew import join_skewed
from cardtide.scratch import staged
from cardtide.sources import Store
from cardtide.tables import (
    CATALOG_WATCH_SETS,
    KEYWORD_HISTORY,
    LISTING_MENTIONS,
    LISTING_SNAPSHOTS,
    LISTINGS,
    TRENDS_WATCH_TERMS,
)

KEYWORD_LISTS = (TRENDS_WATCH_TERMS, CATALOG_WATCH_SETS)

_KEYWORD_KEY = ["kind", "phrase"]


def has_ranking(store: Store) -> bool:
    return _progress_journal(store).last_number() > 0


def rank_keywords(store: Store) -> JobReport:
    """Recompute only the keywords and days affected by changes since the last ranking."""
    journal = _progress_journal(store)
    last_versions = journal.read(entry_number := journal.last_number())
    versions = {
        t.name: store.version(t) for t in (LISTINGS, LISTING_SNAPSHOTS, *KEYWORD_LISTS)
    }
    days = []
    if last_versions != versions:
        terms, sets = map(store.read, KEYWORD_LISTS)
        keywords = listings.keywords(
            watchlists.active_terms(terms), watchlists.active_sets(sets)
        )
        days = (
            _rank_incrementally(store, keywords, last_versions)
            if last_versions
            else _rank_all(store, keywords)
        )
        journal.add(versions, after=entry_number)
    return JobReport("keywords", True, {"days": len(days)})


def _progress_journal(store: Store) -> Journal:
    return Journal(store.spark, f"{store.path}/steps/{KEYWORD_HISTORY.name}")


def _rank_all(store: Store, keywords: DataFrame) -> list[str]:
    days = store.rewritten_since(LISTING_SNAPSHOTS, 0)
    store.replace(LISTING_MENTIONS, listings.mentions(store.read(LISTINGS), keywords))
    stats = listings.compute_daily_keyword_stats(
        store.read(LISTING_SNAPSHOTS), store.read(LISTING_MENTIONS)
    )
    store.replace(KEYWORD_HISTORY, listings.rank_keywords_daily(stats), also=days)
    return days


def _rank_incrementally(
    store: Store, keywords: DataFrame, last_versions: dict[str, int]
) -> list[str]:
    """Rerank the affected days. Mentions are saved last, so a retry detects the same changes."""
    watchlists_changed = any(
        store.version(table) != last_versions[table.name] for table in KEYWORD_LISTS
    )
    listings_to_scan = store.changed_since(LISTINGS, last_versions[LISTINGS.name])
    listings_to_scan = store.read(LISTINGS) if watchlists_changed else listings_to_scan
    ids = listings_to_scan.select("listing_id")
    with staged(
        listings.mentions(listings_to_scan, keywords).select(*LISTING_MENTIONS.columns)
    ) as new_mentions:
        old_mentions = store.matching(LISTING_MENTIONS, ids)
        all_mentions = (
            store.read(LISTING_MENTIONS)
            .join(ids, "listing_id", "anti")
            .unionByName(new_mentions)
        )
        changed_mentions = (
            new_mentions.subtract(old_mentions)
            .union(old_mentions.subtract(new_mentions))
            .join(listings_to_scan, "listing_id")
        )
        mention_ranges = changed_mentions.select(
            *_KEYWORD_KEY, utc_date("first_seen"), utc_date("last_seen")
        )
        changed_snapshots = store.changed_since(
            LISTING_SNAPSHOTS, last_versions[LISTING_SNAPSHOTS.name]
        )
        snapshot_ranges = changed_snapshots.join(all_mentions, "listing_id").selectExpr(
            *_KEYWORD_KEY, "captured_on AS first_day", "captured_on AS last_day"
        )
        with staged(snapshot_ranges.union(mention_ranges).distinct()) as stale_ranges:
            days = _affected_days(stale_ranges)
            if days:
                _rerank_days(
                    store,
                    all_mentions,
                    stale_ranges.select(*_KEYWORD_KEY).distinct(),
                    days,
                )
        store.exchange(LISTING_MENTIONS, ids, new_mentions)
    return sorted(
        set(map(str, days)) & set(store.rewritten_since(LISTING_SNAPSHOTS, 0))
    )


def _affected_days(date_ranges: DataFrame) -> list[date]:
    """Expand the ranges to days. A snapshot affects units sold that day and for two weeks after."""
    days = F.explode(F.sequence("first_day", F.date_add("last_day", SALES_WINDOW_DAYS)))
    return [day for (day,) in date_ranges.select(days).distinct().collect()]


def _rerank_days(
    store: Store, mentions: DataFrame, stale_keywords: DataFrame, days: list[date]
) -> None:
    """Recompute the stale keywords on ``days``. Others keep their stats and are only reranked."""
    window_days = {
        str(day - timedelta(offset))
        for day in days
        for offset in range(SALES_WINDOW_DAYS + 1)
    }
    snapshots = store.read(LISTING_SNAPSHOTS, only=window_days)
    stored_stats = store.read(KEYWORD_HISTORY, only=list(map(str, days))).drop("rank")
    new_stats = listings.compute_daily_keyword_stats(
        snapshots, join_skewed(mentions, stale_keywords, _KEYWORD_KEY)
    )
    unchanged_stats = stored_stats.join(
        stale_keywords.toDF("kind", "keyword"), ["kind", "keyword"], "anti"
    )
    ranked = listings.rank_keywords_daily(
        new_stats.where(F.col("captured_on").isin(days)).unionByName(unchanged_stats)
    )
    store.replace(KEYWORD_HISTORY, ranked, also=days)
