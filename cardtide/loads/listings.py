"""Load marketplace listings, their daily snapshots, and statistics per search term and keyword."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardtide.analytics import listings
from cardtide.loads.keywords import KEYWORD_LISTS, has_ranking, rank_keywords
from cardtide.loads.reports import JobReport
from cardtide.loads.steps import StepRunner
from cardtide.operators.merge import WRITE_ORDER, fetch_order, write_order
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import (
    LISTING_RESULTS,
    LISTING_SIGHTINGS,
    LISTING_SNAPSHOTS,
    LISTINGS,
    TERM_STATS,
)


def load_listings(landing: Tables, store: Store) -> list[JobReport]:
    """Upsert each listing's latest title and latest metrics per day. Missing values stay null.

    The results are read once and deduplicated to one row per listing and day. That row is upserted
    into the listings table at both its first and last fetch time, so batches can arrive in any
    order.
    """
    latest = F.max(
        F.struct("fetched_at", "ingest_seq", "title", *LISTING_SNAPSHOTS.keep_last)
    )
    deduplicated = (
        listings.with_capture_date(landing.read(LISTING_RESULTS))
        .groupBy(*LISTING_SNAPSHOTS.key)
        .agg(
            latest.alias("newest"),
            F.min("fetched_at").alias("first_seen"),
            F.count("*").alias("n"),
        )
        .selectExpr("* EXCEPT (newest)", "newest.*", "newest.fetched_at AS last_seen")
    )
    first_seen_order = write_order("unix_micros(first_seen)", "ingest_seq")
    write_orders = F.explode(F.array(first_seen_order, fetch_order()))
    observation = Observation()
    with staged(
        deduplicated.observe(observation, F.expr("coalesce(sum(n), 0) AS results"))
    ) as daily_rows:
        run_concurrently(
            store.spark,
            lambda: store.upsert(
                LISTINGS, daily_rows.withColumn(WRITE_ORDER, write_orders), daily_rows
            ),
            lambda: store.upsert(
                LISTING_SNAPSHOTS, daily_rows.select("*", fetch_order())
            ),
        )
    return [JobReport("listings", True, observation.get)]


def refresh_marketplace(landing: Tables, store: Store) -> list[JobReport]:
    """Load new listing files and update the daily statistics for search terms and keywords.

    An interrupted ranking is completed first, before this load changes its inputs.
    """
    if has_ranking(store):
        rank_keywords(store)
    runner = StepRunner(landing, store, (LISTING_RESULTS, *KEYWORD_LISTS))

    def load_listings_and_rank_keywords() -> list[JobReport]:
        reports, _ = run_concurrently(
            store.spark,
            lambda: runner.run("listings", load_listings, LISTING_RESULTS),
            lambda: runner.run("keyword_lists", _copy_keyword_lists, *KEYWORD_LISTS),
        )
        return [*reports, rank_keywords(store)]

    reports, term_reports = run_concurrently(
        store.spark,
        load_listings_and_rank_keywords,
        lambda: runner.run("search_terms", _aggregate_terms, LISTING_RESULTS),
    )
    return reports + term_reports


def _aggregate_terms(landing: Tables, store: Store) -> list[JobReport]:
    """Update daily term stats. Term-listing pairs are stored so late data can correct its day."""
    sightings = listings.with_capture_date(landing.read(LISTING_RESULTS)).select(
        "*", fetch_order()
    )
    previous_version = store.version(LISTING_SIGHTINGS)
    store.upsert(LISTING_SIGHTINGS, sightings)
    days = store.rewritten_since(LISTING_SIGHTINGS, previous_version)
    store.replace(
        TERM_STATS,
        listings.compute_term_stats(store.read(LISTING_SIGHTINGS, only=days)),
    )
    return [JobReport("search terms", True, {"days": len(days)})]


def _copy_keyword_lists(landing: Tables, store: Store) -> list[JobReport]:
    """Copy the watchlists into the store, so keyword reports need only the store."""
    for table in KEYWORD_LISTS:
        store.replace(table, landing.read(table))
    return []
