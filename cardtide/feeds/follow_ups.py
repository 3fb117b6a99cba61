"""Follow-up work for the fetchers: requests to retry and cards to add to the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.pages import FETCH_KEY, find_last_pages
from cardtide.feeds.responses import (
    CATALOG,
    IS_FAILED,
    PAGED_FEEDS,
    IS_RETRYABLE,
    SEARCH,
    WATCH,
    filter_by_feeds,
)
from cardtide.feeds.watchlists import filter_watched
from cardtide.operators.ranking import first_per_key, top_n


def filter_scheduled_requests(
    requests: DataFrame, active_sets: DataFrame, active_cards: DataFrame
) -> DataFrame:
    """Drop catalog and watch requests that match no active watchlist entry."""
    active_keys = active_sets.select(F.lit(CATALOG).alias("feed"), "request_key").union(
        active_cards.select(F.lit(WATCH), "request_key")
    )
    flagged_keys = active_keys.distinct().withColumn("watched", F.lit(True))
    return (
        requests.join(flagged_keys, ["feed", "request_key"], "left")
        .where(F.col("watched") | ~F.col("feed").isin(CATALOG, WATCH))
        .drop("watched")
    )


def filter_retryable_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Keep :func:`find_unfinished_requests` rows with a missing page or a transient last error."""
    page = F.expr(f"if(feed IN {PAGED_FEEDS}, page, 1) AS page")
    retryable = F.expr(
        f"max(struct(fetched_at, ingest_seq, ({IS_RETRYABLE}) AS value)).value"
    )
    last_attempts = responses.groupBy(*FETCH_KEY, page).agg(
        retryable.alias("retryable")
    )
    return (
        requests.join(last_attempts, [*FETCH_KEY, "page"], "left")
        .where("reason = 'missing' OR retryable")
        .select(*requests.columns)
    )


def find_unfinished_requests(entries: DataFrame) -> DataFrame:
    """Return the requests that did not complete in their latest run, with the ``reason``.

    A paginated fetch resumes at the ``page`` that ``failed`` or is ``missing``. Any other request
    is ``failed`` if all its attempts in that run failed. An empty response is not a failure.
    """
    attempts = entries.groupBy(*FETCH_KEY).agg(
        F.max("fetched_at").alias("last_tried"),
        F.expr(f"bool_and({IS_FAILED}) AS all_failed"),
    )
    newest_first = (F.desc("last_tried"), F.desc("run_id"))
    latest = first_per_key(attempts, ["feed", "request_key"], *newest_first)
    return (
        latest.join(
            find_last_pages(filter_by_feeds(entries, *PAGED_FEEDS)),
            list(FETCH_KEY),
            "left",
        )
        .selectExpr(
            "feed",
            "request_key",
            "coalesce(last_page, 1) AS page",
            "coalesce(ending, if(all_failed, 'failed', NULL)) AS reason",
            "run_id",
            "last_tried",
        )
        .where("reason IN ('failed', 'missing')")
    )


def get_top_unwatched_cards(
    found_cards: DataFrame, active_cards: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` unwatched cards, ranked by how many ``searches`` returned them.

    A card is watched if an active entry has its id, or if that entry's lookup ever returned it.
    """
    search_counts = (
        filter_by_feeds(found_cards, SEARCH)
        .where("tcgplayer_id IS NOT NULL")
        .groupBy("tcgplayer_id")
        .agg(
            F.count_distinct("ingest_seq").alias("searches"),
            F.max("fetched_at").alias("last_searched"),
        )
    )
    lookups = filter_watched(filter_by_feeds(found_cards, WATCH), active_cards)
    watched_ids = (
        lookups.select("tcgplayer_id")
        .union(active_cards.select("request_key"))
        .distinct()
    )
    unwatched = search_counts.join(watched_ids, "tcgplayer_id", "left_anti")
    return top_n(unwatched, limit, F.desc("searches"), "tcgplayer_id")
