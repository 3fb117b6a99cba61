"""Manually maintained watchlists in a common schema: ``watch_id``, ``request_key``, ``label``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.operators.skew import join_dense, join_skewed


def active_sets(watch_sets: DataFrame) -> DataFrame:
    return _filter_active_entries(watch_sets, "set_id")


def active_cards(watch_cards: DataFrame) -> DataFrame:
    """Return the active card entries, keyed by card id or, if it is missing, by search name."""
    return _filter_active_entries(
        watch_cards, "coalesce(nullif(tcgplayer_id, ''), search_name)"
    )


def get_watched_card_ids(watch_cards: DataFrame, matches: DataFrame) -> DataFrame:
    """Resolve each active entry to its latest lookup match, falling back to its configured id."""
    configured_ids = watch_cards.selectExpr(
        "id AS watch_id", "nullif(tcgplayer_id, '') AS own_id"
    )
    entries = active_cards(watch_cards).join(configured_ids, "watch_id")
    return join_skewed(entries, matches, ["request_key"], "left").selectExpr(
        "watch_id", "coalesce(tcgplayer_id, own_id) AS tcgplayer_id"
    )


def active_terms(watch_terms: DataFrame) -> DataFrame:
    return _filter_active_entries(watch_terms, "term")


def filter_watched(
    df: DataFrame, active_entries: DataFrame, dense: bool = False
) -> DataFrame:
    """Return the rows whose ``request_key`` matches an active watchlist entry.

    Set ``dense`` for rows that take few bytes each, so that the join is sized by row count.
    """
    join_fn = join_dense if dense else join_skewed
    return join_fn(df, active_entries.select("request_key").distinct(), ["request_key"])


def with_watcher_count(df: DataFrame, active_entries: DataFrame) -> DataFrame:
    """Add ``watchers``, the number of active entries that match the row's ``request_key``."""
    watcher_counts = active_entries.groupBy("request_key").agg(
        F.count("*").alias("watchers")
    )
    return join_skewed(df, watcher_counts, ["request_key"], "left").fillna(
        0, ["watchers"]
    )


def count_watch_entries(active_entries: DataFrame) -> Column:
    return active_entries.agg(F.count("*")).scalar()


def _filter_active_entries(watchlist: DataFrame, request_key_sql: str) -> DataFrame:
    """Return the entries whose ``active`` flag is true. Null is treated as inactive."""
    return watchlist.where("active").selectExpr(
        "id AS watch_id", f"{request_key_sql} AS request_key", "label"
    )
