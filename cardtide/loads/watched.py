"""Snapshot each step's active watchlist keys, so a watchlist change backfills only added keys.

A watchlist only filters which landed rows are loaded, and loads never delete. A watchlist change
can therefore affect the stored tables only through newly active request keys.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from cardtide.feeds import watchlists
from cardtide.feeds.interest import TERMS_JOB
from cardtide.feeds.responses import CATALOG, WATCH
from cardtide.operators.membership import prefilter_by_values
from cardtide.operators.skew import join_skewed
from cardtide.sources import Tables
from cardtide.tables import (
    CATALOG_WATCH_SETS,
    FEED_RESPONSES,
    GRADED_WATCH,
    INTEREST_FRAMES,
    TRENDS_WATCH_TERMS,
    Table,
)


class _WatchlistScope(NamedTuple):
    """The subset of a landed table that a watchlist's active entries filter."""

    table: Table
    condition: str
    active: Callable[[DataFrame], DataFrame]


_WATCHLIST_SCOPES = {
    CATALOG_WATCH_SETS: _WatchlistScope(
        FEED_RESPONSES, f"feed = '{CATALOG}'", watchlists.active_sets
    ),
    GRADED_WATCH: _WatchlistScope(
        FEED_RESPONSES, f"feed = '{WATCH}'", watchlists.active_cards
    ),
    TRENDS_WATCH_TERMS: _WatchlistScope(
        INTEREST_FRAMES, f"job = '{TERMS_JOB}'", watchlists.active_terms
    ),
}


def get_filtering_watchlists(inputs: Collection[Table]) -> list[Table]:
    """Return the watchlists in ``inputs`` that filter another table in ``inputs``."""
    return [
        watchlist
        for watchlist, scope in _WATCHLIST_SCOPES.items()
        if watchlist in inputs and scope.table in inputs
    ]


class WatchedKeys:
    """A persisted snapshot of the active request keys in a set of watchlists."""

    def __init__(self, landing: Tables, lists: Collection[Table], path: str):
        self.landing = landing
        self.lists = lists
        self.path = path

    def take(self) -> None:
        """Write a snapshot of the currently active keys."""
        key_dfs = []
        for watchlist in self.lists:
            active_entries = _WATCHLIST_SCOPES[watchlist].active(
                self.landing.read(watchlist)
            )
            key_dfs.append(
                active_entries.selectExpr(f"'{watchlist.name}' AS list", "request_key")
            )
        reduce(DataFrame.union, key_dfs).where("request_key IS NOT NULL").write.parquet(
            self.path
        )

    def new_runs(self, table: Table, previous: WatchedKeys) -> list[DataFrame]:
        """Return, per watchlist, each ``run_id`` in ``table`` that fetched a newly active key.

        Only the key and ID columns of the landed rows are read, never the response bodies.
        """
        run_dfs = []
        for watchlist in (
            candidate
            for candidate in self.lists
            if _WATCHLIST_SCOPES[candidate].table is table
        ):
            added_keys = self._of(watchlist).subtract(previous._of(watchlist))
            rows = self.landing.read(table).where(
                _WATCHLIST_SCOPES[watchlist].condition
            )
            requests = (
                prefilter_by_values(rows, "request_key", added_keys)
                .select("request_key", "run_id")
                .distinct()
            )
            run_dfs.append(
                join_skewed(requests, added_keys, ["request_key"], "semi").select(
                    "run_id"
                )
            )
        return run_dfs

    def _of(self, watchlist: Table) -> DataFrame:
        snapshot = self.landing.spark.read.schema(
            "list string, request_key string"
        ).parquet(self.path)
        return snapshot.where(f"list = '{watchlist.name}'").select("request_key")
