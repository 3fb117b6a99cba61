"""Pagination: determine which pages are accepted, and where and why each fetch ended.

A *fetch* is the download of one set in one run. Pages are accepted up to the first that is not
full, so a missing page invalidates all later pages and extra pages after the last are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.responses import CATALOG, ENTRY_COLUMNS, IS_FIRST_RESPONSE_ROW
from cardtide.operators.skew import join_skewed

CATALOG_PAGE_SIZE = 250
SET_PAGE_SIZE = 50

FETCH_KEY = ("run_id", "feed", "request_key")

# State of a page's best response, from worst to best. A fetch ends at its first non-full page.
_PAGE_STATES = ("missing", "failed", "empty", "complete", "full")
_MISSING, _FAILED, _EMPTY, _COMPLETE, _FULL = range(len(_PAGE_STATES))

HAS_ENTRIES = "page >= 1 AND entries > 0"
_IS_ACCEPTED = f"{HAS_ENTRIES} AND page <= last_page"
_PAGE_STATE_SQL = f"""CASE
    WHEN {HAS_ENTRIES} AND if(feed = '{CATALOG}',
        bigint(page) * {CATALOG_PAGE_SIZE} < total_count, entries >= {SET_PAGE_SIZE}) THEN {_FULL}
    WHEN {HAS_ENTRIES} THEN {_COMPLETE}
    WHEN outcome IN ('ok', 'empty') THEN {_EMPTY}
    ELSE {_FAILED} END"""


def find_last_pages(
    entries: DataFrame, start_sql: str = "1", keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each fetch's ``last_page`` (its first non-full page) and that page's ``ending`` state.

    Pages before ``start_sql`` are assumed to be full. The start page and the page after each full
    page get a ``missing`` placeholder, which any actual response overrides. Finding the first gap
    is then a simple ``min``, which avoids sorting a whole fetch in a single task. ``keep_columns``
    must be constant within a fetch.
    """
    group_keys = (*FETCH_KEY, *keep_columns)
    page_states_sql = f"""inline(array(
        struct(start AS page, {_MISSING} AS state),
        struct(bigint(page) AS page, state),
        struct(if(state = {_FULL}, page + 1L, start) AS page, {_MISSING} AS state)))"""
    return (
        entries.where(IS_FIRST_RESPONSE_ROW)
        .selectExpr(
            *group_keys,
            "page",
            f"bigint({start_sql}) AS start",
            f"{_PAGE_STATE_SQL} AS state",
        )
        .selectExpr(*group_keys, "start", page_states_sql)
        .where("page >= start")
        .groupBy(*group_keys, "page")
        .agg(F.max("state").alias("state"))
        .where(f"state < {_FULL}")
        .groupBy(*group_keys)
        .agg(
            F.expr("int(min(page)) AS last_page"),
            F.expr(f"array{_PAGE_STATES}[min_by(state, page)] AS ending"),
        )
    )


def mark_accepted(entries: DataFrame) -> DataFrame:
    """Add ``accepted``, which is true if the response has entries and all earlier pages are full."""
    last_pages = find_last_pages(entries).drop("ending")
    return join_skewed(entries, last_pages, FETCH_KEY).selectExpr(
        "* EXCEPT (last_page)", f"{_IS_ACCEPTED} AS accepted"
    )


def accepted(entries: DataFrame) -> DataFrame:
    """Return the entries on accepted pages."""
    return mark_accepted(entries).where("accepted").drop("accepted")


def summarize_fetches(entries: DataFrame) -> DataFrame:
    """Return each fetch's accepted response and entry counts, last page and end state."""
    pages = entries.where(IS_FIRST_RESPONSE_ROW).select(*ENTRY_COLUMNS).distinct()
    return (
        join_skewed(pages, find_last_pages(pages), FETCH_KEY)
        .groupBy(*FETCH_KEY, "last_page", "ending")
        .agg(
            F.expr(f"count_if({_IS_ACCEPTED}) AS accepted"),
            F.expr(f"sum(if({_IS_ACCEPTED}, entries, 0)) AS entries"),
        )
        .select(*FETCH_KEY, "accepted", "entries", "last_page", "ending")
    )
