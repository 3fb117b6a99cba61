"""Maintain a copy of the grade prices clustered by card for fast history lookups.

The daily snapshots suit single-day reports, but spread each card across one file per day. This
copy is partitioned by month and card bucket, with each card's rows stored contiguously.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardtide.feeds import graded
from cardtide.feeds.responses import WATCH, filter_by_feeds
from cardtide.loads.cards import load_graded
from cardtide.loads.reports import JobReport
from cardtide.loads.steps import StepRunner
from cardtide.operators.merge import fetch_order
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.sources.following import consume_changes, is_up_to_date, upsert_derived
from cardtide.tables import (
    CARD_HISTORY,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_WATCH,
    WATCH_MATCHES,
)

_INPUT_TABLES = (FEED_RESPONSES, GRADED_WATCH)


def load_history(landing: Tables, store: Store) -> list[JobReport]:
    """Load the graded feeds, upsert changed prices into card history, and save lookup matches."""
    runner = StepRunner(landing, store, _INPUT_TABLES)

    def upsert_card_history(changes: DataFrame) -> None:
        upsert_derived(store, CARD_HISTORY, changes, hot_keys=False)

    def load_prices() -> list[JobReport]:
        reports = runner.run("graded", load_graded, *_INPUT_TABLES)
        consume_changes(store, GRADE_PRICES, CARD_HISTORY, upsert_card_history)
        return reports

    def load_matches() -> list[JobReport]:
        return runner.run("matches", _save_lookup_matches, *_INPUT_TABLES)

    return sum(run_concurrently(store.spark, load_prices, load_matches), [])


def read_card_prices(tables: Tables, card_ids: Sequence[str] | None) -> DataFrame:
    """Read prices for all cards, or look up ``card_ids``, using card history if it is current."""
    if card_ids is None:
        return tables.read(GRADE_PRICES)
    is_history_current = is_up_to_date(tables, GRADE_PRICES, CARD_HISTORY)
    return tables.lookup(CARD_HISTORY if is_history_current else GRADE_PRICES, card_ids)


def _save_lookup_matches(landing: Tables, store: Store) -> list[JobReport]:
    """Save the watchlist and each lookup's latest match, so reports need only the store."""
    responses = filter_by_feeds(landing.read(FEED_RESPONSES), WATCH)
    matches = graded.parse_lookup_cards(responses, WATCH).where(
        "tcgplayer_id IS NOT NULL"
    )
    store.upsert(WATCH_MATCHES, matches.select("*", fetch_order()), responses)
    store.replace(GRADED_WATCH, landing.read(GRADED_WATCH))
    return []
