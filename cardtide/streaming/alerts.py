"""Alerts for graded prices that fall sharply between consecutive captures.

The alert table has one row per card, grade and day. A corrected price creates or updates its own
alert and that of the next price, but alerts are never deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardtide.analytics import GRADE_SERIES
from cardtide.analytics.changes import detect_sudden_drops
from cardtide.sources import Store
from cardtide.sources.following import consume_changes, upsert_derived
from cardtide.streaming.board import PRICE_REMOVED_CONDITION, revising
from cardtide.streaming.runner import catch_up
from cardtide.tables import GRADE_PRICES, LAST_PRICES, PRICE_DROP_ALERTS


def stream_alerts(captures: DataFrame, store: Store) -> None:
    """Detect sudden drops in a stream of complete capture days arriving in date order.

    No price history is available, so days older than a series' last two prices are skipped.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with revising(store, LAST_PRICES, batch_df, doubt="false") as quotes_df:
            _emit_alerts(
                store, quotes_df, "(price.captured_on < old.previous_on) IS NOT TRUE"
            )

    catch_up(captures, store, PRICE_DROP_ALERTS.name, process_batch)


def alert_on_stored_prices(store: Store) -> None:
    """Detect sudden drops in the prices inserted or corrected since the last run."""

    def process_changes(changed_df: DataFrame) -> None:
        lookup_condition = (
            f"first_changed <= old.previous_on OR {PRICE_REMOVED_CONDITION}"
        )
        with revising(store, LAST_PRICES, changed_df, lookup_condition) as quotes_df:
            _emit_alerts(store, quotes_df, "true")

    consume_changes(store, GRADE_PRICES, PRICE_DROP_ALERTS, process_changes)


def _emit_alerts(store: Store, quotes_df: DataFrame, price_filter: str) -> None:
    """Upsert the alerts before the last prices, so a retry neither loses nor duplicates an alert."""
    prices_df = quotes_df.selectExpr(
        *GRADE_SERIES, f"inline(filter(prices, price -> {price_filter}))"
    )
    upsert_derived(store, PRICE_DROP_ALERTS, detect_sudden_drops(prices_df))
    upsert_derived(store, LAST_PRICES, quotes_df)
