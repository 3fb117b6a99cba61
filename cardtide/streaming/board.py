"""The quote board: the two latest prices of each graded series, updated as responses arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.analytics.changes import get_last_two_prices, update_last_two_prices
from cardtide.scratch import staged
from cardtide.sources import Store, Tables
from cardtide.sources.following import consume_changes, is_up_to_date, upsert_derived
from cardtide.streaming.ingest import stream_graded
from cardtide.tables import GRADE_PRICES, QUOTE_BOARD, Table

PRICE_REMOVED_CONDITION = (
    "old.previous_on IS NOT NULL AND (previous_on >= old.previous_on) IS NOT TRUE"
)


def stream_board(responses: DataFrame, watch: Tables, store: Store) -> None:
    """Update the graded tables, the exchange rates and the quote board on every micro-batch."""
    stream_graded(responses, watch, store, after_prices=lambda: update_board(store))
    update_board(store)


def update_board(store: Store) -> None:
    """Update the series whose prices changed. A series with no remaining prices is set to nulls."""

    def process_changes(changed_df: DataFrame) -> None:
        if not store.has(QUOTE_BOARD):
            store.replace(QUOTE_BOARD, get_last_two_prices(changed_df))
            return
        with revising(
            store, QUOTE_BOARD, changed_df, PRICE_REMOVED_CONDITION
        ) as quotes_df:
            upsert_derived(store, QUOTE_BOARD, quotes_df, hot_keys=False)

    consume_changes(store, GRADE_PRICES, QUOTE_BOARD, process_changes)


def latest_quotes(tables: Tables) -> DataFrame:
    """Return the stored board if it is up to date, otherwise compute it from the price history."""
    if is_up_to_date(tables, GRADE_PRICES, QUOTE_BOARD):
        return tables.read(QUOTE_BOARD).where("captured_on IS NOT NULL")
    return get_last_two_prices(tables.read(GRADE_PRICES))


@contextmanager
def revising(
    store: Store, board: Table, changed: DataFrame, doubt: str
) -> Iterator[DataFrame]:
    """Yield updated quotes for the series that have price rows in ``changed``.

    Those rows and the two prices in ``board`` are almost always sufficient. Only series matching
    the SQL condition ``doubt`` are recomputed from the stored history.
    """
    current_df = store.matching(board, changed.select(*GRADE_SERIES))
    observation = Observation()
    updated_df = update_last_two_prices(changed, current_df).selectExpr(
        "*", f"({doubt}) IS TRUE AS unsure"
    )
    with staged(
        updated_df.observe(observation, F.count_if("unsure").alias("n")), store.spark
    ) as quotes_df:
        if not observation.get["n"]:
            yield quotes_df
            return
        history_df = store.matching(
            GRADE_PRICES, quotes_df.where("unsure").select(*GRADE_SERIES)
        )
        with staged(
            update_last_two_prices(history_df, current_df.limit(0))
        ) as recomputed_df:
            yield quotes_df.where("NOT unsure").drop("unsure").unionByName(
                recomputed_df
            )
