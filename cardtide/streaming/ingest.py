"""Streaming ingestion into the stored tables, using the same transforms as the batch loads.

Merges resolve conflicts by write order, so late and replayed rows need no special handling.
Responses that depend on other responses do: a page is valid only after its preceding pages, and a
mover's detail only with its list entry. These go through :mod:`cardtide.streaming.memory`.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from cardtide.feeds import catalog, graded, interest, watchlists
from cardtide.feeds.responses import SEARCH, WATCH, filter_by_feeds
from cardtide.loads.cards import save_catalog, save_graded, save_rates
from cardtide.loads.interest import plan_term_requests
from cardtide.operators.merge import WRITE_ORDER
from cardtide.operators.skew import repartition_micro_batch
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.streaming.memory import settling
from cardtide.streaming.runner import catch_up
from cardtide.tables import (
    CATALOG_STREAM_STATE,
    CATALOG_WATCH_SETS,
    GRADED_STREAM_STATE,
    GRADED_WATCH,
    MARKET_INTEREST,
    TERM_INTEREST,
    TRENDS_WATCH_TERMS,
    Table,
)


def stream_catalog(responses: DataFrame, watch: Tables, store: Store) -> None:
    """Upsert a stream of responses into the catalog and its variant prices."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        active_df = watchlists.active_sets(watch.read(CATALOG_WATCH_SETS))
        with staged(catalog.parse(batch_df), store.spark) as staged_df:
            with settling(store, CATALOG_STREAM_STATE, staged_df) as ready_df:
                save_catalog(
                    store,
                    ready_df,
                    catalog.build_watched_card_writes(ready_df, active_df),
                )

    catch_up(responses, store, "catalog", process_batch)


def stream_graded(
    responses: DataFrame,
    watch: Tables,
    store: Store,
    after_prices: Callable[[], None] = lambda: None,
) -> None:
    """Upsert a stream of responses into the graded cards, their prices and the exchange rates."""

    def save_cards(batch_df: DataFrame) -> None:
        active_df = watchlists.active_cards(watch.read(GRADED_WATCH))
        entries_df = graded.parse(repartition_micro_batch(batch_df, "ingest_seq"))
        with staged(entries_df, store.spark) as staged_df, ExitStack() as state_stack:
            ready_df = state_stack.enter_context(
                settling(store, GRADED_STREAM_STATE, staged_df)
            )
            accepted_df = filter_by_feeds(staged_df, SEARCH).union(ready_df)
            cards_df = graded.build_card_writes(accepted_df).union(
                graded.build_watch_writes(staged_df, active_df)
            )
            save_graded(
                store, filter_by_feeds(staged_df, WATCH).union(accepted_df), cards_df
            )
            run_concurrently(store.spark, state_stack.close, after_prices)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            store.spark,
            lambda: save_cards(batch_df),
            lambda: save_rates(store, batch_df),
        )

    catch_up(responses, store, "graded", process_batch)


def stream_interest(
    frames: DataFrame, watch: Tables, store: Store, requests: DataFrame | None = None
) -> None:
    """Upsert a stream of frames into the term and market interest tables.

    Market interest covers the terms in ``requests``, which defaults to the current best sellers.
    """
    requests_df = plan_term_requests(store) if requests is None else requests

    def stage_and_upsert(table: Table, writes_df: DataFrame) -> None:
        with staged(
            writes_df.select(*table.columns, WRITE_ORDER), store.spark
        ) as staged_df:
            store.upsert(table, staged_df)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        active_df = watchlists.active_terms(watch.read(TRENDS_WATCH_TERMS))
        run_concurrently(
            store.spark,
            lambda: stage_and_upsert(
                TERM_INTEREST, interest.build_term_writes(batch_df, active_df)
            ),
            lambda: stage_and_upsert(
                MARKET_INTEREST, interest.build_market_writes(batch_df, requests_df)
            ),
        )

    catch_up(frames, store, "interest", process_batch)
