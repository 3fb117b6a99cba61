"""Replay queries: each runs an archived table through a stream and returns the stream's output.

The table is replayed in its original order, split into ``deliveries`` batches. After each batch,
the stream restarts from its checkpoint. Results go to a new store in shared scratch space; to
stream from a live landing area, use ``python -m cardtide stream``.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cardtide.loads.interest import plan_term_requests
from cardtide.plans import prices
from cardtide.scratch import scratch_path
from cardtide.sources import Folder, Location, Tables, open_store, open_tables
from cardtide.streaming import alerts, board, ingest, monitors
from cardtide.streaming.runner import replay
from cardtide.tables import (
    CATALOG_CARDS,
    FEED_HEALTH,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    INTEREST_FRAMES,
    MARKET_INTEREST,
    MOVER_PROGRESS,
    PRICE_DROP_ALERTS,
    TERM_INTEREST,
    VARIANT_PRICES,
    Table,
)

DEFAULT_DELIVERIES = 3


def stream_graded_ingest(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream the four graded feeds into their tables; return the prices with card names."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for responses in _replay_as_streams(archive, FEED_RESPONSES, deliveries):
        ingest.stream_graded(responses, archive, store)
    cards = store.read(GRADED_CARDS).select("tcgplayer_id", "name", "last_seen")
    return store.read(GRADE_PRICES).join(cards, "tcgplayer_id", "left")


def stream_catalog_ingest(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream catalog pages into their tables; return the prices with card and set names."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for responses in _replay_as_streams(archive, FEED_RESPONSES, deliveries):
        ingest.stream_catalog(responses, archive, store)
    cards = store.read(CATALOG_CARDS).select("card_id", "name", "set_name")
    return store.read(VARIANT_PRICES).join(cards, "card_id", "left")


def stream_interest_ingest(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream interest frames into both interest tables; return the union of the two."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    requests = plan_term_requests(store)
    for frames in _replay_as_streams(archive, INTEREST_FRAMES, deliveries):
        ingest.stream_interest(frames, archive, store, requests)
    market_interest = store.read(MARKET_INTEREST).selectExpr(
        f"'{MARKET_INTEREST.name}' AS target",
        "search_term AS term",
        "trend_date",
        "captured_on",
        "tcgplayer_id",
        "interest_mx AS interest",
    )
    term_interest = store.read(TERM_INTEREST).selectExpr(
        f"'{TERM_INTEREST.name}' AS target", "*"
    )
    return market_interest.unionByName(term_interest, allowMissingColumns=True)


def stream_mover_progress(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Match mover lists to detail responses as they arrive; return each mover's lookup status."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for responses in _replay_as_streams(archive, FEED_RESPONSES, deliveries):
        monitors.stream_progress(responses, store)
    return store.read(MOVER_PROGRESS)


def stream_feed_health(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Aggregate incoming responses; return each feed's hourly volume, failures and throttling."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for responses in _replay_as_streams(archive, FEED_RESPONSES, deliveries):
        monitors.stream_health(responses, store)
    return store.read(FEED_HEALTH)


def stream_price_drop_alerts(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream snapshots in date order; return each drop of 10% or more from the previous price."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for snapshots in _replay_as_streams(
        archive, GRADE_PRICES, deliveries, "unix_date(captured_on)"
    ):
        alerts.stream_alerts(snapshots, store)
    return store.read(PRICE_DROP_ALERTS)


def stream_quote_board(
    spark: SparkSession, location: Location, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Stream prices, exchange rates and drop alerts into one store; return its quote board."""
    archive = open_tables(spark, location)
    store = open_store(archive)
    for responses in _replay_as_streams(archive, FEED_RESPONSES, deliveries):
        board.stream_board(responses, archive, store)
    return prices.quote_board(spark, store)


def _replay_as_streams(
    archive: Tables, table: Table, deliveries: int, sequence_expr: str = "ingest_seq"
) -> Iterator[DataFrame]:
    landing = Folder(archive.spark, scratch_path(archive.spark, "landing"))
    for source in replay(archive, table, landing, sequence_expr, deliveries):
        yield source.read_stream(table)
