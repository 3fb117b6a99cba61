"""The data model: every table's declared schema, key and merge rule."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(12,2)"


@dataclass(frozen=True)
class Partition:
    """A stored table's partition column and the SQL expression that computes it."""

    name: str
    type: str
    expression: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition, including upsert rules for tables that loads write to.

    ``key`` is the primary key. Columns in ``keep_first`` are first-write-wins; all others are
    last-write-wins. A late-arriving or redelivered first write still takes effect, unless
    ``first_is_final`` is set.

    Within a partition, rows are bucketed by ``bucket_by``, which defaults to the first key column.
    The sum of the ``control`` column is the control total used to reconcile the table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    keep_first: tuple[str, ...] = ()
    first_is_final: bool = False
    partition: Partition | None = None
    bucket_by: str | None = None
    control: str | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.columns)

    @property
    def keep_last(self) -> tuple[str, ...]:
        return tuple(
            name for name in self.columns if name not in self.key + self.keep_first
        )

    @property
    def content(self) -> tuple[str, ...]:
        """The columns compared for change detection."""
        return self.keep_first + self.keep_last or self.key

    @property
    def bucket_column(self) -> str:
        return self.bucket_by or self.key[0]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {type_}" for name, type_ in columns.items())


BY_CAPTURE_DAY = Partition("captured_on", "date", "captured_on")
BY_CAPTURE_MONTH = Partition("capture_month", "date", "trunc(captured_on, 'month')")
BY_TREND_MONTH = Partition("trend_month", "date", "trunc(trend_date, 'month')")
BY_HOUR_DAY = Partition(
    "hour_day",
    "date",
    "date_from_unix_date(int(floor(unix_seconds(hour_start) / 86400)))",
)
BY_LOAD_DAY = Partition("loaded_on", "date", "loaded_on")
BY_RUN = Partition("run_block", "bigint", "shiftright(run_id, 4)")

# Landing tables: raw data, as fetched. Rows may arrive late or be redelivered unchanged.

FEED_RESPONSES = Table(
    "feed_responses",
    {
        "ingest_seq": "bigint",
        "run_id": "bigint",
        "feed": "string",
        "request_key": "string",
        "language": "string",
        "page": "int",
        "status": "int",
        "body": "string",
        "fetched_at": "timestamp",
    },
)

INTEREST_FRAMES = Table(
    "interest_frames",
    {
        "ingest_seq": "bigint",
        "run_id": "bigint",
        "job": "string",
        "request_key": "string",
        "fetched_at": "timestamp",
        "failed": "boolean",
        "trend_date": "date",
        "cells": "array<struct<name: string, value: double>>",
    },
)

LISTING_RESULTS = Table(
    "listing_results",
    {
        "ingest_seq": "bigint",
        "listing_id": "bigint",
        "search_term": "string",
        "title": "string",
        "price_mxn": MONEY,
        "sold_quantity": "int",
        "available_quantity": "int",
        "visits": "int",
        "fetched_at": "timestamp",
    },
)

LANDED_TABLES = (FEED_RESPONSES, INTEREST_FRAMES, LISTING_RESULTS)

# Watchlists: manually maintained tables that tell the fetchers what to request.

CATALOG_WATCH_SETS = Table(
    "catalog_watch_sets",
    {"id": "bigint", "set_id": "string", "label": "string", "active": "boolean"},
    key=("id",),
)

GRADED_WATCH = Table(
    "graded_watch",
    {
        "id": "bigint",
        "tcgplayer_id": "string",
        "search_name": "string",
        "label": "string",
        "active": "boolean",
    },
    key=("id",),
)

TRENDS_WATCH_TERMS = Table(
    "trends_watch_terms",
    {"id": "bigint", "term": "string", "label": "string", "active": "boolean"},
    key=("id",),
)

WATCHLISTS = (CATALOG_WATCH_SETS, GRADED_WATCH, TRENDS_WATCH_TERMS)

# Stored tables: maintained by the batch loads and streaming jobs.

CATALOG_CARDS = Table(
    "catalog_cards",
    {
        "card_id": "string",
        "name": "string",
        "set_name": "string",
        "set_id": "string",
        "number": "string",
        "rarity": "string",
        "image_small": "string",
        "tcgplayer_url": "string",
        "release_date": "date",
        "last_seen": "timestamp",
    },
    key=("card_id",),
    keep_first=("set_name", "set_id", "number", "image_small", "release_date"),
)

VARIANT_PRICES = Table(
    "catalog_price_snapshots",
    {
        "card_id": "string",
        "captured_on": "date",
        "variant": "string",
        "market_usd": MONEY,
        "low_usd": MONEY,
        "mid_usd": MONEY,
        "high_usd": MONEY,
    },
    key=("card_id", "captured_on", "variant"),
    partition=BY_CAPTURE_DAY,
    control="market_usd",
)

GRADED_CARDS = Table(
    "graded_cards",
    {
        "tcgplayer_id": "string",
        "name": "string",
        "set_name": "string",
        "number": "string",
        "rarity": "string",
        "image_url": "string",
        "market_usd": MONEY,
        "last_seen": "timestamp",
    },
    key=("tcgplayer_id",),
    keep_first=("number",),
    control="market_usd",
)

GRADE_PRICES = Table(
    "graded_price_snapshots",
    {
        "tcgplayer_id": "string",
        "captured_on": "date",
        "grade": "string",
        "median_usd": MONEY,
        "average_usd": MONEY,
        "sales_count": "int",
    },
    key=("tcgplayer_id", "captured_on", "grade"),
    partition=BY_CAPTURE_DAY,
    control="median_usd",
)

TERM_INTEREST = Table(
    "trends_snapshots",
    {"term": "string", "trend_date": "date", "interest": "int"},
    key=("term", "trend_date"),
    partition=BY_TREND_MONTH,
    control="interest",
)

MARKET_INTEREST = Table(
    "market_trends",
    {
        "search_term": "string",
        "trend_date": "date",
        "captured_on": "date",
        "tcgplayer_id": "string",
        "card_name": "string",
        "interest_mx": "int",
    },
    key=("search_term", "trend_date", "captured_on"),
    # A term's card is looked up in the best sellers at load time, so it may differ on a reload.
    keep_first=("tcgplayer_id", "card_name"),
    first_is_final=True,
    partition=BY_CAPTURE_DAY,
    control="interest_mx",
)

EXCHANGE_RATES = Table(
    "exchange_rates",
    {
        "ingest_seq": "bigint",
        "fetched_at": "timestamp",
        "mxn": "double",
        "jpy": "double",
    },
    key=("ingest_seq",),
)

LISTINGS = Table(
    "listings",
    {
        "listing_id": "bigint",
        "title": "string",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    key=("listing_id",),
    keep_first=("first_seen",),
)

LISTING_SNAPSHOTS = Table(
    "listing_snapshots",
    {
        "listing_id": "bigint",
        "captured_on": "date",
        "price_mxn": MONEY,
        "sold_quantity": "int",
        "available_quantity": "int",
        "visits": "int",
    },
    key=("listing_id", "captured_on"),
    partition=BY_CAPTURE_DAY,
)

LISTING_SIGHTINGS = Table(
    "listing_sightings",
    {
        "search_term": "string",
        "captured_on": "date",
        "listing_id": "bigint",
        "price_mxn": MONEY,
        "sold_quantity": "int",
    },
    key=("search_term", "captured_on", "listing_id"),
    partition=BY_CAPTURE_DAY,
    bucket_by="listing_id",
)

TERM_STATS = Table(
    "term_daily_stats",
    {
        "search_term": "string",
        "captured_on": "date",
        "listings": "bigint",
        "median_price_mxn": "double",
        "sold_total": "bigint",
    },
    key=("search_term", "captured_on"),
    partition=BY_CAPTURE_DAY,
)

KEYWORD_STATS = Table(
    "keyword_daily_stats",
    {
        "kind": "string",
        "keyword": "string",
        "captured_on": "date",
        "listings": "bigint",
        "units_sold": "bigint",
        "median_price_mxn": "double",
        "rank": "bigint",
    },
    key=("kind", "keyword", "captured_on"),
    partition=BY_CAPTURE_DAY,
    bucket_by="keyword",
)

# The KEYWORD_STATS metrics for every day, aggregated over the listings seen on that day.
KEYWORD_HISTORY = replace(KEYWORD_STATS, name="keyword_history")

TERM_REQUESTS = Table(
    "term_requests",
    {
        "search_term": "string",
        "tcgplayer_id": "string",
        "card_name": "string",
        "card_rank": "int",
        "term_no": "int",
        "batch": "int",
    },
    key=("search_term",),
)

CHANGE_LOG = Table(
    "change_log",
    {
        "loaded_on": "date",
        "table_name": "string",
        "item_id": "string",
        "series": "string",
        "action": "string",
        "changed_columns": "string",
        "old_usd": MONEY,
        "new_usd": MONEY,
        "table_version": "bigint",
    },
    key=("item_id", "table_name", "series", "loaded_on", "table_version"),
    partition=BY_LOAD_DAY,
)

CARD_LANGUAGES = Table(
    "card_languages",
    {"tcgplayer_id": "string", "language": "string"},
    key=("tcgplayer_id", "language"),
)

WATCH_MATCHES = Table(
    "watch_matches",
    {"request_key": "string", "tcgplayer_id": "string"},
    key=("request_key",),
)

# Indexes: stored tables that exist only to speed up lookups in other stored or landing tables.

CARD_HISTORY = replace(
    GRADE_PRICES, name="card_price_history", partition=BY_CAPTURE_MONTH
)

TERM_RUNS = Table(
    "term_runs", {"term": "string", "run_id": "bigint"}, key=("term", "run_id")
)

LISTING_MENTIONS = Table(
    "listing_mentions",
    {"listing_id": "bigint", "kind": "string", "phrase": "string"},
    key=("listing_id", "kind", "phrase"),
)

# These two are sorted by the lookup column but bucketed by the other one, which has no hot keys.
CARD_WORDS = Table(
    "card_words",
    {"word": "string", "tcgplayer_id": "string"},
    key=("word", "tcgplayer_id"),
    bucket_by="tcgplayer_id",
)

WORD_GRAMS = Table(
    "word_grams",
    {"gram": "string", "word": "string", "start": "int"},
    key=("gram", "word", "start"),
    bucket_by="word",
)

# Stored tables written only by the streaming jobs.

# State of each ingest stream. In addition to the key, a row has the columns of a parsed entry.
CATALOG_STREAM_STATE = Table(
    "catalog_memory",
    {"subject": "string", "run_id": "bigint"},
    key=("subject", "run_id"),
    partition=BY_RUN,
)

GRADED_STREAM_STATE = replace(CATALOG_STREAM_STATE, name="graded_memory")

MOVER_EVENTS = Table(
    "mover_events",
    {
        "run_id": "bigint",
        "tcgplayer_id": "string",
        "ingest_seq": "bigint",
        "priority": "int",
        "found_at": "timestamp",
    },
    key=("run_id", "tcgplayer_id", "ingest_seq"),
    partition=BY_RUN,
    bucket_by="ingest_seq",
)

MOVER_PROGRESS = Table(
    "mover_progress",
    {
        "run_id": "bigint",
        "tcgplayer_id": "string",
        "category": "string",
        "attempts": "bigint",
        "resolved_at": "timestamp",
        "state": "string",
    },
    key=("run_id", "tcgplayer_id"),
    partition=BY_RUN,
    bucket_by="tcgplayer_id",
)

RESPONSE_LOG = Table(
    "response_log",
    {
        "ingest_seq": "bigint",
        "feed": "string",
        "hour_start": "timestamp",
        "status": "int",
        "bytes": "int",
    },
    key=("ingest_seq",),
    partition=BY_HOUR_DAY,
)

FEED_HEALTH = Table(
    "feed_health",
    {
        "feed": "string",
        "hour_start": "timestamp",
        "responses": "bigint",
        "failures": "bigint",
        "throttled": "bigint",
        "body_bytes": "bigint",
    },
    key=("feed", "hour_start"),
    partition=BY_HOUR_DAY,
)

QUOTE_BOARD = Table(
    "quote_board",
    {
        "tcgplayer_id": "string",
        "grade": "string",
        "captured_on": "date",
        "median_usd": MONEY,
        "previous_on": "date",
        "previous_usd": MONEY,
    },
    key=("tcgplayer_id", "grade"),
)

# Like QUOTE_BOARD, but only up to the last prices that were checked for alerts.
LAST_PRICES = replace(QUOTE_BOARD, name="last_grade_prices")

PRICE_DROP_ALERTS = Table(
    "price_drop_alerts",
    {**QUOTE_BOARD.columns, "change_pct": "decimal(16,1)"},
    key=("tcgplayer_id", "grade", "captured_on"),
    partition=BY_CAPTURE_MONTH,
)

CORE_TABLES = (
    CATALOG_CARDS,
    VARIANT_PRICES,
    GRADED_CARDS,
    GRADE_PRICES,
    TERM_INTEREST,
    MARKET_INTEREST,
)

STORED_TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        EXCHANGE_RATES,
        LISTINGS,
        LISTING_SNAPSHOTS,
        LISTING_SIGHTINGS,
        TERM_STATS,
        KEYWORD_STATS,
        KEYWORD_HISTORY,
        TERM_REQUESTS,
        CHANGE_LOG,
        CARD_LANGUAGES,
        WATCH_MATCHES,
        CARD_HISTORY,
        TERM_RUNS,
        LISTING_MENTIONS,
        CARD_WORDS,
        WORD_GRAMS,
        CATALOG_STREAM_STATE,
        GRADED_STREAM_STATE,
        MOVER_EVENTS,
        MOVER_PROGRESS,
        RESPONSE_LOG,
        FEED_HEALTH,
        LAST_PRICES,
        QUOTE_BOARD,
        PRICE_DROP_ALERTS,
    )
}
