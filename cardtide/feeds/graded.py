"""Graded card feeds: watched cards, movers, full sets and user searches.

All feeds are parsed in a single pass into a common schema. They differ in which cards are
accepted and in which fallback fields are used for missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import movers, pages
from cardtide.feeds.cards import CardReader, PriceListSpec, explode_price_list
from cardtide.feeds.responses import (
    ENTRY_COLUMNS,
    LOOKUP_FEEDS,
    MOVER_DETAIL,
    MOVER_LIST,
    SEARCH,
    SETS,
    WATCH,
    filter_by_feeds,
)
from cardtide.feeds.watchlists import filter_watched
from cardtide.functions import ragged_json as json
from cardtide.functions.dates import utc_date
from cardtide.functions.grades import normalized_grade_sql
from cardtide.operators.merge import WRITE_ORDER, fetch_order
from cardtide.operators.skew import join_skewed

FEEDS = (WATCH, MOVER_LIST, MOVER_DETAIL, SETS, SEARCH)

CARD_COLUMNS = (
    "tcgplayer_id",
    "name",
    "set_name",
    "number",
    "rarity",
    "image_url",
    "market_usd",
)

# Source fields for each column, in priority order. A null, empty or 0 value falls back to the next
# field, and the last field is used as is. A trailing None makes the column null instead.
_FIELDS = {
    "tcgplayer_id": ("tcgPlayerId", "id", None),
    "name": ("name",),
    "set_name": ("setName",),
    "number": ("cardNumber",),
    "rarity": ("rarity",),
    "image_url": ("imageCdnUrl400", "imageCdnUrl200"),
}
_FIELDS_OF_FEED = {
    WATCH: {
        "set_name": ("setName", "set.name"),
        "number": ("cardNumber", "number"),
        "image_url": ("imageCdnUrl400", "imageCdnUrl200", "images.small"),
    },
    MOVER_LIST: {"tcgplayer_id": ("tcgPlayerId", None), "image_url": ("imageUrl",)},
    MOVER_DETAIL: {
        "name": ("name", None),
        "set_name": ("setName", None),
        "number": ("cardNumber", None),
        "rarity": ("rarity", None),
        "image_url": ("imageCdnUrl400", "imageCdnUrl200", None),
    },
}
_CHOICES = [
    fields
    for rules in (_FIELDS, *_FIELDS_OF_FEED.values())
    for fields in rules.values()
]
_CARD = CardReader(["prices.market", "currentPrice", *filter(None, chain(*_CHOICES))])
_IDENTITY = CardReader(["tcgPlayerId", "id", "name"])

_GRADE_FIELDS = {
    "median_usd": ("medianPrice", json.price),
    "average_usd": ("averagePrice", json.price),
    "sales_count": ("count", json.integer),
}
_GRADES = PriceListSpec(
    "grades", "ebay.salesByGrade", "grade", _GRADE_FIELDS, normalized_grade_sql
)

# Number of hash buckets for watchlist entries. Each bucket is joined with every run.
_WATCH_BLOCKS = 1024


def parse(responses: DataFrame, *feeds: str, grades: bool = True) -> DataFrame:
    """Parse the given graded feeds (default: all) into entries, using each feed's field mapping.

    ``is_card`` distinguishes cards from other entries, ``has_market`` indicates whether a market
    price was provided, and ``grades`` lists the sales per normalized grade.
    """
    feeds = feeds or FEEDS
    entries = _CARD.read(
        filter_by_feeds(responses, *feeds), _GRADES if grades else None
    )
    has_market = f"{_CARD.present('prices.market')} IS NOT NULL"
    market_sql = f"""CASE WHEN feed = '{MOVER_LIST}' THEN {_CARD.sent("currentPrice")}
        WHEN feed != '{SEARCH}' OR {has_market} THEN {_CARD.sent("prices.market")} END"""
    return entries.selectExpr("*", f"{market_sql} AS market").selectExpr(
        *ENTRY_COLUMNS,
        "is_card",
        *(f"{_column_sql(name, feeds)} AS {name}" for name in _FIELDS),
        f"{has_market} AS has_market",
        f"{json.price('market')} AS market_usd",
        *(["grades"] if grades else []),
    )


def filter_set_pages(responses: DataFrame, sets: Sequence[str] | None) -> DataFrame:
    """Restrict set pages to the given ``sets``, if specified. Other feeds are not filtered."""
    if sets is None:
        return responses
    return responses.where(
        (F.col("feed") != SETS) | F.col("request_key").isin(list(sets))
    )


def parse_lookup_cards(responses: DataFrame, *feeds: str) -> DataFrame:
    """Parse the ids and name of every card returned by a lookup, without parsing prices.

    ``tcgplayer_id`` is the feed's ``first_id``, falling back to its ``second_id``.
    """
    entries = _IDENTITY.read(filter_by_feeds(responses, *(feeds or LOOKUP_FEEDS)))
    return entries.where("is_card").selectExpr(
        *ENTRY_COLUMNS,
        f"{_IDENTITY.present('tcgPlayerId')} AS first_id",
        f"{_IDENTITY.present('id')} AS second_id",
        "coalesce(first_id, second_id) AS tcgplayer_id",
        f"{_IDENTITY.text('name')} AS name",
    )


def build_watch_writes(entries: DataFrame, active_cards: DataFrame) -> DataFrame:
    """Build card writes from the lookups that match an active watchlist entry."""
    return build_card_writes(
        filter_watched(filter_by_feeds(entries, WATCH), active_cards)
    )


def mover_writes(entries: DataFrame) -> DataFrame:
    """Build card writes from the detail records of listed movers, enriched from list entries."""
    return build_card_writes(movers.enrich_mover_details(entries))


def set_writes(entries: DataFrame) -> DataFrame:
    """Build card writes from accepted set pages."""
    return build_card_writes(pages.accepted(filter_by_feeds(entries, SETS)))


def search_writes(entries: DataFrame) -> DataFrame:
    """Build card writes from search results."""
    return build_card_writes(filter_by_feeds(entries, SEARCH))


def card_writes(entries: DataFrame, active_cards: DataFrame) -> DataFrame:
    """Union the card writes of all four feeds into a single write log."""
    feed_writes = (
        build_watch_writes(entries, active_cards),
        mover_writes(entries),
        set_writes(entries),
        search_writes(entries),
    )
    return reduce(DataFrame.unionByName, feed_writes)


def price_writes(writes: DataFrame) -> DataFrame:
    """Explode the grades in card writes into writes to the daily grade prices table."""
    return explode_price_list(
        writes, "grades", "tcgplayer_id", "captured_on", WRITE_ORDER
    )


def compute_watch_outcomes(
    runs: DataFrame, cards: DataFrame, active_cards: DataFrame
) -> DataFrame:
    """Return the outcome and matched id for each run and active watchlist entry.

    The outcome is ``saved``, ``no_id`` or ``no_result``. Every entry gets a row for every run, even
    if it was never requested. This cross join is implemented as a join on hash buckets of entries.
    Spark cannot predict that the output is far larger than either input, so the number of
    partitions is set explicitly.
    """
    spark = runs.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    run_buckets = (
        runs.select("run_id")
        .distinct()
        .selectExpr("run_id", f"explode(sequence(0, {_WATCH_BLOCKS - 1})) AS block")
    )
    entry_buckets = active_cards.withColumn(
        "block", F.pmod(F.hash("watch_id"), _WATCH_BLOCKS)
    )
    expected = entry_buckets.repartition(num_partitions, "block").join(
        run_buckets.repartition(num_partitions, "block"), "block"
    )
    latest_id_sql = """max_by(tcgplayer_id, struct(fetched_at, ingest_seq))
        FILTER (WHERE tcgplayer_id IS NOT NULL) AS found_id"""
    lookup_results = cards.groupBy("run_id", "request_key").agg(
        F.expr(latest_id_sql),
        F.expr("if(count(tcgplayer_id) > 0, 'saved', 'no_id') AS outcome"),
    )
    return join_skewed(
        expected, lookup_results, ["run_id", "request_key"], "left"
    ).selectExpr(
        "run_id",
        "watch_id",
        "request_key AS lookup_text",
        "coalesce(outcome, 'no_result') AS outcome",
        "found_id",
    )


def build_card_writes(entries: DataFrame) -> DataFrame:
    """Convert the entries that have an id into ordered writes to the graded cards table."""
    return entries.where("tcgplayer_id IS NOT NULL").select(
        "run_id",
        "request_key",
        "ingest_seq",
        "entry_no",
        "feed",
        "fetched_at",
        utc_date("fetched_at").alias("captured_on"),
        *CARD_COLUMNS,
        F.expr("fetched_at AS last_seen"),
        *({"grades"} & set(entries.columns)),
        fetch_order("entry_no"),
    )


def _column_sql(name: str, feeds: tuple[str, ...]) -> str:
    sql = _coalesce_fields_sql(_FIELDS[name])
    for feed in feeds:
        if fields := _FIELDS_OF_FEED.get(feed, {}).get(name):
            sql = f"if(feed = '{feed}', {_coalesce_fields_sql(fields)}, {sql})"
    return sql


def _coalesce_fields_sql(fields: tuple[str | None, ...]) -> str:
    *preferred, fallback = fields
    candidates = [_CARD.present(field) for field in preferred]
    candidates.append(_CARD.text(fallback) if fallback else "NULL")
    return f"coalesce({', '.join(candidates)})"
