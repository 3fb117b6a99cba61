"""The catalog feed: ungraded cards and their prices per print variant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import pages
from cardtide.feeds.cards import CardReader, PriceListSpec, explode_price_list
from cardtide.feeds.responses import CATALOG, ENTRY_COLUMNS, filter_by_feeds
from cardtide.feeds.watchlists import filter_watched
from cardtide.functions import ragged_json as json
from cardtide.functions.dates import release_date, utc_date
from cardtide.operators.merge import WRITE_ORDER, fetch_order

# Maps each output column to its source field in the feed.
_TEXT_FIELDS = {
    "card_id": "id",
    "name": "name",
    "set_name": "set.name",
    "set_id": "set.id",
    "number": "number",
    "rarity": "rarity",
    "image_small": "images.small",
    "tcgplayer_url": "tcgplayer.url",
    "release_date": "set.releaseDate",
}
_PRICE_FIELDS = {
    "market_usd": ("market", json.price),
    "low_usd": ("low", json.price),
    "mid_usd": ("mid", json.price),
    "high_usd": ("high", json.price),
}
_CARD = CardReader(_TEXT_FIELDS.values())
_PRICES = PriceListSpec("prices", "tcgplayer.prices", "variant", _PRICE_FIELDS)

CARD_COLUMNS = tuple(_TEXT_FIELDS)
PRICE_COLUMNS = tuple(_PRICE_FIELDS)


def parse(responses: DataFrame, prices: bool = True) -> DataFrame:
    """Parse catalog responses into flattened entries with ``has_id`` and optional ``prices``."""
    return (
        _CARD.read(filter_by_feeds(responses, CATALOG), _PRICES if prices else None)
        .selectExpr(
            *ENTRY_COLUMNS,
            *(
                f"{_CARD.text(field)} AS {column}"
                for column, field in _TEXT_FIELDS.items()
            ),
            f"{_CARD.present('id')} IS NOT NULL AS has_id",
            *(["prices"] if prices else []),
        )
        .withColumn("release_date", release_date("release_date"))
    )


def filter_accepted_cards(entries: DataFrame) -> DataFrame:
    """Return the entries that have an id and are on an accepted page."""
    return pages.accepted(entries).where("has_id")


def card_writes(entries: DataFrame, active_sets: DataFrame) -> DataFrame:
    """Build catalog writes from the accepted cards of watched sets."""
    return build_watched_card_writes(pages.accepted(entries), active_sets)


def build_watched_card_writes(
    accepted_entries: DataFrame, active_sets: DataFrame
) -> DataFrame:
    """Build catalog writes for watched sets from entries already filtered to accepted pages."""
    return filter_watched(accepted_entries.where("has_id"), active_sets).select(
        "*", F.col("fetched_at").alias("last_seen"), fetch_order("entry_no")
    )


def build_price_writes(writes: DataFrame) -> DataFrame:
    """Explode the prices in card writes into writes to the daily variant prices table."""
    dated_writes = writes.withColumn("captured_on", utc_date("fetched_at"))
    return explode_price_list(
        dated_writes, "prices", "card_id", "captured_on", WRITE_ORDER
    )
