"""Market movers: the price service's lists of trending cards, and their detail records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.responses import MOVER_DETAIL, MOVER_LIST, filter_by_feeds
from cardtide.operators.skew import join_skewed

# The service's list categories, in priority order for cards that appear in more than one list.
CATEGORIES = (
    "mostActive",
    "volumeMovers",
    "percentageGainers",
    "percentageDroppers",
    "dollarGainers",
    "dollarDroppers",
    "newHighs",
    "newLows",
    "volatilityLeaders",
    "risingStars",
    "fallingKnives",
)

MOVER_KEY = ("run_id", "tcgplayer_id")

_DESCRIPTION_COLUMNS = ("name", "set_name", "number", "rarity", "image_url")
_MENTION_ORDER = ("priority", "fetched_at", "ingest_seq", "entry_no")

# True if a detail record has fields that need to be filled from its list entry.
HAS_MISSING_FIELDS = " OR ".join(
    ["NOT has_market", *(f"{name} IS NULL" for name in _DESCRIPTION_COLUMNS)]
)


def mentions(entries: DataFrame) -> DataFrame:
    """Return the list entries that have an id and a known ``category``, with its ``priority``."""
    return (
        filter_by_feeds(entries, MOVER_LIST)
        .where(f"request_key IN {CATEGORIES} AND tcgplayer_id IS NOT NULL")
        .selectExpr(
            *MOVER_KEY,
            "request_key AS category",
            f"int(array_position(array{CATEGORIES}, request_key)) AS priority",
            "fetched_at",
            "ingest_seq",
            "entry_no",
            *_DESCRIPTION_COLUMNS,
            "market_usd AS list_usd",
        )
    )


def deduplicate_mentions(mentions_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per run and card, with its first mention's ``columns`` and a mention count."""
    first_mention = F.min(F.struct(*dict.fromkeys((*_MENTION_ORDER, *columns))))
    return (
        mentions_df.groupBy(*MOVER_KEY)
        .agg(first_mention.alias("first"), F.count("*").alias("mentions"))
        .select(*MOVER_KEY, *(f"first.{name}" for name in columns), "mentions")
    )


def first_mention_agg() -> Column:
    """Aggregate a mover's rows to the first of its :func:`mentions` as a struct, or null if none."""
    mention = F.struct(*_MENTION_ORDER, "category", *_DESCRIPTION_COLUMNS, "list_usd")
    return F.min(F.when(F.col("priority").isNotNull(), mention))


def unpack_mention_sql(mention: str) -> list[str]:
    """Return SQL that unpacks a :func:`first_mention_agg` struct into list entry columns."""
    unchanged = (
        f"{mention}.{name}" for name in (*_MENTION_ORDER[1:], *_DESCRIPTION_COLUMNS)
    )
    renamed = f"{mention}.category AS request_key", f"{mention}.list_usd AS market_usd"
    return [f"'{MOVER_LIST}' AS feed", *unchanged, *renamed]


def details(entries: DataFrame) -> DataFrame:
    """Return the mover detail entries, with ``tcgplayer_id`` set to the requested id."""
    return filter_by_feeds(entries, MOVER_DETAIL).withColumn(
        "tcgplayer_id", F.col("request_key")
    )


def enrich_mover_details(entries: DataFrame) -> DataFrame:
    """Return listed movers' detail records, filling missing fields from their first mention."""
    first_mentions = deduplicate_mentions(
        mentions(entries), *_DESCRIPTION_COLUMNS, "list_usd"
    ).select(*MOVER_KEY, F.struct(*_DESCRIPTION_COLUMNS, "list_usd").alias("listed"))
    return fill_missing_fields(
        join_skewed(details(entries).where("is_card"), first_mentions, MOVER_KEY)
    )


def fill_missing_fields(cards: DataFrame) -> DataFrame:
    """Fill each card's missing fields from its ``listed`` mention, if it has one."""
    filled = {name: F.coalesce(name, f"listed.{name}") for name in _DESCRIPTION_COLUMNS}
    filled["market_usd"] = F.expr(
        "if(has_market OR listed IS NULL, market_usd, listed.list_usd)"
    )
    return cards.withColumns(filled).drop("listed")
