"""Entity resolution for card ids, within the graded feeds and across the two card tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.analytics.history import filter_priced_rows
from cardtide.operators.components import connected_components
from cardtide.operators.ranking import first_per_key
from cardtide.operators.skew import join_skewed, with_group_totals
from cardtide.scratch import materialize

_PRINTING_JOIN_KEYS = ("set_key", "number_key")


def group_linked_ids(feed_cards: DataFrame, cards: DataFrame) -> DataFrame:
    """Group ids into connected components, using ``first_id`` and ``second_id`` pairs as edges.

    Each linked or stored id gets its group's minimum id, size and number of stored cards.
    """
    components = connected_components(
        feed_cards.select("first_id", "second_id").dropna()
    )
    stored_ids = cards.selectExpr("tcgplayer_id AS node", "true AS stored")
    all_ids = materialize(components.join(stored_ids, "node", "full"), "card-ids")
    return with_group_totals(
        all_ids,
        ["component"],
        F.min("node").alias("least_id"),
        F.count("*").alias("ids"),
        F.count("stored").alias("stored_ids"),
    ).selectExpr(
        "node AS card_key",
        "coalesce(least_id, node) AS group_key",
        "coalesce(ids, 1) AS group_size",
        "coalesce(stored_ids, 1) AS stored_cards",
    )


def aliases(groups: DataFrame, cards: DataFrame) -> DataFrame:
    """Map each alias ``tcgplayer_id`` to ``group_key``, the card's canonical (minimum) id.

    The feed sometimes assigns the same second id to several cards, so :func:`group_linked_ids`
    puts them in one group. Ids in a group are therefore treated as one card only if their stored
    set and number match. In a group of two ids, it is enough that neither field conflicts.
    """
    printings = _with_printing_keys(cards).select(
        F.col("tcgplayer_id").alias("card_key"),
        *(F.nullif(name, F.lit("")).alias(name) for name in _PRINTING_JOIN_KEYS),
    )
    linked_ids = materialize(
        groups.where("group_size > 1").join(printings, "card_key", "left"), "ids"
    )
    has_conflict = F.expr(
        " OR ".join(f"min({name}) != max({name})" for name in _PRINTING_JOIN_KEYS)
    )
    match_key_sql = """CASE WHEN group_size = 2 AND differ IS NOT TRUE THEN array(group_key)
        WHEN set_key IS NOT NULL AND number_key IS NOT NULL
        THEN array(group_key, set_key, number_key) END"""
    candidate_ids = with_group_totals(
        linked_ids, ["group_key"], has_conflict.alias("differ")
    )
    candidate_ids = candidate_ids.withColumn("card", F.expr(match_key_sql)).where(
        "card IS NOT NULL"
    )
    return (
        with_group_totals(candidate_ids, ["card"], F.min("card_key").alias("least_id"))
        .where("card_key != least_id")
        .selectExpr("card_key AS tcgplayer_id", "least_id AS group_key")
    )


def merge_alias_history(prices: DataFrame, card_aliases: DataFrame) -> DataFrame:
    """Map priced rows to canonical ids via :func:`aliases` and deduplicate per card, day and grade.

    When several ids of a card were captured, the row with the most sales is kept, with ties broken
    by the lowest id. An id that is not an alias maps to itself.
    """
    alias_lookup = materialize(card_aliases, "aliases")
    canonical_prices = join_skewed(
        filter_priced_rows(prices), alias_lookup, ["tcgplayer_id"], "left"
    ).selectExpr(
        "coalesce(group_key, tcgplayer_id) AS group_key",
        "captured_on",
        "grade",
        "tcgplayer_id",
        "median_usd",
        "sales_count",
    )
    dedup_order = (F.desc_nulls_last("sales_count"), "tcgplayer_id")
    return first_per_key(
        canonical_prices, ["group_key", "captured_on", "grade"], *dedup_order
    )


def link_to_catalog(
    cards: DataFrame,
    catalog: DataFrame,
    grade_prices: DataFrame,
    variant_prices: DataFrame,
) -> DataFrame:
    """Link each graded card to the catalog by set and number, and compare the day's prices.

    The catalog is first aggregated to one row per set and number, so duplicate keys are counted
    instead of fanning out the join.
    """
    raw_prices = variant_prices.groupBy("card_id").agg(
        F.max("market_usd").alias("raw_usd")
    )
    printings = (
        _with_printing_keys(catalog)
        .where("set_key != '' AND number_key != ''")
        .groupBy(*_PRINTING_JOIN_KEYS)
        .agg(F.min("card_id").alias("card_id"), F.count("*").alias("matches"))
        .join(raw_prices, "card_id", "left")
    )
    psa10_prices = grade_prices.where("grade = 'psa10'").selectExpr(
        "tcgplayer_id", "median_usd AS psa10_usd"
    )
    graded_cards = _with_printing_keys(cards).join(psa10_prices, "tcgplayer_id", "left")
    return join_skewed(graded_cards, printings, _PRINTING_JOIN_KEYS, "left").selectExpr(
        "tcgplayer_id",
        "card_id",
        "coalesce(matches, 0) AS matches",
        "raw_usd",
        "psa10_usd",
        "psa10_usd - raw_usd AS spread_usd",
    )


def _with_printing_keys(cards: DataFrame) -> DataFrame:
    """Add normalized set and number join keys, so that ``012/186`` matches ``12``."""
    return cards.selectExpr(
        "*",
        "lower(trim(set_name)) AS set_key",
        "trim(LEADING '0' FROM lower(trim(substring_index(number, '/', 1)))) AS number_key",
    )
