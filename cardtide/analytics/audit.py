"""Data quality checks for stored rows that reports would silently drop or misprice."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.analytics.quotes import LOOKALIKE_COLUMNS


def run_graded_checks(cards: DataFrame, prices: DataFrame, today: date) -> DataFrame:
    """Check for orphaned, null or non-positive grade prices, and for stale or ambiguous cards."""
    card_stats = _aggregate_prices_per_card(
        cards,
        prices,
        "tcgplayer_id",
        today,
        unpriced="median_usd IS NULL",
        odd="median_usd <= 0",
    )
    price_checks = _summarize_checks(
        card_stats,
        grade_orphan=("prices", "if(cards IS NULL, prices, 0)"),
        grade_unpriced=("prices", "unpriced"),
        grade_not_positive=("prices", "odd"),
        graded_stale=("cards", "if(fresh, 0, cards)"),
    )
    lookalike_counts = cards.groupBy(*LOOKALIKE_COLUMNS).agg(
        F.count("*").alias("cards")
    )
    ambiguity_check = _summarize_checks(
        lookalike_counts, graded_ambiguous=("cards", "if(cards > 1, cards, 0)")
    )
    return price_checks.unionByName(ambiguity_check)


def run_catalog_checks(cards: DataFrame, prices: DataFrame, today: date) -> DataFrame:
    """Check for orphaned, null or inverted (low above high) variant prices, and for stale cards."""
    card_stats = _aggregate_prices_per_card(
        cards,
        prices,
        "card_id",
        today,
        unpriced="market_usd IS NULL",
        odd="low_usd > high_usd",
    )
    return _summarize_checks(
        card_stats,
        variant_orphan=("prices", "if(cards IS NULL, prices, 0)"),
        variant_unpriced=("prices", "unpriced"),
        variant_inverted=("prices", "odd"),
        catalog_stale=("cards", "if(fresh, 0, cards)"),
    )


def _aggregate_prices_per_card(
    cards: DataFrame, prices: DataFrame, join_key: str, today: date, **conditions: str
) -> DataFrame:
    """Return one row per id in either table. Prices are scanned once and aggregated before the join."""
    price_counts = prices.groupBy(join_key).agg(
        F.count("*").alias("prices"),
        (F.max("captured_on") == today).alias("fresh"),
        *(F.expr(f"count_if({sql}) AS {name}") for name, sql in conditions.items()),
    )
    return price_counts.join(
        cards.selectExpr(join_key, "1L AS cards"), join_key, "full"
    )


def _summarize_checks(df: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Return one row per check, summing its pair of SQL expressions for checked and flagged counts."""
    results_sql = ", ".join(
        f"""struct('{name}' AS check_name, coalesce(sum({checked_sql}), 0) AS rows_checked,
            coalesce(sum({flagged_sql}), 0) AS rows_flagged)"""
        for name, (checked_sql, flagged_sql) in checks.items()
    )
    return df.agg(F.expr(f"array({results_sql}) AS results")).select(
        F.inline_outer("results")
    )
