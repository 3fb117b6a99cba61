"""Daily price analytics: available quotes, budget filters and grade premiums.

``prices`` always holds the snapshot rows of a single capture date; ``history`` covers all dates.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.functions import grades
from cardtide.functions.money import (
    BUY_HIGH_RATIO,
    BUY_LOW_RATIO,
    percent_change,
    scale_price,
)
from cardtide.operators.ranking import first_per_key, top_n

DEFAULT_COMPANY = "PSA"
LADDER_GRADES = ("psa10", "psa9", "psa8")

# Reports treat ids with the same name, set and image as one card.
LOOKALIKE_COLUMNS = ("name", "set_name", "image_url")


def is_price_between(price_col: str, min_price: float, max_price: float) -> Column:
    """Build an inclusive price range predicate, using decimals to allow Parquet filter pushdown."""
    return F.col(price_col).between(Decimal(str(min_price)), Decimal(str(max_price)))


def with_company_and_score(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"company": grades.company("grade"), "score": grades.score("grade")}
    )


def filter_by_grade(df: DataFrame, company: str | None, score: str | None) -> DataFrame:
    """Filter by grading company and score, skipping either filter if it is ``None``."""
    for column, value in (("company", company), ("score", score)):
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def get_graded_quotes(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the priced rows of known cards, with name, set, grading company and score."""
    quotes = prices.where("median_usd IS NOT NULL").join(cards, "tcgplayer_id")
    return with_company_and_score(quotes).select(
        "tcgplayer_id",
        "grade",
        "captured_on",
        "name",
        "set_name",
        "company",
        "score",
        "median_usd",
        "sales_count",
    )


def compute_facets(quotes: DataFrame) -> DataFrame:
    """Count ``quotes`` by company and score, and rank the facets in filter display order.

    Scope ``company`` lists scores per company; scope ``all`` lists them across all companies.
    Scores sort descending as strings, so 9 comes before 10. The windows run after aggregation, on
    one row per distinct grade.
    """
    scopes_expr = "stack(2, 'company', company, 'all', '*') AS (scope, company)"
    scope_window = Window.partitionBy("scope")
    company_window = Window.partitionBy("scope", "company")
    is_company_scope = F.col("scope") == "company"
    company_rank = F.dense_rank().over(scope_window.orderBy("company"))
    is_top_ranked = (
        F.row_number().over(scope_window.orderBy(*_default_grade_sort_order())) == 1
    )
    return (
        quotes.groupBy("company", "score")
        .count()
        .selectExpr(scopes_expr, "score", "count")
        .groupBy("scope", "company", "score")
        .agg(F.sum("count").alias("quotes"))
        .withColumns(
            {
                "company_rank": F.when(is_company_scope, company_rank).otherwise(0),
                "score_rank": F.row_number().over(
                    company_window.orderBy(F.desc("score"))
                ),
                "is_default": is_company_scope & is_top_ranked,
            }
        )
    )


def filter_within_budget(
    quotes: DataFrame,
    company: str | None,
    score: str | None,
    min_price: float,
    max_price: float,
) -> DataFrame:
    """Return the quotes for one company and score within a price range, best sellers first.

    A missing company or score falls back to the facet defaults: PSA if available, otherwise the
    first company, and that company's first score.
    """
    filtered = filter_by_grade(quotes, company, score)
    if company is None or score is None:
        available_grades = with_company_and_score(filtered.select("grade").distinct())
        default_grade = available_grades.orderBy(*_default_grade_sort_order()).limit(1)
        filtered = filtered.join(default_grade, ["company", "score"], "left_semi")
    return filtered.where(is_price_between("median_usd", min_price, max_price)).orderBy(
        *_best_seller_sort_order()
    )


def ladder(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each card's PSA 10, 9 and 8 prices, its ``sales`` and the premium of a 10 over a 9.

    ``sales`` is the maximum count across all grades, not the sum.
    """
    pivot_exprs = (
        f"max(median_usd) FILTER (WHERE grade = '{grade}') AS {grade}"
        for grade in LADDER_GRADES
    )
    return (
        prices.join(cards, "tcgplayer_id")
        .groupBy(*LOOKALIKE_COLUMNS)
        .agg(*map(F.expr, pivot_exprs), F.max("sales_count").alias("sales"))
        .withColumn(
            "premium_pct", percent_change("psa9", "psa10", places=0).cast("bigint")
        )
    )


def ladder_sort_order() -> list[Column]:
    return [F.desc_nulls_last("sales"), *map(F.asc_nulls_last, LOOKALIKE_COLUMNS)]


def get_highest_priced_variants(prices: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the print variant with the highest market price for each priced ungraded card."""
    priced = prices.where("market_usd IS NOT NULL")
    top_variants = first_per_key(priced, ["card_id"], F.desc("market_usd"), "variant")
    return top_variants.join(catalog, "card_id").select(
        "card_id",
        "name",
        "set_name",
        "number",
        "rarity",
        "image_small",
        "variant",
        "market_usd",
    )


def get_resale_candidates(
    prices: DataFrame, cards: DataFrame, min_price: float, max_price: float, limit: int
) -> DataFrame:
    """Return the most traded top-grade quotes in a price range, with target purchase prices."""
    return top_n(
        _get_traded_quotes(prices, cards, min_price, max_price),
        limit,
        *_best_seller_sort_order(),
    ).select(
        "rank",
        "tcgplayer_id",
        "grade",
        grades.grade_label("grade").alias("grade_label"),
        "name",
        "set_name",
        "median_usd",
        "average_usd",
        "sales_count",
        *_purchase_range_columns(),
    )


def get_daily_resale_candidates(
    history: DataFrame, cards: DataFrame, min_price: float, max_price: float, limit: int
) -> DataFrame:
    """Return :func:`get_resale_candidates` per day. Tasks shuffle only their top rows per day."""
    rank = F.row_number().over(
        Window.partitionBy("captured_on").orderBy(*_best_seller_sort_order())
    )
    return (
        _get_traded_quotes(history, cards, min_price, max_price)
        .withColumns({"bought_on": F.col("captured_on"), "rank": rank})
        .where(F.col("rank") <= limit)
        .select(
            "bought_on", "rank", *GRADE_SERIES, "median_usd", *_purchase_range_columns()
        )
    )


def with_resale_profit(
    purchases: DataFrame, history: DataFrame, holding_days: int
) -> DataFrame:
    """Add each purchase's last positive price within ``holding_days`` and the resulting profit."""
    resale_dates = purchases.selectExpr(
        "bought_on",
        "rank",
        *GRADE_SERIES,
        f"explode(sequence(bought_on + 1, bought_on + {holding_days})) AS captured_on",
    )
    resales = (
        history.where(
            F.col("grade").isin(*grades.RESALE_GRADES) & (F.col("median_usd") > 0)
        )
        .join(resale_dates, [*GRADE_SERIES, "captured_on"])
        .groupBy("bought_on", "rank")
        .agg(
            F.max("captured_on").alias("sold_on"),
            F.max_by("median_usd", "captured_on").alias("sold_usd"),
        )
    )
    return purchases.join(resales, ["bought_on", "rank"], "left").selectExpr(
        "*",
        "sold_usd - buy_high_usd AS profit_low_usd",
        "sold_usd - buy_low_usd AS profit_high_usd",
    )


def _get_traded_quotes(
    prices: DataFrame, cards: DataFrame, min_price: float, max_price: float
) -> DataFrame:
    return prices.where(
        F.col("grade").isin(*grades.RESALE_GRADES)
        & is_price_between("median_usd", min_price, max_price)
        & F.col("sales_count").isNotNull()
    ).join(cards, "tcgplayer_id")


def _purchase_range_columns() -> list[Column]:
    return [
        scale_price("median_usd", BUY_LOW_RATIO).alias("buy_low_usd"),
        scale_price("median_usd", BUY_HIGH_RATIO).alias("buy_high_usd"),
    ]


def _default_grade_sort_order() -> list[Column]:
    return [F.col("company") != DEFAULT_COMPANY, F.asc("company"), F.desc("score")]


def _best_seller_sort_order() -> list[Column]:
    return [F.desc_nulls_last("sales_count"), F.asc("tcgplayer_id"), F.asc("grade")]
