"""Demand analytics: sales volume, search interest, and the relationship between them.

``prices`` and ``capture`` hold a single capture day's rows unless documented otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.functions.text import search_term
from cardtide.operators.ranking import first_per_key, top_n
from cardtide.operators.series import compare_captures
from cardtide.operators.skew import join_skewed

BEST_SELLER_COUNT = 40

# The search interest service compares at most this many terms in one request.
TERMS_PER_REQUEST = 5
DEFAULT_COMPARED_CARDS = 4

MIN_CORRELATION_PAIRS = 5


def aggregate_sales_by_card(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each known card's ``sales`` as the maximum count across grades, not the sum."""
    sales = prices.groupBy("tcgplayer_id").agg(F.max("sales_count").alias("sales"))
    return sales.join(cards, "tcgplayer_id").select("tcgplayer_id", "name", "sales")


def aggregate_sales_by_name(card_sales: DataFrame) -> DataFrame:
    """Compute the maximum sales per card name, merging cards that share a name across sets."""
    return card_sales.groupBy(F.col("name").alias("card_name")).agg(
        F.max("sales").alias("sales"), F.count("*").alias("cards")
    )


def get_best_sellers(
    card_sales: DataFrame, limit: int = BEST_SELLER_COUNT
) -> DataFrame:
    return top_n(card_sales, limit, F.desc_nulls_last("sales"), "tcgplayer_id")


def term_requests(ranked_cards: DataFrame) -> DataFrame:
    """Derive a search term per best seller, then deduplicate, number and batch the terms."""
    terms = ranked_cards.select(
        search_term("name").alias("search_term"),
        "tcgplayer_id",
        F.col("name").alias("card_name"),
        F.col("rank").alias("card_rank"),
    )
    return (
        first_per_key(terms.where("search_term != ''"), ["search_term"], "card_rank")
        .withColumn("term_no", F.row_number().over(Window.orderBy("card_rank")))
        .withColumn("batch", F.expr(f"int((term_no - 1) div {TERMS_PER_REQUEST})"))
    )


def get_latest_term_per_name(capture: DataFrame) -> DataFrame:
    """Return the search term of the latest data point for each card name."""
    term_dates = capture.groupBy("card_name", "search_term").agg(
        F.max("trend_date").alias("last_trend_date")
    )
    return first_per_key(
        term_dates, ["card_name"], F.desc("last_trend_date"), "search_term"
    )


def mean_interest(capture: DataFrame) -> DataFrame:
    """Compute the mean interest of each card name's term, including rows stored under other names."""
    term_means = capture.groupBy("search_term").agg(
        F.avg("interest_mx").alias("mean_interest")
    )
    return join_skewed(
        get_latest_term_per_name(capture), term_means, ["search_term"]
    ).select("card_name", "search_term", "last_trend_date", "mean_interest")


def join_interest_with_sales(
    interest_means: DataFrame, name_sales: DataFrame
) -> DataFrame:
    """Left-join sales onto card names with positive search interest, highest interest first."""
    searched_names = interest_means.selectExpr(
        "*", "int(bround(mean_interest)) AS interest"
    ).where("interest > 0")
    sales = name_sales.withColumnRenamed("card_name", "sold_name")
    return (
        searched_names.join(sales, F.expr("card_name <=> sold_name"), "left")
        .select("card_name", "search_term", "sales", "interest")
        .orderBy(F.desc("interest"), "card_name")
    )


def get_comparison_series(
    capture: DataFrame, card_names: Sequence[str] | None = None
) -> DataFrame:
    """Return daily interest for up to five cards, defaulting to the first four names."""
    named_rows = capture.where("card_name IS NOT NULL")
    if card_names is None:
        selected_terms = (
            get_latest_term_per_name(named_rows)
            .orderBy("card_name")
            .limit(DEFAULT_COMPARED_CARDS)
        )
    elif len(card_names) <= TERMS_PER_REQUEST:
        selected_terms = get_latest_term_per_name(
            named_rows.where(F.col("card_name").isin(list(card_names)))
        )
    else:
        raise ValueError(f"at most {TERMS_PER_REQUEST} cards can be compared")
    return (
        named_rows.where("interest_mx IS NOT NULL")
        .join(
            F.broadcast(selected_terms.select("search_term")),
            "search_term",
            "left_semi",
        )
        .groupBy("trend_date", "card_name")
        .agg(F.avg("interest_mx").alias("interest"))
    )


def get_default_card_names(capture: DataFrame) -> list[str]:
    """Return the first four card names alphabetically, the default selection for a comparison."""
    names = capture.select("card_name").dropna().distinct().orderBy("card_name")
    return [row.card_name for row in names.take(DEFAULT_COMPARED_CARDS)]


def pivot_interest_by_name(series: DataFrame, card_names: Sequence[str]) -> DataFrame:
    """Pivot the comparison series for charting: one row per date and one column per card name."""
    grouped_by_date = series.where(F.col("card_name").isin(list(card_names))).groupBy(
        "trend_date"
    )
    pivoted = grouped_by_date.pivot("card_name", list(dict.fromkeys(card_names))).max(
        "interest"
    )
    return pivoted.orderBy("trend_date")


def correlate_interest_with_price(
    capture: DataFrame, price_history: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Correlate interest with the PSA 10 price ``lag_days`` later, per term, card and lag.

    The correlation is null if either series is constant. This is checked with min and max, since
    floating-point error from merging partial aggregates leaves the stddev slightly above zero.
    """
    lagged_interest = (
        capture.where("interest_mx IS NOT NULL")
        .withColumn("lag_days", F.explode(F.lit(sorted(set(lags)))))
        .withColumn("captured_on", F.date_add("trend_date", "lag_days"))
    )
    psa10_prices = price_history.where("grade = 'psa10' AND median_usd > 0")
    pearson_sql = """CASE WHEN min(interest_mx) < max(interest_mx) AND min(median_usd) < max(median_usd)
        THEN covar_pop(interest_mx, median_usd) / stddev_pop(interest_mx) / stddev_pop(median_usd)
        END"""
    return (
        join_skewed(lagged_interest, psa10_prices, ["tcgplayer_id", "captured_on"])
        .groupBy("search_term", "tcgplayer_id", "lag_days")
        .agg(F.expr("int(count(*)) AS pairs"), F.expr(f"{pearson_sql} AS correlation"))
        .where(f"pairs >= {MIN_CORRELATION_PAIRS}")
        .withColumn(
            "correlation", F.expr("if(abs(correlation) <= 1e-9, 0D, correlation)")
        )
    )


def compute_interest_revisions(captures: DataFrame) -> DataFrame:
    """Compute how much each capture revised its term's series, and the factor that reverses it.

    Interest is relative to the peak of the requested period, so a new peak rescales every date.
    """
    revisions = compare_captures(
        captures,
        "search_term",
        ["search_term", "trend_date"],
        "interest_mx",
        shared_dates="int(count(interest_mx, previous))",
        revised_dates="int(count_if(interest_mx != previous))",
        mean_abs_change="avg(abs(bigint(interest_mx) - previous))",
        scale_factor="""try_divide(
            sum(previous) FILTER (WHERE interest_mx IS NOT NULL),
            sum(interest_mx) FILTER (WHERE previous IS NOT NULL))""",
    )
    return revisions.where("previous_on IS NOT NULL").fillna(
        0, ["shared_dates", "revised_dates"]
    )
