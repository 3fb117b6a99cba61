"""Full price history: coverage, chart data and forward-filled daily series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.functions.text import card_label
from cardtide.operators.series import count_distinct_days, series_window
from cardtide.operators.skew import join_skewed, with_group_totals
from cardtide.scratch import materialize

# Default chart grades. A card with neither falls back to its first few grades.
CHART_GRADES = ("psa10", "psa9")
FALLBACK_CHART_GRADE_COUNT = 3


def filter_priced_rows(
    prices: DataFrame,
    card_ids: Sequence[str] | None = None,
    grades: Sequence[str] | None = None,
) -> DataFrame:
    """Return rows with a non-null median price, optionally filtered by card and grade."""
    df = prices.where("median_usd IS NOT NULL")
    for column, allowed_values in (("tcgplayer_id", card_ids), ("grade", grades)):
        if allowed_values is not None:
            df = df.where(F.col(column).isin(list(allowed_values)))
    return df


def compute_price_coverage(prices: DataFrame) -> DataFrame:
    """Count the distinct days on which each card was captured and on which it had a price."""
    day_conditions = {"captured_days": "true", "priced_days": "median_usd IS NOT NULL"}
    return count_distinct_days(
        prices, ["tcgplayer_id"], "captured_on", **day_conditions
    )


def directory(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """List cards with price history, sorted by name. A shared label resolves to its minimum id."""
    labeled_coverage = materialize(
        compute_price_coverage(prices).join(_select_card_labels(cards), "tcgplayer_id"),
        "directory",
    )
    return (
        with_group_totals(
            labeled_coverage, ["label"], F.min("tcgplayer_id").alias("label_id")
        )
        .orderBy(F.asc_nulls_last("name"), "tcgplayer_id")
        .select("tcgplayer_id", "label", "label_id", "captured_days", "priced_days")
    )


def spans(priced_rows: DataFrame) -> DataFrame:
    """Return the first and last capture date of each series."""
    return priced_rows.groupBy(*GRADE_SERIES).agg(
        F.min("captured_on").alias("first_day"), F.max("captured_on").alias("last_day")
    )


def compute_watchlist_price_ranges(
    watchlist: DataFrame, priced_rows: DataFrame
) -> DataFrame:
    """Compute the first, last, lowest and highest price per watchlist entry and grade.

    An entry whose card has no price gets one row with ``priced_days`` set to 0.
    """
    ranges = priced_rows.groupBy(*GRADE_SERIES).agg(
        F.count("*").cast("int").alias("priced_days"),
        F.min("captured_on").alias("first_on"),
        F.min_by("median_usd", "captured_on").alias("first_usd"),
        F.max("captured_on").alias("last_on"),
        F.max_by("median_usd", "captured_on").alias("last_usd"),
        F.min("median_usd").alias("low_usd"),
        F.max("median_usd").alias("high_usd"),
    )
    report = join_skewed(watchlist, ranges, ["tcgplayer_id"], "left").fillna(
        0, ["priced_days"]
    )
    return report.select("watch_id", "grade", *ranges.drop("grade").columns)


def filter_default_grades(df: DataFrame) -> DataFrame:
    """Keep only the rows in each card's default chart grades."""
    card_window = Window.partitionBy("tcgplayer_id")
    is_chart_grade = F.col("grade").isin(*CHART_GRADES)
    grade_priority_window = card_window.orderBy(~is_chart_grade, "grade")
    return (
        df.withColumns(
            {
                "place": F.dense_rank().over(grade_priority_window),
                "has_usual": F.bool_or(is_chart_grade).over(card_window),
            }
        )
        .where(
            is_chart_grade
            | ~F.col("has_usual") & (F.col("place") <= FALLBACK_CHART_GRADE_COUNT)
        )
        .drop("place", "has_usual")
    )


def build_chart_data(
    priced_rows: DataFrame, cards: DataFrame, grades: Sequence[str] | None
) -> DataFrame:
    """Return each card's prices in the requested grades, or in its default grades if ``None``.

    ``priced_days`` counts the card's days in any grade; ``chartable`` indicates whether its
    returned rows span more than one day. A card has one row per day and grade, so all windows
    can share a single shuffle by card.
    """
    card_window = Window.partitionBy("tcgplayer_id")
    day_no = F.dense_rank().over(series_window("tcgplayer_id"))
    df = priced_rows.withColumn("day_no", day_no)
    df = df.withColumn("priced_days", F.max("day_no").over(card_window))
    chart_rows = (
        filter_default_grades(df)
        if grades is None
        else filter_priced_rows(df, grades=grades)
    )
    chart_rows = chart_rows.withColumn(
        "chartable",
        F.min("day_no").over(card_window) < F.max("day_no").over(card_window),
    )
    return chart_rows.join(_select_card_labels(cards), "tcgplayer_id").select(
        "tcgplayer_id",
        "captured_on",
        "grade",
        "median_usd",
        "label",
        "priced_days",
        "chartable",
    )


def pivot_prices_by_grade(prices: DataFrame, grades: Sequence[str]) -> DataFrame:
    """Pivot to one row per card and day, with a median price column for each requested grade."""
    grade_cols = (
        F.max(F.when(F.col("grade") == grade, F.col("median_usd"))).alias(grade)
        for grade in grades
    )
    return (
        filter_priced_rows(prices, grades=grades)
        .groupBy("tcgplayer_id", "captured_on")
        .agg(*grade_cols)
    )


def get_last_known_prices(prices: DataFrame, today: date) -> DataFrame:
    """Return the latest priced row of each series, however old, with its age in days."""
    return (
        filter_priced_rows(prices)
        .groupBy(*GRADE_SERIES)
        .agg(
            F.max("captured_on").alias("captured_on"),
            F.max_by("median_usd", "captured_on").alias("median_usd"),
            F.max_by("sales_count", "captured_on").alias("sales_count"),
        )
        .withColumn("age_days", F.date_diff(F.lit(today), "captured_on"))
    )


def forward_fill_prices(
    prices: DataFrame, today: date, max_fill_days: int
) -> DataFrame:
    """Forward-fill each series daily up to ``today``, for at most ``max_fill_days`` per price."""
    next_capture = F.lead("captured_on").over(series_window(*GRADE_SERIES))
    fill_end_date = F.least(
        F.date_add("captured_on", max_fill_days),
        F.date_sub(next_capture, 1),
        F.lit(today),
    )
    return (
        filter_priced_rows(prices)
        .withColumn("holds_for", F.date_diff(fill_end_date, "captured_on"))
        .selectExpr("*", "explode(sequence(0, holds_for)) AS age_days")
        .selectExpr(
            *GRADE_SERIES,
            "date_add(captured_on, age_days) AS price_date",
            "median_usd",
            "age_days",
        )
    )


def build_capture_calendar(captures: DataFrame) -> DataFrame:
    """Count rows, distinct ``card`` ids and days since the prior capture per ``source`` and day."""
    previous_day = F.lag("captured_on").over(series_window("source"))
    return (
        captures.groupBy("source", "captured_on")
        .agg(F.count("*").alias("price_rows"), F.count_distinct("card").alias("cards"))
        .withColumn("gap_days", F.date_diff("captured_on", previous_day))
    )


def _select_card_labels(cards: DataFrame) -> DataFrame:
    return cards.select(
        "tcgplayer_id", "name", card_label("name", "set_name").alias("label")
    )
