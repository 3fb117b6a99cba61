"""Marketplace listing analytics: units sold, title keyword matching and offer evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import utc_date
from cardtide.functions.grades import RESALE_GRADES, grades_in_title
from cardtide.functions.money import BUY_HIGH_RATIO, BUY_LOW_RATIO, ExchangeRates
from cardtide.functions.text import words
from cardtide.operators.matching import match_phrases
from cardtide.operators.ranking import latest_per_key, rank_by_count
from cardtide.operators.series import first_and_last_values, series_window
from cardtide.operators.skew import aggregate_with_median, join_skewed

SALES_WINDOW_DAYS = 14


def with_capture_date(search_results: DataFrame) -> DataFrame:
    """Add ``captured_on``, the UTC date of ``fetched_at``, to search results."""
    return search_results.withColumn("captured_on", utc_date("fetched_at"))


def get_current_offers(search_results: DataFrame) -> DataFrame:
    """Return each listing's latest title and price from search results."""
    return latest_per_key(search_results, "listing_id").select(
        "listing_id", "title", "price_mxn"
    )


def get_stored_offers(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each listing's title and latest price from the stored catalog and its snapshots."""
    latest_price = F.max_by("price_mxn", "captured_on").alias("price_mxn")
    prices = snapshots.groupBy("listing_id").agg(latest_price)
    return catalog.join(prices, "listing_id").select("listing_id", "title", "price_mxn")


def units_sold(snapshots: DataFrame) -> DataFrame:
    """Compute the increase in ``sold_quantity`` for each listing that reports it on two or more days.

    A decrease caused by a counter reset counts as zero sales.
    """
    counter_snapshots = snapshots.where("sold_quantity IS NOT NULL")
    return (
        first_and_last_values(counter_snapshots, ["listing_id"], "sold_quantity")
        .where("first_day < last_day")
        .selectExpr(
            "listing_id",
            "first_day",
            "last_day",
            "first_value AS first_sold",
            "last_value AS last_sold",
            "greatest(bigint(last_value) - first_value, 0) AS units_sold",
        )
    )


def compute_rolling_units_sold(
    snapshots: DataFrame, window_days: int = SALES_WINDOW_DAYS
) -> DataFrame:
    """Compute :func:`units_sold` over the trailing ``window_days`` per listing and calendar day.

    Days with no sales in the window are omitted. The counter is forward-filled until the next
    snapshot, so a listing also counts on days it was not captured.
    """
    listing_window = series_window("listing_id")
    gap_days = F.date_diff(F.lead("captured_on").over(listing_window), "captured_on")
    start_quantity = F.first("counted", ignorenulls=True).over(
        listing_window.rangeBetween(-window_days, 0)
    )
    return (
        snapshots.where("sold_quantity IS NOT NULL")
        .withColumn("holds_for", F.least(gap_days - 1, F.lit(window_days)))
        .selectExpr("*", "explode(sequence(0, holds_for)) AS age")
        .selectExpr(
            "listing_id",
            "date_add(captured_on, age) AS captured_on",
            "bigint(sold_quantity) AS latest",
            "if(age = 0, sold_quantity, NULL) AS counted",
        )
        .select(
            "listing_id",
            "captured_on",
            (F.col("latest") - start_quantity).alias("units_sold"),
        )
        .where("units_sold > 0")
    )


def compute_term_stats(term_listings: DataFrame) -> DataFrame:
    """Aggregate rows unique by term, day and listing to listing count, median price and total sold."""
    return aggregate_with_median(
        term_listings,
        ["search_term", "captured_on"],
        "price_mxn",
        F.count("*").alias("listings"),
        F.sum("sold_quantity").alias("sold_total"),
    ).selectExpr(
        "search_term",
        "captured_on",
        "listings",
        "median AS median_price_mxn",
        "sold_total",
    )


def keywords(active_terms: DataFrame, active_sets: DataFrame) -> DataFrame:
    """Normalize watched terms and set names into distinct phrases with a ``kind`` of term or set."""
    entries = active_terms.selectExpr(
        "'term' AS kind", "request_key AS text"
    ).unionByName(active_sets.selectExpr("'set' AS kind", "label AS text"))
    phrase = F.array_join(words("text"), " ")
    return (
        entries.select("kind", phrase.alias("phrase")).where("phrase != ''").distinct()
    )


def compute_keyword_stats(
    offers: DataFrame, listing_sales: DataFrame, keyword_phrases: DataFrame
) -> DataFrame:
    """Compute listing count, units sold, median price and rank within kind per matched keyword."""
    listings = offers.join(listing_sales, "listing_id", "left").select(
        "price_mxn", "units_sold", words("title").alias("words")
    )
    stats = aggregate_with_median(
        match_phrases(listings, keyword_phrases),
        ["kind", "phrase"],
        "price_mxn",
        F.count("*").alias("listings"),
        F.expr("coalesce(sum(units_sold), 0) AS units_sold"),
    )
    return rank_by_count(stats, "kind", "units_sold").selectExpr(
        "kind",
        "phrase AS keyword",
        "listings",
        "units_sold",
        "median AS median_price_mxn",
        "rank",
    )


def mentions(catalog: DataFrame, keyword_phrases: DataFrame) -> DataFrame:
    """Return each ``listing_id`` with the ``kind`` and ``phrase`` of every keyword in its title."""
    return match_phrases(
        catalog.select("listing_id", words("title").alias("words")), keyword_phrases
    )


def compute_daily_keyword_stats(
    snapshots: DataFrame, keyword_mentions: DataFrame
) -> DataFrame:
    """Compute listing count, median price and rolling units sold per keyword and day."""
    group_keys = ["kind", "phrase", "captured_on"]
    listing_stats = aggregate_with_median(
        snapshots.join(keyword_mentions, "listing_id"),
        group_keys,
        "price_mxn",
        F.count("*").alias("listings"),
    )
    rolling_sales = (
        compute_rolling_units_sold(
            snapshots.join(keyword_mentions, "listing_id", "semi")
        )
        .join(keyword_mentions, "listing_id")
        .groupBy(*group_keys)
        .agg(F.sum("units_sold").alias("units_sold"))
    )
    daily_stats = listing_stats.join(rolling_sales, group_keys, "left").fillna(
        0, ["units_sold"]
    )
    return daily_stats.withColumnsRenamed(
        {"phrase": "keyword", "median": "median_price_mxn"}
    )


def rank_keywords_daily(daily_stats: DataFrame) -> DataFrame:
    """Add a ``rank`` by units sold within each kind and day to :func:`compute_daily_keyword_stats`."""
    keyed_stats = daily_stats.withColumn("ranking", F.struct("kind", "captured_on"))
    return rank_by_count(keyed_stats, "ranking", "units_sold").drop("ranking")


def match_quotes(offers: DataFrame, prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Match offers to the day's resale-grade quotes by the card and grade in their title.

    A title must contain the card's number, the first word of its name, and the grade. Card numbers
    are matched first; only titles that have one are joined to the quotes, on all three keys, so
    that a popular name or a common number cannot cause a near-Cartesian join.
    """
    quotes = (
        prices.where(F.col("grade").isin(*RESALE_GRADES) & (F.col("median_usd") > 0))
        .join(cards, "tcgplayer_id")
        .select(
            F.array_join(words("number"), " ").alias("phrase"),
            F.get(words("name"), 0).alias("word"),
            "grade",
            "tcgplayer_id",
            "median_usd",
        )
    )
    card_numbers = cards.select(
        F.array_join(words("number"), " ").alias("phrase")
    ).distinct()
    graded_offers = (
        offers.where("price_mxn > 0")
        .withColumn("words", words("title"))
        .withColumn("grade", F.explode(grades_in_title("words", RESALE_GRADES)))
    )
    number_matches = match_phrases(
        graded_offers.select("listing_id", "grade", "words"), card_numbers
    )
    match_candidates = number_matches.join(
        graded_offers, ["listing_id", "grade"]
    ).select(
        "listing_id",
        "price_mxn",
        "phrase",
        "grade",
        F.explode(F.array_distinct("words")).alias("word"),
    )
    return join_skewed(match_candidates, quotes, ["phrase", "word", "grade"]).drop(
        "phrase", "word"
    )


def evaluate_offers(matches: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Convert each matched offer's price to USD and classify it against the purchase range."""
    verdict_sql = f"""CASE
        WHEN price_usd < double(median_usd * {BUY_LOW_RATIO}) THEN 'below_band'
        WHEN price_usd <= double(median_usd * {BUY_HIGH_RATIO}) THEN 'in_band'
        ELSE 'above_band' END"""
    price_usd = F.try_divide(F.col("price_mxn").cast("double"), F.lit(rates.mxn))
    return matches.withColumn("price_usd", price_usd).selectExpr(
        "listing_id",
        "tcgplayer_id",
        "grade",
        "price_usd",
        "median_usd",
        f"{verdict_sql} AS verdict",
    )
