"""Match user searches against the stored cards and find the most frequent searches."""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics.quotes import with_company_and_score
from cardtide.feeds.responses import SEARCH, filter_by_feeds
from cardtide.functions.money import ExchangeRates, price_text
from cardtide.functions.text import card_caption, words
from cardtide.operators.matching import match_substrings, match_word_sets
from cardtide.operators.membership import prefilter_by_values
from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize

# English is the default language, both for searches and for cards that no search has returned.
ENGLISH, JAPANESE = LANGUAGES = ("english", "japanese")


class TextIndex(NamedTuple):
    """Inverted index of each card's ``words`` and each word's n-grams (``grams``)."""

    words: DataFrame
    grams: DataFrame


def extract_search_requests(responses: DataFrame) -> DataFrame:
    """Return the ``search_text`` and ``language`` of every landed search, successful or not."""
    language_expr = f"if(language = '{JAPANESE}', language, '{ENGLISH}') AS language"
    searches = filter_by_feeds(responses, SEARCH)
    return searches.selectExpr(
        "ingest_seq", "request_key AS search_text", language_expr
    )


def extract_card_languages(
    search_entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per card and ``language`` of the searches that returned it."""
    cards = search_entries.where("tcgplayer_id IS NOT NULL").select(
        "ingest_seq", "tcgplayer_id"
    )
    languages = (
        extract_search_requests(responses).select("ingest_seq", "language").distinct()
    )
    return join_skewed(cards, languages, ["ingest_seq"]).drop("ingest_seq").distinct()


def with_languages(cards: DataFrame, languages: DataFrame) -> DataFrame:
    """Return one row per card and ``language``, defaulting to English."""
    return cards.join(languages, "tcgplayer_id", "left").fillna(ENGLISH, ["language"])


def card_words(cards: DataFrame) -> DataFrame:
    """Tokenize each card's name, set and number into one row per distinct ``word``."""
    text = F.concat_ws(" ", "name", "set_name", "number")
    return cards.select(
        F.explode(F.array_distinct(words(text))).alias("word"), "tcgplayer_id"
    )


def find_cards_by_substring(
    searches: DataFrame,
    cards: DataFrame,
    index: TextIndex,
    languages: DataFrame,
    limit: int,
) -> DataFrame:
    """Return the first cards by id and the match count per ``search_text`` and ``language``.

    A card matches if every search token is a substring of one of its words and it has the search's
    language, unless that is null. Tokens are looked up in the vocabulary, where even the most
    common name is a single row. Each card is then matched as a set of tokens and language tags.
    """
    language_tag = F.concat(F.lit("@"), "language")
    queries = (
        searches.select("search_text", "language")
        .distinct()
        .withColumn("pieces", F.sort_array(F.array_distinct(words("search_text"))))
        .where(F.size("pieces") > 0)
        .withColumn("query", F.array_compact(F.array_append("pieces", language_tag)))
    )
    queries = materialize(queries, "searches")
    hits = materialize(
        match_substrings(index.grams, queries.selectExpr("explode(pieces) piece")),
        "hits",
    )
    card_tokens = (
        join_skewed(prefilter_by_values(index.words, "word", hits), hits, ["word"])
        .groupBy("tcgplayer_id")
        .agg(F.collect_set("piece").alias("pieces"))
    )
    card_tags = languages.groupBy("tcgplayer_id").agg(
        F.collect_set(language_tag).alias("tags")
    )
    documents = card_tokens.join(card_tags, "tcgplayer_id", "left").selectExpr(
        "tcgplayer_id", f"concat(pieces, coalesce(tags, array('@{ENGLISH}'))) AS words"
    )
    top_matches = _limit_matches_per_query(
        match_word_sets(materialize(documents, "held"), queries), limit
    )
    matched_cards = join_skewed(top_matches, cards, ["tcgplayer_id"])
    return join_skewed(queries, matched_cards, ["query"]).select(
        "search_text",
        "language",
        "rank",
        "tcgplayer_id",
        "name",
        "set_name",
        "number",
        "matches",
    )


def find_cards(search_texts: DataFrame, cards: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` cards by id and the match count per distinct ``search_text``.

    A card matches if its name and set contain every word of the text. Texts that differ only in
    case, word order or punctuation are matched once, and each task keeps only its top matches per
    query.
    """
    queries = (
        search_texts.select("search_text")
        .distinct()
        .withColumn("query", F.sort_array(F.array_distinct(words("search_text"))))
    )
    documents = cards.select(
        "tcgplayer_id",
        "name",
        "set_name",
        words(F.concat_ws(" ", "name", "set_name")).alias("words"),
    )
    top_matches = _limit_matches_per_query(match_word_sets(documents, queries), limit)
    return join_skewed(queries, top_matches, ["query"]).select(
        "search_text", "rank", "tcgplayer_id", "name", "set_name", "matches"
    )


def build_search_results(search_entries: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Format the cards in parsed search entries as result rows, with their ungraded prices."""
    return (
        search_entries.where("is_card")
        .select(
            "ingest_seq",
            "entry_no",
            F.col("request_key").alias("search_text"),
            "tcgplayer_id",
            "name",
            card_caption("set_name", "number", "rarity").alias("caption"),
            "image_url",
            "market_usd",
            F.expr("coalesce(array_size(grades), 0) AS grades"),
        )
        .distinct()
        .withColumn("price_text", price_text("market_usd", rates))
    )


def rank_grades_by_price(search_entries: DataFrame, rates: ExchangeRates) -> DataFrame:
    """Rank the grades of each card in parsed search entries by descending price.

    A card's grades are already in one array, so they are sorted within the row.
    """
    sorted_grades_expr = """sort_array(transform(grades, price ->
        struct(-coalesce(price.median_usd, 0) AS cheapness, price)))"""
    grade_prices = (
        search_entries.where("is_card")
        .select(
            "ingest_seq",
            "entry_no",
            "name",
            card_caption("set_name", "number", "rarity").alias("caption"),
            "grades",
        )
        .distinct()
        .selectExpr("*", f"posexplode({sorted_grades_expr}.price) AS (position, price)")
        .select("*", "price.*")
    )
    return with_company_and_score(grade_prices).select(
        "ingest_seq",
        "entry_no",
        "grade",
        "name",
        "caption",
        "company",
        "score",
        "median_usd",
        "sales_count",
        price_text("median_usd", rates).alias("price_text"),
        F.expr("position + 1 AS rank"),
    )


def find_frequent_search_texts(searches: DataFrame, min_share: float) -> DataFrame:
    """Return the lowercased, trimmed texts that make up at least ``min_share`` of all searches.

    Deduplicating deliveries already requires a shuffle of two narrow columns. After that, exact
    counts are as cheap as a sketch, so no approximation is used.
    """
    counts = (
        searches.selectExpr("ingest_seq", "lower(trim(request_key)) AS search_text")
        .distinct()
        .groupBy("search_text")
        .agg(F.count("*").alias("searches"))
    )
    total = counts.agg(F.sum("searches")).scalar()
    return counts.where(F.col("searches") >= total * F.lit(Decimal(str(min_share))))


def _limit_matches_per_query(matches: DataFrame, limit: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query").orderBy("tcgplayer_id"))
    return (
        matches.withColumn("rank", rank)
        .where(F.col("rank") <= limit)
        .join(
            matches.groupBy("query").agg(F.count("tcgplayer_id").alias("matches")),
            "query",
        )
    )
