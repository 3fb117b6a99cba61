"""Card queries: search, identity resolution and data quality checks on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.analytics import audit, identity, search
from cardtide.feeds import graded
from cardtide.feeds.rates import load_current_rates
from cardtide.feeds.responses import SEARCH, filter_by_feeds
from cardtide.loads import archive
from cardtide.sources import Location, Tables, open_tables
from cardtide.tables import (
    CATALOG_CARDS,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    STORED_TABLES,
    VARIANT_PRICES,
)


def card_search(
    spark: SparkSession,
    location: Location,
    texts: Sequence[str] | None = None,
    count: int = 5,
    partial: bool = False,
    language: str | None = None,
) -> DataFrame:
    """Return the first ``count`` stored cards matching each text (default: all user searches).

    Matches whole words in the card or set name. With ``partial``, matches substrings and also
    searches the card number. With ``language``, considers only cards returned by searches in that
    language; cards that no search has returned default to English.
    """
    if language not in (None, *search.LANGUAGES):
        raise ValueError(f"the language must be {' or '.join(search.LANGUAGES)}")
    tables = open_tables(spark, location)
    if texts is None:
        queries = filter_by_feeds(tables.read(FEED_RESPONSES), SEARCH).select(
            "request_key"
        )
    else:
        queries = spark.range(1).select(
            F.explode(F.lit(list(texts)).cast("array<string>"))
        )
    queries = queries.toDF("search_text")
    cards = tables.read(GRADED_CARDS)
    empty_languages = cards.selectExpr("tcgplayer_id", "'' AS language").limit(0)
    languages = archive.card_languages(tables) if language else empty_languages
    if partial:
        queries = queries.withColumn("language", F.lit(language).cast("string"))
        matches = search.find_cards_by_substring(
            queries, cards, archive.get_text_index(tables), languages, count
        )
        return matches.drop("language", "number")
    if language:
        cards = search.with_languages(cards, languages).where(
            F.col("language") == language
        )
    return search.find_cards(queries, cards, count)


def search_result_cards(
    spark: SparkSession, location: Location, language: str | None = None
) -> DataFrame:
    """Return each search result's image, caption and ungraded price in three currencies."""
    tables = open_tables(spark, location)
    return search.build_search_results(
        _search_entries(tables, language), load_current_rates(tables)
    )


def search_grade_sheet(
    spark: SparkSession, location: Location, language: str | None = None
) -> DataFrame:
    """Rank each search result's grades by descending price, shown in three currencies."""
    tables = open_tables(spark, location)
    return search.rank_grades_by_price(
        _search_entries(tables, language), load_current_rates(tables)
    )


def approx_top_searches(
    spark: SparkSession, location: Location, least_share: float = 0.005
) -> DataFrame:
    """Return the most frequent search texts as watchlist candidates."""
    responses = open_tables(spark, location).read(FEED_RESPONSES)
    return search.find_frequent_search_texts(
        filter_by_feeds(responses, SEARCH), least_share
    )


def card_identity_groups(spark: SparkSession, location: Location) -> DataFrame:
    """Group card ids into connected components, linked through the feed's two id fields."""
    tables = open_tables(spark, location)
    lookup_cards = graded.parse_lookup_cards(tables.read(FEED_RESPONSES))
    return identity.group_linked_ids(lookup_cards, tables.read(GRADED_CARDS))


def united_price_history(spark: SparkSession, location: Location) -> DataFrame:
    """Merge grade price history across alias ids so that each card has a single history."""
    tables = open_tables(spark, location)
    aliases = identity.aliases(
        card_identity_groups(spark, tables), tables.read(GRADED_CARDS)
    )
    return identity.merge_alias_history(tables.read(GRADE_PRICES), aliases)


def catalog_link(spark: SparkSession, location: Location) -> DataFrame:
    """Join graded cards to the catalog and compute the PSA 10 spread over the ungraded price."""
    tables = open_tables(spark, location)
    return identity.link_to_catalog(
        tables.read(GRADED_CARDS),
        tables.read(CATALOG_CARDS),
        tables.recent(GRADE_PRICES),
        tables.recent(VARIANT_PRICES),
    )


def store_audit(spark: SparkSession, location: Location) -> DataFrame:
    """Run nine data quality checks counting rows that reports would silently drop or misprice."""
    tables = open_tables(spark, location)
    return audit.run_graded_checks(
        tables.read(GRADED_CARDS), tables.read(GRADE_PRICES), tables.today(GRADE_PRICES)
    ).unionByName(
        audit.run_catalog_checks(
            tables.read(CATALOG_CARDS),
            tables.read(VARIANT_PRICES),
            tables.today(VARIANT_PRICES),
        )
    )


def table_scan(
    spark: SparkSession,
    location: Location,
    table: str = GRADE_PRICES.name,
    columns: Sequence[str] = ("*",),
    where: str = "true",
) -> DataFrame:
    """Read any stored table, including streaming outputs, with a projection and a SQL filter."""
    if table not in STORED_TABLES:
        raise ValueError(
            f"no stored table {table}; there are {', '.join(STORED_TABLES)}"
        )
    return (
        open_tables(spark, location)
        .read(STORED_TABLES[table])
        .where(where)
        .select(*columns)
    )


def _search_entries(tables: Tables, language: str | None) -> DataFrame:
    """Parse search responses, optionally filtered by language. Null counts as ``english``."""
    responses = tables.read(FEED_RESPONSES)
    if language is not None:
        responses = responses.where(
            F.coalesce("language", F.lit("english")) == language
        )
    return graded.parse(responses, SEARCH)
