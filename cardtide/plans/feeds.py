"""Queries over landed data: parsed responses, validation results and run summaries.

All queries deduplicate responses and frames that were delivered more than once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.feeds import (
    accounts,
    catalog,
    follow_ups,
    graded,
    interest,
    movers,
    pages,
    rates,
    watchlists,
)
from cardtide.feeds.cards import explode_price_list
from cardtide.feeds.responses import (
    MOVER_DETAIL,
    MOVER_LIST,
    IS_FIRST_RESPONSE_ROW,
    PAGED_FEEDS,
    SEARCH,
    SETS,
    WATCH,
    explode_entries,
    filter_by_feeds,
)
from cardtide.loads.quarantine import quarantine_responses
from cardtide.operators.skew import repartition_small_input
from cardtide.operators.versions import build_version_history
from cardtide.scratch import materialize, scratch_path
from cardtide.session import run_concurrently
from cardtide.sources import Folder, Location, open_tables
from cardtide.tables import (
    CATALOG_WATCH_SETS,
    FEED_RESPONSES,
    GRADED_WATCH,
    INTEREST_FRAMES,
    TRENDS_WATCH_TERMS,
)

_ENTRY_KEY = ("ingest_seq", "entry_no")


def response_validation(
    spark: SparkSession, location: Location, output: str | None = None
) -> DataFrame:
    """Round-trip responses through JSON Lines and return each one's validation outcome.

    Under the new directory ``output``, writes the export to ``landing`` and the output of the
    quarantine step to ``shelved``.
    """
    output = output or scratch_path(spark, "validation")
    export = Folder(spark, f"{output}/landing")
    export.append(
        FEED_RESPONSES,
        repartition_small_input(_read_responses(spark, location), "ingest_seq"),
        "json",
    )
    return quarantine_responses(export, f"{output}/shelved").select(
        "ingest_seq",
        "feed",
        "request_key",
        "captured_on",
        "copies",
        "body_chars",
        "outcome",
    )


def page_completeness(spark: SparkSession, location: Location) -> DataFrame:
    """Summarise each paginated set fetch: accepted pages, and where and why it stopped."""
    return pages.summarize_fetches(
        explode_entries(filter_by_feeds(_read_responses(spark, location), *PAGED_FEEDS))
    )


def flatten_catalog(spark: SparkSession, location: Location) -> DataFrame:
    """Flatten the nested cards of accepted catalog pages into rows with parsed release dates."""
    entries = materialize(
        catalog.parse(_read_responses(spark, location), prices=False), "entries"
    )
    cards = catalog.filter_accepted_cards(entries)
    return cards.select(
        *_ENTRY_KEY, "request_key", "fetched_at", *catalog.CARD_COLUMNS
    ).distinct()


def clean_prices(spark: SparkSession, location: Location) -> DataFrame:
    """Return the variant prices of all landed catalog cards, normalised to two decimal places."""
    prices = explode_price_list(
        catalog.parse(_read_responses(spark, location)),
        "prices",
        *_ENTRY_KEY,
        "card_id",
    )
    return prices.select(
        *_ENTRY_KEY, "variant", "card_id", *catalog.PRICE_COLUMNS
    ).distinct()


def graded_set_pages(
    spark: SparkSession, location: Location, sets: Sequence[str] | None = None
) -> DataFrame:
    """Return the graded cards on accepted pages of the given sets (default: all landed sets)."""
    responses = graded.filter_set_pages(_read_responses(spark, location), sets)
    cards = graded.set_writes(
        materialize(graded.parse(responses, SETS, grades=False), "entries")
    )
    return cards.select(
        *_ENTRY_KEY, "run_id", "request_key", *graded.CARD_COLUMNS
    ).distinct()


def lookup_results(spark: SparkSession, location: Location) -> DataFrame:
    """Return the cards found by lookups, from both array and single-object payloads."""
    return (
        graded.parse_lookup_cards(_read_responses(spark, location))
        .select(
            *_ENTRY_KEY,
            "run_id",
            "feed",
            "request_key",
            "fetched_at",
            "tcgplayer_id",
            "name",
        )
        .distinct()
    )


def watch_lookup_outcomes(spark: SparkSession, location: Location) -> DataFrame:
    """Return the hits and misses of watchlist card lookups for each run."""
    tables = open_tables(spark, location)
    lookups = filter_by_feeds(tables.read(FEED_RESPONSES), WATCH)
    active_cards = watchlists.active_cards(tables.read(GRADED_WATCH))
    return graded.compute_watch_outcomes(
        lookups, graded.parse_lookup_cards(lookups), active_cards
    )


def mover_lists(spark: SparkSession, location: Location) -> DataFrame:
    """Return every card in the landed mover lists with its category, position and listed price."""
    mentions = movers.mentions(
        graded.parse(_read_responses(spark, location), MOVER_LIST, grades=False)
    )
    return mentions.drop("priority").distinct()


def mover_union(spark: SparkSession, location: Location) -> DataFrame:
    """Union each run's mover lists and deduplicate by card, keeping the first mention."""
    mentions = movers.mentions(
        graded.parse(_read_responses(spark, location), MOVER_LIST, grades=False)
    )
    return movers.deduplicate_mentions(
        mentions.distinct(), "category", "entry_no", "name", "list_usd"
    )


def enrich_movers(spark: SparkSession, location: Location) -> DataFrame:
    """Return each listed mover's detail record, filling missing fields from its first mention."""
    entries = graded.parse(
        _read_responses(spark, location), MOVER_LIST, MOVER_DETAIL, grades=False
    )
    cards = graded.mover_writes(entries)
    return cards.select(
        "ingest_seq", "run_id", "fetched_at", *graded.CARD_COLUMNS
    ).distinct()


def graded_feed_union(spark: SparkSession, location: Location) -> DataFrame:
    """Union the cards from the four graded feeds into one flat log of writes."""
    return (
        _build_graded_writes(spark, location)
        .select(*_ENTRY_KEY, "feed", "fetched_at", "captured_on", *graded.CARD_COLUMNS)
        .distinct()
    )


def explode_grade_prices(spark: SparkSession, location: Location) -> DataFrame:
    """Explode each graded card write into one row of prices and sales per normalised grade."""
    write_columns = (*_ENTRY_KEY, "tcgplayer_id", "fetched_at")
    cards = (
        _build_graded_writes(spark, location, grades=True)
        .select(*write_columns, "grades")
        .distinct()
    )
    return explode_price_list(cards, "grades", *write_columns).select(
        *_ENTRY_KEY,
        "grade",
        "tcgplayer_id",
        "fetched_at",
        "median_usd",
        "average_usd",
        "sales_count",
    )


def card_change_history(spark: SparkSession, location: Location) -> DataFrame:
    """Return each graded card's name, set and rarity history, which an upsert would overwrite."""
    order_columns = ("fetched_at", *_ENTRY_KEY)
    tracked_columns = ("name", "set_name", "rarity")
    writes = (
        _build_graded_writes(spark, location)
        .select("tcgplayer_id", *order_columns, *tracked_columns)
        .distinct()
    )
    return build_version_history(writes, "tcgplayer_id", order_columns, tracked_columns)


def interest_unpivot(
    spark: SparkSession, location: Location, borrow: bool = True
) -> DataFrame:
    """Unpivot wide search-interest frames into one row per requested term and date."""
    return interest.get_distinct_points(
        open_tables(spark, location).read(INTEREST_FRAMES), borrow
    )


def fx_rates(spark: SparkSession, location: Location) -> DataFrame:
    """Return the USD/MXN and USD/JPY rates from each landed response, with fallback defaults."""
    return rates.history(_read_responses(spark, location))


def active_watchlists(spark: SparkSession, location: Location) -> DataFrame:
    """Return the active entries of the three watchlists for the fetchers to request, in id order."""
    tables = open_tables(spark, location)
    watchlist_dfs = {
        "sets": watchlists.active_sets(tables.read(CATALOG_WATCH_SETS)),
        "cards": watchlists.active_cards(tables.read(GRADED_WATCH)),
        "terms": watchlists.active_terms(tables.read(TRENDS_WATCH_TERMS)),
    }
    tagged_dfs = (
        df.select(F.lit(name).alias("watchlist"), "*")
        for name, df in watchlist_dfs.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs).orderBy("watchlist", "watch_id")


def feed_run_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Return the saved and failed counts and the success status of each price feed run."""
    tables = open_tables(spark, location)
    responses = tables.read(FEED_RESPONSES)
    active_sets = watchlists.active_sets(tables.read(CATALOG_WATCH_SETS))
    active_cards = watchlists.active_cards(tables.read(GRADED_WATCH))
    catalog_entries, graded_entries = run_concurrently(
        spark,
        lambda: materialize(catalog.parse(responses, prices=False), "entries"),
        lambda: materialize(_parse_scheduled_graded_entries(responses), "entries"),
    )
    return _union_run_summaries(
        accounts.catalog(catalog_entries, active_sets),
        accounts.watch(graded_entries, active_cards),
        accounts.mover_lists(graded_entries),
        accounts.sets(graded_entries),
    ).select("job", "run_id", "saved", "failed", "with_grades", "succeeded")


def interest_run_summary(spark: SparkSession, location: Location) -> DataFrame:
    """Return the saved and failed counts and the success status of each search-interest run."""
    tables = open_tables(spark, location)
    frames = tables.read(INTEREST_FRAMES)
    active_terms = watchlists.active_terms(tables.read(TRENDS_WATCH_TERMS))
    return _union_run_summaries(
        accounts.terms(
            frames, active_terms, interest.build_term_writes(frames, active_terms)
        ),
        accounts.market(
            frames, interest.points(interest.filter_by_job(frames, interest.MARKET_JOB))
        ),
    ).select("job", "run_id", "saved", "failed", "succeeded")


def refetch_plan(spark: SparkSession, location: Location) -> DataFrame:
    """Return the scheduled requests to retry because their latest failure may be transient."""
    tables = open_tables(spark, location)
    responses = tables.read(FEED_RESPONSES).where(F.col("feed") != SEARCH)
    parsed_responses = materialize(
        explode_entries(responses).where(IS_FIRST_RESPONSE_ROW).drop("item"), "answers"
    )
    return follow_ups.filter_scheduled_requests(
        follow_ups.filter_retryable_requests(
            follow_ups.find_unfinished_requests(parsed_responses), responses
        ),
        watchlists.active_sets(tables.read(CATALOG_WATCH_SETS)),
        watchlists.active_cards(tables.read(GRADED_WATCH)),
    )


def watchlist_suggestions(
    spark: SparkSession, location: Location, count: int = 50
) -> DataFrame:
    """Suggest watchlist additions: the unwatched cards that appear most often in search results."""
    tables = open_tables(spark, location)
    lookup_cards = materialize(
        graded.parse_lookup_cards(tables.read(FEED_RESPONSES), SEARCH, WATCH), "found"
    )
    active_cards = watchlists.active_cards(tables.read(GRADED_WATCH))
    return follow_ups.get_top_unwatched_cards(lookup_cards, active_cards, count)


def _read_responses(spark: SparkSession, location: Location) -> DataFrame:
    return open_tables(spark, location).read(FEED_RESPONSES)


def _build_graded_writes(
    spark: SparkSession, location: Location, grades: bool = False
) -> DataFrame:
    """Build the card writes for all graded feeds.

    Every feed's rules read the entries, so they are materialized to scan and parse the response
    bodies only once.
    """
    tables = open_tables(spark, location)
    entries = graded.parse(tables.read(FEED_RESPONSES), grades=grades)
    active_cards = watchlists.active_cards(tables.read(GRADED_WATCH))
    return graded.card_writes(materialize(entries, "entries"), active_cards)


def _parse_scheduled_graded_entries(responses: DataFrame) -> DataFrame:
    """Parse the scheduled graded feeds, including grades for mover details only.

    Grades are expensive to parse, and only those of movers are counted.
    """
    detail_entries = graded.parse(responses, MOVER_DETAIL)
    other_entries = graded.parse(responses, WATCH, SETS, MOVER_LIST, grades=False)
    return detail_entries.unionByName(other_entries, allowMissingColumns=True)


def _union_run_summaries(*job_metrics: accounts.JobMetrics) -> DataFrame:
    summaries = (metrics.per_run() for metrics in job_metrics)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
