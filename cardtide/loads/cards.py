"""Load jobs for the card feeds: the ungraded catalog, the four graded feeds, and exchange rates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import accounts, catalog, graded, rates, watchlists
from cardtide.feeds.responses import MOVER_DETAIL, MOVER_LIST, SEARCH, SETS, WATCH
from cardtide.functions.dates import utc_date
from cardtide.loads.reports import JobReport, write_job_report
from cardtide.operators.merge import fetch_order
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import (
    CATALOG_CARDS,
    CATALOG_WATCH_SETS,
    EXCHANGE_RATES,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    GRADED_WATCH,
    VARIANT_PRICES,
)

# Maps each graded job to the feeds it reads.
GRADED_JOBS = {
    "watch": (WATCH,),
    "movers": (MOVER_LIST, MOVER_DETAIL),
    "sets": (SETS,),
    "search": (SEARCH,),
}


def save_catalog(store: Store, entries: DataFrame, cards: DataFrame) -> None:
    """Upsert the writes in ``cards``, derived from staged entries, into both catalog tables.

    The merge scope (which cards and days may change, and how many prices are incoming) is taken
    from ``entries``, so the writes are computed only once.
    """
    card_scope = _with_capture_date(entries.where("has_id"))
    price_scope = card_scope.withColumn("variant", F.explode_outer("prices.variant"))
    run_concurrently(
        store.spark,
        lambda: store.upsert(CATALOG_CARDS, cards, card_scope),
        lambda: store.upsert(
            VARIANT_PRICES, catalog.build_price_writes(cards), price_scope
        ),
    )


def save_graded(store: Store, entries: DataFrame, cards: DataFrame) -> None:
    """Upsert the writes in ``cards`` into both graded tables. See :func:`save_catalog`."""
    card_id = F.expr(f"if(feed = '{MOVER_DETAIL}', request_key, tcgplayer_id)")
    card_entries = entries.where(f"is_card AND feed != '{MOVER_LIST}'").withColumn(
        "tcgplayer_id", card_id
    )
    card_scope = _with_capture_date(card_entries.where("tcgplayer_id IS NOT NULL"))
    price_scope = card_scope.withColumn("grade", F.explode_outer("grades.grade"))
    run_concurrently(
        store.spark,
        lambda: store.upsert(GRADED_CARDS, cards, card_scope),
        lambda: store.upsert(GRADE_PRICES, graded.price_writes(cards), price_scope),
    )


def save_rates(store: Store, responses: DataFrame) -> int:
    """Upsert the exchange rates parsed from the responses and return the number of rows inserted."""
    with staged(rates.parse(responses), store.spark) as parsed_rates:
        return store.upsert(
            EXCHANGE_RATES, parsed_rates.select("*", fetch_order())
        ).added


def load_catalog(landing: Tables, store: Store) -> list[JobReport]:
    """Load the accepted catalog pages of watched sets."""
    active_sets = watchlists.active_sets(landing.read(CATALOG_WATCH_SETS))
    with staged(catalog.parse(landing.read(FEED_RESPONSES))) as entries:
        _, report = run_concurrently(
            store.spark,
            lambda: save_catalog(
                store, entries, catalog.card_writes(entries, active_sets)
            ),
            lambda: write_job_report(store, accounts.catalog(entries, active_sets)),
        )
    return [report]


def load_graded(
    landing: Tables,
    store: Store,
    jobs: Sequence[str] = tuple(GRADED_JOBS),
    sets: Sequence[str] | None = None,
) -> list[JobReport]:
    """Run the given graded jobs, sharing a single parse and a single merge per table.

    The "sets" job loads the given ``sets``, or every landed set by default.
    """
    feeds = [feed for job in jobs for feed in GRADED_JOBS[job]]
    responses = graded.filter_set_pages(landing.read(FEED_RESPONSES), sets)
    with staged(graded.parse(responses, *feeds)) as entries:

        def save() -> None:
            job_writes = (_graded_writes(job, entries, landing) for job in jobs)
            save_graded(store, entries, reduce(DataFrame.unionByName, job_writes))

        def write_report(job: str) -> JobReport:
            return write_job_report(store, _graded_account(job, entries, landing))

        _, *reports = run_concurrently(
            store.spark, save, *(partial(write_report, job) for job in jobs)
        )
    return reports


def load_rates(landing: Tables, store: Store) -> list[JobReport]:
    """Load the landed exchange rates, so that reports on the store can show pesos and yen."""
    return [
        JobReport(
            "rates", True, {"saved": save_rates(store, landing.read(FEED_RESPONSES))}
        )
    ]


def _with_capture_date(entries: DataFrame) -> DataFrame:
    return entries.withColumn("captured_on", utc_date("fetched_at"))


def _graded_writes(job: str, entries: DataFrame, landing: Tables) -> DataFrame:
    if job == "watch":
        return graded.build_watch_writes(
            entries, watchlists.active_cards(landing.read(GRADED_WATCH))
        )
    builders = {"movers": graded.mover_writes, "sets": graded.set_writes}
    return builders.get(job, graded.search_writes)(entries)


def _graded_account(
    job: str, entries: DataFrame, landing: Tables
) -> accounts.JobMetrics:
    if job == "watch":
        return accounts.watch(
            entries, watchlists.active_cards(landing.read(GRADED_WATCH))
        )
    builders = {
        "movers": accounts.mover_lists,
        "sets": accounts.sets,
        "search": accounts.search,
    }
    return builders[job](entries)
