"""Load search interest for watched terms and for the terms of the current best sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardtide.analytics import demand
from cardtide.feeds import accounts, interest, watchlists
from cardtide.loads.reports import JobReport, write_job_report
from cardtide.operators.merge import WRITE_ORDER, write_order
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import (
    GRADE_PRICES,
    GRADED_CARDS,
    INTEREST_FRAMES,
    MARKET_INTEREST,
    TERM_INTEREST,
    TERM_REQUESTS,
    TERM_RUNS,
    TRENDS_WATCH_TERMS,
)


def load_term_interest(landing: Tables, store: Store) -> list[JobReport]:
    """Load the interest frames for watched terms. Revised values overwrite the stored ones."""
    frames = landing.read(INTEREST_FRAMES)
    active_terms = watchlists.active_terms(landing.read(TRENDS_WATCH_TERMS))
    points = interest.build_term_writes(frames, active_terms)
    with staged(points.select(*TERM_INTEREST.columns, "run_id", WRITE_ORDER)) as writes:
        _, report = run_concurrently(
            store.spark,
            lambda: store.upsert(TERM_INTEREST, writes),
            lambda: write_job_report(
                store, accounts.terms(frames, active_terms, writes)
            ),
        )
    return [report]


def plan_term_requests(store: Store) -> DataFrame:
    """Write the best sellers' search terms, in batches of five, for the fetcher.

    The plan is reused until either graded table has a new version.
    """
    source_versions = [store.version(GRADED_CARDS), store.version(GRADE_PRICES)]
    if store.commit(TERM_REQUESTS).label != source_versions:
        sales = demand.aggregate_sales_by_card(
            store.recent(GRADE_PRICES), store.read(GRADED_CARDS)
        )
        store.replace(
            TERM_REQUESTS,
            demand.term_requests(demand.get_best_sellers(sales)),
            label=source_versions,
        )
    return store.read(TERM_REQUESTS)


def index_term_runs(landing: Tables, store: Store) -> list[JobReport]:
    """Index runs by requested term, so a term can be backfilled when it enters the plan."""
    with staged(
        interest.get_market_term_runs(landing.read(INTEREST_FRAMES))
    ) as term_runs:
        store.upsert(TERM_RUNS, term_runs.select("*", write_order("0")))
    return []


def load_market_interest(
    landing: Tables, store: Store, requests: DataFrame | None = None
) -> list[JobReport]:
    """Load the interest frames for planned terms, keeping one version of each series per day.

    If ``requests`` is omitted, it is planned from the current best sellers.
    """
    frames = landing.read(INTEREST_FRAMES)
    planned_requests = plan_term_requests(store) if requests is None else requests
    with staged(interest.build_market_writes(frames, planned_requests)) as writes:
        metrics = accounts.market(
            frames, writes.withColumnRenamed("search_term", "term")
        )
        _, report = run_concurrently(
            store.spark,
            lambda: store.upsert(MARKET_INTEREST, writes),
            lambda: write_job_report(store, metrics),
        )
    return [report]
