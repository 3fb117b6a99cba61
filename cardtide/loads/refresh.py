"""The scheduled, resumable refresh: runs all card and interest loads and summarizes the changes."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide import files
from cardtide.journal import Journal
from cardtide.loads import interest, totals
from cardtide.loads.cards import load_catalog, load_graded, load_rates
from cardtide.loads.reports import JobReport, reporting_errors
from cardtide.loads.steps import LoadFunction, StepRunner
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import (
    CATALOG_WATCH_SETS,
    CORE_TABLES,
    FEED_RESPONSES,
    GRADED_WATCH,
    INTEREST_FRAMES,
    TERM_RUNS,
    TRENDS_WATCH_TERMS,
    WATCHLISTS,
    Table,
)

_INPUT_TABLES = (FEED_RESPONSES, INTEREST_FRAMES, *WATCHLISTS)
_CHANGES_SCHEMA = """array<struct<table_name string, rows_before bigint, rows_after bigint,
    rows_changed bigint, value_total decimal(22,2)>>"""


class Refresh:
    """Resume the store's unfinished refresh, or start a new one if there is none.

    Its :class:`StepRunner` loads incrementally unless ``full`` is set.
    """

    def __init__(self, landing: Tables, store: Store, full: bool = False):
        self.landing = landing
        self.store = store
        self.full = full
        self._root = f"{store.path}/refreshes"
        journal = Journal(store.spark, f"{self._root}/starts")
        self.number = journal.last_number()
        if not self.number or files.exists(store.spark, self._path("_FINISHED")):
            journal.add(
                {table.name: store.version(table) for table in CORE_TABLES}, self.number
            )
            self.number += 1
        self.start_versions: dict[str, int] = journal.read(self.number)

    def run(self) -> list[JobReport]:
        """Run all steps. An error leaves the refresh unfinished, but independent steps continue."""
        spark = self.store.spark
        steps = StepRunner(
            self.landing, self.store, _INPUT_TABLES, self.full, self.number
        )
        run_step = partial(_run_step, steps)
        branch_reports = run_concurrently(
            spark,
            lambda: self._graded_then_market(steps),
            lambda: run_step(
                "catalog", load_catalog, FEED_RESPONSES, CATALOG_WATCH_SETS
            ),
            lambda: run_step(
                "terms",
                interest.load_term_interest,
                INTEREST_FRAMES,
                TRENDS_WATCH_TERMS,
            ),
            lambda: run_step("rates", load_rates, FEED_RESPONSES),
            lambda: reporting_errors("totals", self._take_stock),
        )
        reports = [report for reports in branch_reports for report in reports]
        reports_path = self._path(f"reports-{uuid.uuid4().hex}.json")
        files.write_json(spark, reports_path, list(map(asdict, reports)))
        if not any(report.error for report in reports):
            files.touch(spark, self._path("_FINISHED"))
        return reports

    def changes(self) -> DataFrame:
        """Summarize a run per table: rows before and after, rows changed, and a control total."""
        rows = [
            totals.account(self.store, t, self.start_versions[t.name])
            for t in CORE_TABLES
        ]
        rows_array = F.from_json(F.lit(json.dumps(rows, default=str)), _CHANGES_SCHEMA)
        return self.store.spark.range(1, numPartitions=1).select(F.inline(rows_array))

    def _take_stock(self) -> list[JobReport]:
        """Compute any missing baseline totals while the loads run."""
        for table in CORE_TABLES:
            totals.totals(self.store, table, self.start_versions[table.name])
        return []

    def _graded_then_market(self, steps: StepRunner) -> list[JobReport]:
        """Load graded data, then market interest, which depends on the refreshed best sellers."""
        graded_reports, index_reports = run_concurrently(
            self.store.spark,
            lambda: _run_step(
                steps, "graded", load_graded, FEED_RESPONSES, GRADED_WATCH
            ),
            lambda: _run_step(
                steps, "term_runs", interest.index_term_runs, INTEREST_FRAMES
            ),
        )
        if any(report.error for report in graded_reports + index_reports):
            skipped = JobReport("market", False, error="an earlier step broke off")
            return [*graded_reports, *index_reports, skipped]
        return graded_reports + reporting_errors("market", lambda: self._market(steps))

    def _market(self, steps: StepRunner) -> list[JobReport]:
        """Load market interest, backfilling earlier runs that requested newly planned terms."""
        requests = interest.plan_term_requests(self.store)
        terms = sorted(row.search_term for row in requests.collect())
        previous_terms = steps.notes("market")
        new_terms = (
            [] if previous_terms is None else sorted(set(terms) - set(previous_terms))
        )
        backfill_runs = (
            self.store.lookup(TERM_RUNS, new_terms).select("run_id")
            if new_terms
            else None
        )
        load = partial(interest.load_market_interest, requests=requests)
        return steps.run(
            "market", load, INTEREST_FRAMES, more_runs=backfill_runs, notes=terms
        )

    def _path(self, name: str) -> str:
        return f"{self._root}/{self.number}/{name}"


def _run_step(
    steps: StepRunner, name: str, load: LoadFunction, *inputs: Table
) -> list[JobReport]:
    return reporting_errors(name, lambda: steps.run(name, load, *inputs))
