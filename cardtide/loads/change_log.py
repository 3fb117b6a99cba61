"""Load cards and prices incrementally by capture date, and record each load in a change log.

A merge writes each changed row together with its before-image. The log is built from those rows
alone, so it needs no table diff, and nothing is lost if a job stops between loading and logging.
"""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame

from cardtide.feeds import catalog, graded, watchlists
from cardtide.functions.dates import utc_date
from cardtide.journal import Journal
from cardtide.loads.reports import JobReport
from cardtide.loads.steps import StepRunner
from cardtide.operators.merge import write_order
from cardtide.scratch import staged
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import (
    CATALOG_CARDS,
    CATALOG_WATCH_SETS,
    CHANGE_LOG,
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    GRADED_WATCH,
    MONEY,
    VARIANT_PRICES,
    Table,
)

_INPUT_TABLES = (FEED_RESPONSES, CATALOG_WATCH_SETS, GRADED_WATCH)

# During a backfill, the change log is written once per batch of this many days.
_DAYS_PER_LOG = 7

# Maps each logged table to the column, if any, that distinguishes a card's rows within a day.
_SERIES_COLUMN_BY_TABLE = {
    CATALOG_CARDS: None,
    VARIANT_PRICES: "variant",
    GRADED_CARDS: None,
    GRADE_PRICES: "grade",
}


def load_by_day(landing: Tables, store: Store) -> list[JobReport]:
    """Load new card feed data in date order, and return a report per day and table.

    Late-arriving rows trigger another load of their day, with its own log rows. Writes that were
    already loaded are no-ops and are not logged again.
    """
    _log_pending_loads(store)
    return StepRunner(landing, store, _INPUT_TABLES).run(
        "days", _load_days, *_INPUT_TABLES
    )


def read_daily_changes(store: Store, day: date) -> DataFrame:
    """Return the inserts and updates logged for ``day``, reading only that day's partition."""
    return store.read(CHANGE_LOG, only=[str(day)])


def _load_days(landing: Tables, store: Store) -> list[JobReport]:
    responses = landing.read(FEED_RESPONSES)
    active_sets = watchlists.active_sets(landing.read(CATALOG_WATCH_SETS))
    active_cards = watchlists.active_cards(landing.read(GRADED_WATCH))
    with ExitStack() as stack:

        def stage_writes(feed, watchlist: DataFrame) -> DataFrame:
            with staged(feed.parse(responses)) as entries:
                writes = feed.card_writes(entries, watchlist)
                dated_writes = writes.withColumn("captured_on", utc_date("fetched_at"))
                return stack.enter_context(staged(dated_writes, by="captured_on"))

        catalog_writes, graded_writes = run_concurrently(
            store.spark,
            partial(stage_writes, catalog, active_sets),
            partial(stage_writes, graded, active_cards),
        )
        dates = (
            catalog_writes.select("captured_on")
            .union(graded_writes.select("captured_on"))
            .distinct()
        )
        days = sorted(str(row.captured_on) for row in dates.collect())
        for day_batch in batched(days, _DAYS_PER_LOG):
            for day in day_batch:
                day_filter = f"captured_on = DATE '{day}'"
                _load_day(
                    store,
                    day,
                    catalog_writes.where(day_filter),
                    graded_writes.where(day_filter),
                )
            _log_pending_loads(store)
    return _build_reports(store, days)


def _load_day(
    store: Store, day: str, catalog_writes: DataFrame, graded_writes: DataFrame
) -> None:
    upserts = (
        (CATALOG_CARDS, catalog_writes, catalog_writes),
        (VARIANT_PRICES, catalog.build_price_writes(catalog_writes), catalog_writes),
        (GRADED_CARDS, graded_writes, graded_writes),
        (GRADE_PRICES, graded.price_writes(graded_writes), graded_writes),
    )
    run_concurrently(
        store.spark, *(partial(store.upsert, *args, label=day) for args in upserts)
    )


def _log_pending_loads(store: Store) -> None:
    """Log every daily load since the last checkpoint. Each load's commit label holds its day."""
    checkpoints = Journal(store.spark, f"{store.path}/steps/{CHANGE_LOG.name}")
    logged_versions = checkpoints.read(checkpoint_id := checkpoints.last_number()) or {}
    current_versions = {
        table.name: store.version(table) for table in _SERIES_COLUMN_BY_TABLE
    }
    entries = [
        _build_log_entries(table, store.changes(table, version), commit.label, version)
        for table in _SERIES_COLUMN_BY_TABLE
        for version in range(
            logged_versions.get(table.name, 0) + 1, current_versions[table.name] + 1
        )
        if (commit := store.commit(table, version)).label and any(commit.effect)
    ]
    if entries:
        store.upsert(
            CHANGE_LOG, reduce(DataFrame.union, entries).select("*", write_order("0"))
        )
    if current_versions != logged_versions:
        checkpoints.add(current_versions, after=checkpoint_id)


def _build_log_entries(
    table: Table, changes: DataFrame, day: str, version: int
) -> DataFrame:
    """Build the change log rows for one commit, skipping updates that only change ``last_seen``."""
    compared_columns = sorted(name for name in table.content if name != "last_seen")
    diff_exprs = ", ".join(
        f"if(before.{name} <=> {name}, NULL, '{name}')" for name in compared_columns
    )
    old_price, new_price = (
        (f"before.{table.control}", table.control)
        if table.control
        else ("NULL", "NULL")
    )
    return changes.selectExpr(
        f"DATE '{day}' AS loaded_on",
        f"'{table.name}' AS table_name",
        f"{table.key[0]} AS item_id",
        f"string({_SERIES_COLUMN_BY_TABLE[table] or 'NULL'}) AS series",
        "if(before IS NULL, 'insert', 'update') AS action",
        f"if(before IS NULL, NULL, concat_ws(',', {diff_exprs})) AS changed_columns",
        f"cast({old_price} AS {MONEY}) AS old_usd",
        f"cast({new_price} AS {MONEY}) AS new_usd",
        f"bigint({version}) AS table_version",
    ).where("changed_columns IS DISTINCT FROM ''")


def _build_reports(store: Store, days: list[str]) -> list[JobReport]:
    counts_df = (
        store.read(CHANGE_LOG, only=days)
        .groupBy("loaded_on", "table_name", "action")
        .count()
    )
    counts = {
        (str(day), table_name, action): count
        for day, table_name, action, count in counts_df.collect()
    }

    def build_report(day: str, table_name: str) -> JobReport:
        added, changed = (
            counts.get((day, table_name, action), 0) for action in ("insert", "update")
        )
        return JobReport(
            f"{table_name} of {day}", True, {"added": added, "changed": changed}
        )

    return [
        build_report(day, table.name)
        for day in days
        for table in _SERIES_COLUMN_BY_TABLE
    ]
