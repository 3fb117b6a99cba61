"""Jobs that run again and again read only what is new, and still equal one load of everything."""

from __future__ import annotations

import pytest

from cardtide import tables
from cardtide.loads.change_log import read_daily_changes, load_by_day
from cardtide.loads.listings import refresh_marketplace
from cardtide.loads.refresh import Refresh
from cardtide.loads.steps import StepRunner
from cardtide.plans import history, loads, loads_sql
from cardtide.sources import Folder, Store
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from tests.costs import measured
from tests.samples import (
    at,
    day,
    graded_card,
    interest_frame,
    land,
    listing,
    response,
    usd,
    write_tables,
)


def found(
    card_id, name="Mirel", price=10, number=30, hour=12, feed="search", **overrides
):
    card = graded_card(card_id, name, grades={"psa9": price})
    return response(feed, "mirel", card, fetched_at=at(number, hour), **overrides)


def test_new_best_seller_loads_only_its_runs_and_noop_refresh_scans_no_tables(
    spark, tmp_path
):
    def make_frames(term, run):
        return interest_frame(
            "market", term, {term: [run]}, run_id=run, fetched_at=at(20 + run)
        )

    landing = write_tables(
        tmp_path / "landing",
        feed_responses=[found("1")],
        interest_frames=[
            *make_frames("mirel", 1),
            *make_frames("tavo", 2),
            *make_frames("other", 3),
        ],
        graded_price_snapshots=[("1", day(30), "psa9", 4), ("9", day(1), "psa9", 1)],
    )
    store = Store.open(spark, str(tmp_path / "store"), landing)

    def run_refresh():
        job = Refresh(Folder(spark, landing), store)
        (market_report,) = (report for report in job.run() if report.job == "market")
        return market_report.runs, to_sorted_tuples(job.changes())

    assert run_refresh()[0] == 3
    land(
        landing,
        "later",
        found("2", "Tavo", run_id=2),
        found("1", price=7, hour=13, run_id=2),
    )
    run_count, changes = run_refresh()
    with measured(spark, tmp_path) as noop_metrics:
        _, noop_changes = run_refresh()

    assert run_count == 1
    assert ("graded_price_snapshots", 2, 3, 1, usd(18)) in changes
    full_load_sql = f"{loads_sql.REFRESHED_TABLES} FROM new_market_trends"
    assert_tables_equal(
        store.read(tables.MARKET_INTEREST), run_sql(landing, full_load_sql)
    )
    assert noop_changes == [
        (name, count, count, 0, total) for name, _, count, _, total in changes
    ]
    assert not any(
        column in noop_metrics.plans for column in ("_usd", "trend_date", "body")
    )


def test_new_files_are_selected_by_mtime_above_file_name_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardtide.sources.increments._FILES_BY_NAME", 1)
    landing = Folder(spark, write_tables(tmp_path, listing_results=[listing(1)]))
    store = Store.open(spark, str(tmp_path / "store"))

    def read_new_listing_ids():
        batches = []
        runner = StepRunner(landing, store, [tables.LISTING_RESULTS])
        runner.run(
            "ids", lambda batch, _: batches.append(batch) or [], tables.LISTING_RESULTS
        )
        return to_sorted_tuples(
            batches[0].read(tables.LISTING_RESULTS).select("listing_id")
        )

    assert read_new_listing_ids() == [(1,)]
    for number in (2, 3):
        land(
            landing.path,
            f"later {number}",
            listing(number),
            table=tables.LISTING_RESULTS,
        )
    assert read_new_listing_ids() == [(2,), (3,)]


def test_marketplace_refresh_reranks_only_affected_days(spark, tmp_path):
    def make_listing(listing_id, title, number, sold):
        return listing(listing_id, title, sold_quantity=sold, fetched_at=at(number))

    landing = write_tables(
        tmp_path / "landing",
        listing_results=[make_listing(1, "Mirel", n, n) for n in (1, 5, 25, 30)]
        + [make_listing(2, "Tavo", n, 3 * n) for n in (1, 5, 30)]
        + [make_listing(3, "Tavo holo", 25, 1)],
        trends_watch_terms=[(1, "mirel", "", True), (2, "tavo", "", True)],
    )
    store = Store.open(spark, str(tmp_path / "store"))

    def refresh_and_verify():
        reports = refresh_marketplace(Folder(spark, landing), store)
        counts_by_job = {report.job: report.counts for report in reports}
        expected = run_sql(landing, loads_sql.MARKETPLACE_REFRESH)
        assert_tables_equal(
            store.read(tables.KEYWORD_HISTORY).select(*expected.column_names), expected
        )
        return (
            counts_by_job["listings"].get("results"),
            counts_by_job["keywords"]["days"],
        )

    assert refresh_and_verify() == (8, 4)
    assert refresh_and_verify() == (None, 0)
    land(
        landing, "late", make_listing(1, "Mirel", -2, -90), table=tables.LISTING_RESULTS
    )
    assert refresh_and_verify() == (1, 3)
    land(
        landing,
        "edited",
        make_listing(3, "Mirel holo", 31, 9),
        table=tables.LISTING_RESULTS,
    )
    assert refresh_and_verify() == (1, 3)
    terms = (1, "holo", "", True), (2, "tavo", "", True)
    land(landing, "0", *terms, table=tables.TRENDS_WATCH_TERMS)
    assert refresh_and_verify() == (None, 6)


def test_change_log_recovers_from_failure_and_rerun_is_idempotent(
    spark, tmp_path, monkeypatch
):
    landing = write_tables(
        tmp_path / "landing",
        feed_responses=[
            found("1", "Renamed", 5, hour=1),
            found("1", "Mirel", 8, hour=2),
            found("2", "Tavo"),
            found("2", None, number=31),
        ],
        graded_cards=[("1", "Mirel")],
        graded_price_snapshots=[("1", day(30), "psa9", 4)],
    )
    store = Store.open(spark, str(tmp_path / "store"), landing)
    original_upsert = Store.upsert

    def fail_change_log_upsert(store, table, *args, **kwargs):
        if table is tables.CHANGE_LOG:
            raise OSError("storage went away")
        return original_upsert(store, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Store, "upsert", fail_change_log_upsert)
        load_by_day(Folder(spark, landing), store)
    reports = load_by_day(Folder(spark, landing), store)

    cards_table = tables.GRADED_CARDS.name
    prices_table = tables.GRADE_PRICES.name
    assert to_sorted_tuples(loads.store_change_log(spark, landing, store.path)) == [
        (day(30), cards_table, "2", None, "insert", None, None, None),
        (
            day(30),
            prices_table,
            "1",
            "psa9",
            "update",
            "median_usd,sales_count",
            usd(4),
            usd(8),
        ),
        (day(30), prices_table, "2", "psa9", "insert", None, None, usd(10)),
        (day(31), cards_table, "2", None, "update", "name", None, None),
        (day(31), prices_table, "2", "psa9", "insert", None, None, usd(10)),
    ]
    assert reports[3].job == f"{prices_table} of 2025-06-30"
    assert reports[3].counts == {"added": 1, "changed": 1}
    input_files = read_daily_changes(store, day(31)).inputFiles()
    assert input_files and all("/loaded_on=2025-07-01/" in path for path in input_files)


def test_card_history_reflects_incremental_loads_and_supports_card_lookup(
    spark, tmp_path
):
    landing = write_tables(
        tmp_path / "landing",
        feed_responses=[found("1", feed="watch")],
        graded_watch=[
            (1, "", "mirel", "", True),
            (2, "7", "", "", True),
            (3, "1", "", "", None),
        ],
        graded_price_snapshots=[(card, day(-40), "psa9", 0) for card in "12"],
    )
    store_path = str(tmp_path / "store")
    assert to_sorted_tuples(
        loads.watchlist_price_report(spark, landing, store_path)
    ) == [
        (1, "psa9", "1", 2, day(-40), usd(0), day(30), usd(10), usd(0), usd(10)),
        (2, None, "7", 0, *[None] * 6),
    ]

    new_responses = found("2", price=3, number=31, feed="watch"), found(
        "1", price=None, hour=13
    )
    land(landing, "later", *new_responses)
    report_df = loads.watchlist_price_report(spark, landing, store_path)

    assert_tables_equal(report_df, run_sql(landing, loads_sql.WATCHLIST_PRICE_REPORT))
    history_df = history.card_price_history(spark, store_path, ["1"])
    assert to_sorted_tuples(history_df.select("captured_on", "median_usd")) == [
        (day(-40), usd(0))
    ]
    assert all(tables.CARD_HISTORY.name in path for path in history_df.inputFiles())
