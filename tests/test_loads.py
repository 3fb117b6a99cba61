"""Test load and refresh jobs as a scheduler runs them: exit codes, reports, reruns and restarts."""

from __future__ import annotations

import json
import shutil

import pyarrow.parquet as pq
import pytest

from cardtide import cli, tables
from cardtide.loads.interest import load_market_interest
from cardtide.loads.listings import load_listings
from cardtide.loads.publishing import Edition
from cardtide.loads.refresh import Refresh
from cardtide.plans import loads, loads_sql
from cardtide.sources import Folder, Store
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from tests.samples import (
    at,
    day,
    create_df,
    graded_card,
    interest_frame,
    land,
    listing,
    response,
    write_tables,
)

MALFORMED_JSON = '{"data": [{"id":'


@pytest.fixture
def landing(tmp_path):
    """Write one of each case a job must save, skip or report. The truncated body is synthetic."""
    card = graded_card("1", "Mirel ex 1/2", grades={"PSA_10": 80})
    catalog_cards = [
        {"id": "c1", "tcgplayer": {"prices": {"normal": {"market": 2}}}},
        {"id": ""},
    ]
    return write_tables(
        tmp_path / "landing",
        feed_responses=[
            response("catalog", "s1", catalog_cards, total=300),
            response("catalog", "s1", page=2, status=503),
            response("catalog", "s2", body=MALFORMED_JSON),
            response("watch", "1", [card]),
            response("watch", "nameless", {"name": "no id"}),
            response("watch", "unknown", []),
            response(
                "mover_list",
                "newLows",
                {"newLows": [{"tcgPlayerId": n} for n in (1, 2, 3)]},
            ),
            response("mover_list", "newHighs", status=429),
            response("mover_detail", "1", card),
            response("mover_detail", "2", graded_card("2")),
            response("sets", "Ember", [card] * 49 + ["junk"]),
            response("sets", "Ember", page=2, body=MALFORMED_JSON),
            response("search", "mirel", [card, {"name": "no id"}]),
            response("search", "mirel", status=None),
            response("fx", "USD", body='{"rates": {"MXN": 20, "JPY": 100}}'),
        ],
        interest_frames=[
            *interest_frame("terms", "ember", {"ember": [5, 6]}),
            *interest_frame("terms", "dusk", {}, failed=True),
            *interest_frame(
                "market", "mirel ex|other", {"mirel ex": [7], "other": [1]}
            ),
            *interest_frame("market", "a|b", {}, failed=True),
        ],
        listing_results=[listing(1)],
        catalog_watch_sets=[(1, "s1", "", True), (2, "s2", "", True)],
        graded_watch=[
            (n, key, "", "", True)
            for n, key in enumerate(["1", "nameless", "unknown", "7"])
        ],
        trends_watch_terms=[(1, "ember", "", True), (2, "dusk", "", True)],
        graded_cards=[("1", "Other")],
        graded_price_snapshots=[("1", day(n), "psa10", 100, None, 4) for n in (25, 30)],
    )


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit status and stdout."""

    def run_command(*argv):
        status = cli.main([str(arg) for arg in argv], spark)
        return status, capsys.readouterr().out

    return run_command


EXPECTED_COUNTS = {
    "catalog": {"saved": 1, "failed": 1, "failed_pages": 2, "watched": 2},
    "watch": {"saved": 1, "no_id": 1, "no_result": 1, "failed": 3},
    "movers": {"saved": 2, "with_grades": 1, "failed": 1, "failed_lists": 1},
    "sets": {"saved": 49, "no_id": 1, "failed_pages": 1},
    "search": {"saved": 1, "no_id": 1, "failed": 1},
    "terms": {"saved": 1, "refused": 1, "failed": 1, "points": 2},
    "market": {"saved": 1, "failed": 1},
    "listings": {"results": 1},
    "marketplace": {"results": 1},
    "rates": {"saved": 1},
    "days": {"added": 1, "changed": 0},
}
EXPECTED_COUNTS |= {
    "archive": EXPECTED_COUNTS["search"],
    "history": EXPECTED_COUNTS["watch"],
}


@pytest.mark.parametrize("job", cli.LOAD_JOBS)
def test_load_reports_expected_counts(run, landing, tmp_path, job):
    status, stdout = run(
        "load", job, "--landing", landing, "--store", tmp_path, "--seed", landing
    )
    assert (status, json.loads(stdout.splitlines()[0])["counts"]) == (
        0,
        EXPECTED_COUNTS[job],
    )


def test_catalog_report_includes_per_set_details(run, landing, tmp_path):
    _, stdout = run("load", "catalog", "--landing", landing, "--store", tmp_path)
    assert to_sorted_tuples(pq.read_table(json.loads(stdout)["details"])) == [
        (1, "s1", 1, 0, 1),
        (1, "s2", 0, 1, 1),
    ]


@pytest.mark.parametrize(
    "job", ["catalog", "watch", "movers", "sets", "terms", "market"]
)
def test_load_fails_when_nothing_is_saved(run, tmp_path, job):
    feeds = ("catalog", "watch", "mover_list", "sets")
    landing = write_tables(
        tmp_path,
        feed_responses=[response(feed, "x", body=MALFORMED_JSON) for feed in feeds],
        interest_frames=interest_frame("terms", "x", {}, failed=True)
        + interest_frame("market", "x", {"x": [1]}),
        catalog_watch_sets=[(1, "x", "", True)],
        graded_watch=[(1, "x", "", "", True)],
        trends_watch_terms=[(1, "x", "", True)],
    )
    assert run("load", job, "--landing", landing, "--store", tmp_path / "store")[0] == 1


def test_catalog_load_fails_without_active_set(run, tmp_path):
    landing = write_tables(
        tmp_path,
        feed_responses=[response("catalog", "s1", [{"id": "c1"}])],
        catalog_watch_sets=[(1, "s1", "", None)],
    )
    assert (
        run("load", "catalog", "--landing", landing, "--store", tmp_path / "store")[0]
        == 1
    )


def test_since_skips_earlier_dates_and_unused_folders_can_be_deleted(
    spark, run, tmp_path
):
    responses = [
        response(
            "search",
            "x",
            graded_card(name, grades={"psa9": 5}),
            fetched_at=ts,
            run_id=n,
        )
        for n, name, ts in ((1, "before", at(29, 23.9)), (2, "after", at(30, 0)))
    ]
    landing = write_tables(tmp_path, feed_responses=responses)
    store = tmp_path / "store"

    def query_card_ids():
        scan_args = (
            "table_scan",
            "--table",
            "graded_cards",
            "--columns",
            "tcgplayer_id",
        )
        stdout = run(
            "query", *scan_args, "--tables", store, "--where", "name = 'Card'"
        )[1]
        return [name for name in ("before", "after") if name in stdout]

    run(
        "load",
        "search",
        "--landing",
        landing,
        "--store",
        store,
        "--since",
        "2025-06-30",
    )
    assert query_card_ids() == ["after"]
    run("load", "search", "--landing", landing, "--store", store)
    loaded_tables = read_core_tables(Store.open(spark, str(store)))

    unused_folders = run("unused", "--store", store)[1].splitlines()
    assert unused_folders == [
        f"{store}/graded_cards/version=1/bucket=0",
        f"{store}/graded_price_snapshots/version=1/captured_on=2025-06-30/bucket=0",
    ]
    for folder in unused_folders:
        shutil.rmtree(folder)
    assert query_card_ids() == ["before", "after"]
    assert read_core_tables(Store.open(spark, str(store))) == loaded_tables


def test_since_loads_entire_run_spanning_midnight(spark, run, tmp_path):
    def make_mover_list(category, fetched_at):
        entry = {"tcgPlayerId": "1", "name": category}
        return response(
            "mover_list", category, {category: [entry]}, fetched_at=fetched_at
        )

    responses = [
        make_mover_list("mostActive", at(29, 23.9)),
        make_mover_list("newLows", at(30, 0.1)),
        response("mover_detail", "1", graded_card("1", "")),
        response("sets", "Ember", [{}] * 50, fetched_at=at(29, 23.9), run_id=2),
        response("sets", "Ember", [graded_card("2", "on page 2")], page=2, run_id=2),
        response("sets", "Dusk", [graded_card("3", "of another set")], run_id=2),
    ]
    landing = write_tables(tmp_path, feed_responses=responses)
    store = str(tmp_path / "store")
    options = ("--landing", landing, "--store", store, "--since", "2025-06-30")

    assert run("load", "movers", *options)[0] == 0
    assert run("load", "sets", *options, "--sets", "Ember")[0] == 0

    names_df = Store.open(spark, store).read(tables.GRADED_CARDS).select("name")
    assert to_sorted_tuples(names_df) == [("mostActive",), ("on page 2",)]


def test_incremental_refresh_loads_runs_affected_by_new_files_or_watchlist_changes(
    spark, tmp_path
):
    landing = write_tables(
        tmp_path / "landing area",
        feed_responses=[
            response("catalog", "s1", [{"id": "first"}], total=300),
            response("catalog", "s2", [{"id": "unwatched"}], run_id=2),
        ],
        catalog_watch_sets=[(1, "s1", "", True)],
    )
    store = Store.open(spark, str(tmp_path / "store"))

    def run_refresh():
        job = Refresh(Folder(spark, landing), store)
        (report,) = (report for report in job.run() if report.job == "catalog")
        card_counts = job.changes().where("table_name = 'catalog_cards'").first()
        return (
            report.succeeded,
            report.runs,
            card_counts.rows_before,
            card_counts.rows_after,
        )

    assert run_refresh() == (True, 2, 0, 1)
    assert run_refresh() == (True, 0, 1, 1)
    land(
        landing, "page [2] 100%", response("catalog", "s1", [{"id": "second"}], page=2)
    )
    assert run_refresh() == (True, 1, 1, 2)
    land(landing, "0", (1, "s2", "", True), table=tables.CATALOG_WATCH_SETS)
    assert run_refresh() == (True, 1, 2, 3)


def read_core_tables(store):
    return {
        table.name: to_sorted_tuples(store.read(table)) for table in tables.CORE_TABLES
    }


def test_refresh_resumes_after_failure_and_is_idempotent(
    spark, run, landing, tmp_path, monkeypatch
):
    path_args = ("--landing", landing, "--store", tmp_path / "store", "--seed", landing)
    original_upsert = Store.upsert

    def fail_on_grade_prices(store, table, *args):
        if table is tables.GRADE_PRICES:
            raise OSError("storage went away")
        return original_upsert(store, table, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Store, "upsert", fail_on_grade_prices)
        status, stdout = run("refresh", *path_args)
    store = Store.open(spark, str(tmp_path / "store"))
    assert status == 1 and "storage went away" in stdout
    assert [store.version(table) for table in tables.CORE_TABLES] == [1, 1, 1, 0, 1, 0]

    land(landing, "later", response("search", "new", graded_card("5"), run_id=2))
    resumed_df = loads.daily_refresh(spark, landing, store.path)
    assert_tables_equal(resumed_df, run_sql(landing, loads_sql.DAILY_REFRESH))
    assert [store.version(table) for table in tables.CORE_TABLES] == [1, 1, 2, 1, 1, 1]
    assert [
        row.search_term for row in store.read(tables.MARKET_INTEREST).collect()
    ] == ["mirel ex"]

    refreshed_tables = read_core_tables(store)
    assert (
        run("refresh", *path_args, "--full", "--publish", tmp_path / "reports")[0] == 0
    )
    assert (
        Edition(spark, str(tmp_path / "reports"))
        .read("weekly_drops")
        .first()
        .change_pct
        == -20
    )
    assert store.version(tables.CATALOG_CARDS) == 2
    assert read_core_tables(store) == refreshed_tables

    status, stdout = run(
        "query", "weekly_drops", "--tables", store.path, "--company", "PSA"
    )
    assert (
        status == 0 and "US$80.00 · MX$1,600 · ¥8,000" in stdout and "-20.0%" in stdout
    )


def test_stored_interest_keeps_card_id_when_best_seller_changes(spark, tmp_path):
    frames = interest_frame("market", "mirel", {"mirel": [7]})
    landing = Folder(spark, write_tables(tmp_path, interest_frames=frames))
    store = Store.open(spark, str(tmp_path / "store"))
    for card_id in ("first", "second"):
        store.replace(
            tables.GRADED_CARDS,
            create_df(spark, tables.GRADED_CARDS, [(card_id, "Mirel")]),
        )
        prices_df = create_df(spark, tables.GRADE_PRICES, [(card_id, day(30), "psa9")])
        store.replace(tables.GRADE_PRICES, prices_df)
        load_market_interest(landing, store)

    assert [row.tcgplayer_id for row in store.read(tables.TERM_REQUESTS).collect()] == [
        "second"
    ]
    assert [
        row.tcgplayer_id for row in store.read(tables.MARKET_INTEREST).collect()
    ] == ["first"]


def test_listing_loads_are_order_independent(spark, tmp_path):
    rows = [
        listing(n % 3, f"title {n}", price_mxn=n, fetched_at=at(28 + n % 2, n % 4))
        for n in range(12)
    ]
    store = Store.open(spark, str(tmp_path / "store"))
    for batch_id, batch in enumerate([rows[8:], rows[:5], rows[3:9]]):
        landing = write_tables(tmp_path / str(batch_id), listing_results=batch)
        load_listings(Folder(spark, landing), store)

    loaded_df = store.read(tables.LISTING_SNAPSHOTS).join(
        store.read(tables.LISTINGS), "listing_id"
    )
    full_landing = write_tables(tmp_path / "all", listing_results=rows)
    assert_tables_equal(loaded_df, run_sql(full_landing, loads_sql.LISTING_INGEST))


def test_invalid_responses_are_quarantined_with_their_body(
    spark, run, landing, tmp_path
):
    assert run("validate", "--landing", landing, "--output", tmp_path / "out")[0] == 0
    assert (tmp_path / "out/shelf=usable/feed=fx/captured_on=2025-06-30").is_dir()
    quarantined_df = spark.read.parquet(str(tmp_path / "out/shelf=quarantine"))
    assert quarantined_df.count() == 6
    sets_df = quarantined_df.where("feed = 'sets'").select("outcome", "body")
    assert to_sorted_tuples(sets_df) == [("malformed", MALFORMED_JSON)]


def test_query_accepts_parameters_as_cli_options_and_writes_output(
    run, landing, tmp_path
):
    options = (
        "--grades",
        "psa10",
        "raw",
        "--as-of",
        "2025-06-29",
        "--write",
        tmp_path / "out",
    )
    assert run("query", "price_history_pivot", "--tables", landing, *options)[0] == 0
    assert to_sorted_tuples(pq.read_table(tmp_path / "out")) == [
        ("1", day(25), 100, None)
    ]


def test_missing_table_and_out_of_range_value_are_usage_errors(run, landing, tmp_path):
    assert run("query", "weekly_drops", "--tables", tmp_path / "nowhere")[0] == 2
    assert run("query", "price_movers_board", "--tables", landing, "--days", 1)[0] == 2
