"""Tests that a watchlist edit reloads only the affected runs and matches a full load."""

from __future__ import annotations

from functools import partial

import pytest

from cardtide import tables
from cardtide.loads.cards import load_catalog, load_graded
from cardtide.loads.interest import load_term_interest
from cardtide.loads.steps import StepRunner
from cardtide.sources import Folder, Store
from tests.comparing import to_sorted_tuples
from tests.samples import graded_card, interest_frame, land, response, write_tables


def set_page(key: str, run: int) -> list[dict]:
    return [
        response(
            "catalog", key, [{"id": key, "name": f"run {run}"}], total=1, run_id=run
        )
    ]


def lookup(key: str, run: int) -> list[dict]:
    return [response("watch", key, graded_card(key, f"run {run}"), run_id=run)]


def term_frame(key: str, run: int) -> list[dict]:
    return interest_frame("terms", key, {key: [run]}, run_id=run)


def entries(*keys: str | None, label: str = "") -> list[dict]:
    """Build active entries that fit any of the three watchlist schemas."""
    key_fields = [dict.fromkeys(("set_id", "search_name", "term"), key) for key in keys]
    return [
        {"id": n, "label": label, "active": True, **fields}
        for n, fields in enumerate(key_fields)
    ]


JOBS = {
    "sets": (set_page, load_catalog, tables.CATALOG_WATCH_SETS, tables.CATALOG_CARDS),
    "cards": (
        lookup,
        partial(load_graded, jobs=["watch"]),
        tables.GRADED_WATCH,
        tables.GRADED_CARDS,
    ),
    "terms": (
        term_frame,
        load_term_interest,
        tables.TRENDS_WATCH_TERMS,
        tables.TERM_INTEREST,
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_new_entry_backfills_earlier_runs_along_with_new_files(spark, tmp_path, job):
    make_rows, load, watchlist, target_table = JOBS[job]
    source_table = tables.INTEREST_FRAMES if job == "terms" else tables.FEED_RESPONSES
    rows = [row for run, key in enumerate("abac", 1) for row in make_rows(key, run)]
    path = write_tables(
        tmp_path / "landing", **{source_table.name: rows, watchlist.name: entries("a")}
    )
    store, full_load_store = (
        Store.open(spark, str(tmp_path / name)) for name in ("store", "afresh")
    )

    def load_and_count_runs(target_store: Store) -> int:
        runner = StepRunner(
            Folder(spark, path), target_store, [source_table, watchlist]
        )
        return runner.run(job, load, source_table, watchlist)[0].runs

    assert load_and_count_runs(store) == 4
    land(path, "0", *entries("a", "b", "b", None, "never fetched"), table=watchlist)
    land(path, "later", *make_rows("a", 5), table=source_table)

    assert (load_and_count_runs(store), load_and_count_runs(full_load_store)) == (2, 5)
    assert to_sorted_tuples(store.read(target_table)) == to_sorted_tuples(
        full_load_store.read(target_table)
    )
    assert store.read(target_table).count() == 2


def test_relabel_and_removal_load_no_runs_and_failed_backfill_is_retried(
    spark, tmp_path
):
    inputs = tables.FEED_RESPONSES, tables.GRADED_WATCH
    rows = [*lookup("a", 1), *lookup("b", 2), response("search", "b", run_id=3)]
    path = write_tables(
        tmp_path / "landing", feed_responses=rows, graded_watch=entries("a", "b")
    )
    store = Store.open(spark, str(tmp_path / "store"))
    loaded_run_ids = []

    def record_run_ids(landing, _):
        loaded_run_ids.append(
            sorted(row.run_id for row in landing.read(inputs[0]).collect())
        )
        return []

    def raise_storage_error(*_):
        raise OSError("storage went away")

    def run_step(load):
        StepRunner(Folder(spark, path), store, inputs).run("cards", load, *inputs)

    run_step(record_run_ids)
    land(path, "0", *entries("a", label="renamed"), table=inputs[1])
    run_step(record_run_ids)
    land(path, "0", *entries("a", "b"), table=inputs[1])
    with pytest.raises(OSError):
        run_step(raise_storage_error)
    run_step(record_run_ids)
    run_step(record_run_ids)

    assert loaded_run_ids == [[1, 2, 3], [], [2]]
