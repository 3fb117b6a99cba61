"""Test dashboard report publishing: atomicity, snapshot consistency and failure reporting."""

from __future__ import annotations

import pytest

from cardtide import tables
from cardtide.journal import Journal
from cardtide.loads.publishing import Edition, publish
from cardtide.sources import Store
from tests.comparing import to_sorted_tuples
from tests.samples import create_df


def names(spark, state):
    return state.read(tables.GRADED_CARDS).select("name")


@pytest.fixture
def store(spark, tmp_path):
    store = Store.open(spark, str(tmp_path / "store"))
    store.replace(
        tables.GRADED_CARDS, create_df(spark, tables.GRADED_CARDS, [("1", "Mirel")])
    )
    return store


def test_publish_records_failures_and_reads_consistent_snapshot(spark, store, tmp_path):
    def read_after_concurrent_write(spark, state):
        store.replace(
            tables.GRADED_CARDS, create_df(spark, tables.GRADED_CARDS, [("1", "Tavo")])
        )
        return names(spark, state)

    reports = {
        "broken": lambda *args: names(*args).selectExpr(
            "string(raise_error('no luck')) AS name"
        ),
        "overtaken": read_after_concurrent_write,
        "empty": lambda *args: names(*args).where("name = 'nobody'"),
    }

    results = publish(store, str(tmp_path), reports)

    assert [(result.job, result.succeeded, result.counts) for result in results] == [
        ("broken", False, {}),
        ("overtaken", True, {"rows": 1}),
        ("empty", True, {"rows": 0}),
    ]
    edition = Edition(spark, str(tmp_path))
    assert to_sorted_tuples(edition.read("overtaken")) == [("Mirel",)]
    assert spark.read.parquet(results[2].details).columns == ["name"]
    with pytest.raises(RuntimeError, match="(?s)broken failed in edition 1.*no luck"):
        edition.read("broken")


def test_readers_see_previous_edition_until_next_is_committed(
    spark, store, tmp_path, monkeypatch
):
    def fail_commit(*_, **__):
        raise OSError("stopped")

    path = str(tmp_path / "reports")
    with pytest.raises(FileNotFoundError):
        Edition(spark, path)
    publish(store, path, {"names": names})
    store.replace(
        tables.GRADED_CARDS, create_df(spark, tables.GRADED_CARDS, [("1", "Tavo")])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "add", fail_commit)
        publish(store, path, {"names": names})
    first_edition = Edition(spark, path)

    publish(store, path, {"names": names})

    assert to_sorted_tuples(first_edition.read("names")) == [("Mirel",)]
    assert to_sorted_tuples(Edition(spark, path).read("names")) == [("Tavo",)]
