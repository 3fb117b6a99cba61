"""Tests for merge semantics, store versioning and the supported table file formats."""

from __future__ import annotations

import os
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cardtide import files
from cardtide.operators.merge import merge, with_default_tracking, write_order
from cardtide.scratch import materialize, scratch_path, staged, workspace
from cardtide.session import run_concurrently
from cardtide.sources import Folder, Store, open_tables
from cardtide.sources.folder import FILE_FORMATS
from cardtide.tables import (
    FEED_RESPONSES,
    GRADE_PRICES,
    GRADED_CARDS,
    TERM_INTEREST,
    Table,
)
from tests.comparing import to_sorted_tuples
from tests.samples import at, day, create_df, response, usd, write_tables

SAMPLE_TABLE = Table(
    "things", {"id": "int", "born": "int", "seen": "int"}, ("id",), keep_first=("born",)
)

PRICE_HISTORY = [
    ("1", day(n), grade, n) for n in (1, 2, 3) for grade in ("psa9", "psa10")
]


def writes(spark, table, rows, order):
    return create_df(spark, table, rows).select("*", write_order(str(order)))


def collect_medians(df):
    return to_sorted_tuples(df.select("captured_on", "grade", "median_usd"))


def snapshot_files(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


@pytest.fixture
def store(spark, tmp_path):
    seed = write_tables(tmp_path / "seed", graded_price_snapshots=PRICE_HISTORY)
    return Store.open(spark, str(tmp_path / "my store"), seed)


values = st.none() | st.integers(0, 9)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), values, values, st.sets(st.integers(0, 2), min_size=1)
        )
    )
)
def test_merge_matches_sequential_writes_for_any_batching(spark, write_log):
    """Each write is assigned to one or more of three batches, so it may be late or duplicated."""
    expected = {0: (None, 5), 9: (9, 9)}
    target_df = with_default_tracking(
        create_df(spark, SAMPLE_TABLE, [(key, *row) for key, row in expected.items()]),
        SAMPLE_TABLE,
    )
    for key, born, seen, _ in write_log:
        expected[key] = (expected.get(key, (born,))[0], seen)

    for batch_id in range(3):
        rows = [
            (*write[:3], order)
            for order, write in enumerate(write_log)
            if batch_id in write[3]
        ]
        updates_df = create_df(
            spark, {**SAMPLE_TABLE.columns, "n": "int"}, rows
        ).select("*", write_order("n"))
        target_df = merge(target_df, updates_df, SAMPLE_TABLE)

    assert {row.id: (row.born, row.seen) for row in target_df.collect()} == expected


def test_upsert_with_same_write_order_overwrites_row(spark, store):
    store.upsert(SAMPLE_TABLE, writes(spark, SAMPLE_TABLE, [(1, 1, 1)], order=5))
    store.upsert(SAMPLE_TABLE, writes(spark, SAMPLE_TABLE, [(1, 2, None)], order=5))
    assert to_sorted_tuples(store.read(SAMPLE_TABLE)) == [(1, 2, None)]


def test_upsert_writes_only_affected_date_partitions(spark, store, tmp_path):
    store.upsert(
        GRADE_PRICES,
        writes(spark, GRADE_PRICES, [("1", day(2), "psa9", None)], order=1),
    )
    before = snapshot_files(tmp_path)
    store.upsert(
        GRADE_PRICES, writes(spark, GRADE_PRICES, [("1", day(4), "psa9", 4)], order=2)
    )

    after = snapshot_files(tmp_path)
    assert before.items() <= after.items()
    root = Path(store.path, GRADE_PRICES.name)
    new_dirs = {
        str(path.parent.relative_to(root)) for path in after.keys() - before.keys()
    }
    assert new_dirs == {
        "_commits",
        "version=2",
        "version=2/captured_on=2025-06-04/bucket=0",
    }
    assert collect_medians(store.since(GRADE_PRICES, day(2))) == [
        (day(2), "psa10", usd(2)),
        (day(2), "psa9", None),
        (day(3), "psa10", usd(3)),
        (day(3), "psa9", usd(3)),
        (day(4), "psa9", usd(4)),
    ]


def test_single_card_batch_rewrites_one_bucket(spark, tmp_path):
    cards = [(str(n), "old") for n in range(100)]
    store = Store.open(
        spark, str(tmp_path / "s"), write_tables(tmp_path, graded_cards=cards)
    )
    for order, batch in enumerate([[("7", "new")], cards[8:], [("9", "new")]]):
        store.upsert(GRADED_CARDS, writes(spark, GRADED_CARDS, batch, order))

    bucket_counts = [
        len(list(tmp_path.glob(f"s/graded_cards/version={n}/bucket=*")))
        for n in (1, 2, 3)
    ]
    assert bucket_counts == [1, 1, 1]
    assert to_sorted_tuples(store.read(GRADED_CARDS).groupBy("name").count()) == [
        ("new", 2),
        ("old", 98),
    ]


def test_finding_latest_commit_takes_few_file_lookups_as_versions_grow(
    spark, tmp_path, monkeypatch
):
    store = Store.open(spark, str(tmp_path))
    store.upsert(GRADE_PRICES, writes(spark, GRADE_PRICES, PRICE_HISTORY, order=1))
    commits_dir = tmp_path / GRADE_PRICES.name / "_commits"
    resolve = files.resolve
    resolved_paths = []
    monkeypatch.setattr(
        files, "resolve", lambda *args: resolved_paths.append(args[1]) or resolve(*args)
    )
    for num_versions in (100, 3000):
        # Copy the first commit to simulate years of writes.
        for version in range(2, num_versions + 1):
            shutil.copy(commits_dir / "1.json", commits_dir / f"{version}.json")
        resolved_paths.clear()
        assert store.today(GRADE_PRICES) == day(3)
        assert resolved_paths[-1].endswith(f"/{num_versions}.json")
        assert len(resolved_paths) <= 26 and not any(
            "*" in path for path in resolved_paths
        )


def test_interest_revision_rewrites_only_affected_month_partitions(spark, tmp_path):
    seed_rows = [("t", day(n), 1) for n in (-40, 1, 2)]
    store = Store.open(
        spark, str(tmp_path / "s"), write_tables(tmp_path, trends_snapshots=seed_rows)
    )
    store.upsert(
        TERM_INTEREST, writes(spark, TERM_INTEREST, [("t", day(2), 7)], order=1)
    )
    assert to_sorted_tuples(store.read(TERM_INTEREST)) == [
        *seed_rows[:2],
        ("t", day(2), 7),
    ]
    assert [path.name for path in tmp_path.rglob("trend_month=*")] == [
        "trend_month=2025-06-01"
    ]


def test_failed_write_is_not_visible_to_readers(spark, store):
    df = create_df(spark, GRADE_PRICES, [("1", day(3), "psa9", 99)])
    df.write.partitionBy("captured_on").parquet(
        f"{store.path}/{GRADE_PRICES.name}/version=1"
    )
    with pytest.raises(PySparkException):
        store.replace(
            GRADE_PRICES, df.withColumn("grade", F.raise_error("lost").cast("string"))
        )
    assert to_sorted_tuples(store.read(GRADE_PRICES)) == to_sorted_tuples(
        store.seed.read(GRADE_PRICES)
    )

    store.replace(GRADE_PRICES, df)
    assert collect_medians(store.recent(GRADE_PRICES)) == [(day(3), "psa9", usd(99))]


def test_old_versions_stay_readable_and_are_listed_as_superseded(spark, store):
    for price in (10, 20):
        store.replace(
            GRADE_PRICES, create_df(spark, GRADE_PRICES, [("1", day(1), "psa9", price)])
        )
    store.replace(GRADE_PRICES, create_df(spark, GRADE_PRICES, []), also=[day(1)])

    def get_first_day_prices(version):
        return [
            row[2]
            for row in collect_medians(store.read(GRADE_PRICES, version))
            if row[0] == day(1)
        ]

    assert [get_first_day_prices(version) for version in range(4)] == [
        [1, 1],
        [10],
        [20],
        [],
    ]
    assert [Path(path).parents[1].name for path in store.superseded(GRADE_PRICES)] == [
        "version=1",
        "version=2",
    ]
    assert store.today(GRADE_PRICES) == day(3)


def test_store_persists_seed_path(spark, store):
    assert open_tables(spark, store.path).read(GRADE_PRICES).count() == len(
        PRICE_HISTORY
    )
    with pytest.raises(ValueError, match="was started with the seed"):
        Store.open(spark, store.path, "/somewhere/else")


def test_seed_path_is_made_absolute_and_must_exist(spark, tmp_path):
    path = str(tmp_path / "store")
    seed = tmp_path / "seed"
    with pytest.raises(FileNotFoundError, match="seed"):
        Store.open(spark, path, str(seed))
    seed.mkdir()
    assert Store.open(spark, path, os.path.relpath(seed)).seed.path == f"file:{seed}"
    seed.rmdir()
    with pytest.raises(FileNotFoundError, match="seed"):
        Store.open(spark, path)


def test_conflicting_write_fails_without_overwriting_concurrent_commit(
    spark, store, monkeypatch
):
    def merge_with_concurrent_write(*args):
        monkeypatch.undo()
        store.upsert(SAMPLE_TABLE, writes(spark, SAMPLE_TABLE, [(1, 1, 1)], order=1))
        return merge(*args)

    monkeypatch.setattr("cardtide.sources.store.merge", merge_with_concurrent_write)
    conflicting_df = writes(spark, SAMPLE_TABLE, [(2, 2, 2)], order=2)
    with pytest.raises(RuntimeError, match="another job wrote things"):
        store.upsert(SAMPLE_TABLE, conflicting_df)
    assert to_sorted_tuples(store.read(SAMPLE_TABLE)) == [(1, 1, 1)]

    store.upsert(SAMPLE_TABLE, conflicting_df)
    assert to_sorted_tuples(store.read(SAMPLE_TABLE)) == [(1, 1, 1), (2, 2, 2)]


def test_as_of_date_overrides_latest_date(spark, store):
    as_of_tables = open_tables(spark, store.path, as_of=day(2))
    assert {row.captured_on for row in as_of_tables.recent(GRADE_PRICES).collect()} == {
        day(2)
    }


def test_recent_reads_only_latest_non_empty_date_partition(spark, tmp_path):
    path = tmp_path / f"{GRADE_PRICES.name}.parquet"
    create_df(spark, GRADE_PRICES, PRICE_HISTORY).write.partitionBy(
        "captured_on"
    ).parquet(str(path))
    (path / f"captured_on={day(9)}").mkdir()
    # Add a corrupt file to an old partition to verify that it is never opened.
    (path / f"captured_on={day(1)}/damaged.parquet").write_text("not Parquet")

    latest_df = Folder(spark, str(tmp_path)).recent(GRADE_PRICES)

    assert latest_df.columns == list(GRADE_PRICES.columns)
    assert collect_medians(latest_df) == [
        (day(3), "psa10", usd(3)),
        (day(3), "psa9", usd(3)),
    ]


def test_missing_table_raises_in_folder_and_is_empty_in_new_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="graded_cards"):
        Folder(spark, str(tmp_path)).read(GRADED_CARDS)
    assert Store.open(spark, str(tmp_path)).read(GRADED_CARDS).isEmpty()
    with pytest.raises(FileNotFoundError, match="has no feed_responses"):
        Store.open(spark, str(tmp_path)).read(FEED_RESPONSES)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_landing_files_round_trip(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a,"b"\n\\c\r\n', "007", "null", "ñ炎🃏"]
    rows = [
        response("search", "k", body=text, fetched_at=at(30, 23.99999999))
        for text in texts
    ]
    original_df = create_df(spark, FEED_RESPONSES, rows)
    folder = Folder(spark, str(tmp_path))
    folder.append(FEED_RESPONSES, original_df, file_format)
    assert to_sorted_tuples(folder.read(FEED_RESPONSES)) == to_sorted_tuples(
        original_df
    )


def test_reads_database_csv_export_and_rejects_mismatched_header(spark, tmp_path):
    header = ",".join(GRADED_CARDS.columns)
    row = r'007,"Mirel, ex",\N,"",Rare,\N,3.90,2025-06-30 06:00:00.5-06'
    export_path = tmp_path / "graded_cards.csv"
    export_path.write_text(f"{header}\n{row}\n")
    expected_timestamp = at(30, 12).replace(microsecond=500_000)
    assert to_sorted_tuples(Folder(spark, str(tmp_path)).read(GRADED_CARDS)) == [
        ("007", "Mirel, ex", None, "", "Rare", None, usd(3.9), expected_timestamp)
    ]

    export_path.write_text(
        f"{header.replace('name,set_name', 'set_name,name')}\n{row}\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Folder(spark, str(tmp_path)).read(GRADED_CARDS).collect()


def test_staged_tables_use_checkpoint_dir_and_are_removed_on_error(spark):
    with pytest.raises(KeyError), staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        (staging_dir,) = {
            Path(urlparse(uri).path).parent for uri in staged_df.inputFiles()
        }
        raise KeyError
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staging_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_workspace_removes_scratch_tables_of_its_threads_on_exit(spark):
    def create_scratch_table():
        return Path(
            urlparse(materialize(spark.range(3), "rows").inputFiles()[0]).path
        ).parent

    with workspace(spark):
        scratch_dirs = [
            create_scratch_table(),
            *run_concurrently(spark, create_scratch_table),
        ]
        assert all(directory.exists() for directory in scratch_dirs)
    assert not any(directory.exists() for directory in scratch_dirs)
    assert create_scratch_table().parent == scratch_dirs[0].parents[1]


def test_upsert_rejects_rows_outside_declared_scope(spark, store):
    updates_df = writes(spark, GRADE_PRICES, PRICE_HISTORY, order=1)
    with pytest.raises(ValueError, match="outside their stated reach"):
        store.upsert(
            GRADE_PRICES, updates_df, updates_df.where(F.col("captured_on") == day(1))
        )
    assert store.version(GRADE_PRICES) == 0


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty={}.get
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "rows")
