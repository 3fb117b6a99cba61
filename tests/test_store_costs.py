"""Tests that write and lookup costs scale with the affected data, not with table size."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardtide.operators.merge import MergeEffect, write_order
from cardtide.plans import history
from cardtide.sources import Folder, Store
from cardtide.sources.buckets import address
from cardtide.tables import GRADE_PRICES, GRADED_CARDS, TERM_INTEREST
from tests.comparing import to_sorted_tuples
from tests.costs import measured
from tests.samples import day, usd

BUCKET_BYTES = 64 * 2**10


def generate_writes(spark, table, ids: range, order: int = 0, **values: str):
    """Generate one upsert row per ID from SQL expressions over ``id``. Other columns are null."""
    columns = (
        f"cast({values.get(n, 'NULL')} AS {t}) AS {n}" for n, t in table.columns.items()
    )
    df = spark.range(ids.start, ids.stop, ids.step, 2).selectExpr(*columns)
    return df.select("*", write_order(str(order)))


def cards(spark, ids: range, order: int = 0, name_expr: str = "md5(string(id))"):
    return generate_writes(
        spark, GRADED_CARDS, ids, order, tcgplayer_id="id", name=name_expr
    )


def prices(spark, ids: range, order: int = 0, days: int = 1, price: str = "id"):
    key_exprs = {
        "tcgplayer_id": f"id div {days}",
        "captured_on": f"DATE '{day(1)}' + int(id % {days})",
    }
    return generate_writes(
        spark, GRADE_PRICES, ids, order, **key_exprs, grade="'psa9'", median_usd=price
    )


def list_latest_version_files(store, table) -> list[Path]:
    return list(
        Path(store.path, table.name, f"version={store.version(table)}").rglob("part-*")
    )


def get_input_files(df) -> set[str]:
    return {urlparse(uri).path for uri in df.inputFiles()}


@given(st.integers(0, 2**32 - 1), st.integers(1, 5000), st.integers(0, 5000))
def test_row_moves_only_to_bucket_split_from_its_original_bucket(
    key_hash, num_buckets, added_buckets
):
    before = address(key_hash, num_buckets)
    after = address(key_hash, num_buckets + added_buckets)
    assert before < num_buckets and after < num_buckets + added_buckets
    assert address(after, num_buckets) == before


def test_small_table_uses_single_bucket(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    store.upsert(GRADED_CARDS, cards(spark, range(3000)))
    assert [
        path.parent.name for path in list_latest_version_files(store, GRADED_CARDS)
    ] == ["bucket=0"]


@pytest.mark.parametrize(
    "size, seeded", [(30_000, False), (120_000, False), (120_000, True)]
)
def test_small_upsert_rewrites_few_buckets_regardless_of_table_size(
    spark, tmp_path, size, seeded
):
    if seeded:
        Folder(spark, str(tmp_path)).append(GRADED_CARDS, cards(spark, range(size)))
    store = Store.open(spark, str(tmp_path / "store"), str(tmp_path), BUCKET_BYTES)
    if not seeded:
        store.upsert(GRADED_CARDS, cards(spark, range(size)))

    effect = store.upsert(
        GRADED_CARDS, cards(spark, range(size - 1, size + 2), 1, "'new'")
    )

    assert effect == MergeEffect(added=2, changed=1)
    assert (
        sum(
            path.stat().st_size
            for path in list_latest_version_files(store, GRADED_CARDS)
        )
        < 12 * BUCKET_BYTES
    )
    count_exprs = "count(*)", "count(DISTINCT tcgplayer_id)", "count_if(name = 'new')"
    assert to_sorted_tuples(store.read(GRADED_CARDS).selectExpr(*count_exprs)) == [
        (size + 2, size + 2, 3)
    ]
    assert store.lookup(GRADED_CARDS, ["0", "777", str(size), "unknown"]).count() == 3


def test_bucket_count_grows_with_table_bytes_without_losing_rows(spark, tmp_path):
    store = Store.open(spark, str(tmp_path), bucket_bytes=BUCKET_BYTES)
    bucket_counts = []
    long_name = "concat(sha2(string(id), 512), sha2(string(-id), 512))"
    for order, (end, name_expr) in enumerate(
        [(1000, "'a'"), (2500, long_name), (6000, "'c'")]
    ):
        store.upsert(GRADED_CARDS, cards(spark, range(end // 3, end), order, name_expr))
        bucket_counts.append(len(store.commit(GRADED_CARDS).layout[""]))

    assert bucket_counts[0] == 1 and 6 < bucket_counts[1] <= bucket_counts[2]
    actual_df = store.read(GRADED_CARDS).selectExpr(
        "int(tcgplayer_id)", "length(name) > 1"
    )
    assert to_sorted_tuples(actual_df) == [
        (n, 833 <= n < 2000) for n in range(333, 6000)
    ]
    keys_df = cards(spark, range(0, 6000, 1500)).select("tcgplayer_id")
    assert store.matching(GRADED_CARDS, keys_df).count() == 3


def test_small_batch_shuffles_only_affected_keys_and_reports_changes(spark, tmp_path):
    store = Store.open(spark, str(tmp_path))
    store.upsert(GRADE_PRICES, prices(spark, range(60_000)))
    batch_df = prices(spark, range(59_997, 60_001), 1, price="if(id = 59999, 5, id)")

    with measured(spark, tmp_path) as merge_cost:
        effect = store.upsert(GRADE_PRICES, batch_df)
    with measured(spark, tmp_path) as change_feed_cost:
        changed_keys = to_sorted_tuples(
            store.changed_since(GRADE_PRICES, 1).select("tcgplayer_id")
        )

    assert merge_cost.shuffled < 20 and change_feed_cost.read < 10
    assert effect == MergeEffect(1, 1, 1, 100 * (60_000 + 5 - 59_999))
    assert changed_keys == [("59999",), ("60000",)]
    assert store.read(GRADE_PRICES).count() == 60_001
    changes_df = store.changes(GRADE_PRICES, 2).selectExpr(
        "before.median_usd AS old", "median_usd"
    )
    assert to_sorted_tuples(changes_df) == [(None, usd(60_000)), (usd(59_999), usd(5))]


def test_batch_above_broadcast_threshold_merges_without_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardtide.sources.store.BROADCAST_ROWS", 5)
    store = Store.open(spark, str(tmp_path))
    store.upsert(GRADE_PRICES, prices(spark, range(100)))

    with measured(spark, tmp_path) as cost:
        store.upsert(
            GRADE_PRICES, prices(spark, range(90, 110), 1, price="greatest(id, 95)")
        )

    assert "Broadcast" not in cost.plans
    assert (
        store.read(GRADE_PRICES).count(),
        store.changed_since(GRADE_PRICES, 1).count(),
    ) == ((110, 15))


def test_duplicate_keys_do_not_inflate_bucket_count(spark, tmp_path):
    store = Store.open(spark, str(tmp_path), bucket_bytes=BUCKET_BYTES)
    batch_df = generate_writes(
        spark, GRADED_CARDS, range(90_000), tcgplayer_id="id % 3", name="id"
    )

    effect = store.upsert(
        GRADED_CARDS, batch_df.select(*GRADED_CARDS.columns, write_order("name"))
    )

    assert effect == MergeEffect(added=3)
    assert len(store.commit(GRADED_CARDS).layout[""]) == 1
    assert to_sorted_tuples(store.read(GRADED_CARDS).select("name")) == [
        ("89997",),
        ("89998",),
        ("89999",),
    ]


def test_large_batch_with_few_keys_does_not_shuffle_unaffected_rows(
    spark, tmp_path, monkeypatch
):
    store = Store.open(spark, str(tmp_path))
    store.upsert(GRADE_PRICES, prices(spark, range(60_000), days=2))
    monkeypatch.setattr("cardtide.sources.store.BROADCAST_ROWS", 100)
    key_exprs = {
        "tcgplayer_id": "id % 3",
        "captured_on": f"DATE '{day(1)}' + int(id % 2)",
    }
    batch_df = generate_writes(
        spark,
        GRADE_PRICES,
        range(30_000),
        1,
        **key_exprs,
        grade="'psa9'",
        median_usd="9",
    )

    with measured(spark, tmp_path) as cost:
        effect = store.upsert(GRADE_PRICES, batch_df)

    assert cost.shuffled < 100
    assert effect == MergeEffect(0, 6, 0, 100 * (6 * 9 - sum(range(6))))
    assert store.read(GRADE_PRICES).count() == 60_000


def test_single_term_revision_rewrites_small_fraction_of_files(spark, tmp_path):
    store = Store.open(spark, str(tmp_path), bucket_bytes=BUCKET_BYTES)
    key_exprs = {"term": "id div 92", "trend_date": "DATE '2025-04-01' + int(id % 92)"}
    store.upsert(
        TERM_INTEREST,
        generate_writes(spark, TERM_INTEREST, range(92_000), 0, **key_exprs),
    )
    files_before = get_input_files(store.read(TERM_INTEREST))

    revised_df = generate_writes(
        spark, TERM_INTEREST, range(92), 1, **key_exprs, interest="7"
    )
    store.upsert(TERM_INTEREST, revised_df)

    assert (
        len(files_before - get_input_files(store.read(TERM_INTEREST)))
        < len(files_before) / 8
    )
    assert to_sorted_tuples(
        store.read(TERM_INTEREST).selectExpr("count(*)", "sum(interest)")
    ) == [(92_000, 7 * 92)]


def test_single_card_lookup_skips_most_row_groups(spark, tmp_path):
    store = Store.open(spark, str(tmp_path), bucket_bytes=4 * BUCKET_BYTES)
    store.upsert(GRADE_PRICES, prices(spark, range(90_000), days=3))
    store.upsert(GRADED_CARDS, cards(spark, range(12_345, 12_346)))
    data_files = list_latest_version_files(store, GRADE_PRICES)

    with measured(spark, tmp_path) as cost:
        chart = to_sorted_tuples(
            history.price_history_chart(spark, store, ["12345"]).select("captured_on")
        )

    assert chart == [(day(1),), (day(2),), (day(3),)]
    assert sum(pq.ParquetFile(path).num_row_groups for path in data_files) > 80
    assert cost.read < 90_000 / 50
    assert (
        len(get_input_files(store.lookup(GRADE_PRICES, ["12345"])))
        == 3
        < len(data_files) / 3
    )
    bloom_filter_sql = (
        f"parquet_metadata('{data_files[0]}') WHERE bloom_filter_offset IS NOT NULL"
    )
    assert duckdb.sql(
        f"SELECT DISTINCT path_in_schema FROM {bloom_filter_sql}"
    ).fetchall() == [("tcgplayer_id",)]
