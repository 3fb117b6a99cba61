"""Test that large inputs increase task count rather than task size and avoid needless shuffles."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from cardtide import tables
from cardtide.feeds import graded, interest, watchlists
from cardtide.operators.merge import write_order
from cardtide.plans import dashboard, demand, feeds, loads, streams
from cardtide.sources import Folder, Store
from cardtide.streaming import board, ingest
from tests.comparing import settings, to_sorted_tuples
from tests.costs import measured
from tests.samples import (
    day,
    create_df,
    graded_card,
    interest_frame,
    response,
    write_tables,
)
from tests.test_store_costs import generate_writes, list_latest_version_files, prices


def make_long_interest_frames(count: int) -> list[dict]:
    """Return the rows of ``count`` interest frames, each covering five terms over 200 days."""
    series = {term: [level] * 200 for level, term in enumerate("abcde", start=1)}
    return [
        row
        for _ in range(count)
        for row in interest_frame("market", "a|b|c|d|e", series)
    ]


def test_interest_unpivot_deduplicates_without_full_shuffle(spark, tmp_path):
    rows = make_long_interest_frames(5)
    folder = write_tables(tmp_path / "landing", 2, interest_frames=[*rows, rows[7]])

    with measured(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(feeds.interest_unpivot(spark, folder))

    assert len(actual) == len(set(actual)) == 5000
    assert metrics.shuffled < 250


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_fully_duplicated_frames_are_deduplicated_in_small_tasks(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 40)
    monkeypatch.setattr("cardtide.operators.repeats.BROADCAST_ROWS", broadcast_rows)
    rows = make_long_interest_frames(1) + [
        {**row, "ingest_seq": None} for row in make_long_interest_frames(1)
    ]
    frames_df = create_df(spark, tables.INTEREST_FRAMES, rows * 2)

    actual = to_sorted_tuples(
        interest.get_distinct_points(frames_df).selectExpr("*", "spark_partition_id()")
    )

    assert [row[:-1] for row in actual] == to_sorted_tuples(
        interest.points(frames_df).distinct()
    )
    assert len({row[-1] for row in actual}) >= 20


def test_large_board_update_is_written_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 5000)
    store = Store.open(spark, str(tmp_path))
    store.upsert(tables.GRADE_PRICES, prices(spark, range(30_000), price="5"))
    board.update_board(store)
    store.upsert(tables.GRADE_PRICES, prices(spark, range(30_000), 1, price="7"))

    with measured(spark, tmp_path) as metrics:
        board.update_board(store)

    totals_df = store.read(tables.QUOTE_BOARD).selectExpr("count(*)", "sum(median_usd)")
    assert to_sorted_tuples(totals_df) == [(30_000, 7 * 30_000)]
    assert metrics.shuffled < 4.5 * 30_000
    assert len(list_latest_version_files(store, tables.QUOTE_BOARD)) > 1


def test_single_file_batch_is_parsed_by_multiple_tasks(spark, tmp_path, monkeypatch):
    names = [random.Random(n).randbytes(1000).hex() for n in range(200)]
    rows = [
        response("search", "x", [graded_card(n + 1, name)])
        for n, name in enumerate(names)
    ]
    landing = Folder(spark, write_tables(tmp_path / "landing", feed_responses=rows))
    store = Store.open(spark, str(tmp_path / "store"))
    original_parse = graded.parse
    partition_ids = set()

    def spy_on_parse(batch_df):
        partition_ids.update(batch_df.selectExpr("spark_partition_id()").collect())
        return original_parse(batch_df)

    monkeypatch.setattr(graded, "parse", spy_on_parse)
    ingest.stream_graded(landing.read_stream(tables.FEED_RESPONSES), landing, store)

    assert len(partition_ids) >= min(4, spark.sparkContext.defaultParallelism)
    assert to_sorted_tuples(store.read(tables.GRADED_CARDS).select("name")) == sorted(
        zip(names)
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 2000)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    ):
        yield


@pytest.fixture
def dense_day(tmp_path, small_tasks) -> str:
    """Write one small file with 40,000 points for one capture date, and a frame adding one more."""
    existing_rows = [
        (f"term {n // 100}", day(-(n % 100)), day(30), "1", "Card", 1)
        for n in range(40_000)
    ]
    return write_tables(
        tmp_path / "landing",
        market_trends=existing_rows,
        graded_cards=[("1", "Gloomfox")],
        graded_price_snapshots=[("1", day(30), "psa10", 50, 50, 9)],
        interest_frames=interest_frame("market", "gloomfox", {"gloomfox": [8]}),
    )


def test_interest_stream_splits_large_partition_across_tasks(
    spark, tmp_path, dense_day
):
    with measured(spark, tmp_path) as metrics:
        result_df = streams.stream_interest_ingest(spark, dense_day, deliveries=1)

    assert to_sorted_tuples(result_df.selectExpr("count(*)", "sum(interest)")) == [
        (40_001, 40_008)
    ]
    assert metrics.most_filed < 25_000


def test_large_seed_partition_is_bucketed_by_row_count(spark, tmp_path, dense_day):
    store = Store.open(spark, str(tmp_path / "store"), dense_day, 2**17)
    table = tables.MARKET_INTEREST
    today = f"DATE '{day(30)}'"
    column_exprs = {
        "search_term": "concat('term ', id)",
        "trend_date": today,
        "captured_on": today,
    }

    store.upsert(
        table, generate_writes(spark, table, range(3), **column_exprs, interest_mx="2")
    )

    assert len(store.commit(table).layout[str(day(30))]) == 10
    totals_df = store.read(table).selectExpr("count(*)", "sum(interest_mx)")
    assert to_sorted_tuples(totals_df) == [(40_003, 40_006)]


def test_common_scale_aggregates_before_shuffle_and_ignores_duplicates(spark, tmp_path):
    varying_frame = interest_frame("market", "x|y", {"x": [1, 7], "y": [1, 1]})
    rows = [*make_long_interest_frames(5), *varying_frame, varying_frame[1]]
    folder = write_tables(tmp_path / "landing", 2, interest_frames=rows)

    with measured(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(demand.interest_common_scale(spark, folder, sweeps=1))

    assert actual[-2:] == [("x", 1, pytest.approx(2)), ("y", 1, pytest.approx(0.5))]
    assert metrics.shuffled < 500


def test_refresh_splits_large_partition_across_tasks(spark, tmp_path, dense_day):
    with measured(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(loads.daily_refresh(spark, dense_day))

    assert ("market_trends", 40_000, 40_001, 0, 40_008) in actual
    assert metrics.most_filed < 25_000


def test_publishing_splits_large_partition_across_tasks(spark, tmp_path, dense_day):
    with measured(spark, tmp_path) as metrics:
        result_df = dashboard.dashboard_publish(spark, dense_day)

    assert ("best_seller_board", "Gloomfox", 9) in to_sorted_tuples(
        result_df.select("report", "name", "figure")
    )
    assert metrics.most_filed < 25_000


def test_market_load_splits_large_partition_across_tasks(spark, tmp_path, dense_day):
    with measured(spark, tmp_path) as metrics:
        result_df = loads.market_interest_ingest(spark, dense_day)

    assert to_sorted_tuples(result_df.selectExpr("count(*)", "sum(interest_mx)")) == [
        (40_001, 40_008)
    ]
    assert metrics.most_filed < 25_000


def test_upsert_splits_store_file_with_many_rows_across_tasks(
    spark, tmp_path, small_tasks
):
    store = Store.open(spark, str(tmp_path))
    table = tables.MARKET_INTEREST
    today = f"DATE '{day(30)}'"
    column_exprs = {
        "search_term": "id div 100",
        "trend_date": f"{today} - int(id % 100)",
    }
    store.upsert(
        table,
        generate_writes(spark, table, range(20_000), **column_exprs, captured_on=today),
    )
    updates_df = generate_writes(
        spark, table, range(1), 1, **column_exprs, captured_on=today, interest_mx="8"
    )

    with measured(spark, tmp_path) as metrics:
        store.upsert(table, updates_df)

    assert to_sorted_tuples(
        store.read(table).selectExpr("count(*)", "sum(interest_mx)")
    ) == [(20_000, 8)]
    assert metrics.most_filed < 12_500


def test_long_history_is_partitioned_by_card_in_one_shuffle(spark, tmp_path):
    snapshots = [
        (str(n // 30), day(1 + n % 30), "psa9", 1 + n % 30) for n in range(30_000)
    ]
    watchlist = [{"id": 1, "tcgplayer_id": "0", "active": True}]
    folder = write_tables(
        tmp_path / "landing",
        graded_price_snapshots=[*snapshots, snapshots[0]],
        graded_watch=watchlist,
    )

    with measured(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(loads.watchlist_price_report(spark, folder))

    assert actual == [(1, "psa9", "0", 30, day(1), 1, day(30), 30, 1, 30)]
    assert metrics.shuffled < 1.5 * 30_000


def test_refresh_merges_many_watched_points_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 2000)
    terms = [f"term {n}" for n in range(150)]
    fetches = [
        interest_frame("terms", t, {t: [level] * 80}) for level in (1, 2) for t in terms
    ]
    folder = write_tables(
        tmp_path / "landing",
        interest_frames=[row for fetch in fetches for row in fetch],
        trends_watch_terms=[
            {"id": n, "term": t, "active": True} for n, t in enumerate(terms)
        ],
    )

    with measured(spark, tmp_path) as metrics:
        actual = to_sorted_tuples(loads.daily_refresh(spark, folder))

    assert ("trends_snapshots", 0, 12_000, 0, 24_000) in actual
    assert metrics.most_gathered < 5000


@pytest.mark.parametrize(
    "card", ["if(id % 2 = 0, 0, id)", "id % 500"], ids=["one", "all"]
)
def test_hot_key_upsert_in_small_tasks_matches_baseline(
    spark, tmp_path, monkeypatch, card
):
    table = tables.GRADED_CARDS
    column_exprs = {"tcgplayer_id": card, "name": "id", "number": "nullif(id % 7, 3)"}
    writes_df = generate_writes(spark, table, range(40_000), **column_exprs).select(
        *table.columns
    )
    writes_df = writes_df.select("*", write_order("nullif(int(name) div 1500, 9)"))
    baseline_store, split_store = (
        Store.open(spark, str(tmp_path / name)) for name in ("whole", "dealt")
    )
    for store in (baseline_store, split_store):
        store.upsert(
            table,
            generate_writes(
                spark, table, range(5), 3, tcgplayer_id="id", number="'old'"
            ),
        )
    expected = baseline_store.upsert(table, writes_df)
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 2000)
    monkeypatch.setattr("cardtide.sources.store.BROADCAST_ROWS", 100)

    with measured(spark, tmp_path) as metrics:
        actual = split_store.upsert(table, writes_df)

    assert actual == expected
    assert set(split_store.changes(table, 2).collect()) == set(
        baseline_store.changes(table, 2).collect()
    )
    assert to_sorted_tuples(split_store.read(table)) == to_sorted_tuples(
        baseline_store.read(table)
    )
    assert metrics.most_gathered < 4000


def test_market_load_splits_large_partition_regardless_of_compression(
    spark, tmp_path, dense_day
):
    default_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m"}

    with settings(spark, default_conf), measured(spark, tmp_path) as metrics:
        result_df = loads.market_interest_ingest(spark, dense_day)

    assert to_sorted_tuples(result_df.selectExpr("count(*)", "sum(interest_mx)")) == [
        (40_001, 40_008)
    ]
    assert metrics.most_filed < 6000


def test_publishing_splits_skewed_date_partition_across_tasks(
    spark, tmp_path, dense_day
):
    (point,) = interest_frame("market", "gloomfox", {"gloomfox": [8]})
    later_points = [
        {**point, "ingest_seq": -n, "fetched_at": point["fetched_at"] + timedelta(n)}
        for n in range(1, 25)
    ]
    landing = Folder(spark, dense_day)
    table = tables.INTEREST_FRAMES
    landing.append(table, create_df(spark, table, later_points))

    with measured(spark, tmp_path) as metrics:
        result_df = dashboard.dashboard_publish(spark, landing)

    report_rows = to_sorted_tuples(result_df.select("report", "name", "figure"))
    assert ("demand_interest_ranking", "Gloomfox", 8) in report_rows
    assert metrics.most_filed < 6000


@pytest.fixture
def long_watchlist(spark, tmp_path, monkeypatch):
    """Write a watchlist and 24,000 points, half for one term, and disable auto-broadcast joins."""
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 2000)
    terms = [f"term {n}" for n in range(150)]
    fetches = [
        interest_frame("terms", t, {t: [2] * 80}) for t in terms + terms[:1] * 150
    ]
    watchlist = [{"id": n, "term": t, "active": n < 100} for n, t in enumerate(terms)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield write_tables(
            tmp_path / "landing",
            interest_frames=[row for fetch in fetches for row in fetch],
            trends_watch_terms=watchlist,
        )


@pytest.mark.parametrize("broadcast_rows", [10, 1000])
def test_publishing_joins_large_watchlist_in_small_tasks(
    spark, tmp_path, monkeypatch, long_watchlist, broadcast_rows
):
    monkeypatch.setattr("cardtide.operators.skew.BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr("cardtide.sources.store.BROADCAST_ROWS", broadcast_rows)
    path = str(tmp_path / "store")

    with measured(spark, tmp_path) as metrics:
        dashboard.dashboard_publish(spark, long_watchlist, path)

    stored_df = Store.open(spark, path).read(tables.TERM_INTEREST)
    assert to_sorted_tuples(stored_df.selectExpr("count(*)", "sum(interest)")) == [
        (8000, 16_000)
    ]
    assert metrics.most_gathered < 5000


@pytest.mark.parametrize(
    "count", [0, 60, 3000], ids=["no rows", "no hot key", "hot keys"]
)
def test_filter_watched_dense_mode_matches_default(spark, monkeypatch, count):
    monkeypatch.setattr("cardtide.operators.skew.TASK_ROWS", 200)
    monkeypatch.setattr("cardtide.operators.skew.BROADCAST_ROWS", 1)
    join_key_expr = "string(nullif(if(id % 2 = 0, id % 3, id % 50), 0)) AS request_key"
    df = spark.range(count).selectExpr("id div 100 AS fetch", join_key_expr)
    active_df = spark.range(80).selectExpr("string(nullif(id % 40, 2)) AS request_key")

    result_df = watchlists.filter_watched(df, active_df, dense=True)

    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        watchlists.filter_watched(df, active_df)
    )
