"""End-to-end job tests with a bucket size small enough to split sample tables across buckets."""

from __future__ import annotations

import pytest

from cardtide.plans import prices
from cardtide.sources import Folder, Store
from cardtide.streaming.board import stream_board
from cardtide.streaming.runner import replay
from cardtide.tables import FEED_RESPONSES, GRADED_CARDS, GRADED_STREAM_STATE
from tests.comparing import QUERIES, STATEMENTS, assert_tables_equal, run_sql


@pytest.fixture
def store(spark, data_dir, tmp_path):
    return Store.open(
        spark, str(tmp_path / "store"), str(data_dir / "sf0.01"), 24 * 2**10
    )


@pytest.mark.parametrize(
    "name", ["daily_refresh", "archive_search", "watchlist_price_report"]
)
def test_batch_job_matches_reference_sql(spark, data_dir, store, name):
    result_df = QUERIES[name](spark, store.seed, store.path)

    assert_tables_equal(result_df, run_sql(data_dir / "sf0.01", STATEMENTS[name]))
    assert len(store.commit(GRADED_CARDS).layout[""]) > 1


def test_streaming_quote_board_matches_reference_sql(spark, data_dir, store, tmp_path):
    landing = Folder(spark, str(tmp_path / "landing"))
    for _ in replay(store.seed, FEED_RESPONSES, landing, "-ingest_seq", 3):
        stream_board(landing.read_stream(FEED_RESPONSES), store.seed, store)

    expected = run_sql(data_dir / "sf0.01", STATEMENTS["stream_quote_board"])
    assert_tables_equal(prices.quote_board(spark, store), expected)
    assert max(map(len, store.commit(GRADED_STREAM_STATE).layout.values())) > 1
