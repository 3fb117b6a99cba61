"""Streaming tests for late, out-of-order and duplicate rows, and batch replay after a failure."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from cardtide import cli, tables
from cardtide.operators.merge import write_order
from cardtide.plans import cards, listings, prices
from cardtide.sources import Folder, Store
from tests.comparing import to_sorted_tuples
from tests.costs import measured
from tests.samples import (
    at,
    day,
    create_df,
    graded_card,
    interest_frame,
    listing,
    response,
    usd,
)


class StreamHarness:
    """Test harness that runs a stream from a landing area into a store through the CLI."""

    def __init__(self, spark, folder, monkeypatch):
        self.spark, self.monkeypatch = spark, monkeypatch
        self.landing = Folder(spark, str(folder / "landing"))
        self.store = Store.open(spark, str(folder / "store"))

    def land(self, table, *rows):
        self.landing.append(
            table, create_df(self.spark, table, rows).coalesce(1), "json"
        )

    def catch_up(self, stream, *options):
        path_args = ["--landing", self.landing.path, "--store", self.store.path]
        assert cli.main(["stream", stream, *path_args, *options], self.spark) == 0

    def crash_then_catch_up(self, stream, after_writing):
        """Fail a batch after it writes the given table but before it checkpoints, then restart."""
        original_upsert = Store.upsert

        def upsert_then_fail(store, table, *args, **kwargs):
            effect = original_upsert(store, table, *args, **kwargs)
            if table is after_writing:
                raise OSError("stopped")
            return effect

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Store, "upsert", upsert_then_fail)
            self.catch_up(stream)
        self.catch_up(stream)

    def stored(self, table, *columns):
        return to_sorted_tuples(self.store.read(table).select(*columns))


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


def test_catalog_buffers_out_of_order_pages_and_applies_late_first_write(site):
    def make_page(page_number, name, **overrides):
        card = {"id": f"on page {page_number}", "name": name, "set": {"name": name}}
        return response(
            "catalog", "s", [card], page=page_number, total=300, **overrides
        )

    def read_cards():
        return site.stored(tables.CATALOG_CARDS, "card_id", "name", "set_name")

    site.land(tables.CATALOG_WATCH_SETS, (1, "s", "", True))
    site.land(tables.FEED_RESPONSES, make_page(2, "newer"))
    site.catch_up("catalog")
    assert read_cards() == []

    site.land(tables.FEED_RESPONSES, make_page(1, "newer"))
    site.crash_then_catch_up("catalog", after_writing=tables.CATALOG_CARDS)
    assert read_cards() == [
        ("on page 1", "newer", "newer"),
        ("on page 2", "newer", "newer"),
    ]

    site.land(tables.FEED_RESPONSES, make_page(1, "older", run_id=0, fetched_at=at(28)))
    site.land(tables.FEED_RESPONSES, response("search", "nothing for this stream"))
    site.catch_up("catalog", "--files-per-batch", "1")
    assert read_cards() == [
        ("on page 1", "newer", "older"),
        ("on page 2", "newer", "newer"),
    ]


def test_mover_detail_is_buffered_until_listed_and_updated_by_higher_priority_list(
    site,
):
    def make_mover_list(category):
        entry = {"tcgPlayerId": "1", "name": category, "cardNumber": category}
        return response("mover_list", category, {category: [entry]})

    def make_detail(price, hour):
        card = graded_card("1", "", grades={"psa9": price})
        return response("mover_detail", "1", card, fetched_at=at(30, hour))

    site.land(tables.GRADED_WATCH, (1,))
    site.land(tables.FEED_RESPONSES, make_detail(10, hour=12))
    site.catch_up("graded")
    assert site.stored(tables.GRADED_CARDS, "name") == []

    site.land(tables.FEED_RESPONSES, make_mover_list("newLows"))
    site.catch_up("graded")
    assert site.stored(tables.GRADED_CARDS, "name", "number") == [
        ("newLows", "newLows")
    ]

    site.land(
        tables.FEED_RESPONSES, make_mover_list("mostActive"), make_detail(99, hour=8)
    )
    site.catch_up("graded")
    assert site.stored(tables.GRADED_CARDS, "name", "number") == [
        ("mostActive", "mostActive")
    ]
    assert site.stored(tables.GRADE_PRICES, "captured_on", "median_usd") == [
        (day(30), usd(10))
    ]


def test_catalog_state_and_batch_read_cost_stay_bounded(site, tmp_path):
    def make_page(page_number):
        return response(
            "catalog",
            "s",
            [{"id": n} for n in range(1, 251)],
            page=page_number,
            total=9999,
        )

    site.land(tables.CATALOG_WATCH_SETS, (1, "s", "", True))
    read_costs = []
    for page_numbers in ([1], [2], [*range(3, 30), 2], [30]):
        site.land(tables.FEED_RESPONSES, *map(make_page, page_numbers))
        with measured(site.spark, tmp_path) as cost:
            site.catch_up("catalog")
        read_costs.append(cost.read)

    assert read_costs[-1] <= read_costs[1]
    assert site.stored(tables.CATALOG_STREAM_STATE, "*") == [("s", 1)]


def test_mover_state_retains_only_top_priority_entry_and_list_dependent_details(site):
    def make_mover_list(category):
        entries = [
            {"tcgPlayerId": card_id, "name": category} for card_id in ("whole", "bare")
        ]
        return response("mover_list", category, {category: entries})

    fields = {"setName": "s", "cardNumber": "1", "rarity": "r", "imageCdnUrl400": "i"}
    complete_card = graded_card("whole", "Own", prices={"market": 1}, **fields)
    details = [response("mover_detail", "whole", complete_card)]
    details += [
        response("mover_detail", "bare", graded_card("bare", "")) for _ in range(20)
    ]
    site.land(tables.GRADED_WATCH, (1,))
    site.land(
        tables.FEED_RESPONSES,
        make_mover_list("newLows"),
        make_mover_list("newHighs"),
        *details,
    )
    site.catch_up("graded")
    site.land(tables.FEED_RESPONSES, make_mover_list("mostActive"))
    site.crash_then_catch_up("graded", after_writing=tables.GRADED_CARDS)

    state_rows = site.stored(tables.GRADED_STREAM_STATE, "subject")
    assert state_rows == [("mover bare",)] * 3 + [("mover whole",)]
    assert site.stored(tables.GRADED_CARDS, "name") == [("Own",), ("mostActive",)]


def test_stored_price_correction_triggers_alert(site):
    def upsert_and_get_alerts(order, prices_by_day):
        rows = [
            ("1", day(day_number), "psa9", price)
            for day_number, price in prices_by_day.items()
        ]
        updates_df = create_df(site.spark, tables.GRADE_PRICES, rows).select(
            "*", write_order(str(order))
        )
        site.store.upsert(tables.GRADE_PRICES, updates_df)
        site.catch_up("alerts")
        return site.stored(tables.PRICE_DROP_ALERTS, "captured_on", "change_pct")

    assert upsert_and_get_alerts(1, dict.fromkeys([1, 2, 3, 4], 100)) == []
    assert upsert_and_get_alerts(2, {4: 50}) == [(day(4), -50)]
    assert upsert_and_get_alerts(3, {1: 200, 4: 40}) == [(day(2), -50), (day(4), -60)]


def test_late_interest_frame_fills_gaps_without_overwriting_newer_values(site):
    site.land(tables.TRENDS_WATCH_TERMS, (1, "t", "", True))
    site.land(tables.INTEREST_FRAMES, *interest_frame("terms", "t", {"t": [50, None]}))
    site.catch_up("interest")
    site.land(
        tables.INTEREST_FRAMES,
        *interest_frame("terms", "t", {"t": [1, 2]}, fetched_at=at(29)),
    )
    site.catch_up("interest")
    stored_rows = site.stored(tables.TERM_INTEREST, "trend_date", "interest")
    assert stored_rows == [(day(1), 50), (day(2), 2)]


def test_health_deduplicates_responses_and_groups_by_event_hour(site):
    throttled = response("watch", "x", status=429, body="ñ", fetched_at=at(30, 9.99))
    site.land(
        tables.FEED_RESPONSES,
        throttled,
        response("watch", "x", body="", fetched_at=at(40)),
    )
    site.catch_up("health")
    late = response("watch", "x", status=None, body=None, fetched_at=at(30, 9))
    site.land(tables.FEED_RESPONSES, throttled, late)
    site.crash_then_catch_up("health", after_writing=tables.FEED_HEALTH)
    assert site.stored(tables.FEED_HEALTH, "*") == [
        ("watch", at(30, 9), 2, 2, 1, 2),
        ("watch", at(40), 1, 0, 0, 0),
    ]


def test_progress_tracks_lists_and_details_in_either_order(site):
    def read_progress():
        return site.stored(tables.MOVER_PROGRESS, "tcgplayer_id", "attempts", "state")

    failed_detail = response("mover_detail", "1", status=500)
    mover_list = response(
        "mover_list", "newLows", {"newLows": [{"tcgPlayerId": n} for n in (1, 2)]}
    )
    site.land(
        tables.FEED_RESPONSES,
        failed_detail,
        response("mover_detail", "unlisted", graded_card(9)),
    )
    site.catch_up("progress")
    assert read_progress() == []

    site.land(tables.FEED_RESPONSES, mover_list, failed_detail)
    site.catch_up("progress")
    assert read_progress() == [("1", 1, "failed"), ("2", 0, "waiting")]

    site.land(tables.FEED_RESPONSES, response("mover_detail", "1", graded_card(1)))
    site.catch_up("progress")
    assert read_progress() == [("1", 2, "resolved"), ("2", 0, "waiting")]


@pytest.mark.parametrize("stop_after", [tables.PRICE_DROP_ALERTS, tables.LAST_PRICES])
def test_each_alert_is_raised_exactly_once(site, stop_after):
    def make_price_rows(prices_by_day):
        return [
            ("1", day(day_number), "psa9", price)
            for day_number, price in prices_by_day.items()
        ]

    site.land(tables.GRADE_PRICES, *make_price_rows({1: 100, 2: None}))
    site.catch_up("alerts")
    site.land(tables.GRADE_PRICES, *make_price_rows({20: 90, 21: 0, 22: 81.01, 23: 40}))
    site.crash_then_catch_up("alerts", after_writing=stop_after)

    assert site.stored(
        tables.PRICE_DROP_ALERTS, "captured_on", "previous_on", "change_pct"
    ) == [
        (day(20), day(1), usd(-10)),
        (day(23), day(22), usd(-50.6)),
    ]


def search(day_number, price, hour=12):
    card = graded_card("1", "Mirel", cardNumber="7", grades={"psa9": price})
    return response("search", "mirel", card, fetched_at=at(day_number, hour))


def test_late_and_corrected_prices_set_and_clear_quote_board_alerts(spark, site):
    def ingest_and_get_board(*responses):
        site.land(tables.FEED_RESPONSES, *responses)
        site.catch_up("board")
        board_df = prices.quote_board(spark, site.store.path)
        assert not any(
            tables.GRADE_PRICES.name in path for path in board_df.inputFiles()
        )
        return to_sorted_tuples(board_df.select("median_usd", "previous_usd", "alert"))

    site.land(tables.GRADED_WATCH, (1,))
    assert ingest_and_get_board(search(10, 50)) == [(50, None, False)]
    site.land(tables.FEED_RESPONSES, search(30, 50))
    site.crash_then_catch_up("board", after_writing=tables.QUOTE_BOARD)
    assert ingest_and_get_board(search(20, 100)) == [(50, 100, True)]
    assert ingest_and_get_board(search(20, None, hour=13)) == [(50, 50, False)]
    assert (
        ingest_and_get_board(search(10, 0, hour=13), search(30, "N/A", hour=13)) == []
    )


def test_unseeded_store_serves_reports_from_streams_and_loads(spark, site):
    def make_fx_response(mxn, day_number):
        return response(
            "fx",
            "USD",
            body=f'{{"rates": {{"MXN": {mxn}}}}}',
            fetched_at=at(day_number),
        )

    def make_listing(day_number, sold):
        return listing(
            1,
            "Mirel 7 PSA 9",
            price_mxn=880,
            sold_quantity=sold,
            fetched_at=at(day_number),
        )

    store_path = site.store.path
    site.land(tables.GRADED_WATCH, (1,))
    for responses in (
        [search(29, 100), make_fx_response(20, 30)],
        [search(30, 50), make_fx_response(99, 29)],
    ):
        site.land(tables.FEED_RESPONSES, *responses)
        site.catch_up("graded")
        site.catch_up("alerts")
    site.land(tables.CATALOG_WATCH_SETS, (1,))
    site.land(tables.TRENDS_WATCH_TERMS, (1, "Mirel", "", True))
    site.land(tables.LISTING_RESULTS, make_listing(28, 3), make_listing(30, 8))
    path_args = ["--landing", site.landing.path, "--store", store_path]
    assert cli.main(["load", "marketplace", *path_args], spark) == 0

    assert site.stored(tables.PRICE_DROP_ALERTS, "captured_on", "change_pct") == [
        (day(30), -50)
    ]
    assert (
        prices.weekly_drops(spark, store_path).first().now_text
        == "US$50.00 · MX$1,000 · ¥7,500"
    )
    assert to_sorted_tuples(listings.listing_units_sold(spark, store_path)) == [
        (1, day(28), day(30), 3, 8, 5)
    ]
    assert to_sorted_tuples(listings.keyword_ranking(spark, store_path)) == [
        ("term", "mirel", 1, 5, 880, 1)
    ]
    assert listings.listing_price_check(spark, store_path).first().verdict == "in_band"
    assert listings.term_daily_stats(spark, store_path).count() == 2
    with pytest.raises(FileNotFoundError, match="feed_responses"):
        cards.search_grade_sheet(spark, store_path)
