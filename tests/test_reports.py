"""Test report edge cases, parameters and scan pruning on hand-built datasets."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from cardtide import tables
from cardtide.feeds.movers import CATEGORIES
from cardtide.plans import cards, demand, feeds, history, listings, loads, prices
from cardtide.sources import Store
from tests.comparing import get_final_plan, to_sorted_tuples
from tests.samples import at, day, graded_card, listing, response, usd, write_tables

# Each case is (prices by day of June, expected monthly and weekly % change as of June 30).
NO_ROW = "no row"
SERIES = {
    "long": ({21: 200, 22: 100, 30: 80}, -60, -20),
    "single": ({30: 50}, NO_ROW, 0),
    "old": ({10: 40, 15: 50}, 25, NO_ROW),
    "null start": ({23: None, 25: 10, 30: 5}, NO_ROW, -50),
    "null end": ({23: 10, 25: 8, 30: None}, None, -20),
    "from zero": ({23: 0, 30: 5}, NO_ROW, None),
    "pennies": ({23: 0.5, 30: 1}, NO_ROW, 100),
}


def test_monthly_and_weekly_changes_treat_gaps_differently(spark, tmp_path):
    points = [
        (key, day(n), price)
        for key, (days, *_) in SERIES.items()
        for n, price in days.items()
    ]
    input_dir = write_tables(
        tmp_path,
        catalog_cards=zip(SERIES),
        graded_cards=zip(SERIES),
        catalog_price_snapshots=[
            (key, date, "holofoil", price) for key, date, price in points
        ],
        graded_price_snapshots=[
            (key, date, "psa9", price) for key, date, price in points
        ],
    )
    for query, index in (
        (prices.window_price_change, 1),
        (prices.weekly_price_change, 2),
    ):
        actual = {row[0]: row.change_pct for row in query(spark, input_dir).collect()}
        assert actual == {
            key: case[index] for key, case in SERIES.items() if case[index] != NO_ROW
        }

    board_df = prices.price_movers_board(spark, input_dir, days=8)
    assert to_sorted_tuples(board_df.select("direction", "card_id", "change_pct")) == [
        ("down", "long", -20)
    ]
    with pytest.raises(ValueError, match="from 2 to 180"):
        prices.price_movers_board(spark, input_dir, days=181)


def test_movers_board_warns_on_insufficient_history(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path, catalog_price_snapshots=[("c", day(1), "holofoil", 5)]
    )
    assert prices.price_movers_board(spark, input_dir).isEmpty()
    assert "fewer than two capture days" in caplog.text


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    quotes = [
        ("1", "psa9", 50, 40, 30),
        ("1", "psa10", 90, 90, 20),
        ("2", "psa9", 21, 20, None),
        ("2", "cgc10", 10, 10, 25),
        ("3", "psa10", 100, 100, 2),
        ("3", "bgs95", 900, 450, 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        graded_cards=[
            ("1", "Mirel ex", "Ember"),
            ("2", "Añil", "Ember"),
            ("3", None, "Dusk"),
        ],
        graded_price_snapshots=[
            (card, day(day_number), grade, price, None, sales)
            for card, grade, previous_price, current_price, sales in quotes
            for day_number, price in ((24, previous_price), (30, current_price))
        ],
        market_trends=[
            (name.lower(), day(n), day(30), "1", name, n)
            for name in "ABC"
            for n in (1, 2)
        ],
        feed_responses=[
            response("search", "x", graded_card(1, grades={"psa9": 3})),
            response(
                "search", "x", graded_card(1, grades={"bgs9_5": 2}), language="japanese"
            ),
        ],
    )


def collect_series_keys(df):
    return [(row.tcgplayer_id, row.grade) for row in df.collect()]


def test_budget_screen_defaults_missing_filters_and_sorts_by_sales(spark, shop):
    def run_screen(**filters):
        return collect_series_keys(prices.budget_screen(spark, shop, **filters))

    assert run_screen() == [("1", "psa9"), ("2", "psa9")]
    assert run_screen(score="10") == [("1", "psa10"), ("3", "psa10")]
    assert run_screen(company="BGS", max_usd=450) == [("3", "bgs95")]
    assert run_screen(company="PSA", score="9", min_usd=20.01) == [("1", "psa9")]


def test_weekly_drops_applies_filters(spark, shop):
    def get_drops(**filters):
        return collect_series_keys(prices.weekly_drops(spark, shop, **filters))

    assert get_drops() == [("3", "bgs95"), ("1", "psa9"), ("2", "psa9")]
    assert get_drops(score="9.5") == [("3", "bgs95")]
    assert get_drops(company="PSA", max_usd=20) == [("2", "psa9")]


def test_grade_ladder_and_history_directory_are_sorted(spark, shop):
    assert [row.sales for row in prices.grade_ladder(spark, shop).collect()] == [
        30,
        25,
        2,
    ]
    labels = [row.label for row in history.history_directory(spark, shop).collect()]
    assert labels == ["Añil (Ember)", "Mirel ex (Ember)", None]


def test_charts_filter_by_card_and_grade(spark, shop):
    chart_df = history.price_history_chart(
        spark, shop, card_ids=["2", "3"], grades=["psa9", "bgs95"]
    )
    assert set(collect_series_keys(chart_df)) == {("2", "psa9"), ("3", "bgs95")}

    matrix_df = demand.interest_comparison(
        spark, shop, card_names=["C", "A"], matrix=True
    )
    assert matrix_df.columns == ["trend_date", "C", "A"]
    assert to_sorted_tuples(matrix_df) == [(day(1), 1, 1), (day(2), 2, 2)]
    with pytest.raises(ValueError, match="at most 5"):
        demand.interest_comparison(spark, shop, card_names=list("ABCDEF"))


def test_searches_filter_by_text_and_language(spark, shop):
    matches_df = cards.card_search(
        spark, shop, texts=["EMBER, añil", "ember", "anil", "?"], count=1
    )
    assert to_sorted_tuples(
        matches_df.select("search_text", "tcgplayer_id", "matches")
    ) == [
        ("EMBER, añil", "2", 1),
        ("ember", "1", 2),
    ]
    sheet_df = cards.search_grade_sheet(spark, shop, language="japanese")
    assert to_sorted_tuples(sheet_df.select("company", "score")) == [("BGS", "9.5")]


def test_buy_advice_ranks_by_potential_margin_and_flags_low_turnover_and_price_drops(
    spark, shop
):
    rows = sorted(prices.buy_advice(spark, shop, picks=2).collect())

    assert [row[:4] for row in rows] == [
        (1, "opportunity", "1", "psa10"),
        (2, "opportunity", "2", "cgc10"),
        (3, "turnover", "1", "psa9"),
        (4, "turnover", "2", "cgc10"),
        (5, "turnover", "1", "psa10"),
        (6, "turnover", "3", "psa10"),
        (7, "tip", None, None),
    ]
    expected = {
        1: "Mirel ex (Ember), PSA 10: market 90.00 USD, buy at 76.50 to 81.00 USD.",
        3: "moved -20.0% this week",
        4: "safe to stock",
        6: "buy single copies",
        7: "costs at most 90.00 USD and resells for about 100.00 USD",
    }
    assert all(
        text in rows[row_number - 1].advice for row_number, text in expected.items()
    )

    (tip,) = prices.buy_advice(spark, shop, max_usd=5).collect()
    assert "wider price range" in tip.advice


def test_turnover_is_relative_to_full_market_not_shortlist(spark, tmp_path):
    quotes = [(50, 400), (50, 350), (50, 309)] + [(900, 7)] * 5
    input_dir = write_tables(
        tmp_path,
        graded_cards=[(str(card),) for card in range(8)],
        graded_price_snapshots=[
            (str(card), day(30), "psa9", price, None, sales)
            for card, (price, sales) in enumerate(quotes)
        ],
    )
    turnover_rows = (
        prices.buy_advice(spark, input_dir).where("section = 'turnover'").collect()
    )
    assert ["safe to stock" in row.advice for row in turnover_rows] == [True] * 3


def test_refetch_plan_includes_only_active_retryable_requests(spark, tmp_path):
    later_fetch = {"run_id": 0, "fetched_at": at(31)}
    responses = [
        response("sets", "cut short", [0] * 50),
        response("catalog", "refused", [0], total=300),
        response("catalog", "refused", page=2, status=503),
        response("watch", "retried", status=429),
        response("watch", "retried", []),
        response("watch", "recovered", status=None),
        response("watch", "recovered", [], **later_fetch),
        response("watch", "broke", []),
        response("watch", "broke", status=500, **later_fetch),
        response("search", "by a user", status=500),
        response("watch", "not found", status=429),
        response("watch", "not found", status=404),
        response("watch", "given up", status=500),
        response("catalog", "unwatched", status=500),
    ]
    watched_keys = ["retried", "recovered", "broke", "not found", "given up"]
    input_dir = write_tables(
        tmp_path,
        feed_responses=responses,
        catalog_watch_sets=[(1, "refused", "", True)],
        graded_watch=[
            (n, key, "", "", key != "given up") for n, key in enumerate(watched_keys)
        ],
    )
    refetch_df = feeds.refetch_plan(spark, input_dir)
    assert to_sorted_tuples(refetch_df.select("request_key", "page", "reason")) == [
        ("broke", 1, "failed"),
        ("cut short", 2, "missing"),
        ("refused", 2, "failed"),
    ]


def test_cards_watched_by_id_or_by_name_are_not_suggested(spark, tmp_path):
    search_response = response(
        "search", "x", [graded_card(card_id) for card_id in "123344"]
    )
    input_dir = write_tables(
        tmp_path,
        feed_responses=[
            *(
                search_response,
                search_response,
                response("search", "y", graded_card("4")),
            ),
            response("watch", "Mirel", graded_card("2")),
        ],
        graded_watch=[
            (1, "1", "", "", True),
            (2, "", "Mirel", "", True),
            (3, "3", "", "", False),
        ],
    )
    suggestions_df = feeds.watchlist_suggestions(spark, input_dir)
    assert to_sorted_tuples(suggestions_df.drop("last_searched")) == [
        (1, "4", 2),
        (2, "3", 1),
    ]


def test_price_spikes_flags_transient_outliers_but_not_level_shifts(spark, tmp_path):
    series = {"spike": [5, None, 50, 0, 4], "dip": [30, 3, 30], "jump": [1, 1, 90, 95]}
    series["today"] = [5, 6, 600]
    rows = [
        (card, day(n), "psa9", price)
        for card, medians in series.items()
        for n, price in enumerate(medians)
    ]
    spikes_df = history.price_spikes(
        spark, write_tables(tmp_path, graded_price_snapshots=rows)
    )
    assert to_sorted_tuples(
        spikes_df.select("tcgplayer_id", "median_usd", "direction", "confirmed")
    ) == [
        ("dip", 3, "down", True),
        ("spike", 50, "up", True),
        ("today", 600, "up", False),
    ]


def test_history_merges_linked_ids_and_prefers_id_with_more_sales(spark, tmp_path):
    snapshots = [
        ("7", 1, 10, 1),
        ("7", 2, 11, None),
        ("c-7", 2, 12, 0),
        ("c-7", 3, 13, 1),
    ]
    input_dir = write_tables(
        tmp_path,
        feed_responses=[response("search", "x", graded_card(7, id="c-7"))],
        graded_price_snapshots=[
            (card, day(n), "psa9", price, None, sales)
            for card, n, price, sales in snapshots
        ],
    )
    merged_df = cards.united_price_history(spark, input_dir).select(
        "group_key", "median_usd"
    )
    assert to_sorted_tuples(merged_df) == [("7", 10), ("7", 12), ("7", 13)]


def test_distinct_cards_sharing_secondary_id_are_not_merged(spark, tmp_path):
    card_numbers = {"1": "071/122", "2": "072/122", "c-x": "72", "4": None}
    search_results = [graded_card(card, id="c-x") for card in "124"]
    input_dir = write_tables(
        tmp_path,
        feed_responses=[response("search", "x", search_results)],
        graded_cards=[
            (card, "Mirel", "Ember", number) for card, number in card_numbers.items()
        ],
        graded_price_snapshots=[
            (card, day(len(card)), "psa9", 5) for card in card_numbers
        ],
    )
    merged_df = cards.united_price_history(spark, input_dir).select(
        "group_key", "tcgplayer_id"
    )
    assert to_sorted_tuples(merged_df) == [
        ("1", "1"),
        ("2", "2"),
        ("2", "c-x"),
        ("4", "4"),
    ]


def test_constant_price_has_null_correlation_across_partitions(spark, tmp_path):
    points = [(card, n) for card in range(200) for n in range(23)]
    input_dir = write_tables(
        tmp_path,
        parts=5,
        market_trends=[
            (str(card), day(n), day(30), str(card), "", n % 11) for card, n in points
        ],
        graded_price_snapshots=[
            (str(card), day(n), "psa10", 1 + card * 1.37) for card, n in points
        ],
    )
    correlations_df = demand.interest_price_correlation(spark, input_dir).select(
        "correlation"
    )
    assert to_sorted_tuples(correlations_df) == [(None,)] * 400


def reference_mover_scores(points):
    """Compute all mover scores for a series of (age in days, price, sales), oldest first."""
    *prior_points, (_, price, sales) = points
    _, week_price, week_sales = next(point for point in points if point[0] <= 8)
    offsets, log_prices = zip(
        *((-age, math.log(value)) for age, value, _ in points if age <= 30)
    )
    weekly_change_pct = 100 * (price / week_price - 1) if week_price >= 1 else 0
    volatility = trend = 0
    if len(log_prices) >= 5:
        volatility = 100 * math.sqrt(
            statistics.fmean((b - a) ** 2 for a, b in zip(log_prices, log_prices[1:]))
        )
        trend = 100 * math.expm1(
            statistics.linear_regression(offsets, log_prices).slope
        )
    prior_prices = [value for _, value, _ in prior_points] or [price]
    scores = [sales or 0, 0 if None in (sales, week_sales) else sales - week_sales]
    scores += [
        weekly_change_pct,
        -weekly_change_pct,
        price - week_price,
        week_price - price,
    ]
    scores += [
        100 * (price / max(prior_prices) - 1),
        100 * (1 - price / min(prior_prices)),
    ]
    scores += [
        volatility,
        trend * (weekly_change_pct > 0),
        -trend * (weekly_change_pct < 0),
    ]
    return dict(zip(CATEGORIES, (round(score, 6) for score in scores), strict=True))


def test_mover_rankings_match_reference_implementation(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (
            str(card),
            grade,
            age,
            rng.choice([None, 0, 0.5, *range(1, 20)]),
            rng.choice([None, 1, 5, 9]),
        )
        for card in range(25)
        for grade in ("psa9", "psa10")
        for age in sorted(rng.sample([0, 1, 3, 8, 9, 20, 30, 31], rng.randint(1, 8)))[
            ::-1
        ]
    ]
    input_dir = write_tables(
        tmp_path,
        graded_cards=[(str(card),) for card in range(1, 25)],
        graded_price_snapshots=[
            (c, day(30 - age), g, price, None, sales)
            for c, g, age, price, sales in rows
        ],
    )

    series = defaultdict(list)
    best = defaultdict(dict)
    for card, grade, *point in rows:
        if point[1] and card != "0":
            series[card, grade].append(point)
    for (card, grade), points in series.items():
        for category, score in (
            reference_mover_scores(points).items() if points[-1][0] == 0 else ()
        ):
            if score > 0:
                entry = (-score, card, grade)
                best[category][card] = min(entry, best[category].get(card, entry))
    expected = sorted(
        (category, rank, card, grade, -score)
        for category, entries in best.items()
        for rank, (score, card, grade) in enumerate(
            sorted(entries.values())[:4], start=1
        )
    )

    movers_df = history.mover_scoring(spark, input_dir, count=4)
    assert best.keys() == set(CATEGORIES)
    assert (
        to_sorted_tuples(
            movers_df.select("category", "rank", "tcgplayer_id", "grade", "score")
        )
        == expected
    )


def test_daily_listing_tables_overwrite_only_loaded_date_partitions(spark, tmp_path):
    store = Store.open(spark, str(tmp_path / "store"))
    batches = [
        [listing(1, "ember", fetched_at=at(29))],
        [listing(1, "ember", search_term="gone")],
        [listing(2, "other", price_mxn=7)],
    ]
    for batch_id, rows in enumerate(batches):
        input_dir = write_tables(
            tmp_path / str(batch_id),
            listing_results=rows,
            trends_watch_terms=[(1, "Ember", "", True)],
        )
        listings.term_daily_stats(spark, input_dir, store.path)
        listings.keyword_ranking(spark, input_dir, store.path)

    stats_df = store.read(tables.TERM_STATS).select(
        "search_term", "captured_on", "median_price_mxn"
    )
    assert to_sorted_tuples(stats_df) == [
        ("cartas", day(29), 100),
        ("cartas", day(30), 7),
    ]
    ranking_df = store.read(tables.KEYWORD_STATS).select("keyword", "captured_on")
    assert to_sorted_tuples(ranking_df) == [("ember", day(29))]


def test_late_arriving_listings_update_all_affected_days(spark, tmp_path):
    def make_listing(listing_id, title, day_number, sold, price=100):
        return listing(
            listing_id,
            title,
            sold_quantity=sold,
            price_mxn=price,
            fetched_at=at(day_number),
        )

    initial_rows = [
        make_listing(1, "ember", 15, 9),
        make_listing(2, "ember", 16, 0),
        make_listing(3, "ember", 3, 0),
    ]
    late_rows = [
        make_listing(1, "old title", 1, 4),
        make_listing(2, "ember", 15, 0, 50),
        make_listing(3, "renamed", 30, 0),
    ]
    store = Store.open(spark, str(tmp_path / "store"))
    for batch_id, rows in enumerate([initial_rows, late_rows]):
        input_tables = {
            "listing_results": rows,
            "trends_watch_terms": [(1, "Ember", "", True)],
        }
        input_dir = write_tables(tmp_path / str(batch_id), **input_tables)
        ranking_df = loads.marketplace_refresh(spark, input_dir, store.path)

    assert to_sorted_tuples(ranking_df.drop("kind", "keyword", "rank")) == [
        (day(1), 1, 100, 0),
        (day(15), 2, 75, 5),
        (day(16), 1, 100, 0),
    ]
    assert to_sorted_tuples(store.read(tables.TERM_STATS, only=["2025-06-15"])) == [
        ("cartas", day(15), 2, 75, 9)
    ]


def test_store_scan_prunes_date_partitions(spark, shop):
    result_df = loads.snapshot_store_scan(
        spark, shop, None, ["median_usd"], day(25), ["bgs95"]
    )
    assert to_sorted_tuples(result_df) == [(usd(450),)]
    assert all("captured_on=2025-06-30" in path for path in result_df.inputFiles())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, shop):
    plan = get_final_plan(prices.weekly_price_change(spark, shop))
    scan = next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and "median_usd" in line
    )
    assert "GreaterThanOrEqual(captured_on,2025-06-22)" in scan
    assert "average_usd" not in scan and "sales_count" not in scan
