"""Test queries on small tables against hand-calculated expected results."""

from __future__ import annotations

import math

import pytest
from pytest import approx

from cardtide.plans import cards, demand, feeds, history, listings, prices
from tests.comparing import to_sorted_tuples
from tests.samples import (
    at,
    day,
    graded_card,
    interest_frame,
    listing,
    response,
    usd,
    write_tables,
)


def collect_ordered_tuples(df, *columns):
    return [tuple(row[name] for name in columns) for row in df.collect()]


def series(card_id, grade, prices_by_day):
    return [
        (card_id, day(day_number), grade, price)
        for day_number, price in prices_by_day.items()
    ]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    """Write market tables where cards 1 and 2 share a name and set, 4 is stale, and 9 is an orphan ID."""
    return write_tables(
        tmp_path_factory.mktemp("market"),
        graded_cards=[
            ("1", "Mirel", "Ember", "012/186"),
            ("2", "Mirel", "Ember", "13"),
            ("3", "Añil", " DUSK ", "7/9"),
            ("4", "Old", None, "7"),
        ],
        graded_price_snapshots=[
            ("1", day(30), "psa10", 50.5, None, 4),
            ("1", day(30), "psa9", 20, None, 9),
            ("2", day(30), "psa9", 25, None, 6),
            ("3", day(30), "bgs95", 0, None, 30),
            ("3", day(30), "cgc10", None, None, 2),
            ("9", day(30), "sgc10", 5, None, 99),
            ("1", day(22), "psa9", 10),
            ("3", day(22), "cgc10", 8, None, 1),
            *(("4", day(21), grade, 1) for grade in ("d", "c", "b", "a")),
        ],
        catalog_cards=[
            ("e12", "Mirel", "ember", "e", "12"),
            ("d7", "Añil", "Dusk", "d", "7"),
            ("d7b", "Añil", "Dusk", "d", "007"),
        ],
        catalog_price_snapshots=[
            ("e12", day(27), "normal", 900),
            ("e12", day(30), "normal", 6),
            ("e12", day(30), "holofoil", 6, 9, None, 1),
            ("d7", day(30), "holofoil", None),
            ("d7", day(30), "normal", 7),
            ("lost", day(30), "normal", 500),
        ],
        market_trends=[
            ("mirel", day(1), day(30), "1", "Mirel", 10),
            ("mirel", day(2), day(30), "1", "Other", 15),
            ("mirel old", day(0), day(30), "1", "Mirel", 100),
            ("añil", day(1), day(30), "3", "Añil", 40),
            ("añil", day(2), day(30), "3", "Añil", None),
            ("old", day(1), day(30), "4", "Old", 0),
            ("old", day(2), day(30), "4", "Old", 1),
            ("mirel", day(1), day(23), "1", "Mirel", 35),
            ("mirel", day(2), day(23), "1", "Mirel", 15),
            ("mirel", day(3), day(23), "1", "Mirel", 99),
        ],
    )


def test_grade_facets_return_string_scores_and_default_to_psa(spark, market):
    assert to_sorted_tuples(prices.grade_facets(spark, market)) == [
        ("all", "*", "10", 1, 0, 3, False),
        ("all", "*", "9", 2, 0, 2, False),
        ("all", "*", "9.5", 1, 0, 1, False),
        ("company", "BGS", "9.5", 1, 1, 1, False),
        ("company", "PSA", "10", 1, 2, 2, False),
        ("company", "PSA", "9", 2, 2, 1, True),
    ]
    weekly_df = prices.weekly_grade_facets(spark, market).where("scope = 'company'")
    assert to_sorted_tuples(weekly_df.select("company", "score", "quotes")) == [
        ("BGS", "9.5", 1),
        ("CGC", "10", 1),
        ("PSA", "10", 1),
        ("PSA", "9", 2),
    ]


def test_best_seller_board_takes_max_across_cards_with_same_name_and_set(spark, market):
    board_df = prices.best_seller_board(spark, market)
    assert collect_ordered_tuples(
        board_df, "rank", "name", "sales", "psa9_text", "premium_pct"
    ) == [
        (1, "Añil", 30, "-", None),
        (2, "Mirel", 9, "US$25.00 · MX$462 · ¥3,750", 102),
    ]


def test_card_value_uses_highest_priced_variant_in_latest_snapshot(spark, market):
    best_variant_df = prices.best_variant(spark, market).select(
        "card_id", "variant", "market_usd"
    )
    assert to_sorted_tuples(best_variant_df) == [
        ("d7", "normal", 7),
        ("e12", "holofoil", 6),
    ]
    ranked_df = prices.most_valuable_cards(spark, market)
    assert collect_ordered_tuples(ranked_df, "rank", "card_id") == [
        (1, "d7"),
        (2, "e12"),
    ]


def test_candidate_digest_orders_by_sales_and_formats_whole_dollar_prices(
    spark, market
):
    template = "- Mirel (Ember) | GRADO: PSA {} | precio mercado (mediana venta eBay): ${} | ventas: {}"
    expected_lines = [
        template.format(9, 20, 9),
        template.format(9, 25, 6),
        template.format(10, 50, 4),
    ]
    assert to_sorted_tuples(prices.candidate_digest(spark, market)) == [
        (3, "\n".join(expected_lines))
    ]


def test_default_grades_use_top_grades_or_fall_back_to_first_three_for_known_cards(
    spark, market
):
    assert to_sorted_tuples(history.default_grades(spark, market)) == [
        ("1", "psa10", day(30), day(30)),
        ("1", "psa9", day(22), day(30)),
        ("2", "psa9", day(30), day(30)),
        ("3", "bgs95", day(30), day(30)),
        ("3", "cgc10", day(22), day(22)),
        *(("4", grade, day(21), day(21)) for grade in "abc"),
    ]


def test_capture_calendar_counts_rows_cards_and_gap_days(spark, market):
    assert to_sorted_tuples(history.capture_calendar(spark, market)) == [
        ("catalog", day(27), 1, 1, None),
        ("catalog", day(30), 5, 3, 3),
        ("graded", day(21), 4, 1, None),
        ("graded", day(22), 2, 2, 1),
        ("graded", day(30), 6, 4, 8),
    ]


def test_latest_priced_skips_nulls_and_keeps_zeros(spark, market):
    assert to_sorted_tuples(
        history.latest_priced(spark, market).where("tcgplayer_id = '3'")
    ) == [
        ("3", "bgs95", day(30), 0, 30, 0),
        ("3", "cgc10", day(22), 8, 1, 8),
    ]


def test_forward_fill_stops_at_day_limit_or_latest_snapshot(spark, market):
    filled_df = history.daily_price_fill(spark, market, days=2).where(
        "tcgplayer_id = '1'"
    )
    assert to_sorted_tuples(filled_df.drop("tcgplayer_id")) == [
        ("psa10", day(30), 50.5, 0),
        *(("psa9", day(22 + age), 10, age) for age in range(3)),
        ("psa9", day(30), 20, 0),
    ]


def test_demand_ranking_joins_mean_term_interest_with_sales_by_name(spark, market):
    assert to_sorted_tuples(demand.sales_by_name(spark, market)) == [
        ("Añil", 30, 1),
        ("Mirel", 9, 2),
    ]
    assert to_sorted_tuples(demand.mean_interest(spark, market)) == [
        ("Añil", "añil", day(2), 40),
        ("Mirel", "mirel", day(1), 12.5),
        ("Old", "old", day(2), 0.5),
        ("Other", "mirel", day(2), 12.5),
    ]
    ranking_df = demand.demand_interest_ranking(spark, market)
    assert collect_ordered_tuples(ranking_df, "card_name", "sales", "interest") == [
        ("Añil", 30, 40),
        ("Mirel", 9, 12),
        ("Other", None, 12),
    ]


def test_interest_matrix_pivots_only_requested_cards_including_those_without_data(
    spark, market
):
    matrix_df = demand.interest_comparison(
        spark, market, ["Nobody", "Mirel"], matrix=True
    )
    assert matrix_df.columns == ["trend_date", "Nobody", "Mirel"]
    assert to_sorted_tuples(matrix_df) == [(day(1), None, 10)]


def test_interest_revisions_compare_only_overlapping_dates(spark, market):
    revisions_df = demand.interest_revisions(spark, market)
    assert to_sorted_tuples(revisions_df) == [
        ("mirel", day(30), day(23), 2, 1, 12.5, 2)
    ]


def test_catalog_link_joins_on_set_and_card_number(spark, market):
    assert to_sorted_tuples(cards.catalog_link(spark, market)) == [
        ("1", "e12", 1, 6, 50.5, 44.5),
        ("2", None, 0, None, None, None),
        ("3", "d7", 2, 7, None, None),
        ("4", None, 0, None, None, None),
    ]


def test_store_audit_counts_violations_per_data_quality_check(spark, market):
    assert to_sorted_tuples(cards.store_audit(spark, market)) == [
        ("catalog_stale", 3, 1),
        ("grade_not_positive", 12, 1),
        ("grade_orphan", 12, 1),
        ("grade_unpriced", 12, 1),
        ("graded_ambiguous", 4, 2),
        ("graded_stale", 4, 1),
        ("variant_inverted", 6, 1),
        ("variant_orphan", 6, 1),
        ("variant_unpriced", 6, 1),
    ]


def test_daily_doubling_price_signals_new_high_and_fits_exponential_trend(
    spark, tmp_path
):
    medians = {-5: 3, 25: 1, 26: 2, 27: 4, 28: 8, 29: 0, 30: 32}
    data_dir = write_tables(
        tmp_path, graded_price_snapshots=series("1", "psa9", medians)
    )
    expected_volatility = approx(math.log(2) * math.sqrt(7 / 4))
    assert to_sorted_tuples(history.price_signals(spark, data_dir)) == [
        ("1", "psa9", 32, 8, 1, True, False, 4, expected_volatility)
    ]
    assert to_sorted_tuples(history.price_trend_fit(spark, data_dir)) == [
        ("1", "psa9", 5, approx(2), approx(32 * 2**7))
    ]


def test_drop_rebound_backtest_measures_rebound_after_one_week(spark, tmp_path):
    rows = series("1", "psa9", {1: 100, 9: 80, 17: 100}) + series(
        "2", "psa9", {1: 100, 2: 75}
    )
    rows += series("3", "psa9", {1: 100, 10: 10})
    data_dir = write_tables(tmp_path, graded_price_snapshots=rows)
    backtest_df = history.drop_rebound_backtest(spark, data_dir)
    assert to_sorted_tuples(backtest_df) == [("psa9", 20, 2, 1, 1, 1, approx(1.25))]


def test_arbitrage_backtest_resells_daily_candidates_at_latest_price_within_a_week(
    spark, tmp_path
):
    rows = [("1", day(1), "psa9", 100, None, 5), ("2", day(1), "psa9", 10, None, 4)]
    rows += series("1", "psa9", {5: 50, 8: 120, 9: 0}) + [
        ("1", day(10), "psa9", 20, None, 1)
    ]
    data_dir = write_tables(
        tmp_path, graded_cards=zip("12"), graded_price_snapshots=rows
    )
    assert to_sorted_tuples(prices.arbitrage_backtest(spark, data_dir, count=1)) == [
        (day(1), 1, "1", "psa9", 100, 85, 90, day(8), 120, 30, 35),
        (day(10), 1, "1", "psa9", 20, 17, 18, None, None, None, None),
    ]


def test_set_grade_premium_is_median_over_cards_with_both_grades(spark, tmp_path):
    prices_by_card = {"1": (10, 30), "2": (10, 5), "3": (0, 50)}
    data_dir = write_tables(
        tmp_path,
        graded_cards=[(card_id, "", "Ember") for card_id in prices_by_card],
        graded_price_snapshots=[
            (card_id, day(1), grade, price)
            for card_id, grade_prices in prices_by_card.items()
            for grade, price in zip(("psa9", "psa10"), grade_prices)
        ],
    )
    assert to_sorted_tuples(history.grade_premium_history(spark, data_dir)) == [
        ("Ember", day(1), 2, 1.75, 1)
    ]


def test_set_price_index_is_unchanged_when_new_card_first_appears(spark, tmp_path):
    rows = series("a", "normal", {1: 1, 2: 2, 3: 8}) + series(
        "b", "normal", {2: 900, 3: 900}
    )
    catalog_rows = [(card_id, "", "", "s") for card_id in "ab"]
    data_dir = write_tables(
        tmp_path, catalog_cards=catalog_rows, catalog_price_snapshots=rows
    )
    assert to_sorted_tuples(history.set_price_index(spark, data_dir)) == [
        ("s", day(1), 0, 100),
        ("s", day(2), 1, approx(200)),
        ("s", day(3), 2, approx(400)),
    ]


def test_interest_common_scale_normalizes_comparisons_using_shared_term(
    spark, tmp_path
):
    rows = interest_frame("market", "a|b", {"a": [100], "b": [50]})
    rows += interest_frame("market", "b|c", {"b": [100], "c": [50]})
    data_dir = write_tables(tmp_path, interest_frames=rows)
    scale = {
        row[0]: row[-1]
        for row in to_sorted_tuples(demand.interest_common_scale(spark, data_dir))
    }
    assert (scale["a"] / scale["b"], scale["c"] / scale["b"]) == approx(
        (2, 0.5), rel=0.01
    )


def test_listings_derive_units_sold_from_counter_increases_and_check_prices_against_quotes(
    spark, tmp_path
):
    sold_counts = [
        (1, 15, 0),
        (1, 16, 5),
        (1, 30, 12),
        (2, 29, 9),
        (2, 30, 2),
        (3, 30, 7),
    ]
    offers = {
        1: ("Mirel 12/186 PSA 10", 1600),
        2: ("mirel psa10 12-186", 1850),
        3: ("Mirel", 1),
    }
    data_dir = write_tables(
        tmp_path,
        listing_results=[
            listing(
                n,
                offers[n][0],
                price_mxn=offers[n][1],
                sold_quantity=sold,
                fetched_at=at(day_number),
            )
            for n, day_number, sold in sold_counts
        ],
        graded_cards=[("1", "Mirel ex", "Ember", "12/186")],
        graded_price_snapshots=series("1", "psa10", {30: 100})
        + series("1", "psa9", {30: 5}),
    )
    assert to_sorted_tuples(listings.listing_units_sold(spark, data_dir)) == [
        (1, day(16), day(30), 5, 12, 7),
        (2, day(29), day(30), 9, 2, 0),
    ]
    assert to_sorted_tuples(listings.listing_price_check(spark, data_dir)) == [
        (1, "1", "psa10", approx(1600 / 18.5), usd(100), "in_band"),
        (2, "1", "psa10", 100, usd(100), "above_band"),
    ]


@pytest.fixture(scope="module")
def lookups(tmp_path_factory):
    card = graded_card(
        1, "Mirel", setName="Ember", cardNumber="7", prices={"market": 10}
    )
    search_response = response("search", " MIREL", card)
    return write_tables(
        tmp_path_factory.mktemp("lookups"),
        feed_responses=[
            *(search_response, search_response, response("search", "mirel", [])),
            response("search", "rare", graded_card(2), language="japanese"),
            response("watch", "1", card),
            response("watch", "Añil", {"name": "Añil"}),
            response("watch", "1", status=500, run_id=2),
        ],
        graded_watch=[
            (9, "1", "x", "", True),
            (2, "", "Añil", "", True),
            (3, "3", "", "", None),
        ],
        catalog_watch_sets=[
            (5, "s2", "", True),
            (4, "s1", "", True),
            (1, "off", "", False),
        ],
        trends_watch_terms=[(1, "ember", "", True)],
    )


def test_searches_are_deduplicated_and_filterable_by_language(spark, lookups):
    assert to_sorted_tuples(
        cards.approx_top_searches(spark, lookups, least_share=0.5)
    ) == [("mirel", 2)]
    results_df = cards.search_result_cards(spark, lookups, language="english")
    assert to_sorted_tuples(results_df.select("name", "caption", "price_text")) == [
        ("Mirel", "Ember #7 · ", "US$10.00 · MX$185 · ¥1,500")
    ]


def test_active_watchlist_entries_are_ordered_and_have_lookup_outcome_per_run(
    spark, lookups
):
    assert collect_ordered_tuples(
        feeds.active_watchlists(spark, lookups), "watchlist", "request_key"
    ) == [
        ("cards", "Añil"),
        ("cards", "1"),
        ("sets", "s1"),
        ("sets", "s2"),
        ("terms", "ember"),
    ]
    assert to_sorted_tuples(feeds.watch_lookup_outcomes(spark, lookups)) == [
        (1, 2, "Añil", "no_id", None),
        (1, 9, "1", "saved", "1"),
        (2, 2, "Añil", "no_result", None),
        (2, 9, "1", "no_result", None),
    ]
