"""Evaluate models on held-out data and compare sketch estimates with exact results."""

from __future__ import annotations

import bisect
import json
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardtide.models.forecast import forecast_interest
from cardtide.models.liquidity import segment_quotes
from cardtide.models.rebound import estimate_rebounds
from cardtide.models.top_grade import estimate_top_grade
from cardtide.plans import history, models
from cardtide.sources import Folder
from cardtide.sources.folder import last_day
from cardtide.tables import GRADE_PRICES, GRADED_CARDS, MONEY, TERM_INTEREST
from tests.comparing import assert_tables_equal, run_sql, to_sorted_tuples
from tests.samples import day, create_df, write_tables


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return Folder(spark, str(data_dir / "sf0.01"))


def with_medians_tripled(prices_df, condition):
    tripled = F.when(condition, F.col("median_usd") * 3).otherwise(F.col("median_usd"))
    return prices_df.withColumn("median_usd", tripled.cast(MONEY))


def column(rows, name):
    return np.array([float(row[name]) for row in rows])


def test_top_grade_model_beats_median_ratio_baseline_without_label_leakage(sample):
    prices_df = sample.recent(GRADE_PRICES)
    cards_df = sample.read(GRADED_CARDS)
    result = estimate_top_grade(prices_df, cards_df)
    rows = result.rows.collect()
    assert np.isfinite(np.log(column(rows, "estimate_usd"))).all()

    labelled = [row for row in rows if row.actual_usd is not None]
    ratios = column(labelled, "actual_usd") / column(labelled, "psa9_usd")
    baseline_error = np.abs(np.log(np.median(ratios) / ratios)).mean()
    error = np.abs(
        np.log(column(labelled, "estimate_usd") / column(labelled, "actual_usd"))
    ).mean()
    assert 100 <= len(labelled) < len(rows) and error < 0.7 * baseline_error
    assert result.report == pytest.approx(
        {
            "labelled_cards": len(labelled),
            "model_error": error,
            "baseline_error": baseline_error,
        }
    )

    card_filter = F.col("tcgplayer_id") == labelled[0].tcgplayer_id
    relabelled_df = with_medians_tripled(
        prices_df, card_filter & (F.col("grade") == "psa10")
    )
    refitted_row = (
        estimate_top_grade(relabelled_df, cards_df).rows.where(card_filter).first()
    )
    assert refitted_row.actual_usd == 3 * labelled[0].actual_usd
    assert refitted_row.estimate_usd == pytest.approx(labelled[0].estimate_usd)


def test_least_frequent_of_forty_rarities_affects_top_grade_estimates(spark, tmp_path):
    rarities = [f"rarity {n % 39}" for n in range(39 * 12)] + ["rarest"] * 8
    ratios = {"rarest": 4, **{f"rarity {n}": 1 + n % 2 for n in range(39)}}
    input_dir = write_tables(
        tmp_path,
        graded_cards=[
            (str(n), "", "", "", rarity) for n, rarity in enumerate(rarities)
        ],
        graded_price_snapshots=[
            (str(n), day(1), grade, price)
            for n, rarity in enumerate(rarities)
            for grade, price in (("psa9", 10), ("psa10", 10 * ratios[rarity]))
        ],
    )

    result_df = models.top_grade_price_model(spark, input_dir, str(tmp_path / "store"))

    assert all(
        24 < row.estimate_usd < 40
        for row in result_df.where("actual_usd = 40").collect()
    )
    (report_path,) = tmp_path.glob("store/reports/top_grade_price_model/[!.]*.json")
    assert json.loads(report_path.read_text())["labelled_cards"] == len(rarities)


def test_top_grade_model_returns_estimates_without_labels(spark):
    df = create_df(
        spark, GRADE_PRICES, [("1", day(1), "psa9", 5), ("1", day(1), "psa10", 0)]
    )
    result_df = estimate_top_grade(df, create_df(spark, GRADED_CARDS, [("1",)])).rows
    assert to_sorted_tuples(result_df) == [("1", 5, None, pytest.approx(5))]


def test_rebound_model_beats_constant_baseline_without_lookahead(sample):
    prices_df = sample.read(GRADE_PRICES)
    today = sample.today(GRADE_PRICES)
    cutoff = today - timedelta(8)
    drops_sql = """(
        SELECT *, lead(median_usd) OVER w > median_usd AS rebounded,
            lead(captured_on) OVER w AS next_on
        FROM graded_price_snapshots WHERE median_usd > 0
        WINDOW w AS (PARTITION BY tcgplayer_id, grade ORDER BY captured_on)
        QUALIFY median_usd < lag(median_usd) OVER w)"""
    holdout_sql = f"""SELECT tcgplayer_id, grade, captured_on, median_usd, rebounded
        FROM {drops_sql} WHERE captured_on > '{cutoff}'"""
    rate_sql = (
        f"SELECT avg(rebounded::INT) FROM {drops_sql} WHERE next_on <= '{cutoff}'"
    )

    result = estimate_rebounds(prices_df, cutoff)

    assert_tables_equal(
        result.rows.drop("probability"), run_sql(sample.path, holdout_sql)
    )
    scored = result.rows.dropna().collect()
    labels = column(scored, "rebounded")
    error = np.mean((column(scored, "probability") - labels) ** 2)
    baseline_error = np.mean(
        (to_sorted_tuples(run_sql(sample.path, rate_sql))[0][0] - labels) ** 2
    )
    assert len(scored) >= 500 and error < 0.96 * baseline_error
    assert result.report["model_error"] == pytest.approx(error)
    assert result.report["constant_error"] == pytest.approx(baseline_error)

    def get_past_predictions(df):
        return df.where(F.col("captured_on") < today).drop("rebounded")

    perturbed_df = with_medians_tripled(prices_df, F.col("captured_on") == today)
    assert_tables_equal(
        get_past_predictions(estimate_rebounds(perturbed_df, cutoff).rows),
        get_past_predictions(result.rows).toArrow(),
    )


def test_segments_converge_with_inertia_no_worse_than_quadrant_split(sample):
    result = segment_quotes(sample.recent(GRADE_PRICES))
    rows = result.rows.collect()
    points = np.c_[
        np.log(column(rows, "median_usd")), np.log1p(column(rows, "sales_count"))
    ]
    points = (points - points.mean(0)) / points.std(0)
    segments = column(rows, "segment").astype(int)
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])

    def compute_inertia(labels):
        return sum(
            points[labels == k].var(0).sum() * (labels == k).sum() for k in set(labels)
        )

    nearest_centroids = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_centroids == segments).mean() >= 0.99
    assert compute_inertia(segments) <= compute_inertia((points > 0) @ [2, 1])
    assert (np.diff(centroids[:, 0]) > 0).all()
    reported_segments = result.report["segments"]
    assert [segment["size"] for segment in reported_segments] == list(
        np.bincount(segments)
    )
    assert np.allclose([segment["centre"] for segment in reported_segments], centroids)


@pytest.mark.parametrize(
    ("prices", "segments"), [([7, 7, 7], [0, 0, 0]), ([9, 1, 9], [1, 0, 1])]
)
def test_equal_quotes_share_a_segment(spark, prices, segments):
    rows = [
        (str(n), day(1), "psa9", price, None, 3)
        for n, price in enumerate([*prices, 0, None])
    ]
    result = segment_quotes(create_df(spark, GRADE_PRICES, rows))
    assert [row[-1] for row in to_sorted_tuples(result.rows)] == segments


def test_forecast_beats_last_value_baseline_without_lookahead(sample):
    interest_df = sample.read(TERM_INTEREST)
    cutoff = last_day(interest_df, "trend_date") - timedelta(7)
    last_values_sql = f"""SELECT term, arg_max(interest, trend_date) FROM trends_snapshots
        WHERE trend_date <= '{cutoff}' GROUP BY term HAVING count(interest) >= 28"""
    last_values = dict(to_sorted_tuples(run_sql(sample.path, last_values_sql)))

    result = forecast_interest(interest_df, cutoff, 14)

    rows = result.rows.collect()
    assert len(rows) == 14 * len(last_values) and all(
        0 <= row.forecast <= 100 for row in rows
    )
    scored = [row for row in rows if row.actual is not None]
    error = np.mean([abs(row.forecast - row.actual) for row in scored])
    baseline_error = np.mean(
        [abs(last_values[row.term] - row.actual) for row in scored]
    )
    assert len(scored) >= 200 and error < 0.85 * baseline_error
    assert result.report == pytest.approx(
        {
            "scored_points": len(scored),
            "model_error": error,
            "baseline_error": baseline_error,
        }
    )

    train_only = forecast_interest(
        interest_df.where(F.col("trend_date") <= cutoff), cutoff, 14
    )
    assert_tables_equal(
        train_only.rows.drop("actual"), result.rows.drop("actual").toArrow()
    )


def test_forecast_handles_constant_zero_and_stale_series(spark):
    rows = [("flat", day(n), 40) for n in range(28)] + [
        ("silent", day(n), 0) for n in range(28)
    ]
    rows += [("ended", day(-9000 - 7 * n), 10) for n in range(28)]
    rows += [("short", day(n), n or None) for n in range(28)]
    forecasts_df = forecast_interest(
        create_df(spark, TERM_INTEREST, rows), day(30), 14
    ).rows
    levels_df = forecasts_df.select("term", F.round("forecast", 9)).distinct()
    assert to_sorted_tuples(levels_df) == [("ended", 10), ("flat", 40), ("silent", 0)]


@pytest.fixture(scope="module")
def large_history(data_dir):
    input_dir = str(data_dir / "sf0.1")
    prices_sql = """SELECT grade, captured_on, tcgplayer_id, median_usd FROM graded_price_snapshots
        WHERE median_usd IS NOT NULL ORDER BY median_usd"""
    return input_dir, list(zip(*run_sql(input_dir, prices_sql).to_pydict().values()))


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(
    spark, large_history
):
    input_dir, rows = large_history
    groups = defaultdict(list)
    for grade, captured_on, _, price in rows:
        groups[grade, captured_on.replace(day=1)].append(price)

    for grade, month, count, *estimates in history.approx_price_quantiles(
        spark, input_dir
    ).collect():
        prices = groups.pop((grade, month))
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            first = bisect.bisect_left(prices, estimate) + 1
            last = bisect.bisect(prices, estimate)
            tolerance = 0.002 * count + 1
            assert (
                first <= last
                and first - tolerance <= quantile * count <= last + tolerance
            )
    assert not groups


def test_rolling_distinct_card_counts_are_within_tolerance(spark, large_history):
    input_dir, rows = large_history
    cards = defaultdict(set)
    for grade, captured_on, card_id, _ in rows:
        cards[grade, captured_on].add(card_id)

    estimated = history.approx_cards_tracked(spark, input_dir).collect()

    assert {(row[0], row[1]): row[2] for row in estimated} == {
        k: len(v) for k, v in cards.items()
    }
    for grade, captured_on, _, *estimates in estimated:
        for days, estimate in zip((7, 30), estimates):
            id_sets = (
                cards.get((grade, captured_on - timedelta(age)), ())
                for age in range(days)
            )
            exact = len(set().union(*id_sets))
            assert abs(estimate - exact) <= max(2, 0.03 * exact)
