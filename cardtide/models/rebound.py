"""Predict the probability that a graded price rebounds at the next capture after a drop.

Fits a logistic regression on these features of a price drop:

* ``fall`` and ``crash``: the log change from the previous capture, and a flag for extreme drops;
* ``dip``: the deviation from the recent average, since noise mean-reverts and a real move does not;
* ``pause`` and ``stale_dip``: the time since the previous capture, which weakens the dip signal;
* ``repeats`` and ``thin``: whether the price is often unchanged, and is based on few sales.

Features are discretized into fewer than 100,000 bins, so a single pass over the history aggregates
all past drops into a small weighted table, and training never rescans the history.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.analytics.signals import filter_positive_prices
from cardtide.models import FitResult
from cardtide.models.linear import clip, fit_formula
from cardtide.operators.series import series_window, with_previous
from cardtide.scratch import materialize

# Number of preceding captures in the lookback window for the recent average.
RECENT_CAPTURES = 6

# Log price differences are clipped to this bound; larger ones may well be data entry errors.
_REACH = 0.25

_FEATURES = ("fall", "crash", "dip", "pause", "stale_dip", "repeats", "thin")
_DROP_COLUMNS = (*GRADE_SERIES, "captured_on", "median_usd")


def estimate_rebounds(prices: DataFrame, cutoff: date) -> FitResult:
    """Train on rows up to ``cutoff`` and predict a rebound ``probability`` for each later drop."""
    binned_drops = materialize(_aggregate_drops(prices, cutoff), "drops")
    train_df = binned_drops.where("captured_on IS NULL").selectExpr(
        "*", "double(rebounded) AS label"
    )

    num_drops, num_rebounds = train_df.selectExpr(
        "sum(drops)", "sum(drops * label)"
    ).first()
    base_rate = num_rebounds / num_drops if num_drops else 0.5
    probability_sql = f"{base_rate!r}D"
    if num_drops and 0 < num_rebounds < num_drops:
        regression = LogisticRegression(
            weightCol="drops", regParam=1 / num_drops, tol=1e-4
        )
        probability_sql = (
            f"1 / (1 + exp(-({fit_formula(regression, train_df, _FEATURES)})))"
        )

    predictions = binned_drops.where("captured_on IS NOT NULL").selectExpr(
        *_DROP_COLUMNS, "rebounded", f"{probability_sql} AS probability"
    )
    metrics = predictions.selectExpr(
        "count(rebounded) AS scored_drops",
        "avg(pow(probability - double(rebounded), 2)) AS model_error",
        f"avg(pow({base_rate!r}D - double(rebounded), 2)) AS constant_error",
    )
    return FitResult(
        predictions, {"training_drops": num_drops or 0, **metrics.first().asDict()}
    )


def _aggregate_drops(prices: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per drop after the cutoff, plus counts of earlier drops per feature bin.

    An earlier drop is counted only if its next capture is on or before the cutoff.
    """
    window = series_window(*GRADE_SERIES)
    lookback_window = window.rowsBetween(-RECENT_CAPTURES, -1)
    log_diff_sql = clip("log_price - earlier", -_REACH, _REACH)
    is_after_cutoff = F.col("captured_on") > cutoff
    log_prices = filter_positive_prices(prices).withColumn(
        "log_price", F.ln("median_usd")
    )
    return (
        with_previous(log_prices, GRADE_SERIES, "median_usd")
        .withColumns(
            {
                "recent": F.collect_list("log_price").over(lookback_window),
                "next_on": F.lead("captured_on").over(window),
                "rebounded": F.lead("median_usd").over(window) > F.col("median_usd"),
            }
        )
        .where(
            F.expr("median_usd < previous")
            & (is_after_cutoff | (F.col("next_on") <= cutoff))
        )
        .selectExpr(
            *_DROP_COLUMNS,
            "rebounded",
            _round_feature_sql(clip("log_price - ln(previous)", -_REACH, 0), "fall"),
            _round_feature_sql(
                f"reduce(recent, 0D, (sum, earlier) -> sum + {log_diff_sql}) / size(recent)",
                "dip",
            ),
            "double(least(floor(log2(date_diff(captured_on, previous_on))), 5)) AS pause",
            "double(least(size(recent) - size(array_distinct(recent)), 2)) AS repeats",
            "double(coalesce(sales_count <= 2, false)) AS thin",
        )
        .selectExpr(
            "*", f"double(fall <= -{_REACH}) AS crash", "dip * pause AS stale_dip"
        )
        .withColumns(
            {name: F.when(is_after_cutoff, F.col(name)) for name in _DROP_COLUMNS}
        )
        .groupBy(*_DROP_COLUMNS, "rebounded", *_FEATURES)
        .agg(F.count("*").alias("drops"))
    )


def _round_feature_sql(log_diff_sql: str, alias: str) -> str:
    return f"rint(100 * ({log_diff_sql})) / 100 AS {alias}"
