"""Forecast search interest as a smoothed level with multiplicative weekly seasonality.

The level is an exponentially weighted mean, damped towards the term's long-run mean. Each term's
weekday factors are shrunk towards the factors pooled across all terms, which stabilizes noisy,
low-volume series. Everything is derived from aggregates per term and weekday, so no series is ever
collected or sorted.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.models import FitResult
from cardtide.scratch import materialize

MIN_HISTORY_DAYS = 28

# Daily multipliers: the decay applies to an observation's weight per day of age, and the damping
# to the level's deviation from the long-run mean per day of forecast horizon.
_LEVEL_DECAY = 0.85
_DAMPING_FACTOR = 0.97

# Weight of the pooled seasonality prior, in weeks of a term's own observations.
_PRIOR_WEEKS = 4


def forecast_interest(interest: DataFrame, cutoff: date, days: int) -> FitResult:
    """Forecast the ``days`` after ``cutoff`` for every term with enough history up to that date."""
    observed = interest.where("interest IS NOT NULL")
    term_params = _fit_weekly_seasonality(
        observed.where(F.col("trend_date") <= cutoff), cutoff
    )
    damped_level_sql = f"mean + pow({_DAMPING_FACTOR}, ahead) * (level - mean)"
    forecasts = materialize(
        term_params.selectExpr("*", f"explode(sequence(1, {days})) AS ahead")
        .withColumn("trend_date", F.date_add(F.lit(cutoff), "ahead"))
        .join(
            observed.where(F.col("trend_date") > cutoff), ["term", "trend_date"], "left"
        )
        .selectExpr(
            "term",
            "trend_date",
            "interest AS actual",
            "coalesce(factors[weekday(trend_date)], 1) AS factor",
            f"least(greatest(({damped_level_sql}) * factor, 0), 100) AS forecast",
            "last_value",
        ),
        "forecasts",
    )
    metrics = forecasts.selectExpr(
        "count(actual) AS scored_points",
        "avg(abs(forecast - actual)) AS model_error",
        "avg(abs(double(last_value) - actual)) AS baseline_error",
    )
    return FitResult(forecasts.drop("factor", "last_value"), metrics.first().asDict())


def _fit_weekly_seasonality(history: DataFrame, cutoff: date) -> DataFrame:
    """Return each term's long-run mean, current level, weekday factors, and last value."""
    age_days = F.date_diff(F.lit(cutoff), "trend_date")
    term_window = Window.partitionBy("term")
    weekday_stats = (
        history.withColumn(
            "weight", F.greatest(F.pow(F.lit(_LEVEL_DECAY), age_days), F.lit(1e-200))
        )
        .groupBy("term", F.weekday("trend_date").alias("weekday"))
        .agg(
            F.count("*").alias("weeks"),
            F.sum("interest").alias("total"),
            F.sum("weight").alias("weight"),
            F.expr("sum(weight * interest) AS weighted_total"),
            F.max("trend_date").alias("last_date"),
            F.max_by("interest", "trend_date").alias("last_value"),
        )
        .withColumn("values", F.sum("weeks").over(term_window))
        .withColumn("mean", F.sum("total").over(term_window) / F.col("values"))
        .where(F.col("values") >= MIN_HISTORY_DAYS)
    )
    weekday_stats = materialize(weekday_stats, "weekdays")
    pooled_factors = weekday_stats.groupBy("weekday").agg(
        F.expr("coalesce(try_divide(sum(total), sum(weeks * mean)), 1) AS pooled")
    )
    factor_sql = f"""(coalesce(try_divide(total, mean), weeks) + {_PRIOR_WEEKS} * pooled)
        / (weeks + {_PRIOR_WEEKS})"""
    return (
        weekday_stats.join(F.broadcast(pooled_factors), "weekday")
        .withColumn("factor", F.expr(factor_sql))
        .groupBy("term", "mean")
        .agg(
            F.expr(
                "coalesce(try_divide(sum(weighted_total), sum(weight * factor)), 0) AS level"
            ),
            F.expr(
                "map_from_entries(collect_list(struct(weekday, factor))) AS factors"
            ),
            F.max_by("last_value", "last_date").alias("last_value"),
        )
    )
