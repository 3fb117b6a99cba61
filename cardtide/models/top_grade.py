"""Estimate a card's PSA 10 price from its rarity and the prices of its other grades.

The model predicts the log ratio of the PSA 10 price to the PSA 9 price. Each rarity has its own
mean, and a ridge regression fits each card's residual from that mean. Cards are assigned to
cross-validation folds by id, and each fold is predicted by a model trained on the others. A card's
label therefore never leaks into its own estimate, and the reported error is out-of-sample.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cardtide.analytics.signals import filter_positive_prices
from cardtide.models import FitResult
from cardtide.models.linear import clip, fit_formula
from cardtide.operators.skew import aggregate_with_median, with_group_totals
from cardtide.scratch import materialize
from cardtide.session import run_concurrently

FOLDS = 5

_FEATURES = ("price_level", "peer_signal")

# Labels are clipped to this many standard deviations from their mean before training.
_LABEL_CLIP_STDDEVS = 2.5

# Prior weight, in cards, for the ridge penalty and for shrinking rarity means to the global mean.
_PRIOR_EXAMPLES = 2.0

# If several grades imply the PSA 9 price is off by more than 20x, use their implied price instead.
_MISPRICE_LOG_THRESHOLD = 3.0


def estimate_top_grade(prices: DataFrame, cards: DataFrame) -> FitResult:
    """Return estimated and actual PSA 10 prices per card with a PSA 9 in one day's ``prices``."""
    features_df = _with_features(
        materialize(_summarize_card_prices(prices, cards), "card-facts")
    )
    fold_stats = features_df.agg(
        *(_training_stats(fold) for fold in range(FOLDS))
    ).first()
    rarity_means = F.array(
        *(_smoothed_rarity_means(fold, stats) for fold, stats in enumerate(fold_stats))
    )
    examples = materialize(
        with_group_totals(features_df, ["kind"], rarity_means.alias("usual")),
        "examples",
    )

    fit_tasks = (
        partial(_fit_fold, examples, fold, stats)
        for fold, stats in enumerate(fold_stats)
    )
    formulas = run_concurrently(prices.sparkSession, *fit_tasks)

    predictions = examples.selectExpr(
        "tcgplayer_id",
        "psa9_usd",
        "actual_usd",
        f"exp(price_level + array({', '.join(formulas)})[fold]) AS estimate_usd",
    )
    return FitResult(predictions, _mean_log_errors(predictions))


def _summarize_card_prices(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each card's PSA 9 and 10 prices, and its other grades' premium over the PSA 9."""
    positive_prices = filter_positive_prices(prices)

    def select_grade_prices(grade: str, alias: str) -> DataFrame:
        grade_df = positive_prices.where(F.col("grade") == grade)
        return grade_df.selectExpr("tcgplayer_id", f"median_usd AS {alias}")

    psa9_prices = select_grade_prices("psa9", "psa9_usd")
    log_ratios = (
        positive_prices.where("grade NOT IN ('psa9', 'psa10')")
        .join(psa9_prices, "tcgplayer_id")
        .selectExpr("tcgplayer_id", "grade", "ln(median_usd) - ln(psa9_usd) AS gap")
    )
    peer_stats = (
        with_group_totals(log_ratios, ["grade"], F.avg("gap").alias("usual_gap"))
        .groupBy("tcgplayer_id")
        .agg(F.expr("median(gap - usual_gap) AS surprise"), F.count("*").alias("peers"))
    )
    return (
        psa9_prices.join(cards.select("tcgplayer_id", "rarity"), "tcgplayer_id")
        .join(select_grade_prices("psa10", "actual_usd"), "tcgplayer_id", "left")
        .join(peer_stats, "tcgplayer_id", "left")
        .fillna(0, ["surprise", "peers"])
    )


def _with_features(card_prices: DataFrame) -> DataFrame:
    return card_prices.selectExpr(
        "*",
        "struct(rarity) AS kind",
        f"int(pmod(xxhash64(tcgplayer_id), {FOLDS})) AS fold",
        f"if(peers > 1 AND abs(surprise) > {_MISPRICE_LOG_THRESHOLD}, surprise, 0) AS misprice",
        "ln(psa9_usd) + misprice AS price_level",
        f"{clip('surprise - misprice', -1, 1)} * peers / (peers + 1) AS peer_signal",
        "ln(actual_usd) - price_level AS label",
    )


def _training_filter_sql(fold: int) -> str:
    return f"fold != {fold} AND label IS NOT NULL"


def _training_stats(fold: int) -> Column:
    """Return a fold's training set size, label and feature means, and label standard deviation."""
    filter_clause = f"FILTER (WHERE {_training_filter_sql(fold)})"
    means = (
        f"coalesce(avg({name}) {filter_clause}, 0) AS {name}"
        for name in ("label", *_FEATURES)
    )
    return F.expr(f"""struct(count(*) {filter_clause} AS size, {", ".join(means)},
            coalesce(stddev_pop(label) {filter_clause}, 0) AS deviation)""")


def _clip_label_sql(label: str, spread: Row) -> str:
    max_deviation = _LABEL_CLIP_STDDEVS * spread.deviation
    return clip(label, spread.label - max_deviation, spread.label + max_deviation)


def _smoothed_rarity_means(fold: int, spread: Row) -> Column:
    """Return a rarity's training set means, shrunk towards the global means."""
    value_exprs = {
        "label": _clip_label_sql("label", spread),
        **{name: name for name in _FEATURES},
    }
    means = (
        f"""(sum(if({_training_filter_sql(fold)}, {value}, 0)) + {_PRIOR_EXAMPLES * spread[name]!r}D)
            / (count_if({_training_filter_sql(fold)}) + {_PRIOR_EXAMPLES}) AS {name}"""
        for name, value in value_exprs.items()
    )
    return F.expr(f"struct({', '.join(means)})")


def _fit_fold(examples: DataFrame, fold: int, spread: Row) -> str:
    """Fit a fold and return its log ratio as SQL, a constant if labels are missing or all equal."""
    if not spread.deviation:
        return f"{spread.label!r}D"
    rarity_means = f"usual[{fold}]"
    residual = F.expr(f"{_clip_label_sql('label', spread)} - {rarity_means}.label")
    train_df = examples.where(_training_filter_sql(fold)).withColumn("label", residual)
    ridge = LinearRegression(solver="normal", regParam=_PRIOR_EXAMPLES / spread.size)
    formula = fit_formula(
        ridge, train_df, [f"({name} - {rarity_means}.{name})" for name in _FEATURES]
    )
    return _clip_label_sql(f"{rarity_means}.label + {formula}", spread)


def _mean_log_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute log error of the model and a baseline (PSA 9 x median ratio)."""
    labelled_df = predictions.where("actual_usd IS NOT NULL").selectExpr(
        "true AS labelled",
        "double(actual_usd) / double(psa9_usd) AS ratio",
        "abs(ln(estimate_usd / actual_usd)) AS error",
    )
    median_ratio = (
        aggregate_with_median(labelled_df, ["labelled"], "ratio")
        .select("median")
        .scalar()
    )
    return (
        labelled_df.withColumn("usual_ratio", median_ratio)
        .selectExpr(
            "count(*) AS labelled_cards",
            "avg(error) AS model_error",
            "avg(abs(ln(usual_ratio / ratio))) AS baseline_error",
        )
        .first()
        .asDict()
    )
