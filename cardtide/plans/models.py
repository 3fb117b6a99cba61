"""Queries that train models on the stored tables.

Each writes its model report as JSON under ``reports/<query>`` in ``store``. If that is omitted, it
uses the input store, or else a new store in scratch space. The report and its path are also logged.
"""

from __future__ import annotations

import logging
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from cardtide import files
from cardtide.analytics import WEEK_LOOKBACK_DAYS
from cardtide.models import FitResult
from cardtide.models.forecast import forecast_interest
from cardtide.models.liquidity import segment_quotes
from cardtide.models.rebound import estimate_rebounds
from cardtide.models.top_grade import estimate_top_grade
from cardtide.sources import Location, Store, Tables, open_store, open_tables
from cardtide.sources.folder import last_day
from cardtide.tables import GRADE_PRICES, GRADED_CARDS, TERM_INTEREST

log = logging.getLogger(__name__)


def top_grade_price_model(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Predict the PSA 10 price of each card with a PSA 9 price today, even without PSA 10 sales."""
    tables = open_tables(spark, location)
    fit_result = estimate_top_grade(
        tables.recent(GRADE_PRICES), tables.read(GRADED_CARDS)
    )
    return _report_model("top_grade_price_model", fit_result, tables, store)


def rebound_model(
    spark: SparkSession,
    location: Location,
    held_out_days: int = WEEK_LOOKBACK_DAYS,
    store: str | None = None,
) -> DataFrame:
    """Predict the rebound probability of each recent price drop, training on earlier drops."""
    tables = open_tables(spark, location)
    cutoff = tables.today(GRADE_PRICES) - timedelta(held_out_days)
    fit_result = estimate_rebounds(tables.read(GRADE_PRICES), cutoff)
    return _report_model("rebound_model", fit_result, tables, store)


def liquidity_segments(
    spark: SparkSession, location: Location, store: str | None = None
) -> DataFrame:
    """Cluster today's graded quotes by price and turnover into four segments, cheapest first."""
    tables = open_tables(spark, location)
    fit_result = segment_quotes(tables.recent(GRADE_PRICES))
    return _report_model("liquidity_segments", fit_result, tables, store)


def interest_forecast(
    spark: SparkSession,
    location: Location,
    days: int = 14,
    held_out_days: int = 7,
    store: str | None = None,
) -> DataFrame:
    """Forecast each term's search interest for ``days`` days, with actuals for the holdout."""
    tables = open_tables(spark, location)
    interest = tables.read(TERM_INTEREST)
    cutoff = last_day(interest, "trend_date") - timedelta(held_out_days)
    return _report_model(
        "interest_forecast", forecast_interest(interest, cutoff, days), tables, store
    )


def _report_model(
    model_name: str, fit_result: FitResult, tables: Tables, store: str | None
) -> DataFrame:
    target = (
        tables
        if store is None and isinstance(tables, Store)
        else open_store(tables, store)
    )
    path = f"{target.path}/reports/{model_name}/{uuid.uuid4().hex}.json"
    files.write_json(tables.spark, path, fit_result.report)
    log.info("%s: %s, saved as %s", model_name, fit_result.report, path)
    return fit_result.rows
