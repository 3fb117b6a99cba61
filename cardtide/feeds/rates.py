"""USD exchange rates, with defaults for missing or invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.responses import FX, filter_by_feeds, parse_bodies
from cardtide.functions import ragged_json as json
from cardtide.functions.money import ExchangeRates
from cardtide.sources import Tables
from cardtide.tables import EXCHANGE_RATES, FEED_RESPONSES

_RESPONSE_COLUMNS = ("ingest_seq", "fetched_at")


def parse(responses: DataFrame, defaults: ExchangeRates = ExchangeRates()) -> DataFrame:
    """Parse the ``mxn`` and ``jpy`` rates from every exchange rate response.

    A missing, empty, false or 0 rate falls back to its own default, and true is read as 1. Any
    other value that is not a finite number invalidates the response, so both rates use defaults.
    """
    defaults_sql = f"array({defaults.mxn!r}D, {defaults.jpy!r}D)"
    rates_sql = f"""zip_with(array(rates.MXN, rates.JPY), {defaults_sql},
        (rate, fallback) -> CASE WHEN {json.is_blank("rate")} THEN fallback
            WHEN rate = 'true' THEN 1D ELSE {json.number("rate")} END)"""
    all_finite = "forall(sent, rate -> abs(rate) < double('inf'))"
    return (
        parse_bodies(filter_by_feeds(responses, FX))
        .selectExpr(
            *_RESPONSE_COLUMNS, f"{json.record('payload', ['MXN', 'JPY'])} AS rates"
        )
        .selectExpr(*_RESPONSE_COLUMNS, f"{rates_sql} AS sent")
        .selectExpr(
            *_RESPONSE_COLUMNS, f"if({all_finite}, sent, {defaults_sql}) AS taken"
        )
        .selectExpr(*_RESPONSE_COLUMNS, "taken[0] AS mxn", "taken[1] AS jpy")
    )


def history(responses: DataFrame) -> DataFrame:
    """Return the rates of every distinct response, flagging the latest with ``is_current``."""
    sort_key = F.struct("fetched_at", "ingest_seq")
    latest_key = filter_by_feeds(responses, FX).agg(F.max(sort_key)).scalar()
    return parse(responses).distinct().withColumn("is_current", sort_key == latest_key)


def load_current_rates(tables: Tables) -> ExchangeRates:
    """Load the latest rates from the rates table, falling back to raw responses, then defaults.

    The rates are collected once, as a single row, so that converting prices requires no join.
    """
    newest_first = F.desc("fetched_at"), F.desc("ingest_seq")
    if tables.has(EXCHANGE_RATES):
        rates_df = tables.read(EXCHANGE_RATES).orderBy(*newest_first)
    elif tables.has(FEED_RESPONSES):
        rates_df = parse(
            filter_by_feeds(tables.read(FEED_RESPONSES), FX)
            .orderBy(*newest_first)
            .limit(1)
        )
    else:
        return ExchangeRates()
    latest_row = rates_df.select("mxn", "jpy").first()
    return ExchangeRates(*latest_row) if latest_row else ExchangeRates()
