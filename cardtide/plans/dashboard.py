"""The dashboard's seven market reports, refreshed and published together."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cardtide.loads.publishing import Edition, Report, publish
from cardtide.loads.refresh import Refresh
from cardtide.loads.reports import raise_if_incomplete
from cardtide.plans import demand, prices
from cardtide.scratch import scratch_path
from cardtide.sources import Location, open_store, open_tables
from cardtide.tables import MONEY


class Panel(NamedTuple):
    """A report builder and the mapping of its columns to the shared overview schema."""

    make: Report
    rank: str = "rank"
    item_id: str = "NULL"
    grade: str = "NULL"
    name: str = "name"
    price_usd: str = "NULL"
    figure: str = "NULL"
    price_text: str = "NULL"


_OVERVIEW_TYPES = (
    "int",
    "string",
    "string",
    "string",
    MONEY,
    "decimal(16,1)",
    "string",
)
_GRADED_COLUMNS = {"item_id": "tcgplayer_id", "grade": "grade"}
_QUOTE_COLUMNS = {**_GRADED_COLUMNS, "price_usd": "median_usd", "figure": "sales_count"}

PANELS = {
    "budget_screen": Panel(
        prices.budget_screen, rank="NULL", **_QUOTE_COLUMNS, price_text="price_text"
    ),
    "best_seller_board": Panel(
        partial(prices.best_seller_board, with_prices=True),
        price_usd="psa10",
        figure="sales",
    ),
    "most_valuable_cards": Panel(
        prices.most_valuable_cards, item_id="card_id", price_usd="market_usd"
    ),
    "price_movers_board": Panel(
        prices.price_movers_board,
        item_id="card_id",
        price_usd="end_usd",
        figure="change_pct",
    ),
    "demand_interest_ranking": Panel(
        demand.demand_interest_ranking, rank="NULL", name="card_name", figure="interest"
    ),
    "arbitrage_candidates": Panel(prices.arbitrage_candidates, **_QUOTE_COLUMNS),
    "weekly_drops": Panel(
        prices.weekly_drops,
        **_GRADED_COLUMNS,
        price_usd="now_usd",
        figure="change_pct",
        price_text="now_text",
    ),
}
REPORTS = {name: panel.make for name, panel in PANELS.items()}


def dashboard_publish(
    spark: SparkSession,
    location: Location,
    store: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Refresh the store and publish the seven market reports; return all published rows."""
    landing = open_tables(spark, location)
    reports_path = reports or scratch_path(spark, "reports")
    target = open_store(landing, store)
    raise_if_incomplete(Refresh(landing, target).run())
    raise_if_incomplete(publish(target, reports_path, REPORTS))
    edition = Edition(spark, reports_path)
    return reduce(
        DataFrame.union,
        (_to_dashboard_rows(name, edition.read(name)) for name in PANELS),
    )


def _to_dashboard_rows(report_name: str, report_df: DataFrame) -> DataFrame:
    column_specs = zip(PANELS[report_name][1:], _OVERVIEW_TYPES, Panel._fields[1:])
    select_exprs = (
        f"cast({source} AS {type_}) AS {column}"
        for source, type_, column in column_specs
    )
    return report_df.selectExpr(f"'{report_name}' AS report", *select_exprs)
