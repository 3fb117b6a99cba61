"""Percentages, purchase ranges and prices in USD, MXN and JPY."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardtide.functions import ColumnOrName, as_column
from cardtide.tables import MONEY

# Target purchase range for reselling a graded card, as a fraction of its market price.
BUY_LOW_RATIO = Decimal("0.85")
BUY_HIGH_RATIO = Decimal("0.90")


@dataclass(frozen=True)
class ExchangeRates:
    """MXN and JPY per USD. The defaults apply until a rate has been ingested."""

    mxn: float = 18.5
    jpy: float = 150.0


def percent_change(old: ColumnOrName, new: ColumnOrName, places: int = 1) -> Column:
    """Return the percent change between two amounts, or null if ``old`` is zero.

    Rounds half away from zero using decimal arithmetic: with doubles, 20.00 to 20.09 would give 0.4
    instead of 0.5. The quotient keeps 15 decimal places, more than enough to distinguish any ratio
    of cent amounts from a rounding tie.
    """
    old, new = as_column(old), as_column(new)
    return F.round(F.try_divide((new - old) * 100, old), places).cast(
        f"decimal({15 + places},{places})"
    )


def format_percent(percent: ColumnOrName) -> Column:
    """Format a decimal percentage for reports, e.g. ``-12.0%``."""
    return F.concat(as_column(percent).cast("string"), F.lit("%"))


def scale_price(price: ColumnOrName, ratio: Decimal) -> Column:
    """Multiply a price by an exact decimal ratio, rounding half up to cents."""
    return F.round(as_column(price) * F.lit(ratio), 2).cast(MONEY)


def convert_to_whole_units(usd: ColumnOrName, rate: float) -> Column:
    """Convert a USD price to whole units of another currency, rounding half to even."""
    return F.rint(_convert_currency(usd, rate)).try_cast("bigint")


def price_text(usd: ColumnOrName, rates: ExchangeRates) -> Column:
    """A price as shown in reports, ``US$1,234.50 · MX$22,838 · ¥185,175``, or ``-`` if null."""
    formatted = F.concat(
        F.lit("US$"),
        F.format_number(usd, 2),
        F.lit(" · MX$"),
        F.format_number(_convert_currency(usd, rates.mxn), 0),
        F.lit(" · ¥"),
        F.format_number(_convert_currency(usd, rates.jpy), 0),
    )
    return F.coalesce(formatted, F.lit("-"))


def _convert_currency(usd: ColumnOrName, rate: float) -> Column:
    return as_column(usd).cast("double") * rate
