"""Text output for resale candidates: a digest for an adviser and rule-based buying advice.

Both take a ranked shortlist as input, which bounds the size of their windows and collected lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.analytics.history import filter_priced_rows
from cardtide.functions import ColumnOrName, as_column
from cardtide.functions.grades import RESALE_GRADES
from cardtide.functions.money import BUY_HIGH_RATIO, percent_change
from cardtide.functions.text import card_label, null_to_empty
from cardtide.operators.series import first_and_last_values

# Placeholders: card and set, grade, price in whole dollars, and sales count.
DIGEST_LINE_TEMPLATE = (
    "- %s | GRADO: %s | precio mercado (mediana venta eBay): $%s | ventas: %s"
)

# Below this many recent sales, a card may be slow to resell regardless of the market median.
LOW_SALES_THRESHOLD = 5

_OPPORTUNITY_TEMPLATE = (
    "%s: market %s USD, buy at %s to %s USD. With %s recent sales and a margin of %s USD or more "
    "a copy, it ranks %s by the margin on offer."
)
_FAST_SELLER_TEMPLATE = "%s turns over quickly, with %s recent sales: safe to stock."
_SLOW_SELLER_TEMPLATE = (
    "%s is one of the slower sellers, with %s recent sales: buy single copies."
)
_FALLING_PRICE_TEMPLATE = (
    "%s moved %s%% this week, which uses up the margin: wait until the price settles."
)
_TIP_TEMPLATE = (
    "One copy of each of the %s opportunities costs at most %s USD and resells for about %s USD "
    "before fees. Walk away from anything above its range. These are suggestions, not guarantees."
)
_NO_TIP_MESSAGE = (
    "Nothing in this budget is worth buying today. Try a wider price range."
)


def digest(candidates: DataFrame) -> DataFrame:
    """Return one row with the ``candidates`` count and a ``digest`` of one line each, in rank order."""
    line = _format_template(
        DIGEST_LINE_TEMPLATE,
        _card_label_column(),
        "grade_label",
        F.bround("median_usd"),
        "sales_count",
    )
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))
    return candidates.agg(
        F.expr("int(count(*)) AS candidates"),
        F.array_join(lines["line"], "\n").alias("digest"),
    )


def compute_slow_sales_threshold(prices: DataFrame) -> float:
    """Return the median sales count of one day's resale-grade quotes, floored at ``LOW_SALES_THRESHOLD``.

    Spark's median buffers only distinct values, and sales counts have low cardinality.
    """
    resale_prices = filter_priced_rows(prices, grades=RESALE_GRADES)
    return max(
        resale_prices.agg(F.median("sales_count")).first()[0] or 0, LOW_SALES_THRESHOLD
    )


def build_buying_advice(
    candidates: DataFrame,
    week_prices: DataFrame,
    max_picks: int,
    slow_sales_threshold: float,
) -> DataFrame:
    """Build buying advice from the candidates and ``week_prices``, as lines in three sections.

    ``opportunity`` lists the top ``max_picks`` candidates by potential margin (unit margin times
    recent sales), excluding those whose price fell this week by at least the margin.
    ``turnover`` rates how safe each candidate is to stock; a candidate is slow if its sales are
    below ``slow_sales_threshold``. ``tip`` summarizes the opportunities.
    """
    margin_window = Window.orderBy(
        "falling", F.expr("margin_usd * sales_count").desc(), "rank"
    )
    candidate_prices = filter_priced_rows(week_prices).join(
        candidates, list(GRADE_SERIES), "left_semi"
    )
    rated_candidates = (
        candidates.join(
            first_and_last_values(candidate_prices, GRADE_SERIES, "median_usd"),
            list(GRADE_SERIES),
        )
        .withColumn("change_pct", percent_change("first_value", "last_value"))
        .withColumns(
            {
                "card": F.concat_ws(", ", _card_label_column(), "grade_label"),
                "margin_usd": F.expr("median_usd - buy_high_usd"),
                "falling": F.expr(
                    f"coalesce(change_pct <= {100 * (BUY_HIGH_RATIO - 1)}, false)"
                ),
                "slow": F.col("sales_count") < slow_sales_threshold,
            }
        )
        .withColumn("place", F.row_number().over(margin_window))
    )
    top_picks = rated_candidates.where(
        ~F.col("falling") & (F.col("place") <= max_picks)
    )

    price_cols = ("median_usd", "buy_low_usd", "buy_high_usd")
    opportunity = _format_template(
        _OPPORTUNITY_TEMPLATE, "card", *price_cols, "sales_count", "margin_usd", "place"
    )
    turnover = (
        F.when(
            F.col("falling"),
            _format_template(_FALLING_PRICE_TEMPLATE, "card", "change_pct"),
        )
        .when(
            F.col("slow"),
            _format_template(_SLOW_SELLER_TEMPLATE, "card", "sales_count"),
        )
        .otherwise(_format_template(_FAST_SELLER_TEMPLATE, "card", "sales_count"))
    )
    tip = F.when(
        F.count("*") > 0,
        _format_template(
            _TIP_TEMPLATE, F.count("*"), F.sum("buy_high_usd"), F.sum("median_usd")
        ),
    ).otherwise(_NO_TIP_MESSAGE)

    def build_section_columns(number: int, name: str, text: Column) -> list[Column]:
        return [
            F.lit(number).alias("part"),
            F.lit(name).alias("section"),
            text.alias("advice"),
        ]

    lines = (
        top_picks.select(
            *build_section_columns(1, "opportunity", opportunity),
            *GRADE_SERIES,
            "place",
        )
        .union(
            rated_candidates.select(
                *build_section_columns(2, "turnover", turnover), *GRADE_SERIES, "rank"
            )
        )
        .unionByName(
            top_picks.agg(*build_section_columns(3, "tip", tip)),
            allowMissingColumns=True,
        )
    )
    line_no = F.row_number().over(Window.orderBy("part", "place"))
    return lines.select(line_no.alias("line_no"), "section", *GRADE_SERIES, "advice")


def _card_label_column() -> Column:
    return card_label(null_to_empty("name"), "set_name")


def _format_template(template: str, *values: ColumnOrName) -> Column:
    return F.format_string(
        template, *(as_column(value).cast("string") for value in values)
    )
