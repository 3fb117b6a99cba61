"""Operators for time series of daily captures.

A series has at most one row per day, so the number of days bounds every window in this module,
regardless of how many series there are or how many of them belong to one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Range frames are in days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("captured_on"))


def first_and_last_values(
    rows: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``first_day``, ``last_day``, ``first_value`` and ``last_value`` for each series.

    Uses one aggregation instead of two self-joins. A null value on either day is preserved.
    """
    return rows.groupBy(*keys).agg(
        F.min("captured_on").alias("first_day"),
        F.max("captured_on").alias("last_day"),
        F.min_by(value_col, "captured_on").alias("first_value"),
        F.max_by(value_col, "captured_on").alias("last_value"),
    )


def count_distinct_days(
    rows: DataFrame, keys: Sequence[str], day: str, **conditions: str
) -> DataFrame:
    """Count, per key, the distinct days on which a row met each named SQL condition.

    Days are recorded in 64-day bitmasks, so a task emits one row per key for every two months,
    whereas a distinct count would shuffle one per day.
    """
    day_bit = f"shiftleft(1L, unix_date({day}) & 63)"
    bitmask_aggs = (
        f"bit_or(if({sql}, {day_bit}, 0)) AS {name}" for name, sql in conditions.items()
    )
    return (
        rows.groupBy(*keys, F.shiftright(F.unix_date(day), 6))
        .agg(*map(F.expr, bitmask_aggs))
        .groupBy(*keys)
        .agg(*(F.sum(F.bit_count(name)).cast("int").alias(name) for name in conditions))
    )


def with_previous(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add ``previous_on`` and ``previous``: the date and value of the series' preceding row."""
    window = series_window(*keys)
    return rows.withColumns(
        {
            "previous_on": F.lag("captured_on").over(window),
            "previous": F.lag(value_col).over(window),
        }
    )


def compare_captures(
    rows: DataFrame,
    group_col: str,
    keys: Sequence[str],
    value_col: str,
    **measures: str,
) -> DataFrame:
    """Compare each capture date of a group of series with the group's previous capture date.

    ``measures`` are SQL aggregates over ``value_col`` and ``previous``. They cover only series with
    a row on both dates, and are null if there are none. Series are pre-aggregated per date pair, so
    the size of a group's window depends on the number of dates, not on its row count.
    """
    date_pairs = (
        with_previous(rows, keys, value_col)
        .groupBy(group_col, "captured_on", F.col("previous_on").alias("paired_on"))
        .agg(*(F.expr(sql).alias(name) for name, sql in measures.items()))
    )
    prior_days_window = series_window(group_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    consecutive_aggs = (
        f"max({name}) FILTER (WHERE paired_on = previous_on) AS {name}"
        for name in measures
    )
    return (
        date_pairs.withColumn(
            "previous_on", F.max("captured_on").over(prior_days_window)
        )
        .groupBy(group_col, "captured_on", "previous_on")
        .agg(*map(F.expr, consecutive_aggs))
    )
