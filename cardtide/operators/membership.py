"""Membership filters that select candidate rows of a wide table by id without shuffling it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_BITMAP = 2**15

# Caps the total size of the bitmaps at 128 MB, regardless of the number of ids.
FILTER_BITS = 2**30

# Maximum number of values to push down in an IN filter.
MAX_PUSHDOWN_VALUES = 200


def prefilter_by_values(df: DataFrame, column: str, lookup: DataFrame) -> DataFrame:
    """Apply an IN filter ahead of a join on ``column``, if ``lookup`` has few distinct values.

    Unlike the join, the filter is pushed down to the scan, which skips files, row groups and pages.
    """
    values = [
        value
        for (value,) in lookup.select(column).distinct().take(MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df.where(F.col(column).isin(values))
        if len(values) <= MAX_PUSHDOWN_VALUES
        else df
    )


def split_by_ids(
    df: DataFrame, ids: DataFrame, key: str, num_bits: int = FILTER_BITS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose integer ``key`` may be in ``ids`` and rows where it cannot be.

    Each id sets bit ``id % num_bits`` of a broadcast bitmap. There are no false negatives, and
    false positives occur only for ids a multiple of ``num_bits`` apart. Null keys never match.
    """
    bitmap_index = F.expr(f"pmod({key}, {num_bits}) div {_BITS_PER_BITMAP}")
    bit_position = f"int(pmod({key}, {num_bits}) % {_BITS_PER_BITMAP})"
    bitmaps = ids.groupBy(bitmap_index.alias("id_block")).agg(
        F.expr(f"bitmap_construct_agg({bit_position}) AS id_bitmap")
    )
    byte_sql = f"int(conv(hex(substring(id_bitmap, shiftright({bit_position}, 3) + 1, 1)), 16, 10))"
    is_set = F.expr(f"getbit({byte_sql}, {bit_position} % 8) <=> 1")
    joined = df.withColumn("id_block", bitmap_index).join(
        F.broadcast(bitmaps), "id_block", "left"
    )
    return joined.where(is_set).select(*df.columns), joined.where(~is_set).select(
        *df.columns
    )
