"""The keyed merge used by every load: an upsert whose result does not depend on batching.

Every write carries a global ordering key, and every stored row records the ordering keys of its
first and last write. A merge is then a single aggregation that keeps the first and last write per
key. Replayed, split or late-arriving batches produce the same table, and a hot key with millions of
writes is partially aggregated across many tasks before the shuffle.

The same aggregation sees each row's old and new values, so the merge also reports what changed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.operators.skew import repartition_by_group_number
from cardtide.tables import Table

WRITE_ORDER = "write_order"
CHANGED_IN = "changed_in"

_ORDER_PARTS = {"at": "bigint", "seq": "bigint", "entry": "int"}
_FIRST_WRITE = {f"first_write_{part}": part for part in _ORDER_PARTS}
_LAST_WRITE = {f"last_write_{part}": part for part in _ORDER_PARTS}


class MergeEffect(NamedTuple):
    """Counts of inserted and updated rows, and the deltas of the control column's count and sum."""

    added: int = 0
    changed: int = 0
    values: int = 0
    hundredths: int = 0


def write_order(at: str, seq: str = "0", entry: str = "0") -> Column:
    """Build the write order column from up to three SQL integers, most significant first."""
    order_sql = (
        f"struct(bigint({at}) AS at, bigint({seq}) AS seq, int({entry}) AS entry)"
    )
    return F.expr(f"{order_sql} AS {WRITE_ORDER}")


def fetch_order(entry: str = "0") -> Column:
    """Build the write order of ingested rows: fetch time, ingest sequence, position in document."""
    return write_order("unix_micros(fetched_at)", "ingest_seq", entry)


def tracked_columns(table: Table) -> dict[str, str]:
    """Return the table's schema plus the write order and last-changed version columns."""
    tracking_types = {
        name: _ORDER_PARTS[part] for name, part in _write_order_columns(table).items()
    }
    return {**table.columns, **tracking_types, CHANGED_IN: "bigint"}


def merged_columns(table: Table) -> dict[str, str]:
    """Return the output schema of :func:`merge`."""
    fields = ", ".join(f"{name}: {table.columns[name]}" for name in table.content)
    return {**tracked_columns(table), "before": f"struct<{fields}>"}


def with_default_tracking(df: DataFrame, table: Table, version: int = 0) -> DataFrame:
    """Add tracking columns to untracked rows, with a null write order that precedes every write."""
    column_types = tracked_columns(table)
    null_order_exprs = (
        f"cast(NULL AS {column_types[name]}) AS {name}"
        for name in _write_order_columns(table)
    )
    return df.selectExpr(
        *table.columns, *null_order_exprs, f"bigint({version}) AS {CHANGED_IN}"
    )


def merge(
    stored: DataFrame,
    writes: DataFrame,
    table: Table,
    version: int = 1,
    repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``writes`` (the table's columns and their write order) into tracked ``stored`` rows.

    Nulls overwrite like any other value, and nothing is deleted. A redelivered write replaces the
    earlier copy, so a stream can correct a write once more of its context has arrived. Inserted and
    updated rows are marked with ``version``, and updated rows keep their previous values in
    ``before``.

    ``repartition`` may shuffle all rows first, by columns derived from the key. If ``group_keys``
    lists those columns and the key, the merge retains them and needs no additional shuffle.
    """
    group_keys = group_keys or table.key
    order_exprs = (
        f"{WRITE_ORDER}.{part} AS {name}"
        for name, part in _write_order_columns(table).items()
    )
    incoming = writes.selectExpr(*table.columns, *order_exprs, "true AS incoming")
    df = stored.selectExpr(*tracked_columns(table), "false AS incoming")
    df = repartition(df.unionByName(incoming, allowMissingColumns=True))

    # max over a flat struct, order fields first, is three times as fast as max_by on nested ones.
    write_aggs = {
        "last": f"max({_struct_sql(*_LAST_WRITE, 'incoming', *table.keep_last)})"
    }
    if table.keep_first:
        precedence = ["incoming"] if table.first_is_final else []
        precedence += [*_FIRST_WRITE, "NOT incoming"]
        write_aggs["first"] = f"min({_struct_sql(*precedence, *table.keep_first)})"
    content_sql = _struct_sql(*table.content)
    stored_aggs = {
        "before": f"max({content_sql}) FILTER (WHERE NOT incoming)",
        "since": f"max({CHANGED_IN})",
    }
    return (
        df.groupBy(*group_keys)
        .agg(
            *(
                F.expr(f"{sql} AS {name}")
                for name, sql in (write_aggs | stored_aggs).items()
            )
        )
        .selectExpr(*group_keys, *(f"{name}.*" for name in write_aggs), *stored_aggs)
        .selectExpr(
            *table.columns,
            *_write_order_columns(table),
            f"if(before <=> {content_sql}, since, {version}) AS {CHANGED_IN}",
            f"if(before <=> {content_sql}, NULL, before) AS before",
            *(name for name in group_keys if name not in table.columns),
        )
    )


def compact_writes(
    writes: DataFrame, table: Table, row_count: int, num_salts: int
) -> DataFrame:
    """Reduce about ``row_count`` writes to a subset that produces the same merge result.

    Each key's writes are salted into ``num_salts`` buckets, which keep their first and last write.
    """
    fields = (WRITE_ORDER, *table.keep_first, *table.keep_last)
    write_aggs = {
        "last": f"max({_struct_sql(WRITE_ORDER, *table.keep_last, *table.keep_first)})"
    }
    if table.keep_first:
        write_aggs["first"] = f"min({_struct_sql(*fields)})"
    first_last_sql = ", ".join(
        _struct_sql(*(f"{alias}.{name}" for name in fields)) for alias in write_aggs
    )
    salted_key = F.pmod(F.hash(*table.key), 2**30) + F.pmod(F.hash(*fields), num_salts)
    return (
        repartition_by_group_number(
            writes.withColumn("write_share", salted_key), row_count, "write_share"
        )
        .groupBy(*table.key, "write_share")
        .agg(*(F.expr(f"{sql} AS {name}") for name, sql in write_aggs.items()))
        .selectExpr(*table.key, f"inline(array_distinct(array({first_last_sql})))")
    )


def effect_metrics(table: Table, version: int) -> list[Column]:
    """Return the aggregates over merged rows that populate a :class:`MergeEffect`."""
    is_changed = f"{CHANGED_IN} = {version}"
    old_value = "NULL"
    new_value = "NULL"
    if table.control:
        old_value = f"before.{table.control}"
        new_value = f"if({is_changed}, {table.control}, NULL)"
    metrics = (
        f"count_if({is_changed} AND before IS NULL)",
        "count(before)",
        f"count({new_value}) - count({old_value})",
        f"{sum_hundredths_sql(new_value)} - {sum_hundredths_sql(old_value)}",
    )
    return [F.expr(sql).alias(name) for sql, name in zip(metrics, MergeEffect._fields)]


def sum_hundredths_sql(value: str) -> str:
    """Return SQL for the exact sum of prices or integers, as an integer number of hundredths."""
    return f"coalesce(bigint(sum({value}) * 100), 0)"


def split_affected_rows(
    stored: DataFrame, incoming: DataFrame, join_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``stored`` into rows that match ``incoming`` on ``join_key`` and rows that do not.

    The incoming keys are broadcast to avoid a shuffle, so the caller must ensure they are few.
    """
    incoming_keys = F.broadcast(incoming.select(join_key.alias("mark")))
    is_affected = join_key == F.col("mark")
    return stored.join(incoming_keys, is_affected, "semi"), stored.join(
        incoming_keys, is_affected, "anti"
    )


def _struct_sql(*fields: str) -> str:
    return f"struct({', '.join(fields)})"


def _write_order_columns(table: Table) -> dict[str, str]:
    return _FIRST_WRITE | _LAST_WRITE if table.keep_first else _LAST_WRITE
