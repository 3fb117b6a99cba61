"""Row counts and control totals for stored tables, maintained incrementally from write metrics.

A table is scanned once. After that, its totals are derived from commit metadata without reading
any rows.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from cardtide.journal import Journal
from cardtide.operators.merge import MergeEffect, sum_hundredths_sql
from cardtide.sources import Store
from cardtide.tables import Table


class ControlTotals(NamedTuple):
    """A table's row count, and its control column's non-null count and sum in hundredths."""

    rows: int
    values: int
    hundredths: int

    def after(self, effect: MergeEffect) -> ControlTotals:
        pairs = zip(self, (effect.added, effect.values, effect.hundredths))
        return ControlTotals(*map(sum, pairs))


def totals(store: Store, table: Table, version: int) -> ControlTotals:
    """Return the totals at ``version``, rolled forward from the nearest checkpoint if possible."""
    journal = Journal(store.spark, f"{store.path}/totals/{table.name}")
    entry_number = journal.last_number()
    entries = map(journal.read, range(entry_number, 0, -1))
    base_version, base_totals = next(
        (entry for entry in entries if entry[0] <= version), (None, None)
    )
    effects = (
        [None]
        if base_version is None
        else _read_merge_effects(store, table, base_version, version)
    )
    if None in effects:
        control_col = table.control or "NULL"
        agg_exprs = "count(*)", f"count({control_col})", sum_hundredths_sql(control_col)
        result = ControlTotals(
            *store.read(table, version).selectExpr(*agg_exprs).first()
        )
    else:
        result = ControlTotals(*base_totals)
        for effect in effects:
            result = result.after(effect)
    if effects:
        journal.add([version, result], after=entry_number)
    return result


def account(store: Store, table: Table, start_version: int) -> dict[str, object]:
    """Return row counts at ``start_version`` and now, rows changed, and the control total."""
    version = store.version(table)
    before = totals(store, table, start_version)
    after = totals(store, table, version)
    return {
        "table_name": table.name,
        "rows_before": before.rows,
        "rows_after": after.rows,
        "rows_changed": _count_changed_rows(store, table, start_version, version),
        "value_total": Decimal(after.hundredths).scaleb(-2) if after.values else None,
    }


def _read_merge_effects(
    store: Store, table: Table, start_version: int, end_version: int
) -> list[MergeEffect | None]:
    return [
        store.commit(table, version).effect
        for version in range(start_version + 1, end_version + 1)
    ]


def _count_changed_rows(
    store: Store, table: Table, start_version: int, end_version: int
) -> int:
    """Count changed rows. After multiple writes, diff the rows, as one write may revert another."""
    effects = [
        effect
        for effect in _read_merge_effects(store, table, start_version, end_version)
        if effect != MergeEffect()
    ]
    if len(effects) <= 1 and None not in effects:
        return sum(effect.changed for effect in effects)
    content_sql = f"struct({', '.join(table.content)})"
    new_rows = store.changed_since(table, start_version).selectExpr(
        *table.key, f"{content_sql} AS new"
    )
    old_rows = store.read(
        table, start_version, store.rewritten_since(table, start_version)
    )
    joined = new_rows.join(
        old_rows.selectExpr(*table.key, f"{content_sql} AS old"), list(table.key)
    )
    return joined.where("old IS DISTINCT FROM new").count()
