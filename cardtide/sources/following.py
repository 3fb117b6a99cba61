"""Incrementally maintain a derived table by processing only its source table's changed rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cardtide.journal import Journal
from cardtide.operators.merge import write_order
from cardtide.sources.folder import Tables
from cardtide.sources.store import Store
from cardtide.tables import Table


def consume_changes(
    store: Store,
    source: Table,
    derived: Table,
    apply_changes: Callable[[DataFrame], object],
) -> None:
    """Call ``apply_changes`` with the ``source`` rows any job added or updated since the last call.

    The first call passes the whole table. Delivery is at-least-once: rows from an interrupted
    call are delivered again.
    """
    progress = _open_progress_journal(store, derived)
    last_entry = progress.last_number()
    version = store.version(source)
    offset = progress.read(last_entry)
    if offset != version:
        apply_changes(
            store.read(source)
            if offset is None
            else store.changed_since(source, offset)
        )
        progress.add(version, after=last_entry)


def is_up_to_date(tables: Tables, source: Table, derived: Table) -> bool:
    """Return whether ``tables`` is a store in which ``derived`` is up to date with ``source``."""
    if not isinstance(tables, Store):
        return False
    progress = _open_progress_journal(tables, derived)
    return progress.read(progress.last_number()) == tables.version(source)


def upsert_derived(
    store: Store,
    table: Table,
    df: DataFrame,
    scope_df: DataFrame | None = None,
    hot_keys: bool = True,
) -> None:
    """Upsert rows into a derived table, treating them as newer than all existing rows."""
    updates_df = df.select("*", write_order(str(store.version(table))))
    store.upsert(table, updates_df, scope_df, hot_keys=hot_keys)


def _open_progress_journal(store: Store, derived: Table) -> Journal:
    return Journal(store.spark, f"{store.path}/{derived.name}/_followed")
