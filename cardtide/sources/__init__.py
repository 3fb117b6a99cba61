"""Table sources and sinks: plain file directories and the versioned store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from cardtide.scratch import scratch_path
from cardtide.sources.folder import AsOf, Folder, Tables
from cardtide.sources.store import Store

__all__ = ["Folder", "Location", "Store", "Tables", "open_store", "open_tables"]

Location = str | Tables


def open_tables(
    spark: SparkSession, location: Location, as_of: date | None = None
) -> Tables:
    """Open the tables in a store or plain directory, optionally as of an earlier date."""
    if not isinstance(location, Tables):
        path = str(location)
        location = (
            Store.open(spark, path)
            if Store.exists(spark, path)
            else Folder(spark, path)
        )
    return location if as_of is None else AsOf(location, as_of)


def open_store(seed: Tables, path: str | None = None) -> Store:
    """Open the store at ``path``, or create one from ``seed`` (in scratch space if no path)."""
    spark = seed.spark
    if path is None:
        return Store(spark, scratch_path(spark, "store"), seed)
    if Store.exists(spark, path):
        return Store.open(spark, path)
    if not isinstance(seed, Folder):
        raise ValueError("a lasting store can only start from a folder of tables")
    return Store.open(spark, path, seed.path)
