"""Incrementally load new data from a landing directory without splitting a run across loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions.dates import start_of
from cardtide.operators.membership import prefilter_by_values
from cardtide.operators.skew import broadcast_if_small
from cardtide.scratch import materialize
from cardtide.sources.folder import Folder, Tables
from cardtide.tables import LANDED_TABLES, Table

_FILE_LIST_SCHEMA = "table string, path string, length bigint, modified bigint"
_FILES_BY_NAME = 10_000


class RunScopedSource(Tables):
    """A view of a landing zone filtered to new rows and all other rows from the same runs.

    Interpreting a page or a mover's detail requires the rest of its run, which may have landed in
    an earlier file or before midnight. For tables without ``run_id``, only the new rows are read.
    """

    def __init__(self, landing: Tables, new_rows_by_table: Mapping[Table, DataFrame]):
        self.spark = landing.spark
        self.landing = landing
        self.news = new_rows_by_table

    @classmethod
    def fetched_since(cls, landing: Tables, start_date: date) -> RunScopedSource:
        """Create a source scoped to runs that fetched data on or after ``start_date`` (UTC)."""
        is_recent = F.col("fetched_at") >= start_of(start_date)
        tables = filter(landing.has, LANDED_TABLES)
        return cls(
            landing, {table: landing.read(table).where(is_recent) for table in tables}
        )

    def has(self, table: Table) -> bool:
        return self.landing.has(table)

    def read(self, table: Table) -> DataFrame:
        """Read the selected runs, pushing down their IDs or ID range to skip other runs' files."""
        if table not in self.news:
            return self.landing.read(table)
        if "run_id" not in table.columns:
            return self.news[table]
        runs_df = materialize(self.news[table].select("run_id").distinct(), "runs")
        min_run_id, max_run_id = runs_df.agg(F.min("run_id"), F.max("run_id")).first()
        df = self.landing.read(table).where(
            F.col("run_id").between(min_run_id, max_run_id)
        )
        df = prefilter_by_values(df, "run_id", runs_df)
        return df.join(broadcast_if_small(runs_df), "run_id", "semi").select(
            *table.columns
        )


class FileList:
    """A snapshot of a directory's file paths, sizes and modification times, stored as a table."""

    def __init__(self, folder: Folder, path: str):
        self.folder = folder
        self.path = path

    @classmethod
    def take(
        cls, folder: Folder, tables: Iterable[Table], path: str
    ) -> FileList | None:
        """Snapshot the tables' file metadata without opening files. Return None if none exist."""
        reader = folder.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_dfs = [
            reader.load(folder.find(table)[0]).selectExpr(
                f"'{table.name}' AS table",
                "path",
                "length",
                "unix_millis(modificationTime) AS modified",
            )
            for table in filter(folder.has, tables)
        ]
        if not listing_dfs:
            return None
        reduce(DataFrame.union, listing_dfs).write.parquet(path)
        return cls(folder, path)

    def differs(self, table: Table, previous: FileList) -> bool:
        """Return whether any of the table's files were added, modified or removed."""
        new_df = self._of(table)
        old_df = previous._of(table)
        return not new_df.subtract(old_df).union(old_df.subtract(new_df)).isEmpty()

    def new_rows(self, table: Table, previous: FileList) -> DataFrame | None:
        """Read the table's added and modified files, or return None if there are none.

        If there are too many to list by path, read every file at least as recent as the oldest
        of them. This may include files that were already processed.
        """
        changed_files_df = self._of(table).subtract(previous._of(table))
        oldest = changed_files_df.orderBy("modified").take(_FILES_BY_NAME + 1)
        if len(oldest) > _FILES_BY_NAME:
            return self.folder.read_modified(table, oldest[0].modified)
        return (
            self.folder.read_files(table, [row.path for row in oldest])
            if oldest
            else None
        )

    def _of(self, table: Table) -> DataFrame:
        listing_df = self.folder.spark.read.schema(_FILE_LIST_SCHEMA).parquet(self.path)
        return listing_df.where(F.col("table") == table.name)
