"""Read tables with their declared schemas and find the capture dates that reports are based on."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide import files
from cardtide.functions.dates import start_of
from cardtide.tables import Table

# Read and write options per format. The CSV options distinguish nulls from empty strings.
FILE_FORMATS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# By default, text formats truncate timestamps to milliseconds.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_EPOCH = date(1970, 1, 1)

# Columns that record when a row became available, in order of precedence.
_TIME_COLUMNS = ("captured_on", "fetched_at", "trend_date")


def write_files(
    df: DataFrame, path: str, file_format: str, mode: str = "error"
) -> None:
    """Write a DataFrame in one of the :data:`FILE_FORMATS` so that it round-trips losslessly."""
    writer = df.write.options(
        timestampFormat=_TIMESTAMP_FORMAT, **FILE_FORMATS[file_format]
    )
    writer.save(path, file_format, mode)


class Tables(ABC):
    """Base class for table sources."""

    spark: SparkSession

    @abstractmethod
    def has(self, table: Table) -> bool:
        """Return whether the table exists in this source."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full table with its declared columns."""

    def lookup(self, table: Table, keys: Sequence[str | int]) -> DataFrame:
        """Return rows whose bucket column matches a small set of keys, such as card IDs."""
        return self.read(table).where(F.col(table.bucket_column).isin(list(keys)))

    def since(self, table: Table, start_date: date) -> DataFrame:
        """Return the rows of a snapshot table captured on or after ``start_date``."""
        return self.read(table).where(F.col("captured_on") >= start_date)

    def today(self, table: Table) -> date:
        """Return the latest capture date of a snapshot table.

        Reports never use the system clock, so results are deterministic for the same data. As a
        literal, the date enables partition and row group pruning before the report's scan starts.
        """
        return last_day(self.read(table), "captured_on")

    def recent(self, table: Table, days: int = 0) -> DataFrame:
        """Return rows from the latest capture date and the preceding ``days`` days."""
        return self.since(table, self.today(table) - timedelta(days=days))


def first_day(df: DataFrame, column: str) -> date:
    """Return the minimum date in a column, or the epoch if empty (no date would match anyway)."""
    return df.agg(F.min(column)).first()[0] or _EPOCH


def last_day(df: DataFrame, column: str) -> date:
    """Return the maximum date in a column, or the epoch if empty."""
    return df.agg(F.max(column)).first()[0] or _EPOCH


class Folder(Tables):
    """Tables stored as files or directories named ``<table>.<format>``, as in a landing zone."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def has(self, table: Table) -> bool:
        return self._format(table) is not None

    def read(self, table: Table) -> DataFrame:
        path, file_format = self.find(table)
        df = self.spark.read.load(
            path, file_format, table.schema, **FILE_FORMATS[file_format]
        )
        return df.selectExpr(*table.columns)

    def read_files(self, table: Table, paths: Sequence[str]) -> DataFrame:
        """Read only the given files of a table."""
        root, file_format = self.find(table)
        reader = self.spark.read.options(**FILE_FORMATS[file_format])
        if files.is_folder(self.spark, root):
            reader = reader.option("basePath", root)
        df = reader.load(list(map(files.literal, paths)), file_format, table.schema)
        return df.selectExpr(*table.columns)

    def read_modified(self, table: Table, since_millis: int) -> DataFrame:
        """Read the table's files that were modified at or after ``since_millis``."""
        path, file_format = self.find(table)
        df = self.spark.read.load(
            path, file_format, table.schema, **FILE_FORMATS[file_format]
        )
        is_recent = (
            f"_metadata.file_modification_time >= timestamp_millis({since_millis})"
        )
        return df.where(is_recent).selectExpr(*table.columns)

    def today(self, table: Table) -> date:
        """Return the latest capture date, scanning only the newest date partitions if present."""
        partition_dirs = files.glob(self.spark, self.find(table)[0], "captured_on=*")
        for (name,) in sorted(partition_dirs, reverse=True):
            capture_date = date.fromisoformat(name.partition("=")[2])
            if not self.since(table, capture_date).isEmpty():
                return capture_date
        return super().today(table)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's directory as a stream that picks up new files as they arrive."""
        path, file_format = self.find(table)
        reader = self.spark.readStream.options(**FILE_FORMATS[file_format])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(path, file_format, table.schema)

    def append(self, table: Table, df: DataFrame, file_format: str = "parquet") -> None:
        """Append rows to a table as new files."""
        path = self._path(table, file_format)
        write_files(df.select(*table.columns), path, file_format, "append")

    def find(self, table: Table) -> tuple[str, str]:
        """Return the table's path and file format."""
        file_format = self._format(table)
        if file_format is None:
            raise FileNotFoundError(f"no table {table.name} in {self.path}")
        return self._path(table, file_format), file_format

    def _path(self, table: Table, file_format: str) -> str:
        return f"{self.path}/{table.name}.{file_format}"

    def _format(self, table: Table) -> str | None:
        formats = (
            fmt
            for fmt in FILE_FORMATS
            if files.exists(self.spark, self._path(table, fmt))
        )
        return next(formats, None)


class AsOf(Tables):
    """A point-in-time view of another source that excludes rows dated after ``last``."""

    def __init__(self, tables: Tables, last: date):
        self.spark = tables.spark
        self.tables = tables
        self.last = last

    def has(self, table: Table) -> bool:
        return self.tables.has(table)

    def read(self, table: Table) -> DataFrame:
        df = self.tables.read(table)
        time_col = next((name for name in _TIME_COLUMNS if name in table.columns), None)
        to_bound = start_of if table.columns.get(time_col) == "timestamp" else F.lit
        return (
            df.where(F.col(time_col) < to_bound(self.last + timedelta(1)))
            if time_col
            else df
        )
