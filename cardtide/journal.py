"""An append-only log of small JSON entries.

Entries are numbered consecutively from 1, so the latest can be found without a directory listing.
"""

from __future__ import annotations

from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from cardtide import files


class Journal:
    """A log stored in a single folder. Entries are never modified or deleted."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def last_number(self) -> int:
        """Find the latest entry number by exponential search (about 40 checks for 1M entries)."""

        def is_missing(entry_number: int) -> bool:
            return not files.exists(self.spark, self._path(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def read(self, entry_number: int) -> Any:
        """Read an entry, or return None if ``entry_number`` is 0."""
        return (
            files.read_json(self.spark, self._path(entry_number))
            if entry_number
            else None
        )

    def add(self, value: Any, after: int) -> None:
        """Write entry ``after + 1``. Raises ``FileExistsError`` if it already exists."""
        files.write_json(self.spark, self._path(after + 1), value)

    def _path(self, entry_number: int) -> str:
        return f"{self.folder}/{entry_number}.json"
