"""Utilities for running NumPy code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are about 20x the size of the input text; this size keeps them in CPU cache.
CHUNK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length lists in a flat array: list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def split(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 since Spark has no unsigned."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def to_utf8_bytes(text: Column | str = "text") -> Column:
    """Cast text to binary, with null as empty. Binary reaches Python even if not valid UTF-8."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_chunks(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into about :data:`CHUNK_BYTES` of a binary column each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts.tolist(), batch.num_rows]):
            yield batch.slice(start, end - start)


def iter_rows(batches: Batches, chunk_size: int = 64) -> Iterator[dict]:
    """Yield rows as dictionaries, materializing only ``chunk_size`` at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after making this package importable on local workers."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Let the Python workers of a local session import the library from a source checkout.

    On a cluster, install it on the executors or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    source_root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and source_root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, source_root])
