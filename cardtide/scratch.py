"""Materialize intermediate tables in a scratch directory shared by all executors.

A materialized table is computed once however many plans read it, survives executor loss, truncates
lineage, allows column pruning, and gives the optimizer accurate sizes for broadcast decisions.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardtide import files

# Spark local properties are inherited by the threads that ``run_concurrently`` starts.
_WORKSPACE_KEY = "cardtide.workspace"


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session falls back to a temporary folder: on a cluster, files on one machine
    would be invisible to the others and lost with it.
    """
    context = spark.sparkContext
    root = context.getLocalProperty(_WORKSPACE_KEY)
    root = (
        root
        or spark.conf.get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cardtide-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The files are kept for lazy readers."""
    return _write_and_read(
        rows, scratch_path(rows.sparkSession, purpose), rows.sparkSession
    )


@contextmanager
def staged(
    rows: DataFrame, spark: SparkSession | None = None, by: str | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary table that is deleted when the block exits.

    Streaming jobs pass their own ``spark``, because micro-batch sessions have adaptive query
    execution disabled. Set ``by`` to a partition column if the table will be read in subsets.
    """
    spark = spark or rows.sparkSession
    with _temp_folder(spark, "staged") as temp_dir:
        yield _write_and_read(rows, temp_dir, spark, by)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables created in the block to a temporary directory, deleted on exit.

    The block must write its result to a path obtained before entering the workspace.
    """
    previous_workspace = spark.sparkContext.getLocalProperty(_WORKSPACE_KEY)
    with _temp_folder(spark, "workspace") as temp_dir:
        spark.sparkContext.setLocalProperty(_WORKSPACE_KEY, temp_dir)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_WORKSPACE_KEY, previous_workspace)


@contextmanager
def _temp_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    temp_dir = scratch_path(spark, purpose)
    try:
        yield temp_dir
    finally:
        file_system, resolved_path = files.resolve(spark, temp_dir)
        file_system.delete(resolved_path, True)


def _write_and_read(
    rows: DataFrame, path: str, spark: SparkSession, by: str | None = None
) -> DataFrame:
    rows.write.parquet(path, partitionBy=by)
    return spark.read.schema(rows.schema).parquet(path)
