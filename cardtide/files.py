"""File listing and marker file helpers for any Hadoop-compatible file system. None delete files."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def get_scan_size_bytes(rows: DataFrame) -> int:
    """Return the size of a scan's input files from plan statistics, without listing them again."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def literal(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the paths under ``folder`` that match ``pattern``, as lists of relative segments."""
    return [segments for segments, _ in sizes(spark, folder, pattern)]


def sizes(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[list[str], int]]:
    """Return each :func:`glob` match with its size in bytes."""
    file_system, hadoop_path = resolve(spark, f"{literal(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = file_system.globStatus(hadoop_path) or []
    return [
        (match.getPath().toString().split("/")[-depth:], match.getLen())
        for match in matches
    ]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file already exists."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file. Fails if the file already exists."""
    file_system, hadoop_path = resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = resolve(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value, default=str).encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
