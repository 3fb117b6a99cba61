"""Publish a set of reports atomically as a numbered edition.

::

    <path>/<report>/edition-7-<id>/part-*.parquet
    <path>/_editions/7.json

An edition's manifest is written after all of its reports and records their directories. Readers
that use the manifest see only complete reports, all built from the same snapshot of the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardtide.journal import Journal
from cardtide.loads.reports import JobReport, reporting_errors
from cardtide.session import run_concurrently
from cardtide.sources import Store, Tables
from cardtide.tables import CORE_TABLES, EXCHANGE_RATES, to_ddl

Report = Callable[[SparkSession, Tables], DataFrame]

_SOURCE_TABLES = (*CORE_TABLES, EXCHANGE_RATES)


def publish(store: Store, path: str, reports: Mapping[str, Report]) -> list[JobReport]:
    """Write a new edition. A failed report is noted in the manifest and does not stop the rest."""
    snapshot = store.pinned(_SOURCE_TABLES)
    journal = Journal(store.spark, f"{path}/_editions")
    last_edition = journal.last_number()
    edition_dir = f"edition-{last_edition + 1}-{uuid.uuid4().hex}"
    schemas = {}

    def write_report(name: str) -> list[JobReport]:
        df = reports[name](store.spark, snapshot)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{path}/{name}/{edition_dir}"
        )
        schemas[name] = to_ddl(dict(df.dtypes))
        return [JobReport(name, True, observation.get, f"{path}/{name}/{edition_dir}")]

    tasks = (
        partial(reporting_errors, name, partial(write_report, name)) for name in reports
    )
    results = [result for (result,) in run_concurrently(store.spark, *tasks)]
    manifest = {
        "folder": edition_dir,
        "versions": {table.name: snapshot.version(table) for table in _SOURCE_TABLES},
        "schemas": schemas,
        "reports": {result.job: asdict(result) for result in results},
    }
    journal.add(manifest, after=last_edition)
    return results


class Edition:
    """A reader pinned to the latest edition at a path, unaffected by later publishes."""

    def __init__(self, spark: SparkSession, path: str):
        journal = Journal(spark, f"{path}/_editions")
        self.spark = spark
        self.path = path
        self.number = journal.last_number()
        if not self.number:
            raise FileNotFoundError(f"nothing has been published in {path}")
        self._entry = journal.read(self.number)

    def read(self, name: str) -> DataFrame:
        """Read a report. Raise if it failed, rather than return stale or partial data."""
        if error := self._entry["reports"][name]["error"]:
            raise RuntimeError(f"{name} failed in edition {self.number}: {error}")
        reader = self.spark.read.schema(self._entry["schemas"][name])
        return reader.parquet(f"{self.path}/{name}/{self._entry['folder']}")
