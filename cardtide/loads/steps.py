"""Run a scheduled job's steps incrementally. Each loads only data landed since it last ran."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from cardtide.journal import Journal
from cardtide.loads.reports import JobReport
from cardtide.loads.watched import WatchedKeys, get_filtering_watchlists
from cardtide.sources import Folder, Store, Tables
from cardtide.sources.increments import FileList, RunScopedSource
from cardtide.tables import LANDED_TABLES, Table

LoadFunction = Callable[[Tables, Store], list[JobReport]]


class StepRunner:
    """Run one attempt of a job against a snapshot of the file listing for its ``inputs``.

    Each step checkpoints the files it last loaded by path, size and modification time. It reloads
    only the runs that have rows in new or modified files, and reloads each of them in full. A
    watchlist change also backfills the earlier runs that fetched its newly active entries. If
    ``full`` is set, the step loads everything. Runners with the same ``turn`` are attempts of the
    same job, so a step that has already completed returns its saved reports.
    """

    def __init__(
        self,
        landing: Tables,
        store: Store,
        inputs: Iterable[Table],
        full: bool = False,
        turn: int | None = None,
    ):
        self.landing = landing
        self.store = store
        self.full = full
        self._root = f"{store.path}/steps"
        self._pass = uuid.uuid4().hex
        self._turn = turn or self._pass
        self._files = None
        if isinstance(landing, Folder):
            self._files = FileList.take(
                landing, inputs, f"{self._root}/_files/{self._pass}"
            )

    def notes(self, name: str) -> Any:
        """Return the ``notes`` saved in a step's last checkpoint, or None if there are none."""
        journal = self._journal(name)
        return (journal.read(journal.last_number()) or {}).get("notes")

    def run(
        self,
        name: str,
        load: LoadFunction,
        *inputs: Table,
        more_runs: DataFrame | None = None,
        notes: Any = None,
    ) -> list[JobReport]:
        """Load new data from ``inputs`` and reprocess any runs listed in ``more_runs``."""
        if self._files is None:
            return load(self.landing, self.store)
        journal = self._journal(name)
        checkpoint = journal.read(entry_number := journal.last_number())
        previous_files = checkpoint and FileList(
            self.landing, f"{self._root}/_files/{checkpoint['files']}"
        )
        watchlists = (table for table in inputs if table not in LANDED_TABLES)
        watchlists_changed = not checkpoint or any(
            self._files.differs(table, previous_files) for table in watchlists
        )
        keys_id = previous_keys_id = (checkpoint or {}).get("watched")
        if (filter_lists := get_filtering_watchlists(inputs)) and (
            watchlists_changed or not previous_keys_id
        ):
            self._keys(name, filter_lists, keys_id := self._pass).take()

        def get_backfill_runs(table: Table) -> list[DataFrame | None]:
            current_keys, previous_keys = (
                self._keys(name, filter_lists, snapshot_id)
                for snapshot_id in (keys_id, previous_keys_id)
            )
            return [
                more_runs,
                *(
                    current_keys.new_runs(table, previous_keys)
                    if watchlists_changed
                    else ()
                ),
            ]

        if self.full or (watchlists_changed and not previous_keys_id):
            reports = load(self.landing, self.store)
        elif increments := self._news(inputs, previous_files, get_backfill_runs):
            load_reports = load(RunScopedSource(self.landing, increments), self.store)
            reports = [
                replace(report, succeeded=report.succeeded or not report.runs)
                for report in load_reports
            ]
        else:
            reports = [JobReport(**report) for report in checkpoint["reports"]]
            if checkpoint["turn"] != self._turn:
                reports = [
                    JobReport(report.job, report.succeeded) for report in reports
                ]
        new_checkpoint = {
            "turn": self._turn,
            "files": self._pass,
            "watched": keys_id,
            "notes": notes,
        }
        journal.add(
            {**new_checkpoint, "reports": list(map(asdict, reports))},
            after=entry_number,
        )
        return reports

    def _news(
        self,
        inputs: Iterable[Table],
        previous_files: FileList,
        get_backfill_runs: Callable[[Table], list],
    ) -> dict[Table, DataFrame]:
        increments = {}
        for table in (table for table in inputs if table in LANDED_TABLES):
            candidates = self._files.new_rows(
                table, previous_files
            ), *get_backfill_runs(table)
            if dfs := list(filter(None, candidates)):
                increments[table] = reduce(lambda a, b: a.unionByName(b, True), dfs)
        return increments

    def _keys(
        self, name: str, watchlists: list[Table], snapshot_id: str
    ) -> WatchedKeys:
        return WatchedKeys(
            self.landing, watchlists, f"{self._root}/_watched/{name}-{snapshot_id}"
        )

    def _journal(self, name: str) -> Journal:
        return Journal(self.store.spark, f"{self._root}/{name}")
