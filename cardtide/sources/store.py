"""Tables stored as versioned Parquet directories, so that no write modifies an existing file.

::

    <store>/graded_cards/version=7/bucket=3/part-*.parquet
    <store>/graded_price_snapshots/version=7/captured_on=2025-07-01/bucket=0/part-*.parquet
    <store>/graded_price_snapshots/_commits/7.json

Each daily or monthly partition is bucketed according to its size and row count, and files are
sorted by key. A write adds one version containing only the affected buckets. Once all files are
written, a commit records the latest directory of every bucket. Readers therefore never see a
partial write, a failed job leaves the table unchanged, and the cost of a load scales with its input
rather than with the table.

A store may be backed by a *seed*: existing tables that supply every bucket not yet rewritten. This
makes years of history available without copying it. Each table supports one writer at a time.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardtide import files
from cardtide.journal import Journal
from cardtide.operators.merge import (
    CHANGED_IN,
    MergeEffect,
    compact_writes,
    effect_metrics,
    merge,
    merged_columns,
    split_affected_rows,
    tracked_columns,
    with_default_tracking,
)
from cardtide.operators.skew import (
    BROADCAST_ROWS,
    repartition_by_group_number,
    join_skewed,
    num_partitions_for,
)
from cardtide.sources import buckets
from cardtide.sources.buckets import Bucket, Layout, BucketId, total_size
from cardtide.sources.folder import Folder, Tables, last_day
from cardtide.tables import BY_CAPTURE_DAY, LANDED_TABLES, WATCHLISTS, Table, to_ddl

BUCKET_BYTES = 32 * 2**20

_METADATA_FILE = "store.json"
_FORMAT_VERSION = 3

# Minimum assumed row size. A row may compress to one byte on disk, but not during a sort.
_ROW_BYTES = 32
# Merges of up to this many incoming and stored rows are written by one task, with no second shuffle.
_SMALL_WRITE_ROWS = 20_000
# Stored rows are merged in full when they are at most this many times the size of the batch.
_MAX_FULL_MERGE_BUCKETS = 16
# The affected buckets are compacted once they average this many files each.
_COMPACTION_FILE_THRESHOLD = 16
# Maximum number of tasks that share a large bucket. Each task writes one file.
_MAX_SLICES = 8
# A large batch with more writes per key than this is compacted before the merge.
_MAX_ROWS_PER_KEY = 4
# Number of sketches used to estimate the distinct keys of a partition.
_NUM_SKETCHES = 64


class Commit(NamedTuple):
    """A version's bucket layout, the writer's ``label``, and the merge ``effect`` if known."""

    layout: Layout
    label: Any = None
    effect: MergeEffect | None = None


class Store(Tables):
    """Versioned tables maintained by batch loads and streams."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seed: Tables | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed
        self.bucket_bytes = bucket_bytes
        self._pinned: dict[str, int] = {}
        self._seed_sizes: dict[str, int] = {}

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return files.exists(spark, f"{path}/{_METADATA_FILE}")

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        seed: str | None = None,
        bucket_bytes: int = 0,
    ) -> Store:
        """Open or create the store at ``path``. Its initial settings are persisted."""
        metadata_path = f"{path}/{_METADATA_FILE}"
        is_new = not cls.exists(spark, path)
        seed = files.to_absolute_path(spark, seed) if seed else None
        metadata = {
            "seed": seed,
            "layout": _FORMAT_VERSION,
            "bucket_bytes": bucket_bytes or BUCKET_BYTES,
        }
        metadata = metadata if is_new else files.read_json(spark, metadata_path)
        stored_seed = metadata["seed"]
        if metadata.get("layout") != _FORMAT_VERSION:
            raise ValueError(
                f"the store {path} is from another release; load into a new one"
            )
        if seed not in (None, stored_seed):
            raise ValueError(
                f"the store {path} was started with the seed {stored_seed}, not {seed}"
            )
        if stored_seed and not files.exists(spark, stored_seed):
            raise FileNotFoundError(
                f"the seed {stored_seed} of the store {path} is missing"
            )
        if is_new:
            files.write_json(spark, metadata_path, metadata)
        seed_tables = Folder(spark, stored_seed) if stored_seed else None
        return cls(spark, path, seed_tables, bucket_bytes or metadata["bucket_bytes"])

    def pinned(self, tables: Iterable[Table]) -> Store:
        """Return a view of the store with ``tables`` pinned to their current versions."""
        view = copy.copy(self)
        view._pinned = {table.name: self.version(table) for table in tables}
        return view

    def has(self, table: Table) -> bool:
        return self.version(table) > 0 or self._seeded(table)

    def version(self, table: Table) -> int:
        """Return the table's version, which is its number of committed writes."""
        if table.name in self._pinned:
            return self._pinned[table.name]
        return self._commits(table).last_number()

    def commit(self, table: Table, version: int | None = None) -> Commit:
        entry = self._commits(table).read(
            self.version(table) if version is None else version
        )
        raw_layout, label, effect = entry or Commit(Layout())
        layout = Layout(
            (name, [Bucket(*fields) for fields in raw_layout[name]])
            for name in raw_layout
        )
        return Commit(layout, label, effect and MergeEffect(*effect))

    def read(
        self,
        table: Table,
        version: int | None = None,
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current or an earlier version, optionally limited to the partitions in ``only``.

        A table that has not been written yet is empty. A missing input table, which no job writes,
        raises an error.
        """
        if table in (*LANDED_TABLES, *WATCHLISTS) and not self.has(table):
            raise FileNotFoundError(
                f"{self.path} has no {table.name}; query the landing folder"
            )
        layout = self.commit(table, version).layout
        if only is not None:
            layout = Layout((name, layout.get(name, [Bucket()])) for name in only)
        return self._rows(table, layout, layout.places(), only is None).selectExpr(
            *table.columns
        )

    def since(self, table: Table, day: date) -> DataFrame:
        if table.partition is not BY_CAPTURE_DAY:
            return super().since(table, day)
        layout = Layout(
            item for item in self.commit(table).layout.items() if item[0] >= str(day)
        )
        df = self._rows(table, layout, layout.places(), True)
        return df.where(F.col("captured_on") >= day).selectExpr(*table.columns)

    def today(self, table: Table) -> date:
        written_ids = self.commit(table).layout.places(lambda bucket: bucket.files)
        if table.partition is not BY_CAPTURE_DAY or not written_ids:
            return super().today(table)
        day = date.fromisoformat(max(written_ids)[0])
        if self._seeded(table):
            return max(day, last_day(self.seed.since(table, day), "captured_on"))
        return day

    def lookup(self, table: Table, values: Sequence[str | int]) -> DataFrame:
        """Look up rows by bucket column value.

        Reads one bucket per value and partition, and only the Parquet pages that may match.
        """
        layout = self.commit(table).layout
        bucket_ids = layout.holding(
            dict.fromkeys(layout, list(map(buckets.hash_of, values)))
        )
        df = self._rows(table, layout, bucket_ids, True).selectExpr(*table.columns)
        return df.where(F.col(table.bucket_column).isin(list(values)))

    def matching(
        self, table: Table, keys_df: DataFrame, in_place: bool = False
    ) -> DataFrame:
        """Semi-join the table with ``keys_df``, whose columns must include the bucket column.

        Only the keys' buckets are read: in all partitions or, with ``in_place``, in the keys' own.
        """
        layout = self.commit(table).layout
        bucket_ids = layout.places()
        if (
            self._seed_size(table) + total_size(map(layout.at, bucket_ids))
            > self.bucket_bytes
        ):
            counts, hashes = self._footprint(table, layout, keys_df, in_place)
            bucket_ids = layout.holding(
                {n: hashes.get(n if in_place else "", ()) for n in layout}
            )
            keys_df = (
                F.broadcast(keys_df)
                if sum(counts.values()) <= BROADCAST_ROWS
                else keys_df
            )
        df = self._rows(table, layout, bucket_ids, True)
        return join_skewed(df, keys_df, keys_df.columns, "semi").selectExpr(
            *table.columns
        )

    def changed_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows inserted or updated after ``version``, skipping unchanged buckets."""
        layout = self.commit(table).layout
        df = self._rows(table, layout, _buckets_written_after(layout, version))
        return df.where(f"{CHANGED_IN} > {version}").selectExpr(*table.columns)

    def changes(self, table: Table, version: int) -> DataFrame:
        """Return the rows one upsert inserted or updated, with previous values in ``before``."""
        layout = self.commit(table, version).layout
        paths = _bucket_paths(
            table, layout, _buckets_written_after(layout, version - 1)
        )
        df = self._scan(table, paths, merged_columns(table))
        return df.where(f"{CHANGED_IN} = {version}").selectExpr(
            *table.columns, "before"
        )

    def rewritten_since(self, table: Table, version: int) -> list[str]:
        """Return the names of the partitions written after ``version``. All others are unchanged."""
        return sorted(
            {
                name
                for name, _ in _buckets_written_after(
                    self.commit(table).layout, version
                )
            }
        )

    def superseded(self, table: Table) -> list[str]:
        """List the directories the current version no longer uses, for an external retention job."""
        version = self.version(table)
        root = self._root(table)
        matches = files.glob(
            self.spark, root, _bucket_path(table, "version=*", "*", "*")
        )
        layout = self.commit(table, version).layout
        unused = set(map("/".join, matches)) - set(
            _bucket_paths(table, layout, layout.places())
        )
        return [
            f"{root}/{path}"
            for path in sorted(unused)
            if _parse_version(path) <= version
        ]

    def upsert(
        self,
        table: Table,
        writes_df: DataFrame,
        scope_df: DataFrame | None = None,
        label: Any = None,
        hot_keys: bool = True,
    ) -> MergeEffect:
        """Merge ordered writes into the table, rewriting only the affected buckets.

        If the writes are expensive to compute, ``scope_df`` can supply cheaper rows that cover
        every (partition, bucket column) pair in the writes. A key with many writes counts as one
        row, both for bucket sizing and towards the broadcast threshold.

        Writes without ``hot_keys``, such as the rows of another table, gain nothing from map-side
        aggregation. They are shuffled only once and merged by the tasks that write them. The same
        applies to a merge too large for one task to sort, after its hot keys have been compacted.
        """

        def merge_writes(
            stored_df: DataFrame,
            version: int,
            *shuffle_args: Any,
            compact_args: Sequence[int] = (),
        ) -> DataFrame:
            source_df = (
                compact_writes(writes_df, table, *compact_args)
                if compact_args
                else writes_df
            )
            return merge(stored_df, source_df, table, version, *shuffle_args)

        scope_df = writes_df if scope_df is None else scope_df
        return self._revise(
            table, scope_df, merge_writes, label, one_per_key=True, hot_keys=hot_keys
        )

    def exchange(self, table: Table, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the stored rows that match ``keys_df`` and insert ``rows`` in the same commit.

        The keys must determine the partition and bucket, and every new row must match one of them.
        """

        def replace_matching(stored_df: DataFrame, version: int) -> DataFrame:
            unmatched_df = join_skewed(stored_df, keys_df, keys_df.columns, "anti")
            return unmatched_df.unionByName(with_default_tracking(rows, table, version))

        self._revise(table, keys_df, replace_matching)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        also: Collection[date | str] = (),
        label: Any = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``, or the whole table if it is unpartitioned.

        The days in ``also`` are always overwritten, so they are emptied if they have no new rows.
        """
        base_version = self.version(table)
        layout = self.commit(table, base_version).layout
        bucketed_df = _with_partition_columns(
            table, layout, layout, with_default_tracking(rows, table, base_version + 1)
        )
        written = self._write(table, _rebalance(table, bucketed_df), base_version)
        partitions = (
            {*(name for name, _ in written), *map(str, also)}
            if table.partition
            else {""}
        )
        layout = Layout(dict.fromkeys(partitions, [Bucket()]) | layout)
        replaced_ids = {
            bucket_id for bucket_id in layout.places() if bucket_id[0] in partitions
        }
        self._commit(table, base_version, Commit(layout, label), replaced_ids, written)
        self._divide(table, base_version + 1)

    def _revise(
        self,
        table: Table,
        scope_df: DataFrame,
        transform: Callable[..., DataFrame],
        label: Any = None,
        one_per_key: bool = False,
        hot_keys: bool = True,
    ) -> MergeEffect | None:
        """Apply ``transform`` to the stored rows covered by ``scope_df`` and commit the result.

        If the scope is a small fraction of its buckets and small enough to broadcast, the
        unaffected rows are copied without being merged. If the result is ``one_per_key``, a large
        scope is recounted by distinct key.
        """
        base_version = self.version(table)
        layout = self.commit(table, base_version).layout
        counts, hashes = self._footprint(table, layout, scope_df, True)
        if not counts:
            return MergeEffect()
        num_writes = sum(counts.values())
        hot_key_rows = 0
        keys_df = scope_df
        is_large = num_writes > min(BROADCAST_ROWS, self.bucket_bytes // _ROW_BYTES)
        if one_per_key and hot_keys and is_large:
            counts, hot_key_rows = _estimate_key_counts(table, scope_df)
            keys_df = _deduplicate_keys(table, scope_df)
        layout |= (
            new_partitions := self._unwritten(table, counts.keys() - layout.keys())
        )
        if any(
            len(bucket_list) > self._needed(self._seed_size(table))
            for bucket_list in new_partitions.values()
        ):
            # A highly compressed seed needs more buckets than its size implied, so more hash bits matter.
            _, hashes = self._footprint(table, layout, scope_df, True)
        new_layout, split_ids = layout.grown(
            {n: self._room(layout[n], counts[n]) for n in counts}
        )
        affected_ids = layout.holding(hashes) | split_ids

        stored_df = self._rows(table, layout, affected_ids)
        passthrough_df = None
        old_buckets = list(map(layout.at, affected_ids))
        num_keys = sum(counts.values())
        has_few_files = sum(
            bucket.files for bucket in old_buckets
        ) < _COMPACTION_FILE_THRESHOLD * len(old_buckets)
        is_selective = (
            num_keys * _ROW_BYTES * _MAX_FULL_MERGE_BUCKETS
            < _effective_bytes(old_buckets)
        )
        if has_few_files and is_selective and num_keys <= BROADCAST_ROWS:
            key_hash_sql = f"xxhash64({buckets.partition_sql(table)}, string({table.bucket_column}))"
            stored_df, passthrough_df = split_affected_rows(
                stored_df, keys_df, F.expr(key_hash_sql)
            )
        replaced_ids = affected_ids | new_layout.places() - layout.places()
        observation = None
        merge_rows = num_writes + (
            _effective_bytes(old_buckets) // _ROW_BYTES if passthrough_df is None else 0
        )
        stored_counts = _estimate_rows_by_partition(layout, affected_ids)
        shuffle_keys = table.key if hot_keys else [table.bucket_column]
        repartition = partial(
            _repartition_by_load, table, new_layout, replaced_ids, shuffle_keys
        )

        if has_few_files and merge_rows <= _SMALL_WRITE_ROWS:
            df = _with_partition_columns(
                table, new_layout, counts, transform(stored_df, base_version + 1)
            ).coalesce(1)
        elif not one_per_key or (hot_keys and num_partitions_for(merge_rows) == 1):
            df = _with_partition_columns(
                table, new_layout, counts, transform(stored_df, base_version + 1)
            )
            df = _rebalance(table, df, _slice_count(merge_rows, len(replaced_ids)))
        else:
            num_salts = num_partitions_for(hot_key_rows)
            group_columns = [*_sort_columns(table), "slice"]
            compact_args = (
                (num_writes, num_salts)
                if num_salts > 1 or num_writes > _MAX_ROWS_PER_KEY * num_keys
                else ()
            )
            load = Counter(
                {name: counts[name] * num_writes // num_keys for name in counts}
            )
            load.update(stored_counts if passthrough_df is None else {})
            df = transform(
                stored_df,
                base_version + 1,
                partial(repartition, load),
                group_columns,
                compact_args=compact_args,
            )
            df = df.drop("slice")
        if "before" in df.columns:
            df = df.observe(
                observation := Observation(), *effect_metrics(table, base_version + 1)
            )
        if passthrough_df is not None:
            if self._is_dense(table, layout, affected_ids):
                passthrough_df = repartition(stored_counts, passthrough_df).drop(
                    "slice"
                )
            else:
                passthrough_df = _with_partition_columns(
                    table, new_layout, counts, passthrough_df
                )
                passthrough_df = passthrough_df.coalesce(
                    1 + self._needed(_effective_bytes(old_buckets))
                )
            df = df.unionByName(passthrough_df, True)

        written = self._write(table, df, base_version)
        commit = Commit(
            new_layout, label, observation and MergeEffect(**observation.get)
        )
        self._commit(table, base_version, commit, replaced_ids, written)
        self._divide(table, base_version + 1)
        return commit.effect

    def _is_dense(self, table: Table, layout: Layout, places: set[BucketId]) -> bool:
        """Return whether one task might read more rows from these buckets than it should sort.

        Spark assigns files to tasks by size regardless of row count, and the rows that come from
        the seed may all be in a single file.
        """
        old_buckets = list(map(layout.at, places))
        written_buckets = [bucket for bucket in old_buckets if bucket.files]
        rows_per_task = _effective_bytes(written_buckets) // _ROW_BYTES
        if num_partitions_for(rows_per_task) > _MAX_SLICES:
            scan_df = self._scan(
                table, _bucket_paths(table, layout, places), table.columns
            )
            rows_per_task //= scan_df.rdd.getNumPartitions()
        seed_rows = sum(bucket.rows for bucket in old_buckets if bucket.folder is None)
        return (
            num_partitions_for(seed_rows) > 1
            or num_partitions_for(rows_per_task) > _MAX_SLICES
        )

    def _divide(self, table: Table, base_version: int) -> None:
        """Split the buckets of partitions that are more than twice their expected size."""
        layout = self.commit(table, base_version).layout
        bucket_counts = {
            name: self._needed(total_size(layout[name])) for name in layout
        }
        if bucket_counts := {
            name: n for name, n in bucket_counts.items() if n > 2 * len(layout[name])
        }:
            new_layout, split_ids = layout.grown(bucket_counts)
            bucketed_df = _with_partition_columns(
                table, new_layout, bucket_counts, self._rows(table, layout, split_ids)
            )
            written = self._write(table, _rebalance(table, bucketed_df), base_version)
            replaced_ids = split_ids | new_layout.places() - layout.places()
            self._commit(
                table,
                base_version,
                Commit(new_layout, effect=MergeEffect()),
                replaced_ids,
                written,
            )

    def _footprint(
        self, table: Table, layout: Layout, rows: DataFrame, by_partition: bool
    ) -> tuple[dict[str, int], dict[str, list[int]]]:
        """Return each partition's row count and the hash residues that identify the rows' buckets."""
        max_buckets = max(
            [self._needed(self._seed_size(table)), *map(len, layout.values())]
        )
        hashes = F.expr(
            f"collect_set({buckets.hash_sql(table)} % {buckets.span(max_buckets)})"
        )
        partition_expr = (
            table.partition.expression if by_partition and table.partition else "''"
        )
        stats_df = rows.groupBy(F.expr(partition_expr).alias("part")).agg(
            F.count("*"), hashes
        )
        stats = stats_df.withColumn("part", F.col("part").cast("string")).collect()
        return {row[0]: row[1] for row in stats}, {row[0]: row[2] for row in stats}

    def _needed(self, size: int) -> int:
        return max(-(-size // self.bucket_bytes), 1)

    def _room(self, bucket_list: list[Bucket], num_writes: int) -> int:
        """Return a partition's next bucket count. A write adds no more buckets than it could fill."""
        target_count = self._needed(
            _effective_bytes(bucket_list) + num_writes * _ROW_BYTES
        )
        return min(
            target_count, len(bucket_list) + self._needed(num_writes * _ROW_BYTES)
        )

    def _unwritten(self, table: Table, partitions: set[str]) -> Layout:
        """Return the layout for new partitions, with enough buckets for their rows in the seed."""
        seed_bytes = self._seed_size(table)
        sizes, row_counts = dict.fromkeys(partitions, seed_bytes), {}
        if (
            partitions
            and table.partition
            and (seed_bytes > self.bucket_bytes or num_partitions_for(seed_bytes) > 1)
        ):
            seed_df = self.seed.read(table).where(
                buckets.partition_filter_sql(table, partitions)
            )
            row_counts = dict(
                seed_df.groupBy(F.expr(buckets.partition_sql(table))).count().collect()
            )
            sizes = {
                name: min(row_counts.get(name, 0) * _ROW_BYTES, seed_bytes)
                for name in partitions
            }

        def split_into_buckets(size: int, row_count: int) -> list[Bucket]:
            n = self._needed(max(size, row_count * _ROW_BYTES))
            return [Bucket(size=size // n, rows=row_count // n)] * n

        return Layout(
            (name, split_into_buckets(sizes[name], row_counts.get(name, 0)))
            for name in partitions
        )

    def _write(
        self, table: Table, bucketed_df: DataFrame, base_version: int
    ) -> dict[BucketId, Bucket]:
        """Write the version after ``base_version``, sorted by key to enable data skipping."""
        root = self._root(table)
        folder = f"version={base_version + 1}"
        if files.exists(self.spark, f"{root}/{folder}"):
            folder += f"_{uuid.uuid4().hex}"
        row_group_rows = max(self.bucket_bytes // 256, 1024)
        options = {
            "parquet.block.row.count.limit": row_group_rows,
            "parquet.page.row.count.limit": max(row_group_rows // 32, 256),
            f"parquet.bloom.filter.enabled#{table.key[0]}": True,
            f"parquet.bloom.filter.candidates.number#{table.key[0]}": 8,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": 2 * row_group_rows,
        }
        bucketed_df = bucketed_df.observe(
            observation := Observation(), F.count("*").alias("rows")
        )
        sorted_df = bucketed_df.sortWithinPartitions(*_sort_columns(table))
        sorted_df.write.options(**options).parquet(
            f"{root}/{folder}", partitionBy=_partition_columns(table)
        )

        written = {}
        for path, size in files.sizes(
            self.spark, root, _bucket_path(table, folder, "*", "*/part-*")
        ):
            *partition_values, bucket_number = (
                segment.partition("=")[2] for segment in path[1:-1]
            )
            totals = written.get(
                bucket_id := ("".join(partition_values), int(bucket_number)), Bucket()
            )
            written[bucket_id] = Bucket(folder, totals.files + 1, totals.size + size)
        rows_per_byte = (
            observation.get["rows"] / total_size(written.values()) if written else 0
        )
        return {
            key: bucket._replace(rows=round(bucket.size * rows_per_byte))
            for key, bucket in written.items()
        }

    def _commit(
        self,
        table: Table,
        base_version: int,
        pending: Commit,
        replaced_ids: set[BucketId],
        written: dict,
    ) -> None:
        """Commit the ``written`` buckets in place of ``replaced_ids``. Fails on a concurrent write."""
        if written.keys() - replaced_ids:
            raise ValueError(
                f"some writes to {table.name} lie outside their stated reach"
            )
        rewritten = (
            dict.fromkeys(replaced_ids, Bucket(f"version={base_version + 1}")) | written
        )
        try:
            self._commits(table).add(
                [pending.layout.with_buckets(rewritten), *pending[1:]],
                after=base_version,
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job wrote {table.name} meanwhile; run again"
            ) from error

    def _root(self, table: Table) -> str:
        return f"{self.path}/{table.name}"

    def _commits(self, table: Table) -> Journal:
        return Journal(self.spark, f"{self._root(table)}/_commits")

    def _seeded(self, table: Table) -> bool:
        return self.seed is not None and self.seed.has(table)

    def _seed_size(self, table: Table) -> int:
        if table.name not in self._seed_sizes:
            size = (
                files.get_scan_size_bytes(self.seed.read(table))
                if self._seeded(table)
                else 0
            )
            self._seed_sizes[table.name] = size
        return self._seed_sizes[table.name]

    def _rows(
        self,
        table: Table,
        layout: Layout,
        places: set[BucketId],
        include_seed_partitions: bool = False,
    ) -> DataFrame:
        """Read buckets with their tracking columns, and optionally seed partitions not in the layout."""
        df = self._scan(
            table, _bucket_paths(table, layout, places), tracked_columns(table)
        )
        seed_ids = [
            bucket_id for bucket_id in places if layout.at(bucket_id).folder is None
        ]
        filters = (
            [buckets.bucket_filter_sql(table, layout, seed_ids)] if seed_ids else []
        )
        if include_seed_partitions and (table.partition or not layout):
            filters.append(f"NOT {buckets.partition_filter_sql(table, layout)}")
        if not filters or not self._seeded(table):
            return df
        return df.unionByName(
            with_default_tracking(
                self.seed.read(table).where(" OR ".join(filters)), table
            )
        )

    def _scan(
        self, table: Table, paths: list[str], columns: Mapping[str, str]
    ) -> DataFrame:
        if not paths:
            null_columns = (
                f"cast(NULL AS {type_}) AS {name}" for name, type_ in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_columns).where("false")
        root = self._root(table)
        reader = self.spark.read.schema(to_ddl(columns)).option("basePath", root)
        return reader.parquet(*(f"{root}/{path}" for path in paths)).selectExpr(
            *columns
        )


def _available_key_columns(table: Table, scope_df: DataFrame) -> list[str]:
    """Return the bucket column and the key columns present in ``scope_df``."""
    return list(
        dict.fromkeys(
            [table.bucket_column, *(n for n in table.key if n in scope_df.columns)]
        )
    )


def _deduplicate_keys(table: Table, scope_df: DataFrame) -> DataFrame:
    """Return one row per partition and key."""
    df = scope_df.withColumn("partition_name", F.expr(buckets.partition_sql(table)))
    return df.dropDuplicates(
        ["partition_name", *_available_key_columns(table, scope_df)]
    )


def _estimate_key_counts(
    table: Table, scope_df: DataFrame
) -> tuple[dict[str, int], int]:
    """Estimate the distinct keys per partition and the row count of the hottest key.

    Both are used only for sizing. An exact count would hold every key a task reads in memory, while
    sketches have a fixed size. A hot key is measured by how far its sketch's row count exceeds the
    average.
    """
    partition_col = F.expr(table.partition.expression if table.partition else "''")
    stats = (
        scope_df.select(
            partition_col.alias("part"),
            F.xxhash64(*_available_key_columns(table, scope_df)).alias("key"),
        )
        .groupBy("part", F.pmod("key", _NUM_SKETCHES))
        .agg(F.approx_count_distinct("key").alias("keys"), F.count("*").alias("rows"))
        .groupBy(F.col("part").cast("string"))
        .agg(F.sum("keys"), F.expr(f"max(rows) - sum(rows) div {_NUM_SKETCHES}"))
        .collect()
    )
    return {row[0]: row[1] for row in stats}, max(row[2] for row in stats)


def _with_partition_columns(
    table: Table, layout: Layout, partitions: Iterable[str], rows: DataFrame
) -> DataFrame:
    """Add the partition and bucket columns to rows belonging to the given ``partitions``."""
    expressions = (
        {table.partition.name: table.partition.expression} if table.partition else {}
    )
    expressions["bucket"] = buckets.bucket_sql(table, layout, partitions)
    return rows.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def _repartition_by_load(
    table: Table,
    layout: Layout,
    places: set[BucketId],
    by: Sequence[str],
    load: Mapping[str, int],
    rows: DataFrame,
) -> DataFrame:
    """Assign rows to buckets and repartition them using the per-partition row counts in ``load``.

    AQE would size the tasks by compressed bytes, which underestimates highly compressible rows.
    """
    bucket_counts = Counter(name for name, _ in places)
    slice_counts = {
        name: _slice_count(load[name], bucket_counts[name]) for name in sorted(load)
    }
    slice_id = F.expr(buckets.slice_sql(table, layout, slice_counts, by))
    sliced_df = _with_partition_columns(table, layout, load, rows).withColumn(
        "slice", slice_id
    )
    return repartition_by_group_number(sliced_df, sum(load.values()), "slice")


def _rebalance(table: Table, bucketed_df: DataFrame, num_slices: int = 1) -> DataFrame:
    """Let AQE split skewed buckets across tasks and coalesce small ones."""
    sliced_df = bucketed_df.withColumn("slice", _slice_id(table, num_slices))
    return sliced_df.hint("rebalance", *_partition_columns(table), "slice").drop(
        "slice"
    )


def _effective_bytes(bucket_list: Iterable[Bucket]) -> int:
    """Sum the buckets' sizes, using the larger of file size and estimated in-memory size for each."""
    return sum(max(bucket.size, bucket.rows * _ROW_BYTES) for bucket in bucket_list)


def _estimate_rows_by_partition(layout: Layout, places: set[BucketId]) -> Counter[str]:
    """Return the effective size of the given buckets as a row count per partition."""
    row_counts: Counter[str] = Counter()
    for bucket_id in places:
        row_counts[bucket_id[0]] += (
            _effective_bytes([layout.at(bucket_id)]) // _ROW_BYTES
        )
    return row_counts


def _slice_count(rows: int, bucket_count: int) -> int:
    return min(num_partitions_for(rows // bucket_count), _MAX_SLICES)


def _slice_id(table: Table, num_slices: int) -> Column:
    return F.pmod(F.xxhash64(table.bucket_column), num_slices)


def _sort_columns(table: Table) -> list[str]:
    return list(dict.fromkeys([*_partition_columns(table), *table.key]))


def _partition_columns(table: Table) -> list[str]:
    return [table.partition.name, "bucket"] if table.partition else ["bucket"]


def _bucket_path(
    table: Table, version_dir: str, partition_value: str, bucket_number: int | str
) -> str:
    partition_dir = (
        f"{table.partition.name}={partition_value}/" if table.partition else ""
    )
    return f"{version_dir}/{partition_dir}bucket={bucket_number}"


def _bucket_paths(table: Table, layout: Layout, places: set[BucketId]) -> list[str]:
    non_empty_ids = (
        bucket_id for bucket_id in sorted(places) if layout.at(bucket_id).files
    )
    return [
        _bucket_path(table, layout.at(bucket_id).folder, *bucket_id)
        for bucket_id in non_empty_ids
    ]


def _buckets_written_after(layout: Layout, version: int) -> set[BucketId]:
    return layout.places(
        lambda bucket: bucket.folder and _parse_version(bucket.folder) > version
    )


def _parse_version(folder: str) -> int:
    return int(re.match(r"version=(\d+)", folder)[1])
