"""Assign a partition's rows to any number of buckets using linear hashing (Litwin, 1980).

Adding a bucket splits exactly one existing bucket in half, so the bucket count can grow with
the partition's size and each split rewrites only one bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Collection, Iterable, Mapping
from itertools import accumulate, groupby
from typing import NamedTuple

from cardtide.tables import Table

# (partition name, bucket number). An unpartitioned table has a single partition named "".
BucketId = tuple[str, int]


class Bucket(NamedTuple):
    """Bucket metadata. ``folder`` is the data directory, or None if never written.

    ``size`` is in bytes. ``rows`` is an estimated row count, or 0 if never counted.
    """

    folder: str | None = None
    files: int = 0
    size: int = 0
    rows: int = 0


class Layout(dict[str, list[Bucket]]):
    """A mapping from each partition name in a table to its buckets."""

    def at(self, bucket_id: BucketId) -> Bucket:
        return self[bucket_id[0]][bucket_id[1]]

    def places(self, pred: Callable[[Bucket], object] = bool) -> set[BucketId]:
        return {
            (name, n)
            for name in self
            for n, bucket in enumerate(self[name])
            if pred(bucket)
        }

    def holding(self, hashes: Mapping[str, Iterable[int]]) -> set[BucketId]:
        """Return the IDs of the buckets that each partition's hashes map to."""
        return {
            (name, address(h, len(self[name]))) for name in hashes for h in hashes[name]
        }

    def grown(self, counts: Mapping[str, int]) -> tuple[Layout, set[BucketId]]:
        """Return the layout expanded to the given bucket counts, and the buckets to split."""
        added = {name: range(len(self[name]), count) for name, count in counts.items()}
        expanded = {name: self[name] + [Bucket()] * len(added[name]) for name in added}
        return Layout(self | expanded), self.holding(added)

    def with_buckets(self, updates: Mapping[BucketId, Bucket]) -> Layout:
        return Layout(
            (
                name,
                [updates.get((name, n), bucket) for n, bucket in enumerate(self[name])],
            )
            for name in sorted(self)
        )


def total_size(buckets: Iterable[Bucket]) -> int:
    return sum(bucket.size for bucket in buckets)


def span(num_buckets: int) -> int:
    """Return the hash modulus: the smallest power of two that is at least ``num_buckets``."""
    return 1 << (num_buckets - 1).bit_length()


def address(hash_value: int, num_buckets: int) -> int:
    """Map a hash to its bucket number. A future bucket's number maps to the one it splits from."""
    bucket = hash_value % span(num_buckets)
    return bucket if bucket < num_buckets else bucket - span(num_buckets) // 2


def hash_of(value: str | int) -> int:
    return zlib.crc32(str(value).encode())


def hash_sql(table: Table) -> str:
    return f"crc32(coalesce(string({table.bucket_column}), ''))"


def partition_sql(table: Table) -> str:
    """Build a SQL expression for a row's partition name."""
    return f"string({table.partition.expression})" if table.partition else "''"


def bucket_sql(table: Table, layout: Layout, partitions: Iterable[str]) -> str:
    """Build a SQL expression for the bucket number of a row in one of the given partitions."""

    def count_buckets(name: str) -> int:
        return len(layout[name])

    def address_sql(count: int) -> str:
        bucket = f"int({hash_sql(table)} % {span(count)})"
        return f"if({bucket} < {count}, {bucket}, {bucket} - {span(count) // 2})"

    multi_bucket = sorted(
        (p for p in partitions if count_buckets(p) > 1), key=count_buckets
    )
    cases = " ".join(
        f"WHEN {partition_filter_sql(table, list(group))} THEN {address_sql(count)}"
        for count, group in groupby(multi_bucket, count_buckets)
    )
    return f"CASE {cases} ELSE 0 END" if multi_bucket else address_sql(1)


def slice_sql(
    table: Table, layout: Layout, slices: Mapping[str, int], keys: Iterable[str]
) -> str:
    """Build a SQL expression for a row's slice ID, consecutive across buckets and partitions.

    ``slices`` maps each partition to its number of slices per bucket. Rows need a ``bucket``
    column and are hash-distributed among that bucket's slices by the ``keys`` columns.
    """

    def lookup_sql(values: Iterable[int]) -> str:
        if not table.partition:
            return str(next(iter(values)))
        pairs = (
            f"cast('{n}' AS {table.partition.type}), {v}"
            for n, v in zip(slices, values)
        )
        return f"try_element_at(map({', '.join(pairs)}), {table.partition.name})"

    offset = lookup_sql(
        accumulate((len(layout[p]) * slices[p] for p in slices), initial=0)
    )
    count = lookup_sql(slices.values())
    return (
        f"{offset} + bucket * {count} + int(pmod(xxhash64({', '.join(keys)}), {count}))"
    )


def partition_filter_sql(table: Table, partitions: Collection[str]) -> str:
    """Build a SQL predicate that matches rows in the given partitions."""
    if not table.partition or not partitions:
        return str(bool(partitions))
    values = ", ".join(
        f"cast('{name}' AS {table.partition.type})" for name in sorted(partitions)
    )
    return f"{table.partition.expression} IN ({values})"


def bucket_filter_sql(
    table: Table, layout: Layout, bucket_ids: Collection[BucketId]
) -> str:
    """Build a SQL predicate that matches rows in the given buckets."""
    partitions = {name for name, _ in bucket_ids}
    if len(bucket_ids) == sum(len(layout[name]) for name in partitions):
        return partition_filter_sql(table, partitions)
    id_literals = ", ".join(f"'{name}/{number}'" for name, number in sorted(bucket_ids))
    id_expr = (
        f"concat({partition_sql(table)}, '/', {bucket_sql(table, layout, partitions)})"
    )
    return f"{partition_filter_sql(table, partitions)} AND {id_expr} IN ({id_literals})"
