from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardtide.llm import sharding
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def reference_split_shards(
    entries: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> dict:
    if len(entries) == 1 or sum(size for *_, size in entries) <= max_bytes:
        return {doc_id: f"b{prefix}" for doc_id, *_ in entries}
    buckets = (
        [entry for entry in entries if entry[1][len(prefix)] == bit] for bit in "01"
    )
    left, right = (
        reference_split_shards(bucket, max_bytes, prefix + bit)
        for bucket, bit in zip(buckets, "01")
    )
    return left | right


def test_splits_exactly_the_oversized_buckets(spark):
    rows = [(n, generate_text(n, 400 if n % 9 == 0 else n % 40)) for n in range(300)]
    docs = documents(spark, rows)
    hashed = docs.select(
        "doc_id", F.xxhash64("doc_id"), F.octet_length("text")
    ).collect()
    entries = [
        (doc_id, f"{hash_value % 2**64:064b}", size)
        for doc_id, hash_value, size in hashed
    ]

    sharded = sharding.assign_shards(docs, 2000).collect()

    assert {row.doc_id: row.shard for row in sharded} == reference_split_shards(
        entries, 2000
    )
    assert all(row.shard_depth == len(row.shard) - 1 for row in sharded)
    assert len({row.shard_depth for row in sharded}) > 4


def test_shards_respect_size_limit_with_edge_case_rows_and_hot_key(spark):
    rows = make_edge_case_rows(2000) + [
        (None, generate_text(n % 7, 20)) for n in range(80)
    ]
    sharded = sharding.assign_shards(
        with_clashing_columns(documents(spark, rows)), 1000
    ).collect()

    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)
    assert {(row.hash, row.bucket, row["a.b"][1]) for row in sharded} == {
        ("mine", "mine", 2)
    }
    sizes_by_shard = defaultdict(list)
    for row in sharded:
        assert row.n_bytes == len((row.text or "").encode())
        sizes_by_shard[row.shard] += [row.n_bytes] if row.n_bytes else []
    assert all(
        sum(sizes) <= 1000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = documents(spark, [(n, generate_text(n, 30)) for n in range(100)])
    shard_stats = sharding.write_shards(docs, str(tmp_path / "shards"), 6000).collect()

    assert sum(shard.n_documents for shard in shard_stats) == 100
    assert max(shard.n_bytes for shard in shard_stats) <= 6000
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        f"shard={shard.shard}" for shard in shard_stats
    )


def test_empty_input_has_no_shards_and_size_limit_must_be_positive(spark):
    assert sharding.partition_by_shard(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(documents(spark, []), 0)
