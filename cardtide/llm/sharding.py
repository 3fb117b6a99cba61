"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A bucket contains the documents whose id hash starts with the bucket's bit prefix. A bucket is split
on the next bit only when it exceeds the byte limit, so as a corpus grows, every shard still within
the limit keeps its name and its documents.

The directory maps fixed-length hash prefixes (slots) to buckets; a shallow bucket spans several
slots. It is stored as a distributed table rather than an array on one machine. Slots that need
further splitting are resolved in the next directory level, so that a single deep bucket does not
repeatedly double the size of the whole directory.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardtide.llm.frames import unpack, pack_row, with_running_total
from cardtide.operators.skew import broadcast_if_small
from cardtide.scratch import materialize, staged

SHARD_BYTES = 16 * 2**20

_HASH_BITS = 63
_SPARE_BITS = 2
_BITS_PER_LEVEL = 8


class DirectoryLevel(NamedTuple):
    """A directory level mapping each ``slot`` (a hash prefix of ``bits`` bits) to its ``bucket``."""

    bits: int
    slots: DataFrame


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (the UTF-8 size of the text), ``shard`` and ``shard_depth`` to every row.

    A shard's name is ``b`` followed by its hash prefix, e.g. ``b0110``. Each shard holds at most
    ``max_bytes`` of text, except that an oversized text is never split and is the only text in its
    shard. Null text counts as zero bytes. Rows with the same id, or a null id, cannot be separated
    by hash: if they exceed the limit, they go to overflow shards such as ``b0110-3``. Duplicate rows
    are kept. Empty input produces no shards. Other columns pass through unless their names collide
    with an output column.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed_df = docs.select(
        pack_row(),
        F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - _HASH_BITS).alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    with staged(hashed_df.drop("row")) as entries_df:
        directory = build_directory(entries_df, max_bytes)
    hashed_df = _lookup_buckets(hashed_df, directory).withColumn(
        "page", F.lit(None).cast("long")
    )
    is_overflow = (F.col("bucket.bytes") > max_bytes) & (F.col("bucket.rows") > 1)
    if any(not level.slots.where(is_overflow).isEmpty() for level in directory):
        hashed_df = hashed_df.where(~is_overflow).unionByName(
            _assign_overflow_pages(hashed_df.where(is_overflow), max_bytes)
        )
    prefix_bits = F.expr("lpad(bin(bucket.prefix), bucket.depth, '0')")
    return unpack(
        hashed_df,
        n_bytes=F.col("n_bytes"),
        shard=F.concat_ws("-", F.concat(F.lit("b"), prefix_bits), "page"),
        shard_depth=F.col("bucket.depth"),
    )


def partition_by_shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Run :func:`assign_shards`, repartition by shard, and sort each shard by ``doc_id``."""
    sharded_df = assign_shards(docs, max_bytes)
    return sharded_df.repartition("shard").sortWithinPartitions("shard", "doc_id")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write one Parquet file per shard under a new ``path`` and return stats for the written shards."""
    sharded_df = partition_by_shard(docs, max_bytes)
    sharded_df.write.partitionBy("shard").parquet(path)
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard", "shard_depth").agg(
        F.count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
    )


def build_directory(entries_df: DataFrame, max_bytes: int) -> list[DirectoryLevel]:
    """Build the directory from rows of ``hash`` and ``n_bytes``.

    Buckets are split until each one fits in ``max_bytes`` or contains a single distinct hash.
    """
    total_bytes = entries_df.agg(F.sum("n_bytes")).first()[0] or 0
    min_depth = 0
    bits = min((total_bytes // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS)
    directory = []
    while True:
        slots_df = materialize(
            _resolve_buckets(entries_df, min_depth, bits, max_bytes), "directory"
        )
        directory.append(DirectoryLevel(bits, broadcast_if_small(slots_df)))
        unresolved_df = slots_df.where("bucket IS NULL").select("slot")
        if unresolved_df.isEmpty():
            return directory
        join_condition = _hash_prefix(bits) == F.col("slot")
        entries_df = materialize(
            entries_df.join(broadcast_if_small(unresolved_df), join_condition, "semi"),
            "split",
        )
        min_depth = bits + 1
        bits = min(bits + _BITS_PER_LEVEL, _HASH_BITS)


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - bits)


def _resolve_buckets(
    entries_df: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shortest prefix of at least ``min_depth`` bits that needs no split.

    The bucket is null if there is no such prefix. Rows are aggregated once per slot, and all splits
    at this level are decided from those aggregates.
    """
    slot_stats_df = entries_df.groupBy(_hash_prefix(bits).alias("slot")).agg(
        F.sum("n_bytes").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    prefixes_df = slot_stats_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(bits)))
    )
    prefixes_df = prefixes_df.withColumn(
        "prefix", F.expr(f"shiftright(slot, {bits} - depth)")
    )
    candidates_df = (
        prefixes_df.groupBy("depth", "prefix")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.sum("rows").alias("rows"),
            F.max("largest").alias("largest"),
            (F.min("low") == F.max("high")).alias("indivisible"),
        )
        .where((F.col("bytes") <= max_bytes) | F.col("indivisible"))
        .selectExpr(
            "depth", "prefix", "struct(depth, prefix, bytes, rows, largest) AS bucket"
        )
    )
    return (
        prefixes_df.join(candidates_df, ["depth", "prefix"], "left")
        .groupBy("slot")
        .agg(F.min("bucket").alias("bucket"))
    )


def _lookup_buckets(df: DataFrame, directory: list[DirectoryLevel]) -> DataFrame:
    columns = df.columns
    for bits, slots_df in directory:
        level_df = slots_df.toDF(f"slot_{bits}", f"bucket_{bits}")
        df = df.join(level_df, _hash_prefix(bits) == F.col(f"slot_{bits}"), "left")
    bucket = F.coalesce(*(f"bucket_{level.bits}" for level in directory))
    return df.select(*columns, bucket.alias("bucket"))


def _assign_overflow_pages(df: DataFrame, max_bytes: int) -> DataFrame:
    """Assign overflow pages by starting byte offset, leaving room for the bucket's largest row."""
    content_hash = F.xxhash64("row.text").alias("content")
    row_id = F.monotonically_increasing_id().alias("place")
    with staged(df.select("*", content_hash, row_id)) as staged_df:
        cumulative_df = with_running_total(
            staged_df, "end", F.col("n_bytes"), ["content", "place"], ["hash"]
        )
    page = F.expr(f"(end - n_bytes) div greatest({max_bytes} - bucket.largest + 1, 1)")
    return cumulative_df.withColumn("page", page).select(*df.columns)
