"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``benchmark``
(text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm import (
    bpe,
    jaccard_join,
    licenses,
    line_dedup,
    mixing,
    resampling,
    secret_scan,
    sharding,
    token_files,
    toxicity,
    vector_search,
)
from cardtide.scratch import scratch_path

DEFAULT_MIX_CONFIG = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)
DEFAULT_SAMPLING_CONFIG = resampling.SamplingConfig(percent=10, min_words=20, seed=2024)

_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_TOKENIZER_FILE = "byte_bpe_50k.json"
_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_rank_file() -> str:
    """Return the path of the multilingual vocabulary under ``TOKENIZER_DIR``."""
    return _tokenizer_path(_RANK_FILE)


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer under ``TOKENIZER_DIR``."""
    return _tokenizer_path(_TOKENIZER_FILE)


def held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def document_shards(
    spark: SparkSession, data_dir: str, max_bytes: int = sharding.SHARD_BYTES
) -> DataFrame:
    """Partition all documents into size-bounded shards, ready to be written."""
    return sharding.partition_by_shard(read_table(spark, data_dir), max_bytes)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir)
    model = toxicity.train(docs, training_labels(spark, data_dir))
    return toxicity.score(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir)
    return bpe.encode(
        docs, rank_file or default_rank_file(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the blocks of lines that already occur in earlier documents."""
    deduplicated = line_dedup.remove_duplicate_blocks(
        read_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and the word positions of its base phrase matches.

    ``labels`` combines the labels of the base phrases and the active detections. ``score`` is the
    highest confidence among the active detections.
    """
    base, active = F.col("base"), F.col("found")
    scanned = licenses.detect_licenses(
        read_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        F.filter("detections", lambda detection: detection["base"]).alias("base"),
        licenses.filter_active_detections(F.col("detections")).alias("found"),
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        _format_labels(base["label"]).alias("base_labels"),
        _format_labels(F.concat(base["label"], active["label"])).alias("labels"),
        F.coalesce(F.array_max(active["confidence"]), F.lit(0.0)).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's suspected secrets as ``kind:start:end``, with counts per base kind."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    model = secret_scan.train(secret_scan.build_training_samples(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = secret_scan.BASE_KINDS
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the top ``k`` inner products over all vectors for each id divisible by ``query_stride``."""
    vectors = vector_search.quantize(read_table(spark, data_dir, "embeddings"), scale)
    return vector_search.top_inner_products(
        vectors.where(F.col("vec_id") % query_stride == 0), vectors, k
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by its minimum id."""
    return jaccard_join.find_near_duplicate_groups(read_table(spark, data_dir))


def source_mix(
    spark: SparkSession, data_dir: str, config: mixing.MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return the number of words each document contributes to a weighted mix of the sources."""
    return mixing.account(read_table(spark, data_dir), config)


def resampled_documents(
    spark: SparkSession,
    data_dir: str,
    config: resampling.SamplingConfig = DEFAULT_SAMPLING_CONFIG,
) -> DataFrame:
    """Return each document's importance weight against ``benchmark``, and its rank if sampled."""
    target = read_table(spark, data_dir, "benchmark")
    return resampling.resample(read_table(spark, data_dir), target, config).drop(
        "n_words"
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    path = path or scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir)
    token_files.write(docs, path, tokenizer_file or default_tokenizer_file(), eos_id)
    written = token_files.read(spark, path, as_bytes=True)
    return written.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def _tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
