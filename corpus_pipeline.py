"""Pipeline that cleans, mixes and tokenises raw documents into a training stream.

Each stage takes a session, the output of the previous stage, and the input table directory.
All but the last preserve their input columns. Nulls, empty texts and duplicate rows are handled as
each operator documents, and empty input gives empty output in every stage. No stage truncates long
texts, and extra columns pass through the first four stages regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm import bpe, jaccard_join, line_dedup, mixing, queries, toxicity
from cardtide.llm.frames import (
    pack_side_columns,
    unpack_side_columns,
    with_written_order,
)
from cardtide.scratch import scratch_path, workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table and drop the documents it flags as toxic.

    A long text is dropped if any of its windows is toxic. Null and empty texts are kept, and
    duplicates get the same result.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, queries.training_labels(spark, sf_dir))
    )


def remove_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line blocks, drop documents left blank, and recompute ``n_chars``.

    Ties on id are broken by a hash of the text. Duplicate rows get the same result, and texts that
    were already null or blank are kept.
    """
    deduped_df = line_dedup.remove_duplicate_blocks(
        docs.select("doc_id", "text", pack_side_columns(docs))
    )
    filtered_df = deduped_df.where(
        (F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")
    )
    filtered_df = unpack_side_columns(filtered_df, docs)
    if "n_chars" not in docs.columns:
        return filtered_df
    return filtered_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Ties on id are broken by a hash of the text, and null ids sort last. Null and blank texts are
    kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, each repeated as often as the source mix requires.

    Ties on finish time are broken by a hash of the row. A null source counts as its own source,
    and texts without words are dropped.
    """
    mixed_df = mixing.mix_documents(
        docs.select("doc_id", "source", "text", pack_side_columns(docs)),
        queries.DEFAULT_MIX_CONFIG,
    )
    return unpack_side_columns(mixed_df, docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and zero-based stream ``position``.

    Sorting by ``position`` restores the order in which the previous stage wrote the rows.
    """
    indexed_df = with_written_order(docs, "position")
    encoded_df = bpe.encode(indexed_df, queries.default_rank_file(), keep=["position"])
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_copied_lines),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each to Parquet in shared scratch storage.

    Only the final table is retained, because the returned DataFrame reads from it.
    """
    docs = queries.read_table(spark, sf_dir)
    output_path = scratch_path(spark, "training-stream")
    with workspace(spark):
        paths = [*(scratch_path(spark, name) for name, _ in STAGES[:-1]), output_path]
        for (_, stage), path in zip(STAGES, paths):
            with workspace(spark):
                stage_df = stage(spark, docs, sf_dir)
                stage_df.write.parquet(path)
            docs = spark.read.schema(stage_df.schema).parquet(path)
    return docs
