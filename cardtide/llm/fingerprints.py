"""FracMinHash sketches for document fingerprinting (Irber et al., 2022).

A sketch keeps every shingle hash below a fixed fraction of the hash range, so all documents sample
the same shingles and sketch size grows with text length. As a result, a short text can be detected
within a very long one, and the union of sketches equals the sketch of the union of their shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardtide.llm.batches import iter_chunks, add_package_to_worker_path, to_utf8_bytes
from cardtide.llm.words import SHINGLE_WORDS, shingle_sets
from cardtide.operators.skew import join_skewed

DEFAULT_SAMPLE_FRACTION = 1 / 8


def sketch(
    text: Column | str,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    width: int = SHINGLE_WORDS,
) -> Column:
    """Return a text's sorted, distinct word shingle hashes in the lowest ``fraction`` of the range.

    Null or blank text produces an empty sketch, as may text with few shingles. Sketches can only be
    compared or merged if they were built with the same fraction and width.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be above 0 and at most 1")
    max_hash = np.uint64(max(int(fraction * 2**64) - 1, 0))

    def sketch_texts(texts: pa.Array) -> pa.Array:
        sketch_chunks = [pa.array([], pa.list_(pa.int64()))]
        for chunk in iter_chunks([pa.record_batch({"text": texts})]):
            shingles = shingle_sets(chunk["text"].to_pylist(), width)
            sketch_chunks.append(shingles.where(shingles.values <= max_hash).to_arrow())
        return pa.concat_arrays(sketch_chunks)

    add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(sketch_texts, "array<long>")(to_utf8_bytes(text))


def fingerprint_documents(
    docs_df: DataFrame,
    fraction: float = DEFAULT_SAMPLE_FRACTION,
    width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add a ``sketch`` and its serialized ``fingerprint`` to every row, including duplicates.

    Null or blank text has an empty fingerprint, and empty input produces empty output. Other columns
    pass through unless overwritten by an output column of the same name.
    """
    sketched_df = docs_df.withColumn("sketch", sketch("text", fraction, width))
    return sketched_df.withColumn("fingerprint", serialize_sketch(F.col("sketch")))


def compare_text_columns(docs_df: DataFrame, **comparison_cols: str) -> DataFrame:
    """Apply :func:`fingerprint_documents` and estimate each text's containment in other columns.

    ``draft="old_text"`` adds ``draft_fingerprint`` and ``near_draft``, the :func:`containment` of
    ``text`` in the same row's ``old_text``. Null is treated as empty text.
    """
    result_df = fingerprint_documents(docs_df)
    text_sketch = F.col("sketch")
    for name, column in comparison_cols.items():
        fingerprint_col = f"{name}_fingerprint"
        score = containment(
            text_sketch,
            F.col(fingerprint_col),
            to_utf8_bytes() == to_utf8_bytes(column),
        )
        result_df = result_df.withColumn(fingerprint_col, sketch(column))
        result_df = result_df.withColumns(
            {
                f"near_{name}": score,
                fingerprint_col: serialize_sketch(F.col(fingerprint_col)),
            }
        )
    return result_df


def serialize_sketch(hashes: Column) -> Column:
    """Serialize a sketch as comma-separated decimal hashes."""
    return F.array_join(hashes.cast("array<string>"), ",")


def containment(
    query_sketch: Column, reference_sketch: Column, is_same_text: Column
) -> Column:
    """Estimate the fraction of the query text's shingles that also occur in the reference text.

    An empty sketch carries no information, since unrelated short texts can all produce one. An empty
    query sketch therefore scores 1 only if ``is_same_text``, a comparison of the full texts or their
    hashes, is true, and 0 otherwise.
    """
    overlap_ratio = F.try_divide(
        F.size(F.array_intersect(reference_sketch, query_sketch)), F.size(query_sketch)
    )
    return F.coalesce(overlap_ratio, is_same_text.cast("double"), F.lit(0.0))


def merge_sketches(sketched_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group or corpus-wide, with one row per ``hash`` to allow any size."""
    return sketched_df.select(*group_cols, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketched_df: DataFrame, merged_df: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its estimated ``containment`` in a merged sketch.

    Rows with the same ID are aggregated. The estimate is null for documents with no hashes.
    """
    hashes_df = sketched_df.select("doc_id", F.explode_outer("sketch").alias("hash"))
    reference_df = merged_df.select("hash").distinct().withColumn("found", F.lit(True))
    return (
        join_skewed(hashes_df, reference_df, ["hash"], "left")
        .groupBy("doc_id")
        .agg(F.try_divide(F.count("found"), F.count("hash")).alias("containment"))
    )
