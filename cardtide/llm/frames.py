"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardtide.operators.skew import broadcast_if_small
from cardtide.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack(rows: DataFrame, **outputs: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``outputs``, replacing same-named columns."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: F.col(name) for name in outputs}
    return rows.withColumns(outputs).select(*columns.values())


def pack_side_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``side`` struct."""
    quoted_names = (
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    )
    return F.struct(*quoted_names).alias("side")


def unpack_side_columns(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Restore exactly the columns of ``source_df`` from ``text`` and the ``side`` struct."""
    return rows.select(
        *(
            name if name == "text" else F.col("side")[name].alias(name)
            for name in source_df.columns
        )
    )


def document_key() -> Column:
    """Return the key that identifies and sorts documents: ``doc_id`` (nulls last), then text hash."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each action's shuffle files when it finishes instead of at garbage collection.

    When every step writes a table, peak disk usage is that of the largest step rather than the sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value`` per ``partition_by`` group, in ``order_by`` order.

    A plain window would process each group in a single task. Instead, rows are range-partitioned,
    and each partition's running total is offset by the total of the preceding partitions. Spark
    samples the range boundaries, so the result is materialized first to keep them stable.
    """
    group_key = F.struct(F.lit(0).alias("all"), *partition_by)
    range_key = F.struct(
        group_key.alias("group"), F.spark_partition_id().alias("range")
    )
    partitioned_df = materialize(
        rows.repartitionByRange(*partition_by, *order_by).withColumn(
            "piece", range_key
        ),
        "ranges",
    )
    offset_window = Window.partitionBy("piece.group").orderBy("piece.range")
    offsets_df = (
        partitioned_df.groupBy("piece")
        .agg(F.sum(value).alias("total"))
        .select(
            "piece",
            (F.sum("total").over(offset_window) - F.col("total")).alias("offset"),
        )
    )
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("offset") + F.sum(value).over(running_window)
    return (
        partitioned_df.join(offsets_df, "piece")
        .withColumn(output_col, running_total)
        .drop("piece", "offset")
    )


def with_written_order(rows: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number that follows the order in which the rows were written.

    Spark reads the largest files first, so the order is recovered from file names and per-file row
    indexes. Input that is not read directly from files is materialized first. Wide rows are not
    shuffled.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return with_written_order(materialize(rows, "ordered"), output_col)
    file_name = metadata["file_name"].alias("file")
    file_counts_df = materialize(
        rows.select(file_name).groupBy("file").count(), "files"
    )
    end_offsets_df = with_running_total(
        file_counts_df, "end", F.col("count"), [F.length("file"), "file"]
    )
    indexed_df = rows.select(
        pack_row(), file_name, metadata["row_index"].alias("index")
    )
    indexed_df = indexed_df.join(
        broadcast_if_small(materialize(end_offsets_df, "files")), "file"
    )
    return unpack(
        indexed_df, **{output_col: F.col("end") - F.col("count") + F.col("index")}
    )
