"""Helpers to run a stream over all available data and to replay an archived table through it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.operators.skew import repartition_small_input
from cardtide.sources import Folder, Store, Tables
from cardtide.tables import Table

_QUANTILE_ACCURACY = 100


def catch_up(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Pass all unprocessed rows to ``process_batch``, which must be idempotent."""
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.path}/streams/{name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    archive: Tables, table: Table, landing: Folder, order_expr: str, num_batches: int
) -> Iterator[Folder]:
    """Append an archived table to ``landing`` in similarly sized batches, yielding after each.

    Batches are ranges of the integer SQL expression ``order_expr``, and rows with the same value
    stay together. This allows a stream to be backfilled in its original order.
    """
    df = archive.read(table)
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(
        F.percentile_approx(F.expr(order_expr), percentiles, _QUANTILE_ACCURACY)
    ).first()[0]
    boundaries = sorted(set((quantiles or [])[:-1]))
    lower_bounds = ["true", *(f"{order_expr} > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{order_expr} <= {boundary}" for boundary in boundaries), "true"]
    for lower, upper in zip(lower_bounds, upper_bounds):
        landing.append(
            table,
            repartition_small_input(df.where(f"{lower} AND {upper}"), df.columns[0]),
        )
        yield landing
