"""Feed monitoring streams: hourly health metrics, and movers still missing a detail response.

Duplicates can arrive at any time, so every response must be tracked. Streaming state would grow
without bound, so each response is instead stored as a narrow row in a table partitioned by day or
by run. Each micro-batch upserts its rows and re-aggregates only the affected hours or movers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import graded, movers
from cardtide.feeds.responses import MOVER_DETAIL, MOVER_LIST, TOO_MANY_REQUESTS
from cardtide.functions.dates import utc_hour
from cardtide.operators.skew import join_skewed
from cardtide.scratch import staged
from cardtide.sources import Store
from cardtide.sources.following import upsert_derived
from cardtide.streaming.runner import catch_up
from cardtide.tables import (
    FEED_HEALTH,
    MOVER_EVENTS,
    MOVER_PROGRESS,
    RESPONSE_LOG,
    Table,
)


def stream_health(responses: DataFrame, store: Store) -> None:
    """Count each feed's responses, failures, throttled requests and bytes per UTC hour."""
    log_df = responses.select(
        "ingest_seq",
        "feed",
        "status",
        utc_hour("fetched_at").alias("hour_start"),
        F.expr("coalesce(octet_length(body), 0) AS bytes"),
    )
    _maintain_summary(
        store, log_df, RESPONSE_LOG, _aggregate_hourly_health, FEED_HEALTH
    )


def stream_progress(responses: DataFrame, store: Store) -> None:
    """Track each listed mover as ``waiting`` for a detail, ``failed`` so far, or ``resolved``."""
    mentions_df = movers.mentions(graded.parse(responses, MOVER_LIST, grades=False))
    details_df = movers.details(graded.parse(responses, MOVER_DETAIL, grades=False))
    events_df = mentions_df.select(*MOVER_EVENTS.key, "priority").unionByName(
        details_df.selectExpr(
            *MOVER_EVENTS.key, "if(is_card, fetched_at, NULL) AS found_at"
        ),
        allowMissingColumns=True,
    )
    _maintain_summary(
        store, events_df, MOVER_EVENTS, _aggregate_mover_progress, MOVER_PROGRESS
    )


def _aggregate_hourly_health(logged: DataFrame) -> DataFrame:
    return logged.groupBy("feed", "hour_start").agg(
        F.count("*").alias("responses"),
        F.expr("count_if(status IS DISTINCT FROM 200) AS failures"),
        F.expr(f"count_if(status = {TOO_MANY_REQUESTS}) AS throttled"),
        F.sum("bytes").alias("body_bytes"),
    )


def _aggregate_mover_progress(events: DataFrame) -> DataFrame:
    """Aggregate list and detail events together instead of joining, so either may arrive first."""
    state_sql = """CASE WHEN resolved_at IS NOT NULL THEN 'resolved'
        WHEN attempts > 0 THEN 'failed' ELSE 'waiting' END"""
    return (
        events.groupBy(*movers.MOVER_KEY)
        .agg(
            F.min("priority").alias("priority"),
            F.expr("count_if(priority IS NULL) AS attempts"),
            F.min("found_at").alias("resolved_at"),
        )
        .where("priority IS NOT NULL")
        .selectExpr(
            "*",
            f"array{movers.CATEGORIES}[priority - 1] AS category",
            f"{state_sql} AS state",
        )
    )


def _maintain_summary(
    store: Store,
    stream_df: DataFrame,
    state_table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
    summary_table: Table,
) -> None:
    """Upsert a stream into ``state_table`` and refresh the identically partitioned ``summary_table``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(batch_df, store.spark) as staged_df:
            previous_version = store.version(state_table)
            upsert_derived(store, state_table, staged_df)
            state_df = store.read(
                state_table, only=store.rewritten_since(state_table, previous_version)
            )
            affected_df = join_skewed(
                state_df,
                staged_df.select(*summary_table.key).distinct(),
                summary_table.key,
            )
            upsert_derived(store, summary_table, aggregate(affected_df), staged_df)

    catch_up(stream_df, store, summary_table.name, process_batch)
