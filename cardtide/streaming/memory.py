"""Per-run state for the ingest streams, limited to entries that can still affect the output.

A page is valid only after its preceding pages, so each download stores a *frontier*, its first page
that is not yet full, and buffers any pages that arrived beyond it. A mover's detail is valid only
once the mover is listed, and its missing fields are filled from the winning list entry. Each mover
therefore stores that entry, plus the details that are waiting for it or that a better entry would
change. Everything else is evicted once merged, yet rows can arrive arbitrarily late.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import movers, pages
from cardtide.feeds.responses import (
    MOVER_DETAIL,
    MOVER_LIST,
    PAGED_FEEDS,
    filter_by_feeds,
)
from cardtide.operators.skew import join_skewed
from cardtide.scratch import staged
from cardtide.sources import Store
from cardtide.tables import GRADED_STREAM_STATE, Table

# Within a run, entries share a state key if they refer to the same set or the same mover.
_STATE_KEY = f"""CASE WHEN feed IN {PAGED_FEEDS} THEN concat('set ', request_key)
    WHEN feed = '{MOVER_LIST}' THEN concat('mover ', tcgplayer_id)
    WHEN feed = '{MOVER_DETAIL}' AND is_card THEN concat('mover ', request_key) END"""
_FRONTIER = "frontier"


@contextmanager
def settling(store: Store, memory: Table, landed: DataFrame) -> Iterator[DataFrame]:
    """Yield the page entries and mover details that the staged ``landed`` rows make ready to merge.

    The caller must merge them inside the ``with`` block. The state table ``memory`` is updated only
    afterwards, so a batch that is interrupted and retried sees the same entries again.
    """
    has_movers = memory is GRADED_STREAM_STATE
    incoming_df = landed.selectExpr(
        "*", f"{_STATE_KEY if has_movers else 'request_key'} AS subject"
    )
    incoming_df = incoming_df.where("subject IS NOT NULL")
    memory = replace(memory, columns=dict(incoming_df.dtypes))
    keys_df = incoming_df.select(*memory.key)
    combined_df = incoming_df.unionByName(
        store.matching(memory, keys_df, in_place=True)
    )

    classified_df = _classify_pages(filter_by_feeds(combined_df, *PAGED_FEEDS))
    if has_movers:
        classified_df = classified_df.unionByName(
            _classify_movers(combined_df), allowMissingColumns=True
        )
    with staged(classified_df) as entries_df:
        ready_df, state_df = entries_df.where("due"), entries_df.where("kept")
        if has_movers:
            ready_df = movers.fill_missing_fields(ready_df)
            state_df = state_df.withColumn("grades", F.expr("if(due, NULL, grades)"))
        yield ready_df.select(*landed.columns)
        store.exchange(memory, keys_df, state_df)


def _classify_pages(df: DataFrame) -> DataFrame:
    """Flag pages up to the new frontier as ``due``, and the frontier and later pages as ``kept``."""
    is_frontier = F.col("outcome") == _FRONTIER
    frontiers_df = df.where(is_frontier).selectExpr(
        *pages.FETCH_KEY, "page AS open_page"
    )
    entries_df = join_skewed(
        df.where(~is_frontier), frontiers_df, pages.FETCH_KEY, "left"
    )
    last_pages_df = pages.find_last_pages(
        entries_df, "coalesce(open_page, 1)", ["subject"]
    ).drop("ending")
    non_empty_df = df.where(pages.HAS_ENTRIES).drop("subject")
    new_frontiers_df = last_pages_df.selectExpr(
        "*", "last_page AS page", f"'{_FRONTIER}' AS outcome", "false AS due"
    )
    return (
        join_skewed(non_empty_df, last_pages_df, pages.FETCH_KEY)
        .selectExpr("*", "page <= last_page AS due")
        .unionByName(new_frontiers_df, allowMissingColumns=True)
        .selectExpr("* EXCEPT (last_page)", "NOT due AS kept")
    )


def _classify_movers(df: DataFrame) -> DataFrame:
    """Flag a listed mover's details as ``due``. Only its first and last can affect the card."""
    details_df = movers.details(df).selectExpr(
        "*", "struct(fetched_at, ingest_seq) AS turn"
    )
    summary_df = (
        movers.mentions(df)
        .unionByName(
            details_df.select(*movers.MOVER_KEY, "turn"), allowMissingColumns=True
        )
        .groupBy(*movers.MOVER_KEY)
        .agg(
            movers.first_mention_agg().alias("listed"),
            F.expr("array(min(turn), max(turn)) AS ends"),
        )
    )
    first_mentions_df = summary_df.where("listed IS NOT NULL").selectExpr(
        *movers.MOVER_KEY,
        "concat('mover ', tcgplayer_id) AS subject",
        *movers.unpack_mention_sql("listed"),
        "false AS due",
        "true AS kept",
    )
    may_change = f"array_contains(ends, turn) AND ({movers.HAS_MISSING_FIELDS})"
    return (
        join_skewed(details_df, summary_df, movers.MOVER_KEY)
        .selectExpr(
            "*", "listed IS NOT NULL AS due", f"listed IS NULL OR {may_change} AS kept"
        )
        .drop("turn", "ends")
        .unionByName(first_mentions_df, allowMissingColumns=True)
    )
