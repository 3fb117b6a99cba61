"""Unpivot search-interest frames (wide tables of dates by terms) into data points and writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds.watchlists import filter_watched
from cardtide.functions.dates import utc_date
from cardtide.operators.merge import fetch_order
from cardtide.operators.repeats import split_possible_duplicates

TERMS_JOB = "terms"
MARKET_JOB = "market"

# Frame columns that hold metadata rather than interest values.
_METADATA_KEYS_SQL = "array('isPartial', 'date', NULL)"
_GROUPED_TERMS_SQL = "array_distinct(array_remove(split(request_key, '[|]'), ''))"
_IS_ANSWERED = "NOT failed AND trend_date IS NOT NULL"


def filter_by_job(frames: DataFrame, job: str) -> DataFrame:
    return frames.where(F.col("job") == job)


def points(frames: DataFrame, borrow: bool = True) -> DataFrame:
    """Return one row per frame, requested ``term`` and date that has a value.

    Values are truncated to the integer ``interest``. A market request contains up to five terms,
    separated by ``|``. The service sometimes spells a term's column differently; such a term falls
    back to the frame's first series and is flagged ``borrowed``, or is dropped if ``borrow`` is
    false.
    """
    terms_sql = f"if(job = '{MARKET_JOB}', {_GROUPED_TERMS_SQL}, array(request_key))"
    first_series = (
        f"array_position(names, get(array_except(names, {_METADATA_KEYS_SQL}), 0))"
    )
    return (
        frames.where(_IS_ANSWERED)
        .selectExpr("*", "cells.name AS names")
        .selectExpr("*", f"explode({terms_sql}) AS term")
        .selectExpr("*", "array_position(names, term) AS own")
        .selectExpr(
            "*", f"if(own > 0, own, {first_series if borrow else 'NULL'}) AS position"
        )
        .selectExpr("*", "get(cells, int(position) - 1).value AS value")
        .where("value > -2147483649D AND value < 2147483648D")
        .selectExpr(
            "ingest_seq",
            "term",
            "trend_date",
            "run_id",
            "job",
            "fetched_at",
            "int(value) AS interest",
            "own = 0 AS borrowed",
        )
    )


def get_distinct_points(
    frames: DataFrame, borrow: bool = True, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return deduplicated :func:`points`. ``columns`` must include the frame id and the date.

    Only rows that share a frame and date can produce duplicates, so no other rows are compared.
    """
    parts = split_possible_duplicates(
        frames.where(_IS_ANSWERED), "ingest_seq", "trend_date"
    )
    possible_duplicates, unique = (
        points(part, borrow).select(*columns) for part in parts
    )
    return unique.union(possible_duplicates.distinct())


def get_market_term_runs(frames: DataFrame) -> DataFrame:
    """Return every ``term`` of the market job with each ``run_id`` that requested it."""
    requests = (
        filter_by_job(frames, MARKET_JOB).select("run_id", "request_key").distinct()
    )
    return requests.selectExpr(f"explode({_GROUPED_TERMS_SQL}) AS term", "run_id")


def build_term_writes(frames: DataFrame, active_terms: DataFrame) -> DataFrame:
    """Build writes to the latest interest table from the data points of watched terms."""
    watched_frames = filter_watched(
        filter_by_job(frames, TERMS_JOB), active_terms, dense=True
    )
    return points(watched_frames).select("*", fetch_order())


def build_market_writes(frames: DataFrame, requests: DataFrame) -> DataFrame:
    """Build interest writes per capture date by joining planned terms' points to their cards."""
    planned_terms = requests.select("search_term", "tcgplayer_id", "card_name")
    return (
        points(filter_by_job(frames, MARKET_JOB))
        .withColumnsRenamed({"term": "search_term", "interest": "interest_mx"})
        .join(planned_terms, "search_term")
        .select("*", utc_date("fetched_at").alias("captured_on"), fetch_order())
    )
