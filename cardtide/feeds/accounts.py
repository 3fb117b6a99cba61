"""Per-job metrics: saved and failed counts, and the success status derived from them.

Load reports and run summaries are both aggregated from these metrics, so they stay consistent.
Duplicate deliveries of a response or frame are counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.feeds import interest, movers, pages
from cardtide.feeds.responses import (
    IS_FAILED,
    MOVER_LIST,
    IS_FIRST_RESPONSE_ROW,
    RESPONSE_COLUMNS,
    SEARCH,
    SETS,
    WATCH,
    filter_by_feeds,
)
from cardtide.feeds.watchlists import count_watch_entries, with_watcher_count
from cardtide.operators.series import count_distinct_days

WORK_UNIT_KEY = ("run_id", "subject")

# Named counts, either as a mapping of integers or as DataFrame columns.
Counts = Mapping[str, int] | DataFrame


def _evaluate_any_saved(counts: Counts) -> dict:
    return {"succeeded": counts["saved"] > 0}


def _evaluate_unsaved_as_failed(counts: Counts) -> dict:
    return {
        "failed": counts["watched"] - counts["saved"],
        **_evaluate_any_saved(counts),
    }


def _evaluate_not_all_failed(counts: Counts) -> dict:
    return {
        "watched": counts["watched"],
        "succeeded": counts["failed"] < counts["watched"],
    }


@dataclass(frozen=True)
class JobMetrics:
    """A job's counts per run and ``subject`` (a set, card, category, text or term).

    ``judge`` derives ``succeeded`` and additional counts from the summed counts and ``watched``,
    the number of ``active`` watchlist entries. Given totals across several runs, it reports whether
    any of them succeeded.
    """

    job: str
    units: DataFrame
    judge: Callable[[Counts], dict] = _evaluate_any_saved
    active: DataFrame | None = None

    @property
    def measures(self) -> list[str]:
        return [name for name in self.units.columns if name not in WORK_UNIT_KEY]

    def with_watched(self, df: DataFrame) -> DataFrame:
        watched_count = (
            F.lit(0) if self.active is None else count_watch_entries(self.active)
        )
        return df.withColumn("watched", watched_count)

    def per_run(self) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in self.measures)
        run_totals = self.with_watched(self.units.groupBy("run_id").agg(*sums))
        status_columns = {**self.judge(run_totals), "job": self.job}
        return run_totals.withColumns(
            {name: F.lit(value) for name, value in status_columns.items()}
        )


def catalog(entries: DataFrame, active_sets: DataFrame) -> JobMetrics:
    """Count saved cards, failed pages and watchlist entries failed by a malformed page, per set.

    A run fails if every active entry failed. An empty or rejected set is not a failure.
    """
    responses = pages.mark_accepted(
        _count_entries_per_response(entries, cards="has_id")
    )
    set_counts = _count(
        with_watcher_count(responses, active_sets),
        "sum(if(accepted AND watchers > 0, cards, 0)) AS saved",
        "max(if(outcome = 'malformed', watchers, 0)) AS failed",
        f"count_if({IS_FAILED} AND watchers > 0) AS failed_pages",
    )
    return JobMetrics("catalog", set_counts, _evaluate_not_all_failed, active_sets)


def watch(entries: DataFrame, active_cards: DataFrame) -> JobMetrics:
    """Count watchlist entries that were saved, had no id or had no result, per lookup text.

    Every active entry that was not saved counts as failed, even if it was never requested.
    """
    lookup_counts = _count(
        with_watcher_count(filter_by_feeds(entries, WATCH), active_cards),
        "if(count(tcgplayer_id) > 0, max(watchers), 0) AS saved",
        "if(count(tcgplayer_id) = 0 AND bool_or(is_card), max(watchers), 0) AS no_id",
        "if(bool_or(is_card), 0, max(watchers)) AS no_result",
    )
    return JobMetrics("watch", lookup_counts, _evaluate_unsaved_as_failed, active_cards)


def mover_lists(entries: DataFrame) -> JobMetrics:
    """Count listed cards that were saved, lacked details or had grades, and failures by category."""
    mention_flags = movers.mentions(entries).selectExpr(
        *movers.MOVER_KEY, "true AS listed", "false AS found", "false AS graded"
    )
    detail_flags = movers.details(entries).selectExpr(
        *movers.MOVER_KEY,
        "false AS listed",
        "is_card AS found",
        "array_size(grades) > 0 AS graded",
    )
    card_counts = _count(
        mention_flags.unionByName(detail_flags),
        "if(bool_or(listed) AND bool_or(found), 1L, 0L) AS saved",
        "if(bool_or(listed) AND NOT bool_or(found), 1L, 0L) AS failed",
        "if(bool_or(listed) AND bool_or(graded), 1L, 0L) AS with_grades",
        subject="tcgplayer_id",
    )
    category_counts = _count(
        filter_by_feeds(entries, MOVER_LIST),
        f"count(DISTINCT if({IS_FAILED}, ingest_seq, NULL)) AS failed_lists",
    )
    return JobMetrics("movers", _union_counts(card_counts, category_counts))


def sets(entries: DataFrame) -> JobMetrics:
    """Count saved cards, entries skipped for a missing id, and failed pages, per set."""
    responses = _count_entries_per_response(
        filter_by_feeds(entries, SETS), cards="tcgplayer_id IS NOT NULL"
    )
    set_counts = _count(
        pages.mark_accepted(responses),
        "sum(if(accepted, cards, 0)) AS saved",
        "sum(if(accepted, entries - cards, 0)) AS no_id",
        f"count_if({IS_FAILED}) AS failed_pages",
    )
    return JobMetrics("sets", set_counts)


def search(entries: DataFrame) -> JobMetrics:
    """Count saved cards, cards without an id and failed searches per text. The job never fails."""
    responses = _count_entries_per_response(
        filter_by_feeds(entries, SEARCH),
        found="is_card",
        cards="tcgplayer_id IS NOT NULL",
    )
    search_counts = _count(
        responses,
        "sum(cards) AS saved",
        "sum(found - cards) AS no_id",
        f"count_if({IS_FAILED}) AS failed",
    )
    return JobMetrics("search", search_counts, lambda _: {"succeeded": True})


def terms(frames: DataFrame, active_terms: DataFrame, writes: DataFrame) -> JobMetrics:
    """Count saved and refused watchlist entries, and distinct dates written, per term.

    A successful response counts as saved even if it has no points. Each run's frames are
    deduplicated to at most two rows per term before the watchlist join.
    """
    outcomes = interest.filter_by_job(frames, interest.TERMS_JOB).select(
        "run_id", "request_key", "failed"
    )
    outcome_counts = _count(
        with_watcher_count(outcomes.distinct(), active_terms),
        "if(bool_and(failed), 0, max(watchers)) AS saved",
        "if(bool_and(failed), max(watchers), 0) AS refused",
    )
    saved_points = writes.withColumnRenamed("term", "subject")
    point_counts = count_distinct_days(
        saved_points, WORK_UNIT_KEY, "trend_date", points="true"
    )
    term_counts = outcome_counts.join(point_counts, list(WORK_UNIT_KEY), "left").fillna(
        0
    )
    return JobMetrics("terms", term_counts, _evaluate_unsaved_as_failed, active_terms)


def market(frames: DataFrame, points: DataFrame) -> JobMetrics:
    """Count each ``term`` in ``points`` as saved, and groups with no successful frame as failed."""
    group_counts = _count(
        interest.filter_by_job(frames, interest.MARKET_JOB),
        "if(bool_and(failed), 1L, 0L) AS failed",
    )
    return JobMetrics(
        "market",
        _union_counts(_count(points, "1L AS saved", subject="term"), group_counts),
    )


def _count_entries_per_response(entries: DataFrame, **conditions: str) -> DataFrame:
    """Return one row per response, with the number of entries matching each named SQL condition.

    Duplicate deliveries are identical, so dividing by the delivery count removes their effect.
    This lets partial aggregation reduce each page to one row before the shuffle.
    """
    delivery_count = f"count_if({IS_FIRST_RESPONSE_ROW})"
    count_exprs = (
        f"count_if({sql}) div {delivery_count} AS {name}"
        for name, sql in conditions.items()
    )
    return entries.groupBy(*RESPONSE_COLUMNS).agg(
        F.min("entry_no").alias("entry_no"), *map(F.expr, count_exprs)
    )


def _count(df: DataFrame, *counts: str, subject: str = "request_key") -> DataFrame:
    return df.groupBy("run_id", F.col(subject).alias("subject")).agg(
        *map(F.expr, counts)
    )


def _union_counts(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True).fillna(0)
