"""Job status and counts, with detailed metrics written to the store."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardtide.feeds.accounts import JobMetrics
from cardtide.sources import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """A job's result. ``details`` is a Parquet path of per-run counts by set/card/text/term."""

    job: str
    succeeded: bool
    counts: dict[str, int] = field(default_factory=dict)
    details: str | None = None
    error: str | None = None
    runs: int = 0


def write_job_report(store: Store, metrics: JobMetrics) -> JobReport:
    """Write detailed metrics and total them in the same pass. A load succeeds if any run did."""
    path = f"{store.path}/reports/{metrics.job}/{uuid.uuid4().hex}"
    observation = Observation()
    run_count_sql = "size(collect_set(run_id))"
    agg_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in metrics.measures]
    agg_exprs += [
        f"{run_count_sql} AS runs",
        f"coalesce(max(watched), 0) * {run_count_sql} AS watched",
    ]
    details = metrics.with_watched(metrics.units).observe(
        observation, *map(F.expr, agg_exprs)
    )
    details.drop("watched").write.parquet(path)

    totals = observation.get
    counts = {name: totals[name] for name in metrics.measures} | metrics.judge(totals)
    report = JobReport(
        metrics.job, counts.pop("succeeded"), counts, path, runs=totals["runs"]
    )
    log.log(logging.INFO if report.succeeded else logging.WARNING, "%s", report)
    return report


def reporting_errors(name: str, step: Callable[[], list[JobReport]]) -> list[JobReport]:
    """Run a step, converting any exception into a failed report so other steps can continue."""
    try:
        return step()
    except Exception as error:
        log.exception("the %s step broke off", name)
        return [JobReport(name, False, error=f"{type(error).__name__}: {error}")]


def raise_if_incomplete(reports: Iterable[JobReport]) -> None:
    """Raise a ``RuntimeError`` listing every step that reported an error, if any did."""
    if errors := [
        f"{report.job}: {report.error}" for report in reports if report.error
    ]:
        raise RuntimeError(f"the job is incomplete; run it again to resume. {errors}")
