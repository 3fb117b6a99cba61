"""Collect Spark I/O and shuffle metrics for a block of code from a dedicated event log."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession

from tests.comparing import settings


@dataclass
class QueryMetrics:
    """Total rows read and shuffled, the executed plans, and per-task maximums.

    ``most_filed`` is the maximum number of output records written by a single task, and
    ``most_gathered`` is the maximum number of shuffle records read by a single task.
    """

    read: int = 0
    shuffled: int = 0
    plans: str = ""
    most_filed: int = 0
    most_gathered: int = 0


@contextmanager
def measured(spark: SparkSession, scratch: Path) -> Iterator[QueryMetrics]:
    """Yield a ``QueryMetrics`` that is populated when the block exits."""
    log_dir = scratch / f"events-{uuid.uuid4().hex}"
    metrics = QueryMetrics()
    log_dir.mkdir()
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf().set("spark.eventLog.compress", "false")
    conf = conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.ui.explainMode": "formatted"}):
            yield metrics
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "log").read_bytes().splitlines()):
        metrics.plans += event.get("physicalPlanDescription", "")
        if task_metrics := event.get("Task Metrics"):
            metrics.read += task_metrics["Input Metrics"]["Records Read"]
            metrics.shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.most_filed = max(
                metrics.most_filed, task_metrics["Output Metrics"]["Records Written"]
            )
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_gathered = max(metrics.most_gathered, shuffle_records_read)
