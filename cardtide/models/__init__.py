"""Statistical models. Rows stay on the executors; only coefficients and metrics are collected."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class FitResult:
    """A model's output rows and a summary of its evaluation metrics."""

    rows: DataFrame
    report: dict[str, Any]
