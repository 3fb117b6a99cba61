"""Cluster quotes into four segments by price and sales volume to separate fast and slow sellers.

Uses Lloyd's k-means, initialized from the four quadrants around the mean quote. This initialization
needs no random seed, and each iteration can only improve on it. An iteration is a single
aggregation with four groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardtide.analytics import GRADE_SERIES
from cardtide.models import FitResult
from cardtide.scratch import staged

# Clustering has converged once at most this fraction of the quotes would be reassigned.
CONVERGENCE_TOLERANCE = 0.005

_COORDINATES = {"x": "ln(median_usd)", "y": "log1p(sales_count)"}
_QUADRANT = "2 * int(x > 0) + int(y > 0)"


def segment_quotes(prices: DataFrame) -> FitResult:
    """Assign a ``segment``, cheapest first, to one day's quotes with a price and sales count."""
    quotes = prices.where("median_usd > 0 AND sales_count >= 0")
    points = _standardize(quotes)

    with staged(points.select("x", "y")) as features:
        assignment_sql = _QUADRANT
        centroids = _compute_centroids(features, assignment_sql, assignment_sql)
        while centroids:
            new_assignment_sql = _nearest_centroid_sql(centroids)
            new_centroids = _compute_centroids(
                features, new_assignment_sql, assignment_sql
            )
            num_reassigned = sum(centroid.arrivals for centroid in new_centroids)
            if num_reassigned <= CONVERGENCE_TOLERANCE * sum(
                centroid.size for centroid in centroids
            ):
                break
            assignment_sql, centroids = new_assignment_sql, new_centroids

    centroids.sort(key=lambda centroid: (centroid.x, centroid.y))
    ids_by_price = ", ".join(str(centroid.group) for centroid in centroids)
    segmented = points.selectExpr(
        *GRADE_SERIES,
        "median_usd",
        "sales_count",
        f"int(array_position(array({ids_by_price}), {assignment_sql})) - 1 AS segment",
    )
    report = [
        {"segment": segment, "size": centroid.size, "centre": (centroid.x, centroid.y)}
        for segment, centroid in enumerate(centroids)
    ]
    return FitResult(segmented, {"segments": report})


def _standardize(quotes: DataFrame) -> DataFrame:
    stats = quotes.selectExpr(
        *(f"struct(avg({sql}), stddev_pop({sql}))" for sql in _COORDINATES.values())
    ).first()
    z_score_exprs = (
        f"({sql} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for (name, sql), (mean, stddev) in zip(_COORDINATES.items(), stats)
    )
    return quotes.selectExpr("*", *z_score_exprs)


def _compute_centroids(
    features: DataFrame, assignment_sql: str, previous_assignment_sql: str
) -> list[Row]:
    """Return each cluster's centroid, size, and number of points reassigned to it."""
    return (
        features.selectExpr(
            "x",
            "y",
            f"{assignment_sql} AS group",
            f"{previous_assignment_sql} AS former",
        )
        .groupBy("group")
        .agg(
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.count("*").alias("size"),
            F.expr("count_if(group != former) AS arrivals"),
        )
        .collect()
    )


def _nearest_centroid_sql(centroids: list[Row]) -> str:
    distances = ", ".join(
        f"struct(pow(x - {c.x!r}D, 2) + pow(y - {c.y!r}D, 2) AS distance, {c.group} AS id)"
        for c in centroids
    )
    return f"array_min(array({distances})).id"
