"""Normalize search terms measured in different comparison groups to a common popularity scale.

Each frame is scaled to its own peak, so in log space a term's mean value is the term's level
plus the frame's offset. Levels and offsets are fitted by alternating least squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardtide.operators.skew import join_skewed
from cardtide.scratch import materialize

# Truncate the lineage at this interval: planning a longer chain of joins and aggregations costs
# more than materializing the levels.
_ITERATIONS_PER_PLAN = 3

POINT_COLUMNS = ("ingest_seq", "term", "trend_date", "interest")


def fit_common_scale(
    points: DataFrame, num_iterations: int, distinct: bool = False
) -> DataFrame:
    """Return each term's fitted ``popularity`` and the number of ``frames`` shared with others.

    Levels start at zero. Each iteration updates frame offsets from term levels, then term levels
    from frame offsets. Combined, a term's new level is the mean, over its frames, of its deviation
    from the frame average (``lead``) plus the average level of the frame's terms.

    Points are deduplicated on :data:`POINT_COLUMNS`. Set ``distinct`` to skip this step when the
    input is already unique on those columns.
    """
    if num_iterations < 1:
        raise ValueError("at least one sweep is needed")
    points = points if distinct else points.select(*POINT_COLUMNS).distinct()
    members = materialize(_aggregate_group_members(points), "comparison-groups")
    levels = _compute_term_levels(members.withColumn("peers", F.lit(0.0)))
    avg_group_level = F.avg("level").over(Window.partitionBy("group_id"))
    for iteration in range(1, num_iterations):
        if iteration > 1 and iteration % _ITERATIONS_PER_PLAN == 1:
            levels = materialize(levels, "levels")
        members_with_levels = join_skewed(
            members, levels.select("term", "level"), ["term"]
        )
        levels = _compute_term_levels(
            members_with_levels.withColumn("peers", avg_group_level)
        )
    return levels.select("term", "frames", F.exp("level").alias("popularity"))


def _aggregate_group_members(points: DataFrame) -> DataFrame:
    """Return the frame count and summed ``lead`` per term and distinct comparison group.

    Repeated requests for a group collapse into one weighted group, so iteration cost is independent
    of how often it was fetched. Each window partition holds only one row per term in the frame.
    """
    frame_window = Window.partitionBy("ingest_seq")
    return (
        points.groupBy("ingest_seq", "term")
        .agg(F.avg("interest").alias("mean"))
        .where("mean > 0")
        .withColumns(
            {
                "terms": F.sort_array(F.collect_list("term").over(frame_window)),
                "lead": F.ln("mean") - F.avg(F.ln("mean")).over(frame_window),
            }
        )
        .where("array_size(terms) >= 2")
        .groupBy("terms", "term")
        .agg(
            F.min("ingest_seq").alias("group_id"),
            F.count("*").alias("frames"),
            F.sum("lead").alias("lead"),
        )
        .drop("terms")
    )


def _compute_term_levels(members: DataFrame) -> DataFrame:
    return members.groupBy("term").agg(
        F.expr("sum(lead + frames * peers) / sum(frames) AS level"),
        F.sum("frames").alias("frames"),
    )
