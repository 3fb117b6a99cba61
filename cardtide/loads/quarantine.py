"""Split landed responses into usable and quarantined partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardtide.feeds.responses import classify_responses
from cardtide.sources import Tables
from cardtide.tables import FEED_RESPONSES


def quarantine_responses(landing: Tables, path: str) -> DataFrame:
    """Write every distinct response to the new directory ``path`` and return the written rows.

    Usable responses go to ``shelf=usable`` and all others to ``shelf=quarantine``, in a single
    pass. Both are partitioned by feed and capture date and include the outcome and raw body.
    """
    classified = classify_responses(landing.read(FEED_RESPONSES)).selectExpr(
        "*",
        "if(outcome = 'ok', 'usable', 'quarantine') AS shelf",
        "length(body) AS body_chars",
    )
    classified.write.partitionBy("shelf", "feed", "captured_on").parquet(path)

    # Empty partition values are read back as null. A feed is never null, so restore the "".
    return (
        landing.spark.read.schema(classified.schema).parquet(path).fillna("", ["feed"])
    )
