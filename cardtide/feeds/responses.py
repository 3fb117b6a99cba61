"""Parse response bodies, classify the outcome of each request and extract its entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardtide.functions import ragged_json as json
from cardtide.functions.dates import utc_date
from cardtide.operators.membership import split_by_ids
from cardtide.operators.skew import repartition_small_input
from cardtide.scratch import materialize

CATALOG = "catalog"
SETS = "sets"
WATCH = "watch"
SEARCH = "search"
MOVER_LIST = "mover_list"
MOVER_DETAIL = "mover_detail"
FX = "fx"

PAGED_FEEDS = (CATALOG, SETS)
LOOKUP_FEEDS = (WATCH, MOVER_DETAIL, SEARCH)
SINGLE_CARD_FEEDS = (WATCH, MOVER_DETAIL)

# Metadata on every explode_entries() row: its source response and its position in that response.
RESPONSE_COLUMNS = (
    "ingest_seq",
    "run_id",
    "feed",
    "request_key",
    "page",
    "fetched_at",
    "outcome",
    "entries",
    "total_count",
)
ENTRY_COLUMNS = (*RESPONSE_COLUMNS, "entry_no")

# True for exactly one entry row per raw response row.
IS_FIRST_RESPONSE_ROW = "coalesce(entry_no, 1) = 1"
IS_FAILED = "outcome IN ('no_answer', 'http_error', 'malformed')"

TOO_MANY_REQUESTS = 429
# Transient failures: no response, rate limiting and server errors.
IS_RETRYABLE = f"status IS NULL OR status = {TOO_MANY_REQUESTS} OR status >= 500"


def filter_by_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    return df.where(F.col("feed").isin(*feeds))


def evaluate_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a regular column's expression into every filter, which would reparse
    the body for each one. Catalyst does not push filters on a generator's output past the generator.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add each body's top-level ``fields``, its ``payload`` as JSON text, and the ``outcome``.

    The outcome is ``no_answer``, ``http_error``, ``malformed`` (not a single complete JSON object),
    ``empty`` (the payload is not a non-empty array or object) or ``ok``. Invalid bodies never raise.
    """
    payload_sql = json.extract_container(
        "fields", f"if(feed = '{FX}', 'rates', 'data')", "body"
    )
    outcome_sql = """CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status != 200 THEN 'http_error'
        WHEN fields IS NULL THEN 'malformed'
        WHEN payload NOT IN ('[]', '{}') THEN 'ok'
        ELSE 'empty' END"""
    return (
        evaluate_once(responses, "parsed", json.parse_document("body"))
        .selectExpr("* EXCEPT (parsed)", f"{json.document_fields('parsed')} AS fields")
        .selectExpr("*", f"{payload_sql} AS payload")
        .selectExpr("*", f"{outcome_sql} AS outcome")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and add ``captured_on``, the number of ``copies`` and the ``outcome``.

    Possible duplicates are detected by ``ingest_seq`` alone, so only their bodies are shuffled.
    """
    duplicate_ids = (
        responses.groupBy("ingest_seq").count().where("count > 1").drop("count")
    )
    possible_duplicates, unique = split_by_ids(
        responses, materialize(duplicate_ids, "repeats"), "ingest_seq"
    )
    with_counts = possible_duplicates.groupBy(*responses.columns).agg(
        F.count("*").alias("copies")
    )
    deduplicated = with_counts.unionByName(unique.withColumn("copies", F.lit(1)))
    return parse_bodies(deduplicated).select(
        *deduplicated.columns, utc_date("fetched_at").alias("captured_on"), "outcome"
    )


def explode_entries(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per ``item``, or one row with a null ``entry_no`` if none.

    A lookup may return a single card instead of a list, and single-card lookups keep only their
    first entry. A mover list is read from the payload key that matches its category.
    """
    category_sql = json.get_member("payload", "request_key")
    list_sql = f"CASE WHEN outcome = 'ok' THEN if(feed = '{MOVER_LIST}', {category_sql}, payload) END"
    is_single_card = f"feed IN {LOOKUP_FEEDS} AND startswith(listed, '{{')"
    items_sql = f"if({is_single_card}, array(listed), {json.items('listed')})"
    total_count_sql = json.integer_field("fields", "'totalCount'")

    parsed = parse_bodies(repartition_small_input(responses, "ingest_seq")).selectExpr(
        "*", f"{list_sql} AS listed", f"{total_count_sql} AS total_count"
    )
    return (
        evaluate_once(parsed, "items", items_sql)
        .selectExpr("*", "coalesce(array_size(items), 0) AS entries")
        .selectExpr("*", "posexplode_outer(items) AS (position, item)")
        .where(f"feed NOT IN {SINGLE_CARD_FEEDS} OR coalesce(position, 0) = 0")
        .selectExpr("*", "position + 1 AS entry_no")
        .select(*ENTRY_COLUMNS, "item")
    )
