"""DuckDB reference SQL for the results of the load queries."""

from __future__ import annotations

from cardtide.plans.common_sql import NEWEST_FIRST, recent, utc_date, words
from cardtide.plans.demand_sql import term_request_plan
from cardtide.plans.feeds_sql import (
    CATALOG_WRITES,
    CLEAN_PRICES,
    GRADED_WRITES,
    INTEREST_UNPIVOT,
    LOOKUP_RESULTS,
    explode_grades,
    watched,
)
from cardtide.plans.listings_sql import KEYWORD_HISTORY


def _upsert(
    table: str, writes: str, columns: str, key: str, insert_only_columns: str = ""
) -> str:
    """Build a query that returns ``table`` with ``writes`` upserted.

    ``insert_only_columns`` come from each key's earliest row, and all others from its latest.
    """
    order_by = "ORDER BY is_write, fetched_at, ingest_seq, entry_no"
    select_exprs = (
        (
            name
            if name in key.split(", ")
            else f"{'first' if name in insert_only_columns.split(', ') else 'last'}({name} {order_by}) AS {name}"
        )
        for name in columns.split(", ")
    )
    return f"""
    SELECT {", ".join(select_exprs)} FROM (
        SELECT {columns}, false AS is_write, NULL AS fetched_at, 0 AS ingest_seq, 0 AS entry_no
        FROM {table}
        UNION ALL
        SELECT {columns}, true, fetched_at, ingest_seq, entry_no
        FROM (SELECT *, fetched_at AS last_seen, {utc_date()} AS captured_on FROM ({writes}))
    ) GROUP BY {key}"""


def _upsert_graded_cards(writes: str) -> str:
    columns = (
        "tcgplayer_id, name, set_name, number, rarity, image_url, market_usd, last_seen"
    )
    return _upsert("graded_cards", writes, columns, "tcgplayer_id", "number")


def _upsert_grade_prices(writes: str) -> str:
    key = "tcgplayer_id, captured_on, grade"
    price_writes = f"SELECT * FROM {explode_grades(f'({writes})')}"
    columns = f"{key}, median_usd, average_usd, sales_count"
    return _upsert("graded_price_snapshots", price_writes, columns, key)


def _ingest_graded_feed(feed: str) -> str:
    return f"""
    WITH own_writes AS MATERIALIZED (SELECT * FROM ({GRADED_WRITES}) WHERE feed = '{feed}')
    SELECT cards.*, count(grade) AS grade_rows, sum(median_usd)::DECIMAL(22,2) AS median_total
    FROM ({_upsert_graded_cards("FROM own_writes")}) cards
    LEFT JOIN ({_upsert_grade_prices("FROM own_writes")}) USING (tcgplayer_id) GROUP BY ALL"""


def _upsert_market_interest(cards: str, prices: str) -> str:
    writes = f"""
    SELECT *, interest AS interest_mx, 0 AS entry_no FROM ({INTEREST_UNPIVOT})
    JOIN ({term_request_plan(cards, prices)}) ON term = search_term WHERE job = 'market'"""
    key = "search_term, trend_date, captured_on"
    card_columns = "tcgplayer_id, card_name"
    return _upsert(
        "market_trends",
        writes,
        f"{key}, {card_columns}, interest_mx",
        key,
        card_columns,
    )


MERGE_CATALOG = _upsert(
    "catalog_cards",
    CATALOG_WRITES,
    "card_id, name, set_name, set_id, number, rarity, image_small, tcgplayer_url, release_date, "
    "last_seen",
    "card_id",
    "set_name, set_id, number, image_small, release_date",
)

_VARIANT_WRITES = f"""
SELECT * FROM ({CLEAN_PRICES}) JOIN ({CATALOG_WRITES}) USING (ingest_seq, entry_no, card_id)
"""

MERGE_VARIANT_PRICES = _upsert(
    "catalog_price_snapshots",
    _VARIANT_WRITES,
    "card_id, captured_on, variant, market_usd, low_usd, mid_usd, high_usd",
    "card_id, captured_on, variant",
)

CATALOG_INGEST = f"""
SELECT cards.*, count(variant) AS price_rows, sum(market_usd)::DECIMAL(22,2) AS market_total
FROM ({MERGE_CATALOG}) cards LEFT JOIN ({MERGE_VARIANT_PRICES}) USING (card_id) GROUP BY ALL
"""

MERGE_GRADED_CARDS = _upsert_graded_cards(GRADED_WRITES)
MERGE_GRADE_PRICES = _upsert_grade_prices(GRADED_WRITES)

WATCHED_CARDS_INGEST = _ingest_graded_feed("watch")
MOVERS_INGEST = _ingest_graded_feed("mover_detail")
GRADED_SETS_INGEST = _ingest_graded_feed("sets")
SEARCH_ARCHIVE_INGEST = _ingest_graded_feed("search")

TERM_INTEREST_INGEST = _upsert(
    "trends_snapshots",
    f"""SELECT *, 0 AS entry_no FROM ({INTEREST_UNPIVOT})
    WHERE job = 'terms' AND term IN {watched("terms")}""",
    "term, trend_date, interest",
    "term, trend_date",
)

MARKET_INTEREST_INGEST = _upsert_market_interest(
    "graded_cards", "graded_price_snapshots"
)

LISTING_INGEST = f"""
SELECT listing_id, {utc_date()} AS captured_on,
    price_mxn, sold_quantity, available_quantity, visits,
    first_value(title) OVER (PARTITION BY listing_id {NEWEST_FIRST}) AS title,
    min(fetched_at) OVER (PARTITION BY listing_id) AS first_seen,
    max(fetched_at) OVER (PARTITION BY listing_id) AS last_seen
FROM listing_results
QUALIFY row_number() OVER (PARTITION BY listing_id, {utc_date()} {NEWEST_FIRST}) = 1
"""


def _summarize_changes(table: str, value_expr: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_before,
        count(*) AS rows_after,
        (SELECT count(*) FROM (FROM {table} EXCEPT FROM new_{table})) AS rows_changed,
        sum({value_expr})::DECIMAL(22,2) AS value_total
    FROM new_{table}"""


REFRESHED_TABLES = f"""
WITH new_catalog_cards AS MATERIALIZED ({MERGE_CATALOG}),
    new_catalog_price_snapshots AS MATERIALIZED ({MERGE_VARIANT_PRICES}),
    new_graded_cards AS MATERIALIZED ({MERGE_GRADED_CARDS}),
    new_graded_price_snapshots AS MATERIALIZED ({MERGE_GRADE_PRICES}),
    new_trends_snapshots AS MATERIALIZED ({TERM_INTEREST_INGEST}),
    new_market_trends AS MATERIALIZED (
        {_upsert_market_interest("new_graded_cards", "new_graded_price_snapshots")})
"""

DAILY_REFRESH = f"""
{REFRESHED_TABLES}
{_summarize_changes("catalog_cards", "NULL::INT")}
UNION ALL {_summarize_changes("catalog_price_snapshots", "market_usd")}
UNION ALL {_summarize_changes("graded_cards", "market_usd")}
UNION ALL {_summarize_changes("graded_price_snapshots", "median_usd")}
UNION ALL {_summarize_changes("trends_snapshots", "interest")}
UNION ALL {_summarize_changes("market_trends", "interest_mx")}
"""

SNAPSHOT_STORE_SCAN = f"""
SELECT tcgplayer_id, captured_on, grade, median_usd, sales_count
FROM {recent("graded_price_snapshots", 30)} WHERE grade IN ('psa9', 'psa10', 'cgc10')
"""

MARKETPLACE_REFRESH = KEYWORD_HISTORY


def _daily_changes(
    table: str,
    writes: str,
    id_column: str,
    series_column: str | None,
    tracked_columns: str,
    price_expr: str,
) -> str:
    """Build a query that returns the daily inserts and updates to ``table``.

    Each key's latest write per day is compared with its previous load or the stored row.
    """
    key = f"{id_column}, captured_on, {series_column}" if series_column else id_column
    diff_exprs = (
        f"if({name} IS DISTINCT FROM lag({name}) OVER loads, '{name}', NULL)"
        for name in tracked_columns.split(", ")
    )
    return f"""(
    WITH states AS (
        SELECT NULL::DATE AS loaded_on, {key}, {tracked_columns} FROM {table}
        UNION ALL
        SELECT captured_on, {key}, {tracked_columns}
        FROM (SELECT *, {utc_date()} AS captured_on FROM ({writes}))
        QUALIFY row_number()
            OVER (PARTITION BY {key}, captured_on {NEWEST_FIRST}, entry_no DESC) = 1
    ), compared AS (
        SELECT *, row_number() OVER loads = 1 AS is_new, lag({price_expr}) OVER loads AS old_usd,
            concat_ws(',', {", ".join(diff_exprs)}) AS differing
        FROM states WINDOW loads AS (PARTITION BY {key} ORDER BY loaded_on NULLS FIRST)
    )
    SELECT loaded_on, '{table}' AS table_name, {id_column} AS item_id,
        {series_column or "NULL"}::VARCHAR AS series, if(is_new, 'insert', 'update') AS action,
        if(is_new, NULL, differing) AS changed_columns, old_usd, {price_expr} AS new_usd
    FROM compared WHERE loaded_on IS NOT NULL AND (is_new OR differing != ''))"""


STORE_CHANGE_LOG = " UNION ALL ".join(
    [
        _daily_changes(
            "catalog_cards",
            CATALOG_WRITES,
            "card_id",
            None,
            "name, rarity, tcgplayer_url",
            "NULL::DECIMAL(12,2)",
        ),
        _daily_changes(
            "catalog_price_snapshots",
            _VARIANT_WRITES,
            "card_id",
            "variant",
            "high_usd, low_usd, market_usd, mid_usd",
            "market_usd",
        ),
        _daily_changes(
            "graded_cards",
            GRADED_WRITES,
            "tcgplayer_id",
            None,
            "image_url, market_usd, name, rarity, set_name",
            "market_usd",
        ),
        _daily_changes(
            "graded_price_snapshots",
            f"SELECT * FROM {explode_grades(f'({GRADED_WRITES})')}",
            "tcgplayer_id",
            "grade",
            "average_usd, median_usd, sales_count",
            "median_usd",
        ),
    ]
)

ARCHIVE_SEARCH = f"""
WITH cards AS MATERIALIZED (
    {_upsert_graded_cards(f"SELECT * FROM ({GRADED_WRITES}) WHERE feed = 'search'")}
), searches AS (
    SELECT ingest_seq, request_key AS search_text,
        if(language = 'japanese', 'japanese', 'english') AS language
    FROM feed_responses WHERE feed = 'search'
), spoken AS (
    SELECT DISTINCT tcgplayer_id, language FROM ({LOOKUP_RESULTS}) JOIN searches USING (ingest_seq)
), described AS MATERIALIZED (
    SELECT tcgplayer_id, coalesce(language, 'english') AS language,
        lower(concat_ws(' ', name, set_name, number)) AS description
    FROM cards LEFT JOIN spoken USING (tcgplayer_id)
), asked AS MATERIALIZED (
    SELECT search_text, language, unnest(pieces) AS piece, len(pieces) AS needed FROM (
        SELECT DISTINCT search_text, language, list_sort(list_distinct({words("search_text")}))
            AS pieces
        FROM searches)
), found AS (
    SELECT search_text, language, tcgplayer_id FROM asked JOIN described USING (language)
    WHERE contains(description, piece)
    GROUP BY search_text, language, tcgplayer_id, needed HAVING count(*) = needed
)
SELECT search_text, language,
    row_number() OVER (PARTITION BY search_text, language ORDER BY tcgplayer_id)::INT AS rank,
    tcgplayer_id, name, set_name, number,
    count(*) OVER (PARTITION BY search_text, language) AS matches
FROM found JOIN cards USING (tcgplayer_id) QUALIFY rank <= 5
"""

WATCHLIST_PRICE_REPORT = f"""
WITH found AS (
    SELECT request_key, first(tcgplayer_id {NEWEST_FIRST}) AS found_id FROM ({LOOKUP_RESULTS})
    WHERE feed = 'watch' AND tcgplayer_id IS NOT NULL GROUP BY request_key
), entries AS (
    SELECT id AS watch_id, coalesce(found_id, nullif(tcgplayer_id, '')) AS tcgplayer_id
    FROM graded_watch
    LEFT JOIN found ON request_key = if(tcgplayer_id != '', tcgplayer_id, search_name) WHERE active
)
SELECT watch_id, grade, tcgplayer_id, count(median_usd)::INT AS priced_days,
    min(captured_on) AS first_on, arg_min(median_usd, captured_on) AS first_usd,
    max(captured_on) AS last_on, arg_max(median_usd, captured_on) AS last_usd,
    min(median_usd) AS low_usd, max(median_usd) AS high_usd
FROM entries
LEFT JOIN (FROM ({MERGE_GRADE_PRICES}) WHERE median_usd IS NOT NULL) USING (tcgplayer_id)
GROUP BY watch_id, grade, tcgplayer_id
"""
