"""DuckDB reference SQL for each stream's output after it has processed all available input."""

from __future__ import annotations

from cardtide.plans import loads_sql
from cardtide.plans.common_sql import percent
from cardtide.plans.feeds_sql import LOOKUP_RESULTS, MOVER_UNION
from cardtide.plans.prices_sql import build_quote_board

STREAM_GRADED_INGEST = f"""
SELECT prices.*, name, last_seen FROM ({loads_sql.MERGE_GRADE_PRICES}) prices
LEFT JOIN ({loads_sql.MERGE_GRADED_CARDS}) USING (tcgplayer_id)
"""

STREAM_CATALOG_INGEST = f"""
SELECT prices.*, name, set_name FROM ({loads_sql.MERGE_VARIANT_PRICES}) prices
LEFT JOIN ({loads_sql.MERGE_CATALOG}) USING (card_id)
"""

STREAM_INTEREST_INGEST = f"""
SELECT 'market_trends' AS target, search_term AS term, trend_date, captured_on, tcgplayer_id,
    interest_mx AS interest
FROM ({loads_sql.MARKET_INTEREST_INGEST})
UNION ALL
SELECT 'trends_snapshots', term, trend_date, NULL, NULL, interest
FROM ({loads_sql.TERM_INTEREST_INGEST})
"""

STREAM_MOVER_PROGRESS = f"""
WITH details AS (
    SELECT DISTINCT r.run_id, r.request_key AS tcgplayer_id, ingest_seq,
        found.fetched_at AS found_at
    FROM feed_responses r LEFT JOIN ({LOOKUP_RESULTS}) found USING (ingest_seq)
    WHERE r.feed = 'mover_detail'
)
SELECT run_id, tcgplayer_id, category, count(ingest_seq) AS attempts, min(found_at) AS resolved_at,
    CASE WHEN count(found_at) > 0 THEN 'resolved' WHEN count(ingest_seq) > 0 THEN 'failed'
        ELSE 'waiting' END AS state
FROM ({MOVER_UNION}) LEFT JOIN details USING (run_id, tcgplayer_id)
GROUP BY run_id, tcgplayer_id, category
"""

STREAM_FEED_HEALTH = """
SELECT feed, to_timestamp(floor(epoch_us(fetched_at) / 3600e6) * 3600) AS hour_start,
    count(*) AS responses, count(*) FILTER (status IS DISTINCT FROM 200) AS failures,
    count(*) FILTER (status = 429) AS throttled,
    coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM feed_responses) GROUP BY ALL
"""

STREAM_PRICE_DROP_ALERTS = f"""
SELECT *, {percent("previous_usd", "median_usd")} AS change_pct FROM (
    SELECT tcgplayer_id, grade, captured_on, median_usd,
        lag(captured_on) OVER series AS previous_on, lag(median_usd) OVER series AS previous_usd
    FROM graded_price_snapshots WHERE median_usd > 0
    WINDOW series AS (PARTITION BY tcgplayer_id, grade ORDER BY captured_on))
WHERE 10 * median_usd <= 9 * previous_usd
"""

STREAM_QUOTE_BOARD = build_quote_board(
    f"({loads_sql.MERGE_GRADE_PRICES})", f"({loads_sql.MERGE_GRADED_CARDS})"
)
