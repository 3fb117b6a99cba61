"""DuckDB reference SQL for the queries over marketplace listings."""

from __future__ import annotations

from cardtide.plans.common_sql import NEWEST_FIRST, utc_date, words
from cardtide.plans.feeds_sql import CURRENT_RATES
from cardtide.plans.prices_sql import LATEST_GRADED_QUOTES


def _latest_per_key(keys: str) -> str:
    return f"""(SELECT * FROM (SELECT *, {utc_date()} AS captured_on FROM listing_results)
    QUALIFY row_number() OVER (PARTITION BY {keys} {NEWEST_FIRST}) = 1)"""


def _pad_words(text: str) -> str:
    """Build SQL that pads each word with spaces, so ``contains`` matches on word boundaries."""
    return f"' ' || array_to_string({words(text)}, ' ') || ' '"


LISTING_UNITS_SOLD = f"""
SELECT *, greatest(last_sold::BIGINT - first_sold, 0) AS units_sold FROM (
    SELECT listing_id, min(captured_on) AS first_day, max(captured_on) AS last_day,
        arg_min(sold_quantity, captured_on) AS first_sold,
        arg_max(sold_quantity, captured_on) AS last_sold
    FROM {_latest_per_key("listing_id, captured_on")}
    WHERE captured_on >= (SELECT max({utc_date()}) FROM listing_results) - 14
        AND sold_quantity IS NOT NULL
    GROUP BY listing_id HAVING count(*) >= 2)
"""

TERM_DAILY_STATS = f"""
SELECT search_term, captured_on, count(*) AS listings,
    median(price_mxn::DOUBLE) AS median_price_mxn,
    sum(sold_quantity)::BIGINT AS sold_total
FROM {_latest_per_key("search_term, captured_on, listing_id")} GROUP BY ALL
"""

_KEYWORDS = f"""
SELECT 'term' AS kind, {_pad_words("term")} AS phrase FROM trends_watch_terms WHERE active
UNION SELECT 'set', {_pad_words("label")} FROM catalog_watch_sets WHERE active
"""

KEYWORD_RANKING = f"""
WITH keywords AS MATERIALIZED ({_KEYWORDS}), offers AS MATERIALIZED (
    SELECT {_pad_words("title")} AS title, price_mxn, coalesce(units_sold, 0) AS units
    FROM {_latest_per_key("listing_id")} LEFT JOIN ({LISTING_UNITS_SOLD}) USING (listing_id)
)
SELECT kind, trim(phrase) AS keyword, count(*) AS listings, sum(units)::BIGINT AS units_sold,
    median(price_mxn::DOUBLE) AS median_price_mxn,
    rank() OVER (PARTITION BY kind ORDER BY sum(units) DESC) AS rank
FROM keywords JOIN offers ON contains(title, phrase) WHERE trim(phrase) != '' GROUP BY kind, phrase
"""

KEYWORD_HISTORY = f"""
WITH keywords AS MATERIALIZED ({_KEYWORDS}), titles AS MATERIALIZED (
    SELECT listing_id, {_pad_words("title")} AS spaced_title FROM {_latest_per_key("listing_id")}
), seen AS MATERIALIZED (
    SELECT kind, trim(phrase) AS keyword, listing_id, captured_on, price_mxn, sold_quantity
    FROM keywords JOIN titles ON contains(spaced_title, phrase)
    JOIN {_latest_per_key("listing_id, captured_on")} USING (listing_id) WHERE keyword != ''
), days AS (
    SELECT kind, keyword, captured_on AS today, count(*) AS listings,
        median(price_mxn::DOUBLE) AS median_price_mxn
    FROM seen GROUP BY ALL
), grown AS (
    SELECT kind, keyword, today, greatest(0,
        arg_max(sold_quantity, captured_on)::BIGINT - arg_min(sold_quantity, captured_on)) AS units
    FROM days JOIN seen USING (kind, keyword)
    WHERE captured_on BETWEEN today - 14 AND today AND sold_quantity IS NOT NULL
    GROUP BY kind, keyword, today, listing_id
)
SELECT kind, keyword, today AS captured_on, listings, median_price_mxn,
    coalesce(sum(units), 0)::BIGINT AS units_sold,
    rank() OVER (PARTITION BY kind, today ORDER BY units_sold DESC) AS rank
FROM days LEFT JOIN grown USING (kind, keyword, today)
GROUP BY kind, keyword, today, listings, median_price_mxn
"""

LISTING_PRICE_CHECK = f"""
WITH offers AS MATERIALIZED (
    SELECT listing_id, price_mxn::DOUBLE / mxn AS price_usd, {_pad_words("title")} AS spaced_title,
        unnest(list_distinct({words("title")})) AS word
    FROM (SELECT *, {CURRENT_RATES} FROM {_latest_per_key("listing_id")}) WHERE price_mxn > 0
), quotes AS MATERIALIZED (
    SELECT tcgplayer_id, grade, median_usd, {words("graded_cards.name")}[1] AS word,
        {_pad_words("number")} AS spaced_number,
        lower(' ' || company || ' ' || score || ' ') AS spelled
    FROM ({LATEST_GRADED_QUOTES}) JOIN graded_cards USING (tcgplayer_id)
    WHERE grade IN ('psa9', 'psa10', 'cgc10') AND median_usd > 0
)
SELECT listing_id, tcgplayer_id, grade, price_usd, median_usd,
    CASE WHEN price_usd < median_usd * 0.85 THEN 'below_band'
        WHEN price_usd > median_usd * 0.90 THEN 'above_band' ELSE 'in_band' END AS verdict
FROM offers JOIN quotes USING (word)
WHERE trim(spaced_number) != '' AND contains(spaced_title, spaced_number)
    AND (contains(spaced_title, ' ' || grade || ' ') OR contains(spaced_title, spelled))
"""
