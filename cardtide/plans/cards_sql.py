"""DuckDB reference SQL for the card queries."""

from __future__ import annotations

from cardtide.plans.common_sql import (
    COMPANY,
    SCORE,
    cents,
    json_present,
    json_text,
    price_text,
    recent,
    words,
)
from cardtide.plans.feeds_sql import CURRENT_RATES, LOOKUP_CARDS, explode_grades

CARD_SEARCH = f"""
WITH asked AS (
    SELECT search_text, unnest(words) AS word, len(words) AS needed FROM (
        SELECT search_text, list_distinct({words("search_text")}) AS words
        FROM (SELECT DISTINCT request_key AS search_text FROM feed_responses WHERE feed = 'search'))
), known AS (
    SELECT tcgplayer_id, unnest({words("name")}) AS word FROM graded_cards
    UNION SELECT tcgplayer_id, unnest({words("set_name")}) FROM graded_cards
), found AS (
    SELECT search_text, tcgplayer_id FROM asked JOIN known USING (word)
    GROUP BY search_text, tcgplayer_id, needed HAVING count(*) = needed
)
SELECT search_text, row_number() OVER (PARTITION BY search_text ORDER BY tcgplayer_id)::INT AS rank,
    tcgplayer_id, name, set_name, count(*) OVER (PARTITION BY search_text) AS matches
FROM found JOIN graded_cards USING (tcgplayer_id) QUALIFY rank <= 5
"""

_SEARCH_RESULTS = f"({LOOKUP_CARDS}) WHERE feed = 'search'"
_CAPTION = f"""concat({json_text("card", "setName")}, ' #', {json_text("card", "cardNumber")},
    ' · ', {json_text("card", "rarity")})"""

SEARCH_RESULT_CARDS = f"""
SELECT ingest_seq, entry_no, request_key AS search_text, tcgplayer_id, name, {_CAPTION} AS caption,
    coalesce({json_present("card", "imageCdnUrl400")}, {json_text("card", "imageCdnUrl200")})
        AS image_url,
    market_usd, coalesce(grades, 0)::INT AS grades, {price_text("market_usd")} AS price_text
FROM (
    SELECT *, {cents(json_present("card", "prices.market"))} AS market_usd, {CURRENT_RATES}
    FROM {_SEARCH_RESULTS})
LEFT JOIN (SELECT ingest_seq, entry_no, count(*) AS grades FROM {explode_grades(_SEARCH_RESULTS)} GROUP BY ALL)
    USING (ingest_seq, entry_no)
"""

SEARCH_GRADE_SHEET = f"""
SELECT ingest_seq, entry_no, grade, name, {_CAPTION} AS caption,
    {COMPANY} AS company, {SCORE} AS score, median_usd, sales_count,
    {price_text("median_usd")} AS price_text,
    row_number() OVER (PARTITION BY ingest_seq, entry_no
        ORDER BY coalesce(median_usd, 0) DESC, grade)::INT AS rank
FROM (SELECT *, {CURRENT_RATES} FROM {explode_grades(_SEARCH_RESULTS)})
"""

APPROX_TOP_SEARCHES = """
SELECT lower(trim(request_key, ' ')) AS search_text, count(DISTINCT ingest_seq) AS searches
FROM feed_responses WHERE feed = 'search' GROUP BY search_text
QUALIFY 200 * searches >= sum(searches) OVER ()
"""

CARD_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT {json_present("card", "tcgPlayerId")} AS one,
        {json_present("card", "id")} AS other
    FROM ({LOOKUP_CARDS}) WHERE one IS NOT NULL AND other IS NOT NULL
), edges AS (SELECT one, other FROM links UNION SELECT other, one FROM links),
reach (card_key, reached) AS (
    SELECT id, id FROM (SELECT one AS id FROM edges UNION SELECT tcgplayer_id FROM graded_cards)
    UNION SELECT card_key, other FROM reach JOIN edges ON one = reached
)
SELECT card_key, min(reached) AS group_key, count(*) AS group_size,
    count(tcgplayer_id) AS stored_cards
FROM reach LEFT JOIN graded_cards ON tcgplayer_id = reached GROUP BY card_key
"""

_PRINTING_KEYS = """nullif(lower(trim(set_name, ' ')), '') AS set_key,
    nullif(ltrim(lower(trim(split_part(number, '/', 1), ' ')), '0'), '') AS number_key"""

UNITED_PRICE_HISTORY = f"""
WITH ids AS MATERIALIZED (
    SELECT card_key, group_key, group_size, {_PRINTING_KEYS}
    FROM ({CARD_IDENTITY_GROUPS}) LEFT JOIN graded_cards ON card_key = tcgplayer_id
), same_card AS (
    SELECT a.card_key, min(b.card_key) AS least_id FROM ids a JOIN ids b USING (group_key)
    WHERE coalesce(a.set_key = b.set_key AND a.number_key = b.number_key, a.group_size = 2)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT coalesce(least_id, tcgplayer_id) AS group_key, captured_on, grade, tcgplayer_id,
        median_usd, sales_count
    FROM graded_price_snapshots LEFT JOIN same_card ON card_key = tcgplayer_id
    WHERE median_usd IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY group_key, captured_on, grade
    ORDER BY sales_count DESC NULLS LAST, tcgplayer_id) = 1
"""

CATALOG_LINK = f"""
WITH linked AS (
    SELECT tcgplayer_id, min(card_id) AS card_id, count(card_id) AS matches
    FROM (SELECT tcgplayer_id, {_PRINTING_KEYS} FROM graded_cards)
    LEFT JOIN (SELECT card_id, {_PRINTING_KEYS} FROM catalog_cards) USING (set_key, number_key)
    GROUP BY tcgplayer_id
), raw AS (
    SELECT card_id, max(market_usd) AS raw_usd FROM {recent("catalog_price_snapshots")} GROUP BY ALL
), top_grade AS (
    SELECT tcgplayer_id, median_usd AS psa10_usd FROM {recent("graded_price_snapshots")}
    WHERE grade = 'psa10'
)
SELECT linked.*, raw_usd, psa10_usd, (psa10_usd - raw_usd)::DECIMAL(13,2) AS spread_usd
FROM linked LEFT JOIN raw USING (card_id) LEFT JOIN top_grade USING (tcgplayer_id)
"""

_AUDIT_CHECKS = {
    "graded_price_snapshots": {
        "grade_orphan": "tcgplayer_id NOT IN (SELECT tcgplayer_id FROM graded_cards)",
        "grade_unpriced": "median_usd IS NULL",
        "grade_not_positive": "median_usd <= 0",
    },
    "catalog_price_snapshots": {
        "variant_orphan": "card_id NOT IN (SELECT card_id FROM catalog_cards)",
        "variant_unpriced": "market_usd IS NULL",
        "variant_inverted": "low_usd > high_usd",
    },
    "graded_cards": {
        "graded_stale": f"""tcgplayer_id NOT IN (
            SELECT tcgplayer_id FROM {recent("graded_price_snapshots")})""",
        "graded_ambiguous": "count(*) OVER (PARTITION BY name, set_name, image_url) > 1",
    },
    "catalog_cards": {
        "catalog_stale": f"""card_id NOT IN
            (SELECT card_id FROM {recent("catalog_price_snapshots")})""",
    },
}

STORE_AUDIT = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS check_name, count(*) AS rows_checked,
        count(*) FILTER (flagged) AS rows_flagged
    FROM (SELECT {condition} AS flagged FROM {table})"""
    for table, checks in _AUDIT_CHECKS.items()
    for name, condition in checks.items()
)

TABLE_SCAN = "SELECT * FROM graded_price_snapshots"
