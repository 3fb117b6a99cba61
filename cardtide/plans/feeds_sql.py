"""DuckDB reference SQL for the queries over raw feed data."""

from __future__ import annotations

from cardtide.plans.common_sql import (
    NEWEST_FIRST,
    cents,
    json_present,
    json_text,
    number,
    utc_date,
    whole_number,
)


def _text(path: str) -> str:
    return json_text("card", path)


def _non_empty_field(path: str) -> str:
    return json_present("card", path)


RESPONSES = """
SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
FROM (SELECT DISTINCT * FROM feed_responses)
"""

RESPONSE_VALIDATION = f"""
SELECT ingest_seq, feed, request_key, {utc_date()} AS captured_on, copies,
    length(body)::INT AS body_chars,
    CASE WHEN status IS NULL THEN 'no_answer' WHEN status != 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'malformed'
        WHEN json_type(payload) IN ('ARRAY', 'OBJECT') AND length(payload) > 2 THEN 'ok'
        ELSE 'empty' END AS outcome
FROM (SELECT *, json_extract(doc, if(feed = 'fx', '$.rates', '$.data')) AS payload
    FROM ({RESPONSES}))
JOIN (SELECT ingest_seq, count(*) AS copies FROM feed_responses GROUP BY ALL) USING (ingest_seq)
"""

PAGES = f"""
WITH listed AS (
    SELECT *, coalesce(json_array_length(doc, '$.data'), 0)::BIGINT AS size,
        coalesce(page >= 1 AND status = 200 AND size > 0, false) AS good,
        good AND if(feed = 'sets', size >= 50, page::BIGINT * 250
            < coalesce({whole_number(json_text("doc", "totalCount"), "BIGINT")}, 0)) AS is_full
    FROM ({RESPONSES}) WHERE feed IN ('catalog', 'sets')
), fetches AS (
    SELECT run_id, feed, request_key, coalesce(list(page) FILTER (is_full), []) AS full_pages
    FROM listed GROUP BY ALL
)
SELECT listed.*,
    list_min([p FOR p IN range(1, len(full_pages) + 2) IF NOT list_contains(full_pages, p)])::INT
        AS last_page,
    good AND page <= last_page AS is_accepted
FROM listed JOIN fetches USING (run_id, feed, request_key)
"""

PAGE_COMPLETENESS = f"""
SELECT run_id, feed, request_key, count(*) FILTER (is_accepted) AS accepted,
    sum(if(is_accepted, size, 0))::BIGINT AS entries, last_page,
    CASE WHEN bool_or(page = last_page AND good) THEN 'complete'
        WHEN bool_or(page = last_page AND status = 200 AND doc IS NOT NULL) THEN 'empty'
        WHEN bool_or(page = last_page) THEN 'failed' ELSE 'missing' END AS ending
FROM ({PAGES}) GROUP BY run_id, feed, request_key, last_page
"""


def _explode_entries(
    responses: str, items_expr: str = "json_extract(doc, '$.data[*]')"
) -> str:
    return f"""(
    SELECT ingest_seq, run_id, feed, request_key, fetched_at,
        generate_subscripts(items, 1)::INT AS entry_no, unnest(items) AS card
    FROM (SELECT *, {items_expr} AS items FROM {responses}))"""


def _explode_price_map(cards: str, path: str, key_expr: str) -> str:
    """Build SQL that explodes each card's price map, keeping the last JSON object per key."""
    return f"""(
    SELECT *, {key_expr} AS member FROM (
        SELECT *, unnest(keys) AS raw_key, generate_subscripts(keys, 1) AS place,
            unnest(json_extract(card, '$.{path}.*')) AS price
        FROM (SELECT *, json_keys(card, '$.{path}') AS keys FROM {cards}))
    WHERE json_type(price) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY ingest_seq, entry_no, {key_expr} ORDER BY place DESC) = 1)"""


_YEAR_PATTERN = "[1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9]"

FLATTEN_CATALOG = f"""
SELECT ingest_seq, entry_no, request_key, fetched_at, {_text("id")} AS card_id,
    {_text("name")} AS name, {_text("set.name")} AS set_name, {_text("set.id")} AS set_id,
    {_text("number")} AS number, {_text("rarity")} AS rarity,
    {_text("images.small")} AS image_small, {_text("tcgplayer.url")} AS tcgplayer_url,
    try_cast(regexp_extract(replace({_text("set.releaseDate")}, '/', '-'),
        '^({_YEAR_PATTERN})-[0-9]{{2}}-[0-9]{{2}}$') AS DATE) AS release_date
FROM {_explode_entries(f"({PAGES}) WHERE feed = 'catalog' AND is_accepted")}
WHERE {_non_empty_field("id")} IS NOT NULL
"""

_CATALOG_ENTRIES = _explode_entries(
    f"({RESPONSES}) WHERE feed = 'catalog' AND status = 200"
)

CLEAN_PRICES = f"""
SELECT ingest_seq, entry_no, member AS variant, {_text("id")} AS card_id,
    {cents(json_text("price", "market"))} AS market_usd,
    {cents(json_text("price", "low"))} AS low_usd,
    {cents(json_text("price", "mid"))} AS mid_usd, {cents(json_text("price", "high"))} AS high_usd
FROM {_explode_price_map(_CATALOG_ENTRIES, "tcgplayer.prices", "raw_key")}
"""

_CARD_ID = f"coalesce({_non_empty_field('tcgPlayerId')}, {_non_empty_field('id')})"

_LOOKUP_ENTRIES = _explode_entries(
    f"({RESPONSES}) WHERE feed IN ('watch', 'mover_detail', 'search') AND status = 200",
    """if(json_type(doc, '$.data') = 'OBJECT',
        [json_extract(doc, '$.data')], json_extract(doc, '$.data[*]'))""",
)

LOOKUP_CARDS = f"""
SELECT *, {_CARD_ID} AS tcgplayer_id, {_text("name")} AS name FROM {_LOOKUP_ENTRIES}
WHERE (feed = 'search' OR entry_no = 1) AND json_type(card) = 'OBJECT' AND len(json_keys(card)) > 0
"""

LOOKUP_RESULTS = f"""
SELECT ingest_seq, entry_no, run_id, feed, request_key, fetched_at, tcgplayer_id, name
FROM ({LOOKUP_CARDS})
"""

# Mover categories in priority order.
_CATEGORIES = """['mostActive', 'volumeMovers', 'percentageGainers', 'percentageDroppers',
    'dollarGainers', 'dollarDroppers', 'newHighs', 'newLows', 'volatilityLeaders', 'risingStars',
    'fallingKnives']"""

_MOVER_ENTRIES = _explode_entries(
    f"""({RESPONSES})
    WHERE feed = 'mover_list' AND status = 200 AND list_contains({_CATEGORIES}, request_key)""",
    "json_extract(json_extract(doc, '/data/' || request_key), '$[*]')",
)

MOVER_LISTS = f"""
SELECT run_id, {_non_empty_field("tcgPlayerId")} AS tcgplayer_id, request_key AS category, fetched_at,
    ingest_seq, entry_no, {_text("name")} AS name, {_text("setName")} AS set_name,
    {_text("cardNumber")} AS number, {_text("rarity")} AS rarity, {_text("imageUrl")} AS image_url,
    {cents(_text("currentPrice"))} AS list_usd
FROM {_MOVER_ENTRIES} WHERE tcgplayer_id IS NOT NULL
"""

MOVERS = f"""
SELECT *, count(*) OVER (PARTITION BY run_id, tcgplayer_id) AS mentions
FROM (SELECT *, {_non_empty_field("tcgPlayerId")} AS tcgplayer_id FROM {_MOVER_ENTRIES})
WHERE tcgplayer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, tcgplayer_id
    ORDER BY list_position({_CATEGORIES}, request_key), fetched_at, ingest_seq, entry_no) = 1
"""

MOVER_UNION = f"""
SELECT run_id, tcgplayer_id, request_key AS category, entry_no, {_text("name")} AS name,
    {cents(_text("currentPrice"))} AS list_usd, mentions
FROM ({MOVERS})
"""

ACTIVE_WATCHLISTS = """
SELECT 'sets' AS watchlist, id AS watch_id, set_id AS request_key, label
FROM catalog_watch_sets WHERE active
UNION ALL
SELECT 'cards', id, if(tcgplayer_id != '', tcgplayer_id, search_name), label
FROM graded_watch WHERE active
UNION ALL
SELECT 'terms', id, term, label FROM trends_watch_terms WHERE active
"""


def watched(watchlist: str) -> str:
    return f"(SELECT request_key FROM ({ACTIVE_WATCHLISTS}) WHERE watchlist = '{watchlist}')"


WATCH_LOOKUP_OUTCOMES = f"""
WITH expected AS (
    SELECT
        unnest((SELECT list(DISTINCT run_id) FROM feed_responses WHERE feed = 'watch')) AS run_id,
        watch_id, request_key
    FROM ({ACTIVE_WATCHLISTS}) WHERE watchlist = 'cards'
)
SELECT run_id, watch_id, request_key AS lookup_text,
    CASE WHEN count(tcgplayer_id) > 0 THEN 'saved' WHEN count(ingest_seq) > 0 THEN 'no_id'
        ELSE 'no_result' END AS outcome,
    first(tcgplayer_id {NEWEST_FIRST}) FILTER (tcgplayer_id IS NOT NULL) AS found_id
FROM expected
LEFT JOIN (SELECT * FROM ({LOOKUP_RESULTS}) WHERE feed = 'watch') USING (run_id, request_key)
GROUP BY run_id, watch_id, request_key
"""

_WRITE_COLUMNS = "ingest_seq, entry_no, feed, fetched_at, run_id, request_key, card"
_IMAGE_URL = (
    f"{_non_empty_field('imageCdnUrl400')}, {_non_empty_field('imageCdnUrl200')}"
)
_RAW_CARD_FIELDS = f"""{_CARD_ID}, {_text("name")}, {_text("setName")}, {_text("cardNumber")},
    {_text("rarity")}, coalesce({_non_empty_field("imageCdnUrl400")}, {_text("imageCdnUrl200")})"""


def _coalesce_with_list_entry(field: str) -> str:
    return f"coalesce({_non_empty_field(field)}, {json_text('listed', field)})"


GRADED_WRITES = f"""
WITH lookups AS MATERIALIZED ({LOOKUP_CARDS}), writes AS (
    SELECT {_WRITE_COLUMNS}, tcgplayer_id, name,
        coalesce({_non_empty_field("setName")}, {_text("set.name")}) AS set_name,
        coalesce({_non_empty_field("cardNumber")}, {_text("number")}) AS number,
        {_text("rarity")} AS rarity,
        coalesce({_IMAGE_URL}, {_text("images.small")}) AS image_url, {_text("prices.market")} AS market
    FROM lookups WHERE feed = 'watch' AND request_key IN {watched("cards")}
    UNION ALL
    SELECT {_WRITE_COLUMNS}, request_key, {_coalesce_with_list_entry("name")}, {_coalesce_with_list_entry("setName")},
        {_coalesce_with_list_entry("cardNumber")}, {_coalesce_with_list_entry("rarity")},
        coalesce({_IMAGE_URL}, {json_text("listed", "imageUrl")}),
        coalesce({_non_empty_field("prices.market")}, {json_text("listed", "currentPrice")})
    FROM lookups
    JOIN (SELECT run_id, tcgplayer_id AS request_key, card AS listed FROM ({MOVERS}))
        USING (run_id, request_key)
    WHERE feed = 'mover_detail'
    UNION ALL
    SELECT {_WRITE_COLUMNS}, {_RAW_CARD_FIELDS}, {_text("prices.market")}
    FROM {_explode_entries(f"({PAGES}) WHERE feed = 'sets' AND is_accepted")}
    UNION ALL
    SELECT {_WRITE_COLUMNS}, {_RAW_CARD_FIELDS}, {_non_empty_field("prices.market")} FROM lookups WHERE feed = 'search'
)
SELECT * EXCLUDE (market), {cents("market")} AS market_usd
FROM writes WHERE tcgplayer_id IS NOT NULL
"""

GRADED_FEED_UNION = f"""
SELECT ingest_seq, entry_no, feed, fetched_at, {utc_date()} AS captured_on, tcgplayer_id, name,
    set_name, number, rarity, image_url, market_usd
FROM ({GRADED_WRITES})
"""

_CARD_COLUMNS = "tcgplayer_id, name, set_name, number, rarity, image_url, market_usd"

GRADED_SET_PAGES = f"""
SELECT ingest_seq, entry_no, run_id, request_key, {_CARD_COLUMNS}
FROM ({GRADED_WRITES}) WHERE feed = 'sets'
"""

ENRICH_MOVERS = f"""
SELECT ingest_seq, run_id, fetched_at, {_CARD_COLUMNS}
FROM ({GRADED_WRITES}) WHERE feed = 'mover_detail'
"""


def explode_grades(cards: str) -> str:
    """Build SQL that explodes each card row into one row per grade."""
    grade_expr = "replace(replace(lower(raw_key), '.', ''), '_', '')"
    return f"""(
    SELECT *, member AS grade, {cents(json_text("price", "medianPrice"))} AS median_usd,
        {cents(json_text("price", "averagePrice"))} AS average_usd,
        {whole_number(json_text("price", "count"), "INT")} AS sales_count
    FROM {_explode_price_map(cards, "ebay.salesByGrade", grade_expr)})"""


EXPLODE_GRADE_PRICES = f"""
SELECT ingest_seq, entry_no, grade, tcgplayer_id, fetched_at, median_usd, average_usd, sales_count
FROM {explode_grades(f"({GRADED_WRITES})")}
"""

CARD_CHANGE_HISTORY = f"""
WITH marked AS (
    SELECT *, [name, set_name, rarity] IS DISTINCT FROM lag([name, set_name, rarity])
        OVER (PARTITION BY tcgplayer_id ORDER BY fetched_at, ingest_seq, entry_no) AS changed
    FROM ({GRADED_FEED_UNION})
), numbered AS (
    SELECT *, count(*) FILTER (changed)
        OVER (PARTITION BY tcgplayer_id ORDER BY fetched_at, ingest_seq, entry_no) AS version
    FROM marked
)
SELECT tcgplayer_id, version, name, set_name, rarity, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY tcgplayer_id ORDER BY version) AS valid_to,
    count(*) AS writes
FROM numbered GROUP BY tcgplayer_id, version, name, set_name, rarity
"""

INTEREST_UNPIVOT = """
WITH requested AS (
    SELECT DISTINCT * FROM (
        SELECT *, unnest(if(job = 'market', string_split(request_key, '|'), [request_key])) AS term
        FROM interest_frames WHERE NOT failed AND trend_date IS NOT NULL)
    WHERE term != '' OR job != 'market'
), chosen AS (
    SELECT *, [c FOR c IN cells IF c.name = term] AS own, len(own) = 0 AS borrowed,
        if(borrowed, [c FOR c IN cells IF c.name NOT IN ('isPartial', 'date')], own)[1].value
            AS value
    FROM requested
)
SELECT ingest_seq, term, trend_date, run_id, job, fetched_at,
    try_cast(trunc(value) AS INT) AS interest, borrowed
FROM chosen WHERE try_cast(trunc(value) AS INT) IS NOT NULL
"""


def _parse_rate(currency: str, default: float) -> str:
    raw_rate = f"json_extract(doc, '$.rates.{currency}')::VARCHAR"
    return f"""CASE WHEN {raw_rate} = 'true' THEN 1
        WHEN {raw_rate} NOT IN ('null', 'false', '""', '[]', '{{}}', '0', '0.0', '-0.0')
        THEN {number(json_text("doc", f"rates.{currency}"))} ELSE {default} END"""


FX_RATES = f"""
SELECT ingest_seq, fetched_at, if(isfinite(pesos) AND isfinite(yen), pesos, 18.5) AS mxn,
    if(isfinite(pesos) AND isfinite(yen), yen, 150) AS jpy,
    row_number() OVER ({NEWEST_FIRST}) = 1 AS is_current
FROM (SELECT *, {_parse_rate("MXN", 18.5)} AS pesos, {_parse_rate("JPY", 150)} AS yen
    FROM ({RESPONSES}) WHERE feed = 'fx')
"""

CURRENT_RATES = f"""
    coalesce((SELECT mxn FROM ({FX_RATES}) WHERE is_current), 18.5) AS mxn,
    coalesce((SELECT jpy FROM ({FX_RATES}) WHERE is_current), 150) AS jpy
"""

CATALOG_WRITES = (
    f"SELECT * FROM ({FLATTEN_CATALOG}) WHERE request_key IN {watched('sets')}"
)

FEED_RUN_SUMMARY = f"""
WITH responses AS MATERIALIZED ({RESPONSES}), writes AS MATERIALIZED ({GRADED_WRITES}),
counts AS (
    SELECT if(feed LIKE 'mover%', 'movers', feed) AS job, run_id, 0 AS saved,
        if(feed = 'sets', NULL, 0) AS failed, if(feed LIKE 'mover%', 0, NULL) AS with_grades
    FROM responses WHERE feed IN ('catalog', 'watch', 'sets', 'mover_list', 'mover_detail')
    UNION ALL
    SELECT 'catalog', run_id, 1, 0, NULL FROM ({CATALOG_WRITES}) JOIN responses USING (ingest_seq)
    UNION ALL
    SELECT 'catalog', run_id, 0, 1, NULL FROM {watched("sets")} JOIN (
        SELECT DISTINCT run_id, request_key FROM responses
        WHERE feed = 'catalog' AND status = 200 AND doc IS NULL) USING (request_key)
    UNION ALL
    SELECT 'watch', run_id, (outcome = 'saved')::INT, (outcome != 'saved')::INT, NULL
    FROM ({WATCH_LOOKUP_OUTCOMES})
    UNION ALL
    SELECT 'sets', run_id, 1, NULL, NULL FROM writes WHERE feed = 'sets'
    UNION ALL
    SELECT 'movers', run_id, 0, 1, 0 FROM ({MOVERS})
    UNION ALL
    SELECT 'movers', run_id, 1, -1, 0 FROM writes WHERE feed = 'mover_detail'
    GROUP BY run_id, tcgplayer_id
    UNION ALL
    SELECT 'movers', run_id, 0, 0, 1 FROM {explode_grades("writes")} WHERE feed = 'mover_detail'
    GROUP BY run_id, tcgplayer_id
)
SELECT job, run_id, sum(saved)::BIGINT AS saved, sum(failed)::BIGINT AS failed,
    sum(with_grades)::BIGINT AS with_grades,
    if(job = 'catalog', sum(failed) < (SELECT count(*) FROM {watched("sets")}), sum(saved) > 0)
        AS succeeded
FROM counts GROUP BY job, run_id
"""

INTEREST_RUN_SUMMARY = f"""
WITH requests AS (
    SELECT job, run_id, request_key, bool_and(failed) AS refused FROM interest_frames GROUP BY ALL
), points AS MATERIALIZED ({INTEREST_UNPIVOT}), runs AS (
    SELECT job, run_id, count(*) FILTER (refused) AS refusals FROM requests GROUP BY ALL
), counted AS (
    SELECT job, run_id, refusals, if(job = 'terms',
        (SELECT count(*) FROM {watched("terms")} JOIN requests r USING (request_key)
            WHERE r.job = 'terms' AND r.run_id = runs.run_id AND NOT refused),
        (SELECT count(DISTINCT term) FROM points p
            WHERE p.job = 'market' AND p.run_id = runs.run_id)
    ) AS saved
    FROM runs WHERE job IN ('terms', 'market')
)
SELECT job, run_id, saved,
    if(job = 'terms', (SELECT count(*) FROM {watched("terms")}) - saved, refusals) AS failed,
    saved > 0 AS succeeded
FROM counted
"""

REFETCH_PLAN = f"""
WITH tried AS (
    SELECT run_id, feed, request_key, max(fetched_at) AS last_tried,
        count(doc) FILTER (status = 200) AS answers
    FROM ({RESPONSES}) WHERE feed != 'search' GROUP BY run_id, feed, request_key
    QUALIFY rank() OVER (PARTITION BY feed, request_key ORDER BY last_tried DESC, run_id DESC) = 1
), unanswered AS (
    SELECT feed, request_key, last_page AS page, ending AS reason, run_id, last_tried
    FROM tried JOIN ({PAGE_COMPLETENESS}) USING (run_id, feed, request_key)
    WHERE ending IN ('failed', 'missing')
    UNION ALL
    SELECT feed, request_key, 1, 'failed', run_id, last_tried
    FROM tried WHERE feed NOT IN ('catalog', 'sets') AND answers = 0
), refused AS (
    SELECT run_id, feed, request_key, if(feed IN ('catalog', 'sets'), page, 1) AS asked
    FROM feed_responses
    QUALIFY row_number() OVER (PARTITION BY run_id, feed, request_key, asked {NEWEST_FIRST}) = 1
        AND status < 500 AND status != 429
)
SELECT * FROM unanswered
ANTI JOIN (SELECT *, asked AS page FROM refused) USING (run_id, feed, request_key, page)
WHERE CASE feed WHEN 'catalog' THEN request_key IN {watched("sets")}
    WHEN 'watch' THEN request_key IN {watched("cards")} ELSE true END
"""

WATCHLIST_SUGGESTIONS = f"""
WITH found AS MATERIALIZED ({LOOKUP_RESULTS}), followed AS (
    SELECT tcgplayer_id FROM found WHERE feed = 'watch' AND request_key IN {watched("cards")}
    UNION FROM {watched("cards")}
), searched AS (
    SELECT tcgplayer_id, count(DISTINCT ingest_seq) AS searches, max(fetched_at) AS last_searched
    FROM found ANTI JOIN followed USING (tcgplayer_id)
    WHERE feed = 'search' AND tcgplayer_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY searches DESC, tcgplayer_id)::INT AS rank, *
FROM searched QUALIFY rank <= 50
"""
