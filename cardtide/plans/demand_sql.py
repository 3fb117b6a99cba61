"""DuckDB reference SQL for the sales and search interest queries."""

from __future__ import annotations

from cardtide.plans.common_sql import recent
from cardtide.plans.feeds_sql import INTEREST_UNPIVOT

_LATEST_CAPTURE = recent("market_trends")
_DIGITS_PATTERN = r"\p{Nd}+"

# Parenthesised words in a card name that are kept in its search term.
_EDITION_WORDS = """['vmax', 'vstar', 'ex', 'gx', 'v', 'alt', 'art', 'secret', 'full', 'alternate',
    'shining', 'mega']"""


def _remove_words(text: str, pattern: str) -> str:
    tokens = rf"regexp_extract_all({text}, '[\pL\pN_]+|[^\pL\pN_]+')"
    cleaned_tokens = (
        f"[if(regexp_full_match(run, '{pattern}'), ' ', run) FOR run IN {tokens}]"
    )
    return f"coalesce(array_to_string({cleaned_tokens}, ''), '')"


def _split_on_whitespace(text: str) -> str:
    return rf"regexp_extract_all({text}, '[^\s\pZ\x0B\x85]+')"


def _with_search_term(cards_table: str) -> str:
    normalised_name = r"translate(regexp_replace(lower(name), '\p{Nd}+/\p{Nd}+', ' ', 'g'), '-/', '  ')"
    title = r"replace(regexp_replace(uncoded, '\([^)]*\)', ' ', 'g'), '''s', '')"
    parentheticals = r"coalesce(array_to_string(regexp_extract_all(uncoded, '\(([^)]*)\)', 1), ' '), '')"
    return rf"""(
    SELECT *, coalesce(array_to_string((title || [word FOR word IN remarks
        IF list_contains({_EDITION_WORDS}, word) AND NOT list_contains(title, word)])[:4], ' '), '')
        AS search_term
    FROM (SELECT *, {_split_on_whitespace(_remove_words(title, _DIGITS_PATTERN))} AS title, {_split_on_whitespace(parentheticals)} AS remarks
        FROM (SELECT *, {_remove_words(normalised_name, "[a-z]{1,3}" + _DIGITS_PATTERN)} AS uncoded FROM {cards_table})))"""


def _sales_by_card(cards_table: str, prices_table: str) -> str:
    return f"""SELECT tcgplayer_id, name, max(sales_count) AS sales
    FROM {recent(prices_table)} JOIN {cards_table} USING (tcgplayer_id) GROUP BY ALL"""


def _top_sellers(cards_table: str, prices_table: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY sales DESC NULLS LAST, tcgplayer_id)::INT AS rank, *
    FROM ({_sales_by_card(cards_table, prices_table)}) QUALIFY rank <= 40"""


def term_request_plan(cards_table: str, prices_table: str) -> str:
    return f"""
    SELECT search_term, arg_min(tcgplayer_id, rank) AS tcgplayer_id,
        arg_min(name, rank) AS card_name,
        min(rank) AS card_rank, row_number() OVER (ORDER BY min(rank))::INT AS term_no,
        ((row_number() OVER (ORDER BY min(rank)) - 1) // 5)::INT AS batch
    FROM {_with_search_term(f"({_top_sellers(cards_table, prices_table)})")}
    WHERE search_term != '' GROUP BY search_term"""


SALES_BY_CARD = _sales_by_card("graded_cards", "graded_price_snapshots")
TOP_SELLERS = _top_sellers("graded_cards", "graded_price_snapshots")
TERM_REQUEST_PLAN = term_request_plan("graded_cards", "graded_price_snapshots")

SEARCH_TERMS = (
    f"SELECT tcgplayer_id, name, search_term FROM {_with_search_term('graded_cards')}"
)

SALES_BY_NAME = f"""
SELECT name AS card_name, max(sales_count) AS sales, count(DISTINCT tcgplayer_id) AS cards
FROM {recent("graded_price_snapshots")} JOIN graded_cards USING (tcgplayer_id) GROUP BY ALL
"""

MEAN_INTEREST = f"""
SELECT card_name, search_term, trend_date AS last_trend_date,
    avg(interest_mx) OVER (PARTITION BY search_term) AS mean_interest
FROM {_LATEST_CAPTURE}
QUALIFY row_number() OVER (PARTITION BY card_name ORDER BY trend_date DESC, search_term) = 1
"""

DEMAND_INTEREST_RANKING = f"""
SELECT means.card_name, search_term, sales, printf('%.0f', mean_interest)::INT AS interest
FROM ({MEAN_INTEREST}) means
LEFT JOIN ({SALES_BY_NAME}) sold ON means.card_name IS NOT DISTINCT FROM sold.card_name
WHERE mean_interest > 0.5
"""

INTEREST_COMPARISON = f"""
SELECT trend_date, card_name, avg(interest_mx) AS interest FROM {_LATEST_CAPTURE}
WHERE card_name IS NOT NULL AND interest_mx IS NOT NULL AND search_term IN (
    SELECT search_term FROM ({MEAN_INTEREST}) WHERE card_name IS NOT NULL
    ORDER BY card_name LIMIT 4)
GROUP BY ALL
"""

INTEREST_PRICE_CORRELATION = f"""
SELECT search_term, points.tcgplayer_id, lag_days, count(*)::INT AS pairs,
    CASE WHEN min(interest_mx) = max(interest_mx) OR min(median_usd) = max(median_usd) THEN NULL
        WHEN abs(corr(interest_mx, median_usd)) <= 1e-9 THEN 0
        ELSE corr(interest_mx, median_usd) END AS correlation
FROM (SELECT *, unnest([0, 7]) AS lag_days FROM {_LATEST_CAPTURE}) points
JOIN graded_price_snapshots prices
    ON prices.tcgplayer_id = points.tcgplayer_id AND prices.captured_on = trend_date + lag_days
WHERE interest_mx IS NOT NULL AND grade = 'psa10' AND median_usd > 0
GROUP BY search_term, points.tcgplayer_id, lag_days HAVING count(*) >= 5
"""

INTEREST_REVISIONS = """
WITH captures AS (
    SELECT search_term, captured_on,
        lag(captured_on) OVER (PARTITION BY search_term ORDER BY captured_on) AS previous_on
    FROM market_trends GROUP BY search_term, captured_on
), shared AS (
    SELECT captures.*, later.interest_mx::BIGINT AS revised, earlier.interest_mx AS former
    FROM captures JOIN market_trends later USING (search_term, captured_on)
    JOIN market_trends earlier ON earlier.search_term = later.search_term
        AND earlier.trend_date = later.trend_date AND earlier.captured_on = previous_on
    WHERE revised IS NOT NULL AND former IS NOT NULL
)
SELECT search_term, captured_on, previous_on, count(revised)::INT AS shared_dates,
    (count(*) FILTER (revised != former))::INT AS revised_dates,
    avg(abs(revised - former)) AS mean_abs_change,
    sum(former) / nullif(sum(revised), 0) AS scale_factor
FROM captures LEFT JOIN shared USING (search_term, captured_on, previous_on)
WHERE previous_on IS NOT NULL GROUP BY ALL
"""

_ITERATION_CTES = "".join(f""", offsets{n} AS (
    SELECT ingest_seq, avg(y - level) AS shift FROM seen JOIN levels{n} USING (term) GROUP BY ALL
), levels{n + 1} AS MATERIALIZED (
    SELECT term, count(*) AS frames, avg(y - shift) AS level
    FROM seen JOIN offsets{n} USING (ingest_seq) GROUP BY ALL
)""" for n in range(10))

INTEREST_COMMON_SCALE = f"""
WITH seen AS MATERIALIZED (
    SELECT ingest_seq, term, ln(avg(interest)) AS y FROM ({INTEREST_UNPIVOT})
    WHERE job = 'market' AND NOT borrowed GROUP BY ingest_seq, term HAVING avg(interest) > 0
    QUALIFY count(*) OVER (PARTITION BY ingest_seq) >= 2
), levels0 AS (SELECT DISTINCT term, 0 AS level FROM seen){_ITERATION_CTES}
SELECT term, frames, exp(level) AS popularity FROM levels10
"""
