"""DuckDB reference SQL for the current price and recent price change queries."""

from __future__ import annotations

from cardtide.plans.common_sql import COMPANY, SCORE, percent, price_text, recent
from cardtide.plans.feeds_sql import CURRENT_RATES

_LATEST_GRADED_PRICES = (
    f"{recent('graded_price_snapshots')} JOIN graded_cards USING (tcgplayer_id)"
)

LATEST_GRADED_QUOTES = f"""
SELECT tcgplayer_id, grade, captured_on, name, set_name, {COMPANY} AS company, {SCORE} AS score,
    median_usd, sales_count
FROM {_LATEST_GRADED_PRICES} WHERE median_usd IS NOT NULL
"""

_FACETS = """
SELECT 'company' AS scope, company, score, count(*) AS quotes,
    dense_rank() OVER (ORDER BY company)::INT AS company_rank,
    rank() OVER (PARTITION BY company ORDER BY score DESC)::INT AS score_rank
FROM quotes GROUP BY company, score
UNION ALL
SELECT 'all', '*', score, count(*), 0, rank() OVER (ORDER BY score DESC)::INT
FROM quotes GROUP BY score
"""

GRADE_FACETS = f"""
WITH quotes AS ({LATEST_GRADED_QUOTES}), facets AS ({_FACETS})
SELECT *, scope = 'company' AND score_rank = 1
    AND if('PSA' IN (SELECT company FROM quotes), company = 'PSA', company_rank = 1) AS is_default
FROM facets
"""

BUDGET_SCREEN = f"""
SELECT tcgplayer_id, grade, name, set_name, company, score, median_usd, sales_count,
    {price_text("median_usd")} AS price_text
FROM (SELECT *, {CURRENT_RATES} FROM ({LATEST_GRADED_QUOTES}))
JOIN ({GRADE_FACETS}) USING (company, score) WHERE is_default AND median_usd BETWEEN 1 AND 100
"""

GRADE_LADDER = f"""
SELECT *, {percent("psa9", "psa10", places=0)} AS premium_pct FROM (
    SELECT name, set_name, image_url, max(median_usd) FILTER (grade = 'psa10') AS psa10,
        max(median_usd) FILTER (grade = 'psa9') AS psa9,
        max(median_usd) FILTER (grade = 'psa8') AS psa8, max(sales_count) AS sales
    FROM {_LATEST_GRADED_PRICES} GROUP BY ALL)
"""

BEST_SELLER_BOARD = f"""
SELECT row_number() OVER (ORDER BY sales DESC NULLS LAST, name NULLS LAST, set_name NULLS LAST,
        image_url NULLS LAST)::INT AS rank,
    name, set_name, image_url, sales, {price_text("psa10")} AS psa10_text,
    {price_text("psa9")} AS psa9_text, {price_text("psa8")} AS psa8_text, premium_pct
FROM (SELECT *, {CURRENT_RATES} FROM ({GRADE_LADDER})) QUALIFY rank <= 12
"""

BEST_VARIANT = f"""
SELECT card_id, name, set_name, number, rarity, image_small, variant, market_usd
FROM {recent("catalog_price_snapshots")} JOIN catalog_cards USING (card_id)
WHERE market_usd IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY market_usd DESC, variant) = 1
"""

MOST_VALUABLE_CARDS = f"""
SELECT row_number() OVER (ORDER BY market_usd DESC, card_id)::INT AS rank, *
FROM ({BEST_VARIANT}) QUALIFY rank <= 9
"""

MULTI_CURRENCY_PRICES = f"""
SELECT tcgplayer_id, market_usd, printf('%.0f', market_usd::DOUBLE * mxn)::BIGINT AS price_mxn,
    printf('%.0f', market_usd::DOUBLE * jpy)::BIGINT AS price_jpy,
    {price_text("market_usd")} AS price_text
FROM (SELECT *, {CURRENT_RATES} FROM graded_cards)
"""

ARBITRAGE_CANDIDATES = f"""
SELECT row_number() OVER (ORDER BY sales_count DESC, tcgplayer_id, grade)::INT AS rank,
    tcgplayer_id, grade, {COMPANY} || ' ' || {SCORE} AS grade_label, name, set_name, median_usd,
    average_usd, sales_count, round(median_usd * 0.85, 2)::DECIMAL(12,2) AS buy_low_usd,
    round(median_usd * 0.90, 2)::DECIMAL(12,2) AS buy_high_usd
FROM {_LATEST_GRADED_PRICES}
WHERE grade IN ('psa9', 'psa10', 'cgc10') AND median_usd BETWEEN 1 AND 100
    AND sales_count IS NOT NULL
QUALIFY rank <= 45
"""

ARBITRAGE_BACKTEST = """
WITH bought AS (
    SELECT captured_on AS bought_on, row_number() OVER (PARTITION BY captured_on
            ORDER BY sales_count DESC, tcgplayer_id, grade)::INT AS rank,
        tcgplayer_id, grade, median_usd, round(median_usd * 0.85, 2)::DECIMAL(12,2) AS buy_low_usd,
        round(median_usd * 0.90, 2)::DECIMAL(12,2) AS buy_high_usd
    FROM graded_price_snapshots JOIN graded_cards USING (tcgplayer_id)
    WHERE grade IN ('psa9', 'psa10', 'cgc10') AND median_usd BETWEEN 1 AND 100
        AND sales_count IS NOT NULL
    QUALIFY rank <= 45
)
SELECT bought.*, later.captured_on AS sold_on, later.median_usd AS sold_usd,
    (sold_usd - buy_high_usd)::DECIMAL(13,2) AS profit_low_usd,
    (sold_usd - buy_low_usd)::DECIMAL(13,2) AS profit_high_usd
FROM bought LEFT JOIN graded_price_snapshots later
    ON later.tcgplayer_id = bought.tcgplayer_id AND later.grade = bought.grade
    AND later.median_usd > 0 AND later.captured_on BETWEEN bought_on + 1 AND bought_on + 8
QUALIFY row_number() OVER (PARTITION BY bought_on, rank ORDER BY sold_on DESC) = 1
"""

CANDIDATE_DIGEST = f"""
SELECT count(*)::INT AS candidates, coalesce(string_agg(
    concat('- ', name, ' (', set_name, ') | GRADO: ', grade_label,
        ' | precio mercado (mediana venta eBay): $', printf('%.0f', median_usd::DOUBLE),
        ' | ventas: ', sales_count), chr(10) ORDER BY rank), '') AS digest
FROM ({ARBITRAGE_CANDIDATES})
"""

WINDOW_PRICE_CHANGE = f"""
SELECT *, {percent("start_usd", "end_usd")} AS change_pct FROM (
    SELECT card_id, name, set_name, min(captured_on) AS first_day, max(captured_on) AS last_day,
        first(market_usd ORDER BY captured_on) AS start_usd,
        last(market_usd ORDER BY captured_on) AS end_usd
    FROM {recent("catalog_price_snapshots", 30)} JOIN catalog_cards USING (card_id)
    WHERE variant = 'holofoil' GROUP BY ALL)
WHERE first_day != last_day AND start_usd >= 1
"""

PRICE_MOVERS_BOARD = f"""
SELECT if(change_pct > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY change_pct > 0 ORDER BY abs(change_pct) DESC, card_id)::INT
        AS rank,
    card_id, name, set_name, start_usd, end_usd, change_pct
FROM ({WINDOW_PRICE_CHANGE}) WHERE change_pct != 0 QUALIFY rank <= 10
"""

WEEKLY_PRICE_CHANGE = f"""
SELECT *, {percent("before_usd", "now_usd")} AS change_pct FROM (
    SELECT tcgplayer_id, grade, name, set_name, min(captured_on) AS before_day,
        max(captured_on) AS now_day, first(median_usd ORDER BY captured_on) AS before_usd,
        last(median_usd ORDER BY captured_on) AS now_usd
    FROM {recent("graded_price_snapshots", 8)} JOIN graded_cards USING (tcgplayer_id)
    WHERE median_usd IS NOT NULL GROUP BY ALL)
"""

WEEKLY_GRADE_FACETS = f"""
WITH quotes AS (SELECT {COMPANY} AS company, {SCORE} AS score FROM ({WEEKLY_PRICE_CHANGE}))
{_FACETS}
"""

WEEKLY_DROPS = f"""
SELECT row_number() OVER (ORDER BY change_pct, tcgplayer_id, grade)::INT AS rank, tcgplayer_id,
    grade, name, set_name, {COMPANY} || ' ' || {SCORE} AS grade_label, before_usd, now_usd,
    change_pct, {price_text("before_usd")} AS before_text, {price_text("now_usd")} AS now_text,
    printf('%.1f%%', change_pct::DOUBLE) AS change_text
FROM (SELECT *, {CURRENT_RATES} FROM ({WEEKLY_PRICE_CHANGE}))
WHERE change_pct < 0 AND now_usd BETWEEN 0 AND 1000 QUALIFY rank <= 30
"""


def build_quote_board(prices: str, cards: str) -> str:
    return f"""
SELECT tcgplayer_id, grade, name, captured_on, median_usd,
    lag(captured_on) OVER series AS previous_on, lag(median_usd) OVER series AS previous_usd,
    coalesce(10 * median_usd <= 9 * previous_usd, false) AS alert,
    {price_text("median_usd")} AS price_text
FROM (SELECT *, {CURRENT_RATES} FROM {prices} WHERE median_usd > 0)
LEFT JOIN {cards} USING (tcgplayer_id)
WINDOW series AS (PARTITION BY tcgplayer_id, grade ORDER BY captured_on)
QUALIFY lead(captured_on) OVER series IS NULL
"""


QUOTE_BOARD = build_quote_board("graded_price_snapshots", "graded_cards")
