"""DuckDB reference SQL for the queries over the full price history."""

from __future__ import annotations

from cardtide.plans.common_sql import last_day

_LATEST_DAY = last_day("graded_price_snapshots")
_NON_NULL_PRICES = "(SELECT * FROM graded_price_snapshots WHERE median_usd IS NOT NULL)"
_POSITIVE_PRICES = "(SELECT * FROM graded_price_snapshots WHERE median_usd > 0)"
_LABEL = "name || ' (' || coalesce(set_name, '') || ')'"

PRICE_HISTORY_CHART = f"""
WITH cards AS (
    SELECT tcgplayer_id, {_LABEL} AS label, count(DISTINCT captured_on)::INT AS priced_days,
        list_sort(list(DISTINCT grade)) AS grades
    FROM {_NON_NULL_PRICES} JOIN graded_cards USING (tcgplayer_id) GROUP BY ALL
)
SELECT tcgplayer_id, captured_on, grade, median_usd, label, priced_days,
    count(DISTINCT captured_on) OVER (PARTITION BY tcgplayer_id) > 1 AS chartable
FROM {_NON_NULL_PRICES} JOIN cards USING (tcgplayer_id)
WHERE list_contains(
    if(list_has_any(grades, ['psa10', 'psa9']), ['psa10', 'psa9'], grades[:3]), grade)
"""

CARD_PRICE_HISTORY = f"SELECT * FROM {_NON_NULL_PRICES}"

DEFAULT_GRADES = f"""
SELECT tcgplayer_id, grade, min(captured_on) AS first_day, max(captured_on) AS last_day
FROM {_NON_NULL_PRICES} JOIN graded_cards USING (tcgplayer_id) GROUP BY tcgplayer_id, grade
QUALIFY if(bool_or(grade IN ('psa10', 'psa9')) OVER (PARTITION BY tcgplayer_id),
    grade IN ('psa10', 'psa9'), rank() OVER (PARTITION BY tcgplayer_id ORDER BY grade) <= 3)
"""

_PIVOT_GRADES = ("psa10", "psa9", "psa8", "cgc10", "cgc95", "bgs10", "bgs95", "sgc10")

PRICE_HISTORY_PIVOT = f"""
SELECT tcgplayer_id, captured_on,
    {", ".join(f"max(median_usd) FILTER (grade = '{g}') AS {g}" for g in _PIVOT_GRADES)}
FROM {_NON_NULL_PRICES} WHERE grade IN {_PIVOT_GRADES} GROUP BY ALL
"""

HISTORY_DIRECTORY = f"""
SELECT tcgplayer_id, label,
    if(label IS NULL, NULL, min(tcgplayer_id) OVER (PARTITION BY label)) AS label_id,
    captured_days, priced_days
FROM (
    SELECT tcgplayer_id, {_LABEL} AS label, count(DISTINCT captured_on)::INT AS captured_days,
        (count(DISTINCT captured_on) FILTER (median_usd IS NOT NULL))::INT AS priced_days
    FROM graded_price_snapshots JOIN graded_cards USING (tcgplayer_id) GROUP BY ALL)
"""

CAPTURE_CALENDAR = """
SELECT source, captured_on, count(*) AS price_rows, count(DISTINCT card_id) AS cards,
    (captured_on - lag(captured_on) OVER (PARTITION BY source ORDER BY captured_on))::INT
        AS gap_days
FROM (SELECT 'catalog' AS source, captured_on, card_id FROM catalog_price_snapshots
    UNION ALL SELECT 'graded', captured_on, tcgplayer_id FROM graded_price_snapshots)
GROUP BY source, captured_on
"""

LATEST_PRICED = f"""
SELECT tcgplayer_id, grade, captured_on, median_usd, sales_count,
    ({_LATEST_DAY} - captured_on)::INT AS age_days
FROM {_NON_NULL_PRICES}
QUALIFY row_number() OVER (PARTITION BY tcgplayer_id, grade ORDER BY captured_on DESC) = 1
"""

DAILY_PRICE_FILL = f"""
SELECT tcgplayer_id, grade, captured_on + age_days AS price_date, median_usd, age_days
FROM (SELECT *, unnest(range(9))::INT AS age_days FROM {_NON_NULL_PRICES}) WHERE price_date <= {_LATEST_DAY}
QUALIFY row_number() OVER (PARTITION BY tcgplayer_id, grade, price_date ORDER BY age_days) = 1
"""

PRICE_SIGNALS = f"""
WITH aged AS (SELECT *, {_LATEST_DAY} - captured_on AS age FROM {_POSITIVE_PRICES}),
earlier AS (
    SELECT tcgplayer_id, grade, max(median_usd) AS prior_high_usd, min(median_usd) AS prior_low_usd
    FROM aged WHERE age > 0 GROUP BY ALL
), swings AS (
    SELECT tcgplayer_id, grade, count(move)::INT AS moves, sqrt(avg(move * move)) AS volatility
    FROM (SELECT *, ln(median_usd / lag(median_usd)
            OVER (PARTITION BY tcgplayer_id, grade ORDER BY captured_on)) AS move
        FROM aged WHERE age <= 30)
    GROUP BY ALL
)
SELECT tcgplayer_id, grade, median_usd, prior_high_usd, prior_low_usd,
    median_usd > prior_high_usd AS new_high, median_usd < prior_low_usd AS new_low,
    moves, volatility
FROM aged JOIN earlier USING (tcgplayer_id, grade) JOIN swings USING (tcgplayer_id, grade)
WHERE age = 0
"""

PRICE_SPIKES = f"""
WITH placed AS (
    SELECT *, row_number() OVER series AS place, list(median_usd) OVER
        (series ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS prices
    FROM {_POSITIVE_PRICES} WINDOW series AS (PARTITION BY tcgplayer_id, grade ORDER BY captured_on)
), judged AS (
    SELECT *, CASE place WHEN 1 THEN prices[2:3]
        WHEN len(prices) THEN prices[greatest(place - 2, 1):place - 1]
        ELSE [prices[place - 1], prices[place + 1]] END AS near
    FROM placed
)
SELECT tcgplayer_id, grade, captured_on, median_usd, prices[place - 1] AS before_usd,
    prices[place + 1] AS after_usd, if(median_usd > near[1], 'up', 'down') AS direction,
    place NOT IN (1, len(prices)) AS confirmed
FROM judged WHERE median_usd >= 10 * list_max(near) OR list_min(near) >= 10 * median_usd
"""

PRICE_TREND_FIT = f"""
SELECT tcgplayer_id, grade, count(*)::INT AS points,
    exp(covar_pop(y, x) / var_pop(x)) AS daily_factor,
    exp(avg(y) + covar_pop(y, x) / var_pop(x) * (7 - avg(x))) AS forecast_usd
FROM (SELECT *, ln(median_usd) AS y, captured_on - {_LATEST_DAY} AS x FROM {_POSITIVE_PRICES})
WHERE x >= -30 GROUP BY tcgplayer_id, grade HAVING count(*) >= 5
"""

DROP_REBOUND_BACKTEST = f"""
WITH framed AS (
    SELECT grade, own.median_usd AS price,
        arg_min(near.median_usd, near.captured_on) AS baseline,
        arg_max(near.median_usd, near.captured_on) FILTER (near.captured_on > own.captured_on)
            AS outcome
    FROM {_POSITIVE_PRICES} own JOIN {_POSITIVE_PRICES} near USING (tcgplayer_id, grade)
    WHERE abs(near.captured_on - own.captured_on) <= 8
    GROUP BY tcgplayer_id, grade, own.captured_on, own.median_usd
)
SELECT grade,
    (((baseline - price) * 1000)::BIGINT // (baseline * 100)::BIGINT * 10)::INT AS depth_pct,
    count(*) AS drops, count(outcome) AS followed, count(*) FILTER (outcome > price) AS rebounded,
    count(*) FILTER (outcome >= baseline) AS recovered, exp(avg(ln(outcome / price))) AS mean_ratio
FROM framed WHERE price < baseline GROUP BY ALL
"""

GRADE_PREMIUM_HISTORY = f"""
SELECT set_name, captured_on, count(*) AS cards,
    median(ten.median_usd::DOUBLE / nine.median_usd::DOUBLE) AS median_ratio,
    count(*) FILTER (ten.median_usd < nine.median_usd) AS inverted
FROM {_POSITIVE_PRICES} ten JOIN {_POSITIVE_PRICES} nine USING (tcgplayer_id, captured_on)
JOIN graded_cards USING (tcgplayer_id)
WHERE ten.grade = 'psa10' AND nine.grade = 'psa9' GROUP BY ALL
"""

SET_PRICE_INDEX = """
WITH prices AS (
    SELECT set_id, card_id, variant, captured_on, market_usd
    FROM catalog_price_snapshots JOIN catalog_cards USING (card_id)
    WHERE market_usd > 0 AND set_id IS NOT NULL
), days AS (
    SELECT set_id, captured_on,
        lag(captured_on) OVER (PARTITION BY set_id ORDER BY captured_on) AS previous_on
    FROM prices GROUP BY set_id, captured_on
), links AS (
    SELECT days.set_id, days.captured_on, count(earlier.market_usd) AS matched,
        coalesce(exp(avg(ln(later.market_usd / earlier.market_usd))), 1) AS link
    FROM days JOIN prices later USING (set_id, captured_on)
    LEFT JOIN prices earlier ON earlier.card_id = later.card_id AND earlier.variant = later.variant
        AND earlier.captured_on = previous_on
    GROUP BY ALL
)
SELECT set_id, captured_on, matched,
    100 * product(link) OVER (PARTITION BY set_id ORDER BY captured_on) AS price_index
FROM links
"""
