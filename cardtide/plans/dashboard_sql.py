"""DuckDB reference SQL for the dashboard output after a refresh."""

from __future__ import annotations

import re

from cardtide.plans import demand_sql, prices_sql
from cardtide.plans.loads_sql import REFRESHED_TABLES

_STORED_TABLE_PATTERN = r"\b((catalog|graded)_(cards|price_snapshots)|market_trends)\b"


def _use_refreshed_tables(report_sql: str) -> str:
    return "(" + re.sub(_STORED_TABLE_PATTERN, r"new_\1", report_sql) + ")"


DASHBOARD_PUBLISH = f"""
{REFRESHED_TABLES}
SELECT 'budget_screen' AS report, NULL::INT AS rank, tcgplayer_id AS item_id, grade, name,
    median_usd AS price_usd, sales_count::DECIMAL(16,1) AS figure, price_text
FROM {_use_refreshed_tables(prices_sql.BUDGET_SCREEN)}
UNION ALL
SELECT 'best_seller_board', rank, NULL, NULL, board.name, psa10, board.sales, NULL
FROM {_use_refreshed_tables(prices_sql.BEST_SELLER_BOARD)} board
JOIN {_use_refreshed_tables(prices_sql.GRADE_LADDER)} ladder ON board.name IS NOT DISTINCT FROM ladder.name
    AND board.set_name IS NOT DISTINCT FROM ladder.set_name
    AND board.image_url IS NOT DISTINCT FROM ladder.image_url
UNION ALL
SELECT 'most_valuable_cards', rank, card_id, NULL, name, market_usd, NULL, NULL
FROM {_use_refreshed_tables(prices_sql.MOST_VALUABLE_CARDS)}
UNION ALL
SELECT 'price_movers_board', rank, card_id, NULL, name, end_usd, change_pct, NULL
FROM {_use_refreshed_tables(prices_sql.PRICE_MOVERS_BOARD)}
UNION ALL
SELECT 'demand_interest_ranking', NULL, NULL, NULL, card_name, NULL, interest, NULL
FROM {_use_refreshed_tables(demand_sql.DEMAND_INTEREST_RANKING)}
UNION ALL
SELECT 'arbitrage_candidates', rank, tcgplayer_id, grade, name, median_usd, sales_count, NULL
FROM {_use_refreshed_tables(prices_sql.ARBITRAGE_CANDIDATES)}
UNION ALL
SELECT 'weekly_drops', rank, tcgplayer_id, grade, name, now_usd, change_pct, now_text
FROM {_use_refreshed_tables(prices_sql.WEEKLY_DROPS)}
"""
