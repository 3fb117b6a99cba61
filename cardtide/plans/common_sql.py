"""SQL fragments shared by the DuckDB reference queries.

The reference queries favour clarity over speed and share no code with the Spark queries, so that
each implementation independently validates the other.
"""

from __future__ import annotations


def last_day(table: str) -> str:
    return f"(SELECT max(captured_on) FROM {table})"


def recent(table: str, days: int = 0) -> str:
    return f"(SELECT * FROM {table} WHERE captured_on >= {last_day(table)} - {days})"


def utc_date(timestamp: str = "fetched_at") -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def words(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{Nd}}]+')"


def percent(old: str, new: str, places: int = 1) -> str:
    """Build SQL for percent change in integer arithmetic on cents, rounding half away from zero."""
    base = f"({old} * 100)::HUGEINT"
    change = f"(({new} - {old}) * 100)::HUGEINT"
    magnitude = f"(2 * {100 * 10**places} * abs({change}) + abs({base})) // nullif(2 * abs({base}), 0)"
    signed = f"(sign({change}) * sign({base}) * ({magnitude}))::BIGINT"
    return f"({signed} * 0.1)::DECIMAL(16,1)" if places else signed


def price_text(usd: str) -> str:
    """Build SQL to format a price in USD, MXN and JPY. Requires ``mxn`` and ``jpy`` columns."""
    sign = f"if({usd} < 0, '-', '')"

    def format_converted(rate: str) -> str:
        return f"format('{{:,}}', printf('%.0f', abs({usd})::DOUBLE * {rate})::BIGINT)"

    dollars = f"format('{{:,}}', floor(abs({usd}))::BIGINT) || right({usd}::VARCHAR, 3)"
    return f"""coalesce('US$' || {sign} || {dollars} || ' · MX$' || {sign} || {format_converted("mxn")}
        || ' · ¥' || {sign} || {format_converted("jpy")}, '-')"""


def json_text(json_expr: str, path: str) -> str:
    return f"""(CASE WHEN json_type({json_expr}, '$.{path}')
        IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string({json_expr}, '$.{path}') END)"""


def json_present(json_expr: str, path: str) -> str:
    """Build SQL to extract a non-empty string or non-zero number as text, otherwise NULL."""
    return f"""(CASE WHEN json_extract({json_expr}, '$.{path}')::VARCHAR
        NOT IN ('""', '0', '0.0', '-0.0')
        THEN {json_text(json_expr, path)} END)"""


def number(text: str) -> str:
    pattern = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$"
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def cents(text: str) -> str:
    return f"try_cast(printf('%.2f', {number(text)}) AS DECIMAL(12,2))"


def whole_number(text: str, type_name: str) -> str:
    return rf"try_cast(regexp_extract({text}, '^\s*([+-]?\d+)\s*$', 1) AS {type_name})"


COMPANY = """CASE WHEN grade = 'ungraded' THEN 'Ungraded'
    WHEN regexp_matches(grade, '^[a-z]+[0-9]') THEN upper(regexp_extract(grade, '^[a-z]+'))
    ELSE upper(grade) END"""

_GRADE_DIGITS = "regexp_extract(grade, '^[a-z]+([0-9]+)', 1)"
SCORE = f"""CASE WHEN {_GRADE_DIGITS} = '' THEN '-'
    WHEN length({_GRADE_DIGITS}) = 2 AND {_GRADE_DIGITS} != '10' THEN {_GRADE_DIGITS}[1] || '.' || {_GRADE_DIGITS}[2]
    ELSE {_GRADE_DIGITS} END"""

NEWEST_FIRST = "ORDER BY fetched_at DESC, ingest_seq DESC"
