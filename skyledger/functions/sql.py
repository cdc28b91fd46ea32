"""Small helpers to write reference SQL (DuckDB dialect) for the queries."""

from __future__ import annotations

TS_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"
DATE_RE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"


def r(expr: str, places: int) -> str:
    """Round half away from zero on the decimal form of a double."""
    return f"round(CAST({expr} AS DECIMAL(38,9)), {places})::DOUBLE"


def ts(col: str) -> str:
    """Strict parse of 'YYYY-MM-DD HH:MM:SS' text; other text is null."""
    return (f"(CASE WHEN regexp_full_match({col}, {TS_RE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def dt(col: str) -> str:
    """Strict parse of 'YYYY-MM-DD' text; other text is null."""
    return (f"(CASE WHEN regexp_full_match({col}, {DATE_RE}) "
            f"THEN try_strptime({col}, '%Y-%m-%d')::DATE END)")


def pct(num: str, den: str) -> str:
    return f"(100.0::DOUBLE * ({num}) / NULLIF({den}, 0))"
