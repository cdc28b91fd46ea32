"""The raw tables as DuckDB views, and rows in a form that compares across engines."""

from __future__ import annotations

import math

import duckdb

RAW_TABLES = ["flights", "weather_obs", "airports", "airlines", "aircraft", "holidays", "scenarios",
              "departure_feed", "aircraft_registry"]


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normalise(rows) -> list[tuple]:
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        if hasattr(v, "as_tuple"):
            return round(float(v), 6)
        if hasattr(v, "isoformat"):
            return v.isoformat()
        return v
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))
