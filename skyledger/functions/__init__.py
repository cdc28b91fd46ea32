"""Column expressions shared by the operators."""

from skyledger.functions.columns import (
    as_double,
    count_if,
    parse_date,
    parse_timestamp,
    pct,
    round_half_up,
    safe_mean,
)

__all__ = ["as_double", "count_if", "parse_date", "parse_timestamp", "pct",
           "round_half_up", "safe_mean"]
