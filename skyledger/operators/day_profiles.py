"""Column profiles of any date range, from one stored summary for each day.

A day's summary holds counts, extremes and two mergeable sketches for each column:
HyperLogLog for distinct values and KLL for quantiles. Ranges are answered by merging
the summaries of their days, without reading the rows again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Registers of the distinct count, as a power of two: a standard error of 0.8%.
DISTINCT_BITS = 14
#: Items in the widest level of a quantile sketch: ranks are off by about 0.4%.
QUANTILE_ITEMS = 800
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summarise_days(rows: DataFrame, day: str) -> DataFrame:
    """One row for each date in ``day`` and other column; rows without a date are left out."""
    fields = [f for f in rows.schema.fields if f.name != day]
    aggregates = [F.count(F.lit(1)).alias("row_count")]
    for i, field in enumerate(fields):
        number = F.col(f"`{field.name}`").cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        sketch = F.kll_sketch_agg_double(number, QUANTILE_ITEMS) if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("binary")
        aggregates.append(F.struct(
            F.lit(field.name).alias("column_name"), F.count(f"`{field.name}`").alias("non_null"),
            F.hll_sketch_agg(F.col(f"`{field.name}`").cast("string"), DISTINCT_BITS).alias("distinct_sketch"),
            F.min(number).alias("min_value"), F.max(number).alias("max_value"), sketch.alias("quantile_sketch")).alias(f"c{i}"))
    days = rows.filter(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(*aggregates)
    return days.select("day", "row_count", F.inline(F.array(*[f"c{i}" for i in range(len(fields))])))


def calendar_ranges() -> Column:
    """The month and the quarter of a day."""
    spans = []
    for unit, months in (("month", 1), ("quarter", 3)):
        first = F.trunc("day", unit)
        spans.append(F.struct(first.alias("range_start"), F.date_sub(F.add_months(first, months), 1).alias("range_end")))
    return F.array(*spans)


def given_ranges(ranges: list[tuple[date, date]]) -> Column:
    """Those of the given ranges, first and last day included, that hold a day."""
    spans = F.array(*[F.struct(F.lit(a).alias("range_start"), F.lit(b).alias("range_end")) for a, b in ranges])
    return F.filter(spans, lambda r: F.col("day").between(r["range_start"], r["range_end"]))


def profile_ranges(summaries: DataFrame, ranges: Column | None = None) -> DataFrame:
    """Profile of every column in every range with rows, by default in each calendar month and quarter.

    Extremes are exact, distinct counts within about 2% and quartiles within 1% in rank; those of text columns are null.
    """
    merged = (summaries.select(F.inline(calendar_ranges() if ranges is None else ranges), "*")
              .groupBy("range_start", "range_end", "column_name").agg(
                  F.sum("row_count").alias("row_count"), F.sum("non_null").alias("non_null"),
                  F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("approx_distinct"),
                  F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
                  F.kll_merge_agg_double("quantile_sketch").alias("sketch")))
    known = F.col("min_value").isNotNull()
    quartiles = [F.when(known, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(q) for q, p in QUARTILES.items()]
    return merged.select("range_start", "range_end", "column_name", "row_count", "non_null", "approx_distinct", "min_value",
                         *quartiles, "max_value")
