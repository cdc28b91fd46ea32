"""Dated aircraft records: the history of every tail, and the record in force on a flight's day.

Registry records arrive late and correct each other. The history keeps, for each
tail and first day of validity, the record issued last; a period ends where the
tail's next one begins. A newer set of records is merged into a history with the
same rule, so the order in which records are applied does not matter. Records
without a tail or a date are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_date
from skyledger.functions.sql import dt
from skyledger.operators.cleaning import DEFAULT_YEAR_BUILT
from skyledger.sources.tables import small_side

RECORD_VALUES = ["record_id", "capacity", "year_built"]


def registry_history(records: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Periods of validity from ``records``, merged into an existing ``history`` if there is one."""
    issued = records.select("tail_number", F.col("effective_date").alias("valid_from"), *RECORD_VALUES)
    if history is not None:
        issued = issued.unionByName(history.select("tail_number", "valid_from", *RECORD_VALUES))
    held = (issued.filter(F.col("tail_number").isNotNull() & F.col("valid_from").isNotNull())
            .groupBy("tail_number", "valid_from").agg(F.max(F.struct(*RECORD_VALUES)).alias("r")))
    following = F.lead("valid_from").over(Window.partitionBy("tail_number").orderBy("valid_from"))
    return (held.withColumn("valid_to", following)
            .select("tail_number", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "r.*"))


def legs_with_aircraft_in_force(flights: DataFrame, history: DataFrame, default_year: int = DEFAULT_YEAR_BUILT) -> DataFrame:
    """Seats and age of each leg's aircraft by the record in force on the day of the flight.

    A tail's periods travel as one row, so the join never multiplies legs.
    """
    periods = small_side(history.groupBy("tail_number").agg(
        F.collect_list(F.struct("valid_from", "valid_to", *RECORD_VALUES)).alias("periods")))
    day = F.col("flight_date")
    in_force = F.filter("periods", lambda p: (p["valid_from"] <= day) & (p["valid_to"].isNull() | (day < p["valid_to"])))
    return (flights.select("flight_id", parse_date("flight_date").alias("flight_date"), "tail_number")
            .join(periods, "tail_number", "left").withColumn("r", F.get(in_force, 0))
            .select("flight_id", "flight_date", "tail_number", "r.record_id", "r.capacity",
                    F.when(day.isNotNull(), F.greatest(F.lit(0), F.year(day) - F.coalesce("r.year_built", F.lit(default_year))))
                    .alias("aircraft_age")))


_HISTORY_SQL = """
WITH held AS (SELECT tail_number, effective_date AS valid_from, record_id, capacity, year_built FROM (
  SELECT *, row_number() OVER (PARTITION BY tail_number, effective_date ORDER BY record_id DESC) AS pos
  FROM aircraft_registry WHERE tail_number IS NOT NULL AND effective_date IS NOT NULL) WHERE pos = 1),
history AS (SELECT *, lead(valid_from) OVER (PARTITION BY tail_number ORDER BY valid_from) AS valid_to FROM held)
"""

AIRCRAFT_REGISTRY_HISTORY_SQL = _HISTORY_SQL + """
SELECT tail_number, valid_from, valid_to, valid_to IS NULL AS is_current, record_id, capacity, year_built FROM history
"""

LEGS_WITH_AIRCRAFT_IN_FORCE_SQL = _HISTORY_SQL + f"""
, legs AS (SELECT flight_id, {dt('flight_date')} AS flight_date, tail_number FROM flights)
SELECT l.flight_id, l.flight_date, l.tail_number, h.record_id, h.capacity,
  CASE WHEN l.flight_date IS NOT NULL
       THEN greatest(0, year(l.flight_date) - coalesce(h.year_built, {DEFAULT_YEAR_BUILT}))::INTEGER END AS aircraft_age
FROM legs l LEFT JOIN history h ON h.tail_number = l.tail_number AND h.valid_from <= l.flight_date
  AND (h.valid_to IS NULL OR l.flight_date < h.valid_to)
"""
