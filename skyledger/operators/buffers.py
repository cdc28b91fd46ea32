"""What longer turnarounds at one airport would save across the network.

The recorded legs of an aircraft and day are replayed with ``b`` more minutes before each
departure from the airport. A leg can save no more than its late-aircraft delay, and no
more than the leg before it saved plus what was added before its own departure.

That recursion has a closed form: with S the minutes added so far, a leg saves
S + min(0, least(late - S) up to it). So running sums and minima replace a loop. A leg
that was not late through its aircraft saves nothing and passes nothing on; only
the runs of late legs between such legs are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.current_legs import CURRENT_LEGS_SQL, LATE_MINUTES

ADDED_MINUTES = tuple(range(5, 45, 5))


def buffer_savings(legs: DataFrame, added: tuple[int, ...] = ADDED_MINUTES, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """(origin_airport, added_buffer_mins, saved_mins, legs_on_time_again) for every airport with flown departures.

    Legs of one aircraft follow each other by departure time, then flight id; a leg without a tail stands alone.
    """
    flown = legs.filter(F.col("cancelled_flag") == 0)
    aircraft = ["tail_number", "flight_date", "alone"]
    order = ["crs_dep_time", "flight_id"]
    late = F.greatest(F.coalesce("late_aircraft_delay_mins", F.lit(0)), F.lit(0))
    so_far = Window.partitionBy(*aircraft).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    runs = (flown.select("tail_number", "flight_date", F.when(F.col("tail_number").isNull(), F.col("flight_id")).alias("alone"),
                         *order, "origin_airport", "arr_delay_mins", late.alias("late"))
            .withColumn("run", F.sum((F.col("late") == 0).cast("int")).over(so_far)).filter("late > 0"))
    # Each run is replayed once for every airport that it departs from; others save nothing there.
    airports_of_run = F.collect_set("origin_airport").over(Window.partitionBy(*aircraft, "run"))
    replayed = runs.withColumn("airports", airports_of_run).withColumn("airport", F.explode("airports"))
    in_run = Window.partitionBy(*aircraft, "run", "airport").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    here = F.coalesce(F.col("origin_airport") == F.col("airport"), F.lit(False))
    replayed = replayed.withColumn("times", F.sum(here.cast("int")).over(in_run))
    saved = {b: F.col("times") * b + F.least(F.lit(0), F.min(F.col("late") - F.col("times") * b).over(in_run)) for b in added}
    replayed = replayed.select("airport", "arr_delay_mins", *[c.alias(f"saved_{b}") for b, c in saved.items()])
    on_time = {b: (F.col("arr_delay_mins") >= late_minutes) & (F.col("arr_delay_mins") - F.col(f"saved_{b}") < late_minutes) for b in added}
    sums = replayed.groupBy(F.col("airport").alias("origin_airport")).agg(F.array(*[
        F.struct(F.lit(b).alias("added_buffer_mins"), F.sum(f"saved_{b}").alias("saved_mins"), F.count_if(again).alias("legs_on_time_again"))
        for b, again in on_time.items()]).alias("savings"))
    nothing = F.array(*[F.struct(F.lit(b).alias("added_buffer_mins"), F.lit(0).cast("long").alias("saved_mins"),
                                 F.lit(0).cast("long").alias("legs_on_time_again")) for b in added])
    airports = flown.select("origin_airport").dropna().distinct()
    return airports.join(sums, "origin_airport", "left").select("origin_airport", F.inline(F.coalesce("savings", nothing)))


# Reference SQL (DuckDB): the replay leg by leg.
BUFFER_SAVINGS_SQL = CURRENT_LEGS_SQL.replace("WITH", "WITH RECURSIVE", 1) + f"""
, legs AS (SELECT *, coalesce(tail_number, 'alone ' || flight_id) AS aircraft, tail_number IS NULL AS alone,
    greatest(coalesce(late_aircraft_delay_mins, 0), 0) AS late,
    row_number() OVER (PARTITION BY tail_number, flight_date, CASE WHEN tail_number IS NULL THEN flight_id END
                       ORDER BY crs_dep_time, flight_id) AS place
  FROM clean_flights WHERE cancelled_flag = 0),
choices AS (SELECT DISTINCT aircraft, alone, flight_date, origin_airport AS airport, b
  FROM legs, (SELECT unnest({list(ADDED_MINUTES)}) AS b) WHERE origin_airport IS NOT NULL),
replay AS (
  SELECT c.*, 0::BIGINT AS place, 0::BIGINT AS saved, 0 AS arr_delay_mins FROM choices c
  UNION ALL
  SELECT r.aircraft, r.alone, r.flight_date, r.airport, r.b, l.place,
    least(l.late, r.saved + CASE WHEN l.origin_airport = r.airport THEN r.b ELSE 0 END), l.arr_delay_mins
  FROM replay r JOIN legs l ON l.aircraft = r.aircraft AND l.alone = r.alone AND l.flight_date = r.flight_date AND l.place = r.place + 1)
SELECT airport AS origin_airport, b AS added_buffer_mins, sum(saved) AS saved_mins,
  count(*) FILTER (WHERE arr_delay_mins >= {LATE_MINUTES} AND arr_delay_mins - saved < {LATE_MINUTES}) AS legs_on_time_again
FROM replay GROUP BY 1, 2
"""
