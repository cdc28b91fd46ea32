"""Spells of bad weather at each airport, and the legs that they met.

A weather report is in force until the airport's next one, for ``VALID_HOURS`` at most.
A storm is a longest unbroken period with bad reports in force. Its legs depart from
the airport, or arrive there, by schedule within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import count_if, parse_timestamp
from skyledger.functions.sql import ts
from skyledger.operators.asof import VALID_HOURS
from skyledger.operators.current_legs import CURRENT_LEGS_SQL, LATE_MINUTES
from skyledger.sources.tables import ROW_ORDER

BAD_CONDITIONS = ("thunderstorm", "heavy rain", "snowstorm", "fog")


def bad_weather() -> Column:
    """Whether a report is bad; missing values are not."""
    bad = ((F.col("wind_speed") > 22), (F.col("visibility") < 2.5), (F.col("precipitation") > 0.2),
           F.lower(F.trim("weather_condition")).isin(*BAD_CONDITIONS))
    return F.greatest(*[F.coalesce(b, F.lit(False)) for b in bad])


def storms(weather: DataFrame, valid_hours: int = VALID_HOURS) -> DataFrame:
    """(airport_code, storm_start, storm_end) from the raw weather feed with its table order.

    Of several reports for one airport and time, the last in table order counts. Reports
    without an airport or a valid time are left out.
    """
    by_time = Window.partitionBy("airport_code").orderBy("at")
    reports = (weather.select("airport_code", parse_timestamp("utc_timestamp").alias("at"), bad_weather().alias("bad"), ROW_ORDER)
               .filter(F.col("airport_code").isNotNull() & F.col("at").isNotNull())
               .groupBy("airport_code", "at").agg(F.max_by("bad", ROW_ORDER).alias("bad"))
               .withColumn("until", F.least(F.lead("at").over(by_time), F.col("at") + F.make_dt_interval(hours=F.lit(valid_hours)))))
    begins = F.coalesce(F.lag("until").over(by_time) < F.col("at"), F.lit(True)).cast("int")
    return (reports.filter("bad").withColumn("begins", begins).withColumn("storm", F.sum("begins").over(by_time))
            .groupBy("airport_code", "storm").agg(F.min("at").alias("storm_start"), F.max("until").alias("storm_end")).drop("storm"))


def storm_impact(found: DataFrame, legs: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Legs, cancellations and delays of every storm; storms without legs have zeros.

    Legs meet storms by airport and day, so that a busy airport spreads over as many tasks as it has days.
    """
    days = F.sequence(F.to_date("storm_start"), F.to_date("storm_end"), F.expr("INTERVAL 1 DAY"))
    by_day = found.withColumn("day", F.explode(days))
    both = F.col("origin_airport") == F.col("destination_airport")
    outcome = ["cancelled_flag", "arr_delay_mins"]
    departures = legs.select(F.col("origin_airport").alias("airport_code"), F.col("crs_dep_time").alias("at"), *outcome)
    # A leg back to its own origin is met once, at its departure if that lies in the storm.
    arrivals = legs.select(F.col("destination_airport").alias("airport_code"), F.col("crs_arr_time").alias("at"), *outcome,
                           F.when(both, F.col("crs_dep_time")).alias("left_at"))
    events = departures.unionByName(arrivals, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    def within(time: str) -> Column:
        return (F.col(time) >= F.col("storm_start")) & (F.col(time) < F.col("storm_end"))

    late = F.col("arr_delay_mins") >= late_minutes
    met = (events.join(by_day, ["airport_code", "day"]).filter(within("at") & ~F.coalesce(within("left_at"), F.lit(False)))
           .groupBy("airport_code", "storm_start").agg(
               F.count(F.lit(1)).alias("legs"), count_if(F.col("cancelled_flag") == 1).alias("cancelled_legs"),
               count_if(late).alias("delayed_legs"), F.sum(F.when(late, F.col("arr_delay_mins"))).alias("delay_mins")))
    counts = ["legs", "cancelled_legs", "delayed_legs", "delay_mins"]
    return (found.join(met, ["airport_code", "storm_start"], "left")
            .select("airport_code", "storm_start", "storm_end", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]))


# Reference SQL (DuckDB): ends of storms are looked up, and every leg is tried against every storm of its airports.
STORM_IMPACT_SQL = CURRENT_LEGS_SQL + f"""
, reports AS (SELECT airport_code, {ts('utc_timestamp')} AS seen, arg_max(coalesce(wind_speed > 22, false) OR coalesce(visibility < 2.5, false)
    OR coalesce(precipitation > 0.2, false)
    OR coalesce(lower(trim(weather_condition)) IN ('thunderstorm', 'heavy rain', 'snowstorm', 'fog'), false), pos) AS bad
  FROM (SELECT *, row_number() OVER () AS pos FROM main.weather_obs) WHERE airport_code IS NOT NULL AND {ts('utc_timestamp')} IS NOT NULL
  GROUP BY 1, 2),
bad AS (SELECT airport_code, seen, until FROM (SELECT *, least(seen + INTERVAL {VALID_HOURS} HOUR,
    lead(seen) OVER (PARTITION BY airport_code ORDER BY seen)) AS until FROM reports) WHERE bad),
starts AS (SELECT airport_code, seen FROM bad b WHERE NOT EXISTS (FROM bad p WHERE p.airport_code = b.airport_code AND p.until = b.seen)),
ends AS (SELECT airport_code, until FROM bad b WHERE NOT EXISTS (FROM bad n WHERE n.airport_code = b.airport_code AND n.seen = b.until)),
storms AS (SELECT s.airport_code, s.seen AS storm_start, min(e.until) AS storm_end
  FROM starts s JOIN ends e ON e.airport_code = s.airport_code AND e.until > s.seen GROUP BY 1, 2)
SELECT s.*, count(f.flight_id) AS legs, count(*) FILTER (WHERE cancelled_flag = 1) AS cancelled_legs,
  count(*) FILTER (WHERE arr_delay_mins >= {LATE_MINUTES}) AS delayed_legs,
  coalesce(sum(arr_delay_mins) FILTER (WHERE arr_delay_mins >= {LATE_MINUTES}), 0) AS delay_mins
FROM storms s LEFT JOIN clean_flights f
  ON (f.origin_airport = s.airport_code AND f.crs_dep_time >= s.storm_start AND f.crs_dep_time < s.storm_end)
  OR (f.destination_airport = s.airport_code AND f.crs_arr_time >= s.storm_start AND f.crs_arr_time < s.storm_end)
GROUP BY ALL
"""
