"""The last weather report that an airport had made by a leg's scheduled departure.

An as-of join by one union and one window: legs and reports of an airport are put
in order of time, and each leg takes the last report before it. Time is cut into
stretches as long as a report stays valid; a report counts in its own stretch and
in the next, so a window never spans more than two of them, however long the
history of an airport is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_timestamp
from skyledger.functions.sql import ts
from skyledger.operators.cleaning import WEATHER_DEFAULTS
from skyledger.operators.features import ntz_seconds
from skyledger.sources.tables import ROW_ORDER

#: A report is used for departures less than this many hours after it.
VALID_HOURS = 6


def with_last_report(legs: DataFrame, weather: DataFrame, valid_hours: int = VALID_HOURS,
                     defaults: dict = WEATHER_DEFAULTS) -> DataFrame:
    """Add ``observed_at`` and the weather of the last report at or before ``crs_dep_time``, made by the origin airport.

    ``legs`` have a parsed ``crs_dep_time``; ``weather`` is the raw feed with its table
    order. Of reports with the same time the last in table order counts. Legs without
    a report, an airport or a departure time have a null ``observed_at``; what is
    missing takes its default. Existing weather columns are replaced.
    """
    span = valid_hours * 3600
    stretch = F.floor(F.col("_at") / span)
    legs = legs.drop("observed_at", *defaults)
    own = F.struct(*[F.col(f"`{c}`").alias(c) for c in legs.columns])
    observed = parse_timestamp("utc_timestamp")
    reports = (weather.select(F.col("airport_code").alias("_airport"), ntz_seconds(observed).alias("_at"),
                              F.struct(observed.alias("observed_at"), *defaults).alias("_report"), F.col(ROW_ORDER).alias("_order"))
               .filter(F.col("_airport").isNotNull() & F.col("_at").isNotNull())
               .groupBy("_airport", "_at").agg(F.max_by("_report", "_order").alias("_report"))
               .withColumn("_stretch", F.explode(F.array(stretch, stretch + 1))))
    timed = legs.select(F.col("origin_airport").alias("_airport"), ntz_seconds("crs_dep_time").alias("_at"), own.alias("_leg"))
    known = F.col("_airport").isNotNull() & F.col("_at").isNotNull()
    both = timed.filter(known).withColumn("_stretch", stretch).unionByName(reports, allowMissingColumns=True)
    so_far = Window.partitionBy("_airport", "_stretch").orderBy("_at", F.col("_leg").isNotNull())  # at equal times reports come first
    last = F.last(F.when(F.col("_report").isNotNull(), F.struct("_at", "_report")), ignorenulls=True).over(so_far)
    found = both.withColumn("_last", last).filter(F.col("_leg").isNotNull())
    report = F.when(F.col("_at") - F.col("_last._at") < span, F.col("_last._report"))
    rows = found.select("_leg", report.alias("_report")).unionByName(timed.filter(~known).select("_leg"), allowMissingColumns=True)
    return rows.select("_leg.*", F.col("_report.observed_at").alias("observed_at"),
                       *[F.coalesce(F.col(f"_report.{c}"), F.lit(v)).alias(c) for c, v in defaults.items()])


# Reference SQL (DuckDB): each leg looks for its report on its own.
DEPARTURE_WEATHER_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS leg, flight_id, origin_airport, {ts('crs_dep_time')} AS dep FROM flights),
w AS (SELECT row_number() OVER () AS pos, * EXCLUDE (utc_timestamp), {ts('utc_timestamp')} AS obs FROM weather_obs),
r AS (SELECT f.leg, arg_max(w.pos, (w.obs, w.pos)) AS pos FROM f JOIN w ON w.airport_code = f.origin_airport
      AND w.obs <= f.dep AND w.obs > f.dep - INTERVAL {VALID_HOURS} HOUR GROUP BY 1)
SELECT f.flight_id, f.origin_airport, f.dep AS crs_dep_time, w.obs AS observed_at, coalesce(w.temperature, 60)::DOUBLE AS temperature,
  coalesce(w.wind_speed, 8)::DOUBLE AS wind_speed, coalesce(w.visibility, 10)::DOUBLE AS visibility,
  coalesce(w.precipitation, 0)::DOUBLE AS precipitation, coalesce(w.weather_condition, 'Clear') AS weather_condition
FROM f LEFT JOIN r USING (leg) LEFT JOIN w USING (pos)
"""
