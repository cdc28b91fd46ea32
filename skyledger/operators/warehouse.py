"""Warehouse layer: staged flights and weather, the flight mart and the
calendar dimension.

Staging renames and types columns; the mart joins each staged leg to the
staged weather of its origin and scheduled hour (a left equi-join; legs
without a report keep one row with null weather).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_date, parse_timestamp
from skyledger.functions.sql import dt, ts


def stg_flights(raw_flights: DataFrame) -> DataFrame:
    """Renamed, typed flights; delays default to 0, reason to 'None'; no null ids."""
    return raw_flights.filter(F.col("flight_id").isNotNull()).select(
        "flight_id",
        parse_date("flight_date").alias("flight_date"),
        parse_timestamp("crs_dep_time").alias("scheduled_departure_time"),
        parse_timestamp("crs_arr_time").alias("scheduled_arrival_time"),
        parse_timestamp("actual_dep_time").alias("actual_departure_time"),
        parse_timestamp("actual_arr_time").alias("actual_arrival_time"),
        F.col("airline_code").alias("carrier_code"),
        "flight_number",
        F.col("tail_number").alias("aircraft_tail_number"),
        F.col("origin_airport").alias("origin_airport_code"),
        F.col("destination_airport").alias("dest_airport_code"),
        "distance_miles",
        F.col("air_time_mins").alias("air_time_minutes"),
        F.coalesce("dep_delay_mins", F.lit(0)).alias("departure_delay_minutes"),
        F.coalesce("arr_delay_mins", F.lit(0)).alias("arrival_delay_minutes"),
        F.col("cancelled_flag").alias("is_cancelled"),
        F.coalesce("cancellation_reason", F.lit("None")).alias("cancellation_reason"),
        F.col("turnaround_buffer_mins").alias("turnaround_buffer_minutes"),
    )


def _dec52(c: str) -> F.Column:
    return F.expr(f"try_cast(`{c}` as decimal(5,2))")


def stg_weather(raw_weather: DataFrame) -> DataFrame:
    """Typed weather keyed by the hour of the report (its time truncated)."""
    obs = parse_timestamp("utc_timestamp")
    return raw_weather.select(
        "airport_code",
        obs.alias("utc_timestamp"),
        F.to_date(obs).alias("weather_join_date"),
        F.hour(obs).alias("weather_join_hour"),
        _dec52("temperature").alias("temperature"),
        _dec52("wind_speed").alias("wind_speed"),
        _dec52("visibility").alias("visibility"),
        _dec52("precipitation").alias("precipitation"),
        F.coalesce("weather_condition", F.lit("Clear")).alias("weather_condition"),
    )


MART_COLUMNS = [
    "flight_id", "flight_date", "scheduled_departure_time", "scheduled_arrival_time",
    "actual_departure_time", "actual_arrival_time", "carrier_code", "flight_number",
    "aircraft_tail_number", "origin_airport_code", "dest_airport_code", "distance_miles",
    "air_time_minutes", "departure_delay_minutes", "arrival_delay_minutes", "is_cancelled",
    "cancellation_reason", "turnaround_buffer_minutes", "origin_forecast_temp",
    "origin_forecast_wind_speed", "origin_forecast_visibility", "origin_weather_condition",
    "is_delayed_15m",
]


def mart_flights(staged_flights: DataFrame, staged_weather: DataFrame, threshold: int = 15) -> DataFrame:
    """Each staged leg with its origin weather of the scheduled hour and the delay flag."""
    w = staged_weather.filter(F.col("utc_timestamp").isNotNull()).select(
        F.col("airport_code").alias("_ap"), F.col("weather_join_date").alias("_d"),
        F.col("weather_join_hour").alias("_h"),
        F.col("temperature").alias("origin_forecast_temp"),
        F.col("wind_speed").alias("origin_forecast_wind_speed"),
        F.col("visibility").alias("origin_forecast_visibility"),
        F.col("weather_condition").alias("origin_weather_condition"))
    sched = F.col("scheduled_departure_time")
    joined = staged_flights.join(
        w, (F.col("origin_airport_code") == F.col("_ap")) & (F.to_date(sched) == F.col("_d"))
        & (F.hour(sched) == F.col("_h")), "left")
    return joined.withColumn(
        "is_delayed_15m", F.when(F.col("arrival_delay_minutes") >= threshold, 1).otherwise(0)
    ).select(*MART_COLUMNS)


BUILD_FLIGHT_MART_SQL = f"""
WITH s AS (
  SELECT flight_id, {dt('flight_date')} AS flight_date,
    {ts('crs_dep_time')} AS scheduled_departure_time, {ts('crs_arr_time')} AS scheduled_arrival_time,
    {ts('actual_dep_time')} AS actual_departure_time, {ts('actual_arr_time')} AS actual_arrival_time,
    airline_code AS carrier_code, flight_number, tail_number AS aircraft_tail_number,
    origin_airport AS origin_airport_code, destination_airport AS dest_airport_code, distance_miles,
    air_time_mins AS air_time_minutes, coalesce(dep_delay_mins, 0) AS departure_delay_minutes,
    coalesce(arr_delay_mins, 0) AS arrival_delay_minutes, cancelled_flag AS is_cancelled,
    coalesce(cancellation_reason, 'None') AS cancellation_reason,
    turnaround_buffer_mins AS turnaround_buffer_minutes
  FROM flights WHERE flight_id IS NOT NULL),
w AS (
  SELECT airport_code, date_trunc('hour', {ts('utc_timestamp')}) AS hr,
    TRY_CAST(temperature AS DECIMAL(5,2)) AS t, TRY_CAST(wind_speed AS DECIMAL(5,2)) AS ws,
    TRY_CAST(visibility AS DECIMAL(5,2)) AS v, coalesce(weather_condition, 'Clear') AS wc
  FROM weather_obs WHERE {ts('utc_timestamp')} IS NOT NULL)
SELECT s.*, w.t AS origin_forecast_temp, w.ws AS origin_forecast_wind_speed,
  w.v AS origin_forecast_visibility, w.wc AS origin_weather_condition,
  CASE WHEN s.arrival_delay_minutes >= 15 THEN 1 ELSE 0 END AS is_delayed_15m
FROM s LEFT JOIN w ON w.airport_code = s.origin_airport_code
  AND w.hr = date_trunc('hour', s.scheduled_departure_time)
"""

# English day and month names are produced by Spark's date formatter ('EEEE', 'MMMM').


def calendar_dim(spark: SparkSession, start: str, end: str, holidays: DataFrame) -> DataFrame:
    """One row per date in [start, end] with weekday, month, quarter and holiday fields.

    The date range is generated by ``sequence`` (rows = days); holidays are
    reduced to one row per date (smallest non-null name) before the join.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
                                 .alias("calendar_date"))
    hol = (holidays.filter(F.col("holiday_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
           .groupBy(F.col("holiday_date").alias("calendar_date"))
           .agg(F.min("holiday_name").alias("holiday_name"), F.lit(True).alias("_hol")))
    d = F.col("calendar_date")
    return (days.join(hol, "calendar_date", "left").select(
        "calendar_date",
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.coalesce(F.col("_hol"), F.lit(False)).alias("is_holiday"),
        "holiday_name",
    ).orderBy("calendar_date"))


CALENDAR_DIM_SQL = """
WITH d AS (SELECT CAST(range AS DATE) AS calendar_date
           FROM range(DATE '2024-01-01', DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY)),
h AS (SELECT holiday_date, min(holiday_name) AS holiday_name FROM holidays
      WHERE holiday_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT d.calendar_date, CAST(isodow(d.calendar_date) - 1 AS INTEGER) AS day_of_week,
  dayname(d.calendar_date) AS day_name, CAST(month(d.calendar_date) AS INTEGER) AS month_number,
  monthname(d.calendar_date) AS month_name, CAST(quarter(d.calendar_date) AS INTEGER) AS quarter,
  CAST(year(d.calendar_date) AS INTEGER) AS year, isodow(d.calendar_date) >= 6 AS is_weekend,
  h.holiday_date IS NOT NULL AS is_holiday, h.holiday_name
FROM d LEFT JOIN h ON h.holiday_date = d.calendar_date
"""
