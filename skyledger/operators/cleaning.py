"""Cleaning and enrichment of raw flight legs into the cleaned flights table.

The steps are separate functions so that other jobs (streaming landing, the
mart, the feature table) can reuse the ones they need:

* ``parse_flight_times``: the four schedule/actual times and the flight date.
* ``fill_delays``: six delay columns, null to 0.
* ``valid_flights``: keep cancelled legs and legs with a non-negative air time.
* ``date_parts``: month, weekday (Monday 0) and scheduled departure hour.
* ``with_aircraft``: year built and seats of the tail's first aircraft record.
* ``with_weather``: origin weather of the departure hour, with defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_date, parse_timestamp
from skyledger.sources.tables import LOOKUP_ROWS, ROW_ORDER, small_side

FLIGHT_TIME_COLUMNS = ["crs_dep_time", "crs_arr_time", "actual_dep_time", "actual_arr_time"]
DELAY_COLUMNS = ["dep_delay_mins", "arr_delay_mins", "carrier_delay_mins", "weather_delay_mins",
                 "nas_delay_mins", "late_aircraft_delay_mins"]
# Values used when a leg has no origin weather report (or the report lacks the value).
WEATHER_DEFAULTS = {"temperature": 60.0, "wind_speed": 8.0, "visibility": 10.0,
                    "precipitation": 0.0, "weather_condition": "Clear"}
# Build year assumed for tails without a usable aircraft record.
DEFAULT_YEAR_BUILT = 2015

RAW_FLIGHT_COLUMNS = [
    "flight_id", "flight_date", "crs_dep_time", "crs_arr_time", "actual_dep_time", "actual_arr_time",
    "airline_code", "flight_number", "tail_number", "origin_airport", "destination_airport",
    "distance_miles", "crs_duration_mins", "air_time_mins", "dep_delay_mins", "arr_delay_mins",
    "taxi_out_mins", "taxi_in_mins", "cancelled_flag", "cancellation_reason", "diversion_flag",
    "delay_reason", "carrier_delay_mins", "weather_delay_mins", "nas_delay_mins",
    "late_aircraft_delay_mins", "turnaround_buffer_mins",
]
LANDED_COLUMNS = RAW_FLIGHT_COLUMNS + ["month", "day_of_week", "scheduled_dep_hour"]
CLEANED_COLUMNS = LANDED_COLUMNS + [
    "year_built", "capacity", "aircraft_age", "temperature", "wind_speed", "visibility",
    "precipitation", "weather_condition",
]


def parse_flight_times(flights: DataFrame) -> DataFrame:
    """Times become zone-free timestamps and flight_date a date; bad text is null."""
    return flights.withColumns(
        {c: parse_timestamp(c) for c in FLIGHT_TIME_COLUMNS} | {"flight_date": parse_date("flight_date")}
    )


def fill_delays(flights: DataFrame) -> DataFrame:
    """The six delay columns: null becomes 0, added as 0 when absent."""
    present = set(flights.columns)
    return flights.withColumns({
        c: (F.coalesce(F.col(c).cast("int"), F.lit(0)) if c in present else F.lit(0))
        for c in DELAY_COLUMNS
    })


def valid_flights(flights: DataFrame) -> DataFrame:
    """Keep cancelled legs, and flown legs whose air time is known and >= 0."""
    return flights.filter((F.col("cancelled_flag") == 1) | (F.col("air_time_mins") >= 0))


def date_parts(flights: DataFrame) -> DataFrame:
    """month and day_of_week (Monday 0) of flight_date, hour of crs_dep_time."""
    return flights.withColumns({
        "month": F.month("flight_date"),
        "day_of_week": F.weekday("flight_date"),
        "scheduled_dep_hour": F.hour("crs_dep_time"),
    })


def land_flights(raw_flights: DataFrame) -> DataFrame:
    """Parse, fill, filter and derive date parts: the 30 landed columns."""
    keep = LANDED_COLUMNS + ([ROW_ORDER] if ROW_ORDER in raw_flights.columns else [])
    return date_parts(valid_flights(fill_delays(parse_flight_times(raw_flights)))).select(*keep)


def first_aircraft_record(aircraft: DataFrame) -> DataFrame:
    """One row per tail: year_built and capacity of its first record in table order.

    A partial aggregate (``min_by`` on the row-order key), so repeated and
    conflicting records never fan out a join.
    """
    rec = F.struct(F.col(ROW_ORDER).alias("o"), "year_built", "capacity")
    return (aircraft.filter(F.col("tail_number").isNotNull())
            .groupBy("tail_number").agg(F.min(rec).alias("r"))
            .select("tail_number", F.col("r.year_built").alias("year_built"),
                    F.col("r.capacity").alias("capacity")))


def with_aircraft(flights: DataFrame, aircraft: DataFrame,
                  default_year: int = DEFAULT_YEAR_BUILT) -> DataFrame:
    """Left-join year_built and capacity; aircraft_age = max(0, year - built).

    The join side is one row per tail; adaptive execution broadcasts it when its
    runtime size is under the broadcast threshold and shuffles otherwise.
    """
    fleet = first_aircraft_record(aircraft)
    age = F.year("flight_date") - F.coalesce(F.col("year_built"), F.lit(default_year))
    return (flights.join(fleet, "tail_number", "left")
            .withColumn("aircraft_age", F.when(age.isNotNull(), F.greatest(F.lit(0), age))))


def observed_hours(weather: DataFrame) -> DataFrame:
    """Weather reports keyed by airport, date and hour of their parsed time.

    Only reports stamped exactly on the hour can match a departure hour.
    """
    ts = parse_timestamp("utc_timestamp")
    return (weather.withColumn("_obs_ts", ts)
            .filter((F.minute("_obs_ts") == 0) & (F.second("_obs_ts") == 0))
            .select(F.col("airport_code").alias("_w_airport"),
                    F.to_date("_obs_ts").alias("_w_date"),
                    F.hour("_obs_ts").alias("_w_hour"),
                    "temperature", "wind_speed", "visibility", "precipitation",
                    "weather_condition"))


def with_weather(flights: DataFrame, weather: DataFrame,
                 defaults: dict | None = None) -> DataFrame:
    """Left-join origin weather of the scheduled departure hour, then fill defaults.

    An equi-join on (airport, date, hour): each report of that hour adds a row,
    so repeated reports repeat the leg. Legs are wide and many, so they stay where
    they are; only where there are more than ``LOOKUP_ROWS`` reports are both sides shuffled.
    """
    d = dict(WEATHER_DEFAULTS, **(defaults or {}))
    obs = small_side(observed_hours(weather), LOOKUP_ROWS)
    joined = flights.join(
        obs,
        (F.col("origin_airport") == F.col("_w_airport"))
        & (F.to_date("crs_dep_time") == F.col("_w_date"))
        & (F.hour("crs_dep_time") == F.col("_w_hour")),
        "left",
    ).drop("_w_airport", "_w_date", "_w_hour")
    return joined.withColumns({
        "temperature": F.coalesce("temperature", F.lit(d["temperature"])).cast("double"),
        "wind_speed": F.coalesce("wind_speed", F.lit(d["wind_speed"])).cast("double"),
        "visibility": F.coalesce("visibility", F.lit(d["visibility"])).cast("double"),
        "precipitation": F.coalesce("precipitation", F.lit(d["precipitation"])).cast("double"),
        "weather_condition": F.coalesce("weather_condition", F.lit(d["weather_condition"])),
    })


def clean_flights(raw_flights: DataFrame, aircraft: DataFrame, weather: DataFrame,
                  keep_order: bool = True) -> DataFrame:
    """The 38-column cleaned flights table (plus ``_row_order`` when kept)."""
    landed = land_flights(raw_flights)
    enriched = with_weather(with_aircraft(landed, aircraft), weather)
    keep = CLEANED_COLUMNS + ([ROW_ORDER] if keep_order and ROW_ORDER in landed.columns else [])
    return enriched.select(*keep)


# Reference SQL (DuckDB) of the cleaned table, over the raw tables by name.
# Exposes a relation ``clean_flights`` with the 38 columns plus ``_row_order``.
CLEAN_FLIGHTS_SQL = r"""
clean_flights AS (
  WITH fl AS (SELECT *, row_number() OVER () AS _row_order FROM flights),
  parsed AS (
    SELECT * REPLACE (
      CASE WHEN regexp_full_match(flight_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN try_strptime(flight_date, '%Y-%m-%d')::DATE END AS flight_date,
      CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(crs_dep_time, '%Y-%m-%d %H:%M:%S') END AS crs_dep_time,
      CASE WHEN regexp_full_match(crs_arr_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(crs_arr_time, '%Y-%m-%d %H:%M:%S') END AS crs_arr_time,
      CASE WHEN regexp_full_match(actual_dep_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(actual_dep_time, '%Y-%m-%d %H:%M:%S') END AS actual_dep_time,
      CASE WHEN regexp_full_match(actual_arr_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(actual_arr_time, '%Y-%m-%d %H:%M:%S') END AS actual_arr_time,
      coalesce(dep_delay_mins, 0) AS dep_delay_mins,
      coalesce(arr_delay_mins, 0) AS arr_delay_mins,
      coalesce(carrier_delay_mins, 0) AS carrier_delay_mins,
      coalesce(weather_delay_mins, 0) AS weather_delay_mins,
      coalesce(nas_delay_mins, 0) AS nas_delay_mins,
      coalesce(late_aircraft_delay_mins, 0) AS late_aircraft_delay_mins
    ) FROM fl
    WHERE cancelled_flag = 1 OR air_time_mins >= 0
  ),
  landed AS (
    SELECT *, CAST(month(flight_date) AS INTEGER) AS month,
           CAST(isodow(flight_date) - 1 AS INTEGER) AS day_of_week,
           CAST(hour(crs_dep_time) AS INTEGER) AS scheduled_dep_hour
    FROM parsed
  ),
  ac AS (SELECT *, row_number() OVER () AS _ac_order FROM aircraft),
  fleet AS (
    SELECT tail_number, year_built, capacity FROM (
      SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY _ac_order) AS _rn
      FROM ac WHERE tail_number IS NOT NULL) WHERE _rn = 1
  ),
  obs AS (
    SELECT * FROM (
      SELECT airport_code, temperature, wind_speed, visibility, precipitation, weather_condition,
        CASE WHEN regexp_full_match(utc_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(utc_timestamp, '%Y-%m-%d %H:%M:%S') END AS obs_ts
      FROM weather_obs) WHERE obs_ts IS NOT NULL
  )
  SELECT l.flight_id, l.flight_date, l.crs_dep_time, l.crs_arr_time, l.actual_dep_time,
         l.actual_arr_time, l.airline_code, l.flight_number, l.tail_number, l.origin_airport,
         l.destination_airport, l.distance_miles, l.crs_duration_mins, l.air_time_mins,
         l.dep_delay_mins, l.arr_delay_mins, l.taxi_out_mins, l.taxi_in_mins, l.cancelled_flag,
         l.cancellation_reason, l.diversion_flag, l.delay_reason, l.carrier_delay_mins,
         l.weather_delay_mins, l.nas_delay_mins, l.late_aircraft_delay_mins,
         l.turnaround_buffer_mins, l.month, l.day_of_week, l.scheduled_dep_hour,
         f.year_built, f.capacity,
         CASE WHEN year(l.flight_date) - coalesce(f.year_built, 2015) IS NOT NULL
              THEN greatest(0, year(l.flight_date) - coalesce(f.year_built, 2015))::INTEGER END
           AS aircraft_age,
         coalesce(o.temperature, 60.0)::DOUBLE AS temperature,
         coalesce(o.wind_speed, 8.0)::DOUBLE AS wind_speed,
         coalesce(o.visibility, 10.0)::DOUBLE AS visibility,
         coalesce(o.precipitation, 0.0)::DOUBLE AS precipitation,
         coalesce(o.weather_condition, 'Clear') AS weather_condition,
         l._row_order
  FROM landed l
  LEFT JOIN fleet f ON l.tail_number = f.tail_number
  LEFT JOIN obs o ON o.airport_code = l.origin_airport AND o.obs_ts = date_trunc('hour', l.crs_dep_time)
)
"""

CLEAN_FLIGHTS_ORACLE_SQL = ("WITH " + CLEAN_FLIGHTS_SQL
                            + "SELECT * EXCLUDE (_row_order) FROM clean_flights")
