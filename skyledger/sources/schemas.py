"""Declared schemas of the seven raw feeds and of the typed warehouse tables.

Raw feeds keep their times as text, exactly as they land; the warehouse schemas
carry parsed types. Nothing is inferred at read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FLIGHT_INT_COLUMNS = [
    "flight_number", "distance_miles", "crs_duration_mins", "air_time_mins", "dep_delay_mins",
    "arr_delay_mins", "taxi_out_mins", "taxi_in_mins", "cancelled_flag", "diversion_flag",
    "carrier_delay_mins", "weather_delay_mins", "nas_delay_mins", "late_aircraft_delay_mins",
    "turnaround_buffer_mins",
]

RAW_FLIGHTS = _schema(
    ("flight_id", S), ("flight_date", S), ("crs_dep_time", S), ("crs_arr_time", S),
    ("actual_dep_time", S), ("actual_arr_time", S), ("airline_code", S), ("flight_number", I),
    ("tail_number", S), ("origin_airport", S), ("destination_airport", S), ("distance_miles", I),
    ("crs_duration_mins", I), ("air_time_mins", I), ("dep_delay_mins", I), ("arr_delay_mins", I),
    ("taxi_out_mins", I), ("taxi_in_mins", I), ("cancelled_flag", I), ("cancellation_reason", S),
    ("diversion_flag", I), ("delay_reason", S), ("carrier_delay_mins", I), ("weather_delay_mins", I),
    ("nas_delay_mins", I), ("late_aircraft_delay_mins", I), ("turnaround_buffer_mins", I),
)

RAW_WEATHER = _schema(
    ("airport_code", S), ("utc_timestamp", S), ("temperature", D), ("wind_speed", D),
    ("visibility", D), ("precipitation", D), ("snowfall", D), ("weather_condition", S),
)

AIRPORTS = _schema(
    ("airport_code", S), ("airport_name", S), ("city", S), ("state", S),
    ("latitude", T.DecimalType(9, 6)), ("longitude", T.DecimalType(9, 6)), ("hub_status", S),
)

AIRLINES = _schema(("airline_code", S), ("airline_name", S), ("alliance", S), ("fleet_size", I))

AIRCRAFT = _schema(
    ("tail_number", S), ("manufacturer", S), ("model", S), ("capacity", I), ("year_built", I),
    ("engine_type", S),
)

HOLIDAYS = _schema(("holiday_date", T.DateType()), ("holiday_name", S))

SCENARIOS = _schema(
    ("scenario_id", L), ("submitted_at", T.TimestampNTZType()), ("airline_code", S),
    ("origin_airport", S), ("destination_airport", S), ("distance_miles", I), ("month", I),
    ("day_of_week", I), ("scheduled_dep_hour", I), ("is_holiday", I), ("turnaround_buffer_mins", I),
    ("forecast_wind_speed", D), ("forecast_visibility", D), ("forecast_precip", D),
)

RAW_TABLES: dict[str, T.StructType] = {
    "flights": RAW_FLIGHTS,
    "weather_obs": RAW_WEATHER,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "aircraft": AIRCRAFT,
    "holidays": HOLIDAYS,
    "scenarios": SCENARIOS,
}

# Feeds that are not part of the raw layer: departure notices and dated aircraft records.
OTHER_FEEDS: dict[str, T.StructType] = {
    "departure_feed": T.StructType([
        T.StructField("notice_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("origin_airport", T.StringType()), T.StructField("crs_dep_time", T.TimestampNTZType())]),
    "aircraft_registry": T.StructType([
        T.StructField("record_id", T.LongType()), T.StructField("tail_number", T.StringType()),
        T.StructField("effective_date", T.DateType()), T.StructField("capacity", T.IntegerType()),
        T.StructField("year_built", T.IntegerType())]),
}

# Typed warehouse tables of the star schema.
TS = T.TimestampNTZType()
DEC52 = T.DecimalType(5, 2)

WAREHOUSE_FLIGHTS = _schema(
    ("flight_id", S), ("flight_date", T.DateType()), ("crs_dep_time", TS), ("crs_arr_time", TS),
    ("actual_dep_time", TS), ("actual_arr_time", TS), ("airline_code", S), ("flight_number", I),
    ("tail_number", S), ("origin_airport", S), ("destination_airport", S), ("distance_miles", I),
    ("crs_duration_mins", I), ("air_time_mins", I), ("dep_delay_mins", I), ("arr_delay_mins", I),
    ("taxi_out_mins", I), ("taxi_in_mins", I), ("cancelled_flag", I), ("cancellation_reason", S),
    ("diversion_flag", I), ("delay_reason", S), ("carrier_delay_mins", I), ("weather_delay_mins", I),
    ("nas_delay_mins", I), ("late_aircraft_delay_mins", I), ("turnaround_buffer_mins", I),
)

WAREHOUSE_WEATHER = _schema(
    ("weather_id", S), ("airport_code", S), ("utc_timestamp", TS), ("temperature", DEC52),
    ("wind_speed", DEC52), ("visibility", DEC52), ("precipitation", DEC52), ("snowfall", DEC52),
    ("weather_condition", S),
)

WAREHOUSE_CALENDAR = _schema(
    ("calendar_date", T.DateType()), ("day_of_week", I), ("day_name", S), ("month_number", I),
    ("month_name", S), ("quarter", I), ("year", I), ("is_weekend", T.BooleanType()),
    ("is_holiday", T.BooleanType()), ("holiday_name", S),
)

WAREHOUSE_FUEL_PRICES = _schema(
    ("year_month", S), ("region", S), ("jet_fuel_price_per_gal", T.DecimalType(6, 3)),
)

# Declared NOT NULL / key columns of the warehouse, per table.
REQUIRED_COLUMNS = [
    ("airlines", "airline_code"), ("airlines", "airline_name"),
    ("airports", "airport_code"), ("airports", "airport_name"),
    ("aircraft", "tail_number"),
    ("weather_obs", "airport_code"), ("weather_obs", "utc_timestamp"),
    ("flights", "flight_id"), ("flights", "flight_date"), ("flights", "crs_dep_time"),
    ("flights", "crs_arr_time"), ("flights", "airline_code"), ("flights", "origin_airport"),
    ("flights", "destination_airport"),
]

# Declared foreign keys: (child table, key column, parent table, parent key).
FOREIGN_KEYS = [
    ("flights", "airline_code", "airlines", "airline_code"),
    ("flights", "origin_airport", "airports", "airport_code"),
    ("flights", "destination_airport", "airports", "airport_code"),
    ("flights", "tail_number", "aircraft", "tail_number"),
    ("weather_obs", "airport_code", "airports", "airport_code"),
]
