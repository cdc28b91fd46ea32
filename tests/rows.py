"""Builders of small raw tables for hand-written cases (all values invented for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.sources import schemas
from skyledger.sources.tables import ROW_ORDER

FLIGHT_DEFAULTS = {
    "flight_id": "FL000000000001", "flight_date": "2024-07-01", "crs_dep_time": "2024-07-01 10:00:00",
    "crs_arr_time": "2024-07-01 12:00:00", "actual_dep_time": "2024-07-01 10:05:00",
    "actual_arr_time": "2024-07-01 12:05:00", "airline_code": "AA", "flight_number": 100, "tail_number": "N1",
    "origin_airport": "AAA", "destination_airport": "BBB", "distance_miles": 500, "crs_duration_mins": 120,
    "air_time_mins": 100, "dep_delay_mins": 5, "arr_delay_mins": 5, "taxi_out_mins": 10, "taxi_in_mins": 5,
    "cancelled_flag": 0, "cancellation_reason": "None", "diversion_flag": 0, "delay_reason": "None",
    "carrier_delay_mins": 0, "weather_delay_mins": 0, "nas_delay_mins": 0, "late_aircraft_delay_mins": 0,
    "turnaround_buffer_mins": 60,
}


def table(spark, schema, rows: list[dict], defaults: dict | None = None, with_order: bool = False):
    names = [f.name for f in schema.fields]
    data = [tuple({**(defaults or {}), **r}.get(n) for n in names) for r in rows]
    if not with_order:
        return spark.createDataFrame(data, schema)
    ordered = T.StructType(list(schema.fields) + [T.StructField(ROW_ORDER, T.LongType())])
    return spark.createDataFrame([d + (i,) for i, d in enumerate(data)], ordered)


def flights(spark, rows: list[dict], with_order: bool = True):
    return table(spark, schemas.RAW_FLIGHTS, rows, FLIGHT_DEFAULTS, with_order)


def aircraft(spark, rows: list[dict]):
    return table(spark, schemas.AIRCRAFT, rows, with_order=True)


def weather(spark, rows: list[dict]):
    base = {"temperature": 70.0, "wind_speed": 5.0, "visibility": 10.0, "precipitation": 0.0, "snowfall": 0.0,
            "weather_condition": "Clear"}
    return table(spark, schemas.RAW_WEATHER, rows, base)


def airlines(spark, rows: list[dict]):
    return table(spark, schemas.AIRLINES, rows)


def by_key(df, key: str) -> dict:
    return {r[key]: r.asDict() for r in df.collect()}


def col(df, name: str) -> list:
    return [r[name] for r in df.orderBy(F.monotonically_increasing_id()).collect()]
