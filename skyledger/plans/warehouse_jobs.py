"""Warehouse jobs: the flight mart, its column tests, the calendar dimension and the aircraft history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import quality as q
from skyledger.operators import registry
from skyledger.operators import warehouse as wh
from skyledger.plans.inputs import publish, raw

log = logging.getLogger(__name__)


def _mart(spark: SparkSession, root: str) -> DataFrame:
    staged_f = wh.stg_flights(raw(spark, root, "flights"))
    staged_w = wh.stg_weather(raw(spark, root, "weather_obs"))
    staged_f.createOrReplaceTempView("stg_flights")
    staged_w.createOrReplaceTempView("stg_weather")
    return wh.mart_flights(spark.table("stg_flights"), spark.table("stg_weather"))


def build_flight_mart(spark: SparkSession, root: str) -> DataFrame:
    """Stage flights and weather as views, write the mart table, run its column tests."""
    mart = publish(_mart(spark, root), root, "mart_flights")
    for row in q.mart_column_tests(mart).collect():
        level = logging.INFO if row["status"] == "pass" else logging.WARNING
        log.log(level, "mart test %s(%s): %s with %d failures", row["test_name"], row["column_name"],
                row["status"], row["failures"])
    return mart


def mart_column_tests(spark: SparkSession, root: str) -> DataFrame:
    return q.mart_column_tests(_mart(spark, root))


def calendar_dim(spark: SparkSession, root: str, start: str = "2024-01-01",
                 end: str = "2024-12-31") -> DataFrame:
    return wh.calendar_dim(spark, start, end, raw(spark, root, "holidays"))


def aircraft_registry_history(spark: SparkSession, root: str, history: DataFrame | None = None) -> DataFrame:
    """Write the dated history of every aircraft from the registry records under ``root``.

    With an existing ``history``, the records are applied to it; the result is a new version.
    """
    return publish(registry.registry_history(raw(spark, root, "aircraft_registry"), history), root, "aircraft_history")


def legs_with_aircraft_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Seats and age of each leg's aircraft by the registry record in force on the day of the flight."""
    history = registry.registry_history(raw(spark, root, "aircraft_registry"))
    return registry.legs_with_aircraft_in_force(raw(spark, root, "flights"), history)
