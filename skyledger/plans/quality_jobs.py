"""Quality, profiling and publishing jobs of (spark, root)."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import parse_date
from skyledger.operators import buffers, storms
from skyledger.operators import current_legs as cl
from skyledger.operators import quality as q
from skyledger.operators.cleaning import CLEANED_COLUMNS
from skyledger.operators.day_profiles import profile_ranges, summarise_days
from skyledger.plans.inputs import cleaned, lake_path, new_version, publish, raw, read_if_any
from skyledger.sources.schemas import FLIGHT_INT_COLUMNS, RAW_TABLES, REQUIRED_COLUMNS
from skyledger.sources.tables import ROW_ORDER

log = logging.getLogger(__name__)

PROFILED_COLUMNS = FLIGHT_INT_COLUMNS


def column_null_rates(spark: SparkSession, root: str, table: str = "flights") -> DataFrame:
    return q.column_null_rates(raw(spark, root, table))


def domain_bounds_raw(spark: SparkSession, root: str) -> DataFrame:
    return q.domain_bounds_raw(raw(spark, root, "flights"))


def validate_cleaned_flights(spark: SparkSession, root: str) -> DataFrame:
    return q.validate_cleaned_flights(cleaned(spark, root, keep_order=False))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: raw(spark, root, n) for n in ("flights", "weather_obs", "airports", "airlines", "aircraft")}
    return q.orphan_keys(tables)


def required_columns_check(spark: SparkSession, root: str) -> DataFrame:
    tables = {n: raw(spark, root, n) for n in ("flights", "weather_obs", "airports", "airlines", "aircraft")}
    return q.required_columns_check(tables, REQUIRED_COLUMNS)


def profile_flight_columns(spark: SparkSession, root: str) -> DataFrame:
    return q.profile_columns(raw(spark, root, "flights"), PROFILED_COLUMNS)


def preview_flights(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return q.preview(raw(spark, root, "flights", with_order=True), n)


def repeated_flight_ids(spark: SparkSession, root: str) -> DataFrame:
    return q.repeated_keys(raw(spark, root, "flights"), "flight_id")


def approx_delay_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_delay_quartiles(raw(spark, root, "flights"))


def approx_distinct_tails(spark: SparkSession, root: str) -> DataFrame:
    return q.approx_distinct_tails(raw(spark, root, "flights"))


def publish_valid(legs: DataFrame, root: str, name: str) -> tuple[DataFrame, bool]:
    """Write cleaned legs to a new version and validate what was written.

    Returns the written table and the gate verdict. A table that passes is
    entered in ``<name>_current``, whose newest version names the table that
    later jobs may use; one that fails stays beside it for inspection only.
    """
    spark = legs.sparkSession
    table = publish(legs, root, name)
    passed = q.gate_passed(q.validate_cleaned_flights(table.select(*CLEANED_COLUMNS)).collect())
    if passed:
        path = os.path.dirname(table.inputFiles()[0])
        publish(spark.createDataFrame([(path,)], "path string"), root, f"{name}_current")
    return table, passed


def publish_cleaned_flights(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    """Clean once, write the result, and validate what was written."""
    return publish_valid(cleaned(spark, root, keep_order=True), root, "cleaned_flights")


def publish_legs(spark: SparkSession, root: str) -> tuple[DataFrame, bool]:
    """Write one valid leg for each flight id, and the invalid rows with their broken rules to ``flights_quarantine``."""
    flights = raw(spark, root, "flights", with_order=True)
    publish(cl.quarantined_legs(flights.drop(ROW_ORDER)), root, "flights_quarantine")
    legs = cl.current_legs(flights, raw(spark, root, "aircraft", with_order=True),
                           raw(spark, root, "weather_obs", with_order=True))
    return publish_valid(legs, root, "current_legs")


def publish_current_legs(spark: SparkSession, root: str) -> DataFrame:
    """One valid, enriched leg for each flight id; fails, and leaves the earlier table current, if the gate does."""
    legs, passed = publish_legs(spark, root)
    if not passed:
        raise ValueError(f"the current legs of {root} did not pass the quality gate")
    return legs.select(*CLEANED_COLUMNS)


def delay_chains(spark: SparkSession, root: str) -> DataFrame:
    """Delays that aircraft carried from leg to leg through a day."""
    return cl.delay_chains(publish_current_legs(spark, root))


def storm_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every spell of bad weather with the legs it met, their cancellations and delays."""
    return storms.storm_impact(storms.storms(raw(spark, root, "weather_obs", with_order=True)), publish_current_legs(spark, root))


def buffer_savings(spark: SparkSession, root: str) -> DataFrame:
    """Delay minutes that longer turnarounds at each airport would save across the network."""
    return buffers.buffer_savings(publish_current_legs(spark, root))


def day_summaries(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary of every flight date, brought up to date first.

    A date is summarised again only when the feed holds another number of rows for it than its stored summary
    counts; the check reads no other column. New summaries are added beside the old ones, and the newest of a date counts.
    """
    flights = raw(spark, root, "flights").withColumn("flight_date", parse_date("flight_date"))
    path = lake_path(spark, root, "flight_day_summaries")
    stored = read_if_any(spark, f"{path}/*")
    days = flights.dropna(subset=["flight_date"]).groupBy("flight_date").agg(F.count(F.lit(1)).alias("n"))
    if stored is not None:
        known = stored.groupBy("day").agg(F.max_by("row_count", "version").alias("row_count"))
        days = days.join(known, (F.col("day") == F.col("flight_date")) & (F.col("row_count") == F.col("n")), "left_anti")
    changed = [r["flight_date"] for r in days.select("flight_date").collect()]  # dates, not rows
    if changed or stored is None:
        version = new_version()
        new = summarise_days(flights.filter(F.col("flight_date").isin(changed)), "flight_date")
        new.withColumn("version", F.lit(version)).write.parquet(f"{path}/{version}")
        stored = spark.read.parquet(f"{path}/*")
    newest = stored.groupBy("day").agg(F.max("version").alias("version"))
    return stored.join(newest, ["day", "version"])


def profile_date_ranges(spark: SparkSession, root: str, ranges: Column | None = None) -> DataFrame:
    """Profile of the flights columns in each calendar month and quarter, or in ``day_profiles.given_ranges``."""
    return profile_ranges(day_summaries(spark, root), ranges)


def clean_flights(spark: SparkSession, root: str) -> DataFrame:
    """Clean, validate and write the flights table, and return its 38 columns."""
    written, _ = publish_cleaned_flights(spark, root)
    return written.select(*CLEANED_COLUMNS)


def null_rate_sql(table: str) -> str:
    schema = RAW_TABLES[table]
    doubles = {f.name for f in schema.fields if f.dataType.typeName() == "double"}
    return q.column_null_rates_sql(table, [f.name for f in schema.fields], doubles)


COLUMN_NULL_RATES_SQL = null_rate_sql("flights")
REQUIRED_COLUMNS_CHECK_SQL = q.required_columns_sql(REQUIRED_COLUMNS)
PROFILE_FLIGHT_COLUMNS_SQL = q.profile_columns_sql("flights", PROFILED_COLUMNS)
REPEATED_FLIGHT_IDS_SQL = q.repeated_keys_sql(
    "flights", "flight_id", [f.name for f in RAW_TABLES["flights"].fields])
