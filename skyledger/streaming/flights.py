"""Continuous jobs over the flights feed: landing, hourly traffic, on-time.

Each job reads the feed folder as a file stream with the declared schema and
a checkpoint, so a restart resumes after the last committed batch:

* landing appends parsed legs through the file sink, whose commit log makes
  each batch land exactly once;
* the two aggregates write the sums of each batch under that batch's id (a
  batch that runs again replaces its own output) and add them up afterwards, so
  no row is ever too late and no state is held. Each run leaves the totals so
  far, and the next one reads only those and the batches after them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyledger.functions.columns import count_if, parse_timestamp, pct, round_half_up
from skyledger.functions.sql import ts
from skyledger.operators.cleaning import LANDED_COLUMNS, land_flights
from skyledger.operators.features import turnaround_buffer
from skyledger.sources.schemas import OTHER_FEEDS, RAW_FLIGHTS

#: A turnaround shorter than this is tight.
TIGHT_MINUTES = 35


def flight_stream(spark: SparkSession, feed_root: str, name: str = "flights",
                  max_files_per_trigger: int | None = None, schema: T.StructType = RAW_FLIGHTS) -> DataFrame:
    """The feed's Parquet files as a stream.

    The feed is a folder ``<name>.parquet`` that gains part files, or single files
    ``<name>*.parquet`` next to each other, or both.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{feed_root.rstrip('/')}/{name}*.parquet")


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def land_flight_stream(spark: SparkSession, feed_root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Append parsed, filled and filtered legs (30 columns) to ``out_path``."""
    legs = land_flights(flight_stream(spark, feed_root))
    _run(legs.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(out_path).select(*LANDED_COLUMNS)


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def running_sums(legs: DataFrame, keys: list[str], sums: dict[str, Column], out_path: str, checkpoint: str) -> DataFrame:
    """``sums`` by ``keys`` over everything that the stream ``legs`` has brought so far.

    ``sums`` are aggregates whose values over two batches may be added.
    """
    spark = legs.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(*keys).agg(*[c.alias(name) for name, c in sums.items()])
         .write.mode("overwrite").parquet(f"{out_path}/batches/batch={batch_id}"))

    _run(legs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write))
    parts = spark.read.parquet(f"{out_path}/batches")
    marks = _read_if_written(spark, f"{out_path}/totals_written")
    last = marks.orderBy(F.desc("batch")).first() if marks else None
    if last:
        parts = parts.filter(F.col("batch") > last["batch"])
    newest = parts.agg(F.max("batch")).first()[0]
    if newest is None:
        return spark.read.parquet(last["path"])
    parts = parts.select(*keys, *sums)
    if last:
        parts = parts.unionByName(spark.read.parquet(last["path"]))
    path = f"{out_path}/totals/{newest}-{uuid.uuid4().hex[:12]}"
    parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in sums]).write.parquet(path)
    # Totals count only once they are complete and named here.
    spark.createDataFrame([(newest, path)], "batch long, path string").coalesce(1).write.mode("append").parquet(
        f"{out_path}/totals_written")
    return spark.read.parquet(path)


def stream_origin_hourly_traffic(spark: SparkSession, feed_root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Departures per origin, departure date and hour, however late their rows arrive."""
    legs = (flight_stream(spark, feed_root).withColumn("_dep", parse_timestamp("crs_dep_time"))
            .filter(F.col("_dep").isNotNull())
            .select("origin_airport", F.to_date("_dep").alias("dep_date"), F.hour("_dep").alias("dep_hour")))
    return running_sums(legs, ["origin_airport", "dep_date", "dep_hour"], {"departures": F.count(F.lit(1))},
                        out_path, checkpoint)


def stream_airline_ontime(spark: SparkSession, feed_root: str, airlines: DataFrame, out_path: str,
                          checkpoint: str) -> DataFrame:
    """Running on-time counts per airline over flown legs; shares computed from the sums."""
    arr = F.col("arr_delay_mins")
    totals = running_sums(flight_stream(spark, feed_root).filter(F.col("cancelled_flag") == 0), ["airline_code"], {
        "total_flights": F.count(F.lit(1)), "ontime_flights": count_if(arr < 15),
        "arr_sum": F.sum(arr.cast("long")), "arr_n": F.count(arr)}, out_path, checkpoint)
    return totals.join(airlines.select("airline_code", "airline_name"), "airline_code").select(
        "airline_code", "airline_name", "total_flights", F.col("ontime_flights").cast("long"),
        round_half_up(pct(F.col("ontime_flights"), F.col("total_flights")), 2).alias("ontime_pct"),
        round_half_up(F.try_divide(F.col("arr_sum").cast("double"), F.col("arr_n")), 2).alias("avg_arrival_delay"))


def stream_departure_revisions(spark: SparkSession, feed_root: str, out_path: str, checkpoint: str) -> DataFrame:
    """Departures per airport and hour from notices that arrive out of order, with a revision for each batch received.

    A batch read late takes its place by the time it was received, which corrects the revisions after it.
    """
    group = ["origin_airport", "dep_date", "dep_hour"]
    notices = (flight_stream(spark, feed_root, "departure_feed", schema=OTHER_FEEDS["departure_feed"])
               .filter(F.col("origin_airport").isNotNull() & F.col("crs_dep_time").isNotNull())
               .select("origin_airport", F.to_date("crs_dep_time").alias("dep_date"),
                       F.hour("crs_dep_time").alias("dep_hour"), "received_at"))
    counts = running_sums(notices, [*group, "received_at"], {"added_departures": F.count(F.lit(1))}, out_path, checkpoint)
    received = Window.partitionBy(*group).orderBy("received_at")
    return counts.select(*group, "received_at", F.row_number().over(received).cast("long").alias("revision"),
                         "added_departures", F.sum("added_departures").over(received).alias("departures"))


def stream_tight_turnarounds(spark: SparkSession, feed_root: str, out_path: str, checkpoint: str,
                             below_minutes: int = TIGHT_MINUTES) -> DataFrame:
    """Legs whose aircraft arrives less than ``below_minutes`` before their departure, or after it.

    The stream keeps each distinct leg with its arrival, so a leg received late, however late, corrects the later
    departures of its aircraft. Each run reads only new feed files, and makes the list anew from the legs kept.
    """
    leg = ["flight_id", "tail_number", "crs_dep_time", "actual_arr_time"]
    received = flight_stream(spark, feed_root).filter(F.col("tail_number").isNotNull()).select(*leg)
    legs = running_sums(received, leg, {"times_received": F.count(F.lit(1))}, out_path, checkpoint)
    return (turnaround_buffer(legs, with_arrival=True)
            .filter(F.col("previous_arrival").isNotNull() & (F.col("computed_buffer_mins") < below_minutes))
            .select("flight_id", "tail_number", "crs_dep_time", "previous_arrival", "computed_buffer_mins").distinct())


STREAM_DEPARTURE_REVISIONS_SQL = """
WITH c AS (SELECT origin_airport, CAST(crs_dep_time AS DATE) AS dep_date, CAST(hour(crs_dep_time) AS INTEGER) AS dep_hour,
  received_at, count(*) AS added_departures
  FROM departure_feed WHERE origin_airport IS NOT NULL AND crs_dep_time IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT origin_airport, dep_date, dep_hour, received_at, row_number() OVER w AS revision, added_departures,
  sum(added_departures) OVER w AS departures
FROM c WINDOW w AS (PARTITION BY origin_airport, dep_date, dep_hour ORDER BY received_at)
"""

# Reference SQL (DuckDB): the batch count the streamed hourly traffic must equal.
STREAM_ORIGIN_HOURLY_TRAFFIC_SQL = """
WITH p AS (SELECT origin_airport,
  CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(crs_dep_time, '%Y-%m-%d %H:%M:%S') END AS t FROM flights)
SELECT origin_airport, CAST(t AS DATE) AS dep_date, CAST(hour(t) AS INTEGER) AS dep_hour, count(*) AS departures
FROM p WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

# Reference SQL (DuckDB): every leg looks up the earlier legs of its aircraft.
STREAM_TIGHT_TURNAROUNDS_SQL = f"""
WITH f AS (SELECT DISTINCT flight_id, tail_number, {ts('crs_dep_time')} AS dep, {ts('actual_arr_time')} AS arr
  FROM flights WHERE tail_number IS NOT NULL),
p AS (SELECT f.flight_id, f.tail_number, f.dep AS crs_dep_time, max(e.arr) AS previous_arrival
  FROM f JOIN f e ON e.tail_number = f.tail_number AND e.dep < f.dep GROUP BY 1, 2, 3),
b AS (SELECT *, CAST(least(600, greatest(15, floor((epoch(crs_dep_time) - epoch(previous_arrival)) / 60))) AS INTEGER) AS computed_buffer_mins
  FROM p WHERE previous_arrival IS NOT NULL)
SELECT * FROM b WHERE computed_buffer_mins < {TIGHT_MINUTES}
"""
