"""Dashboard datasets and BI extracts over the cleaned flights table.

These read the cleaned legs (delays null-filled, weather repeats included) and
keep cancelled legs unless stated. Display names come from a left join to the
airlines table after aggregation. "First distance in input order" uses the
``_row_order`` key carried from the raw read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import count_if, pct, round_half_up
from skyledger.functions.sql import r
from skyledger.functions.sql import pct as spct
from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL
from skyledger.sources.tables import ROW_ORDER, first_in_order


def _arr():
    return F.col("arr_delay_mins")


def _flag():
    return F.col("cancelled_flag")


DELAY_THRESHOLD = 15


def _with_name(df: DataFrame, airlines: DataFrame, name_col: str = "airline_name") -> DataFrame:
    """Display name per code, falling back to the code itself."""
    names = airlines.select("airline_code", F.col("airline_name").alias("_name"))
    return (df.join(F.broadcast(names), "airline_code", "left")
            .withColumn(name_col, F.coalesce(F.col("_name"), F.col("airline_code"))).drop("_name"))


def _cte(body: str) -> str:
    return "WITH " + CLEAN_FLIGHTS_SQL + body


def exec_summary(cleaned: DataFrame) -> DataFrame:
    """One row: totals by status, on-time and cancellation percentages, means."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("Total_Flights"),
        count_if((_arr() < DELAY_THRESHOLD) & (_flag() == 0)).alias("On_Time_Flights"),
        count_if(_arr() >= DELAY_THRESHOLD).alias("Delayed_Flights"),
        F.sum(_flag()).cast("long").alias("Cancelled_Flights"),
        F.avg(_flag()).alias("_canc"), F.avg(_arr()).alias("_arr"), F.avg("air_time_mins").alias("_air"),
    ).select(
        "Total_Flights", "On_Time_Flights", "Delayed_Flights", "Cancelled_Flights",
        round_half_up(pct(F.col("On_Time_Flights"), F.col("Total_Flights")), 2).alias("On_Time_Pct"),
        round_half_up(F.col("_canc") * 100.0, 2).alias("Cancellation_Rate_Pct"),
        round_half_up(F.col("_arr"), 2).alias("Average_Arrival_Delay_Mins"),
        round_half_up(F.col("_air"), 2).alias("Average_Flight_Duration_Mins"))


EXEC_SUMMARY_SQL = _cte(f"""
SELECT count(*) AS Total_Flights,
  count(*) FILTER (WHERE arr_delay_mins < 15 AND cancelled_flag = 0) AS On_Time_Flights,
  count(*) FILTER (WHERE arr_delay_mins >= 15) AS Delayed_Flights,
  sum(cancelled_flag)::BIGINT AS Cancelled_Flights,
  {r(spct('count(*) FILTER (WHERE arr_delay_mins < 15 AND cancelled_flag = 0)', 'count(*)'), 2)} AS On_Time_Pct,
  {r('avg(cancelled_flag) * 100.0', 2)} AS Cancellation_Rate_Pct,
  {r('avg(arr_delay_mins)', 2)} AS Average_Arrival_Delay_Mins,
  {r('avg(air_time_mins)', 2)} AS Average_Flight_Duration_Mins
FROM clean_flights
""")


def airline_scorecard(cleaned: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline code: legs, on-time share, mean delay, cancellation share, carrier minutes."""
    per = cleaned.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("Total_Flights"),
        count_if(_arr() < DELAY_THRESHOLD).alias("_ontime"),
        F.avg(_arr()).alias("_arr"), F.avg(_flag()).alias("_canc"),
        F.sum("carrier_delay_mins").cast("long").alias("Total_Carrier_Delay_Mins"))
    out = per.select(
        "airline_code", "Total_Flights",
        round_half_up(pct(F.col("_ontime"), F.col("Total_Flights")), 2).alias("On_Time_Pct"),
        round_half_up(F.col("_arr"), 2).alias("Avg_Delay_Mins"),
        round_half_up(F.col("_canc") * 100.0, 2).alias("Cancellation_Rate_Pct"),
        "Total_Carrier_Delay_Mins")
    return _with_name(out, airlines, "Airline_Name").orderBy(F.desc("Total_Flights"), "airline_code")


AIRLINE_SCORECARD_SQL = _cte(f"""
SELECT c.airline_code, count(*) AS Total_Flights,
  {r(spct('count(*) FILTER (WHERE c.arr_delay_mins < 15)', 'count(*)'), 2)} AS On_Time_Pct,
  {r('avg(c.arr_delay_mins)', 2)} AS Avg_Delay_Mins,
  {r('avg(c.cancelled_flag) * 100.0', 2)} AS Cancellation_Rate_Pct,
  sum(c.carrier_delay_mins)::BIGINT AS Total_Carrier_Delay_Mins,
  coalesce(any_value(a.airline_name), c.airline_code) AS Airline_Name
FROM clean_flights c LEFT JOIN airlines a ON a.airline_code = c.airline_code
GROUP BY c.airline_code
""")


def airport_metrics_extract(cleaned: DataFrame) -> DataFrame:
    """Per origin: departures, mean departure delay, taxi-out, weather-delay legs."""
    return (cleaned.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("Total_Departures"),
        round_half_up(F.avg("dep_delay_mins"), 2).alias("Avg_Departure_Delay"),
        round_half_up(F.avg("taxi_out_mins"), 2).alias("Avg_Taxi_Out_Mins"),
        count_if(F.col("weather_delay_mins") > 0).alias("Weather_Delay_Incidents"))
        .orderBy(F.desc("Total_Departures"), "origin_airport"))


AIRPORT_METRICS_EXTRACT_SQL = _cte(f"""
SELECT origin_airport, count(*) AS Total_Departures,
  {r('avg(dep_delay_mins)', 2)} AS Avg_Departure_Delay,
  {r('avg(taxi_out_mins)', 2)} AS Avg_Taxi_Out_Mins,
  count(*) FILTER (WHERE weather_delay_mins > 0) AS Weather_Delay_Incidents
FROM clean_flights GROUP BY origin_airport
""")


def _route_stats(cleaned: DataFrame, route: F.Column, name: str) -> DataFrame:
    return cleaned.groupBy(route.alias(name)).agg(
        F.count(F.lit(1)).alias("_n"), F.avg(_arr()).alias("_avg"),
        first_in_order(F.col("distance_miles"), ROW_ORDER).alias("_dist"))


def route_popularity(cleaned: DataFrame) -> DataFrame:
    """Per 'A-B' pair: legs, mean arrival delay, first distance in table order."""
    route = F.concat("origin_airport", F.lit("-"), "destination_airport")
    return (_route_stats(cleaned, route, "route_pair")
            .select("route_pair", F.col("_n").alias("Scheduled_Flights"),
                    round_half_up(F.col("_avg"), 2).alias("Avg_Route_Delay"),
                    F.col("_dist").alias("Distance_Miles"))
            .orderBy(F.desc("Scheduled_Flights"), "route_pair"))


ROUTE_POPULARITY_SQL = _cte(f"""
SELECT origin_airport || '-' || destination_airport AS route_pair, count(*) AS Scheduled_Flights,
  {r('avg(arr_delay_mins)', 2)} AS Avg_Route_Delay,
  arg_min(distance_miles, _row_order) FILTER (WHERE distance_miles IS NOT NULL) AS Distance_Miles
FROM clean_flights GROUP BY 1
""")


def status_breakdown(cleaned: DataFrame) -> DataFrame:
    """Three rows: On-Time, Delayed, Cancelled; they add up to the row count."""
    agg = cleaned.agg(F.count(F.lit(1)).alias("_n"),
                      F.coalesce(F.sum(_flag()), F.lit(0)).cast("long").alias("_c"),
                      count_if(_arr() >= DELAY_THRESHOLD).alias("_d"))
    return agg.select(F.inline(F.array(
        F.struct(F.lit("On-Time").alias("status"), (F.col("_n") - F.col("_c") - F.col("_d")).alias("flights")),
        F.struct(F.lit("Delayed").alias("status"), F.col("_d").alias("flights")),
        F.struct(F.lit("Cancelled").alias("status"), F.col("_c").alias("flights")))))


STATUS_BREAKDOWN_SQL = _cte("""
, s AS (SELECT count(*) AS n, coalesce(sum(cancelled_flag), 0)::BIGINT AS c,
  count(*) FILTER (WHERE arr_delay_mins >= 15) AS d FROM clean_flights)
SELECT 'On-Time' AS status, n - c - d AS flights FROM s
UNION ALL SELECT 'Delayed', d FROM s UNION ALL SELECT 'Cancelled', c FROM s
""")


def hourly_profile(cleaned: DataFrame) -> DataFrame:
    """Per scheduled departure hour: legs, share delayed, mean arrival delay."""
    return (cleaned.filter(F.col("scheduled_dep_hour").isNotNull())
            .groupBy("scheduled_dep_hour").agg(
                F.count(F.lit(1)).alias("flights"),
                count_if(_arr() >= DELAY_THRESHOLD).alias("_d"), F.avg(_arr()).alias("avg_arr_delay_mins"))
            .select("scheduled_dep_hour", "flights",
                    pct(F.col("_d"), F.col("flights")).alias("delay_rate_pct"), "avg_arr_delay_mins")
            .orderBy("scheduled_dep_hour"))


HOURLY_PROFILE_SQL = _cte(f"""
SELECT scheduled_dep_hour, count(*) AS flights,
  {spct('count(*) FILTER (WHERE arr_delay_mins >= 15)', 'count(*)')} AS delay_rate_pct,
  avg(arr_delay_mins) AS avg_arr_delay_mins
FROM clean_flights WHERE scheduled_dep_hour IS NOT NULL GROUP BY 1
""")


def monthly_volume(cleaned: DataFrame) -> DataFrame:
    """Per month number (years merged): legs and delayed legs."""
    return (cleaned.filter(F.col("month").isNotNull()).groupBy("month").agg(
        F.count(F.lit(1)).alias("total"), count_if(_arr() >= DELAY_THRESHOLD).alias("delayed"))
        .orderBy("month"))


MONTHLY_VOLUME_SQL = _cte("""
SELECT month, count(*) AS total, count(*) FILTER (WHERE arr_delay_mins >= 15) AS delayed
FROM clean_flights WHERE month IS NOT NULL GROUP BY 1
""")

# Display labels of the four recorded delay causes, with their minute columns.
CAUSE_LABELS = [("Late Aircraft", "late_aircraft_delay_mins"),
                ("Carrier / Airline", "carrier_delay_mins"),
                ("Weather System", "weather_delay_mins"),
                ("NAS / Air Traffic", "nas_delay_mins")]


def cause_minutes(cleaned: DataFrame) -> DataFrame:
    """Total minutes per cause in long form, ascending."""
    sums = cleaned.agg(*[F.sum(c).cast("long").alias(c) for _, c in CAUSE_LABELS])
    return (sums.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("Reason"), F.col(c).alias("Minutes")) for label, c in CAUSE_LABELS])))
        .orderBy("Minutes", "Reason"))


CAUSE_MINUTES_SQL = _cte("""
, s AS (SELECT sum(late_aircraft_delay_mins)::BIGINT AS la, sum(carrier_delay_mins)::BIGINT AS ca,
  sum(weather_delay_mins)::BIGINT AS we, sum(nas_delay_mins)::BIGINT AS na FROM clean_flights)
SELECT 'Late Aircraft' AS Reason, la AS Minutes FROM s
UNION ALL SELECT 'Carrier / Airline', ca FROM s
UNION ALL SELECT 'Weather System', we FROM s
UNION ALL SELECT 'NAS / Air Traffic', na FROM s
""")


def airline_ranking(cleaned: DataFrame, airlines: DataFrame) -> DataFrame:
    """Airlines by on-time share of all legs, with cancellation share and name."""
    per = cleaned.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("total"), count_if(_arr() < DELAY_THRESHOLD).alias("_ontime"),
        F.avg(_flag()).alias("_canc"))
    out = per.select("airline_code", "total", pct(F.col("_ontime"), F.col("total")).alias("ontime_pct"),
                     (F.col("_canc") * 100.0).alias("cancel_pct"))
    return _with_name(out, airlines).orderBy(F.desc("ontime_pct"), "airline_code")


AIRLINE_RANKING_SQL = _cte(f"""
SELECT c.airline_code, count(*) AS total,
  {spct('count(*) FILTER (WHERE c.arr_delay_mins < 15)', 'count(*)')} AS ontime_pct,
  avg(c.cancelled_flag) * 100.0 AS cancel_pct,
  coalesce(any_value(a.airline_name), c.airline_code) AS airline_name
FROM clean_flights c LEFT JOIN airlines a ON a.airline_code = c.airline_code GROUP BY c.airline_code
""")


def airline_delay_severity(cleaned: DataFrame, airlines: DataFrame) -> DataFrame:
    """Mean arrival delay of delayed legs per airline, mildest first."""
    per = (cleaned.filter(_arr() >= DELAY_THRESHOLD).groupBy("airline_code")
           .agg(F.avg(_arr()).alias("arr_delay_mins")))
    return _with_name(per, airlines).orderBy("arr_delay_mins", "airline_code")


AIRLINE_DELAY_SEVERITY_SQL = _cte("""
SELECT c.airline_code, avg(c.arr_delay_mins) AS arr_delay_mins,
  coalesce(any_value(a.airline_name), c.airline_code) AS airline_name
FROM clean_flights c LEFT JOIN airlines a ON a.airline_code = c.airline_code
WHERE c.arr_delay_mins >= 15 GROUP BY c.airline_code
""")


def top_origins(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k origins with the most legs; ties by code."""
    return (cleaned.groupBy(F.col("origin_airport").alias("airport")).agg(F.count(F.lit(1)).alias("flights"))
            .orderBy(F.desc("flights"), "airport").limit(k))


TOP_ORIGINS_SQL = _cte("""
SELECT origin_airport AS airport, count(*) AS flights FROM clean_flights
GROUP BY 1 ORDER BY flights DESC, airport LIMIT 10
""")


def top_origin_taxi_out(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """Mean taxi-out of the k busiest origins, slowest first.

    One aggregate gives both the leg count (for choosing the airports) and
    the taxi-out mean, so no second scan or semi-join is needed.
    """
    per = cleaned.groupBy("origin_airport").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("taxi_out_mins").alias("taxi_out_mins"))
    top = per.orderBy(F.desc("_n"), "origin_airport").limit(k)
    return top.select("origin_airport", "taxi_out_mins").orderBy(F.desc_nulls_last("taxi_out_mins"),
                                                                 "origin_airport")


TOP_ORIGIN_TAXI_OUT_SQL = _cte("""
, top AS (SELECT origin_airport, count(*) AS n, avg(taxi_out_mins) AS taxi_out_mins
  FROM clean_flights GROUP BY 1 ORDER BY n DESC, origin_airport LIMIT 10)
SELECT origin_airport, taxi_out_mins FROM top
""")


def top_routes(cleaned: DataFrame, k: int = 10) -> DataFrame:
    """The k 'A -> B' routes with most legs: mean delay and first distance."""
    route = F.concat("origin_airport", F.lit(" -> "), "destination_airport")
    return (_route_stats(cleaned, route, "route")
            .select("route", F.col("_n").alias("flights"), F.col("_avg").alias("avg_delay"),
                    F.col("_dist").alias("distance"))
            .orderBy(F.desc("flights"), "route").limit(k))


TOP_ROUTES_SQL = _cte("""
SELECT origin_airport || ' -> ' || destination_airport AS route, count(*) AS flights,
  avg(arr_delay_mins) AS avg_delay,
  arg_min(distance_miles, _row_order) FILTER (WHERE distance_miles IS NOT NULL) AS distance
FROM clean_flights GROUP BY 1 ORDER BY flights DESC, route LIMIT 10
""")


def most_delayed_routes(cleaned: DataFrame, min_flights: int = 30, k: int = 10) -> DataFrame:
    """The k routes with the highest mean arrival delay among busy enough routes."""
    route = F.concat("origin_airport", F.lit(" -> "), "destination_airport")
    return (_route_stats(cleaned, route, "route").filter(F.col("_n") >= min_flights)
            .select("route", F.col("_n").alias("flights"), F.col("_avg").alias("avg_delay"),
                    F.col("_dist").alias("distance"))
            .orderBy(F.desc("avg_delay"), "route").limit(k))


MOST_DELAYED_ROUTES_SQL = _cte("""
SELECT origin_airport || ' -> ' || destination_airport AS route, count(*) AS flights,
  avg(arr_delay_mins) AS avg_delay,
  arg_min(distance_miles, _row_order) FILTER (WHERE distance_miles IS NOT NULL) AS distance
FROM clean_flights GROUP BY 1 HAVING count(*) >= 30 ORDER BY avg_delay DESC, route LIMIT 10
""")


def weather_condition_impact(cleaned: DataFrame, min_flights: int = 20) -> DataFrame:
    """Per (default-filled) weather condition: legs, delay share, mean delay."""
    return (cleaned.groupBy("weather_condition").agg(
        F.count(F.lit(1)).alias("flights"), count_if(_arr() >= DELAY_THRESHOLD).alias("_d"),
        F.avg(_arr()).alias("avg_delay"))
        .filter(F.col("flights") >= min_flights)
        .select("weather_condition", "flights", pct(F.col("_d"), F.col("flights")).alias("delay_rate"),
                "avg_delay")
        .orderBy(F.desc("delay_rate"), "weather_condition"))


WEATHER_CONDITION_IMPACT_SQL = _cte(f"""
SELECT weather_condition, count(*) AS flights,
  {spct('count(*) FILTER (WHERE arr_delay_mins >= 15)', 'count(*)')} AS delay_rate,
  avg(arr_delay_mins) AS avg_delay
FROM clean_flights GROUP BY 1 HAVING count(*) >= 20
""")

# Wind bands (knots, upper bound inclusive) with their labels.
WIND_BINS = [(0, 10, "Calm (0-10kt)"), (10, 20, "Breezy (10-20kt)"), (20, 30, "Windy (20-30kt)"),
             (30, 50, "Gale (>30kt)")]


def wind_bin(col: str = "wind_speed") -> F.Column:
    w = F.col(col)
    expr = None
    for lo, hi, label in WIND_BINS:
        cond = (w > lo) & (w <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def wind_delay_distribution(cleaned: DataFrame, low: int = -30, high: int = 180) -> DataFrame:
    """Box statistics of arrival delay per wind band.

    Delays are first counted per (band, value): the histogram has at most
    4 x (high - low + 1) rows whatever the data size. Quantiles, whiskers and
    outliers are computed from it exactly.
    """
    hist = (cleaned.filter((_arr() >= low) & (_arr() <= high))
            .withColumn("wind_bin", wind_bin()).filter(F.col("wind_bin").isNotNull())
            .groupBy("wind_bin", _arr().alias("x")).agg(F.count(F.lit(1)).alias("c")))
    stats = hist.groupBy("wind_bin").agg(
        F.sum("c").alias("n"),
        F.percentile(F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("c")).alias("_q"))
    stats = stats.select("wind_bin", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                         F.col("_q")[2].alias("q3"))
    lo_fence = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    hi_fence = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    x = F.col("x").cast("double")
    joined = hist.join(stats, "wind_bin")
    whiskers = joined.groupBy("wind_bin", "n", "q1", "median", "q3").agg(
        F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
        F.max(F.when(x <= hi_fence, x)).alias("whisker_high"))
    out = (joined.join(whiskers.select("wind_bin", "whisker_low", "whisker_high"), "wind_bin")
           .groupBy("wind_bin").agg(F.sum(F.when((x < F.col("whisker_low")) | (x > F.col("whisker_high")),
                                                 F.col("c")).otherwise(0)).alias("outliers")))
    return (whiskers.join(out, "wind_bin")
            .select("wind_bin", F.col("n").cast("long"), "q1", "median", "q3", "whisker_low",
                    "whisker_high", F.col("outliers").cast("long"))
            .orderBy("wind_bin"))


WIND_DELAY_DISTRIBUTION_SQL = _cte("""
, b AS (SELECT arr_delay_mins::DOUBLE AS x, CASE
    WHEN wind_speed > 0 AND wind_speed <= 10 THEN 'Calm (0-10kt)'
    WHEN wind_speed > 10 AND wind_speed <= 20 THEN 'Breezy (10-20kt)'
    WHEN wind_speed > 20 AND wind_speed <= 30 THEN 'Windy (20-30kt)'
    WHEN wind_speed > 30 AND wind_speed <= 50 THEN 'Gale (>30kt)' END AS wind_bin
  FROM clean_flights WHERE arr_delay_mins BETWEEN -30 AND 180),
q AS (SELECT wind_bin, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q3 FROM b WHERE wind_bin IS NOT NULL GROUP BY 1),
w AS (SELECT q.*, (SELECT min(x) FROM b WHERE b.wind_bin = q.wind_bin AND x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  (SELECT max(x) FROM b WHERE b.wind_bin = q.wind_bin AND x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high FROM q)
SELECT w.*, (SELECT count(*) FROM b WHERE b.wind_bin = w.wind_bin AND (x < w.whisker_low OR x > w.whisker_high)) AS outliers
FROM w
""")
