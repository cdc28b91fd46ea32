"""Warehouse KPIs over the raw flights table: punctuality, cancellations,
airports, routes, weather and the three reporting views.

Each function takes DataFrames and returns a DataFrame. Dimension tables
(airlines, airports) are joined *after* the flights are aggregated to their
keys, so the flights scan feeds a partial aggregate and the join sees one row
per key instead of one per leg. A ``<NAME>_SQL`` constant next to a function
states the same result in DuckDB SQL over the raw tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import count_if, parse_date, parse_timestamp, pct, round_half_up
from skyledger.functions.sql import dt, r, ts
from skyledger.functions.sql import pct as spct


def _flown():
    return F.col("cancelled_flag") == 0


def _arr():
    return F.col("arr_delay_mins")


def _dep():
    return F.col("dep_delay_mins")


# Arrival delay at or above this many minutes makes a leg "delayed".
DELAY_THRESHOLD = 15


def _route_pair(sep: str = " -> "):
    return F.concat(F.col("origin_airport"), F.lit(sep), F.col("destination_airport"))


def busiest_airports(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top-k origins by departures (all legs), with name, city and mean departure delay."""
    per_origin = flights.groupBy(F.col("origin_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("total_departures"),
        round_half_up(F.avg(_dep()), 2).alias("avg_departure_delay"))
    return (per_origin.join(airports.select("airport_code", "airport_name", "city"), "airport_code")
            .select("airport_code", "airport_name", "city", "total_departures", "avg_departure_delay")
            .orderBy(F.desc("total_departures"), F.asc("airport_code")).limit(k))


BUSIEST_AIRPORTS_SQL = f"""
SELECT a.airport_code, a.airport_name, a.city, count(*) AS total_departures,
       {r('avg(f.dep_delay_mins)', 2)} AS avg_departure_delay
FROM flights f JOIN airports a ON f.origin_airport = a.airport_code
GROUP BY a.airport_code, a.airport_name, a.city
ORDER BY total_departures DESC, a.airport_code LIMIT 10
"""


def airline_ontime(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flown legs per airline: totals, on-time count and share, mean arrival delay."""
    per_airline = flights.filter(_flown()).groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_if(_arr() < DELAY_THRESHOLD).alias("ontime_flights"),
        F.avg(_arr()).alias("_avg"))
    return (per_airline.join(F.broadcast(airlines.select("airline_code", "airline_name")), "airline_code")
            .select("airline_code", "airline_name", "total_flights", "ontime_flights",
                    round_half_up(pct(F.col("ontime_flights"), F.col("total_flights")), 2).alias("ontime_pct"),
                    round_half_up(F.col("_avg"), 2).alias("avg_arrival_delay"))
            .orderBy(F.desc("ontime_pct"), "airline_code"))


AIRLINE_ONTIME_SQL = f"""
SELECT f.airline_code, a.airline_name, count(*) AS total_flights,
       count(*) FILTER (WHERE f.arr_delay_mins < 15) AS ontime_flights,
       {r(spct('count(*) FILTER (WHERE f.arr_delay_mins < 15)', 'count(*)'), 2)} AS ontime_pct,
       {r('avg(f.arr_delay_mins)', 2)} AS avg_arrival_delay
FROM flights f JOIN airlines a ON f.airline_code = a.airline_code
WHERE f.cancelled_flag = 0
GROUP BY f.airline_code, a.airline_name
"""


def monthly_delay_trend(flights: DataFrame) -> DataFrame:
    """Flown legs per 'YYYY-MM' of flight_date: volume, delayed, rate, mean delay."""
    ym = F.date_format(parse_date("flight_date"), "yyyy-MM")
    return (flights.filter(_flown()).groupBy(ym.alias("year_month")).agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_if(_arr() >= DELAY_THRESHOLD).alias("delayed_flights"),
        F.avg(_arr()).alias("_avg"))
        .select("year_month", "total_flights", "delayed_flights",
                round_half_up(pct(F.col("delayed_flights"), F.col("total_flights")), 2).alias("delay_rate_pct"),
                round_half_up(F.col("_avg"), 2).alias("avg_delay_mins"))
        .orderBy(F.asc_nulls_first("year_month")))


MONTHLY_DELAY_TREND_SQL = f"""
SELECT strftime({dt('flight_date')}, '%Y-%m') AS year_month, count(*) AS total_flights,
       count(*) FILTER (WHERE arr_delay_mins >= 15) AS delayed_flights,
       {r(spct('count(*) FILTER (WHERE arr_delay_mins >= 15)', 'count(*)'), 2)} AS delay_rate_pct,
       {r('avg(arr_delay_mins)', 2)} AS avg_delay_mins
FROM flights WHERE cancelled_flag = 0 GROUP BY 1
"""


def airport_dep_arr_delay(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport: mean delay of its flown departures and of its flown arrivals.

    One scan: each flown leg contributes a departure row for its origin and an
    arrival row for its destination; partial aggregation collapses them per
    airport before the shuffle, and the airports table is joined last (no
    departures x arrivals product).
    """
    sides = flights.filter(_flown()).select(F.inline(F.array(
        F.struct(F.col("origin_airport").alias("airport_code"), _dep().alias("dep"),
                 F.lit(None).cast("int").alias("arr")),
        F.struct(F.col("destination_airport").alias("airport_code"), F.lit(None).cast("int").alias("dep"),
                 _arr().alias("arr")))))
    per_airport = sides.groupBy("airport_code").agg(F.avg("dep").alias("_dep"), F.avg("arr").alias("_arr"))
    return (airports.select("airport_code", "airport_name").join(per_airport, "airport_code", "left")
            .select("airport_code", "airport_name",
                    round_half_up(F.col("_dep"), 2).alias("avg_dep_delay_mins"),
                    round_half_up(F.col("_arr"), 2).alias("avg_arr_delay_mins"))
            .orderBy(F.desc_nulls_last("avg_arr_delay_mins"), "airport_code"))


AIRPORT_DEP_ARR_DELAY_SQL = f"""
SELECT a.airport_code, a.airport_name,
  {r('(SELECT avg(dep_delay_mins) FROM flights f WHERE f.cancelled_flag = 0 AND f.origin_airport = a.airport_code)', 2)} AS avg_dep_delay_mins,
  {r('(SELECT avg(arr_delay_mins) FROM flights f WHERE f.cancelled_flag = 0 AND f.destination_airport = a.airport_code)', 2)} AS avg_arr_delay_mins
FROM airports a
"""


def cancellations_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per airline: legs, cancellations, rate and counts of three cancellation reasons."""
    reason = F.col("cancellation_reason")
    per_airline = flights.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.sum("cancelled_flag").cast("long").alias("total_cancellations"),
        count_if(reason == "Weather").alias("weather_cancels"),
        count_if(reason == "Carrier").alias("carrier_cancels"),
        count_if(reason == "NAS").alias("nas_cancels"))
    return (per_airline.join(F.broadcast(airlines.select("airline_code", "airline_name")), "airline_code")
            .select("airline_code", "airline_name", "total_flights", "total_cancellations",
                    round_half_up(pct(F.col("total_cancellations"), F.col("total_flights")), 2)
                    .alias("cancellation_rate_pct"),
                    "weather_cancels", "carrier_cancels", "nas_cancels")
            .orderBy(F.desc_nulls_last("cancellation_rate_pct"), "airline_code"))


CANCELLATIONS_BY_AIRLINE_SQL = f"""
SELECT f.airline_code, a.airline_name, count(*) AS total_flights,
  sum(f.cancelled_flag)::BIGINT AS total_cancellations,
  {r(spct('sum(f.cancelled_flag)', 'count(*)'), 2)} AS cancellation_rate_pct,
  count(*) FILTER (WHERE f.cancellation_reason = 'Weather') AS weather_cancels,
  count(*) FILTER (WHERE f.cancellation_reason = 'Carrier') AS carrier_cancels,
  count(*) FILTER (WHERE f.cancellation_reason = 'NAS') AS nas_cancels
FROM flights f JOIN airlines a ON f.airline_code = a.airline_code
GROUP BY f.airline_code, a.airline_name
"""


def peak_hours(flights: DataFrame) -> DataFrame:
    """Flown legs per two-digit scheduled hour: volume, taxi-out, late-departure share."""
    hour = F.date_format(parse_timestamp("crs_dep_time"), "HH")
    return (flights.filter(_flown()).groupBy(hour.alias("scheduled_hour")).agg(
        F.count(F.lit(1)).alias("total_departures"),
        F.avg("taxi_out_mins").alias("_taxi"),
        count_if(_dep() >= DELAY_THRESHOLD).alias("_late"))
        .select("scheduled_hour", "total_departures",
                round_half_up(F.col("_taxi"), 2).alias("avg_taxi_out_tarmac_mins"),
                round_half_up(pct(F.col("_late"), F.col("total_departures")), 2).alias("dep_delay_rate_pct"))
        .orderBy(F.desc("total_departures"), F.asc_nulls_last("scheduled_hour")))


PEAK_HOURS_SQL = f"""
SELECT strftime({ts('crs_dep_time')}, '%H') AS scheduled_hour, count(*) AS total_departures,
  {r('avg(taxi_out_mins)', 2)} AS avg_taxi_out_tarmac_mins,
  {r(spct('count(*) FILTER (WHERE dep_delay_mins >= 15)', 'count(*)'), 2)} AS dep_delay_rate_pct
FROM flights WHERE cancelled_flag = 0 GROUP BY 1
"""


def delay_category(prefix: str = "") -> F.Column:
    """First positive cause of a delayed leg, in fixed precedence."""
    return (F.when(F.col("weather_delay_mins") > 0, "Direct Weather Delay")
            .when(F.col("late_aircraft_delay_mins") > 0, "Late Aircraft (Cascading)")
            .when(F.col("carrier_delay_mins") > 0, "Carrier Operations")
            .when(F.col("nas_delay_mins") > 0, "NAS / ATC Bottleneck")
            .otherwise("On-Time / Minor"))


def delay_categories(flights: DataFrame) -> DataFrame:
    """Delayed flown legs by first recorded cause: count, mean and total minutes."""
    return (flights.filter(_flown() & (_arr() >= DELAY_THRESHOLD))
            .groupBy(delay_category().alias("delay_category")).agg(
                F.count(F.lit(1)).alias("flight_count"),
                round_half_up(F.avg(_arr()), 2).alias("avg_minutes_delayed"),
                F.sum(_arr()).cast("long").alias("total_cumulative_delay_mins"))
            .orderBy(F.desc("flight_count"), "delay_category"))


DELAY_CATEGORIES_SQL = f"""
SELECT CASE WHEN weather_delay_mins > 0 THEN 'Direct Weather Delay'
            WHEN late_aircraft_delay_mins > 0 THEN 'Late Aircraft (Cascading)'
            WHEN carrier_delay_mins > 0 THEN 'Carrier Operations'
            WHEN nas_delay_mins > 0 THEN 'NAS / ATC Bottleneck'
            ELSE 'On-Time / Minor' END AS delay_category,
  count(*) AS flight_count, {r('avg(arr_delay_mins)', 2)} AS avg_minutes_delayed,
  sum(arr_delay_mins)::BIGINT AS total_cumulative_delay_mins
FROM flights WHERE cancelled_flag = 0 AND arr_delay_mins >= 15 GROUP BY 1
"""


def longest_routes(flights: DataFrame, airports: DataFrame, k: int = 10) -> DataFrame:
    """Top-k (route, distance) groups by distance, with city pair and mean air time."""
    groups = flights.groupBy("origin_airport", "destination_airport", "distance_miles").agg(
        F.avg("air_time_mins").alias("_air"), F.count(F.lit(1)).alias("flights_operating"))
    o = airports.select(F.col("airport_code").alias("origin_airport"), F.col("city").alias("_ocity"))
    d = airports.select(F.col("airport_code").alias("destination_airport"), F.col("city").alias("_dcity"))
    return (groups.join(o, "origin_airport").join(d, "destination_airport")
            .select(_route_pair().alias("route_pair"),
                    F.concat(F.col("_ocity"), F.lit(" to "), F.col("_dcity")).alias("city_pair"),
                    "distance_miles", round_half_up(F.col("_air"), 1).alias("avg_air_time_mins"),
                    "flights_operating")
            .orderBy(F.desc_nulls_last("distance_miles"), "route_pair").limit(k))


LONGEST_ROUTES_SQL = f"""
SELECT f.origin_airport || ' -> ' || f.destination_airport AS route_pair,
  o.city || ' to ' || d.city AS city_pair, f.distance_miles,
  {r('avg(f.air_time_mins)', 1)} AS avg_air_time_mins, count(*) AS flights_operating
FROM flights f JOIN airports o ON f.origin_airport = o.airport_code
JOIN airports d ON f.destination_airport = d.airport_code
GROUP BY f.origin_airport, f.destination_airport, f.distance_miles, o.city, d.city
ORDER BY f.distance_miles DESC NULLS LAST, route_pair LIMIT 10
"""


def route_seat_miles(flights: DataFrame, fleet: DataFrame, min_flights: int = 10,
                     k: int = 10) -> DataFrame:
    """Top-k routes by mean seat-miles per leg, among routes with enough legs.

    ``fleet`` is one row per tail (its first aircraft record). Flights are
    first summed per (route, tail), so the capacity join sees one row per
    route and aircraft rather than one per leg.
    """
    per_tail = flights.groupBy("origin_airport", "destination_airport", "tail_number").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(_arr() < DELAY_THRESHOLD).alias("ontime"),
        F.sum(_arr()).alias("arr_sum"), F.count(_arr()).alias("arr_n"),
        F.sum(F.col("distance_miles").cast("long")).alias("dist_sum"),
        F.count("distance_miles").alias("dist_n"))
    with_cap = per_tail.join(fleet.select("tail_number", "capacity"), "tail_number", "left")
    has_cap = F.col("capacity").isNotNull()
    routes = with_cap.groupBy("origin_airport", "destination_airport").agg(
        F.sum("n").alias("total_flights"),
        F.sum(F.when(has_cap, F.col("dist_sum") * F.col("capacity"))).alias("_sm_sum"),
        F.sum(F.when(has_cap, F.col("dist_n"))).alias("_sm_n"),
        F.sum("arr_sum").alias("_arr_sum"), F.sum("arr_n").alias("_arr_n"),
        F.sum("ontime").alias("_ontime"))
    return (routes.filter(F.col("total_flights") >= min_flights)
            .select(_route_pair().alias("route_pair"), F.col("total_flights").cast("long"),
                    round_half_up(F.try_divide(F.col("_sm_sum").cast("double"), F.col("_sm_n")), 0)
                    .alias("avg_available_seat_miles"),
                    round_half_up(F.try_divide(F.col("_arr_sum").cast("double"), F.col("_arr_n")), 1)
                    .alias("avg_delay_mins"),
                    round_half_up(pct(F.col("_ontime"), F.col("total_flights")), 1)
                    .alias("operational_reliability_pct"))
            .orderBy(F.desc_nulls_last("avg_available_seat_miles"), "route_pair").limit(k))


def weekday_delays(flights: DataFrame) -> DataFrame:
    """Flown legs per English weekday name of flight_date, Sunday first."""
    d = parse_date("flight_date")
    return (flights.filter(_flown())
            .groupBy(F.date_format(d, "EEEE").alias("day_of_week"), F.dayofweek(d).alias("_dow"))
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 count_if(_arr() >= DELAY_THRESHOLD).alias("_delayed"), F.avg(_arr()).alias("_avg"))
            .orderBy(F.asc_nulls_last("_dow"))
            .select("day_of_week", "total_flights",
                    round_half_up(pct(F.col("_delayed"), F.col("total_flights")), 2).alias("delay_pct"),
                    round_half_up(F.col("_avg"), 2).alias("avg_arrival_delay_mins")))


WEEKDAY_DELAYS_SQL = f"""
SELECT dayname({dt('flight_date')}) AS day_of_week, count(*) AS total_flights,
  {r(spct('count(*) FILTER (WHERE arr_delay_mins >= 15)', 'count(*)'), 2)} AS delay_pct,
  {r('avg(arr_delay_mins)', 2)} AS avg_arrival_delay_mins
FROM flights WHERE cancelled_flag = 0 GROUP BY 1
"""


def handbook_kpis(flights: DataFrame) -> DataFrame:
    """Total legs, on-time share of flown legs, cancellation rate, mean delay of delayed legs."""
    delayed_flown = _flown() & (_arr() >= DELAY_THRESHOLD)
    agg = flights.agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_if(_flown()).alias("_flown"),
        count_if(_flown() & (_arr() < DELAY_THRESHOLD)).alias("_ontime"),
        count_if(F.col("cancelled_flag") == 1).alias("_cancelled"),
        F.avg(F.when(delayed_flown, _arr())).alias("_avg_delayed"))
    return agg.select(
        "total_flights",
        round_half_up(pct(F.col("_ontime"), F.col("_flown")), 2).alias("ontime_pct"),
        round_half_up(pct(F.col("_cancelled"), F.col("total_flights")), 2).alias("cancellation_rate_pct"),
        round_half_up(F.col("_avg_delayed"), 2).alias("avg_delay_of_delayed_mins"))


HANDBOOK_KPIS_SQL = f"""
SELECT count(*) AS total_flights,
  {r(spct('count(*) FILTER (WHERE cancelled_flag = 0 AND arr_delay_mins < 15)', 'count(*) FILTER (WHERE cancelled_flag = 0)'), 2)} AS ontime_pct,
  {r(spct('count(*) FILTER (WHERE cancelled_flag = 1)', 'count(*)'), 2)} AS cancellation_rate_pct,
  {r('avg(arr_delay_mins) FILTER (WHERE cancelled_flag = 0 AND arr_delay_mins >= 15)', 2)} AS avg_delay_of_delayed_mins
FROM flights
"""


def airline_reliability(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """All legs per airline: on-time share, mean delay, cancellations, late-aircraft minutes."""
    per_airline = flights.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_if(_arr() < DELAY_THRESHOLD).alias("_ontime"),
        F.avg(_arr()).alias("_avg"),
        F.sum("cancelled_flag").cast("long").alias("cancellations"),
        F.sum("late_aircraft_delay_mins").cast("long").alias("cumulative_late_aircraft_mins"))
    return (per_airline.join(F.broadcast(airlines.select("airline_code", "airline_name")), "airline_code")
            .select("airline_code", "airline_name", "total_flights",
                    round_half_up(pct(F.col("_ontime"), F.col("total_flights")), 2).alias("ontime_pct"),
                    round_half_up(F.col("_avg"), 2).alias("avg_arrival_delay"),
                    "cancellations",
                    round_half_up(pct(F.col("cancellations"), F.col("total_flights")), 2).alias("cancel_rate_pct"),
                    "cumulative_late_aircraft_mins")
            .orderBy(F.desc_nulls_last("ontime_pct"), "airline_code"))


AIRLINE_RELIABILITY_SQL = f"""
SELECT f.airline_code, a.airline_name, count(*) AS total_flights,
  {r(spct('count(*) FILTER (WHERE f.arr_delay_mins < 15)', 'count(*)'), 2)} AS ontime_pct,
  {r('avg(f.arr_delay_mins)', 2)} AS avg_arrival_delay,
  sum(f.cancelled_flag)::BIGINT AS cancellations,
  {r(spct('sum(f.cancelled_flag)', 'count(*)'), 2)} AS cancel_rate_pct,
  sum(f.late_aircraft_delay_mins)::BIGINT AS cumulative_late_aircraft_mins
FROM flights f JOIN airlines a ON f.airline_code = a.airline_code
GROUP BY f.airline_code, a.airline_name
"""


def airport_bottlenecks(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin: departures, taxi-out, late departures and share, carrier/weather delay."""
    per_origin = flights.groupBy(F.col("origin_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("scheduled_departures"),
        F.avg("taxi_out_mins").alias("_taxi"),
        count_if(_dep() >= DELAY_THRESHOLD).alias("delayed_departures"),
        F.avg("carrier_delay_mins").alias("_carrier"),
        F.avg("weather_delay_mins").alias("_weather"))
    return (per_origin.join(airports.select("airport_code", "airport_name"), "airport_code")
            .select("airport_code", "airport_name", "scheduled_departures",
                    round_half_up(F.col("_taxi"), 2).alias("avg_tarmac_taxi_out"),
                    "delayed_departures",
                    round_half_up(pct(F.col("delayed_departures"), F.col("scheduled_departures")), 2)
                    .alias("dep_delay_rate_pct"),
                    round_half_up(F.col("_carrier"), 2).alias("avg_carrier_delay"),
                    round_half_up(F.col("_weather"), 2).alias("avg_weather_delay"))
            .orderBy(F.desc("scheduled_departures"), "airport_code"))


AIRPORT_BOTTLENECKS_SQL = f"""
SELECT a.airport_code, a.airport_name, count(*) AS scheduled_departures,
  {r('avg(f.taxi_out_mins)', 2)} AS avg_tarmac_taxi_out,
  count(*) FILTER (WHERE f.dep_delay_mins >= 15) AS delayed_departures,
  {r(spct('count(*) FILTER (WHERE f.dep_delay_mins >= 15)', 'count(*)'), 2)} AS dep_delay_rate_pct,
  {r('avg(f.carrier_delay_mins)', 2)} AS avg_carrier_delay,
  {r('avg(f.weather_delay_mins)', 2)} AS avg_weather_delay
FROM flights f JOIN airports a ON f.origin_airport = a.airport_code
GROUP BY a.airport_code, a.airport_name
"""


def with_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    An equi-join on a constant key against a broadcast one-row side: every row
    matches exactly once, so nothing fans out.
    """
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def delay_root_causes(flights: DataFrame) -> DataFrame:
    """Delayed flown legs per delay_reason; shares are of all delayed legs.

    One scan groups every delayed leg by reason, counting flown and all legs;
    the denominator is the sum of the all-leg counts, attached as a scalar.
    """
    grouped = flights.filter(_arr() >= DELAY_THRESHOLD).groupBy("delay_reason").agg(
        count_if(_flown()).alias("incident_count"),
        F.count(F.lit(1)).alias("_all"),
        F.avg(F.when(_flown(), _arr())).alias("_avg"),
        F.sum(F.when(_flown(), _arr())).cast("long").alias("total_minutes_lost"))
    total = grouped.agg(F.sum("_all").alias("_d"))
    return (with_scalar(grouped, total).filter(F.col("incident_count") > 0)
            .select("delay_reason", "incident_count",
                    round_half_up(pct(F.col("incident_count"), F.col("_d")), 2).alias("pct_of_delayed_flights"),
                    round_half_up(F.col("_avg"), 1).alias("avg_duration_mins"),
                    "total_minutes_lost")
            .orderBy(F.desc("incident_count"), F.asc_nulls_last("delay_reason")))


DELAY_ROOT_CAUSES_SQL = f"""
SELECT delay_reason, count(*) AS incident_count,
  {r(spct('count(*)', '(SELECT count(*) FROM flights WHERE arr_delay_mins >= 15)'), 2)} AS pct_of_delayed_flights,
  {r('avg(arr_delay_mins)', 1)} AS avg_duration_mins, sum(arr_delay_mins)::BIGINT AS total_minutes_lost
FROM flights WHERE cancelled_flag = 0 AND arr_delay_mins >= 15 GROUP BY delay_reason
"""


def route_performance(flights: DataFrame, min_flights: int = 15) -> DataFrame:
    """Flown (route, distance) groups with at least ``min_flights`` legs."""
    return (flights.filter(_flown())
            .groupBy("origin_airport", "destination_airport", "distance_miles").agg(
                F.count(F.lit(1)).alias("frequency"), F.avg("air_time_mins").alias("_air"),
                F.avg(_arr()).alias("_avg"), count_if(_arr() < DELAY_THRESHOLD).alias("_ontime"))
            .filter(F.col("frequency") >= min_flights)
            .select(_route_pair().alias("route_pair"), "distance_miles", "frequency",
                    round_half_up(F.col("_air"), 1).alias("avg_air_time"),
                    round_half_up(F.col("_avg"), 1).alias("avg_delay_mins"),
                    round_half_up(pct(F.col("_ontime"), F.col("frequency")), 1).alias("ontime_pct"))
            .orderBy(F.desc("frequency"), "route_pair", F.asc_nulls_last("distance_miles")))


ROUTE_PERFORMANCE_SQL = f"""
SELECT origin_airport || ' -> ' || destination_airport AS route_pair, distance_miles,
  count(*) AS frequency, {r('avg(air_time_mins)', 1)} AS avg_air_time,
  {r('avg(arr_delay_mins)', 1)} AS avg_delay_mins,
  {r(spct('count(*) FILTER (WHERE arr_delay_mins < 15)', 'count(*)'), 1)} AS ontime_pct
FROM flights WHERE cancelled_flag = 0
GROUP BY origin_airport, destination_airport, distance_miles HAVING count(*) >= 15
"""


def weather_disruptions(flights: DataFrame, weather: DataFrame, min_flights: int = 10) -> DataFrame:
    """Legs paired with origin reports of their departure hour, per condition.

    Every (leg, report) pair counts. Both sides are first collapsed to their
    join key (airport, date, hour), with counts and sums on the flights side
    and report counts per condition on the weather side; pair totals are then
    products of those counts, so the join never materialises the pairs.
    """
    dep = parse_timestamp("crs_dep_time")
    legs = (flights.withColumn("_dep", dep).filter(F.col("_dep").isNotNull())
            .groupBy(F.col("origin_airport").alias("_ap"), F.to_date("_dep").alias("_d"),
                     F.hour("_dep").alias("_h"))
            .agg(F.count(F.lit(1)).alias("n"), count_if(_arr() >= DELAY_THRESHOLD).alias("delayed"),
                 F.sum(_arr().cast("long")).alias("arr_sum"), F.count(_arr()).alias("arr_n"),
                 F.sum(F.col("cancelled_flag").cast("long")).alias("canc_sum")))
    obs_ts = parse_timestamp("utc_timestamp")
    reports = (weather.withColumn("_ts", obs_ts).filter(F.col("_ts").isNotNull())
               .filter((F.minute("_ts") == 0) & (F.second("_ts") == 0))
               .groupBy(F.col("airport_code").alias("_ap"), F.to_date("_ts").alias("_d"),
                        F.hour("_ts").alias("_h"), "weather_condition")
               .agg(F.count(F.lit(1)).alias("w")))
    pairs = legs.join(reports, ["_ap", "_d", "_h"])
    w = F.col("w")
    out = pairs.groupBy("weather_condition").agg(
        F.sum(F.col("n") * w).alias("total_flights"),
        F.sum(F.col("delayed") * w).alias("_delayed"),
        F.sum(F.col("arr_sum") * w).alias("_arr_sum"), F.sum(F.col("arr_n") * w).alias("_arr_n"),
        F.sum(F.col("canc_sum") * w).alias("total_cancellations"))
    return (out.filter(F.col("total_flights") >= min_flights)
            .select("weather_condition", F.col("total_flights").cast("long"),
                    round_half_up(pct(F.col("_delayed"), F.col("total_flights")), 2).alias("delay_rate_pct"),
                    round_half_up(F.try_divide(F.col("_arr_sum").cast("double"), F.col("_arr_n")), 2)
                    .alias("avg_delay_mins"),
                    F.col("total_cancellations").cast("long"))
            .orderBy(F.desc("delay_rate_pct"), F.asc_nulls_last("weather_condition")))


WEATHER_DISRUPTIONS_SQL = f"""
SELECT w.weather_condition, count(*) AS total_flights,
  {r(spct('count(*) FILTER (WHERE f.arr_delay_mins >= 15)', 'count(*)'), 2)} AS delay_rate_pct,
  {r('avg(f.arr_delay_mins)', 2)} AS avg_delay_mins,
  sum(f.cancelled_flag)::BIGINT AS total_cancellations
FROM flights f JOIN weather_obs w ON w.airport_code = f.origin_airport
  AND {ts('w.utc_timestamp')} = date_trunc('hour', {ts('f.crs_dep_time')})
GROUP BY w.weather_condition HAVING count(*) >= 10
"""


def airline_performance(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Every airline with alliance; airlines without legs get 0 legs and null rates."""
    per_airline = flights.groupBy("airline_code").agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(_flown() & (_arr() < DELAY_THRESHOLD)).alias("_ontime"),
        F.avg(F.when(_flown(), _arr())).alias("_avg"),
        F.sum("cancelled_flag").alias("_canc"))
    total = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return (airlines.select("airline_code", "airline_name", "alliance")
            .join(per_airline, "airline_code", "left")
            .select("airline_code", "airline_name", "alliance", total.alias("total_flights"),
                    round_half_up(pct(F.col("_ontime"), F.col("_n")), 2).alias("on_time_pct"),
                    round_half_up(F.col("_avg"), 2).alias("avg_delay_mins"),
                    round_half_up(pct(F.col("_canc"), F.col("_n")), 2).alias("cancellation_rate_pct"))
            .orderBy(F.desc_nulls_last("on_time_pct"), "airline_code"))


AIRLINE_PERFORMANCE_SQL = f"""
SELECT a.airline_code, a.airline_name, a.alliance, count(f.airline_code) AS total_flights,
  {r(spct('count(f.airline_code) FILTER (WHERE f.arr_delay_mins < 15 AND f.cancelled_flag = 0)', 'count(f.airline_code)'), 2)} AS on_time_pct,
  {r('avg(f.arr_delay_mins) FILTER (WHERE f.cancelled_flag = 0)', 2)} AS avg_delay_mins,
  {r(spct('sum(f.cancelled_flag)', 'count(f.airline_code)'), 2)} AS cancellation_rate_pct
FROM airlines a LEFT JOIN flights f ON f.airline_code = a.airline_code
GROUP BY a.airline_code, a.airline_name, a.alliance
"""


def airport_ops_metrics(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every airport with city and hub status; airports without flights included."""
    per_origin = flights.groupBy(F.col("origin_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("taxi_out_mins").alias("_taxi"),
        count_if(_dep() >= DELAY_THRESHOLD).alias("_late"),
        F.sum("cancelled_flag").cast("long").alias("total_cancellations"))
    return (airports.select("airport_code", "airport_name", "city", "hub_status")
            .join(per_origin, "airport_code", "left")
            .select("airport_code", "airport_name", "city", "hub_status",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("scheduled_departures"),
                    round_half_up(F.col("_taxi"), 1).alias("avg_taxi_out_tarmac"),
                    round_half_up(pct(F.col("_late"), F.col("_n")), 2).alias("departure_delay_rate_pct"),
                    "total_cancellations")
            .orderBy(F.desc("scheduled_departures"), "airport_code"))


AIRPORT_OPS_METRICS_SQL = f"""
SELECT a.airport_code, a.airport_name, a.city, a.hub_status,
  count(f.origin_airport) AS scheduled_departures,
  {r('avg(f.taxi_out_mins)', 1)} AS avg_taxi_out_tarmac,
  {r(spct('count(f.origin_airport) FILTER (WHERE f.dep_delay_mins >= 15)', 'count(f.origin_airport)'), 2)} AS departure_delay_rate_pct,
  sum(f.cancelled_flag)::BIGINT AS total_cancellations
FROM airports a LEFT JOIN flights f ON f.origin_airport = a.airport_code
GROUP BY a.airport_code, a.airport_name, a.city, a.hub_status
"""


def daily_delay_summary(flights: DataFrame) -> DataFrame:
    """Flown legs per (date, origin, airline): volume, delayed count, cause minutes."""
    return (flights.filter(_flown())
            .groupBy(parse_date("flight_date").alias("flight_date"), "origin_airport", "airline_code")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 count_if(_arr() >= DELAY_THRESHOLD).alias("delayed_flights"),
                 F.sum("carrier_delay_mins").cast("long").alias("total_carrier_delay"),
                 F.sum("weather_delay_mins").cast("long").alias("total_weather_delay"),
                 F.sum("nas_delay_mins").cast("long").alias("total_nas_delay"),
                 F.sum("late_aircraft_delay_mins").cast("long").alias("total_late_aircraft_delay")))


DAILY_DELAY_SUMMARY_SQL = f"""
SELECT {dt('flight_date')} AS flight_date, origin_airport, airline_code, count(*) AS total_flights,
  count(*) FILTER (WHERE arr_delay_mins >= 15) AS delayed_flights,
  sum(carrier_delay_mins)::BIGINT AS total_carrier_delay,
  sum(weather_delay_mins)::BIGINT AS total_weather_delay,
  sum(nas_delay_mins)::BIGINT AS total_nas_delay,
  sum(late_aircraft_delay_mins)::BIGINT AS total_late_aircraft_delay
FROM flights WHERE cancelled_flag = 0 GROUP BY 1, 2, 3
"""

ROUTE_SEAT_MILES_SQL = f"""
WITH ac AS (SELECT *, row_number() OVER () AS _o FROM aircraft),
fleet AS (SELECT tail_number, capacity FROM (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY _o) AS rn FROM ac
  WHERE tail_number IS NOT NULL) WHERE rn = 1)
SELECT f.origin_airport || ' -> ' || f.destination_airport AS route_pair, count(*) AS total_flights,
  {r('avg(f.distance_miles::BIGINT * c.capacity)', 0)} AS avg_available_seat_miles,
  {r('avg(f.arr_delay_mins)', 1)} AS avg_delay_mins,
  {r(spct('count(*) FILTER (WHERE f.arr_delay_mins < 15)', 'count(*)'), 1)} AS operational_reliability_pct
FROM flights f LEFT JOIN fleet c ON f.tail_number = c.tail_number
GROUP BY f.origin_airport, f.destination_airport HAVING count(*) >= 10
ORDER BY avg_available_seat_miles DESC NULLS LAST, route_pair LIMIT 10
"""
