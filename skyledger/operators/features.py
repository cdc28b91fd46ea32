"""Pre-flight features of the cleaned legs.

Per-leg features that depend on a group (hourly traffic, carrier and route
delay rates) are computed as grouped aggregates and joined back on the group
key: partial aggregation absorbs hot keys (one hub may hold a large share of
legs), where a window over the same key would put the whole group in one task.
Point-in-time variants pre-aggregate per day and run their windows over the
daily table, whose size is bounded by keys x days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import count_if, parse_timestamp
from skyledger.sources.tables import LOOKUP_ROWS, small_side

# Public holidays of 2024 used when no holiday list is given.
DEFAULT_HOLIDAYS = ["2024-01-01", "2024-01-15", "2024-02-19", "2024-05-27", "2024-06-19",
                    "2024-07-04", "2024-09-02", "2024-10-14", "2024-11-11", "2024-11-28",
                    "2024-12-25"]
# Rate used for an airline without history.
DEFAULT_CARRIER_RATE = 0.18
# Conditions that make weather "bad" whatever the measures say.
BAD_CONDITIONS = ["Thunderstorm", "Heavy Rain", "Snowstorm", "Fog"]
# Bad-weather thresholds: wind above (knots), visibility below (miles), precipitation above (inches).
BAD_WIND, BAD_VISIBILITY, BAD_PRECIP = 22.0, 2.5, 0.2
# Scheduled departure hours of the afternoon bank.
AFTERNOON_BANK = (15, 19)

TRAFFIC_KEYS = ["origin_airport", "flight_date", "scheduled_dep_hour"]
ROUTE_KEYS = ["airline_code", "origin_airport", "destination_airport"]


def calendar_flags(cleaned: DataFrame, holidays: list[str] | None = None) -> DataFrame:
    """is_weekend (Saturday, Sunday) and is_holiday (date in the holiday list) per leg."""
    days = [F.to_date(F.lit(d)) for d in (holidays or DEFAULT_HOLIDAYS)]
    return cleaned.withColumns({
        "is_weekend": F.when(F.col("day_of_week").isin(5, 6), 1).otherwise(0),
        "is_holiday": F.when(F.col("flight_date").isin(*days), 1).otherwise(0),
    })


def origin_hourly_traffic(cleaned: DataFrame) -> DataFrame:
    """Legs per (origin, date, scheduled hour); keys with a null form no group."""
    keyed = cleaned.filter(F.col("origin_airport").isNotNull() & F.col("flight_date").isNotNull()
                           & F.col("scheduled_dep_hour").isNotNull())
    return keyed.groupBy(*TRAFFIC_KEYS).agg(F.count(F.lit(1)).alias("origin_hourly_traffic"))


def with_origin_hourly_traffic(cleaned: DataFrame) -> DataFrame:
    """Each leg's group count, itself included (null when its key has a null).

    The counts of an airport's day form one row, so that they are few enough to be sent to the legs.
    """
    by_hour = F.map_from_entries(F.collect_list(F.struct("scheduled_dep_hour", "origin_hourly_traffic")))
    days = origin_hourly_traffic(cleaned).groupBy("origin_airport", "flight_date").agg(by_hour.alias("_by_hour"))
    return (cleaned.join(small_side(days, LOOKUP_ROWS // 4), ["origin_airport", "flight_date"], "left")
            .withColumn("origin_hourly_traffic", F.try_element_at("_by_hour", "scheduled_dep_hour")).drop("_by_hour"))


def carrier_delay_rate(cleaned: DataFrame) -> DataFrame:
    """Share of an airline's legs departing more than 15 minutes late (whole table)."""
    return (cleaned.filter(F.col("airline_code").isNotNull()).groupBy("airline_code")
            .agg((count_if(F.col("dep_delay_mins") > 15) / F.count(F.lit(1))).alias("carrier_30day_delay_rate")))


def with_carrier_delay_rate(legs: DataFrame, cleaned: DataFrame, default: float = DEFAULT_CARRIER_RATE) -> DataFrame:
    """Add the airline's rate over ``cleaned``; one row for each airline, so the legs stay where they are."""
    return (legs.join(small_side(carrier_delay_rate(cleaned)), "airline_code", "left")
            .withColumn("carrier_30day_delay_rate", F.coalesce("carrier_30day_delay_rate", F.lit(default))))


def is_bad_weather(wind: str = "wind_speed", visibility: str = "visibility",
                   precip: str = "precipitation", condition: str | None = "weather_condition",
                   wind_limit: float = BAD_WIND, visibility_limit: float = BAD_VISIBILITY,
                   precip_limit: float = BAD_PRECIP) -> F.Column:
    cond = (F.col(wind) > wind_limit) | (F.col(visibility) < visibility_limit) | (F.col(precip) > precip_limit)
    if condition:
        cond = cond | F.col(condition).isin(*BAD_CONDITIONS)
    return F.when(cond, 1).otherwise(0)


def weather_features(cleaned: DataFrame) -> DataFrame:
    """Forecast inputs copied from the (default-filled) origin weather, plus the bad-weather flag."""
    return cleaned.withColumns({
        "forecast_temp": F.col("temperature"),
        "forecast_wind_speed": F.col("wind_speed"),
        "forecast_visibility": F.col("visibility"),
        "forecast_precip": F.col("precipitation"),
        "is_bad_weather": is_bad_weather(),
    })


def interaction_features(legs: DataFrame) -> DataFrame:
    """Buffer-wind interaction, congestion-weather index and afternoon-bank flag.

    Expects ``origin_hourly_traffic`` and ``is_bad_weather`` on the input.
    """
    lo, hi = AFTERNOON_BANK
    return legs.withColumns({
        "turnaround_wind_interaction": F.try_divide(F.col("turnaround_buffer_mins").cast("double"),
                                                    F.col("wind_speed") + 1),
        "congestion_weather_index": (F.col("origin_hourly_traffic") * F.col("is_bad_weather")).cast("long"),
        "is_peak_afternoon_bank": F.when(F.col("scheduled_dep_hour").between(lo, hi), 1).otherwise(0),
    })


def carrier_route_risk(cleaned: DataFrame) -> DataFrame:
    """Share of legs departing 15 or more minutes late per airline and directed route."""
    keyed = cleaned.filter(F.col("airline_code").isNotNull() & F.col("origin_airport").isNotNull()
                           & F.col("destination_airport").isNotNull())
    return keyed.groupBy(*ROUTE_KEYS).agg(
        (count_if(F.col("dep_delay_mins") >= 15) / F.count(F.lit(1))).alias("carrier_route_historical_risk"))


def with_carrier_route_risk(legs: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Route risk per leg, falling back to the airline rate (expects it on ``legs``)."""
    return (legs.join(small_side(carrier_route_risk(cleaned), LOOKUP_ROWS), ROUTE_KEYS, "left")
            .withColumn("carrier_route_historical_risk",
                        F.coalesce("carrier_route_historical_risk", "carrier_30day_delay_rate")))


def delay_targets(cleaned: DataFrame, threshold: int = 15) -> DataFrame:
    """is_delayed_15m (arrival delay >= threshold); arr_delay_mins is the regression target."""
    return cleaned.withColumn("is_delayed_15m", F.when(F.col("arr_delay_mins") >= threshold, 1).otherwise(0))


def _day_number(c: str = "flight_date") -> F.Column:
    return F.datediff(F.col(c), F.lit("1970-01-01").cast("date"))


def trailing_carrier_rate(cleaned: DataFrame, days: int = 30,
                          default: float = DEFAULT_CARRIER_RATE) -> DataFrame:
    """Per airline and date: late share (> 15 min) over the previous ``days`` days.

    Daily counts per airline first; the 30-day range window then runs over at
    most one row per airline and day, and never sees day d itself.
    """
    daily = (cleaned.filter(F.col("airline_code").isNotNull() & F.col("flight_date").isNotNull())
             .groupBy("airline_code", "flight_date")
             .agg(F.count(F.lit(1)).alias("_n"), count_if(F.col("dep_delay_mins") > 15).alias("_late"))
             .withColumn("_day", _day_number()))
    w = Window.partitionBy("airline_code").orderBy("_day").rangeBetween(-days, -1)
    rate = F.try_divide(F.sum("_late").over(w).cast("double"), F.sum("_n").over(w))
    return daily.select("airline_code", "flight_date",
                        F.coalesce(rate, F.lit(default)).alias("trailing_rate"))


def prior_route_risk(cleaned: DataFrame, days: int = 30, default: float = DEFAULT_CARRIER_RATE) -> DataFrame:
    """Per airline, route and date: late share (>= 15 min) over all earlier days of the route.

    Falls back to the airline's trailing rate for that date when the route has
    no earlier legs.
    """
    keyed = cleaned.filter(F.col("airline_code").isNotNull() & F.col("origin_airport").isNotNull()
                           & F.col("destination_airport").isNotNull() & F.col("flight_date").isNotNull())
    daily = keyed.groupBy(*ROUTE_KEYS, "flight_date").agg(
        F.count(F.lit(1)).alias("_n"), count_if(F.col("dep_delay_mins") >= 15).alias("_late"))
    w = Window.partitionBy(*ROUTE_KEYS).orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = daily.withColumn("_prior", F.try_divide(F.sum("_late").over(w).cast("double"), F.sum("_n").over(w)))
    trailing = trailing_carrier_rate(cleaned, days, default)
    return (prior.join(trailing, ["airline_code", "flight_date"], "left")
            .select(*ROUTE_KEYS, "flight_date",
                    F.coalesce("_prior", "trailing_rate", F.lit(default)).alias("prior_risk")))


def ntz_seconds(c) -> F.Column:
    """Seconds since 1970-01-01 of a zone-free timestamp, independent of the session zone."""
    ts = F.col(c) if isinstance(c, str) else c
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def from_ntz_seconds(seconds: F.Column) -> F.Column:
    """The zone-free timestamp that many seconds after 1970-01-01."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def turnaround_buffer(raw_flights: DataFrame, low: int = 15, high: int = 600, with_arrival: bool = False) -> DataFrame:
    """Minutes from the tail's latest earlier actual arrival to each scheduled departure.

    "Earlier" means a strictly earlier scheduled departure of the same tail. The
    latest arrival is a running maximum, computed in two levels so that no
    single aircraft's history lands in one task: within each (tail, day) by a
    range window, and across days by a window over one row per tail and day.
    Legs without a tail or departure time, or without an earlier arrival, get
    ``high``; the rest are floored to whole minutes and clamped to [low, high].
    ``with_arrival`` adds that arrival as ``previous_arrival``.
    """
    legs = raw_flights.select(
        "flight_id", "tail_number", parse_timestamp("crs_dep_time").alias("crs_dep_time"),
        parse_timestamp("actual_arr_time").alias("_arr"))
    keyed = legs.filter(F.col("tail_number").isNotNull() & F.col("crs_dep_time").isNotNull()) \
        .withColumns({"_day": F.to_date("crs_dep_time"), "_dep_s": ntz_seconds("crs_dep_time"),
                      "_arr_s": ntz_seconds("_arr")})
    within = Window.partitionBy("tail_number", "_day").orderBy("_dep_s").rangeBetween(Window.unboundedPreceding, -1)
    keyed = keyed.withColumn("_prev_same_day", F.max("_arr_s").over(within))
    daily = keyed.groupBy("tail_number", "_day").agg(F.max("_arr_s").alias("_day_max"))
    across = Window.partitionBy("tail_number").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("_prev_days", F.max("_day_max").over(across)).drop("_day_max")
    joined = keyed.join(daily, ["tail_number", "_day"], "left")
    prev = F.greatest("_prev_same_day", "_prev_days")
    minutes = F.floor((F.col("_dep_s") - prev) / 60)
    buffer = F.when(prev.isNull(), F.lit(high)).otherwise(F.least(F.lit(high), F.greatest(F.lit(low), minutes)))
    computed = joined.select("flight_id", "tail_number", "crs_dep_time", buffer.cast("int").alias("computed_buffer_mins"),
                             *([from_ntz_seconds(prev).alias("previous_arrival")] if with_arrival else []))
    unkeyed = legs.filter(F.col("tail_number").isNull() | F.col("crs_dep_time").isNull()).select(
        "flight_id", "tail_number", "crs_dep_time", F.lit(high).alias("computed_buffer_mins"))
    return computed.unionByName(unkeyed, allowMissingColumns=with_arrival)


def _with_clean(body: str) -> str:
    from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL
    return "WITH " + CLEAN_FLIGHTS_SQL + body


_HOLIDAY_LIST_SQL = ", ".join(f"DATE '{d}'" for d in DEFAULT_HOLIDAYS)
_BAD_WEATHER_SQL = ("CASE WHEN wind_speed > 22 OR visibility < 2.5 OR precipitation > 0.2 OR weather_condition IN "
                    "('Thunderstorm', 'Heavy Rain', 'Snowstorm', 'Fog') THEN 1 ELSE 0 END")

# Reference SQL (DuckDB) of the per-leg and per-group feature queries.
CALENDAR_FLAGS_SQL = _with_clean(f"""
SELECT flight_id, flight_date, day_of_week, CASE WHEN day_of_week IN (5, 6) THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN flight_date IN ({_HOLIDAY_LIST_SQL}) THEN 1 ELSE 0 END AS is_holiday
FROM clean_flights
""")

ORIGIN_HOURLY_TRAFFIC_SQL = _with_clean("""
SELECT origin_airport, flight_date, scheduled_dep_hour, count(*) AS origin_hourly_traffic FROM clean_flights
WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL AND scheduled_dep_hour IS NOT NULL GROUP BY 1, 2, 3
""")

CARRIER_DELAY_RATE_SQL = _with_clean("""
SELECT airline_code, count(*) FILTER (WHERE dep_delay_mins > 15)::DOUBLE / count(*) AS carrier_30day_delay_rate
FROM clean_flights WHERE airline_code IS NOT NULL GROUP BY 1
""")

CARRIER_ROUTE_RISK_SQL = _with_clean("""
SELECT airline_code, origin_airport, destination_airport,
  count(*) FILTER (WHERE dep_delay_mins >= 15)::DOUBLE / count(*) AS carrier_route_historical_risk
FROM clean_flights WHERE airline_code IS NOT NULL AND origin_airport IS NOT NULL
  AND destination_airport IS NOT NULL GROUP BY 1, 2, 3
""")

WEATHER_FEATURES_SQL = _with_clean(f"""
SELECT flight_id, weather_condition, temperature AS forecast_temp, wind_speed AS forecast_wind_speed,
  visibility AS forecast_visibility, precipitation AS forecast_precip, {_BAD_WEATHER_SQL} AS is_bad_weather
FROM clean_flights
""")

DELAY_TARGETS_SQL = _with_clean("""
SELECT flight_id, arr_delay_mins, CASE WHEN arr_delay_mins >= 15 THEN 1 ELSE 0 END AS is_delayed_15m
FROM clean_flights
""")

INTERACTION_FEATURES_SQL = _with_clean(f"""
, t AS (SELECT origin_airport, flight_date, scheduled_dep_hour, count(*) AS n FROM clean_flights
        WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL AND scheduled_dep_hour IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.flight_id,
  CASE WHEN c.wind_speed + 1 <> 0 THEN c.turnaround_buffer_mins / (c.wind_speed + 1) END AS turnaround_wind_interaction,
  t.n * ({_BAD_WEATHER_SQL.replace('wind_speed', 'c.wind_speed').replace('visibility', 'c.visibility').replace('precipitation', 'c.precipitation').replace('weather_condition', 'c.weather_condition')}) AS congestion_weather_index,
  CASE WHEN c.scheduled_dep_hour BETWEEN 15 AND 19 THEN 1 ELSE 0 END AS is_peak_afternoon_bank
FROM clean_flights c LEFT JOIN t ON t.origin_airport = c.origin_airport AND t.flight_date = c.flight_date
  AND t.scheduled_dep_hour = c.scheduled_dep_hour
""")

_DAILY_CARRIER_SQL = """
, d AS (SELECT airline_code, flight_date, count(*) AS n, count(*) FILTER (WHERE dep_delay_mins > 15) AS late
        FROM clean_flights WHERE airline_code IS NOT NULL AND flight_date IS NOT NULL GROUP BY 1, 2),
tr AS (SELECT a.airline_code, a.flight_date,
  coalesce((SELECT sum(b.late)::DOUBLE / sum(b.n) FROM d b WHERE b.airline_code = a.airline_code
            AND b.flight_date BETWEEN a.flight_date - 30 AND a.flight_date - 1), 0.18) AS trailing_rate FROM d a)
"""

TRAILING_CARRIER_RATE_SQL = _with_clean(_DAILY_CARRIER_SQL + "SELECT airline_code, flight_date, trailing_rate FROM tr")

PRIOR_ROUTE_RISK_SQL = _with_clean(_DAILY_CARRIER_SQL + """
, r AS (SELECT airline_code, origin_airport, destination_airport, flight_date, count(*) AS n,
        count(*) FILTER (WHERE dep_delay_mins >= 15) AS late FROM clean_flights
        WHERE airline_code IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
          AND flight_date IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.airline_code, a.origin_airport, a.destination_airport, a.flight_date,
  coalesce((SELECT sum(b.late)::DOUBLE / sum(b.n) FROM r b WHERE b.airline_code = a.airline_code
            AND b.origin_airport = a.origin_airport AND b.destination_airport = a.destination_airport
            AND b.flight_date < a.flight_date),
           (SELECT trailing_rate FROM tr WHERE tr.airline_code = a.airline_code AND tr.flight_date = a.flight_date),
           0.18) AS prior_risk
FROM r a
""")

TURNAROUND_BUFFER_SQL = """
WITH p AS (
  SELECT flight_id, tail_number,
    CASE WHEN regexp_full_match(crs_dep_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(crs_dep_time, '%Y-%m-%d %H:%M:%S') END AS dep,
    CASE WHEN regexp_full_match(actual_arr_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(actual_arr_time, '%Y-%m-%d %H:%M:%S') END AS arr
  FROM flights)
SELECT flight_id, tail_number, dep AS crs_dep_time,
  CASE WHEN prev IS NULL THEN 600
       ELSE CAST(least(600, greatest(15, floor(date_diff('second', prev, dep) / 60.0))) AS INTEGER) END
    AS computed_buffer_mins
FROM (SELECT a.*, (SELECT max(b.arr) FROM p b WHERE b.tail_number = a.tail_number AND b.dep < a.dep) AS prev
      FROM p a)
"""
