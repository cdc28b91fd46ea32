"""Hand-written cases for the semantic traps of the cleaning, KPI and feature rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rows import aircraft, airlines, by_key, flights, weather
from skyledger.operators import cleaning, dashboards, features, kpis, ml


def test_delay_thresholds_differ_between_features(spark):
    legs = flights(spark, [{"flight_id": f"F{d}", "dep_delay_mins": d, "arr_delay_mins": d} for d in (14, 15, 16)])
    clean = cleaning.clean_flights(legs, aircraft(spark, []), weather(spark, []))
    # 15 is late for the route risk (>= 15) and the target, but not for the carrier rate (> 15).
    assert features.carrier_delay_rate(clean).first()["carrier_30day_delay_rate"] == pytest.approx(1 / 3)
    assert features.carrier_route_risk(clean).first()["carrier_route_historical_risk"] == pytest.approx(2 / 3)
    targets = by_key(features.delay_targets(clean), "flight_id")
    assert [targets[f"F{d}"]["is_delayed_15m"] for d in (14, 15, 16)] == [0, 1, 1]


def test_three_meanings_of_on_time(spark):
    legs = flights(spark, [
        {"flight_id": "A", "arr_delay_mins": 0},
        {"flight_id": "B", "arr_delay_mins": 40},
        {"flight_id": "C", "cancelled_flag": 1, "arr_delay_mins": 0, "air_time_mins": 0},
    ])
    names = airlines(spark, [{"airline_code": "AA", "airline_name": "Alpha Air", "alliance": "None"}])
    assert kpis.airline_ontime(legs, names).first()["ontime_pct"] == 50.0
    assert kpis.airline_performance(legs, names).first()["on_time_pct"] == 33.33
    assert kpis.airline_reliability(legs, names).first()["ontime_pct"] == 66.67


def test_bad_times_and_air_time_filter(spark):
    legs = flights(spark, [
        {"flight_id": "bad", "crs_dep_time": "2024-02-30 10:00:00"},
        {"flight_id": "na", "crs_dep_time": "N/A"},
        {"flight_id": "neg", "air_time_mins": -1},
        {"flight_id": "null", "air_time_mins": None},
        {"flight_id": "cancelled", "cancelled_flag": 1, "air_time_mins": -1},
    ])
    landed = by_key(cleaning.land_flights(legs), "flight_id")
    assert set(landed) == {"bad", "na", "cancelled"}
    assert landed["bad"]["crs_dep_time"] is None and landed["na"]["scheduled_dep_hour"] is None


def test_aircraft_unknown_duplicate_and_future_tails(spark):
    legs = flights(spark, [{"flight_id": "u", "tail_number": "UNKNOWN"},
                           {"flight_id": "d", "tail_number": "DUP"},
                           {"flight_id": "f", "tail_number": "FUT"}])
    fleet = aircraft(spark, [{"tail_number": "DUP", "year_built": 2010, "capacity": 150},
                             {"tail_number": "DUP", "year_built": 1999, "capacity": 90},
                             {"tail_number": "FUT", "year_built": 2030, "capacity": 100}])
    out = by_key(cleaning.with_aircraft(cleaning.land_flights(legs), fleet), "flight_id")
    assert len(out) == 3
    assert out["u"]["year_built"] is None and out["u"]["aircraft_age"] == 2024 - 2015
    assert (out["d"]["year_built"], out["d"]["capacity"], out["d"]["aircraft_age"]) == (2010, 150, 14)
    assert out["f"]["aircraft_age"] == 0


def test_weather_matches_the_departure_hour_only(spark):
    legs = flights(spark, [{"flight_id": "0959", "crs_dep_time": "2024-07-01 09:59:00"},
                           {"flight_id": "1000", "crs_dep_time": "2024-07-01 10:00:00"}])
    obs = weather(spark, [{"airport_code": "AAA", "utc_timestamp": "2024-07-01 09:00:00", "wind_speed": 30.0,
                           "weather_condition": "Fog"},
                          {"airport_code": "AAA", "utc_timestamp": "2024-07-01 09:51:00", "wind_speed": 40.0}])
    out = by_key(cleaning.clean_flights(legs, aircraft(spark, []), obs), "flight_id")
    assert (out["0959"]["wind_speed"], out["0959"]["weather_condition"]) == (30.0, "Fog")
    assert (out["1000"]["wind_speed"], out["1000"]["temperature"], out["1000"]["weather_condition"]) == \
        (8.0, 60.0, "Clear")


def test_wind_bins_and_bad_weather_edges(spark):
    df = spark.createDataFrame([(w,) for w in (0.0, 10.0, 22.0, 50.0, 51.0)], "wind_speed double")
    bins = [r[0] for r in df.select(dashboards.wind_bin()).collect()]
    assert bins == [None, "Calm (0-10kt)", "Windy (20-30kt)", "Gale (>30kt)", None]
    flags = df.withColumns({"visibility": F.lit(10.0), "precipitation": F.lit(0.0),
                            "weather_condition": F.lit("Clear")}).select(features.is_bad_weather()).collect()
    assert [r[0] for r in flags] == [0, 0, 0, 1, 1]


def test_airline_without_flights_gets_zero_and_nulls(spark):
    legs = flights(spark, [{"airline_code": "AA"}])
    names = airlines(spark, [{"airline_code": "AA", "airline_name": "Alpha"},
                             {"airline_code": "ZZ", "airline_name": "Zeta", "alliance": "None"}])
    out = by_key(kpis.airline_performance(legs, names), "airline_code")
    assert out["ZZ"]["total_flights"] == 0 and out["ZZ"]["on_time_pct"] is None
    assert out["ZZ"]["alliance"] == "None"


def test_probability_at_cutoff_is_delayed_but_low_risk(spark):
    scored = spark.createDataFrame([(0.39,)], "p double")
    delayed = F.col("p") >= 0.39
    row = scored.select(F.when(delayed, 1).otherwise(0).alias("d"),
                        F.when(F.col("p") >= ml.HIGH_RISK, "HIGH").when(F.col("p") >= ml.MEDIUM_RISK, "MEDIUM")
                        .otherwise("LOW").alias("risk")).first()
    assert (row["d"], row["risk"]) == (1, "LOW")


def test_turnaround_buffer_against_brute_force(spark):
    legs = [
        {"flight_id": "a", "tail_number": "T", "crs_dep_time": "2024-07-01 06:00:00", "actual_arr_time": "2024-07-01 08:10:00"},
        {"flight_id": "b", "tail_number": "T", "crs_dep_time": "2024-07-01 09:00:00", "actual_arr_time": None},
        {"flight_id": "b2", "tail_number": "T", "crs_dep_time": "2024-07-01 09:00:00", "actual_arr_time": "2024-07-01 11:00:00"},
        {"flight_id": "c", "tail_number": "T", "crs_dep_time": "2024-07-02 08:20:30", "actual_arr_time": "2024-07-02 10:00:00"},
        {"flight_id": "d", "tail_number": "T", "crs_dep_time": "2024-07-20 08:00:00", "actual_arr_time": None},
        {"flight_id": "e", "tail_number": None, "crs_dep_time": "2024-07-01 09:00:00"},
        {"flight_id": "f", "tail_number": "U", "crs_dep_time": "bad"},
    ]
    out = by_key(features.turnaround_buffer(flights(spark, legs, with_order=False)), "flight_id")

    def parse(s):
        try:
            return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError):
            return None

    for leg in legs:
        t = parse(leg["crs_dep_time"])
        prev = [parse(o["actual_arr_time"]) for o in legs
                if o["tail_number"] == leg["tail_number"] and leg["tail_number"] is not None and t is not None
                and parse(o["crs_dep_time"]) is not None and parse(o["crs_dep_time"]) < t
                and parse(o.get("actual_arr_time")) is not None]
        expected = 600 if not prev else min(600, max(15, int((t - max(prev)).total_seconds() // 60)))
        assert out[leg["flight_id"]]["computed_buffer_mins"] == expected, leg["flight_id"]


def test_trailing_rate_ignores_later_rows(spark):
    base = [{"flight_id": f"x{i}", "flight_date": f"2024-07-{1 + i:02d}", "crs_dep_time": f"2024-07-{1 + i:02d} 10:00:00",
             "dep_delay_mins": 30 if i % 2 else 0} for i in range(10)]
    later = [{"flight_id": "late", "flight_date": "2024-07-20", "crs_dep_time": "2024-07-20 10:00:00",
              "dep_delay_mins": 99}]

    def rates(rows):
        clean = cleaning.clean_flights(flights(spark, rows), aircraft(spark, []), weather(spark, []))
        return {r["flight_date"]: r["trailing_rate"] for r in features.trailing_carrier_rate(clean).collect()}

    before, after = rates(base), rates(base + later)
    assert all(after[d] == v for d, v in before.items())
    assert before[dt.date(2024, 7, 1)] == 0.18
    assert before[dt.date(2024, 7, 3)] == pytest.approx(0.5)


def test_time_parsing_is_zone_independent(spark):
    from skyledger.functions.columns import parse_timestamp

    texts = ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-02-30 10:00:00", "2024-01-05 24:00:00",
             "2024-01-05 10:00:60", " 2024-01-05 10:00:00", "2024-1-05 10:00:00", "TBD", "", None,
             "2024-07-01 23:59:59"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    utc = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        local = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == local
    assert utc[0] == dt.datetime(2024, 3, 10, 2, 30) and utc[-1] == dt.datetime(2024, 7, 1, 23, 59, 59)
    assert all(v is None for v in utc[2:10])
