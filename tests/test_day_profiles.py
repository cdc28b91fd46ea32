"""Profiles of date ranges from stored summaries against the rows themselves, and what an update reads again."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import functions as F
from rows import flights, weather

from skyledger.operators import buffers, day_profiles, storms
from skyledger.plans import quality_jobs
from skyledger.sources.tables import ROW_ORDER


def test_ranges_hold_the_promised_bounds(spark):
    rng = np.random.default_rng(4)
    rows = [(date(2024, 1 + int(m), 1 + int(d)), int(v) if v % 9 else None, f"t{v % 5000}")
            for m, d, v in zip(rng.integers(0, 5, 30_000), rng.integers(0, 28, 30_000), rng.exponential(3000, 30_000).astype(int))]
    rows += [(None, 1, "left out"), (date(2024, 6, 30), None, None)]
    days = day_profiles.summarise_days(spark.createDataFrame(rows, "day_ date, value int, name string"), "day_")
    spans = day_profiles.given_ranges([(date(2024, 1, 15), date(2024, 3, 2)), (date(2024, 6, 1), date(2024, 7, 1)),
                                       (date(2020, 1, 1), date(2020, 2, 1))])
    found = {(r.range_start, r.column_name): r for r in day_profiles.profile_ranges(days, spans).collect()}
    assert len(found) == 4  # no row for the range without days
    inside = [r for r in rows if r[0] and date(2024, 1, 15) <= r[0] <= date(2024, 3, 2)]
    values = np.array([v for _, v, _ in inside if v is not None])
    r, text = found[date(2024, 1, 15), "value"], found[date(2024, 1, 15), "name"]
    assert (r.row_count, r.non_null, r.min_value, r.max_value) == (len(inside), len(values), values.min(), values.max())
    for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
        assert q in values and (values < q).mean() <= p + 0.01 and (values <= q).mean() >= p - 0.01
    assert abs(r.approx_distinct - len(set(values))) <= 0.05 * len(set(values))
    assert abs(text.approx_distinct - len({n for *_, n in inside})) <= 0.05 * 5000 and text.q50 is None and text.min_value is None
    empty = found[date(2024, 6, 1), "value"]
    assert (empty.row_count, empty.non_null, empty.approx_distinct, empty.q50) == (1, 0, 0, None)


def test_only_dates_with_new_rows_are_summarised_again(spark, scratch):
    root = f"{scratch}/day-profiles"
    days = ["2024-01-31", "2024-02-01", "2024-04-01", "2024-02-30"]
    flights(spark, [{"flight_date": d, "arr_delay_mins": i} for i, d in enumerate(days)], False).write.parquet(f"{root}/flights.parquet")

    def versions() -> dict:
        return {str(r.day): r.version for r in quality_jobs.day_summaries(spark, root).select("day", "version").distinct().collect()}

    first = versions()
    assert sorted(first) == ["2024-01-31", "2024-02-01", "2024-04-01"] and versions() == first
    flights(spark, [{"flight_date": "2024-02-01", "arr_delay_mins": 9}], False).write.mode("append").parquet(f"{root}/flights.parquet")
    second = versions()
    assert [d for d in first if first[d] != second[d]] == ["2024-02-01"]
    found = {(str(r.range_start), str(r.range_end)): (r.row_count, r.max_value)
             for r in quality_jobs.profile_date_ranges(spark, root).filter("column_name = 'arr_delay_mins'").collect()}
    assert found == {("2024-01-01", "2024-01-31"): (1, 0), ("2024-02-01", "2024-02-29"): (2, 9), ("2024-04-01", "2024-04-30"): (1, 2),
                     ("2024-01-01", "2024-03-31"): (3, 9), ("2024-04-01", "2024-06-30"): (1, 2)}


def test_storms_join_reports_and_count_a_leg_once(spark):
    def report(hour: int, bad: bool, airport: str | None = "AAA", minute: int = 0) -> dict:
        return {"airport_code": airport, "utc_timestamp": f"2024-07-01 {hour:02}:{minute:02}:00", "weather_condition": " FOG " if bad else None}

    reports = weather(spark, [report(0, True), report(5, False), report(5, True), report(8, False), report(10, True), report(12, True, None),
                              {"airport_code": "AAA", "utc_timestamp": "soon", "wind_speed": 99.0}])
    found = storms.storms(reports.coalesce(1).withColumn(ROW_ORDER, F.monotonically_increasing_id()))
    legs = spark.sql("""SELECT * FROM VALUES
        ('AAA', 'AAA', timestamp_ntz'2024-07-01 06:00:00', timestamp_ntz'2024-07-01 07:00:00', 0, 20),
        ('BBB', 'AAA', timestamp_ntz'2024-07-01 06:00:00', timestamp_ntz'2024-07-01 08:00:00', 0, 90),
        ('BBB', 'AAA', timestamp_ntz'2024-07-01 06:00:00', timestamp_ntz'2024-07-01 15:59:59', 1, 0)
        AS (origin_airport, destination_airport, crs_dep_time, crs_arr_time, cancelled_flag, arr_delay_mins)""")
    got = sorted((r.storm_start.hour, r.storm_end.hour, r.legs, r.cancelled_legs, r.delayed_legs, r.delay_mins)
                 for r in storms.storm_impact(found, legs).collect())
    assert got == [(0, 8, 1, 0, 1, 20), (10, 16, 1, 1, 0, 0)]


def test_savings_pass_on_no_more_than_the_leg_before(spark):
    legs = spark.sql("""SELECT *, date'2024-07-01' AS flight_date, 0 AS cancelled_flag FROM VALUES
        ('f1', 'N1', 1, 'AAA', 12, 20), ('f2', 'N1', 2, 'BBB', 30, 40), ('f3', 'N1', 3, 'AAA', 0, 90), ('f4', 'N1', 4, 'BBB', 7, 18),
        ('f5', null, 1, 'AAA', 3, 16), ('f6', null, 2, 'CCC', null, 50)
        AS (flight_id, tail_number, crs_dep_time, origin_airport, late_aircraft_delay_mins, arr_delay_mins)""")
    got = {(r.origin_airport, r.added_buffer_mins): (r.saved_mins, r.legs_on_time_again) for r in buffers.buffer_savings(legs, (10, 20)).collect()}
    assert got == {("AAA", 10): (10 + 10 + 3, 2), ("AAA", 20): (12 + 12 + 3, 2), ("BBB", 10): (10 + 7, 1), ("BBB", 20): (20 + 7, 1),
                   ("CCC", 10): (0, 0), ("CCC", 20): (0, 0)}
