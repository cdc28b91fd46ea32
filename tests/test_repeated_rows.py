"""Rows that come again under one key: versions are told apart, and whole rows are not sent around to find them."""

from __future__ import annotations

import rows

from skyledger.operators import cleaning, quality


def shuffled_by(df, capsys) -> list[str]:
    capsys.readouterr()
    df.explain()
    return [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]


def test_versions_differ_by_any_column_and_only_digests_are_shuffled(spark, capsys):
    notes = [("a", "x", None), ("a", None, "x"), ("a", "x", None), ("b", "1", "23"), ("b", "12", "3"), ("c", None, None), ("c", None, None),
            ("d", "x", "y"), (None, "x", "y"), (None, "x", "y")]
    found = quality.repeated_keys(spark.createDataFrame(notes, "flight_id string, left_note string, right_note string"))
    assert {tuple(r) for r in found.collect()} == {("a", 3, 2, True), ("b", 2, 2, True), ("c", 2, 1, False), (None, 2, 1, False)}
    exchanges = shuffled_by(found, capsys)
    assert exchanges and not any("note" in line for line in exchanges)


def test_legs_are_not_shuffled_to_meet_their_weather(spark, capsys):
    reports = [{"airport_code": "AAA", "utc_timestamp": "2024-07-01 09:00:00", "wind_speed": w} for w in (30.0, 31.0)]
    legs = rows.flights(spark, [{"flight_id": "a", "crs_dep_time": "2024-07-01 09:59:00"}, {"flight_id": "b", "crs_dep_time": None}])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = cleaning.with_weather(cleaning.land_flights(legs), rows.weather(spark, reports))
        assert sorted((r.flight_id, r.wind_speed) for r in found.collect()) == [("a", 30.0), ("a", 31.0), ("b", 8.0)]
        assert not shuffled_by(found, capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
