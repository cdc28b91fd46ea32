"""Streaming restarts, landing round trips and the CSV fallback."""

from __future__ import annotations

import os

from skyledger.operators import cleaning
from skyledger.plans import inputs
from skyledger.sources.tables import read_raw, read_table, write_table
from skyledger.streaming import flights as streams


def test_landing_stream_resumes_without_repeats(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out, chk = f"{scratch}/landed", f"{scratch}/landed_chk"
    first = streams.land_flight_stream(spark, root, out, chk).count()
    again = streams.land_flight_stream(spark, root, out, chk).count()
    batch = cleaning.land_flights(read_raw(spark, root, "flights")).count()
    assert first == again == batch


def test_streamed_ontime_equals_batch(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    airlines = read_raw(spark, root, "airlines")
    out, chk = f"{scratch}/ontime", f"{scratch}/ontime_chk"
    streamed = streams.stream_airline_ontime(spark, root, airlines, out, chk)
    rerun = streams.stream_airline_ontime(spark, root, airlines, out, chk)
    from skyledger.operators import kpis
    batch = kpis.airline_ontime(read_raw(spark, root, "flights"), airlines)
    key = sorted
    assert key(map(tuple, streamed.collect())) == key(map(tuple, batch.collect())) == key(map(tuple, rerun.collect()))


def test_cleaned_table_has_38_columns(spark, data_dir):
    assert len(inputs.cleaned(spark, f"{data_dir}/sf0.001", keep_order=False).columns) == 38
