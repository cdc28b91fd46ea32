"""The live list of tight turnarounds over several runs, on small invented legs."""

from __future__ import annotations

from rows import flights

from skyledger.streaming.flights import stream_tight_turnarounds


def test_a_late_leg_corrects_later_departures(spark, scratch):
    root = f"{scratch}/tight"

    def run(*legs: tuple[str, int, str]) -> dict:
        rows = [{"flight_id": i, "crs_dep_time": f"2024-07-01 {hour:02}:00:00", "actual_arr_time": f"2024-07-01 {arrival}:00"}
                for i, hour, arrival in legs]
        flights(spark, rows, False).coalesce(1).write.mode("append").parquet(f"{root}/flights.parquet")
        found = stream_tight_turnarounds(spark, root, f"{root}/out", f"{root}/checkpoint").collect()
        return {r.flight_id: (r.previous_arrival.strftime("%H:%M"), r.computed_buffer_mins) for r in found}

    assert run(("f1", 8, "09:20"), ("f3", 12, "13:00")) == {}
    assert run(("f4", 14, "15:00"), ("f3", 12, "13:00")) == {}
    assert run(("f2", 10, "11:40")) == {"f3": ("11:40", 20)}  # received last, corrects the noon leg
    assert run(("f2", 10, "14:10")) == {"f3": ("14:10", 15), "f4": ("14:10", 15)}
