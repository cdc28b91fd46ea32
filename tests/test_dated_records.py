"""Aircraft history over several runs, quarantined legs and the forecast backtest, on small invented rows."""

from __future__ import annotations

from datetime import date

from rows import flights

from skyledger.operators import registry
from skyledger.sources.schemas import OTHER_FEEDS


def test_history_does_not_depend_on_the_runs(spark):
    records = [(1, "N1", date(2020, 1, 1), 100, 2010), (2, "N1", date(2024, 5, 1), 120, None),
               (3, "N1", date(2020, 1, 1), None, 2011), (4, "N1", date(2022, 1, 1), 110, 2011), (4, "N1", date(2022, 1, 1), 110, 2011),
               (5, None, date(2022, 1, 1), 1, 1), (6, "N2", None, 1, 1)]
    part = [spark.createDataFrame(rows, OTHER_FEEDS["aircraft_registry"]) for rows in (records, records[3:], records[:3])]
    once = sorted(map(tuple, registry.registry_history(part[0]).collect()))
    twice = registry.registry_history(part[2], registry.registry_history(part[1]))
    assert once == sorted(map(tuple, twice.collect())) == [
        ("N1", date(2020, 1, 1), date(2022, 1, 1), False, 3, None, 2011),
        ("N1", date(2022, 1, 1), date(2024, 5, 1), False, 4, 110, 2011),
        ("N1", date(2024, 5, 1), None, True, 2, 120, None)]
