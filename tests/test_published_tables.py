"""Published tables, row order over several files, growing feeds, unreadable copies and saved models."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger.operators import cleaning, kpis
from skyledger.plans import feature_jobs, inputs, model_jobs, quality_jobs, reports
from skyledger.sources.schemas import RAW_TABLES
from skyledger.sources.tables import read_raw, read_table
from skyledger.streaming import flights as streams

SMALL_MODELS = '{"forest_trees": 3, "forest_depth": 4, "boost_rounds": 2, "boost_depth": 2, "regressor_trees": 2, "regressor_depth": 3}'


def copy_of(data_dir: str, to: str, parts: int) -> str:
    """The small tables, with flights and aircraft cut into several files in table order."""
    os.makedirs(to)
    for name in RAW_TABLES:
        source = f"{data_dir}/sf0.001/{name}.parquet"
        if name not in ("flights", "aircraft") or parts == 1:
            shutil.copyfile(source, f"{to}/{name}.parquet")
            continue
        os.makedirs(f"{to}/{name}.parquet")
        table = pq.read_table(source)
        step = -(-table.num_rows // parts)
        for k in range(parts):
            pq.write_table(table.slice(k * step, step), f"{to}/{name}.parquet/part-{k}.parquet")
    return to


def test_results_outlive_later_calls(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    held = [inputs.published_cleaned(spark, root), quality_jobs.clean_flights(spark, root), feature_jobs.airport_graph_metrics(spark, root)]
    counts = [df.count() for df in held]
    again = [inputs.published_cleaned(spark, root), quality_jobs.clean_flights(spark, root), feature_jobs.airport_graph_metrics(spark, root)]
    assert counts == [df.count() for df in held] == [df.count() for df in again]


def test_row_order_does_not_depend_on_the_files(spark, data_dir, tmp_path):
    one, three = copy_of(data_dir, f"{tmp_path}/one", 1), copy_of(data_dir, f"{tmp_path}/three", 3)
    for job in (quality_jobs.preview_flights, reports.route_popularity, reports.top_routes, reports.most_delayed_routes,
                reports.route_seat_miles, feature_jobs.route_edges, model_jobs.tail_holdout):
        results = [sorted(map(str, job(spark, root).collect())) for root in (one, three)]
        assert results[0] == results[1], job.__name__
    assert "part-2" not in read_raw(spark, three, "flights", with_order=True)._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("folder", [False, True])
def test_streams_take_files_that_come_later(spark, data_dir, tmp_path, folder):
    feed = str(tmp_path / "feed")
    os.makedirs(f"{feed}/flights.parquet" if folder else feed)
    table = pq.read_table(f"{data_dir}/sf0.001/flights.parquet")
    names = ["flights.parquet/a.parquet", "flights.parquet/b.parquet"] if folder else ["flights.parquet", "flights_2.parquet"]
    airlines = read_raw(spark, f"{data_dir}/sf0.001", "airlines")
    for k, name in enumerate(names):
        pq.write_table(table.slice(1500 * k, 1500 if k == 0 else None), f"{feed}/{name}")
        so_far = spark.read.schema(RAW_TABLES["flights"]).parquet(*[f"{feed}/{n}" for n in names[:k + 1]])
        landed = streams.land_flight_stream(spark, feed, f"{tmp_path}/landed", f"{tmp_path}/landed_state")
        assert landed.count() == cleaning.land_flights(so_far).count()
        ontime = streams.stream_airline_ontime(spark, feed, airlines, f"{tmp_path}/ontime", f"{tmp_path}/ontime_state")
        assert sorted(ontime.collect()) == sorted(kpis.airline_ontime(so_far, airlines).collect())


def test_csv_copy_replaces_an_unreadable_table(spark, data_dir, tmp_path):
    good = read_raw(spark, f"{data_dir}/sf0.001", "airlines")
    (tmp_path / "airlines.parquet").write_bytes(b"PAR1 not a table, made up for this test PAR1")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, f"{tmp_path}/airlines.parquet", RAW_TABLES["airlines"]).count()
    good.toPandas().to_csv(tmp_path / "airlines.csv", index=False)
    found = read_table(spark, f"{tmp_path}/airlines.parquet", RAW_TABLES["airlines"])
    assert sorted(r.airline_code for r in found.collect()) == sorted(r.airline_code for r in good.collect())


def test_model_jobs_run_side_by_side_and_train_what_they_need(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    spark.conf.set("skyledger.model.sizes", SMALL_MODELS)
    spark.conf.set("skyledger.lake.dir", f"{inputs.lake_root(spark)}-models")
    try:
        assert model_jobs.shap_importance(spark, root).count() > 23
        assert model_jobs.ml.load_bundle(spark, model_jobs._model_path(spark, root)) is None
        model_jobs.train_delay_models(spark, root)
        with ThreadPoolExecutor(2) as pool:
            scored, metrics = pool.map(lambda job: job(spark, root), (model_jobs.score_flight_schedule, model_jobs.evaluate_delay_models))
        model_jobs.train_delay_models(spark, root)
        assert scored.count() == inputs.cleaned(spark, root).count()
        assert {r.section for r in metrics.select("section").distinct().collect()} == {"classification", "confusion", "regression", "roc"}
        assert model_jobs.feature_importance(spark, root).count() == 15
        assert model_jobs.shap_dependence(spark, root).count() > 0
        requests = read_raw(spark, root, "scenarios")
        own = {(r.scenario_id, r.delay_probability_pct) for r in model_jobs.score_what_if_scenarios(spark, root).collect()}
        sweep = model_jobs.scenario_sweep(spark, root)
        assert sweep.count() == 110 * requests.select("scenario_id").distinct().count()
        on_grid = sweep.join(requests, ["scenario_id", "turnaround_buffer_mins", "forecast_wind_speed"], "left_semi").collect()
        assert {(r.scenario_id, r.delay_probability_pct) for r in on_grid} <= own
    finally:
        spark.conf.unset("skyledger.model.sizes")
        spark.conf.set("skyledger.lake.dir", inputs.lake_root(spark).removesuffix("-models"))
