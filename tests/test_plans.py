"""Plan shape: no cartesian products, no Python UDFs in SQL-style jobs, pruned scans."""

from __future__ import annotations

from skyledger.plans import reports
from skyledger.plans.feature_jobs import feature_table
from skyledger.plans.inputs import published_cleaned


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dep_arr_delay_has_no_cartesian_product(spark, data_dir):
    text = plan_text(reports.airport_dep_arr_delay(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_kpi_jobs_stay_in_the_jvm(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (reports.airline_ontime, reports.exec_summary, reports.route_popularity, reports.weather_disruptions):
        text = plan_text(job(spark, root))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = reports.monthly_delay_trend(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<flight_date:string,arr_delay_mins:int,cancelled_flag:int>" in text


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    a = sorted(map(tuple, reports.route_popularity(spark, root).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = sorted(map(tuple, reports.route_popularity(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b


def test_features_leave_the_legs_where_they_are(spark, data_dir):
    clean = published_cleaned(spark, f"{data_dir}/sf0.001")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange hashpartitioning" not in plan_text(feature_table(clean, None))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
