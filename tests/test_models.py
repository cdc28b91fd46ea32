"""Split, sampling, preprocessing, metrics and scoring laws on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyledger.operators import ml


@pytest.fixture(scope="module")
def flown(spark):
    rows = [(f"F{i % 900}", i % 3 == 0) for i in range(1000)]
    return spark.createDataFrame(rows, "flight_id string, d boolean").withColumn(
        "is_delayed_15m", F.col("d").cast("int")).drop("d")


def test_split_is_stratified_stable_and_keeps_repeats_together(spark, flown):
    a = ml.stratified_split(flown).collect()
    b = ml.stratified_split(flown.repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_id = {}
    for r in a:
        by_id.setdefault(r["flight_id"], set()).add(r["split"])
    assert all(len(s) == 1 for s in by_id.values())
    for label in (0, 1):
        rows = [r for r in a if r["is_delayed_15m"] == label]
        test = sum(r["split"] == "test" for r in rows)
        assert abs(test - 0.2 * len(rows)) <= 0.01 * len(rows) + 1 + 0.02 * len(rows)


def test_sample_rows_is_order_free(spark, flown):
    a = sorted(map(tuple, ml.sample_rows(flown, 50, 42).collect()))
    b = sorted(map(tuple, ml.sample_rows(flown.repartition(5).orderBy(F.rand(1)), 50, 42).collect()))
    assert a == b and len(a) == 50
    assert len(ml.sample_rows(flown, 5000).collect()) == flown.count()


def test_scaler_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = {r["column_name"]: r for r in ml.scaler_stats(df, ["a", "b"]).collect()}
    assert (stats["a"]["mean"], stats["a"]["scale"]) == (2.0, 1.0)
    assert stats["b"]["scale"] == 1.0


def test_one_hot_levels_sorted_by_code_point(spark):
    df = spark.createDataFrame([("b", "X", "x"), ("B", "X", "y"), ("a", None, "x")],
                               "airline_code string, origin_airport string, destination_airport string")
    levels = [(r["level"], r["position"], r["feature_name"])
              for r in ml.one_hot_levels(df).filter(F.col("column_name") == "airline_code").orderBy("position").collect()]
    assert levels == [("B", 0, "airline_code_B"), ("a", 1, "airline_code_a"), ("b", 2, "airline_code_b")]


def scored(spark, pairs):
    return spark.createDataFrame(pairs, "score double, label int")


def test_threshold_sweep_picks_first_strict_best(spark):
    sweep = ml.threshold_sweep(scored(spark, [(0.9, 1), (0.4, 1), (0.36, 0), (0.2, 0)])).collect()
    assert len(sweep) == 16 and [r["cutoff"] for r in sweep][:2] == [0.35, 0.37]
    chosen = [r for r in sweep if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["cutoff"] == 0.37
    none = ml.threshold_sweep(scored(spark, [(0.1, 1), (0.2, 0)])).collect()
    assert not any(r["chosen"] for r in none) and ml.chosen_cutoff(none) == 0.5


def test_auc_counts_ties_as_half(spark):
    df = scored(spark, [(0.5, 1), (0.5, 0), (0.9, 1), (0.1, 0)])
    assert ml.roc_auc(df).first()["roc_auc"] == pytest.approx((1 + 1 + 1 + 0.5) / 4)
    assert ml.roc_auc(scored(spark, [(0.3, 1)])).first()["roc_auc"] == 0.5
    roc = ml.roc_curve(df).collect()
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0)


def test_confusion_and_report_add_up(spark):
    df = scored(spark, [(0.9, 1), (0.2, 1), (0.7, 0), (0.1, 0), (0.3, 0)])
    cm = {(r["actual"], r["predicted"]): r["count"] for r in ml.confusion_matrix(df).collect()}
    assert cm == {(1, 1): 1, (1, 0): 1, (0, 1): 1, (0, 0): 2}
    report = {r["label"]: r for r in ml.classification_report(df).collect()}
    assert report["accuracy"]["f1"] == pytest.approx(3 / 5) and report["weighted avg"]["support"] == 5
    assert report["1"]["precision"] == pytest.approx(0.5) and report["0"]["recall"] == pytest.approx(2 / 3)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(10.0, 12.0), (20.0, 18.0), (30.0, 30.0)], "y double, f double")
    m = ml.regression_metrics(df).first()
    assert m["mae"] == pytest.approx(4 / 3) and m["rmse"] == pytest.approx((8 / 3) ** 0.5)
    assert m["r2"] == pytest.approx(1 - 8 / 200)


def test_scoring_laws_with_a_small_bundle(spark):
    rows = []
    for i in range(240):
        late = i % 4 == 0
        rows.append({c: float((i * 7 + j) % 11) for j, c in enumerate(ml.NUMERIC_FEATURES)}
                    | {"turnaround_buffer_mins": 20.0 if late else 200.0, "airline_code": "AA" if i % 2 else "BB",
                       "origin_airport": "X", "destination_airport": "Y", "is_delayed_15m": float(late),
                       "arr_delay_mins": 60.0 if late else 0.0})
    cols = ml.TRAINING_COLUMNS
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               ", ".join(f"{c} {'string' if c in ml.CATEGORICAL_FEATURES else 'double'}"
                                         for c in cols)).withColumn("is_delayed_15m", F.col("is_delayed_15m").cast("int"))
    small = {"forest_trees": 5, "forest_depth": 3, "boost_rounds": 3, "boost_depth": 2, "regressor_trees": 3,
             "regressor_depth": 3}
    bundle = ml.train_models(df, small)
    bundle["cutoff"] = 0.39
    fresh = df.limit(20).withColumn("airline_code", F.lit("UNSEEN")).withColumn("flight_id", F.lit("x"))
    out = ml.score(fresh, bundle, ["flight_id"]).collect()
    assert len(out) == 20
    for r in out:
        assert 0 <= r["delay_probability_pct"] <= 100
        p = r["delay_probability_pct"] / 100
        if r["is_delayed_prediction"] == 0:
            assert r["expected_delay_minutes"] == 0 and p < 0.395
        else:
            assert r["expected_delay_minutes"] >= 15 and p >= 0.385
        if p >= 0.655:
            assert r["risk_level"] == "HIGH"
        elif p < 0.395:
            assert r["risk_level"] == "LOW"
