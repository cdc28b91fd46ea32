"""Model jobs of (spark, root): training rows, split, preprocessing statistics,
training with a saved bundle, evaluation, scoring and explanations.

Trained models live under ``<lake>/models/<input tag>``; jobs that need them
load the saved bundle and train it first when none exists.
"""

from __future__ import annotations

import hashlib
import json
import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import round_half_up
from skyledger.functions.sql import r as sql_round
from skyledger.operators import explain, ml
from skyledger.operators import graph as gr
from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL
from skyledger.plans.feature_jobs import feature_table, graph_metrics
from skyledger.plans.inputs import CLEANED_SOURCES, cleaned, made_once, publish, published_cleaned, raw
from skyledger.session import lake_root

log = logging.getLogger(__name__)


def features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table with graph centralities (and the table-order key), written once for the same feeds."""

    def make() -> DataFrame:
        clean = published_cleaned(spark, root)
        return feature_table(clean, graph_metrics(spark, root, clean))

    return made_once(spark, root, "flight_features", CLEANED_SOURCES, make)


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    return ml.training_frame(features(spark, root))


def training_frame(spark: SparkSession, root: str) -> DataFrame:
    return training_rows(spark, root)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    base = cleaned(spark, root).filter(F.col("cancelled_flag") == 0).withColumn(
        "is_delayed_15m", F.when(F.col("arr_delay_mins") >= 15, 1).otherwise(0))
    return ml.stratified_split(base.select("flight_id", "is_delayed_15m")).select(
        "flight_id", "is_delayed_15m", "split")


def standardize(spark: SparkSession, root: str) -> DataFrame:
    flown = cleaned(spark, root).filter(F.col("cancelled_flag") == 0)
    return ml.scaler_stats(flown, ml.SCALED_CLEAN_COLUMNS)


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    return ml.one_hot_levels(cleaned(spark, root).filter(F.col("cancelled_flag") == 0))


def stand_in_scores(flights: DataFrame) -> DataFrame:
    """Scored rows with a formula score, for checking metric code without a model.

    Flown legs with a known arrival delay; label = delayed 15 minutes or more;
    score = clamp(0.30 + (departure delay - 10) / 60, 0.01, 0.99), two places.
    """
    d = F.coalesce(F.col("dep_delay_mins"), F.lit(0))
    s = F.least(F.lit(0.99), F.greatest(F.lit(0.01), F.lit(0.30) + (d - 10) / 60.0))
    return (flights.filter((F.col("cancelled_flag") == 0) & F.col("arr_delay_mins").isNotNull())
            .select(F.when(F.col("arr_delay_mins") >= 15, 1).otherwise(0).alias("label"),
                    round_half_up(s, 2).alias("score"), F.col("arr_delay_mins").alias("y"),
                    d.alias("f")))


STAND_IN_SCORES_SQL = f"""
scored AS (
  SELECT CASE WHEN arr_delay_mins >= 15 THEN 1 ELSE 0 END AS label,
    {sql_round('least(0.99, greatest(0.01, 0.30 + (coalesce(dep_delay_mins, 0) - 10) / 60.0))', 2)} AS score,
    arr_delay_mins AS y, coalesce(dep_delay_mins, 0) AS f
  FROM flights WHERE cancelled_flag = 0 AND arr_delay_mins IS NOT NULL)
"""


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    return ml.threshold_sweep(stand_in_scores(raw(spark, root, "flights")))


THRESHOLD_SWEEP_SQL = "WITH " + STAND_IN_SCORES_SQL + """,
cuts AS (SELECT round(0.35 + 0.02 * i, 2)::DOUBLE AS cutoff FROM range(16) t(i)),
c AS (SELECT cutoff, count(*) FILTER (WHERE score >= cutoff AND label = 1) AS tp,
  count(*) FILTER (WHERE score >= cutoff AND label = 0) AS fp,
  count(*) FILTER (WHERE score < cutoff AND label = 1) AS fn
  FROM cuts, scored GROUP BY cutoff),
m AS (SELECT *, coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall FROM c),
f AS (SELECT *, coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1 FROM m)
SELECT cutoff, tp, fp, fn, precision, recall, f1,
  coalesce(cutoff = (SELECT min(cutoff) FROM f WHERE f1 = (SELECT max(f1) FROM f) AND f1 > 0), false) AS chosen
FROM f
"""


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_metrics(stand_in_scores(raw(spark, root, "flights")))


CLASSIFICATION_METRICS_SQL = "WITH " + STAND_IN_SCORES_SQL + """,
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp,
  count(*) FILTER (WHERE score >= 0.5 AND label = 0) AS fp,
  count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn,
  count(*) FILTER (WHERE score < 0.5 AND label = 0) AS tn FROM scored),
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q
      FROM scored GROUP BY score),
u AS (SELECT sum(p * (coalesce((SELECT sum(q) FROM h h2 WHERE h2.score < h.score), 0) + 0.5 * q)) AS u,
  sum(p) AS tp, sum(q) AS tn FROM h),
m AS (SELECT (tp + tn)::DOUBLE / n AS accuracy, coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
  coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall FROM c)
SELECT accuracy, precision, recall,
  coalesce(2 * precision * recall / NULLIF(precision + recall, 0), 0) AS f1,
  (SELECT CASE WHEN tp > 0 AND tn > 0 THEN u / (tp * tn) ELSE 0.5 END FROM u) AS roc_auc
FROM m
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ml.confusion_matrix(stand_in_scores(raw(spark, root, "flights")))


CONFUSION_MATRIX_SQL = "WITH " + STAND_IN_SCORES_SQL + """
SELECT a.v AS actual, b.v AS predicted,
  (SELECT count(*) FROM scored WHERE label = a.v AND (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) = b.v) AS count
FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) b(v)
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return ml.roc_curve(stand_in_scores(raw(spark, root, "flights")))


ROC_CURVE_SQL = "WITH " + STAND_IN_SCORES_SQL + """,
h AS (SELECT score, count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q
      FROM scored GROUP BY score),
t AS (SELECT sum(p) AS tp, sum(q) AS tn FROM h)
SELECT score::DOUBLE AS threshold,
  (SELECT sum(q) FROM h h2 WHERE h2.score >= h.score)::DOUBLE / NULLIF((SELECT tn FROM t), 0) AS fpr,
  (SELECT sum(p) FROM h h2 WHERE h2.score >= h.score)::DOUBLE / NULLIF((SELECT tp FROM t), 0) AS tpr
FROM h
"""


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_report(stand_in_scores(raw(spark, root, "flights")))


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ml.regression_metrics(stand_in_scores(raw(spark, root, "flights")))


REGRESSION_METRICS_SQL = "WITH " + STAND_IN_SCORES_SQL + """
SELECT count(*) AS rows, avg(abs(y - f)) AS mae, sqrt(avg((y - f) * (y - f))) AS rmse,
  CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - f) * (y - f)) / (var_pop(y) * count(*)) END AS r2
FROM scored
"""


def tail_holdout(spark: SparkSession, root: str) -> DataFrame:
    flown = cleaned(spark, root).filter(F.col("cancelled_flag") == 0)
    out = ml.tail_holdout(flown)
    return out.select("flight_id", "crs_dep_time",
                      F.when(F.col("arr_delay_mins") >= 15, 1).otherwise(0).alias("is_delayed_15m"))


TAIL_HOLDOUT_SQL = "WITH " + CLEAN_FLIGHTS_SQL + """,
f AS (SELECT *, row_number() OVER (ORDER BY crs_dep_time NULLS FIRST, flight_id, _row_order) - 1 AS pos,
  count(*) OVER () AS n FROM clean_flights WHERE cancelled_flag = 0)
SELECT flight_id, crs_dep_time, CASE WHEN arr_delay_mins >= 15 THEN 1 ELSE 0 END AS is_delayed_15m
FROM f WHERE pos >= floor(0.8 * n)
"""

SAMPLE_COLUMNS = ["month", "day_of_week", "scheduled_dep_hour", "airline_code", "origin_airport",
                  "destination_airport", "is_delayed_15m", "arr_delay_mins"]


def sample_rows(spark: SparkSession, root: str, n: int = 2000, seed: int = 42) -> DataFrame:
    return ml.sample_rows(training_rows(spark, root), n, seed).select(*SAMPLE_COLUMNS)


def _model_path(spark: SparkSession, root: str) -> str:
    tag = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{lake_root(spark)}/models/{tag}"


def model_sizes(spark: SparkSession, sizes: dict | None = None) -> dict:
    """Model sizes: the defaults, then the session's ``skyledger.model.sizes`` JSON, then ``sizes``."""
    configured = spark.conf.get("skyledger.model.sizes", None)
    return dict(ml.DEFAULT_SIZES, **(json.loads(configured) if configured else {}), **(sizes or {}))


#: Share of the flown legs that the models do not see, kept for choosing the cutoff.
TUNING_SHARE = 0.1


def model_rows(table: DataFrame) -> DataFrame:
    """Flown rows of a feature table with their ``split``: 'train', 'tune' or 'test'."""
    return ml.stratified_split(table.filter(F.col("cancelled_flag") == 0), tune=TUNING_SHARE)


def encoded_part(bundle: dict, rows: DataFrame, split: str) -> DataFrame:
    """Model inputs, label and delay minutes of one split."""
    part = rows.filter(F.col("split") == split).select(*ml.TRAINING_COLUMNS)
    return bundle["preprocessing"].transform(part).select(
        *ml.MODEL_INPUTS, F.col("is_delayed_15m").alias("label"), F.col("arr_delay_mins").alias("y"))


def fit_models(rows: DataFrame, sizes: dict, models: tuple[str, ...] = ml.MODELS) -> dict:
    """Train the models asked for on the train split, and choose the forest's cutoff on the tuning split."""
    bundle = ml.train_models(rows.filter(F.col("split") == "train").select(*ml.TRAINING_COLUMNS), sizes, models=models)
    if "forest" in models:
        tuning = ml.positive_probability(bundle["forest"], encoded_part(bundle, rows, "tune"), "score")
        bundle["cutoff"] = ml.chosen_cutoff(ml.threshold_sweep(tuning).collect())
    return bundle


def train_on(table: DataFrame, path: str, sizes: dict) -> tuple[DataFrame, str]:
    """Train all models on a feature table and save them as a new version under ``path``.

    Returns one row per model with its training rows and test-split scores, and the version's folder.
    """
    spark = table.sparkSession
    rows = model_rows(table).cache()
    bundle = fit_models(rows, sizes)
    saved = ml.save_bundle(bundle, path)
    encoded = encoded_part(bundle, rows, "test").cache()
    n_train = rows.filter(F.col("split") == "train").count()
    summary = []
    for name, probability in (("forest", ml.positive_probability), ("boosted", ml.boosted_probability)):
        scored = probability(bundle[name], encoded, "score").select("score", "label").cache()
        m = ml.classification_metrics(scored, cutoff=bundle["cutoff"]).first()
        scored.unpersist()
        summary.append((name, n_train, float(bundle["cutoff"]), m["f1"], m["roc_auc"], None))
    rm = ml.regression_metrics(ml.predicted_minutes(bundle["regressor"], encoded)).first()
    summary.append(("regressor", n_train, None, None, None, rm["mae"]))
    encoded.unpersist()
    rows.unpersist()
    return spark.createDataFrame(summary, "model string, training_rows long, cutoff double, test_f1 double, "
                                          "test_roc_auc double, test_mae double"), saved


def train_delay_models(spark: SparkSession, root: str, sizes: dict | None = None) -> DataFrame:
    """Train, tune and save all models; one row per model with its scores."""
    return train_on(features(spark, root), _model_path(spark, root), model_sizes(spark, sizes))[0]


def bundle(spark: SparkSession, root: str, *models: str) -> dict:
    """The newest saved bundle for ``root`` that has the models asked for; only these are trained first when there is none."""
    path = _model_path(spark, root)
    found = ml.load_bundle(spark, path, models)
    if found is None:
        log.info("no saved models at %s; training %s", path, ", ".join(models))
        rows = model_rows(features(spark, root)).cache()
        ml.save_bundle(fit_models(rows, model_sizes(spark), models), path)
        rows.unpersist()
        found = ml.load_bundle(spark, path, models)
    return found


def evaluate_on(table: DataFrame, b: dict) -> DataFrame:
    """Metrics of saved models on the test split of a feature table, in long form (section, name, value)."""
    spark = table.sparkSession
    encoded = encoded_part(b, model_rows(table), "test").cache()
    scored = ml.positive_probability(b["forest"], encoded, "score").cache()
    out = []
    m = ml.classification_metrics(scored, cutoff=b["cutoff"]).first().asDict()
    out += [("classification", k, float(v)) for k, v in m.items()]
    for r in ml.confusion_matrix(scored).collect():
        out.append(("confusion", f"actual_{r['actual']}_predicted_{r['predicted']}", float(r["count"])))
    out += [("regression", k, float(v) if v is not None else None)
            for k, v in ml.regression_metrics(ml.predicted_minutes(b["regressor"], encoded)).first().asDict().items()]
    roc = ml.roc_curve(scored).select(
        F.lit("roc").alias("section"), F.format_string("fpr=%.6f,tpr=%.6f", "fpr", "tpr").alias("name"),
        F.col("threshold").alias("value"))
    return spark.createDataFrame(out, "section string, name string, value double").unionByName(roc)


def evaluate_delay_models(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the saved models on the test split."""
    return evaluate_on(features(spark, root), bundle(spark, root, "forest", "regressor"))


def feature_importance(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    ranked = ml.feature_importance(bundle(spark, root, "forest"), k)
    return spark.createDataFrame(ranked, "feature string, importance double")


def score_flight_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned leg with derived features, scored by the saved models."""
    b = bundle(spark, root, "forest", "regressor")
    legs = features(spark, root)
    return ml.score(legs, b, ["flight_id"])


def score_what_if_scenarios(spark: SparkSession, root: str) -> DataFrame:
    b = bundle(spark, root, "forest", "regressor")
    rows = ml.scenario_features(raw(spark, root, "scenarios"))
    return ml.score(rows, b, ["scenario_id", "is_weekend", "is_bad_weather"])


def explain_on(table: DataFrame, b: dict, n: int = 2000, seed: int = 42) -> DataFrame:
    """Shapley values of the boosted classifier (log-odds) on the seeded sample of a feature table's training rows."""
    rows = ml.sample_rows(ml.training_frame(table), n, seed, order_col="_order")
    encoded = b["preprocessing"].transform(rows).select("_order", "features")
    return explain.shap_values(encoded, explain.log_odds_explainer(b["boosted"]), b["feature_names"])


def explained_rows(spark: SparkSession, root: str) -> DataFrame:
    return explain_on(features(spark, root), bundle(spark, root, "boosted"))


def shap_values(spark: SparkSession, root: str) -> DataFrame:
    return explained_rows(spark, root)


def shap_importance(spark: SparkSession, root: str) -> DataFrame:
    return explain.shap_importance(explained_rows(spark, root))


def shap_dependence(spark: SparkSession, root: str) -> DataFrame:
    return explain.shap_dependence(publish(explained_rows(spark, root), root, "shap_values"))


def explain_delay_model(spark: SparkSession, root: str) -> DataFrame:
    """Per-flight Shapley values on the sample, published, and their mean |value| per feature."""
    return explain.shap_importance(publish(explained_rows(spark, root), root, "shap_values"))


def scenario_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Every what-if request scored over a grid of turnaround buffers and wind speeds."""
    b = bundle(spark, root, "forest", "regressor")
    rows = ml.scenario_features(ml.scenario_grid(raw(spark, root, "scenarios")))
    return ml.score(rows, b, ["scenario_id", "turnaround_buffer_mins", "forecast_wind_speed", "is_bad_weather"])


def quarter_scores(clean: DataFrame, start: date, sizes: dict) -> tuple[DataFrame, float, int] | None:
    """Scores of a quarter's flown legs by a forest that knows only the legs before it.

    Delay rates, centralities, scaling and code vocabularies are learned from these earlier legs as well; the hourly
    traffic is the planned count. A tenth of the earlier flown legs chooses the cutoff, the others train. Returns
    (score, label) rows, the cutoff and the number of earlier flown legs; None as rows if these have one class only.
    """
    end = start + quarter_length(start)
    known = clean.filter(F.col("flight_date") < start)
    metrics = gr.airport_graph_metrics(gr.route_edges(known))
    table = feature_table(clean.filter(F.col("flight_date") < end), metrics, history=known).filter(F.col("cancelled_flag") == 0).cache()
    before = table.filter(F.col("flight_date") < start)
    n = before.count()
    if before.select("is_delayed_15m").distinct().count() < 2:
        table.unpersist()
        return None, ml.DEFAULT_CUTOFF, n
    rows = ml.stratified_split(before, test=TUNING_SHARE).withColumn("split", F.when(F.col("split") == "test", "tune").otherwise("train"))
    b = fit_models(rows, sizes, ("forest",))
    quarter = table.filter(F.col("flight_date") >= start).withColumn("split", F.lit("later"))
    scored = gr.materialize(ml.positive_probability(b["forest"], encoded_part(b, quarter, "later"), "score").select("score", "label"))
    table.unpersist()
    return scored, b["cutoff"], n


def quarter_length(start: date) -> timedelta:
    """Length of the calendar quarter that begins on ``start``."""
    month = start.month + 3
    return date(start.year + month // 13, month - 12 * (month // 13), 1) - start


def walk_forward_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The classifier as it would have performed in use: for each quarter after the first, trained on all earlier legs."""
    clean = published_cleaned(spark, root)
    flown = clean.filter((F.col("cancelled_flag") == 0) & F.col("flight_date").isNotNull())
    quarters = sorted(r[0] for r in flown.select(F.trunc("flight_date", "quarter")).distinct().collect())
    out = []
    for start in quarters[1:]:
        scored, cutoff, n = quarter_scores(clean, start, model_sizes(spark))
        if scored is None:
            own = flown.filter(F.trunc("flight_date", "quarter") == F.lit(start)).agg(
                F.count("*"), F.count_if(F.col("arr_delay_mins") >= 15)).first()
            out.append((start, n, *own, cutoff, *[None] * 5))
            continue
        totals = scored.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
        m = ml.classification_metrics(scored, cutoff=cutoff).first()
        out.append((start, n, *totals, float(cutoff), m["accuracy"], m["precision"], m["recall"], m["f1"], m["roc_auc"]))
    return spark.createDataFrame(out, "test_quarter date, train_rows long, test_rows long, delayed_rows long, cutoff double, "
                                      "accuracy double, precision double, recall double, f1 double, roc_auc double")
