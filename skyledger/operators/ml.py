"""Delay models: training rows, split, preprocessing, training, cutoff tuning,
evaluation metrics and scoring.

Preprocessing is an MLlib ``Pipeline``: numeric inputs standardised (population
deviation, fitted on training rows, nulls imputed at the mean), the three codes
one-hot encoded with sorted levels (unseen codes encode as all zeros), then
assembled into one vector. Metrics are single aggregates over scored rows.
"""

from __future__ import annotations

import json
import math
import time
import uuid

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import count_if, round_half_up
from skyledger.operators import trees
from skyledger.session import ensure_checkpoint_dir

NUMERIC_FEATURES = [
    "month", "day_of_week", "scheduled_dep_hour", "is_holiday", "is_weekend", "distance_miles",
    "aircraft_age", "turnaround_buffer_mins", "origin_hourly_traffic", "carrier_30day_delay_rate",
    "forecast_temp", "forecast_wind_speed", "forecast_visibility", "forecast_precip", "is_bad_weather",
    "origin_betweenness_centrality", "origin_pagerank", "dest_pagerank", "route_network_centrality_index",
    "turnaround_wind_interaction", "congestion_weather_index", "carrier_route_historical_risk",
    "is_peak_afternoon_bank",
]
CATEGORICAL_FEATURES = ["airline_code", "origin_airport", "destination_airport"]
TARGETS = ["is_delayed_15m", "arr_delay_mins"]
TRAINING_COLUMNS = NUMERIC_FEATURES + CATEGORICAL_FEATURES + TARGETS
# Columns of the cleaned table whose scaler statistics are published.
SCALED_CLEAN_COLUMNS = ["month", "day_of_week", "scheduled_dep_hour", "distance_miles", "aircraft_age",
                        "turnaround_buffer_mins", "temperature", "wind_speed", "visibility", "precipitation"]
# The 16 cutoffs of the F1 sweep, as exact decimals 0.35, 0.37, ..., 0.65.
CUTOFFS = [round(0.35 + 0.02 * i, 2) for i in range(16)]
DEFAULT_CUTOFF = 0.5
# Probability levels of the risk labels.
HIGH_RISK, MEDIUM_RISK = 0.65, 0.40


def training_frame(features: DataFrame) -> DataFrame:
    """Flown legs with the 23 pre-flight inputs, 3 codes and both targets only."""
    return features.filter(F.col("cancelled_flag") == 0).select(*TRAINING_COLUMNS)


def stratified_split(df: DataFrame, test: float = 0.2, seed: int = 42, label: str = "is_delayed_15m",
                     key: str = "flight_id", accuracy: int = 10000, tune: float = 0.0) -> DataFrame:
    """Add ``split`` ('train' / 'test'): a seeded 80/20 cut within each label.

    With a share ``tune``, that part of the rows leaves 'train' for a third split 'tune'.

    Each key gets a seeded hash in [0, 1). A key's stratum is the largest label
    among its rows, so repeated rows of one key always share a split. The cut
    per stratum is the approximate ``test`` quantile of the hash over that
    stratum's rows (a mergeable sketch, no sort of all rows).
    """
    u = (F.abs(F.xxhash64(F.lit(seed), F.col(key))) % F.lit(1 << 52)) / float(1 << 52)
    keyed = df.withColumn("_u", u)
    strata = keyed.groupBy(key).agg(F.max(label).alias("_stratum"))
    keyed = keyed.join(strata, key, "left")
    cuts = keyed.groupBy("_stratum").agg(F.percentile_approx("_u", [test, test + tune], accuracy).alias("_cut"))
    out = keyed.join(F.broadcast(cuts), "_stratum", "left")
    return out.withColumn("split", F.when(F.col("_u") <= F.col("_cut")[0], "test")
                          .when(F.col("_u") <= F.col("_cut")[1], "tune").otherwise("train")) \
        .drop("_u", "_stratum", "_cut")


def scaler_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: mean and population standard deviation (1 when that is 0)."""
    agg = df.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mean"),
                              F.col(f"_s{i}").alias("_sd")) for i, c in enumerate(cols)])
    return agg.select(F.inline(rows)).select(
        "column_name", "mean", F.when((F.col("_sd") == 0) | F.col("_sd").isNull(), 1.0)
        .otherwise(F.col("_sd")).alias("scale"))


def one_hot_levels(df: DataFrame, cols: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Sorted levels of each code column with their position and encoded name."""
    parts = []
    for c in cols:
        levels = df.filter(F.col(c).isNotNull()).select(F.col(c).alias("level")).distinct()
        w = Window.orderBy("level")
        parts.append(levels.select(F.lit(c).alias("column_name"), "level",
                                   (F.row_number().over(w) - 1).cast("int").alias("position"),
                                   F.concat(F.lit(c + "_"), F.col("level")).alias("feature_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preprocessing(train: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit scaling and one-hot encoding on ``train``; returns the model and encoded names.

    The indexers keep unseen and null codes in an extra last index, which the
    encoder drops, so they encode as all zeros.
    """
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler_stats(train, NUMERIC_FEATURES).collect()}
    exprs = []
    for c in NUMERIC_FEATURES:
        mean, scale = stats[c]
        mean = 0.0 if mean is None else float(mean)
        exprs.append(f"coalesce((CAST(`{c}` AS DOUBLE) - ({mean!r})) / ({float(scale)!r}), 0.0) AS `_z_{c}`")
    scaler = SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")
    indexers = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep",
                              stringOrderType="alphabetAsc") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"_i_{c}" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"_o_{c}" for c in CATEGORICAL_FEATURES], dropLast=True)
    assembler = VectorAssembler(inputCols=[f"_z_{c}" for c in NUMERIC_FEATURES]
                                + [f"_o_{c}" for c in CATEGORICAL_FEATURES], outputCol="features")
    model = Pipeline(stages=[scaler, *indexers, encoder, assembler]).fit(train)
    names = list(NUMERIC_FEATURES)
    for stage in model.stages[1:4]:
        col = stage.getInputCol()
        names += [f"{col}_{level}" for level in stage.labels]
    return model, names


DEFAULT_SIZES = {
    "forest_trees": 160, "forest_depth": 16, "forest_min_leaf": 2,
    "boost_rounds": 200, "boost_depth": 7, "boost_rate": 0.06, "boost_subsample": 0.85,
    "boost_positive_weight": 2.0,
    "regressor_trees": 100, "regressor_depth": 14, "regressor_min_leaf": 3,
}
# Inputs of the trees, as preprocessing leaves them: scaled numbers and the index of each code.
MODEL_INPUTS = [f"_z_{c}" for c in NUMERIC_FEATURES] + [f"_i_{c}" for c in CATEGORICAL_FEATURES]
# Rows from whose values the limits of the numeric bins are chosen.
BIN_SAMPLE = 10_000
MODELS = ("forest", "boosted", "regressor")


def row_partitions(rows: int) -> int:
    """Partitions of the training rows: small ones for speed, but few, since growing trees takes many short passes."""
    return min(rows // 25_000 + 1, max(48, rows // 250_000))


def train_models(train: DataFrame, sizes: dict | None = None, seed: int = 42,
                 models: tuple[str, ...] = MODELS) -> dict:
    """Fit preprocessing and the models asked for: forest and boosted classifiers, delay regressor.

    The sizes alone decide the models. The driver and every task that scores rows
    hold all nodes of a model, about 20 bytes each.
    """
    s = dict(DEFAULT_SIZES, **(sizes or {}))
    prep, names = preprocessing(train)
    counts = {r[0]: r[1] for r in train.groupBy("is_delayed_15m").count().collect()}
    n = sum(counts.values())
    # In a fixed order, so that the same rows give the same trees.
    ordered = train.repartition(row_partitions(n)).sortWithinPartitions(*TRAINING_COLUMNS)
    encoded = prep.transform(ordered).withColumns({"_label": F.col("is_delayed_15m").cast("double"),
                                                   "_minutes": F.coalesce(F.col("arr_delay_mins").cast("double"), F.lit(0.0))})
    sample = sample_rows(prep.transform(train).select(*MODEL_INPUTS[:len(NUMERIC_FEATURES)]), BIN_SAMPLE, seed).toPandas()
    layout = trees.Layout([trees.column_limits(sample[c].to_numpy()) for c in sample.columns],
                          [len(stage.labels) for stage in prep.stages[1:4]])
    blocks = trees.row_blocks(encoded, MODEL_INPUTS, ["_label", "_minutes"], layout)
    bundle = {"preprocessing": prep, "feature_names": names, "cutoff": DEFAULT_CUTOFF}
    every = layout.n_features
    if "forest" in models:
        balanced = tuple(n / (2.0 * counts[label]) if counts.get(label) else 1.0 for label in (0, 1))
        bundle["forest"] = trees.fit_forest(blocks, 0, s["forest_trees"], layout, trees.Rule(
            s["forest_depth"], s["forest_min_leaf"], math.ceil(math.sqrt(every)), balanced), seed)
    if "regressor" in models:
        bundle["regressor"] = trees.fit_forest(blocks, 1, s["regressor_trees"], layout, trees.Rule(
            s["regressor_depth"], s["regressor_min_leaf"], every), seed)
    if "boosted" in models:
        ensure_checkpoint_dir(train.sparkSession)
        bundle["boosted"] = trees.fit_boosted(blocks, 0, s["boost_rounds"], s["boost_rate"], s["boost_subsample"], s["boost_positive_weight"],
                                              layout, trees.Rule(s["boost_depth"], 1, math.ceil(s["boost_subsample"] * every)), seed)
    blocks.unpersist()
    return bundle


NODE_FIELDS = ("column", "code", "left", "value", "weight")


def save_model(spark: SparkSession, model: trees.TreeModel, path: str) -> dict:
    """Save the nodes of a model as a table; returns the rest of it."""
    table = pa.table({"node": np.arange(len(model.nodes.left))} | {c: getattr(model.nodes, c) for c in NODE_FIELDS})
    spark.createDataFrame(table).write.parquet(path)
    return {"limits": model.layout.limits, "levels": model.layout.levels, "roots": model.roots, "scales": model.scales,
            "importance": model.importance}


def load_model(spark: SparkSession, path: str, rest: dict) -> trees.TreeModel:
    table = spark.read.parquet(path).toArrow().sort_by("node")
    nodes = trees.Nodes(*(table[c].to_numpy() for c in NODE_FIELDS), np.zeros(0, np.float32))
    return trees.TreeModel(trees.Layout(rest["limits"], rest["levels"]), nodes, rest["roots"], rest["scales"], rest["importance"])


def save_bundle(bundle: dict, path: str) -> str:
    """Save models, encoded feature names and cutoff as a new version under ``path``, which is returned.

    The description is written last, so a version counts only when it is complete.
    """
    spark = SparkSession.getActiveSession()
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    bundle["preprocessing"].write().save(f"{path}/{version}/preprocessing")
    parts = {key: save_model(spark, bundle[key], f"{path}/{version}/{key}") for key in MODELS if bundle.get(key) is not None}
    meta = json.dumps({"version": version, "parts": parts, "feature_names": bundle["feature_names"], "cutoff": bundle["cutoff"]})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{path}/{version}/meta")
    return f"{path}/{version}"


def load_version(spark: SparkSession, where: str, models: tuple[str, ...] = MODELS) -> dict:
    """Load ``models`` from the folder of one saved version."""
    meta = json.loads(spark.read.text(f"{where}/meta").first()[0])
    return {k: load_model(spark, f"{where}/{k}", meta["parts"][k]) for k in models} | {
        "preprocessing": PipelineModel.load(f"{where}/preprocessing"), "feature_names": meta["feature_names"],
        "cutoff": meta["cutoff"] or DEFAULT_CUTOFF, "path": where}


def load_bundle(spark: SparkSession, path: str, models: tuple[str, ...] = MODELS) -> dict | None:
    """Load the newest complete version that has all of ``models``; None if there is none."""
    try:
        rows = spark.read.text(f"{path}/*/meta").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # Versions saved without a description of each model's trees cannot be read.
    found = [m["version"] for m in map(json.loads, (r[0] for r in rows)) if isinstance(m["parts"], dict) and set(models) <= set(m["parts"])]
    return load_version(spark, f"{path}/{max(found)}", models) if found else None


def positive_probability(model: trees.TreeModel, encoded: DataFrame, out: str = "p") -> DataFrame:
    """Add the probability of the positive class by the forest."""
    return model.add_output(encoded, MODEL_INPUTS, out)


def boosted_probability(model: trees.TreeModel, encoded: DataFrame, out: str = "p") -> DataFrame:
    """Add the probability of the positive class by the boosted classifier."""
    return model.add_output(encoded, MODEL_INPUTS, out).withColumn(out, 1 / (1 + F.exp(-2 * F.col(out))))


def predicted_minutes(model: trees.TreeModel, encoded: DataFrame, out: str = "f") -> DataFrame:
    """Add the delay minutes that the regression forest expects."""
    return model.add_output(encoded, MODEL_INPUTS, out)


def threshold_sweep(scored: DataFrame, score: str = "score", label: str = "label",
                    cutoffs: list[float] = CUTOFFS) -> DataFrame:
    """F1 per cutoff in one pass; ``chosen`` marks the smallest cutoff with the strictly best F1.

    Scores are counted per distinct (score, label) first, so the cutoff grid
    only multiplies the small histogram, never the scored rows.
    """
    hist = scored.groupBy(score, label).agg(F.count(F.lit(1)).alias("_c"))
    grid = hist.select(F.explode(F.array(*[F.lit(c).cast("decimal(4,2)") for c in cutoffs])).alias("_cut"),
                       score, label, "_c")
    pos = F.col(score) >= F.col("_cut").cast("double")
    counts = grid.groupBy("_cut").agg(
        F.sum(F.when(pos & (F.col(label) == 1), F.col("_c")).otherwise(0)).alias("tp"),
        F.sum(F.when(pos & (F.col(label) == 0), F.col("_c")).otherwise(0)).alias("fp"),
        F.sum(F.when(~pos & (F.col(label) == 1), F.col("_c")).otherwise(0)).alias("fn"))
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    m = (counts.select(F.col("_cut").cast("double").alias("cutoff"), F.col("tp").cast("long"),
                       F.col("fp").cast("long"), F.col("fn").cast("long"))
         .withColumn("precision", precision).withColumn("recall", recall).withColumn("f1", f1))
    best = m.agg(F.max("f1").alias("_best"), F.min(F.when(F.col("f1") > 0, F.lit(0))).alias("_any"))
    m = m.withColumn("_one", F.lit(1)).join(F.broadcast(best.withColumn("_one", F.lit(1))), "_one")
    first_best = m.filter((F.col("f1") == F.col("_best")) & (F.col("_best") > 0)).agg(F.min("cutoff").alias("_c0"))
    m = m.withColumn("_one", F.lit(1)).join(F.broadcast(first_best.withColumn("_one", F.lit(1))), "_one")
    return m.select("cutoff", "tp", "fp", "fn", "precision", "recall", "f1",
                    F.coalesce(F.col("cutoff") == F.col("_c0"), F.lit(False)).alias("chosen")).orderBy("cutoff")


def chosen_cutoff(sweep_rows: list) -> float:
    for r in sweep_rows:
        if r["chosen"]:
            return float(r["cutoff"])
    return DEFAULT_CUTOFF


# Score ranges used to split running sums over distinct scores into independent windows.
SCORE_RANGES = 1024


def _score_histogram(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Positives and negatives per distinct score, with the score's range bucket."""
    hist = scored.groupBy(score).agg(count_if(F.col(label) == 1).alias("_p"),
                                     count_if(F.col(label) == 0).alias("_n"))
    bucket = F.least(F.greatest(F.floor(F.col(score) * SCORE_RANGES), F.lit(-1)), F.lit(SCORE_RANGES))
    return hist.withColumn("_bucket", bucket.cast("int"))


def _cumulative_from_top(hist: DataFrame, score: str) -> DataFrame:
    """Positives and negatives with a score at or above each distinct score.

    Exact and distributed: totals per score range (at most SCORE_RANGES + 2
    rows) give each range its offset, and the running sum inside a range is a
    window partitioned by range.
    """
    ranges = hist.groupBy("_bucket").agg(F.sum("_p").alias("_bp"), F.sum("_n").alias("_bn"))
    above = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("_bucket", F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    within = Window.partitionBy("_bucket").orderBy(F.desc(score)).rowsBetween(Window.unboundedPreceding, 0)
    return (hist.join(F.broadcast(offsets), "_bucket")
            .withColumn("_cp", F.col("_op") + F.sum("_p").over(within))
            .withColumn("_cn", F.col("_on") + F.sum("_n").over(within)))


def roc_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """FPR and TPR at each distinct score (all points kept)."""
    hist = _score_histogram(scored, score, label)
    totals = hist.agg(F.sum("_p").alias("_tp"), F.sum("_n").alias("_tn"))
    cum = _cumulative_from_top(hist, score)
    cum = cum.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one")
    return cum.select(F.col(score).cast("double").alias("threshold"),
                      F.try_divide(F.col("_cn").cast("double"), F.col("_tn")).alias("fpr"),
                      F.try_divide(F.col("_cp").cast("double"), F.col("_tp")).alias("tpr")).orderBy(F.desc("threshold"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Area under the ROC curve: P(random positive outscores a random negative), ties half."""
    cum = _cumulative_from_top(_score_histogram(scored, score, label), score)
    # Negatives strictly below a score = all negatives - negatives at or above it.
    agg = cum.agg(F.sum("_p").alias("_tp"), F.sum("_n").alias("_tn"),
                  F.sum(F.col("_p") * (F.col("_cn") - 0.5 * F.col("_n"))).alias("_above"))
    return agg.select(
        F.when((F.col("_tp") > 0) & (F.col("_tn") > 0),
               (F.col("_tp") * F.col("_tn") - F.col("_above")) / (F.col("_tp") * F.col("_tn")))
        .otherwise(0.5).alias("roc_auc"))


def classification_metrics(scored: DataFrame, score: str = "score", label: str = "label",
                           cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Accuracy, precision, recall, F1 (0 on zero division) and ROC-AUC in one row."""
    pred = F.col(score) >= cutoff
    y = F.col(label) == 1
    c = scored.agg(F.count(F.lit(1)).alias("_n"), count_if(pred & y).alias("_tp"),
                   count_if(pred & ~y).alias("_fp"), count_if(~pred & y).alias("_fn"),
                   count_if(~pred & ~y).alias("_tn"))
    p = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_tp") + F.col("_fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_tp") + F.col("_fn")), F.lit(0.0))
    m = c.select(F.try_divide((F.col("_tp") + F.col("_tn")).cast("double"), F.col("_n")).alias("accuracy"),
                 p.alias("precision"), r.alias("recall"))
    m = m.withColumn("f1", F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                                   F.col("precision") + F.col("recall")), F.lit(0.0)))
    auc = roc_auc(scored, score, label)
    return (m.withColumn("_one", F.lit(1)).join(F.broadcast(auc.withColumn("_one", F.lit(1))), "_one")
            .select("accuracy", "precision", "recall", "f1", "roc_auc"))


def confusion_matrix(scored: DataFrame, score: str = "score", label: str = "label",
                     cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Counts for every (actual, predicted) in {0, 1} x {0, 1}, zeros included."""
    pred = F.when(F.col(score) >= cutoff, 1).otherwise(0)
    y = F.col(label).cast("int")
    c = scored.agg(*[count_if((y == a) & (pred == b)).alias(f"_{a}{b}") for a in (0, 1) for b in (0, 1)])
    return c.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"), F.col(f"_{a}{b}").alias("count"))
        for a in (0, 1) for b in (0, 1)])))


def classification_report(scored: DataFrame, score: str = "score", label: str = "label",
                          cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    cm = confusion_matrix(scored, score, label, cutoff)
    g = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == b), F.col("count")))
                 .alias(f"c{a}{b}") for a in (0, 1) for b in (0, 1)])

    def prf(cls: int):
        tp = F.col(f"c{cls}{cls}").cast("double")
        fp = F.col(f"c{1 - cls}{cls}")
        fn = F.col(f"c{cls}{1 - cls}")
        p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
        r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
        f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        return p, r, f, (F.col(f"c{cls}{cls}") + fn)

    p0, r0, f0, s0 = prf(0)
    p1, r1, f1, s1 = prf(1)
    n = s0 + s1
    acc = F.try_divide((F.col("c00") + F.col("c11")).cast("double"), n)

    def row(lbl, p, r, f, s):
        return F.struct(F.lit(lbl).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))

    def wavg(a, b):
        return F.try_divide(a * s0 + b * s1, n.cast("double"))

    return g.select(F.inline(F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1),
        row("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n))))


def regression_metrics(scored: DataFrame, actual: str = "y", predicted: str = "f") -> DataFrame:
    """Rows, MAE, RMSE and R2 (null when the actuals have no spread), one pass plus the mean."""
    y, f = F.col(actual).cast("double"), F.col(predicted).cast("double")
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(y - f)).alias("mae"),
                     F.avg((y - f) * (y - f)).alias("_mse"), F.sum((y - f) * (y - f)).alias("_sse"),
                     F.var_pop(y).alias("_var"))
    return agg.select("rows", "mae", F.sqrt("_mse").alias("rmse"),
                      F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("rows")))
                      .alias("r2"))


def tail_holdout(flown: DataFrame, fraction: float = 0.2, order: str = "crs_dep_time",
                 key: str = "flight_id", tiebreak: str = "_row_order") -> DataFrame:
    """The rows from position floor((1 - fraction) n) on, by (order nulls first, key, table order).

    No global sort or single-partition window over all rows: rows are counted
    per minute of ``order`` (a small table), the minute holding the cut is
    found from running counts over that table, and only that minute's rows are
    ranked exactly. Every later minute is kept whole.
    """
    from skyledger.operators.features import ntz_seconds

    minute = F.coalesce(F.floor(ntz_seconds(order) / 60), F.lit(-(1 << 62))).cast("long")
    keyed = flown.withColumn("_b", minute)
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_c"))
    n = counts.agg(F.sum("_c")).first()[0] or 0
    cut = int((1 - fraction) * n)
    if cut >= n:
        return keyed.limit(0).drop("_b")
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cum = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
    bucket = cum.filter((F.col("_before") <= cut) & (F.col("_before") + F.col("_c") > cut)).first()
    b, before = bucket["_b"], bucket["_before"]
    ties = [key] + ([tiebreak] if tiebreak in flown.columns else [])
    rank = F.row_number().over(Window.partitionBy("_b").orderBy(F.asc_nulls_first(order), *ties)) - 1
    edge = keyed.filter(F.col("_b") == b).withColumn("_r", rank).filter(F.col("_r") >= cut - before).drop("_r")
    return keyed.filter(F.col("_b") > b).unionByName(edge).drop("_b")


# Defaults for model inputs a scoring table lacks.
SCORING_DEFAULTS = {
    "month": 0, "day_of_week": 0, "scheduled_dep_hour": 0, "is_holiday": 0, "is_weekend": 0,
    "is_bad_weather": 0, "is_peak_afternoon_bank": 0,
    "distance_miles": 100, "aircraft_age": 100, "turnaround_buffer_mins": 100, "origin_hourly_traffic": 100,
    "carrier_30day_delay_rate": 0.18, "carrier_route_historical_risk": 0.18,
    "origin_betweenness_centrality": 0.08, "origin_pagerank": 0.08, "dest_pagerank": 0.08,
    "route_network_centrality_index": 5.0, "turnaround_wind_interaction": 5.0, "congestion_weather_index": 5,
    "forecast_temp": 65.0, "forecast_wind_speed": 15.0, "forecast_visibility": 10.0, "forecast_precip": 0.0,
}


def with_scoring_defaults(df: DataFrame) -> DataFrame:
    """Add each absent model input with its default; present columns are kept."""
    present = set(df.columns)
    return df.withColumns({c: F.lit(v) for c, v in SCORING_DEFAULTS.items() if c not in present})


def score(df: DataFrame, bundle: dict, keep: list[str]) -> DataFrame:
    """Delay class, probability, expected minutes and risk level for every row.

    One map-side pass: preprocessing, the forest probability, then the
    regressor; no shuffle.
    """
    cutoff = float(bundle.get("cutoff") or DEFAULT_CUTOFF)
    encoded = bundle["preprocessing"].transform(with_scoring_defaults(df))
    scored = positive_probability(bundle["forest"], encoded)
    regressor = bundle.get("regressor")
    if regressor is not None:
        scored = predicted_minutes(regressor, scored, "_minutes")
        minutes = F.greatest(F.lit(15.0), F.col("_minutes"))
    else:
        minutes = F.lit(25.0)
    delayed = F.col("p") >= cutoff
    return scored.select(
        *keep,
        F.when(delayed, 1).otherwise(0).alias("is_delayed_prediction"),
        round_half_up(F.col("p") * 100, 1).alias("delay_probability_pct"),
        F.when(delayed, round_half_up(minutes, 1)).otherwise(0.0).alias("expected_delay_minutes"),
        F.when(F.col("p") >= HIGH_RISK, "HIGH").when(F.col("p") >= MEDIUM_RISK, "MEDIUM").otherwise("LOW")
        .alias("risk_level"))


# Fixed inputs of a what-if request that the form does not ask for.
SCENARIO_FIXED = {"aircraft_age": 10, "origin_hourly_traffic": 60, "carrier_30day_delay_rate": 0.22,
                  "forecast_temp": 65.0}
# Form thresholds for bad weather: wind above, visibility below, precipitation above.
SCENARIO_BAD_WIND, SCENARIO_BAD_VISIBILITY, SCENARIO_BAD_PRECIP = 22.0, 3.0, 0.1


def scenario_features(scenarios: DataFrame) -> DataFrame:
    """What-if requests as model rows: defaults for missing inputs, derived flags."""
    num_defaults = {"distance_miles": 100, "turnaround_buffer_mins": 100, "month": 0, "day_of_week": 0,
                    "scheduled_dep_hour": 0, "is_holiday": 0}
    s = scenarios.withColumns({
        **{c: F.coalesce(F.col(c), F.lit(v)) for c, v in num_defaults.items()},
        "forecast_wind_speed": F.coalesce("forecast_wind_speed", F.lit(15.0)),
        "forecast_visibility": F.coalesce("forecast_visibility", F.lit(10.0)),
        "forecast_precip": F.coalesce("forecast_precip", F.lit(0.0)),
        "airline_code": F.coalesce("airline_code", F.lit("DL")),
        "origin_airport": F.coalesce("origin_airport", F.lit("JFK")),
        "destination_airport": F.coalesce("destination_airport", F.lit("LAX")),
    })
    s = s.withColumns({k: F.lit(v) for k, v in SCENARIO_FIXED.items()})
    return s.withColumns({
        "is_weekend": F.when(F.col("day_of_week").isin(5, 6), 1).otherwise(0),
        "is_bad_weather": F.when((F.col("forecast_wind_speed") > SCENARIO_BAD_WIND)
                                 | (F.col("forecast_visibility") < SCENARIO_BAD_VISIBILITY)
                                 | (F.col("forecast_precip") > SCENARIO_BAD_PRECIP), 1).otherwise(0),
    })


# Turnaround buffers (minutes) and wind speeds (knots) at which a request is scored again.
SWEEP_BUFFERS = range(25, 76, 5)
SWEEP_WINDS = range(5, 51, 5)


def scenario_grid(scenarios: DataFrame) -> DataFrame:
    """Every request once at each point of the grid, which replaces its own buffer and wind."""
    return (scenarios.dropDuplicates(["scenario_id"])
            .withColumn("turnaround_buffer_mins", F.explode(F.array(*[F.lit(b) for b in SWEEP_BUFFERS])))
            .withColumn("forecast_wind_speed", F.explode(F.array(*[F.lit(float(w)) for w in SWEEP_WINDS]))))


def feature_importance(bundle: dict, k: int = 15, model: str = "forest") -> list[tuple[str, float]]:
    """The k encoded features with the largest impurity importance (ties by name)."""
    ranked = sorted(zip(bundle["feature_names"], bundle[model].importance), key=lambda t: (-t[1], t[0]))
    return ranked[:k]


def sample_rows(df: DataFrame, n: int = 2000, seed: int = 42, order_col: str | None = None) -> DataFrame:
    """At most ``n`` rows chosen by a seeded hash of their values (order-free).

    A top-n by hash: each partition keeps its n smallest, then one merge of
    those candidates. With ``order_col`` the hash is kept as the rows' order.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    picked = df.withColumn("_h", h).orderBy("_h", *cols).limit(n)
    return picked.withColumnRenamed("_h", order_col) if order_col else picked.drop("_h")


def _clean_sql(body: str) -> str:
    from skyledger.operators.cleaning import CLEAN_FLIGHTS_SQL
    return "WITH " + CLEAN_FLIGHTS_SQL + body


# Reference SQL (DuckDB) of the scaler statistics and the one-hot vocabulary over flown legs.
STANDARDIZE_SQL = _clean_sql("\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg({c}) AS mean, "
    f"CASE WHEN coalesce(stddev_pop({c}), 0) = 0 THEN 1.0 ELSE stddev_pop({c}) END AS scale "
    f"FROM clean_flights WHERE cancelled_flag = 0" for c in SCALED_CLEAN_COLUMNS))

ONE_HOT_LEVELS_SQL = _clean_sql("""
, lv AS (SELECT DISTINCT 'airline_code' AS column_name, airline_code AS level FROM clean_flights
         WHERE cancelled_flag = 0 AND airline_code IS NOT NULL
         UNION SELECT DISTINCT 'origin_airport', origin_airport FROM clean_flights
         WHERE cancelled_flag = 0 AND origin_airport IS NOT NULL
         UNION SELECT DISTINCT 'destination_airport', destination_airport FROM clean_flights
         WHERE cancelled_flag = 0 AND destination_airport IS NOT NULL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) - 1 AS INTEGER) AS position,
  column_name || '_' || level AS feature_name FROM lv
""")
