"""Delays of the scored quarter and later ones have no part in its scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from skyledger.operators import ml
from skyledger.plans import inputs, model_jobs

SIZES = dict(ml.DEFAULT_SIZES, forest_trees=2, forest_depth=3)


def test_later_delays_change_neither_scores_nor_cutoff(spark, data_dir):
    clean, start = inputs.published_cleaned(spark, f"{data_dir}/sf0.001"), date(2024, 4, 1)
    later = F.col("flight_date") >= start
    changed = clean.withColumns({c: F.when(later, 300 - F.col(c)).otherwise(F.col(c)) for c in ("arr_delay_mins", "dep_delay_mins")})
    found = [model_jobs.quarter_scores(legs, start, SIZES) for legs in (clean, changed)]
    scores = [sorted(r.score for r in rows.collect()) for rows, _, _ in found]
    assert scores[0] == scores[1] and found[0][1:] == found[1][1:] and len(set(scores[0])) > 2
