"""Trees grown from histograms and in tasks, on small invented rows."""

from __future__ import annotations

import numpy as np
import pytest

from skyledger.operators import trees

LAYOUT = trees.Layout([[0.5, 1.5, 2.5], [0.5]], [3])
INPUTS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def blocks(spark):
    rows = [(float(i % 4), float(i // 4 % 2), float(i % 3), float((i % 4 > 1) != (i % 3 == 1))) for i in range(600)]
    table = spark.createDataFrame(rows, "a double, b double, c double, label double").repartition(3).sortWithinPartitions(*INPUTS)
    return table, trees.row_blocks(table, INPUTS, ["label"], LAYOUT)


@pytest.mark.parametrize("rows_of_a_task", [100, 100_000])
def test_forest_learns_the_rule_however_its_nodes_are_dealt_out(blocks, monkeypatch, rows_of_a_task):
    monkeypatch.setattr(trees, "SUBTREE_ROWS", rows_of_a_task)
    model = trees.fit_forest(blocks[1], 0, 4, LAYOUT, trees.Rule(5, 1, LAYOUT.n_features), 1)
    for row in model.add_output(blocks[0], INPUTS, "p").collect():
        assert row.p == pytest.approx(row.label, abs=1e-6)
    assert sum(model.importance) == pytest.approx(1) and model.importance[1] == 0


def test_forest_takes_few_jobs_whatever_its_depth(blocks, spark):
    spark.sparkContext.setJobGroup("forest", "jobs of one forest")
    trees.fit_forest(blocks[1], 0, 8, LAYOUT, trees.Rule(16, 1, 2), 1)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) <= 3


def test_nodes_of_many_rows_still_fit_one_task(spark):
    rows = spark.range(150_000, numPartitions=2).selectExpr("id % 4 + 0.0 a", "id % 2 + 0.0 b", "id % 3 + 0.0 c", "double(id % 4 > 1) label")
    many = trees.row_blocks(rows, INPUTS, ["label"], LAYOUT)
    spark.sparkContext.setJobGroup("many rows", "jobs of a forest over many rows")
    trees.fit_forest(many, 0, 2, LAYOUT, trees.Rule(4, 1, LAYOUT.n_features), 1)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("many rows")) <= 3


def test_boosted_trees_share_blocks_among_few_tasks_and_stay_the_same(blocks, spark, scratch):
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    parts = blocks[1].repartition(40)
    spark.sparkContext.setJobGroup("boosted", "jobs of boosted trees")
    models = [trees.fit_boosted(rows, 0, 4, 0.3, 0.85, 1.7, LAYOUT, trees.Rule(3, 1, LAYOUT.n_features), 1) for rows in (parts, blocks[1].coalesce(1))]
    for one, other in zip(*(m.nodes for m in models)):
        assert (one == other).all()
    tracker = spark.sparkContext.statusTracker()
    last = [tracker.getStageInfo(max(tracker.getJobInfo(job).stageIds)) for job in tracker.getJobIdsForGroup("boosted")]
    assert max(stage.numTasks for stage in last if stage) <= spark.sparkContext.defaultParallelism


def test_packed_rows_and_targets_add_up_exactly():
    n = np.array([1.0, 3.0, 2.0, 1.0])
    for total in (np.array([-7.0, 30.0, 0.0, -1400.0]), np.array([0.5, -30.25, 0.0, 7.0])):
        values, read = trees.packed(n, total)
        found = read(trees.occupied(np.array([0, 2, 2, 0]), values, 3)[1])
        assert len(values) == (1 if total[0] == -7 else 2)
        assert np.array_equal(found, [[2, 5], [total[0] + total[3], total[1] + total[2]]])


def test_boosted_trees_separate_the_classes(blocks, spark, scratch):
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    model = trees.fit_boosted(blocks[1], 0, 25, 0.3, 0.85, 2.0, LAYOUT, trees.Rule(3, 1, LAYOUT.n_features), 1)
    rows = model.add_output(blocks[0], INPUTS, "p").collect()
    assert all((row.p > 0) == (row.label == 1) for row in rows)


def test_features_are_drawn_without_repeats():
    rng = np.random.default_rng(1)
    for tried in (1, 2, 4):
        assert (trees.features_tried(rng, 50, LAYOUT, trees.Rule(1, 1, tried)).sum(axis=1) == tried).all()
