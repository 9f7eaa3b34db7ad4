"""Tests for gradient boosting: parity with MLlib and resource usage during training."""

import uuid
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import array, xxhash64

from quartercast.config import MAX_RESIDENT_BYTES, TreeSettings
from quartercast.models.boosting import NODE_DTYPE, Booster, _BlockState
from quartercast.models.ensembles import extract_tree_nodes
from quartercast.models.teams import TaskGroupRunner
from quartercast.models.trees import fit_depths, fit_trees
from quartercast.workspace import checkpoint, materialize
from tests.support import assert_same_rows, settings, table

INPUTS = ["x", "y", "season"]
SMALL_TREE_SETTINGS = TreeSettings(n_trees=6, depth=4, series_input=None)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x, y, noise = rng.normal(size=(3, 6000))
    season = rng.integers(0, 4, 6000)
    values = np.column_stack(
        [x, y, season, np.sin(2 * x) * y + season + noise / 9]
    ).tolist()
    return materialize(
        table(spark, values, "x double, y double, season double, price double")
    )


@pytest.fixture(scope="module")
def by_mllib(rows):
    features_df = rows.withColumn("features", array_to_vector(array(*INPUTS)))
    gbt = GBTRegressor(
        labelCol="price",
        maxIter=6,
        maxDepth=4,
        stepSize=0.05,
        minInstancesPerNode=20,
        maxBins=255,
    )
    return gbt.fit(features_df).transform(features_df).drop("features")


def test_single_task_fit_matches_mllib_in_fewer_jobs_than_tree_levels(
    spark, rows, by_mllib
):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        model = fit_trees(rows, INPUTS, settings=SMALL_TREE_SETTINGS)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        len(sc.statusTracker().getJobIdsForGroup(job_group))
        < SMALL_TREE_SETTINGS.n_trees * SMALL_TREE_SETTINGS.depth
    )
    assert_same_rows(model.transform(rows), by_mllib)


def test_distributed_fit_matches_mllib_and_leaks_no_cached_rdds(
    spark, rows, by_mllib, monkeypatch
):
    monkeypatch.setattr("quartercast.models.trees._MAX_ROWS_PER_TASK", 1200)
    for name, size in {
        "_BLOCK_ROWS": 500,
        "_HISTOGRAMS_PER_SUM": 3,
        "_TREES_PER_REPLAY": 4,
    }.items():
        monkeypatch.setattr(f"quartercast.models.boosting.{name}", size)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert_same_rows(
        fit_trees(rows, INPUTS, settings=SMALL_TREE_SETTINGS).transform(rows), by_mllib
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_sampled_bin_edges_match_mllib(spark):
    train_df = materialize(
        spark.range(30_000).selectExpr(
            "sin(id) AS x", "cos(3 * id) AS y", "x * y + x AS price"
        )
    )
    partitioned_df = (
        train_df.withColumn("_hash", xxhash64(*train_df.columns))
        .repartition(2, "_hash")
        .sortWithinPartitions("_hash")
    )
    features_df = checkpoint(partitioned_df.drop("_hash")).withColumn(
        "features", array_to_vector(array("x", "y"))
    )
    gbt = GBTRegressor(
        labelCol="price",
        maxIter=2,
        maxDepth=3,
        stepSize=0.05,
        minInstancesPerNode=20,
        seed=42,
    )
    model = fit_trees(
        train_df,
        ["x", "y"],
        settings=TreeSettings(n_trees=2, depth=3, bins=32, series_input=None),
    )
    assert_same_rows(
        model.transform(train_df),
        gbt.fit(features_df).transform(features_df).drop("features"),
    )


def test_fit_handles_empty_partitions(spark, monkeypatch):
    monkeypatch.setattr("quartercast.models.trees._MAX_ROWS_PER_TASK", 10)
    duplicates_df = table(
        spark, [(0.0, 1.0), (1.0, 5.0)] * 30, "x double, price double"
    )
    model = fit_trees(duplicates_df, ["x"], settings=SMALL_TREE_SETTINGS)
    assert_same_rows(
        model.transform(duplicates_df).distinct(), [(0.0, 1.0, 1.0), (1.0, 5.0, 5.0)]
    )


@pytest.mark.parametrize("bad_row", [(np.nan, 1.0), (1.0, np.inf), (1.0, None)])
def test_fit_rejects_null_or_non_finite_features_and_labels(spark, bad_row):
    with pytest.raises(Exception, match="must not be null, NaN or infinite"):
        fit_trees(
            table(spark, [(0.0, 1.0), bad_row], "x double, price double"),
            ["x"],
            settings=SMALL_TREE_SETTINGS,
        )


def test_distributed_fit_runs_fewer_jobs_than_trees(spark, rows, monkeypatch):
    monkeypatch.setattr("quartercast.models.trees._MAX_ROWS_PER_TASK", 1200)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        fit_trees(rows, INPUTS, settings=TreeSettings(n_trees=30, series_input=None))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(job_group)) < 30


def test_trees_are_identical_across_task_group_sizes_and_job_fallback(
    spark, rows, monkeypatch
):
    monkeypatch.setattr("quartercast.models.trees._MAX_ROWS_PER_TASK", 1200)
    for name, size in {
        "_BLOCK_ROWS": 500,
        "_HISTOGRAMS_PER_SUM": 3,
        "_TREES_PER_REPLAY": 4,
    }.items():
        monkeypatch.setattr(f"quartercast.models.boosting.{name}", size)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    with settings(spark, {MAX_RESIDENT_BYTES.name: "0"}):
        assert TaskGroupRunner(spark).size(n_parts=5, n_bytes=1) == 0
        fallback_nodes = extract_tree_nodes(
            spark, fit_trees(rows, INPUTS, settings=SMALL_TREE_SETTINGS).trees
        )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    for group_size in (1, 3):
        monkeypatch.setattr("quartercast.models.teams._MAX_MEMBERS", group_size)
        assert (
            extract_tree_nodes(
                spark, fit_trees(rows, INPUTS, settings=SMALL_TREE_SETTINGS).trees
            )
            == fallback_nodes
        )


def test_task_group_retries_after_task_failure(spark, tmp_path):
    failure_marker = tmp_path / "failure"
    runner = TaskGroupRunner(spark)

    def sum_across_tasks(numbers, all_gather):
        numbers, totals = list(numbers), []
        for step in range(3):
            if step == 2 and 4 in numbers and not failure_marker.exists():
                failure_marker.touch()
                raise OSError("This failure is made up for the test.")
            totals.append(int(sum(all_gather(np.array(step * sum(numbers))))))
        return totals

    assert runner.run(
        spark.sparkContext.parallelize([1, 2, 3, 4], 2), sum_across_tasks
    ) == [0, 10, 20]
    assert failure_marker.exists()


def test_fit_does_not_persist_input_and_cleans_up_shuffle_files(spark, monkeypatch):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    n_rows = 400_000
    files_before = list_shuffle_files()
    monkeypatch.setattr(RDD, "persist", None)
    train_df = spark.range(n_rows).selectExpr("sin(id) AS x", "cos(id) AS price")
    fit_trees(
        train_df,
        ["x"],
        settings=TreeSettings(n_trees=2, depth=2, bins=32, series_input=None),
    )
    assert (
        sum(
            file.stat().st_size
            for file in list_shuffle_files() - files_before
            if file.exists()
        )
        < 4 * n_rows
    )


def test_fit_depths_computes_bins_once_and_matches_separate_fits(
    spark, rows, monkeypatch
):
    separate_models = {
        depth: fit_trees(
            rows, INPUTS, settings=replace(SMALL_TREE_SETTINGS, depth=depth)
        )
        for depth in (1, 3)
    }
    binning_calls, find_edges = [], Booster._edges
    monkeypatch.setattr(
        Booster, "_edges", lambda *args: binning_calls.append(1) or find_edges(*args)
    )
    models_by_depth = fit_depths(rows, INPUTS, (1, 3), settings=SMALL_TREE_SETTINGS)
    assert len(binning_calls) == 1
    for depth, model in separate_models.items():
        assert models_by_depth[depth].trees.getMaxDepth() == depth
        assert extract_tree_nodes(
            spark, models_by_depth[depth].trees
        ) == extract_tree_nodes(spark, model.trees)


def test_tree_splits_are_evaluated_once_per_row():
    bins = np.array([[0, 1, 2, 3, 3]], np.uint8)
    labels = np.arange(5.0)
    block = _BlockState(bins, labels, np.zeros(5))
    tree = np.zeros(3, NODE_DTYPE)
    tree["sums"], tree["left"][0], tree["last_bin"][0] = (
        [(5, 10, 30), (2, 1, 1), (3, 9, 29)],
        1,
        1,
    )
    left, right = block.histograms(4, True, tree, [1, 2])[:, :, 0].tolist()
    assert left == [[1, 1, 0, 0], [0, 1, 0, 0], [0, 1, 0, 0]]
    assert right == [[0, 0, 1, 2], [0, 0, 2, 7], [0, 0, 4, 25]]
    bins[:] = 0
    block.add(tree, 2.0)
    assert block.predictions.tolist() == [1, 1, 6, 6, 6]
