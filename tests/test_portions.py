"""Rows are dealt into partitions by their number, as reports that compress well take far more memory than their files."""

import random

import pytest
from pyspark.ml.clustering import KMeans

from wattlake.operators import consolidate, dedup, patterns
from wattlake.plans import jobs
from wattlake.plans.market import Market


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dedup, "TASK_ROWS", 1000)


def _initial_plan(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_settlement_memory_follows_no_file_size(spark, sf01, small_tasks):
    m = Market(spark, sf01)
    rows = m.raw("sced_dispatch").count() + m.raw("rt_prices").count()
    assert m.parts == rows // 1000 + 1 > 8
    plan = _initial_plan(m.ledger)
    assert plan.count(f", {m.parts}), REPARTITION_BY_NUM") == 3  # dispatch runs, prices of points, prices of the hub


def test_flat_estimate_memory_follows_no_file_size(spark, sf01, small_tasks):
    parts = Market(spark, sf01).parts
    assert _initial_plan(jobs.flat_price_estimate(spark, sf01)).count(f", {parts}), REPARTITION_BY_NUM") == 2


def test_dispatch_is_moved_once_to_be_stored(spark, sf01, small_tasks):
    raw = Market(spark, sf01).raw("sced_dispatch")
    plan = _initial_plan(consolidate.sced_dispatch(raw, in_order=True))
    assert plan.count("Exchange ") == 1 and "rangepartitioning" in plan


def test_stored_reports_are_cut_by_rows(spark, sf01, small_tasks, tmp_path):
    stored = jobs.consolidate_mixed_reports(spark, sf01, str(tmp_path / "reports"))
    assert len(stored.inputFiles()) >= stored.count() // 2000


def test_k_means_runs_no_task_without_rows(spark, tmp_path, monkeypatch):
    seen = []

    class Watched(KMeans):
        def fit(self, points):
            seen.append(points.rdd.getNumPartitions())
            return super().fit(points)

    monkeypatch.setattr(patterns, "KMeans", Watched)
    rng = random.Random(1)
    rows = spark.createDataFrame([(f"B{i}", [rng.random()]) for i in range(20)], "name string, features array<double>")
    assert patterns.similar_rows(rows, tries=2).count() == 20
    assert seen == [1, 1]
