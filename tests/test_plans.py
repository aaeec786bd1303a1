"""Physical-plan checks: local top-k limits, no single-partition gathers, pruned scans."""

import numpy as np
from pyspark.sql import functions as F

from caliper.operators import metrics, retrieval
from caliper.operators.split import stratified_split
from caliper.plans import monitoring


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_merge_uses_window_group_limit(spark):
    rng = np.random.default_rng(0)
    docs = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(50)], "doc_id long, embedding array<double>")
    qs = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(3)], "q_id long, embedding array<double>")
    top = retrieval.top_k(docs, qs, 3)
    top.collect()
    assert "WindowGroupLimit" in _plan(top)


def test_split_never_gathers_one_partition_and_auc_ranges_scores(spark):
    rows = spark.createDataFrame([(i, int(i % 4 == 0), float(i % 97) / 97) for i in range(2000)], "id long, y int, s double")
    split = stratified_split(rows.select("id", "y"), "id", "y")
    split.collect()
    assert "SinglePartition" not in _plan(split)
    # per-score rows are range-partitioned into tasks (the materialised ranges carry a task id) and
    # their running counts are windowed per task; only per-task totals and final partial sums meet
    auc = metrics.roc_auc(rows.withColumnRenamed("y", "label"), [], "s", "label", partitions=5)
    auc.collect()
    plan = _plan(auc)
    assert "Window" in plan and "hashpartitioning(_pid" in plan


def test_monitoring_scan_reads_only_needed_columns(spark, sf001):
    df = monitoring.fairness_by_version(spark, sf001)
    df.collect()
    plan = _plan(df)
    scans = [line for line in plan.split("\n") if "predictions.parquet" in line or ("FileScan" in line and "prediction_id" in line)]
    assert scans and all("scored_at" not in s for s in scans)


def test_top_k_over_tiles_batches_and_repeated_documents(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "TILE", 7)
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (60, 4)).astype(float)  # small whole numbers: many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    docs = spark.createDataFrame(rows + rows[::3], "doc_id long, embedding array<double>").repartition(3)
    queries = spark.createDataFrame(rows[:20], "q_id long, embedding array<double>")
    got = retrieval.top_k(docs, queries, 5, max_broadcast_bytes=8 * 96)  # three batches of queries
    want = {(q, rank + 1, int(d)) for q in range(20)
            for rank, d in enumerate(np.lexsort((np.arange(60), -(vectors @ vectors[q])))[:5])}
    assert {(r.q_id, r.rank, r.doc_id) for r in got.collect()} == want
