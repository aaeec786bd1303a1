import math

import pytest
from pyspark.sql import functions as F

from caliper.operators import drift
from caliper.plans import drift_reports

def test_bins_count_edges_at_or_below(spark):
    # values 0, 1, 1, 1, 2 with interior edges 1, 1, 2 -> bins 0 / 2 / 2 / 2 / 3
    vals = spark.createDataFrame([("x", float(v)) for v in (0, 1, 1, 1, 2)], "feature string, value double")
    edges = spark.createDataFrame([("x", [1.0, 1.0, 2.0])], "feature string, edges array<double>")
    row = drift.bin_counts(vals, edges, ["feature"], n_bins=4).collect()[0]
    assert row["n"] == 5 and list(row["counts"]) == [1, 0, 3, 1]


def test_values_are_binned_where_they_stand(spark):
    # with few features, values shuffled by feature would gather in few tasks
    vals = spark.range(100).select((F.col("id") % 2).cast("string").alias("feature"), F.col("id").cast("double").alias("value"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drift.bin_counts(vals, drift.quantile_edges(vals, ["feature"], approx=True), ["feature"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_psi_zero_for_identical_sides_and_null_for_empty(spark):
    rows = [("a", float(i % 17)) for i in range(200)]
    df = spark.createDataFrame(rows, "feature string, value double")
    same = drift.psi_long(df, df, ["feature"]).collect()[0]
    assert same["psi"] == pytest.approx(0.0, abs=1e-15)
    empty = df.where(F.lit(False))
    out = drift.psi_long(df, empty, ["feature"]).collect()[0]
    assert out["psi"] is None and out["n_production"] == 0


def test_psi_matches_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    b = rng.normal(size=500).round(2)
    q = (rng.normal(size=400) * 1.3 + 0.2).round(2)
    base = spark.createDataFrame([("f", float(v)) for v in b], "feature string, value double")
    prod = spark.createDataFrame([("f", float(v)) for v in q], "feature string, value double")
    got = drift.psi_long(base, prod, ["feature"]).collect()[0]["psi"]
    edges = np.round(np.quantile(b, np.linspace(0, 1, 11))[1:-1], 9)
    pb = np.clip(np.bincount((b[:, None] >= edges).sum(1), minlength=10) / len(b), 1e-6, 1)
    pq = np.clip(np.bincount((q[:, None] >= edges).sum(1), minlength=10) / len(q), 1e-6, 1)
    assert got == pytest.approx(float(np.sum((pq - pb) * np.log(pq / pb))), rel=1e-12)


def test_psi_nulls_are_dropped_not_counted(spark):
    rows = [("a", float(i % 11)) for i in range(300)]
    with_nulls = rows + [("a", None)] * 50
    b = spark.createDataFrame(rows, "feature string, value double")
    q = spark.createDataFrame([("a", float((i * 7) % 13)) for i in range(250)], "feature string, value double")
    bn = spark.createDataFrame(with_nulls, "feature string, value double").where(F.col("value").isNotNull())
    assert drift.psi_long(b, q, ["feature"]).collect()[0]["psi"] == drift.psi_long(bn, q, ["feature"]).collect()[0]["psi"]


def test_cohort_drift_report_writes_json(spark, sf001, tmp_path):
    out = str(tmp_path / "rep")
    row = drift_reports.cohort_drift_report(spark, sf001, out_dir=out).collect()[0]
    back = spark.read.json(out + "/drift.json").collect()[0]
    assert math.isclose(back["psi_age"], row["psi_age"], rel_tol=1e-12)
    assert row["kl_label"] >= 0 and row["psi_hba1c"] >= 0


def test_psi_band_boundaries(spark):
    df = spark.createDataFrame([(0.0999,), (0.10,), (0.20,), (0.2001,), (None,)], "psi double")
    bands = [r[0] for r in df.select(drift.psi_band(F.col("psi"))).collect()]
    assert bands == ["stable", "moderate", "moderate", "significant", None]
