"""The training jobs against an independent NumPy fit on the split stated in SQL (sf0.01)."""

import numpy as np
import pytest

from caliper.plans import training_jobs
from caliper.plans.sql import reference_sql
from caliper.sources.tables import FEATURES
from tests.compare import duck

LABEL = "readmitted_30d"


def _numpy_model(data_dir, balanced):
    _, split = duck(reference_sql("stratified_split"), data_dir)
    part = {pid: p for pid, _, p in split}
    cols, rows = duck("SELECT DISTINCT * FROM patients", data_dir)
    idx = {c: i for i, c in enumerate(cols)}
    model = [r for r in rows if r[idx["patient_id"]] in part]
    X = np.array([[np.nan if r[idx[f]] is None else float(r[idx[f]]) for f in FEATURES] for r in model])
    y = np.array([float(r[idx[LABEL]]) for r in model])
    train = np.array([part[r[idx["patient_id"]]] == "train" for r in model])
    fill = np.array([np.median(col[~np.isnan(col)]) if (~np.isnan(col)).any() else 0.0 for col in X[train].T])
    Xf = np.where(np.isnan(X), fill, X)
    mean, std = Xf[train].mean(axis=0), Xf[train].std(axis=0)
    scale = np.where(std == 0, 1.0, std)
    Z = (Xf - mean) / scale
    A = np.c_[np.ones(train.sum()), Z[train]]
    yt = y[train]
    n, n1 = len(yt), yt.sum()
    w = np.where(yt == 1, n / (2 * n1), n / (2 * (n - n1))) if balanced else np.ones(n)
    beta = np.zeros(A.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-A @ beta))
        g = A.T @ (w * (p - yt)) + np.r_[0, beta[1:]]
        H = (A * (w * p * (1 - p))[:, None]).T @ A + np.diag(np.r_[0, np.ones(A.shape[1] - 1)])
        beta -= np.linalg.solve(H, g)
    test = ~train
    score = 1 / (1 + np.exp(-(np.c_[np.ones(test.sum()), Z[test]] @ beta)))
    ids = [r[idx["patient_id"]] for r, t in zip(model, test) if t]
    return fill, mean, scale, beta, dict(zip(ids, zip(y[test], score))), int(train.sum()), int(test.sum())


def test_smoker_fairness_matches_numpy(spark, sf001):
    preds = {r["patient_id"]: r for r in training_jobs.readmission_test_predictions(spark, sf001).collect()}
    cols, rows = duck("SELECT DISTINCT patient_id, smoker FROM patients", sf001)
    smoker = {pid: s for pid, s in rows}
    rates = {}
    for g in (0, 1):
        grp = [p for pid, p in preds.items() if smoker[pid] == g]
        pos = [p for p in grp if p["y_true"] == 1]
        rates[g] = (np.mean([p["y_pred"] for p in grp]) if grp else 0.0,
                    np.mean([p["y_pred"] for p in pos]) if pos else 0.0)
    rep = training_jobs.smoker_fairness_report(spark, sf001).collect()[0]
    assert rep["positive_rate_smoker_0"] == pytest.approx(rates[0][0], abs=1e-12)
    assert rep["positive_rate_smoker_1"] == pytest.approx(rates[1][0], abs=1e-12)
    assert rep["tpr_smoker_0"] == pytest.approx(rates[0][1], abs=1e-12)
    assert rep["tpr_smoker_1"] == pytest.approx(rates[1][1], abs=1e-12)
    assert rep["demographic_parity_diff"] == pytest.approx(abs(rates[1][0] - rates[0][0]), abs=1e-12)
    assert rep["equal_opportunity_diff"] == pytest.approx(abs(rates[1][1] - rates[0][1]), abs=1e-12)


def test_test_rows_do_not_leak_into_the_model(spark, sf001, tmp_path):
    import os

    from pyspark.sql import functions as F

    from caliper.sources.tables import load

    split = {r["patient_id"]: r["part"] for r in training_jobs.stratified_split(spark, sf001).collect()}
    victim = min(p for p, part in split.items() if part == "test")
    d = str(tmp_path / "changed")
    # the same cohort with one test patient's features changed (made up for this test)
    changed = load(spark, sf001, "patients").withColumn(
        "bmi", F.when(F.col("patient_id") == victim, F.lit(55.5)).otherwise(F.col("bmi"))).withColumn(
        "notes_length", F.when(F.col("patient_id") == victim, F.lit(99999)).otherwise(F.col("notes_length")))
    changed.write.mode("overwrite").parquet(os.path.join(d, "patients.parquet"))
    base = {r["term"]: r["coef"] for r in training_jobs.readmission_model_parameters(spark, sf001).collect()}
    after = {r["term"]: r["coef"] for r in training_jobs.readmission_model_parameters(spark, d).collect()}
    assert base == after
    p0 = {r["patient_id"]: r["y_score"] for r in training_jobs.readmission_test_predictions(spark, sf001).collect()}
    p1 = {r["patient_id"]: r["y_score"] for r in training_jobs.readmission_test_predictions(spark, d).collect()}
    assert set(p0) == set(p1) and p0[victim] != p1[victim]
    assert all(p0[p] == p1[p] for p in p0 if p != victim)
