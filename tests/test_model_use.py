"""What is done with the fitted model: reasons for a score, and the comparison with a retrained one."""

import math

import pytest

from caliper.operators import classifier
from caliper.plans import ingest_jobs, training_jobs
from caliper.plans.inputs import production
from caliper.sources.tables import FEATURES, load


def test_contributions_add_up_to_the_score(spark, sf0001):
    scores = {r.patient_id: r.y_score for r in ingest_jobs.production_batch_scoring(spark, sf0001).collect()}
    reasons = {r.patient_id: r for r in ingest_jobs.patient_risk_reasons(spark, sf0001).collect()}
    params = training_jobs.readmission_model_parameters(spark, sf0001)
    intercept = params.where("term = 'intercept'").first().coef
    explained = classifier.explain(production(spark, sf0001, FEATURES), params, FEATURES).collect()
    assert len(explained) == len(reasons) == len(scores)
    for r in explained:
        parts = {c.feature: c.contribution for c in r.contributions}
        assert len(parts) == 10 and math.isclose(r.y_score, 1 / (1 + math.exp(-intercept - sum(parts.values()))), rel_tol=1e-12)
        best = sorted((-v, f) for f, v in parts.items() if v > 0)[:3]
        assert reasons[r.patient_id].reasons == [f for _, f in best] and reasons[r.patient_id].y_score == pytest.approx(scores[r.patient_id])


def test_rows_of_the_test_month_influence_neither_model(spark, sf0001, tmp_path):
    """Turning features and labels of the latest month around changes the test figures, not the models."""
    feed = load(spark, sf0001, "patients_shifted")
    feed.write.parquet(f"{tmp_path}/a/patients_shifted.parquet")
    late = "recorded_at >= '2026-06-01'"
    feed.selectExpr(*[f"CASE WHEN {late} THEN 1 - {c} ELSE {c} END AS {c}" if c in ("readmitted_30d", "sex") else c for c in feed.columns]
                    ).write.parquet(f"{tmp_path}/b/patients_shifted.parquet")
    found = {}
    for side in "ab":
        load(spark, sf0001, "patients").write.parquet(f"{tmp_path}/{side}/patients.parquet")
        rows = {r.model: r for r in training_jobs.retrained_model_comparison(spark, f"{tmp_path}/{side}").collect()}
        path = training_jobs.job_dir(spark, "retrained_model", f"{tmp_path}/{side}") + "/parameters"
        found[side] = rows, {r.term: (r.fill, r.mean, r.scale, r.coef) for r in spark.read.parquet(path).collect()}
    (one, params), (two, params_two) = found["a"], found["b"]
    assert {t: pytest.approx(v) for t, v in params.items()} == params_two
    assert set(one) == {"current", "retrained"} and one["current"].roc_auc != two["current"].roc_auc
    assert one["retrained"].n_train == two["retrained"].n_train > one["current"].n_train
    assert one["current"].n_test == one["retrained"].n_test == two["current"].n_test > 0
