"""Approximate jobs stay within their stated error of the exact jobs (sf0.01)."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caliper.operators import embed
from caliper.plans import drift_reports, latency_reports, monitoring, retrieval_jobs, training_jobs
from caliper.plans.latency_reports import samples
from caliper.sources.tables import load


def test_approx_psi_within_bound(spark, sf001):
    exact = {r["feature"]: r for r in drift_reports.psi_all_features(spark, sf001).collect()}
    approx = {r["feature"]: r for r in drift_reports.approx_psi_all_features(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for f, e in exact.items():
        a = approx[f]
        assert (a["n_baseline"], a["n_production"]) == (e["n_baseline"], e["n_production"])
        if e["psi"] is None:
            assert a["psi"] is None
        else:
            assert abs(a["psi"] - e["psi"]) <= 0.005 + 0.05 * e["psi"]


def test_approx_auc_within_bound(spark, sf001):
    exact = {r["model_version"]: r for r in monitoring.model_version_metrics(spark, sf001).collect()}
    for r in monitoring.approx_auc_by_version(spark, sf001).collect():
        e = exact[r["model_version"]]
        assert (r["n"], r["positives"]) == (e["n"], e["positives"])
        assert abs(r["roc_auc"] - e["roc_auc"]) <= 0.001


def _rank_ok(sorted_vals, value, position, n):
    """Whether ``value``'s rank (fractional between neighbours) lies within 0.001 * n of ``position``."""
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right") - 1
    if lo > hi:  # strictly between sorted_vals[hi] and sorted_vals[lo]
        a, b = sorted_vals[hi], sorted_vals[lo]
        rank = hi + (value - a) / (b - a)
        return abs(rank - position) <= 0.001 * n + 1e-9
    return lo - 0.001 * n <= position <= hi + 0.001 * n


def test_approx_latency_percentiles_within_rank_bound(spark, sf001):
    s = samples(load(spark, sf001, "latency_log")).select("op", "ms_per_query").toPandas()
    for r in latency_reports.approx_latency_percentiles(spark, sf001).collect():
        vals = np.sort(s[s.op == r["op"]].ms_per_query.to_numpy())
        n = len(vals)
        assert r["n_samples"] == n and r["avg_ms_per_query"] == pytest.approx(vals.mean(), rel=1e-12)
        for q, col in [(0.5, "p50_ms_per_query"), (0.95, "p95_ms_per_query"), (0.99, "p99_ms_per_query")]:
            assert _rank_ok(vals, r[col], q * (n - 1), n)
        assert r["p50_ms_per_query"] <= r["p95_ms_per_query"] <= r["p99_ms_per_query"]


def test_approx_train_medians_within_rank_bound(spark, sf001):
    exact = {r["feature"]: r for r in training_jobs.train_medians(spark, sf001).collect()}
    train = training_jobs.split(spark, sf001).where(F.col("part") == "train").toPandas()
    for r in training_jobs.approx_train_medians(spark, sf001).collect():
        assert r["n_missing"] == exact[r["feature"]]["n_missing"]
        vals = np.sort(train[r["feature"]].dropna().to_numpy(dtype=float))
        assert _rank_ok(vals, r["median"], (len(vals) - 1) / 2, len(vals))


def test_approx_top3_recall_floor(spark, sf001):
    exact = {r["q_id"]: r["top3_doc_ids"] for r in retrieval_jobs.rag_retrieval_results(spark, sf001).collect()}
    approx = {r["q_id"]: r["top3_doc_ids"] for r in retrieval_jobs.approx_top3_retrieval(spark, sf001).collect()}
    shares = [len(set(exact[q]) & set(approx[q])) / len(exact[q]) for q in exact if exact[q]]
    assert np.mean(shares) >= 0.95
    assert all(len(v) == len(set(v)) for v in approx.values())


def test_text_embedding_hands_python_few_rows_at_a_time(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(key, "10000")
    # made-up texts, in one partition
    texts = spark.range(0, 5000, 1, 1).select("id", F.concat(F.lit("w"), F.col("id") % 50).alias("text"))
    embed.embed_texts(texts, "id", "text", texts.limit(1), "id", "text", dim=4)
    sizes = texts.mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
    assert int(spark.conf.get(key)) <= 2000 and sizes.agg(F.max("n")).first()[0] <= 2000


def test_text_embedding_unit_vectors(spark, sf001):
    rows = retrieval_jobs.text_embedding(spark, sf001).collect()
    n_docs = load(spark, sf001, "rag_docs").count()
    n_q = load(spark, sf001, "rag_qa").count()
    assert sum(r["kind"] == "doc" for r in rows) == n_docs and sum(r["kind"] == "query" for r in rows) == n_q
    for r in rows:
        v = np.asarray(r["embedding"], dtype=float)
        assert v.shape == (384,)
        norm = np.linalg.norm(v)
        assert norm == 0 or abs(norm - 1) < 1e-5


def test_text_embedding_retrieves_relevant_documents(spark, sf001):
    from caliper.operators import retrieval

    emb = retrieval_jobs.text_embedding(spark, sf001)
    docs = emb.where(F.col("kind") == "doc").select(F.col("id").alias("doc_id"), "embedding")
    qs = emb.where(F.col("kind") == "query").select(F.col("id").alias("q_id"), "embedding")
    lists = retrieval.ranked_lists(retrieval.top_k(docs, qs, 10))
    scored = retrieval.score_lists(load(spark, sf001, "rag_qa").select("q_id", "gt_doc_ids"), lists)
    recall = scored.agg(F.avg("_recall")).collect()[0][0]
    chance = 10 / docs.count()
    assert recall >= 5 * chance
    again = {(r["kind"], r["id"]): r["embedding"] for r in retrieval_jobs.text_embedding(spark, sf001).collect()}
    first = {(r["kind"], r["id"]): r["embedding"] for r in emb.collect()}
    assert first.keys() == again.keys()
    assert all(np.allclose(first[k], again[k], atol=1e-5) for k in first)
