"""Laws the jobs must obey, checked on the data folders and on small tables built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caliper.functions.stats import kl_bernoulli
from caliper.operators import metrics, retrieval
from caliper.plans import drift_reports, retrieval_jobs
from caliper.sources.tables import load


def test_auc_survives_increasing_transform(spark):
    rng = np.random.default_rng(1)
    rows = [(float(s), int(y)) for s, y in zip(rng.random(400).round(3), rng.random(400) < 0.3)]
    df = spark.createDataFrame(rows, "s double, label int")
    a = metrics.roc_auc(df, [], "s", "label").collect()[0][0]
    b = metrics.roc_auc(df.withColumn("s", F.exp(F.col("s") * 3) - 7), [], "s", "label").collect()[0][0]
    assert a == pytest.approx(b, abs=1e-15)


def test_auc_all_scores_equal_is_half(spark):
    df = spark.createDataFrame([(0.3, 1), (0.3, 0), (0.3, 0)], "s double, label int")
    assert metrics.roc_auc(df, [], "s", "label").collect()[0][0] == 0.5


def test_top_k_is_a_prefix_of_top_k_plus_one(spark, sf001):
    docs = retrieval.valid_vectors(load(spark, sf001, "doc_embeddings"), "doc_id")
    queries = retrieval.valid_vectors(load(spark, sf001, "query_embeddings"), "q_id")
    lists = {}
    for k in (3, 4, 10):
        lists[k] = {r["q_id"]: r["top_ids"] for r in retrieval.ranked_lists(retrieval.top_k(docs, queries, k)).collect()}
    for q, top3 in lists[3].items():
        assert lists[4][q][:3] == top3 and lists[10][q][:4] == lists[4][q]


def test_recall_never_decreases_with_k(spark, sf001):
    rows = sorted(retrieval_jobs.recall_at_k_curve(spark, sf001).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, 11))
    assert all(a["recall_at_k"] <= b["recall_at_k"] + 1e-15 for a, b in zip(rows, rows[1:]))


def test_psi_and_kl_are_non_negative(spark, sf001):
    assert all(r["psi"] is None or r["psi"] >= 0 for r in drift_reports.psi_all_features(spark, sf001).collect())
    df = spark.createDataFrame([(0.2, 0.2), (0.0, 0.5), (1.0, 0.3), (0.25, 0.5)], "s double, b double")
    kl = [r[0] for r in df.select(kl_bernoulli(F.col("s"), F.col("b"))).collect()]
    assert kl[0] == pytest.approx(0.0, abs=1e-15) and all(v >= 0 for v in kl)
