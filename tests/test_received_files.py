"""Tables that arrive as CSV and .npy files give the same rows and figures as the Parquet tables."""

import json
import math

import numpy as np
import pytest

from caliper.operators.retrieval import valid_vectors
from caliper.plans import audit, drift_reports, latency_reports, retrieval_jobs, training_jobs
from caliper.session import job_dir
from caliper.sources import npy_shards
from caliper.sources.reports import write_csv
from caliper.sources.tables import load

VECTORS = {"doc_embeddings": "doc_id", "query_embeddings": "q_id"}


@pytest.fixture(scope="module")
def received(spark, sf001, tmp_path_factory):
    """The tables in files cut in an odd way: many small CSV parts, one matrix in a single file, one in shards."""
    folder = tmp_path_factory.mktemp("received")
    for name in ("patients", "patients_shifted", "rag_qa", "latency_log"):
        write_csv(load(spark, sf001, name).repartition(7), f"{folder}/{name}.csv")
    for name, key in VECTORS.items():
        rows = valid_vectors(load(spark, sf001, name), key).orderBy(key).toPandas()
        matrix = np.array(rows["embedding"].to_list(), np.float32)
        if name == "doc_embeddings":
            np.save(folder / f"{name}.npy", matrix)
        else:
            (folder / f"{name}.npy").mkdir()
            for i in range(0, len(matrix), 9):
                np.save(folder / f"{name}.npy" / f"part-{i:05d}.npy", matrix[i:i + 9])
        rows[[key]].to_csv(folder / f"{name}_ids.csv", index=False)
    return str(folder)


def test_vectors_keep_their_ids(spark, sf001, received):
    for name, key in VECTORS.items():
        expected = {r[key]: r.embedding for r in valid_vectors(load(spark, sf001, name), key).collect()}
        assert {r[key]: r.embedding for r in load(spark, received, name).collect()} == expected


def test_matrix_is_cut_into_row_ranges(spark, tmp_path):
    matrix = np.arange(4000, dtype=np.float32).reshape(1000, 4)
    np.save(tmp_path / "a.npy", matrix[:990])
    np.save(tmp_path / "b.npy", matrix[990:])
    np.save(tmp_path / "c.npy", matrix[:0])
    spark.dataSource.register(npy_shards.NpyFiles)
    rows = spark.read.format("npy").option("dim", "4").option("rangeBytes", "1600").load(str(tmp_path))
    assert rows.rdd.getNumPartitions() == 11
    assert [r.embedding for r in rows.orderBy("id").collect()] == matrix.tolist()


def test_ids_from_many_csv_parts_keep_their_order(spark, tmp_path):
    np.save(tmp_path / "m.npy", np.arange(500, dtype=np.float32).reshape(500, 1))
    ids = [(i * 7919) % 100_003 for i in range(500)]
    (tmp_path / "ids").mkdir()
    for part in range(0, 500, 60):
        (tmp_path / "ids" / f"part-{part:05d}.csv").write_text("\n".join(["q_id", *map(str, ids[part:part + 60])]) + "\n")
    got = npy_shards.read_matrix(spark, str(tmp_path / "m.npy"), str(tmp_path / "ids"), "q_id", dim=1).collect()
    assert {r.q_id: r.embedding[0] for r in got} == {q: float(i) for i, q in enumerate(ids)}


def test_every_figure_equals_the_one_from_the_tables(spark, sf001, received):
    got = {(r.report, r.metric): r.value for r in audit.audit_figures(spark, received).collect()}
    metrics = training_jobs.readmission_model_metrics(spark, sf001).first().asDict()
    (tn, fp), (fn, tp) = metrics.pop("confusion_matrix")
    metrics.pop("model_sha256")
    expected = {("metrics", k): v for k, v in (metrics | {"tn": tn, "fp": fp, "fn": fn, "tp": tp}).items()}
    expected |= {("fairness", k): v for k, v in training_jobs.smoker_fairness_report(spark, sf001).first().asDict().items()}
    expected |= {("drift", k): v for k, v in drift_reports.cohort_drift_report(spark, sf001).first().asDict().items()}
    found = retrieval_jobs.rag_retrieval_metrics(spark, sf001).first()
    expected |= {("rag_results", k): found[k] for k in ("recall_at_3", "exact_match")}
    for r in latency_reports.retrieval_latency_report(spark, sf001).collect():
        expected |= {("latency", f"{r.op}.{k}"): r[k] for k in ("avg_ms_per_query", "p95_ms_per_query")}
    assert set(got) == set(expected)
    assert [k for k, v in expected.items() if not math.isclose(got[k], v, rel_tol=1e-9)] == []


def test_retrieval_report_is_one_json_object(spark, sf001):
    rows = retrieval_jobs.retrieval_report(spark, sf001).collect()
    with open(job_dir(spark, "rag_retrieval", sf001) + "/rag_results.json") as f:
        report = json.load(f)
    assert report.pop("top3_doc_ids_by_qid") == {str(r.q_id): r.top3_doc_ids for r in rows}
    assert {(r.recall_at_3, r.exact_match) for r in rows} == {(report["recall_at_3"], report["exact_match"])}
