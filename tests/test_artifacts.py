"""Files the jobs write read back equal to what the jobs return."""

import json
import os

from caliper.plans import retrieval_jobs, training_jobs
from caliper.session import job_dir


def test_retrieval_map_export_matches_results(spark, sf001):
    res = {r["q_id"]: list(r["top3_doc_ids"]) for r in retrieval_jobs.rag_retrieval_results(spark, sf001).collect()}
    folder = job_dir(spark, "rag_retrieval", sf001) + "/top3_doc_ids_by_qid"
    exported = {}
    for line in spark.read.text(folder).collect():
        exported.update({int(k): v for k, v in json.loads(line[0]).items()})
    assert exported == res


def test_neighbour_csv_matches_table(spark, sf001):
    table = {r["q_id"]: r["top5_doc_ids"] for r in retrieval_jobs.top5_neighbour_table(spark, sf001).collect()}
    path = job_dir(spark, "top5_neighbour_table", sf001) + "/rag_ground_truth_top5.csv"
    back = spark.read.option("header", "true").schema("q_id long, top5_doc_ids string").csv(path)
    assert {r["q_id"]: r["top5_doc_ids"] for r in back.collect()} == table
    assert all(v == v.strip() and "  " not in v for v in table.values())


def test_metrics_json_and_ordered_predictions_csv(spark, sf001):
    preds = training_jobs.readmission_test_predictions(spark, sf001).collect()
    out = job_dir(spark, "balanced_model", sf001)
    report = spark.read.json(out + "/metrics.json").collect()[0]
    assert report["n_test"] == len(preds)
    files = sorted(f for f in os.listdir(out + "/predictions.csv") if f.startswith("part-"))
    ids = []
    for f in files:
        with open(os.path.join(out, "predictions.csv", f)) as fh:
            lines = fh.read().splitlines()
        assert lines[0] == "patient_id,y_true,y_score,y_pred"
        ids += [int(line.split(",")[0]) for line in lines[1:]]
    assert ids == sorted(r["patient_id"] for r in preds)
