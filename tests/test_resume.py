"""Restart and incremental-arrival behaviour of the resumable jobs (small copies built in a temp folder)."""

import glob
import os

from pyspark.sql import functions as F

from caliper.plans import ingest_jobs
from caliper.session import job_dir
from caliper.sources.tables import load
from caliper.streaming import jobs as streaming


def _copy_table(spark, src_dir, dst_dir, name, where=None, mode="overwrite"):
    df = load(spark, src_dir, name)
    if where is not None:
        df = df.where(where)
    df.write.mode(mode).parquet(os.path.join(dst_dir, f"{name}.parquet"))


def _batch_daily_rates(spark, data_dir):
    cur = ingest_jobs.production_intake_current(spark, data_dir).where(F.col("readmitted_30d").isin(0, 1))
    return cur.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").cast("long").alias("positives"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_scoring_resumes_without_duplicates(spark, data_root, tmp_path):
    d = str(tmp_path / "data")
    src = os.path.join(data_root, "odd")
    for t in ("patients", "patients_shifted"):
        _copy_table(spark, src, d, t)
    first = ingest_jobs.production_batch_scoring(spark, d, batches=3)
    expected = first.collect()
    # simulate a stop before the last batch was committed: its marker (made by the job) is gone
    [marker] = glob.glob(job_dir(spark, "production_batch_scoring", d) + "/*/_committed/batch=00002")
    os.remove(marker)
    again = ingest_jobs.production_batch_scoring(spark, d, batches=3)
    assert sorted(again.collect()) == sorted(expected)
    assert again.count() == again.select("patient_id").distinct().count()
    # new rows: every patient is scored, none by an earlier run
    _copy_table(spark, os.path.join(data_root, "sf0.001"), d, "patients_shifted", mode="append")
    later = ingest_jobs.production_batch_scoring(spark, d, batches=3)
    patients = load(spark, d, "patients_shifted").select("patient_id").distinct()
    assert later.count() == patients.count() and _same(later.select("patient_id"), patients)


def test_streams_take_late_files_and_redeliveries_once(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd")
    cut = F.col("ingested_at") >= F.lit("2026-04-01").cast("timestamp")
    for order, (first, second) in {"in_order": (~cut, cut), "late_first": (cut, ~cut)}.items():
        d = str(tmp_path / order)
        _copy_table(spark, src, d, "patients")
        _copy_table(spark, src, d, "patients_shifted", first)
        part1 = streaming.streaming_label_rate(spark, d).select("day", "n", "positives")
        assert _same(part1, _batch_daily_rates(spark, d))
        _copy_table(spark, src, d, "patients_shifted", second, mode="append")
        full = streaming.streaming_label_rate(spark, d).select("day", "n", "positives")
        assert _same(full, _batch_daily_rates(spark, d))
        # a re-run with nothing new changes nothing
        assert _same(streaming.streaming_label_rate(spark, d).select("day", "n", "positives"), full)
        scored = streaming.streaming_scoring(spark, d)
        assert scored.count() == scored.select("patient_id").distinct().count() == \
            load(spark, d, "patients_shifted").select("patient_id").distinct().count()


def test_all_streamed_patients_are_scored_by_the_latest_model(spark, data_root, tmp_path):
    d = str(tmp_path / "data")
    small = os.path.join(data_root, "sf0.001")
    for t in ("patients", "patients_shifted"):
        _copy_table(spark, small, d, t)
    before = streaming.streaming_scoring(spark, d).select("patient_id", "y_score", "y_pred").collect()
    _copy_table(spark, small, d, "patients", F.col("age") < 60)  # another cohort to learn from
    after = streaming.streaming_scoring(spark, d).select("patient_id", "y_score", "y_pred")
    assert _same(after, ingest_jobs.production_batch_scoring(spark, d)) and sorted(after.collect()) != sorted(before)


def test_audit_resumes_with_unfinished_tasks_only(spark, data_root, tmp_path):
    from caliper.plans import audit

    d = str(tmp_path / "audit")
    for t in ("patients", "patients_shifted", "predictions", "rag_docs", "doc_embeddings", "rag_qa",
              "query_embeddings", "latency_log"):
        _copy_table(spark, os.path.join(data_root, "sf0.001"), d, t)
    first = {r["task"]: r["status"] for r in audit.audit_all_tasks(spark, d).collect()}
    assert list(first) == ["training", "fairness", "drift", "retrieval", "latency"] and set(first.values()) == {"done"}
    # simulate a stop before the drift task finished: its completion marker (made by the job) is gone
    [marker] = glob.glob(job_dir(spark, "audit_all_tasks", d) + "/*/_done/drift")
    os.remove(marker)
    second = {r["task"]: r["status"] for r in audit.audit_all_tasks(spark, d).collect()}
    assert second == {"training": "already done", "fairness": "already done", "drift": "done",
                      "retrieval": "already done", "latency": "already done"}
    assert os.path.exists(job_dir(spark, "cohort_drift_report", d) + "/drift.json")
