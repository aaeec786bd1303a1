"""A hot key holding a third of all rows: results stay whole and exact."""

import os

from pyspark.sql import functions as F
from caliper.plans.sql import reference_sql
from caliper.sources.tables import load
from caliper.streaming import jobs as streaming
from tests.compare import assert_same_rows


def _skewed_copy(spark, src, dst):
    for t in ("patients", "patients_shifted"):
        load(spark, src, t).write.mode("overwrite").parquet(os.path.join(dst, f"{t}.parquet"))
    log = load(spark, src, "predictions")
    hot = log.where(F.col("patient_id") == 9999999999)
    n_log, n_hot = log.count(), hot.count()
    copies = max(1, (n_log // 2 - n_hot) // max(n_hot, 1))
    # new, distinct prediction ids for the added rows of the hot patient
    extra = hot.withColumn("_c", F.explode(F.sequence(F.lit(1), F.lit(copies)))).withColumn(
        "prediction_id", F.col("prediction_id") + F.col("_c") * F.lit(10_000_000_000)).drop("_c")
    skewed = log.unionByName(extra)
    skewed.write.mode("overwrite").parquet(os.path.join(dst, "predictions.parquet"))
    return skewed


def test_stream_counts_a_prediction_once_across_files(spark, sf001, tmp_path):
    d = str(tmp_path / "stream")
    for t in ("patients", "patients_shifted"):
        load(spark, sf001, t).write.mode("overwrite").parquet(os.path.join(d, f"{t}.parquet"))
    log = load(spark, sf001, "predictions")
    path = os.path.join(d, "predictions.parquet")
    log.where(F.col("prediction_id") % 2 == 0).write.mode("overwrite").parquet(path)
    first = streaming.streaming_prediction_metrics(spark, d)
    assert first.agg(F.sum("n")).collect()[0][0] > 0
    # the rest arrives later, together with repeats of rows already counted
    log.where(F.col("prediction_id") % 2 == 1).unionByName(log.where(F.col("prediction_id") % 4 == 0)) \
        .write.mode("append").parquet(path)
    final = streaming.streaming_prediction_metrics(spark, d)
    assert_same_rows(final, reference_sql("streaming_prediction_metrics"), d)


def test_streams_equal_batch_when_history_and_outcomes_come_late(spark, sf001, tmp_path):
    d = str(tmp_path / "late")
    halves = {"predictions": "month(scored_at) % 2 = 0", "latency_log": "sample_id % 2 = 0", "patients_shifted": "patient_id % 2 = 0"}
    jobs = {"streaming_prediction_metrics": "streaming_prediction_metrics", "streaming_latency_windows": "streaming_latency_windows",
            "streaming_score_drift": "score_drift_by_month"}
    for load_no, mode in enumerate(("overwrite", "append")):
        for table, early in halves.items():
            part = early if load_no == 0 else f"not coalesce({early}, false)"
            load(spark, sf001, table).where(part).write.mode(mode).parquet(os.path.join(d, f"{table}.parquet"))
        for job, sql in jobs.items():
            assert_same_rows(getattr(streaming, job)(spark, d), reference_sql(sql), d)
