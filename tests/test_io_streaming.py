"""Round trips through files and streams, on the small data folders (including the odd-rows copy)."""

import os

import numpy as np
from pyspark.sql import functions as F

from caliper.operators.retrieval import valid_vectors
from caliper.plans import ingest_jobs
from caliper.sources import npy_shards
from caliper.sources.reports import read_csv, write_csv
from caliper.sources.tables import SCHEMAS, load
from caliper.streaming import jobs as streaming


def _odd(data_root):
    return os.path.join(data_root, "odd")


def test_csv_round_trip_keeps_every_row(spark, data_root, tmp_path):
    src = load(spark, _odd(data_root), "patients")
    path = str(tmp_path / "patients.csv")
    write_csv(src, path)
    back = read_csv(spark, path, SCHEMAS["patients"])
    assert back.count() == src.count()
    assert back.exceptAll(src).count() == 0 or back.select([F.nanvl(c, F.lit(None)) if t == "double" else F.col(c)
                                                           for c, t in back.dtypes]).exceptAll(
        src.select([F.nanvl(c, F.lit(None)) if t == "double" else F.col(c) for c, t in src.dtypes])).count() == 0


def test_npy_shards_round_trip(spark, sf001, tmp_path):
    docs = valid_vectors(load(spark, sf001, "doc_embeddings"), "doc_id")
    folder = str(tmp_path / "shards")
    written = npy_shards.write_shards(docs, "doc_id", folder, shard_rows=50).collect()
    assert all(r["rows"] <= 50 for r in written)
    back = {r["id"]: r["embedding"] for r in npy_shards.read_shards(spark, folder).collect()}
    ordered = [r["embedding"] for r in docs.orderBy("doc_id").collect()]
    assert sorted(back) == list(range(1, len(ordered) + 1))
    for i, vec in enumerate(ordered, start=1):
        assert np.array_equal(np.asarray(back[i], dtype=np.float32), np.asarray(vec, dtype=np.float32))


def test_npy_reader_rejects_wrong_shape(spark, tmp_path):
    np.save(tmp_path / "bad.npy", np.zeros((3, 5), dtype=np.float32))
    try:
        npy_shards.read_shards(spark, str(tmp_path)).collect()
    except Exception as e:
        assert "384" in str(e)
    else:
        raise AssertionError("a 5-column shard was accepted")


def test_streaming_scoring_equals_batch_scoring(spark, data_root):
    d = _odd(data_root)
    stream = streaming.streaming_scoring(spark, d).select("patient_id", "y_score", "y_pred")
    batch = ingest_jobs.production_batch_scoring(spark, d)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_streaming_label_rate_equals_batch(spark, data_root):
    d = _odd(data_root)
    cur = ingest_jobs.production_intake_current(spark, d).where(F.col("readmitted_30d").isin(0, 1))
    batch = cur.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("readmitted_30d").cast("long").alias("positives"))
    stream = streaming.streaming_label_rate(spark, d).select("day", "n", "positives")
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def _fresh_copy(spark, src, dst, tables):
    """A copy of some tables in a new folder, so a job's output table starts empty there."""
    for t in tables:
        load(spark, src, t).write.mode("overwrite").parquet(os.path.join(dst, f"{t}.parquet"))
    return dst


def test_intake_upsert_independent_of_batching(spark, data_root, tmp_path):
    src = _odd(data_root)
    one = ingest_jobs.production_intake_current(spark, _fresh_copy(spark, src, str(tmp_path / "a"), ["patients_shifted"]), batches=1)
    three = ingest_jobs.production_intake_current(spark, _fresh_copy(spark, src, str(tmp_path / "b"), ["patients_shifted"]), batches=3)
    assert one.count() == one.select("patient_id").distinct().count()
    assert one.exceptAll(three).count() == 0 and three.exceptAll(one).count() == 0
    # merging the same feed again changes nothing
    again = ingest_jobs.production_intake_current(spark, str(tmp_path / "a"), batches=1)
    assert again.exceptAll(one).count() == 0 and one.exceptAll(again).count() == 0


def test_latest_prediction_upsert_independent_of_batching(spark, data_root, tmp_path):
    from caliper.plans import monitoring

    src = _odd(data_root)
    one = monitoring.latest_prediction_upsert(spark, _fresh_copy(spark, src, str(tmp_path / "a"), ["predictions"]), batches=1)
    four = monitoring.latest_prediction_upsert(spark, _fresh_copy(spark, src, str(tmp_path / "b"), ["predictions"]), batches=4)
    assert one.exceptAll(four).count() == 0 and four.exceptAll(one).count() == 0


def test_streaming_score_drift_equals_batch(spark, data_root):
    from caliper.plans import drift_reports

    d = _odd(data_root)
    stream = streaming.streaming_score_drift(spark, d)
    batch = drift_reports.score_drift_by_month(spark, d)
    s = {(r["model_version"], r["month"]): (r["n"], r["psi"]) for r in stream.collect()}
    b = {(r["model_version"], r["month"]): (r["n"], r["psi"]) for r in batch.collect()}
    assert s.keys() == b.keys()
    for k in s:
        assert s[k][0] == b[k][0] and (s[k][1] is None) == (b[k][1] is None)
        assert s[k][1] is None or abs(s[k][1] - b[k][1]) <= 1e-12
