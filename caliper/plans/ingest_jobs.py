"""Ingestion jobs: validated cohort and quarantine tables, the current production intake table,
CSV and ``.npy`` round trips, a file manifest, the dataset summary, a table fingerprint and
resumable batch scoring of the production intake."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.operators import classifier, drift, fingerprint, table_digest
from caliper.operators.cohort import DOUBLE_COLUMNS, nan_as_null, split_valid
from caliper.operators.retrieval import valid_vectors
from caliper.operators.util import attach, materialize_small
from caliper.plans import training_jobs
from caliper.plans.inputs import baseline, production
from caliper.session import job_dir
from caliper.sources import fs, inference, npy_shards, snapshot
from caliper.sources.digests import file_digests
from caliper.sources.reports import read_csv, write_csv, write_json
from caliper.sources.tables import FEATURES, SCHEMAS, TABLES, load, table_path, use_utc


def _validated(spark, data_dir):
    rows = nan_as_null(load(spark, data_dir, "patients").distinct(), DOUBLE_COLUMNS)
    valid, invalid = split_valid(rows)
    out = job_dir(spark, "patients_validation", data_dir)
    valid.write.mode("overwrite").parquet(out + "/cohort")
    invalid.write.mode("overwrite").parquet(out + "/quarantine")
    return spark.read.schema(SCHEMAS["patients"]).parquet(out + "/cohort"), spark.read.parquet(out + "/quarantine")


def patients_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baseline rows valid for modelling (NaN made NULL), written to the cohort table."""
    return _validated(spark, data_dir)[0]


def patients_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baseline rows failing validation, with sorted reason codes, written to the quarantine table."""
    return _validated(spark, data_dir)[1]


def production_intake_current(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Upsert the production feed into the current table (latest delivery per patient, NaN as NULL).

    The feed is merged in ``batches`` slices; each merge commits a new table version atomically and
    merging is idempotent, so a stopped (or repeated) load is simply re-run and converges to the
    same table.
    """
    feed = load(spark, data_dir, "patients_shifted")
    table = snapshot.SnapshotTable(spark, job_dir(spark, "production_intake_current", data_dir) + "/table")
    for b in range(batches):
        part = feed if batches == 1 else feed.where(F.pmod(F.xxhash64("patient_id", "ingested_at"), F.lit(batches)) == b)
        table.merge_latest(part, ["patient_id"], ["ingested_at"])
    return nan_as_null(table.read())


def patients_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort as CSV with a header and read it back under the explicit schema (fail fast)."""
    path = job_dir(spark, "patients_csv_roundtrip", data_dir) + "/patients.csv"
    write_csv(load(spark, data_dir, "patients"), path)
    return read_csv(spark, path, SCHEMAS["patients"])


def embedding_shard_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid document vectors as float32 ``.npy`` shards (<= 1000 rows, doc_id order) and ingest
    the shard folder back, each row getting its global 1-based position as id."""
    folder = f"{job_dir(spark, 'embedding_shard_ingest', data_dir)}/shards-{uuid.uuid4().hex}"  # never mixes with earlier runs
    docs = valid_vectors(load(spark, data_dir, "doc_embeddings"), "doc_id")
    npy_shards.write_shards(docs, "doc_id", folder).agg(F.sum("rows")).collect()
    return npy_shards.read_shards(spark, folder)


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, SHA-256 and row count of every stored file of every table; written as JSON."""
    parts = []
    for t in TABLES:
        path = table_path(data_dir, t)
        if not fs.exists(spark, path):
            continue
        # joined by whole paths, for partition folders may hold files of the same name
        info = file_digests(spark, path, "*.parquet")
        counts = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("path")).agg(F.count(F.lit(1)).alias("rows"))
        parts.append(info.join(counts, "path", "left").select(F.lit(t).alias("table"), "file", "bytes", "sha256",
                                                              F.coalesce("rows", F.lit(0)).alias("rows")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest = materialize_small(manifest)  # one row per stored file
    write_json(manifest, job_dir(spark, "dataset_manifest", data_dir) + "/manifest.json")
    return manifest


def _dim_mode(vecs: DataFrame, id_col: str, prefix: str) -> DataFrame:
    v = vecs.distinct().where(F.col("embedding").isNotNull())
    per_len = v.groupBy(F.size("embedding").alias("_len")).agg(F.count(F.lit(1)).alias("_c"))
    mode = per_len.agg(F.max(F.struct("_c", "_len")).alias("_m")).select(F.col("_m._len").cast("int").alias(f"{prefix}_dim"))
    rows = v.agg(F.count(F.lit(1)).alias(f"{prefix}_rows"))
    return attach(rows, mode, [])


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label rates of both cohorts and the shapes of the embedding matrices; written as JSON."""
    b = drift.label_rate(baseline(spark, data_dir, ["readmitted_30d"])).select(F.col("rate").alias("readmission_positive_rate"))
    s = drift.label_rate(production(spark, data_dir, ["readmitted_30d"])).select(F.col("rate").alias("shifted_positive_rate"))
    d = _dim_mode(load(spark, data_dir, "doc_embeddings"), "doc_id", "doc")
    q = _dim_mode(load(spark, data_dir, "query_embeddings"), "q_id", "query")
    summary = materialize_small(attach(attach(attach(b, s, []), d, []), q, []).select(
        "readmission_positive_rate", "shifted_positive_rate", "doc_rows", "doc_dim", "query_rows", "query_dim"))
    write_json(summary, job_dir(spark, "dataset_summary", data_dir) + "/dataset_summary.json")
    return summary


def table_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and order-independent SHA-256 digest of the baseline cohort table."""
    n, digest = fingerprint.table_digest(load(spark, data_dir, "patients"))
    return spark.createDataFrame([(n, digest)], "n_rows bigint, sha256 string")


def production_batch_scoring(spark: SparkSession, data_dir: str, batches: int = 16) -> DataFrame:
    """Score the current production intake with the stored balanced model, one prediction per patient.

    The parameter table is reloaded from storage. Patients are split into batches by a hash of
    patient_id; each batch is written (overwriting its own folder) and then marked committed, so a
    re-run skips committed batches and redoes an interrupted one: no patient is lost or repeated.
    Batches and markers belong to one run, named by the input files, the model and the number of
    batches; when any of these changes, everything is scored anew.
    """
    training_jobs.readmission_model_parameters(spark, data_dir)  # fits and stores the parameter table
    params = spark.read.parquet(job_dir(spark, "balanced_model", data_dir) + "/parameters")
    rows = production(spark, data_dir, FEATURES)
    run = f"{fs.content_tag(spark, data_dir)}-{params.agg(classifier.model_digest(params)).first()[0][:16]}-{batches}"
    out = f"{job_dir(spark, 'production_batch_scoring', data_dir)}/{run}"
    for b in range(batches):
        marker = f"{out}/_committed/batch={b:05d}"
        if fs.exists(spark, marker):
            continue
        part = rows.where(F.pmod(F.xxhash64("patient_id"), F.lit(batches)) == b)
        scored = classifier.score(part, params, FEATURES).select(
            "patient_id", "y_score", classifier.threshold("y_score").alias("y_pred"))
        scored.write.mode("overwrite").parquet(f"{out}/predictions/batch={b:05d}")
        fs.write_text(spark, marker, str(batches))
    return spark.read.parquet(f"{out}/predictions").select("patient_id", "y_score", "y_pred")


def patient_risk_reasons(spark: SparkSession, data_dir: str, reasons: int = 3) -> DataFrame:
    """Every current production patient's score and the features that raise it most, the strongest first.

    Features that lower the score are no reasons; equal contributions go by name.
    """
    params = materialize_small(training_jobs.readmission_model_parameters(spark, data_dir))
    explained = classifier.explain(production(spark, data_dir, FEATURES), params, FEATURES)
    raising = F.filter("contributions", lambda c: c["contribution"] > 0)
    strongest = F.array_sort(F.transform(raising, lambda c: F.struct((-c["contribution"]).alias("rank"), c["feature"].alias("feature"))))
    return explained.select("patient_id", "y_score", F.slice(F.transform(strongest, lambda c: c["feature"]), 1, reasons).alias("reasons"))


def input_table_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and additive digest of every input table, to compare runs and copies of any size."""
    found = [(t, *table_digest.additive_digest(load(spark, data_dir, t))) for t in TABLES]
    return spark.createDataFrame(found, "table_name string, n_rows long, digest string")


def infer_csv_tables(spark: SparkSession, folder: str, names: list[str], out: str) -> DataFrame:
    """Find the column types of CSV tables ``<folder>/<name>.csv`` from all their rows and store the tables under them.

    Returns (table_name, column_name, data_type, n_missing); the tables go to ``<out>/<name>.parquet``.
    """
    use_utc(spark)
    report = []
    for name in names:
        fields = inference.read_fields(spark, f"{folder}/{name}.csv")
        columns = inference.infer_types(fields).collect()  # a row for each column
        report += [(name, *c) for c in columns]
        inference.typed(fields, {c.column_name: c.data_type for c in columns}).write.mode("overwrite").parquet(f"{out}/{name}.parquet")
    return spark.createDataFrame(report, "table_name string, column_name string, data_type string, n_missing long")
