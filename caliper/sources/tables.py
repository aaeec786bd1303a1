"""Typed access to the project's tables.

Each table is stored as Parquet under ``<data_dir>/<name>.parquet`` (a file or a folder of part
files), or as it was received: ``<name>.csv`` with a header line, embeddings as a float32 matrix
``<name>.npy`` with the ids of its rows in ``<name>_ids.csv``. Tables are always read under the explicit
schemas below, so a producer that changes a type fails the read instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caliper.sources import fs, npy_shards
from caliper.sources.reports import read_csv

FEATURES = [
    "age", "bmi", "systolic_bp", "diastolic_bp", "hba1c",
    "prior_admissions", "smoker", "sex", "sdoh_index", "notes_length",
]
"""The ten model features, in model order."""

DRIFT_REPORT_FEATURES = ["age", "bmi", "systolic_bp", "hba1c"]
"""Features of the headline drift report."""

KNOWN_VERSIONS = ["v1.0.0", "v1.1.0", "v2.0.0"]
"""Model versions that may appear in the prediction log (after trimming and lower-casing)."""

_PATIENT_FIELDS = [
    ("age", T.IntegerType()), ("bmi", T.DoubleType()), ("systolic_bp", T.IntegerType()),
    ("diastolic_bp", T.IntegerType()), ("hba1c", T.DoubleType()), ("prior_admissions", T.IntegerType()),
    ("smoker", T.IntegerType()), ("sex", T.IntegerType()), ("sdoh_index", T.DoubleType()),
    ("notes_length", T.IntegerType()), ("readmitted_30d", T.IntegerType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "patients": _struct([("patient_id", T.LongType()), ("site_code", T.StringType()),
                         ("recorded_at", T.TimestampType())] + _PATIENT_FIELDS),
    "patients_shifted": _struct([("patient_id", T.LongType()), ("site_code", T.StringType()),
                                 ("recorded_at", T.TimestampType()), ("ingested_at", T.TimestampType())]
                                + _PATIENT_FIELDS),
    "predictions": _struct([("prediction_id", T.LongType()), ("patient_id", T.LongType()),
                            ("model_version", T.StringType()), ("scored_at", T.TimestampType()),
                            ("y_score", T.DoubleType())]),
    "rag_docs": _struct([("doc_id", T.LongType()), ("title", T.StringType()), ("text", T.StringType())]),
    "doc_embeddings": _struct([("doc_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType()))]),
    "rag_qa": _struct([("q_id", T.LongType()), ("question", T.StringType()), ("answer", T.StringType()),
                       ("gt_doc_ids", T.StringType())]),
    "query_embeddings": _struct([("q_id", T.LongType()), ("embedding", T.ArrayType(T.FloatType()))]),
    "latency_log": _struct([("sample_id", T.LongType()), ("run_id", T.LongType()), ("op", T.StringType()),
                            ("host", T.StringType()), ("started_at", T.TimestampType()),
                            ("n_docs", T.IntegerType()), ("dim", T.IntegerType()),
                            ("n_queries", T.IntegerType()), ("batch_ms", T.DoubleType())]),
}

TABLES = list(SCHEMAS)

FREE_TEXT = ["rag_docs", "rag_qa"]
"""Tables whose fields may hold line breaks, so that their CSV files can't be cut at any line."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """Days, months and timestamp texts are UTC calendar units: pin the session time zone to UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (and pin the session to UTC, see ``use_utc``).

    A Parquet table is preferred to received files of the same name.
    """
    use_utc(spark)
    received = f"{data_dir.rstrip('/')}/{name}"
    if not fs.exists(spark, table_path(data_dir, name)):
        if fs.exists(spark, received + ".csv"):
            return read_csv(spark, received + ".csv", SCHEMAS[name], multi_line=name in FREE_TEXT)
        if fs.exists(spark, received + ".npy"):
            return npy_shards.read_matrix(spark, received + ".npy", received + "_ids.csv", SCHEMAS[name].fieldNames()[0])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream: new Parquet files that land in it become micro-batches.

    A table stored as a single file is streamed from its folder with a file-name filter, since the
    file source watches folders.
    """
    use_utc(spark)
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
