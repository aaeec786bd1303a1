"""The prepared inputs that several jobs share.

Each takes the columns a job needs. Rows sharing a table's key are identical copies, so the
distinct rows of (key + needed columns) are exactly one row per key: projecting first lets the
scan read only those columns and the de-duplication shuffle only them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.functions.clean import model_version, nan_to_null
from caliper.operators.cohort import baseline_rows, intake_current
from caliper.session import checkpoint
from caliper.sources.tables import SCHEMAS, load


def _cols(name: str, key: list[str], columns) -> list[str]:
    if columns is None:
        return SCHEMAS[name].fieldNames()
    wanted = set(key) | set(columns)
    return [c for c in SCHEMAS[name].fieldNames() if c in wanted]


def baseline(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct rows of the baseline cohort (``patient_id`` + ``columns``, default all), NaN as NULL."""
    return baseline_rows(load(spark, data_dir, "patients").select(*_cols("patients", ["patient_id"], columns)))


def production(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """The current production intake: latest delivery per patient, NaN as NULL.

    Returns ``patient_id``, ``ingested_at`` and ``columns`` (default all columns).
    """
    feed = load(spark, data_dir, "patients_shifted").select(
        *_cols("patients_shifted", ["patient_id", "ingested_at"], columns))
    return intake_current(feed)


def prediction_log(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Distinct rows of the prediction log with the canonical version label and NaN scores as NULL."""
    cols = _cols("predictions", ["prediction_id"], columns)
    p = load(spark, data_dir, "predictions").select(*cols).distinct()
    out = []
    for c in cols:
        if c == "model_version":
            out.append(model_version("model_version").alias("model_version"))
        elif c == "y_score":
            out.append(nan_to_null("y_score").alias("y_score"))
        else:
            out.append(F.col(c))
    return p.select(*out)


def scored_outcomes(spark: SparkSession, data_dir: str, attrs: list[str] | None = None,
                    with_time: bool = True) -> DataFrame:
    """Logged scores with a known outcome: one row per distinct logged score.

    Scores that are NULL or NaN are dropped; the label is ``readmitted_30d`` of the patient's current
    production row and must be 0 or 1. ``attrs`` are further columns taken from that row. The
    prediction log is skewed (one health-check patient can hold a large share of it); the
    outcomes are stored first, because adaptive execution splits an oversized partition of the log
    only if the other side is a plain scan.
    """
    attrs = list(attrs or [])
    cols = ["patient_id", "model_version", "y_score"] + (["scored_at"] if with_time else [])
    scores = prediction_log(spark, data_dir, cols).where(F.col("y_score").isNotNull())
    outcomes = (production(spark, data_dir, ["readmitted_30d"] + attrs)
                .where(F.col("readmitted_30d").isin(0, 1))
                .select("patient_id", F.col("readmitted_30d").alias("label"), *attrs))
    return scores.join(checkpoint(outcomes), "patient_id")
