"""Streaming jobs over the production intake feed, the prediction log and the timing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.functions.clean import model_version, nan_to_null
from caliper.functions.stats import kl_bernoulli
from caliper.operators import classifier, drift
from caliper.operators.cohort import intake_current
from caliper.operators.util import attach, materialize_small
from caliper.plans import training_jobs
from caliper.plans.drift_reports import psi_against_first_month
from caliper.plans.inputs import baseline, production
from caliper.plans.latency_reports import latency_summary, usable
from caliper.session import checkpoint, job_dir
from caliper.sources.tables import DRIFT_REPORT_FEATURES, FEATURES, load_stream
from caliper.streaming.common import collected


def _intake(spark: SparkSession, data_dir: str, job: str, columns: list[str]) -> DataFrame:
    """The current intake, each patient's latest delivery, from all deliveries that ``job`` has streamed so far."""
    feed = load_stream(spark, data_dir, "patients_shifted").select("patient_id", "ingested_at", *columns)
    return intake_current(collected(feed, job_dir(spark, job, data_dir)))


def streaming_label_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily production readmission rate (by discharge day) and its KL from the baseline rate,
    from the intake stream, where each patient's latest delivery replaces earlier ones."""
    rows = _intake(spark, data_dir, "streaming_label_rate", ["recorded_at", "readmitted_30d"])
    daily = drift.label_rate(rows.withColumn("day", F.to_date("recorded_at")), keys=["day"])
    base = drift.label_rate(baseline(spark, data_dir, ["readmitted_30d"])).select(F.col("rate").alias("_b"))
    return attach(daily, base, []).select("day", "n", "positives", "rate", kl_bernoulli(F.col("rate"), F.col("_b")).alias("kl_label"))


def streaming_intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily PSI of age, bmi, systolic_bp and hba1c against the baseline's decile edges, from the
    intake stream (latest delivery per patient counts, late rows count in their day)."""
    feats = DRIFT_REPORT_FEATURES
    rows = checkpoint(_intake(spark, data_dir, "streaming_intake_drift", ["recorded_at", *feats]).withColumn("day", F.to_date("recorded_at")))
    psi = drift.psi_long(drift.to_long(baseline(spark, data_dir, feats), [], feats), drift.to_long(rows, ["day"], feats),
                         ["feature"], ["day", "feature"])
    # days whose values are all NULL appear too
    scaffold = rows.select("day").distinct().select(F.col("day").alias("_d"), F.explode(F.array(*map(F.lit, feats))).alias("_f"))
    return scaffold.join(psi, F.col("_d").eqNullSafe(F.col("day")) & (F.col("_f") == F.col("feature")), "left").select(
        F.col("_d").alias("day"), F.col("_f").alias("feature"), F.coalesce("n_production", F.lit(0)).cast("long").alias("n"), "psi")


def streaming_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current prediction of every patient in the intake stream, by the stored balanced model.

    Scores are worked out when the result is read, so that all come from the same, latest model.
    """
    rows = _intake(spark, data_dir, "streaming_scoring", FEATURES)
    training_jobs.readmission_model_parameters(spark, data_dir)
    # a row for each feature; held, for the next fit replaces the stored table
    params = materialize_small(spark.read.parquet(job_dir(spark, "balanced_model", data_dir) + "/parameters"))
    return classifier.score(rows, params, FEATURES).select(
        "patient_id", "ingested_at", "y_score", classifier.threshold("y_score").alias("y_pred"))


def streaming_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily confusion counts and Brier score per model version from the prediction log stream,
    each prediction_id counted once, joined to known outcomes of the current intake table.

    Outcomes often arrive weeks after the score, so they are joined when the result is read.
    """
    stream = load_stream(spark, data_dir, "predictions").dropDuplicates(["prediction_id"])
    scores = collected(stream.select("patient_id", model_version("model_version").alias("model_version"),
                                     F.to_date("scored_at").alias("day"), nan_to_null("y_score").alias("y_score"))
                       .where(F.col("y_score").isNotNull()), job_dir(spark, "streaming_prediction_metrics", data_dir))
    outcomes = production(spark, data_dir, ["readmitted_30d"]).where(F.col("readmitted_30d").isin(0, 1)) \
        .select("patient_id", F.col("readmitted_30d").alias("label"))
    rows = scores.join(checkpoint(outcomes), "patient_id").withColumn("y_pred", classifier.threshold("y_score"))
    y, p = F.col("label"), F.col("y_pred")
    return rows.groupBy("model_version", "day").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"),
        F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"), F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"),
        F.count(F.when((y == 1) & (p == 1), 1)).alias("tp"), F.avg(F.pow(F.col("y_score") - y, 2)).alias("brier"))


def streaming_latency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly (UTC) latency per operation from the timing-log stream: mean and exact p95 ms per query,
    each sample_id counted once, late rows counted in their hour.

    The stream's state holds sample ids only; percentiles are taken when the result is read.
    """
    stream = usable(load_stream(spark, data_dir, "latency_log").dropDuplicates(["sample_id"]))
    timed = collected(stream.select("op", "started_at", "ms_per_query"), job_dir(spark, "streaming_latency_windows", data_dir))
    hourly = timed.where(F.col("started_at").isNotNull()).withColumn("window_start", F.date_trunc("hour", "started_at"))
    return latency_summary(hourly, ["op", "window_start"])


def streaming_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly PSI of each model version's scores against the version's first month, maintained as
    logged scores stream in (each prediction_id counted once, late rows counted in their month).

    Late scores can change the first month and its decile edges, so scores are binned when the
    result is read, which then equals the batch ``score_drift_by_month``.
    """
    stream = load_stream(spark, data_dir, "predictions").dropDuplicates(["prediction_id"])
    scores = stream.select(model_version("model_version").alias("model_version"), F.trunc("scored_at", "month").alias("month"),
                           nan_to_null("y_score").alias("value")).where(F.col("value").isNotNull())
    return psi_against_first_month(collected(scores, job_dir(spark, "streaming_score_drift", data_dir)))
