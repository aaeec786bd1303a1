"""Production monitoring of the prediction log: thresholding, quality per version / day / site,
head-to-head comparison, fairness by attribute, site and month, log validation, latest-score
upserts and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caliper.functions.clean import model_version
from caliper.operators import fairness, isotonic, metrics
from caliper.operators.classifier import threshold
from caliper.operators.cohort import latest_per_key
from caliper.operators.util import attach
from caliper.plans.inputs import prediction_log, production, scored_outcomes
from caliper.session import checkpoint, job_dir
from caliper.sources import snapshot
from caliper.sources.reports import read_csv, write_csv
from caliper.sources.tables import KNOWN_VERSIONS, SCHEMAS, load


def apply_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard predictions for logged scores at the inclusive 0.5 threshold (NULL score, NULL prediction)."""
    log = prediction_log(spark, data_dir, ["y_score"])
    return log.select("prediction_id", "y_score", threshold("y_score").alias("y_pred"))


def _scored(spark, data_dir, attrs=None, with_time=False):
    return scored_outcomes(spark, data_dir, attrs, with_time).withColumn("y_pred", threshold("y_score"))


def model_version_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model version over all logged scores with a known outcome: counts, ROC-AUC, F1, Brier."""
    return metrics.classification_metrics(_scored(spark, data_dir), ["model_version"])


def approx_auc_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC-AUC per version from a 65,536-bin score histogram instead of a full sort."""
    rows = _scored(spark, data_dir)
    counts = rows.groupBy("model_version").agg(F.count(F.lit(1)).alias("n"),
                                               F.count(F.when(F.col("label") == 1, 1)).alias("positives"))
    return counts.join(metrics.roc_auc_histogram(rows, ["model_version"]), "model_version")


def daily_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and UTC day of scoring: n, ROC-AUC, Brier score and positive prediction rate."""
    rows = _scored(spark, data_dir, with_time=True).withColumn("day", F.to_date("scored_at"))
    keys = ["model_version", "day"]
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), metrics.brier_agg(),
                                  F.avg(F.col("y_pred").cast("double")).alias("positive_rate"))
    return agg.join(metrics.roc_auc(rows, keys), keys).select(*keys, "n", "roc_auc", "brier", "positive_rate")


def site_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hospital site and model version: n, positives, ROC-AUC and Brier score."""
    m = metrics.classification_metrics(_scored(spark, data_dir, ["site_code"]), ["site_code", "model_version"])
    return m.select("site_code", "model_version", "n", "positives", "roc_auc", "brier")


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions head to head on the patients every version scored, each with its latest score per patient."""
    rows = _scored(spark, data_dir, with_time=True)
    latest = latest_per_key(rows.withColumn("_pv", F.struct("patient_id", "model_version")), "_pv",
                            ["scored_at", "prediction_id"]).drop("_pv")
    n_versions = rows.select("model_version").distinct().agg(F.count(F.lit(1)).alias("_nv"))
    per_patient = latest.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_k"))
    common = attach(per_patient, n_versions, []).where(F.col("_k") == F.col("_nv")).select("patient_id")
    kept = latest.join(common, "patient_id")
    m = metrics.classification_metrics(kept, ["model_version"])
    return m.select("model_version", F.col("n").alias("n_patients"), "roc_auc", "brier", "f1")


def fairness_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: rates by smoking status (groups 0 and 1) and the parity and opportunity gaps."""
    rows = _scored(spark, data_dir, ["smoker"])
    rates = fairness.group_rates(rows, ["model_version"], "smoker", groups=[0, 1])
    return fairness.two_group_report(rates, ["model_version"], "smoker")


def fairness_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version, attribute (sex, smoker) and group 0/1: n, both rates and the attribute's gaps."""
    rows = _scored(spark, data_dir, ["sex", "smoker"])
    long = rows.select("model_version", "label", "y_pred",
                       F.explode(F.array(F.struct(F.lit("sex").alias("attribute"), F.col("sex").alias("value")),
                                         F.struct(F.lit("smoker").alias("attribute"), F.col("smoker").alias("value")))
                                 ).alias("a")).select("model_version", "a.attribute", F.col("a.value").alias("value"),
                                                      "label", "y_pred")
    keys = ["model_version", "attribute"]
    rates = fairness.group_rates(long, keys, "value", groups=[0, 1])
    w = Window.partitionBy(*keys)
    return rates.select(*keys, F.col("grp").cast("int").alias("grp"), "n", "positive_rate", "tpr",
                        (F.max("positive_rate").over(w) - F.min("positive_rate").over(w)).alias("dp_gap"),
                        (F.max("tpr").over(w) - F.min("tpr").over(w)).alias("eo_gap"))


def site_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version and site: n and both rates; the spread (max - min) of each rate across the version's sites."""
    rows = _scored(spark, data_dir, ["site_code"])
    rates = fairness.group_rates(rows, ["model_version"], "site_code")
    w = Window.partitionBy("model_version")
    return rates.select("model_version", F.col("grp").alias("site_code"), "n", "positive_rate", "tpr",
                        (F.max("positive_rate").over(w) - F.min("positive_rate").over(w)).alias("dp_gap"),
                        (F.max("tpr").over(w) - F.min("tpr").over(w)).alias("eo_gap"))


def monthly_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoking-status fairness per version and calendar month of scoring."""
    rows = _scored(spark, data_dir, ["smoker"], with_time=True).withColumn("month", F.trunc("scored_at", "month"))
    rates = fairness.group_rates(rows, ["model_version", "month"], "smoker", groups=[0, 1])
    return fairness.two_group_report(rates, ["model_version", "month"], "smoker")


def score_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag logged scores that are missing, outside [0, 1], of an unknown version or an unknown patient.

    Writes the flagged rows to the job's quarantine table and returns them.
    """
    log = load(spark, data_dir, "predictions").distinct()
    patients = load(spark, data_dir, "patients_shifted").select("patient_id").distinct().withColumn("_known", F.lit(True))
    j = log.join(checkpoint(patients), "patient_id", "left")  # stored, so that a patient with many scores is split
    s = F.col("y_score")
    codes = F.array(
        F.when(F.col("_known").isNull(), F.lit("patient")),
        F.when(s.isNull() | F.isnan(s), F.lit("score_null")),
        F.when(~F.isnan(s) & ((s < 0) | (s > 1)), F.lit("score_range")),
        F.when(~model_version("model_version").isin(*KNOWN_VERSIONS), F.lit("version")))
    flagged = j.select("prediction_id", F.array_sort(F.array_compact(codes)).alias("problems")) \
        .where(F.size("problems") > 0)
    path = job_dir(spark, "score_log_quarantine", data_dir) + "/quarantine"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_prediction_upsert(spark: SparkSession, data_dir: str, batches: int = 1) -> DataFrame:
    """Merge the prediction log into a table of the latest score per (patient, version).

    The log can be merged in ``batches`` slices (by prediction_id hash), as new log files would
    arrive; the merge is order-insensitive and idempotent, so any batching gives the same table.
    """
    log = prediction_log(spark, data_dir).select("patient_id", "model_version", "prediction_id", "scored_at", "y_score")
    table = snapshot.SnapshotTable(spark, job_dir(spark, "latest_prediction_upsert", data_dir) + "/table")
    for b in range(batches):
        part = log if batches == 1 else log.where(F.pmod(F.xxhash64("prediction_id"), F.lit(batches)) == b)
        table.merge_latest(part, ["patient_id", "model_version"], ["scored_at", "prediction_id"])
    return table.read()


def prediction_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the de-duplicated log as CSV with a header, ordered by prediction_id; returns it as read back."""
    log = prediction_log(spark, data_dir).select("prediction_id", "patient_id", "model_version", "scored_at", "y_score")
    path = job_dir(spark, "prediction_log_export", data_dir) + "/predictions.csv"
    write_csv(log.orderBy("prediction_id"), path)
    return read_csv(spark, path, SCHEMAS["predictions"])


def calibration_by_version(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Reliability table per model version: for each of ``bins`` equal-width score bins on [0, 1]
    (scores outside fall in the end bins), the count, mean score and observed readmission rate,
    plus the bin's gap |observed - mean score|. It complements the Brier score: a well-calibrated
    version has small gaps in every populated bin."""
    rows = _scored(spark, data_dir)
    b = F.least(F.greatest(F.floor(F.col("y_score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    agg = rows.groupBy("model_version", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y_score").alias("mean_score"), F.avg(F.col("label").cast("double")).alias("observed_rate"))
    return agg.select("model_version", "bin", "n", "mean_score", "observed_rate",
                      F.abs(F.col("observed_rate") - F.col("mean_score")).alias("gap"))


def expected_calibration_error_by_month(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Per model version and UTC calendar month of scoring: n and the expected calibration error,
    the count-weighted mean of |observed rate - mean score| over ``bins`` equal-width score bins.
    A rising value shows calibration decaying even when ranking quality (AUC) holds."""
    rows = _scored(spark, data_dir, with_time=True).withColumn("month", F.trunc("scored_at", "month"))
    b = F.least(F.greatest(F.floor(F.col("y_score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per_bin = rows.groupBy("model_version", "month", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("y_score").alias("_s"), F.sum(F.col("label").cast("double")).alias("_y"))
    return per_bin.groupBy("model_version", "month").agg(
        F.sum("n").alias("n"), (F.sum(F.abs(F.col("_y") - F.col("_s"))) / F.sum("n")).alias("ece"))


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each version's recalibration table: the observed readmission rate of every run of scores.

    Class-balanced training inflates scores; ``isotonic.recalibrated`` applies the stored table to
    new ones.
    """
    path = job_dir(spark, "score_recalibration", data_dir) + "/runs"
    isotonic.isotonic_runs(scored_outcomes(spark, data_dir, with_time=False), ["model_version"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def site_calibration(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Expected calibration error per hospital site and model version: the count-weighted mean gap between
    score and readmission rate over ``bins`` equal-width bins. Scores outside [0, 1] are left out.

    Scores run too high where ``mean_score`` exceeds ``readmission_rate``.
    """
    rows = scored_outcomes(spark, data_dir, ["site_code"], with_time=False).where(F.col("y_score").between(0, 1))
    keys = ["site_code", "model_version"]
    # the largest edge that does not exceed the score; multiplying by the number of bins could round across an edge
    edges = F.array(*[F.lit(b / bins) for b in range(1, bins)])
    per_bin = rows.groupBy(*keys, F.size(F.filter(edges, lambda edge: edge <= F.col("y_score"))).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("y_score").alias("scores"), F.sum("label").alias("positives"))
    return per_bin.groupBy(*keys).agg(
        F.sum("n").alias("n"), (F.sum("scores") / F.sum("n")).alias("mean_score"),
        (F.sum("positives") / F.sum("n")).alias("readmission_rate"),
        (F.sum(F.abs(F.col("scores") - F.col("positives"))) / F.sum("n")).alias("ece"))


def unscored_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production patients without a usable score of any version, and how many scorings of them failed."""
    logged = prediction_log(spark, data_dir, ["patient_id", "y_score"]).groupBy("patient_id").agg(
        F.count("*").alias("failed_scores"), F.count("y_score").alias("usable"))
    patients = production(spark, data_dir, ["site_code", "recorded_at"])
    return (patients.join(logged, "patient_id", "left").where(F.coalesce("usable", F.lit(0)) == 0)
            .select("patient_id", "site_code", "recorded_at", F.coalesce("failed_scores", F.lit(0)).alias("failed_scores")))
