"""Training jobs: split, preprocessing parameters, the balanced and unweighted logistic models,
test predictions, the metrics report and the smoking-status fairness report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.operators import classifier, fairness, metrics, preprocess
from caliper.operators.cohort import feature_projection, labelled
from caliper.operators.split import stratified_split as split_rows
from caliper.operators.util import attach, materialize_small
from caliper.plans.inputs import baseline, production
from caliper.session import checkpoint, job_dir
from caliper.sources.reports import write_csv, write_json
from caliper.sources.tables import FEATURES

LABEL = "readmitted_30d"


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct baseline rows whose label is 0 or 1, NaN as NULL."""
    return labelled(baseline(spark, data_dir, FEATURES + [LABEL]), LABEL)


def split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rows with their ``part`` ('train' or 'test')."""
    return split_rows(model_rows(spark, data_dir), "patient_id", LABEL)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible stratified 80/20 split of the model rows with exact sizes: patient_id, label, part."""
    return split(spark, data_dir).select("patient_id", LABEL, "part")


def feature_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, the ten features as doubles (NaN as NULL) and the integer label, for every distinct row."""
    return feature_projection(baseline(spark, data_dir, FEATURES + [LABEL]))


def _train(spark, data_dir):
    return split(spark, data_dir).where(F.col("part") == "train")


def train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median of each feature over the train split (NULL if none) and its count of missing values."""
    return preprocess.medians(_train(spark, data_dir), FEATURES)


def approx_train_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-split medians from the approximate quantile sketch (rank error at most 0.01 % of n)."""
    return preprocess.medians(_train(spark, data_dir), FEATURES, approx=True)


def train_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and scale (std, or 1 if 0) of each median-filled feature over train rows."""
    train = _train(spark, data_dir)
    fills = preprocess.fill_values(preprocess.medians(train, FEATURES), FEATURES)
    return preprocess.scaling(preprocess.filled(train, fills, FEATURES), FEATURES).select("feature", "mean", "std", "scale")


def scaled_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row, train and test, filled and standardised with train-only parameters."""
    rows = split(spark, data_dir)
    params = preprocess.fit_preprocessing(rows.where(F.col("part") == "train"), FEATURES)
    z = preprocess.standardize(rows, params, FEATURES)
    return z.select("patient_id", "part", F.col(LABEL).cast("int").alias("label"), *[f"z_{f}" for f in FEATURES])


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weights: n_train / (2 * train rows of the class)."""
    return preprocess.balanced_weights(_train(spark, data_dir), LABEL)


def fit(rows: DataFrame, balanced: bool = True) -> DataFrame:
    """Fit the readmission model on the train part of split rows; returns the parameter table."""
    train = rows.where(F.col("part") == "train")
    pre = preprocess.fit_preprocessing(train, FEATURES)
    z = preprocess.standardize(train, pre, FEATURES)
    weight_col = None
    if balanced:
        w = preprocess.balanced_weights(train, LABEL).select(F.col("label").alias(LABEL), F.col("weight").alias("_w"))
        z = z.join(F.broadcast(w), LABEL)
        weight_col = "_w"
    coefs, intercept = classifier.fit_logistic(z, [f"z_{f}" for f in FEATURES], LABEL, weight_col)
    return classifier.parameter_table(pre, FEATURES, coefs, intercept)


def _prepared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split model rows, materialised once in the shared checkpoint folder (reused by every step)."""
    return checkpoint(split(spark, data_dir))


def _store_params(spark: SparkSession, params: DataFrame, path: str) -> DataFrame:
    """Persist a parameter table and return it as reloaded from storage."""
    params.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _model_job(spark: SparkSession, data_dir: str, balanced: bool):
    """Fit on the train split, store the parameters, score the test split.

    Returns (split rows, reloaded parameter table, test predictions, output folder).
    """
    name = "balanced_model" if balanced else "unweighted_model"
    out = job_dir(spark, name, data_dir)
    rows = _prepared_split(spark, data_dir)
    params = _store_params(spark, fit(rows, balanced=balanced), out + "/parameters")
    test = rows.where(F.col("part") == "test")
    scored = classifier.score(test, params, FEATURES)
    preds = scored.select("patient_id", F.col(LABEL).cast("int").alias("y_true"), "y_score",
                          classifier.threshold("y_score").alias("y_pred"))
    return rows, params, preds, out


def _metrics_row(rows: DataFrame, params: DataFrame, preds: DataFrame) -> DataFrame:
    m = metrics.classification_metrics(preds, [], label="y_true")
    sizes = rows.agg(F.count(F.when(F.col("part") == "train", 1)).alias("n_train"),
                     F.count(F.when(F.col("part") == "test", 1)).alias("n_test"))
    digest = params.agg(classifier.model_digest(params).alias("model_sha256"))
    report = attach(attach(m, sizes, []), digest, [])
    cm = F.array(F.array(F.col("tn"), F.col("fp")), F.array(F.col("fn"), F.col("tp")))
    return report.select("roc_auc", "f1", "brier", cm.alias("confusion_matrix"), "n_train", "n_test", "model_sha256")


def readmission_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced L2 logistic model on the train split; the stored parameter table."""
    rows = _prepared_split(spark, data_dir)
    return _store_params(spark, fit(rows, balanced=True), job_dir(spark, "balanced_model", data_dir) + "/parameters")


def logistic_fit_unweighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unweighted L2 logistic model on the train split; the stored parameter table."""
    rows = _prepared_split(spark, data_dir)
    return _store_params(spark, fit(rows, balanced=False), job_dir(spark, "unweighted_model", data_dir) + "/parameters")


def readmission_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main training job: fit the balanced model, score the test split and write every artefact.

    Writes predictions as CSV ordered by patient_id, the parameter table, and the metrics report as
    JSON (overwriting). Returns the test predictions.
    """
    rows, params, preds, out = _model_job(spark, data_dir, balanced=True)
    preds = checkpoint(preds)
    write_csv(preds.orderBy("patient_id"), out + "/predictions.csv")
    write_json(materialize_small(_metrics_row(rows, params, preds)), out + "/metrics.json")
    return preds


def readmission_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split report of the balanced model: ROC-AUC, F1, Brier, confusion matrix, sizes, digest."""
    rows, params, preds, out = _model_job(spark, data_dir, balanced=True)
    report = materialize_small(_metrics_row(rows, params, checkpoint(preds)))
    write_json(report, out + "/metrics.json")
    return report


def unweighted_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report for the unweighted model (every train row has weight 1)."""
    rows, params, preds, out = _model_job(spark, data_dir, balanced=False)
    report = materialize_small(_metrics_row(rows, params, checkpoint(preds)))
    write_json(report, out + "/metrics.json")
    return report


def _fairness_row(rows: DataFrame, preds: DataFrame) -> DataFrame:
    joined = preds.join(rows.select("patient_id", "smoker"), "patient_id")
    rates = fairness.group_rates(joined, [], "smoker", groups=[0, 1], label="y_true")
    return fairness.two_group_report(rates, [], "smoker").select(
        "demographic_parity_diff", "equal_opportunity_diff", "positive_rate_smoker_0", "positive_rate_smoker_1",
        "tpr_smoker_0", "tpr_smoker_1")


def smoker_fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and true-positive rates of the balanced model's test predictions by smoking status."""
    rows, _, preds, out = _model_job(spark, data_dir, balanced=True)
    report = materialize_small(_fairness_row(rows, preds))
    write_json(report, out + "/fairness.json")
    return report


def training_reports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The metrics and the fairness report of one fit of the balanced model.

    Writes both as JSON, the test predictions as CSV ordered by patient_id, and the parameter table.
    """
    rows, params, preds, out = _model_job(spark, data_dir, balanced=True)
    preds = checkpoint(preds)
    write_csv(preds.orderBy("patient_id"), out + "/predictions.csv")
    reports = materialize_small(_metrics_row(rows, params, preds)), materialize_small(_fairness_row(rows, preds))
    for report, name in zip(reports, ("metrics", "fairness")):
        write_json(report, f"{out}/{name}.json")
    return reports


def retrained_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """After drift: would a model trained on everything known by now do better on the latest month than the current one?

    The current model is fitted on the baseline cohort's train split, the retrained one on all labelled
    patients of both cohorts recorded before the month; its parameter table is stored. Both score the
    month's labelled production patients, which influence neither.
    """
    columns = [*FEATURES, LABEL, "recorded_at"]
    produced = checkpoint(labelled(production(spark, data_dir, columns), LABEL).drop("ingested_at"))
    month = F.lit(produced.agg(F.date_trunc("month", F.max("recorded_at"))).first()[0]).cast("timestamp")
    known = labelled(baseline(spark, data_dir, columns), LABEL).unionByName(produced)
    earlier = checkpoint(known.where(month.isNull() | (F.col("recorded_at") < month)).withColumn("part", F.lit("train")))
    split_baseline = _prepared_split(spark, data_dir)
    path = job_dir(spark, "retrained_model", data_dir) + "/parameters"
    models = {"current": (split_baseline, fit(split_baseline)), "retrained": (earlier, _store_params(spark, fit(earlier), path))}
    test, scored, sizes = produced.where(F.col("recorded_at") >= month), None, None
    for name, (rows, params) in models.items():
        one = classifier.score(test, params, FEATURES).select(F.lit(name).alias("model"), F.col(LABEL).alias("label"), "y_score")
        size = rows.where("part = 'train'").agg(F.lit(name).alias("model"), F.count("*").alias("n_train"))
        scored, sizes = (one, size) if scored is None else (scored.unionByName(one), sizes.unionByName(size))
    found = metrics.classification_metrics(scored.withColumn("y_pred", classifier.threshold("y_score")), ["model"])
    return sizes.join(found, "model", "left").select("model", "n_train", F.coalesce("n", F.lit(0)).alias("n_test"), "roc_auc", "f1", "brier")
