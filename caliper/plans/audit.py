"""The end-to-end audit: training, fairness, drift, retrieval and latency, in that order.

Every task writes its report(s) and then a completion marker; a re-run (for example after the
driver was stopped) skips the tasks whose marker exists and resumes with the first unfinished one.
Markers belong to the input files as they are: when those change, all tasks run again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.plans import drift_reports, latency_reports, retrieval_jobs, training_jobs
from caliper.session import job_dir
from caliper.sources import fs

TASKS = [
    ("training", "balanced_model", training_jobs.readmission_test_predictions),
    ("fairness", "balanced_model", training_jobs.smoker_fairness_report),
    ("drift", "cohort_drift_report", drift_reports.cohort_drift_report),
    ("retrieval", "rag_retrieval", retrieval_jobs.rag_retrieval_metrics),
    ("latency", "retrieval_latency_report", latency_reports.retrieval_latency_report),
]


def audit_all_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five audit tasks, resuming after a stop; returns (task, output, status) per task."""
    markers = f"{job_dir(spark, 'audit_all_tasks', data_dir)}/{fs.content_tag(spark, data_dir)}"
    status = []
    for task, output_job, run in TASKS:
        marker = f"{markers}/_done/{task}"
        output = job_dir(spark, output_job, data_dir)
        if fs.exists(spark, marker):
            status.append((task, output, "already done"))
            continue
        run(spark, data_dir)  # each task writes its reports itself; nothing is gathered here
        fs.write_text(spark, marker, "done")
        status.append((task, output, "done"))
    return spark.createDataFrame(status, "task string, output string, status string")


def _figures(report: DataFrame, name: str, figures: dict[str, Column], of: str | None = None) -> DataFrame:
    """Rows (report, metric, value) of a report's columns; ``of`` names a column that tells its rows apart."""
    metric = lambda m: F.lit(m) if of is None else F.concat(of, F.lit("." + m))
    rows = [F.struct(F.lit(name).alias("report"), metric(m).alias("metric"), c.cast("double").alias("value")) for m, c in figures.items()]
    return report.select(F.explode(F.array(*rows)).alias("f")).select("f.*")


def audit_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure that the five audit tasks report, as rows (report, metric, value).

    The tasks read the tables in the format they were received in (see ``sources.tables``) and write
    their reports as JSON.
    """
    named = lambda *columns: {c: F.col(c) for c in columns}
    metrics, fair = training_jobs.training_reports(spark, data_dir)
    cells = {c: F.col("confusion_matrix")[i][j] for c, i, j in (("tn", 0, 0), ("fp", 0, 1), ("fn", 1, 0), ("tp", 1, 1))}
    shift = drift_reports.cohort_drift_report(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        _figures(metrics, "metrics", named("roc_auc", "f1", "brier", "n_train", "n_test") | cells),
        _figures(fair, "fairness", named(*fair.columns)),
        _figures(shift, "drift", named(*shift.columns)),
        _figures(retrieval_jobs.rag_retrieval_metrics(spark, data_dir), "rag_results", named("recall_at_3", "exact_match")),
        _figures(latency_reports.retrieval_latency_report(spark, data_dir), "latency", named("avg_ms_per_query", "p95_ms_per_query"), of="op"),
    ])
