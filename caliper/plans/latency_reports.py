"""Latency jobs over the retrieval timing log: per-query milliseconds by operation, day and host,
corpus size and benchmark run, exact and approximate percentiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caliper.operators.quantiles import approx_quantiles, exact_quantiles
from caliper.operators.util import attach, materialize_small
from caliper.session import job_dir
from caliper.sources.reports import write_json
from caliper.sources.tables import load


def samples(log: DataFrame) -> DataFrame:
    """Distinct timing rows with a usable timer and batch size, plus ``ms_per_query``."""
    return usable(log.distinct())


def usable(rows: DataFrame) -> DataFrame:
    """Timing rows with a usable timer and batch size, plus ``ms_per_query``."""
    ok = F.col("batch_ms").isNotNull() & ~F.isnan("batch_ms") & (F.col("batch_ms") >= 0) & (F.col("n_queries") > 0)
    return rows.where(ok).withColumn("ms_per_query", F.col("batch_ms") / F.col("n_queries"))


def latency_summary(rows: DataFrame, keys: list[str], quantile: float = 0.95, name: str = "p95_ms_per_query") -> DataFrame:
    """Per group: n_samples, mean and exact interpolated quantile of ms_per_query."""
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_samples"), F.avg("ms_per_query").alias("avg_ms_per_query"))
    q = exact_quantiles(rows, keys, "ms_per_query", [quantile], name="_q").select(*keys, F.col("_q")[0].alias(name))
    return attach(stats, q, keys)


def _samples(spark, data_dir):
    return samples(load(spark, data_dir, "latency_log"))


def retrieval_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and 95th percentile milliseconds per query, per operation; written as JSON."""
    report = materialize_small(latency_summary(_samples(spark, data_dir), ["op"]))
    write_json(report, job_dir(spark, "retrieval_latency_report", data_dir) + "/latency.json")
    return report


def latency_by_day_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily (UTC) latency per operation and host, to spot slow hosts."""
    rows = _samples(spark, data_dir).withColumn("day", F.to_date("started_at"))
    return latency_summary(rows, ["op", "host", "day"])


def latency_by_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-query latency per operation and corpus size, and microseconds per document."""
    s = latency_summary(_samples(spark, data_dir), ["op", "n_docs"])
    return s.withColumn("us_per_doc", F.when(F.col("n_docs") > 0, 1000 * F.col("avg_ms_per_query") / F.col("n_docs")))


def _mode(rows: DataFrame, key: str, col: str) -> DataFrame:
    """Most frequent value of ``col`` per ``key``, the smaller value on a tie."""
    counts = rows.groupBy(key, col).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key).orderBy(F.col("_c").desc(), F.col(col))
    return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(key, col)


def latency_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per benchmark run: its operation and host, batches, mean and p95 ms per query."""
    rows = _samples(spark, data_dir)
    s = latency_summary(rows, ["run_id"]).withColumnRenamed("n_samples", "n_batches")
    first = rows.groupBy("run_id").agg(F.min("started_at").alias("first_started_at"))
    return (s.join(_mode(rows, "run_id", "op"), "run_id").join(_mode(rows, "run_id", "host"), "run_id")
            .join(first, "run_id")
            .select("run_id", "op", "host", "n_batches", "avg_ms_per_query", "p95_ms_per_query", "first_started_at"))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p95 and p99 ms per query per operation from the quantile sketch (rank error <= 0.01 % of n)."""
    rows = _samples(spark, data_dir)
    stats = rows.groupBy("op").agg(F.count(F.lit(1)).alias("n_samples"), F.avg("ms_per_query").alias("avg_ms_per_query"))
    q = approx_quantiles(rows, ["op"], "ms_per_query", [0.5, 0.95, 0.99], name="_q")
    return stats.join(q, "op").select("op", "n_samples", "avg_ms_per_query", F.col("_q")[0].alias("p50_ms_per_query"),
                                      F.col("_q")[1].alias("p95_ms_per_query"), F.col("_q")[2].alias("p99_ms_per_query"))


def latency_host_outliers(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Per operation, host and UTC day: batches, and the number and share of batches slower than
    ``factor`` times the operation's exact median ms per query. Separates hosts that are slow
    throughout from occasional slow batches."""
    rows = _samples(spark, data_dir).withColumn("day", F.to_date("started_at"))
    med = exact_quantiles(rows, ["op"], "ms_per_query", [0.5], name="_m").select("op", F.col("_m")[0].alias("_median"))
    j = rows.join(F.broadcast(med), "op")
    return j.groupBy("op", "host", "day").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.count(F.when(F.col("ms_per_query") > factor * F.col("_median"), 1)).alias("n_slow"),
    ).withColumn("slow_share", F.col("n_slow") / F.col("n_batches"))
