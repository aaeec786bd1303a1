"""Classification metrics per group: confusion counts, F1, Brier score and ROC-AUC.

ROC-AUC is the probability that a random positive row outscores a random negative row, ties
counting one half: ``sum over scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)``.

``roc_auc`` is exact without a global sort in one task: rows are first reduced to one row per
distinct ``(group, score)`` with positive and negative counts; those rows are range-partitioned by
``(group, score)``, each task takes running negative counts over its own contiguous range, and the
negatives in earlier ranges of the same group are added from a small per-task total table. A group
holding a third of all rows therefore spreads over many tasks.

``roc_auc_histogram`` replaces scores by ``bins`` fixed-width bins on [0, 1] (scores outside fall in
the end bins): a bounded table per group, so one small window per group suffices. Pairs inside
one bin count one half, which bounds the error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caliper.operators.util import attach
from caliper.session import checkpoint


def confusion_aggs(label: str = "label", pred: str = "y_pred") -> list[Column]:
    y, p = F.col(label), F.col(pred)
    return [F.count(F.when((y == 0) & (p == 0), 1)).alias("tn"), F.count(F.when((y == 0) & (p == 1), 1)).alias("fp"),
            F.count(F.when((y == 1) & (p == 0), 1)).alias("fn"), F.count(F.when((y == 1) & (p == 1), 1)).alias("tp")]


def f1(tp: Column | str = "tp", fp: Column | str = "fp", fn: Column | str = "fn") -> Column:
    """F1 of class 1: 2TP / (2TP + FP + FN), 0 when that is 0/0."""
    tp, fp, fn = [F.col(c) if isinstance(c, str) else c for c in (tp, fp, fn)]
    return F.coalesce(F.try_divide((2 * tp).cast("double"), 2 * tp + fp + fn), F.lit(0.0))


def brier_agg(label: str = "label", score: str = "y_score") -> Column:
    return F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier")


def _per_score(df: DataFrame, keys: list[str], score: str, label: str) -> DataFrame:
    return df.groupBy(*keys, F.col(score).alias("_s")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label) == 0, 1)).alias("_neg"))


def _auc_from_running(rows: DataFrame, keys: list[str]) -> DataFrame:
    contrib = F.col("_pos") * (F.col("_nb") + F.col("_neg") / 2.0)
    agg = rows.groupBy(*keys).agg(F.sum(contrib).alias("_u"), F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return agg.select(*keys, F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                    F.col("_u") / (F.col("_P").cast("double") * F.col("_N"))).alias("roc_auc"))


def _auc_from_per_score(per: DataFrame, keys: list[str], partitions: int) -> DataFrame:
    """AUC from ``(keys, _s, _pos, _neg)`` rows, one per distinct score (see module doc)."""
    ranged = per.repartitionByRange(partitions, *keys, "_s").withColumn("_pid", F.spark_partition_id())
    # Partition ids must be the same in both uses below: materialise them once.
    ranged = checkpoint(ranged)
    before = Window.partitionBy("_pid", *keys).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_loc", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    totals = ranged.groupBy("_pid", *keys).agg(F.sum("_neg").alias("_t"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *keys, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    joined = local.join(offsets, ["_pid", *keys])
    return _auc_from_running(joined.withColumn("_nb", F.col("_loc") + F.col("_off")), keys)


def roc_auc(df: DataFrame, keys: list[str], score: str = "y_score", label: str = "label",
            partitions: int | None = None) -> DataFrame:
    """Exact ROC-AUC per group: ``keys + [roc_auc]``; NULL when a class is absent."""
    keys = list(keys)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _auc_from_per_score(_per_score(df, keys, score, label), keys, n_parts)


def roc_auc_histogram(df: DataFrame, keys: list[str], score: str = "y_score", label: str = "label",
                      bins: int = 65536) -> DataFrame:
    """ROC-AUC from a fixed-width score histogram per group (bounded memory, no full sort)."""
    keys = list(keys)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    per = df.withColumn("_bin", b).groupBy(*keys, "_bin").agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label) == 0, 1)).alias("_neg"))
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    run = per.withColumn("_nb", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    return _auc_from_running(run, keys)


def classification_metrics(df: DataFrame, keys: list[str], label: str = "label", score: str = "y_score",
                           pred: str = "y_pred") -> DataFrame:
    """Per group: n, positives, tn, fp, fn, tp, roc_auc, f1 and brier.

    The input is read once: it is reduced to one row per (group, score, prediction) with positive
    and negative counts, and every metric (confusion cells, Brier score, ROC-AUC) is derived from
    that table, which has at most one row per distinct score.
    """
    keys = list(keys)
    spark = df.sparkSession
    per = df.groupBy(*keys, F.col(score).alias("_s"), F.col(pred).alias("_p")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("_pos"), F.count(F.when(F.col(label) == 0, 1)).alias("_neg"))
    per = checkpoint(per)
    pos, neg, p, s = F.col("_pos"), F.col("_neg"), F.col("_p"), F.col("_s")
    counts = per.groupBy(*keys).agg(
        F.sum(pos + neg).alias("n"), F.sum(pos).alias("positives"),
        F.sum(F.when(p == 0, neg).otherwise(0)).alias("tn"), F.sum(F.when(p == 1, neg).otherwise(0)).alias("fp"),
        F.sum(F.when(p == 0, pos).otherwise(0)).alias("fn"), F.sum(F.when(p == 1, pos).otherwise(0)).alias("tp"),
        (F.sum(pos * F.pow(s - 1.0, 2) + neg * F.pow(s, 2)) / F.sum(pos + neg)).alias("brier"))
    by_score = per.groupBy(*keys, "_s").agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    a = _auc_from_per_score(by_score, keys, int(spark.conf.get("spark.sql.shuffle.partitions")))
    joined = attach(counts, a, keys)
    return joined.select(*keys, F.col("n").cast("long"), F.col("positives").cast("long"),
                         *[F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp")], "roc_auc",
                         f1().alias("f1"), "brier")
