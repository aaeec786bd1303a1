"""Reproducible, exact stratified train/test split.

Rows are ranked inside their class by the MD5 hex digest of ``"<seed>:<id>"``; the first ``quota``
rows of each class are train. The test size is ``ceil(test_fraction * n)`` and train quotas keep
class proportions (largest remainder). Ranking is independent of row order and partitioning.

Ranking a whole class in one window would put each class in one task. Instead the rows are
counted per 16-bit digest prefix (65,536 buckets per class, a small table), a running count over
the buckets finds the one bucket per class holding the cut-off, and only that bucket's rows
(about n / 65,536) are ranked exactly.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX_HEX = 4


def split_sizes(class_counts: dict[int, int], test_fraction: float = 0.2) -> tuple[int, int, dict[int, int]]:
    """(n_train, n_test, train quota per class) with exact integer arithmetic."""
    n = sum(class_counts.values())
    n_test = ceil(Fraction(str(test_fraction)) * n)
    n_train = n - n_test
    quotas = {c: (n_train * k) // n if n else 0 for c, k in class_counts.items()}
    if n and sum(quotas.values()) == n_train - 1:
        # one seat left: the class with the larger fractional part, the larger label on a tie
        best = max(class_counts, key=lambda c: ((n_train * class_counts[c]) % n, c))
        quotas[best] += 1
    return n_train, n_test, quotas


def stratified_split(rows: DataFrame, id_col: str, label_col: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``rows`` (one per id, label 0/1) plus a ``part`` column, 'train' or 'test'.

    Two small jobs read the per-bucket counts (at most 65,536 rows per class, cached): one for
    the class totals, one for each class's cut-off bucket; only those few numbers reach the Spark
    driver. The returned plan then reads the rows once and ranks only the cut-off buckets.
    """
    spark = rows.sparkSession
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    hashed = rows.withColumn("_h", digest).withColumn(
        "_b", F.conv(F.substring("_h", 1, PREFIX_HEX), 16, 10).cast("int"))

    per_bucket = hashed.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_c")).cache()
    counts = {int(r[0]): int(r[1]) for r in per_bucket.groupBy(label_col).agg(F.sum("_c")).collect()}
    _, _, quotas = split_sizes(counts, test_fraction)
    quota_df = spark.createDataFrame([(c, q) for c, q in quotas.items()], f"{label_col} int, _quota long")

    running = Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_bucket.withColumn("_cum", F.sum("_c").over(running)).join(F.broadcast(quota_df), label_col)
    cut_rows = cum.where((F.col("_cum") - F.col("_c") < F.col("_quota")) & (F.col("_cum") >= F.col("_quota"))) \
        .select(label_col, F.col("_b").alias("_cut"), (F.col("_quota") - (F.col("_cum") - F.col("_c"))).alias("_need")) \
        .collect()
    per_bucket.unpersist()
    cut = spark.createDataFrame([tuple(r) for r in cut_rows], f"{label_col} int, _cut int, _need long")

    tagged = hashed.join(F.broadcast(cut), label_col, "left")
    clear = tagged.where(F.col("_cut").isNull() | (F.col("_b") != F.col("_cut"))).withColumn(
        "part", F.when(F.col("_cut").isNotNull() & (F.col("_b") < F.col("_cut")), "train").otherwise("test"))
    boundary = tagged.where(F.col("_b") == F.col("_cut"))
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy("_h", id_col))
    ranked = boundary.withColumn("part", F.when(rank <= F.col("_need"), "train").otherwise("test"))
    return clear.unionByName(ranked).drop("_h", "_b", "_cut", "_need")
