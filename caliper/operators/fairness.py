"""Group fairness: positive rate P(pred = 1) and true-positive rate P(pred = 1 | label = 1) per group.

A rate over an empty set is 0.0. Groups listed in ``groups`` always appear (with n = 0 if absent),
so a missing group is visible rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_rates(df: DataFrame, keys: list[str], group_col: str, groups=None, label: str = "label",
                pred: str = "y_pred") -> DataFrame:
    """``keys + [grp, n, positive_rate, tpr]``; only rows whose group is in ``groups`` count (if given)."""
    keys = list(keys)
    agg = df.groupBy(*keys, F.col(group_col).alias("grp")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(pred)).alias("_pp"),
        F.count(F.when(F.col(label) == 1, 1)).alias("_p"),
        F.count(F.when((F.col(label) == 1) & (F.col(pred) == 1), 1)).alias("_tp"))
    if groups is not None:
        # the scaffold comes from the small aggregate itself, so the input is read once
        base = agg.select(*keys).distinct() if keys else df.sparkSession.range(1).select()
        scaffold = base.select(*keys, F.explode(F.array(*[F.lit(g) for g in groups])).alias("grp"))
        agg = scaffold.join(agg.where(F.col("grp").isin(*groups)), keys + ["grp"], "left")
    return agg.select(*keys, "grp", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.try_divide(F.col("_pp").cast("double"), F.col("n")), F.lit(0.0)).alias("positive_rate"),
                      F.coalesce(F.try_divide(F.col("_tp").cast("double"), F.col("_p")), F.lit(0.0)).alias("tpr"))


def two_group_report(rates: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Wide form for groups 0 and 1: counts, both rates per group, and the absolute gaps."""
    keys = list(keys)
    wide = rates.groupBy(*keys).pivot("grp", [0, 1]).agg(
        F.first("n").alias("n"), F.first("positive_rate").alias("pr"), F.first("tpr").alias("tpr"))
    return wide.select(
        *keys,
        F.col("0_n").alias(f"n_{name}_0"), F.col("1_n").alias(f"n_{name}_1"),
        F.col("0_pr").alias(f"positive_rate_{name}_0"), F.col("1_pr").alias(f"positive_rate_{name}_1"),
        F.col("0_tpr").alias(f"tpr_{name}_0"), F.col("1_tpr").alias(f"tpr_{name}_1"),
        F.abs(F.col("1_pr") - F.col("0_pr")).alias("demographic_parity_diff"),
        F.abs(F.col("1_tpr") - F.col("0_tpr")).alias("equal_opportunity_diff"))
