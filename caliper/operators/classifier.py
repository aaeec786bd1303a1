"""L2-regularised logistic regression on standardised features, as a parameter table.

The model is stored as rows ``(term, fill, mean, scale, coef)``: one per feature plus
``intercept``. Scoring is then a single column expression, so a batch job, a stream and a
reloaded table all score identically.

Fitting minimises ``sum_i w_i * logloss_i + 0.5 * ||coef||^2 / C`` (free intercept) by Newton's
method: each iteration is one pass over the cached training rows that sums the gradient and the
Hessian (partial sums per task, added by Spark), and only that small system is solved on the
Spark driver. The objective is strictly convex,
so the optimum is unique; a step that raises the objective is halved. Convergence is quadratic,
so a handful of passes reach machine precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.functions.clean import nan_to_null
from caliper.operators.util import attach

PARAM_SCHEMA = "term string, fill double, mean double, scale double, coef double"
THRESHOLD = 0.5


def _pass(data: DataFrame, d: int, beta: np.ndarray):
    """One pass: objective, gradient and Hessian of the weighted log-loss at ``beta``.

    Each task reduces its rows to ``1 + (d + 1) + (d + 1)^2`` sums with a NumPy block product;
    Spark then adds the per-task vectors position by position. Only the final vector (for ten
    features, 133 numbers) reaches the Spark driver.
    """
    b = np.asarray(beta, dtype=float)
    cols = [f"_x{j}" for j in range(d)]

    def partial_sums(batches):
        acc = np.zeros(1 + (d + 1) + (d + 1) ** 2)
        for pdf in batches:
            X = np.column_stack([np.ones(len(pdf))] + [pdf[c].to_numpy(dtype=float) for c in cols])
            y = pdf["_y"].to_numpy(dtype=float)
            w = pdf["_w"].to_numpy(dtype=float)
            eta = X @ b
            p = 1.0 / (1.0 + np.exp(-eta))
            loss = np.maximum(eta, 0.0) + np.log1p(np.exp(-np.abs(eta))) - y * eta
            acc[0] += w @ loss
            acc[1:d + 2] += X.T @ (w * (p - y))
            acc[d + 2:] += ((X * (w * p * (1.0 - p))[:, None]).T @ X).ravel()
        yield pd.DataFrame({"v": [acc.tolist()]})

    parts = data.mapInPandas(partial_sums, "v array<double>")
    vec = np.zeros(1 + (d + 1) + (d + 1) ** 2)
    for r in parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).collect():
        vec[r["i"]] = r["s"]
    return float(vec[0]), vec[1:d + 2], vec[d + 2:].reshape(d + 1, d + 1)


def fit_logistic(train_z: DataFrame, z_cols: list[str], label_col: str, weight_col: str | None = None,
                 C: float = 1.0, max_iter: int = 100, tol: float = 1e-12) -> tuple[list[float], float]:
    """Fit on standardised train rows; returns (coefficients in ``z_cols`` order, intercept)."""
    d = len(z_cols)
    data = train_z.select(*[F.col(c).cast("double").alias(f"_x{j}") for j, c in enumerate(z_cols)],
                          F.col(label_col).cast("double").alias("_y"),
                          (F.col(weight_col).cast("double") if weight_col else F.lit(1.0)).alias("_w"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    penalty = np.eye(d + 1) / C
    penalty[0, 0] = 0.0
    try:
        beta = np.zeros(d + 1)
        obj, g, H = _pass(data, d, beta)
        obj += 0.5 * beta[1:] @ beta[1:] / C
        for _ in range(max_iter):
            step = np.linalg.solve(H + penalty, g + penalty @ beta)
            t = 1.0
            while True:
                cand = beta - t * step
                c_obj, c_g, c_H = _pass(data, d, cand)
                c_obj += 0.5 * cand[1:] @ cand[1:] / C
                if c_obj <= obj + 1e-12 * max(1.0, abs(obj)) or t < 1e-6:
                    break
                t /= 2
            beta, obj, g, H = cand, c_obj, c_g, c_H
            if np.max(np.abs(t * step)) <= tol * max(1.0, np.max(np.abs(beta))):
                break
    finally:
        data.unpersist()
    return [float(v) for v in beta[1:]], float(beta[0])


def parameter_table(preproc: DataFrame, features: list[str], coefs: list[float], intercept: float) -> DataFrame:
    """Join preprocessing rows (term, fill, mean, scale) with the fitted coefficients."""
    spark = preproc.sparkSession
    coef_df = spark.createDataFrame([(f, float(c)) for f, c in zip(features, coefs)] + [("intercept", float(intercept))],
                                    "term string, coef double")
    return coef_df.join(preproc, "term", "left").select("term", "fill", "mean", "scale", "coef")


def _weighed(rows: DataFrame, params: DataFrame, features: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """``rows`` beside the parameters, and what each feature adds to the logit, ``coef * z``.

    The parameter table (one row per term) is pivoted to one row and broadcast to every row.
    """
    terms = features + ["intercept"]
    wide = params.groupBy().pivot("term", terms).agg(F.first(F.struct("fill", "mean", "scale", "coef")))
    j = attach(rows, wide.select(*[F.col(t).alias(f"_p_{t}") for t in terms]), [])
    parts = {}
    for f in features:
        p = f"_p_{f}"
        z = (F.coalesce(nan_to_null(f), F.col(p + ".fill")) - F.col(p + ".mean")) / F.col(p + ".scale")
        parts[f] = F.col(p + ".coef") * z
    return j, parts


def _probability(parts: dict[str, Column]) -> Column:
    logit: Column = F.col("_p_intercept.coef")
    for part in parts.values():
        logit = logit + part
    return 1.0 / (1.0 + F.exp(-logit))


def score(rows: DataFrame, params: DataFrame, features: list[str], score_col: str = "y_score") -> DataFrame:
    """Add the model's probability of class 1: ``1 / (1 + exp(-(intercept + sum coef * z)))``."""
    j, parts = _weighed(rows, params, features)
    return j.select(*rows.columns, _probability(parts).alias(score_col))


def explain(rows: DataFrame, params: DataFrame, features: list[str], score_col: str = "y_score") -> DataFrame:
    """Like ``score``, with ``contributions``: what each feature adds to the score's logit, as (feature, contribution).

    Together with the intercept the contributions add up to the logit.
    """
    j, parts = _weighed(rows, params, features)
    each = [F.struct(F.lit(f).alias("feature"), part.alias("contribution")) for f, part in parts.items()]
    return j.select(*rows.columns, _probability(parts).alias(score_col), F.array(*each).alias("contributions"))


def threshold(score_col: Column | str = "y_score", t: float = THRESHOLD) -> Column:
    """Hard prediction: 1 if score >= t (inclusive), 0 below, NULL for a NULL score."""
    s = F.col(score_col) if isinstance(score_col, str) else score_col
    return F.when(s >= t, 1).when(s < t, 0).cast("int")


def model_digest(params: DataFrame) -> Column:
    """SHA-256 of the parameter table's canonical text (rows sorted by term, values to 12 decimals)."""
    def txt(c):
        return F.when(F.col(c).isNull(), F.lit("\\N")).otherwise(F.format_string("%.12e", F.col(c)))

    line = F.concat_ws("|", F.col("term"), txt("fill"), txt("mean"), txt("scale"), txt("coef"))
    return F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list(line))), 256)
