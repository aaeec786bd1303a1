"""Train-only imputation and standardisation, and class-balanced weights.

Parameters are learned on train rows only and applied to any rows, so test rows never influence
the model. All per-feature statistics come from one or two aggregations over the train rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.functions.clean import nan_to_null
from caliper.operators.drift import to_long
from caliper.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles
from caliper.operators.util import attach, materialize_small


def feature_names_df(spark: SparkSession, features: list[str]) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))


def medians(train: DataFrame, features: list[str], approx: bool = False,
            accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per feature: ``median`` of the non-NULL train values (NULL if none) and ``n_missing``."""
    long = to_long(train, [], features)
    if approx:
        med = approx_quantiles(long, ["feature"], "value", [0.5], name="_m", accuracy=accuracy)
    else:
        med = exact_quantiles(long, ["feature"], "value", [0.5], name="_m")
    missing = train.agg(*[F.count(F.when(nan_to_null(f).isNull(), 1)).alias(f) for f in features]) \
        .unpivot([], features, "feature", "n_missing")
    out = feature_names_df(train.sparkSession, features).join(med.select("feature", F.col("_m")[0].alias("median")),
                                                               "feature", "left")
    return out.join(missing, "feature").select("feature", "median", F.col("n_missing").cast("long"))


def _wide(long: DataFrame, value: str, features: list[str]) -> DataFrame:
    """One-row table with one column per feature from a (feature, value) table."""
    return long.groupBy().pivot("feature", features).agg(F.first(value))


def fill_values(med: DataFrame, features: list[str]) -> DataFrame:
    """One-row table: each feature's fill (its median, 0 if it has none)."""
    return _wide(med.select("feature", F.coalesce("median", F.lit(0.0)).alias("fill")), "fill", features)


def filled(rows: DataFrame, fills_wide: DataFrame, features: list[str]) -> DataFrame:
    """Rows with each feature as double, NaN/NULL replaced by the feature's fill."""
    renamed = fills_wide.select(*[F.col(f).alias(f"_fill_{f}") for f in features])
    j = attach(rows, renamed, [])
    return j.select(*[c for c in rows.columns if c not in features],
                    *[F.coalesce(nan_to_null(f), F.col(f"_fill_{f}")).alias(f) for f in features])


def scaling(train_filled: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: mean and population std of the filled train values; scale = std, or 1 if std is 0."""
    agg = train_filled.agg(*[F.avg(f).alias(f"m_{f}") for f in features],
                           *[F.stddev_pop(f).alias(f"s_{f}") for f in features])
    stacked = agg.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"s_{f}").alias("std"))
        for f in features])).alias("r")).select("r.*")
    return stacked.withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))


def fit_preprocessing(train: DataFrame, features: list[str]) -> DataFrame:
    """Parameter rows ``(term, fill, mean, scale)`` learned on train rows only."""
    med = materialize_small(medians(train, features))
    fills = med.select("feature", F.coalesce("median", F.lit(0.0)).alias("fill"))
    sc = scaling(filled(train, fill_values(med, features), features), features)
    # ten rows of model parameters: computed once, reused by fitting, storing and scoring
    return materialize_small(fills.join(sc, "feature").select(F.col("feature").alias("term"), "fill", "mean", "scale"))


def standardize(rows: DataFrame, params: DataFrame, features: list[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<feature> = (value or fill - mean) / scale`` using a (term, fill, mean, scale) table.

    The parameter table has one row per feature; it is pivoted to one row and broadcast.
    """
    p = params.where(F.col("term").isin(features))
    wide = p.groupBy().pivot("term", features).agg(F.first(F.struct("fill", "mean", "scale")))
    j = attach(rows, wide.select(*[F.col(f).alias(f"_p_{f}") for f in features]), [])
    z = [((F.coalesce(nan_to_null(f), F.col(f"_p_{f}.fill")) - F.col(f"_p_{f}.mean")) / F.col(f"_p_{f}.scale"))
         .alias(prefix + f) for f in features]
    return j.select(*rows.columns, *z)


def balanced_weights(train: DataFrame, label_col: str) -> DataFrame:
    """Per class: ``n_class`` train rows and ``weight = n_train / (2 * n_class)``."""
    per_class = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_class"))
    total = per_class.agg(F.sum("n_class").alias("_n"))
    return attach(per_class, total, []).select(
        F.col(label_col).cast("int").alias("label"), "n_class",
        (F.col("_n") / (2 * F.col("n_class"))).alias("weight"))
