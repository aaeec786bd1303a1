"""Drift jobs: quantile edges, bin histograms, PSI by feature / site / month / model version,
label shift, missing-value rates and the headline cohort drift report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caliper.functions.clean import is_missing
from caliper.functions.stats import kl_bernoulli
from caliper.operators import drift
from caliper.operators.quantiles import exact_median
from caliper.operators.util import attach, materialize_small
from caliper.plans.inputs import baseline, prediction_log, production
from caliper.session import job_dir
from caliper.sources.reports import write_json
from caliper.sources.tables import DRIFT_REPORT_FEATURES, FEATURES, SCHEMAS, load

LABEL = "readmitted_30d"


def _names(spark: SparkSession, column: str, values: list[str]) -> DataFrame:
    """A one-column table of fixed names (features), made without a driver-side dataset."""
    return spark.range(1).select(F.explode(F.array(*[F.lit(v) for v in values])).alias(column))


def _sides(spark, data_dir, features=FEATURES, extra=()):
    cols = list(features) + list(extra)
    base = drift.to_long(baseline(spark, data_dir, cols), list(extra), features)
    prod = drift.to_long(production(spark, data_dir, cols), list(extra), features)
    return base, prod


def quantile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior decile edges of each baseline feature (i = 1..9), rounded to 9 decimals."""
    base = drift.to_long(baseline(spark, data_dir, FEATURES), [], FEATURES)
    edges = drift.quantile_edges(base, ["feature"])
    return edges.select("feature", F.posexplode("edges").alias("i", "edge")).select(
        "feature", (F.col("i") + 1).cast("int").alias("i"), "edge")


def bin_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of baseline and production values in each baseline decile bin, per feature."""
    base, prod = _sides(spark, data_dir)
    edges = drift.quantile_edges(base, ["feature"])
    bc = drift.bin_counts(base, edges, ["feature"])
    pc = drift.bin_counts(prod, edges, ["feature"])
    return drift.histogram_long(bc, ["feature"], "baseline").unionByName(
        drift.histogram_long(pc, ["feature"], "production"))


def psi_all_features(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    """PSI of every model feature, baseline against current production intake; NULLs dropped, never filled."""
    base, prod = _sides(spark, data_dir)
    psi = drift.psi_long(base, prod, ["feature"], approx=approx)
    return _names(spark, "feature", FEATURES).join(psi, "feature", "left").select(
        "feature", "psi",
        F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
        F.coalesce("n_production", F.lit(0)).cast("long").alias("n_production"))


def approx_psi_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every feature with edges from approximate deciles (rank error below 0.1 % of n)."""
    return psi_all_features(spark, data_dir, approx=True)


def psi_severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's PSI with its band: stable (< 0.10), moderate (0.10-0.20), significant (> 0.20)."""
    psi = psi_all_features(spark, data_dir).where(F.col("psi").isNotNull())
    return psi.select("feature", "psi", drift.psi_band(F.col("psi")).alias("band"))


def _rates(spark, data_dir):
    b = drift.label_rate(baseline(spark, data_dir, [LABEL])).select(F.col("rate").alias("baseline_rate"))
    s = drift.label_rate(production(spark, data_dir, [LABEL])).select(F.col("rate").alias("shifted_rate"))
    return attach(b, s, [])


def label_kl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli KL divergence of the production readmission rate from the baseline rate (nats)."""
    r = _rates(spark, data_dir)
    return r.select("baseline_rate", "shifted_rate",
                    kl_bernoulli(F.col("shifted_rate"), F.col("baseline_rate")).alias("kl_label"))


def _fill_with_own_medians(b_rows: DataFrame, p_rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """Fill each side's gaps in ``column`` with that side's own exact median (one job for both sides)."""
    both = b_rows.select(F.lit("baseline").alias("_side"), column).unionByName(
        p_rows.select(F.lit("production").alias("_side"), column))
    med = exact_median(both, ["_side"], column, name="_med")

    def fill(rows, side):
        m = med.where(F.col("_side") == side).agg(F.max("_med").alias("_med"))  # always one row
        return attach(rows, m, []).withColumn(column, F.coalesce(F.col(column), F.col("_med"))).drop("_med")

    return fill(b_rows, "baseline"), fill(p_rows, "production")


def cohort_drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The headline drift report: PSI of age, bmi, systolic_bp and hba1c, label KL and both rates.

    hba1c gaps are filled on each side with that side's own median; other features drop NULLs.
    Writes the report as JSON (overwriting) to ``out_dir`` (default: the job's shared folder).
    """
    feats = DRIFT_REPORT_FEATURES
    b_rows, p_rows = _fill_with_own_medians(baseline(spark, data_dir, feats), production(spark, data_dir, feats), "hba1c")
    psi = drift.psi_long(drift.to_long(b_rows, [], feats), drift.to_long(p_rows, [], feats), ["feature"])
    wide = psi.groupBy().pivot("feature", feats).agg(F.first("psi"))
    report = attach(wide.select(*[F.col(f).alias(f"psi_{f}") for f in feats]), label_kl(spark, data_dir), []).select(
        *[f"psi_{f}" for f in feats], "kl_label",
        F.col("baseline_rate").alias("baseline_positive_rate"),
        F.col("shifted_rate").alias("shifted_positive_rate"))
    report = materialize_small(report)
    write_json(report, (out_dir or job_dir(spark, "cohort_drift_report", data_dir)) + "/drift.json")
    return report


def drift_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each feature per hospital site, with edges from that site's own baseline values."""
    cols = ["site_code"] + FEATURES
    b_rows, p_rows = baseline(spark, data_dir, cols), production(spark, data_dir, cols)
    keys = ["site_code", "feature"]
    psi = drift.psi_long(drift.to_long(b_rows, ["site_code"], FEATURES),
                         drift.to_long(p_rows, ["site_code"], FEATURES), keys)
    sites = b_rows.select("site_code").distinct().join(p_rows.select("site_code").distinct(), "site_code")
    scaffold = sites.select("site_code", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    return scaffold.join(psi, keys, "left").select(
        *keys, "psi", F.coalesce("n_baseline", F.lit(0)).cast("long").alias("n_baseline"),
        F.coalesce("n_production", F.lit(0)).cast("long").alias("n_production"))


def _month(col: str):
    return F.trunc(F.col(col), "month")


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar month of production discharges: PSI of each feature against the whole baseline
    (baseline edges) and the month's label KL against the baseline rate."""
    b_rows = baseline(spark, data_dir, FEATURES + [LABEL])
    p_rows = production(spark, data_dir, ["recorded_at", LABEL] + FEATURES).withColumn("month", _month("recorded_at"))
    base = drift.to_long(b_rows, [], FEATURES)
    prod = drift.to_long(p_rows, ["month"], FEATURES)
    psi = drift.psi_long(base, prod, ["feature"], ["month", "feature"])
    base_rate = drift.label_rate(b_rows).select(F.col("rate").alias("_b"))
    month_rate = drift.label_rate(p_rows, keys=["month"]).select("month", F.col("rate").alias("_s"))
    kl = attach(month_rate, base_rate, []).select("month", kl_bernoulli(F.col("_s"), F.col("_b")).alias("kl_label"))
    months = p_rows.select("month").distinct()
    scaffold = months.select("month", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    return (scaffold.join(psi, ["month", "feature"], "left").join(kl, "month", "left")
            .select("month", "feature", "psi",
                    F.coalesce("n_production", F.lit(0)).cast("long").alias("n_production"), "kl_label"))


def label_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly production readmission rate (by discharge month) and its KL from the baseline rate."""
    p_rows = production(spark, data_dir, ["recorded_at", LABEL]).withColumn("month", _month("recorded_at"))
    base_rate = drift.label_rate(baseline(spark, data_dir, [LABEL])).select(F.col("rate").alias("_b"))
    rates = drift.label_rate(p_rows, keys=["month"])
    return attach(rates, base_rate, []).select(
        "month", "n", "positives", "rate", kl_bernoulli(F.col("rate"), F.col("_b")).alias("kl_label"))


def score_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each model version's monthly score distribution against its first month's scores."""
    scores = (prediction_log(spark, data_dir, ["model_version", "scored_at", "y_score"]).where(F.col("y_score").isNotNull())
              .select("model_version", _month("scored_at").alias("month"), F.col("y_score").alias("value")))
    return psi_against_first_month(scores)


def psi_against_first_month(scores: DataFrame) -> DataFrame:
    """Rows (model_version, month, n, psi) from scores (model_version, month, value)."""
    first = scores.groupBy("model_version").agg(F.min("month").alias("_first"))
    tagged = scores.join(first, "model_version")
    base = tagged.where(F.col("month") == F.col("_first")).select("model_version", "value")
    later = tagged.where(F.col("month") > F.col("_first")).select("model_version", "month", "value")
    psi = drift.psi_long(base, later, ["model_version"], ["model_version", "month"])
    return psi.select("model_version", "month", F.col("n_production").alias("n"), "psi")


def feature_missing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing (NULL or NaN) values per column in each cohort."""
    columns = [c for c in SCHEMAS["patients"].fieldNames() if c != "patient_id"]

    def rates(rows: DataFrame, cohort: str) -> DataFrame:
        agg = rows.agg(F.count(F.lit(1)).alias("n_rows"),
                       *[F.count(F.when(is_missing(c) if c not in ("site_code", "recorded_at")
                                        else F.col(c).isNull(), 1)).alias(c) for c in columns])
        long = agg.unpivot(["n_rows"], columns, "column", "n_missing")
        return long.select(F.lit(cohort).alias("cohort"), "column", "n_rows",
                           F.col("n_missing").cast("long").alias("n_missing"),
                           F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("missing_rate"))

    b = load(spark, data_dir, "patients").distinct()
    p = production(spark, data_dir)
    return rates(b, "baseline").unionByName(rates(p, "production"))


def readmission_rate_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed readmission rate per hospital site in the baseline and production cohorts."""
    cols = ["site_code", LABEL]
    b = drift.label_rate(baseline(spark, data_dir, cols), keys=["site_code"]).withColumn("cohort", F.lit("baseline"))
    p = drift.label_rate(production(spark, data_dir, cols), keys=["site_code"]).withColumn("cohort", F.lit("production"))
    return b.unionByName(p).select("cohort", "site_code", "n", "positives", "rate")


def psi_band_changes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert feed: per feature, the production months whose PSI band (stable < moderate <
    significant) is worse than the band of the feature's previous month with a PSI."""
    monthly = monthly_drift(spark, data_dir).where(F.col("psi").isNotNull())
    rank = F.when(F.col("psi") < 0.10, 0).when(F.col("psi") <= 0.20, 1).otherwise(2)
    w = Window.partitionBy("feature").orderBy("month")
    banded = monthly.select("month", "feature", "psi", drift.psi_band(F.col("psi")).alias("band"), rank.alias("_r"))
    with_prev = banded.withColumn("_pr", F.lag("_r").over(w)).withColumn("previous_band", F.lag("band").over(w))
    return with_prev.where(F.col("_r") > F.col("_pr")).select("month", "feature", "psi", "band", "previous_band")
