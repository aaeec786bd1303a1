"""Population stability index (PSI) on baseline quantile bins, and label drift.

Data flows in long form ``(keys..., value)`` so that any number of features, sites, months or
model versions is handled by the same few aggregations; nothing loops over features on the driver.

- Edges: the ``n_bins - 1`` interior quantiles of the baseline values (linear interpolation),
  rounded to 9 decimals so that engines with different summation order agree on ties.
- Bin of a value: the number of edges ``<= value``; repeated edges simply leave a bin empty.
- Shares: bin count / non-NULL count of that side; clipped to ``[eps, 1]``; not renormalised.
- PSI: ``sum over bins of (q - p) * ln(q / p)``; NULL if either side has no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.functions.clean import nan_to_null
from caliper.functions.stats import PSI_EPS, psi_term
from caliper.operators.quantiles import DEFAULT_ACCURACY, approx_quantiles, exact_quantiles

N_BINS = 10
EDGE_DECIMALS = 9


def to_long(df: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """Unpivot feature columns into ``ids + [feature, value]`` with value as double, NaN as NULL.

    Rows with a NULL value are dropped: every drift measure works on non-NULL values only.
    """
    wide = df.select(*ids, *[nan_to_null(f).alias(f) for f in features])
    long = wide.unpivot(ids, features, "feature", "value")
    return long.where(F.col("value").isNotNull())


def quantile_edges(base_long: DataFrame, keys: list[str], n_bins: int = N_BINS, approx: bool = False,
                   accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Interior quantile edges per group: ``keys + [n, edges]`` with ``edges`` of length n_bins - 1."""
    qs = [i / n_bins for i in range(1, n_bins)]
    if approx:
        q = approx_quantiles(base_long, keys, "value", qs, name="edges", accuracy=accuracy)
    else:
        q = exact_quantiles(base_long, keys, "value", qs, name="edges")
    return q.select(*keys, "n", F.transform("edges", lambda e: F.round(e, EDGE_DECIMALS)).alias("edges"))


def bin_of(value, edges, n_edges: int):
    """Number of edges ``<= value``: a sum of comparisons (stays inside whole-stage codegen)."""
    total = F.lit(0)
    for j in range(n_edges):
        total = total + (value >= edges[j]).cast("int")
    return total


def bin_counts(long_df: DataFrame, edges: DataFrame, edge_keys: list[str], group_keys: list[str] | None = None,
               n_bins: int = N_BINS) -> DataFrame:
    """Per group: ``n`` (non-NULL values) and ``counts`` (``array<bigint>`` of n_bins bin counts).

    ``edge_keys`` select the edges of a value (e.g. feature); ``group_keys`` (a superset, default the
    same) are the output groups (e.g. month and feature). Groups without edges get NULL counts.
    The edges table holds one small row per edge key and goes to every task: shuffled by so few keys,
    each key's values would gather in one task.
    """
    group_keys = list(group_keys or edge_keys)
    joined = long_df.join(F.broadcast(edges.select(*edge_keys, "edges")), edge_keys, "left")
    b = bin_of(F.col("value"), F.col("edges"), n_bins - 1)
    has_edges = F.col("edges").isNotNull()
    binned = joined.select(*group_keys, "value", F.when(has_edges, b).alias("bin"))
    counts = F.array(*[F.count(F.when(F.col("bin") == i, 1)) for i in range(n_bins)])
    return binned.groupBy(*group_keys).agg(
        F.count("value").alias("n"),
        F.when(F.max(F.col("bin").isNotNull().cast("int")) == 1, counts).alias("counts"))


def psi_from_counts(base: DataFrame, prod: DataFrame, edge_keys: list[str], group_keys: list[str] | None = None,
                    eps: float = PSI_EPS) -> DataFrame:
    """PSI per production group: ``group_keys + [psi, n_baseline, n_production]``.

    ``base`` holds baseline counts per edge key; ``prod`` production counts per group key. Every
    group present on either side appears; missing sides count as 0 values and give NULL psi.
    """
    group_keys = list(group_keys or edge_keys)
    b = base.select(*edge_keys, F.col("n").alias("n_baseline"), F.col("counts").alias("_pc"))
    if group_keys == edge_keys:
        j = prod.select(*group_keys, F.col("n").alias("n_production"), F.col("counts").alias("_qc")) \
            .join(b, edge_keys, "full_outer")
    else:
        j = prod.select(*group_keys, F.col("n").alias("n_production"), F.col("counts").alias("_qc")) \
            .join(b, edge_keys, "left")
    nb = F.coalesce(F.col("n_baseline"), F.lit(0)).cast("long")
    nq = F.coalesce(F.col("n_production"), F.lit(0)).cast("long")
    terms = F.zip_with("_pc", "_qc", lambda p, q: psi_term(F.try_divide(p, nb), F.try_divide(q, nq), eps))
    psi = F.aggregate(terms, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    ok = (nb > 0) & (nq > 0) & F.col("_pc").isNotNull() & F.col("_qc").isNotNull()
    return j.select(*group_keys, F.when(ok, psi).alias("psi"), nb.alias("n_baseline"), nq.alias("n_production"))


def psi_long(base_long: DataFrame, prod_long: DataFrame, edge_keys: list[str], group_keys: list[str] | None = None,
             n_bins: int = N_BINS, eps: float = PSI_EPS, approx: bool = False,
             accuracy: int = DEFAULT_ACCURACY, edges: DataFrame | None = None) -> DataFrame:
    """PSI of production values against baseline values, per group (see module doc)."""
    if edges is None:
        edges = quantile_edges(base_long, edge_keys, n_bins, approx=approx, accuracy=accuracy)
    base = bin_counts(base_long, edges, edge_keys, edge_keys, n_bins)
    prod = bin_counts(prod_long, edges, edge_keys, group_keys, n_bins)
    return psi_from_counts(base, prod, edge_keys, group_keys, eps)


def histogram_long(counts: DataFrame, keys: list[str], side: str) -> DataFrame:
    """Long form of bin counts: ``keys + [side, bin, n, share]`` for every bin, empty ones included."""
    return counts.where(F.col("counts").isNotNull()).select(
        *keys, F.lit(side).alias("side"), "n", F.posexplode("counts").alias("bin", "cnt")
    ).select(*keys, "side", F.col("bin").cast("int").alias("bin"), F.col("cnt").alias("n"),
             F.try_divide(F.col("cnt").cast("double"), F.col("n")).alias("share"))


def label_rate(rows: DataFrame, label: str = "readmitted_30d", keys: list[str] | None = None) -> DataFrame:
    """Mean 0/1 label over rows whose label is 0 or 1: ``keys + [n, positives, rate]``."""
    keys = list(keys or [])
    counted = rows.where(F.col(label).isin(0, 1))
    return counted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label)).cast("long").alias("positives"),
    ).withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("n")))


def psi_band(psi_col) -> object:
    """Severity band: stable below 0.10, moderate from 0.10 to 0.20, significant above 0.20."""
    return (F.when(psi_col < 0.10, "stable").when(psi_col <= 0.20, "moderate")
            .when(psi_col > 0.20, "significant"))
