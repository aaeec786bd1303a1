"""Exact and approximate quantiles per group, with linear interpolation at position q * (n - 1).

``exact_quantiles`` never needs a whole group in one task or in memory, so it works for a
group holding a third of all rows:

1. one partial aggregation gives each group's count ``n`` and, from Spark's approximate
   percentile sketch, a value bracket ``[L, U]`` around every target rank (the sketch's rank error
   is at most ``n / accuracy``; the bracket is widened to three times that);
2. a second pass counts the values below ``L`` and reduces the values inside ``[L, U]`` to
   ``(value, count)`` pairs, so repeated values collapse; a bracket spans about ``6 n / accuracy``
   ranks plus ties, all collapsed;
3. a running count over those few pairs locates the two order statistics around the target
   position exactly, and they are interpolated. The largest value below and the smallest value
   above each bracket are kept too, so a rank one step outside the bracket (possible for tiny
   groups, where the sketch rounds ranks) is still exact.

``method="direct"`` is Spark's exact ``percentile`` aggregate: one partial aggregation whose buffer
holds each *distinct* value of a group with its count. It is the fastest choice whenever the
number of distinct values per group is bounded (ages, blood pressures, values with few decimals),
however many rows there are. ``method="auto"`` (the default) measures the largest per-group
distinct count with a HyperLogLog sketch and uses ``direct`` below ``direct_limit`` distinct
values, the bracket method above it.

``method="sort"`` instead ranks each group with a window. That is one shuffle and the cheapest
choice when every group is known to be small (for example one benchmark run of about a hundred
batches); it should not be used for unbounded groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caliper.operators.util import attach

DEFAULT_ACCURACY = 10000
DIRECT_LIMIT = 100_000
"""Largest per-group distinct count for which ``auto`` keeps Spark's exact percentile buffer."""

SKETCH_STEPS = 2000
"""Even fractions at which ``approx_quantiles`` reads a group's sketch."""


def _prep(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    v = F.col(value).cast("double")
    return df.select(*keys, F.nanvl(v, F.lit(None).cast("double")).alias("_v")).where(F.col("_v").isNotNull())


def _targets(stats: DataFrame, keys: list[str], qs: list[float]) -> DataFrame:
    """(keys, _j, _n, _k0, _k1, _frac) for every group and quantile index."""
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    exploded = stats.select(*keys, "_n", F.posexplode(qarr).alias("_j", "_q"))
    pos = F.col("_q") * (F.col("_n") - 1)
    k0 = F.floor(pos).cast("long")
    return exploded.select(*keys, "_j", "_n", k0.alias("_k0"),
                           F.least(k0 + 1, F.col("_n") - 1).alias("_k1"),
                           (pos - k0).alias("_frac"))


def _interpolate(v0, v1, frac):
    return F.when(v0 == v1, v0).otherwise(v0 + (v1 - v0) * frac)


def _collect(per_j: DataFrame, keys: list[str], name: str) -> DataFrame:
    ordered = F.array_sort(F.collect_list(F.struct(F.col("_j"), F.col("_x"))))
    out = per_j.groupBy(*keys).agg(F.max("_n").alias("n"), ordered.alias("_s"))
    return out.select(*keys, "n", F.transform("_s", lambda s: s["_x"]).alias(name))


def exact_quantiles(df: DataFrame, keys, value: str, qs, name: str = "quantiles",
                    method: str = "auto", accuracy: int = DEFAULT_ACCURACY,
                    direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    NULL and NaN values are ignored. Returns ``keys + [n, name]`` where ``n`` counts the non-NULL
    values and ``name`` is an ``array<double>`` aligned with ``qs``. Groups without values are
    absent.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    qs = [float(q) for q in qs]
    v = _prep(df, keys, value)
    if method == "auto":
        method = "direct" if _max_distinct(v, keys) <= direct_limit else "bracket"
    if method == "direct":
        return v.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.percentile("_v", F.array(*[F.lit(q) for q in qs])).alias(name))
    if method == "sort":
        return _by_sort(v, keys, qs, name)
    if method != "bracket":
        raise ValueError(f"unknown method {method!r}")

    n_q = len(qs)
    margin = 3.0 / accuracy
    probes = [max(0.0, q - margin) for q in qs] + [min(1.0, q + margin) for q in qs]
    stats = v.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                 F.percentile_approx("_v", probes, accuracy).alias("_a"))
    joined = attach(v, stats.select(*keys, "_a"), keys)

    lo_j = [F.col("_a")[j] for j in range(n_q)]
    hi_j = [F.col("_a")[n_q + j] for j in range(n_q)]
    below = joined.groupBy(*keys).agg(
        F.array(*[F.sum((F.col("_v") < lo_j[j]).cast("long")) for j in range(n_q)]).alias("_below"),
        F.array(*[F.max(F.when(F.col("_v") < lo_j[j], F.col("_v"))) for j in range(n_q)]).alias("_bmax"),
        F.array(*[F.min(F.when(F.col("_v") > hi_j[j], F.col("_v"))) for j in range(n_q)]).alias("_amin"))

    in_bracket = F.filter(F.sequence(F.lit(0), F.lit(n_q - 1)),
                          lambda j: (F.col("_v") >= F.element_at("_a", j + 1))
                          & (F.col("_v") <= F.element_at("_a", j + 1 + n_q)))
    cands = (joined.select(*keys, "_v", F.explode(in_bracket).alias("_j"))
             .groupBy(*keys, "_j", "_v").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys, "_j").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cands = cands.withColumn("_cum", F.sum("_c").over(w))

    tgt = (attach(_targets(stats, keys, qs), below, keys)
           .withColumn("_b", F.element_at("_below", F.col("_j") + 1))
           .withColumn("_lo", F.element_at("_bmax", F.col("_j") + 1))
           .withColumn("_hi", F.element_at("_amin", F.col("_j") + 1))
           .drop("_below", "_bmax", "_amin"))
    picked = (cands.join(tgt, keys + ["_j"])
              .groupBy(*keys, "_j")
              .agg(*[F.max(c).alias(c) for c in ("_n", "_frac", "_k0", "_k1", "_b", "_lo", "_hi")],
                   F.max("_cum").alias("_c"),
                   F.min(F.when(F.col("_cum") > F.col("_k0") - F.col("_b"), F.col("_v"))).alias("_in0"),
                   F.min(F.when(F.col("_cum") > F.col("_k1") - F.col("_b"), F.col("_v"))).alias("_in1")))

    def at(k, inside):
        # Rank k is inside the bracket, or one step below or above it.
        b, c = F.col("_b"), F.col("_c")
        return (F.when(F.col(k) < b, F.when(F.col(k) == b - 1, F.col("_lo")))
                .when(F.col(k) < b + c, F.col(inside))
                .when(F.col(k) == b + c, F.col("_hi")))

    per_j = picked.select(*keys, "_j", "_n", _interpolate(at("_k0", "_in0"), at("_k1", "_in1"), F.col("_frac")).alias("_x"))
    return _collect(per_j, keys, name)


def _max_distinct(v: DataFrame, keys: list[str]) -> int:
    """Upper estimate of the largest per-group distinct count (HyperLogLog, ~5 % relative error,
    scaled up by a safety factor of 1.25)."""
    per_group = v.groupBy(*keys).agg(F.approx_count_distinct("_v").alias("_d"))
    top = per_group.agg(F.max("_d")).collect()[0][0]
    return int((top or 0) * 1.25)


def _by_sort(v: DataFrame, keys: list[str], qs: list[float], name: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("_v")
    ranked = v.select(*keys, "_v", (F.row_number().over(w) - 1).alias("_r"),
                      F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("_n"))
    stats = ranked.groupBy(*keys).agg(F.max("_n").alias("_n"))
    tgt = _targets(stats, keys, qs)
    # only the two order statistics around each target position are joined back
    wanted = tgt.select(*keys, "_j", "_n", "_frac", "_k0", "_k1", F.explode(F.array("_k0", "_k1")).alias("_r")).distinct()
    hits = wanted.join(ranked.select(*keys, "_r", "_v"), keys + ["_r"])
    picked = hits.groupBy(*keys, "_j").agg(
        F.max("_n").alias("_n"), F.max("_frac").alias("_frac"),
        F.max(F.when(F.col("_r") == F.col("_k0"), F.col("_v"))).alias("_v0"),
        F.max(F.when(F.col("_r") == F.col("_k1"), F.col("_v"))).alias("_v1"))
    per_j = picked.select(*keys, "_j", "_n", _interpolate(F.col("_v0"), F.col("_v1"), F.col("_frac")).alias("_x"))
    return _collect(per_j, keys, name)


def approx_quantiles(df: DataFrame, keys, value: str, qs, name: str = "quantiles",
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from Spark's sketch, for inputs too large for exact quantiles.

    The sketch is read at evenly spaced fractions; the values for the ranks below and above
    q * (n - 1) are picked from them and interpolated. The rank error stays well inside 0.1 % of n
    for groups of any size, and memory per group is bounded by ``accuracy``. Returns
    ``keys + [n, name]`` like ``exact_quantiles``.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    steps = F.lit(SKETCH_STEPS)
    sketched = _prep(df, keys, value).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)], accuracy).alias("_a"))

    def at(rank):
        # percentile_approx gives the value of 1-based rank ceil(fraction * n)
        return F.get("_a", F.least(F.floor((rank + 1) * steps / F.col("n")), steps).cast("int"))

    def quantile(q):
        position = F.lit(float(q)) * (F.col("n") - 1)
        return _interpolate(at(F.floor(position)), at(F.ceil(position)), position - F.floor(position))

    return sketched.select(*keys, "n", F.array(*[quantile(q) for q in qs]).alias(name))


def exact_median(df: DataFrame, keys, value: str, name: str = "median", **kw) -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per group: keys + n + name."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    out = exact_quantiles(df, keys, value, [0.5], name="_m", **kw)
    return out.select(*keys, "n", F.col("_m")[0].alias(name))
