"""Array expressions for embeddings: dot product, norm, unit scaling, validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product in double precision; NULL if the lengths differ or an input is NULL."""
    a, b = _c(a), _c(b)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    total = F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)
    return F.when(F.size(a) == F.size(b), total)


def l2_norm(v: Column | str) -> Column:
    """Euclidean norm computed in double."""
    v = _c(v)
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def unit(v: Column | str, norm: Column | str | None = None) -> Column:
    """Each element divided by the vector's norm (double); a zero vector stays zero.

    Pass ``norm`` as an already computed column (see ``with_unit``): an expression referenced
    inside the element lambda would be evaluated again for every element.
    """
    v = _c(v)
    norm = l2_norm(v) if norm is None else _c(norm)
    return F.when(norm == 0, F.transform(v, lambda x: x.cast("double"))).otherwise(
        F.transform(v, lambda x: x.cast("double") / norm))


def with_unit(df, col: str = "embedding", out: str = "embedding", norm_col: str = "_norm"):
    """``df`` with ``out`` = the unit vector of ``col`` and ``norm_col`` = its norm (computed once)."""
    return df.withColumn(norm_col, l2_norm(col)).withColumn(out, unit(col, norm_col))


def all_zero(v: Column | str) -> Column:
    return F.forall(_c(v), lambda x: x == 0)


def any_nonfinite(v: Column | str) -> Column:
    return F.exists(_c(v), lambda x: F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
