"""Statistical expressions: clipping, Bernoulli KL divergence, PSI terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KL_EPS = 1e-9
"""Rates are clipped to [KL_EPS, 1 - KL_EPS] before the Bernoulli KL divergence."""

PSI_EPS = 1e-6
"""Bin shares are clipped to [PSI_EPS, 1] before the PSI sum."""


def clip(col: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(col, F.lit(lo)), F.lit(hi))


def kl_bernoulli(shifted_rate: Column, base_rate: Column, eps: float = KL_EPS) -> Column:
    """KL(shifted || baseline) of two Bernoulli rates in nats; NULL when either rate is NULL."""
    s = clip(shifted_rate, eps, 1 - eps)
    b = clip(base_rate, eps, 1 - eps)
    value = s * F.log(s / b) + (1 - s) * F.log((1 - s) / (1 - b))
    return F.when(shifted_rate.isNotNull() & base_rate.isNotNull(), value)


def psi_term(p_share: Column, q_share: Column, eps: float = PSI_EPS) -> Column:
    """One bin's PSI contribution (q - p) * ln(q / p) with both shares clipped to [eps, 1]."""
    p = clip(p_share, eps, 1.0)
    q = clip(q_share, eps, 1.0)
    return (q - p) * F.log(q / p)
