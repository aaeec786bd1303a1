"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def materialize_small(df: DataFrame) -> DataFrame:
    """Compute a bounded result once (a report row, a parameter table) and keep it as local data.

    Only for outputs whose size does not grow with the data: later uses (writing a report and
    returning it) then cost nothing instead of re-running the whole plan.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def attach(df: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``small`` (one row per key) onto ``df`` by ``keys``.

    With no keys, ``small`` is a one-row global aggregate and is broadcast to every row, which is
    how a scalar result (a median, a rate) is attached to a table.
    """
    if keys:
        return df.join(small, keys, how)
    return df.crossJoin(F.broadcast(small))
