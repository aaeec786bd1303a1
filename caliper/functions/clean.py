"""Cleaning expressions: missing values, version labels, white-space separated id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so NaN can never sort high or pass a threshold as a value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def is_missing(col: Column | str) -> Column:
    """True for NULL or NaN (for non-floating columns only NULL can occur)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c.cast("double"))


def strip_ws(col: Column | str) -> Column:
    """Trim any leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def model_version(col: Column | str = "model_version") -> Column:
    """Canonical model version label: white space trimmed, lower case."""
    return F.lower(strip_ws(col))


def tokens(col: Column | str) -> Column:
    """White-space separated tokens; empty pieces never appear. NULL input gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(r"(?U)(\S+)"), 1)


def integer_tokens(col: Column | str) -> Column:
    """The tokens that are (optionally signed) decimal integers fitting a long, as bigints."""
    toks = tokens(col)
    ints = F.filter(toks, lambda t: t.rlike(r"^[+-]?[0-9]+$") & t.try_cast("long").isNotNull())
    return F.transform(ints, lambda t: t.cast("long"))


def id_set(col: Column | str) -> Column:
    """Distinct integer ids of a white-space separated list, ascending. NULL input gives NULL."""
    return F.array_sort(F.array_distinct(integer_tokens(col)))
