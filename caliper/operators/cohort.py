"""Cohort preparation: de-duplication, the current production intake, validation and projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caliper.functions.clean import nan_to_null
from caliper.sources.tables import FEATURES

DOUBLE_COLUMNS = ["bmi", "hba1c", "sdoh_index"]
"""Floating-point columns of the cohort tables, where NaN can occur."""


def nan_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all double) columns, keeping column order."""
    targets = set(columns if columns is not None else
                  [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")])
    return df.select(*[nan_to_null(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def distinct_by_key(df: DataFrame, key) -> DataFrame:
    """Distinct rows of a table whose rows equal in ``key`` are copies.

    Because such rows are identical, plain ``distinct`` gives one row per key; it runs as a
    partial hash aggregation (repeats collapse on the map side), where ``dropDuplicates`` on the
    key would need a sort-based aggregation of every other column.
    """
    return df.distinct()


def baseline_rows(patients: DataFrame) -> DataFrame:
    """Distinct rows of the baseline cohort with NaN made NULL."""
    return nan_as_null(distinct_by_key(patients, "patient_id"))


def latest_per_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """One row per ``key``: the one with the greatest ``order_cols`` (compared in order).

    Implemented as a ``max`` over a struct led by the ordering columns, which Spark aggregates
    partially on the map side, so a key repeated many times never gathers in one place.
    """
    others = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in others]).alias("_r")
    latest = df.groupBy(key).agg(F.max(packed).alias("_r"))
    return latest.select(*[F.col(key) if c == key else F.col("_r." + c).alias(c) for c in df.columns])


def intake_current(patients_shifted: DataFrame) -> DataFrame:
    """The production intake as a current table: the latest delivery per patient, NaN made NULL.

    Rows equal in patient_id and ingested_at are identical, so the result is independent of row
    order and of how the feed was split into loads.
    """
    return nan_as_null(latest_per_key(patients_shifted, "patient_id", ["ingested_at"]))


def labelled(df: DataFrame, label: str = "readmitted_30d") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))


def feature_projection(rows: DataFrame, label: str = "readmitted_30d") -> DataFrame:
    """id, the ten features as doubles (NaN as NULL) and the integer label; no row is filtered."""
    return rows.select(
        "patient_id",
        *[nan_to_null(f).alias(f) for f in FEATURES],
        F.col(label).cast("int").alias("label"),
    )


# Validation rules for the baseline cohort: (reason code, condition under which the row fails).
def _validation_rules() -> list[tuple[str, Column]]:
    def bad_flag(c: str) -> Column:
        return F.col(c).isNull() | ~F.col(c).isin(0, 1)

    return [
        ("age", F.col("age").isNull() | (F.col("age") < 0) | (F.col("age") > 120)),
        ("bmi", F.col("bmi").isNull() | ~(F.col("bmi") > 0)),
        ("label", bad_flag("readmitted_30d")),
        ("missing", F.col("systolic_bp").isNull() | F.col("diastolic_bp").isNull()
         | F.col("prior_admissions").isNull() | F.col("notes_length").isNull()),
        ("sex", bad_flag("sex")),
        ("smoker", bad_flag("smoker")),
    ]


def with_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed validation codes, distinct and ascending (empty if valid).

    Expects NaN already turned into NULL.
    """
    codes = [F.when(cond, F.lit(code)) for code, cond in _validation_rules()]
    return rows.withColumn("reasons", F.array_sort(F.array_compact(F.array(*codes))))


def split_valid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with every input column, invalid rows as patient_id + reasons)."""
    tagged = with_reasons(rows)
    valid = tagged.where(F.size("reasons") == 0).drop("reasons")
    invalid = tagged.where(F.size("reasons") > 0).select("patient_id", "reasons")
    return valid, invalid
