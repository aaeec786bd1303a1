"""Column types of CSV files that come without a schema, from all of their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY = r"(?i)^[+-]?inf(inity)?\z"
MOMENT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every field of CSV files with a header line as text; quoted fields may hold line breaks, commas and quotes."""
    return (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
            .option("mode", "FAILFAST").option("nullValue", "").csv(path))


def is_missing(field: Column) -> Column:
    """Empty fields and 'NaN' hold no value."""
    return field.isNull() | field.isin("", "NaN")


def _fits(field: Column) -> dict[str, Column]:
    """The types that can be found, the first that fits being chosen, and whether a field fits them."""
    return {"bigint": field.rlike(r"^-?[0-9]+\z") & field.try_cast("long").isNotNull(),
            "double": field.rlike(NUMBER) | field.rlike(INFINITY),
            "timestamp": field.rlike(MOMENT) & field.try_cast("timestamp").isNotNull()}


def infer_types(fields: DataFrame) -> DataFrame:
    """Rows (column_name, data_type, n_missing) for the text columns of ``fields``, in one pass over all rows.

    A type fits a column if it fits every field that holds a value; otherwise the column is a string.
    A column without any value is double.
    """

    def column(name: str) -> Column:
        field = F.col(f"`{name}`")
        n_missing = F.count_if(is_missing(field))
        kind = F.when(n_missing == F.count("*"), "double")
        for data_type, fits in _fits(field).items():
            kind = kind.when(F.coalesce(F.bool_and(is_missing(field) | fits), F.lit(False)), data_type)
        return F.struct(F.lit(name).alias("column_name"), kind.otherwise("string").alias("data_type"), n_missing.alias("n_missing"))

    return fields.agg(F.array(*[column(c) for c in fields.columns]).alias("columns")).select(F.explode("columns").alias("c")).select("c.*")


def typed(fields: DataFrame, types: dict[str, str]) -> DataFrame:
    """``fields`` under the types found for them; missing values are NULL."""

    def value(name: str) -> Column:
        field = F.col(f"`{name}`")
        return F.when(~is_missing(field), field).cast(types[name]).alias(name)

    return fields.select(*[value(c) for c in fields.columns])
