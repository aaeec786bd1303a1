"""Intermediate tables in the shared folder, and the splitting of texts into words."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caliper.session import shared_dir

GAP = r"[\x20\x09-\x0D]+"
"""White space between words; everything else, also non-breaking space, belongs to a word."""

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage in a way that survives lost executors, and gives adaptive execution a plain
    scan whose skewed joins it can split. Shuffle files behind the table are freed once it is
    written. The folder is new for each call and goes when the Python process ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-tables/{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    atexit.register(_drop, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def _drop(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``stored`` made in this process, if the session still runs."""
    if spark.sparkContext._jsc is None:
        return
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jvm_path, True)


def row_key(docs: DataFrame) -> Column:
    """128 bits that tell rows of ``docs`` apart by all their columns; only identical rows share them."""
    columns = [F.col(c) for c in docs.columns]
    content = [*columns, *[c.isNull() for c in columns]]  # hashes skip nulls
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("b"), *content).alias("b"))


def words_of(text: Column) -> Column:
    """The words of a text in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, inside one projection."""
    return F.transform(F.array(value), body)[0]
