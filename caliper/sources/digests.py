"""SHA-256 of stored files of any size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_BYTES = 128 << 20
"""Files up to this size are read at once, by Spark; larger ones block by block, through Arrow's file systems."""

BLOCK_BYTES = 8 << 20


def _sha256(path: str) -> str:
    if path.startswith("file:"):
        files, path = pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    else:
        files, path = pafs.FileSystem.from_uri(path)
    found = hashlib.sha256()
    with files.open_input_stream(path) as f:
        while block := f.read(BLOCK_BYTES):
            found.update(block)
    return found.hexdigest()


def file_digests(spark: SparkSession, path: str, pattern: str = "*", whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """Rows (path, file, bytes, sha256) of a file, or of all files below a folder whose names match ``pattern``.

    ``path`` is written as in ``_metadata.file_path``. Empty files are left out, as in every scan.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(path)
    named = [F.col("_metadata.file_path").alias("path"), F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes")]

    @F.pandas_udf("string")
    def in_blocks(paths: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in paths:
            yield some.map(_sha256)

    small = files.where(F.col("length") <= whole_bytes).select(*named, F.sha2("content", 256).alias("sha256"))
    # only names and sizes are read here
    large = files.where(F.col("length") > whole_bytes).select(*named, F.col("path").alias("_open")).withColumn("sha256", in_blocks("_open"))
    return small.unionByName(large.drop("_open"))
