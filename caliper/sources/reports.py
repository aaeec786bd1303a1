"""JSON and CSV report sinks.

Reports are small summaries (one row, or one row per group); they are written as JSON with NULL
fields kept, overwriting the previous report at the same path. Per-item outputs (one row per
question, prediction, ...) are written in parallel as JSON Lines or CSV part files.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caliper.operators.util import attach
from caliper.sources import fs

EMPTY = "\u0001"


def write_json(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``df`` as JSON (one object per row), overwriting; NULL fields are written as null.

    ``single_file`` coalesces to one part file; use it only for bounded summaries.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_json_map_lines(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write a key -> value map as JSON Lines, one single-entry object per row.

    The union of the lines is the map; it is written in parallel, never gathered in one place.
    """
    lines = df.select(F.to_json(F.create_map(F.col(key).cast("string"), F.col(value))).alias("value"))
    lines.write.mode("overwrite").text(path)


def write_json_object(rows: DataFrame, key: str, value: str, name: str, figures: dict, path: str) -> None:
    """Write one JSON object: the map ``name`` from ``key`` (unique, as text) to ``value``, then ``figures``.

    Spark writes the map's entries in order of the key; the parts are then joined to one file by
    streaming them through the file system, so the map is never held in memory.
    """
    spark = rows.sparkSession
    first = rows.agg(F.min(key).alias("_first"))
    pair = F.to_json(F.create_map(F.col(key).cast("string"), F.col(value)))
    entry = F.concat(F.when(F.col(key) == F.col("_first"), " ").otherwise(","), F.substring(pair, F.lit(2), F.length(pair) - 2))
    attach(rows, first, []).orderBy(key).select(entry.alias("value")).write.mode("overwrite").text(path + ".parts")
    rest = "".join(f", {json.dumps(k)}: {json.dumps(v)}" for k, v in figures.items())
    fs.join_parts(spark, f"{{{json.dumps(name)}: {{\n", path + ".parts", f"}}{rest}}}\n", path)


def write_csv(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> None:
    """CSV with a header line, NULL as an empty field, NaN as ``NaN``, ISO-8601 timestamps; overwrites."""
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("nanValue", "NaN")
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", timestamp_format)
     .option("escape", '"')
     .csv(path))


def read_csv(spark, path: str, schema, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
             multi_line: bool = False) -> DataFrame:
    """Read CSV written by ``write_csv`` under an explicit schema; any malformed row fails the read.

    ``multi_line`` allows line breaks in quoted fields; each file is then read by one task.
    """
    rows = (spark.read
            .schema(schema)
            .option("header", "true")
            .option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST")
            .option("nullValue", "")
            .option("emptyValue", EMPTY)  # tells quoted empty text from a bare empty field, which is NULL
            .option("nanValue", "NaN")
            .option("timestampFormat", timestamp_format)
            .option("escape", '"')
            .option("enforceSchema", "false")
            .csv(path))
    texts = [f.name for f in schema.fields if f.dataType.typeName() == "string"]
    return rows.withColumns({c: F.when(F.col(c) == EMPTY, "").otherwise(F.col(c)) for c in texts})
