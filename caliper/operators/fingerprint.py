"""Order-independent SHA-256 digest of a table.

Row text: columns in table order joined by ``|``; integers in decimal; doubles with exactly six
decimals (``NaN`` for NaN); timestamps as UTC ``YYYY-MM-DD HH:MM:SS.ffffff``; strings as stored;
NULL as ``\\N``. Each row's text is hashed on the executors (SHA-256, lower-case hex); the digest of
the table is the SHA-256 of all row digests in ascending order, each followed by a newline.

Row digests are computed and range-sorted by Spark; the final hash is inherently sequential (it is
defined over the sorted list), so the sorted digests are streamed to the Spark driver one partition
at a time and folded into one running hash. They travel many to a row in base64, since binary values
grow more on their way to Python, and are written out in hex where they are hashed.
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"


def _text(field: T.StructField) -> Column:
    c = F.col(field.name)
    t = field.dataType
    if isinstance(t, (T.DoubleType, T.FloatType)):
        # format_string renders NULL as "null", so NULL is kept NULL explicitly (then marked below)
        txt = (F.when(c.isNull(), F.lit(None).cast("string")).when(F.isnan(c), F.lit("NaN"))
               .otherwise(F.format_string("%.6f", c.cast("double"))))
    elif isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        txt = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        txt = c.cast("string")
    return F.coalesce(txt, F.lit(NULL_TEXT))


def row_digests(df: DataFrame) -> DataFrame:
    """One ``digest`` per row (repeats kept): SHA-256 hex of the canonical row text."""
    text = F.concat_ws("|", *[_text(f) for f in df.schema.fields])
    return df.select(F.sha2(text, 256).alias("digest"))


def packed_digests(df: DataFrame) -> DataFrame:
    """All row digests in ascending order, as base64 texts that hold many of 32 bytes each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([b64encode(b"".join(batch.column(0).to_pylist())).decode()])], names=["digests"])

    return row_digests(df).select(F.unhex("digest").alias("digest")).orderBy("digest").mapInArrow(pack, "digests string")


def table_digest(df: DataFrame) -> tuple[int, str]:
    """(row count, SHA-256 of the sorted row digests). Session time zone must be UTC."""
    h = hashlib.sha256()
    n = 0
    for row in packed_digests(df).toLocalIterator(prefetchPartitions=True):
        digests = b64decode(row[0])
        h.update(digests.hex("\n", 32).encode("ascii") + b"\n")
        n += len(digests) // 32
    return n, h.hexdigest()
