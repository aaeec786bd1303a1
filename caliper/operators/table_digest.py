"""A digest of a table that adds up over its parts.

Every row is hashed with SHA-256 over an unambiguous text of its values, and the hashes are added
modulo 2^256. Sums don't depend on order, so nothing is sorted, and Spark adds them up in every task;
the digest of a grown table is the old digest plus that of the new rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LIMBS = 16
"""The hash is added in so many parts of 16 bits; their sums fit into 64 bits up to 2^47 rows."""


def _exact(field: T.StructField) -> Column:
    """A column's value in a form that JSON keeps whole: timestamps to the microsecond."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(value)
    return value.cast("string") if isinstance(field.dataType, T.TimestampNTZType) else value


def additive_digest(df: DataFrame) -> tuple[int, str]:
    """(rows, 64 hexadecimal digits): equal for tables that hold the same rows equally often.

    NULL equals only NULL and NaN only NaN; text counts as stored. An empty table has 64 zeros.
    """
    values = F.struct(*[_exact(f).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    hashed = df.select(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256).alias("h"))
    limb = lambda i: F.conv(F.substring("h", 4 * i + 1, 4), 16, 10).cast("long")
    count, *sums = hashed.agg(F.count("*"), *[F.coalesce(F.sum(limb(i)), F.lit(0)) for i in range(LIMBS)]).first()
    total = sum(s << 16 * (LIMBS - 1 - i) for i, s in enumerate(sums))
    return count, f"{total % (1 << 256):064x}"
