"""A Parquet table updated by idempotent merges.

Each merge writes a complete new version folder and then atomically replaces a small pointer file
naming the current version. A stop during a merge leaves the previous version current, so a re-run
neither loses nor duplicates rows. Merges keep one row per key (the greatest by the ordering
columns), which makes them order-insensitive and idempotent: merging a batch twice, or batches in
any order, gives the same table. Old versions are kept for audit; only this class writes below
the table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caliper.operators.cohort import latest_per_key
from caliper.sources import fs

POINTER = "_CURRENT"


class SnapshotTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int | None:
        text = fs.read_text(self.spark, f"{self.path}/{POINTER}")
        return int(text.strip()) if text else None

    def _version_path(self, v: int) -> str:
        return f"{self.path}/v={v:08d}"

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            raise FileNotFoundError(f"no committed version in {self.path}")
        return self.spark.read.parquet(self._version_path(v))

    def _commit(self, df: DataFrame) -> None:
        v = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self._version_path(v))
        fs.write_text(self.spark, f"{self.path}/{POINTER}", str(v))

    def reset(self, df: DataFrame) -> None:
        """Commit ``df`` as the whole table."""
        self._commit(df)

    def merge_latest(self, batch: DataFrame, keys: list[str], order_cols: list[str]) -> None:
        """Upsert ``batch``: per key keep the row greatest in ``order_cols`` among old and new rows."""
        v = self.current_version()
        combined = batch if v is None else self.read().unionByName(batch)
        if len(keys) == 1:
            merged = latest_per_key(combined, keys[0], order_cols)
        else:
            from pyspark.sql import functions as F
            packed = combined.withColumn("_key", F.struct(*keys))
            merged = latest_per_key(packed, "_key", order_cols).drop("_key")
        self._commit(merged.select(*batch.columns))
