"""Embedding matrices in float32 ``.npy`` files.

Reading is a Spark data source, ``npy``. Only the files' headers are read to plan it: they give each
row its global 1-based position, by file name and row order, and let a matrix of any size be cut
into row ranges, one for each task. A file that is no two-dimensional float32 matrix of the expected
width fails the read.

Writing: rows are ranked globally by a key without a single-task sort (range partitioning, then
per-partition counts turned into offsets), grouped into shards of at most ``shard_rows`` rows, and
each shard is written by one task. Shard names are zero-padded so name order equals key order.

Files are reached through Arrow's file systems: local and mounted folders, HDFS and object stores.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from caliper.session import checkpoint

RANGE_BYTES = 64 << 20
"""Bytes of a matrix that one task reads."""

AT_ONCE = 4096
"""Rows that are handed to Spark at a time."""


@dataclass
class RowRange(InputPartition):
    """Rows of one matrix: where they start in the file, how many there are, and the position of the first."""

    path: str
    offset: int
    rows: int
    position: int


class NpyFiles(DataSource):
    """``spark.read.format("npy").option("dim", n).load(file or folder)``: rows (id, embedding)."""

    @classmethod
    def name(cls) -> str:
        return "npy"

    def schema(self) -> str:
        return "id long, embedding array<float>"

    def reader(self, schema: T.StructType) -> NpyReader:
        return NpyReader(self.options["path"], int(self.options["dim"]), int(self.options.get("rangeBytes", RANGE_BYTES)))


class NpyReader(DataSourceReader):
    def __init__(self, path: str, dim: int, range_bytes: int):
        self.path, self.dim, self.range_bytes = path, dim, range_bytes

    def _header(self, path: str) -> tuple[int, int]:
        """(rows, where the data starts) of one file."""
        files, _ = pafs.FileSystem.from_uri(self.path)
        with files.open_input_file(path) as f:
            version = np.lib.format.read_magic(f)
            read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
            shape, by_column, kind = read(f)
            if len(shape) != 2 or kind != np.float32 or shape[1] != self.dim or by_column:
                raise ValueError(f"{path}: expected a 2-D float32 matrix with {self.dim} columns, got {kind} {shape}")
            return shape[0], f.tell()

    def partitions(self) -> list[RowRange]:
        files, path = pafs.FileSystem.from_uri(self.path)
        found = files.get_file_info(path)
        if found.type == pafs.FileType.Directory:
            found = files.get_file_info(pafs.FileSelector(path))
        paths = sorted(f.path for f in (found if isinstance(found, list) else [found]) if f.path.endswith(".npy"))
        with ThreadPoolExecutor(32) as pool:
            headers = list(pool.map(self._header, paths))
        before = accumulate((rows for rows, _ in headers), initial=0)
        width, step = 4 * self.dim, max(1, self.range_bytes // (4 * self.dim))
        return [RowRange(path, start + width * row, min(step, rows - row), position + row)
                for path, (rows, start), position in zip(paths, headers, before) for row in range(0, rows, step)] or [RowRange("", 0, 0, 0)]

    def read(self, part: RowRange) -> Iterator[pa.RecordBatch]:
        if not part.rows:
            return
        files, _ = pafs.FileSystem.from_uri(self.path)
        with files.open_input_file(part.path) as f:
            f.seek(part.offset)
            for row in range(0, part.rows, AT_ONCE):
                count = min(AT_ONCE, part.rows - row)
                values = pa.Array.from_buffers(pa.float32(), count * self.dim, [None, f.read_buffer(4 * self.dim * count)])
                vectors = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * self.dim, pa.int32()), values)
                ids = pa.array(np.arange(count) + part.position + row + 1)
                yield pa.RecordBatch.from_arrays([ids, vectors], names=["id", "embedding"])


def global_positions(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Add ``_pos``: the 0-based rank of each row by ``key`` (unique), computed without one big task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key).sortWithinPartitions(key)
    schema = T.StructType(df.schema.fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())])

    def number(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        seen = 0
        for pdf in batches:
            pdf = pdf.assign(_pid=pid, _local=np.arange(seen, seen + len(pdf), dtype=np.int64))
            seen += len(pdf)
            yield pdf

    numbered = checkpoint(ranged.mapInPandas(number, schema))
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return numbered.join(F.broadcast(offsets), "_pid").withColumn("_pos", F.col("_off") + F.col("_local")) \
        .drop("_pid", "_local", "_off")


def write_shards(df: DataFrame, key: str, folder: str, shard_rows: int = 1000, dim: int = 384) -> DataFrame:
    """Write ``embedding`` rows ordered by ``key`` as float32 shards; returns (shard, file, rows)."""
    pos = global_positions(df.select(key, "embedding"), key).withColumn("_shard", (F.col("_pos") / shard_rows).cast("long"))

    def write(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos")
        shard = int(pdf["_shard"].iloc[0])
        mat = np.array([np.asarray(v, dtype=np.float32) for v in pdf["embedding"]], dtype=np.float32).reshape(len(pdf), dim)
        name = f"shard-{shard:010d}.npy"
        files, target = pafs.FileSystem.from_uri(folder)
        files.create_dir(target)
        unfinished = f"{target}/.{name}.{uuid.uuid4().hex}"  # a repeated task never meets another's half-written file
        with files.open_output_stream(unfinished) as f:
            np.lib.format.write_array(f, mat, allow_pickle=False)
        files.move(unfinished, f"{target}/{name}")
        return pd.DataFrame({"shard": [shard], "file": [name], "rows": [len(pdf)]})

    return pos.groupBy("_shard").applyInPandas(write, "shard long, file string, rows long")


def read_shards(spark: SparkSession, folder: str, dim: int = 384) -> DataFrame:
    """``(id, embedding)`` for every row of the ``.npy`` files in ``folder`` (or of one file); ids are 1-based."""
    spark.dataSource.register(NpyFiles)
    return spark.read.format("npy").option("dim", str(dim)).load(folder)


def _line_positions(lines: DataFrame) -> DataFrame:
    """Add ``_row``, the 1-based position of each row of a file scan by file name and place in the file."""
    found = checkpoint(lines.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
                                    F.monotonically_increasing_id().alias("_number")))
    blocks = found.groupBy("_file", "_start").agg(F.count("*").alias("_rows"), F.min("_number").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = found.join(F.broadcast(blocks.withColumn("_before", before)), ["_file", "_start"])  # a row for each piece of a file
    return placed.withColumn("_row", F.col("_number") - F.col("_first") + F.col("_before") + 1)


def read_matrix(spark: SparkSession, matrix: str, ids: str, id_col: str, dim: int = 384) -> DataFrame:
    """``(id_col, embedding)``: the rows of a matrix with their ids from a CSV with a header, in the same order."""
    names = _line_positions(spark.read.schema(f"{id_col} long").option("header", "true").option("mode", "FAILFAST").csv(ids))
    return read_shards(spark, matrix, dim).join(names.select(F.col("_row").alias("id"), id_col), "id").select(id_col, "embedding")
