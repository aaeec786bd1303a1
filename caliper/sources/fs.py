"""Small file-system queries through Hadoop's FileSystem API, so any Spark-supported store works."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


UNFINISHED = ".inprogress"
"""Added to the name of a file that is still being written."""


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    hpath, fs = _path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file atomically (write to a side name, then rename)."""
    hpath, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path + UNFINISHED), True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    _finish(spark, path)


def join_parts(spark: SparkSession, before: str, folder: str, after: str, path: str) -> None:
    """Write one file: a text, the part files of ``folder`` in order of their names, and another text.

    The parts are streamed, one after another; the file takes its name when it is whole.
    """
    hpath, fs = _path(spark, path)
    jvm = spark.sparkContext._jvm
    parts = sorted(str(f.getPath()) for f in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if f.getPath().getName().startswith("part-"))
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path + UNFINISHED), True)
    out.write(bytearray(before.encode("utf-8")))
    for part in parts:
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(part))
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 16, False)
        stream.close()
    out.write(bytearray(after.encode("utf-8")))
    out.close()
    _finish(spark, path)


def _finish(spark: SparkSession, path: str) -> None:
    """Give a file that was written under a side name its own name, replacing what is there."""
    hpath, fs = _path(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    overwrite = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 1)
    overwrite[0] = getattr(hadoop, "Options$Rename").OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(
        fs.makeQualified(hadoop.Path(path + UNFINISHED)), fs.makeQualified(hpath), overwrite)


def content_tag(spark: SparkSession, folder: str) -> str:
    """A short tag that changes whenever a file below ``folder`` is added, removed or rewritten."""
    hpath, fs = _path(spark, folder)
    files, found = fs.listFiles(hpath, True), hashlib.sha256()
    entries = []
    while files.hasNext():
        f = files.next()
        entries.append(f"{f.getPath()}\t{f.getLen()}\t{f.getModificationTime()}\n")
    for entry in sorted(entries):
        found.update(entry.encode("utf-8"))
    return found.hexdigest()[:16]


def read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _path(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)
