"""Spark session helpers and the shared output folder.

Jobs that write files (reports, parameter tables, quarantine tables, streaming checkpoints) put
them below one shared folder. On a cluster that folder is the one named by ``spark.checkpoint.dir``
(it must be visible to every executor); ``spark.caliper.outputDir`` overrides it. Only a ``local[...]``
session without either setting gets a fresh private folder, because there the local disk *is* the
shared disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.caliper.outputDir"


def build_session(master: str = "local[*]", app_name: str = "caliper", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    UTC session time zone (days and months are UTC calendar units), adaptive query execution
    with partition coalescing and skew-join splitting, Arrow for pandas exchange, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors can read and write: ``spark.caliper.outputDir``, else ``spark.checkpoint.dir``.

    If neither is set and the master is local, a fresh folder is created and registered as the
    checkpoint folder for this session. On a cluster a missing setting is an error, since a
    machine-local folder would not be visible to other executors.
    """
    for key in (OUTPUT_DIR_KEY, "spark.checkpoint.dir"):
        value = _conf(spark, key)
        if value:
            return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir (or spark.caliper.outputDir) to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="caliper-")
    spark.conf.set(OUTPUT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder + "/_rdd_checkpoints")
    return folder


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: register the shared folder if nothing is registered."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/_rdd_checkpoints")


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for one job over one input folder, so a re-run finds (and resumes) its outputs.

    The layout version is part of the path: streaming checkpoints and commit markers written by a
    build with a different layout are never resumed by mistake.
    """
    from caliper import LAYOUT_VERSION

    tag = hashlib.sha1(os.path.abspath(data_dir).encode("utf-8") if "://" not in data_dir
                       else data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/caliper/{LAYOUT_VERSION}/{job}/{tag}"


def small_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand at most so many rows, and 16 MB, at a time to Python, for texts and vectors are longer than usual rows.

    Holds for the whole session, since a job runs after it is defined.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) <= 0 or int(spark.conf.get(key)) > rows:
        spark.conf.set(key, str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def checkpoint(df, eager: bool = True):
    """Cut lineage through the shared checkpoint folder (reliable, survives executor loss)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
