"""Spark session helpers and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "searchtrail", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session configured for these jobs.

    All epoch arithmetic assumes a UTC session zone. AQE stays on so that joins
    against per-user dimension tables become broadcasts only when their measured
    size is below the broadcast threshold, and skewed partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        # Size shuffle partitions by bytes (advisory 64 MB) rather than by core count.
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Spark keeps the plans of finished queries in the driver's memory.
        "spark.sql.ui.retainedExecutions": "20",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting (tests, a laptop) gets a fresh folder of its own; a cluster
    session without it is refused, since a machine-local folder would be lost
    with its executor.
    """
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current.rstrip("/") + "/rdd")
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="searchtrail-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job.

    The folder is made through Hadoop's file system, so any store that Spark can
    write to will do.
    """
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(target)
    return path


def file_states(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of a file, or of each file in a folder."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    listed = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(target)
    return tuple((s.getPath().toString(), s.getLen(), s.getModificationTime()) for s in listed)


def output_dir(spark: SparkSession, folder: str) -> str:
    """The folder in the shared folder for the results of jobs over the input ``folder``.
    It is the same in every run, so that a rerun finds and replaces its tables."""
    return f"{shared_dir(spark)}/output/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a table of its own in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only tasks of the current step,
    and a join on the result can split skewed partitions.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
