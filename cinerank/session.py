"""Session-level helpers: the shared work folder and unique output paths."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and intermediate tables.

    The folder comes from the session: the SparkContext checkpoint directory if
    one is set, else the ``spark.checkpoint.dir`` setting.  Jobs never fall back
    to a machine-local folder, because executors on other hosts could not read it.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a path every executor can reach"
        )
    return folder.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one job's outputs."""
    return f"{shared_dir(spark)}/cinerank/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


@contextmanager
def shuffles_deleted(spark: SparkSession):
    """Queries that end inside this block delete their shuffle files at once.  Otherwise
    these stay on the executors' disks until the driver happens to collect its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df, name: str = "stage"):
    """Write ``df`` once as a Parquet table under the shared folder and return
    a frame that reads it back, cutting the lineage.  Used where one result
    feeds several jobs (block sizing and scoring, model fitting and scoring),
    and so a lost executor recomputes from the written table, not from the scan."""
    spark = df.sparkSession
    path = new_path(spark, f"stage-{name}")
    with shuffles_deleted(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
