"""Locations for persisted results and lineage cuts.

Jobs that write tables put them under the cluster's shared checkpoint folder
(spark.checkpoint.dir), which every executor can reach. The folder is read
from the session; the library never invents a machine-local one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set with setCheckpointDir)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def output_dir(spark: SparkSession, job: str, data_dir: str | None = None) -> str:
    """Folder for a job's persisted output, one per job and input folder."""
    tag = ""
    if data_dir is not None:
        tag = "/" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/cohortlens/{job}{tag}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the shared checkpoint folder.

    Unlike a local checkpoint, the result survives the loss of an executor.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
