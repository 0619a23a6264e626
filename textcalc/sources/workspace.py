"""Job folders in the cluster's shared work area.

Jobs that must write intermediate or output files without being told where
use a new folder below ``spark.checkpoint.dir``, the shared folder the cluster
names for checkpoints. A machine-local temporary folder would not be visible to
other executors, so nothing here falls back to one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job files"
        )
    return root.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder path for one run of ``job``."""
    return f"{shared_root(spark)}/textcalc-{job}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def set_aside(spark: SparkSession, path: str) -> None:
    """Rename what lies at ``path``, if anything, to ``_replaced-ID-NAME`` beside it.

    Nothing is deleted, and readers of the folder above skip such names.
    """
    if not path_exists(spark, path):
        return
    jvm = spark.sparkContext._jvm
    old = jvm.org.apache.hadoop.fs.Path(path)
    new = jvm.org.apache.hadoop.fs.Path(old.getParent(), f"_replaced-{uuid.uuid4().hex}-{old.getName()}")
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"cannot rename {path} to {new}")
