"""Session helpers: table locations, work folders and output runs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh folder of its own, so nothing on a cluster ever
    lands on one machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = sc.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a shared folder before running jobs that write"
            )
        root = tempfile.mkdtemp(prefix="blockreach-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths unchanged."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: writes never replace what a job reads."""
    return os.path.join(local_path(work_root(spark)), "blockreach", job, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system, for any storage scheme."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, for tables read more than once.

    Later reads take only the columns they need, and a lost executor costs a
    read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    work_root(spark)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the ``blockreach`` package importable in every Python worker.

    Workers that run the Arrow batch kernels import it; the package is zipped
    once per process on the driver and handed to ``addPyFile``, which
    distributes it with the job.
    """
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_dir = tempfile.mkdtemp(prefix="blockreach-code-")
    zip_path = os.path.join(zip_dir, "blockreach.zip")
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zip_path)
    _SHIPPED.add(key)
