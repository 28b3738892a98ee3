"""Versioned tables for streaming upserts.

Without a transactional table format on the classpath, a table that streams
upsert into is a folder of versions: every micro-batch writes the complete
new state to a fresh folder ``<root>/v=<batch id>-<token>`` and then a
``_COMMITTED`` marker.  A reader takes the highest committed batch.  A batch
replayed after a failure writes another folder with the same content, so a
restart never applies a change twice, nothing is ever deleted, and a
half-written version is never read.  Paths go through the Hadoop file system API, so the root may live on
any shared store the cluster uses.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_COMMITTED"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(status.getPath().suffix("/" + _MARKER)):
            out.append((int(name[2:].split("-")[0]), status.getPath().toString()))
    return sorted(out)


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(versions[-1][1])


def latest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest committed version older than ``batch_id`` (for replays)."""
    versions = [v for v in committed_versions(spark, root) if v[0] < batch_id]
    if not versions:
        return None
    return spark.read.parquet(versions[-1][1])


def commit(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> None:
    path = os.path.join(root, f"v={batch_id}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    fs, p = _fs(spark, os.path.join(path, _MARKER))
    fs.create(p, False).close()
