"""Downloading from a map service page by page, so that a stopped scan goes on where it was.

A scan is a numbered list of requests. A stream takes the numbers in order, a
few at a time; each batch asks its requests on the executors and saves every
reply, errors too, in the form that ``sources.service_replies`` reads. Progress
is the stream's checkpoint beside the replies: saved pages are not asked for
again, and a batch that was cut short is asked anew and counts once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.plans.service_jobs import land_replies
from blockreach.session import path_exists
from blockreach.sources import service_requests
from blockreach.streaming import tables


def save_replies(requests: DataFrame, answer: Callable[[DataFrame], DataFrame], root: str,
                 batch: int = 1000, batches: int | None = None) -> bool:
    """Answer ``requests`` in order of their column ``number`` (from 0, without gaps) and save the replies under ``root``.

    Goes on after the last saved batch. Stops after ``batches`` batches if given;
    true when all requests are answered. ``requests`` must be the same each time.
    """
    spark = requests.sparkSession
    last = requests.agg(F.max("number")).first()[0]
    reached = [-1]

    def save(numbers: DataFrame, batch_id: int) -> None:
        low, high = numbers.agg(F.min("value"), F.max("value")).first()
        if low is not None and low <= last:
            tables.commit(spark, os.path.join(root, "replies"), batch_id, answer(requests.where(F.col("number").between(low, high))))
        reached[0] = max(reached[0], -1 if high is None else high)

    done = 0
    while last is not None and reached[0] < last:
        if done == batches:
            return False
        numbers = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", batch).load()
        writer = numbers.writeStream.option("checkpointLocation", os.path.join(root, "progress")).foreachBatch(save)
        writer.trigger(availableNow=True).start().awaitTermination()  # one batch
        done += 1
    return True


def saved_replies(spark: SparkSession, root: str) -> DataFrame:
    """All replies that a scan has saved so far; of a batch that was asked anew, the later ones."""
    folders = dict(tables.committed_versions(spark, os.path.join(root, "replies")))
    if not folders:
        raise FileNotFoundError(f"no replies saved under {root}")
    return spark.read.parquet(*folders.values())


def scan_service(spark: SparkSession, endpoints: dict[str, str], root: str, page: int = 2000,
                 batch: int = 1000, batches: int | None = None, **options: str) -> DataFrame | None:
    """Download layers (name: endpoint) to ``root``; the landed features once all pages are saved, else None.

    Call it again with the same ``root`` to go on. ``options`` are those of
    ``service_requests``.
    """
    plan = os.path.join(root, "requests")
    if not path_exists(spark, os.path.join(plan, "_SUCCESS")):
        service_requests.planned(spark, endpoints, page, options).write.mode("overwrite").parquet(plan)
    if not save_replies(spark.read.parquet(plan), lambda requests: service_requests.asked(requests, options), root, batch, batches):
        return None
    return land_replies(saved_replies(spark, root))
