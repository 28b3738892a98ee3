"""Saved replies of a map feature service: the features in them and a record of every download run.

A row holds one reply (reply_id, run_id, layer, count_only, result_offset,
received_at, body and the request's settings). A request may have been answered
more than once; a run counts as failed while the latest reply to any of its
requests is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockreach.functions.geometry import object_keys

_REPLY = "count long, features array<struct<attributes:string,geometry:string>>"


def _failed():
    """A body that is no JSON object, or one with an error member."""
    keys = object_keys(F.col("body"))
    return keys.isNull() | F.array_contains(keys, "error")


def download_runs(replies: DataFrame) -> DataFrame:
    """One row per run, in the form of ``fetch_runs``: the count it was told and the error that stopped it, if any."""
    when = F.struct("received_at", "reply_id")
    settings = ["layer", "service_url", "where_clause", "out_fields", "out_sr"]
    latest = F.max_by(F.struct(*settings, F.when(_failed(), F.col("body")).alias("error_body"), F.from_json("body", _REPLY)["count"].alias("count")), when)
    requests = replies.groupBy("run_id", "count_only", "result_offset").agg(
        latest.alias("last"), F.max(when).alias("when"), F.min("received_at").alias("started_at"), F.max("result_record_count").alias("batch_size"))
    return requests.groupBy("run_id").agg(
        *(F.max(f"last.{c}").alias(c) for c in settings),
        F.max("batch_size").cast("int").alias("batch_size"),
        F.max_by(F.when(F.col("count_only"), F.col("last.count")), F.when(F.col("count_only"), F.col("when"))).alias("reported_count"),
        F.min("started_at").alias("started_at"),
        F.max_by("last.error_body", F.when(F.col("last.error_body").isNotNull(), F.col("when"))).alias("error_body"),
    ).select("run_id", "layer", "service_url", "where_clause", "out_fields", "batch_size", "out_sr", "reported_count", "started_at", "error_body")


def delivered_features(replies: DataFrame) -> DataFrame:
    """Every feature of every page reply, repeated ones too; ``arrival`` orders them."""
    pages = replies.where(~F.col("count_only") & ~_failed())
    rows = pages.select("*", F.posexplode(F.from_json("body", _REPLY)["features"]).alias("place", "feature"))
    fields = F.from_json("feature.attributes", "OBJECTID long, MANCODIGO string")
    return rows.select(
        "layer", fields["OBJECTID"].alias("objectid"), "run_id", F.col("result_offset").alias("page_offset"), F.col("received_at").alias("fetched_at"),
        fields["MANCODIGO"].alias("mancodigo"), F.col("feature.attributes").alias("attributes"), F.col("feature.geometry").alias("geometry"),
        F.struct("received_at", "reply_id", "place").alias("arrival"),
    ).where(F.col("objectid").isNotNull())


def landed_features(delivered: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per layer and objectid from the runs without an error: the copy that arrived last."""
    good = delivered.join(runs.where(F.col("error_body").isNotNull()).select("run_id"), "run_id", "left_anti")
    rest = ["run_id", "page_offset", "fetched_at", "mancodigo", "attributes", "geometry"]
    last = good.groupBy("layer", "objectid").agg(F.max_by(F.struct(*rest), "arrival").alias("last"))
    return last.select("layer", "objectid", "last.*")
