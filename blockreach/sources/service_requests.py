"""Requests to a map feature service and its replies as they came.

A request is a row: a layer's number of features (``count_only``) or one page of
them. Its replies have the form that ``sources.service_replies`` reads. Options
are those of ``sources.feature_service``: ``where``, ``out_fields``, ``out_sr``,
``order_by`` and ``transport``; with transport ``replay`` an endpoint is a folder
of saved replies.
"""

from __future__ import annotations

import json
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.session import ship_package

REQUEST = "run_id long, layer string, service_url string, where_clause string, out_fields string, out_sr int, count_only boolean, result_offset long, result_record_count int"
REPLY = f"reply_id long, {REQUEST}, received_at timestamp, http_status int, body string"
_TRIES = 3
_MOST_REPLIES = 1 << 20  # to one request


def _ask(request: dict, options: dict) -> tuple[int, str]:
    """Status and body of one reply; a connection that fails is an error, so that Spark tries the task again."""
    if options.get("transport", "http") == "replay":
        name = "count" if request["count_only"] else f"offset-{request['result_offset']}"
        with open(os.path.join(request["service_url"], f"{name}.json"), encoding="utf-8") as file:
            return 200, file.read()
    wanted = {"returnCountOnly": "true"} if request["count_only"] else {
        "returnGeometry": "true", "outSR": request["out_sr"], "orderByFields": options.get("order_by", "OBJECTID"),
        "resultOffset": request["result_offset"], "resultRecordCount": request["result_record_count"]}
    query = urllib.parse.urlencode({"where": request["where_clause"], "outFields": request["out_fields"], "f": "json", **wanted})
    try:
        with urllib.request.urlopen(f"{request['service_url'].rstrip('/')}/query?{query}", timeout=120) as reply:
            return reply.status, reply.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", "replace")


def _content(body: str) -> dict:
    """A sound reply's members; none for an error."""
    try:
        found = json.loads(body)
    except ValueError:
        return {}
    return found if isinstance(found, dict) and "error" not in found else {}


def replies_to(request: dict, options: dict) -> Iterator[dict]:
    """Every reply to one request: errors are asked again, and so is the rest of a page that came short."""
    left, failed = request["result_record_count"] or 0, 0
    while failed < _TRIES:
        status, body = _ask(request, options)
        yield {**request, "received_at": datetime.now(timezone.utc), "http_status": status, "body": body}
        content = _content(body)
        if not content:
            failed += 1
            continue
        got = len(content.get("features") or [])
        left -= got
        if request["count_only"] or not got or left <= 0:
            return
        request = {**request, "result_offset": request["result_offset"] + got, "result_record_count": left}


def asked(requests: DataFrame, options: dict) -> DataFrame:
    """All replies to ``requests`` (number and the columns of REQUEST), asked on the executors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                number = request.pop("number")
                for i, reply in enumerate(replies_to(request, options)):
                    yield pa.RecordBatch.from_pylist([{"reply_id": number * _MOST_REPLIES + i, **reply}], schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(REPLY))
    ship_package(requests.sparkSession)
    return requests.mapInArrow(run, REPLY)


def planned(spark: SparkSession, endpoints: dict[str, str], page: int, options: dict) -> DataFrame:
    """Numbered requests for the count and all pages of each layer (name: endpoint), by the count that the service gives now."""
    plans, number = [], 0
    for run, (layer, url) in enumerate(endpoints.items()):
        settings = {"run_id": run, "layer": layer, "service_url": url, "where_clause": options.get("where", "1=1"),
                    "out_fields": options.get("out_fields", "*"), "out_sr": int(options.get("out_sr", 4326))}
        *_, reply = replies_to({**settings, "count_only": True, "result_offset": 0, "result_record_count": None}, options)
        if "count" not in (content := _content(reply["body"])):
            raise RuntimeError(f"no count for layer {layer!r}: {reply['body'][:500]}")
        pages = -(-int(content["count"]) // page)
        at = F.col("id") - number - 1  # the first request is for the count
        plans.append(spark.range(number, number + pages + 1).select(
            F.col("id").alias("number"), *(F.lit(v).cast("long" if c == "run_id" else "int" if c == "out_sr" else "string").alias(c) for c, v in settings.items()),
            (at < 0).alias("count_only"), F.greatest(at * page, F.lit(0)).cast("long").alias("result_offset"), F.when(at >= 0, F.least(F.lit(page), int(content["count"]) - at * page)).cast("int").alias("result_record_count")))
        number += pages + 1
    return reduce(DataFrame.union, plans)
