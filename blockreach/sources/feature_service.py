"""Reading a map feature service layer directly, page by page.

``spark.read.format("featureservice")`` with options ``url`` (the layer
endpoint), ``where`` (server-side filter, default ``1=1``), ``out_fields``
(default ``*``), ``batch`` (page size, default 2000) and ``out_sr`` (default
4326).  Planning asks the service for the filter's row count once; each
Spark partition then owns one page range and fetches it on an executor,
ordered by object id so pages neither overlap nor skip.  A server that caps
replies below the page size is asked again from where its reply ended until
the range is full.  An error body, or a reply that stops short of the
reported count, fails the read instead of landing a partial layer.

Rows come out in the shape of the landed tables: ``objectid``,
``page_offset``, ``attributes`` (JSON text) and ``geometry`` (Esri JSON
text), ready for ``plans.ingest``.

The transport is pluggable: ``http`` (default) sends real requests;
``replay`` answers from saved replies in ``replay_dir``, one JSON file per
request (``count.json`` and ``offset-<n>.json``), which is how the reader is
tested without a network.
"""

from __future__ import annotations

import json
import os
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "objectid bigint, page_offset bigint, attributes string, geometry string"

COUNT_TIMEOUT_S = 60
PAGE_TIMEOUT_S = 120


class FeatureServiceError(RuntimeError):
    pass


def _http(url: str, params: dict, timeout: int) -> dict:
    query_url = url.rstrip("/") + "/query?" + urllib.parse.urlencode(params)
    with urllib.request.urlopen(query_url, timeout=timeout) as resp:
        return json.loads(resp.read().decode("utf-8"))


def _replay(replay_dir: str, params: dict) -> dict:
    name = "count.json" if params.get("returnCountOnly") == "true" else f"offset-{params['resultOffset']}.json"
    with open(os.path.join(replay_dir, name), encoding="utf-8") as fh:
        return json.load(fh)


def _call(options: dict, params: dict, timeout: int) -> dict:
    if options.get("transport", "http") == "replay":
        reply = _replay(options["replay_dir"], params)
    else:
        reply = _http(options["url"], params, timeout)
    if "error" in reply:
        raise FeatureServiceError(f"feature service error: {json.dumps(reply['error'])[:500]}")
    return reply


def _base_params(options: dict) -> dict:
    return {
        "where": options.get("where", "1=1"),
        "outFields": options.get("out_fields", "*"),
        "returnGeometry": "true",
        "f": "json",
    }


class _Page(InputPartition):
    def __init__(self, offset: int, size: int):
        super().__init__(offset)
        self.offset, self.size = offset, size


class _Reader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        reply = _call(self.options, {**_base_params(self.options), "returnCountOnly": "true"}, COUNT_TIMEOUT_S)
        if "count" not in reply:
            raise FeatureServiceError("the count reply has no count")
        total = int(reply["count"])
        batch = int(self.options.get("batch", 2000))
        return [_Page(o, min(batch, total - o)) for o in range(0, total, batch)]

    def read(self, page):
        params = {
            **_base_params(self.options),
            "orderByFields": self.options.get("order_by", "OBJECTID"),
            "outSR": self.options.get("out_sr", "4326"),
        }
        got = 0
        while got < page.size:
            offset = page.offset + got
            reply = _call(self.options, {**params, "resultOffset": offset,
                                         "resultRecordCount": page.size - got}, PAGE_TIMEOUT_S)
            features = reply.get("features", [])[: page.size - got]
            if not features:
                raise FeatureServiceError(
                    f"page at offset {page.offset} stopped at {got} of {page.size} features")
            for f in features:
                attrs = f.get("attributes") or {}
                oid = attrs.get("OBJECTID", attrs.get("objectid"))
                geom = f.get("geometry")
                yield (
                    int(oid) if oid is not None else None, page.offset,
                    json.dumps(attrs, ensure_ascii=False),
                    json.dumps(geom, ensure_ascii=False) if geom is not None else None,
                )
            got += len(features)


class FeatureServiceDataSource(DataSource):
    """A feature service layer as a DataFrame; see the module docstring."""

    @classmethod
    def name(cls):
        return "featureservice"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        if self.options.get("transport", "http") == "replay":
            if "replay_dir" not in self.options:
                raise ValueError("replay transport needs a 'replay_dir' option")
        elif "url" not in self.options:
            raise ValueError("the featureservice source needs a 'url' option")
        return _Reader(dict(self.options))


def read_feature_service(spark, **options):
    """Register the source and read one layer with the given options."""
    from blockreach.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeatureServiceDataSource)
    reader = spark.read.format("featureservice")
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
