"""Near-duplicate texts by circulant MinHash, banding and exact Jaccard verification.

A text's shingles are placed on a ring of 2^32 positions by one permutation.
A second permutation, shifted round the ring by k, gives the k-th signature
coordinate: the smallest value over the text's shingles. Texts that agree on a
whole band of coordinates meet in a bucket, where their full shingle sets are
compared exactly.

How hot groups are kept in bounds: texts with equal sets are one node from the
start, however many copies there are; buckets with the same members count
once; a large bucket is split into tiles that are compared pair by pair in
separate tasks; and a tile returns only links that join its groups, at most one
for each member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.llm.tables import components, joining_links, pieces, stored
from blockreach.llm.word_sets import mixed, shingle_sets
from blockreach.session import read_table, ship_package

_LOWEST = -(1 << 63)


def _ring(x: np.ndarray) -> np.ndarray:
    """A permutation of the 2^32 positions, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], size: int, block: int = 1 << 14) -> np.ndarray:
    """One row of ``size`` circulant MinHash coordinates for each non-empty set."""
    out = np.full((len(sets), size), 0xFFFFFFFF, np.uint32)
    group, held = [], 0

    def flush() -> None:
        nonlocal group, held
        if group:
            places = (np.concatenate([sets[i] for i in group]) >> np.uint64(32)).astype(np.uint32)
            starts = np.cumsum([0] + [len(sets[i]) for i in group[:-1]])
            rows = np.empty((size, len(group)), np.uint32)
            for k in range(size):
                rows[k] = np.minimum.reduceat(_ring(places + np.uint32(k)), starts)
            out[group] = rows.T
        group, held = [], 0

    for i, s in enumerate(sets):
        if len(s):
            group.append(i)
            held += len(s)
            if held >= block:
                flush()
    flush()
    return out


def _fingerprint(s: np.ndarray) -> int:
    """64-bit hash of a whole set."""
    return int(mixed(mixed(s + np.uint64(1)).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0])


def _sketched(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column(1), width)
            prints = [_fingerprint(s) if len(s) else None for s in sets]
            # Copies within a batch need one signature.
            first = {p: i for i, p in reversed(list(enumerate(prints))) if p is not None}
            sign = signatures([sets[i] for i in first.values()], bands * rows)
            sums = np.zeros((len(first), bands), np.uint64)
            for k in range(rows):
                sums = mixed(sums + sign[:, k::rows].astype(np.uint64) + np.uint64(k + 1))
            keys = dict(zip(first.values(), (mixed(sums + np.arange(bands, dtype=np.uint64))).view(np.int64)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(prints, pa.int64()),
                pa.array([keys.get(i) for i in range(len(sets))], pa.list_(pa.int64())),
            ], ["doc_id", "n_shingles", "node", "bands"])

    return run


def _resolved(width: int):
    """Full shingle sets, as bytes, of the texts that stand for a node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([
                pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([s.tobytes() for s in sets], pa.binary()),
            ], ["node", "shingles"])

    return run


def shared_counts(sets: list[np.ndarray], most: int = 1 << 22) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, exactly.

    Shingles held by two sets or more become columns of a 0/1 matrix, which is
    multiplied with itself a slice of columns at a time.
    """
    values = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    held = np.bincount(column)
    keep = held[column] > 1
    owners, column = owners[keep], (np.cumsum(held > 1) - 1)[column[keep]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    step = max(1, most // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, [start, start + step])
        part = np.zeros((len(sets), min(step, int(column[-1]) + 1 - start)), np.float32)
        part[owners[a:b], column[a:b] - start] = 1
        total += part @ part.T
    return total


def _verified(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("node")
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        both = shared_counts(sets).astype(np.int64)
        links = joining_links(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
        nodes = group["node"].to_numpy()
        return pd.DataFrame({"a": [nodes[i] for i, _ in links], "b": [nodes[j] for _, j in links]}, dtype="int64")

    return run


def _clustered(docs: DataFrame, width: int = 5, percent: int = 75, bands: int = 32, rows: int = 5, tile: int = 512) -> DataFrame:
    """(doc_id, n_shingles, node, component) of each row: the fingerprint of its shingle set and the least one of its group, null without words."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", "text")
    sketch = stored(texts.mapInArrow(_sketched(width, bands, rows), "doc_id long, n_shingles long, node long, bands array<long>"), "minhash-sketch")

    # One bucket for each set of members: near copies share most of their bands.
    nodes = sketch.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"), F.min(F.coalesce("doc_id", F.lit(_LOWEST))).alias("owner"))
    places = nodes.select("node", F.explode("bands").alias("band"))
    size = F.count(F.lit(1))
    buckets = places.groupBy("band").agg(size.alias("members"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b")).where("members > 1")
    buckets = buckets.groupBy("members", "a", "b").agg(F.min("band").alias("band")).select("band", F.ceil(F.col("members") / tile).alias("parts"))
    members = stored(places.join(buckets, "band"), "minhash-buckets")

    owners = members.select("node").distinct().join(nodes.select("node", "owner"), "node").select("owner").distinct()
    owners = stored(owners, "minhash-owners")
    chosen = texts.join(owners, F.coalesce("doc_id", F.lit(_LOWEST)) == F.col("owner"), "left_semi").select("text")
    sets = chosen.mapInArrow(_resolved(width), "node long, shingles binary")
    part = F.pmod(F.xxhash64("node", F.lit(7)), "parts")
    meet = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    tiles = members.select("band", "node", part.alias("part"), meet).select(
        "node", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("tile"))
    links = tiles.join(sets, "node").groupBy("tile").applyInPandas(_verified(percent), "a long, b long")

    groups = components(links, "minhash-links")
    return sketch.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Groups of texts whose sets of ``width`` (5) words overlap by ``percent`` (75) or more, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row for each row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id of the group), kept (doc_id is component_id). Texts that are
    null or without words have an empty set and stand alone. Rows that repeat a
    doc_id each count; a null doc_id is ignored where others of its group have one.

    With 32 bands of 5 coordinates two texts that overlap by exactly 75% meet in
    a bucket with probability 0.9998, closer ones all but surely.
    """
    found = _clustered(docs, **settings)
    least = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def _with_node(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column(batch.schema.get_field_index("text")), width)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())], [*batch.schema.names, "_node"])

    return run


def without_near_duplicates(docs: DataFrame, width: int = 5, **settings) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest doc_id.

    Takes the settings of ``near_duplicates``. Rows that repeat a doc_id, or have
    none, are told apart by their texts: each text stays unless its own group has
    another row. Texts without words stay, but once for each doc_id.
    """
    found = _clustered(docs, width=width, **settings)
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    grouped = found.where("component is not null")
    stays = grouped.groupBy("component").agg(F.min(first).alias("stays"))
    dropped = grouped.join(stays, "component").where(first != F.col("stays")).select(F.col("doc_id").alias("dropped_id"), F.col("node").alias("dropped_node"))
    dropped = stored(dropped.distinct(), "near-duplicates")

    repeated = docs.groupBy(F.col("doc_id").alias("repeated_id")).count().where("count > 1 or repeated_id is null")
    repeated = stored(repeated.select("repeated_id"), "repeated-documents")
    by_id = F.col("doc_id") == F.col("dropped_id")
    if repeated.isEmpty():
        return docs.join(dropped, by_id, "left_anti")
    again = F.col("doc_id").eqNullSafe(F.col("repeated_id"))
    single = docs.join(repeated, again, "left_anti").join(dropped, by_id, "left_anti")
    several = docs.join(repeated, again, "left_semi")
    several = several.mapInArrow(_with_node(width), T.StructType([*several.schema, T.StructField("_node", T.LongType())]))
    several = several.join(dropped, F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("_node") == F.col("dropped_node")), "left_anti")
    return single.unionByName(several.dropDuplicates(["doc_id", "_node"]).drop("_node"))
