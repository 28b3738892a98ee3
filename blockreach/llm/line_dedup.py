"""Dropping lines that many documents repeat, found with two Bloom filters.

A first pass sets, for each distinct line of a document, its bits in a filter
of lines seen once; a bit that is hit again is set in a second filter, of lines
seen twice. A line seen once only is almost never in the second filter, so the
next pass shuffles just the suspected repeats, as 128-bit digests with counts
already summed for each batch, and counts them exactly.

The filters live in slices on the executors. Only the second one is sent to the
tasks, and its size has a fixed upper bound (``filter_bytes``). On input too
large for it more lines are suspected and shuffled; the result stays the same.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.llm.tables import pieces, stored
from blockreach.session import read_table, ship_package

_BLANK = b" \t\n\x0b\x0c\r"
_SLICE = 16  # bits of a filter position that lie within a slice


def line_keys(text: bytes) -> list[bytes]:
    """Digest of each line without white space at its ends and with A-Z as a-z; empty lines have an empty digest."""
    return [xxhash.xxh3_128_digest(k) if (k := line.strip(_BLANK).lower()) else b"" for line in text.split(b"\n")]


def _positions(digests: list[bytes], bits: int) -> np.ndarray:
    """Two filter positions for each digest."""
    return np.frombuffer(b"".join(digests), np.uint64) & np.uint64(bits - 1)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in pieces(batches, "text"):
        at = batch.schema.get_field_index("text")
        yield batch, [x or b"" for x in batch.column(at).cast(pa.binary()).to_pylist()]


def _marks(bits: int):
    """The filter bits that a task's documents set, by slice; a bit set twice or more is listed twice."""

    def emit(found: list[np.ndarray]) -> pa.RecordBatch:
        at, n = np.unique(np.concatenate(found), return_counts=True)
        at = np.repeat(at, np.minimum(n, 2))
        slices, starts = np.unique(at >> np.uint64(_SLICE), return_index=True)
        low = at.astype(np.uint16)
        return pa.RecordBatch.from_arrays([
            pa.array(slices.astype(np.int64)),
            pa.array([x.tobytes() for x in np.split(low, starts[1:])], pa.binary()),
        ], ["slice", "seen"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for _, texts in _texts(batches):
            digests = [k for text in texts for k in {*line_keys(text)} - {b""}]
            if digests:
                found.append(_positions(digests, bits))
                held += len(found[-1])
            if held > 8_000_000:
                yield emit(found)
                found, held = [], 0
        if found:
            yield emit(found)

    return run


def _seen_twice(group: pd.DataFrame) -> pd.DataFrame:
    """One slice of the second filter."""
    once, twice = np.zeros(1 << _SLICE, bool), np.zeros(1 << _SLICE, bool)
    for seen in group["seen"]:
        at = np.frombuffer(seen, np.uint16)
        twice[at[1:][at[1:] == at[:-1]]] = True
        at = np.unique(at)
        twice[at[once[at]]] = True
        once[at] = True
    return pd.DataFrame({"slice": [group["slice"].iloc[0]], "bits": [np.packbits(twice).tobytes()]})[: int(twice.any())]


def _suspects(repeats, bits: int, by_document: bool):
    """Digests whose bits are all in the second filter: for each with the number of documents, or with each document's id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = repeats.value
        for batch, texts in _texts(batches):
            ids = batch.column(batch.schema.get_field_index("doc_id")).to_pylist()
            rows = [(i, k) for i, text in zip(ids, texts) for k in {*line_keys(text)} - {b""}]
            at = _positions([k for _, k in rows], bits).reshape(-1, 2).astype(np.int64)
            hit = (seen[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=1)
            rows = [row for row, h in zip(rows, hit.tolist()) if h]
            if by_document:
                yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([k for _, k in rows], pa.binary())], ["doc_id", "line"])
            else:
                count = Counter(k for _, k in rows)
                yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], ["line", "documents"])

    return run


def _without(lines, schema: T.StructType):
    """Texts without the repeated lines, which are ``lines`` or else those that the row itself lists."""
    arrow_types = {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = frozenset(lines.value) if lines else None
        for batch, texts in _texts(batches):
            own = [every] * len(texts) if lines else [frozenset(x or ()) for x in batch.column(batch.schema.get_field_index("repeated_lines")).to_pylist()]
            kept, total, dropped = [], [], []
            for text, repeated in zip(texts, own):
                split = text.split(b"\n")
                rest = [line for line, k in zip(split, line_keys(text)) if k not in repeated] if repeated else split
                kept.append(b"\n".join(rest))
                total.append(len(split))
                dropped.append(len(split) - len(rest))
            new = {"text": pa.array(kept, pa.binary()).cast(pa.string()), "n_lines": pa.array(total, arrow_types["n_lines"]), "n_dropped": pa.array(dropped, arrow_types["n_dropped"])}
            yield pa.RecordBatch.from_arrays([new[f] if f in new else batch.column(batch.schema.get_field_index(f)) for f in schema.names], schema.names)

    return run


def drop_repeated_lines(docs: DataFrame, documents: int = 10, filter_bytes: int = 128 << 20, broadcast_lines: int = 1_000_000) -> DataFrame:
    """Documents without the lines that ``documents`` or more of them hold.

    Lines are compared without white space at their ends and without regard to
    the case of A-Z; blank lines always stay. ``docs`` needs ``doc_id`` and
    ``text``; its other columns pass through, but for n_lines (before dropping)
    and n_dropped, which are set anew. A null text counts as one empty line and
    comes back empty. Every row counts as a document, repeated ones too.

    The list of repeated lines goes to every task if it has at most
    ``broadcast_lines`` entries; otherwise each document gets its own by a join.
    """
    spark = docs.sparkSession
    ship_package(spark)
    context = spark.sparkContext
    texts = docs.select("doc_id", "text")
    lines = docs.select(F.sum(F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 1
    bits = 1 << min(max(20, int(lines * 16).bit_length()), (8 * filter_bytes).bit_length() - 1)

    slices = texts.mapInArrow(_marks(bits), "slice long, seen binary").groupBy("slice").applyInPandas(_seen_twice, "slice long, bits binary")
    twice = np.zeros(bits // 8, np.uint8)
    for row in slices.toLocalIterator():
        start = row["slice"] << (_SLICE - 3)
        twice[start : start + (1 << (_SLICE - 3))] = np.frombuffer(row["bits"], np.uint8)
    repeats = context.broadcast(twice)

    counts = texts.mapInArrow(_suspects(repeats, bits, False), "line binary, documents long")
    repeated = stored(counts.groupBy("line").agg(F.sum("documents").alias("n")).where(F.col("n") >= documents).select("line"), "repeated-lines")
    rest = [f for f in docs.schema if f.name not in ("n_lines", "n_dropped")]
    schema = T.StructType([*rest, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    docs = docs.select([f.name for f in rest])
    if repeated.count() <= broadcast_lines:
        return docs.mapInArrow(_without(context.broadcast([bytes(r[0]) for r in repeated.collect()]), schema), schema)
    found = texts.mapInArrow(_suspects(repeats, bits, True), "doc_id long, line binary").join(repeated, "line")
    found = found.groupBy(F.col("doc_id").alias("listed_id")).agg(F.collect_set("line").alias("repeated_lines"))
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("listed_id")), "left").drop("listed_id").mapInArrow(_without(None, schema), schema)


def deduplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without lines found in ten or more; the kept text as its SHA-256."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
