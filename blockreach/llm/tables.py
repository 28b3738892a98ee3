"""Writing intermediate tables, and connected components over link tables."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockreach.session import new_run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    This cuts the lineage: what follows can be recomputed from the files when
    an executor is lost, and reading the table twice doesn't compute it twice.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts of a batch end to end, and where each text starts (n + 1 offsets).

    Null texts are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def release_memory() -> None:
    """Hands freed memory back to the system, as a Python worker outlives its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def pieces(batches: Iterator[pa.RecordBatch], text: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes of text, so that a task's memory follows neither the batch size nor the table."""
    for batch in batches:
        sizes = np.diff(text_buffer(batch.column(batch.schema.get_field_index(text)))[1])
        groups = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    release_memory()


def row_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct space-separated chunks of a batch of texts, the chunk at each place, and where each text's chunks start (n + 1 offsets)."""
    split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
    chunks = split.flatten().dictionary_encode()
    starts = split.offsets.to_numpy()
    return chunks.dictionary, chunks.indices.to_numpy(), starts - starts[0]


def fold(doc_id: Column) -> Column:
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _order(a: Column, b: Column) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of a link table with two long columns ``a`` and ``b``.

    Returns one row (node, component) for every linked node; the component is
    its smallest node. Alternates two steps until nothing changes: each node
    hands its smallest neighbour to its larger neighbours, then each node
    links its smaller neighbours to the smallest. Minima are aggregated before
    the shuffle, so a node with very many links costs no task more than others.
    """
    state = stored(links.where("a <> b").select(*_order(F.col("a"), F.col("b"))).distinct(), job)
    mark = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select("b", "b")
            ).groupBy("node").agg(F.min("component").alias("component"))
        mark = now
        both = state.union(state.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m")).select("node", F.least("node", "m").alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
        smaller = larger.join(smallest, F.col("a") == F.col("node")).where("b <> m").select(*_order(F.col("b"), F.col("m")))
        state = stored(smaller.union(smallest.select(*_order(F.col("node"), F.col("m")))).distinct(), job)


def joining_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """From a symmetric 0/1 matrix, links that join its groups: one for each member but the first of its group."""
    free, out = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        if free[root]:
            free[root] = False
            reached = [root]
            while reached:
                at = reached.pop()
                found = np.flatnonzero(linked[at] & free)
                free[found] = False
                out += [(at, int(x)) for x in found]
                reached += found.tolist()
    return out


_LEAST_BITS, _MOST_BITS = 24, 28


def bit_table(hashes: DataFrame) -> np.ndarray:
    """A bit for each value that the low bits of the long column ``hash`` take, in words of 64.

    2 MB at least and 32 MB at most, whatever the number of hashes. ``in_table``
    is true for each of them and seldom for others; users count or compare exactly
    what passes.
    """
    size = 1 << min(_MOST_BITS, max(_LEAST_BITS, (64 * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    slots = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[slots.column("slot").to_numpy()] = slots.column("bits").to_numpy()
    return bits


def in_table(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & (64 * len(bits) - 1)
    return bits[place >> 6] >> (place & 63) & 1 == 1


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """For each row of (doc_id, spans): counts by kind and a digest of the exact spans, and all spans as text."""
    number = lambda kind: F.array_position(F.array(*map(F.lit, kinds)), kind)
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], number(s["kind"]), s["end"], s["kind"].alias("kind"), s["exact"].alias("exact"))))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["exact"])
    counted = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", ordered.alias("spans")).select("doc_id", *map(counted, kinds), F.sha2(line(base), 256).alias("base_sha256"), line("spans").alias("spans"))
