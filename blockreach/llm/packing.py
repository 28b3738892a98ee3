"""Packing examples into training sequences under several limits at once.

Vector bin packing: every piece has a size in each dimension (tokens, segments,
loss-bearing tokens) and every sequence a capacity in each. An open sequence
takes, among the waiting pieces that fit, the one whose size vector has the
largest dot product with the room that is left, so that no dimension runs out
long before the others.

Each task packs the rows it reads and no text is shuffled. Its last sequences
are cut to power-of-two lengths, which need no padding, so the number of tasks
doesn't cost padding either.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.tables import pieces
from blockreach.llm.tokens import WordTokenizer, vocabulary
from blockreach.session import read_table, ship_package

SEQUENCE_TOKENS = 2048
SEQUENCE_SEGMENTS = 64
VOCABULARY = "word_bpe_49k.json"
END_ID = 1


class Packer:
    """Places pieces in sequences; ``place`` yields (piece, start, length, sequence, offset).

    ``cut`` allows a piece to be divided where nothing that waits fills a gap of
    ``least_cut`` tokens or more. Loss tokens are taken to be spread evenly over
    a piece that is cut.
    """

    def __init__(self, capacity: tuple[int, int, int], cut: bool, least_cut: int = 16, waiting: int = 1024) -> None:
        self.capacity, self.cut, self.least_cut, self.waiting = np.array(capacity, np.float64), cut, least_cut, waiting
        self.held: list[tuple[object, int]] = []
        self.sizes: list[tuple[float, float, float]] = []
        self.sequences = 0

    def add(self, piece: object, tokens: int, loss: int) -> Iterator[tuple]:
        """Takes a piece in; full sequences come out of it at once."""
        if not self.cut and (tokens > self.capacity[0] or loss > self.capacity[2]):
            raise ValueError(f"an example of {tokens} tokens, {loss} with loss, exceeds a whole sequence")
        start, share = 0, loss / tokens
        whole = int(min(self.capacity[0], self.capacity[2] / share if share else np.inf))
        while tokens - start >= whole and self.cut:
            yield piece, start, whole, self.sequences, 0
            self.sequences += 1
            start += whole
        if start < tokens:
            self.held.append((piece, start))
            self.sizes.append((tokens - start, 1, (tokens - start) * share))
            if len(self.held) >= 2 * self.waiting:
                yield from self.place(self.waiting)

    def place(self, leave: int = 0) -> Iterator[tuple]:
        """Fills sequences until ``leave`` pieces wait."""
        sizes = np.array(self.sizes, np.float64).reshape(-1, 3)
        live = np.ones(len(sizes), bool)
        weight = sizes / self.capacity
        left = len(sizes)
        while left > leave:
            room, offset, rows = self.capacity.copy(), 0, []
            while left:
                fits = live & (sizes <= room + 1e-9).all(axis=1)
                if fits.any():
                    best = int(np.where(fits, weight @ (room / self.capacity), -1).argmax())
                    taken = sizes[best].copy()
                    live[best] = False
                    left -= 1
                    rows.append((*self.held[best], int(taken[0]), offset))
                elif self.cut and room[0] >= self.least_cut and room[1] >= 1 and room[2] >= self.least_cut:
                    # A piece too long for the gap gives it as many tokens as fit.
                    best = int(np.where(live, sizes[:, 0], -1).argmax())
                    share = sizes[best, 2] / sizes[best, 0]
                    n = int(min(room[0], room[2] / share if share else np.inf))
                    taken = np.array([n, 1, n * share])
                    piece, start = self.held[best]
                    rows.append((piece, start, n, offset))
                    self.held[best] = (piece, start + n)
                    sizes[best] -= (n, 0, n * share)
                    weight[best] = sizes[best] / self.capacity
                else:
                    break
                room -= taken
                offset += int(taken[0])
            yield from self._numbered(rows, offset)
        self.sizes = [tuple(x) for x in sizes[live].tolist()]
        self.held = [h for h, kept in zip(self.held, live.tolist()) if kept]

    def _numbered(self, rows: list[tuple], total: int) -> Iterator[tuple]:
        """One sequence; or, if it would need much padding and may be cut, several of power-of-two lengths."""
        if not self.cut or self.capacity[0] - total < self.least_cut:
            for piece, start, n, offset in rows:
                yield piece, start, n, self.sequences, offset
            self.sequences += 1
            return
        room, offset = 1 << (total.bit_length() - 1), 0
        for piece, start, n, _ in rows:
            while n:
                part = min(n, room)
                yield piece, start, part, self.sequences, offset
                start, n, room, offset, total = start + part, n - part, room - part, offset + part, total - part
                if not room:
                    self.sequences += 1
                    room, offset = 1 << (total.bit_length() - 1) if total else 0, 0


_PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"


def _packed(spec: str, end_id: int, capacity: tuple[int, int, int], with_ids: bool, plain_controls: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordTokenizer(spec.value, plain_controls=plain_controls).encode
        packer, base = Packer(capacity, cut=True), TaskContext.get().partitionId() << 40

        def rows(placed: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            found = list(placed)
            if found:
                parts = [ids[start : start + n] for (_, ids), start, n, _, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc for (doc, _), *_ in found], pa.int64()),
                    pa.array([x[1] for x in found], pa.int64()),
                    pa.array([x[2] for x in found], pa.int64()),
                    pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    pa.array([len(ids) for (_, ids), *_ in found], pa.int64()),
                    pa.array([base + x[3] for x in found], pa.int64()),
                    pa.array([x[4] for x in found], pa.int64()),
                    pa.array([p.astype(np.int32) for p in parts] if with_ids else [None] * len(parts), pa.list_(pa.int32())),
                ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in pieces(batches, "text"):
            placed = []
            all_ids, bounds = encode(batch.column(1))
            losses = batch.column(2).to_pylist() if batch.num_columns > 2 else [None] * batch.num_rows
            for doc, loss, start, end in zip(batch.column(0).to_pylist(), losses, bounds[:-1].tolist(), bounds[1:].tolist()):
                ids = np.append(all_ids[start:end], np.uint32(end_id))
                placed += packer.add((doc, ids), len(ids), len(ids) if loss is None else min(max(loss, 0), len(ids)))
            yield from rows(placed)
        yield from rows(packer.place())

    return run


def packed_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    vocabulary_file: str = VOCABULARY,
    end_id: int = END_ID,
    tokens: int = SEQUENCE_TOKENS,
    segments: int = SEQUENCE_SEGMENTS,
    with_ids: bool = True,
    loss_column: str | None = None,
    loss_tokens: int | None = None,
    plain_controls: bool = False,
) -> DataFrame:
    """Documents as pieces of training sequences of at most ``tokens`` tokens and ``segments`` pieces.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document is its token ids and then ``end_id``; a null or empty text is that
    one id. All its tokens bear loss, unless ``loss_column`` says how many do (null:
    all); a sequence holds at most ``loss_tokens`` of them, those of a document
    that is cut being spread evenly over it. ``plain_controls`` reads control
    strings in texts as ordinary text. Returns one row per piece: doc_id, start
    and length within the document's ids, ids_crc32 (of the piece's ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset in
    the sequence, and the ids (null unless ``with_ids``). Rows that repeat a
    doc_id are packed as often as they occur.
    """
    ship_package(docs.sparkSession)
    spec = docs.sparkSession.sparkContext.broadcast(vocabulary(vocabulary_file, tokenizer_dir))
    loss = [F.col(loss_column).cast("long").alias("loss")] if loss_column else []
    capacity = (tokens, segments, loss_tokens or tokens)
    return docs.select("doc_id", "text", *loss).mapInArrow(_packed(spec, end_id, capacity, with_ids, plain_controls), _PACKED)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the pieces' checksums, without the ids themselves."""
    return packed_documents(read_table(spark, tables_dir, "documents"), with_ids=False).drop("ids")
