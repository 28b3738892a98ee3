"""Phrases whose words stand together more often than chance has it.

Hashes of phrases are counted first, level by level: single words and pairs, then
longer phrases whose parts are all frequent. A last pass counts exactly, word by
word, the few phrases whose hashes occur often enough.

Each task counts with a HAT-trie: hash containers under a shallow trie of word
numbers. A container holds all phrases between two prefixes; one that grows too
large bursts into two, between two prefixes or, below a single one, between two
last words. When the trie passes its memory limit, its largest subtrees are written
out whole, as runs sorted by prefix. Spark merges the runs of each prefix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockreach.llm.tables import bit_table, in_table, pieces, stored, text_buffer
from blockreach.session import read_table, ship_package

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
_GAP = _BREAK.copy()
_GAP[[9, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TAB, _SPACE = pa.scalar("\t", pa.large_string()), pa.scalar(" ", pa.large_string())
_WORD = (1 << 32) - 1
_MOST_NAMES = 1 << 20


class Numbers(dict):
    """Numbers names in the order in which they are first asked for."""

    def __missing__(self, name: str) -> int:
        self[name] = len(self)
        return self[name]


class HatTrie:
    """Counts of 64-bit keys; the upper 32 bits are the prefix."""

    def __init__(self, burst: int = 1 << 16, most: int = 1 << 19) -> None:
        self.burst, self.most = burst, most
        self.lows = [-(1 << 63)]  # where each container's range starts
        self.containers: list[list[tuple[np.ndarray, np.ndarray]]] = [[]]
        self.sizes = [0]

    def add(self, keys: np.ndarray) -> None:
        keys = np.sort(keys)
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
        keys, counts = keys[starts], np.diff(np.append(starts, len(keys)))
        ends = [*np.searchsorted(keys, self.lows[1:]).tolist(), len(keys)]
        for slot in reversed(range(len(ends))):
            start, end = ends[slot - 1] if slot else 0, ends[slot]
            if end > start:
                self.containers[slot].append((keys[start:end], counts[start:end]))
                self.sizes[slot] += end - start
                if self.sizes[slot] > 2 * self.burst:
                    self._summed(slot)

    def _summed(self, slot: int) -> None:
        """Adds up the counts of equal keys with a hash table; a container that stays too large bursts."""
        parts = self.containers[slot]
        table = pa.table({"key": np.concatenate([k for k, _ in parts]), "n": np.concatenate([n for _, n in parts])})
        table = table.group_by("key", use_threads=False).aggregate([("n", "sum")])
        keys, counts = table.column("key").to_numpy(), table.column("n_sum").to_numpy()
        self.containers[slot], self.sizes[slot] = [(keys, counts)], len(keys)
        if len(keys) > self.burst:
            low = int(np.partition(keys, len(keys) // 2)[len(keys) // 2])
            if low >> 32 > int(keys.min()) >> 32:
                low = low >> 32 << 32
            above = keys >= low
            self.lows.insert(slot + 1, low)
            self.containers[slot : slot + 1] = [[(keys[part], counts[part])] for part in (~above, above)]
            self.sizes[slot : slot + 1] = [int((~above).sum()), int(above.sum())]

    def spilled(self, most: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Takes out the largest containers, each as a sorted run of keys and counts, until at most ``most`` entries are left."""
        most = self.most if most is None else most
        while sum(self.sizes) > most:
            slot = max(range(len(self.sizes)), key=self.sizes.__getitem__)
            if len(self.containers[slot]) > 1:
                self._summed(slot)
            else:
                keys, counts = self.containers[slot][0]
                self.containers[slot], self.sizes[slot] = [], 0
                order = np.argsort(keys)
                yield keys[order], counts[order]


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a batch, the word at each place, its piece, and its text."""
    data, bounds = text_buffer(texts)
    data = _LOWER[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    gap = _GAP[data]
    starts = np.flatnonzero(~gap & (np.concatenate(([True], gap[:-1])) | first[:-1]))
    lengths = np.add.reduceat(~gap, starts) if len(starts) else starts
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_utf8(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])]).dictionary_encode()
    piece = np.cumsum(_BREAK[data] | first[:-1])[starts]
    return words.dictionary, words.indices.to_numpy(), piece, np.searchsorted(bounds, starts, side="right") - 1


def _longer(hashes: np.ndarray, word: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all phrases of ``size`` words, from those of one word less; 40 bits, so that sorted runs compress well."""
    total = hashes[: len(word) - size + 1] * _STEP + word[size - 1 :]
    return (total ^ (total >> np.uint64(31))) * _STEP >> np.uint64(24)


def _encoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an array, and for each place the number of its value."""
    found = pa.array(codes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


def _grouped_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """The distinct words of each batch, each with its group and a tab before it, their hashes, the word at each place, and its piece."""
    for batch in pieces(batches, "text"):
        distinct, place, piece, text = _tokens(batch.column(0))
        if len(place):
            groups = batch.column(1).dictionary_encode()
            # A word of one group is another word than the same word of another group.
            pairs, place = _encoded(groups.indices.to_numpy()[text].astype(np.int64) * len(distinct) + place)
            names = groups.dictionary.take(pa.array(pairs // len(distinct))).cast(pa.large_string())
            names = pc.binary_join_element_wise(names, distinct.take(pa.array(pairs % len(distinct))), _TAB).to_pylist()
            yield names, np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names)), place, piece


def _hash_counts(size: int, known, burst: int, most: int):
    """How often the hash of each phrase of ``size`` words occurs, if both parts one word shorter are in the table ``known``.

    The first level, pairs, takes all of them and counts single words, too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = HatTrie(burst, most)
        rows = lambda least=None: (pa.RecordBatch.from_arrays([*map(pa.array, part)], ["hash", "n"]) for part in trie.spilled(least))
        for _, hashes, place, piece in _grouped_tokens(batches):
            word = found = hashes[place]
            for k in range(2, size):
                found = _longer(found, word, k)
            part = found.view(np.int64)
            on = piece[: len(piece) - size + 1] == piece[size - 1 :]
            if size == 2:
                trie.add(part)
            else:
                frequent = in_table(known.value, part)
                on &= frequent[:-1] & frequent[1:]
            trie.add(_longer(found, word, size).view(np.int64)[on])
            yield from rows()
        yield from rows(0)

    return run


def _counted(longest: int, known, burst: int, most: int):
    """Counts phrases of up to ``longest`` words whose hashes are in the table ``known``, and all words as the empty phrase.

    A phrase's name is its group, a tab and its words; words hold no tab.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries, numbers, total = [HatTrie(burst, most) for _ in range(longest)], Numbers(), Counter()

        def rows(least: int | None = None) -> Iterator[pa.RecordBatch]:
            names = None
            for size, trie in enumerate(tries, 1):
                for keys, counts in trie.spilled(least):
                    names = pa.array(numbers, pa.large_string()) if names is None else names
                    found = names.take(pa.array(keys >> 32))
                    if size > 1:
                        last = pc.replace_substring_regex(names.take(pa.array(keys & _WORD)), r"(?s)^.*\t", "")
                        found = pc.binary_join_element_wise(found, last, _SPACE)
                    yield pa.RecordBatch.from_arrays([found.cast(pa.string()), pa.array(counts)], ["name", "n"])

        for names, hashes, place, piece in _grouped_tokens(batches):
            for name, n in zip(names, np.bincount(place, minlength=len(names)).tolist()):
                total[name[: name.rindex("\t") + 1]] += n
            frequent = in_table(known.value, hashes.view(np.int64))
            number = np.zeros(len(names), np.int64)
            number[frequent] = [numbers[names[i]] for i in np.flatnonzero(frequent).tolist()]
            number, word = number[place], hashes[place]
            tries[0].add(number[frequent[place]] << 32)
            found = word
            for size in range(2, longest + 1):
                found = _longer(found, word, size)
                on = in_table(known.value, found.view(np.int64)) & (piece[: len(piece) - size + 1] == piece[size - 1 :])
                starts = np.flatnonzero(on)
                starts = starts[np.logical_and.reduce([frequent[place[starts + k]] for k in range(size)])]
                prefix = number[starts]
                for k in range(1, size - 1):  # all words but the last are the prefix and get one number
                    parts, code = _encoded(prefix << 32 | number[starts + k])
                    known_names = list(numbers)
                    parts = [numbers[f"{known_names[p >> 32]} {known_names[p & _WORD].rpartition('\t')[2]}"] for p in parts.tolist()]
                    prefix = np.array(parts, np.int64)[code]
                tries[size - 1].add(prefix << 32 | number[starts + size - 1])
            yield from rows()
            if len(numbers) > _MOST_NAMES:
                yield from rows(0)
                numbers.clear()
        yield from rows(0)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.string()), pa.array(total.values(), pa.int64())], ["name", "n"])

    return run


def frequent_phrases(docs: DataFrame, group: str, longest: int = 3, least: int = 10, burst: int = 1 << 16, most: int = 1 << 19) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times: (group, size, phrase, n).

    Each group's phrase of size 0, the empty one, has the number of its words.
    ``docs`` needs ``text`` and the string column ``group``, which must not be null.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("text", group)
    hashes = known = None
    for size in range(2, max(longest, 2) + 1):
        level = texts.mapInArrow(_hash_counts(size, known, burst, most), "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        level = stored(level.where(F.col("n") >= least).select("hash"), "phrase-hashes")
        hashes = level if hashes is None else hashes.union(level)
        known = docs.sparkSession.sparkContext.broadcast(bit_table(hashes))
    runs = texts.mapInArrow(_counted(longest, known, burst, most), "name string, n long")
    phrase = F.substring_index("name", "\t", -1)
    runs = runs.select(F.expr("substring_index(name, '\t', size(split(name, '\t')) - 1)").alias(group), phrase.alias("phrase"), F.substring_index(phrase, " ", 2).alias("prefix"), "n")
    counts = runs.repartition(group, "prefix").groupBy(group, "prefix", "phrase").agg(F.sum("n").alias("n"))
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stored(counts.where((F.col("n") >= least) | (F.col("phrase") == "")).select(group, size.alias("size"), "phrase", "n"), "phrases")


def _words(phrase: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, group: str = "lang", longest: int = 3, least: int = 10, covered: int = 50, burst: int = 1 << 16, most: int = 1 << 19) -> DataFrame:
    """Phrases of 2 to ``longest`` words with the strength of their bond: (group, phrase, a, l, r, n, score).

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words at
    spaces and tabs; A-Z count as a-z. A phrase that occurs ``a`` times, at least
    ``least``, is cut in two at each place; its parts occur ``l`` and ``r`` times, and
    the cut scores a * a * 1,000,000 / (l * r), rounded down. The weakest cut
    counts, the first one at a tie. A phrase is left out if a longer one that
    holds it occurs at least ``covered`` percent as often.

    ``docs`` needs ``text`` and the string column ``group``; other columns are
    ignored. Each group is counted by itself, a null group as ``und``. Null texts
    are empty, and repeated rows count each.
    """
    found = frequent_phrases(docs.select("text", F.coalesce(group, F.lit("und")).alias(group)), group, longest, least, burst, most)
    parts = found.where("size > 0").select(group, "phrase", "n")
    phrases = found.where("size > 1").select(group, "size", "phrase", F.col("n").alias("a"))

    size = F.col("size")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select(group, "phrase", "a", "k", _words(F.col("phrase"), F.lit(1), F.col("k")).alias("left"), _words(F.col("phrase"), F.col("k") + 1, size - F.col("k")).alias("right"))
    cuts = cuts.join(parts.select(group, F.col("phrase").alias("left"), F.col("n").alias("l")), [group, "left"])
    cuts = cuts.join(parts.select(group, F.col("phrase").alias("right"), F.col("n").alias("r")), [group, "right"])
    # Whole numbers of up to 38 digits, so the quotient is exact.
    score = F.expr("(1000000 * cast(a as decimal(16,0)) * a) div (cast(l as decimal(19,0)) * r)")
    weakest = cuts.groupBy(group, "phrase").agg(F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).withColumn("width", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), size - F.col("width") + 1)))
    inner = inner.groupBy(group, _words(F.col("phrase"), F.col("start"), F.col("width")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = weakest.join(inner, [group, "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    words = found.where("size = 0").select(group, "n")
    return free.join(words, group).select(group, "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mine_collocations(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of two and three words of each language of the documents."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(read_table(spark, tables_dir, "documents")).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
