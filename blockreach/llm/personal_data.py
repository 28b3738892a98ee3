"""Personal data in texts: exact patterns, and more identifiers found by bootstrapped contexts.

E-mail addresses, IP addresses, card and phone numbers are found by their form.
They are also the seeds of a second search: the two words before a seed are a
lexical pattern. A pattern is trusted as far as what follows it, over all texts,
is a known identifier; an identifier-like token is believed as far as the
patterns before it are trusted. Scores pass back and forth over this graph of
patterns and instances for a few rounds. Tokens believed in the end are reported
too, under the kind of the seeds that led to them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.tables import bit_table, in_table, pieces, row_words, span_report, stored
from blockreach.session import read_table, ship_package

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@][^ \n]*")
_GROUP = re.compile(r"[(+]*[0-9][0-9()-]*")
_NEXT_GROUP = re.compile(r" (?:- )?[(]?[0-9][0-9()-]*(?=[.,;:!?]*(?:[ \n]|\Z))")
_MOST_DIGITS = 19  # of a card number, the longest kind
_PAIR = 0x9E3779B97F4A7C15
_MOST_CONTEXTS = 1 << 20  # held by a task before it hands on their counts
_MENTION = "array<struct<kind:string,start:long,end:long,context:long,value:long>>"


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything found by form, in order."""
    out, last = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in _LOCAL:
                start -= 1
            if start < match.start():
                last = match.end()
                out.append((start, 0, last))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in match[0].split(".")):
            out.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            out.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
                out.append((match.start(), 3, match.end()))
    return sorted(out)


def _context(text: str, start: int) -> int | None:
    """A hash of the two chunks before a position that begins a chunk."""
    if start < 2 or text[start - 1] not in " \n":
        return None
    left = text[max(0, start - 80) : start - 1].replace("\n", " ").split(" ")
    whole = len(left) > 2 or len(left) == 2 and start <= 80
    if not (whole and left[-1] and left[-2]):
        return None
    first, second = (xxhash.xxh64_intdigest(w.lower()) for w in left[-2:])
    return (first * _PAIR + second + (1 << 63)) % (1 << 64) - (1 << 63)


def _number_end(text: str, start: int, end: int, limit: int) -> int:
    """Where a number ends whose first group of digits is given, if more groups follow it before ``limit``."""
    if _GROUP.fullmatch(text, start, end):
        digits = sum(map(str.isdigit, text[start:end]))
        while group := _NEXT_GROUP.match(text, end, limit):
            digits += sum(map(str.isdigit, group[0]))
            if digits > _MOST_DIGITS:
                break
            end = group.end()
    return end


def mentions(text: str) -> list[tuple[str | None, int, int, int | None, int]]:
    """Exact spans, then other tokens with a digit or @ (kind None); each with context and a hash of its value.

    Groups of digits joined by spaces, brackets or hyphens are one token.
    """
    found = exact_spans(text)
    out = [(KINDS[kind], start, end) for start, kind, end in found]
    ends = sorted((s, e) for s, _, e in found)
    at = last = 0
    for match in _MARKED.finditer(text):
        if match.start() < last:
            continue
        start = max(last - 1, text.rfind(" ", last, match.start()), text.rfind("\n", last, match.start())) + 1
        while at < len(ends) and ends[at][1] <= start:
            at += 1
        last = _number_end(text, start, match.end(), ends[at][0] if at < len(ends) else len(text))
        end = match.start() + len(text[match.start() : last].rstrip(".,;:!?)"))
        if end - start >= 5 and (at == len(ends) or ends[at][0] >= end):
            out.append((None, start, end))
    return [(kind, start, end, _context(text, start), xxhash.xxh64_intdigest(text[start:end]) - (1 << 63)) for kind, start, end in out]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("context", pa.int64()), ("value", pa.int64())]))
    names = ("kind", "start", "end", "context", "value")
    for batch in pieces(batches, "text"):
        marked = (re.search("[0-9]|@", t) and t for t in batch.column(1).fill_null("").to_numpy(zero_copy_only=False))
        rows = [[dict(zip(names, m)) for m in mentions(t)] if t else [] for t in marked]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["doc_id", "mentions"])


def _occurrences(known):
    """How often each context whose hash is in the table ``known`` occurs, whatever follows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in pieces(batches, "text"):
            words, places, starts = row_words(batch.column(0))
            hashes = np.array([xxhash.xxh64_intdigest(w.lower()) for w in words.to_numpy(zero_copy_only=False)], np.uint64)[places]
            within = np.ones(len(hashes), bool)
            within[starts[:-1]] = False  # a text's first word has none before it
            pairs = (hashes[:-1] * np.uint64(_PAIR) + hashes[1:])[within[1:]].view(np.int64)
            total.update(pairs[in_table(known.value, pairs)].tolist())
            if len(total) > _MOST_CONTEXTS:
                yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array(total.values(), pa.int64())], ["context", "total"])
                total.clear()
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int64()), pa.array(total.values(), pa.int64())], ["context", "total"])

    return run


def personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 5, trust: float = 0.8) -> DataFrame:
    """The personal data of each text: (doc_id, spans), spans an array of (start, kind, end, exact), ends exclusive, in characters.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no spans. A context becomes a pattern when at least
    ``least_seeds`` different seeds follow it. Spans found by form are always kept.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    found = texts.mapInArrow(_found, f"doc_id long, mentions {_MENTION}")
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "doc_id", "mentions"), "personal-data")
    each = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    seeds = each.where("kind is not null and context is not null").groupBy("context").agg(F.count_distinct("value").alias("seeds"), F.mode("kind", True).alias("led_to"))
    patterns = stored(seeds.where(F.col("seeds") >= least_seeds), "personal-patterns")
    exact = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"), F.lit(True).alias("exact")))
    if patterns.isEmpty():
        return found.select("doc_id", exact.alias("spans"))

    totals = texts.select("text").mapInArrow(_occurrences(docs.sparkSession.sparkContext.broadcast(bit_table(patterns.select(F.col("context").alias("hash"))))), "context long, total long")
    patterns = stored(patterns.join(totals.groupBy("context").agg(F.sum("total").alias("total")), "context"), "personal-totals")
    # The graph: how often each value follows each pattern. Seeds keep a score of 1.
    edges = each.join(patterns.select("context"), "context").groupBy("context", "value").agg(F.count(F.lit(1)).alias("n"), F.max(F.col("kind").isNotNull().cast("double")).alias("seed"))
    edges = stored(edges, "personal-graph")
    belief = edges.groupBy("value").agg(F.max("seed").alias("belief"))
    for _ in range(rounds):
        confidence = edges.join(belief, "value").groupBy("context").agg(F.sum(F.col("n") * F.col("belief")).alias("known"))
        confidence = confidence.join(patterns, "context").select("context", F.least(F.lit(0.999), F.col("known") / F.col("total")).alias("trust"), "led_to")
        doubt = F.exp(F.sum(F.log(1 - F.col("trust"))))
        belief = stored(edges.join(confidence, "context").groupBy("value").agg(F.greatest(F.max("seed"), 1 - doubt).alias("belief"), F.max_by("led_to", "trust").alias("led_to")), "personal-beliefs")
    new = each.where("kind is null and context is not null").join(patterns.select("context"), "context").join(belief.where(F.col("belief") >= trust), "value")
    new = new.groupBy("row").agg(F.collect_set(F.struct("start", F.col("led_to").alias("kind"), "end", F.lit(False).alias("exact"))).alias("new"))
    return found.join(new, "row", "left").select("doc_id", F.concat(exact, F.coalesce("new", F.array())).alias("spans"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: counts by kind, a digest of the spans found by form, and all spans."""
    return span_report(personal_data(read_table(spark, tables_dir, "documents")), KINDS)
