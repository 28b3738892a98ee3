"""Secrets in texts: fixed patterns, and literals that reach a sensitive name.

Access keys, long hexadecimal strings and values given to a few well-known names
are found by their form. Beyond those, lines of source code and configuration are
read as assignments of expressions to names. From each sensitive name, such as
``dbPassword``, the search follows the names in its expressions to the literals
that end up in it. A literal scores as high as the name is sensitive and the
literal looks random. Constants also pass between texts: a value that is a secret
in one text is a secret under any name in another.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockreach.llm.tables import pieces, span_report, stored
from blockreach.session import read_table, ship_package

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# What a text must hold to have any assignment or pattern.
_WORTH_READING = r"""[=:>]|["'],|["'] +,|AKIA[A-Z0-9]{16}|[0-9a-f]{24}"""

# A name, perhaps quoted or in brackets, and what ties it to a value: name = x, "name": x, name => x, set("name", x), <name>x.
_TARGET = re.compile(r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)(?:["'\]]{0,3}[ \t]*(?::=|=>|[=:>](?!=))|["'][ \t]*,)""", re.ASCII)
# A quoted literal, a reference like ${NAME}, or a bare value or name; then perhaps an operator that adds another one.
_TERM = re.compile(
    r"""[ \t]*(?:"(?P<double>(?:[^"\\\n]|\\[^\n])*+)"|'(?P<single>(?:[^'\\\n]|\\[^\n])*+)'|\$\{?(?P<reference>\w++)\}?|(?P<bare>[^\s"'`,;(){}<>|&=+\[\]]++(?:[+=]++(?!\w))?))[ \t]*(?P<more>\+|\|\||(?P<target>:=|[=:]|)(?!=))""", re.ASCII)
_NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How sensitive a name is that has one of these words.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "credential": 1.0, "credentials": 1.0, "apikey": 1.0,
    "bearer": 0.9, "pass": 0.8, "auth": 0.7, "key": 0.7, "pin": 0.6, "salt": 0.6, "signature": 0.6,
}
# Names that end in one of these words describe a secret and don't hold it.
_DESCRIBES = {"count", "length", "size", "type", "name", "id", "field", "url", "uri", "path", "file", "hint", "label", "policy", "expiry", "ttl", "limit", "index", "column"}
_RANDOM_BITS = 36


def sensitivity(name: str) -> float:
    """How likely a name is to hold a secret, from 0 to 1."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    return 0.0 if not words or words[-1] in _DESCRIBES else max(_SENSITIVE.get(w, 0.0) for w in words)


def randomness(literal: str) -> float:
    """From 0 to 1, by length and variety; less without digits, and 0 for short literals and those with spaces."""
    if len(literal) < 6 or any(map(str.isspace, literal)):
        return 0.0
    bits = -sum(n * math.log2(n / len(literal)) for n in Counter(literal).values())
    return min(1.0, bits / _RANDOM_BITS) * (1.0 if any(map(str.isdigit, literal)) else 0.6)


def _assignments(text: str) -> tuple[dict[str, list[tuple[int, int]]], dict[str, set[str]]]:
    """The literals (start, end) and the names that stand in the expressions of each name."""
    literals, names, bare = defaultdict(list), defaultdict(set), []
    unread = [(0, len(text))]
    while unread:
        at, end = unread.pop()
        while target := _TARGET.search(text, at, end):
            name, at = target[1].rpartition(".")[2], target.end()
            while term := _TERM.match(text, at, end):
                kind = next(k for k in ("double", "single", "reference", "bare") if term[k] is not None)
                at = term.end()
                if kind == "reference":
                    names[name].add(term[kind])
                elif kind == "bare":
                    bare.append((name, term.span(kind)))
                    if term["target"]:  # a = b = c: read on from b
                        at = term.start(kind)
                else:
                    literals[name].append(term.span(kind))
                    unread.append(term.span(kind))  # may hold assignments itself, like a command or a connection string
                if not term["more"] or term["target"]:
                    break
    assigned = {*literals, *names, *(name for name, _ in bare)}
    for name, (start, end) in bare:
        other = text[start:end].rpartition(".")[2]
        if other in assigned and other != name:
            names[name].add(other)
        elif not text[start:end].isalpha():  # a bare word is prose or a name from elsewhere
            literals[name].append((start, end))
    return literals, names


def scored_literals(text: str) -> dict[tuple[int, int], float]:
    """Each literal's score by the most sensitive name that it reaches."""
    literals, names = _assignments(text)
    reached: dict[str, float] = {}
    # Most sensitive names first, so each name is visited once, with its highest score.
    for score, source in sorted(((sensitivity(name), name) for name in {*literals, *names}), reverse=True):
        waiting = [source]
        while waiting:
            name = waiting.pop()
            if name not in reached:
                reached[name] = score
                waiting += names.get(name, ())
    out: dict[tuple[int, int], float] = {}
    for name, spans in literals.items():
        for start, end in spans:
            out[start, end] = max(out.get((start, end), 0.0), reached[name] * randomness(text[start:end]))
    return out


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of everything found by form, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), kind, m.end()) for kind, pattern in ((1, _ACCESS), (2, _HEX)) for m in pattern.finditer(text)]
    return sorted(found)


def _found(trust: float):
    span = pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("exact", pa.bool_())])
    literal = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()), ("secret", pa.bool_()), ("shown", pa.bool_())])

    def read(text: str) -> tuple[list[dict], list[dict]]:
        exact = exact_spans(text)
        spans = [{"start": s, "kind": KINDS[k], "end": e, "exact": True} for s, k, e in exact]
        literals, at, last = [], 0, 0
        for (start, end), score in sorted(scored_literals(text).items()):
            while at < len(exact) and exact[at][0] < end:
                last, at = max(last, exact[at][2]), at + 1
            shown = last > start  # within a span found by form
            if score >= trust and not shown:
                spans.append({"start": start, "kind": KINDS[0], "end": end, "exact": False})
            if score >= trust or randomness(text[start:end]) == 1:
                literals.append({"start": start, "end": end, "value": xxhash.xxh64_intdigest(text[start:end]) - (1 << 63), "secret": score >= trust, "shown": shown or score >= trust})
        return spans, literals

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts = batch.column(1).fill_null("")
            worth = pc.match_substring_regex(texts, _WORTH_READING).to_pylist()
            rows = [read(texts[i].as_py()) if w else ([], []) for i, w in enumerate(worth)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in rows], pa.list_(span)), pa.array([v for _, v in rows], pa.list_(literal))], ["doc_id", "spans", "literals"])

    return run


def secrets(docs: DataFrame, trust: float = 0.5) -> DataFrame:
    """The secrets of each text: (doc_id, spans), spans an array of (start, kind, end, exact), ends exclusive, in characters.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has no spans; repeated rows give a row each. Spans found by form are
    always kept; literals with a score of ``trust`` or more come as kind ``assign``
    unless they overlap one of those.
    """
    ship_package(docs.sparkSession)
    kinds = "spans array<struct<start:long,kind:string,end:long,exact:boolean>>, literals array<struct<start:long,end:long,value:long,secret:boolean,shown:boolean>>"
    found = docs.select("doc_id", "text").mapInArrow(_found(trust), f"doc_id long, {kinds}")
    found = stored(found.select(F.monotonically_increasing_id().alias("row"), "*"), "secrets")
    literals = found.select("row", F.explode("literals").alias("l")).select("row", "l.*")
    known = literals.where("secret").select("value").distinct()
    new = literals.where("not shown").join(known, "value").groupBy("row").agg(
        F.collect_set(F.struct("start", F.lit(KINDS[0]).alias("kind"), "end", F.lit(False).alias("exact"))).alias("new"))
    return found.join(new, "row", "left").select("doc_id", F.concat("spans", F.coalesce("new", F.array())).alias("spans"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts by kind, a digest of the spans found by form, and all spans."""
    return span_report(secrets(read_table(spark, tables_dir, "documents")), KINDS)
