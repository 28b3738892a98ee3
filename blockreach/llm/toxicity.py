"""Toxicity scores from a learned lexicon, matched with misspellings, in context.

The lexicon holds terms that labelled toxic texts share and other texts lack,
and the shortest beginnings that tell them. It is a trie; a word is run through
it by a Levenshtein automaton, which follows all terms within an edit distance
at once, so misspelled and inflected forms are caught. Each hit is judged in its window of words: within quotation
marks it counts as quoted, not as abuse. A logistic model turns the numbers of
exact, misspelled and quoted hits into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.llm.tables import fold, pieces, row_words, stored
from blockreach.session import read_table, ship_package

_LEAST, _MOST = 4, 12  # letters of a stem
_OUTSIDE = re.compile(r"^[\W\d_]+|[\W\d_]+$")
_OPENING, _CLOSING = "\"“„«‘‹", "\"”“»’›"
_QUOTE = re.compile(f"[{_OPENING}{_CLOSING}]")
_AROUND_QUOTES = ".,;:!?()[]*"
EXACT, MISSPELLED = 1, 2


class Lexicon:
    """Terms and beginnings as a trie, walked by a Levenshtein automaton.

    ``beginnings`` must match exactly, and so must terms of fewer than
    ``edits_from`` letters: one edit turns them into common words. What is in
    ``ordinary`` is no misspelling of a term, however close.
    """

    def __init__(self, terms: list[str], beginnings: list[str] = (), ordinary: frozenset[str] = frozenset(), edits_from: int = 5) -> None:
        self.root: dict = {}
        self.ordinary = ordinary
        for stem, edits in [*((b, 0) for b in beginnings), *((t, int(len(t) >= edits_from)) for t in terms)]:
            node = self.root
            for letter in stem:
                node = node.setdefault(letter, {})
            node[""] = max(edits, node.get("", 0))
        self._known: dict[str, int] = {}

    def match(self, word: str) -> int:
        """EXACT if the word begins with an entry, MISSPELLED if it begins with a term after one edit, else 0.

        An edit adds, drops or replaces a letter or swaps two neighbours; the first
        letter has to be right, and a word that only lacks the last one is a word of its
        own: "lose" is not "loser". States are trie nodes with the edits spent so far.
        """
        node = self.root.get(word[:1])
        if node is None:
            return 0
        states, swaps, found = {id(node): (node, 0)}, [], 0
        for at, letter in enumerate(word[1:] + "\0", 1):
            following: dict = {}

            def reach(node: dict, edits: int) -> None:
                if edits <= 1 and (id(node) not in following or following[id(node)][1] > edits):
                    following[id(node)] = (node, edits)

            half, swaps = swaps, []
            for other, node in half:
                if other == letter:
                    reach(node, 1)  # two letters swapped
            for node, edits in states.values():
                if "" in node and edits <= node[""]:
                    if not edits:
                        return EXACT
                    if word[:at] not in self.ordinary:
                        found = MISSPELLED
                if letter in node:
                    reach(node[letter], edits)
                if not edits:
                    reach(node, 1)  # a letter too many
                    for other, child in node.items():
                        if other:
                            reach(child, 1)  # another letter
                            if letter in child:
                                reach(child[letter], 1)  # a letter missing
                                swaps.append((other, child[letter]))
            states = following
            if not states:
                break
        return found

    def kind(self, chunk: str) -> int:
        """As ``match``, of a chunk of text without what surrounds its letters; remembered."""
        if (kind := self._known.get(chunk)) is None:
            if len(self._known) > 500_000:
                self._known.clear()
            kind = self._known[chunk] = self.match(_OUTSIDE.sub("", chunk).lower())
        return kind

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_known": {}}


def quoted_words(words: list[str], window: int) -> np.ndarray:
    """True for words between quotation marks, read from left to right, that open and close within ``window`` words of them."""
    quoted, opened = np.zeros(len(words), bool), None
    for at, word in enumerate(words):
        bare = word.strip(_AROUND_QUOTES)
        if opened is None and bare[:1] and bare[0] in _OPENING:
            opened, bare = at, bare[1:]
        if opened is not None and bare[-1:] and bare[-1] in _CLOSING:
            quoted[max(opened, at - window) : min(at, opened + window) + 1] = True
            opened = None
    return quoted


def features(texts: pa.Array, lexicon: Lexicon, window: int = 12) -> np.ndarray:
    """For each text, the logarithms of its numbers of exact, misspelled and quoted hits, and exact hits per word."""
    words, places, starts = row_words(texts)
    chunks = words.to_numpy(zero_copy_only=False)
    kinds = np.fromiter(map(lexicon.kind, chunks), np.int8, len(chunks))[places]
    marked = np.fromiter(map(bool, map(_QUOTE.search, chunks)), bool, len(chunks))
    out = np.zeros((len(texts), 4))
    hits = np.flatnonzero(kinds)
    rows = np.searchsorted(starts, hits, "right") - 1
    for row in np.unique(rows).tolist():
        own = hits[rows == row]
        quoted = np.zeros(len(own), bool)
        if marked[places[starts[row] : starts[row + 1]]].any():
            quoted = quoted_words(chunks[places[starts[row] : starts[row + 1]]].tolist(), window)[own - starts[row]]
        np.add.at(out, (row, np.where(quoted, 2, kinds[own] - 1)), 1)
    out[:, 3] = out[:, 0] / np.maximum(1, np.diff(starts)) * 100
    return np.log1p(out)


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of every word of each text, once for the text."""
    for batch in pieces(batches, "text", 1 << 20):
        stems, toxic = [], []
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            own = {w[:n] for w in {_OUTSIDE.sub("", w).lower() for w in set((text or "").split())} for n in range(_LEAST, min(len(w), _MOST) + 1)}
            stems += own
            toxic += [label] * len(own)
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array(toxic, pa.int32())], ["stem", "toxic"])


def _close(lexicon: Lexicon):
    """Of a table of stems, those that pass for a misspelled term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([lexicon.match(s) == MISSPELLED for s in batch.column(0).to_pylist()], pa.bool_()))

    return run


def learned_lexicon(known: DataFrame, least_texts: int = 5) -> Lexicon:
    """Stems that at least ``least_texts`` toxic texts of ``known`` (text, toxic) hold and under 2% as many others, for equal numbers of each.

    A stem is a term if no longer one is nearly as frequent: "idiot", not
    "idio". Words close to a term that other texts hold too are ordinary.
    """
    n, toxic = known.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    if not n or not toxic or toxic == n:
        return Lexicon([])
    counts = stored(known.mapInArrow(_stems, "stem string, toxic int").groupBy("stem").agg(F.sum("toxic").alias("t"), F.count(F.lit(1)).alias("n")), "toxicity-stems")
    clean = (F.col("n") - F.col("t")) / (n - toxic)
    good = counts.where((F.col("t") >= max(least_texts, toxic // 200)) & (clean < 0.02 * F.col("t") / toxic))
    rows = good.collect()  # a half per cent of the toxic texts share each, so they are at most some 200 times as many as a text has stems
    texts = {r["stem"]: r["t"] for r in rows}
    whole = set(texts) - {s[:-1] for s, t in texts.items() if t >= 0.9 * texts.get(s[:-1], np.inf)}
    chosen: set[str] = set()
    for stem in sorted(texts, key=len):
        if not any(stem[:k] in chosen for k in range(_LEAST, len(stem))):
            chosen.add(stem)
    terms, beginnings = sorted(whole), sorted(chosen)
    common = counts.where(clean >= 0.2 * F.col("t") / toxic).select("stem").mapInArrow(_close(Lexicon(terms, beginnings)), "stem string")
    return Lexicon(terms, beginnings, frozenset(r["stem"] for r in common.collect()))


def with_misspelled(x: np.ndarray) -> np.ndarray:
    """The rows of ``features``, then each again as if all its exact hits were misspelled.

    Few labelled texts misspell a term, so a model would not learn what that means.
    """
    again = np.zeros_like(x)
    again[:, 1] = np.log1p(np.expm1(x[:, 0]) + np.expm1(x[:, 1]))
    again[:, 2] = x[:, 2]
    return np.vstack((x, again))


def fitted_weights(x: np.ndarray, toxic: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x = np.hstack((x, np.ones((len(x), 1))))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights = model.value
        for batch in pieces(batches, "text"):
            x = features(batch.column(batch.schema.get_field_index("text")), lexicon)
            score = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    return run


def _exampled(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(list(features(batch.column(0), lexicon))), batch.column(1)], ["x", "toxic"])

    return run


def with_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = 20_000) -> DataFrame:
    """``docs`` with a toxicity score from 0 to 1, learned from ``labels`` (doc_id, toxic).

    ``docs`` needs ``doc_id`` and ``text``; its other columns pass through, but a
    column score is replaced. Null and empty texts are scored as texts without
    hits. At most ``labelled_rows`` labels are learned from, chosen by hash; that
    bounds what is broadcast to find their texts and what the model is fitted on.
    """
    ship_package(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    docs = docs.drop("score")
    chosen = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["labelled_id"]).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(labelled_rows)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")
    known = stored(known, "toxicity-labelled")
    lexicon = learned_lexicon(known)
    examples = known.mapInArrow(_exampled(lexicon), "x array<double>, toxic int").toArrow()
    x = np.array(examples.column("x").to_pylist(), np.float64).reshape(-1, 4)
    model = context.broadcast((lexicon, fitted_weights(with_misspelled(x), np.tile(examples.column("toxic").to_numpy(), 2))))
    return docs.mapInArrow(_scored(model), T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    scored = with_toxicity(docs, labels.where(~fold(F.col("doc_id"))))
    return scored.select("doc_id", fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
