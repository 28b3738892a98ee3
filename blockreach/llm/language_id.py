"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the letters within words: the probability of a
letter after up to three before it, where a word starts and ends with a space.
N-gram counts are summed over all texts that name their language; the model's
tables are arrays sorted by n-gram hash. A text gets the language of the lowest
cross-entropy per letter. It is rejected if even that one is higher than texts
of the language ever are, by a limit calibrated on all its known texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockreach.llm.tables import fold, pieces, row_words, stored
from blockreach.llm.word_sets import mixed
from blockreach.session import read_table, ship_package

ORDER = 4
UNKNOWN = "und"
_BITS = np.uint64(21)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of all words (one row of ORDER code points for each letter and word end; 0 before the word), and the word of each."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"\P{L}+", "")
    text = np.frombuffer((" " + " ".join(plain.to_numpy(zero_copy_only=False)) + " ").encode("utf-32-le"), np.uint32)
    grams = np.zeros((len(text), ORDER), np.uint32)
    grams[:, -1] = text
    within = np.ones(len(text), bool)
    for k in range(1, ORDER):
        within[:k] = False
        grams[k:, -1 - k] = np.where(within[k:], text[:-k], 0)
        within &= grams[:, -1 - k] != 32  # what precedes a word's opening space belongs to another word
    word = np.cumsum(text == 32) - 1
    word[text == 32] -= 1  # a closing space ends the word before it
    keep = (word >= 0) & ~((grams[:, -1] == 32) & (grams[:, -2] == 32))
    return grams[keep], word[keep]


def _packed(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    wide = grams.astype(np.uint64)
    return (wide[:, 0] << _BITS | wide[:, 1]).view(np.int64), (wide[:, 2] << _BITS | wide[:, 3]).view(np.int64)


def _hashes(grams: np.ndarray) -> np.ndarray:
    """One hash for each row of code points, whatever its length."""
    out = np.full(len(grams), grams.shape[1], np.uint64)
    for column in grams.T:
        out = mixed(out + column.astype(np.uint64))
    return out


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in each batch."""
    for batch in pieces(batches, "text"):
        for lang in pc.unique(batch.column(1)).to_pylist():
            words, places, _ = row_words(batch.column(0).filter(pc.equal(batch.column(1), lang)))
            grams, word = _letters(words)
            left, right = _packed(grams)
            keys = mixed(left.view(np.uint64)) + right.view(np.uint64)
            _, first, at = np.unique(keys, return_index=True, return_inverse=True)
            n = np.bincount(at, np.bincount(places, minlength=len(words))[word]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(first), pa.string()), pa.array(left[first]), pa.array(right[first]), pa.array(n)], ["lang", "left", "right", "n"])


class KneserNey:
    """One language's model: for each order the n-grams' probabilities and the contexts' back-off weights."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, discount: float = 0.75) -> None:
        self.tables = []
        levels = [(grams, counts.astype(np.float64))]
        while levels[-1][0].shape[1] > 1:
            # Lower orders count in how many different contexts an n-gram occurs.
            shorter, n = np.unique(levels[-1][0][:, 1:], axis=0, return_counts=True)
            levels.append((shorter, n.astype(np.float64)))
        self.floor = 1 / (len(levels[-1][0]) + 1000)
        for grams, n in reversed(levels):
            contexts, at = np.unique(_hashes(grams[:, :-1]), return_inverse=True)
            total = np.bincount(at, n)
            weight = discount * np.bincount(at) / total
            p = (n - discount) / total[at] + weight[at] * self.probabilities(grams[:, 1:])
            keys = _hashes(grams)
            order = np.argsort(keys)
            self.tables.append((keys[order], p[order], contexts, weight))

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Probability of each row's last letter after the others."""
        p = np.full(len(grams), self.floor)
        for k, (keys, known, contexts, weight) in enumerate(self.tables[: grams.shape[1]], 1):
            part = grams[:, -k:]
            for sorted_keys, values, wanted, exact in ((contexts, weight, _hashes(part[:, :-1]), False), (keys, known, _hashes(part), True)):
                at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
                found = sorted_keys[at] == wanted
                p[found] = values[at[found]] * (1 if exact else p[found])
        return p


class LanguageModels:
    """Models by language, and for each the usual cross-entropy of its texts."""

    def __init__(self, models: dict[str, KneserNey]) -> None:
        self.names, self.models = list(models), list(models.values())
        self.usual = np.zeros(len(self.names))
        self.spread = np.full(len(self.names), np.inf)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per letter of each text in each language, and each text's number of letters."""
        words, places, starts = row_words(texts)
        grams, word = _letters(words)
        left, right = _packed(grams)
        _, first, at = np.unique(mixed(left.view(np.uint64)) + right.view(np.uint64), return_index=True, return_inverse=True)
        letters = np.bincount(word, grams[:, -1] != 32, len(words))
        ends = np.concatenate(([0], np.cumsum(letters[places])))
        n = ends[starts[1:]] - ends[starts[:-1]]
        out = np.zeros((len(texts), len(self.models)))
        for k, model in enumerate(self.models):
            bits = np.bincount(word, -np.log(model.probabilities(grams[first]))[at], len(words))
            sums = np.concatenate(([0], np.cumsum(bits[places])))
            out[:, k] = (sums[starts[1:]] - sums[starts[:-1]]) / np.maximum(n, 1)
        return out, n

    def calibrate(self, known: DataFrame) -> None:
        """Sets the limits of rejection well above what 999 of 1,000 known texts of each language reach.

        All of ``known`` (text, lang) counts, so a rare language is judged as
        well in a large corpus as in a small one, and a few wrong labels don't matter.
        """
        models = known.sparkSession.sparkContext.broadcast(self)
        own = stored(known.mapInArrow(_own_entropies(models), "lang string, entropy double, n double"), "language-entropies")
        usual = own.groupBy("lang").agg((F.sum(F.col("entropy") * F.col("n")) / F.sum("n")).alias("usual"))
        off = F.abs(F.col("entropy") - F.col("usual")) * F.sqrt("n")
        limits = own.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual"), F.percentile_approx(off, 0.999))
        for lang, mean, most in limits.collect():
            k = self.names.index(lang)
            self.usual[k], self.spread[k] = mean, 1.5 * max(1.0, most)

    def predict(self, texts: pa.Array) -> pa.RecordBatch:
        entropy, n = self.entropies(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(best))
        odds = np.exp((entropy[rows, best][:, None] - entropy) * np.sqrt(n)[:, None])
        score = np.where(n > 0, 1 / odds.sum(axis=1), 0)
        high = entropy[rows, best] > self.usual[best] + self.spread[best] / np.sqrt(np.maximum(n, 1)) + 0.25
        names = [self.names[b] if m else UNKNOWN for b, m in zip(best, n)]
        return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(high | (n == 0))], ["lang_pred", "score", "rejected"])


def _own_entropies(models):
    """Cross-entropy of each text with letters in the language it names."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        single = {name: LanguageModels({name: model}) for name, model in zip(models.value.names, models.value.models)}
        for batch in pieces(batches, "text"):
            for lang in pc.unique(batch.column(1)).to_pylist():
                if lang in single:
                    entropy, n = single[lang].entropies(batch.column(0).filter(pc.equal(batch.column(1), lang)))
                    some = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * int(some.sum()), pa.string()), pa.array(entropy[some, 0]), pa.array(n[some].astype(np.float64))], ["lang", "entropy", "n"])

    return run


def learned_models(known: DataFrame) -> LanguageModels:
    """Models of every language named in ``known`` (text, lang), from all n-grams of all its texts.

    A model grows with the number of different letter sequences, which levels off
    as a corpus grows: few of a language's possible sequences occur in its words.
    """
    known = known.select("text", "lang").where("text is not null and lang is not null")
    counts = known.mapInArrow(_counted, "lang string, left long, right long, n long").groupBy("lang", "left", "right").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    models = {}
    for lang in sorted(pc.unique(rows.column("lang")).to_pylist()):
        own = rows.filter(pc.equal(rows.column("lang"), lang))
        left, right = (own.column(c).to_numpy() for c in ("left", "right"))
        mask = (1 << int(_BITS)) - 1
        models[lang] = KneserNey(np.stack([left >> 21, left & mask, right >> 21, right & mask], axis=1).astype(np.uint32), own.column("n").to_numpy())
    found = LanguageModels(models)
    if models:
        found.calibrate(known)
    return found


def _predicted(models):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            at = batch.schema.get_field_index("text")
            new = models.value.predict(batch.column(at))
            yield pa.RecordBatch.from_arrays([*batch.columns, *new.columns], [*batch.schema.names, *new.schema.names])

    return run


def with_language(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``docs`` with the language of each text, learned from ``known`` (text, lang).

    Adds lang_pred, score (0 to 1, how clearly the language leads) and rejected;
    columns of ``docs`` with these names are replaced, all others pass through.
    Only the text decides. A text that is null or has no letter, or any text when
    nothing is known, gets ``und`` with score 0 and is rejected.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score", "rejected")
    models = learned_models(known)
    if not models.names:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    schema = T.StructType([*docs.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return docs.mapInArrow(_predicted(docs.sparkSession.sparkContext.broadcast(models)), schema)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"))
    found = with_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
