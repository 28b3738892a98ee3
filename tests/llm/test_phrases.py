"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from blockreach.llm.phrases import HatTrie, collocations


def plain(rows, longest, least, covered):
    counts, words, lower = defaultdict(Counter), Counter(), {i: i + 32 for i in range(65, 91)}
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    out = set()
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= covered * n[p[i : i + k]]}
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                out.add((lang, " ".join(p), a, n[p[:k]], n[p[k:]], words[lang], score))
    return out


@pytest.mark.parametrize("longest, burst, most", [(2, 1 << 17, 1 << 21), (3, 50, 300), (4, 50, 300)])
def test_collocations_match_plain_counting(spark, longest, burst, most):
    rng = random.Random(3)
    words = ["New", "york", "CITY", "é", "漢字", "of", "the", "\x1c", "a-b"] + [f"w{i}" for i in range(30)]
    joints = [" "] * 12 + ["  ", "\t", ". ", "\n", "\r", ";"]
    text = lambda: "".join(rng.choice(words[: rng.choice([4, 9, 39])]) + rng.choice(joints) for _ in range(rng.randrange(120)))
    rows = [(text(), rng.choice(["en", "en", "en", None, "", "x\ty"])) for _ in range(400)]
    rows += [(None, "en"), ("", None), (" \t.,", "en"), ("one", "zz"), ("new york " * 5000, "en")] + [("the very same text here", "en")] * 30
    docs = spark.createDataFrame([(t, g, 1, "") for t, g in rows], "text string, lang string, n int, phrase string").repartition(5)
    found = collocations(docs, longest=longest, burst=burst, most=most)
    assert {tuple(r) for r in found.collect()} == plain(rows, longest, 10, 50)


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([(None, None), ("a b", "en")], "text string, lang string")).count() == 0


def test_trie_spills_every_count_in_sorted_runs():
    rng = np.random.default_rng(2)
    trie, want, got = HatTrie(burst=40, most=200), Counter(), Counter()
    for _ in range(30):
        keys = rng.integers(0, 12, 100) << 32 | rng.zipf(1.3, 100) % 500
        want.update(keys.tolist())
        trie.add(keys)
        for run, counts in trie.spilled(0 if _ == 29 else None):
            assert (np.diff(run) > 0).all()
            got.update(dict(zip(run.tolist(), counts.tolist())))
    assert got == want and len(trie.lows) > 5
