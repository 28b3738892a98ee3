"""Language models, misspellings and source targets against plain calculations."""

import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from blockreach.llm import language_id, mixing, toxicity


def grams(text):
    """Each letter and word end with the three characters before it in its word."""
    for word in text.split():
        padded = "\0\0\0 " + word + " "
        for at in range(4, len(padded)):
            yield padded[at - 3 : at + 1]


class Plain:
    def __init__(self, texts, discount=0.75):
        self.levels, self.discount = {4: Counter(g for t in texts for g in grams(t))}, discount
        for n in (3, 2, 1):
            self.levels[n] = Counter(g[1:] for g in self.levels[n + 1])
        self.contexts = {n: defaultdict(list) for n in self.levels}
        for n, counts in self.levels.items():
            for gram, count in counts.items():
                self.contexts[n][gram[:-1]].append(count)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.levels[1]) + 1000)
        lower, known = self.probability(gram[1:]), self.contexts[len(gram)].get(gram[:-1])
        if not known:
            return lower
        count = self.levels[len(gram)].get(gram, 0)
        return (max(count - self.discount, 0) + self.discount * len(known) * lower) / sum(known)


def test_language_models_match_a_plain_calculation(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(1, 8)))
    texts = {lang: [" ".join(word(letters) for _ in range(30)) for _ in range(20)] for lang, letters in (("x", "abcdeé"), ("y", "aefghñ"))}
    known = spark.createDataFrame([(t, lang) for lang, own in texts.items() for t in own], "text string, lang string")
    models = language_id.learned_models(known)
    asked = ["abc fade", "hhh é ñandu zz", "a", texts["x"][0]]
    found, letters = models.entropies(pa.array(asked))
    for k, lang in enumerate(models.names):
        plain = Plain(texts[lang])
        for i, text in enumerate(asked):
            want = sum(-math.log(plain.probability(g)) for g in grams(text)) / len(text.replace(" ", ""))
            assert found[i, k] == pytest.approx(want, rel=1e-9)


def edits(a, b):
    """Insertions, deletions, replacements and swaps of neighbours between two words."""
    d = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
            if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_misspellings_match_a_plain_edit_distance():
    rng = random.Random(6)
    word = lambda low, high: "".join(rng.choice("abc") for _ in range(rng.randint(low, high)))
    for _ in range(150):
        terms, beginnings = [word(3, 8) for _ in range(4)], [word(4, 5)]
        lexicon = toxicity.Lexicon(terms, beginnings)
        for text in (word(1, 10) for _ in range(60)):
            exact = any(text.startswith(t) for t in terms + beginnings)
            cut = lambda t: text == t[:-1] and t[-1] != t[-2]  # only the last letter is missing
            near = any(len(t) >= 5 and text[0] == t[0] and not cut(t) and edits(text[1:n], t[1:]) <= 1 for t in terms for n in range(1, len(text) + 1))
            assert lexicon.match(text) == (toxicity.EXACT if exact else toxicity.MISSPELLED if near else 0), (terms, beginnings, text)


def test_targets_match_a_plain_reshare(spark, tmp_path):
    rng = random.Random(8)
    sizes = {"a": 20, "b": 3000, "c": 40, "\U0001f600": 500, "￮": 900, None: 60}
    rows = []
    for source, total in sizes.items():
        while total > 0:
            n = min(total, rng.randint(1, 30))
            rows.append((len(rows), " ".join(["w"] * n), source))
            total -= n
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        target.update({s: 3.0 * sizes[s] for s in full} if full else share)
        left -= sum(3 * sizes[s] for s in full)
        free = free - full if full else set()
    source_of = {i: s for i, _, s in rows}
    for r in mixing.mix_documents(spark, str(tmp_path)).collect():
        assert r.target == pytest.approx(target[source_of[r.doc_id]]) and r.source_size == sizes[source_of[r.doc_id]]
