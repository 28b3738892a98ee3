"""Corpus operators on rows that are easily miscounted: repeated ids, mixed dimensions, ties, quotations."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from blockreach.llm import embedding_dedup, minhash, nearest, toxicity


def test_a_text_outlives_a_near_copy_with_its_id(spark):
    rng = random.Random(1)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(40))
    a, b, c = text(), text(), text()
    rows = [(1, a, "x"), (5, b, "x"), (5, a + " end", "y"), (5, b.upper(), "z"), (None, c, "x"), (None, None, "x"), (7, c, "x"), (8, "", "x"), (8, None, "x"), (9, "hi", "x")]
    kept = minhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, node string")).collect()
    assert sorted((r["doc_id"] or 0, (r["text"] or "").lower()) for r in kept) == sorted([(1, a), (5, b), (0, ""), (7, c), (8, ""), (9, "hi")])


def test_links_of_mixed_dimensions(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((3000, 8)))]
    for pair in range(20):
        rows += [(10_000 + 2 * pair + k, [1.0] * (10 + pair)) for k in (0, 1)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block=500)
    links = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.where("vec_id >= 10000").collect()}
    assert links == {i: (1, i - i % 2) for i in range(10_000, 10_040)}


def test_neighbours_with_ties_and_few_candidates(spark):
    rows = [(i, [1.0, 0.0]) for i in range(30)] + [(30, [0.0, 1.0]), (31, [0.0, 0.0]), (32, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in nearest.nearest_neighbours(table, table.where("vec_id % 10 = 0"), k=5).orderBy("rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert found[0] == [(i, 1.0) for i in (1, 2, 3, 4, 5)] and found[10] == found[20] == [(i, 1.0) for i in range(5)]
    assert found[30] == [(i, 0.0) for i in range(5)]
    few = nearest.nearest_neighbours(table.where("vec_id >= 28"), table.where("vec_id = 30"), k=5).collect()
    assert [(r["rank"], r["vec_id"]) for r in few] == [(1, 28), (2, 29)]


def test_quotations_are_read_from_left_to_right():
    # An invented insult.
    texts = {'"hello" you blorghead "bye"': 0, 'she said "what a blorghead"': 2, '"blorghead!" he said': 2, 'you (“blorghead”), they say': 2, '"you blorghead': 0, '"' + "so " * 30 + 'blorghead ' + "so " * 30 + '"': 0}
    found = toxicity.features(pa.array(list(texts)), toxicity.Lexicon(["blorghead"]))
    assert [int(row[:3].argmax()) for row in found] == list(texts.values())
    assert (np.count_nonzero(found[:, :3], axis=1) == 1).all()


def test_quoted_and_meant_insults_score_apart(spark):
    rng = random.Random(3)
    prose = lambda: " ".join(f"w{rng.randrange(400)}" for _ in range(30))
    rows = [(i, f"{prose()} {['blorghead', 'kind', '“what a day” said'][i % 3]} {prose()}") for i in range(300)]
    docs = spark.createDataFrame(rows + [(1000, 'she said "what a blorghead"'), (1001, '"hello" you blorghead "bye"'), (1001, '"hello" you blorghead "bye"')], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = toxicity.with_toxicity(docs, labels)
    scores = defaultdict(list)
    for r in found.where("doc_id >= 1000").collect():
        scores[r["doc_id"]].append(r["score"])
    assert len(scores[1001]) == 2 and min(scores[1001]) >= 0.7 > scores[1000][0]
