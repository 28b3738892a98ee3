"""Whitening against a plain eigenvector calculation."""

import numpy as np

from blockreach.llm.whitening import whiten_embeddings, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, index string, whitened int"
ODD = [None, [], [float("nan")] * 5, [None] * 5, [float("inf")] * 5, [1.0, 2.0]]


def test_whitened_vectors_match_a_local_calculation(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)) + 1e6
    x[250:] = x[0]  # repeated rows, in ids too
    rows = [(min(i, 290), v.tolist(), "x", 1) for i, v in enumerate(x)] + [(1000 + i, v, "x", 1) for i, v in enumerate(ODD)]
    found, fit = whitened_vectors(spark.createDataFrame(rows, SCHEMA).repartition(7), components=3, block_rows=32)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, :1:-1] / np.sqrt(values[:1:-1])
    got = found.collect()
    assert len(got) == fit["n"] == 300 and fit["identity_error"] < 1e-6
    assert np.allclose(fit["explained"], values[:1:-1] / values.sum())
    place = {tuple(v): i for i, v in enumerate(x.tolist())}
    for row in got:
        assert np.allclose(np.abs(row["whitened"]), np.abs(want[place[tuple(row["embedding"])]]), atol=1e-5)


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None, "", 0)], [(1, [0.0, 0.0], "", 0)], [(i, [2.0, 1.0], "", 0) for i in range(5)]):
        found, fit = whitened_vectors(spark.createDataFrame(rows, SCHEMA))
        assert fit["explained"] == [] and all(r["whitened"] == [] for r in found.collect())


def test_deviation_is_exact_for_wide_values(spark, tmp_path):
    x = [[0.1, -3.0], [1.5, 2.0], [0.1, -3.0], [7.25, 1e9]]
    spark.createDataFrame([(i, v) for i, v in enumerate(x)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    grid = [[int(np.floor(64 * c)) + 1_000_000 for c in v] for v in x]
    sums = [sum(d) for d in zip(*grid)]
    want = [sum((4 * a - s) ** 2 for a, s in zip(v, sums)) for v in grid]
    found = {r["vec_id"]: r["deviation"] for r in whiten_embeddings(spark, str(tmp_path)).collect()}
    assert found == {i: d if d < 1 << 63 else None for i, d in enumerate(want)} and None in found.values()
