import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blockreach.functions.numbers import number_or_zero, parse_count, parse_number
from blockreach.operators import scoring

SCORE_CASES = [
    ([], []),
    ([7, 7, 7], [1, 1, 1]),
    ([10, 20, 30, 40, 50], [1, 2, 3, 4, 5]),
    ([1, 2], [3, 5]),
    ([1, 1, 1, 1, 1, 1, 2, 3, 3, 9], [2, 2, 2, 2, 2, 2, 4, 5, 5, 5]),
    ([0, 0, 1, 1, 5], [2, 2, 4, 4, 5]),
    ([1, 1, 1, 1, 5], [3, 3, 3, 3, 5]),
]


def _score(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    out = scoring.with_quintile_scores(df, {"v": "s"}, pct_columns={"v": "p"})
    rows = sorted(out.collect())
    return [r.s for r in rows], [r.p for r in rows]


@pytest.mark.parametrize("values,expected", SCORE_CASES)
def test_score_cases(spark, values, expected):
    scores, _ = _score(spark, values)
    assert scores == expected


def test_text_values_use_number_or_zero(spark):
    df = spark.createDataFrame([(0, "3"), (1, "x"), (2, None), (3, "1")], "i int, t string")
    df = df.select("i", number_or_zero(F.col("t")).alias("v"))
    out = sorted(scoring.with_quintile_scores(df, {"v": "s"}).collect())
    assert [r.s for r in out] == [5, 2, 2, 4]


def _reference_scores(values):
    n = len(values)
    if len(set(values)) <= 1:
        return [1] * n, None
    out = []
    for v in values:
        k = sum(1 for w in values if w == v)
        cum = sum(1 for w in values if w <= v)
        out.append((5 * (2 * cum - k + 1) + 2 * n - 1) // (2 * n))
    return out, None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 40), st.floats(-1e6, 1e9, allow_nan=False, allow_infinity=False)),
                min_size=1, max_size=60))
def test_scores_match_definition_and_laws(spark, values):
    scores, pcts = _score(spark, values)
    expected, _ = _reference_scores([float(v) for v in values])
    assert scores == expected
    n = len(values)
    assert all(0 < p <= 1 for p in pcts)
    assert sum(p * n for p in pcts) == pytest.approx(n * (n + 1) / 2)
    pairs = sorted(zip([float(v) for v in values], scores))
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_approx_scores_stay_close(spark):
    values = [i % 97 for i in range(3000)] + [5] * 700
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "i int, v double")
    exact = {r.i: (r.s, r.p) for r in scoring.with_quintile_scores(df, {"v": "s"}, {"v": "p"}).collect()}
    approx = {r.i: r.a for r in scoring.approx_quintile_scores(df, {"v": "a"}).collect()}
    for i, (s, p) in exact.items():
        if approx[i] != s:
            assert abs(approx[i] - s) == 1
            assert min(abs(p - e) for e in (0.2, 0.4, 0.6, 0.8)) <= 0.01


def test_constant_column_scores_one_in_approx(spark):
    df = spark.createDataFrame([(i, 4.0) for i in range(10)], "i int, v double")
    assert {r.a for r in scoring.approx_quintile_scores(df, {"v": "a"}).collect()} == {1}


NUMBER_CASES = [
    ("07", 7.0), (" 12", 12.0), ("3.0", 3.0), ("1e2", 100.0), ("\t-4 ", -4.0), ("+2.5E1", 25.0),
    ("", None), ("x", None), ("1d", None), ("NaN", None), ("N/A", None), ("-", None),
    ("٣", None), (None, None), ("1,5", None), (".5", None),
]


def test_numeric_rule(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(NUMBER_CASES)], "i int, t string")
    rows = sorted(df.select("i", parse_number(F.col("t")).alias("v"),
                            number_or_zero(F.col("t")).alias("z"),
                            parse_count(F.col("t")).alias("c")).collect())
    for r, (text, expected) in zip(rows, NUMBER_CASES):
        assert r.v == expected, text
        assert r.z == (expected if expected is not None else 0.0)
        assert r.c == (int(expected) if expected is not None and expected == int(expected) else None)
