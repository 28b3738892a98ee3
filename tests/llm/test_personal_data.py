"""Personal data by form, against the plain patterns. All addresses and numbers are made up."""

import random
import re

from blockreach.llm.personal_data import exact_spans, mentions, personal_data


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


digits = lambda m: re.sub("[^0-9]", "", m[0])
PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
]


def test_spans_match_the_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "@x.y", ".", "-", "+", " ", "1", "25", "255", "4111", "1111", "(", ")", "é", "\n", "%", "0000"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, keeps) in enumerate(PATTERNS) for m in re.finditer(pattern, text) if keeps(m))
        assert exact_spans(text) == want, text


def test_long_texts_take_time_in_proportion():
    assert exact_spans("@name.x " * 300_000) == []
    assert len(mentions("u@name.x " * 100_000)) == 100_000


def test_repeated_rows_and_other_columns(spark):
    rows = [(1, "u@mail.example", "a")] * 3 + [(None, "10.0.0.1", "b"), (2, None, "c")]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string, mentions string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in got) == [(0, 1), (1, 1), (1, 1), (1, 1), (2, 0)]
