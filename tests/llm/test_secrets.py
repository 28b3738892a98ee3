"""Secret scans against the plain patterns, and through assignments. All credentials are made up for the tests."""

import random
import re

from blockreach.llm.secrets import exact_spans, scored_literals, secrets

PATTERNS = [
    (r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
]


def test_spans_match_the_patterns():
    rng = random.Random(4)
    parts = ["password", "Token", "SECRET", "api_key", "apikey", "tokeN", "ſecret", "=", ":", " ", "  ", '"', "'", "abc", "x9/+=", "AKIA", "ABCDEFGH", "01234567", "deadbeef", "é", "\n", "G"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        want = sorted((m.start(), kind, m.end()) for kind, (pattern, keeps) in enumerate(PATTERNS) for m in re.finditer(pattern, text) if keeps(m))
        assert exact_spans(text) == want, text


def found(text):
    return {text[start:end] for (start, end), score in scored_literals(text).items() if score >= 0.5}


def test_literals_reach_sensitive_names():
    assert found('db_pass = "p4ssw0rdz9"') == {"p4ssw0rdz9"}
    assert found("conn.password = OTHER\nOTHER = 'q1w2e3r4t5'") == {"q1w2e3r4t5"}
    assert found('A = "k2j3h4g5f6"\nB = A\nC = B\nclientSecret = C + "-x9y8z7w6"\nC = A') == {"k2j3h4g5f6", "-x9y8z7w6"}
    assert found('setenv("STRIPE_KEY", "sk_live_99aabbccddeeff")') == {"sk_live_99aabbccddeeff"}
    assert found("auth: ${BASE}\nBASE=zz91kk82jj73") == {"zz91kk82jj73"}
    assert found('run = "mysql --opt; pwd=u7y6t5r4e3"') == {"u7y6t5r4e3"}
    assert found("x = passphrase = 'm4n5b6v7c8'") == {"m4n5b6v7c8"}


def test_other_literals_are_left_alone():
    for text in ('token_count = "1234567890"', "the password: please ask at the desk", 'build = "9f8e7d6c5b4a3"', "secret = secret", 'title = "a token: of love"', "a = b\nb = a\npassword = a"):
        assert found(text) == set(), text


def test_values_are_secret_in_every_text(spark):
    value = "9f8E7d6C5b4A-3z2Y1x"
    rows = [(1, f'clientCredential = "{value}"', "x"), (2, f'build = "{value}"', "x"), (2, f'build = "{value}"', "x"), (3, 'build = "another-9f8E7d6C5b"', "x"), (None, f"é token = {value}", "x"), (5, None, ""), (6, "", ""), (7, "a=" * 200_000, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    got = sorted(((r["doc_id"] or 0, [tuple(s) for s in r["spans"]]) for r in secrets(table).collect()))
    assert got == [
        (0, [(2, "assign", 29, True)]), (1, [(20, "assign", 39, False)]), (2, [(9, "assign", 28, False)]), (2, [(9, "assign", 28, False)]), (3, []), (5, []), (6, []), (7, [])]
    assert secrets(table.limit(0)).count() == 0
