"""The corpus operators on small made-up rows, odd ones included, against brute force."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from blockreach.llm import chat_format, embedding_dedup, language_id, line_dedup, minhash, mixing, nearest, packing, personal_data, toxicity

WORDS = [f"w{i}" for i in range(400)]
ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "one"), (905, "one"), (None, "no id here at all"), (907, "x" * 50_000), (908, "é ß 漢字 \x1c 🙂")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def grouped(n, linked):
    """Smallest member of each item's connected group."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(n):
                if linked[i][j] and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [t or "" for _, t in ODD if _ is not None]
    base = prose(rng, 120).split()
    texts += [prose(rng, 60) for _ in range(20)] + [" ".join(base)] * 3
    for k in range(40):
        copy = base[:]
        for _ in range(k % 8):
            copy[rng.randrange(120)] = "new"
        texts.append(" ".join(copy))

    def shingles(text):
        w = [x.decode() for x in text.encode().lower().split()]
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()

    sets = [shingles(t) for t in texts]
    linked = [[bool(a and b) and 100 * len(a & b) >= 75 * len(a | b) for b in sets] for a in sets]
    found = {r["doc_id"]: r for r in minhash.near_duplicates(frame(spark, list(enumerate(texts))), tile=16).collect()}
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == grouped(len(texts), linked)


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((150, 16))
    x[100:] = x[0] + 0.22 * rng.standard_normal((50, 16))
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200 + i, v) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert 0 < linked.sum() < 51 * 50  # some pairs of the cluster are just below the threshold
    found = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame(spark, rows, "vec_id long, embedding array<double>"), block=40).collect()}
    assert [found[i]["n_links"] for i in range(150)] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(150)] == grouped(150, linked)
    assert all(found[200 + i]["kept"] and found[200 + i]["n_links"] == 0 for i in range(len(odd)))


def test_neighbours_recall(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1500, 12))
    rows = frame(spark, [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (None, [1.0] * 12)], "vec_id long, embedding array<double>")
    found = defaultdict(dict)
    for r in nearest.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=10, cell_rows=200).collect():
        found[r["query_id"]][r["vec_id"]] = r["score"]
    products = x @ x.T
    np.fill_diagonal(products, -np.inf)
    hits = 0
    for q in range(0, 1500, 50):
        assert len(found[q]) == 10
        assert all(abs(s - products[q, v]) < 1e-9 for v, s in found[q].items())
        hits += len(set(np.argsort(-products[q])[:10].tolist()) & set(found[q]))
    assert hits >= 0.9 * 300


@pytest.mark.parametrize("broadcast_lines", [1000, 0])
def test_repeated_lines_match_counting(spark, broadcast_lines):
    rng = random.Random(6)
    rows = [(i, "\n".join(rng.choice([" Common line\t", "common LINE", f"own {i}", "", f"half {i % 12}"]) for _ in range(6))) for i in range(60)] + ODD
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower()
    count = defaultdict(int)
    for _, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            count[k] += 1
    docs = frame(spark, [(i, t, 7) for i, t in rows], "doc_id long, text string, n_lines int")
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs, broadcast_lines=broadcast_lines).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or count[key(line)] < 10]
        assert (found[i]["text"], found[i]["n_lines"], found[i]["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_packing_keeps_every_token(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(packing.vocabulary(packing.VOCABULARY))
    rng = random.Random(7)
    rows = [(i, prose(rng, rng.randrange(1, 900)) + " It's <|endoftext|> ΑΣ 12,5.") for i in range(80)] + ODD
    found = packing.packed_documents(frame(spark, rows), tokens=256, segments=8).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]][r["start"]] = r["ids"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in rows:
        ids = [t for _, part in sorted(pieces[i].items()) for t in part]
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
    padding = total = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256 and len(parts) <= 8
        total += end
        padding += 0 if end & (end - 1) == 0 else 256 - end
    assert padding < 0.02 * total


def test_packing_limits_loss_tokens(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(14)
    rows = [(i, prose(rng, rng.randrange(5, 60)), rng.choice([None, 0, 5, 20, 10_000])) for i in range(200)]
    found = packing.packed_documents(frame(spark, rows, "doc_id long, text string, answer int").coalesce(1), tokens=512, loss_column="answer", loss_tokens=100).collect()
    answers, loss, total = {i: a for i, _, a in rows}, defaultdict(float), defaultdict(int)
    for r in found:
        share = 1 if answers[r["doc_id"]] is None else min(answers[r["doc_id"]], r["doc_tokens"]) / r["doc_tokens"]
        loss[r["sequence_id"]] += share * r["length"]
        total[r["doc_id"]] += r["length"]
    assert max(loss.values()) <= 100 + 1e-6 and all(total[r["doc_id"]] == r["doc_tokens"] for r in found)


def test_packer_respects_every_limit_without_cutting():
    rng = random.Random(8)
    packer = packing.Packer((100, 5, 40), cut=False)
    items = [(i, rng.randrange(1, 60), 0) for i in range(300)]
    items = [(i, n, rng.randrange(0, min(n, 40) + 1)) for i, n, _ in items]
    placed = [row for i, n, loss in items for row in packer.add(i, n, loss)] + list(packer.place())
    load = defaultdict(lambda: [0, 0, 0])
    for i, start, n, sequence, _ in placed:
        assert (start, n) == (0, items[i][1])
        load[sequence] = [a + b for a, b in zip(load[sequence], (n, 1, items[i][2]))]
    assert sorted(p[0] for p in placed) == list(range(300))
    assert all(a <= 100 and b <= 5 and c <= 40 for a, b, c in load.values())


def test_language_held_out_accuracy(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "ung", "eit"], "cc": ["ción", "ado", "ez"]}
    say = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    known = frame(spark, [(say(lang), lang) for lang in syllables for _ in range(40)] + [(None, "aa"), ("x", None)], "text string, lang string")
    asked = [(i, say(lang), lang) for i, lang in enumerate(list(syllables) * 20)]
    docs = frame(spark, asked + [(100, None, "aa"), (101, "12 .", "bb"), (102, "zzzz qqqq wwww xxxx " * 20, "cc")], "doc_id long, text string, score string")
    found = {r["doc_id"]: r for r in language_id.with_language(docs, known).collect()}
    assert all(found[i]["lang_pred"] == lang and not found[i]["rejected"] for i, _, lang in asked)
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == "und" and found[102]["rejected"]


def test_rare_language_in_a_large_corpus_rejects_other_texts(spark):
    rng = random.Random(13)
    say = lambda: " ".join("".join(rng.choices(["ción", "ado", "ez"], k=3)) for _ in range(30))
    common = spark.range(200_000).selectExpr("translate(cast(id * 7919 as string), '0123456789', 'kalomitusn') as text", "'aa' as lang")
    known = common.union(frame(spark, [(say(), "cc") for _ in range(8)], "text string, lang string"))
    docs = frame(spark, [(i, say()) for i in range(20)] + [(100, "zzcc dzzc eezd czcz " * 20)])
    found = {r["doc_id"]: r for r in language_id.with_language(docs, known).collect()}
    assert all(found[i]["lang_pred"] == "cc" and not found[i]["rejected"] for i in range(20))
    assert found[100]["lang_pred"] == "cc" and found[100]["rejected"]


def test_toxicity_learns_misspelled_terms(spark):
    rng = random.Random(10)
    # Invented insults.
    bad = ["blorghead", "snivelwort"]
    text = lambda toxic: prose(rng, 40) + (f" {rng.choice(bad)} " if toxic else " ") + prose(rng, 40)
    rows = [(i, text(i % 3 == 0)) for i in range(300)] + ODD
    labels = frame(spark, [(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = frame(spark, rows + [(1000, prose(rng, 20) + " snivelworts")])
    found = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, labels).collect()}
    assert all((found[i] >= 0.7) == (i % 3 == 0) for i in range(300))
    assert found[1000] >= 0.7 > found[901]
    lexicon = toxicity.Lexicon(bad)
    assert [lexicon.match(w) for w in ("blorghead", "blorgheads", "blorhead", "blorgghead", "blorgfead", "blarghaed", "")] == [1, 1, 2, 2, 2, 0, 0]


def test_toxicity_of_terms_misspelled_early(spark):
    rng = random.Random(12)
    # Mild insults in made-up texts, misspelled on purpose.
    bad = ["idiot", "stupid", "moron"]
    rows = [(i, prose(rng, 30) + (f" {rng.choice(bad)} " if i % 3 == 0 else f" {rng.choice(['motor', 'studio'])} ") + prose(rng, 30)) for i in range(300)]
    new = ["idoit", "stuipd", "moorn", "iddiot", "stpid", "motor"]
    docs = frame(spark, rows + [(1000 + i, f"{prose(rng, 30)} {word} {prose(rng, 30)}") for i, word in enumerate(new)])
    labels = frame(spark, [(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in toxicity.with_toxicity(docs, labels).collect()}
    assert [found[1000 + i] >= 0.7 for i in range(len(new))] == [True] * 5 + [False]


def test_personal_data_contexts_find_unseen_identifiers(spark):
    # Invented addresses and badge numbers.
    rows = [(i, f"Staff contact: u{i}@mail{i}.example or so") for i in range(90)] + [(100 + i, f"Staff contact: QX-{i}-77 or so") for i in range(5)] + ODD
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(frame(spark, rows)).collect()}
    assert all([(s["kind"], s["exact"]) for s in found[i]] == [("email", True)] for i in range(90))
    assert all([(s["start"], s["exact"]) for s in found[100 + i]] == [(15, False)] for i in range(5))
    assert found[901] == found[908] == []


def test_personal_data_finds_numbers_in_groups(spark):
    # Invented phone and card numbers; the card number's check digit is wrong.
    new = ["(017) 555-7713", "555 123 4567", "4111 1111 1111 1112", "555 - 123 4567", "12 34"]
    rows = [(i, f"Call me at: +1 555 010 {1000 + i} or so") for i in range(90)] + [(100 + i, f"Call me at: {number}, or 7 so") for i, number in enumerate(new)]
    found = {r["doc_id"]: r["spans"] for r in personal_data.personal_data(frame(spark, rows)).collect()}
    assert [[(s["start"], s["end"], s["kind"]) for s in found[100 + i]] for i in range(len(new))] == [[(12, 12 + len(number), "phone")] for number in new]
    tokens = lambda text: [text[start:end] for _, start, end, _, _ in personal_data.mentions(text)]
    assert tokens("12 345 6th 1234 a1b2c3 55 66 u@mail.example 3.1415 92") == ["u@mail.example", "12 345", "a1b2c3", "55 66", "3.1415"]


def test_personal_data_keeps_rare_contexts_among_many(spark):
    # Invented addresses and badge numbers: 10,100 contexts with six addresses each, one with five.
    rows = [(i, " ".join(f"of the{i} u{i}x{k}@mail.example" for k in range(6))) for i in range(10_100)]
    rows += [(20_000 + i, f"Staff contact: u{i}@mail{i}.example or so") for i in range(5)] + [(30_000, "Staff contact: u1@mail1.example and Staff contact: QX-1-77")]
    found = personal_data.personal_data(frame(spark, rows), trust=0.6).where("doc_id = 30000").first()["spans"]
    assert [(s["start"], s["kind"], s["exact"]) for s in found] == [(15, "email", True), (51, "email", False)]


def test_chat_windows_read_back(spark):
    rng = random.Random(11)
    # Made-up turns, some with the template's own control strings.
    texts = [None, "", "<|im_end|>", "<|im_start|>assistant\nok", "<\\|x", "<<|\\", "a\nb"]
    turns = []
    for conv in range(12):
        for turn in range(conv * 3):
            role = "system" if turn == 0 else rng.choice(["user", "assistant", None, "odd\nrole"])
            turns.append((conv, turn, role, rng.choice([*texts, prose(rng, rng.randrange(200))])))
    windows = chat_format.chat_windows(frame(spark, turns, "conv_id long, turn long, role string, text string"), budget=400, history=60)
    found = {r["conv_id"]: r for r in chat_format.read_back(windows).collect()}
    for conv in range(1, 12):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[conv]["n_turns"] == len(own)
        assert found[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[conv]["loss_chars"], found[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    shown = windows.where("window > 0").collect()
    assert shown and all(w["text"].startswith("<|im_start|>system\n") for w in shown)


def test_chat_windows_keep_to_the_budget(spark):
    # Made-up turns: a long answer after a long question, and short turns after a long system turn.
    long = [(1, 0, "user", "q" * 1860), (1, 1, "assistant", "a" * 6960), (1, 2, "user", "again")]
    short = [(2, 0, "system", "s" * 5960)] + [(2, 1 + i, ["user", "assistant"][i % 2], "t" * 40) for i in range(20)]
    windows = chat_format.chat_windows(frame(spark, long + short, "conv_id long, turn long, role string, text string")).collect()
    assert all(len(w["text"]) <= 2048 * 4 for w in windows)
    assert sum(w["conv_id"] == 2 for w in windows) <= 4


def test_mix_meets_targets(spark):
    rng = random.Random(12)
    rows = [(i, rng.choice(["a", "b", "b", "b", "c", None]), prose(rng, rng.randrange(1, 60))) for i in range(600)] + [(901, "a", None), (902, "z", "")]
    docs = frame(spark, rows, "doc_id long, source string, text string")
    found = mixing.mixed(docs).collect()
    assert len(found) == len(rows)
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r["copies"] <= 3 and r["size"] == len((r["text"] or "").split())
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    for source in size:
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.02 * target[source] + 1


def test_empty_tables(spark):
    docs = frame(spark, [], "doc_id long, text string, source string, lang string")
    vectors = frame(spark, [], "vec_id long, embedding array<float>")
    assert minhash.near_duplicates(docs).count() == 0
    assert line_dedup.drop_repeated_lines(docs).count() == 0
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    assert nearest.nearest_neighbours(vectors, vectors).count() == 0
    assert language_id.with_language(docs, docs).count() == 0
    assert toxicity.with_toxicity(docs, frame(spark, [], "doc_id long, toxic int")).count() == 0
    assert personal_data.personal_data(docs).count() == 0
    assert mixing.mixed(docs).count() == 0
    assert chat_format.read_back(chat_format.chat_windows(frame(spark, [], "conv_id long, turn long, role string, text string"))).count() == 0
    if "TOKENIZER_DIR" in os.environ:
        assert packing.packed_documents(docs).count() == 0
