"""Quality rules, the filter audit and vector codes against plain Python versions.

All texts and vectors are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from ctrflow.llm import filter_audit, quality_rules, vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e", "a b c d e f a b c d e", "x " * 40, "same line\nsame line\n\nsame line \nother",
             "Ünï cødé | # $ ok", "a b c d e a b c d e a b c d e tail", "q\x0bw\x0ce\rr", "end\n", "1 2 3 4 5 6 7 8 9 10 11"]


def counts_of(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_text_statistics(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [" ".join(rng.choice("abc") for _ in range(rng.randrange(60))) for _ in range(200)] + ["word " * 30_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, words int")
    got = {r.id: tuple(r[c] for c in quality_rules.COUNTS) for r in quality_rules.text_statistics(docs).collect()}
    assert got == {i: counts_of(t) for i, t in enumerate(texts)}


def test_rules_hold_on_unseen_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9)))
    kinds = [lambda w: w, lambda w: w, lambda w: w, lambda w: w + "%%", str.upper]
    rows = [(i, " ".join(kinds[i % 5](word()) for _ in range(rng.randrange(20, 80)))) for i in range(1500)] + [(None, None), (1, "short")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 5 < 3)) for i in range(1000)] + [(1001, None)], "doc_id bigint, quality int")
    result = quality_rules.judge_quality(docs, labels).collect()
    judged = {r.doc_id: r.kept for r in result if r.n_words >= 10}
    assert sum(judged[i] == (i % 5 < 3) for i in range(1000, 1500)) >= 490
    assert [r.base_failed for r in result if r.n_words < 10] == [True, True] and len(result) == len(rows)
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0))
    assert unlabelled.filter("kept = base_failed").count() == 0
    assert quality_rules.judge_quality(docs.limit(0), labels).count() == 0


def audit_by_hand(rows, labels):
    """Every order applied to every row, one filter after the other."""
    texts = {}
    for key, text, _ in rows:
        texts.setdefault(text or "", []).append(key)

    def fails(key, text):
        text = text or ""
        words = WORD.findall(text)
        ids = [k for k in texts[text] if k is not None]
        copy = bool(ids) and (key is None or min(ids) < key)
        return {f for f, x in zip("ABCDE", (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                                            100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), copy)) if x}
    failed = [(lang or "", fails(key, text), labels.get(key, (0, 0))) for key, text, lang in rows]
    out = {}
    for part in {p for p, _, _ in failed}:
        own = [(f, label) for p, f, label in failed if p == part]
        total = Counter()
        for order in itertools.permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == {name} for f, _ in own),
                    sum(q == 1 for _, (q, _) in gone), sum(t == 1 for _, (_, t) in gone)]
        for (p, order, step), values in out.items():
            if p == part:
                values.append(total[order[step - 1]])
    return out


def test_filter_orders(spark):
    rng = random.Random(7)
    pieces = ["low", "Cap", "#", "other", "UPPER", "more", "words", "of", "text"]
    texts = [" ".join(rng.choice(pieces[:rng.randrange(1, 10)]) + str(rng.randrange(rng.choice([1, 400]))) for _ in range(rng.choice([3, 250])))
             for _ in range(60)] + ["", None, "copy"]
    rows = [(rng.choice([None, *range(150)]), rng.choice(texts), rng.choice(["de", "en", None, ""])) for _ in range(300)]
    labels = {i: (rng.randrange(2), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.count_masks(docs, known)).collect()
    assert {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in got} == audit_by_hand(rows, labels)
    assert len(got) == 3 * 600
    assert filter_audit.audit_orders(filter_audit.count_masks(docs.limit(0), known)).count() == 0


def codes_by_hand(rows):
    """Plain k-means in whole numbers, every part compared with every entry."""
    kept = sorted((k, [math.floor(x * 256) for x in v], label) for k, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 16
    part = lambda v, p: v[p * width:(p + 1) * width]
    books = [[part(v, p) for _, v, _ in kept[:64]] for p in range(16)]
    apart = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    nearest = lambda x, book: min((apart(x, e), i) for i, e in enumerate(book))
    for _ in range(2):
        for p, book in enumerate(books):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(part(v, p), book)[1], []).append(part(v, p))
            books[p] = [[sum(c) // len(c) for c in zip(*groups[i])] if i in groups else e for i, e in enumerate(book)]
    digest = sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    found = [(k, [nearest(part(v, p), books[p]) for p in range(16)], label) for k, v, label in kept]
    errors = Counter()
    for _, codes, label in found:
        errors[label] += sum(d for d, _ in codes)
    return {k: ("".join(f"{i:02x}" for _, i in codes), sum(d for d, _ in codes), errors[label], digest) for k, codes, label in found}


@pytest.mark.parametrize("spread", [0.02, 0.3])
def test_vector_codes(spark, spread):
    rng = random.Random(8)
    rows = [(i, [round(rng.gauss(0, spread) + i % 3 * 0.1, 2) for _ in range(32)], rng.choice([None, 1, 2])) for i in range(700)]
    rows[5] = (5, None, 1)
    rows[6] = (6, rows[6][1][:-1] + [float("nan")], 1)
    rows[7] = (7, [None] + rows[7][1][1:], 2)
    rows[8] = (8, [], 2)
    rows[9] = (9, [float("-inf")] * 32, None)
    rows[20] = (20, rows[10][1], 1)  # equal entries: the lower number wins
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in vector_codes.compress_vectors(vectors).collect()}
    assert got == codes_by_hand(rows)
    few = {r[0]: tuple(r[1:]) for r in vector_codes.compress_vectors(vectors.filter("vec_id < 30")).collect()}
    assert few == codes_by_hand(rows[:30])
    assert vector_codes.compress_vectors(vectors.limit(0)).count() == 0
