"""Phrases against plain counting in Python; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lotlens.llm import phrases

SCHEMA = "text string, lang string, gram string, count int"


def expected(rows: list[tuple], min_count: int, top: int) -> dict:
    counts: dict = defaultdict(Counter)
    for text, lang, *_ in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = {}
    for lang, found in counts.items():
        good = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        listed = []
        for p, a in good.items():
            if any(100 * b >= 50 * a for q, b in good.items() if len(q) > len(p) and p in (q[:-1], q[1:])):
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        n = sum(a for p, a in found.items() if len(p) == 1)
        for rank, (score, a, p, left, right) in enumerate(sorted(listed)[:top], 1):
            out[lang, rank] = (p.decode(), -a, left, right, n, -score)
    return out


def test_equals_plain_counting(spark):
    rng = random.Random(5)
    words = ["The", "of", "tea", "é", "Ö", "a$1", "\\x", "(b", "north"]
    ends = [" ", "  ", "\t", ". ", "\n", ",", " ! "]
    rows = [("".join(rng.choice(words) + rng.choices(ends, [12, 2, 1, 1, 1, 1, 1])[0] for _ in range(rng.randrange(60))),
             rng.choice(["en", "fr", None]), "x", 1) for _ in range(150)]
    rows += [(None, "en", None, None), ("", "de", None, None), (" . \n", None, None, None), ("one two three " * 9000, "long", None, None)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA), min_count=4, top=40)
    got = {(r.lang, r["rank"]): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in found.collect()}
    assert got == expected(rows, 4, 40)


def test_fixed_wordings_are_compacted(spark):
    notice = "all rights reserved by the owner of this page"
    rows = [(f"w{i} {notice} v{i}", "en", None, None) for i in range(12)] + [("ha " * 30, "en", None, None), ("a b c " * 30, "en", None, None)]
    runs = phrases.frequent_runs(phrases.edges(spark.createDataFrame(rows, SCHEMA), 3), 3, 10)
    found = phrases.wordings(phrases.compact(runs, 3)).collect()
    assert (notice, 9) in {(r.wording, r.words) for r in found}
    by_phrase = {r.phrase: r.wording_words for r in phrases.collocations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert by_phrase["reserved by the"] == by_phrase["of this page"] == by_phrase["all rights reserved"] == 9 and by_phrase["ha ha ha"] == 3


def test_an_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 10**13
    runs = spark.createDataFrame([("en", "a b", 2, big - 1), ("en", "a", 1, big), ("en", "b", 1, big + 3)], "lang string, gram string, size int, count long")
    assert phrases._scored(runs.where("size > 1"), runs).first()["score"] == 10**6 * (big - 1)**2 // (big * (big + 3))
