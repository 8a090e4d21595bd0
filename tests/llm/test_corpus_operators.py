"""The corpus operators against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lotlens.llm import (chat_format, decontaminate, language_id, line_dedup, packing, quality_model, quality_rules,
                         simhash_dedup, substring_dedup, url_rules)
from lotlens.llm.components import connected_components


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, shared passages and lines, copies, junk, null and empty ones."""
    rng = np.random.default_rng(5)
    pick = lambda n: " ".join(f"w{k}" for k in rng.integers(0, 400, n))
    passage, footer = pick(70), "  All Rights RESERVED \t"
    out = [(i, pick(int(rng.integers(1, 120))) + "\n" + footer) for i in range(12)]
    out += [(20 + i, f"{pick(9)} {passage} {pick(7)}") for i in range(4)]
    out += [(30, None), (31, ""), (32, " \n\t"), (33, out[3][1]), (34, out[3][1]), (34, out[3][1]), (35, "a b c d e f g h " * 30),
            (36, pick(9000)), (None, passage), (37, "é\u00a0ü\x0b# $5 <|endoftext|> it's"), (38, "Same line\nSame line\n\n")]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    # An extra column whose name an operator also uses.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("shared", F.lit("x"))


def test_quality_counts(docs, rows):
    def expect(text):
        w, text = words(text), text or ""
        phrases = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
        often = Counter(phrases)
        covered = {k for i, p in enumerate(phrases) if often[p] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if words(line)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    got = quality_rules.apply_rules(docs).select("doc_id", "quality_counts.*").collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    assert found == Counter((i, *expect(t)) for i, t in rows)


def test_common_lines_go(docs, rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    expect = Counter((i, "\n".join(x for x in (t or "").split("\n") if not key(x) or len(holders[key(x)]) < 10)) for i, t in rows)
    got = line_dedup.drop_common_lines(docs, min_docs=10).collect()
    assert Counter((r.doc_id, r.text or "") for r in got) == expect


def test_chats_read_back_exactly(spark):
    # Made-up turns that imitate control marks.
    turns = [(1, 0, "user", "a <| b <\\| \\"), (1, 1, "user", None), (1, 2, "assistant", "<|end|>x<"), (1, 3, None, "<"), (1, 4, "assistant", "|>")]
    df = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    r = chat_format.format_conversations(df).select(
        "formatted", chat_format.parse_turns(F.col("formatted")).alias("turns"), chat_format.loss_text(F.col("segments")).alias("loss")).first()
    assert [tuple(t) for t in r.turns] == [(role or "", text or "") for _, _, role, text in turns]
    assert r.loss == "<|end|>x<|>" and r.formatted.count("<|turn|>") == 4
    assert chat_format.format_conversations(df.limit(0)).count() == 0


def test_near_duplicates_by_brute_force(docs, rows):
    def fingerprint(text):
        w = [x.lower() for x in words(text)]
        shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for _, t in rows]
    groups = list(range(len(rows)))
    for _ in rows:
        groups = [min(groups[j] for j in range(len(rows)) if (p ^ prints[j]).bit_count() <= 4) for p in prints]
    names = {g: min((rows[k][0] for k in range(len(rows)) if groups[k] == g and rows[k][0] is not None), default=None) for g in groups}
    expect = Counter((rows[k][0], f"{prints[k]:016x}", names[g]) for k, g in enumerate(groups))
    assert Counter(map(tuple, simhash_dedup.near_duplicates(docs).collect())) == expect
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_trees_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", 100)
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2 ** 63, 700, dtype=np.uint64) * np.uint64(2)
    flip = lambda x, n: np.bitwise_xor.reduce([x, *(np.uint64(1) << rng.integers(0, 64, len(x)).astype(np.uint64) for _ in range(n))])
    fps = np.unique(np.concatenate([base, flip(base[:300], 2), flip(base[:300], 4), flip(np.repeat(base[:1], 300), 2)]))
    df = spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")
    roots = dict(map(tuple, connected_components(simhash_dedup.near_links(df, 4)).collect()))
    near, groups = np.bitwise_count(fps[:, None] ^ fps) <= 4, np.arange(len(fps))
    while (groups != (new := np.array([groups[n].min() for n in near]))).any():
        groups = new
    found = [roots.get(int(x), int(x)) for x in fps.view(np.int64)]
    assert len(set(zip(found, groups.tolist()))) == len(set(found)) == len(set(groups.tolist()))


def test_url_rules(spark):
    rules = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/"), ("allow", "net", "/")]
    urls = {"http://WWW.example.com/en/1?x": ("www.example.com/en/", "allow"), "x://a.example.com/en/": ("example.com/en/", "block"),
            "x://badexample.com/en/": ("com/", "allow"), "x://com": (None, "deny"), "net/": (None, "deny"), None: (None, "deny"), "x://a.b.net/?q": ("net/", "block")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), default="deny").collect()
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(urls.values()))


def test_repeated_passages_go(docs, rows):
    low = {}
    for i, t in rows:
        for k in range(len(words(t)) - 49 if i is not None else 0):
            passage = tuple(words(t)[k:k + 50])
            low[passage] = min(low.get(passage, i), i)
    expect = Counter()
    for i, t in rows:
        w = words(t)
        gone = {j for k in range(len(w) - 49) if i is not None and low[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        expect[(i, " ".join(x for j, x in enumerate(w) if j not in gone), len(gone))] += 1
    got = substring_dedup.drop_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.text, r.n_removed) for r in got) == expect


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = np.random.default_rng(3)
    pick = lambda n: " ".join(f"v{k}" for k in rng.integers(0, 3000, n))
    items = [(k, pick(60)) for k in range(20)] + [(90, None), (91, "too short"), (92, "")]
    edited = items[4][1].split()
    edited[1] = "changed"
    texts = [(1, f"{pick(300)} {items[3][1].upper()} {pick(5)}"), (2, f"{pick(8)} {' '.join(edited)} {pick(8)}"), (3, pick(500)), (4, None), (5, "too short")]
    got = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {(r.doc_id, r.item_id, r.start) for r in got} == {(1, 3, 300), (2, 4, 8), (5, 91, 0)}


def test_the_block_index_finds_what_brute_force_finds():
    rng = np.random.default_rng(8)
    vocabulary = [f"v{k}" for k in range(2000)]
    items = [list(rng.choice(vocabulary, int(n))) for n in rng.integers(20, 90, 400)]
    index = decontaminate.ItemIndex([(k, " ".join(w)) for k, w in enumerate(items)], 5, 0.8)
    wanted = found = 0
    for k, item in enumerate(items):
        edited = list(item)
        edited[int(rng.integers(0, 5))] = "other"  # similarity falls to 0.8 and less in short items
        edited[-1] = "changed"
        score = decontaminate.similarity(decontaminate._shingles(decontaminate._codes(decontaminate._words(" ".join(edited))), 5), index.shingles[k])
        if score >= 0.8:
            wanted += 1
            found += any(x[0] == k for x in index.find(f"a b c {' '.join(edited)} d e f"))
    assert wanted > 250 and found >= 0.99 * wanted
    # Unlike texts hardly ever meet in the index.
    rows, _ = index.index.lookup(rng.integers(0, 2 ** 63, (500, 4), dtype=np.uint64))
    assert len(rows) == 0


@pytest.mark.parametrize("text", ["GELDİ.", "ΟΔΟΣ. İİ, é.", "e\u0301. ŉ, ǰ.", "don't. 3rd., a.b,"])
def test_words_with_marks_are_tokenized_as_in_a_whole_text(text):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    tokenizer = packing.WordTokenizer(path)
    assert tokenizer.encode(text).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_made_of_known_parts_are_not_encoded_again():
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    tokenizer, text = packing.WordTokenizer(path), "Thé THÉ. leaf! Leaf,"
    expected = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    tokenizer.encode("thé leaf  . ! ,")
    tokenizer.tokenizer = tokenizer.merge = None
    assert tokenizer.encode(text).tolist() == expected


def test_packing_keeps_every_token_once(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, capacity=512).collect():
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in rows:
        if i != 34:  # two rows share this id
            ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
            assert zlib.crc32(b"".join(p for _, p in sorted(pieces[i]))) == zlib.crc32(ids.tobytes())
    for placed in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(placed), sorted(placed)[1:])) and sum(n for _, n in placed) <= 512


def test_learned_models_on_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scored = quality_model.score(docs.where(held), quality_model.fit(docs, labels.where(~held))).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    found = language_id.predict(docs.where(held), language_id.fit(docs.where(~held)))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !")], "doc_id int, text string")
    assert {r.lang_pred for r in language_id.predict(odd, language_id.fit(docs)).collect()} == {"und"}
