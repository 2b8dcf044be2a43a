"""Exact copies, sampling towards a target and the filter audit against brute force on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from connwatch.llm import exact_copies, filter_audit, target_sampling


@pytest.mark.parametrize("n", [1, 2, 3000])
def test_perfect_hash_leaves_no_gap(n):
    words = np.random.default_rng(1).integers(0, 2 ** 63, (2 * n, 4), dtype=np.uint64)
    numbers = exact_copies.PerfectHash.build(words[:n])
    assert sorted(numbers(words[:n]).tolist()) == list(range(n))
    assert set(numbers(words[n:]).tolist()) <= set(range(-1, n))


def odd_texts():
    rng = random.Random(7)
    texts = [" ".join(rng.choices(["Ein", "zwei", "drei", "é"], k=rng.randint(0, 3))) for _ in range(150)]
    return texts + ["a\tb", "a  b", "a\n b", " a b", "a b ", "a b", "", None, " ", "\n", "x" * 200_000, "x" * 200_000]


@pytest.mark.parametrize("newer_than", [None, -1, 80, 10_000])
def test_exact_copies_equal_brute_force(spark, newer_than, monkeypatch):
    monkeypatch.setattr(exact_copies, "SLOTS", 20)
    rows = list(enumerate(odd_texts()))
    random.Random(3).shuffle(rows)
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", t or ""), []).append(i)
    expected = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, size int").repartition(7)
    found = exact_copies.find_copies(docs, newer_than)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    kept = exact_copies.drop_copies(docs, newer_than)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_exact_copies_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (4, "b")], "doc_id bigint, text string")
    found = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_copies.find_copies(docs).collect()),
                   key=str)
    assert found == [(4, 4, 2, True), (None, 4, 2, False), (None, None, 2, True), (None, None, 2, True)]
    assert exact_copies.find_copies(docs.limit(0)).count() == 0
    assert exact_copies.drop_copies(docs).count() == 3


def plain_features(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(f.encode()) % 10000 for f in found]


def plain_draw(docs, target, percent=25):
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(plain_features(text)[1])
    for text in target:
        t.update(plain_features(text)[1])
    all_s, all_t = s.total() + 10000, t.total() + 10000
    rows = []
    for i, text in docs:
        n_words, found = plain_features(text)
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in found)
        weight = gain // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:percent * len(able) // 100], 1):
        r[4] = rank
    return {tuple(r[:5]) for r in rows}


def test_draw_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(target_sampling, "SLICE", 2000)
    rng = random.Random(8)
    words = ["Zebra", "zebra", "ärger", "ÄRGER", "it's", "x1", "3.14", "sun", "rain", "\x00", "混合", "-", "end."]
    docs = [(i, rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(300, ""), (301, None), (302, "..."), (303, docs[0][1]), (304, "sun " * 30_000)]
    target = ["Sun and rain", "sun sun x1", None, ""]
    frame = spark.createDataFrame([(*d, 5) for d in docs], "doc_id bigint, text string, rank int").repartition(6)
    found = target_sampling.draw_like(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {tuple(r) for r in found.collect()} == plain_draw(docs, target)


def test_draw_without_rows_or_target(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    docs = spark.createDataFrame([(None, "word " * 30), (2, "word " * 30), (2, "word " * 30), (3, "few")], none.schema)
    assert target_sampling.draw_like(none, docs).count() == 0
    ranks = [r["rank"] for r in target_sampling.draw_like(docs, none, percent=100).collect()]
    assert sorted(ranks, key=str) == [1, 2, 3, None]


def plain_audit(docs, labels):
    failed, texts = {}, {}
    for i, text, _ in sorted(docs, key=lambda d: d[0]):
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        failed[i] = {f for f, bad in {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in texts}.items() if bad}
        texts.setdefault(text, i)
    out = {}
    for part in {s or "" for _, _, s in docs}:
        ids = [i for i, _, s in docs if (s or "") == part]
        total, rows = Counter(), []
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in failed[i]}
                redundant = sum(f in failed[i] for i in ids) - len(gone)
                left -= gone
                total[f] += len(gone)
                rows.append((part, "".join(order), step, len(left), len(gone), redundant,
                             sum(failed[i] == {f} for i in ids), sum(labels.get(i, (0, 0))[0] == 1 for i in gone),
                             sum(labels.get(i, (0, 0))[1] == 1 for i in gone)))
        out |= {r[:3]: (*r, total[r[1][r[2] - 1]]) for r in rows}
    return out


def test_filter_audit_equals_brute_force(spark):
    rng = random.Random(9)
    words = ["Big", "small", "RED", "blue", "green", *[f"w{i}" for i in range(80)]]
    texts = [" ".join(rng.choices(words[:rng.choice([5, 85])], k=rng.choice([10, 49, 50, 70]))) + rng.choice(["", "", " #"])
             for _ in range(60)] + ["", None, "é " * 50, "x" * 100_000]
    docs = [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in range(250)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 2)}
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id bigint, text string, source string, mask int").repartition(6)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit_filters(frame, known).collect()
    expected = plain_audit(docs, labels)
    assert len(found) == len(expected) == 3 * 600
    assert {tuple(r) for r in found} == set(expected.values())


def test_filter_audit_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (1, "a", "s"), (1, "a", "s")], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
