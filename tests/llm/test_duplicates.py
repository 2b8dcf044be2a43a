"""Repeated passages, near duplicates and components against brute force on small made-up texts."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from connwatch.llm import repeats, simhash
from connwatch.llm.components import components
from connwatch.llm.suffix_array import suffix_array


@given(st.lists(st.integers(0, 3), max_size=40))
@settings(max_examples=200, deadline=None)
def test_suffix_array_sorts_all_suffixes(text):
    assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force_kept(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = [True] * 100
            seen.add(data[i:i + 100])
        out[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return out


def test_removed_passages_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    passages = [" ".join(rng.choices(words, k=rng.randint(15, 60))) for _ in range(6)]
    texts = [" ".join(rng.choices(words + passages, k=rng.randint(1, 40))) for _ in range(80)]
    texts += [texts[0], texts[0], texts[1][:-3], "x" + texts[2], "", None, "z" * 500, "z" * 250, "ab " * 90, "y" * 99]
    texts += [texts[3][:150] + "!" + texts[3][150:], passages[0][:100], passages[0][1:101]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, runs string").repartition(5)
    expected = brute_force_kept(rows)
    for r in repeats.repeat_report(docs).collect():
        kept = expected[r["doc_id"]]
        assert r["n_bytes"] - r["n_removed"] == len(kept)
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    for r in repeats.remove_repeats(docs).collect():
        assert r["runs"] == "kept"
        assert (r["text"] or "") == expected[r["doc_id"]].decode(errors="ignore")


def test_common_line_is_not_searched_in_one_piece(spark, monkeypatch):
    rng = random.Random(5)
    line = "".join(rng.choices("abcdefgh ", k=96))
    rows = [(i, "".join(rng.choices("xyz", k=30)) + line + "".join(rng.choices("xyz", k=30))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    searched = []
    plain = repeats.map_batches

    def watched(df, function, schema):
        if function is repeats._search_blocks:
            searched.append(df.groupBy("key").count().agg({"count": "max"}).first()[0] or 0)
        return plain(df, function, schema)

    monkeypatch.setattr(repeats, "map_batches", watched)
    runs = {}
    for r in repeats.find_repeats(docs, most_blocks=50).collect():
        runs.setdefault(r["doc_id"], []).append((r["start"], r["strings"]))
    assert searched[0] <= 50
    expected = brute_force_kept(rows)
    assert sum(len(text) > len(expected[i]) for i, text in rows) > 100
    for i, text in rows:
        assert repeats.cut(text.encode(), np.array(runs[i]) if i in runs else None)[0] == expected[i]


def test_repeats_without_rows_or_ids(spark):
    docs = spark.createDataFrame([(None, "q" * 300), (None, "q" * 300)], "doc_id bigint, text string")
    assert [r["text"] for r in repeats.remove_repeats(docs).collect()] == ["q" * 300] * 2
    assert repeats.repeat_report(docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  cat\tsat ON the mat and the cat sat on it"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_neighbours_within_two_bits_share_a_key():
    rng = np.random.default_rng(2)
    a = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    b = a ^ (np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64)) ^ (
        np.uint64(1) << rng.integers(0, 64, 3000).astype(np.uint64))
    for x, y in zip(simhash.golay_keys(a.view(np.int64)), simhash.golay_keys(b.view(np.int64))):
        assert (set(x.tolist()) & set(y.tolist())) - {-1}


@pytest.mark.parametrize("pairs_up_to", [32, 1])
def test_links_reach_exactly_the_near_fingerprints(spark, pairs_up_to):
    rng = random.Random(5)
    prints = {rng.getrandbits(63) for _ in range(20)}
    for p in list(prints):
        for _ in range(8):
            p ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            prints.add(p)
    prints = sorted(prints)
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for i, p in enumerate(prints):
        for q in prints[:i]:
            if (p ^ q).bit_count() <= 2:
                a, b = sorted((root(p), root(q)))
                parent[b] = a
    expected = {p: root(p) for p in prints if any((p ^ q).bit_count() <= 2 for q in prints if q != p)}
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), pairs_up_to=pairs_up_to)
    assert {r["node"]: r["component"] for r in components(links).collect()} == expected


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text), (3, text), (9, text), (7, ""), (8, None), (1, "something else entirely here"), (None, text)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, fingerprint int")
    kept = simhash.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 7, 1, None}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_apart(spark):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(300)) for w in ("red", "blue", "green", "grey"))
    rows = [(3, one), (5, one), (5, two), (6, three), (6, three), (7, four), (7, "nothing like the other")]
    kept = simhash.drop_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(tuple(r) for r in kept) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6]])
