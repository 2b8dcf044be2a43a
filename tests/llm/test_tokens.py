"""Token ids, token files and token counts against the public tokenizer libraries and brute force."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from connwatch.llm import byte_pairs, entropy_code, ragged, token_counts, token_files

#: Made-up odd texts: empty, null, control characters, long runs, many scripts, a special token's name.
TEXTS = ["", None, "It's 12 o'clock,  isn't it?\n\n  yes \x1c\x85 no", "a" * 3000 + "  \n\n x", "日本語のテキスト " * 50,
         "<|endoftext|> and ### $$$", "the same text", "the same text", "ab" * 400, " \t ", "Éá 　 ÀB"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "y")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string").repartition(3)


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs):
    import tiktoken
    path = vocabulary("byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_pairs.BytePairCodec(f.read()).ids
    library = tiktoken.Encoding("t", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_documents(byte_pairs.encode_documents(docs, path), path).where("doc_id is not null").collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert list(r["ids"]) == library.encode_ordinary(TEXTS[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (TEXTS[r["doc_id"]] or "").encode()
    for r in byte_pairs.token_digests(docs, path).where("doc_id is not null").collect():
        ids = library.encode_ordinary(TEXTS[r["doc_id"]] or "")
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_byte_pairs_of_an_empty_table(docs):
    assert byte_pairs.token_digests(docs.limit(0), vocabulary("byte_bpe_50k.tiktoken")).count() == 0


@pytest.mark.parametrize("n", [0, 1, 63, 64, 130, 200_000])
def test_entropy_code_round_trip_from_any_place(n):
    ids = (np.random.default_rng(1).zipf(1.3, n) % 60_000).astype(np.int64)
    table = entropy_code.FrequencyTable(*np.unique(np.append(ids, 5), return_counts=True))
    block = table.encode(ids)
    assert (table.decode(block) == ids).all()
    assert (table.decode(block, n // 2, n - 1) == ids[n // 2:max(n - 1, n // 2)]).all()
    if n > 1000:
        block.words = b"\xff" + block.words[1:]  # damaged on purpose
        with pytest.raises(ValueError):
            table.decode(block)


def test_token_files_hold_all_documents_in_order(spark, docs, scratch):
    from tokenizers import Tokenizer
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    own = docs.where("doc_id is not null")
    files = token_files.write_tokens(own, path, scratch + "/tokens")
    places = token_files.token_positions(spark, files).orderBy("doc_id").collect()
    ids = {r["doc_id"]: r["ids"] for r in token_files.read_tokens(spark, files).collect()}
    start = 0
    for r, text in zip(places, TEXTS, strict=True):
        expected = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert list(ids[r["doc_id"]]) == expected
        crc = zlib.crc32(np.array(expected, "<u4").tobytes())
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(expected), crc)
        start += len(expected)


def test_token_files_of_an_empty_table(spark, docs, scratch):
    files = token_files.write_tokens(docs.limit(0), vocabulary("word_bpe_49k.json"), scratch + "/none")
    assert token_files.token_positions(spark, files).count() == 0


def test_unigram_counts_equal_brute_force():
    scores = {"▁": -2.0, "a": -1.5, "b": -1.7, "ab": -2.0, "▁a": -2.5, "ba": -2.2, "bab": -3.0}
    counter = token_counts.TokenCounter(scores)

    def best(text):
        found = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            options = [(found[end - 1][0] + counter.unknown, -found[end - 1][1] - len(text[end - 1].encode()))]
            options += [(found[s][0] + scores[text[s:end]], -found[s][1] - 1) for s in range(end)
                        if text[s:end] in scores]
            score, n = max(options)
            found.append((score, -n))
        return found[-1][1]

    words = ["a", "b", "ab", "abab", "babba", "aéb", "bbbbabab", "abab", "語"]
    assert counter.count_words([w.encode() for w in words])[0].tolist() == [best("▁" + w) for w in words]


def test_token_counts_of_odd_texts(docs):
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(docs, vocabulary("piece_bpe_32k.model")).collect()}
    assert len(rows) == len(TEXTS) + 1
    assert (rows[0]["n_tokens"], rows[1]["n_tokens"], rows[9]["n_words"]) == (0, 0, 0)
    assert rows[6]["n_tokens"] == rows[7]["n_tokens"] > 0


def test_word_rows_do_not_depend_on_the_cache_limit():
    rows = ragged.WordRows(lambda ws: (np.array([int(c) for w in ws for c in w]), np.array([len(w) for w in ws])), 3)
    for words in (["12", "3"], ["3", "456", "12"], ["7", "8", "9", "12", "7"]):
        data, lengths = rows.rows_of(words)
        assert "".join(map(str, data)) == "".join(words) and lengths.tolist() == [len(w) for w in words]
