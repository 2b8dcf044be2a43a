"""Token counts of documents under a unigram language model, without making the tokens.

New distinct words go into a trie.  A node holds the best score of any segmentation of its prefix and how many tokens
that takes; both follow from the nodes above it, so words that share a prefix share the work.  A word's count is read
at the node where it ends.

Pieces come from a published SentencePiece vocabulary, in order of frequency; their probabilities follow Zipf's law.
A character outside the vocabulary takes one token per UTF-8 byte.  Among segmentations of equal score the one with
fewer tokens counts.  Null and empty texts have no tokens.  Every row is counted alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.stored import map_batches

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_PER_TRIE = 50_000
TEXT_SLICE = 2_000_000


def piece_scores(model_path: str) -> dict[str, float]:
    """Log probability of every ordinary piece of a SentencePiece model, by its rank."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


class TokenCounter:
    """Counts the tokens of words under one set of piece scores."""

    def __init__(self, scores: dict[str, float]):
        self.scores, self.longest = scores, max(map(len, scores), default=1)
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.words = ragged.WordRows(self.count_words)

    def count_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [WORD_START + w.decode() for w in words]
        order, counts = sorted(range(len(texts)), key=texts.__getitem__), np.zeros(len(texts), np.int32)
        for start in range(0, len(order), WORDS_PER_TRIE):
            part = order[start:start + WORDS_PER_TRIE]
            counts[part] = self._count_in_trie([texts[i] for i in part])
        return counts, np.ones(len(words), np.int64)

    def _count_in_trie(self, words: list[str]) -> list[int]:
        children: dict[tuple[int, str], int] = {}
        best, tokens, ends = [0.0], [0], []
        score_of, longest = self.scores.get, self.longest
        for word in words:
            path = [0]
            for end, char in enumerate(word, 1):
                node = children.get((path[-1], char))
                if node is None:
                    top, n = best[path[-1]] + self.unknown, tokens[path[-1]] + len(char.encode())
                    for start in range(max(0, end - longest), end):
                        score = score_of(word[start:end])
                        if score is not None:
                            above = path[start]
                            score += best[above]
                            if score > top or score == top and tokens[above] < n:
                                top, n = score, tokens[above] + 1
                    node = children[path[-1], char] = len(best)
                    best.append(top), tokens.append(n)
                path.append(node)
            ends.append(tokens[path[-1]])
        return ends


_counters: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``n_words`` (between ASCII white space) and ``n_tokens`` of every row."""
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(model_path))  # one entry per piece

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(frozenset(scores.value.items()))
        counter = _counters.setdefault(key, None) or TokenCounter(scores.value)
        _counters[key] = counter
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in ragged.slices(texts, TEXT_SLICE):
                words = [(t or "").encode().split() for t in texts[start:end]]
                counts, _ = counter.words.rows_of([w for ws in words for w in ws])
                n_words = np.array([len(ws) for ws in words], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end], pa.array(n_words), pa.array(ragged.regroup(counts, n_words))],
                    ["doc_id", "n_words", "n_tokens"])

    return map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), rows,
                       "doc_id bigint, n_words bigint, n_tokens bigint")
