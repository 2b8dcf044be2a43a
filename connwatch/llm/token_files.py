"""Token ids of a corpus as compressed files in document order, and reading them back.

The files are Parquet: one small table of token frequencies shared by all blocks, and one row per block of whole
documents with its coded ids (see ``entropy_code``), document ids, lengths and position.  Blocks decode independently,
so a reader needs only those that hold its documents.

Null and empty texts hold the end id alone.  Documents come in ascending order of ``doc_id``, null first; rows that
share an id keep all their texts, in no fixed order.  An empty table gives files without blocks.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from connwatch.llm import ragged
from connwatch.llm.entropy_code import Block, FrequencyTable
from connwatch.llm.stored import map_batches, store

BLOCK_IDS, TEXT_SLICE, WORDS_PER_CALL, KNOWN_WORDS = 1 << 19, 1_000_000, 256, 1_500_000
BLOCKS = """part int, block int, first_id bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>,
            lanes int, words binary, states binary, positions array<bigint>, checksum bigint"""


class WordEncoder:
    """Token ids by the ``tokenizers`` library, once per distinct word.

    The tokenizer must treat white space as a boundary and drop it, as the word-end BPE vocabularies do; then a text's
    ids are those of its words.
    """

    def __init__(self, tokenizer_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core already
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.words = ragged.WordRows(self.encode_words, KNOWN_WORDS)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        calls = [texts[i:i + WORDS_PER_CALL] for i in range(0, len(texts), WORDS_PER_CALL)]
        ids, lengths = [], []
        for call, found in zip(calls, self.tokenizer.encode_batch([" ".join(c) for c in calls],
                                                                  add_special_tokens=False)):
            starts = ragged.offsets(np.array([len(w) + 1 for w in call]))[:-1]
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            lengths.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(call)))
            ids.append(np.array(found.ids, np.int32))
        return np.concatenate(ids), np.concatenate(lengths).astype(np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        words = [(t or "").encode().split() for t in texts]
        ids, lengths = self.words.rows_of([w for ws in words for w in ws])
        return ids, ragged.regroup(lengths, [len(w) for w in words])


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_file: bytes) -> WordEncoder:
    key = hash(tokenizer_file)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_file)
    return _encoders[key]


def _id_type(tokenizer_file: bytes, end_id: int) -> np.dtype:
    """The smallest unsigned type that holds every id."""
    from tokenizers import Tokenizer
    greatest = max(end_id, *Tokenizer.from_buffer(tokenizer_file).get_vocab().values())
    return np.dtype(np.uint16 if greatest < 1 << 16 else np.uint32)


@dataclass(frozen=True)
class TokenFiles:
    """Where a corpus's token files lie."""

    path: str

    @property
    def blocks(self) -> str:
        return f"{self.path}/blocks"

    @property
    def frequencies(self) -> str:
        return f"{self.path}/frequencies"


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> TokenFiles:
    """Encode every document, append ``end_id`` to each, and write the files to ``path``.

    The texts are tokenized once.  Their plain ids are stored in between, two bytes each if the vocabulary allows it.
    """
    files, spark = TokenFiles(path), docs.sparkSession
    with open(tokenizer_path, "rb") as f:
        content = f.read()
    tokenizer, kind = spark.sparkContext.broadcast(content), _id_type(content, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, end in ragged.slices(texts, TEXT_SLICE):
                ids, lengths = encoder.encode(texts[start:end])
                ended = np.insert(ids, np.cumsum(lengths), end_id).astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[start:end],
                     ragged.binaries(ended.view(np.uint8), kind.itemsize * (lengths + 1))], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind), minlength=len(counts))
            more[:len(counts)] += counts
            counts = more
        used = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    encoded = store(map_batches(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), encode,
                                "doc_id bigint, ids binary"), "document-ids")
    (map_batches(encoded.select("ids"), count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))
     .coalesce(1).write.mode("overwrite").parquet(files.frequencies))
    table = spark.sparkContext.broadcast(_frequencies(spark, files))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, first, doc_ids, rows, held = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def coded() -> pa.RecordBatch:
            ids = np.concatenate(rows)
            b = table.value.encode(ids)
            values = [part, block, first, len(ids), doc_ids, [len(r) for r in rows], b.lanes, b.words, b.states,
                      b.positions, b.checksum]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(values, _block_schema())], schema=_block_schema())

        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                row = np.frombuffer(ids.as_buffer(), kind)
                doc_ids.append(doc_id), rows.append(row)
                held += len(row)
                if held >= BLOCK_IDS:
                    yield coded()
                    block, first, doc_ids, rows, held = block + 1, first + held, [], [], 0
        if rows:
            yield coded()

    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, blocks, BLOCKS).write.mode("overwrite").option("compression", "none").parquet(files.blocks)
    return files


def _block_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
                      ("doc_ids", pa.list_(pa.int64())), ("doc_lengths", pa.list_(pa.int64())), ("lanes", pa.int32()),
                      ("words", pa.binary()), ("states", pa.binary()), ("positions", pa.list_(pa.int64())),
                      ("checksum", pa.int64())])


def _frequencies(spark: SparkSession, files: TokenFiles) -> FrequencyTable:
    """The shared table; it has one row per token of the vocabulary at most."""
    rows = spark.read.parquet(files.frequencies).toPandas()
    return FrequencyTable(rows["id"].to_numpy(), rows["n"].to_numpy())


def _decoded(spark: SparkSession, files: TokenFiles, function, schema: str) -> DataFrame:
    """Decode every block and give ``function`` (doc ids, starts in the corpus, lengths, ids) of each."""
    table = spark.sparkContext.broadcast(_frequencies(spark, files))
    blocks = spark.read.parquet(files.blocks)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))  # one row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                ids = table.value.decode(Block(row["n_ids"], row["lanes"], row["words"], row["states"],
                                               row["positions"], row["checksum"]))
                lengths = np.array(row["doc_lengths"], np.int64)
                begin = row["part_start"] + row["first_id"] + ragged.offsets(lengths)[:-1]
                yield function(row["doc_ids"], begin, lengths, ids)

    return map_batches(blocks.join(starts, "part"), decode, schema)


def read_tokens(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in the files."""
    def rows(doc_ids, begin, lengths, ids):
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(begin),
                                           ragged.int_lists(ids.astype(np.int32), lengths)],
                                          ["doc_id", "start", "ids"])

    return _decoded(spark, files, rows, "doc_id bigint, start bigint, ids array<int>")


def token_positions(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Each document's place in the files, with a CRC-32 of its ids as little-endian 32-bit integers."""
    def rows(doc_ids, begin, lengths, ids):
        data, ends = memoryview(ids.astype("<u4").tobytes()), 4 * np.cumsum(lengths)
        crcs = [zlib.crc32(data[end - 4 * n:end]) for end, n in zip(ends.tolist(), lengths.tolist())]
        return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(begin), pa.array(lengths),
                                           pa.array(crcs, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _decoded(spark, files, rows, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
