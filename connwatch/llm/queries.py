"""The corpus operators applied to whole stored tables: functions of (spark, tables_dir).

``tables_dir`` holds ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet`` (doc_id, quality, toxic),
``benchmark.parquet`` (item_id, text), ``embeddings.parquet`` (vec_id, embedding) and ``pages.parquet`` (page_id, url,
html).  Vocabulary files come from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from connwatch import session
from connwatch.llm import (byte_pairs, exact_copies, filter_audit, mixing, page_wrappers, quality_model, quality_rules,
                           repeats, simhash, target_sampling, token_counts, token_files, vector_search)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    return byte_pairs.token_digests(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))


def compressed_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids as compressed files and report each document's place in them."""
    files = token_files.write_tokens(_table(spark, tables_dir, "documents"), _vocabulary("word_bpe_49k.json"),
                                     session.run_folder(spark, "token-files"))
    return token_files.token_positions(spark, files)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    return page_wrappers.extract_text(_table(spark, tables_dir, "pages"))


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the line rules keep it."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents")).drop("kept_text")


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document, to plan a token budget before tokenizing."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document when passages found earlier in the corpus are removed."""
    return repeats.repeat_report(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones."""
    return quality_model.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and the copy that stays."""
    return exact_copies.find_copies(_table(spark, tables_dir, "documents"))


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    return target_sampling.draw_like(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order they could run in."""
    return filter_audit.audit_filters(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
