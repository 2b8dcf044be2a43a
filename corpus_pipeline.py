"""Prepare a document corpus for training: rules, near duplicates, repeated passages, source mix, tokens.

Each stage takes (spark, docs, tables_dir) and works on all that its predecessor kept; its result is written as Parquet
and read again as the next one's ``docs``.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch import session
from connwatch.llm import byte_pairs, mixing, quality_rules, repeats, simhash


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the line rules keep, without their bad lines."""
    return quality_rules.clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    return simhash.drop_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that already stand earlier in the corpus."""
    return repeats.remove_repeats(docs)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated, whole, cut or left out as the mix of sources asks."""
    return mixing.apply_mix(docs)


def encode_byte_pairs(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return byte_pairs.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", remove_repeated_passages),
    ("mixing sources to target weights", mix_to_target_weights),
    ("byte-level BPE encoding", encode_byte_pairs),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = session.run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
