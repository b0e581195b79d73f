"""From a table of raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept: toxic documents go, of exact and
of near copies one stays, sources are mixed to their target weights, and the
result is packed into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from tarmac.llm.common import documents, scratch


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return near_dedup.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the mix repeats come out as often as it takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), packing.END_ID, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage starts."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = scratch(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
