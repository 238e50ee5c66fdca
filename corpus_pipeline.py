"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir), works on all documents that the one
before it kept, and returns a DataFrame; ``run`` writes and rereads it between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slidetrain.llm.exact_dedup import without_duplicates
from slidetrain.llm.language import keep_known_languages
from slidetrain.llm.mixing import mixed_documents
from slidetrain.llm.packing import pack_documents
from slidetrain.llm.simhash import without_near_duplicates
from slidetrain.llm.tokenizing import tokenizer_path
from slidetrain.session import read_table, run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language."""
    return keep_known_languages(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs, shingle_words=3, max_distance=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=1)


STAGES = [("language", known_languages), ("exact_dedup", without_copies), ("near_dedup", without_near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs, out = read_table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
