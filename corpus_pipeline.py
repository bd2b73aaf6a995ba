"""Training corpus from raw documents: filter, de-duplicate, cut repeated passages, pack into sequences.

Each stage takes the documents that the one before it kept, from the Parquet table that it wrote. All but the last
return documents with their columns unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ventasol.llm.near_duplicates import drop_near_duplicates
from ventasol.llm.packing import pack
from ventasol.llm.quality import keep_good
from ventasol.llm.queries import tokenizer_file
from ventasol.llm.repeats import drop_repeats
from ventasol.session import checkpoint_root


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are long enough, not repetitive and probably of good quality."""
    return keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return drop_near_duplicates(docs, shingle=5, percent=80)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds too."""
    return drop_repeats(docs, length=50)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A place for every document in sequences of 1024 tokens."""
    return pack(docs, tokenizer_file(), capacity=1024, end=2)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's table stays in the shared folder."""
    folder = f"{checkpoint_root(spark)}/corpus/pipeline-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
