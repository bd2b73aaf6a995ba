"""Jobs that apply the corpus operators to whole tables and return one row per document, page or piece.

Each takes a session and the folder with the tables ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``labels``
(doc_id, toxic), ``benchmark`` (text) and ``embeddings`` (vec_id, embedding).
Jobs that need a tokenizer read ``byte_bpe_50k.json`` from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ventasol.llm import archives, bpe, clustering, fingerprints, maxent, packing, pages, quality, repeats, resampling, toxicity, urls
from ventasol.llm.near_duplicates import near_duplicates

URL_RULES = {"net/": urls.BLOCK, "example.net/en/": urls.ALLOW, "example.com/de/": urls.BLOCK, "org/fr/": urls.ALLOW}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary of the jobs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80 % alike."""
    return near_duplicates(_documents(spark, data_dir), shingle=2, percent=80)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in training sequences of 1024 tokens."""
    return packing.pack(_documents(spark, data_dir), tokenizer_file(), capacity=1024, end=2)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether to keep it."""
    return quality.rate(_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_texts(_pages(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under word frequencies and under the trained model."""
    return maxent.score(_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block every page by its URL."""
    return urls.judge(_pages(spark, data_dir), URL_RULES)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    path = tokenizer_file()

    def digest(ids: np.ndarray) -> tuple[int, str, str]:
        found = ids.tolist()
        return (len(found), hashlib.sha256(",".join(map(str, found)).encode()).hexdigest(),
                hashlib.sha256(bpe.load(path).decode(found).encode()).hexdigest())

    return bpe.encode_documents(_documents(spark, data_dir), path, digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.edit_report(_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and list the records read back from them."""
    return archives.read_archives(archives.write_archives(_pages(spark, data_dir))).drop("url", "payload")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in passages of 13 words or more which an earlier document holds too."""
    return repeats.removal_report(_documents(spark, data_dir), length=13)


def _fold(n: int) -> F.Column:
    """Fold of a document among ``n``: CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labels of four documents in five."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0)
    scores = toxicity.score(_documents(spark, data_dir), labels)
    return scores.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of all longer documents that is most like the benchmark texts, drawn at random by weight."""
    return resampling.resample(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding and how far it lies from the cluster's centroid."""
    return clustering.cluster(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
