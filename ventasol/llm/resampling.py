"""Importance resampling: draw the documents that look most like a target collection.

Features are all runs of one to three words, hashed into buckets. A bucket's gain is the scaled log-ratio of its frequency
in the target texts to that in the documents. A document's weight is the sum of its features' gains, and Gumbel noise from
a hash of its id turns "take the highest scores" into a random draw in proportion to the weights, without replacement.

The texts of a batch are joined with a separator that is no word character. One pass of a regular expression then finds
the words of all of them, a binary search in the texts' offsets tells which text a word belongs to, and runs that would
cross from one text into the next are masked before they are counted.

Null and empty texts have no features, weight 0 and never get a rank. Repeated rows each count. Without target texts, or
without documents, the formulas hold with counts of 0.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored
from ventasol.llm.text import chunks

# ASCII digits and letters, and all characters beyond ASCII, whose UTF-8 bytes are 128 or more.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = b"\0"
BUCKETS = 10_000
# Bytes of text whose words are held at a time.
PIECE = 1 << 20


@lru_cache(4096)
def _table(n: int) -> np.ndarray:
    """What ``n`` further zero bytes make of a CRC-32: for each of its four bytes, the part that every value adds."""
    zeros = bytes(n)
    base = crc32(zeros)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        place, own = divmod(bit, 8)
        table[place, 1 << own:2 << own] = table[place, :1 << own] ^ np.uint32(crc32(zeros, 1 << bit) ^ base)
    return table


def _followed(checksum: np.ndarray, size: np.ndarray, after: np.ndarray) -> np.ndarray:
    """CRC-32 of each text with ``checksum``, followed by one of ``size`` bytes with the checksum ``after``."""
    sizes, which = np.unique(size, return_inverse=True)
    tables = np.stack([_table(int(n)) for n in sizes]) if len(sizes) else np.zeros((0, 4, 256), np.uint32)
    out = after.copy()
    for place in range(4):
        out ^= tables[which, place, checksum >> np.uint32(8 * place) & np.uint32(255)]
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each text, and for runs of one, two and three words the text and bucket of each run."""
    raw = texts.fill_null("").cast(pa.large_binary())
    sizes = pc.binary_length(raw).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + len(SEPARATOR))])
    joined = SEPARATOR.join(raw.to_pylist()).lower()
    words = np.fromiter(((m.start(), m.end(), crc32(m[0])) for m in WORD.finditer(joined)),
                        [("start", np.int64), ("end", np.int64), ("crc", np.uint32)])
    text = np.searchsorted(starts, words["start"], "right") - 1
    size, run = words["end"] - words["start"], words["crc"]
    spaced = _followed(np.full(len(words), crc32(b" "), np.uint32), size, run)
    found = [(text, run % BUCKETS)]
    for n in (1, 2):
        run = _followed(run[:-1], size[n:] + 1, spaced[n:])
        inside = text[n:] == text[:len(text) - n]
        found.append((text[n:][inside], run[inside] % BUCKETS))
    return np.bincount(text, minlength=len(texts)), found


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in chunks(batches, text, PIECE):
            for _, bucket in features(part.column(text))[1]:
                total += np.bincount(bucket, minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for r in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed frequencies, rounded down."""
    s, t = source.sum() + float(len(source)), target.sum() + float(len(target))
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist())])


def noise(seed: int, key: int | None) -> int:
    """Thousandths of a standard Gumbel variate that depends on the seed and id alone, rounded down."""
    h = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def weights(docs: DataFrame, gain: np.ndarray, seed: int = 42) -> DataFrame:
    """Words, features, weight and noisy score of each document (``doc_id``, ``text``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=PIECE):
            words, found = features(part.column("text"))
            number, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
            for text, bucket in found:
                number += np.bincount(text, minlength=len(words))
                # Sums of integers below 2**53 are exact in doubles.
                weight += np.bincount(text, gain[bucket], len(words)).astype(np.int64)
            score = weight + np.array([noise(seed, i) for i in part.column("doc_id").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x) for x in (words, number, weight, score))],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, shortest: int = 20, seed: int = 42) -> DataFrame:
    """Every document's features, weight and score, and the rank of those drawn.

    Of the documents with at least ``shortest`` words, the ``percent`` of them with the highest scores are drawn, ties going
    to the smaller id; the others have a null rank. Ranks come from a distributed sort: each sorted range numbers its own
    rows, and the ranges' sizes give the offsets.
    """
    scored = stored(weights(docs, gains(bucket_counts(docs), bucket_counts(target)), seed), "scores")
    drawn = scored.where(F.col("n_words") >= shortest).count() * percent // 100
    order = [F.col("n_words") < shortest, F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # The id's upper bits number the sorted ranges and its lower 33 bits the rows within each.
    ranged = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "ranked")
    range_no = F.shiftright("place", 33)
    sizes = sorted(ranged.groupBy(range_no.alias("r")).count().collect())
    before = np.concatenate([[0], np.cumsum([n for _, n in sizes])]).tolist()
    offsets = docs.sparkSession.createDataFrame([(r, b) for (r, _), b in zip(sizes, before)], "range_no long, before long")
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ranged.withColumn("range_no", range_no).join(F.broadcast(offsets), "range_no")
            .select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")))
