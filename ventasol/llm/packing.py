"""Packing of tokenised documents into training sequences of fixed length, by linear grouping.

Only counts per length reach the driver, at most one per token of a sequence's length, whatever the size of the
corpus. The plan says how many sequences hold which lengths:

1. Lengths above a small size are put into groups of equal cardinality and rounded up to their group's largest.
2. Over these few sizes, the mix of fillings that needs the fewest sequences is found by linear programming, with new
   fillings generated by a knapsack over the current prices. Whole multiples of each filling are used.
3. Actual documents replace the rounded ones, longest first; the last in each sequence is the longest that fits.
4. Remaining and small documents go best-fit, longest first, into the space left, then into new sequences.

Documents then look up their place in the plan by their length and their rank among documents of that length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ventasol.llm.bpe import encode_documents
from ventasol.llm.storage import stored

GROUPS = 64
# Documents shorter than this share of a sequence fill gaps and take no part in the grouping.
SMALL = 1 / 8
# Rows that one task ranks at most, on average.
RANKED = 50_000


def _best_filling(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, float]:
    """The multiset of sizes within ``capacity`` with the highest total price (unbounded knapsack)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        total = value[room - sizes[fits]] + prices[fits]
        best = int(total.argmax())
        value[room], last[room] = (total[best], fits[best]) if total[best] > value[room - 1] else (value[room - 1], -1)
    filling, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            filling[last[room]] += 1
            room -= int(sizes[last[room]])
    return filling, float(value[capacity])


def fillings(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """(filling, times) for sequences that hold ``demand`` of each size, rounded down to whole sequences."""
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(20 * len(sizes)):
        filling, gain = _best_filling(sizes, np.linalg.solve(basis.T, np.ones(len(sizes))), capacity)
        if gain <= 1 + 1e-7:
            break
        times, step = np.linalg.solve(basis, demand), np.linalg.solve(basis, filling)
        ratio = np.where(step > 1e-9, np.maximum(times, 0) / np.where(step > 1e-9, step, 1), np.inf)
        basis[:, int(ratio.argmin())] = filling
    times = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-6).astype(np.int64)
    return [(basis[:, k].round().astype(int), int(n)) for k, n in enumerate(times) if n]


def plan(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` documents of each length: (length, first rank, documents, first sequence, offset).

    The documents of that length with ranks from ``first rank`` on take one sequence each, from ``first sequence`` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    runs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)  # by room left: sequences, their lengths

    def longest(limit: int) -> int:
        """The longest length within ``limit`` of which documents are left, or 0."""
        found = np.flatnonzero(left[1:limit + 1])
        return int(found[-1]) + 1 if len(found) else 0

    large = np.arange(int(capacity * SMALL), capacity)
    seen = np.cumsum(left[large])
    if seen[-1]:
        # A group ends at the length that its last document has; rounding up means taking that length.
        ends = np.unique(np.searchsorted(seen, np.linspace(0, seen[-1], groups + 1)[1:] - 0.5))
        demand = np.diff(seen[ends], prepend=0).astype(float)
        for filling, times in fillings(large[ends], demand, capacity):
            slots = [int(large[e]) for e, n in zip(ends[::-1], filling[::-1]) for _ in range(n)]
            while times:
                lengths, room = [], capacity
                for k, size in enumerate(slots):
                    # The last document may be any that still fits, so that rounding wastes no room.
                    length = longest(size if k < len(slots) - 1 else room)
                    if not length:
                        break
                    left[length] -= 1
                    lengths.append(length)
                    room -= length
                if room:  # the documents that are left no longer fill a sequence: best-fit places them
                    left[lengths] += np.bincount(lengths)[lengths]
                    break
                more = min(times - 1, *(int(left[n]) // lengths.count(n) for n in set(lengths)))
                for length in lengths:
                    left[length] -= more
                runs[room].append((more + 1, tuple(lengths)))
                times -= more + 1

    while length := longest(capacity):
        room = min((r for r in runs if r >= length), default=None)
        if room is None:
            runs[capacity].append((-(-int(left[length]) // (capacity // length)), ()))
            continue
        many, lengths = runs[room].pop()
        used = min(many, int(left[length]))
        if used < many:
            runs[room].append((many - used, lengths))
        if not runs[room]:
            del runs[room]
        runs[room - length].append((used, (*lengths, length)))
        left[length] -= used

    places, rank, sequence = [], defaultdict(int), 0
    for many, lengths in (run for same in runs.values() for run in same if run[1]):
        offset = 0
        for length in lengths:
            places.append((length, rank[length], many, sequence, offset))
            rank[length] += many
            offset += length
        sequence += many
    return places


def ranked(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, numbering the rows of each length from 0.

    A length that many rows share is numbered in salted parts, each starting where the part before it ends.
    """
    most = pieces.groupBy("length").count().agg(F.max("count")).first()[0] or 0
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(most // RANKED + 1)))
    by_length = Window.partitionBy("length").orderBy("salt")
    before = (salted.groupBy("length", "salt").count()
              .select("length", "salt", (F.sum("count").over(by_length) - F.col("count")).alias("before")))
    own = F.row_number().over(Window.partitionBy("length", "salt").orderBy("doc_id", "piece")) - 1
    return (salted.withColumn("own", own).join(before, ["length", "salt"])
            .withColumn("rank", F.col("own") + F.col("before")).drop("salt", "own", "before"))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024, end: int = 2) -> DataFrame:
    """Place every document (``doc_id``, ``text``), followed by the token ``end``, in a sequence.

    Only documents longer than a sequence are cut; all their pieces are full but the first. Returns per piece:
    doc_id, piece, start (the document's tokens before it), length, ids_crc32 (checksum of the ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset within the sequence. A null or empty text is its end token.
    """
    def cut(ids: np.ndarray) -> tuple[list[dict]]:
        ids = np.append(ids, end).astype("<u4")
        edges = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        return ([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
                 for k, (a, b) in enumerate(zip(edges, edges[1:]))],)

    schema = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    pieces = stored(encode_documents(docs, tokenizer, cut, schema).select("doc_id", F.inline("pieces")), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # One row for every length and filling that it is part of: bounded by the sequence length, not by the corpus.
    places = docs.sparkSession.createDataFrame(
        plan(counts, capacity), "length long, first long, many long, first_sequence long, offset long")
    inside = (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("first") + F.col("many"))
    placed = ranked(pieces).join(F.broadcast(places), "length").where(inside)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("first_sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset")
