"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full shingle sets, union-find.

Two documents are linked when their sets of word shingles share at least ``percent`` of their union. Links join
documents to groups, and each group keeps the document with the smallest id.

SuperMinHash gives every shingle a permutation of the signature's registers. In round j the shingle bids for the
register at place j with a value between j and j + 1, so a register filled in one round can't change in a later one
and a document stops as soon as its registers are full: after about one round for a long text, where MinHash
would hash each shingle once per register. Permutations are affine maps modulo a prime number of registers, under
which any two registers hold every pair of places equally often.

Documents that share a band stand in one bucket. Each bucket first compares its documents with one of them, which
joins most copies, and then those outside its largest group with a few members of that group, which joins most of the rest.
Documents of different groups that still share a bucket then meet through their rarest shingles: two sets that are alike enough have one of these in common, whatever else is in the bucket, so no link within a bucket is lost.

Documents with equal sets count as one set from the start. Texts without words have an empty set and no links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.groups import components
from ventasol.llm.storage import stored
from ventasol.llm.text import Words, chunks, mix, row_sums

# 42 bands of 6 registers miss a pair of 80 % similarity once in 300,000 times. The register count is a prime.
REGISTERS, BANDS, ROWS = 257, 42, 6
# Places of the table that tells rare shingles from frequent ones. Shingles that share a place only cost time.
PLACES = 1 << 20
# Members of a bucket's largest group that the bucket's other documents are compared with.
DRAWN = 8
# Smallest set size of each size class; a class spans about 5 %.
SIZES = np.unique((1.05 ** np.arange(600)).astype(np.int64))

_EMPTY = np.uint64((1 << 64) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(rows: np.ndarray, shingles: np.ndarray, n_rows: int) -> np.ndarray:
    """SuperMinHash registers (n_rows x REGISTERS) of the sets given as distinct (row, shingle) pairs."""
    registers = np.full(n_rows * REGISTERS, _EMPTY)
    seed = mix(shingles + _STEP)
    first = (seed % np.uint64(REGISTERS)).astype(np.int64)
    stride = (seed >> np.uint64(32)).astype(np.int64) % (REGISTERS - 1) + 1
    for place in range(REGISTERS):
        if not len(rows):
            break
        bid = np.uint64(place << 54) | mix(seed + np.uint64(place)) >> np.uint64(10)
        np.minimum.at(registers, rows * REGISTERS + (first + stride * place) % REGISTERS, bid)
        filled = (registers.reshape(-1, REGISTERS) != _EMPTY).all(axis=1)
        on = ~filled[rows]
        rows, seed, first, stride = rows[on], seed[on], first[on], stride[on]
    return registers.reshape(-1, REGISTERS)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature; the band's number is part of it."""
    grouped = registers[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS)
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
    for k in range(ROWS):
        key = mix(key * _STEP + grouped[:, :, k])
    return key


def _sketch(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        rows, keys = Words(part.column("text"), fold=True).shingles(shingle)
        at = np.searchsorted(rows, np.arange(part.num_rows + 1))
        content = mix(row_sums(mix(keys + _STEP), at) + np.diff(at).astype(np.uint64))
        bands = band_keys(signatures(rows, keys, part.num_rows))
        offsets = np.arange(part.num_rows + 1, dtype=np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(at)), pa.array(content.view(np.int64)),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64)))],
            ["doc_id", "n_shingles", "content", "bands"])


def _similar(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts share enough shingles, counted on the whole sets."""
    for part in chunks(chunks(batches, "text_a"), "text_b"):
        (ra, ka), (rb, kb) = (Words(part.column(c), fold=True).shingles(shingle) for c in ("text_a", "text_b"))
        key = np.sort(np.concatenate([ra.astype(np.uint64) << np.uint64(48) | ka, rb.astype(np.uint64) << np.uint64(48) | kb]))
        both = np.bincount((key[1:][key[1:] == key[:-1]] >> np.uint64(48)).astype(np.int64), minlength=part.num_rows)
        union = np.bincount(np.concatenate([ra, rb]), minlength=part.num_rows) - both
        yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * union))


def _verified(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    sides = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
             .select("a", "b", "text_a", "text_b"))
    return stored(sides.mapInArrow(lambda batches: _similar(batches, shingle, percent), "a long, b long"), "similar")


def _with_centres(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each bucket's members with one of them; they grow with the buckets, not with their square."""
    order = F.struct(F.xxhash64("content").alias("order"), "content")
    centre = buckets.groupBy("band").agg(F.max(order).alias("top")).select("band", F.col("top.content").alias("y"))
    pairs = buckets.join(centre, "band").where("content != y")
    return pairs.select(F.greatest("content", "y").alias("a"), F.least("content", "y").alias("b")).distinct()


def _unsettled(buckets: DataFrame, roots: DataFrame) -> DataFrame:
    """(band, content, root) of the buckets that hold several groups."""
    grouped = (buckets.join(roots.withColumnRenamed("node", "content"), "content", "left")
               .select("band", "content", F.coalesce("root", "content").alias("root")))
    # The only pair of a bucket of two is known by now.
    mixed = (grouped.groupBy("band").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where("n > 2 and low != high").select("band"))
    return grouped.join(mixed, "band")


def _with_largest_groups(grouped: DataFrame) -> DataFrame:
    """Pairs (a, b) of the documents outside each bucket's largest group with a few of that group's.

    Every bucket draws other members, so a document meets many of a large group without meeting them all.
    """
    draw = F.xxhash64("band", "content")
    drawn = (grouped.groupBy("band", "root", F.pmod(draw, F.lit(DRAWN)).alias("slot"))
             .agg(F.count("*").alias("n"), F.max(F.struct(draw.alias("draw"), "content")).alias("top"))
             .groupBy("band", "root").agg(F.sum("n").alias("n"), F.collect_list("top.content").alias("members")))
    largest = (drawn.groupBy("band").agg(F.max(F.struct("n", "root", "members")).alias("top"))
               .select("band", F.col("top.root").alias("main"), F.explode("top.members").alias("y")))
    pairs = grouped.join(largest, "band").where("root != main")
    return pairs.select(F.greatest("content", "y").alias("a"), F.least("content", "y").alias("b")).distinct()


def _frequencies(texts: DataFrame, shingle: int) -> np.ndarray:
    """How many texts hold the shingles of each of the PLACES."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PLACES, np.int64)
        for part in chunks(batches):
            keys = Words(part.column("text"), fold=True).shingles(shingle)[1]
            total += np.bincount((keys % np.uint64(PLACES)).astype(np.int64), minlength=PLACES)
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], ["place", "n"])

    found = texts.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(PLACES, np.int64)
    out[found.column("place").to_numpy()] = found.column("n").to_numpy()
    return out


def _shared(size: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """The fewest shingles that sets of these sizes have in common when they are alike enough."""
    return -(-percent * (size + other) // (100 + percent))


def rare_shingles(rows: np.ndarray, keys: np.ndarray, n_rows: int, frequency: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """(row, key, rank, larger): the rarest shingles of each set, under keys where sets that are alike enough meet.

    With all shingles in one order, the first that two sets share comes early in both, or too few can follow. How early
    depends on both sizes, so a key names a shingle and the size class of the smaller set. Each set appears as the smaller
    one in its own class, and as the ``larger`` one in every class of sizes that are near enough.
    """
    order = np.lexsort((keys, frequency[(keys % np.uint64(PLACES)).astype(np.int64)], rows))
    keys, size = keys[order], np.bincount(rows, minlength=n_rows)
    rank = np.arange(len(rows)) - (np.cumsum(size) - size)[rows]
    own, least = np.searchsorted(SIZES, size, "right") - 1, -(-percent * size // 100)
    parts = [(own, size, False)]
    lowest = np.searchsorted(SIZES, least, "right") - 1
    for back in range(int((own - lowest).max(initial=-1)) + 1):
        kind = own - back
        parts.append((np.where(kind >= lowest, kind, -1), np.maximum(SIZES[kind], least), True))
    out = []
    for kind, other, larger in parts:
        taken = np.flatnonzero((rank <= (size - _shared(size, other, percent))[rows]) & (kind[rows] >= 0))
        key = mix(keys[taken] * _STEP + kind[rows[taken]].astype(np.uint64))
        out.append((rows[taken], key, rank[taken], np.full(len(taken), larger)))
    return tuple(np.concatenate(x) for x in zip(*out))


def _between_groups(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Pairs (a, b) from different groups (``root``) that may be alike enough; none that is gets left out."""
    frequency = _frequencies(texts, shingle)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows, keys = Words(part.column("text"), fold=True).shingles(shingle)
            size = np.bincount(rows, minlength=part.num_rows)
            row, key, rank, larger = rare_shingles(rows, keys, part.num_rows, frequency, percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), part.column("content").take(pa.array(row)), part.column("root").take(pa.array(row)),
                 pa.array(size[row]), pa.array(size[row] - rank), pa.array(larger)],
                ["key", "content", "root", "size", "left", "larger"])

    rare = stored(texts.mapInArrow(run, "key long, content long, root long, size long, left long, larger boolean"), "rare")
    # One side of each pair is outside the key's largest group, so a large group never meets itself.
    largest = (rare.groupBy("key", "root").count().groupBy("key")
               .agg(F.max(F.struct("count", "root")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("key", F.col("top.root").alias("main")))
    met = stored(rare.join(largest, "key"), "met")
    x, y = met.where("root != main").drop("main").alias("x"), met.drop("main").alias("y")
    small, large = (F.when(F.col("x.larger"), F.col(f"{p}.size")).otherwise(F.col(f"{q}.size")) for p, q in ("yx", "xy"))
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.size") + F.col("y.size"))
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
                   & (F.col("x.larger") != F.col("y.larger")) & (small <= large) & enough)
    return pairs.select(F.greatest("x.content", "y.content").alias("a"), F.least("x.content", "y.content").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Per document (``doc_id``, ``text``): n_shingles, component_id and kept, the verdict on keeping it.

    component_id is the smallest doc_id of the document's group. A text without words stands alone.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(docs.mapInArrow(lambda batches: _sketch(batches, shingle),
                                      "doc_id long, n_shingles long, content long, bands array<long>"), "sketches")
    filled = sketches.where("n_shingles > 0")
    bands = filled.dropDuplicates(["content"]).select("content", F.explode("bands").alias("band"))
    crowded = bands.groupBy("band").agg(F.min("content").alias("low"), F.max("content").alias("high")).where("low != high")
    buckets = stored(bands.join(crowded.select("band"), "band"), "buckets")

    first = filled.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    chosen = first.join(buckets.select("content").distinct(), "content", "left_semi")
    texts = stored(docs.join(chosen, "doc_id").select("content", "text"), "texts")
    roots = stored(components(_verified(_with_centres(buckets), texts, shingle, percent)), "roots")
    more = _verified(_with_largest_groups(_unsettled(buckets, roots)), texts, shingle, percent)
    roots = stored(components(roots.toDF("a", "b").union(more)), "roots")
    apart = _unsettled(buckets, roots).select("content", "root").distinct()
    apart = stored(texts.join(apart, "content").select("content", "root", "text"), "apart")
    more = _verified(_between_groups(apart, shingle, percent), texts, shingle, percent)
    roots = stored(components(roots.toDF("a", "b").union(more)), "roots")

    named = first.select("content", F.col("doc_id").alias("component_id"))
    grouped = first.join(roots.withColumnRenamed("node", "content"), "content")
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("smallest"))
    named = (named.join(grouped.join(smallest, "root").select("content", "smallest"), "content", "left")
             .select("content", F.coalesce("smallest", "component_id").alias("component_id")))
    key = F.when(F.col("n_shingles") > 0, F.col("content"))
    component = F.coalesce("component_id", "doc_id")
    return (sketches.select("doc_id", "n_shingles", key.alias("content")).join(named, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each group left, the one with the smallest doc_id; all columns stay."""
    extra = stored(near_duplicates(docs, shingle, percent).where("not kept").select("doc_id"), "extra")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
