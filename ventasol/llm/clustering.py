"""Centroid clustering of vectors in exact integer arithmetic on bit planes.

Each component becomes the integer ``floor(1024 * x)``. Bit plane ``b`` of a vector packs bit ``b`` of its 64 components
into one 64-bit word, so a dot product is a weighted sum of popcounts of ANDed planes. Distances and centroids are
therefore exact and don't depend on how the table is split.

A round is one pass: every task assigns its vectors and sends one sum per cluster and component. Only those sums and the
centroids reach the driver, so a cluster that holds a third of all vectors costs no more than another.

Vectors are left out unless they have exactly 64 components, none of them null, NaN or infinite, and all below ``LIMIT``
in size (beyond it squared distances don't fit 64 bits). Repeated rows and ids each count. With fewer vectors than
clusters every vector starts one, and an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored

COMPONENTS = 64
SCALE = 1024
LIMIT = float((1 << 27) // SCALE)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector can take part."""
    # NaN counts as larger than any number, so the comparison leaves it out too.
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    return vectors.where((F.size(vector) == COMPONENTS) & fits)


def integers(values: np.ndarray) -> np.ndarray:
    """Scaled integer components, one row per vector."""
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, COMPONENTS)


def planes(rows: np.ndarray) -> np.ndarray:
    """Bit planes of two's-complement rows, as few as the largest component needs: array (planes, rows)."""
    largest = max(int(rows.max(initial=0)), ~int(rows.min(initial=0)))
    bits = [np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(largest.bit_length() + 1)]
    return np.stack([b.view("<u8")[:, 0] for b in bits])


def plane_weights(n: int) -> list[int]:
    """Value of each plane; the last one holds the signs."""
    return [1 << b for b in range(n - 1)] + [-(1 << n - 1)]


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of the vectors with planes ``a`` and ``b`` (equal numbers of vectors, or one in ``b``)."""
    total = np.zeros(a.shape[1], np.int64)
    for x, p in zip(plane_weights(len(a)), a):
        for y, q in zip(plane_weights(len(b)), b):
            total += np.bitwise_count(p & q) * np.int64(x * y)
    return total


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every point (planes), the smaller one if tied, and the squared distance."""
    own = dot(points, points)
    distance = np.stack([own - 2 * dot(points, planes(c[None])) + int(c @ c) for c in centroids])
    best = distance.argmin(axis=0)
    return best, distance[best, np.arange(len(best))]


def component_sums(points: np.ndarray) -> np.ndarray:
    """Sum of each component over all points, from their planes."""
    bits = [np.unpackbits(np.ascontiguousarray(p).view(np.uint8), bitorder="little").reshape(-1, COMPONENTS).sum(0, np.int64) for p in points]
    return np.array(plane_weights(len(points)), np.int64) @ np.stack(bits)


def _blocks(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The vectors in blocks: their ids and their planes, one row per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = planes(integers(batch.column(1).flatten().to_numpy(zero_copy_only=False)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([bits.tobytes()])], ["ids", "planes"])

    rows = usable(vectors.select(key, vector), vector)
    return stored(rows.mapInArrow(run, "ids array<long>, planes binary"), "vectors")


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for ids, bits in zip(batch.column(0), batch.column(1)):
            yield ids.values, np.frombuffer(bits.as_py(), "<u8").reshape(-1, len(ids.values))


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floored mean of the vectors nearest to it; one without any stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for _, points in _points(batches):
            best, _ = nearest(points, centroids)
            for k in np.unique(best):
                sums[k] += component_sums(points[:, best == k])
            sizes += np.bincount(best, minlength=len(centroids))
        cluster, component = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, component, sums.ravel(), sizes[cluster])],
                                         ["cluster", "component", "total", "size"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    out = centroids.copy()
    for r in (blocks.mapInArrow(run, "cluster long, component long, total long, size long")
              .groupBy("cluster", "component").agg(exact("total"), exact("size")).where("size > 0").collect()):
        out[r.cluster, r.component] = int(r.total) // int(r.size)
    return out


def _inertia(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Squared distance summed over each cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(centroids), np.int64)
        for _, points in _points(batches):
            np.add.at(total, *nearest(points, centroids))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cluster", "total"])

    out = np.zeros(len(centroids), np.int64)
    for r in blocks.mapInArrow(run, "cluster long, total long").groupBy("cluster").agg(F.sum("total").alias("total")).collect():
        out[r.cluster] = r.total
    return out


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """Cluster, squared distance and centroid of every usable vector.

    The ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>`` start as centroids 0, 1, ... in that order. Returns
    the id, cluster, distance, cluster_inertia (distance summed over the cluster), inertia (over all vectors) and
    centroid_sha256, the checksum of the cluster's final centroid as decimal integers joined by commas.
    """
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = usable(vectors.select(key, vector), vector).orderBy(order.asc_nulls_last(), vector).limit(k).collect()
    centroids = np.concatenate([np.zeros((0, COMPONENTS), np.int64), *(integers(np.array(r[vector])) for r in first)])
    blocks = _blocks(vectors, key, vector)
    for _ in range(rounds if len(centroids) else 0):
        before, centroids = centroids, _moved(blocks, centroids)
        if (before == centroids).all():
            break
    inertia = _inertia(blocks, centroids) if len(centroids) else np.zeros(0, np.int64)
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, points in _points(batches):
            best, distance = nearest(points, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(best, pa.int32()), pa.array(distance), pa.array(inertia[best]),
                 pa.array(np.full(len(best), inertia.sum())), pa.array(names[best], pa.string())],
                [key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return blocks.mapInArrow(run, f"`{key}` long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
