"""Exact passages that documents share, found with fixed-block anchors, and their removal.

A passage counts as repeated when a run of ``length`` words also starts in a document with a smaller id. Any run of
13 words contains a whole block of the 7-word blocks that its document divides into, so:

1. Blocks are the index and every rolling 7-word window probes it. Where they meet are the anchors.
2. Around its anchors, each document looks up its full runs; those that a smaller document holds are repeats. Runs
   that overlap or adjoin make up the maximal repeat.

A lookup deals hashes out by value. They travel as packed arrays, a few bytes per window, since there is one window
for every word of the corpus. Of a hash that many documents share, each task sends only the outermost documents and
settles the others itself, so a passage in a third of all documents doesn't pile up in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import free_name, split_by_match, stored
from ventasol.llm.text import Words, chunks, joined

# Text bytes whose windows are looked up together.
LOOKUP = 4 << 20
_BLOCK = np.uint32(1 << 31)

_PACKED = "part long, docs binary, sizes binary, places binary, keys binary"


def _pack(part: np.ndarray, doc: np.ndarray, place: np.ndarray, key: np.ndarray | None) -> Iterator[dict]:
    """One row per part with its documents, their numbers of entries, and the entries in document order."""
    order = np.argsort(part, kind="stable")
    part, doc, place = part[order], doc[order], place[order].astype("<u4")
    key = None if key is None else key[order]
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(edges, edges[1:]):
        starts = np.flatnonzero(np.concatenate([[True], doc[a + 1:b] != doc[a:b - 1]]))
        yield {"part": int(part[a]), "docs": doc[a:b][starts].tobytes(), "sizes": np.diff(starts, append=b - a).astype("<u4").tobytes(),
               # Upper halves are nearly all alike and compress well when they stand together.
               "places": place[a:b].view("<u2").reshape(-1, 2).T.tobytes(), "keys": None if key is None else key[a:b].tobytes()}


def _unpack(rows: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = lambda name, dtype: [np.frombuffer(x or b"", dtype) for x in rows.column(name).to_pylist()]
    docs = [np.repeat(d, s) for d, s in zip(read("docs", np.int64), read("sizes", "<u4"))]
    places = [np.ascontiguousarray(p.reshape(2, -1).T).view("<u4").ravel() for p in read("places", "<u2")]
    return np.concatenate(docs), np.concatenate(places), np.concatenate(read("keys", kind))


def _groups(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key and document, the group of each entry in that order, and the groups' starts."""
    order = np.lexsort((doc, key))
    starts = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else np.zeros(0, int)
    return order, np.repeat(np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(key))), starts


def _shared(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Entries whose key stands in several documents, at least once as a block."""
    order, group, starts = _groups(key, doc)
    first, last = doc[order][starts], doc[order][np.append(starts, len(key))[1:] - 1]
    block = np.maximum.reduceat(place[order] & _BLOCK, starts) if len(key) else place
    return order[((first != last) & (block > 0))[group]]


def _later(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Entries whose key also stands in a document with a smaller id."""
    order, group, starts = _groups(key, doc)
    return order[doc[order] != doc[order][starts][group]]


def _lookup(windows: DataFrame, select: Callable, kind: type, parts: int) -> DataFrame:
    """(doc_id, places) of the packed ``windows`` that ``select`` picks, plus those settled before (without keys)."""
    def answer(group: pa.Table) -> pa.Table:
        asked = group.filter(pa.compute.is_valid(group.column("keys")))
        settled = group.filter(pa.compute.is_null(group.column("keys")))
        doc, place = np.zeros(0, np.int64), np.zeros(0, np.uint32)
        if asked.num_rows:
            doc, place, key = _unpack(asked, kind)
            found = np.sort(select(key, doc, place))
            doc, place = doc[found], place[found]
        if settled.num_rows:
            more, where, _ = _unpack(settled, kind)
            doc, place = np.concatenate([doc, more]), np.concatenate([place, where])
        order = np.lexsort((place, doc))
        return pa.Table.from_pylist(list(_pack(doc[order] % parts, doc[order], place[order], None)), _SCHEMA)

    def by_document(group: pa.Table) -> pa.Table:
        doc, place, _ = _unpack(group, kind)
        order = np.argsort(doc, kind="stable")
        doc, place = doc[order], place[order] & ~_BLOCK
        starts = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        return pa.table({"doc_id": doc[starts], "places": [x.tobytes() for x in np.split(place, starts[1:])]},
                        pa.schema([("doc_id", pa.int64()), ("places", pa.binary())]))

    return (windows.groupBy("part").applyInArrow(answer, _PACKED)
            .groupBy("part").applyInArrow(by_document, "doc_id long, places binary"))


_SCHEMA = pa.schema([("part", pa.int64()), *((n, pa.binary()) for n in ("docs", "sizes", "places", "keys"))])


def _asking(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray, both: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries that ask, those settled, and the places; with ``both``, a place is marked if its hash is a block anywhere."""
    order, group, starts = _groups(hashes, doc)
    ordered = doc[order]
    asks = ordered == ordered[starts][group]
    if len(order) and both:
        block = np.maximum.reduceat(place[order] & _BLOCK, starts)
        place = place.copy()
        place[order] |= block[group]
        asks |= ordered == ordered[np.append(starts, len(order))[1:] - 1][group]
    return np.sort(order[asks]), np.sort(order[~asks]), place


def _send(hashes: np.ndarray, doc: np.ndarray, place: np.ndarray, parts: int, wide: bool, both: bool) -> pa.RecordBatch:
    """Pack windows for a lookup. Of each hash only the first document asks, and the last if ``both``; others are settled."""
    ask, settled, place = _asking(hashes, doc, place, both)
    key = hashes[ask] if wide else (hashes[ask] >> np.uint64(32)).astype(np.uint32)
    rows = [*_pack((hashes[ask] % np.uint64(parts)).astype(np.int64), doc[ask], place[ask], key),
            *_pack(doc[settled] % parts, doc[settled], place[settled], None)]
    return pa.RecordBatch.from_pylist(rows, _SCHEMA)


def repeated_runs(docs: DataFrame, length: int = 13) -> DataFrame:
    """(doc_id, places): the word positions at which runs start that a document with a smaller id holds too.

    ``places`` is an array of little-endian unsigned 32-bit numbers. Documents without such runs have no row.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    block = (length + 1) // 2
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    # The windows of a slice are found in functions of their own, so its words are gone from memory before the lookup is packed.
    def block_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, ids = Words(part.column("text")), part.column("doc_id").to_numpy()
        # A text that is too short for a run has no windows to offer.
        hashes, index = words.ngrams(block)
        use = words.count[words.row[index]] >= length
        hashes, index = hashes[use], index[use]
        row = words.row[index]
        place = (index - words.first[row]).astype(np.uint32)
        place |= np.where(place % block == 0, _BLOCK, np.uint32(0))
        return hashes, ids[row], place

    def near_windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, ids = Words(part.column("text")), part.column("doc_id").to_numpy()
        hashes, index = words.ngrams(length)
        near = np.zeros(len(words.hash) + 1, np.int32)
        for first, found in zip(words.first.tolist(), part.column("places").to_pylist()):
            place = np.frombuffer(found, "<u4").astype(np.int64)
            np.add.at(near, first + np.maximum(place - (length - block), 0), 1)
            np.add.at(near, first + place + 1, -1)
        use = np.cumsum(near)[index] > 0
        hashes, index = hashes[use], index[use]
        row = words.row[index]
        return hashes, ids[row], (index - words.first[row]).astype(np.uint32)

    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=LOOKUP):
            yield _send(*block_windows(part), parts, wide=False, both=True)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, size=LOOKUP):
            yield _send(*near_windows(part), parts, wide=True, both=False)

    anchors = stored(_lookup(docs.mapInArrow(probes, _PACKED), _shared, np.uint32, parts), "anchors")
    near = split_by_match(docs, anchors)[0].join(anchors, "doc_id")
    return stored(_lookup(near.mapInArrow(runs, _PACKED), _later, np.uint64, parts), "repeats")


def _covered(words: Words, places: list[bytes | None], length: int) -> np.ndarray:
    edge = np.zeros(len(words.hash) + 1, np.int64)
    for first, found in zip(words.first.tolist(), places):
        place = np.frombuffer(found or b"", "<u4").astype(np.int64) + first
        np.add.at(edge, place, 1)
        np.add.at(edge, np.minimum(place + length, len(edge) - 1), -1)
    return np.cumsum(edge[:-1]) > 0


def without_repeats(docs: DataFrame, finish: Callable[[pa.RecordBatch, Words, np.ndarray, list], pa.RecordBatch], schema,
                    length: int = 13) -> DataFrame:
    """What ``finish`` makes of each batch, its words, the mask of words to keep, and the kept words joined by a space."""
    repeats = repeated_runs(docs, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            words = Words(part.column("text"))
            places = part.column(part.num_columns - 1).to_pylist() if part.num_columns > width else [None] * part.num_rows
            keep = ~_covered(words, places, length)
            yield finish(part.select(range(width)), words, keep, joined(words, keep))

    width, places = len(docs.columns), free_name(docs, "places")
    near, clean = split_by_match(docs, repeats)
    touched = near.join(repeats.withColumnRenamed("places", places), "doc_id", "left").select(*docs.columns, places)
    return clean.mapInArrow(run, schema).union(touched.mapInArrow(run, schema))


def removal_report(docs: DataFrame, length: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed, and kept_sha256 of the kept words joined by one space."""
    def finish(part: pa.RecordBatch, words: Words, keep: np.ndarray, kept: list) -> pa.RecordBatch:
        removed = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(words.count), pa.array(removed),
             pa.array([hashlib.sha256(t).hexdigest() for t in kept])], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return without_repeats(docs.select("doc_id", "text"), finish, schema, length)


def drop_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """The documents with repeated passages cut from ``text``; texts without any stay as they are, all columns stay."""
    def finish(part: pa.RecordBatch, words: Words, keep: np.ndarray, kept: list) -> pa.RecordBatch:
        whole = np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first]) == 0
        texts = [old if same else bytes(new).decode() for old, same, new in zip(part.column("text").to_pylist(), whole, kept)]
        return part.set_column(part.schema.get_field_index("text"), "text", pa.array(texts, part.column("text").type))

    return without_repeats(docs, finish, docs.schema, length)
