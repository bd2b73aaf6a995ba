"""Merkle fingerprints of documents: a hash tree over sections, paragraphs and phrases.

Lines are paragraphs. A section ends at a blank line or at a paragraph that its own hash picks (one in eight), and a
phrase ends at a word that its hash picks likewise, so an edit moves no borders beyond its own surroundings. Every
character of the text, white space included, is part of one phrase. Each node's hash is made of its children's.

A fingerprint is the root's hash (16 hexadecimal digits), then the phrases' hashes (8 digits each), each followed by
a space, by a comma at a paragraph's end or by a semicolon at a section's end. Equal roots mean equal texts; the rest
tells how much of two texts is alike and where they differ. Null and empty texts have the fingerprint of "".
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.text import PIECE, UP, Words, chunks, mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HEX = np.frombuffer(b"0123456789abcdef", np.uint8)
_LEAST = -(1 << 63)


def _fold(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of ``values``; runs start at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(values)) - np.repeat(starts, np.diff(starts, append=len(values)))
    return mix(np.add.reduceat(values * UP[place % PIECE], starts) + np.diff(starts, append=len(values)).astype(np.uint64))


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little")


def fingerprints(column: pa.Array) -> list[str]:
    """The fingerprint of each text."""
    words = Words(column)
    data, rows = words.data, np.flatnonzero(words.count)
    # White space after each word up to the next one or the text's end; before the first word it counts with that word.
    stop = np.append(words.start[1:], 0)
    last = words.first[rows + 1] - 1
    stop[last] = words.at[rows + 1]
    gap = stop - words.end
    space = np.zeros(len(gap), np.uint64)
    line = np.zeros(len(gap), np.int64)
    one = np.flatnonzero(gap == 1)
    space[one] = data[words.end[one]]
    line[one] = space[one] == 10
    for i in np.flatnonzero(gap > 1).tolist():
        white = data[words.end[i]:stop[i]].tobytes()
        space[i], line[i] = _digest(white), white.count(b"\n")
    for row in rows[words.start[words.first[rows]] > words.at[rows]].tolist():
        i = int(words.first[row])
        space[i] ^= np.uint64(_digest(b"^" + data[words.at[row]:words.start[i]].tobytes()))

    ends = np.zeros(len(gap), np.int8)
    ends[words.hash % np.uint64(8) == 0] = 1
    ends[line > 0] = 2
    ends[line > 1] = 3
    ends[last] = 3
    starts = np.flatnonzero(np.concatenate([[1], ends])[:-1]) if len(ends) else np.zeros(0, np.int64)
    phrase, level = _fold(mix(words.hash + space * _STEP), starts), ends[np.append(starts, len(ends))[1:] - 1]
    p_starts = np.flatnonzero(np.concatenate([[2], level])[:-1] > 1) if len(level) else starts
    paragraph = _fold(phrase, p_starts)
    p_end = np.append(p_starts, len(level))[1:] - 1
    level[p_end[paragraph % np.uint64(8) == 0]] = 3
    s_starts = np.flatnonzero(np.concatenate([[3], level[p_end]])[:-1] > 2) if len(p_end) else starts
    section = _fold(paragraph, s_starts)
    of_row = words.row[starts]
    root = np.full(len(words.count), mix(_STEP + np.zeros(1, np.uint64))[0])
    root[rows] = _fold(section, np.searchsorted(of_row[p_starts][s_starts], rows))
    for row in np.flatnonzero((words.count == 0) & (np.diff(words.at) > 0)).tolist():
        root[row] = _digest(data[words.at[row]:words.at[row + 1]].tobytes())

    def digits(values: np.ndarray, n: int) -> np.ndarray:
        return _HEX[(values[:, None] >> np.arange(4 * n - 4, -4, -4, dtype=np.uint64) & np.uint64(15)).astype(np.intp)]

    leaves = np.column_stack([digits(phrase >> np.uint64(32), 8), np.frombuffer(b"  ,;", np.uint8)[level]]).tobytes().decode()
    roots = digits(root, 16).tobytes().decode()
    at = (np.searchsorted(of_row, np.arange(len(words.count) + 1)) * 9).tolist()
    return [roots[16 * i:16 * i + 16] + leaves[a:b] for i, (a, b) in enumerate(zip(at, at[1:]))]


def _phrases(fingerprint: str) -> set[str]:
    leaves = fingerprint[16:]
    return {leaves[i:i + 8] for i in range(0, len(leaves), 9)}


def likeness(a: str, b: str) -> float:
    """Share of common phrases, from 0 to 1; 1 for equal texts only when the roots are equal too."""
    if a[:16] == b[:16]:
        return 1.0
    x, y = _phrases(a), _phrases(b)
    return 2 * len(x & y) / (len(x) + len(y) + 1e-9)


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers of the paragraphs of ``new``, from 0, that ``old`` doesn't have; none when the roots are equal."""
    if old[:16] == new[:16]:
        return []
    lines = lambda f: f[16:].replace(";", ",").split(",")[:-1]
    known = set(lines(old))
    return [i for i, line in enumerate(lines(new)) if line not in known]


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: that of the next document by descending doc_id, after the last the first.

    Rows are dealt out by ranges of ids, so each text moves once. A range's last row needs the first of the range
    below; those rows, one for each range, are sent along. A null id sorts last, a null text is an empty one.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(_LEAST))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    edges = np.unique(docs.select(order.alias("id")).approxQuantile("id", [k / parts for k in range(1, parts)], 0.2 / parts))

    def ranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids = part.column("doc_id").fill_null(_LEAST).to_numpy().astype(float)
            yield part.append_column("range", pa.array(np.searchsorted(edges, ids, "right")))

    heads = (docs.select("doc_id").mapInArrow(ranged, "doc_id long, range long")
             .groupBy("range").agg(F.max(order).alias("id")).orderBy("range").collect())
    guests = docs.sparkSession.createDataFrame(
        [(heads[k - 1]["id"], heads[k]["range"]) for k in range(len(heads))], "id long, range long")
    first = (docs.join(F.broadcast(guests), order == F.col("id")).groupBy("id", "range").agg(F.min("text").alias("text"))
             .select(F.col("id").alias("doc_id"), "text", "range", F.lit(True).alias("guest")))
    rows = docs.mapInArrow(ranged, "doc_id long, text string, range long").withColumn("guest", F.lit(False)).union(first)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for part in batches:
            table = pa.Table.from_batches([part] if held is None else [held, part]).combine_chunks()
            held = table.slice(table.num_rows - 1).to_batches()[0]
            here, after = table.slice(0, table.num_rows - 1), table.slice(1)
            pairs = here.select(["doc_id", "text"]).append_column("next_text", after.column("text"))
            yield from pairs.filter(pa.compute.invert(here.column("guest"))).to_batches()

    return (rows.repartition(parts, "range").sortWithinPartitions("range", "guest", F.desc_nulls_last("doc_id"), "text")
            .mapInArrow(neighbours, "doc_id long, text string, next_text string"))


def edit_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of an edited copy, whose second half is the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: the likeness of
    the document's fingerprint to that of the edited text and to that of the next document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(chunks(batches), "next_text"):
            texts, after = part.column("text").to_pylist(), part.column("next_text").to_pylist()
            edited = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, after)]
            # Each text's successor is mostly the next row, so only the last row's is new.
            prints = fingerprints(pa.array([*texts, after[-1]], pa.large_string()))
            follow = [prints[i + 1] if i + 1 == len(texts) or texts[i + 1] == n else fingerprints(pa.array([n], pa.large_string()))[0]
                      for i, n in enumerate(after)]
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"), "n_chars": [len(t) for t in texts],
                "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                "fingerprint": prints[:-1], "edited_fingerprint": changed,
                "near_edited": [likeness(a, b) for a, b in zip(prints, changed)],
                "near_next": [likeness(a, b) for a, b in zip(prints, follow)]})

    return with_next_text(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")
