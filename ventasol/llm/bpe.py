"""Byte-level BPE encoding of whole documents, long texts in parallel parts.

The vocabulary is a file of the tokenizers library. Merging is done by tiktoken, which gives the same ids faster.

A text longer than PART characters is cut into parts that are encoded on their own, on any executor, and then
concatenated as a tree. A cut before a space and a letter or sign never changes the ids. Where a stretch has no such
place (unsplit text such as a long run of letters), the cut is made anyway, and each join re-encodes a growing window
around it until the ids at both edges of the window agree with those of the two sides.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ventasol.llm.text import chunks

PART = 1 << 15
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache
def load(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in a tokenizers JSON file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    # Printable Latin-1 characters stand for their own byte, the other bytes for characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _encode(bpe: tiktoken.Encoding, text: str) -> np.ndarray:
    return bpe.encode_to_numpy(text, allowed_special="all")


def split(bpe: tiktoken.Encoding, text: str, size: int) -> list[tuple[str, bool]]:
    """Parts of at most ``size`` characters, each with whether it must be joined to the one before by a window."""
    parts, start, join = [], 0, False
    while len(text) - start > size:
        stop = text.rfind(" ", start + size // 2, start + size)
        while stop > 0 and text[stop + 1].isspace():
            stop = text.rfind(" ", start + size // 2, stop)
        unsplit = stop < 0
        if unsplit:
            stop = start + size
            for token in bpe.special_tokens_set:
                inside = text.find(token, max(start, stop - len(token) + 1), stop + len(token) - 1)
                stop = inside if start < inside < stop else stop
        parts.append((text[start:stop], join))
        start, join = stop, unsplit
    return [*parts, (text[start:], join)]


def concatenate(bpe: tiktoken.Encoding, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The ids of two adjoining texts from the ids of each."""
    width = 8
    while True:
        a, b = max(0, len(left) - width), min(len(right), width)
        try:
            middle = _encode(bpe, bpe.decode_bytes([*left[a:].tolist(), *right[:b].tolist()]).decode())
        except UnicodeDecodeError:  # the window cuts a character
            width += 1
            continue
        half = width // 2
        begins = a == 0 or np.array_equal(middle[:half], left[a:a + half])
        ends = b == len(right) or np.array_equal(middle[-half:], right[b - half:b])
        if begins and ends:
            return np.concatenate([left[:a], middle, right[b:]])
        width *= 2


def merge(bpe: tiktoken.Encoding, parts: list[tuple[np.ndarray, bool]]) -> np.ndarray:
    """Ids of a text from those of its parts, joining neighbours level by level."""
    while len(parts) > 1:
        pairs = [parts[i:i + 2] for i in range(0, len(parts), 2)]
        parts = [(concatenate(bpe, p[0][0], p[1][0]) if p[1][1] else np.concatenate([p[0][0], p[1][0]]), p[0][1])
                 if len(p) == 2 else p[0] for p in pairs]
    return parts[0][0]


def encode_documents(docs: DataFrame, tokenizer: str, finish: Callable[[np.ndarray], tuple], schema: str,
                     size: int = PART) -> DataFrame:
    """``doc_id`` and what ``finish`` makes of each document's token ids, as columns of ``schema``.

    A null text is an empty one. Only the parts of texts longer than ``size`` characters are shuffled.
    """
    names = list(docs.sparkSession.createDataFrame([], schema).columns)
    result = StructType([docs.schema["doc_id"], *docs.sparkSession.createDataFrame([], schema).schema.fields])
    kinds = [pa.field(n, t) for n, t in zip(names, _arrow_types(result)[1:])]

    def batch(ids: list, found: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, f.type) for c, f in zip(zip(*found), kinds)] if found else [pa.array([], f.type) for f in kinds]
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *columns], ["doc_id", *names])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for part in chunks(batches):
            yield batch(part.column("doc_id").to_pylist(),
                        [finish(_encode(bpe, t or "")) for t in part.column("text").to_pylist()])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for part in chunks(batches):
            for row in part.to_pylist():
                pieces = split(bpe, row["text"], size)
                yield pa.RecordBatch.from_pylist([row | {"text": t, "part": i, "join": j} for i, (t, j) in enumerate(pieces)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for part in chunks(batches):
            ids = pa.array([_encode(bpe, t).astype("<u4").tobytes() for t in part.column("text").to_pylist()], pa.binary())
            yield part.drop_columns(["text"]).append_column("ids", ids)

    def gather(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda r: r["part"])
        ids = merge(load(tokenizer), [(np.frombuffer(r["ids"], "<u4"), r["join"]) for r in rows])
        return pa.Table.from_batches([batch([rows[0]["doc_id"]], [finish(ids)])])

    docs = docs.select("doc_id", "text")
    long = F.length("text") > size
    parts = (docs.where(long).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(cut, "doc_id long, text string, row long, part long, join boolean")
             .repartition("row", "part").mapInArrow(encode, "doc_id long, row long, part long, join boolean, ids binary"))
    return (docs.where(F.coalesce(~long, F.lit(True))).mapInArrow(whole, result)
            .union(parts.groupBy("row").applyInArrow(gather, result)))


def _arrow_types(schema: StructType) -> list[pa.DataType]:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema).types
