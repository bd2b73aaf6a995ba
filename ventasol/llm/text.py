"""Words of text batches as NumPy arrays.

A word is a run of characters other than the six ASCII white-space characters (space, tab, line feed, vertical
tab, form feed, carriage return). In UTF-8 these are single bytes that occur in no other character, so words are
found and hashed on the bytes of a whole Arrow batch at once, without a Python object per word. Words are compared
by 64-bit hashes; two different words share one with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

# Bytes hashed at a time, and bytes of text handed to an operator at a time; both bound a task's memory.
PIECE = 1 << 18
CHUNK = 4 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _STEP)
    down = np.full(n, pow(int(_STEP), -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


UP, DOWN = _powers(PIECE)
BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
FOLDED = BYTE.copy()
FOLDED[ord("A"):ord("Z") + 1] = BYTE[ord("a"):ord("z") + 1]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column's rows and the row offsets into them; a null is an empty text.

    A slice of a batch gives its own rows' bytes only, so work on it takes no more memory than the slice needs.
    """
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]], at - at[0]


def _pieces(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE bytes that cut neither a row's word nor, where possible, a row."""
    start, end = int(at[0]), int(at[-1])
    while start < end:
        stop = min(start + PIECE, end)
        if stop < end:
            row = int(at[np.searchsorted(at, stop, "right") - 1])
            if row > start:
                stop = row
            else:
                limit = int(at[np.searchsorted(at, stop, "right")])
                white = np.flatnonzero(WHITE[data[start:stop]])
                while not len(white) and stop < limit:
                    white = np.flatnonzero(WHITE[data[stop:stop + PIECE][:limit - stop]]) + (stop - start)
                    stop = min(stop + PIECE, limit)
                stop = start + int(white[-1]) + 1 if len(white) else limit
        yield start, stop
        start = stop


class Words:
    """Words of each row: ``hash``, byte range ``start``/``end``, ``row``, and ``first`` word index of each row.

    ``fold`` takes A-Z as a-z. ``first`` has one entry more than there are rows.
    """

    def __init__(self, column: pa.Array, fold: bool = False):
        self.data, self.at = buffers(column)
        table, parts = FOLDED if fold else BYTE, []
        for a, b in _pieces(self.data, self.at):
            piece = self.data[a:b]
            white = WHITE[piece]
            begin, last = ~white, ~white
            begin[1:] &= white[:-1]
            last[:-1] &= white[1:]
            cut = self.at[np.searchsorted(self.at, a, "right"):np.searchsorted(self.at, b)] - a
            begin[cut] = ~white[cut]
            last[cut - 1] = ~white[cut - 1]
            s, e = np.flatnonzero(begin), np.flatnonzero(last) + 1
            up, down = (UP, DOWN) if b - a <= PIECE else _powers(b - a)
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(table[piece] * up[:b - a], out=sums[1:])
            parts.append((mix((sums[e] - sums[s]) * down[s]), s + a, e + a))
        self.hash, self.start, self.end = (np.concatenate(x) for x in zip(*parts)) if parts else (
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.first = np.searchsorted(self.start, self.at)
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(self.count)), self.count)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word index of every run of ``n`` consecutive words of one row."""
        size = max(0, len(self.hash) - n + 1)
        run = np.zeros(size, np.uint64)
        for k in range(n):
            run = run * _STEP + self.hash[k:k + size]
        inside = np.flatnonzero(self.row[:size] == self.row[n - 1:n - 1 + size])
        return mix(run[inside] + np.uint64(n)), inside

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (row, shingle) pairs, sorted by row: runs of ``n`` words, or the whole text if it has fewer.

        The upper 16 bits of the returned keys' hashes are dropped for the sort; a row keeps 48.
        """
        hashes, index = self.ngrams(n)
        rows = self.row[index]
        short = np.flatnonzero((self.count > 0) & (self.count < n))
        for size in range(1, n):
            own = short[self.count[short] == size]
            run = np.zeros(len(own), np.uint64)
            for k in range(size):
                run = run * _STEP + self.hash[self.first[own] + k]
            hashes, rows = np.concatenate([hashes, mix(run + np.uint64(size))]), np.concatenate([rows, own])
        low = np.uint64(48)
        parts = []
        for block in range(0, len(self.count), 1 << 16):
            here = (rows >= block) & (rows < block + (1 << 16)) if len(self.count) > 1 << 16 else slice(None)
            key = np.sort((rows[here] - block).astype(np.uint64) << low | hashes[here] >> np.uint64(16))
            key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
            parts.append(((key >> low).astype(np.int64) + block, key & np.uint64((1 << 48) - 1)))
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def row_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each of the consecutive ranges that ``at`` bounds; an empty range gives 0."""
    out = np.zeros(len(at) - 1, values.dtype if values.dtype.itemsize == 8 else np.int64)
    filled = np.flatnonzero(np.diff(at))
    if len(filled):
        out[filled] = np.add.reduceat(values[:at[-1]], at[filled], dtype=out.dtype)
    return out


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = CHUNK) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        at, row = buffers(batch.column(text))[1], 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield batch.slice(row, stop - row)
            row = stop


def joined(words: Words, keep: np.ndarray | None = None) -> list[memoryview]:
    """Each row's words (those that ``keep`` marks, by default all) joined by one space, as UTF-8 bytes."""
    index = np.arange(len(words.hash)) if keep is None else np.flatnonzero(keep)
    a, b = int(words.at[0]), int(words.at[-1])
    data = np.where(WHITE[words.data[a:b]], np.uint8(32), words.data[a:b])
    take = data != 32
    if keep is not None and len(index) < len(words.hash):
        gone = np.flatnonzero(~keep)
        size = words.end[gone] - words.start[gone]
        before = np.cumsum(size) - size
        take[np.repeat(words.start[gone] - a - before, size) + np.arange(size.sum())] = False
    followed = index[:-1][words.row[index[1:]] == words.row[index[:-1]]]
    take[words.end[followed] - a] = True
    at = np.concatenate([[0], np.cumsum(row_sums(take, words.at - a))]).tolist()
    out = memoryview(data[take])
    return [out[x:y] for x, y in zip(at, at[1:])]
