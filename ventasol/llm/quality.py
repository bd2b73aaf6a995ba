"""Document quality by weak supervision: simple rules vote, and their agreement tells how far to trust each.

Every rule looks at one property of a text and votes good, bad or not at all. No rule decides alone. Expectation
maximisation over the vote patterns of all documents estimates how often each rule is right for good and for poor
documents, and from that the probability that a document with a given pattern is good. There are at most
``3 ** len(RULES)`` patterns, whatever the size of the corpus, so only their counts reach the driver.

Null and empty texts have no words and fail the base check. Equal texts get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ventasol.llm.storage import free_name, stored
from ventasol.llm.text import WHITE, Words, chunks, row_sums

# (property, at most this is good, at least this is bad); between the two a rule abstains.
RULES = (
    ("upper_share", 0.3, 0.6),
    ("symbols_per_word", 0.1, 0.3),
    ("shouts_per_word", 0.1, 0.3),
    ("duplicate_lines", 0.2, 0.4),
    ("repeated_words", 0.2, 0.4),
    ("long_words", 0.1, 0.4),
    ("short_words", 0.6, 0.85),
    ("digit_share", 0.1, 0.3),
)
GOOD, BAD = 1, 2
# How much more rarely than it seems a rule is taken to object to a good document. Without this, votes alone can't tell
# one poor kind that fails a single rule from good documents to which the rule objects by mistake.
TRUST = 10
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUES = np.arange(256) & 0xC0 == 0x80
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LETTER = np.isin(np.arange(256) | 32, np.arange(ord("a"), ord("z") + 1))
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))


def _lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _repeated(words: Words, n: int = 3) -> np.ndarray:
    """Per row, the words covered by runs of ``n`` words that occur twice or more in it."""
    key, index = words.ngrams(n)
    key = key ^ words.row[index].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, group, size = np.unique(key, return_inverse=True, return_counts=True)
    covered = np.zeros(len(words.hash), bool)
    again = index[size[group] > 1]
    for k in range(n):
        covered[again + k] = True
    return row_sums(covered, words.first)


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The MEASURES of each text and ``votes``, the votes of RULES as one base-3 number."""
    words = Words(column)
    byte, at = words.data, words.at
    count = words.count
    lines, same = np.array([_lines(x) for x in column.to_pylist()], np.int64).reshape(-1, 2).T
    out = {
        "n_words": count,
        "word_chars": row_sums(~(WHITE | _CONTINUES)[byte], at),
        "n_symbols": row_sums(_SYMBOL[byte], at),
        "n_dup_lines": same,
        "n_repeat_words": _repeated(words),
    }
    share = lambda a, b: a / np.maximum(b, 1)
    # Characters, not bytes: many scripts take three bytes for one.
    characters = np.concatenate([[0], np.cumsum(~_CONTINUES[byte], dtype=np.int32)])
    size = characters[words.end] - characters[words.start]
    value = {
        "upper_share": share(row_sums(_UPPER[byte], at), row_sums(_LETTER[byte], at)),
        "symbols_per_word": share(out["n_symbols"], count),
        "shouts_per_word": share(row_sums(byte == ord("!"), at), count),
        "duplicate_lines": share(same, lines),
        "repeated_words": share(out["n_repeat_words"], count),
        "long_words": share(row_sums(size > 20, words.first), count),
        "short_words": share(row_sums(size < 4, words.first), count),
        "digit_share": share(row_sums(_DIGIT[byte], at), out["word_chars"]),
    }
    votes = np.zeros(len(count), np.int64)
    for name, good, bad in RULES:
        votes = votes * 3 + np.where(value[name] >= bad, BAD, np.where(value[name] <= good, GOOD, 0))
    return out | {"votes": votes}


def base_failed(n_words: F.Column, n_repeat_words: F.Column) -> F.Column:
    """Too short, or more than half of the words stand in repeated runs."""
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def fit(patterns: list[tuple[int, int]], rounds: int = 50) -> dict[int, float]:
    """Probability of good quality for each vote pattern, from (pattern, documents) counts.

    Poor documents are poor in different ways: each rule stands for one kind, beside the good documents. The first
    guess is "good unless a rule objects". Each round estimates how often every rule votes right within each kind,
    then each pattern's probability of belonging to it. Abstentions carry no evidence.
    """
    if not patterns:
        return {}
    codes, weight = np.array(patterns, np.int64).T
    votes = np.stack([codes // 3 ** k % 3 for k in reversed(range(len(RULES)))], axis=1)
    objects, agrees = (votes == BAD).astype(float), (votes == GOOD).astype(float)
    belief = np.column_stack([~objects.any(axis=1), objects]) + 0.01
    for _ in range(rounds):
        belief /= belief.sum(axis=1, keepdims=True)
        mass = belief * weight[:, None]
        bad, good = mass.T @ objects + 0.1, mass.T @ agrees + 0.1
        bad[0] /= TRUST
        total = np.log(mass.sum(axis=0) + 1e-9) + objects @ np.log(bad / (bad + good)).T + agrees @ np.log(good / (bad + good)).T
        belief = np.exp(total - total.max(axis=1, keepdims=True))
    return dict(zip(codes.tolist(), (belief[:, 0] / belief.sum(axis=1)).tolist()))


def _measured(df: DataFrame, text: str, names: dict[str, str]) -> DataFrame:
    """``df`` with the measures ``names`` (measure: column name) of its text column."""
    columns = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, text):
            found = measure(part.column(text))
            yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[n], pa.int64()) for n in names)],
                                             [*columns, *names.values()])

    schema = StructType([*df.schema.fields, *(StructField(name, LongType()) for name in names.values())])
    return df.mapInArrow(run, schema)


def _probabilities(measured: DataFrame, votes: str) -> DataFrame:
    """(votes, quality) for every pattern in the corpus; at most ``3 ** len(RULES)`` rows."""
    found = fit([tuple(x) for x in measured.groupBy(votes).count().collect()])
    return measured.sparkSession.createDataFrame(list(found.items()), f"`{votes}` long, quality double")


def rate(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Measures, base check, quality probability and verdict of each document (``doc_id``, ``text``)."""
    narrow = docs.select("doc_id", "text")
    measured = stored(_measured(narrow, "text", {n: n for n in (*MEASURES, "votes")}).drop("text"), "quality")
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return (measured.join(F.broadcast(_probabilities(measured, "votes")), "votes")
            .select("doc_id", *MEASURES, failed.alias("base_failed"),
                    (~failed & (F.col("quality") >= threshold)).alias("kept"), "quality"))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that pass the base check and are probably good, with all their columns.

    Texts are measured twice, once to learn how far to trust the rules and once to filter, so none is shuffled.
    """
    names = {n: free_name(docs, f"_{n}") for n in ("n_words", "n_repeat_words", "votes")}
    votes = names["votes"]
    counted = _measured(docs.select("text"), "text", {"votes": votes}).select(votes)
    table = _probabilities(counted, votes).where(F.col("quality") >= threshold).select(votes)
    kept = ~base_failed(F.col(names["n_words"]), F.col(names["n_repeat_words"]))
    return _measured(docs, "text", names).where(kept).join(F.broadcast(table), votes, "left_semi").select(docs.columns)
