"""Toxicity scores by weak supervision: many fallible voters, a label model that weighs them, and a linear classifier.

1. Terms are words and their beginnings of three to eight letters, so that inflected insults count together. Those that
   stand far more often in toxic than in other labelled texts are dealt into lexicons, each of which is a voter. Patterns
   such as shouting or masked letters are further voters.
2. The label model takes the true label as hidden and the given one as a further, mostly reliable voter.
   Expectation-maximisation estimates how often each voter speaks up on toxic and on other texts, given what the voter
   most correlated with it says (a Chow-Liu tree), so that lexicons that repeat each other don't count twice.
3. A logistic regression on the terms and lexicons learns from the model's posterior labels and scores every text.

Fitting takes at most ``SAMPLE`` labelled rows, chosen by a hash of their id; scoring covers every text in full. Null and
empty texts hold no term and get the lowest evidence. Without labelled texts of both kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored
from ventasol.llm.text import chunks

# Labelled rows that a fit may use.
SAMPLE = 20_000
# Terms of a lexicon stand in at least so many toxic texts, and at least this share of the texts that hold them is toxic.
SUPPORT, SHARE = 5, 0.6
# Lexicons per kind of term (beginnings of each length, whole words).
LEXICONS = 4
# How often a given label is taken to be right.
TRUSTED = 0.99
BEGINNINGS = (3, 4, 5, 6, 7, 8)

WORD = re.compile(r"[^\W\d_]+")
# Pattern voters speak up when a text has at least this many finds per word.
PATTERNS = ((re.compile(r"!"), 0.2), (re.compile(r"\w[*@#$]{2,}\w"), 0.01), (re.compile(r"(\w)\1{3,}"), 0.01), (re.compile(r"\?!|!\?"), 0.01))
# Characters of a text that are looked at together; a word is never cut.
PIECE = 1 << 20


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        stop = start + PIECE
        while stop < len(text) and text[stop].isalnum():
            stop += 1
        yield text[start:stop]
        start = stop


def terms(word: str) -> list[str]:
    """The word's beginnings, and the whole word with an end mark."""
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + " "]


def words(text: str | None) -> set[str]:
    """Distinct words of a text, in lower case."""
    found: set[str] = set()
    for piece in _pieces((text or "").lower()):
        found.update(WORD.findall(piece))
    return found


def patterns(text: str | None) -> int:
    """The pattern voters that speak up, as a bit mask."""
    text = text or ""
    size = text.count(" ") + 1
    return sum(1 << k for k, (p, share) in enumerate(PATTERNS) if sum(1 for _ in p.finditer(text)) >= max(1, share * size))


def _counted(sample: DataFrame, known: set[str] | None = None) -> DataFrame:
    """(term, n): in how many texts each term stands, of all terms or of the ``known`` ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            count: Counter[str] = Counter()
            for text in part.column("text").to_pylist():
                held = {t for w in words(text) for t in terms(w)}
                count.update(held if known is None else held & known)
            yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.string()), pa.array(list(count.values()), pa.int64())], ["term", "n"])

    return sample.select("text").mapInArrow(run, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def lexicon_terms(sample: DataFrame) -> list[str]:
    """Terms that mark toxic texts in a labelled sample (``text``, ``toxic``), sorted."""
    toxic = {r.term: r.n for r in _counted(sample.where("toxic = 1")).where(F.col("n") >= SUPPORT).collect()}
    other = {r.term: r.n for r in _counted(sample.where("toxic = 0"), set(toxic)).collect()}
    return sorted(t for t, n in toxic.items() if n >= SHARE * (n + other.get(t, 0)))


def lexicon(term: str) -> int:
    """The lexicon of a term: one kind of terms, and of those the ones with certain first letters."""
    kind = len(BEGINNINGS) if term.endswith(" ") else len(term) - BEGINNINGS[0]
    return kind * LEXICONS + sum(term[:BEGINNINGS[0]].encode()) % LEXICONS


WORD_VOTERS = LEXICONS * (len(BEGINNINGS) + 1)


class Finder:
    """Features of a text: numbers of the vocabulary's terms that it holds and, after those, of their lexicons.

    Lexicons let a rare term profit from what the others of its kind have shown. Words are remembered, since most recur.
    """

    def __init__(self, vocabulary: list[str]):
        self.number = {t: (i, len(vocabulary) + lexicon(t)) for i, t in enumerate(vocabulary)}
        self.seen: dict[str, list[int]] = {}

    def __call__(self, text: str | None) -> list[int]:
        if len(self.seen) > 500_000:
            self.seen.clear()
        found: set[int] = set()
        for word in words(text):
            held = self.seen.get(word)
            if held is None:
                held = self.seen[word] = [n for t in terms(word) for n in self.number.get(t, ())]
            found.update(held)
        return sorted(found)


def votes(found: list[list[int]], marks: list[int], size: int) -> np.ndarray:
    """Which voters speak up on each text, given its features and patterns and the vocabulary's size."""
    out = np.zeros((len(found), WORD_VOTERS + len(PATTERNS)), bool)
    for row, (numbers, mask) in enumerate(zip(found, marks)):
        out[row, [n - size for n in numbers if n >= size]] = True
        out[row, WORD_VOTERS:] = [mask >> k & 1 for k in range(len(PATTERNS))]
    return out


def _tree(vote: np.ndarray, belief: np.ndarray) -> list[int]:
    """Each voter's parent: the maximum spanning tree over the voters' correlations given the label; the root has none (-1)."""
    total = np.zeros((vote.shape[1],) * 2)
    for weight in (belief, 1 - belief):
        size = weight.sum() + 1e-9
        one = weight @ vote / size
        both = (vote * weight[:, None]).T @ vote / size
        # Mutual information of two voters: all four joint outcomes against independence.
        for joint, a, b in ((both, one, one), (one[:, None] - both, one, 1 - one), (one - both, 1 - one, one),
                            (1 - one[:, None] - one + both, 1 - one, 1 - one)):
            joint = np.clip(joint, 1e-12, None)
            total += size / len(vote) * joint * np.log(joint / np.clip(np.outer(a, b), 1e-12, None))
    parent, best = [-1] * len(total), total[0].copy()
    nearest, rest = np.zeros(len(total), int), set(range(1, len(total)))
    while rest:
        k = max(sorted(rest), key=best.__getitem__)
        parent[k] = int(nearest[k])
        rest.remove(k)
        closer = total[k] > best
        best[closer], nearest[closer] = total[k][closer], k
    return parent


def posterior(vote: np.ndarray, given: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from the voters and the ``given`` labels.

    A given label counts as one more voter, right ``TRUSTED`` of the time. It keeps the hidden classes from drifting to
    another meaning, and many like texts outvote a wrong one.
    """
    pattern, which = np.unique(np.column_stack([vote, given > 0]), axis=0, return_inverse=True)
    size = np.bincount(which.ravel()).astype(float)
    pattern, label = pattern[:, :-1], pattern[:, -1]
    belief = np.where(label, TRUSTED, 1 - TRUSTED)
    parent = _tree(vote.astype(float), belief[which.ravel()])
    above = np.where(np.array(parent) < 0, 0, pattern[:, parent]).astype(int)
    for _ in range(rounds):
        score = []
        for weight, right in ((size * belief, label), (size * (1 - belief), ~label)):
            log = np.log(weight.sum() + 1e-9) + np.log(np.where(right, TRUSTED, 1 - TRUSTED))
            for k in range(pattern.shape[1]):
                speaks = np.bincount(above[:, k], weight * pattern[:, k], 2) + 0.1
                silent = np.bincount(above[:, k], weight * ~pattern[:, k], 2) + 0.1
                chance = (speaks / (speaks + silent))[above[:, k]]
                log += np.log(np.where(pattern[:, k], chance, 1 - chance))
            score.append(log)
        belief = 1 / (1 + np.exp(np.clip(score[1] - score[0], -500, 500)))
    return belief[which.ravel()]


def regression(found: list[list[int]], label: np.ndarray, width: int, steps: int = 500, ridge: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on the found features, with soft labels (Adam, full gradients)."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.concatenate([np.zeros(0, np.int64), *map(np.array, found)]).astype(np.int64)
    w, mean, square = np.zeros(width + 1), np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, w[column], len(found)) + w[-1]
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - label
        slope = np.append(np.bincount(column, error[row], width), error.sum()) / len(found)
        slope[:-1] += ridge * w[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        w -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray, float] | None:
    """The vocabulary, the weight of each feature and the intercept; None without labelled texts of both kinds.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) holds the rows to learn from; at most ``sample`` of them are used.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample))
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    if {r.toxic for r in texts.select("toxic").distinct().collect()} != {0, 1}:
        return None
    vocabulary = lexicon_terms(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Finder(vocabulary)
        for part in chunks(batches):
            text = part.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [pa.array([find(t) for t in text], pa.list_(pa.int32())), pa.array([patterns(t) for t in text], pa.int32()),
                 part.column("toxic").cast(pa.int32())], ["found", "marks", "toxic"])

    rows = texts.mapInArrow(run, "found array<int>, marks int, toxic int").toArrow().sort_by([("toxic", "ascending"), ("marks", "ascending")])
    found, marks = rows.column("found").to_pylist(), rows.column("marks").to_pylist()
    label = posterior(votes(found, marks, len(vocabulary)), rows.column("toxic").to_numpy().astype(float))
    return vocabulary, *regression(found, label, len(vocabulary) + WORD_VOTERS)


def score(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score) of every document (``doc_id``, ``text``): the probability that it is toxic, from its text alone."""
    model = fit(docs, labels, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, intercept = model or ([], np.zeros(0), -np.inf)
        find = Finder(vocabulary)
        for part in chunks(batches):
            z = np.array([weight[find(t)].sum() + intercept for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(1 / (1 + np.exp(np.minimum(-z, 700.0))) * np.isfinite(z))],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
