"""Language-model scoring with a hashed maximum-entropy model.

Words are grouped into classes, and the probability of a word is factored: its class given the words before it, times
the word given its class. Classes follow a softmax over hashed features of the context: the last word, the last two,
and the one before last alone (a skip). Words follow their frequency within the class. Words too rare for a class of
their own share the last class, where every training word keeps its own exact frequency.

Every task trains on its share of the training texts and the weights are averaged, weighted by tokens. The model's
size is fixed by FEATURES and CLASSES; the word counts grow with the corpus and stay in the cluster.

Texts are lower-cased (A-Z) and end with an end token. A null or empty text is an end token alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventasol.llm.storage import stored
from ventasol.llm.text import Words, chunks, mix, row_sums

FEATURES, CLASSES = 1 << 14, 16
# Words at least this frequent are counted in a table that every task gets: at most 1 / COMMON words in any corpus.
# Those at least as frequent as CLASSED have a class of words with similar neighbours.
COMMON, CLASSED = 1e-6, 4e-5
NEIGHBOURS = 64
END = np.uint64(0x656E64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def held_out(ids: list, folds: int = 7, fold: int = 2) -> np.ndarray:
    """Whether each document is kept from training: a fixed share, by the CRC-32 of its id as text."""
    return np.array([i is not None and zlib.crc32(str(i).encode()) % folds == fold for i in ids], bool)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each followed by END, and where each text starts."""
    words = Words(column, fold=True)
    return np.insert(words.hash, words.first[1:], END), words.first + np.arange(len(words.first))


class Vocabulary:
    """Common words with their training counts, and the classes of the most common; the last class has all others."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts, self.total, self.distinct = words[order], counts[order], total, distinct
        self.classed = np.flatnonzero(self.counts >= CLASSED * total)
        self.classes = np.full(len(words) + 1, CLASSES - 1)  # one more for the words that aren't here

    def find(self, token: np.ndarray) -> np.ndarray:
        """Index of each token, or -1."""
        if not len(self.words):
            return np.full(len(token), -1)
        at = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
        return np.where(self.words[at] == token, at, -1)

    def rest(self) -> int:
        """Training tokens and distinct words of the last class, and one for all unknown words."""
        rest = self.classes[:-1] == CLASSES - 1
        return self.total - int(self.counts[~rest].sum()) + self.distinct - int((~rest).sum()) + 1


def context_features(token: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashed features of the words before each token: last, last two, one before last. Texts don't see each other."""
    place = np.arange(len(token)) - np.repeat(at[:-1], np.diff(at))
    one = np.where(place > 0, np.roll(token, 1), np.uint64(1))
    two = np.where(place > 1, np.roll(token, 2), np.uint64(2))
    return np.stack([(mix(h + np.uint64(k)) % np.uint64(FEATURES)).astype(np.int64)
                     for k, h in enumerate((one, one * _STEP + two, two))], axis=1)


def class_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural log-probability of every class (columns) in each context."""
    score = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]] + weights[-1]
    score -= score.max(axis=1, keepdims=True)
    return score - np.log(np.exp(score).sum(axis=1, keepdims=True))


def train_step(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, target: np.ndarray, rate: float = 0.3) -> None:
    """One adaptive gradient update of ``weights`` on a batch, in place; ``squares`` sums the squared gradients."""
    error = -np.exp(class_log_probabilities(weights, features))
    error[np.arange(len(target)), target] += 1
    for k in range(error.shape[1]):
        gradient = np.zeros(len(weights))
        for f in range(features.shape[1]):
            gradient += np.bincount(features[:, f], error[:, k], len(weights))
        gradient[-1] += error[:, k].sum()
        squares[:, k] += gradient ** 2
        weights[:, k] += rate * gradient / np.sqrt(squares[:, k] + 1e-6)


def word_classes(neighbours: np.ndarray, counts: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Classes of words from the hashed words that stand before them: k-means on the shares' square roots."""
    profile = np.sqrt(neighbours / np.maximum(neighbours.sum(axis=1, keepdims=True), 1))
    seeds = [int(np.argmax(counts))]
    near = profile @ profile[seeds[0]]
    while len(seeds) < min(CLASSES - 1, len(profile)):
        seeds.append(int(np.argmax((1 - near) * np.sqrt(counts))))  # frequent words unlike those chosen
        near = np.maximum(near, profile @ profile[seeds[-1]])
    centres = profile[seeds]
    for _ in range(rounds):
        own = (profile @ centres.T).argmax(axis=1)
        centres = np.stack([np.bincount(own, profile[:, k] * counts, len(seeds)) for k in range(profile.shape[1])], axis=1)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return own


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens and text starts of the documents that aren't held out."""
    for part in chunks(batches):
        kept = part.filter(pa.array(~held_out(part.column("doc_id").to_pylist())))
        if kept.num_rows:
            yield tokens(kept.column("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """(token, n) over all training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token, _ in _training(batches):
            found, n = np.unique(token, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["token", "n"])

    return stored(docs.mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "word-counts")


def _summed(docs: DataFrame, start, step, blocks: int = 16) -> np.ndarray:
    """Sum over all tasks of an array that ``step`` updates for each batch of training tokens; its size is fixed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start()
        for token, at in _training(batches):
            step(state, token, at)
        parts = np.array_split(state[0].ravel(), blocks)
        yield pa.RecordBatch.from_pydict({"block": list(range(blocks)), "values": [p.astype("<f4").tobytes() for p in parts]})

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(v.as_py(), "<f4").astype(float) for v in group.column("values"))
        return pa.table({"block": [group.column("block")[0].as_py()], "values": [total.astype("<f4").tobytes()]})

    schema = "block long, values binary"
    rows = docs.mapInArrow(run, schema).groupBy("block").applyInArrow(add, schema).orderBy("block").collect()
    shape = start()[0].shape
    return np.concatenate([np.frombuffer(r["values"], "<f4") for r in rows]).reshape(shape) if rows else np.zeros(shape)


def train(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Set the vocabulary's classes and return the averaged weights of the class model."""
    classed = vocabulary.classed
    slot = np.full(len(vocabulary.words) + 1, -1)
    slot[classed] = np.arange(len(classed))

    def meet(state: list, token: np.ndarray, at: np.ndarray) -> None:
        own = slot[vocabulary.find(token)]
        own[at[:-1]] = -1
        here = np.flatnonzero(own >= 0)
        before = (mix(token[here - 1]) % np.uint64(NEIGHBOURS)).astype(np.int64)
        state[0] += np.bincount(own[here] * NEIGHBOURS + before, minlength=state[0].size).reshape(state[0].shape)

    if len(classed):
        neighbours = _summed(docs, lambda: [np.zeros((len(classed), NEIGHBOURS))], meet)
        vocabulary.classes[classed] = word_classes(neighbours, vocabulary.counts[classed])

    def learn(state: list, token: np.ndarray, at: np.ndarray) -> None:
        features, target = context_features(token, at), vocabulary.classes[vocabulary.find(token)]
        weights, squares = state[1:]
        for first in range(0, len(token), 1 << 16):
            batch = slice(first, first + (1 << 16))
            train_step(weights, squares, features[batch], target[batch])
        # Weighted by the tokens seen, so that short tasks count little; the last row has the tokens.
        seen = state[0][-1, 0] + len(token)
        state[0][:-1], state[0][-1] = weights * seen, seen

    shape = (FEATURES + 1, CLASSES)
    total = _summed(docs, lambda: [np.zeros((FEATURES + 2, CLASSES)), np.zeros(shape), np.zeros(shape)], learn)
    return total[:-1] / max(float(total[-1, 0]), 1.0)


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every document (``doc_id``, ``text``) under word frequencies and under the trained model.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score and score. Words
    that aren't common meet their counts in a join; no hot word takes part in it.
    """
    docs = docs.select("doc_id", "text")
    counts = count_words(docs)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") >= COMMON * total).toArrow()
    vocabulary = Vocabulary(common.column("token").to_numpy().view(np.uint64), common.column("n").to_numpy(), total, distinct)
    weights = train(docs, vocabulary)
    classes, rest = vocabulary.classes, vocabulary.rest()
    size = np.bincount(classes[:-1], vocabulary.counts, CLASSES)
    within = np.where(classes[:-1] < CLASSES - 1, np.log10(vocabulary.counts / size[classes[:-1]]),
                      np.log10((vocabulary.counts + 1) / rest))
    within, known = np.append(within, -np.log10(rest)), np.append(np.log10(vocabulary.counts + 1), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            token, at = tokens(part.column("text"))
            index, features = vocabulary.find(token), context_features(token, at)
            own = within[index]
            for first in range(0, len(token), 1 << 16):
                batch = slice(first, first + (1 << 16))
                probability = class_log_probabilities(weights, features[batch])
                own[batch] += probability[np.arange(len(probability)), classes[index[batch]]] / np.log(10)
            rare = index < 0
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(held_out(part.column("doc_id").to_pylist())), pa.array(np.diff(at)),
                 pa.array(row_sums(~rare, at)), pa.array(row_sums(known[index], at)), pa.array(row_sums(own, at)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(row_sums(rare, at))).astype(np.int32)),
                                          pa.array(token[rare].view(np.int64)))],
                ["doc_id", "held_out", "n_tokens", "n_common", "known", "own", "rare"])

    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, known double, own double, rare array<long>"
    scored = stored(docs.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores")
    found = (scored.select("row", F.explode("rare").alias("token")).join(counts.where(F.col("n") < COMMON * total), "token")
             .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more, n_rare = F.coalesce("more", F.lit(0.0)), F.coalesce("n_rare", F.lit(0))
    base = F.col("known") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))
    return (scored.drop("rare").join(found, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_common") + n_rare).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("own") + more).alias("score")))
