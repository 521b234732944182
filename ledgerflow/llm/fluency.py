"""Scoring texts by how well each word fits between its neighbours.

A small network sees SIDE words before and SIDE words after a masked place and
predicts the word there.  The sum of the log-probabilities it gives to all
words of a text is the text's pseudo-likelihood: shuffled, boilerplate or
garbled text scores low, whatever its length when taken per word.

The vocabulary is every word of the corpus, so it grows with the corpus.  Words
fall into SHELVES * SLOTS classes by their hash.  The network predicts the class
from the neighbours, first its shelf and then the slot on it; within its class a
word has the chance that its count in the corpus gives it.  The counts are a
written table.  Frequent words are looked up where texts are scored, the others
by a join, in which none of them can be a hot key.

Training reads every text of the corpus.  Each partition starts from the same
weights and goes through its texts by stochastic gradient descent; the
partitions' weights are then averaged by their number of words, in a first
round over a part of each text's places and a second over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import NON_BLANK, Words, word_codes
from ledgerflow.session import written_table
from ledgerflow.sources.tables import read_table

SIDE = 2
SHELVES, SLOTS = 32, 32
CLASSES = SHELVES * SLOTS
#: The class that stands for places before and after a text.
OUTSIDE = CLASSES
HIDDEN = 16
#: Places per step, in training and scoring.
BATCH = 4096
#: Step of gradient descent, and how much longer it is for weights of single words.
RATE, WORD_PACE = 0.5, 100
#: Every so many places are learned from in each round of training.
ROUNDS = (8, 1)
#: A word is frequent if it makes up at least one in so many words of the corpus.
#: There can't be more such words than this.
FREQUENT = 1 << 17
#: Words are counted in runs of this many before the counts are shuffled.
COUNTED = 1 << 22

Layers = dict[str, np.ndarray]
_SHAPES = {
    "around": (2 * SIDE, CLASSES + 1, HIDDEN),
    "shelves": (HIDDEN, SHELVES),
    "shelves_0": (1, SHELVES),
    "slots": (HIDDEN, SLOTS),
    "slots_0": (SHELVES, SLOTS),
}
_ENDS = np.cumsum([int(np.prod(shape)) for shape in _SHAPES.values()])
#: Neighbours' places relative to the masked one.
_NEIGHBOURS = [i for i in range(-SIDE, SIDE + 1) if i]


def layers(values: np.ndarray) -> Layers:
    """The network's layers as views of one flat array."""
    return {name: part.reshape(shape) for (name, shape), part in zip(_SHAPES.items(), np.split(values, _ENDS[:-1]))}


def new_weights(seed: int = 3) -> np.ndarray:
    values = np.zeros(_ENDS[-1], np.float32)
    layers(values)["around"][:] = np.random.default_rng(seed).normal(0, 0.3, _SHAPES["around"])
    return values


def _softmax(x: np.ndarray) -> np.ndarray:
    np.exp(x - x.max(axis=1, keepdims=True), out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _predict(net: Layers, words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hidden values at each place, and the chances of each shelf and of each slot on the right shelf."""
    hidden = np.tanh(sum(net["around"][i][words[places + shift]] for i, shift in enumerate(_NEIGHBOURS)))
    shelf = words[places] // SLOTS
    return (hidden, _softmax(hidden @ net["shelves"] + net["shelves_0"]),
            _softmax(hidden @ net["slots"] + net["slots_0"][shelf]))


def log_chances(net: Layers, words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Log-probability of the word at each place, given its neighbours."""
    found = []
    for some in np.split(places, range(BATCH, len(places), BATCH)):
        _, shelves, slots = _predict(net, words, some)
        rows, own = np.arange(len(some)), words[some]
        found.append(np.log(shelves[rows, own // SLOTS]) + np.log(slots[rows, own % SLOTS]))
    return np.concatenate(found)


def learn(net: Layers, words: np.ndarray, places: np.ndarray) -> None:
    """Steps of gradient descent over some places, made in ``net`` itself."""
    for some in np.split(places, range(BATCH, len(places), BATCH)):
        hidden, shelves, slots = _predict(net, words, some)
        rows, own = np.arange(len(some)), words[some]
        shelves[rows, own // SLOTS] -= 1
        slots[rows, own % SLOTS] -= 1
        to_hidden = (shelves @ net["shelves"].T + slots @ net["slots"].T) * (1 - hidden ** 2)
        pace = RATE / len(some)
        net["shelves"] -= pace * hidden.T @ shelves
        net["slots"] -= pace * hidden.T @ slots
        net["shelves_0"] -= pace * shelves.sum(axis=0)
        order = np.argsort(own // SLOTS, kind="stable")
        own_shelves, firsts = np.unique((own // SLOTS)[order], return_index=True)
        net["slots_0"][own_shelves] -= WORD_PACE * pace * np.add.reduceat(slots[order], firsts)
        for i, shift in enumerate(_NEIGHBOURS):
            near = words[some + shift]
            for k in range(HIDDEN):
                net["around"][i, :, k] -= WORD_PACE * pace * np.bincount(near, to_hidden[:, k], CLASSES + 1)


def _classed(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, Words]]:
    """Slices of texts as word classes with room around each text, the places of words, and the words themselves."""
    for found in word_codes(texts, NON_BLANK):
        places = np.arange(len(found.codes)) + SIDE * (1 + np.repeat(np.arange(len(found.counts)), found.counts))
        words = np.full(len(found.codes) + SIDE * (len(found.counts) + 1), OUTSIDE)
        words[places] = (found.codes % np.uint64(CLASSES)).astype(np.int64)
        yield words, places, found


def _train_partition(start: np.ndarray, every: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, seen = start.copy(), 0
        for batch in batches:
            for words, places, _ in _classed(batch.column("text")):
                places = places[::every]
                if len(places):
                    learn(layers(values), words, places)
                    seen += len(places)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([float(seen)]), pa.array([values], pa.list_(pa.float32()))], ["seen", "values"])
    return run


def train(docs: DataFrame) -> np.ndarray:
    """Weights fitted to all texts of ``docs``; those to start with if there is no word."""
    values = new_weights()
    for every in ROUNDS:
        trained = docs.select("text").mapInArrow(_train_partition(values, every), "seen double, values array<float>")
        rows = (trained.select("seen", F.posexplode("values").alias("at", "value")).groupBy("at")
                .agg((F.sum(F.col("seen") * F.col("value")) / F.sum("seen")).alias("value")).collect())
        if rows:
            values = np.zeros(_ENDS[-1], np.float32)
            values[[row["at"] for row in rows]] = [row["value"] for row in rows]
    return values


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]).view(np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    held, size = [], 0
    for batch in batches:
        for part in word_codes(batch.column("text"), NON_BLANK):
            held.append(part.codes)
            size += len(part.codes)
            if size >= COUNTED:
                yield counted(held)
                held, size = [], 0
    yield counted(held)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, given by its code, occurs in all texts of ``docs`` (word, n), as a written table."""
    counts = docs.select("text").mapInArrow(_count_partition, "word long, n long")
    return written_table(counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def score_fluency(docs: DataFrame, values: np.ndarray, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and ``per_word`` for every row of ``docs`` (doc_id, text).

    ``values`` are the network's weights and ``counts`` the corpus's word
    counts.  ``log_likelihood`` adds up the log-probabilities of all words and
    ``per_word`` is their mean.  A null or empty text has a sum of 0 and no
    mean.  Words are separated by white space, with A-Z in lower case.  A word
    that the corpus lacks has the chance of one that it has once.  Repeated rows
    and ids are scored one by one.  ``doc_id`` must be a whole number.
    """
    sizes = np.zeros(CLASSES)
    for row in counts.groupBy(F.pmod("word", F.lit(CLASSES)).alias("place")).agg(F.sum("n").alias("n")).collect():
        sizes[row["place"]] = row["n"]
    log_sizes = np.log(np.maximum(sizes, 1))
    often = counts.where(F.col("n") >= sizes.sum() / FREQUENT).orderBy("word").toArrow()
    frequent, log_counts = often["word"].to_numpy(), np.log(often["n"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, sums, n_rare, rare = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
            for words, places, found in _classed(batch.column("text")):
                codes = found.codes.view(np.int64)
                chances = log_chances(layers(values), words, places) - log_sizes[words[places]]
                at = np.searchsorted(frequent, codes)
                known = np.append(frequent, 0)[at] == codes
                known &= at < len(frequent)
                chances[known] += log_counts[at[known]]
                totals = np.concatenate(([0.0], np.cumsum(chances, dtype=np.float64)))
                unknown = np.concatenate(([0], np.cumsum(~known)))
                n_words.append(found.counts)
                sums.append(np.diff(totals[found.starts]))
                n_rare.append(np.diff(unknown[found.starts]))
                rare.append(codes[~known])
            ends = pa.array(np.cumsum(np.concatenate(n_rare)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(np.concatenate(n_words)), pa.array(np.concatenate(sums)),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(rare)))],
                ["doc_id", "n_words", "log_likelihood", "rare"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, log_likelihood double, rare array<long>")
    scored = written_table(scored.withColumn("row", F.monotonically_increasing_id()), "fluency")
    # Words that occur once add log(1), which is nothing.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where("n > 1"), "word")
            .groupBy("row").agg(F.sum(F.log("n")).alias("more")))
    total = F.col("log_likelihood") + F.coalesce("more", F.lit(0.0))
    return (scored.join(rare, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))
            .withColumn("per_word", F.expr("log_likelihood / nullif(n_words, 0)")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fluent every document is by a network trained on all of them."""
    docs = read_table(spark, data_dir, "documents")
    return score_fluency(docs, train(docs), count_words(docs))
