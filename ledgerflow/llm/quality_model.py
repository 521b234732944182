"""Quality score from a convolutional network over the bytes of a text.

Learned filters read short runs of bytes.  Their answers are averaged within
chunks of CHUNK bytes that overlap by half and cover the whole text; a second
layer judges each chunk, and the strongest answers anywhere in the text
(max-pooling) make one probability.  So a bad passage counts wherever it
stands and however long the text is.

Besides the byte itself the filters see whether the last few bytes have just
been repeated, which no filter of fixed width could learn for all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import buffers, row_slices
from ledgerflow.sources.tables import read_table

#: Labelled texts used for training, at most so many of each class and of this length.
SAMPLE_PER_CLASS = 1200
SAMPLE_CHARS = 20_000
#: Texts scored at least this high are predicted to be good.
GOOD_FROM = 0.7

WIDTH, STEP = 6, 3
CHUNK = 96
_HALF = CHUNK // 2
BYTE_VALUES, FILTERS, JUDGES = 8, 24, 16
#: Bytes to look back for a repetition.
LAGS = range(3, 25)
SLICE_BYTES = 1 << 18

Weights = dict[str, np.ndarray]


def new_weights(seed: int = 5) -> Weights:
    rng = np.random.default_rng(seed)
    inputs = WIDTH * (BYTE_VALUES + 1)
    shapes = {"bytes": (256, BYTE_VALUES), "filters": (inputs, FILTERS), "judges": (FILTERS, JUDGES), "last": (JUDGES,)}
    weights = {name: rng.normal(0, (2 / shape[0]) ** 0.5 if name != "bytes" else 0.5, shape) for name, shape in shapes.items()}
    weights |= {"filters_0": np.zeros(FILTERS), "judges_0": np.zeros(JUDGES), "last_0": np.zeros(1)}
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _lay_out(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts with zeros between them, each from the start of a half chunk, and their numbers of half chunks."""
    sizes = np.diff(bounds)
    halves = np.maximum(-(-sizes // _HALF), 1)
    starts = np.concatenate(([0], np.cumsum((halves + 2) * _HALF)))
    laid = np.zeros(starts[-1] + CHUNK, np.uint8)
    for start, size, a in zip(starts.tolist(), sizes.tolist(), bounds.tolist()):
        laid[start:start + size] = data[a:a + size]
    return laid, halves


def _repeated(data: np.ndarray) -> np.ndarray:
    """Whether the six bytes from each place also stand up to 24 bytes before."""
    runs = data.astype(np.uint64)
    for i in range(1, 6):
        runs[:-i] |= data[i:].astype(np.uint64) << np.uint64(8 * i)
    found = np.zeros(len(data), bool)
    for lag in LAGS:
        found[lag:] |= runs[lag:] == runs[:-lag]
    return found & (data != 0)


class Network:
    """The answers of each layer for some texts; kept for training."""

    def __init__(self, weights: Weights, data: np.ndarray, bounds: np.ndarray):
        self.weights = weights
        self.data, halves = _lay_out(data, bounds)
        values = np.empty((len(self.data), BYTE_VALUES + 1), np.float32)
        values[:, :-1] = weights["bytes"][self.data]
        values[:, -1] = _repeated(self.data)
        count = (len(self.data) - CHUNK) // STEP + CHUNK // STEP - WIDTH // STEP + 1
        self.windows = np.lib.stride_tricks.as_strided(
            values, (count, WIDTH * (BYTE_VALUES + 1)), (STEP * values.strides[0], values.itemsize))
        self.filtered = self.windows @ weights["filters"]
        self.filtered += weights["filters_0"]
        np.maximum(self.filtered, 0, out=self.filtered)
        per_half = _HALF // STEP
        sums = self.filtered[:len(self.filtered) // per_half * per_half].reshape(-1, per_half, FILTERS).mean(axis=1)
        firsts = np.cumsum(halves + 2) - halves - 2
        self.chunks = np.concatenate([np.arange(a, a + n) for a, n in zip(firsts, halves)])
        self.means = (sums[self.chunks] + sums[self.chunks + 1]) / 2
        self.judged = np.maximum(self.means @ weights["judges"] + weights["judges_0"], 0)
        self.bounds = np.concatenate(([0], np.cumsum(halves)))
        self.pooled = np.maximum.reduceat(self.judged, self.bounds[:-1])
        self.scores = 1 / (1 + np.exp(-(self.pooled @ weights["last"] + weights["last_0"])))

    def gradients(self, labels: np.ndarray) -> Weights:
        """Gradients of the mean log-loss for ``labels`` of 0 and 1."""
        weights, error = self.weights, ((self.scores - labels) / len(labels)).astype(np.float32)
        found = {"last": self.pooled.T @ error, "last_0": error.sum(keepdims=True)}
        to_judged = np.zeros_like(self.judged)
        for i, (a, b) in enumerate(zip(self.bounds, self.bounds[1:])):
            to_judged[a + self.judged[a:b].argmax(axis=0), np.arange(JUDGES)] = error[i] * weights["last"]
        to_judged[self.judged <= 0] = 0
        found |= {"judges": self.means.T @ to_judged, "judges_0": to_judged.sum(axis=0)}
        to_means, per_half = to_judged @ weights["judges"].T, _HALF // STEP
        to_halves = np.zeros((len(self.filtered) // per_half + 1, FILTERS), np.float32)
        to_halves[self.chunks] += to_means
        to_halves[self.chunks + 1] += to_means
        to_filtered = np.repeat(to_halves / (2 * per_half), per_half, axis=0)[:len(self.filtered)]
        to_filtered[self.filtered <= 0] = 0
        found |= {"filters": self.windows.T @ to_filtered, "filters_0": to_filtered.sum(axis=0)}
        to_values = (to_filtered @ weights["filters"].T).reshape(-1, WIDTH, BYTE_VALUES + 1)
        found["bytes"] = np.zeros_like(weights["bytes"])
        for i in range(WIDTH):
            letters = self.data[i:i + STEP * len(to_values):STEP]
            for k in range(BYTE_VALUES):
                found["bytes"][:, k] += np.bincount(letters, to_values[:len(letters), i, k], 256)
        return found


def train(texts: list[str], labels: np.ndarray, rounds: int = 6, batch: int = 24, rate: float = 0.01) -> Weights:
    """Weights fitted to labelled texts by Adam; with no text they stay as they start."""
    weights, rng = new_weights(), np.random.default_rng(1)
    slopes, squares = ({name: np.zeros_like(value) for name, value in weights.items()} for _ in range(2))
    steps, total = 0, rounds * -(-len(texts) // batch)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for some in np.split(order, np.arange(batch, len(order), batch)) if len(order) else []:
            offsets, data = buffers(pa.array([texts[i] for i in some]))
            found = Network(weights, data[offsets[0]:offsets[-1]], offsets - offsets[0]).gradients(labels[some])
            steps += 1
            pace = rate * (1 - steps / (total + 1))
            for name, slope in found.items():
                slopes[name] = 0.9 * slopes[name] + 0.1 * slope
                squares[name] = 0.99 * squares[name] + 0.01 * slope ** 2
                weights[name] = (weights[name] - pace * slopes[name] / (1 - 0.9 ** steps)
                                 / (np.sqrt(squares[name] / (1 - 0.99 ** steps)) + 1e-6)).astype(np.float32)
    return weights


def _long_score(weights: Weights, data: np.ndarray) -> float:
    """The score of one long text from overlapping parts: its strongest answers are those of its parts."""
    parts = [Network(weights, data[a:a + SLICE_BYTES + _HALF], np.array([0, len(data[a:a + SLICE_BYTES + _HALF])])).pooled[0]
             for a in range(0, len(data), SLICE_BYTES // _HALF * _HALF)]
    return float(1 / (1 + np.exp(-(np.max(parts, axis=0) @ weights["last"] + weights["last_0"][0]))))


def score_texts(weights: Weights, texts: pa.Array) -> np.ndarray:
    """One score for each text; null counts as empty."""
    offsets, data = buffers(texts)
    scores = np.zeros(len(texts))
    for first, last in row_slices(offsets, SLICE_BYTES):
        part = data[offsets[first]:offsets[last]]
        if len(part) > SLICE_BYTES:
            scores[first] = _long_score(weights, part)
        else:
            scores[first:last] = Network(weights, part, offsets[first:last + 1] - offsets[first]).scores
    return scores


def held_out(doc_id: Column) -> Column:
    """Every fourth document, told by its id, is kept out of training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def training_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """Up to SAMPLE_PER_CLASS labelled texts of each class that aren't held out, picked by a hash of their id."""
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").cast("int").alias("quality"))
    picked = [usable.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
              for quality in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("doc_id", "text", "quality").collect())
    rows.sort(key=lambda row: row["doc_id"])
    return [row["text"] for row in rows], np.array([row["quality"] for row in rows], np.float32)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and ``predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; rows with a null are
    left out.  Only the text makes a score; a null text counts as empty.
    """
    weights = train(*training_sample(docs, labels))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(score_texts(weights, batch.column("text")))],
                ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
