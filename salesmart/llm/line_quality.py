"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its features describe the line itself and the lines before and after it,
and the chain's transitions tie neighbours together, so a plain line inside junk is judged by its
surroundings. Forward-backward gives each line's probability of being good, and a document's score is
the average of these, weighted by line length.

Labels belong to documents, so in training every line carries its document's label. A text without a
visible line scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bytewords import WHITE_SPACE, buffer_of, byte_set, runs, span_hashes, text_slices
from salesmart.llm.labelled import fold, training_texts

UPPER = byte_set((0x41, 0x5A))
LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
DIGIT = byte_set((0x30, 0x39))
#: Whole texts of each label that training reads at most.
TRAINING_TEXTS = 600


@dataclass
class Lines:
    """The visible lines of many texts, in order."""

    features: np.ndarray  # one row per line, neighbours included
    size: np.ndarray  # bytes of each line
    text: np.ndarray
    texts: int


def lines_of(texts: pa.Array) -> Lines:
    data, offsets = buffer_of(texts)
    starts, ends, text = runs(data != 10, offsets)
    visible = np.concatenate(([0], np.cumsum(~WHITE_SPACE[data])))
    seen = visible[ends] > visible[starts]
    starts, ends, text = starts[seen], ends[seen], text[seen]
    size = visible[ends] - visible[starts]
    if not len(starts):
        return Lines(np.zeros((0, 3 * 9 + 3)), size, text, len(texts))

    def share(members: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(members[data])))
        return (total[ends] - total[starts]) / size

    word_starts, word_ends, _ = runs(~WHITE_SPACE[data], offsets)
    line = np.searchsorted(starts, word_starts, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    hashes = span_hashes(data, word_starts, word_ends)
    again = np.concatenate(([False], (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])))
    own = np.unique(hashes ^ (line.astype(np.uint64) << np.uint64(1)), return_index=True)[1]
    distinct = np.bincount(line[own], minlength=len(starts))
    last_letter = LETTER[data[word_ends - 1]]
    letters, upper = share(LETTER), share(UPPER)
    repeated = np.ones(len(starts), bool)
    repeated[np.unique(span_hashes(data, starts, ends) ^ (text.astype(np.uint64) << np.uint64(1)), return_index=True)[1]] = False
    own_features = np.stack((
        np.log1p(size) / 5,
        letters,
        upper,
        share(DIGIT),
        size / np.maximum(1, words) / 10,
        np.bincount(line, again, len(starts)) / words,
        distinct / words,
        np.bincount(line, last_letter, len(starts)) / words,
        repeated.astype(float),
    ), 1)
    first = np.concatenate(([True], text[1:] != text[:-1]))
    last = np.append(first[1:], True)
    before = np.where(first[:, None], 0, np.roll(own_features, 1, 0))
    after = np.where(last[:, None], 0, np.roll(own_features, -1, 0))
    return Lines(np.concatenate((own_features, before, after, np.stack((first, last, np.ones(len(first))), 1)), 1), size, text, len(texts))


def _chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of each text's chain, longest first."""
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1]))) if len(text) else np.zeros(0, np.int64)
    length = np.diff(np.append(first, len(text)))
    order = np.argsort(-length, kind="stable")
    return first[order], length[order]


def marginals(emission: np.ndarray, transition: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of both states per line, and the expected number of each transition.

    All chains advance together: one array operation handles the t-th line of every text that long.
    """
    local = np.exp(emission - emission.max(1, keepdims=True))
    move = np.exp(transition - transition.max())
    first, length = _chains(text)
    alive = [np.searchsorted(-length, -t, "left") for t in range(length[0] if len(length) else 0)]
    forward, backward = local.copy(), np.ones_like(local)
    if len(local):
        forward[first] /= forward[first].sum(1, keepdims=True)
    for t in range(1, len(alive)):
        at = first[: alive[t]] + t
        step = (forward[at - 1] @ move) * local[at]
        forward[at] = step / step.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(len(alive) - 1, 0, -1):
        at = first[: alive[t]] + t
        ahead = local[at] * backward[at]
        pair = forward[at - 1][:, :, None] * move * ahead[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        step = ahead @ move.T
        backward[at - 1] = step / step.sum(1, keepdims=True)
    state = forward * backward
    return state / state.sum(1, keepdims=True), expected


@dataclass
class Model:
    weights: np.ndarray  # features by state
    transition: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def good_lines(self, lines: Lines) -> np.ndarray:
        """Probability that each line is good."""
        emission = (lines.features - self.mean) / self.spread @ self.weights
        return marginals(emission, self.transition, lines.text)[0][:, 1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        lines = lines_of(texts)
        total = np.bincount(lines.text, lines.size, lines.texts)
        return np.bincount(lines.text, self.good_lines(lines) * lines.size, lines.texts) / np.maximum(1, total)


def train(texts: list[str], labels: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-3) -> Model:
    """Maximise the likelihood of the labelled chains by Adam. Without texts every line is undecided."""
    lines = lines_of(pa.array(texts, pa.string()))
    n = lines.features.shape[1]
    if not len(lines.text):
        return Model(np.zeros((n, 2)), np.zeros((2, 2)), np.zeros(n), np.ones(n))
    spread = lines.features.std(0)
    mean = np.where(spread > 0, lines.features.mean(0), 0)
    features = (lines.features - mean) / np.where(spread > 0, spread, 1)
    labels = np.asarray(labels, int)
    state = labels[lines.text]
    target = np.eye(2)[state]
    inside = lines.text[1:] == lines.text[:-1]
    observed = np.zeros((2, 2))
    np.add.at(observed, (state[:-1][inside], state[1:][inside]), 1)
    values = (np.zeros((n, 2)), np.zeros((2, 2)))
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        likely, expected = marginals(features @ values[0], values[1], lines.text)
        slopes = (features.T @ (likely - target) / len(state), (expected - observed) / len(state))
        for value, slope, (m, v) in zip(values, slopes, moments):
            slope = slope + decay * value
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            value -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(*values, mean, np.where(spread > 0, spread, 1))


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", texts: int = TRAINING_TEXTS) -> Model:
    """Train on up to ``texts`` labelled texts of each class."""
    rows = training_texts(docs, labels, label, texts)
    return train(rows["text"].tolist(), rows["label"].to_numpy())


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and quality ``score`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(model.scores(part.column(text)))], [key, "score"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, score double")


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the labels is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    scored = score(docs, fit(docs, labels.where(fold("doc_id", 4) != 2)))
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
