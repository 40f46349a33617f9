"""Toxicity from subword-bag embeddings and a linear softmax, trained jointly in numpy.

A word is the average of the vectors of its character n-grams, and a passage the sum of its words. A
softmax layer scores the passage. A misspelt or inflected insult was never seen in training, but it
shares most n-grams, and so most of its vector, with the known one.

Labels belong to texts while a single passage can make a text toxic. A text's score is therefore a
soft maximum over its passages, in training and in use alike.

A text without words scores like a passage of nothing, below any threshold over one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.bytewords import LOWER, buffer_of, byte_set, runs, span_hashes, text_slices
from salesmart.llm.labelled import fold, training_texts

LETTERS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
GRAMS = (4, 5)
BUCKETS = 1 << 18
PASSAGE_WORDS = 16
#: How strongly the soft maximum prefers the most toxic passage.
SHARPNESS = 2.0
LEAST_TEXTS = 5
#: Texts that score this much or more count as toxic.
THRESHOLD = 0.7
#: Where the threshold lies between clean texts (0) and toxic ones (1) of the training set.
CAUTION = 0.35
#: Whole texts of each label that training reads at most.
TRAINING_TEXTS = 600


@dataclass
class Bags:
    """Texts as passages of words, words as bags of n-gram buckets."""

    gram: np.ndarray  # bucket of each n-gram, ordered by distinct word
    gram_word: np.ndarray  # its distinct word
    grams: np.ndarray  # n-grams per distinct word
    word: np.ndarray  # distinct word at each position
    passage: np.ndarray  # passage of each position
    text: np.ndarray  # text of each passage
    texts: int


def bags(texts: pa.Array) -> Bags:
    raw, offsets = buffer_of(texts)
    data = LOWER[raw]
    starts, ends, of_text = runs(LETTERS[data], offsets)
    _, where, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    # Each distinct word is copied between marks, so that n-grams see where it begins and ends.
    sizes = ends[where] - starts[where] + 2
    edges = np.concatenate(([0], np.cumsum(sizes)))
    marked = np.full(edges[-1], ord("|"), np.uint8)
    inner = np.ones(len(marked), bool)
    inner[edges[:-1]] = inner[edges[1:] - 1] = False
    at = np.repeat(starts[where] - edges[:-1] - 1, sizes) + np.arange(len(marked))
    marked[inner] = data[at[inner]]
    of_word = np.repeat(np.arange(len(where)), sizes)
    first = [np.flatnonzero(np.arange(len(marked)) + n <= edges[of_word + 1]) for n in GRAMS]
    gram = np.concatenate([span_hashes(marked, f, f + n) for f, n in zip(first, GRAMS)]) % np.uint64(BUCKETS)
    gram_word = of_word[np.concatenate(first)]
    new_text = np.concatenate(([True], of_text[1:] != of_text[:-1])) if len(of_text) else np.zeros(0, bool)
    begin = np.flatnonzero(new_text)
    place = np.arange(len(of_text)) - np.repeat(begin, np.diff(np.append(begin, len(of_text))))
    new_passage = place % PASSAGE_WORDS == 0
    passage = np.cumsum(new_passage) - 1
    return Bags(gram.astype(np.int64), gram_word, np.maximum(1, np.bincount(gram_word, minlength=len(where))), word, passage, of_text[new_passage], len(texts))


def _sums(where: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Column sums of ``values`` by group."""
    return np.stack([np.bincount(where, column, n) for column in values.T], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def soft_maximum(margins: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the weighted mean of its passages' margins, and the weights; higher ones count more."""
    top = np.full(texts, -np.inf)
    np.maximum.at(top, text, margins)
    weight = np.exp(SHARPNESS * (margins - top[text]))
    weight /= np.bincount(text, weight, texts)[text]
    return np.bincount(text, weight * margins, texts), weight


#: Text scored in one go; every byte of it takes about a hundred bytes of memory meanwhile.
SLICE_BYTES = 1 << 20


@dataclass
class Model:
    vectors: np.ndarray  # one per n-gram bucket
    layer: np.ndarray  # weights of the two classes
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        x = bags(texts)
        # Averages, sums and the layer are linear, so each n-gram needs only its share of the margin.
        share = self.vectors @ (self.layer[:, 1] - self.layer[:, 0])
        word = np.bincount(x.gram_word, share[x.gram], len(x.grams)) / x.grams
        margins = np.bincount(x.passage, word[x.word], len(x.text)) + self.bias[1] - self.bias[0]
        total, _ = soft_maximum(margins, x.text, x.texts)
        empty = np.bincount(x.text, minlength=x.texts) == 0
        return _sigmoid(np.where(empty, self.bias[1] - self.bias[0], total))


def _text_counts(x: Bags, labels: np.ndarray) -> np.ndarray:
    """Per n-gram bucket, the texts of class 0 and 1 that hold it, counted once per distinct word."""
    pairs = np.unique(x.word * x.texts + x.text[x.passage])
    word, label = pairs // x.texts, labels[pairs % x.texts]
    by_word = np.stack([np.bincount(word, label == c, len(x.grams)) for c in (0, 1)], 1)
    return _sums(x.gram, by_word[x.gram_word], BUCKETS)


def train(texts: list[str], labels: np.ndarray, width: int = 4, steps: int = 30, rate: float = 0.02) -> Model:
    """Fit n-gram vectors and softmax layer together by Adam on all given texts.

    A vector starts along the layer's direction at the log-odds of its n-gram, smoothed so that rare
    n-grams start near zero. Those of fewer than :data:`LEAST_TEXTS` texts stay at zero; they would
    only be memorised. Without texts of both classes every text scores one half.
    """
    rng = np.random.default_rng(7)
    layer = rng.normal(0, 1, (width, 2))
    model = Model(np.zeros((BUCKETS, width)), layer, np.zeros(2))
    labels = np.asarray(labels, int)
    if not 0 < labels.sum() < len(labels):
        return model
    x = bags(pa.array(texts, pa.string()))
    seen = _text_counts(x, labels)
    odds = np.log((seen[:, 1] + 3) / (labels.sum() + 3)) - np.log((seen[:, 0] + 3) / (len(labels) - labels.sum() + 3))
    common = seen.sum(1) >= LEAST_TEXTS
    x = replace(x, gram=x.gram[common[x.gram]], gram_word=x.gram_word[common[x.gram]])
    used, gram = np.unique(x.gram, return_inverse=True)
    direction = layer[:, 1] - layer[:, 0]
    vectors = odds[used, None] * direction / (direction @ direction)
    weight = np.where(labels == 1, 0.5 / labels.sum(), 0.5 / (len(labels) - labels.sum()))
    state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (vectors, model.layer, model.bias)]
    for step in range(1, steps + 1):
        words = _sums(x.gram_word, vectors[gram], len(x.grams)) / x.grams[:, None]
        passages = _sums(x.passage, words[x.word], len(x.text))
        logits = passages @ model.layer + model.bias
        total, share = soft_maximum(logits[:, 1] - logits[:, 0], x.text, x.texts)
        error = ((_sigmoid(total) - labels) * weight)[x.text] * share
        by_class = np.stack((-error, error), 1)
        by_word = _sums(x.word, (by_class @ model.layer.T)[x.passage], len(x.grams)) / x.grams[:, None]
        slopes = (_sums(gram, by_word[x.gram_word], len(used)), passages.T @ by_class, by_class.sum(0))
        for (value, mean, square), slope, pace in zip(state, slopes, (rate / 5, rate, 4 * rate)):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    model.vectors[used] = vectors
    # New spellings share only a part of a known insult's n-grams. The bias therefore puts the
    # threshold nearer to the clean texts than to the toxic ones, which training pushes far apart.
    clean, toxic = np.quantile(total[labels == 0], 0.99), np.quantile(total[labels == 1], 0.1)
    if toxic > clean:
        model.bias += np.array([0.5, -0.5]) * (clean + CAUTION * (toxic - clean) - np.log(THRESHOLD / (1 - THRESHOLD)))
    return model


def score(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and toxicity ``score`` of every whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(Model(model.vectors.astype(np.float32), model.layer, model.bias))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(sent.value.scores(part.column(text)))], [key, "score"])

    source = docs.select(key, text)
    return source.mapInArrow(run, f"`{key}` {source.schema[key].dataType.simpleString()}, score double")


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", texts: int = TRAINING_TEXTS) -> Model:
    """Train on up to ``texts`` labelled texts of each class."""
    rows: pd.DataFrame = training_texts(docs, labels, label, texts)
    return train(rows["text"].tolist(), rows["label"].to_numpy())


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit(docs, labels.where(fold("doc_id", 3) != 1))
    scored = score(docs, model)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
