"""Score texts for quality with word vectors from random indexing and a small network.

Every word has a fixed sparse random vector. A word's meaning vector is the sum
of its neighbours' random vectors over the whole corpus. A text is the mean of its
words' vectors and of the products of neighbouring ones, which tell repeated
words from running text. A two-layer network turns them into a probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.encoding import slices
from pagepulse.llm.totals import corpus_totals

WORDS = 1 << 14
DIMS = 32
#: Places of a random vector that are 1 or -1; the others are 0.
NONZERO = 4
HIDDEN = 32
#: Texts with at least this score count as good.
KEEP_SCORE = 0.3
#: Labelled texts that the network learns from, at most.
TRAINING_ROWS = 20_000
CACHE_WORDS = 300_000
TOKENS = re.compile(r"\w+|[^\w\s]+")


class WordNumbers(dict):
    """Number words and runs of marks by a hash, remembering those seen before."""

    def __missing__(self, word: str) -> int:
        number = zlib.crc32(word.lower().encode()) % WORDS
        if len(self) < CACHE_WORDS:
            self[word] = number
        return number

    def of(self, text: str | None) -> np.ndarray:
        return np.array(list(map(self.__getitem__, TOKENS.findall(text or ""))), np.int64)


#: Kept by each worker between tasks.
NUMBERS = WordNumbers()


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all word numbers, from the neighbours of every word of the corpus."""
    random = np.random.default_rng(0)
    places = np.argsort(random.random((WORDS, DIMS)), axis=1)[:, :NONZERO]
    signs = random.choice([-1.0, 1.0], (WORDS, NONZERO))

    def add(totals: np.ndarray, batch: pd.DataFrame) -> None:
        for text in batch["text"]:
            words = NUMBERS.of(text)
            for word, neighbour in ((words[:-1], words[1:]), (words[1:], words[:-1])):
                np.add.at(totals, (word[:, None] * DIMS + places[neighbour]).ravel(), signs[neighbour].ravel())

    vectors = corpus_totals(docs.select("text"), WORDS * DIMS, add).reshape(WORDS, DIMS)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(vectors: np.ndarray, texts: pd.Series) -> np.ndarray:
    """The mean word vector of each text, and the mean product of neighbouring word vectors.

    A text without words has zeros.
    """
    pooled = np.zeros((len(texts), 2 * DIMS))
    for i, text in enumerate(texts):
        words = NUMBERS.of(text)
        for start in range(0, len(words), WORDS):
            # One word more than is summed, so that no pair is lost between parts.
            part = vectors[words[start : start + WORDS + 1]]
            pooled[i, :DIMS] += part[:WORDS].sum(axis=0)
            pooled[i, DIMS:] += np.einsum("ij,ij->j", part[1:], part[:-1])
        pooled[i] /= max(1, len(words))
    return pooled


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


@dataclass
class Network:
    """Two layers over standardized inputs, with a temperature that makes its scores probabilities."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(inputs: np.ndarray, labels: np.ndarray, epochs: int = 60, batch: int = 128, rate: float = 0.01) -> Network:
    """Learn from four fifths of the rows with Adam, and set the temperature on the others."""
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    held, rows = order[: len(order) // 5], order[len(order) // 5 :]
    mean, scale = inputs[rows].mean(axis=0), inputs[rows].std(axis=0) + 1e-6
    weights = [random.normal(0, DIMS**-0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    network = Network(mean, scale, weights)
    moments, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for part in np.array_split(random.permutation(rows), max(1, len(rows) // batch)):
            x = (inputs[part] - mean) / scale
            hidden = np.tanh(x @ weights[0] + weights[1])
            error = (sigmoid(hidden @ weights[2] + weights[3]) - labels[part]) / len(part)
            back = np.outer(error, weights[2]) * (1 - hidden**2)
            step += 1
            for w, m, s, g in zip(weights, moments, squares, [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                s += 0.001 * (g**2 - s)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits, sign = network.logits(inputs[held]), 2 * labels[held] - 1
        loss = lambda t: np.logaddexp(0, -sign * logits / t).mean()
        network.temperature = float(min(np.geomspace(0.25, 8, 60), key=loss))
    return network


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, never learnt from, on which a model can be judged."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_scorer(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Column:
    """Learn quality from labels (``doc_id``, ``quality`` 0 or 1); a column that scores ``text`` from 0 to 1.

    Word vectors come from all of ``docs``. The network learns from at most
    ``training_rows`` labelled documents, picked by a hash of the id. Without
    any, every text scores 0.5. A null text scores like an empty one.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(training_rows)
    )
    vectors = word_vectors(docs)

    def embed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "pooled": list(pool(vectors, batch["text"]))})

    training = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(embed, "doc_id long, quality int, pooled array<double>")
        .dropDuplicates(["doc_id"])
        .toPandas()
        .sort_values("doc_id")
    )
    network = fit_network(np.stack(training["pooled"]), training["quality"].to_numpy(float)) if len(training) else None

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(network.scores(pool(vectors, texts)) if network else np.full(len(texts), 0.5))

    return score(F.col("text"))
