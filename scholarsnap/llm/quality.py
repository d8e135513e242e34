"""Quality scores of texts from random-indexing word vectors.

Every word (and every run of punctuation) has a fixed sparse random index
vector. A word's vector is the sum of the index vectors of its neighbours
over the whole corpus, scaled to length one. A document is the mean of its
words' vectors beside the mean cosine of neighbouring words, which is near one
where words repeat. A two-layer network maps that to a probability; a
temperature fitted on texts that training has not seen calibrates it.

Words share a fixed number of slots, so the vectors take the same space for
any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import run_hashes, text_blocks

SLOT_BITS = 14
DIMENSIONS = 16
NONZERO = 4
BLOCK_CHARS = 1 << 19
SUM_PARTS = 16


def word_slots(points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words, and the first word of each text (with the end of
    the last one). A word is a run of letters and digits or of punctuation."""
    kinds = np.ones(128, np.uint8)
    kinds[:48] = kinds[58:65] = kinds[91:97] = kinds[123:] = 2
    kinds[:33] = 0
    kind = np.where(points < 128, kinds[np.minimum(points, 127)], 1)
    edge = np.concatenate([[True], kind[1:] != kind[:-1], [True]])
    edge[starts] = True
    edges = np.flatnonzero(edge)
    begin, end = edges[:-1], edges[1:]
    wordy = kind[begin] > 0
    begin, end = begin[wordy], end[wordy]
    mixed = run_hashes(points, begin, end)
    return (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.uint16), np.searchsorted(begin, starts)


def index_vectors() -> np.ndarray:
    """Sparse vectors of -1 and 1, the same in every process."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((1 << SLOT_BITS, DIMENSIONS), np.float32)
    places = rng.random(vectors.shape).argsort(axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), places.shape), axis=1)
    return vectors


def neighbour_sums(texts: pa.Array, index: np.ndarray) -> np.ndarray:
    """For each slot, the sum of the index vectors beside its words."""
    total = np.zeros(index.shape, np.float32)
    for _, _, points, starts in text_blocks(texts, BLOCK_CHARS):
        slots, first = word_slots(points, starts)
        inside = np.ones(max(0, len(slots) - 1), bool)
        inside[first[(first > 0) & (first < len(slots))] - 1] = False
        left, right = slots[:-1][inside], slots[1:][inside]
        for word, beside in ((left, right), (right, left)):
            order = np.argsort(word, kind="stable")
            owner = word[order]
            runs = np.flatnonzero(np.diff(owner, prepend=-1) != 0) if len(owner) else []
            if len(runs):
                total[owner[runs]] += np.add.reduceat(index[beside[order]], runs, axis=0)
    return total


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: mean word vector, mean cosine of neighbouring words."""
    out = np.zeros((len(texts), DIMENSIONS + 1), np.float32)
    for lo, hi, points, starts in text_blocks(texts, BLOCK_CHARS):
        slots, first = word_slots(points, starts)
        words = np.diff(first)
        full = np.flatnonzero(words)
        if not len(full):
            continue
        of_words = vectors[slots]
        out[lo + full, :DIMENSIONS] = np.add.reduceat(of_words, first[full], axis=0) / words[full, None]
        alike = np.zeros(len(slots), np.float32)
        np.einsum("ij,ij->i", of_words[1:], of_words[:-1], out=alike[1:])
        alike[first[full]] = 0
        out[lo + full, DIMENSIONS] = np.add.reduceat(alike, first[full]) / np.maximum(words[full] - 1, 1)
    return out


@dataclass
class Network:
    """Two layers over standardised inputs, and a temperature."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.centre) / self.scale @ self.first + self.first_bias)
        return hidden @ self.second + self.second_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -50, 50)))


def fit_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 600) -> Network:
    """Full-batch Adam on four fifths of the rows; the rest sets the
    temperature. Without rows of both labels the score is their share."""
    rng = np.random.default_rng(11)
    share = (y.sum() + 1) / (len(y) + 2)
    scale = x.std(axis=0) + 1e-6 if len(x) else np.ones(x.shape[1])
    centre = x.mean(axis=0) if len(x) else np.zeros(x.shape[1])
    first = rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden))
    net = Network(centre, scale, first, np.zeros(hidden), np.zeros(hidden), float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return net
    held = np.arange(len(y)) % 5 == 4
    z, t = (x[~held] - centre) / scale, y[~held]
    parts = [net.first, net.first_bias, net.second, np.array([net.second_bias])]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    for step in range(1, steps + 1):
        h = np.tanh(z @ parts[0] + parts[1])
        error = (1 / (1 + np.exp(-(h @ parts[2] + parts[3]))) - t) / len(t)
        back = np.outer(error, parts[2]) * (1 - h * h)
        slopes = [z.T @ back + 1e-4 * parts[0], back.sum(axis=0), h.T @ error + 1e-4 * parts[2], np.array([error.sum()])]
        for part, slope, (m, v) in zip(parts, slopes, moments):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            part -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    net.second_bias = float(parts[3][0])
    if held.any():
        logits, t = net.logits(x[held]), y[held]
        options = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(t > 0, -1, 1) * logits / k).mean() for k in options]
        net.temperature = float(options[int(np.argmin(losses))])
    return net


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = index_vectors()
    total = np.zeros_like(index)
    for batch in batches:
        total += neighbour_sums(batch.column(0), index)
    parts = [part.tobytes() for part in np.split(total, SUM_PARTS)]
    yield pa.RecordBatch.from_arrays([pa.array(range(SUM_PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "sums"])


def _total_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, sums in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.frombuffer(sums.as_buffer(), np.float32)
            totals[part] = totals[part] + values if part in totals else values.astype(np.float64)
    sums = [total.tobytes() for total in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(sums, pa.binary())], ["part", "sums"])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of all slots from every text in the first column. Each task
    sends a table of fixed size, and the parts of the tables are summed by
    part, so the driver gets one table for any corpus."""
    schema = "part int, sums binary"
    partial = texts.mapInArrow(_partial_sums, schema).repartition(SUM_PARTS, "part")
    rows = sorted(partial.mapInArrow(_total_sums, schema).collect())
    if not rows:
        return np.zeros((1 << SLOT_BITS, DIMENSIONS), np.float32)
    total = np.concatenate([np.frombuffer(row["sums"]) for row in rows]).reshape(-1, DIMENSIONS)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, text: Column) -> Column:
        """Probability that a text is good. Null and empty texts get the
        score of a text without words."""
        model = self

        @F.arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(model.network.probabilities(pooled(texts, model.vectors)))

        return quality(text)


def fit_quality(corpus: DataFrame, examples: DataFrame) -> QualityModel:
    """A model from the ``text`` of a whole corpus and from ``examples``
    (``text``, ``label`` 0 or 1), a bounded sample of labelled texts."""
    vectors = word_vectors(corpus.select("text"))

    @F.arrow_udf("array<float>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(list(pooled(texts, vectors)), pa.list_(pa.float32()))

    rows = examples.select(features("text").alias("x"), F.col("label").cast("double").alias("y")).toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, DIMENSIONS + 1)
    y = rows["y"].to_numpy()
    order = np.random.default_rng(5).permutation(np.lexsort([*x.T, y]))  # alike whatever order the rows came in
    return QualityModel(vectors, fit_network(x[order], y[order]))
