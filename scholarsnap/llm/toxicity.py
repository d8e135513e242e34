"""Toxicity scores of texts from character n-grams.

A linear classifier over hashed n-grams of lower-case characters. An n-gram's
value is the root of its share in the text, so every text has length one. It is
scaled by the n-gram's naive Bayes log-count ratio: how much commoner it is in
toxic examples than in others.

Every n-gram of the examples gets a weight, those of rare insults too; a penalty
on large weights holds back what says little. The examples' n-grams stay with
the tasks, which return sums by slot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrays import text_blocks
from .storage import stored

ORDERS = (3, 4, 5)
SLOT_BITS = 18
SMOOTHING = 1e-3
TOXIC_WEIGHT = 4  # of an example against a clean one, as toxic ones are rare
PENALTY = 1e-4
TASKS = 8  # that hold the examples
TEXTS_AT_ONCE = 64


def gram_slots(points: np.ndarray, n: int) -> np.ndarray:
    """Slot of the n-gram that begins at each character."""
    count = max(0, len(points) - n + 1)
    mixed = np.full(count, n * 0x9E3779B1 & 0xFFFFFFFF, np.uint32)
    for k in range(n):
        mixed = (mixed ^ points[k : k + count]) * np.uint32(0x85EBCA6B)
        mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - SLOT_BITS)


def gram_values(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct slots and their values."""
    for _, _, points, starts in text_blocks(pc.utf8_lower(pc.fill_null(texts, ""))):
        slots = [(n, gram_slots(points, n)) for n in ORDERS]
        for begin, end in zip(starts[:-1], starts[1:]):
            own = np.concatenate([of_n[begin : max(begin, end - n + 1)] for n, of_n in slots])
            distinct, counts = np.unique(own, return_counts=True)
            yield distinct, np.sqrt(counts / max(1, len(own)))


def _gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            texts, labels = batch.slice(first, TEXTS_AT_ONCE).columns
            rows = [(s.astype(np.int32).tobytes(), v.astype(np.float32).tobytes()) for s, v in gram_values(texts)]
            columns = [pa.array([row[i] for row in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pc.greater(labels, 0)], ["slots", "grams", "toxic"])


def _summed(rows: DataFrame, shape: tuple[int, ...], add: Callable[[np.ndarray, np.ndarray, np.ndarray, bool], None]) -> np.ndarray:
    """The sum of what ``add`` adds to an array for each row's slots, values
    and label. The driver gets one array from each of ``TASKS`` tasks at most,
    however many files hold the rows."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for slots, values, toxic in zip(*batch.columns):
                add(total, np.frombuffer(slots.as_buffer(), np.int32), np.frombuffer(values.as_buffer(), np.float32), toxic.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    found = rows.coalesce(TASKS).mapInArrow(sums, "total binary").toArrow()["total"]
    return sum((np.frombuffer(total.as_buffer()).reshape(shape) for total in found), np.zeros(shape))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by slot: log-count ratio times learned weight
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = np.array([self.weights[slots] @ values for slots, values in gram_values(texts)])
        return 1 / (1 + np.exp(-np.clip(logits + self.bias, -50, 50)))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic. Null, empty and very short texts
        have no n-gram and get the score that the bias alone gives."""
        model = self

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.array(model.scores(texts))

        return toxicity(text)


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """A model from ``examples`` (``text``, ``label`` 0 or 1), a bounded
    sample of labelled texts. Without examples of both labels, every text gets
    the share of toxic ones."""
    examples = examples.select(F.coalesce("text", F.lit("")).alias("text"), "label")
    rows = stored(examples.mapInArrow(_gram_rows, "slots binary, grams binary, toxic boolean"), "toxicity-examples")

    def count(total: np.ndarray, slots: np.ndarray, values: np.ndarray, toxic: bool) -> None:
        total[int(toxic), slots] += values
        total[2, slots] += values * values
        total[int(toxic), -1] += 1

    clean, toxic, squares = _summed(rows, (3, (1 << SLOT_BITS) + 1), count)
    n_clean, n_toxic = clean[-1], toxic[-1]
    if not n_clean or not n_toxic:
        share = (n_toxic + 1) / (n_clean + n_toxic + 2)
        return ToxicityModel(np.zeros(1 << SLOT_BITS), float(np.log(share / (1 - share))))
    ratios = np.log((SMOOTHING + toxic[:-1] / n_toxic) / (SMOOTHING + clean[:-1] / n_clean))
    ratios *= 3 / np.sqrt(squares[:-1] @ ratios**2 / (n_clean + n_toxic) + 1e-12)

    def cost(point: np.ndarray) -> tuple[float, np.ndarray]:
        """Penalized logistic loss and its slope."""
        weights, bias = point[:-1] * ratios, point[-1]

        def add(total: np.ndarray, slots: np.ndarray, values: np.ndarray, toxic: bool) -> None:
            logit, weight = weights[slots] @ values + bias, TOXIC_WEIGHT if toxic else 1
            error = weight * (1 / (1 + np.exp(-np.clip(logit, -50, 50))) - toxic)
            total[slots] += error * values
            total[-2:] += error, weight * (np.logaddexp(0, logit) - toxic * logit)

        sums = _summed(rows, (len(point) + 1,), add) / (n_clean + n_toxic)
        slope = np.append(sums[:-2] * ratios + PENALTY * point[:-1], sums[-2])
        return sums[-1] + PENALTY / 2 * (point[:-1] @ point[:-1]), slope

    point = _minimum(cost, np.zeros(len(ratios) + 1))
    return ToxicityModel(point[:-1] * ratios, float(point[-1]))


def _minimum(cost: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray, steps: int = 100) -> np.ndarray:
    """Where a smooth convex function is least, by L-BFGS."""
    value, slope = cost(point)
    past: list[tuple[np.ndarray, np.ndarray]] = []  # last moves and changes of the slope
    for _ in range(steps):
        way, shares = -slope, []
        for move, change in reversed(past):
            shares.append(move @ way / (move @ change))
            way = way - shares[-1] * change
        if past:
            way = way * (past[-1][0] @ past[-1][1] / (past[-1][1] @ past[-1][1]))
        for (move, change), share in zip(past, reversed(shares)):
            way = way + (share - change @ way / (move @ change)) * move
        length = 1.0 if past else 1 / max(1.0, float(np.linalg.norm(slope)))
        found, turned = cost(point + length * way)
        while found > value + 1e-4 * length * (slope @ way) and length > 1e-6:
            length /= 4
            found, turned = cost(point + length * way)
        if found >= value:
            break
        if (turned - slope) @ way > 0:
            past = [*past[-9:], (length * way, turned - slope)]
        gain, point, value, slope = value - found, point + length * way, found, turned
        if gain < 1e-3 * value:
            break
    return point
