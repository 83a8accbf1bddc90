"""Grade documents by ordinal regression on hashed words.

The grades are ordered, not separate classes: one set of weights gives every
text a score, and rising thresholds cut the scores into grades (a cumulative
link model).  From it follow the expected grade and the probability of each
grade or better, by which documents can be chosen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.llm.quality_rules import measure_texts
from logweave.llm.wordarrays import LOWER, Words, hash_runs, slices

BITS = 18
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Steps that cut each ratio of a text into features.
_STEPS = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.8, 1.6])


def features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text: its words without outer punctuation, and steps of its ratios."""
    words = Words(texts)
    start, end = words.start.copy(), words.end.copy()
    for _ in range(4):
        end -= ~_PLAIN[words.data[end - 1]] & (end > start + 1)
        start += ~_PLAIN[words.data[start]] & (end > start + 1)
    cells = (hash_runs(LOWER[words.data], start, end) >> np.uint64(64 - BITS)).astype(np.int64)
    n_words, chars, symbols, dup_lines, repeats, lines, capitals = measure_texts(texts)
    marks = np.add.reduceat(np.append(~_PLAIN[words.data] & words.inside, False), words.limits[:-1]) if len(words.data) else n_words * 0
    marks = np.where(np.diff(words.limits) > 0, marks, 0)
    ratios = np.stack([symbols / np.maximum(n_words, 1), dup_lines / np.maximum(lines, 1), repeats / np.maximum(n_words, 1),
                       capitals / np.maximum(chars, 1), marks / np.maximum(n_words, 1), 10 / np.maximum(n_words, 1)], 1)
    steps = np.arange(ratios.shape[1] * len(_STEPS)).reshape(-1, len(_STEPS))
    return [np.concatenate([np.unique(cells[a:b]), (1 << BITS) + steps[row[:, None] > _STEPS]])
            for a, b, row in zip(words.first[:-1], words.first[1:], ratios)]


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one fewer than grades

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        return np.array([self.weights[f].sum() for f in texts])

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or better, 2 or better, ... of each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def fit(texts: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.05, shrink: float = 1e-3) -> GradeModel:
    """Maximum likelihood by adaptive gradient steps over all given texts."""
    size, count = (1 << BITS) + 64, int(grades.max(initial=1)) + 1
    flat, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
    begin = np.cumsum(lengths) - lengths
    weights, first, gaps = np.zeros(size), -1.0, np.zeros(count - 2)
    params = np.concatenate([weights, [first], gaps])  # thresholds: the first, and logarithms of the gaps
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        weights, thresholds = params[:size], np.cumsum([params[size], *np.exp(params[size + 1:])])
        score = np.add.reduceat(np.append(weights[flat], 0.0), begin) * (lengths > 0)
        tail = 1 / (1 + np.exp(np.clip(thresholds - score[:, None], -500, 500)))
        edges = np.concatenate([np.ones((len(score), 1)), tail, np.zeros((len(score), 1))], 1)
        rows = np.arange(len(score))
        upper, lower = edges[rows, grades], edges[rows, grades + 1]
        slope = edges * (1 - edges)
        likely = np.maximum(upper - lower, 1e-12)
        by_edge = np.zeros_like(edges)
        by_edge[rows, grades] = slope[rows, grades] / likely
        by_edge[rows, grades + 1] -= slope[rows, grades + 1] / likely
        by_score, by_threshold = by_edge.sum(axis=1), -by_edge[:, 1:-1].sum(axis=0)
        gradient = np.concatenate([
            np.bincount(flat, np.repeat(by_score, lengths), size) / len(score) - shrink * weights, [by_threshold.sum() / len(score)],
            [by_threshold[i + 1:].sum() * np.exp(params[size + 1 + i]) / len(score) for i in range(count - 2)]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        params += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return GradeModel(params[:size], np.cumsum([params[size], *np.exp(params[size + 1:])]))


def train(docs: DataFrame, ratings: DataFrame, most: int = 10_000) -> GradeModel:
    """Fit on documents with a rating: ``ratings`` has doc_id and grade (0, 1, 2, ...).

    ``most``: ratings to learn from, chosen by a hash of the id; this bounds
    what the driver holds.  Ratings that are null or have no document don't count.
    """
    chosen = (ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id").agg(F.min("grade").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            found = [f.astype(np.int32).tobytes() for f in features(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("grade").cast(pa.int32()), pa.array(found, pa.binary())], ["grade", "features"])

    rows = rated.mapInArrow(describe, "grade int, features binary").toArrow()
    if not rows.num_rows:
        return GradeModel(np.zeros((1 << BITS) + 64), np.array([0.0, 1.0]))
    return fit([np.frombuffer(f, np.int32) for f in rows.column("features").to_pylist()], rows.column("grade").to_numpy())


def grade_documents(docs: DataFrame, model: GradeModel, least: float = 0.5) -> DataFrame:
    """Grade every whole text.

    Returns doc_id, expected_grade, tails (probability of each grade from 1
    on, or better) and kept (probability of the best grade at least
    ``least``), a row for each input row.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            tails = shared.value.tails(shared.value.scores(features(part.column("text"))))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(tails.sum(axis=1)), pa.array(list(tails), pa.list_(pa.float64())), pa.array(tails[:, -1] >= least)],
                ["doc_id", "expected_grade", "tails", "kept"])

    return docs.select("doc_id", "text").mapInArrow(grade, "doc_id long, expected_grade double, tails array<double>, kept boolean")
