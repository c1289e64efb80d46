"""Quality of documents by a generalised additive model with pairwise interactions.

A text is described by a few plain figures: its length, what kinds of characters
it has, and how much it repeats itself.  Every figure is cut into bins, and the
model is one lookup table per figure plus some per pair of figures.  The tables
are learnt by boosting: in turn, each gets the values of a shallow tree fitted
to what all of them still get wrong.  A score is the sum of the bins' values,
sent through the logistic function, so it can be explained figure by figure.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.near_duplicates import distinct_shingles
from cardwatch.llm.tables import written
from cardwatch.llm.words import text_bytes, word_hashes

FIT_ROWS = 100_000
"""Labelled rows that the tables are learnt from; of more, those with the smallest hash of their id count."""
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 60
RATE = 0.2
SMOOTHING = 1.0

FIGURES = [
    "length", "line_length", "word_length", "capitals", "digits", "marks", "symbols", "beyond_ascii",
    "distinct_words", "distinct_runs", "doubled_words",
]
_LOWER, _UPPER, _DIGIT, _MARK, _SYMBOL, _FEED, _WIDE, _REST = range(8)


def _kinds() -> np.ndarray:
    kind = np.full(256, _REST)  # white space, control characters and all but the first byte of a character
    kind[0x21:0x7F] = _SYMBOL
    kind[list(b".,;:!?'\"()-")] = _MARK
    kind[ord("0") : ord("9") + 1] = _DIGIT
    kind[ord("A") : ord("Z") + 1] = _UPPER
    kind[ord("a") : ord("z") + 1] = _LOWER
    kind[0x0A] = _FEED
    kind[0xC0:] = _WIDE
    return kind


_KIND = _kinds()


def figures(texts: pa.Array) -> np.ndarray:
    """One row of ``FIGURES`` per text; all are 0 for null and for a text without words."""
    out = np.zeros((len(texts), len(FIGURES)), np.float32)
    raw, offsets = text_bytes(texts)
    for words in word_hashes(texts):
        n, starts = len(words.starts) - 1, words.starts
        bounds = offsets[words.first : words.first + n + 1]
        owner = np.repeat(np.arange(n) * 8, np.diff(bounds))
        kinds = np.bincount(owner + _KIND[raw[bounds[0] : bounds[-1]]], minlength=8 * n).reshape(n, 8)
        seen = kinds[:, :_REST].sum(axis=1)  # characters other than blanks
        letters = kinds[:, _LOWER] + kinds[:, _UPPER] + kinds[:, _WIDE]
        count = np.diff(starts)
        distinct = {width: np.zeros(n) for width in (1, 3)}
        for width, found in distinct.items():
            for first, text, _ in distinct_shingles(words, width):
                some = np.bincount(text)
                found[first : first + len(some)] = some
        same = np.concatenate([[0, 0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])
        doubled = same[starts[1:]] - same[np.minimum(starts[:-1] + 1, starts[1:])]
        one = np.maximum(count, 1)
        columns = [
            np.log1p(seen), np.log1p(seen / (kinds[:, _FEED] + 1)), seen / one, kinds[:, _UPPER] / np.maximum(letters, 1),
            *(kinds[:, k] / np.maximum(seen, 1) for k in (_DIGIT, _MARK, _SYMBOL, _WIDE)),
            distinct[1] / one, distinct[3] / np.maximum(count - 2, 1), doubled / one,
        ]
        out[words.first : words.first + n] = np.where(count > 0, columns, 0).T
    return out


class Model(NamedTuple):
    """Edges of the bins, a table per figure, and tables for some pairs of figures."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(edges, rows[:, i], side="right") for i, edges in enumerate(self.edges)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1: the values of each row's bins, added up."""
        at = self.bins(rows)
        total = np.full(len(rows), self.start)
        for table, place in zip(self.tables, at):
            total += table[place]
        for (a, b), table in self.pairs.items():
            total += table[_coarse(at[a]), _coarse(at[b])]
        return _logistic(total)


def _coarse(place: np.ndarray) -> np.ndarray:
    return place * PAIR_BINS // BINS


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def shallow_tree(pull: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """Values of a tree over a grid of bins, and how much it mends; each split cuts one axis of the grid in two.

    ``pull`` and ``weight`` are the sums of first and second derivatives of the loss in each bin.
    """
    worth = lambda g, h: g * g / (h + SMOOTHING)
    whole = worth(pull.sum(), weight.sum())
    best = (1e-9, 0, 0)
    for axis in range(pull.ndim if depth else 0):
        other = tuple(i for i in range(pull.ndim) if i != axis)
        g, h = np.cumsum(pull.sum(axis=other)), np.cumsum(weight.sum(axis=other))
        gain = worth(g[:-1], h[:-1]) + worth(g[-1] - g[:-1], h[-1] - h[:-1]) - whole
        if len(gain):
            best = max(best, (float(gain.max()), axis, int(gain.argmax()) + 1))
    gain, axis, at = best
    if not at:
        return np.full(pull.shape, -pull.sum() / (weight.sum() + SMOOTHING)), 0.0
    halves = [shallow_tree(g, h, depth - 1) for g, h in zip(np.split(pull, [at], axis), np.split(weight, [at], axis))]
    return np.concatenate([values for values, _ in halves], axis), gain + sum(more for _, more in halves)


def fit(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Learn the tables; without any row every score is one half."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    steps = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(column, steps)) if len(rows) else np.zeros(0) for column in rows.T]
    model = Model(edges, float(np.log(share / (1 - share))), [np.zeros(BINS) for _ in edges], {})
    if not len(rows):
        return model
    at = model.bins(rows)
    total = np.full(len(rows), model.start)

    def sums(place: np.ndarray, shape: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        p = _logistic(total)
        return tuple(np.bincount(place, v, int(np.prod(shape))).reshape(shape) for v in (p - labels, p * (1 - p)))

    for _ in range(ROUNDS):
        for table, place in zip(model.tables, at):
            values = RATE * shallow_tree(*sums(place, (BINS,)))[0]
            table += values
            total += values[place]
    grid = PAIR_BINS, PAIR_BINS
    cells = {(a, b): _coarse(at[a]) * PAIR_BINS + _coarse(at[b]) for a, b in combinations(range(len(edges)), 2)}
    gains = {pair: shallow_tree(*sums(place, grid))[1] for pair, place in cells.items()}
    model.pairs.update({pair: np.zeros(grid) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]})
    for _ in range(ROUNDS):
        for pair, table in model.pairs.items():
            values = RATE * shallow_tree(*sums(cells[pair], grid))[0]
            table += values
            total += values.ravel()[cells[pair]]
    return model


def _described(text: Column) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        rows = figures(texts)
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(FIGURES)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))

    return F.arrow_udf(run, "array<float>")(text)


def _scored(described: Column, model: Model) -> Column:
    def run(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, len(FIGURES))))

    return F.arrow_udf(run, "double")(described)


def score_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Learn from the labelled rows of ``docs`` that have ``learn``, and score all of them: doc_id, learn, score.

    ``docs`` needs doc_id, text and learn; ``labels`` needs doc_id and quality (0
    or 1; other values and null are left out).  The score is the probability of
    quality 1.  Null and blank texts have a score too, that of a text whose figures
    are all 0.  Each text is read once: only its figures meet the labels, and
    at most ``fit_rows`` of those come to the driver, where the tables are learnt.
    """
    rows = docs.select("doc_id", F.coalesce("learn", F.lit(False)).alias("learn"), _described(F.col("text")).alias("figures"))
    rows = written(rows, "quality")
    known = labels.where("quality in (0, 1)").select("doc_id", "quality").distinct()
    sample = rows.where("learn").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    table = sample.select("figures", F.col("quality").cast("double").alias("quality")).toArrow()
    figures_of = table["figures"].combine_chunks().flatten().to_numpy().reshape(-1, len(FIGURES))
    model = fit(figures_of, table["quality"].to_numpy())
    return rows.select("doc_id", "learn", _scored(F.col("figures"), model).alias("score"))
