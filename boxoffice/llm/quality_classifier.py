"""Text quality classifier: a linear support vector machine over naive-Bayes-scaled n-grams.

Features are indicators of n-grams (one to three symbols) over two coded readings of a text:
its characters by class (case, digits, each punctuation mark) and its words by shape (repeats the
word before, upper case, digits, symbols). They describe how a text is written, not in which
language, and their number is fixed. Each indicator is scaled by its log-count ratio between the
classes; the hinge-loss model is fitted by dual coordinate descent, and its margin is turned into
a probability on rows kept out of the fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.pieces import spans

#: At most this many labelled rows are used for the fit, chosen by a hash of their ids.
TRAINING_ROWS = 12_000

SYMBOLS = 32
GRAMS = SYMBOLS**3
FEATURES = 2 * GRAMS

UPPER, LOWER, DIGIT, GAP, LINE = 1, 2, 3, 4, 5
#: Marks with a class of their own; further ones share the last class.
MARKS = ".,;:!?'\"()[]{}<>|#*$%&@=+-"

# Bits of a word's shape.
REPEATS, NO_LOWER, HAS_DIGIT, HAS_MARK, OPENS_LINE = 1, 2, 4, 8, 16


def _char_codes() -> np.ndarray:
    code = np.full(256, LOWER, np.uint8)
    code[:128] = SYMBOLS - 1
    code[ord("a") : ord("z") + 1] = LOWER
    code[ord("A") : ord("Z") + 1] = UPPER
    code[ord("0") : ord("9") + 1] = DIGIT
    code[[9, 11, 12, 13, 32]] = GAP
    code[10] = LINE
    for i, mark in enumerate(MARKS):
        code[ord(mark)] = min(LINE + 1 + i, SYMBOLS - 1)
    return code


CHAR_CODES = _char_codes()
POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15 | 1, np.uint64), dtype=np.uint64)


def word_shapes(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Shape bits of each word of one text."""
    gap = (codes == GAP) | (codes == LINE)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True]))))
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint8)
    inside = np.arange(len(data)) - np.repeat(np.append(0, begin)[: len(begin) + 1], np.diff(np.concatenate(([0], begin, [len(data)]))))
    hashed = np.where(gap, np.uint64(0), (data.astype(np.uint64) + np.uint64(1)) * POWERS[inside & 255])
    identity = np.add.reduceat(hashed, begin)
    bits = np.array([0 if c == UPPER else NO_LOWER if c == LOWER else HAS_DIGIT if c == DIGIT else 0 if c in (GAP, LINE) else HAS_MARK for c in range(SYMBOLS)], np.uint8)
    shape = np.bitwise_or.reduceat(bits[codes], begin) ^ NO_LOWER
    same = np.append(False, (identity[1:] == identity[:-1]) & (np.diff(end - begin) == 0))
    lines = np.cumsum(codes == LINE)[begin]
    return shape | REPEATS * same.astype(np.uint8) | OPENS_LINE * np.append(True, np.diff(lines) > 0).astype(np.uint8)


def _mark_grams(seen: np.ndarray, codes: np.ndarray) -> None:
    # Code 0 stands for "nothing", so shorter n-grams are trigrams that begin with it.
    wide = codes.astype(np.int32)
    seen[wide] = True
    if len(wide) > 1:
        pairs = wide[:-1] * SYMBOLS + wide[1:]
        seen[pairs] = True
        seen[wide[:-2] * SYMBOLS**2 + pairs[1:]] = True


def indicators(texts: pa.Array) -> Iterator[np.ndarray]:
    """The features present in each text (no nulls), in row order."""
    seen, row = np.zeros(FEATURES, bool), 0
    for first, count, offsets, view in spans(texts):
        data = np.frombuffer(view, np.uint8)
        for i in range(count):
            while row < first + i:
                yield np.flatnonzero(seen).astype(np.int32)
                seen[:] = False
                row += 1
            own = data[offsets[i] : offsets[i + 1]]
            codes = CHAR_CODES[own]
            _mark_grams(seen[:GRAMS], codes)
            _mark_grams(seen[GRAMS:], word_shapes(own, codes) % (SYMBOLS - 1) + 1)
    while row < len(texts):
        yield np.flatnonzero(seen).astype(np.int32)
        seen[:] = False
        row += 1


@dataclass(frozen=True)
class Model:
    """Probability of class 1 is the logistic of slope * (weights over present features + bias) + shift."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        margin = self.slope * (float(self.weights[features].sum()) + self.bias) + self.shift
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def log_count_ratios(rows: list[np.ndarray], positive: np.ndarray) -> np.ndarray:
    counts = np.ones((2, FEATURES))
    for features, label in zip(rows, positive, strict=True):
        counts[int(label), features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], positive: np.ndarray, scale: np.ndarray, *, cost: float = 0.003, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights (for plain indicators) and bias of the hinge-loss model, by dual coordinate descent.

    Rows of the rarer class cost more, in proportion.
    """
    sign = np.where(positive, 1.0, -1.0)
    share = max(1, positive.sum()), max(1, (~positive).sum())
    upper = cost * len(rows) / 2 / np.where(positive, *share)
    values = [scale[features] for features in rows]
    length = np.array([np.square(v).sum() + 1 for v in values])
    alpha, weights, bias = np.zeros(len(rows)), np.zeros(FEATURES), 0.0
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            features, value = rows[i], values[i]
            slack = sign[i] * (weights[features] @ value + bias) - 1
            new = min(max(alpha[i] - slack / length[i], 0.0), upper[i])
            if new != alpha[i]:
                move = (new - alpha[i]) * sign[i]
                weights[features] += move * value
                bias += move
                alpha[i] = new
    return weights * scale, bias


def fit(rows: list[np.ndarray], positive: np.ndarray) -> Model:
    """Fit the model on feature lists and labels; a fifth of the rows sets the probabilities."""
    if not len(rows) or positive.all() or not positive.any():
        share = (positive.sum() + 1) / (len(rows) + 2)
        return Model(np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    apart = np.arange(len(rows)) % 5 == 0
    chosen = np.flatnonzero(~apart) if len(set(positive[~apart])) == 2 else np.arange(len(rows))
    own = [rows[i] for i in chosen]
    weights, bias = fit_hinge(own, positive[chosen], log_count_ratios(own, positive[chosen]))
    margins = np.array([weights[rows[i]].sum() + bias for i in np.flatnonzero(apart)])
    target = positive[apart]
    # Smoothed targets keep the slope finite when the classes are separated.
    goal = np.where(target, (target.sum() + 1) / (target.sum() + 2), 1 / ((~target).sum() + 2))
    spread = margins.std() or 1.0
    slope, shift = 1.0, 0.0
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(slope * margins / spread + shift, -500, 500)))
        bend = p * (1 - p) + 1e-9
        x = np.stack([margins / spread, np.ones_like(margins)])
        step = np.linalg.solve((x * bend) @ x.T + 1e-3 * np.eye(2), x @ (goal - p))
        slope, shift = slope + np.clip(step[0], -1, 1), shift + np.clip(step[1], -1, 1)
    return Model(weights, float(bias), float(slope / spread), float(shift))


def train(
    docs: DataFrame, labels: DataFrame, learn_from: Column, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> Model:
    """Fit the model on the labelled documents for which `learn_from` (a condition on `labels`) holds.

    Labels other than 0 and 1 are ignored. Beyond TRAINING_ROWS labels, those with the smallest id hashes are used.
    """
    usable = labels.where(learn_from & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    chosen = usable.orderBy(F.xxhash64("id"), "id", "label").limit(TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("id", "label", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(list(indicators(batch.column(2))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features], ["id", "label", "features"])

    id_type = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(extract, f"id {id_type}, label int, features array<int>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    features = [np.asarray(x.values) for x in found["features"]]
    return fit(features, np.asarray(found["label"]).astype(bool))


def score(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each whole text is of good quality: id, score.

    One row comes out per input row, repeated rows included. A null or empty text has no features
    and gets the score that the bias alone gives. Other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(x) for x in indicators(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float, *, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores at least `threshold`. Scores as in `score`."""
    sent, place = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(place), "")
            yield batch.filter(pa.array([sent.value.score(x) >= threshold for x in indicators(texts)], pa.bool_()))
        # Whole rows take much memory, which the worker would keep for its next task.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, docs.schema)
