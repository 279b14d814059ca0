"""Text quality: naive Bayes log-count ratios as features of a linear support vector machine.

Each text becomes the set of its hashed character n-grams and of its runs of
repeated words. The indicators are scaled by the log ratio of their counts in
the two classes, brought to unit length, and separated by a hinge-loss model
fitted with dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from rollscope.llm.batches import add_columns, hashed_ngrams

REPEATS = 4  # runs of up to so many repeated words are told apart


@dataclass(frozen=True)
class QualityModel:
    """Margin: ``sum(pull[f]) / sqrt(sum(square[f])) + bias`` over a text's features ``f``."""

    pull: np.ndarray
    square: np.ndarray
    bias: float
    slope: float
    offset: float
    size: int
    bits: int


def text_features(texts: list[str], size: int, bits: int):
    """The distinct features of each text, as an array each."""
    slot = np.zeros(1 << bits, np.int64)
    for text in texts:
        grams, _ = hashed_ngrams([text], size, bits)
        order = np.arange(len(grams))
        slot[grams] = order
        words = text.lower().split()
        same = bytes(map(eq, words, words[1:]))
        runs = [(1 << bits) + k for k in range(REPEATS) if b"\1" * (k + 1) in same]
        yield np.concatenate([grams[slot[grams] == order], np.array(runs, np.uint32)]).astype(np.int64)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, most_rows: int = 4000, size: int = 4, bits: int = 16, penalty: float = 1.0
) -> QualityModel:
    """Fit on about ``most_rows`` of the labelled texts, chosen by a hash of doc_id.

    ``labels`` (doc_id, quality 0 or 1) may repeat a document; one with
    conflicting or NULL labels is left out. Only the bounded sample of labels is
    broadcast, and only its features reach Spark's driver. Without texts of
    both classes the model gives every text score 0.5.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("_most")
    ).where("quality = _most").drop("_most")
    share = min(1.0, most_rows / max(known.count(), 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1_000_000)) < int(share * 1_000_000))
    features = StructField("features", ArrayType(IntegerType()))
    rows = (
        add_columns(
            docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "text", [features],
            lambda c: [pa.array([f.astype(np.int32) for f in text_features([t or "" for t in c.to_pylist()], size, bits)], pa.list_(pa.int32()))],
            keep=["doc_id", "quality"],
        ).dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    )
    sets, side = [np.asarray(f) for f in rows["features"]], np.where(rows["quality"] > 0, 1.0, -1.0)
    width = (1 << bits) + REPEATS
    if len(set(side)) < 2:
        return QualityModel(np.zeros(width), np.ones(width), 0.0, 1.0, 0.0, size, bits)
    counts = {s: np.bincount(np.concatenate([f for f, x in zip(sets, side) if x == s]), minlength=width) + 1.0 for s in (1.0, -1.0)}
    ratio = np.log(counts[1.0] / counts[1.0].sum()) - np.log(counts[-1.0] / counts[-1.0].sum())
    scaled = [ratio[f] / max(np.linalg.norm(ratio[f]), 1e-9) for f in sets]
    weights, bias = fit_hinge(sets, scaled, side, width, penalty)
    margins = np.array([weights[f] @ x for f, x in zip(sets, scaled)]) + bias
    slope, offset = fit_sigmoid(margins, side > 0)
    return QualityModel(ratio * weights, ratio**2, bias, slope, offset, size, bits)


def fit_hinge(sets, values, side, width: int, penalty: float, passes: int = 50, tolerance: float = 1e-3):
    """Linear weights and bias of least hinge loss, by dual coordinate descent.

    Classes weigh alike in total. Stops when a pass changes no dual variable by
    more than ``tolerance``, or after ``passes``.
    """
    weights, bias, dual = np.zeros(width), 0.0, np.zeros(len(sets))
    bound = penalty * np.where(side > 0, len(side) / (2 * (side > 0).sum()), len(side) / (2 * (side < 0).sum()))
    random = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in random.permutation(len(sets)):
            slack = side[i] * (weights[sets[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slack / 2, 0.0), bound[i])  # unit-length values and the bias: squared length 2
            if step := new - dual[i]:
                weights[sets[i]] += step * side[i] * values[i]
                bias += step * side[i]
                dual[i], largest = new, max(largest, abs(step))
        if largest < tolerance:
            break
    return weights, bias


def fit_sigmoid(margins: np.ndarray, positive: np.ndarray, passes: int = 100) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with a small ridge."""
    design, beta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(passes):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (p - positive) + 0.1 * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), gradient)
        beta = beta - step
        if np.abs(step).max() < 1e-8:
            break
    return max(beta[0], 1e-3), beta[1]


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, from its whole text (NULL counts as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        sets = text_features([t or "" for t in column.to_pylist()], m.size, m.bits)
        margins = np.array([m.pull[f].sum() / max(np.sqrt(m.square[f].sum()), 1e-9) for f in sets]) + m.bias
        return [pa.array(1 / (1 + np.exp(-np.clip(m.slope * margins + m.offset, -30, 30))))]

    return add_columns(docs, "text", [StructField("score", DoubleType())], score, keep)
