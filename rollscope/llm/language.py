"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark counts the n-grams of every labelled text per language; the counts give a
matrix of log probabilities (one column per language) that is broadcast, and
each Arrow batch of texts is scored against it with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from rollscope.llm.batches import add_columns, hashed_ngrams, runs_of_texts

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """``weights[n-gram hash, language]`` are log probabilities; ``priors`` those of the languages."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    size: int
    bits: int


def train_language_model(labelled: DataFrame, size: int = 3, bits: int = 15, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` (text, lang) whose text and lang are not NULL.

    What reaches Spark's driver is one count per language and n-gram hash, at
    most ``2 ** bits`` a language, whatever the number of texts. With no usable
    row the model has no languages and every prediction is ``und``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                own = [texts[i] for i in np.flatnonzero(langs == lang)]
                counts = held.setdefault(lang, np.zeros((1 << bits) + 1, np.int64))
                counts[-1] += len(own)  # the last place counts texts
                for a, b in runs_of_texts(own):
                    counts[:-1] += np.bincount(hashed_ngrams(own[a:b], size, bits)[0], minlength=1 << bits)
        for lang, counts in held.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "gram": seen, "n": counts[seen]})

    rows = (
        labelled.select("text", "lang").where("text is not null and lang is not null")
        .mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros(((1 << bits) + 1, len(languages)))
    counts[rows["gram"], np.searchsorted(languages, rows["lang"])] = rows["n"]
    grams, texts = counts[:-1] + smoothing, counts[-1]
    return LanguageModel(languages, np.log(texts / max(texts.sum(), 1)), np.log(grams / grams.sum(axis=0)), size, bits)


def log_scores(texts: list[str], model: LanguageModel, most_cells: int = 1 << 23) -> np.ndarray:
    """The log probability of each text together with each language, a row for each text.

    At most about ``most_cells`` weights are held at once: short texts are scored in runs that
    fit, and of a longer text each n-gram is counted first.
    """
    most_chars = most_cells // len(model.languages)
    logs = np.empty((len(texts), len(model.languages)))
    for a, b in runs_of_texts(texts, most_chars):
        grams, starts = hashed_ngrams(texts[a:b], model.size, model.bits)
        if len(texts[a]) > most_chars:
            logs[a] = np.bincount(grams, minlength=len(model.weights)) @ model.weights
        else:
            logs[a:b] = np.add.reduceat(model.weights[grams], starts[:-1], axis=0)
    return logs + model.priors


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    The whole text counts. A NULL text, or one without any letter, gets
    ``und`` with score 0. Ties go to the language first in code-point order.
    Columns in ``keep`` (default: all) stay; ``lang_pred`` and ``score`` of the
    input are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> list[pa.Array]:
        m = shared.value
        texts = [t or "" for t in column.to_pylist()]
        best, score = np.zeros(len(texts), int), np.zeros(len(texts))
        if m.languages:
            logs = log_scores(texts, m)
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        known = [bool(m.languages) and any(map(str.isalpha, t)) for t in texts]
        names = [m.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known)]
        return [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return add_columns(docs, "text", fields, predict, keep)
