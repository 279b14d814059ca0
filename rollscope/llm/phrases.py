"""Phrase collocations from a weighted de Bruijn graph of words.

The graph's edges are the longest grams: each word of a piece of text starts one,
made of that word and up to three after it. Edges that start alike leave the same
node, so a shorter phrase occurs as often as the edges that begin with it together,
those cut short by the end of a piece included.

A word pair or triple that occurs too rarely is in no phrase worth counting, and the
graph is cut there. What lies between two cuts is an unbranched path, kept as one row
with its weight; equal paths are summed before they are unfolded into edges.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.llm.batches import saved
from rollscope.llm.grams import WordHashes, hash_filter, is_marked, joined, parts_of, pieces

BREAK = b"\xff"  # no UTF-8 text holds this byte
PUNCTUATION = b".,;:!?\n\x0b\x0c\r"
CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PUNCTUATION, b"abcdefghijklmnopqrstuvwxyz " + BREAK * len(PUNCTUATION))
LONGEST = 4  # words in a phrase
PATH_WORDS = 60  # longer paths are kept in parts of this many words and the three after them
MOST_HELD = 200_000  # distinct paths that a task sums before it hands them on


def worded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Texts of a language in lists of words with breaks around pieces, and the words' hashes (0 for a break)."""
    hashes = WordHashes(BREAK)
    for batch in pieces(batches):
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            texts[lang].append(text)
        for lang, own in texts.items():
            for part in parts_of((BREAK + BREAK.join(own) + BREAK).translate(CLEAN), BREAK):
                words = (BREAK + part).replace(BREAK, b" " + BREAK + b" ").split()
                yield lang, words, hashes.of(words)


class FrequentGrams:
    """Which word pairs and triples of a text may be frequent, by filters that miss none; with no filter, all may."""

    def __init__(self, lang: str, words: np.ndarray, filters: list[np.ndarray]) -> None:
        seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
        self.hashes = [joined(joined(words[:-1], words[1:]), seed)]
        self.hashes.append(joined(self.hashes[0][:-1], words[2:]))
        pairs = (words[:-1] > 0) & (words[1:] > 0)
        if filters:
            pairs &= is_marked(filters[0], self.hashes[0])
        triples = pairs[:-1] & pairs[1:]
        if len(filters) > 1:
            triples &= is_marked(filters[1], self.hashes[1])
        self.frequent = [pairs, triples]


def frequent_grams(texts: DataFrame, least: int, filters: list[np.ndarray]) -> np.ndarray:
    """A filter for the word pairs that occur at least ``least`` times in a language; given that one, for the triples."""
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(shared.value)
        for lang, _, words in worded(batches):
            grams = FrequentGrams(lang, words, shared.value)
            found, counts = np.unique(grams.hashes[size][grams.frequent[size]], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["gram", "n"])

    counts = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return hash_filter(counts.where(F.col("n") >= least), "gram")


def weighted_paths(texts: DataFrame, filters: list[np.ndarray]) -> DataFrame:
    """Distinct paths of each language with their number of occurrences, ``n``.

    The last ``ahead`` words of a path start no edge: they are the first of the next one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def rows(held: dict[str, Counter]) -> pa.RecordBatch:
        found = [(lang, path, ahead, n) for lang, counts in held.items() for (path, ahead), n in counts.items()]
        langs, paths, ahead, n = zip(*found) if found else ((), (), (), ())
        arrays = [pa.array(langs, pa.string()), pa.array(paths, pa.binary()).cast(pa.string()), pa.array(ahead, pa.int32()), pa.array(n, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "path", "ahead", "n"])

    def parts(words: list[bytes], starts: list[int], ends: list[int], ahead: list[bool]) -> Iterator[tuple[bytes, int]]:
        for start, end, more in zip(starts, ends, ahead):
            while end - start > PATH_WORDS + LONGEST - 1:
                yield b" ".join(words[start : start + PATH_WORDS + LONGEST - 1]), LONGEST - 1
                start += PATH_WORDS
            yield b" ".join(words[start:end]), int(more)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = defaultdict(Counter)
        for lang, words, hashes in worded(batches):
            pairs, triples = FrequentGrams(lang, hashes, shared.value).frequent
            goes_on, comes_on = np.append(pairs, False), np.append(False, pairs)
            # A word between two frequent pairs that make no frequent triple ends one path and starts the next.
            turns = goes_on & comes_on
            turns[1:-1] &= ~triples
            starts = np.flatnonzero((hashes > 0) & ~comes_on | turns)
            ends = (hashes > 0) & ~goes_on | turns
            held[lang].update(parts(words, starts.tolist(), (np.flatnonzero(ends) + 1).tolist(), turns[ends].tolist()))
            if sum(map(len, held.values())) > MOST_HELD:
                yield rows(held)
                held.clear()
        yield rows(held)

    return texts.mapInArrow(follow, "lang string, path string, ahead int, n long").groupBy("lang", "path", "ahead").agg(F.sum("n").alias("n"))


def word_slice(words: Column, start: Column, length: Column) -> Column:
    """``length`` words from the one at ``start`` (counted from 1), joined by spaces."""
    return F.array_join(F.slice(words, start, length), " ")


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """How often phrases of one to four words occur in each language of ``docs`` (text, lang).

    Returns (lang, phrase, words, f) of the phrases that occur at least ``least``
    times, and (lang, n), all word occurrences. Words are what spaces and tabs part,
    with A-Z in lower case; no phrase reaches over punctuation or a line's end. A NULL
    text is empty, a NULL lang is ``und``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    pairs = frequent_grams(texts, least, [])
    paths = weighted_paths(texts, [pairs, frequent_grams(texts, least, [pairs])])
    words = paths.select("lang", "ahead", "n", F.split("path", " ").alias("words"))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("ahead"))
    grams = words.select("lang", "n", F.explode(F.transform(starts, lambda i: word_slice(F.col("words"), i, F.lit(LONGEST)))).alias("gram"))
    edges = saved(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "phrase-edges")
    gram = F.split("gram", " ")
    heads = F.transform(F.sequence(F.lit(1), F.size(gram)), lambda k: F.struct(k.alias("words"), word_slice(gram, F.lit(1), k).alias("phrase")))
    counts = edges.select("lang", "n", F.explode(heads).alias("head")).groupBy("lang", "head.phrase", "head.words").agg(F.sum("n").alias("f"))
    return saved(counts.where(F.col("f") >= least), "phrase-counts"), edges.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of two to four words in each language.

    A phrase that occurs ``a`` times is cut in two after each of its words but the last;
    with ``l`` and ``r`` occurrences of the two parts, the cut scores
    floor(2000000 * a / (l + r)). The lowest-scoring cut counts, the earliest
    if several do. Phrases are left out if at least ``covered`` percent of their
    occurrences lie in one longer phrase. Returns lang, rank, phrase, a, l, r, n (all
    words of the language) and score; ties go to the more frequent phrase, then to the
    first in byte order.
    """
    counts, totals = phrase_counts(docs, least)
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"), F.split("phrase", " ").alias("_w"))
    inner = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(_w, i, k), ' '))))")
    outer = phrases.where("words > 2").select("lang", F.col("a").alias("_outer"), F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("_outer").alias("_outer"))
    wide = lambda name: F.col(name).cast("decimal(20,0)")
    own = phrases.join(outer, ["lang", "phrase"], "left").where(F.col("_outer").isNull() | (wide("_outer") * 100 < wide("a") * covered))

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    cuts = own.select("lang", "phrase", "a", "_w", "words", cut).select(
        "lang", "phrase", "a", "k", word_slice(F.col("_w"), F.lit(1), F.col("k")).alias("_left"), word_slice(F.col("_w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("_right")
    )
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name))
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)")
    scored = (
        cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("_cut"))
        .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
        .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
