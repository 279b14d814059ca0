"""How the vocabularies of text sources differ, within each language.

Sources are compared by the smoothed shares of their terms. The terms that stand out
in a source are found through a dominance skyband: a term that is more frequent in
the source, rarer in the language and earlier in byte order than another always ranks
before it, so a term with k such rivals is not among the first k. Each task keeps
the terms with fewer rivals, these skybands are merged, and only their terms are
ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollscope.llm.batches import saved
from rollscope.llm.grams import parts_of, pieces

LETTERS = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
MOST_HELD = 250_000  # rows that a task gathers before it works on them or hands them on
BLOCK = 256  # sources compared with each other at once
SHARE = 1_000_000_000
TERMS_PER_TASK = 20_000


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences and documents of each term, summed by task only.

    A row with a NULL term stands for the group itself, so that groups without terms are known.
    """

    def rows(held: dict[tuple[str, str], tuple[Counter, Counter]]) -> pa.RecordBatch:
        found = [(*group, term, n, docs[term]) for group, (words, docs) in held.items() for term, n in words.items()]
        found += [(*group, None, 0, 0) for group in held]
        langs, sources, terms, n, docs = zip(*found) if found else ((),) * 5
        arrays = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in pieces(batches):
            columns = (batch.column("lang"), batch.column("source"), batch.column("text").cast(pa.binary()))
            for lang, source, text in zip(*(c.to_pylist() for c in columns)):
                words, docs = held[lang, source]
                seen: set[bytes] = set()
                for part in parts_of(text.translate(LETTERS), b" "):
                    terms = part.split()
                    words.update(terms)
                    seen.update(terms)
                docs.update(seen)
            if sum(len(words) for words, _ in held.values()) > MOST_HELD:
                yield rows(held)
                held.clear()
        yield rows(held)

    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def skyband(terms: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows of one group that fewer than ``k`` others dominate in ``n`` (higher), ``lang_n`` (lower) and ``term`` (earlier)."""
    place = pc.rank(pa.array(terms["term"], pa.string())).to_numpy()
    order = np.lexsort((place, terms["lang_n"], -terms["n"]))  # no row is dominated by a later one
    rare, place = terms["lang_n"].to_numpy()[order], place[order]
    kept = np.zeros(0, np.int64)
    for start in range(0, len(order), 512):
        block = np.arange(start, min(start + 512, len(order)))
        rivals = np.concatenate([kept, block])
        beaten = (rivals < block[:, None]) & (rare[rivals] <= rare[block, None]) & (place[rivals] < place[block, None])
        kept = np.concatenate([kept, block[beaten.sum(axis=1) < k]])
    return terms.iloc[order[kept]]


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """The skybands of all groups (lang, source) that a task holds rows of, in the columns of ``terms``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        limit = MOST_HELD
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) > limit:
                held = [merged(held)]
                limit = max(MOST_HELD, 2 * len(held[0]))
        if held:
            yield merged(held)

    def merged(frames: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat([skyband(own, k) for _, own in pd.concat(frames).groupby(["lang", "source"], sort=False)] or frames)

    return terms.mapInPandas(run, terms.schema)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, other, value): the summed difference of term shares of every two sources of a language.

    ``groups`` has the sources of each language with their totals. Sources are dealt out in
    blocks of ``BLOCK``; a task compares two blocks over some of the language's terms.
    """
    numbered = groups.withColumn("block", F.expr(f"(row_number() OVER (PARTITION BY lang ORDER BY source) - 1) div {BLOCK}"))
    numbered = numbered.withColumn("blocks", F.max("block").over(Window.partitionBy("lang")) + 1)
    tiles = F.explode(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least("block", b).alias("low"), F.greatest("block", b).alias("high")))).alias("tile")
    slices = F.ceil(F.greatest(F.col("terms"), F.lit(1)) / TERMS_PER_TASK)
    keys = ["lang", "low", "high", "slice"]
    sides = numbered.select("lang", "source", "block", "total", "terms", tiles, F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice")).select(
        "lang", "tile.low", "tile.high", "slice", "source", "block", "total", "terms"
    )
    placed = terms.join(numbered.select("lang", "source", "block", "blocks", "terms"), ["lang", "source"])
    rows = placed.select("lang", tiles, F.pmod(F.xxhash64("term"), slices).alias("slice"), "term", "source", "n").select("lang", "tile.low", "tile.high", "slice", "term", "source", "n")

    def compare(counts: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("source", ignore_index=True)
        scale = (sources["total"] + 5 * sources["terms"]).clip(lower=1).to_numpy(object)
        share = lambda n, at: (1 + SHARE * (n.astype(object) + 5) // scale[at]).astype(np.int64)  # exact: Python's integers have no limit
        none = share(np.zeros(len(sources), np.int64), np.arange(len(sources)))
        term, names = pd.factorize(counts["term"])
        at = pd.Index(sources["source"]).get_indexer(counts["source"])
        shares = np.tile(none, (len(names), 1))
        shares[term, at] = share(counts["n"].to_numpy(), at)
        sums = np.array([np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(sources))])
        # A term that neither block has differs by the shares of absent terms.
        absent = np.abs(none - none[:, None])
        block = sources["block"].to_numpy()
        low, high = (int(sources[b].iloc[0]) for b in ("low", "high"))
        a, b = np.nonzero((np.minimum.outer(block, block) == low) & (np.maximum.outer(block, block) == high) & ~np.eye(len(block), dtype=bool))
        lang, name = sources["lang"].iloc[0], sources["source"].to_numpy()
        return pd.DataFrame({"lang": lang, "source": name[a], "other": name[b], "value": sums[a, b], "seen": len(names), "absent": absent[a, b], "terms": sources["terms"].iloc[0]})

    parts = rows.groupBy(keys).cogroup(sides.groupBy(keys)).applyInPandas(compare, "lang string, source string, other string, value long, seen long, absent long, terms long")
    return parts.groupBy("lang", "source", "other", "absent", "terms").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen")).select(
        "lang", "source", "other", (F.col("value") + (F.col("terms") - F.col("seen")) * F.col("absent")).alias("value")
    )


def source_divergence(docs: DataFrame, least_docs: int = 30, most: int = 50) -> DataFrame:
    """How far the sources of each language differ, and by which terms, from whole texts of ``docs`` (text, lang, source).

    Terms are runs of letters and non-ASCII characters, with A-Z in lower case; those
    in fewer than ``least_docs`` documents of the language don't count. A term that occurs
    n times in a group of N such occurrences has the share 1 + floor(10^9 * (n + 5) / (N + 5 * V)),
    where V terms count in the language. NULL texts, languages and sources are empty strings.

    Returns (lang, source, part, item, value, rank). In part ``pair`` the items are the other
    sources of the language and the value sums the differences of all terms' shares. In part
    ``term`` they are the ``most`` terms whose share in the source exceeds that in the language
    by most, and the value is that excess. Ties go to the item first in byte order.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    term = Window.partitionBy("lang", "term")
    counts = saved(
        term_counts(texts).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"))
        .where(F.col("term").isNull() | (F.col("lang_docs") >= least_docs)),
        "source-terms",
    )
    terms = counts.where("term is not null").select("lang", "source", "term", "n", "lang_n")
    langs = terms.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    none = F.lit(0).cast("long")
    groups = saved(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("term").alias("own_terms")).join(langs, "lang", "left")
        .select("lang", "source", F.when(F.col("own_terms") > 0, F.col("total")).otherwise(none).alias("total"), F.coalesce("terms", none).alias("terms"), F.coalesce("lang_total", none).alias("lang_total")),
        "source-totals",
    )

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    share = lambda n, total: F.expr(f"(CAST({n} AS DECIMAL(20,0)) + 5) * {SHARE} div ({total} + 5 * terms)")
    best = skybands(skybands(terms, most).repartition("lang", "source"), most).join(groups, ["lang", "source"])
    excess = best.select("lang", "source", F.col("term").alias("item"), (share("n", "total") - share("lang_n", "lang_total")).alias("value"))
    pairs = source_distances(terms, groups.drop("lang_total")).withColumnRenamed("other", "item")
    return ranked(pairs, "pair").unionByName(ranked(excess.where("value > 0"), "term").where(F.col("rank") <= most))
