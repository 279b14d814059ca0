"""Mixing text sources to target shares of words, with built-in Spark functions only.

Each source is a stream of its documents in random order. They are grouped into
many small runs, which are taken whole, and the stream is cut into blocks of words. A splitting tree divides the blocks that the mix takes from each source
among output shards: at every node one draw from the multivariate hypergeometric
distribution decides how many blocks of each source go left. Shards so get
disjoint runs of random blocks in exact numbers, are brought together by shard,
and shuffled locally. Documents are never cut: a run belongs to the block in which
it starts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.llm.batches import saved

WORD = r"[^\x20\x09-\x0D]+"


def target_words(sizes: Sequence[int], weights: Sequence[float], share: float, most_repeats: int) -> list[float]:
    """Words to take from each source: ``share`` of all words by weight, no source above ``most_repeats`` times its size.

    What a source cannot give is shared among the others by weight, again and again
    until none is above its limit.
    """
    targets, left = [0.0] * len(sizes), share * sum(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        unit = left / sum(weights[i] for i in free)
        full = [i for i in free if unit * weights[i] > most_repeats * sizes[i]]
        for i in full or free:
            targets[i] = float(most_repeats * sizes[i]) if full else unit * weights[i]
            left -= targets[i]
        free = [i for i in free if i not in full] if full else []
    return targets


def split_blocks(quotas: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Divide each source's blocks among ``shards`` of equal size; returns counts by source and shard."""
    if shards == 1:
        return quotas[:, None]
    left = shards // 2
    drawn = random.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.hstack([split_blocks(drawn, left, random), split_blocks(quotas - drawn, shards - left, random)])


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    shards: int = 64,
    blocks_per_shard: int = 64,
    part_words: int = 10_000_000,
    seed: int = 7,
    most_sources: int = 100_000,
) -> DataFrame:
    """``docs`` (doc_id, text, source) with what the mix takes of each document.

    Sources in code-point order, NULL last, get ``weights`` in turn, repeating.
    New columns, which replace those of the same name: ``size`` (words, 0 for a
    NULL text), ``source_size``, ``target`` (of its source), ``taken`` (words
    taken, repeats counted) and ``takes``, an array of (shard, block, part, place) with
    one entry each time the document is taken: where the splitting tree puts it, and its
    place in the local shuffle of that part of the shard. Parts hold about ``part_words``.
    Documents are taken whole, and one run that fits what is left brings the source near its
    target; texts without words are never taken. The same rows give the same mix. Source names and totals go through Spark's driver, so more than
    ``most_sources`` sources are an error.
    """
    spark = docs.sparkSession
    new = ["size", "source_size", "target", "taken", "takes"]
    rest = [c for c in docs.columns if c.lower() not in new]
    sized = (
        docs.select(*rest)
        .withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("_from", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("_bin", F.expr("int(shiftrightunsigned(_draw, 56))"))
        .withColumn("_part", F.expr("int(shiftrightunsigned(_draw, 48) & 255)"))
    )
    # A run is one of 256 parts of one of 256 bins, so that places in a stream are summed without any task seeing a whole source.
    parts = saved(sized.groupBy("_from", "source", "_bin", "_part").agg(F.sum("size").alias("words")), "mix-parts")
    totals = parts.groupBy("_from", "source").agg(F.sum("words").alias("words")).limit(most_sources + 1).collect()
    if len(totals) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in totals]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, most_repeats)
    block = max(1, math.ceil(sum(targets) / (shards * blocks_per_shard)))
    parts_per_shard = max(1, math.ceil(sum(targets) / shards / part_words))
    quotas = np.array([math.ceil(round(t) / block) for t in targets], np.int64)
    ends = np.cumsum(split_blocks(quotas, shards, np.random.default_rng(seed)), axis=1).tolist()
    plan = spark.createDataFrame(
        [(r["_from"], size, target, end) for r, size, target, end in zip(totals, sizes, targets, ends)],
        "_from string, source_size long, target double, _ends array<long>",
    )

    before = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda window: F.coalesce(F.sum("words").over(window), F.lit(0).cast("long"))
    bins = parts.groupBy("_from", "_bin").agg(F.sum("words").alias("words")).select("_from", "_bin", so_far(before("_from", "_bin")).alias("_base"))
    start, end = F.col("_base") + F.col("_offset"), F.col("_start") + F.col("words")
    runs = (
        parts.select("_from", "_bin", "_part", "words", so_far(before("_from", "_bin", "_part")).alias("_offset"))
        .join(bins, ["_from", "_bin"]).join(F.broadcast(plan), "_from")
        .withColumn("_start", start).withColumn("_words", F.round("target").cast("long"))
        .withColumn("_last", F.floor(F.try_divide(F.col("_words"), F.col("source_size"))))  # the turn in which the source reaches its target
        .withColumn("_until", F.col("_words") - F.col("_last") * F.col("source_size"))
    )
    reached = runs.groupBy("_from").agg(F.coalesce(F.max(F.when(end <= F.col("_until"), end)), F.lit(0)).cast("long").alias("_reached"))
    rest_of = F.col("_until") - F.col("_reached")
    misses = F.abs(F.col("words") - rest_of)
    runs = runs.join(F.broadcast(reached), "_from")
    fits = runs.where((end > F.col("_until")) & (misses < rest_of)).groupBy("_from").agg(F.min(F.struct(misses.alias("misses"), "_bin", "_part")).alias("_fit"))
    is_fit = F.coalesce((F.col("_fit._bin") == F.col("_bin")) & (F.col("_fit._part") == F.col("_part")), F.lit(False))

    def take(turn: int) -> Column:
        in_last = F.col("_last") == turn
        taken = (F.col("words") > 0) & ((F.col("_last") > turn) | in_last & ((end <= F.col("_until")) | is_fit))
        block_no = F.floor((turn * F.col("source_size") + F.when(in_last & is_fit, F.col("_reached")).otherwise(F.col("_start"))) / block)
        return F.when(taken, F.struct(F.size(F.filter("_ends", lambda end: end <= block_no)).alias("shard"), block_no.alias("block"), F.lit(turn).alias("turn")))

    turns = F.array_compact(F.array(*map(take, range(most_repeats))))
    runs = runs.join(F.broadcast(fits), "_from", "left").select("_from", "_bin", "_part", "source_size", "target", turns.alias("_turns"))

    def entry(turn: Column) -> Column:
        place = F.xxhash64(turn["turn"], "_draw")
        part = F.pmod(place, F.lit(parts_per_shard)).cast("int")
        return F.struct(turn["shard"].alias("shard"), turn["block"].alias("block"), part.alias("part"), place.alias("place"))

    return (
        sized.join(runs, ["_from", "_bin", "_part"])
        .withColumn("takes", F.when(F.col("size") > 0, F.transform("_turns", entry)).otherwise(F.array()))
        .withColumn("taken", F.size("takes") * F.col("size"))
        .select(*rest, *new)
    )


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself: each document as often as it is taken, with its ``shard``.

    Each part of a shard is brought into one task and is in random order there.
    """
    rest = [c for c in mixed.columns if c not in ("takes", "shard")]
    return (
        mixed.select(*rest, F.explode("takes").alias("_take"))
        .repartition("_take.shard", "_take.part").sortWithinPartitions("_take.shard", "_take.part", "_take.place")
        .select(*rest, F.col("_take.shard").alias("shard"))
    )
