"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two 64-bit fingerprints that differ in at most t bits, cut into 2t + 1 segments
on a ring, have a segment from which every chain of l segments differs in at
most l * t / (2t + 1) bits. The first two segments of that chain are then equal,
which gives Spark a join key of two segments; longer chains prune the candidates
before the full comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from rollscope.llm.batches import add_columns, saved

MAX_BITS = 2  # crowded buckets are solved through fingerprints one bit away from both sides of a link
WIDTHS = (13, 13, 13, 13, 12)
CROWDED = 64  # buckets with more distinct fingerprints are not compared pair by pair


def simhash(text: str, size: int) -> int:
    """The fingerprint of one text over shingles of ``size`` words, as a signed 64-bit integer; 0 if it has no word."""
    words = text.encode().lower().split()  # on bytes, both mean ASCII only
    if not words:
        return 0
    last = max(1, len(words) - size + 1)
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends])[:last].tolist()
    stops = (ends[min(size, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, stops)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for k in range(0, last, 1 << 16):
        ones += np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, size: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``fingerprint``: the SimHash of the whole text's word shingles (A-Z in lower case, NULL: no words)."""
    make = lambda column: [pa.array([simhash(t or "", size) for t in column.to_pylist()], pa.int64())]
    return add_columns(docs, "text", [StructField("fingerprint", LongType())], make, keep)


def chain_mask(start: int, length: int) -> int:
    """The bits of ``length`` consecutive segments on the ring, as a signed 64-bit integer."""
    offsets = np.cumsum([0, *WIDTHS])
    bits = sum(((1 << WIDTHS[i % 5]) - 1) << int(offsets[i % 5]) for i in range(start, start + length))
    return bits - (1 << 64) if bits >> 63 else bits


def links(prints: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that connect all that differ in at most two bits.

    Pairs in buckets of up to ``CROWDED`` fingerprints are compared directly. In
    larger ones every fingerprint meets those that share a neighbour one bit away:
    at most 65 do, and all of these are linked, so one chain through them is enough.
    """
    rings = F.array(*(F.struct(F.lit(i).alias("ring"), F.col("fingerprint").bitwiseAND(F.lit(chain_mask(i, 2))).alias("key")) for i in range(5)))
    keyed = prints.select("fingerprint", F.explode(rings).alias("_r")).select("fingerprint", "_r.ring", "_r.key")
    # A bucket can hold a large part of all fingerprints: members are dealt to 16 salts.
    salt = F.pmod(F.xxhash64("fingerprint"), F.lit(16)).cast("int")
    crowded = keyed.groupBy("ring", "key").count().where(F.col("count") > CROWDED)
    marked = saved(
        keyed.withColumn("salt", salt).join(
            crowded.select("ring", "key", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"), F.lit(True).alias("crowded")),
            ["ring", "key", "salt"], "left",
        ).select("fingerprint", "ring", "key", F.coalesce("crowded", F.lit(False)).alias("crowded")),
        "segment-keys",
    )

    few = marked.where("not crowded").select("ring", "key", F.col("fingerprint").alias("a"))
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def within(length: int) -> Column:
        masks = F.array(*(F.lit(chain_mask(i, length)) for i in range(5)))
        return F.bit_count(differ.bitwiseAND(F.get(masks, "ring"))) <= length * MAX_BITS // 5

    close = few.join(few.withColumnRenamed("a", "b"), ["ring", "key"]).where(
        (F.col("a") < F.col("b")) & within(3) & within(4) & (F.bit_count(differ) <= MAX_BITS)
    ).select("a", "b")

    flips = F.expr("concat(array(0L), transform(sequence(0, 63), k -> shiftleft(1L, k)))")
    shared = (
        marked.where("crowded").select("fingerprint").distinct()
        .select("fingerprint", F.explode(F.transform(flips, lambda bit: F.col("fingerprint").bitwiseXOR(bit))).alias("between"))
        .groupBy("between").agg(F.sort_array(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    )
    chained = shared.select(F.explode(F.arrays_zip(F.slice("near", F.lit(1), F.size("near") - 1).alias("a"), F.slice("near", F.lit(2), F.size("near") - 1).alias("b"))).alias("_l")).select("_l.a", "_l.b")
    return close.union(chained).distinct()


def components(prints: DataFrame, pairs: DataFrame) -> DataFrame:
    """The smallest ``first`` reachable from each linked fingerprint: (fingerprint, component).

    ``prints`` has one row per fingerprint with a label of its own, ``first``.
    Every round takes the smallest label of the neighbours, then the label of
    that label, so chains halve. Rounds are written to the shared folder.
    """
    both = saved(pairs.union(pairs.select("b", "a")), "fingerprint-links")
    nodes = both.select(F.col("a").alias("fingerprint")).distinct().join(prints.select("fingerprint", "first"), "fingerprint")
    labels = saved(nodes.select("fingerprint", "first", F.col("first").alias("label"), F.lit(True).alias("moved")), "fingerprint-labels")
    while labels.where("moved").limit(1).count():
        around = both.join(labels.select(F.col("fingerprint").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("least"))
        lower = labels.join(around, labels["fingerprint"] == around["a"]).select("fingerprint", "first", F.col("label").alias("old"), F.least("label", "least").alias("label"))
        # Most fingerprints of a large component share a label, so this join is salted.
        jumps = labels.where("label < first").select(F.col("first").alias("label"), F.col("label").alias("next"), F.explode(F.sequence(F.lit(0), F.lit(15))).alias("salt"))
        labels = saved(
            lower.withColumn("salt", F.pmod(F.xxhash64("fingerprint"), F.lit(16)).cast("int")).join(jumps, ["label", "salt"], "left")
            .select("fingerprint", "first", F.coalesce("next", "label").alias("label"), (F.coalesce("next", "label") < F.col("old")).alias("moved")),
            "fingerprint-labels",
        )
    return labels.select("fingerprint", F.col("label").alias("component"))


def near_copy_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """Each row's doc_id, ``fingerprint`` and ``component_id``, the smallest doc_id reachable over links.

    Fingerprints link if they differ in at most two bits; equal ones always do,
    those of empty texts included. Only rows without a doc_id can have a NULL
    component. ``text_hash`` and ``leads`` (the row has its group's smallest doc_id
    and that document's fingerprint) tell apart texts that share a doc_id.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    rows = saved(fingerprints(texts, size, keep=["doc_id", "text_hash"]), "fingerprints")
    # Labels hold the fingerprint too, so that groups whose smallest doc_id is the same stay apart.
    label = F.when(F.min("doc_id").isNotNull(), F.struct(F.min("doc_id").alias("doc_id"), "fingerprint"))
    prints = saved(rows.groupBy("fingerprint").agg(label.alias("first"), F.count("*").alias("rows")), "distinct-fingerprints")
    named = prints.where("first is not null")
    found = prints.join(components(named, links(named)), "fingerprint", "left").select("fingerprint", "rows", F.coalesce("component", "first").alias("component"))
    # Copies of one text share a fingerprint. Those with a thousandth of all rows, at most a thousand, are broadcast.
    many = F.col("rows") > rows.count() / 1000
    hot = found.where(many).select("fingerprint", F.col("component").alias("_hot"), F.lit(True).alias("_is_hot"))
    rest = found.where(~many).select(F.col("fingerprint").alias("_print"), F.col("component").alias("_rest"))
    # Rows of such copies match nothing in the second join; a hash of their doc_id keeps them out of one task.
    spread = F.when(F.col("_is_hot").isNull(), F.col("fingerprint")).otherwise(F.xxhash64("doc_id"))
    group = F.coalesce("_hot", "_rest")
    return (
        rows.join(F.broadcast(hot), "fingerprint", "left")
        .join(rest, (spread == F.col("_print")) & (F.col("fingerprint") == F.col("_print")), "left")
        .select("doc_id", "fingerprint", group["doc_id"].alias("component_id"), "text_hash", F.struct("doc_id", "fingerprint").eqNullSafe(group).alias("leads"))
    )


def drop_near_copies(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: that with the smallest doc_id, once if it repeats.

    Rows without a doc_id stay.
    """
    leaders = near_copy_groups(docs, size).where("leads").groupBy("doc_id", "fingerprint").agg(F.min("text_hash").alias("_hash"))
    kept = docs.withColumn("_hash", F.xxhash64("text")).join(leaders, ["doc_id", "_hash"], "left_semi").dropDuplicates(["doc_id", "_hash"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
