"""Documents with much the same word shingles, by a size-aware heavy-light set join.

Two sets with a Jaccard similarity of t or more share at least t times the size of
the larger one. With all shingles in one order, their first common shingles so lie
near the start of both sets (the head). Small sets enumerate the pairs of shingles in
their heads: similar ones have a pair in common. Large sets would enumerate too
many, and meet in the inverted lists of single head shingles instead. The boundary is
the size at which both together cost least, measured on the lists.

Any order gives all links; a rough one by frequency, rare shingles first, keeps
passages that many documents share out of the heads.

A group of near copies shares its lists, and most of its members are linked many
times over. Members first meet in small blocks, which joins most of them. Only those outside a list's
largest chain of links are then compared with all members of the list.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from rollscope.llm.batches import add_columns, saved
from rollscope.llm.grams import WordHashes, hash_filter, is_marked, joined, parts_of, pieces
from rollscope.llm.near_copies import components

WORDS = bytes(0x20 if b in b"\t\n\x0b\x0c\r" else b for b in range(256)).lower()
MOST_COMMON = 1 << 17  # shingles whose frequency decides their place in the order
MOST_ENUMERATED = 64  # the boundary between small and large sets is at most this size
BLOCK = 32  # members of a list that are compared pair by pair at first
TILE = 512  # members of a list that are compared with as many others at once
TILE_SHINGLES = 1 << 19  # shingles that these members have at most, on average
SLICE = 1 << 21  # a task counts the shingles of sets with about this many in all at once
CENTRAL = 4  # members of a long list that are compared with all others in it


def runs(text: bytes, size: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of all runs of ``size`` words in a text; a text of fewer words has one, its whole sequence."""
    words = [hashes.of(part.split()) for part in parts_of(text.translate(WORDS), b" ")]
    words = np.concatenate(words) if words else np.zeros(0, np.uint64)
    if not len(words):
        return words
    last = max(1, len(words) - size + 1)
    found = words[:last]
    for k in range(1, min(size, len(words))):
        found = joined(found, words[k : k + last])
    return found


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles."""
    return np.unique(runs(text or b"", size, hashes))


def common_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Hashes of the most frequent shingles, rarest first, from those that repeat among the texts that a task holds at once."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in pieces(batches):
            # A few shingles that reach from one text into the next do no harm here.
            texts = b" ".join(t for t in batch.column("text").cast(pa.binary()).to_pylist() if t)
            found, counts = np.unique(runs(texts, size, hashes), return_counts=True)
            many = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(found[many].view(np.int64)), pa.array(counts[many])], ["shingle", "n"])

    counts = docs.select("text").mapInArrow(repeats, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toArrow()["shingle"].to_numpy().view(np.uint64)[::-1]


def head_size(n: int, percent: int, common: int = 1) -> int:
    """How many of a set's first shingles hold the first ``common`` that a similar set has too."""
    return n - -(-n * percent // 100) + common


def sure_to_share(n: int) -> int:
    """How many shared shingles are looked for in a set's head: more tell similar sets from those with a passage in common."""
    return 2 + n // 5


def shingle_heads(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, id, n, head): a digest of each row's shingle set, its size, and its first shingles in the common order."""
    common = common_shingles(docs, size)
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def make(column: pa.Array) -> list[pa.Array]:
        known, ranks = shared.value
        hashes, digests, sizes, heads = WordHashes(), [], [], []
        for text in column.cast(pa.binary()).to_pylist():
            found = shingles(text, size, hashes)
            digests.append(xxhash.xxh3_128_digest(found.tobytes()))
            sizes.append(len(found))
            if len(known) and len(found):
                at = np.searchsorted(known, found).clip(max=len(known) - 1)
                rank = np.where(known[at] == found, ranks[at], -1)
                found = found[np.argsort(rank, kind="stable")]
            heads.append(found[: head_size(len(found), percent, sure_to_share(len(found)))].view(np.int64))
        return [pa.array(digests, pa.binary()), pa.array(sizes, pa.int64()), pa.array(heads, pa.list_(pa.int64()))]

    fields = [StructField("id", BinaryType()), StructField("n", LongType()), StructField("head", ArrayType(LongType()))]
    return add_columns(docs.select("doc_id", "text"), "text", fields, make, keep=["doc_id"])


def repeated_shingles(sets: DataFrame) -> DataFrame:
    """(row, key) for each shingle in a set's head that other heads have too; keys of rarer shingles are smaller.

    Shingles are dealt out in slices by hash, each small enough for a task's memory however many there are in all.
    """
    slices = 1 + (sets.agg(F.sum("n")).first()[0] or 0) // SLICE

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = batch.column("row").to_numpy()
            # Within a run of consecutive rows, a shingle's row is kept as a short distance from the first.
            starts = np.union1d(np.flatnonzero(np.diff(rows) != 1) + 1, np.arange(0, len(rows), 1 << 16))
            for start, end in zip(starts, [*starts[1:], len(rows)]):
                heads = batch.column("head").slice(start, end - start)
                keys = heads.flatten().to_numpy()
                owners = np.repeat(np.arange(end - start, dtype=np.uint16), heads.value_lengths().to_numpy())
                place = (keys.view(np.uint64) % np.uint64(slices)).astype(np.int64)
                order = np.argsort(place, kind="stable")
                found, cuts = np.unique(place[order], return_index=True)
                split = lambda values: pa.array([part.tobytes() for part in np.split(values[order], cuts[1:])][: len(found)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.full(len(found), rows[start])), split(owners), split(keys)], ["slice", "first", "owners", "keys"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in zip(*(column.to_pylist() for column in batch.columns)))
        for _, group in groupby(parts, lambda part: part[0]):
            _, firsts, owners, keys = zip(*group)
            rows = np.concatenate([first + np.frombuffer(own, np.uint16).astype(np.int64) for first, own in zip(firsts, owners)])
            keys = np.frombuffer(b"".join(keys), np.int64)
            _, places, counts = np.unique(keys, return_inverse=True, return_counts=True)
            counts = counts[places]
            many = counts > 1
            keys = np.minimum(counts, (1 << 15) - 1) << 48 | keys & ((1 << 48) - 1)
            yield pa.RecordBatch.from_arrays([pa.array(rows[many]), pa.array(keys[many])], ["row", "key"])

    dealt = sets.select("row", "head").mapInArrow(deal, "slice long, first long, owners binary, keys binary")
    return dealt.repartition("slice").sortWithinPartitions("slice").mapInArrow(count, "row long, key long")


def listed(sets: DataFrame, percent: int) -> DataFrame:
    """(key, id, n, count): the sets that share a key with another, where all similar sets do, and how many have it.

    ``sets`` has one row per distinct set, numbered by ``row``.
    """
    repeated = lambda keys: keys.join(keys.groupBy("key").count().where("count > 1"), "key")
    shared = repeated_shingles(sets).groupBy("row").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    # A similar set may be smaller, and then shows fewer of its shingles. All but the last of these can be left out.
    smaller = F.ceil(F.col("n") * percent / 100)
    least = F.floor(smaller / 5) + sure_to_share(0)
    head = F.when(F.col("n") <= MOST_ENUMERATED, F.slice("head", F.lit(1), (F.col("n") - smaller + 2).cast("int")))
    likely = sets.where("n > 1").select("row", "id", "n", head.alias("head")).join(shared, "row").where(F.size("keys") >= least)
    few = saved(likely.select("id", "n", F.slice("keys", F.lit(1), (F.size("keys") - least + 1).cast("int")).alias("keys"), "head"), "likely-sets")
    lists = saved(repeated(few.select(F.explode("keys").alias("key"), "id", "n")), "shingle-lists")

    small = F.col("n") <= MOST_ENUMERATED * 2
    scans = {r["n"]: r["cost"] for r in lists.where(small).groupBy("n").agg(F.sum("count").alias("cost")).collect()}
    sizes = {r["n"]: r["sets"] for r in few.where(small).groupBy("n").agg(F.count("*").alias("sets")).collect()}
    limit = boundary(sizes, scans, percent)

    pairs = F.expr("flatten(transform(sequence(1, size(head) - 1), i -> transform(slice(head, i + 1, size(head)), other -> xxhash64(head[i - 1], other))))")
    subsets = few.where(F.col("n") <= limit).select(F.explode(pairs).alias("key"), "id", "n")
    return saved(lists.where(F.col("n") * 100 >= (limit + 1) * percent).unionByName(repeated(subsets)), "shingle-lists")


def boundary(sizes: dict[int, int], scans: dict[int, int], percent: int) -> int:
    """The largest size of sets that enumerate pairs, so that pairs and scanned list entries are fewest together.

    Sets just below it are scanned too, since they can be similar to larger ones.
    """
    pairs = lambda n: comb(head_size(n, percent, 2), 2)
    cost = lambda limit: sum(c * pairs(n) for n, c in sizes.items() if n <= limit) + sum(c for n, c in scans.items() if n * 100 >= (limit + 1) * percent)
    return min(range(MOST_ENUMERATED + 1), key=cost)


def shingle_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, id, n, body) of all rows, made again from the texts; ``body`` has all shingles of sets in ``ids`` (id), else mostly NULL."""
    marks = docs.sparkSession.sparkContext.broadcast(hash_filter(ids.select(F.xxhash64("id").alias("hash")), "hash"))

    def make(column: pa.Array) -> list[pa.Array]:
        hashes = WordHashes()
        found = [shingles(text, size, hashes) for text in column.cast(pa.binary()).to_pylist()]
        digests = [xxhash.xxh3_128_digest(f.tobytes()) for f in found]
        marked = is_marked(marks.value, np.array([xxhash.xxh64_intdigest(d, 42) for d in digests], np.uint64))  # as F.xxhash64 does
        bodies = [f.view(np.int64) if m else None for f, m in zip(found, marked)]
        return [pa.array(digests, pa.binary()), pa.array(list(map(len, found)), pa.int64()), pa.array(bodies, pa.list_(pa.int64()))]

    fields = [StructField("id", BinaryType()), StructField("n", LongType()), StructField("body", ArrayType(LongType()))]
    return saved(add_columns(docs.select("doc_id", "text"), "text", fields, make, keep=["doc_id"]), "shingle-sets")


def block_links(members: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join similar sets within small blocks of each set's longest list.

    Sets of a block that a chain of links joins already are not compared.
    """

    def similar(a: np.ndarray, b: np.ndarray) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) * 100 < len(b) * percent:
            return False
        both = int((b[np.searchsorted(b, a).clip(max=len(b) - 1)] == a).sum())
        return both * 100 >= (len(a) + len(b) - both) * percent

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "block", "id")), batch.column("body")))
        links = []
        for _, group in groupby(rows, lambda row: row[:2]):
            chains: list[list[tuple[bytes, np.ndarray]]] = []
            for _, _, own, body in group:
                body = body.values.to_numpy().view(np.uint64)
                apart, chain = [], [(own, body)]
                for other in chains:
                    partner = next((i for i, b in other if similar(body, b)), None)
                    if partner is None:
                        apart.append(other)
                    else:
                        links.append((own, partner))
                        chain += other
                chains = [*apart, chain]
            if len(links) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])
                links = []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*links)], ["a", "b"])

    home = F.max(F.struct("count", "key")).alias("home")
    placed = members.groupBy("id").agg(home, F.sum("count").alias("shared")).select("id", "shared", "home.key", F.ceil(F.col("home.count") / BLOCK).alias("blocks"))
    own = placed.select("id", "key", F.pmod(F.xxhash64("key", "id"), "blocks").alias("block"))
    # Every block also gets the members that have most in common with others: the text that a group was copied from is similar to most copies.
    central = placed.where("blocks > 1").groupBy("key", "blocks", F.pmod(F.xxhash64("id"), F.lit(CENTRAL)).alias("_salt")).agg(F.max_by("id", "shared").alias("id"))
    blocks = own.unionByName(central.select("id", "key", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))).distinct()
    return blocks.join(bodies, "id").repartition("key", "block").sortWithinPartitions("key", "block").select("key", "block", "id", "body").mapInArrow(link, "a binary, b binary")


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many elements each set on the left has in common with each on the right."""
    found, places = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    owner = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    many = np.bincount(places) > 1
    places, owner = (np.cumsum(many) - 1)[places[many[places]]], owner[many[places]]
    order = np.argsort(places, kind="stable")
    places, owner = places[order], owner[order]
    both = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, int(many.sum()), 8192):
        a, b = np.searchsorted(places, (start, start + 8192))
        has = np.zeros((len(left) + len(right), 8192), np.float32)
        has[owner[a:b], places[a:b] - start] = 1
        both += (has[: len(left)] @ has[len(left) :].T).astype(np.int64)
    return both


def remaining_links(members: DataFrame, chains: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between chains that no set joins yet, though sets of both are similar; a chain has the ``id`` of its first set.

    Members of lists with the same largest chain are brought together; those outside that
    chain are compared with all of them, in blocks of both.
    """
    placed = saved(members.join(chains.select(F.col("fingerprint").alias("id"), F.col("component.id").alias("chain")), "id", "left").select("key", "id", "n", F.coalesce("chain", "id").alias("chain")), "chained-lists")
    largest = placed.groupBy("key", "chain").count().groupBy("key").agg(F.max_by("chain", F.struct("count", "chain")).alias("near"), F.count("*").alias("chains")).where("chains > 1")
    # Similar sets share many lists. Those with the same largest chain are merged, so that their members meet once.
    around = saved(placed.join(largest, "key").select("near", "id", "n", "chain").distinct(), "lists-by-chain")
    apart = F.col("chain") != F.col("near")
    blocks = lambda some: F.ceil(F.greatest(F.count_if(some) / TILE, F.sum(F.when(some, F.col("n"))) / TILE_SHINGLES))
    counts = around.groupBy("near").agg(blocks(apart).alias("rows"), blocks(F.lit(True)).alias("columns"))
    dealt = around.join(counts, "near").select(F.col("near").alias("key"), "id", "chain", apart.alias("apart"), "rows", "columns", F.xxhash64("id", "near").alias("draw"))
    own = lambda name: F.pmod("draw", name)
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    left = dealt.where("apart").select("key", own("rows").alias("row"), every("columns").alias("column"), F.lit(True).alias("left"), "id", "chain")
    right = dealt.select("key", every("rows").alias("row"), own("columns").alias("column"), F.lit(False).alias("left"), "id", "chain")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "row", "column", "left", "chain")), batch.column("body")))
        for _, group in groupby(rows, lambda row: row[:3]):
            sides: tuple[list, list] = ([], [])
            for *_, is_left, chain, body in group:
                sides[not is_left].append((chain, body.values.to_numpy()))
            if all(sides):
                (chain, sets), (chains, theirs) = (zip(*side) for side in sides)
                both, size = overlaps(sets, theirs), lambda side: np.array(list(map(len, side)))
                linked = both * 100 >= (size(sets)[:, None] + size(theirs) - both) * percent
                a, b = np.nonzero(linked & (np.array(chain, object)[:, None] != np.array(chains, object)))
                yield pa.RecordBatch.from_arrays([pa.array([chain[i] for i in a], pa.binary()), pa.array([chains[i] for i in b], pa.binary())], ["a", "b"])

    tile = ["key", "row", "column"]
    return left.unionByName(right).join(bodies, "id").repartition(*tile).sortWithinPartitions(*tile).select(*tile, "left", "chain", "body").mapInArrow(compare, "a binary, b binary").distinct()


def similar_text_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's doc_id, ``n_shingles`` (distinct shingles of ``size`` words) and ``component_id``.

    Words are parted by ASCII white space, with A-Z in lower case. Two documents are
    linked if the shingles they share are at least ``percent`` percent of those that either
    has. The component is named after the smallest doc_id reachable over links; it is NULL only if no
    document in it has one. Texts without words, NULL ones among them, have no shingles and no links.
    """
    heads = shingle_heads(docs, size, percent)
    label = F.struct(F.min("doc_id").isNull().alias("unnamed"), F.min("doc_id").alias("doc_id"), "id")
    sets = saved(heads.where("n > 0").groupBy("id").agg(label.alias("first"), F.count("*").alias("rows"), F.first("n").alias("n"), F.first("head").alias("head")).withColumn("row", F.monotonically_increasing_id()), "distinct-shingle-sets")
    members = listed(sets, percent)
    rows = shingle_sets(docs, members.select("id").distinct(), size)
    bodies = saved(rows.where("body is not null").select("id", "body").dropDuplicates(["id"]), "distinct-shingle-sets")
    prints = sets.select(F.col("id").alias("fingerprint"), "first")
    links = saved(block_links(members, bodies, percent), "shingle-links")
    chains = components(prints, links)
    joined_chains = components(prints, remaining_links(members, chains, bodies, percent)).select(F.col("fingerprint").alias("_chain"), F.col("component").alias("_whole"))

    own = sets.join(chains.withColumnRenamed("fingerprint", "id"), "id", "left").select("id", "rows", F.coalesce("component", "first").alias("chain"))
    named = own.join(joined_chains, F.col("chain.id") == F.col("_chain"), "left").select("id", "rows", F.coalesce("_whole", "chain")["doc_id"].alias("component_id"))
    # Rows of one set may be many. Sets with a thousandth of all rows, at most a thousand, are broadcast.
    many = F.col("rows") > rows.count() / 1000
    hot = named.where(many).select("id", F.col("component_id").alias("_hot"), F.lit(True).alias("_is_hot"))
    others = named.where(~many).select(F.col("id").alias("_id"), F.col("component_id").alias("_component"))
    spread = F.when(F.col("_is_hot") | (F.col("n") == 0), F.xxhash64("doc_id").cast("string").cast("binary")).otherwise(F.col("id"))
    component = F.when(F.col("n") == 0, F.col("doc_id")).when(F.col("_is_hot"), F.col("_hot")).otherwise(F.col("_component"))
    return (
        rows.select("doc_id", "id", "n").join(F.broadcast(hot), "id", "left").join(others, spread == F.col("_id"), "left")
        .select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    )
