"""Search over embedding vectors: approximate neighbours and exact top scores.

Approximate: random projections of the vectors are ordered along several shifted
Hilbert curves, range-partitioned into windows of neighbouring keys. Each query
is scored against the windows around its own; how many follows from the true
neighbours of some queries.

Exact: document blocks keep the largest and smallest component per dimension,
which bound any query's score. Each query visits the blocks from the highest
bound down and stops when a bound falls below its k-th best score.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.llm.batches import saved

SIDES = "query_id long, vec_id long, score "


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct (vec_id, embedding as doubles) of the rows whose vector is not NULL or empty and has only finite components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where("vec_id is not null and size(embedding) > 0").where(finite).distinct()


def stack(column: pd.Series, width: int) -> np.ndarray:
    """A matrix of the vectors; shorter ones are filled up with zeros."""
    matrix = np.zeros((len(column), width))
    for row, vector in zip(matrix, column):
        row[: len(vector)] = vector
    return matrix


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores of different ids, ties to smaller ids."""
    most = k
    while True:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most]) if len(scores) > most else np.arange(len(scores))
        places = places[np.lexsort((ids[places], -scores[places]))]
        firsts = np.sort(np.unique(ids[places], return_index=True)[1])
        if len(firsts) >= k or len(places) == len(scores):
            return places[firsts[:k]]
        most *= 2  # one id has several of these places


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct partners of each query: query_id, rank from 1, vec_id, score."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of rows of grid coordinates, each below ``2 ** bits``.

    Works from the highest bit down: each level's half-spaces rotate and reflect
    the lower bits, and the Gray code of the half-spaces gives the key's digits.
    """
    x, dims = cells.astype(np.int64).T.copy(), cells.shape[1]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = x[i] >> level & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            keys = keys << 1 | x[i] >> level & 1
    return keys


def cheapest_reach(places: pd.DataFrame, windows: Sequence[int], recall: float, least: int) -> tuple[int, int]:
    """How many curves to search, and how many windows on both sides, so that ``recall`` of known neighbours are found.

    ``places`` has a row for each known pair and a column for each curve with the
    windows between the two; ``windows`` are the curves' lengths. At least ``least``
    windows on both sides are searched. If nothing is cheaper than all windows of
    the first curve, it is those.
    """
    choices = [(windows[0], 1, windows[0])]
    for curves in range(1, len(windows) + 1 if len(places) else 1):
        apart = np.sort(places.iloc[:, :curves].min(axis=1).to_numpy())
        reach = max(least, int(apart[math.ceil(recall * len(apart)) - 1]))
        choices.append((curves * (2 * reach + 1), curves, reach))
    return min(choices, key=lambda c: c[0])[1:]


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, curves: int = 4, window_rows: int = 8192, least_reach: int = 2, sample: int = 200, dims: int = 8, bits: int = 7
) -> DataFrame:
    """Each query's ``k`` nearest other vectors found, by inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding; rows of it for which ``is_query`` holds
    are the queries. Vectors that are NULL, zero or not finite take no part. A
    query is scored in doubles against the windows around its key on up to ``curves``
    curves. How many follows from the true neighbours of ``sample`` queries, of which
    ``recall`` must be found: few where vectors cluster, all where they don't.
    """
    rows = saved(usable(vectors).where(F.exists("embedding", lambda x: x != 0)).withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    peak = F.array_max(F.transform("embedding", F.abs))
    norm = peak * F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + (x / peak) * (x / peak)))  # no square overflows
    count, width, longest = rows.agg(F.count("*"), F.max(F.size("embedding")), F.max(F.least(norm, F.lit(sys.float_info.max)))).first()
    width = width or 1
    random = np.random.default_rng(11)
    turns = [np.linalg.qr(random.standard_normal((max(width + 1, dims), dims)))[0][: width + 1] for _ in range(curves)]
    shifts = random.uniform(-1, 1, (curves, dims))

    def place(batches):
        # One more component makes all vectors equally long, and is 0 for queries: the smallest angle then is the largest inner product.
        for batch in batches:
            matrix = stack(batch["embedding"], width)
            asks = batch["is_query"].to_numpy(bool)
            asked = matrix[asks] / np.abs(matrix[asks]).max(axis=1, keepdims=True)
            asked /= np.linalg.norm(asked, axis=1, keepdims=True)
            matrix /= longest
            rest = np.sqrt(np.maximum(0, 1 - (matrix**2).sum(axis=1)))
            for part, points in ((batch.assign(is_query=False), np.column_stack([matrix, rest])), (batch[asks], np.column_stack([asked, np.zeros(len(asked))]))):
                for curve in range(curves):
                    cells = np.clip((points @ turns[curve] * math.sqrt(width) + shifts[curve] + 5) / 10 * (1 << bits), 0, (1 << bits) - 1)
                    yield part.assign(curve=curve, key=hilbert_keys(cells, bits))

    # Equal keys are ordered by vec_id, so many copies of one vector fill several windows.
    windows = saved(
        rows.mapInPandas(place, "vec_id long, embedding array<double>, is_query boolean, curve int, key long")
        .repartitionByRange(curves * max(1, math.ceil(count / window_rows)), "curve", "key", "vec_id")
        .select("vec_id", "embedding", "is_query", "curve", F.spark_partition_id().alias("window")),
        "curve-windows",
    )

    def score(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        queries = queries[~queries.assign(embedding=queries["embedding"].map(lambda v: np.asarray(v).tobytes())).duplicated(["query_id", "embedding"])]
        ids, matrix, found = others["vec_id"].to_numpy(), stack(others["embedding"], width), []
        for a in range(0, len(queries) if len(ids) else 0, 256):
            part = queries.iloc[a : a + 256]
            for query, scores in zip(part["query_id"], stack(part["embedding"], width) @ matrix.T):
                places = best(np.where(ids == query, -np.inf, scores), ids, k)
                places = places[ids[places] != query]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[places], "score": scores[places]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    ends = {r["curve"]: (r["first"], r["last"]) for r in windows.groupBy("curve").agg(F.min("window").alias("first"), F.max("window").alias("last")).collect()}
    lengths = [last - first + 1 for first, last in (ends.get(c, (0, 0)) for c in range(curves))]
    used, reach = 1, lengths[0]
    if reach > 2 * least_reach + 1:
        tried = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toPandas()
        true = ranked(rows.select("vec_id", "embedding").mapInPandas(lambda batches: (score(tried, batch) for batch in batches), SIDES + "double"), k).toPandas()
        known = rows.sparkSession.createDataFrame([(int(i),) for i in {*true["query_id"], *true["vec_id"]}], "vec_id long")
        at = windows.join(F.broadcast(known), "vec_id").groupBy("is_query", "curve", "vec_id").agg(F.min("window").alias("window")).toPandas()
        at = at.set_index(["is_query", "curve", "vec_id"])["window"]
        between = lambda c: np.abs(at[True, c].reindex(true["query_id"]).to_numpy() - at[False, c].reindex(true["vec_id"]).to_numpy())
        used, reach = cheapest_reach(pd.DataFrame({c: between(c) for c in range(curves if len(true) else 0)}), lengths, recall, least_reach)

    searched = windows.where(F.col("curve") < used)
    end = lambda side: F.element_at(F.array(*(F.lit(ends.get(c, (0, 0))[side]) for c in range(used))), F.col("curve") + 1)
    near = F.explode(F.sequence(F.greatest(F.col("window") - reach, end(0)), F.least(F.col("window") + reach, end(1)))).alias("window")
    asked = searched.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding", "curve", near)
    others = searched.where("not is_query").select("vec_id", "embedding", "curve", "window")
    found = asked.groupBy("curve", "window").cogroup(others.groupBy("curve", "window")).applyInPandas(score, SIDES + "double")
    return ranked(found, k)


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, group_rows: int = 16384, block_rows: int = 128
) -> DataFrame:
    """Each query's ``k`` highest integer scores over all other vectors: query_id, rank, vec_id, score.

    Components become ``floor(scale * x)``; the score is their inner product, ties
    to the smaller vec_id. Queries and vectors are dealt into groups of about
    ``group_rows``, and each task holds one group of either, so memory stays
    bounded at any size. Vectors that are NULL or not finite take no part.
    """
    weights = F.transform("embedding", lambda x: F.floor(x * scale).cast("long"))
    rows = saved(usable(vectors).withColumn("is_query", F.coalesce(is_query, F.lit(False))).withColumn("embedding", weights), "integer-vectors")
    count, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("embedding"))).first()
    groups, parts = max(1, math.ceil(count / group_rows)), max(1, math.ceil((asked or 0) / group_rows))
    width = width or 1
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), "embedding", deal(parts).alias("part"), every(groups).alias("group"))
    others = rows.select("vec_id", "embedding", deal(groups).alias("group"), every(parts).alias("part"))

    def score(queries: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(others):
            asked, weights = stack(queries["embedding"], width), stack(others["embedding"], width)
            if np.abs(asked).max() * np.abs(weights).max() * width >= 2**53:  # doubles would round
                asked, weights = (np.array([[*v, *[0] * (width - len(v))] for v in s["embedding"]], np.int64) for s in (queries, others))
            order = np.argsort(hilbert_keys((weights[:, :8] > 0) if width >= 8 else weights[:, :1] > 0, 1), kind="stable")
            ids, weights = others["vec_id"].to_numpy()[order], weights[order]
            starts = np.arange(0, len(ids), block_rows)
            most, least = np.maximum.reduceat(weights, starts), np.minimum.reduceat(weights, starts)
            bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T
            for query, vector, bound in zip(queries["query_id"], asked, bounds):
                top_ids, top, kth = np.empty(0, np.int64), np.empty(0, weights.dtype), -math.inf
                for b in np.argsort(-bound, kind="stable"):
                    if bound[b] < kth:
                        break
                    block = slice(starts[b], starts[b] + block_rows)
                    scores = weights[block] @ vector
                    fit = (scores >= kth) & (ids[block] != query)
                    if fit.any():
                        top_ids, top = np.concatenate([top_ids, ids[block][fit]]), np.concatenate([top, scores[fit]])
                        places = best(top, top_ids, k)
                        top_ids, top = top_ids[places], top[places]
                        kth = top[-1] if len(top) == k else kth
                found.append(pd.DataFrame({"query_id": query, "vec_id": top_ids, "score": top.astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = queries.groupBy("group", "part").cogroup(others.groupBy("group", "part")).applyInPandas(score, SIDES + "long")
    return ranked(found, k)
