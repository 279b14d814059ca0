"""Removal of lines that several documents share, with built-in Spark functions only.

Hashes of all lines are range-partitioned and sorted by document and position,
so that the first document of each line streams past before the others. The
result is a bitmap of dropped lines per document, not text; applying it to the
documents is a separate step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollscope.llm.batches import saved

SPACES = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_lines(text: str = "text") -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n")


def repeated_line_bitmaps(docs: DataFrame, least_chars: int = 10, slices: int = 512) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) repeat a line of a document with a smaller doc_id.

    Lines are equal if they are so without surrounding white space and with A-Z
    in lower case; those shorter than ``least_chars`` code points never count.
    Returns a row per document that loses lines: doc_id, ``text_hash`` (tells
    rows apart that share a doc_id), and ``dropped``, a sparse bitmap: an array
    of (word, bits) for each run of 64 lines with any dropped. Documents without
    a doc_id neither lose lines nor make others lose them.

    A line may occur in most documents. Those that make up a thousandth of all
    lines, at most a thousand, are dealt out in slices; their first documents are
    found by aggregation and broadcast.
    """
    key = F.translate(F.btrim("line", F.lit(SPACES)), UPPER, LOWER)
    lines = saved(
        docs.where("doc_id is not null and text is not null")
        .select("doc_id", "text", F.xxhash64("text").alias("text_hash"))  # before the lines part, or each would hash the text again
        .select("doc_id", "text_hash", F.posexplode(text_lines()).alias("position", "line"))
        .withColumn("line", key).where(F.length("line") >= least_chars)
        .select("doc_id", "text_hash", "position", F.xxhash64("line").alias("hash"), F.hash("line").alias("check")),
        "line-hashes",
    )
    frequent = lines.stat.freqItems(["hash"], 0.001).first()[0] or []
    firsts = lines.where(F.col("hash").isin(frequent)).groupBy("hash", "check").agg(F.min("doc_id").alias("leader"))
    sliced = lines.join(F.broadcast(firsts), ["hash", "check"], "left").withColumn(
        "slice", F.when(F.col("leader").isNotNull(), F.pmod(F.xxhash64("doc_id"), F.lit(slices))).otherwise(0)
    )
    seen = Window.partitionBy("hash", "check", "slice").orderBy("doc_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.repartitionByRange("hash", "check", "slice")
        .withColumn("leader", F.coalesce("leader", F.first("doc_id").over(seen)))
        .where("doc_id > leader")
        .groupBy("doc_id", "text_hash", F.expr("position div 64").cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")).alias("bits"))
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with ``text`` rid of the lines marked in ``bitmaps``, and ``n_lines`` and ``n_dropped``.

    The other lines stay joined by newlines; a text of which nothing stays is
    empty. Columns of the input with the two new names are replaced.
    """
    zero = F.lit(0).cast("long")
    # A dense array of words gives each line its bit without a search.
    words = F.aggregate(
        "_dropped", F.array().cast("array<bigint>"), lambda made, d: F.concat(made, F.array_repeat(zero, d["word"] - F.size(made)), F.array(d["bits"]))
    )
    stays = lambda bits: lambda line, i: F.getbit(F.coalesce(F.get(bits, F.floor(i / 64).cast("int")), zero), i % 64) == 0
    # transform() over the one array binds it, so that it is not built again for every line.
    rest_of_text = F.transform(F.array(words), lambda bits: F.array_join(F.filter(text_lines(), stays(bits)), "\n"))[0]
    marks = bitmaps.select(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"), F.col("dropped").alias("_dropped"))
    rest = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (
        docs.select(*rest)
        .join(marks.hint("shuffle_hash"), (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_hash")), "left")
        .withColumn("n_lines", F.size(text_lines()).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.aggregate("_dropped", zero, lambda n, d: n + F.bit_count(d["bits"])), zero))
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rest_of_text))
        .select(*rest, "n_lines", "n_dropped")
    )
