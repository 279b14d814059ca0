"""From raw documents to token ids: the corpus operations run one after the other.

Each stage works on what the stage before it kept, written as Parquet in the
shared folder and read back. All stages but the last return the columns of
``documents`` (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollscope.llm.batches import read_table, saved
from rollscope.llm.jobs import default_vocabulary
from rollscope.llm.language import UNDETERMINED, identify_language, train_language_model
from rollscope.llm.lines import drop_lines, repeated_line_bitmaps
from rollscope.llm.mixing import mix_sources, mixed_texts
from rollscope.llm.near_copies import drop_near_copies
from rollscope.llm.tokens import encode_texts

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def columns(docs: DataFrame) -> DataFrame:
    """The columns of ``documents`` alone, ``n_chars`` counted again; a NULL text counts NULL."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def with_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in an identifiable language, which becomes their ``lang``."""
    found = identify_language(docs.select(*COLUMNS), train_language_model(docs))
    return columns(found.where(F.col("lang_pred") != UNDETERMINED).withColumn("lang", F.col("lang_pred")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id has; documents stay, even if empty."""
    return columns(drop_lines(docs, repeated_line_bitmaps(docs)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return columns(drop_near_copies(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of the sources: a document appears as often as it is taken."""
    return columns(mixed_texts(mix_sources(docs)))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text."""
    return encode_texts(docs, default_vocabulary(), keep=["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", with_known_language),
    ("lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
