"""One job per corpus operation: ``(spark, folder) -> DataFrame`` over the tables in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollscope.llm.batches import read_table
from rollscope.llm.divergence import source_divergence
from rollscope.llm.language import identify_language, train_language_model
from rollscope.llm.lines import drop_lines, repeated_line_bitmaps
from rollscope.llm.mixing import mix_sources
from rollscope.llm.near_copies import near_copy_groups
from rollscope.llm.pages import extract_main_text
from rollscope.llm.phrases import collocations
from rollscope.llm.quality import score_quality, train_quality_model
from rollscope.llm.secrets import find_secrets, identifier_dictionary
from rollscope.llm.similar_texts import similar_text_groups
from rollscope.llm.tokens import read_vocabulary, round_trip
from rollscope.llm.vectors import nearest_vectors, top_scores


def fold(doc_id: str, folds: int) -> Column:
    """The document's fold: the CRC-32 of its id as text, modulo ``folds`` (a NULL id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model that never saw labels of the held-out fifth."""
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(fold("doc_id", 5) != 0))
    scored = score_quality(docs, model, keep=["doc_id"])
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2))
    found = identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials in every document: counts per pattern and digests of their places."""
    docs = read_table(spark, folder, "documents")
    found = find_secrets(docs, identifier_dictionary(docs), keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(places(known), 256).alias("base_sha256"), places("secrets").alias("spans"),
    )


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and return the token count and digests of both."""
    return round_trip(read_table(spark, folder, "documents"), default_vocabulary(), keep=["doc_id"]).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop every line that a document with a smaller id already has; return counts and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_lines(docs, repeated_line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents by source; return the words taken of each, and the output shards that get it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", F.col("takes.shard").alias("shards"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies after the group's smallest doc_id."""
    groups = near_copy_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def vector_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The exact 10 highest integer scores of every hundredth embedding against all others."""
    return top_scores(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(read_table(spark, folder, "documents"))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of each language's sources differ, and the terms that stand out in each source."""
    return source_divergence(read_table(spark, folder, "documents"))


def document_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 80% of their distinct five-word shingles."""
    return similar_text_groups(read_table(spark, folder, "documents"))
