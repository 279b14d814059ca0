"""The pipeline on a small table of documents made up for the test."""

import os
import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from rollscope.llm.batches import saved

WORDS = "river stone window garden paper yellow quiet morning letter bridge".split()


def test_every_stage_takes_effect(spark):
    text = lambda i: "\n".join(" ".join(random.Random(100 * i + k).choices(WORDS, k=9)) for k in range(6))
    texts = {i: text(i) for i in range(30)} | {40: "12 34", 41: None, 50: text(3) + "\nThe line all share", 51: text(4) + "\nThe line all share", 60: text(5)}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="rollscope-test-")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(os.path.join(folder, "documents.parquet"))

    docs, kept = spark.read.parquet(os.path.join(folder, "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == corpus_pipeline.COLUMNS
        assert docs.where(F.col("n_chars") != F.length("text")).count() == 0
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    known, lines, distinct, mix = kept
    assert set(known) == set(texts) - {40, 41}
    assert lines[50] == "The line all share" and lines[51] == "" and lines[60] == "" and lines[3] == texts[3]
    assert {i for i in distinct if i >= 30} == {50, 51}  # the two emptied texts are copies of each other
    assert set(mix) <= set(distinct) and docs.count() > len(mix)

    result = corpus_pipeline.run(spark, folder)
    assert result.count() == docs.count() and result.where("n_tokens = 0").count() == result.where("size(ids) = 0").count()
