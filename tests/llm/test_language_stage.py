"""Which documents the corpus pipeline keeps by language. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_language_stage_keeps_unlabelled_texts_and_drops_unsure_ones(spark):
    draw = random.Random(3)
    words = {"en": ["the", "with", "thing", "which", "through", "they"], "fi": ["kissa", "talo", "suuri", "joki", "pallo", "kuusi"]}
    rows = [(100 * k + j, " ".join(draw.choices(words[c], k=30)), c) for k, c in enumerate(words) for j in range(40)]
    rows += [(1000, " ".join(draw.choices(words["en"], k=30)), None), (1001, "vvv zzz bbb " * 9, None), (1002, "12 34", None), (1003, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} - {1001, 1002, 1003}
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, bare, "").collect()} == {r[0] for r in rows} - {1002, 1003}
