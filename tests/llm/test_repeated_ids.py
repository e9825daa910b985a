"""Documents that share a doc_id. All texts are made up for the test."""

import corpus_pipeline


def test_other_texts_of_a_repeated_id_stay(spark):
    texts = [" ".join(f"{c}{k}" for k in range(40)) for c in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[2]), (2, texts[0] + " more"), (3, texts[3]), (3, None), (3, ""), (None, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect())
    assert got == sorted([(1, texts[0]), (1, texts[1]), (2, texts[2]), (3, texts[3]), (3, ""), (0, texts[3])])
