"""Cases that once gave wrong results; all texts are made up for the tests."""

from tokenizers import Tokenizer

import corpus_pipeline
from tagloom.llm import decontamination, packing, pseudonyms, token_files, tokens


def test_a_repeated_opening_is_no_passage(spark):
    words = [f"w{k}" for k in range(50)]
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id int, text string")
    opening = " ".join(words[:10])
    # an item's 50 words with every 12th left out
    rows = [(1, " ".join([opening] * 300)), (2, "x " + " ".join(w for k, w in enumerate(words) if k % 12)), (3, " ".join(words[:24]) + " and more")]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id int, text string"), benchmark).collect()
    assert sorted(r["doc_id"] for r in found) == [2, 3]


def test_ids_equal_the_unchanged_tokenizer():
    texts = ["a<|endoftext|>b <|startoftext|>", "It's A.B. 3.14, (x.) 12; x_y. \u00c9t\u00c9. e\u0301. \u2260. I'M. \u0391\u03a3. \u0130x. \u00bd. x\u00b2, \u07ca\u07c0. \u07ca", " ", None, "y" * 300 + ". Y"]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        path = tokens.tokenizer_path(name)
        plain = Tokenizer.from_file(path)
        want = [[*plain.encode(t or "", add_special_tokens=False).ids, 2] for t in texts]
        assert [ids.tolist() for ids in tokens.WordTokenizer(path).encode(texts, 2)] == want


def test_pseudonym_keys_are_random_unless_set(spark):
    spark.conf.unset(pseudonyms.KEY_SETTING)
    first = pseudonyms.session_key(spark)
    assert first == pseudonyms.session_key(spark) and len(first) == 64
    spark.conf.unset(pseudonyms.KEY_SETTING)
    assert pseudonyms.session_key(spark) != first
    spark.conf.set(pseudonyms.KEY_SETTING, "own")
    assert pseudonyms.session_key(spark) == "own"
    spark.conf.unset(pseudonyms.KEY_SETTING)


def test_columns_with_the_names_of_results(spark):
    docs = spark.createDataFrame([(1, "Mail ann.lee@example.com.", "k", 3, "h"), (2, "Mail ann.lee@example.com.", "k", 3, "h")], "doc_id int, text string, kinds string, n_values int, text_hash string")
    got = pseudonyms.replaced_documents(docs, "k").collect()
    assert [(r["n_values"], r["kinds"], r["text_hash"]) for r in got] == [(1, ["email"], "h")] * 2
    kept, = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert tuple(kept) == (1, "Mail ann.lee@example.com.", "k", 3, "h")
