"""Rules on symbols, word length and repeated lines. All texts are made up for the test."""

from tagloom.llm import host_quality


def test_symbols_long_words_and_repeated_lines_fail_a_document_and_its_host(spark):
    words = [f"word{k}" for k in range(40)]
    clean = " ".join(words)
    poor = ["### ".join(words), " ".join(w * 3 for w in words), "\n".join([*words, *["again"] * 60])]
    rows = [(k, t, "poor") for k, t in enumerate(poor * 20)] + [(100 + k, clean, "good") for k in range(60)] + [(200, clean, "poor")]
    got = {r["doc_id"]: r for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert not got[0]["base_failed"] and not got[1]["base_failed"]
    assert not any(got[k]["kept"] for k in range(60)) and all(got[100 + k]["kept"] for k in range(60))
    assert got[200]["host_rate"] > 0.5 and not got[200]["kept"]
