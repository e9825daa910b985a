"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tagloom.llm import decontamination, host_quality, language_id, near_duplicates, packing, pseudonyms, repeated_text, sharding, token_files, toxicity
from tagloom.llm.tokens import WordTokenizer, tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, component_id string, words string, tag int"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghijklmnop", k=RANDOM.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n)) + "."


BASE = [prose(60) for _ in range(12)]
ITEM = prose(30)
TEXTS = [*BASE, BASE[0], BASE[0], BASE[1][:-4] + "zz.", BASE[2] + " " + BASE[3], None, "", " \n ", "one two", "one  two", "ONE two", "é" * 300, "x" * 5000,
         prose(9000), prose(20) + " " + ITEM + " " + prose(20), "Mail ann.lee@example.com or +1 (212) 555-0199, card 4111 1111 1111 1111, version 2.0.1."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "en", f"s{k % 3}", None, k, "c", "w", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id " + prose(40), None, None, None, None, None, None, None), rows[0]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_equal_brute_force(docs, empty):
    seen, want = {}, {}
    for k, text in [(-1, docs.where("doc_id is null").first()["text"]), *enumerate(TEXTS)]:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if seen.setdefault(data[i:i + 100], (k, i)) != (k, i):
                gone[i:i + 100] = b"\1" * 100
        want[k] = bytes(c for c, g in zip(data, gone) if not g)
    got = repeated_text.remove_repeats(docs).collect()
    assert len(got) == len(TEXTS) + 2
    assert all(bytes(r["kept"]) == want[-1 if r["doc_id"] is None else r["doc_id"]] for r in got)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_near_duplicates_equal_brute_force(docs, empty):
    sets = {}
    for k, text in enumerate(TEXTS):
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = near_duplicates.group_near_duplicates(docs).collect()
    assert len(got) == len(TEXTS) + 2
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got if r["doc_id"] is not None} == {k: (len(sets[k]), root[k]) for k in sets}
    assert near_duplicates.group_near_duplicates(empty).count() == 0


def test_shards_hold_equal_counts_without_gaps(docs, empty):
    got = sharding.assign_shards(docs, 4).collect()
    places = Counter((r["shard"], r["slot"]) for r in got)
    sizes = Counter(r["shard"] for r in got)
    assert len(places) == len(got) == len(TEXTS) + 2 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all((s, k) in places for s, n in sizes.items() for k in range(n))
    assert sharding.assign_shards(docs.repartition(7), 4).exceptAll(sharding.assign_shards(docs, 4)).count() == 0
    assert sharding.assign_shards(empty).count() == 0


@pytest.mark.parametrize("rows", [1, 2, 5, 37, 1000])
def test_shuffled_numbers_are_a_permutation(spark, rows):
    got = spark.range(rows).select(sharding.shuffled_number(spark, F.col("id"), rows, 3).alias("p")).collect()
    assert sorted(r["p"] for r in got) == list(range(rows))


def test_packed_pieces_cover_every_document_once(docs, empty):
    words = WordTokenizer(tokenizer_path(packing.TOKENIZER))
    whole = {k: words.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for k, t in enumerate(TEXTS)}
    got = packing.pack_documents(docs.where("doc_id > 0"), tokenizer_path(packing.TOKENIZER)).collect()
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        ids = whole[r["doc_id"]]
        assert r["start"] == ends[r["doc_id"]] and r["doc_tokens"] == len(ids)
        ends[r["doc_id"]] += r["length"]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"]:ends[r["doc_id"]]], "<u4").tobytes())
    assert ends == {k: len(v) for k, v in whole.items() if k}
    filled = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= packing.SEQUENCE
    assert packing.pack_documents(empty, tokenizer_path(packing.TOKENIZER)).count() == 0


def test_cuts_are_the_cheapest():
    at = np.array([30, 45, 70, 90, 128, 140])
    cost = np.array([0, 8, 96, 0, 8, 0])
    best = {0: 0}
    for p, c in zip(at.tolist(), cost.tolist()):
        best[p] = min(best[q] + 64 - (p - q) + c for q in best if p - q <= 64)
    cuts = packing.choose_cuts(at, cost, 64)
    paid = sum(64 - (b - a) + dict(zip(at.tolist(), cost.tolist()))[b] for a, b in zip([0, *cuts], cuts))
    assert cuts[-1] == 140 and paid == best[140]


def test_token_files_give_back_the_ids(spark, docs, empty, tmp_path):
    path = tokenizer_path(token_files.TOKENIZER)
    words = WordTokenizer(path)
    token_files.write_token_files(docs.where("doc_id > 0"), str(tmp_path / "a"), path)
    at = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("doc_id").collect():
        ids = words.tokenizer.encode(TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids + [2]
        assert (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) == (at, ids)
        at += len(ids)
    token_files.write_token_files(empty, str(tmp_path / "b"), path)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_code_is_complete_and_limited():
    counts = np.array([0, *(2**k for k in range(30)), 7])
    lengths = token_files.code_lengths(counts, 12)
    assert lengths[0] == 0 and lengths.max() == 12 and sum(2.0 ** -n for n in lengths[1:].tolist()) == 1


def test_benchmark_passages_with_an_exchanged_word(spark, docs, empty):
    words = ITEM.split()
    words[12] = "other"
    bench = spark.createDataFrame([(1, " ".join(words)), (2, prose(30)), (3, None), (4, "one two"), (5, ITEM.upper())], "item_id int, text string")
    got = decontamination.find_contamination(docs, bench).collect()
    hit = next(k for k, t in enumerate(TEXTS) if t and ITEM in t)
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(hit, 1), (hit, 5)}
    assert decontamination.find_contamination(empty, bench).count() == 0
    assert decontamination.find_contamination(docs, bench.limit(0)).count() == 0


def test_benchmark_passages_with_every_nth_word_exchanged(spark):
    item, short = prose(30), prose(9)

    def exchanged(text, places):
        return " ".join("other" if k in places else w for k, w in enumerate(text.split()))

    texts = [exchanged(item, range(first, 30, n)) for n in range(2, 8) for first in range(n)] + [exchanged(short, {k}) for k in range(9)]
    changed = spark.createDataFrame([(k, f"{prose(20)} {t} {prose(20)}") for k, t in enumerate(texts)], "doc_id int, text string")
    bench = spark.createDataFrame([(1, item), (2, short)], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(changed, bench).collect()}
    assert got == {(k, 1 if k < 27 else 2) for k in range(len(texts))}


def test_pseudonyms_keep_format_and_links(docs, empty):
    own = pseudonyms.Pseudonyms("key")
    text, kinds = own.replace(TEXTS[-1])
    assert kinds == ["email", "phone", "card"] and text.endswith("version 2.0.1.") and "ann.lee" not in text
    card = text.split("card ")[1][:19].replace(" ", "")
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.Pseudonyms("key").replace(TEXTS[-1])[0] == text != pseudonyms.Pseudonyms("other").replace(TEXTS[-1])[0]
    assert own.replace("on 2001-02-29 and 2001-02-28")[0].startswith("on 2001-02-29 and ") and own.replace("4111111111111112")[1] == []
    got = pseudonyms.pseudonymize(docs, "key")
    assert got.schema == docs.schema and got.exceptAll(docs).count() == 1
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


@pytest.mark.parametrize("size", [2, 3, 10, 500])
def test_pseudonyms_are_a_permutation_without_fixed_points(size):
    new = [pseudonyms.Permutation(b"k", size)(v) for v in range(size)]
    assert sorted(new) == list(range(size)) and all(a != b for a, b in enumerate(new))


def test_quality_counts(docs, empty):
    got = {r["doc_id"]: r for r in host_quality.judge_documents(docs).collect()}
    assert got[16]["n_words"] == 0 and got[16]["base_failed"] and not got[16]["kept"] and got[1]["kept"]
    line = "a b c d e f g h i j"
    twice = docs.limit(1).withColumn("text", F.lit(f"{line}\n{line}\n \n$# end"))
    r = host_quality.judge_documents(twice).first()
    assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (22, 25, 2, 1, 20)
    assert host_quality.judge_documents(empty).count() == 0


def test_languages_and_toxicity_of_held_out_documents(spark, sf001, docs, empty):
    found = language_id.identify_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scores = toxicity.score_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert scores.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    model = language_id.fit_languages(docs)
    assert {r["doc_id"] for r in language_id.identify(docs, model).where("lang_pred = 'und'").collect()} == {16, 17, 18}
    assert language_id.identify(docs, language_id.fit_languages(empty)).where("lang_pred = 'und'").count() == len(TEXTS) + 2
    assert toxicity.score_documents(docs, toxicity.fit_toxicity(empty.withColumn("toxic", F.lit(1)))).where("score > 0").count() == 0


def test_misspelt_and_quoted_terms():
    model = toxicity.ToxicityModel(["moron", "scum"], {"oron"}, 0.45)
    assert [model.automaton.match(w) for w in ("moron", "morons", "moran", "mooron", "moon", "mron", "marxn", "scam", "scumbag")] == [0, 0, 1, 1, 1, 1, None, None, 0]
    assert model.score("you moron")[0] >= 0.5 > model.score('they said "you moron" to me')[0] > 0 == model.score("oron")[0]
    assert model.score(None) == model.score("") == (0.0, 0)


def test_pipeline_stages_keep_columns(spark, docs, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, root)
        assert rows.columns == docs.columns
        rows = rows.checkpoint()
    kept = {r["doc_id"] for r in rows.collect()}
    assert {0, 1, 2, None} <= kept and not kept & {12, 13, 16, 17, 18, TEXTS.index(next(t for t in TEXTS if t and ITEM in t))}
    assert corpus_pipeline.run(spark, root).select("doc_id").distinct().count() == len(kept)


def test_pairs_within_groups_equal_all_pairs():
    draw = np.random.default_rng(5)
    rows = {"gram": draw.integers(0, 60, 700), "id": np.arange(700), "n": draw.integers(1, 40, 700), "component": draw.integers(0, 9, 700)}
    rows |= {"at": draw.integers(0, rows["n"] // 4 + 1), "own": rows["id"] % 2, "p": np.where(rows["gram"] % 3, 0, rows["id"] % 2), "q": rows["gram"] % 3 * 0 + 1}
    table = pa.table(rows).sort_by([(c, "ascending") for c in ("gram", "p", "q", "n", "id")])
    got = sorted(tuple(r.values()) for batch in near_duplicates.pairs_within_groups(table) for r in batch.to_pylist())
    all_rows, expected = table.to_pylist(), []
    for k, x in enumerate(all_rows):
        for y in all_rows[k + 1:]:
            together = (x["gram"], x["p"], x["q"]) == (y["gram"], y["p"], y["q"]) and x["component"] != y["component"]
            apart = x["p"] == x["q"] or x["own"] != y["own"]
            rest = min(x["n"] - x["at"], y["n"] - y["at"])
            if together and apart and 4 * min(x["n"], y["n"]) >= 3 * max(x["n"], y["n"]) and 7 * rest >= 3 * (x["n"] + y["n"]):
                expected.append((min(x["id"], y["id"]), max(x["id"], y["id"])))
    assert got == sorted(expected) and got


def test_simple_words_skip_the_steps_before_the_model():
    path = tokenizer_path(token_files.TOKENIZER)
    words, seen = WordTokenizer(path), []
    encode = words._ids
    words._ids = lambda texts: seen.extend(texts) or encode(texts)
    texts = ["Straße, straße. Ωμέγα жизнь!? it's _x_ (a) 12a ŉ'' don't''", "İstanbul\n\nnaïve-- naïve", "", None]
    want = [words.tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [ids.tolist() for ids in words.encode(texts, 2)] == want
    assert not any("naïve" in t or "Straße" in t or "жизнь" in t for t in seen)


def test_encoding_holds_no_object_for_every_word():
    words = WordTokenizer(tokenizer_path(packing.TOKENIZER))
    text = "some words, often repeated. " * 150_000
    words.encode(["warm"], 2)
    tracemalloc.start()
    ids, = words.encode([text], 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(ids) == 6 * 150_000 + 1
    assert peak < 10 * len(text)


def test_white_space_beyond_ascii_next_to_other_white_space():
    texts = ["a \u00a0b", "a\u2003 b", "a  \u3000\n b\u00a0", "\u00a0 ", "it's\u00a0so. (It's)", "1a2,3'4 's '9s"]
    for name in (packing.TOKENIZER, token_files.TOKENIZER):
        words = WordTokenizer(tokenizer_path(name))
        want = [words.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
        assert [ids.tolist() for ids in words.encode(pa.array(["", *texts], pa.large_string())[1:], 2)] == want
