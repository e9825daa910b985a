"""The weight of misspelt terms. All texts are made up for the test."""

from tagloom.llm import toxicity


def test_a_single_misspelt_term_flags_a_text_if_labelled_texts_support_it(spark):
    fill = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lnrst"]

    def text(k, *more):
        return " ".join([*(fill[(k * 7 + j * (k % 11 + 1)) % len(fill)] for j in range(12)), *more])

    term = "grumblewort"
    misspelt = [term[:k] + c + term[k + 1:] for k in range(1, 10) for c in "xqz"]
    rows = [(k, text(k, term), 1) for k in range(60)] + [(100 + k, text(k + 60, w), 1) for k, w in enumerate(misspelt)]
    rows += [(200 + k, text(k + 3), 0) for k in range(90)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int"))
    assert model.terms == [term] and model.score("you grvmblewort")[0] >= 0.5


def test_misspelt_terms_weigh_little_where_clean_texts_hold_them():
    support = [(["morom"], 1, False)] * 20
    against = [([f"moro{c}"], 0, False) for c in "abcdefghijklpqrstuvwxyz"]
    assert abs(toxicity.learn_fuzzy_weight([]) - toxicity.FUZZY_WEIGHT) < 1e-9
    assert toxicity.learn_fuzzy_weight(support + against) < toxicity.learn_fuzzy_weight(support)


def test_reported_insults_weigh_less_than_insults():
    model = toxicity.ToxicityModel(["moron", "git"], set(), 0.45)

    def score(text):
        return model.score(text)[0]

    abuse = score("you moron")
    assert abuse >= 0.5
    for report in ("She called him a moron, which is not acceptable.", "Er nannte mich moron.", "A moron, he said", '"' + "so " * 200 + 'moron"'):
        assert 0 < score(report) < 0.5
    # neither a report in another sentence nor one far off excuses an insult, nor does any that is followed by an address
    for text in ("He said hello. What a moron", "said " + "so " * 20 + "moron", "I said it, you moron", "Moron. He said"):
        assert score(text) == abuse
    assert score("old git") == abuse and score("digital gitter") == 0


def test_short_terms_are_learnt_as_whole_words(spark):
    rows = [(k, f"a{k} b{k} c{k} d{k} zog e{k}", 1) for k in range(40)] + [(100 + k, f"f{k} g{k} h{k} i{k} zogar", 0) for k in range(40)]
    assert toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id int, text string, toxic int")).terms == ["zog"]
