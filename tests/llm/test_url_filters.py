"""URL rules and language models; all URLs are made up for the tests."""

import math
import random
from collections import Counter

from tagloom.llm import url_filters as U

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def expected(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits, default=(0, None, None))[1:])


def test_rules_equal_brute_force(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.NET/en/1?x=/de/", "http://example.net/de/1", "http://example.net", "http://badexample.com/de/",
            "http://Example.com/de/#/x", "http://example.com/DE/", "https://x.org/fr/", "https://x.org?/fr/", "http://org/fr/a b\nc", "a://b://net/",
            "http://É.net/", "http://x.org/en/" + "y" * 30_000, "http://x.net/", "http://x.net/"]
    got = U.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").selectExpr("*", "1 host", "'x' rule", "2 score")).collect()
    assert len(got) == len(urls)
    for row in got:
        host, path, rule, verdict = expected(urls[row["page_id"]])
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert row["verdict"] == verdict or verdict is None and row["verdict"] in ("allow", "block")


def test_weights_equal_brute_force(spark):
    counts = {"aaaab": (3, 0), "aaaac": (1, 2), "baaab": (0, 0), "zzzzz": (0, 5)}
    got = {r["gram"]: r["weight"] for r in U.gram_weights(spark.createDataFrame([(k, *v) for k, v in counts.items()], "gram string, accepted int, rejected int")).collect()}
    for gram in counts:
        chance = [1 / 256, 1 / 256]
        for n in range(1, 6):
            for k in (0, 1):
                seen, context = Counter(), Counter()
                for g, c in counts.items():
                    seen[g[-n:]] += c[k]
                    context[g[-n:-1]] += c[k]
                chance[k] = (seen[gram[-n:]] + 2 * chance[k]) / (context[gram[-n:-1]] + 2)
        assert math.isclose(got[gram], math.log(chance[0] / chance[1]))


def test_models_judge_what_no_rule_covers(spark):
    draw = random.Random(3)
    word = lambda letters: "".join(draw.choices(letters, k=12))
    good, bad = (lambda: word("abcdef") + ".com/" + word("abcdef")), (lambda: word("uvwxyz") + ".com/" + word("uvwxyz"))
    rows = [(k, "http://" + (f"{good()}", f"{bad()}")[k % 2]) for k in range(400)]
    ruled = [(1000 + k, "http://" + (f"{word('abcdef')}.org/fr/{word('abcdef')}", f"{word('uvwxyz')}.net/{word('uvwxyz')}")[k % 2]) for k in range(400)]
    got = U.judge_urls(spark.createDataFrame(rows + ruled, "page_id int, url string")).where("page_id < 1000").collect()
    assert sum(r["verdict"] == ("allow", "block")[r["page_id"] % 2] for r in got) >= 390


def test_without_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id int, url string")
    assert U.judge_urls(pages.limit(0)).count() == 0
    assert [r["verdict"] for r in U.judge_urls(pages, ()).collect()] == ["allow"]
