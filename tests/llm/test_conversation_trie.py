"""Prefix trees against brute force; all turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from tagloom.llm import conversation_trie as T

SCHEMA = "conv_id bigint, turn int, role string, text string, depth string"


def brute_force(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return sorted((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), sum(not children[x] for x in below(node)),
                   sum((len(members[x]) - 1) * len(x[-1][1]) for x in below(node) if x), hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest())
                  for node, m in members.items())


def made_up():
    draw = random.Random(4)
    convs = {c: [(draw.choice(["user", ""]), draw.choice(["", "a", "bcd"])) for _ in range(draw.randint(0, 5))] for c in range(1, 150)}
    convs |= {c: [("user", "a"), ("user", "bcd")] for c in range(500, 620)}
    long_one = [("user", str(k % 7)) for k in range(45)]
    convs |= {700: long_one, 701: long_one, 702: long_one[:20], 703: long_one[:32] + [("user", "x")] * 9, 704: [("user", "y")] * 30, 705: [("user", "y")] * 16}
    return convs


@pytest.mark.parametrize("cells", [1_000_000, 600])
def test_nodes_equal_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(T, "CELLS", cells)
    convs = made_up()
    rows = [(c, k or None, role or None, text or None, "x") for c, turns in convs.items() for k, (role, text) in enumerate(turns)]
    got = T.prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(c,) for c in convs], "conv_id bigint"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(brute_force(convs), key=str)


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert T.prefix_trie(none, none).count() == 0
    root, = T.prefix_trie(none, spark.createDataFrame([(4,), (None,), (4,), (3,)], "conv_id bigint")).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())
