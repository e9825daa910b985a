"""Repairs against a search over all edits; all turns are made up for the tests, faults included."""

import hashlib
import heapq
import random
import re

from tagloom.llm import conversation_repair as R

SPACE = " \t\n\x0b\x0c\r"


def cheapest_repair(rows):
    """Cost, letters and result of the cheapest edits, by trying them in order of (cost, letters)."""
    seen, faults, initials = set(), [], [r[:1] for r, _ in rows]
    for row in rows:
        said = row[1].strip(SPACE)
        faults.append("blank" if not said else "duplicate" if row in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add(row)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, roles, kept = heapq.heappop(heap)
        state = (i, roles[-1:], len(roles) == 1 and roles == "s")
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
            text = "\n".join(f"{r}:{t}" for r, t in kept)
            return (*[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, audit + "I", i, roles + role[0], (*kept, (role, ""))))
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, roles, kept))
            if faults[i] in ("", "truncated"):
                more = 5 * (faults[i] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, roles + (initials[i] or "-"), (*kept, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, audit + "R", i + 1, roles + role[0], (*kept, (role, rows[i][1]))))


def conversations():
    draw = random.Random(8)
    for conv_id in range(300):
        n = draw.randint(0, 9) if conv_id else 40
        yield conv_id, [(draw.choice(["user", "assistant"] * 4 + ["system", " ", ""]), draw.choice(["Yes.", "No!", "Why?", "and", " \n", "", "x. "]) + draw.choice(["", "", str(k) + "."]))
                        for k in range(n)]


def check(spark):
    want, rows = {}, []
    for conv_id, turns in conversations():
        want[conv_id] = cheapest_repair(turns)
        rows += [(conv_id, 2 * k, role or None, text or None, "x") for k, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, position string").repartition(5)
    got = R.repair_conversations(table, spark.range(-1, 300).withColumnRenamed("id", "conv_id")).collect()
    assert len(got) == 301
    for r in got:
        assert tuple(r)[2:] == want.get(r["conv_id"], (0,) * 5 + ("", hashlib.sha256().hexdigest())), r
    assert {r["gaps"] for r in got if r["conv_id"] == 0} == {39}


def test_repairs_equal_search(spark):
    check(spark)


def test_long_conversations_are_solved_by_blocks(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK", 3)
    check(spark)


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert R.repair_conversations(none, none).count() == 0
    nulls = spark.createDataFrame([(None, 1, "user", "Hi."), (7, None, None, None)], "conv_id bigint, turn int, role string, text string")
    row, = R.repair_conversations(nulls, nulls).collect()
    assert tuple(row)[:8] == (7, 0, 1, 0, 0, 0, 2, "D")
