"""Faults in conversations, and the cheapest edits that make user and assistant take turns again.

A conversation is in order if its roles are an optional system turn followed by pairs of a user and an assistant turn, or
if it is empty. Edits keep a turn, give it another role, delete it, or insert an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.common import SPACES, written
from tagloom.llm.turns import number_turns, turn_hashes

BLOCK = 4096  # turns of a conversation that are looked at together
CELLS = 200_000  # turns that a task holds in one padded matrix
FAULTS = ("", "truncated", "blank", "duplicate")
TRUNCATED, BLANK = 1, 2

# States: nothing yet, after a system turn, after a user turn, after an assistant turn. NEXT is where an assigned role leads.
NEXT = np.array([2, 2, 3, 2])
ASSIGNED = np.array(["u", "u", "a", "u"])
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])  # by role initial (s, u, a, other) and state
NO_WAY = np.inf
AT_END = np.array([0, NO_WAY, 5, 0])  # a user turn at the end needs an inserted answer
DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5
LETTERS = "DIKR"  # in ascending order, so that the first cheapest letter is the least
INSERTED, NONE = 1, 4


def turn_codes(numbered: DataFrame) -> DataFrame:
    """Each turn's first fault and the initial of its role, as one number: 4 times the place in FAULTS plus that in 'sua'."""
    first = numbered.groupBy("conv_id", *turn_hashes()).agg(F.min("position").alias("position")).select("conv_id", "position", F.lit(True).alias("new"))
    said = F.rtrim("text", F.lit(SPACES))
    fault = F.when(said == "", 2).when(F.col("new").isNull(), 3).when(~F.substring(said, -1, 1).isin(".", "!", "?"), 1).otherwise(0)
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return numbered.join(first, ["conv_id", "position"], "left").select("conv_id", "position", (4 * fault + place).alias("code"), "turn")


def cheapest(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For rows of codes, right-aligned and padded with -1, and what each state costs after them: costs, letters and next nodes.

    All have an entry for each turn and state, (row, turn, state); nodes are numbered 4 * turn + state.
    """
    n, width = codes.shape
    cost, letter, after = np.empty((n, width + 1, 4)), np.full((n, width + 1, 4), NONE), np.empty((n, width + 1, 4), np.int64)
    cost[:, width], after[:, width] = ends, 4 * width + np.arange(4)
    every = np.arange(n)[:, None]
    for i in range(width - 1, -1, -1):
        code, rest = codes[:, i], cost[:, i + 1]
        fault = code[:, None] >> 2
        extra = np.where(fault >= BLANK, NO_WAY, np.where(fault == TRUNCATED, CUT_OFF, 0))
        kept = KEPT[code & 3]
        ways = np.stack([DELETE + rest, np.full((n, 4), NO_WAY), np.where(kept < 0, NO_WAY, rest[every, kept]) + extra, REROLE + rest[:, NEXT] + extra])
        ways[1] = INSERT + ways.min(0)[:, NEXT]
        best = ways.argmin(0)
        targets = np.stack([np.broadcast_to(4 * i + 4 + np.arange(4), (n, 4)), np.broadcast_to(4 * i + NEXT, (n, 4)), 4 * i + 4 + kept,
                            np.broadcast_to(4 * i + 4 + NEXT, (n, 4))])
        padding = code[:, None] < 0
        cost[:, i] = np.where(padding, rest, ways.min(0))
        letter[:, i] = np.where(padding, NONE, best)
        after[:, i] = np.where(padding, 4 * i + 4 + np.arange(4), np.take_along_axis(targets, best[None], 0)[0])
    return cost, letter, after


def least_paths(after: np.ndarray, start: int) -> np.ndarray:
    """The nodes that each row passes from ``start`` on, in order.

    With every round the known part of the path doubles: the pointers that lead 1, 2, 4 ... edits on are applied to all of it.
    """
    n, nodes = after.shape
    path, jump, every = np.full((n, 1), start), after, np.arange(n)[:, None]
    while (path[:, -1] < nodes - 4).any():
        path = np.concatenate([path, jump[every, path]], 1)
        jump = jump[every, jump]
    return path


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of about equal length with their codes as a right-aligned matrix."""
    for batch in batches:
        lists = batch["codes"]
        lengths = lists.value_lengths().to_numpy()
        order = np.argsort(lengths, kind="stable")[::-1]
        while len(order):
            width = lengths[order[0]]
            some, order = np.split(order, [max(1, CELLS // max(1, width))])
            rows = batch.take(pa.array(some))
            codes = np.full((len(some), width), -1)
            codes[np.arange(width) >= width - lengths[some][:, None]] = rows["codes"].flatten().to_numpy()
            yield rows, codes


def _crossing_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What it costs to get through a block from each state to each other."""
    for rows, codes in _matrices(batches):
        ends = np.where(np.eye(4, dtype=bool), 0, NO_WAY)
        found = np.stack([cheapest(codes, np.broadcast_to(e, (len(codes), 4)))[0][:, 0] for e in ends], 2)
        yield pa.RecordBatch.from_arrays([rows["conv_id"], rows["block"], pa.array(list(found.reshape(-1, 16)))], ["conv_id", "block", "costs"])


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """What each state costs after every block of one conversation, from its last block backwards."""
    blocks, ends = blocks.sort_values("block", ascending=False), [AT_END]
    for costs in blocks["costs"][:-1]:
        ends.append((np.reshape(costs, (4, 4)) + ends[-1]).min(1))
    return blocks[["conv_id", "block"]].assign(ends=ends)


def _edits(batches: Iterator[pa.RecordBatch], entries: range) -> Iterator[pa.RecordBatch]:
    """The edits of every block (PLAN), for each state that it may be entered in: letters, assigned roles and turns, and the state at the end."""
    for rows, codes in _matrices(batches):
        ends, width = np.array(rows["ends"].to_pylist(), float), codes.shape[1]
        cost, letter, after = (x.reshape(len(codes), -1) for x in cheapest(codes, ends))
        lengths, is_last = (codes >= 0).sum(1), np.isinf(ends[:, 1])
        for entry in entries:
            path = least_paths(after, entry)
            letters, exits = np.take_along_axis(letter, path, 1), path[:, -1] % 4
            # after the last block, a user turn still gets its answer
            path = np.append(path, np.full((len(path), 1), 4 * width + 2), 1)
            letters = np.append(letters, np.where(is_last & (exits == 2), INSERTED, NONE)[:, None], 1)
            assigned = np.where((letters == INSERTED) | (letters == LETTERS.index("R")), ASSIGNED[path % 4], "-")
            real = letters != NONE
            turns = path // 4 - (width - lengths)[:, None]
            found = [["".join(np.array(list(LETTERS))[x[r]]) for x, r in zip(letters, real)], ["".join(x[r]) for x, r in zip(assigned, real)],
                     [x[r] for x, r in zip(turns, real)]]
            yield pa.RecordBatch.from_arrays(
                [rows["conv_id"], rows["block"], pa.array(np.full(len(codes), entry)), pa.array(exits), pa.array(cost[:, entry]), *map(pa.array, found)],
                ["conv_id", "block", "entry", "exit", "cost", "letters", "roles", "turns"])


PLAN = "conv_id bigint, block bigint, entry bigint, exit bigint, cost double, letters string, roles string, turns array<bigint>"


def _entered(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of one conversation is entered, from its first block on."""
    leads, state, found = {(b, e): x for b, e, x in zip(blocks["block"], blocks["entry"], blocks["exit"])}, 0, []
    for block in sorted(set(blocks["block"])):
        found.append((blocks["conv_id"].iat[0], block, state))
        state = leads[block, state]
    return pd.DataFrame(found, columns=["conv_id", "block", "entry"])


def plan_edits(codes: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation by blocks (PLAN), of equally cheap ones those whose letters come first.

    A conversation longer than a block is solved by blocks at once: from what each block costs between any two states
    follows what each state costs after it, and from where each block leads, the state in which the next one is entered.
    """
    slot = F.struct("position", "code")
    blocks = codes.groupBy("conv_id", F.call_function("div", "position", F.lit(BLOCK)).alias("block")).agg(F.array_sort(F.collect_list(slot)).alias("codes"))
    blocks = written(blocks.select("conv_id", "block", F.col("codes.code").alias("codes")), "conversation-blocks")
    long_ones = blocks.where("block > 0").select("conv_id").distinct()
    short = blocks.join(long_ones, "conv_id", "left_anti").withColumn("ends", F.lit([float(x) for x in AT_END]))
    edits = short.mapInArrow(partial(_edits, entries=range(1)), PLAN)
    if long_ones.isEmpty():
        return edits
    parts = blocks.join(long_ones, "conv_id", "left_semi")
    ends = parts.mapInArrow(_crossing_costs, "conv_id bigint, block bigint, costs array<double>") \
        .groupBy("conv_id").applyInPandas(_costs_after, "conv_id bigint, block bigint, ends array<double>")
    walked = written(parts.join(ends, ["conv_id", "block"]).mapInArrow(partial(_edits, entries=range(4)), PLAN), "block-edits")
    entered = walked.select("conv_id", "block", "entry", "exit").groupBy("conv_id").applyInPandas(_entered, "conv_id bigint, block bigint, entry bigint")
    return edits.unionByName(walked.join(entered, ["conv_id", "block", "entry"]).select(*edits.columns))


def edit_turns(numbered: DataFrame, plan: DataFrame) -> DataFrame:
    """Every edit with its turn: (conv_id, position, kept_place, edit, role, text), role and text as they are after the edit.

    An inserted turn is empty and has the position of the turn that it precedes; ``kept_place`` is 0 for it and 1 for the others.
    """
    steps = F.explode(F.arrays_zip(F.split("letters", "").alias("edit"), F.split("roles", "").alias("to"), F.col("turns").alias("turn")))
    steps = plan.where("letters <> ''").select("conv_id", "block", steps.alias("e")).select(
        "conv_id", (F.col("block") * BLOCK + F.col("e.turn")).alias("position"), (F.col("e.edit") != "I").cast("int").alias("kept_place"),
        F.col("e.edit").alias("edit"), F.when(F.col("e.to") == "u", "user").when(F.col("e.to") == "a", "assistant").alias("to"))
    turns = numbered.select("conv_id", "position", F.lit(1).alias("kept_place"), "role", "text")
    return steps.join(turns, ["conv_id", "position", "kept_place"], "left").select(
        "conv_id", "position", "kept_place", "edit", F.coalesce("to", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation its edits' letters and the SHA-256 of what is left of it, read turn by turn."""
    current, letters, digest, lines = None, [], hashlib.sha256(), 0

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]))

    for batch in batches:
        done = []
        for conv_id, edit, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edit", "role", "text"))):
            if conv_id != current:
                if letters:
                    done.append({"conv_id": current, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()})
                current, letters, digest, lines = conv_id, [], hashlib.sha256(), 0
            letters.append(edit)
            if edit != "D":
                digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode())
                lines += 1
        yield rows(done)
    if letters:
        yield rows([{"conv_id": current, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}])


def count_faults(codes: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers (gaps), turns by first fault, and neighbours whose roles don't follow each other (illegal)."""
    fault, initial = F.shiftright("code", 2), F.col("code") % 4
    counts = codes.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(fault == k).alias(FAULTS[k]) for k in (2, 3, 1)])
    pairs = codes.select("conv_id", "position", initial.alias("role")).join(
        codes.select("conv_id", (F.col("position") + 1).alias("position"), initial.alias("before")), ["conv_id", "position"])
    legal = F.concat("before", "role").isin("01", "12", "21")
    return counts.join(pairs.groupBy("conv_id").agg(F.count_if(~legal).alias("illegal")), "conv_id", "left")


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conv_id in ``conversations``: its faults, what the cheapest repair costs, its edits and what it leaves.

    ``turns`` has conv_id, turn, role and text. A blank turn has nothing but white space, a duplicate repeats role and text of an earlier one, a
    truncated one doesn't end in '.', '!' or '?'; a turn counts for the first of these only. Keeping a turn is free, another
    role costs 1, deleting 2, inserting 5; blank and duplicate turns must go, and a truncated turn that stays costs 5 more.
    ``audit`` has a letter for each edit (keep K, delete D, rerole R, insert I), of equally cheap repairs the first in
    the alphabet; ``repaired_sha256`` is the digest of the lines 'role:text' that are left.

    A conversation without turns has zeros, no edits and the digest of an empty text. Null roles and texts count as
    empty, turns without a conv_id are left out, and conversations are listed once however often they are given. Only the digest reads a
    conversation from end to end in one task, turn by turn; an empty table gives no rows.
    """
    numbered = number_turns(turns)
    codes = written(turn_codes(numbered), "turn-codes")
    plan = written(plan_edits(codes), "edit-plan")
    edits = edit_turns(numbered, plan).repartition("conv_id").sortWithinPartitions("conv_id", "position", "kept_place")
    digests = edits.mapInArrow(_digests, "conv_id bigint, audit string, repaired_sha256 string")
    costs = plan.where("block = 0").select("conv_id", F.col("cost").cast("bigint").alias("cost"))
    found = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    for part in (count_faults(codes), costs, digests):
        found = found.join(part, "conv_id", "left")
    return found.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
