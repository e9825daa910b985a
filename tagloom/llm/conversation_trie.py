"""The tree of shared beginnings of conversations: what a cache of their prefixes would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tagloom.llm.common import written
from tagloom.llm.turns import number_turns, turn_hashes

CELLS = 1_000_000  # of the padded matrix that one task holds, on average
FIRST_WIDTH = 16
KEY = ["depth", "h1", "h2"]  # a node: its depth and the exclusive or of the hashes on the way to it
PATH = "struct<h1:array<bigint>,h2:array<bigint>,chars:array<bigint>>"
NODES = ("depth bigint, h1 bigint, h2 bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         f"ends string, ends_sha256 string, parent_h1 bigint, parent_h2 bigint, edge boolean, shard int, first {PATH}, last {PATH}")
COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def shared_width(turns: DataFrame) -> int:
    """A number of turns after which no conversation that goes on has its beginning in common with another one."""
    width = FIRST_WIDTH
    while True:
        begun = lambda h: F.bit_xor(F.when(F.col("depth") <= width, F.col(h))).alias(h)
        longer = turns.groupBy("conv_id").agg(F.max("depth").alias("depth"), begun("h1"), begun("h2")).where(F.col("depth") >= width)
        if longer.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.max("depth").alias("depth")).where((F.col("n") > 1) & (F.col("depth") > width)).isEmpty():
            return width
        width *= 2


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations, sorted by their turns, with what this range adds to them."""
    table = pa.Table.from_batches(batches).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
    if table is None:
        return
    lists = table["turns"].chunk(0)
    lengths, hashes = lists.value_lengths().to_numpy(), lists.flatten()
    h1, h2, chars = (hashes.field(k).to_numpy() for k in range(3))
    # turn ids: equal turns get equal numbers, in the order of their hashes
    order = np.lexsort((h2, h1))
    ids = np.empty(len(order), np.int64)
    ids[order] = np.cumsum(np.append(True, (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0))[: len(order)])
    n, width = len(lengths), int(lengths.max())
    filled = np.arange(width) < lengths[:, None]

    def padded(values: np.ndarray) -> np.ndarray:
        matrix = np.zeros((n, width), np.int64)
        matrix[filled] = values
        return matrix

    turns, convs = padded(ids), table["conv_id"].to_numpy()
    order = np.lexsort((convs, *turns.T[::-1]))
    turns, convs, lengths, present, longer = turns[order], convs[order], lengths[order], filled[order], table["longer"].to_numpy()[order]
    chars = padded(chars)[order]
    keys = [np.append(np.zeros((n, 1), np.int64), np.bitwise_xor.accumulate(padded(h)[order], 1), 1) for h in (h1, h2)]
    # a row starts a node wherever it or an earlier column differs from the row above; column 0 is the root
    starts = np.zeros((n, width + 1), bool)
    starts[0] = True
    starts[1:, 1:] = np.logical_or.accumulate(turns[1:] != turns[:-1], 1)
    new = np.append(starts[:, 1:] & present, np.zeros((n, 1), bool), 1)
    new[np.arange(n), lengths] |= longer
    shared = np.append(np.zeros((n, 1), np.int64), np.where(starts[:, 1:], 0, chars), 1)
    shared = np.cumsum(shared[:, ::-1], 1)[:, ::-1]
    leaf = np.append(starts[np.arange(1, n), lengths[:-1]], True)
    ended, shard = ~longer, TaskContext.get().partitionId()
    path = lambda i: {"h1": keys[0][i, : lengths[i] + 1], "h2": keys[1][i, : lengths[i] + 1], "chars": np.append(0, chars[i, : lengths[i]])}
    above, least = None, None
    for depth in range(width + 1):
        rows = np.flatnonzero(starts[:, depth])
        ends = np.append(rows[1:], n)
        real = lengths[rows] >= depth
        smallest = np.minimum.reduceat(convs, rows)
        sums = [ends - rows, *(np.add.reduceat(x.astype(np.int64), rows) for x in (new[:, depth], leaf, shared[:, depth]))]
        edge = (rows == 0) | (ends == n)
        stop = rows + np.add.reduceat((ended & (lengths == depth)).astype(np.int64), rows)
        members = [",".join(map(str, convs[a:b])) for a, b in zip(rows[real], stop[real])]
        if depth:
            up = np.searchsorted(above, rows, "right") - 1
            parents, open_parent = pa.array(least[up][real]), ((above == 0) | (np.append(above[1:], n) == n))[up][real]
            parent_keys = [pa.array(k[rows, depth - 1][real], mask=~open_parent) for k in keys]
        else:
            parents, parent_keys = pa.nulls(1, pa.int64()), [pa.nulls(1, pa.int64())] * 2
        above, least = rows, smallest
        count, at_edge = int(real.sum()), edge[real]
        ways = [pa.array([path(i)] if not depth else [None] * count, PATH_TYPE) for i in (0, n - 1)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(count, depth)), *(pa.array(k[rows, depth][real]) for k in keys), pa.array(smallest[real]), parents, *(pa.array(x[real]) for x in sums),
             pa.array([m if e and m else None for m, e in zip(members, at_edge)], pa.string()),
             pa.array([None if e else hashlib.sha256(m.encode()).hexdigest() for m, e in zip(members, at_edge)], pa.string()),
             *parent_keys, pa.array(at_edge), pa.array(np.full(count, shard, np.int32)), *ways],
            [c.split()[0] for c in NODES.split(", ")])


PATH_TYPE = pa.struct([(k, pa.list_(pa.int64())) for k in ("h1", "h2", "chars")])


def seam_corrections(edges: list[Row]) -> list[tuple]:
    """What neighbouring ranges count twice or miss, by node: where one ends, the next may go on with the same beginning.

    Both then start the nodes in common, and the last conversation before the seam counts as a leaf though it may be continued.
    """
    found = []
    for before, after in zip(edges, edges[1:]):
        a, b = before["last"], after["first"]
        same = 0
        while same < min(len(a["h1"]), len(b["h1"])) and (a["h1"][same], a["h2"][same]) == (b["h1"][same], b["h2"][same]):
            same += 1
        saved = 0
        for depth in range(same - 1, -1, -1):
            saved += a["chars"][depth]
            found.append((depth, a["h1"][depth], a["h2"][depth], 0, -int(depth < same - 1), -int(len(a["h1"]) == same), saved))
    return found


def _joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversations, from pieces of their list in order."""
    current, digest = None, hashlib.sha256()
    schema = pa.schema([("depth", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("ends_sha256", pa.string())])
    row = lambda: dict(zip(schema.names, (*current, digest.hexdigest())))
    for batch in batches:
        done = []
        for *key, ends in zip(*(batch[c].to_pylist() for c in (*KEY, "ends"))):
            if key != current:
                done += [row()] if current else []
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ends.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([row()], schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations as a node, from the empty one (depth 0) on.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists the conversations, also those without turns. Members of a node are the conversations that
    start with its turns (same roles and texts). Returned are per node ``conv_id``, its smallest member; ``depth``; ``parent_conv_id``, that of the node one turn
    shorter; ``n_convs``, ``n_children`` and ``n_leaves``: members, children and childless nodes below or at it; ``saved_tokens``: the characters that its members
    repeat from this turn on; and ``ends_sha256``: the digest of the comma-joined ids of those that end there.

    Conversations are dealt out in ranges of equal size in the order of their turns, so that any number of them may be
    alike. Only nodes at the seams of ranges are put together afterwards. From where a long conversation is alone, its nodes follow from its turns one by one.

    Null roles and texts count as empty; turns without a conv_id are left out; repeated turns are turns of their own. Without conversations there are no nodes.
    """
    depth = (F.col("position") + 1).alias("depth")
    rows = written(number_turns(turns).select("conv_id", depth, *turn_hashes(depth), F.char_length("text").cast("bigint").alias("chars")), "turn-ids")
    width, none = shared_width(rows), F.lit(0).cast("bigint")
    named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    begun = rows.where(F.col("depth") <= width + 1).unionByName(named.select("conv_id", none.alias("depth"), none.alias("h1"), none.alias("h2"), none.alias("chars")))
    lists = begun.groupBy("conv_id").agg(F.max("depth").alias("depth"), F.array_sort(F.collect_list(F.struct("depth", "h1", "h2", "chars"))).alias("turns"))
    lists = lists.select("conv_id", (F.col("depth") > width).alias("longer"), F.transform(
        F.filter("turns", lambda t: t["depth"].between(1, width)), lambda t: F.struct(t["h1"], t["h2"], t["chars"])).alias("turns"))
    lists = written(lists, "conversation-turns")
    shards = lists.repartitionByRange(max(1, -(-lists.count() * width // CELLS)), "turns", "conv_id")
    nodes = written(shards.mapInArrow(_shard_nodes, NODES), "shard-nodes")

    # one root for each range
    seams = seam_corrections(nodes.where("depth = 0").select("shard", "first", "last").orderBy("shard").collect())
    corrections = turns.sparkSession.createDataFrame(seams, "depth bigint, h1 bigint, h2 bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint")
    at_edge = nodes.where("edge")
    pieces = at_edge.where("ends is not null").select(*KEY, "shard", "ends").repartition(*KEY).sortWithinPartitions(*KEY, "shard")
    digests = pieces.mapInArrow(_joined_digests, "depth bigint, h1 bigint, h2 bigint, ends_sha256 string")
    merged = at_edge.unionByName(corrections, allowMissingColumns=True).groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS], F.max("parent_h1").alias("parent_h1"), F.max("parent_h2").alias("parent_h2"))
    merged = written(merged.join(digests, KEY, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))), "edge-nodes")
    # parents at a seam have their smallest member in another range; there are two paths of them for each range
    parents = merged.select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("parent_h1"), F.col("h2").alias("parent_h2"), F.col("conv_id").alias("whole_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    whole = nodes.where("not edge").select(*columns, "parent_h1", "parent_h2").unionByName(merged.drop("h1", "h2"), allowMissingColumns=True)
    whole = whole.join(F.broadcast(parents), ["depth", "parent_h1", "parent_h2"], "left").withColumn("parent_conv_id", F.coalesce("whole_parent", "parent_conv_id"))

    alone = rows.where(F.col("depth") > width)
    last = alone.groupBy("conv_id").agg(F.max("depth").alias("depth")).withColumn("last", F.lit(True))
    one = F.lit(1).cast("bigint")
    tails = alone.join(last, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"),
        none.alias("saved_tokens"), F.sha2(F.when(F.col("last"), F.col("conv_id").cast("string")).otherwise(""), 256).alias("ends_sha256"))
    return whole.select(*columns).unionByName(tails)
