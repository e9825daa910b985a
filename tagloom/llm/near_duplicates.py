"""Groups of near-duplicate documents: an exact similarity join on five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import documents, text_hash, written
from tagloom.llm.components import components
from tagloom.llm.hashing import Substrings, mix
from tagloom.llm.runs import Repeated, columns
from tagloom.sources.tables import broadcast_if_small

SHINGLE = 5
BUCKETS, CHUNK = 1 << 20, 1 << 12
#: Parts of a set whose sizes bound the overlap of two sets.
SKETCH = 64
#: Rows of one n-gram that are compared in one task; more are split into blocks.
BLOCK = 50_000
#: Times that every row is compared with a leader before the remaining pairs are compared.
LEADER_TURNS = 2

LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
IS_SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words, A-Z in lower case; a text with fewer words is one run."""
    data = LOWER[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)]
    space = np.concatenate([[True], IS_SPACE[data], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    words = Substrings(data).hash(starts, ends)
    width = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = mix(runs + words[k : k + len(runs)])
    return np.unique(runs)


def _bytes(values: np.ndarray) -> bytes:
    return values.astype("<u8").tobytes()


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each of 2**20 hash buckets: a bound on each shingle's frequency."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                np.add.at(total, (shingles(text) >> np.uint64(44)).astype(np.int64), 1)
        yield from chunks({k: total[k * CHUNK : (k + 1) * CHUNK] for k in range(BUCKETS // CHUNK)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist()):
                totals[k] = totals.get(k, 0) + np.frombuffer(counts, "<i8")
        yield from chunks(totals)

    def chunks(parts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.int32()), pa.array([v.tobytes() for v in parts.values()], pa.binary())], ["chunk", "counts"])

    schema = "chunk int, counts binary"
    summed = docs.select("text").mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema).collect()
    return np.concatenate([np.frombuffer(r["counts"], "<i8") for r in sorted(summed)])


def signatures(docs: DataFrame) -> DataFrame:
    """Of each row, numbered by ``id``: size of its set, a fingerprint, the prefix of its rarest shingles, and the sizes of the set's parts.

    Two sets of similarity 0.75 share a quarter at most of the smaller one's shingles less than all, so they share one
    within the first n - ceil(0.75 n) + 1 of both, in any order common to all documents. Rarest first keeps groups small.
    """
    frequency = docs.sparkSession.sparkContext.broadcast(bucket_counts(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, prefixes, sketches = [], [], [], []
            for text in batch["text"].to_pylist():
                own = shingles(text)
                n = len(own)
                rare = np.argsort(frequency.value[(own >> np.uint64(44)).astype(np.int64)], kind="stable")[: n - -(-3 * n // 4) + 1 if n else 0]
                sizes.append(n)
                prints.append(_bytes(np.array([own.sum(), mix(own).sum()], np.uint64)))
                prefixes.append(own[rare].view(np.int64))
                sketches.append(np.bincount((own & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                                              pa.array(prefixes, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                                             ["doc_id", "text_hash", "n", "print", "prefix", "sketch"])

    found = docs.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
        describe, "doc_id bigint, text_hash bigint, n bigint, print binary, prefix array<bigint>, sketch binary")
    return written(found.withColumn("id", F.monotonically_increasing_id()), "signatures")


def overlap_possible(n: np.ndarray, at: np.ndarray, other_n: np.ndarray, other_at: np.ndarray) -> np.ndarray:
    """Length and positional filter: whether the shingles from a shared one on, at places ``at``, suffice for a link."""
    rest = np.minimum(n - at, other_n - other_at)
    return (4 * np.minimum(n, other_n) >= 3 * np.maximum(n, other_n)) & (7 * rest >= 3 * (n + other_n))


def _pairs(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def shared_ngrams(prefixes: DataFrame) -> DataFrame:
    """The rows of (gram, id, n, at) whose gram is in more than one row."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = Repeated("gram")
        for batch in batches:
            yield repeated.feed(batch)
        yield from repeated.finish()

    return prefixes.repartition("gram").sortWithinPartitions("gram").mapInArrow(keep, prefixes.schema)


def placed(grams: DataFrame, found: DataFrame | None) -> DataFrame:
    """``grams`` with each id's component in ``found`` (id, component); an id that isn't there is its own."""
    if found is None:
        return grams.withColumn("component", F.col("id"))
    return grams.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def leader_pairs(rows: DataFrame, turn: int) -> DataFrame:
    """Each row of ``placed`` paired with its gram's leader, if that is in another component: at most one pair a row.

    In the first turn the leader is the id with most shared grams, as an original shares more with its altered copies
    than they do with each other; in later turns it is any other.
    """
    rank = F.struct(F.col("degree") if turn == 0 else F.lit(0), F.xxhash64("id", F.lit(turn)))
    leaders = rows.groupBy("gram").agg(F.max_by(F.struct("id", "n", "at", "component"), rank).alias("lead"))
    both = rows.join(leaders, "gram").where("component <> lead.component")
    rest, total = F.least(F.col("n") - F.col("at"), F.col("lead.n") - F.col("lead.at")), F.col("n") + F.col("lead.n")
    return both.where(7 * rest >= 3 * total).select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct()


def pairs_within_groups(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pairs of one group (gram, p, q) that may be linked, of whole groups sorted by size n within each.

    All groups advance together: each row meets its next neighbour, then the one after, until its group ends or the
    sizes differ too much. Most groups have two or three rows, so that a turn for each group alone would cost most.
    """
    gram, p, q, ids, n, at, component, own = (rows[c].to_numpy() for c in ("gram", "p", "q", "id", "n", "at", "component", "own"))
    starts = np.flatnonzero((gram[1:] != gram[:-1]) | (p[1:] != p[:-1]) | (q[1:] != q[:-1])) + 1
    bounds = np.concatenate([[0], starts, [len(gram)]])
    end = np.repeat(bounds[1:], np.diff(bounds))
    left, step, a, b, size = np.arange(len(gram)), 0, [], [], 0
    while len(left):
        step += 1
        left = left[left + step < end[left]]
        left = left[3 * n[left + step] <= 4 * n[left]]
        right = left + step
        fits = overlap_possible(n[left], at[left], n[right], at[right]) & (component[left] != component[right])
        fits &= (p[left] == q[left]) | (own[left] != own[right])
        a.append(ids[left[fits]])
        b.append(ids[right[fits]])
        size += len(a[-1])
        if size > 100_000:
            yield _pairs(a, b)
            a, b, size = [], [], 0
    yield _pairs(a, b)


def other_pairs(rows: DataFrame) -> DataFrame:
    """All pairs of one gram that may be linked and lie in different components."""
    mixed = rows.groupBy("gram").agg(F.count("*").alias("rows"), F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low <> high").select("gram", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    # every two blocks of a large group meet in a task of their own
    rows = rows.join(mixed, "gram").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select("gram", "id", "n", "at", "component", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of the last group so far
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack(columns(batch, "gram", "p", "q"))
            starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1
            if len(starts):
                cut = int(starts[-1])
            elif held and [held[0][c][0].as_py() for c in ("gram", "p", "q")] == keys[:, 0].tolist():
                held.append(batch)
                continue
            else:
                cut = 0
            yield from pairs_within_groups(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = [batch.slice(cut)]
        if held:
            yield from pairs_within_groups(pa.Table.from_batches(held))

    return rows.repartition("gram", "p", "q").sortWithinPartitions("gram", "p", "q", "n", "id").mapInArrow(run, "a bigint, b bigint").distinct()


def verified(pairs: DataFrame, signs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose similarity is at least 0.75: first by the sizes of the sets' parts, then by the sets themselves."""
    sketches = signs.select("id", "n", "sketch")

    def both_sides(frame: DataFrame, side: DataFrame, *names: str) -> DataFrame:
        for end in ("a", "b"):
            frame = frame.join(side.select(F.col("id").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in names]), end)
        return frame

    def overlap_at_least(kind: str, names: tuple[str, str], overlap):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, y = (batch[c].to_pylist() for c in names)
                a, b, na, nb = columns(batch, "a", "b", "n_a", "n_b")
                fits = np.array([7 * overlap(np.frombuffer(p, kind), np.frombuffer(q, kind)) for p, q in zip(x, y)], np.int64) >= 3 * (na + nb)
                yield _pairs([a[fits]], [b[fits]])
        return keep

    possible = both_sides(pairs, sketches, "n", "sketch").mapInArrow(
        overlap_at_least("<u4", ("sketch_a", "sketch_b"), lambda p, q: int(np.minimum(p, q).sum())), "a bigint, b bigint")
    possible = written(possible, "possible-pairs")
    ids = possible.select(F.col("a").alias("id")).union(possible.select("b")).distinct()
    keys = signs.select("id", "doc_id", "text_hash").join(broadcast_if_small(ids, 1_000_000), "id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(map(len, own), pa.int64()), pa.array(map(_bytes, own), pa.binary())], ["id", "n", "grams"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_hash().alias("text_hash"), "text")
    wanted = texts.join(broadcast_if_small(written(keys, "wanted-rows"), 1_000_000), ["doc_id", "text_hash"]).select("id", "text")
    wanted = written(wanted.mapInArrow(sets, "id bigint, n bigint, grams binary"), "shingle-sets")
    return both_sides(possible, wanted, "n", "grams").mapInArrow(
        overlap_at_least("<u8", ("grams_a", "grams_b"), lambda p, q: len(np.intersect1d(p, q, assume_unique=True))), "a bigint, b bigint").distinct()


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles and component_id of every row: the smallest doc_id that its links reach.

    ``first`` marks the row that stands for its group, the one with the smallest doc_id and text_hash, and its copies.

    Documents with the same set are one class with one representative. Rows that share a prefix shingle are first
    compared with a leader each, which joins most groups of copies; then every pair that may still link two groups is
    compared, so no link is lost and no group of copies is expanded into all its pairs.

    Rows without words have no shingles and are their own component; those without a doc_id have none (null). Rows that
    repeat a doc_id with other texts are documents of their own.
    """
    signs = signatures(docs)
    filled = signs.where("n > 0 and doc_id is not null")
    classes = written(filled.groupBy("n", "print").agg(F.min("id").alias("first")), "classes")
    firsts = filled.join(classes.select("n", "print", F.col("first").alias("id")), ["n", "print", "id"])
    prefixes = firsts.select("id", "n", F.posexplode("prefix").alias("at", "gram")).select("gram", "id", "n", F.col("at").cast("bigint").alias("at"))
    grams = written(shared_ngrams(prefixes), "shared-ngrams")
    grams = written(grams.join(grams.groupBy("id").agg(F.count("*").alias("degree")), "id"), "shared-ngrams")
    rows, links, compared = placed(grams, None), None, None
    for turn in range(LEADER_TURNS):
        pairs = leader_pairs(rows, turn)
        pairs = written(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "leader-pairs")
        new = verified(pairs, signs, docs)
        links = written(new if links is None else links.union(new), "leader-links")
        compared = pairs if compared is None else compared.union(pairs)
        rows = written(placed(grams, components(links)), "placed-ngrams")
    rest = other_pairs(rows).join(compared, ["a", "b"], "left_anti")
    copies = filled.join(classes, ["n", "print"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = components(links.union(verified(rest, signs, docs)).union(copies))
    rows = written(signs.select("id", "doc_id", "text_hash", "n").join(found, "id", "left")
                   .withColumn("component", F.coalesce("component", "id")), "components")
    leads = rows.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash")).alias("lead"))
    return rows.join(leads, "component").select(
        "doc_id", "text_hash", F.col("n").alias("n_shingles"), F.col("lead.doc_id").alias("component_id"),
        (F.struct("doc_id", "text_hash") == F.col("lead")).alias("first"))


def group_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return group_near_duplicates(documents(spark, root)).select("doc_id", "n_shingles", "component_id")
