"""Token files: ids of a corpus in canonical, length-limited Huffman codes, in blocks that are read independently."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagloom.llm.common import documents
from tagloom.llm.tokens import shared_tokenizer, slices, tokenizer_path
from tagloom.session import work_dir
from tagloom.sources.tables import broadcast_if_small

TOKENIZER = "byte_bpe_50k.json"
END = 2
LONGEST_CODE = 20
#: Ids in a block, about, and ids between two of its bit-offset checkpoints.
BLOCK, STEP = 1 << 18, 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each id, 0 for unused ones, by package-merge: the shortest code without one over ``longest`` bits."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    level, single = weights, [np.ones(len(weights), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        level = both[order]
        single.append(order < len(weights))
    take = 2 * len(used) - 2
    for is_single in reversed(single):
        own = int(is_single[:take].sum())
        lengths[used[:own]] += 1
        take = 2 * (take - own)
    return lengths


class HuffmanCode:
    """The canonical code with given lengths: codes of one length count up in the order of ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(self.lengths.max()))
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        widths = np.int64(1) << (self.bits - self.lengths[order])
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[order] = (np.cumsum(widths) - widths) >> (self.bits - self.lengths[order])
        # every value of the next ``bits`` bits leads to the id that they start with
        self.ids = np.zeros(1 << self.bits, np.int32)
        self.ids[: widths.sum()] = np.repeat(order, widths)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits in big-endian 32-bit words, and the bit offset of every 256th id."""
        n = self.lengths[ids]
        at = np.cumsum(n) - n
        word = at >> 5
        placed = self.codes[ids].astype(np.uint64) << (64 - n - (at & 31)).astype(np.uint64)
        size = int(at[-1] + n[-1] + 31 >> 5) + 1
        # codes in one word don't overlap, so their sum is the word
        words = np.bincount(word, placed >> np.uint64(32), size) + np.bincount(word + 1, placed & np.uint64(0xFFFFFFFF), size + 1)[:size]
        return words.astype(">u4").tobytes(), at[::STEP]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids; the stretches between checkpoints are decoded side by side."""
        words = np.append(np.frombuffer(bits, ">u4").astype(np.uint64), np.uint64(0))
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at, last = checkpoints.astype(np.int64), len(pairs) - 1
        found = np.empty((STEP, len(at)), np.int32)
        mask, room = (1 << self.bits) - 1, 64 - self.bits
        for k in range(min(STEP, count)):
            window = pairs[np.minimum(at >> 5, last)] >> (room - (at & 31)).astype(np.uint64)
            found[k] = ids = self.ids[window.astype(np.int64) & mask]
            at = at + self.lengths[ids]
        return found.T.reshape(-1)[:count]


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Tokenize whole texts and write their ids under ``path``: ``blocks`` with the bits, ``code`` with each id's code length.

    Blocks are Parquet rows of whole documents, in ascending doc_id within and between blocks (part, block). The corpus is
    tokenized once, into plain blocks; their counts make the code, and the coded blocks replace the plain ones.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    plain_path = work_dir(spark, "plain-ids")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, block = shared_tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        held: list[tuple[object, np.ndarray]] = []
        size = 0

        def row() -> pa.RecordBatch:
            ids = np.concatenate([h[1] for h in held]).astype("<u4")
            values = [part, block, [h[0] for h in held], [len(h[1]) for h in held], ids.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], ["part", "block", "doc_ids", "lengths", "ids"])

        for batch in batches:
            types = [pa.int32(), pa.int32(), pa.list_(batch.schema.field("doc_id").type), pa.list_(pa.int64()), pa.binary()]
            texts, doc_ids = batch["text"], batch["doc_id"].to_pylist()
            for s in slices(texts, 1 << 22):
                for doc_id, ids in zip(doc_ids[s], words.encode(texts[s], END)):
                    held.append((doc_id, ids))
                    size += len(ids)
                    if size >= BLOCK:
                        yield row()
                        held, size, block = [], 0, block + 1
        if held:
            yield row()

    docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(tokenize, f"part int, block int, doc_ids array<{kind}>, lengths array<bigint>, ids binary") \
        .write.option("compression", "zstd").parquet(plain_path)
    plain = spark.read.parquet(plain_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                own = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"), minlength=len(total))
                own[: len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["id", "n"])

    counted = plain.select("ids").mapInArrow(count, "id int, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r["id"] for r in counted), default=0) + 1, np.int64)
    for r in counted:
        counts[r["id"]] = r["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for k in range(len(batch)):
                bits, at = code.encode(np.frombuffer(batch["ids"][k].as_buffer(), "<u4"))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(k, 1) for c in ("part", "block", "doc_ids", "lengths")),
                                                  pa.array([bits], pa.binary()), pa.array([at], pa.list_(pa.int64()))],
                                                 ["part", "block", "doc_ids", "lengths", "bits", "checkpoints"])

    plain.mapInArrow(encode, f"part int, block int, doc_ids array<{kind}>, lengths array<bigint>, bits binary, checkpoints array<bigint>") \
        .write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row for each document in the files: doc_id, start (ids of all documents before it), ids as little-endian binary."""
    blocks = spark.read.parquet(f"{path}/blocks")
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["lengths"], np.uint8)
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = blocks.select("part", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", "block", within.alias("within")).join(parts.select("part", before.alias("before")), "part") \
        .select("part", "block", (F.col("within") + F.col("before")).alias("first"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = HuffmanCode(lengths)
        for batch in batches:
            for k in range(len(batch)):
                sizes = np.array(batch["lengths"][k].values)
                ids = code.decode(batch["bits"][k].as_py(), np.array(batch["checkpoints"][k].values), int(sizes.sum())).astype("<u4")
                ends = np.cumsum(sizes)
                own = [ids[e - n:e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_ids"][k].values, pa.array(ends - sizes + batch["first"][k].as_py()), pa.array(own, pa.binary())], ["doc_id", "start", "ids"])

    # blocks learn where they start before they are decoded, so no plain ids are moved
    return blocks.join(broadcast_if_small(starts, 1_000_000), ["part", "block"]).mapInArrow(decode, f"doc_id {kind}, start bigint, ids binary")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's ids to token files, read them back and check-sum each document's ids."""
    path = work_dir(spark, "token-files")
    write_token_files(documents(spark, root), path, tokenizer_path(TOKENIZER))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
