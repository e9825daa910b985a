"""Packing of tokenized documents into training sequences of bounded length."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tagloom.llm.common import documents
from tagloom.llm.tokens import shared_tokenizer, slices, tokenizer_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE = 4096
END = 2
#: What a cut costs, in padding tokens: none between documents, little behind a sentence, more within one.
SENTENCE_CUT, INNER_CUT = 8, 96
#: Where no sentence ends, a cut is possible at every so many tokens.
STRIDE = 128
BLOCK = 1 << 20


def cut_points(ids: np.ndarray, ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions where ``ids`` may be cut, ascending, and what each cut costs. ``ends``: where documents end."""
    cost = np.full(len(ids) + 1, -1, np.int16)
    cost[STRIDE::STRIDE] = INNER_CUT
    cost[1:][sentence_end[ids]] = SENTENCE_CUT
    cost[ends] = 0
    at = np.flatnonzero(cost >= 0)
    return at, cost[at]


def choose_cuts(at: np.ndarray, cost: np.ndarray, size: int = SEQUENCE) -> list[int]:
    """The cuts, the last one included, that minimise padding plus the cuts' cost, with at most ``size`` tokens between.

    The best cost up to a position p is the cost of a cut there, plus size - p, plus the least (best cost + position)
    among the cuts at most ``size`` before it: the minimum of a sliding window, kept in a monotone queue.
    """
    before = [-1] * len(at)
    queue = deque([(0, 0, -1)])  # best cost + position, position, index; the start lies before the first cut
    for k, (p, c) in enumerate(zip(at.tolist(), cost.tolist())):
        while queue[0][1] < p - size:
            queue.popleft()
        least, _, before[k] = queue[0]
        value = least + size + c
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, p, k))
    cuts, k = [], len(at) - 1
    while k >= 0:
        cuts.append(int(at[k]))
        k = before[k]
    return cuts[::-1]


def end_cuts(start: int, end: int) -> list[int]:
    """Cuts of the last tokens into lengths that are powers of two and need no padding, unless padding costs less."""
    left = end - start
    if SEQUENCE - left <= INNER_CUT * (left.bit_count() - 1):
        return [end]
    cuts = []
    while left:
        start += 1 << left.bit_length() - 1
        cuts.append(start)
        left = end - start
    return cuts


class Packer:
    """Packs a stream of documents in its order; what follows the last full sequences waits for more documents."""

    def __init__(self, sentence_end: np.ndarray, first_sequence: int):
        self.sentence_end, self.sequence = sentence_end, first_sequence
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []  # doc_id, start, the document's tokens, ids

    def pack(self, docs: list[tuple[object, np.ndarray]], last: bool) -> list[tuple]:
        """Pieces (doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset) of the sequences that are ready."""
        stream = [*self.waiting, *((doc_id, 0, len(ids), ids) for doc_id, ids in docs)]
        if not stream:
            return []
        ids, ends = np.concatenate([s[3] for s in stream]), np.cumsum([len(s[3]) for s in stream])
        cuts = choose_cuts(*cut_points(ids, ends, self.sentence_end))
        if last:
            cuts = cuts[:-1] + end_cuts(cuts[-2] if len(cuts) > 1 else 0, cuts[-1])
        else:
            cuts = cuts[:-2]  # the end of the stream forced these two
        pieces, k, begin = [], 0, 0
        self.waiting = []
        for cut in cuts:
            at = begin
            while at < cut:
                doc_id, start, tokens, own = stream[k]
                first = int(ends[k]) - len(own)
                stop = min(cut, int(ends[k]))
                pieces.append((doc_id, start + at - first, stop - at, zlib.crc32(own[at - first:stop - first].astype("<u4").tobytes()),
                               tokens, self.sequence, at - begin))
                at = stop
                k += stop == ends[k]
            begin = cut
            self.sequence += 1
        for j in range(k, len(stream)):
            doc_id, start, tokens, own = stream[j]
            skip = max(0, begin - (int(ends[j]) - len(own)))
            self.waiting.append((doc_id, start + skip, tokens, own[skip:]))
        return pieces


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of every document, with the sequence and offset where each lies. ``tokenizer``: path of its file.

    Every task packs the rows that it reads, in their order, so no text is shuffled and memory holds a block of about a
    million tokens. Sequences have at most 4096 tokens; those that end a task's rows have lengths of powers of two.
    A null or empty text is its end token alone. Rows that repeat a doc_id are packed one by one.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_tokenizer(tokenizer)
        sentence_end = np.zeros(words.tokenizer.get_vocab_size(), bool)
        for mark in ".!?":
            sentence_end[words.tokenizer.encode(mark, add_special_tokens=False).ids[-1]] = True
        packer = Packer(sentence_end, TaskContext.get().partitionId() << 36)
        ready, size = [], 0

        def table(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces)) or [()] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *[pa.int64()] * 6])], names)

        for batch in batches:
            texts, doc_ids = batch["text"], batch["doc_id"].to_pylist()
            kind = batch.schema.field("doc_id").type
            for part in slices(texts, 4 * BLOCK):
                for doc_id, ids in zip(doc_ids[part], words.encode(texts[part], END)):
                    ready.append((doc_id, ids))
                    size += len(ids)
                    if size >= BLOCK:
                        yield table(packer.pack(ready, last=False))
                        ready, size = [], 0
        if ready or packer.waiting:
            yield table(packer.pack(ready, last=True))

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{n} bigint" for n in names[1:])
    return rows.mapInArrow(pack, schema)


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, root), tokenizer_path(TOKENIZER))
