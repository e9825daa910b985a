"""Removal of passages that occur earlier in the corpus, keeping each passage's first occurrence."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.llm.common import documents, text_hash, written
from tagloom.llm.hashing import Substrings, mix
from tagloom.llm.runs import Repeated, columns
from tagloom.sources.tables import broadcast_if_small

#: Bytes of a passage, and of the anchor by which equal passages find each other.
LENGTH, ANCHOR = 100, 32
#: Long texts are hashed in parts; 24 bits hold a position in one.
PIECE = 1 << 22
POSITION = np.uint64((1 << 24) - 1)
#: Distinct segments of one anchor that are compared together; those of more frequent anchors are compared string by string.
FREQUENT = 10_000
NO_ID = -(1 << 63)
MARK = "doc bigint, tag bigint, start bigint, strings int"


def segments(data: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Runs of 100-byte strings with the same anchor: (anchor, fingerprint, start, number of strings).

    A string's anchor is its 32-byte substring with the smallest hash, so equal strings have equal anchors at the same
    place within them.
    """
    found = []
    for first in range(0, len(data) - LENGTH + 1, PIECE):
        part = data[first : first + PIECE + LENGTH - 1]
        hashes = Substrings(part)
        grams = hashes.hash(np.arange(len(part) - ANCHOR + 1), np.arange(ANCHOR, len(part) + 1))
        least, width = grams & ~POSITION | np.arange(len(grams), dtype=np.uint64), 1
        while width < LENGTH - ANCHOR + 1:  # minimum of a sliding window, by doubling
            step = min(width, LENGTH - ANCHOR + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & POSITION).astype(np.int64)
        starts = np.append(0, np.flatnonzero(anchor[1:] != anchor[:-1]) + 1)
        ends = np.append(starts[1:], len(anchor))
        found.append((grams[anchor[starts]], hashes.hash(starts, ends + LENGTH - 1), starts + first, ends - starts))
    return found


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def anchored_segments(docs: DataFrame) -> DataFrame:
    """The segments of all rows (doc, tag, text). Copies of a segment that a batch already holds are marked ``known``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.lexsort(columns(batch, "tag", "doc"))
            ids, texts, parts = [x[order] for x in columns(batch, "doc", "tag")], batch["text"], []
            for k, row in enumerate(order.tolist()):
                parts += [(*s, np.full(len(s[0]), k)) for s in segments(as_bytes(texts[row].as_py()))]
            if not parts:
                continue
            anchor, print_, start, strings, row = map(np.concatenate, zip(*parts))
            both = mix(anchor ^ mix(print_))
            order = np.argsort(both, kind="stable")
            new = np.append(True, both[order][1:] != both[order][:-1])
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            known = np.empty(len(order), bool)
            known[order] = ~new & ((ids[0][row[first]] != ids[0][row[order]]) | (ids[1][row[first]] != ids[1][row[order]]) | (start[first] != start[order]))
            # known copies only pass through, spread by document
            anchor, print_ = np.where(known, mix(row.astype(np.uint64)), anchor), np.where(known, np.uint64(0), print_)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                anchor.view(np.int64), print_.view(np.int64), ids[0][row], ids[1][row], start, strings.astype(np.int32), known)],
                ["anchor", "print", "doc", "tag", "start", "strings", "known"])

    return docs.mapInArrow(cut, f"anchor bigint, print bigint, {MARK}, known boolean")


def compare_segments(found: DataFrame) -> DataFrame:
    """Marks of segments: ``copy`` if the same segment is earlier, else whether its anchor is in other segments too."""
    names = ["anchor", "doc", "tag", "start", "strings", "copy"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others, last = Repeated("anchor"), None

        def rows(batch: pa.RecordBatch, copy: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*(batch[n] for n in names[:-1]), pa.array(np.full(batch.num_rows, copy))], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            known = batch["known"].to_numpy(zero_copy_only=False)
            yield rows(batch.filter(pa.array(known)), True)
            batch = batch.filter(pa.array(~known))
            if not batch.num_rows:
                continue
            table = np.stack(columns(batch, "anchor", "print", "doc", "tag", "start"))
            if last is not None:
                table = np.hstack([last, table])
            new = np.append(True, (table[:2, 1:] != table[:2, :-1]).any(0))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            copy = (table[2:] != table[2:, first]).any(0)
            held = int(last is not None)
            last = table[:, first[-1:]]
            yield rows(batch.filter(pa.array(copy[held:])), True)
            yield rows(others.feed(batch.filter(pa.array(new[held:]))), False)
        for batch in others.finish():
            yield rows(batch, False)

    return found.repartition("anchor").sortWithinPartitions("anchor", "print", "doc", "tag", "start") \
        .mapInArrow(compare, f"anchor bigint, {MARK}, copy boolean")


def segment_texts(docs: DataFrame, unsure: DataFrame) -> DataFrame:
    """The bytes of the segments in ``unsure``; a frequent anchor's segments are cut into their single strings, keyed by hash."""
    frequent = unsure.groupBy("anchor").count().where(F.col("count") > FREQUENT).select("anchor", F.lit(True).alias("frequent"))
    lists = unsure.join(frequent, "anchor", "left").groupBy("doc", "tag").agg(
        F.collect_list(F.struct("anchor", "start", "strings", F.coalesce("frequent", F.lit(False)).alias("frequent"))).alias("segments"))
    lists = broadcast_if_small(written(lists, "unsure-segments"), 1_000_000, 32 << 20)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                data, found = as_bytes(batch["text"][k].as_py()), []
                for s in batch["segments"][k].as_py():
                    a, n = s["start"], s["strings"]
                    if s["frequent"]:
                        keys = Substrings(data[a : a + n + LENGTH - 1]).hash(np.arange(n), np.arange(LENGTH, LENGTH + n)).view(np.int64)
                        found += [(key, a + i, data[a + i : a + i + LENGTH].tobytes()) for i, key in enumerate(keys.tolist())]
                    else:
                        found.append((s["anchor"], a, data[a : a + n + LENGTH - 1].tobytes()))
                anchors, starts, texts = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array([batch["doc"][k].as_py()] * len(found), pa.int64()),
                                                  pa.array([batch["tag"][k].as_py()] * len(found), pa.int64()), pa.array(starts, pa.int64()),
                                                  pa.array(texts, pa.binary())], ["anchor", "doc", "tag", "start", "bytes"])

    return docs.join(lists, ["doc", "tag"]).mapInArrow(cut, "anchor bigint, doc bigint, tag bigint, start bigint, bytes binary")


def earlier_matches(texts: DataFrame) -> DataFrame:
    """Marks of single strings that have an earlier equal.

    The suffixes of all segments are sorted by their first 100 bytes, earlier positions first. A suffix's longest
    previous factor has 100 bytes or more just if its neighbour in that order, the previous smaller position, is equal
    so far; the next smaller position can't be, as equals stand in the order of their positions.
    """
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the first occurrences under the last anchor, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            data = np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8)
            size = np.diff(batch["bytes"].offsets.to_numpy()) if hasattr(batch["bytes"], "offsets") else np.array([len(x.as_py()) for x in batch["bytes"]])
            strings = size - LENGTH + 1
            row = np.repeat(np.arange(len(size)), strings)
            within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
            at = (np.cumsum(size) - size)[row] + within
            suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]).view(f"V{LENGTH}").ravel()
            anchor, doc, tag, start = columns(batch, "anchor", "doc", "tag", "start")
            place = np.stack([anchor[row], doc[row], tag[row], start[row] + within])
            if held is not None:
                suffixes, place = np.concatenate([held[0], suffixes]), np.hstack([held[1], place])
            order = np.argsort(suffixes, kind="stable")
            new = np.append(True, suffixes[order][1:] != suffixes[order][:-1])
            first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
            copy = order[(place[1:, order] != place[1:, first]).any(0)]
            copy = np.sort(copy)
            yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in place[1:, copy]), pa.array(np.ones(len(copy), np.int32))], ["doc", "tag", "start", "strings"])
            stay = np.sort(order[new])
            stay = stay[place[0, stay] == anchor[-1]]
            held = suffixes[stay], place[:, stay]

    return texts.repartition("anchor").sortWithinPartitions("anchor", "doc", "tag", "start").mapInArrow(match, MARK)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every row's text without the bytes that a 100-byte string with an earlier equal covers.

    Earlier is a smaller doc_id, or a smaller start in the same document; strings are judged on the texts as given and
    don't cross documents. Returned are doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and ``kept``, the
    rest as bytes, since a cut may fall within a character.

    A null text counts as empty, and a text under 100 bytes stays whole. A null doc_id is before all others. Rows that
    repeat a doc_id are ordered by a hash of their texts; rows equal in both are one place and don't remove each other.
    """
    ids = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    repeated = docs.groupBy(ids.alias("doc")).count().where("count > 1").select("doc", F.lit(True).alias("repeated"))
    rows = docs.select("doc_id", ids.alias("doc"), "text")
    if repeated.isEmpty():
        rows = rows.withColumn("tag", F.lit(0).cast("bigint"))
    else:
        rows = rows.join(repeated, "doc", "left").withColumn("tag", F.when(F.col("repeated"), text_hash()).otherwise(0)).drop("repeated")
    marks = written(compare_segments(anchored_segments(rows.select("doc", "tag", "text"))), "segment-marks")
    matches = earlier_matches(segment_texts(rows, marks.where("not copy")))
    copies = marks.where("copy").select("doc", "tag", "start", "strings").union(matches)
    spans = copies.groupBy("doc", "tag").agg(F.collect_list(F.struct("start", "strings")).alias("copies"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for copies in batch["copies"]:
                start, strings = columns(pa.RecordBatch.from_struct_array(copies.values), "start", "strings")
                order = np.argsort(start)
                start, end = start[order], np.maximum.accumulate((start + strings + LENGTH - 1)[order])
                new = np.append(True, start[1:] > end[:-1])
                starts.append(start[new])
                ends.append(end[np.append(new[1:], True)])
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["tag"], pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64()))],
                                             ["doc", "tag", "starts", "ends"])

    spans = written(spans.mapInArrow(merge, "doc bigint, tag bigint, starts array<bigint>, ends array<bigint>"), "removed-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, starts, ends in zip(batch["text"], batch["starts"].to_pylist(), batch["ends"].to_pylist()):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                starts, ends = starts or [], ends or []
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*starts, len(data)]))
                found.append((len(data), len(data) - len(kept), len(starts), kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 3 + [pa.binary()]))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(broadcast_if_small(spans, 1_000_000, 32 << 20), ["doc", "tag"], "left").select("doc_id", "text", "starts", "ends") \
        .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def remove_corpus_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text, and a check sum of what is left."""
    return remove_repeats(documents(spark, root)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
