"""Rows that share a key with a neighbour, in a stream of Arrow batches sorted by that key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[n].to_numpy(zero_copy_only=False) for n in names]


class Repeated:
    """Passes on the rows whose ``key`` is in more than one row. One row at a time waits for its successor."""

    def __init__(self, key: str):
        self.key, self.held, self.held_repeats = key, None, False

    def feed(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        if not batch.num_rows:
            return batch
        if self.held is not None:
            batch = pa.Table.from_batches([self.held, batch]).combine_chunks().to_batches()[0]
        key, = columns(batch, self.key)
        same = key[1:] == key[:-1]
        repeats = np.append(same, False) | np.append(self.held is not None and self.held_repeats, same)
        self.held, self.held_repeats = batch.slice(len(key) - 1), bool(repeats[-1])
        return batch.slice(0, len(key) - 1).filter(pa.array(repeats[:-1]))

    def finish(self) -> list[pa.RecordBatch]:
        return [self.held] if self.held_repeats else []
