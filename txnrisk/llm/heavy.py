"""Which hashed keys of a corpus are heavy, from counts over all of it."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLOT_BITS = 18
CHUNK = 4096
#: A slot counted this often at most is never heavy.
LEAST = 16


def heavy_slots(docs: DataFrame, keys: Callable[[pa.RecordBatch], np.ndarray], times: float,
                bits: int = SLOT_BITS) -> np.ndarray:
    """Marks the slots whose keys are counted over ``times`` as often as the mean slot.

    Each task counts all its keys into 2 ** ``bits`` slots by their leading
    bits. Only these counts are shuffled, and the driver receives one count for
    each slot, whatever the size of the corpus.
    """
    def count(batches):
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            total += np.bincount(slot(keys(batch), bits), minlength=len(total))
        rows = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array([r.tobytes() for r in rows])],
                                         ["chunk", "counts"])

    def add(chunk: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in chunk["counts"])
        return pa.table({"chunk": chunk["chunk"][:1], "counts": [total.tobytes()]})

    schema = "chunk long, counts binary"
    counts = docs.mapInArrow(count, schema).groupBy("chunk").applyInArrow(add, schema).toArrow()
    total = np.zeros((1 << bits) // CHUNK * CHUNK, np.int64).reshape(-1, CHUNK)
    for at, row in zip(counts["chunk"].to_pylist(), counts["counts"].to_pylist()):
        total[at] = np.frombuffer(row, np.int64)
    return total.ravel() > max(times * total.mean(), LEAST)


def slot(keys: np.ndarray, bits: int = SLOT_BITS) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64)
