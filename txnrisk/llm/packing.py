"""Token sequences for training, packed for several context sizes without padding.

Documents are cut into full windows of the largest context size; what is left of
each, and every short document, goes to the smallest size that holds it. A window
of that size is opened for the longest piece, its gap is filled with the longest
shorter pieces that fit, and the last gap by cutting a piece. Only what is left at
the end of a batch of documents can need padding. Sequences of one size are dealt
to step groups so that the groups cost about the same attention.

Each task packs the documents it reads, so nothing is shuffled and a lost task
repeats with the same result.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table
from .tokens import default_file, encoder
from .words import pieces

SIZES = (1024, 512, 256, 128)
STEP_SEQUENCES = 8
BATCH_BYTES = 4 << 20
#: Text encoded at once; encoding takes some 40 bytes of memory for each byte of text, packing only a few.
ENCODED_BYTES = 1 << 20
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long,"
          " context_size int, step_group long")


def pack(lengths: np.ndarray, sizes: tuple[int, ...] = SIZES) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Windows as (context size, [(document, start, length), ...]) that hold each token once.

    All windows are full but the last, which holds fewer tokens than the
    smallest size.
    """
    sizes = tuple(sorted(sizes, reverse=True))
    windows, short = [], []
    for doc, n in enumerate(lengths.tolist()):
        full = n - n % sizes[0]
        windows += [(sizes[0], [(doc, at, sizes[0])]) for at in range(0, full, sizes[0])]
        if n > full:
            short.append((n - full, doc, full))
    short.sort()
    left = sum(x[0] for x in short)
    while short:
        longest = short[-1][0]
        size = min(s for s in sizes if s >= longest)
        if left < size:  # too little for this size: cut it for the next one
            size = max((s for s in sizes if s <= left), default=left)
        gap, held = size, []
        while gap:
            n, doc, at = short.pop(max(bisect_right(short, (gap, len(lengths), 0)) - 1, 0))
            if n > gap:
                insort(short, (n - gap, doc, at + gap))
                n = gap
            held.append((doc, at, n))
            gap -= n
        left -= size
        windows.append((size, held))
    return windows


def step_groups(windows: list, per_step: int) -> list[int]:
    """A group of ``per_step`` windows of one size for each window, dealt back and forth by attention cost."""
    group, used = [0] * len(windows), 0
    by_size: dict[int, list[tuple[int, int]]] = {}
    for i, (size, held) in enumerate(windows):
        by_size.setdefault(size, []).append((-sum(n * n for _, _, n in held), i))
    for cost in by_size.values():
        groups = -(-len(cost) // per_step)
        for place, (_, i) in enumerate(sorted(cost)):
            turn, at = divmod(place, groups)
            group[i] = used + (groups - 1 - at if turn % 2 else at)
        used += groups
    return group


def pack_documents(docs: DataFrame, tokenizer_file: str, sizes: tuple[int, ...] = SIZES,
                   per_step: int = STEP_SEQUENCES) -> DataFrame:
    """Pieces of token sequences that together hold every document's ids, each ended by id 0.

    ``docs`` has ``doc_id`` and ``text``; null text is empty. One row for each
    piece: doc_id, start (the document's ids before it), length, ids_crc32 (of
    its ids as little-endian unsigned 32 bits), doc_tokens, sequence_id, offset
    in the sequence, context_size and step_group. A sequence holds
    ``context_size`` ids and needs no padding, but for at most one each time
    that a task has packed about 4 MB of text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        sequence = group_base = (task.partitionId() if task else 0) << 36
        encode = encoder(tokenizer_file)
        for batch in (p for b in batches for p in pieces(b, limit=BATCH_BYTES)):
            coded = [encode.documents(p.column("text")) for p in pieces(batch, limit=ENCODED_BYTES)]
            ids, n = (np.concatenate(x) for x in zip(*coded))
            first, doc_id = np.cumsum(n) - n, batch.column("doc_id").to_pylist()
            windows = pack(n, sizes)
            groups, rows = step_groups(windows, per_step), []
            for (size, held), group in zip(windows, groups):
                offset = 0
                for doc, at, length in held:
                    a = int(first[doc]) + at
                    rows.append((doc_id[doc], at, length, crc32(ids[a:a + length]), int(n[doc]), sequence, offset,
                                 size if size in sizes else max(sizes), group_base + group))
                    offset += length
                sequence += 1
            group_base += max(groups, default=-1) + 1
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context_size",
                     "step_group"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == "context_size" else pa.int64())
                 for k, c in zip(names, zip(*rows) if rows else [()] * 9)], names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids."""
    return pack_documents(table(spark, root, "documents"), default_file())
