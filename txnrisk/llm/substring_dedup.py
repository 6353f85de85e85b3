"""Removal of passages that already occur in an earlier document.

Windows of ``width`` consecutive words are compared over the whole corpus.
Runs of windows that share a minimiser (the least hashed word inside the window)
travel as one packed string to the minimiser's bucket, so that a word is
shuffled two to three times instead of ``width`` times. Equal windows have equal minimisers, so each bucket sorts its
windows and finds the first and last document of each one exactly (windows are
told apart by 128 bits of hash).

Skew: equal packed strings are merged before the shuffle, so a passage copied
into a third of all documents costs one row for each task. Words that occur in
very many places are no minimisers, so a frequent line does not draw its
surroundings into one bucket; a window of such words alone takes the least hash
of ``seed_words`` consecutive ones. The way back
from windows to documents is a join on the packed string's hash, whose hot keys
Spark can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .heavy import heavy_slots, slot
from .tables import staged, table
from .words import Words, pieces, ragged

WINDOW_WORDS = 13
SEED_WORDS = 3
#: Rows of packed strings that a task sorts at once, unless one bucket has more.
BUCKET_ROWS = 60_000
NEVER = np.iinfo(np.int64).max


def _least(order: np.ndarray, need: int) -> np.ndarray:
    """The least of each ``need`` neighbours."""
    reach = 1
    while reach < need:  # doubling
        step = min(reach, need - reach)
        order = np.minimum(order[:max(len(order) - step, 0)], order[step:])
        reach += step
    return order


def _runs(words: Words, width: int, seed_words: int, heavy: np.ndarray):
    """Runs of windows with one minimiser: first word, word after the last, minimiser, text."""
    word = words.hashes(2)
    least = _least((word >> np.uint64(1)) | (heavy[slot(word)].astype(np.uint64) << np.uint64(63)), width)
    seed = np.arange(max(len(word) - seed_words + 1, 0))
    phrase = _least(words.spans(seed, seed + seed_words, 2) | np.uint64(1 << 63), width - seed_words + 1)
    order = np.where(least >> np.uint64(63) == 0, least, phrase)
    at, text = words.windows(width)
    if not len(at):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none
    least = order[at] >> np.uint64(32)
    new = np.ones(len(at), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    return at[begin], at[last] + width, least[begin], text[begin]


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, and where each group begins."""
    order = np.argsort(keys[0], kind="stable")
    same = [k[order[1:]] == k[order[:-1]] for k in keys]
    if (same[0] & ~np.logical_and.reduce(same)).any():
        order = np.lexsort(keys[::-1])
        same = [k[order[1:]] == k[order[:-1]] for k in keys]
    new = np.ones(len(order), bool)
    new[1:] = ~np.logical_and.reduce(same)
    return order, np.flatnonzero(new)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _pack(width: int, seed_words: int, heavy: np.ndarray):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            words = Words(batch.column("text"))
            begin, end, bucket, text = _runs(words, width, seed_words, heavy)
            if not len(begin):
                continue
            doc = batch.column("doc_id").to_numpy()[text]
            order, new = _groups(words.spans(begin, end, 0), words.spans(begin, end, 1))
            one, first = order[new], np.minimum.reduceat(doc[order], new)
            raw = words.data.tobytes()
            packed = [raw[a:b] for a, b in zip(words.start[begin[one]].tolist(), words.end[end[one] - 1].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[one].astype(np.uint32).view(np.int32)), pa.array(packed, pa.binary()), pa.array(first),
                 pa.array(np.maximum.reduceat(doc[order], new) - first)], ["bucket", "words", "first_doc", "later"])
    return pack


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole buckets, several at a time, of rows sorted by bucket."""
    held, rows = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        bucket = batch.column("bucket").to_numpy()
        if rows >= BUCKET_ROWS and held[0].column("bucket")[0].as_py() != bucket[-1]:
            cut = int(np.searchsorted(bucket, bucket[-1]))
            if cut or len(held) > 1:
                whole = pa.Table.from_batches(held)
                keep = pa.compute.index(whole["bucket"], pa.scalar(int(bucket[-1]))).as_py()
                yield whole.slice(0, keep)
                held = whole.slice(keep).to_batches()
                rows = whole.num_rows - keep
    if held:
        yield pa.Table.from_batches(held)


def _repeated(width: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _buckets(batches):
            batch = rows.combine_chunks().to_batches()[0]
            words = Words(batch.column("words").view(pa.string()))
            at, row = words.windows(width)
            order, new = _groups(words.spans(at, at + width, 0), words.spans(at, at + width, 1))
            first_doc = batch.column("first_doc").to_numpy()
            first = np.minimum.reduceat(first_doc[row][order], new)
            last = np.maximum.reduceat((first_doc + batch.column("later").to_numpy())[row][order], new)
            size = np.diff(np.append(new, len(order)))
            back = np.empty(len(order), np.int64)
            back[order] = np.repeat(np.where(first < last, first, NEVER), size)
            hit = np.zeros(batch.num_rows, bool)
            hit[row[back != NEVER]] = True
            a, b = words.first[:-1], words.first[1:]
            high, low = words.spans(a, b, 0), words.spans(a, b, 1)
            order, new = _groups(high, low)
            once = np.zeros(batch.num_rows, bool)  # equal strings of several tasks answer once
            once[order[new]] = True
            keep = hit & once
            yield pa.RecordBatch.from_arrays(
                [_signed(high[keep]), _signed(low[keep]), ragged(back[keep[row]], (words.counts() - width + 1)[keep])],
                ["high", "low", "first_docs"])
    return find


def _places(width: int, seed_words: int, heavy: np.ndarray):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            words = Words(batch.column("text"))
            begin, end, _, text = _runs(words, width, seed_words, heavy)
            yield pa.RecordBatch.from_arrays(
                [_signed(words.spans(begin, end, 0)), _signed(words.spans(begin, end, 1)),
                 pa.array(batch.column("doc_id").to_numpy()[text]),
                 pa.array((begin - words.first[text]).astype(np.int32))], ["high", "low", "doc_id", "begin"])
    return place


def _strip(width: int):
    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                words = (text.as_py() or "").encode().split()
                n = len(words)
                if cuts.is_valid:
                    at = cuts.values.to_numpy(zero_copy_only=False)
                    depth = np.zeros(n + 1, np.int64)
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + width, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]
                kept = b" ".join(words)
                out.append((n, n - len(words), kept, hashlib.sha256(kept).hexdigest()))
            n, removed, kept, digest = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).view(pa.string()), pa.array(digest, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])
    return strip


def remove_repeats(docs: DataFrame, width: int = WINDOW_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Drop each word covered by a window that also starts in a document with a smaller id.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_words, n_removed, kept_text (kept words joined by one
    space) and kept_sha256. Windows are judged on the input texts. Null and
    empty texts have no words; a text of fewer than ``width`` words, and a
    passage that repeats only inside its own document, is kept. Rows without a
    doc_id cannot be ordered and are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())

    def single(batch):
        return np.concatenate([np.zeros(0, np.uint64), *(Words(p.column("text")).hashes(2) for p in pieces(batch))])

    heavy = heavy_slots(docs.select("text"), single, 4)
    packed = docs.mapInArrow(_pack(width, seed_words, heavy), "bucket int, words binary, first_doc long, later long")
    repeated = staged(packed.repartition("bucket").sortWithinPartitions("bucket")
                      .mapInArrow(_repeated(width), "high long, low long, first_docs array<long>"), "repeats")
    places = docs.mapInArrow(_places(width, seed_words, heavy), "high long, low long, doc_id long, begin int")
    cuts = (places.join(repeated, ["high", "low"])
            .select("doc_id", F.expr("filter(transform(first_docs, (d, i) -> if(d < doc_id, begin + i, -1)),"
                                     " i -> i >= 0)").alias("cuts"))
            .where(F.size("cuts") > 0)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("cuts")).alias("cuts")))
    return (docs.join(staged(cuts, "cuts"), "doc_id", "left")
            .mapInArrow(_strip(width), "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 13 words that an earlier document has."""
    return remove_repeats(table(spark, root, "documents")).drop("kept_text")
