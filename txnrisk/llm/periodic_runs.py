"""Stretches of a text that repeat a sequence of words over and over.

A sparse table of diagonals is followed word by word: each word's earlier
occurrence, told apart by the words that follow it, extends the match of the
diagonal with that distance, and a diagonal that ends with enough repetitions
gives a run at once.

Which earlier occurrence counts depends on the context. In a run with period q,
the nearest earlier place with the same q to 2q - 1 words lies exactly q words
back: any nearer one would give the run a smaller period. So contexts of 1, 2, 4,
... words find every run, each one under the context that its period calls for,
and a word never meets all of its occurrences. Only places that repeat under one
context are looked at under the next, which ordinary text leaves almost none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import Words, mix, pieces

LEAST_WORDS = 6
LEAST_TIMES = 4
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _nearest(key: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``size`` words the distance to the last place before it with the same key, and places whose key repeats."""
    order = np.argsort(key)
    ranked = key[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    many = ~(new & np.append(new[1:], True))
    group = np.sort(np.cumsum(new)[many] << 32 | at[order[many]])  # by key, then by place
    place = group & 0xFFFFFFFF
    back = np.zeros(size, np.int64)
    if len(group):
        again = np.flatnonzero(group[1:] >> 32 == group[:-1] >> 32) + 1
        back[place[again]] = place[again] - place[again - 1]
    return back, np.sort(place)


def find_runs(words: Words, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """All maximal runs as rows of text, start, length and period, sorted in this order.

    A run has at least ``least_words`` words and ``least_times`` (3 or more)
    times its period, which is the smallest that it has.
    """
    if least_times < 3:  # shorter runs have no room for a context behind the first period
        raise ValueError("least_times must be 3 or more")
    n = words.counts()
    text = np.repeat(np.arange(len(n)), n)
    at, width, found = np.arange(len(text)), 1, [np.zeros((0, 4), np.int64)]
    while True:
        shortest = max(least_words, least_times * (width // 2 + 1))
        at = at[(at + width <= words.first[text[at] + 1]) & (n[text[at]] >= shortest)]
        if not len(at):
            break
        back, at = _nearest(words.spans(at, at + width) + mix(text[at].astype(np.uint64)), at, len(text))
        back[(back > width) | (back <= width // 2)] = 0
        edge = np.flatnonzero(np.diff(back, prepend=0, append=0))
        begin, end = edge[:-1], edge[1:]
        period = back[begin] if len(begin) else begin
        length = end - begin + period + width - 1
        keep = (period > 0) & (length >= np.maximum(least_words, least_times * period))
        begin, period, length = begin[keep], period[keep], length[keep]
        found.append(np.stack([text[begin], begin - period - words.first[text[begin]], length, period], axis=1))
        width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """Every document with its runs, and its text with each run cut down to the first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, and each row
    is judged alone, so repeated and null ids are kept. Returns doc_id, n_words,
    runs (start as a word number from 0, length and period in words; by start,
    then period) and collapsed: the words that no run holds after its first
    period, joined by one space. Null, empty and blank texts have no words, no
    runs and an empty ``collapsed``. Words are compared as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            words = Words(batch.column("text"))
            text, start, length, period = find_runs(words, least_words, least_times).T
            first = words.first[text] + start
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, first + period, 1)
            np.add.at(depth, first + length, -1)
            kept = np.cumsum(depth[:-1]) == 0
            raw, begin, end = words.data.tobytes(), words.start[kept].tolist(), words.end[kept].tolist()
            upto = np.concatenate([[0], np.cumsum(kept)])[words.first].tolist()
            texts = [b" ".join([raw[a:b] for a, b in zip(begin[i:j], end[i:j])]) for i, j in zip(upto, upto[1:])]
            ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=batch.num_rows))])
            runs = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), runs, pa.array(texts, pa.binary()).view(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of every document in figures: their number, the one that repeats most, and digests of runs and text.

    Columns: doc_id, n_runs; start, length, period and exponent_milli (length
    over period in thousandths, rounded down) of the run that repeats its period
    most often, ties by start, then period, null without a run; runs_sha256, of
    a line "start,length,period" for each run; and collapsed_sha256.
    """
    more = "r.length * best.period > best.length * r.period"  # exact: no division
    best = F.expr(f"aggregate(runs, runs[0], (best, r) -> if({more}, r, best))")
    lines = F.expr("concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))")
    return (collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
