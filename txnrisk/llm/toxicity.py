"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the risk on clean text is estimated
as the risk on unlabelled text less the share that toxic text contributes to it
(its class prior), and is kept from falling below zero, where a model would only
memorise its examples. No example has to be confirmed as clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from .folds import in_fold
from .tables import hashed_sample, schema_with, table
from .words import NO_LETTER, Words, mix, pieces

FEATURE_BITS = 18
BEGINNINGS = (4, 5, 6, 7)
#: Most rows of each kind that the driver receives for training, as hashed words.
TOXIC_ROWS = 4_000
OTHER_ROWS = 12_000
THRESHOLD = 0.7


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text, and their numbers.

    Words are letters only, without case of A to Z. Beginnings of BEGINNINGS
    bytes stand for the forms of a word.
    """
    words = Words(column, lower=True, gaps=NO_LETTER)
    text = np.repeat(np.arange(len(column)), words.counts())
    size, letter = words.end - words.start, np.append(words.data, np.zeros(max(BEGINNINGS), np.uint8))
    codes, texts = [words.hashes()], [text]
    for n in BEGINNINGS:
        long = np.flatnonzero(size > n)
        value = np.full(len(long), n, np.uint64)
        for k in range(n):
            value = value << np.uint64(8) | letter[words.start[long] + k].astype(np.uint64)
        codes.append(mix(value))
        texts.append(text[long])
    pair = np.concatenate(texts) << FEATURE_BITS | (np.concatenate(codes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pair = np.sort(pair)
    pair = pair[np.append(True, pair[1:] != pair[:-1])] if len(pair) else pair
    return pair & (1 << FEATURE_BITS) - 1, np.bincount(pair >> FEATURE_BITS, minlength=len(column))


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        code, n = features(column)
        total = np.concatenate([[0.0], np.cumsum(self.weights[code], dtype=np.float64)])
        ends = np.cumsum(n)
        return _sigmoid(total[ends] - total[ends - n] + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _collect(texts: DataFrame, rows: int, among: DataFrame | None = None) -> list[np.ndarray]:
    """Features of at most ``rows`` texts, taken in a hashed order of the ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            code, n = features(batch.column("text"))
            parts = np.split(code.astype(np.int32), np.cumsum(n)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary())], ["codes"])
    some = hashed_sample(texts, rows, among).select("text")
    return [np.frombuffer(r.as_buffer(), np.int32) for r in some.mapInArrow(run, "codes binary").toArrow()["codes"]]


def _parts(rows: list[np.ndarray], size: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed words of some rows at a time, and the row of each."""
    for at in range(0, len(rows), size):
        some = rows[at:at + size]
        yield np.concatenate(some), np.repeat(np.arange(at, at + len(some)), [len(r) for r in some])


def fit(toxic: list[np.ndarray], other: list[np.ndarray], prior: float, steps: int = 300, rate: float = 0.1,
        decay: float = 1e-4) -> Model:
    """Minimise the non-negative risk of a linear model over sets of hashed words.

    Words take part that are in at least five toxic texts, and whose texts are
    toxic in at least half of all cases by the prior. Without toxic examples every score is the prior.
    """
    prior = float(np.clip(prior, 0.001, 0.5))
    empty = Model(np.zeros(1 << FEATURE_BITS), float(np.log(prior / (1 - prior))))
    if not toxic or not other:
        return empty
    share = [sum(np.bincount(code, minlength=1 << FEATURE_BITS) for code, _ in _parts(rows)) for rows in (toxic, other)]
    chosen = np.flatnonzero((share[0] >= 5) & (share[0] / len(toxic) > 0.5 / prior * (share[1] + 1) / len(other)))
    if not len(chosen):
        return empty
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    sides = []
    for rows in (toxic, other):
        kept = [(place[code[hit]], row[hit]) for code, row in _parts(rows) for hit in [place[code] >= 0]]
        sides.append((*(np.concatenate(x) for x in zip(*kept)), len(rows)))
    weights, bias = np.zeros(len(chosen)), empty.bias
    mean, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    for step in range(1, steps + 1):
        p, u = (_sigmoid(np.bincount(row, weights[code], n) + bias) for code, row, n in sides)
        # Logistic loss: of a toxic text -log s, of a clean one -log(1 - s).
        clean = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        if clean >= 0:
            pull_p, pull_u = -prior * (1 - p) - prior * p, u
        else:  # step back until the clean risk is no longer negative
            pull_p, pull_u = prior * p, -u
        slope = np.zeros(len(chosen) + 1)
        for (code, row, n), pull in zip(sides, (pull_p, pull_u)):
            slope[:-1] += np.bincount(code, pull[row] / n, len(chosen))
            slope[-1] += pull.mean()
        slope[:-1] += decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    full = np.zeros(1 << FEATURE_BITS)
    full[chosen] = weights
    return Model(full, float(bias))


def train(docs: DataFrame, labels: DataFrame, toxic_rows: int = TOXIC_ROWS, other_rows: int = OTHER_ROWS) -> Model:
    """A model from the texts of ``docs`` and the rows of ``labels`` (doc_id, toxic) that are 1.

    The prior is the share of toxic rows among those labelled. At most
    ``toxic_rows`` toxic and ``other_rows`` unlabelled texts are used, chosen by
    a hash of their ids.
    """
    docs = docs.select("doc_id", "text").where("text is not null")
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    prior = marked.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    toxic = docs.select("doc_id").join(marked.where("toxic = 1"), "doc_id", "left_semi")
    return fit(_collect(docs, toxic_rows, toxic), _collect(docs, other_rows), 0.1 if prior is None else prior)


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on); null text is empty."""
    names = [c for c in docs.columns if c not in ("score", "predicted")]
    docs = docs.select(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            value = model.score(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(value), pa.array((value >= threshold).astype(np.int32))],
                [*names, "score", "predicted"])
    return docs.mapInArrow(run, schema_with(docs, score=DoubleType(), predicted=IntegerType()))


def without_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            yield batch.filter(pa.array(model.score(batch.column("text")) < threshold))
    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; labels of one id in three are held out from training."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = train(docs, labels.where(~in_fold("doc_id", 3, 1)))
    return score(docs.select("doc_id", "text", in_fold("doc_id", 3, 1).alias("held_out")), model).drop("text")
