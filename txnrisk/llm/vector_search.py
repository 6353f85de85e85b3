"""Nearest vectors by cosine, through several indexes over parts of a binary code.

Vectors are rotated so that the signs of their coordinates keep as much of them
as possible, and the signs are their code. A code is cut into bytes, each with an
index of its own. Two codes within a Hamming radius agree closely in at least one
byte, so that probing every index near the query's byte finds every code within
the radius; these are ranked by their exact cosine.

Queries and vectors are split into blocks that meet in one task for each pair, so
neither side has to fit anywhere as a whole. A radius that keeps nearly all true
neighbours can need much probing: with vectors that hardly cluster, most of a
block is probed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

NEIGHBOURS = 5
CODE_BITS = 256
SAMPLE = 5_000
QUERY_BLOCK = 1_024
VECTOR_BLOCK = 8_192
#: Share of the sample's true neighbours that the radius keeps.
KEPT = 0.99


@dataclass
class Coder:
    rotations: np.ndarray  # (dimension, bits)
    radius: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        return np.packbits(unit @ self.rotations > 0, axis=1)


def fit(unit: np.ndarray, bits: int = CODE_BITS, neighbours: int = NEIGHBOURS, kept: float = KEPT, rounds: int = 15) -> Coder:
    """Learn rotations from a sample of unit vectors, and the radius that keeps its true neighbours.

    Each rotation is fitted by turns: take the signs, then the best rotation
    towards them. Codes longer than the dimension use several rotations.
    """
    size = unit.shape[1]
    made = np.random.default_rng(7)
    parts = []
    for _ in range(-(-bits // size)):
        turn, _ = np.linalg.qr(made.normal(size=(size, size)))
        for _ in range(rounds):
            left, _, right = np.linalg.svd(unit.T @ np.where(unit @ turn > 0, 1.0, -1.0))
            turn = left @ right
        parts.append(turn)
    coder = Coder(np.concatenate(parts, axis=1)[:, :bits // 8 * 8], bits)
    codes, some = coder.codes(unit), np.arange(0, len(unit), max(len(unit) // 300, 1))
    if len(unit) > neighbours:
        near = unit[some] @ unit.T
        near[np.arange(len(some)), some] = -2
        best = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
        apart = np.bitwise_count(codes[some][:, None] ^ codes[best]).sum(axis=2)
        coder.radius = int(np.quantile(apart, kept, method="higher"))
    return coder


class ByteIndexes:
    """An index for each byte of the codes: which rows have which value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.sizes = np.stack([np.bincount(c, minlength=256) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        parts = self.codes.shape[1]
        reach, more = divmod(radius, parts)
        found = np.zeros(len(self.codes), bool)
        for part in range(parts):  # were every byte further away than this, the sum would exceed the radius
            limit = reach if part <= more else reach - 1
            if limit >= 0:
                near = np.bitwise_count(np.arange(256, dtype=np.uint8) ^ code[part]) <= limit
                found[self.rows[np.repeat(near, self.sizes[part]), part]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``size``: ``name``, its ids and vectors; and the number of blocks."""
    count = max(-(-vectors.count() // size), 1)

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        flat = rows["vector"].chunk(0).flatten().to_numpy()
        return pa.table({name: rows[name][:1], f"{name}_ids": [rows["id"].to_numpy().tobytes()],
                         f"{name}_vectors": [flat.tobytes()]})

    placed = vectors.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(count)))
    return placed.groupBy(name).applyInArrow(pack, f"{name} long, {name}_ids binary, {name}_vectors binary"), count


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, bits: int = CODE_BITS,
            sample: int = SAMPLE) -> DataFrame:
    """The ``neighbours`` nearest of ``vectors`` for each of ``queries``, both of (id, vector), by cosine.

    Returns query_id, rank from 1, vec_id and score (in double precision, on the
    given vectors); ties go to the smaller id. A row is no neighbour of a query
    with its id. Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do those of another length than most of the
    sample. The code is fitted on ``sample`` rows at most; all rows are indexed.
    """
    def valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & good
                          & F.exists("vector", lambda x: x != 0))

    vectors, queries = valid(vectors), valid(queries)
    some = [r["vector"] for r in vectors.orderBy(F.xxhash64("id")).limit(sample).select("vector").collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not some:
        return vectors.sparkSession.createDataFrame([], schema)
    lengths, times = np.unique([len(v) for v in some], return_counts=True)
    size = int(lengths[times.argmax()])
    known = np.array([v for v in some if len(v) == size])
    coder = fit(known / np.linalg.norm(known, axis=1, keepdims=True), bits, neighbours)
    own, _ = _blocks(vectors.where(F.size("vector") == size), VECTOR_BLOCK, "block")
    asked, count = _blocks(queries.where(F.size("vector") == size), QUERY_BLOCK, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("block_ids", "part_ids"))
                here, there = (np.frombuffer(row[c]).reshape(-1, size) for c in ("block_vectors", "part_vectors"))
                norm, query_norm = np.linalg.norm(here, axis=1), np.linalg.norm(there, axis=1)
                index = ByteIndexes(coder.codes(here / norm[:, None]))
                codes, found = coder.codes(there / query_norm[:, None]), []
                for q, query_id in enumerate(query_ids):
                    radius, rows = coder.radius, np.zeros(0, np.int64)
                    while True:
                        rows = index.within(codes[q], radius)
                        rows = rows[ids[rows] != query_id]
                        if len(rows) >= neighbours or radius >= codes.shape[1] * 8:
                            break
                        radius = min(2 * radius + 1, codes.shape[1] * 8)  # too few within the radius: look further
                    # Row by row, so that equal vectors have equal scores wherever they lie in the block.
                    dot = (here[rows] * there[q]).sum(axis=1)
                    score = np.clip(dot / (norm[rows] * query_norm[q]), -1, 1)
                    best = np.lexsort((ids[rows], -score))[:neighbours]
                    found += [(int(query_id), int(i), float(s)) for i, s in zip(ids[rows[best]], score[best])]
                names = ["query_id", "vec_id", "score"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found) if found else ((), (), ()),
                                                    (pa.int64(), pa.int64(), pa.float64()))], names)

    pairs = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))).join(asked, "part")
    found = (pairs.select("block_ids", "block_vectors", "part_ids", "part_vectors").repartition("block_ids", "part_ids")
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    # At most `neighbours` rows of each block come together here.
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, neighbours).alias("best"))
    return (best.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every one whose id is divisible by 50."""
    vectors = table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where("id % 50 = 0"))
