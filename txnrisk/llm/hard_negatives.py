"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are inner products. A vector with one more component, chosen so that all
vectors get the same length, has an angle to a query that orders rows as the
inner product does, and angles obey the triangle inequality. So candidates are
held in cover trees: the rows below a node lie within its covering angle, which
shrinks from level to level, and this bounds all their inner products with a
query. A search takes the node with the greatest bound first, skips nodes that
lie outside every window of scores that still lacks rows, and computes exact
scores at the leaves.

Rows are dealt over blocks by their id, each with a tree of its own. Some blocks
and a part of the anchors meet in one task, so neither side has to fit anywhere as
a whole. The work can grow with anchors times rows, as for any exact search over
vectors that hardly cluster; what is shuffled stays small beside it, since a row is
copied once for 16,384 anchors and an anchor once for 16 blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged

POSITIVES = 5
NEGATIVES = 5
#: Least and greatest score of a negative, in hundredths of the positive's score.
WINDOW = (80, 100)
SCALE = 256
ROW_BLOCK = 8_192
ANCHOR_PART = 16_384
#: Blocks that meet a part of the anchors in one task; fewer while there are fewer than LEAST_CELLS tasks.
CELL_BLOCKS = 16
LEAST_CELLS = 64
LEAF_ROWS = 1_024
CHILDREN = 16
#: Rows nearer than this angle are not parted.
SAME = 1e-6
NODE = np.dtype([("centre", "i4"), ("begin", "i4"), ("end", "i4"), ("child", "i4"), ("children", "i4"), ("angle", "f8")])


def _angles(vectors: np.ndarray, added: np.ndarray, one: int, length: float) -> np.ndarray:
    """Angles between the lengthened vectors and one of them."""
    return np.arccos(np.clip((vectors @ vectors[one] + added * added[one]) / length**2, -1, 1))


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the rows in which each node's lie together, and the nodes (``NODE``), the root first.

    A node's children are centred on rows far apart: the first is the node's own
    centre, each further one lies further from those before it than nine tenths of
    the rows. (The very furthest would be a lone row each time.) Every row goes to
    its nearest centre.
    """
    square = (vectors * vectors).sum(axis=1)
    length = np.sqrt(square.max(initial=1))
    added = np.sqrt(square.max(initial=1) - square)
    order = np.arange(len(vectors))
    nodes = [(0, 0, len(vectors), 0, 0, float(_angles(vectors, added, 0, length).max()))]
    at = 0
    while at < len(nodes):
        centre, begin, end, _, _, angle = nodes[at]
        if end - begin > LEAF_ROWS and angle > SAME:
            rows = order[begin:end]
            own = int(np.flatnonzero(rows == centre)[0])
            near = _angles(vectors[rows], added[rows], own, length)
            near[own] = 0
            owner, centres = np.zeros(len(rows), np.int64), [centre]
            while len(centres) < min(CHILDREN, 1 + 2 * len(rows) // LEAF_ROWS) and near.max() > SAME:
                far = int(np.argpartition(near, len(near) * 9 // 10)[len(near) * 9 // 10])
                if near[far] <= SAME:
                    far = int(near.argmax())
                apart = _angles(vectors[rows], added[rows], far, length)
                apart[far] = 0
                owner[apart < near] = len(centres)
                near = np.minimum(near, apart)
                centres.append(int(rows[far]))
            by = np.argsort(owner, kind="stable")
            order[begin:end] = rows[by]
            ends = begin + np.cumsum(np.bincount(owner, minlength=len(centres)))
            nodes[at] = (centre, begin, end, len(nodes), len(centres), angle)
            reach = np.zeros(len(centres))
            np.maximum.at(reach, owner, near)
            nodes += [(c, int(e - n), int(e), 0, 0, float(r))
                      for c, e, n, r in zip(centres, ends, np.bincount(owner, minlength=len(centres)), reach)]
        at += 1
    made = np.array(nodes, NODE)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    made["centre"] = place[made["centre"]]
    return order, made


class CoverTree:
    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray):
        self.ids, self.labels, self.vectors, self.nodes = ids, labels, vectors, nodes
        self.centres = vectors[nodes["centre"]]
        self.length = np.sqrt((vectors * vectors).sum(axis=1).max(initial=1))

    def search(self, query: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray, count: int,
               found: list[list[tuple[float, int]]]) -> None:
        """Add to ``found``, for each window of scores, its first ``count`` wanted rows as (-score, id).

        Higher scores come first, ties by id. ``found`` holds what other trees
        gave; ``low`` is raised to the least score that can still enter.
        """
        nodes = self.nodes
        size = max(float(np.sqrt(query @ query)), 1.0) * self.length
        slack = 1e-6 * size  # more than rounding can add to a bound
        heap: list[tuple[float, float, int]] = []

        def push(begin: int, end: int) -> None:
            turn = np.arccos(np.clip(self.centres[begin:end] @ query / size, -1, 1))
            reach = nodes["angle"][begin:end]
            upper = size * np.cos(np.maximum(turn - reach, 0)) + slack
            lower = size * np.cos(np.minimum(turn + reach, np.pi)) - slack
            for node in np.flatnonzero((upper >= low.min()) & (lower <= high.max())).tolist():
                heappush(heap, (-upper[node], lower[node], begin + node))

        push(0, 1)
        while heap:
            upper, lower, node = heappop(heap)
            if -upper < low.min():
                break
            windows = np.flatnonzero((low <= -upper) & (high >= lower))
            if not len(windows):
                continue
            _, begin, end, child, children, _ = nodes[node].tolist()
            if children:
                push(child, child + children)
                continue
            score = self.vectors[begin:end] @ query
            rows = np.flatnonzero((score >= low.min()) & wanted[begin:end])
            if not len(rows):
                continue
            far, ids = -score[rows], self.ids[begin:end][rows]
            order = np.lexsort((ids, far))
            far, ids = far[order], ids[order]
            for w in windows.tolist():  # of a window, only its first rows can count
                a = int(np.searchsorted(far, -high[w]))
                b = min(int(np.searchsorted(far, -low[w], "right")), a + count)
                if a < b:
                    found[w] = sorted(found[w] + list(zip(far[a:b].tolist(), ids[a:b].tolist())))[:count]
                    if len(found[w]) == count:
                        low[w] = max(low[w], -found[w][-1][0])


def _tree_rows(rows: pa.Table) -> pa.Table:
    """One row for a block: its ids, labels and vectors in the tree's order, and the tree."""
    rows = rows.combine_chunks()
    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
    vectors = rows["vector"].chunk(0).flatten().to_numpy().reshape(len(ids), -1)
    order, nodes = build_tree(vectors)
    return pa.table({"block": rows["block"][:1], **{name: pa.array([x.tobytes()], pa.binary()) for name, x in (
        ("ids", ids[order]), ("labels", labels[order]), ("vectors", vectors[order]), ("nodes", nodes))}})


def _finder(count: int, window: tuple[int, int] | None):
    """The search of one task: of anchors' own labels without ``window``, else of others within it."""
    def find(blocks: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(blocks) or not len(anchors):
            return pa.table({name: pa.array([], pa.int64()) for name in FOUND})
        anchors = anchors.combine_chunks()
        queries = anchors["vector"].chunk(0).flatten().to_numpy().reshape(len(anchors), -1)
        asked = []
        for at, own in enumerate(anchors["positives"].to_pylist() if window else [[{"id": None, "score": None}]] * len(anchors)):
            score = [p["score"] for p in own]
            low = np.array([-(-window[0] * s // 100) if window else -np.inf for s in score], float)
            high = np.array([window[1] * s // 100 if window else np.inf for s in score], float)
            low[low > high] = np.inf  # an empty window
            asked.append((queries[at], own, low, high, [[] for _ in own]))
        ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        for row in blocks.select(["ids", "labels", "vectors", "nodes"]).to_pylist():
            block = np.frombuffer(row["ids"], np.int64)
            tree = CoverTree(block, np.frombuffer(row["labels"], np.int64),
                             np.frombuffer(row["vectors"]).reshape(len(block), -1), np.frombuffer(row["nodes"], NODE))
            for anchor, label, (query, _, low, high, found) in zip(ids, labels, asked):
                if len(low):
                    wanted = tree.labels != label if window else (tree.labels == label) & (tree.ids != anchor)
                    tree.search(query, wanted, low, high, count, found)
        rows = [(anchor, p["id"], p["score"], other, int(-far)) for anchor, (_, own, _, _, found) in zip(ids.tolist(), asked)
                for p, best in zip(own, found) for far, other in best]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(FOUND, zip(*rows) if rows else [[]] * 5)})
    return find


FOUND = ("anchor_id", "positive_id", "positive_score", "id", "score")


def _first(found: DataFrame, count: int, *keys: str) -> DataFrame:
    """The first ``count`` rows found for each key, as an array ``best`` of far (-score) and id."""
    # Each task has sent at most `count` rows for a key.
    return found.groupBy(*keys).agg(F.slice(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("far"), "id"))), 1, count).alias("best"))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW, scale: int = SCALE) -> DataFrame:
    """Hard negatives among ``rows`` (id, label, vector) for each of the anchors and each of their positives.

    ``anchors`` (id) names rows. Components are rounded down to 1/``scale`` and
    scores are inner products in units of its square, so they are whole numbers
    and equal on every machine (below 2**53). An anchor's positives are its
    ``positives`` highest-scoring other rows of its label; a positive's negatives
    are the ``negatives`` highest-scoring rows of other labels whose score is
    ``window`` hundredths of the positive's. Ties go to the smaller id; where
    there are fewer, all are returned, and an anchor without any has no row.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and
    negative_score. Rows take no part when their id, label or vector is null, when
    a component is null or not finite, or when the vector is empty or of another
    length than most. Ids are unique; other columns are ignored.
    """
    spark = rows.sparkSession
    vector = F.col("vector").cast("array<double>")
    rows = (rows.select(F.col("id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))
            .where("id is not null and label is not null and size(vector) > 0")
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if sizes is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("vector") == sizes["size"])
    count = -(-sizes["count"] // ROW_BLOCK)
    cells = min(count, max(LEAST_CELLS, -(-count // CELL_BLOCKS)))
    trees = staged(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count))).groupBy("block").applyInArrow(
        _tree_rows, "block long, ids binary, labels binary, vectors binary, nodes binary"), "cover-trees")
    asked = staged(rows.join(anchors.select("id").distinct(), "id", "left_semi"), "anchors")
    parts = max(-(-asked.count() // ANCHOR_PART), 1)

    def search(asked: DataFrame, count: int, window: tuple[int, int] | None) -> DataFrame:
        left = (trees.withColumn("cell", F.col("block") % cells)
                .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
        right = (asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                 .withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)).cast("array<long>"))))
        return left.groupBy("part", "cell").cogroup(right.groupBy("part", "cell")).applyInArrow(
            _finder(count, window), ", ".join(f"{name} long" for name in FOUND))

    own = _first(search(asked, positives, None), positives, "anchor_id").select(
        F.col("anchor_id").alias("id"), F.transform("best", lambda p: F.struct(
            p["id"].alias("id"), (-p["far"]).alias("score"))).alias("positives"))
    asked = staged(asked.join(own, "id"), "anchors-with-positives")
    return (_first(search(asked, negatives, window), negatives, "anchor_id", "positive_id", "positive_score")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode("best").alias("at", "hit"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("negative_id"),
                    "positive_score", (-F.col("hit.far")).alias("negative_score")))
