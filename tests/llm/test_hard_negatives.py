import math

import numpy as np
import pytest

from txnrisk.llm import hard_negatives
from txnrisk.llm.hard_negatives import build_tree, mine

SCHEMA = "id long, label int, vector array<float>"


def plain(rows, anchors):
    """All inner products of all pairs."""
    good = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in sorted(set(anchors) & set(good)):
        label, v = good[a]
        score = {i: sum(x * y for x, y in zip(v, w)) for i, (_, w) in good.items()}
        order = sorted(good, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != a and good[i][0] == label][:5]:
            near = [i for i in order if good[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(near[:5])]
    return sorted(out)


def made_up(n, groups):
    made = np.random.default_rng(n)
    centres = made.normal(size=(groups, 8))
    rows = [(int(i), int(made.integers(4)), [float(x) for x in (
        centres[made.integers(groups)] + made.normal(size=8) * 0.3) * 0.3]) for i in range(n)]
    rows += [(n + i, i % 4, rows[7][2]) for i in range(200)]  # a large group of equal vectors
    return rows + [(n + 300, None, [0.1] * 8), (n + 301, 1, None), (n + 302, 1, [float("nan")] * 8), (n + 303, 1, [0.0] * 8),
                   (n + 304, 2, [None] * 8), (n + 305, 2, [0.1]), (n + 306, 9, [0.2] * 8), (n + 307, 1, [-0.4] * 8)]


@pytest.mark.parametrize("blocks", [(8192, 16384), (150, 20)])
def test_equals_all_inner_products(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_PART", blocks[1])
    rows = made_up(1_000, 12)
    anchors = [*range(0, 1_320, 20), 1_303, 1_306, 1_307, 5_000]
    got = mine(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "id part", "id cell"),
               spark.createDataFrame([(a,) for a in anchors * 2], "id long"))
    want = plain(rows, anchors)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 500


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine(none, none).count() == 0
    one = spark.createDataFrame([(1, 1, [0.5])], SCHEMA)
    assert mine(one, none).count() == 0 and mine(one, one).count() == 0


def test_every_row_lies_within_its_nodes():
    vectors = np.floor(np.random.default_rng(1).normal(size=(3_000, 8)) * 100)
    order, nodes = build_tree(vectors)
    vectors = vectors[order]
    square = (vectors**2).sum(axis=1)
    full = np.column_stack([vectors, np.sqrt(square.max() - square)]) / np.sqrt(square.max())
    leaves = np.zeros(len(vectors), int)
    for node in nodes:
        rows = full[node["begin"]:node["end"]]
        assert (np.arccos(np.clip(rows @ full[node["centre"]], -1, 1)) <= node["angle"] + 1e-6).all()
        leaves[node["begin"]:node["end"]] += node["children"] == 0
    assert sorted(order) == list(range(3_000)) and (leaves == 1).all()
