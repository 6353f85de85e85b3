import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pytest

from txnrisk.llm.components import components
from txnrisk.llm.jaccard_join import _possible, _sets, near_duplicates


def plain(rows, width=4, percent=85):
    """All pairs of sets, compared one by one."""
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[j:j + width]) for j in range(max(len(w) - width + 1, 1))} if w else set()
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i), links[i]) for i in sets}


@pytest.mark.parametrize("chunk", [1 << 16, 600])
def test_equals_all_pairs(documents, chunk):
    made = random.Random(3)
    vocabulary = [f"W{i}ß" for i in range(60)]
    common = made.choices(vocabulary, k=80)
    texts = [None, "", "  ", "one", "One", "one two", "one  TWO\n", "a b c d", "A B C D", "é É", "É É"]
    for base in range(12):
        words = made.choices(vocabulary, k=made.randint(5, 120)) + (common if base % 3 == 0 else [])
        for _ in range(made.randint(1, 14)):
            copy = list(words)
            for _ in range(made.randint(0, 5)):
                copy[made.randrange(len(copy))] = made.choice(vocabulary)
            texts.append(made.choice([" ", "\n"]).join(copy))
    texts += [texts[-1]] * 20 + ["same words " * 2000] * 2
    rows = [(5 * i % 997, t) for i, t in enumerate(texts)]
    got = near_duplicates(documents(rows), chunk_shingles=chunk).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == plain(rows)
    assert len(got) == len(rows)


def test_long_near_copies_link_once(documents):
    # Two chunks for each pair of copies; about every second pair has both in one of them.
    rows = []
    for pair in range(8):
        words = [f"p{pair}w{i}" for i in range(403)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:-1], "other"]))]
    got = near_duplicates(documents(rows), chunk_shingles=400).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == plain(rows)


def test_many_sets_with_one_token_need_few_links():
    # Three groups of near copies, and sets of their own, all with one token.
    made = np.random.default_rng(5)
    groups = [made.integers(0, 9, 64) for _ in range(3)] + [made.integers(0, 9, 64) for _ in range(40)]
    member = np.sort(np.append(np.repeat(np.arange(3), 500), np.arange(3, 43)))
    bins = [groups[g].copy() for g in member]
    for b in bins:
        b[made.integers(0, 64, 2)] += 1
    columns = {"token": [7] * len(bins), "doc_id": range(len(bins)), "n_shingles": [int(b.sum()) for b in bins],
               "bins": [b.astype(np.uint8).tobytes() for b in bins]}
    rows = pa.RecordBatch.from_pydict({k: list(v) for k, v in columns.items()})
    links = [(x, y) for b in _possible(85)([rows]) for x, y in zip(*(c.to_pylist() for c in b.columns))]
    assert len(links) < len(bins)
    root = list(range(len(bins)))
    for _ in range(len(groups)):
        for x, y in links:
            root[x] = root[y] = min(root[x], root[y])
    assert root == [int(np.flatnonzero(member == g)[0]) for g in member]


def test_very_long_near_copies_need_little_memory():
    words = [f"w{i}" for i in range(200_000)]
    texts = pa.array([" ".join(words), " ".join([*words[:-5_000], *(f"x{i}" for i in range(5_000))])])
    docs = pa.RecordBatch.from_arrays([pa.array([1, 2]), texts], ["doc_id", "text"])
    tracemalloc.start()
    sets = pa.Table.from_batches(_sets(5, 80, np.zeros(1 << 20, bool))([docs]))
    tokens = sets["rare"].combine_chunks()
    postings = pa.table({"token": tokens.flatten(), "at": np.repeat([0, 1], pa.compute.list_value_length(tokens))}).sort_by("token")

    def batches():  # as Spark sends them, with the bins of its set beside each token
        for part in postings.to_batches(max_chunksize=10_000):
            own = sets.select(["doc_id", "n_shingles", "bins"]).take(part["at"]).combine_chunks().to_batches()[0]
            yield pa.RecordBatch.from_arrays([part["token"], own["doc_id"], own["n_shingles"], own["bins"]],
                                             ["token", "doc_id", "n_shingles", "bins"])

    links = {pair for b in _possible(80)(batches()) for pair in zip(*(c.to_pylist() for c in b.columns))}
    peak = tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()
    tracemalloc.stop()
    assert links == {(1, 2)}
    assert peak < 500 << 20


def test_no_documents(documents):
    assert near_duplicates(documents([("0", "")][:0])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 2)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(20, 60)]}
