"""Links between documents whose sets of word shingles are nearly equal.

Two sets whose Jaccard similarity reaches the threshold share a token among the
first few of each, whatever order the tokens are put in. Several orders are
used. In all of them, tokens that are frequent in the corpus come last, and the
rest are in a hashed order of its own.

1. Equal sets are one set with a number of copies from here on.
2. Sets that share a prefix token under the first order, and that neither their
   sizes nor their counts of tokens in hashed bins keep apart, belong to one block.
   Sets that are made of frequent tokens almost wholly meet at those tokens.
3. In a block, pairs must share prefix tokens under every order; those left are
   verified by their exact overlap.

All filters are exact: no link is lost. A block of any size is split into
chunks, and each pair of chunks is a task's work; a task returns a few rows for
each set, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import components
from .heavy import heavy_slots, slot
from .tables import staged, table
from .words import Words, mix, pieces, ragged

SHINGLE_WORDS = 4
PERCENT = 85
ORDERS = 3
#: The least and the greatest number of bins that the tokens of a set are counted into. The counts travel with each
#: prefix token, so they stay small beside a long text; sets over some 10,000 tokens are hardly kept apart by them.
BINS, MOST_BINS = 64, 1_024
#: Bytes of postings that a task compares at once, unless one token has more.
TABLE_BYTES = 16 << 20
HEAVY_BITS = 20
#: Sets with one prefix token whose pairs are listed; more are linked without listing them.
PAIRED_SETS = 100
#: Shingles in a chunk of a block.
CHUNK_SHINGLES = 1 << 16


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, and their numbers.

    A text of fewer than ``width`` words has its whole sequence as one shingle.
    """
    words = Words(column, lower=True)
    n = np.where(words.counts() > 0, np.maximum(words.counts() - width + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - words.first[:-1], n)
    token = words.spans(at, np.minimum(at + width, words.first[text + 1]))
    order = np.argsort(token)
    order = order[np.argsort(text[order].astype(np.uint16 if len(n) < 1 << 16 else np.int64), kind="stable")]
    token, text = token[order], text[order]
    new = np.ones(len(token), bool)
    new[1:] = (token[1:] != token[:-1]) | (text[1:] != text[:-1])
    return token[new], np.bincount(text[new], minlength=len(n))


def prefixes(token: np.ndarray, sizes: np.ndarray, heavy: np.ndarray, order: int,
             percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The first tokens of each set under one order: enough that similar sets share one."""
    rank = (mix(token + np.uint64(order * 1_000_003)) >> np.uint64(1)) | (
        heavy[slot(token, HEAVY_BITS)].astype(np.uint64) << np.uint64(63))
    sets = np.repeat(np.arange(len(sizes)), sizes)
    by = np.argsort(rank)
    by = by[np.argsort(sets[by].astype(np.uint16 if len(sizes) < 1 << 16 else np.int64), kind="stable")]
    place = np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    length = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
    return token[by[place < np.repeat(length, sizes)]], length


def bin_counts(sizes: np.ndarray) -> np.ndarray:
    """Into how many bins the tokens of sets are counted: a power of two, about one for eight tokens."""
    return np.minimum(BINS << np.ceil(np.log2(np.maximum(sizes / (8 * BINS), 1))).astype(np.int64), MOST_BINS)


def _sum(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``sizes`` values."""
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _sets(width: int, percent: int, heavy: np.ndarray):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            token, sizes = shingles(batch.column("text"), width)
            first, length = prefixes(token, sizes, heavy, 0, percent)
            frequent = heavy[slot(first, HEAVY_BITS)]
            owner = np.repeat(np.arange(len(sizes)), length)
            bins = bin_counts(sizes)
            total = np.bincount(np.repeat(np.cumsum(bins) - bins, sizes)
                                + (token % np.repeat(bins, sizes).astype(np.uint64)).astype(np.int64),
                                minlength=int(bins.sum()))
            raw, ends = np.minimum(total, 255).astype(np.uint8).tobytes(), np.cumsum(bins).tolist()
            signed = first.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes.astype(np.int64)),
                 pa.array(_sum(mix(token), sizes).view(np.int64)),
                 pa.array(_sum(mix(token ^ np.uint64(0xA5A5A5A5A5A5A5A5)), sizes).view(np.int64)),
                 ragged(signed[~frequent], np.bincount(owner[~frequent], minlength=len(sizes))),
                 ragged(signed[frequent], np.bincount(owner[frequent], minlength=len(sizes))),
                 pa.array([raw[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                ["doc_id", "n_shingles", "high", "low", "rare", "frequent", "bins"])
    return build


def _whole_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by token, in tables that do not part a token."""
    held: list[pa.RecordBatch] = []
    for batch in (b.slice(at, 4_096) for b in batches for at in range(0, b.num_rows, 4_096)):
        held.append(batch)
        if sum(b.nbytes for b in held) >= TABLE_BYTES:
            whole = pa.Table.from_batches(held)
            token = whole["token"].to_numpy()
            cut = int(np.flatnonzero(token != token[-1])[-1]) + 1 if token[0] != token[-1] else 0
            if cut:
                yield whole.slice(0, cut)
            held = whole.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Postings whose token at least two sets have."""
    for rows in _whole_tokens(batches):
        token = rows["token"].to_numpy()
        same = np.zeros(len(token) + 1, bool)
        same[1:-1] = token[1:] == token[:-1]
        yield from rows.filter(pa.array(same[:-1] | same[1:])).combine_chunks().to_batches()


def _apart(bins: list[bytes], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least number of tokens that only one set of each pair has, from their bins."""
    size = np.array([len(x) for x in bins])
    level, least = np.minimum(size[a], size[b]), np.zeros(len(a), np.int64)
    for width in np.unique(level):
        rows = np.flatnonzero((size == width) | (size == 2 * width))
        place = np.zeros(len(size), np.int64)
        place[rows] = np.arange(len(rows))
        folded = np.stack([np.frombuffer(bins[r], np.uint8).reshape(-1, width).sum(axis=0, dtype=np.int16)
                           for r in rows])
        pairs = np.flatnonzero(level == width)
        for part in np.array_split(pairs, len(pairs) * int(width) // (1 << 22) + 1):
            least[part] = np.abs(folded[place[a[part]]] - folded[place[b[part]]]).sum(axis=1)
    return least


def _near(n: np.ndarray, bins: list[bytes], a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets their bins do not keep apart."""
    total = n[a] + n[b]
    return _apart(bins, a, b) <= total - 2 * -(-percent * total // (100 + percent))


def _spanning(n: np.ndarray, bins: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links than sets that connect the same sets as all possible pairs do.

    Each set is compared once with those that nothing has reached yet, so a
    group of near copies takes about one comparison for each of them.
    """
    left, reached, found = np.arange(len(n)), [], [np.zeros((2, 0), np.int64)]
    while len(left):
        if reached:
            one = reached.pop()
        else:
            one, left = left[0], left[1:]
        some = np.flatnonzero(100 * np.minimum(n[left], n[one]) >= percent * np.maximum(n[left], n[one]))
        if len(some):
            held = [bins[one], *(bins[i] for i in left[some])]
            size, other = n[np.append(one, left[some])], np.arange(1, len(some) + 1)
            some = some[_near(size, held, np.zeros(len(some), np.int64), other, percent)]
            found.append(np.stack([np.full(len(some), one), left[some]]))
            reached += left[some].tolist()
            left = np.delete(left, some)
    return tuple(np.concatenate(found, axis=1))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least of the items 0 to n - 1 that the links ``a``, ``b`` connect each one with."""
    root = np.arange(n)
    while True:
        least, before = np.minimum(root[a], root[b]), root.copy()
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _possible(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links that connect all sets with a common token that sizes and bins do not keep apart.

        A table of postings gives at most one link for each of its sets.
        """
        for rows in _whole_tokens(batches):
            token = rows["token"].to_numpy()
            # A set is held once, however many of its tokens are here.
            doc, first, own = np.unique(rows["doc_id"].to_numpy(), return_index=True, return_inverse=True)
            sets = rows.select(["n_shingles", "bins"]).take(first)
            n, bins = sets["n_shingles"].to_numpy(), sets["bins"].to_pylist()
            begin = np.flatnonzero(np.append(True, token[1:] != token[:-1]))
            size = np.diff(np.append(begin, len(token)))
            done: set[bytes] = set()
            links = [np.zeros((2, 0), np.int64)]
            for at, many in zip(begin[size > PAIRED_SETS].tolist(), size[size > PAIRED_SETS].tolist()):
                group = np.sort(own[at:at + many])
                if group.tobytes() not in done:  # near copies meet at many tokens
                    done.add(group.tobytes())
                    links.append(group[np.stack(_spanning(n[group], [bins[i] for i in group], percent))])
            few = np.repeat(size <= PAIRED_SETS, size)
            token, own = token[few], own[few]
            found = [np.zeros(0, np.int64)]
            for step in range(1, len(token)):
                at = np.flatnonzero(token[step:] == token[:-step])
                if not len(at):
                    break
                a, b = np.minimum(own[at], own[at + step]), np.maximum(own[at], own[at + step])
                similar = 100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])
                found.append(np.unique(a[similar] * len(doc) + b[similar]))
            a, b = np.divmod(np.unique(np.concatenate(found)), len(doc))
            links.append(np.stack([a, b])[:, _near(n, bins, a, b, percent)])
            root = _roots(len(doc), *np.concatenate(links, axis=1))
            linked = np.flatnonzero(root != np.arange(len(doc)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[root[linked]]), pa.array(doc[linked])], ["a", "b"])
    return compare


def _verify(width: int, percent: int, orders: int, heavy: np.ndarray):
    def overlap(one: np.ndarray, token: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return _sum(one[token].astype(np.int64), sizes)

    def verify(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        """Links between the sets of two chunks, or within one: each set's least partner and its links."""
        rows, within = rows.combine_chunks(), key[1] == key[2]
        doc, side, copies = (rows[c].to_numpy() for c in ("doc_id", "side", "copies"))
        token, n = shingles(rows["text"].chunk(0), width)
        firsts = [prefixes(token, n, heavy, k, percent) for k in range(orders)]
        names, token = np.unique(token, return_inverse=True)
        firsts = [(np.searchsorted(names, t), size) for t, size in firsts]
        ends = [np.concatenate([[0], np.cumsum(size)]) for _, size in firsts]
        begin = np.concatenate([[0], np.cumsum(n)])
        mark = np.zeros(len(names), bool)
        root, links = np.arange(len(doc)), np.zeros(len(doc), np.int64)
        for i in np.flatnonzero(side == side.min()):  # two chunks of which one has no set give no link
            other = np.arange(len(doc)) > i if within else side != side[i]
            for (first, size), end in zip(firsts, ends):
                if not other.any():
                    break
                own = first[end[i]:end[i + 1]]
                mark[own] = True
                other &= overlap(mark, first, size) > 0
                mark[own] = False
            if not other.any():
                continue
            own = token[begin[i]:begin[i + 1]]
            mark[own] = True
            common = overlap(mark, token, n)
            mark[own] = False
            linked = np.flatnonzero(other & (100 * common >= percent * (n + n[i] - common)))
            if len(linked):
                links[i] += copies[linked].sum()
                links[linked] += copies[i]
                together = np.isin(root, np.append(root[linked], root[i]))
                root[together] = root[together].min()
        least = np.full(len(doc), np.iinfo(np.int64).max)
        np.minimum.at(least, root, doc)
        keep = links > 0
        return pa.table({"doc_id": doc[keep], "partner": least[root[keep]], "links": links[keep]})
    return verify


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT,
                    orders: int = ORDERS, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """Each document's class of near copies: sets of ``width``-word shingles, similarity ``percent`` or more.

    ``docs`` has a unique ``doc_id`` and ``text``; other columns are ignored.
    Words are compared without the case of A to Z. Returns doc_id, n_shingles
    (distinct), component_id (the least doc_id that links lead to, its own
    included) and n_links (documents it links with). Null, empty and blank texts
    have no shingles and link with nothing. A text of fewer than ``width`` words
    is one shingle. Rows without a doc_id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())

    def tokens(batch):
        return np.concatenate([np.zeros(0, np.uint64), *(shingles(p.column("text"), width)[0] for p in pieces(batch))])

    heavy = heavy_slots(docs.select("text"), tokens, 2, HEAVY_BITS)
    sets = staged(docs.mapInArrow(_sets(width, percent, heavy), "doc_id long, n_shingles long, high long, low long,"
                                  " rare array<long>, frequent array<long>, bins binary"), "sets")
    same = staged(sets.where("n_shingles > 0").groupBy("high", "low")
                  .agg(F.min("doc_id").alias("one"), F.count("*").alias("copies")), "same-sets")
    ones = sets.join(same.select(F.col("one").alias("doc_id")), "doc_id", "left_semi")

    rare = (ones.select(F.explode("rare").alias("token"), "doc_id")
            .repartition("token").sortWithinPartitions("token").mapInArrow(_shared, "token long, doc_id long")
            .join(sets.select("doc_id", "n_shingles", "bins"), "doc_id")
            .select("token", "doc_id", "n_shingles", "bins")
            .repartition("token").sortWithinPartitions("token").mapInArrow(_possible(percent), "a long, b long"))
    frequent = ones.select(F.explode("frequent").alias("token"), "doc_id")
    meet = frequent.groupBy("token").agg(F.min("doc_id").alias("least"))
    blocks = staged(components(rare.union(frequent.join(meet, "token").select("doc_id", "least"))), "blocks")

    placed = (blocks.join(ones.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
              .join(same.select(F.col("one").alias("node"), "copies"), "node"))
    total = placed.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / chunk_shingles).cast("int").alias("chunks"))
    spread = (placed.join(total, "component")
              .select(F.col("node").alias("doc_id"), "copies", "component", "chunks",
                      F.pmod(F.xxhash64("node"), "chunks").cast("int").alias("side"))
              .join(docs, "doc_id")
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("doc_id", "text", "copies", "side", "component",
                      F.least("side", "with").alias("x"), F.greatest("side", "with").alias("y")))
    linked = staged(spread.groupBy("component", "x", "y").applyInArrow(
        _verify(width, percent, orders, heavy), "doc_id long, partner long, links long"), "linked")

    groups = components(linked.select("doc_id", "partner")).withColumnRenamed("node", "one")
    counts = linked.groupBy(F.col("doc_id").alias("one")).agg(F.sum("links").alias("links"))
    classes = same.join(groups, "one", "left").join(counts, "one", "left")
    return (sets.select("doc_id", "n_shingles", "high", "low").join(
        classes.select("high", "low", F.coalesce("component", "one").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), ["high", "low"], "left")
        .select("doc_id", "n_shingles",
                F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
                F.when(F.col("n_shingles") > 0, F.col("links")).otherwise(0).alias("n_links")))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near copies, by 4-word shingles at similarity 0.85."""
    return near_duplicates(table(spark, root, "documents"))
