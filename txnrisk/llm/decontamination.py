"""Benchmark passages in training documents.

Windows of ``width`` normalised benchmark words form a small set that is
broadcast. A document's windows are hashed and looked up in a table of flags
first; only those that pass are joined to the set by their whole text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

WINDOW_WORDS = 13
#: More distinct windows than this are joined by a shuffle, not broadcast.
BROADCAST_WINDOWS = 200_000
#: Flags of hashed windows, one byte each.
FLAGS = 1 << 17
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """Runs of digits, letters a to z (A to Z lower-cased) and characters beyond ASCII; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _hash(words: Column, begin: Column, width: int) -> Column:
    return F.pmod(F.xxhash64(F.slice(words, begin, F.lit(width))), F.lit(FLAGS)).cast("int")


def _windows(words: Column, width: int) -> Column:
    """First places (from 1) of runs of ``width`` words."""
    last = F.size(words) - width + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _possible(width: int, slots: list[int]) -> Column:
    """Windows of ``width`` words whose flag is set, as at, n and window."""
    flags = bytearray(FLAGS)
    for slot in slots:
        flags[slot] = 1
    words, size = F.col("words"), F.lit(width)
    hits = F.filter(_windows(words, width),
                    lambda i: F.substring(F.lit(flags), _hash(words, i, width) + 1, F.lit(1)) == F.lit(bytearray([1])))
    return F.transform(hits, lambda i: F.struct(
        i.alias("at"), size.alias("n"), F.array_join(F.slice(words, i, size), " ").alias("window")))


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Distinct windows of the items: window (text), words (its number), slot (its flag), items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), normal_words(F.col("text")).alias("words"))
    items = items.where((F.size("words") > 0) & F.col("item").isNotNull()).withColumn("n", F.least(F.size("words"), F.lit(width)))
    begin = items.select("item", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("at"))
    part = F.slice("words", F.col("at"), F.col("n"))
    return (begin.select("item", "n", F.array_join(part, " ").alias("window"),
                         F.pmod(F.xxhash64(part), F.lit(FLAGS)).cast("int").alias("slot"))
            .groupBy("window", "n", "slot").agg(F.collect_set("item").alias("items")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS,
                       share: int = 20) -> DataFrame:
    """How much of each document consists of benchmark passages.

    ``docs`` has a unique ``doc_id`` and ``text``; ``benchmark`` has item_id and
    text. A window is ``width`` consecutive words of an item, or all words of a
    shorter one. Returns doc_id, n_words, n_hit (words inside any occurrence of
    a window), n_items and items (sorted texts of the ids that have one), and
    contaminated: at least one word in ``share`` is hit. Null and empty texts
    have no words; items without words or id are ignored.
    """
    windows = benchmark_windows(benchmark, width)
    found = windows.groupBy("n").agg(F.collect_set("slot").alias("slots"), F.count("*").alias("windows")).collect()
    docs = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
    words = docs.select("doc_id", normal_words(F.col("text")).alias("words"))
    possible = F.concat(F.array().cast("array<struct<at: int, n: int, window: string>>"),
                        *(_possible(row["n"], row["slots"]) for row in found))  # one for each number of words
    if sum(r["windows"] for r in found) <= BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    # Without "outer", Spark would test the array for being empty before the words are split, and split them anew
    # for every window.
    hit = (words.select("doc_id", possible.alias("possible")).select("doc_id", F.inline_outer("possible"))
           .join(windows.select("window", "n", "items"), ["window", "n"])
           .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("at", "n"))).alias("places"),
                                  F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    covered = F.aggregate(
        "places", F.struct(F.lit(1).alias("next"), F.lit(0).alias("n")),
        lambda done, p: F.struct(F.greatest(done["next"], p["at"] + p["n"]).alias("next"),
                                 (done["n"] + F.greatest(F.lit(0), p["at"] + p["n"] - F.greatest(done["next"], p["at"])))
                                 .alias("n")), lambda done: done["n"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (words.select("doc_id", F.size("words").cast("long").alias("n_words"))
            .join(hit.select("doc_id", covered.alias("n_hit"), "items"), "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    items.alias("items"), ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated")))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Every document's overlap with the benchmark; the item ids as a digest."""
    found = find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
