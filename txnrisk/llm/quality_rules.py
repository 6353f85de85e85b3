"""Quality rules for documents, and verdicts on their hosts from the rules' failures.

Each document is measured and judged by rules. Some rules reject the document that
fails them. All rules also speak about the host: a host of which most documents
fail a rule is a poor source even of those that pass. A small host's own rate says
little, so rates are shrunk towards that of all hosts by a beta prior whose mean
and strength come from how far hosts differ beyond chance.

Texts are read once. What is aggregated and joined are a few numbers for each
document, and hosts are counted before they are shuffled, so a host with a third
of all documents is no burden.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import staged, table
from .words import SPACE, Words, mix, pieces, text_buffers

REPEAT_WORDS = 3
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LINE_FEED = np.arange(256) == 10
#: Rules that reject a document, as SQL conditions of failure over its measures. Empty texts fail the first one only.
DOCUMENT_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
#: Rules that only count towards the verdict on a host.
HOST_RULES = {
    "word_length": "word_chars < 3 * n_words or word_chars > 12 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
#: A host is rejected when its shrunk rate of failures of any rule is above this.
HOST_LIMIT = 0.5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _repeats(text: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of items in order of their text: which have an equal one in it, and which an equal one before them."""
    mixed = keys[0] + mix(text.astype(np.uint64))
    order = np.argsort(mixed, kind="stable")
    same = np.logical_and.reduce([k[order[1:]] == k[order[:-1]] for k in (mixed, text, *keys)])
    again, any_equal = np.zeros(len(text), bool), np.zeros(len(text), bool)
    again[order[1:][same]] = True
    any_equal[order[1:][same]] = any_equal[order[:-1][same]] = True
    return any_equal, again


def measures(column: pa.Array) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text."""
    (ends, data), words, lines = text_buffers(column), Words(column), Words(column, gaps=LINE_FEED)
    size = len(column)

    def upto(marked: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(marked)])

    visible = upto(~SPACE[data] & (data & 0xC0 != 0x80))  # first bytes of the characters of words
    covered = np.zeros(len(words.start) + 1, np.int64)
    at, text = words.windows(REPEAT_WORDS)
    repeated, _ = _repeats(text, words.spans(at, at + REPEAT_WORDS, 0), words.spans(at, at + REPEAT_WORDS, 1))
    np.add.at(covered, at[repeated], 1)
    np.add.at(covered, at[repeated] + REPEAT_WORDS, -1)
    filled = visible[lines.end] > visible[lines.start]
    line_text = np.repeat(np.arange(size), lines.counts())[filled]
    _, again = _repeats(line_text, lines.hashes(0)[filled], lines.hashes(1)[filled])
    return {
        "n_words": words.counts(),
        "word_chars": np.diff(visible[ends]),
        "n_symbols": np.diff(upto(SYMBOLS[data])[ends]),
        "n_lines": np.bincount(line_text, minlength=size),
        "n_dup_lines": np.bincount(line_text[again], minlength=size),
        "n_repeat_words": np.diff(upto(np.cumsum(covered[:-1]) > 0)[words.first]),
    }


def measured(docs: DataFrame, host: str) -> DataFrame:
    """doc_id, host and the ``MEASURES`` (long) of every document; null text has none of anything."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            found = measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), *(pa.array(found[name].astype(np.int64)) for name in MEASURES)],
                ["doc_id", "host", *MEASURES])

    return docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), "text").mapInArrow(
        run, ", ".join(["doc_id long", "host string", *(f"{name} long" for name in MEASURES)]))


def beta_prior(hosts: int, n: float, failed: float, squares: float, spread: float) -> tuple[float, float]:
    """Mean and strength (in documents) of the prior of a rule's failure rate, by moments.

    From all hosts: their number, documents ``n`` and failures, the sum of
    squared numbers of documents, and that of failures squared over documents.
    Hosts that differ no more than by chance give an infinite strength.
    """
    mean = failed / n
    chance = mean * (1 - mean)
    room = n - squares / n
    between = (spread - failed * mean - (hosts - 1) * chance) / room if hosts > 1 and room > 0 else 0.0
    return mean, max(chance / between - 1, 0.0) if between > 0 else float("inf")


def host_rates(documents: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Of each host: host, n_docs, and for each rule the shrunk rate of documents that fail it.

    ``documents`` has host and the columns that the rules read. Documents
    without a host are left out.
    """
    hosts = staged(documents.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())), "hosts")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("n"),
                      F.sum(F.col("n_docs").cast("double") ** 2).alias("squares"),
                      *(F.sum(name).alias(f"failed_{name}") for name in rules),
                      *(F.sum(F.col(name).cast("double") ** 2 / F.col("n_docs")).alias(f"spread_{name}") for name in rules)).first()

    def shrunk(name: str):
        if not total["hosts"]:
            return F.lit(0.0)
        mean, strength = beta_prior(total["hosts"], total["n"], total[f"failed_{name}"], total["squares"],
                                    total[f"spread_{name}"])
        if strength == float("inf"):
            return F.lit(mean)
        return (F.col(name) + mean * strength) / (F.col("n_docs") + strength)

    return hosts.select("host", "n_docs", *(shrunk(name).alias(name) for name in rules))


def judge(docs: DataFrame, host: str = "source", document_rules: dict[str, str] = DOCUMENT_RULES,
          host_rules: dict[str, str] = HOST_RULES, limit: float = HOST_LIMIT) -> DataFrame:
    """Every document's measures and whether it is kept.

    ``docs`` has ``doc_id``, ``text`` and the column named by ``host``; other
    columns are ignored, and repeated and null ids are kept. Returns doc_id, host,
    the measures, base_failed (a document rule fails), host_failed (the host's
    shrunk rate of failures of any rule is above ``limit``) and kept (neither).
    Documents without a host are judged by the document rules alone.
    """
    documents = staged(measured(docs, host), "measures")
    rules = document_rules | host_rules
    rates = host_rates(documents, rules)
    poor = rates.where(F.greatest(F.lit(0.0), *(F.col(name) for name in rules)) > limit).select(
        "host", F.lit(True).alias("host_failed"))
    failed = F.expr(" or ".join(f"({rule})" for rule in document_rules.values()) or "false")
    return (documents.join(poor, "host", "left").select(
        "doc_id", "host", *MEASURES, failed.alias("base_failed"), F.coalesce("host_failed", F.lit(False)).alias("host_failed"))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their measures and verdicts; a document's source is its host."""
    return judge(table(spark, root, "documents"))
