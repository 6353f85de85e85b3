"""How many tokens each field or section of a document costs.

Whole documents are encoded once, because a part encoded alone can have other
tokens. Each token's character span is then joined to the section that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table
from .tokens import default_file, encoder
from .words import pieces, text_buffers

SECTIONS = "array<struct<begin: long, stop: long>>"
RULES = ("first", "most")
#: Text bytes whose tokens and places a worker holds at a time; a longer text is held alone.
HELD_BYTES = 1 << 20


def line_sections(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with ``sections``: the character ranges of its lines, line ends included."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b, limit=HELD_BYTES)):
            ends, data = text_buffers(batch.column("text"))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            cut = np.unique(np.concatenate([ends, np.flatnonzero(data == 10) + 1]))
            at = np.searchsorted(cut, ends)
            text = np.repeat(np.arange(len(ends) - 1), np.diff(at))
            base = chars[ends[text]]
            rows = pa.StructArray.from_arrays([pa.array(chars[cut[:-1]] - base), pa.array(chars[cut[1:]] - base)],
                                              ["begin", "stop"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"),
                 pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), rows)], ["doc_id", "text", "sections"])
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, text string, sections {SECTIONS}")


def _fullest(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, one: np.ndarray,
             two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens from ``x`` to ``y``, the section from ``one`` to ``two`` that holds most of each, and where it begins there."""
    over = np.flatnonzero(one < two)
    if not len(over):
        return one, x
    low = np.maximum(one[over], 0)
    n = two[over] - low + 1
    token, at = np.repeat(over, n), np.cumsum(n) - n
    section = np.arange(n.sum()) + np.repeat(low - at, n)
    held = np.minimum(b[section], y[token] + 1) - np.maximum(a[section], x[token])
    best = section[np.lexsort((section, -held, token))[at]]
    one, x = one.copy(), x.copy()
    one[over], x[over] = best, np.maximum(x[over], a[best])
    return one, x


def attribute_tokens(docs: DataFrame, tokenizer_file: str, rule: str = "first") -> DataFrame:
    """Tokens of each section: doc_id, section (from 0), begin, stop, n_tokens, n_shared.

    ``docs`` has doc_id, text and ``sections``, an array of character ranges
    (begin, stop exclusive) in ascending order that do not overlap. A token that
    crosses a boundary goes whole to the section of its first character (rule
    ``first``) or to the one that has most of its characters, the earlier at a
    tie (``most``); n_shared counts such tokens of a section. Tokens outside all
    sections are counted in a row with a null section. Null and empty texts have
    a row for each section given, with no tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = encode.token_bytes()
        for batch in (p for b in batches for p in pieces(b, limit=HELD_BYTES)):
            ends, data = text_buffers(batch.column("text"))
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            ids, n = encode.encode(batch.column("text"))
            stop_byte = np.cumsum(width[ids])
            first = chars[np.minimum(stop_byte - width[ids] + 1, len(data))] - 1  # character of the first byte
            last = chars[stop_byte] - 1
            given = batch.column("sections").fill_null([])
            size = np.asarray(pa.compute.list_value_length(given), np.int64)
            flat = given.flatten()
            begin, stop = (np.asarray(flat.field(i), np.int64) for i in (0, 1))
            owner = np.repeat(np.arange(len(size)), size)
            text = np.repeat(np.arange(len(n)), n)
            shift = chars[ends[:-1]]
            # One extra place for each text, so that ranges of different texts cannot touch.
            a, b = begin + shift[owner] + owner, stop + shift[owner] + owner
            x, y = first + text, last + text
            one = np.searchsorted(a, x, "right") - 1
            two = np.searchsorted(a, y, "right") - 1
            if len(a):
                if rule == "most":
                    one, x = _fullest(a, b, x, y, one, two)
                inside = (one >= 0) & (x < b[one])
            else:
                inside = np.zeros(len(x), bool)
            tokens = np.bincount(one[inside], minlength=len(a))
            shared = np.bincount(one[inside & (first + text < y) & (two > np.searchsorted(a, first + text, "right") - 1)],
                                 minlength=len(a))
            rest = np.bincount(text[~inside], minlength=len(n))
            loose = np.flatnonzero(rest)
            place = np.arange(len(a)) - np.repeat(np.cumsum(size) - size, size)
            doc = batch.column("doc_id")
            none = pa.nulls(len(loose), pa.int64())
            join = lambda v, w: pa.concat_arrays([pa.array(v, pa.int64()), w])
            yield pa.RecordBatch.from_arrays(
                [doc.take(pa.array(np.concatenate([owner, loose]))), join(place, none), join(begin, none), join(stop, none),
                 join(tokens, pa.array(rest[loose], pa.int64())), join(shared, pa.array(np.zeros(len(loose), np.int64)))],
                ["doc_id", "section", "begin", "stop", "n_tokens", "n_shared"])
    return docs.select(F.col("doc_id").cast("long"), "text", F.col("sections").cast(SECTIONS)).mapInArrow(
        run, "doc_id long, section long, begin long, stop long, n_tokens long, n_shared long")


def line_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = table(spark, root, "documents").withColumn("doc_id", F.col("doc_id").cast("long"))
    return attribute_tokens(line_sections(docs), default_file())
