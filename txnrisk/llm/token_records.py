"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

A record is a frame of little-endian parts:

    length of the payload     unsigned 32 bits
    masked checksum of it     unsigned 32 bits
    payload                   doc_id (signed 64 bits), bytes of an id (1 byte), the ids
    masked checksum of it     unsigned 32 bits
    line feed                 1 byte

A checksum is the CRC-32, rotated right by 15 bits plus a constant, so that
checksums of data that holds checksums stay useful. Files are written and read
by Spark, on any store that it reaches. Documents are in ascending doc_id order
within a file, and files do not overlap.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path
from .tables import staged, table
from .tokens import default_file, encoder
from .words import pieces

MASK = 0xA282EAD8
#: Text bytes that a worker encodes at a time; a longer text is encoded alone.
HELD_BYTES = 1 << 20
#: Documents in a file at most; a file is read as one value.
FILE_DOCUMENTS = 10_000
HEAD, PREFIX = "<II", "<qB"
HEAD_BYTES, PREFIX_BYTES = struct.calcsize(HEAD), struct.calcsize(PREFIX)


def masked(data: bytes) -> int:
    crc = crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its line feed."""
    size = struct.pack("<I", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))])


def payload_at(data: memoryview, at: int) -> memoryview:
    """The checked payload of the record at a place; ValueError if it is damaged."""
    if len(data) < at + HEAD_BYTES:
        raise ValueError(f"record at byte {at} is cut off")
    size, check = struct.unpack_from(HEAD, data, at)
    stop = at + HEAD_BYTES + size
    if masked(data[at:at + 4]) != check or len(data) < stop + 5:
        raise ValueError(f"record at byte {at} has a wrong length")
    payload = data[at + HEAD_BYTES:stop]
    if masked(payload) != struct.unpack_from("<I", data, stop)[0]:
        raise ValueError(f"record at byte {at} has a wrong checksum")
    return payload


def ids_of(payload: memoryview) -> tuple[int, np.ndarray]:
    """doc_id and ids (unsigned 32 bits) of a payload."""
    doc_id, width = struct.unpack_from(PREFIX, payload)
    return doc_id, np.frombuffer(payload, f"<u{width}", offset=PREFIX_BYTES).astype("<u4")


def write_records(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Write every document's ids, ended by id 0, to record files in a new folder ``path``.

    ``docs`` has a unique ``doc_id`` and ``text``; null text is empty. Rows
    without a doc_id are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        width = 2 if encode.tokenizer.get_vocab_size() <= 1 << 16 else 4
        for batch in (p for b in batches for p in pieces(b, limit=HELD_BYTES)):
            ids, n = encode.documents(batch.column("text"))
            raw, ends = ids.astype(f"<u{width}").tobytes(), np.cumsum(n * width).tolist()
            rows = [frame(struct.pack(PREFIX, doc, width) + raw[a:b])
                    for doc, a, b in zip(batch.column("doc_id").to_pylist(), [0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()).view(pa.string())], ["value"])

    (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, "value string").write.option("lineSep", "\n").option("maxRecordsPerFile", FILE_DOCUMENTS).text(path))


def build_index(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of a folder and describe each one.

    Returns file, position and size (of the frame, in bytes), doc_id, n_tokens,
    ids_crc32 and before (ids of earlier records of the file). A damaged record
    is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    payload = payload_at(data, at)
                    doc_id, ids = ids_of(payload)
                    size = HEAD_BYTES + len(payload) + 5
                    rows.append((at, size, doc_id, len(ids), crc32(ids), before))
                    at, before = at + size, before + len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()] * len(rows)), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                        ["file", "position", "size", "doc_id", "n_tokens", "ids_crc32", "before"])

    return (spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"), "content")
            .mapInArrow(run, "file string, position long, size long, doc_id long, n_tokens long, ids_crc32 long,"
                             " before long"))


def read_at(index: DataFrame) -> DataFrame:
    """doc_id and ids of the records that ``index`` (file, position) lists, such as a shuffled share of them."""
    spark = index.sparkSession
    files = [r["file"] for r in index.select("file").distinct().collect()]
    if not files:
        return spark.createDataFrame([], "doc_id long, ids array<long>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, places in zip(batch.column("content"), batch.column("places")):
                data = memoryview(content.as_buffer())
                found = [ids_of(payload_at(data, at)) for at in places.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d for d, _ in found], pa.int64()),
                     pa.array([i.astype(np.int64) for _, i in found], pa.list_(pa.int64()))], ["doc_id", "ids"])

    places = index.groupBy("file").agg(F.collect_list("position").alias("places"))
    return (spark.read.format("binaryFile").load(files).select(F.col("path").alias("file"), "content")
            .join(places, "file").select("content", "places").mapInArrow(run, "doc_id long, ids array<long>"))


def token_record_digests(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records, read the files back, and tell where each document's ids lie."""
    path = work_path(spark, "token-records")
    write_records(table(spark, root, "documents"), path, default_file())
    index = staged(build_index(spark, path), "token-index")
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("n"), F.min("doc_id").alias("least"))
    start = F.sum("n").over(Window.orderBy("least").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(start, F.lit(0)).alias("start"))  # one row for each file
    return index.join(files, "file").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                                            "ids_crc32")
