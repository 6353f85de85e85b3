import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnrisk.llm import token_records
from txnrisk.llm.packing import pack, pack_documents
from txnrisk.llm.token_attribution import attribute_tokens, line_sections
from txnrisk.llm.token_records import build_index, frame, payload_at, read_at, write_records
from txnrisk.llm.tokens import Encoder, default_file

# Made up for the tests: all kinds of space, contractions, long runs and special tokens.
ODD = [None, "", " ", "\n", "a", " a", "a ", "a  b", "a \n b", "a\n\nb", "don't we'll 'tis ''s", "x.y, z!?  (q) 12a a12",
       "é è  ü　x  y\u0085 z", "<|endoftext|> a<|endoftext|>", "a  <|endoftext|><|endoftext|>\n b", "<|endof", "text|> <|end",
       "word " * 400, "x" * 3000, "...\t\t..  ,",
       "日本語 テキスト。 x", "🙂 🙂🙂 a🙂", "a\x1c b\x1f\x1c c", "0\x0b1 \x0c2", "ß. Ä\nÖ\n"]


def texts(n=150):
    made = random.Random(8)
    signs = " \n\t.,'!a bcdéÜ1 2 ß日  -sS"
    return ODD + ["".join(made.choices(signs, k=made.randint(1, 300))) for _ in range(n)]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_ids_equal_those_of_whole_texts(plain):
    rows = texts()
    ids, n = Encoder(default_file()).encode(pa.array(rows))
    got = np.split(ids, np.cumsum(n)[:-1])
    assert [g.tolist() for g in got] == [plain(t) for t in rows]


def test_packed_pieces_hold_every_id_once(documents, plain):
    rows = texts()
    got = pack_documents(documents(rows), default_file()).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, text in enumerate(rows):
        ids, at = [*plain(text), 0], 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert zlib.crc32(np.array(ids[at:at + r.length], "<u4")) == r.ids_crc32
            at += r.length
        assert at == len(ids)
    short = 0
    for held in by_sequence.values():
        held.sort(key=lambda r: r.offset)
        assert [r.offset for r in held] == np.cumsum([0, *(r.length for r in held[:-1])]).tolist()
        short += sum(r.length for r in held) != held[0].context_size
    assert short <= 3  # one for each task


def test_windows_are_full_but_the_last():
    made = np.random.default_rng(1)
    for _ in range(50):
        lengths = made.integers(1, made.choice([5, 300, 5000]), made.integers(0, 60))
        windows = pack(lengths)
        assert sum(n for _, held in windows for _, _, n in held) == lengths.sum()
        assert all(sum(x[2] for x in held) == size for size, held in windows)
        assert sum(size not in (1024, 512, 256, 128) for size, _ in windows) <= 1


@pytest.mark.parametrize("rule", ["first", "most"])
def test_tokens_go_to_lines(documents, plain, rule):
    rows = texts()
    got = attribute_tokens(line_sections(documents(rows)), default_file(), rule).collect()
    total = {}
    for r in got:
        assert r.section is not None
        total[r.doc_id] = total.get(r.doc_id, 0) + r.n_tokens
        assert (rows[r.doc_id] or "")[r.begin:r.stop].count("\n", 0, -1) == 0
    assert total == {i: len(plain(t)) for i, t in enumerate(rows) if t}


def test_boundary_tokens_follow_the_rule(spark):
    # " hello" is one token: its space lies in the first section, its letters in the second.
    rows = spark.createDataFrame([(1, "hello hello there", [(0, 6), (6, 11)])],
                                 "doc_id long, text string, sections array<struct<begin: long, stop: long>>")
    for rule, expected in (("first", [(0, 2, 1), (1, 0, 0), (None, 1, 0)]), ("most", [(0, 1, 0), (1, 1, 1), (None, 1, 0)])):
        got = attribute_tokens(rows, default_file(), rule).collect()
        assert [(r.section, r.n_tokens, r.n_shared) for r in got] == expected


@pytest.mark.parametrize("rule", ["first", "most"])
def test_each_token_is_compared_with_every_section(spark, rule):
    """Made-up texts with sections of any width, some empty and some with gaps between, against a plain loop."""
    made, rows, want = random.Random(4), [(0, "hello", [(0, 1), (1, 4), (4, 5)])], {}
    for i in range(1, 80):
        text = "".join(made.choices(["hello ", "international", "\n\n\n\n\n", "    ", " words", "x."], k=made.randint(0, 9)))
        cuts = sorted(made.choices(range(len(text) + 1), k=2 * made.randint(0, 12)))
        rows.append((i, text, list(zip(cuts[::2], cuts[1::2])) if i % 2 else list(zip(cuts, cuts[1:]))))
    tokenizer = Tokenizer.from_file(default_file())
    for i, text, sections in rows:
        want.update({(i, k): 0 for k in range(len(sections))})
        at = 0
        for token in tokenizer.encode(text, add_special_tokens=False).tokens:  # one character for each byte
            upto = at + (len(token) if rule == "most" else 1)
            held = [min(b, upto) - max(a, at) for a, b in sections]
            best = held.index(max(held)) if held and max(held) > 0 else None
            want[i, best] = want.get((i, best), 0) + 1
            at += len(token)
    docs = spark.createDataFrame(rows, "doc_id long, text string, sections array<struct<begin: long, stop: long>>")
    got = {(r.doc_id, r.section): r.n_tokens for r in attribute_tokens(docs, default_file(), rule).collect()}
    assert got == want


def test_records_round_trip(spark, documents, plain, tmp_path):
    rows = [(3 * i - 40, t) for i, t in enumerate(texts(60))]
    path = str(tmp_path / "records")
    write_records(documents(rows), path, default_file())
    index = build_index(spark, path)
    found = index.orderBy("file", "position").collect()
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    assert [r.ids_crc32 for r in found] == [zlib.crc32(np.array([*plain(t), 0], "<u4")) for _, t in rows]
    some = read_at(index.where(F.col("doc_id") % 7 == 0)).collect()
    assert {r.doc_id: r.ids for r in some} == {i: [*plain(t), 0] for i, t in rows if i % 7 == 0}


def test_damaged_records_are_found():
    data = bytearray(frame(b"payload") + b"\n")
    assert bytes(payload_at(memoryview(data), 0)) == b"payload"
    for at in range(len(data) - 1):
        broken = bytearray(data)
        broken[at] ^= 4
        with pytest.raises(ValueError):
            payload_at(memoryview(broken), 0)


def test_starts_count_the_ids_of_all_files_before(spark, documents, tmp_path, monkeypatch):
    monkeypatch.setattr(token_records, "FILE_DOCUMENTS", 4)
    made = random.Random(8)
    texts = {i: " ".join(made.choices(["one", "two,", "Ünter", "\n"], k=made.randint(0, 30))) for i in made.sample(range(999), 60)}
    documents(list(texts.items())).repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    start, tokenizer = 0, Tokenizer.from_file(default_file())
    got = {r.doc_id: r for r in token_records.token_record_digests(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        start += len(ids)
