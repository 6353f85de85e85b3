import hashlib
import random
import re
from fractions import Fraction

import pyarrow as pa
import pytest

from txnrisk.llm.periodic_runs import collapse_runs, find_runs, run_digests
from txnrisk.llm.words import Words


def plain_runs(words, least_words=6, least_times=4):
    """Every stretch of every period, keeping those that no smaller period explains."""
    n, found = len(words), []
    for q in range(1, n // least_times + 1):
        i = q
        while i < n:
            j = i
            while j < n and words[j] == words[j - q]:
                j += 1
            start, length = i - q, j - i + q
            if j > i and length >= max(least_words, least_times * q):
                part = words[start:j]
                if not any(part[p:] == part[:-p] for p in range(1, q)):
                    found.append((start, length, q))
            i = max(j, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def odd_texts():
    """Made-up texts with runs side by side, inside one another, cut short, and of long periods."""
    made = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a a a a a a\x85", "a b a b a b a b a", "a b a b a b a",
             "é é é é é é x é é é é é é", "a a a a a a b " * 5, " ".join("abcabcabcabcab" + "bababababb")]
    for _ in range(150):
        words = []
        while len(words) < made.randint(0, 120):
            period = [made.choice("ab") for _ in range(made.randint(1, 9))]
            words += (period * made.randint(1, 7))[:made.randint(1, 60)]
            words += [made.choice("abcd") for _ in range(made.randint(0, 3))]
        texts.append(made.choice([" ", "  ", "\r\n"]).join(words))
    long = [f"w{i}" for i in range(300)]
    return [*texts, " ".join(long * 4 + ["end"]), " ".join(long * 4)[:-3], "x " * 20_000]


def test_equals_a_search_of_every_period(documents):
    texts = odd_texts()
    got = {r.doc_id: r for r in collapse_runs(documents(texts)).collect()}
    digests = {r.doc_id: r for r in run_digests(documents(texts)).collect()}
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in got[i].runs] == runs, text
        assert (got[i].n_words, got[i].collapsed) == (len(words), collapsed(words, runs))
        row, best = digests[i], max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapsed(words, runs).encode()).hexdigest()


def test_other_limits():
    made = random.Random(4)
    for _ in range(200):
        words = [made.choice("ab") for _ in range(60)]
        for least, times in ((1, 3), (9, 3), (6, 5)):
            got = find_runs(Words(pa.array([" ".join(words)])), least, times)
            assert [tuple(r[1:]) for r in got.tolist()] == plain_runs(words, least, times)
    with pytest.raises(ValueError):
        find_runs(Words(pa.array(["a"])), 6, 2)


def test_odd_tables(documents):
    assert run_digests(documents([(0, "")][:0])).count() == 0
    twice = documents([(None, "a a a a a a a"), (1, "a a a a a a a"), (1, "a a a a a a a")])
    assert [r.n_runs for r in run_digests(twice.selectExpr("*", "lang runs", "lang collapsed")).collect()] == [1] * 3
