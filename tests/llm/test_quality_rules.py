import random
import re

import pytest

from txnrisk.llm.quality_rules import beta_prior, judge


def plain(text):
    """Measures by the definitions."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    threes = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {k for i, t in enumerate(threes) if threes.count(t) > 1 for k in range(i, i + 3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines), len(lines) - len(set(lines)),
            len(covered))


def test_equals_the_definitions(documents):
    made = random.Random(6)
    texts = [None, "", " \n \n", "a", "a b c a b c", "\n\n a\n a\na\n a", "é<€>🙂 $\x85 \xa0\n" * 9, "x " * 300, "#"]
    for _ in range(150):
        line = [" ".join(made.choices(["a", "bé", "c#", "$", "\t", "dd"], k=made.randint(0, 8))) for _ in range(6)]
        texts.append(made.choice(["\n", "\r\n", "\n\n"]).join(made.choices(line, k=made.randint(0, 30))))
    got = judge(documents(texts).selectExpr("*", "doc_id n_words", "lang host")).collect()
    assert len(got) == len(texts)
    for r in got:
        want = plain(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_lines, r.n_dup_lines, r.n_repeat_words) == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 50 or 100 * want[5] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_hosts_decide_over_their_documents(spark):
    """Made-up hosts: a good one, one of mostly short texts, small ones, and none."""
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    rows = [("good", good)] * 300 + [("good", bad)] * 10 + [("poor", bad)] * 90 + [("poor", good)] * 10
    rows += [(f"small{i}", good) for i in range(60)] + [("one", bad), (None, good), (None, bad)]
    docs = spark.createDataFrame([(i, h, t, 1) for i, (h, t) in enumerate(rows)],
                                 "doc_id long, source string, text string, n_words int").repartition(4)
    got = {(r.host, r.base_failed): r.kept for r in judge(docs).collect()}
    assert got == {("good", False): True, ("good", True): False, ("poor", True): False, ("poor", False): False,
                   ("one", True): False, (None, False): True, (None, True): False,
                   **{(f"small{i}", False): True for i in range(60)}}


def test_prior():
    rates = [(100, 10), (100, 30), (100, 20), (100, 60)]
    n, k = sum(a for a, _ in rates), sum(b for _, b in rates)
    mean, strength = beta_prior(4, n, k, sum(a * a for a, _ in rates), sum(b * b / a for a, b in rates))
    assert mean == pytest.approx(0.3) and 2 < strength < 6
    assert beta_prior(2, 20, 10, 200, 5)[1] == float("inf")  # equal hosts
    assert beta_prior(1, 10, 5, 100, 2.5) == (0.5, float("inf"))
    assert beta_prior(2, 20, 0, 200, 0) == (0, float("inf"))


def test_empty_table(documents):
    assert judge(documents([(0, "")][:0])).count() == 0
