import hashlib
import random
import re

from txnrisk.llm.substring_dedup import remove_repeats


def plain(texts, width):
    """Every window of every document in a dictionary."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts}
    first = {}
    for i in sorted(words):
        for j in range(len(words[i]) - width + 1):
            first.setdefault(tuple(words[i][j:j + width]), i)
    out = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - width + 1) if first[tuple(w[j:j + width])] < i for k in range(j, j + width)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        out[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def test_equals_a_dictionary_of_all_windows(documents):
    made = random.Random(5)
    letters = [f"w{i}é" for i in range(40)]
    passage = " ".join(made.choices(letters, k=60))
    texts = [None, "", " \t\n", "one", "a b c d e f g h i j k l m", "a b c d e f g h i j k l m\n", "x " * 3000]
    for i in range(120):
        own = [" ".join(made.choices(letters, k=made.randint(0, 40))) for _ in range(2)]
        cut = made.randint(0, 200)
        texts.append(own[0] + made.choice([" ", "\n", "  ", "\x0b"]) + passage[cut:] + "\r\n" + own[1])
    texts += [texts[9]] * 30 + ["x " * 3000 + "end", "\x85odd\xa0space " * 20]
    rows = [(7 * i % 1009, t) for i, t in enumerate(texts)]
    got = remove_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == plain(rows, 13)
    assert len(got) == len(rows)


def test_empty_table(documents):
    assert remove_repeats(documents([("0", "")][:0])).count() == 0
