import random
import re

from txnrisk.llm.decontamination import find_contamination
from txnrisk.llm.pii import estimate_reliability, find_personal_data, mask_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def plain(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": all(int(p) <= 255 for p in value.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def personal_texts():
    """Made-up addresses and numbers, whole and broken, among random signs."""
    made = random.Random(4)
    parts = ["a.b@c.de", "x@y", "a@b.c_d@e.f", "@", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "0001.2.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 555-0100", "+12345678", "é🙂", " ", "\n", "-", ".", "7",
             "4" * 25, "+", "word", "token = \"0123456789abcdef0123456789abcdef\"", "secret: 'Zz09Zz09Zz09Zz09Zz09'"]
    return [None, "", *("".join(made.choices(parts, k=made.randint(1, 25))) for _ in range(400)),
            "a" * 100_000, "1" * 100_000, "a@" * 20_000, "a.b" * 30_000 + "@" + "c.d" * 30_000]


def test_spans_equal_plain_patterns(documents):
    texts = personal_texts()
    for row in find_personal_data(documents(texts)).collect():
        for kind, pattern in PATTERNS.items():
            if len(texts[row.doc_id] or "") < 50_000:
                expected = [(m.start(), m.end(), m[0]) for m in re.finditer(pattern, texts[row.doc_id] or "")
                            if plain(kind, m[0])]
                assert [tuple(s) for s in row[kind]] == expected, (kind, texts[row.doc_id])


def test_secrets_are_masked_and_clean_texts_stay(documents):
    texts = [f'name {i} token = "{i:032x}" end' for i in range(10, 40)] + ["averyveryverylongwordindeed " * 3] * 30
    texts += ["mail me at a@b.org or +1 555 555 0100 now", None, ""]
    rows = {r.doc_id: r for r in mask_personal_data(documents(texts)).collect()}
    assert rows[0].text == 'name 10 token = "[SECRET]" end' and rows[0].n_chars == len(rows[0].text)
    assert [rows[i].text for i in range(30, 60)] == texts[30:60]
    assert rows[60].text == "mail me at [EMAIL] or [PHONE] now"
    assert rows[61].text is None and rows[62].text == ""


def test_reliable_labelers_outvote_a_noisy_one():
    # Two labelers agree; the third votes at random.
    truth = estimate_reliability([((1, 1, 0), 50), ((1, 1, 1), 50), ((0, 0, 1), 200), ((0, 0, 0), 200)])
    assert min(truth[:2]) > 0.9 and max(truth[2:]) < 0.1


def test_contamination_equals_plain_search(documents, spark):
    made = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)] + ["É", "é", "日本"]
    items = [(i, " ".join(made.choices(vocabulary, k=made.choice([0, 1, 3, 13, 14, 40])))) for i in range(25)]
    items += [(90, None), (91, items[5][1]), (91, "A-1 b"), (None, "w1 w2 w3")]
    texts = [None, "", "...", "a 1; B", "W1 w2 w3"]
    for i in range(150):
        words = made.choices(vocabulary, k=made.randint(0, 80))
        cut = (made.choice(items)[1] or "").split()[made.randint(0, 4):]
        texts.append(made.choice([" ", "-", ".\n"]).join(words + cut + words[:5]).upper().replace("É", made.choice("Éé")))
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for j in range(max(len(words) - 12, 1) if words and item is not None else 0):
            windows.setdefault(tuple(words[j:j + 13]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for row in find_contamination(documents(texts), benchmark).collect():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for width in {len(w) for w in windows}:
            for j in range(len(words) - width + 1):
                if some := windows.get(tuple(words[j:j + width])):
                    found |= some
                    hit |= set(range(j, j + width))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(found)), texts[row.doc_id]
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
