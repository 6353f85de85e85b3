"""Personal data and secrets in texts.

Spans of fixed form (mail and IP addresses, card and phone numbers) are found by
pattern and checks. Secrets such as access keys have no such form. Several weak
labelers vote on each long mixed run of characters: its shape, a gazetteer of
words that announce a secret, and its context. Expectation-maximisation over the
counts of all vote patterns estimates how reliable each labeler is, and a
logistic classifier trained on the resulting probabilities decides each span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Patterns by kind. A start is tried only where a run begins or a match has just ended; that changes no match and
#: keeps long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+",
}
#: A text without this character has no such span.
NEEDS = {"email": "@", "phone": "+", "ip": "."}
ANNOUNCING = ("token", "secret", "password", "passwd", "apikey", "api_key", "key", "credential", "auth")
LABELERS = ("hexadecimal", "mixed", "announced", "assigned", "quoted")
CONTEXT = 24
SPAN = "array<struct<start: int, stop: int, value: string>>"


def _spans(text: Column, kind: str) -> Column:
    """Matches of a kind's pattern with their character ranges, from the text between them."""
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    if kind in NEEDS:
        found = F.when(F.contains(text, F.lit(NEEDS[kind])), found)
    between = F.split(text, PATTERNS[kind], -1)
    none = F.array().cast(SPAN)
    placed = F.aggregate(
        F.arrays_zip(F.slice(between, F.lit(1), F.size(found)).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, x: F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("stop"),
                x["value"].alias("value"))).cast(SPAN).alias("spans")),
        lambda done: done["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check of card numbers: every second from the right is doubled."""
    digits = F.reverse(_digits(value))
    double = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, i: done + F.when(
        i % 2 == 0, double(F.substring(digits, i, F.lit(1)).cast("int"))).otherwise(
        F.substring(digits, i, F.lit(1)).cast("int")))
    return total % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda v: F.when(F.length(_digits(v)) <= 19, _luhn(v)).otherwise(False),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def _votes(text: Column, span: Column) -> list[Column]:
    """The labelers' votes on a candidate for a secret, each 0 or 1."""
    value = span["value"]
    before = F.lower(F.substring(text, F.greatest(span["start"] - CONTEXT, F.lit(0)) + 1,
                                 F.least(span["start"], F.lit(CONTEXT))))
    after = F.substring(text, span["stop"] + 1, F.lit(1))
    votes = (value.rlike("^[0-9a-fA-F]+$"), value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
             before.rlike(f"(?:{'|'.join(ANNOUNCING)})[^a-z]*$"), before.rlike(r"[=:]\s*[\"']?$"),
             before.rlike("[\"']$") & after.isin('"', "'"))
    return [v.cast("int") for v in votes]


def estimate_reliability(patterns: Sequence[tuple[Sequence[int], int]], rounds: int = 50) -> list[float]:
    """Probability of each vote pattern being a true span, by expectation-maximisation.

    Votes are taken as independent given the truth. It starts from the share of
    positive votes.
    """
    if not patterns:
        return []
    width = len(patterns[0][0])
    truth = [min(max(sum(v) / width, 0.05), 0.95) for v, _ in patterns]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        yes = sum(p * n for p, (_, n) in zip(truth, patterns))
        right = [(sum(p * n * v[i] for p, (v, n) in zip(truth, patterns)) + 1) / (yes + 2) for i in range(width)]
        wrong = [(sum((1 - p) * n * v[i] for p, (v, n) in zip(truth, patterns)) + 1) / (total - yes + 2)
                 for i in range(width)]
        prior = (yes + 1) / (total + 2)
        truth = []
        for v, _ in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log((a if x else 1 - a) / (b if x else 1 - b)) for x, a, b in zip(v, right, wrong))
            truth.append(1 / (1 + math.exp(-max(min(odds, 30), -30))))
    return truth


def fit_classifier(patterns: Sequence[tuple[Sequence[int], int]], truth: Sequence[float], rounds: int = 400) -> list[float]:
    """Logistic weights for the votes, bias last, from the patterns' probabilities and counts."""
    width = len(LABELERS)
    weights = [0.0] * width + [-2.0]
    total = sum(n for _, n in patterns) or 1
    for _ in range(rounds):
        slope = [0.02 * w for w in weights]
        for (v, n), p in zip(patterns, truth):
            row = [*v, 1]
            error = 1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, row)))) - p
            slope = [s + n / total * error * x for s, x in zip(slope, row)]
        weights = [w - 2 * s for w, s in zip(weights, slope)]
    return weights


def train_secrets(docs: DataFrame) -> list[float]:
    """Classifier weights from the votes on all candidates; the driver receives at most 2 ** 5 counts."""
    text = F.coalesce("text", F.lit(""))
    spans = docs.select(text.alias("text")).select("text", F.explode(_spans(F.col("text"), "secret")).alias("span"))
    votes = spans.select(*(v.alias(k) for k, v in zip(LABELERS, _votes(F.col("text"), F.col("span")))))
    patterns = [(tuple(r[:-1]), r["n"]) for r in votes.groupBy(*LABELERS).agg(F.count("*").alias("n")).collect()]
    return fit_classifier(patterns, estimate_reliability(patterns))


def find_personal_data(docs: DataFrame, weights: Sequence[float] | None = None) -> DataFrame:
    """``docs`` with one column of spans for each kind: email, ip, card, phone and secret.

    A span has start and stop (characters from 0, stop exclusive) and its value.
    Null text is empty and has none. Spans of different kinds may overlap.
    ``weights`` come from ``train_secrets``; by default they are trained on ``docs``.
    """
    weights = train_secrets(docs) if weights is None else weights
    text = F.coalesce(F.col("text"), F.lit(""))
    passing = lambda check: lambda s: check(s["value"])
    found = docs.withColumns({k: F.filter(_spans(text, k), passing(check)) for k, check in CHECKS.items()})
    score = lambda s: sum((w * v for w, v in zip(weights, _votes(text, s))), F.lit(float(weights[-1])))
    return found.withColumn("secret", F.filter(_spans(text, "secret"), lambda s: score(s) > 0))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; overlapping spans become one.

    Texts without spans, null ones included, stay as they are; ``n_chars`` follows the text where it exists.
    """
    kinds = [*CHECKS, "secret"]
    own = F.struct(*(F.col(c) for c in docs.columns)).alias("own")
    found = find_personal_data(docs.select(own, F.col("text")))
    named = lambda k: lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(k).alias("kind"))
    spans = F.array_sort(F.concat(*(F.transform(k, named(k)) for k in kinds)))
    text = F.col("text")
    masked = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.when(s["start"] < done["at"], F.struct(
            F.greatest(done["at"], s["stop"]).alias("at"), done["parts"].alias("parts"))).otherwise(F.struct(
                s["stop"].alias("at"), F.concat(done["parts"], F.array(
                    F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                    F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("parts"))),
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    new = F.when(F.size("spans") > 0, masked).otherwise(text)
    columns = {c: F.col("own")[c] for c in docs.columns} | {"text": F.col("new")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(F.size("spans") > 0, F.length("new").cast(docs.schema["n_chars"].dataType)).otherwise(
            F.col("own")["n_chars"])
    return (found.select("own", "text", spans.alias("spans")).withColumn("new", new)
            .select(*(v.alias(c) for c, v in columns.items())))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of those of fixed form."""
    found = find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    name = lambda k: lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["stop"].cast("string"))
    written = lambda kinds: F.concat(*(F.transform(k, name(k)) for k in kinds))
    return found.select(
        F.col("doc_id").cast("long").alias("doc_id"), *(F.size(k).cast("long").alias(f"n_{k}") for k in CHECKS),
        F.sha2(F.array_join(written(CHECKS), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(written([*CHECKS, "secret"]), ",").alias("spans"), F.size("secret").cast("long").alias("n_secret"))
