"""Missed fraud, stolen card data, rules to add and rules to retire."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import cloning, compromise, drift, patterns, retirement, velocity_search
from txnrisk.plans import core, features, investigate, reports
from txnrisk.sources.tables import load

from .builders import facts, ts
from .compare import assert_same


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (investigate.compromised_merchants, investigate.COMPROMISED_MERCHANTS_SQL),
    (investigate.velocity_rule_search, investigate.VELOCITY_RULE_SEARCH_SQL),
    (investigate.cards_to_reissue, investigate.CARDS_TO_REISSUE_SQL),
    (investigate.cloned_cards, investigate.CLONED_CARDS_SQL),
    (reports.feature_drift, reports.FEATURE_DRIFT_SQL),
])
def test_equals_sql(spark, data_dir, sample, job, sql):
    root = os.path.join(data_dir, sample)
    assert_same(job(spark, root), root, sql)


def plain_order(txns, rules, cost=Decimal("3.50")):
    """Retire rules by trying every one that is left over all transactions; ``txns`` are (rules, fraud, amount)."""
    left, rows = set(rules), []
    while left:
        best = None
        for rule in sorted(left):
            cleared = [t for t in txns if t[0] & left == {rule}]
            lost = sum((t[2] or Decimal(0) for t in cleared if t[1]), Decimal(0))
            frauds = sum(t[1] for t in cleared)
            found = (cost * (len(cleared) - frauds) - lost, rule, len(cleared) - frauds, frauds, lost)
            if best is None or found[0] > best[0]:
                best = found
        saving, rule, legit, frauds, lost = best
        left.remove(rule)
        mine = [t for t in txns if rule in t[0]]
        rows.append((rule, len(rows) + 1, len(mine), sum(t[1] for t in mine), legit, frauds, lost, saving,
                     sum(bool(t[0] & left) for t in txns)))
    return rows


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_rules_retire_as_when_all_transactions_are_tried(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    flags = {}
    alerts = load(spark, root, "legacy_alerts").select(F.trim("txn_id"), F.upper(F.trim("rule_code"))).collect()
    for txn, rule in alerts:
        flags.setdefault(txn, set()).add(rule)
    txns = [(flags[r.txn_id], r.is_fraud, r.amount) for r in core.labelled(spark, root).collect() if r.txn_id in flags]
    got = investigate.retire_legacy_rules(spark, root).orderBy("retire_order").collect()
    assert [tuple(r) for r in got] == plain_order(txns, {rule for _, rule in alerts})


def test_overlapping_rules(spark, monkeypatch):
    """Made-up transactions that up to five of eight rules flag, so that retiring one changes many others."""
    monkeypatch.setattr(retirement, "LOOKAHEAD", 3)
    txns = [({f"R{(i * k) % 8}" for k in range(1, 2 + i % 5)}, i % 7 == 0, None if i % 13 == 0 else Decimal(i % 50)) for i in range(400)]
    labelled = spark.createDataFrame([(str(i), f, a) for i, (_, f, a) in enumerate(txns)],
                                     "txn_id string, is_fraud boolean, amount decimal(18,2)")
    alerts = [(f" {i}", f" {r.lower()} ") for i, (rules, _, _) in enumerate(txns) for r in rules] + [("unknown", "R9")]
    got = retirement.retire_rules(labelled, spark.createDataFrame(alerts * 2, "txn_id string, rule_code string"))
    assert [tuple(r) for r in got.orderBy("retire_order").collect()] == plain_order(txns, {f"R{i}" for i in (*range(8), 9)})
    assert retirement.retire_rules(labelled, spark.createDataFrame([], "txn_id string, rule_code string")).count() == 0


def test_missed_fraud_patterns_equal_all_subsets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    flagged = {r[0].strip() for r in load(spark, root, "legacy_alerts").select("txn_id").collect()}
    e = core.enriched_table(spark, root)
    names = ["channel", "merchant_category", "device_type", "all_known", *investigate.FLAG_TRAITS]
    rows, missed, held, all_held = 0, 0, Counter(), Counter()
    for r in features.build_feature_table(e, keep=("device_type",)).select("txn_id", "is_fraud", *names).collect():
        traits = [f"{n}={r[n]}" for n in names[:3] if r[n] is not None] + [n for n in investigate.FLAG_TRAITS if r[n]]
        traits = sorted(traits + (["unknown_device"] if r["all_known"] is False else []))
        sets = [" & ".join(c) for k in range(1, len(traits) + 1) for c in combinations(traits, k)]
        miss = r["is_fraud"] and r["txn_id"] not in flagged
        rows, missed = rows + 1, missed + miss
        all_held.update(sets)
        held.update(sets if miss else [])
    want = {p: (p.count(" & ") + 1, n, all_held[p]) for p, n in held.items() if n / missed >= 0.1}
    got = investigate.missed_fraud_patterns(spark, root).collect()
    assert {r.pattern: (r.n_traits, r.n_missed, r.n_txns) for r in got} == want and max(w[0] for w in want.values()) > 2
    for r in got:
        assert r.missed_rate == pytest.approx(r.n_missed / r.n_txns)
        assert r.lift == pytest.approx(r.missed_rate / (missed / rows))


def test_no_missed_fraud_has_no_patterns(spark):
    rows = spark.createDataFrame([(["a"],)], "traits array<string>")
    assert patterns.frequent_patterns(rows, F.lit(False)).count() == 0
    assert patterns.frequent_patterns(rows.limit(0), F.lit(True)).count() == 0


def test_a_frame_crosses_midnight_and_counts_its_own_second(spark):
    times = ["2026-03-01T23:59:30", "2026-03-01T23:59:30", "2026-03-01T23:59:59", "2026-03-02T00:00:10",
             "2026-03-02T00:00:29", "2026-03-02T00:00:30", None]
    rows = facts(spark, [{"txn_id": str(i), "timestamp": t, "merchant_id": f"M{i % 2}", "amount": i} for i, t in enumerate(times)])
    got = velocity_search.trailing_measures(rows, [60]).select("amount", "n_txns", "n_merchants", "sum_amount").collect()
    assert sorted(tuple(map(int, r)) for r in got) == [(0, 2, 2, 1), (1, 2, 2, 1), (2, 3, 2, 3), (3, 4, 2, 6), (4, 5, 2, 10), (5, 4, 2, 14)]
    with pytest.raises(ValueError):
        velocity_search.trailing_measures(rows, [90_000])


def test_uses_abroad_within_two_hours(spark):
    """Made-up uses: one second, across midnight, exactly two hours, and with uses at home between."""
    uses = [("a", "2026-03-01T10:00:00", "US"), ("a", "2026-03-01T10:00:00", "CA"), ("a", "2026-03-01T12:00:00", "US"),
            ("b", "2026-03-01T23:30:00", "US"), ("b", "2026-03-02T00:10:00", "US"), ("b", "2026-03-02T01:29:59", "FR"),
            ("c", "2026-03-01T10:00:00", "US"), ("c", "2026-03-01T12:00:00", "FR"), ("d", None, "US"), ("d", "2026-03-01T10:00:00", None)]
    rows = facts(spark, [{"txn_id": str(i), "card_id": c, "timestamp": t, "country": x, "channel": "atm", "amount": 1}
                         for i, (c, t, x) in enumerate(uses)])
    got = {r.card_id: (r.n_conflicting, r.countries, int(r.total_amount)) for r in cloning.cloned_cards(rows).collect()}
    assert got == {"a": (2, ["CA", "US"], 2), "b": (3, ["FR", "US"], 3)}
    wider = {r.card_id: r.n_conflicting for r in cloning.cloned_cards(rows, hours=30).collect()}
    assert wider == {"a": 3, "b": 3, "c": 2}
    assert cloning.cloned_cards(rows.withColumn("channel", F.lit("online"))).count() == 0


def test_cards_used_at_a_suspect_while_it_exposed_others(spark):
    """Made-up visits around a suspect's exposures; card x has fraud with stolen data itself."""
    visits = [("a", "M1", "2026-03-01T00:00:00"), ("a", "M1", "2026-03-05T00:00:00"), ("a", "M2", "2026-03-02T00:00:00"),
              ("b", "M1", "2026-03-05T00:00:01"), ("x", "M1", "2026-03-02T00:00:00"), ("x", "M3", "2026-03-09T00:00:00")]
    rows = facts(spark, [{"txn_id": str(i), "card_id": c, "merchant_id": m, "timestamp": t, "is_fraud": m == "M3"}
                         for i, (c, m, t) in enumerate(visits)])
    reports = spark.createDataFrame([("5", "confirmed_fraud", "counterfeit")], "txn_id string, resolution string, fraud_type string")
    suspects = spark.createDataFrame([("M1", 3.0, ts("2026-03-01T00:00:00"), ts("2026-03-05T00:00:00")),
                                      ("M2", 4.0, ts("2026-03-02T00:00:00"), ts("2026-03-02T00:00:00"))],
                                     "merchant_id string, lift double, first_exposure timestamp, last_exposure timestamp")
    got = compromise.cards_to_reissue(rows, reports, suspects).select("card_id", "n_suspects", "n_visits", "max_lift").collect()
    assert [tuple(r) for r in got] == [("a", 2, 3, 4.0)]


@pytest.mark.parametrize("values", [[1], [5, 5, 5], list(range(25)), [1] * 80 + list(range(20)), [0.5, 2, 2, 3]])
def test_edges_are_the_smallest_values_that_reach_each_tenth(spark, values):
    rows = spark.createDataFrame([("f", float(v)) for v in values], "feature string, x double").repartition(3)
    want = {min(v for v in values if 10 * sum(w <= v for w in values) >= i * len(values)) for i in range(1, 10)}
    assert drift.quantile_edges(rows).first().edges == sorted(want)
