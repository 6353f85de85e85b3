"""Per-card history features: the velocity laws, day boundaries and a brute-force check."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from txnrisk.operators import history

from .builders import facts


@pytest.fixture(autouse=True, params=[0, history.BUSY_ROWS], ids=["cut into spans", "whole cards"])
def busy_rows(request, monkeypatch):
    """Each test runs with every card cut into spans, and with none."""
    monkeypatch.setattr(history, "BUSY_ROWS", request.param)


def _counts(spark, times, **kw):
    rows = [{"txn_id": f"T{i:03d}", "timestamp": t, "amount": 10} for i, t in enumerate(times)]
    h = history.with_history(facts(spark, rows), **kw)
    return {r["txn_id"]: r for r in h.collect()}


def test_sixth_in_ten_minutes_fires_alone(spark):
    times = [f"2026-03-01T10:0{i}:00" for i in range(5)] + ["2026-03-01T10:05:30"]
    got = _counts(spark, times)
    assert [got[f"T{i:03d}"]["count_10m"] for i in range(6)] == [1, 2, 3, 4, 5, 6]


def test_frame_edge_599_and_600_seconds(spark):
    start = dt.datetime(2026, 3, 1, 10, 0, 0)
    inside = [(start + dt.timedelta(seconds=s)).isoformat() for s in (0, 100, 200, 300, 400, 599)]
    outside = [(start + dt.timedelta(seconds=s)).isoformat() for s in (0, 100, 200, 300, 400, 600)]
    assert _counts(spark, inside)["T005"]["count_10m"] == 6
    assert _counts(spark, outside)["T005"]["count_10m"] == 5


def test_same_second_rows_all_count(spark):
    got = _counts(spark, ["2026-03-01T10:00:00"] * 6)
    assert {r["count_10m"] for r in got.values()} == {6}
    assert sorted(r["seconds_since_prev"] for r in got.values() if r["seconds_since_prev"] is not None) == [0] * 5


def test_windows_cross_midnight(spark):
    times = ["2026-03-01T23:56:00", "2026-03-01T23:58:00", "2026-03-02T00:01:00",
             "2026-03-02T00:03:00", "2026-03-02T00:04:00", "2026-03-02T00:05:00"]
    got = _counts(spark, times)
    assert got["T005"]["count_10m"] == 6
    assert got["T005"]["count_24h"] == 6
    assert got["T002"]["seconds_since_prev"] == 180
    assert got["T002"]["prior_n"] == 2


def test_previous_row_days_earlier_and_null_time(spark):
    rows = [{"txn_id": "A", "timestamp": "2026-03-01T10:00:00", "amount": 5},
            {"txn_id": "B", "timestamp": "2026-03-09T10:00:00", "amount": 7},
            {"txn_id": "C", "timestamp": None, "amount": 9}]
    got = {r["txn_id"]: r for r in history.with_history(facts(spark, rows)).collect()}
    assert got["B"]["seconds_since_prev"] == 8 * 86400
    assert got["B"]["count_24h"] == 1 and got["B"]["prior_n"] == 1
    assert got["C"]["count_10m"] is None and got["C"]["prior_n"] is None


def test_constant_history_has_no_zscore(spark):
    rows = [{"txn_id": f"T{i}", "timestamp": f"2026-03-0{i + 1}T10:00:00", "amount": 20}
            for i in range(4)]
    dev = {r["txn_id"]: r for r in history.amount_deviation(
        history.with_history(facts(spark, rows))).collect()}
    assert dev["T0"]["amount_zscore"] is None and dev["T0"]["prior_mean"] is None
    assert dev["T3"]["prior_std"] == 0.0 and dev["T3"]["amount_zscore"] is None


def _brute(rows):
    out = {}
    by_card = {}
    for r in rows:
        if r["timestamp"] is not None:
            by_card.setdefault(r["card_id"], []).append(r)
    for card, rs in by_card.items():
        rs.sort(key=lambda r: (r["timestamp"], r["txn_id"]))
        for i, r in enumerate(rs):
            t = r["timestamp"]
            c10 = sum(1 for x in rs if t - dt.timedelta(seconds=600) < x["timestamp"] <= t)
            c24 = sum(1 for x in rs if t - dt.timedelta(seconds=86400) < x["timestamp"] <= t)
            s1h = sum(x["amount"] for x in rs if t - dt.timedelta(seconds=3600) < x["timestamp"] <= t)
            prev = None if i == 0 else int((t - rs[i - 1]["timestamp"]).total_seconds())
            out[r["txn_id"]] = (c10, c24, round(float(s1h), 2), prev, i)
    return out


def test_matches_brute_force_on_random_cards(spark):
    rnd = random.Random(7)
    base = dt.datetime(2026, 3, 1, 20, 0, 0)
    rows = []
    for i in range(400):
        card = rnd.choice(["HOT", "HOT", "HOT", "A", "B", "C"])
        t = base + dt.timedelta(seconds=rnd.choice([rnd.randint(0, 4 * 86400), rnd.randint(0, 900)]))
        rows.append({"txn_id": f"T{i:04d}", "card_id": card, "timestamp": t.isoformat(),
                     "amount": rnd.randint(1, 500)})
    rows.append({"txn_id": "NULLTIME", "card_id": "HOT", "timestamp": None, "amount": 3})
    got = {r["txn_id"]: r for r in history.with_history(facts(spark, rows)).collect()}
    from .builders import ts
    want = _brute([dict(r, timestamp=ts(r["timestamp"])) for r in rows])
    for tid, (c10, c24, s1h, prev, n_prior) in want.items():
        g = got[tid]
        assert (g["count_10m"], g["count_24h"], float(g["sum_1h"]), g["seconds_since_prev"],
                g["prior_rows"]) == (c10, c24, s1h, prev, n_prior), tid
    assert got["NULLTIME"]["count_10m"] is None


def test_bursts_split_at_gap(spark):
    burst = [f"2026-03-01T10:0{i}:00" for i in range(6)]
    rows = [{"txn_id": f"T{i}", "timestamp": t, "amount": 1} for i, t in enumerate(burst)]
    rows += [{"txn_id": "LATER", "timestamp": "2026-03-01T12:00:00", "amount": 1}]
    out = history.velocity_attacks(history.with_history(facts(spark, rows))).collect()
    assert len(out) == 1 and out[0]["n_txns"] == 6 and out[0]["duration_s"] == 300
    spread = [{"txn_id": f"S{i}", "timestamp": f"2026-03-01T10:{2 * i:02d}:00", "amount": 1}
              for i in range(6)]
    spread[-1]["timestamp"] = "2026-03-01T10:10:00"
    assert history.velocity_attacks(history.with_history(facts(spark, spread))).count() == 0


def test_device_trust_ignores_fraud_confirmed_later(spark):
    dev = {"session_count": 1, "device_type": "mobile", "os": "iOS", "browser": "Safari",
           "any_vpn": False, "all_known": True}
    rows = [dict(dev, txn_id="F1", timestamp="2026-03-01T10:00:00", is_fraud=True,
                 confirmed_at="2026-03-05T00:00:00"),
            dict(dev, txn_id="N1", timestamp="2026-03-03T10:00:00"),
            dict(dev, txn_id="N2", timestamp="2026-03-06T10:00:00"),
            dict(dev, txn_id="OTHER", timestamp="2026-03-06T10:00:00", os="Android")]
    got = {r["txn_id"]: r for r in history.device_trust(facts(spark, rows)).collect()}
    assert got["N1"]["prior_device_fraud"] is False and got["N1"]["trust_score"] == 100
    assert got["N2"]["prior_device_fraud"] is True and got["N2"]["trust_score"] < 100
    assert got["F1"]["prior_device_fraud"] is False
    assert got["OTHER"]["prior_device_fraud"] is False


def test_each_row_is_shuffled_twice_at_most(spark):
    """Once for its own span and once for the next one."""
    plan = history.card_history(facts(spark, []).repartition(1))._jdf.queryExecution().analyzed().toString()
    copies = next(line for line in plan.splitlines() if "explode(array(" in line)
    assert copies.count("AS pb") == 2 or copies.count("struct(pb") == 2


def test_only_rows_near_the_end_of_a_span_are_shuffled_twice(spark):
    end = 100 * history.SPAN
    rows = [(f"T{i}", "C", end - back, 1, "M", "retail", 0, 99) for i, back in enumerate((1, 599, 600, 86400, 300000))]
    base = spark.createDataFrame(rows, "txn_id string, card_id string, ts long, amount int, merchant_id string, "
                                       "merchant_category string, block int, span long")
    copies = history._by_span(base, 600, []).where(F.col("kind") == history.CONTEXT)
    assert sorted(end - r["at"] for r in copies.collect()) == [1, 599]


def test_bursts_cross_spans_and_leave_calm_cards_out(spark):
    start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=2930 * history.SPAN - 150)
    rows = [{"txn_id": f"B{i}", "card_id": "BUSY", "timestamp": (start + dt.timedelta(minutes=i)).isoformat(), "amount": 1}
            for i in range(7)]
    rows += [{"txn_id": f"C{i}", "card_id": "CALM", "timestamp": (start + dt.timedelta(minutes=i)).isoformat(), "amount": 1}
             for i in range(5)]
    hist = history.with_history(facts(spark, rows))
    assert {r["card_id"]: r["card_peak"] for r in history.burst_starts(hist, 600).collect()} == {"BUSY": 7, "CALM": 5}
    burst, = history.velocity_attacks(hist).collect()
    assert (burst["card_id"], burst["n_txns"], burst["duration_s"]) == ("BUSY", 7, 360)
