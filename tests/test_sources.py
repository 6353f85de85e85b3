"""Readers, writers, landing, inventory and quarantine on small files the tests write."""

from __future__ import annotations

import gzip
import json
import os

import pytest
from pyspark.sql import functions as F

from txnrisk import schemas
from txnrisk.sources import curate, files, inventory, landing, quarantine

# Report rows made up for the tests.
REPORTS = [
    {"report_id": "FR-1", "txn_id": "T1", "timestamp": "2026-03-01T10:00:00", "reported_by": "bank",
     "fraud_type": "counterfeit", "amount_disputed": 12.5, "resolution": "confirmed_fraud"},
    {"report_id": "FR-2", "txn_id": "T2", "timestamp": "n/a", "reported_by": None,
     "fraud_type": "", "amount_disputed": 3, "resolution": "pending"},
    {"report_id": "FR-3", "txn_id": "T3", "timestamp": None, "reported_by": "customer",
     "fraud_type": None, "amount_disputed": None, "resolution": None},
]


def _gz(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="") as f:
        f.write(text)


def test_partition_nulls_and_pruning(spark, tmp_path):
    df = spark.createDataFrame([(1, "mobile"), (2, None), (3, ""), (4, " Tablet ")], "x int, device_type string")
    out = str(tmp_path / "t")
    files.write_partitioned(df, out, ["device_type"])
    back = files.read_table(spark, out, spark.createDataFrame([], "x int, device_type string").schema)
    got = {r["x"]: r["device_type"] for r in back.collect()}
    assert got == {1: "mobile", 2: None, 3: None, 4: " Tablet "}
    plan = back.filter(F.col("device_type") == "mobile")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(device_type" in plan


def test_csv_round_trip_keeps_blanks_and_unicode(spark, tmp_path):
    src = str(tmp_path / "m" / "merchants.csv.gz")
    _gz(src, "merchant_id,name,category,country,risk_score,avg_transaction_amount,monthly_volume\r\n"
             'MERCH-1,  Padded  ,retail,US,3,12.5,100\r\nMERCH-2,"Comma, Inc",grocery,UK,,7,5\r\n'
             "MERCH-3,Café 東京,travel,JP,9,1.25,1\r\n")
    got = {r["merchant_id"]: r for r in curate.curate_merchants(spark, src, str(tmp_path / "out")).collect()}
    assert got["MERCH-1"]["name"] == "  Padded  " and got["MERCH-2"]["name"] == "Comma, Inc"
    assert got["MERCH-2"]["risk_score"] is None and got["MERCH-3"]["name"] == "Café 東京"
    again = curate.curate_merchants(spark, src, str(tmp_path / "out"))
    assert again.count() == 3


def test_json_array_round_trip(spark, tmp_path):
    src = str(tmp_path / "r" / "reports.json.gz")
    _gz(src, "[\n" + ",\n".join(json.dumps(r) for r in REPORTS) + "\n]")
    back = curate.curate_fraud_reports(spark, src, str(tmp_path / "out"))
    got = {r["report_id"]: r for r in back.collect()}
    assert got["FR-2"]["timestamp"] == "n/a" and got["FR-2"]["fraud_type"] is None
    assert got["FR-1"]["amount_disputed"] == 12.5 and got["FR-3"]["amount_disputed"] is None
    assert back.count() == 3


def test_quarantine_whole_bad_files(spark, tmp_path):
    good = "[\n" + ",\n".join(json.dumps(r) for r in REPORTS) + "\n]"
    base = tmp_path / "in"
    _gz(str(base / "good.json.gz"), good)
    _gz(str(base / "no_bracket.json.gz"), good.rstrip("]\n"))
    _gz(str(base / "no_comma.json.gz"), good.replace("},\n{", "}\n{", 1))
    typo = [dict(REPORTS[0], amount_disputed="12.5")] + REPORTS[1:]
    _gz(str(base / "mistyped.json.gz"), json.dumps(typo))
    extra = [dict(REPORTS[0], surprise=1)]
    _gz(str(base / "extra_field.json.gz"), json.dumps(extra))
    out = quarantine.json_array_quarantine(spark, str(base), str(tmp_path / "cur"), str(tmp_path / "q"))
    got = {r["file_name"]: (r["status"], r["n_rows"]) for r in out.collect()}
    assert got == {"good.json.gz": ("parsed", 3), "no_bracket.json.gz": ("quarantined", 0),
                   "no_comma.json.gz": ("quarantined", 0), "mistyped.json.gz": ("quarantined", 0),
                   "extra_field.json.gz": ("quarantined", 0)}
    assert spark.read.parquet(str(tmp_path / "cur")).count() == 3
    assert len(os.listdir(tmp_path / "q")) >= 4


def test_landing_is_load_once(spark, tmp_path):
    src, land = str(tmp_path / "src"), str(tmp_path / "landing")
    header = ",".join(schemas.TRANSACTIONS.fieldNames())
    _gz(f"{src}/card_transactions/day1.csv.gz", header + "\r\nT1,2026-03-01 10:00:00,C,M,1,USD,retail,US,online,false\r\n")
    _gz(f"{src}/fraud_reports/day1.json.gz", json.dumps(REPORTS))
    fmt = {"card_transactions": "csv", "fraud_reports": "json"}
    first = {r["file_name"]: (r["action"], r["n_records"]) for r in
             landing.land_new_files(spark, src, land, fmt).collect()}
    assert first == {"card_transactions/day1.csv.gz": ("landed", 1), "fraud_reports/day1.json.gz": ("landed", 3)}
    _gz(f"{src}/card_transactions/day1.csv.gz", header + "\r\nCHANGED\r\nMORE\r\n")
    _gz(f"{src}/card_transactions/day2.csv.gz", header + "\r\nT2,x\r\nT3,y\r\n")
    second = {r["file_name"]: (r["action"], r["n_records"]) for r in
              landing.land_new_files(spark, src, land, fmt).collect()}
    assert second["card_transactions/day1.csv.gz"] == ("skipped", 0)
    assert second["card_transactions/day2.csv.gz"] == ("landed", 2)
    third = landing.land_new_files(spark, src, land, fmt).collect()
    assert {r["action"] for r in third} == {"skipped"}
    assert spark.read.parquet(land).count() == 6
    with pytest.raises(Exception):
        landing.land_new_files(spark, str(tmp_path / "missing"), land, fmt).collect()


def test_landing_opens_only_new_files(spark, tmp_path):
    """A landed file that is damaged afterwards (made up for the test) does not stop the next run."""
    src, land = str(tmp_path / "src"), str(tmp_path / "landing")
    header = ",".join(schemas.TRANSACTIONS.fieldNames())
    _gz(f"{src}/card_transactions/day [1].csv.gz", header + "\r\nT1,x\r\n")
    landing.land_new_files(spark, src, land, {"card_transactions": "csv"}).collect()
    with open(f"{src}/card_transactions/day [1].csv.gz", "wb") as f:
        f.write(b"no gzip data")
    _gz(f"{src}/card_transactions/day2.csv.gz", header + "\r\nT2,x\r\n")
    got = {r["file_name"]: (r["action"], r["n_records"]) for r in
           landing.land_new_files(spark, src, land, {"card_transactions": "csv"}).collect()}
    assert got == {"card_transactions/day [1].csv.gz": ("skipped", 0), "card_transactions/day2.csv.gz": ("landed", 1)}


def test_read_zone_merges_schemas_and_prunes(spark, tmp_path):
    path = str(tmp_path / "zone")
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{path}/day=a")
    spark.createDataFrame([(2, "new")], "x int, later string").write.parquet(f"{path}/day=b")
    rows = {(r["x"], r["later"], r["day"]) for r in curate.read_zone(spark, path).collect()}
    assert rows == {(1, None, "a"), (2, "new", "b")}
    assert [r["x"] for r in curate.read_zone(spark, path, "day", ["b"]).collect()] == [2]


def test_zone_inventory_counts_rows(spark, tmp_path):
    lake = str(tmp_path / "lake")
    header = ",".join(schemas.DEVICES.fieldNames())
    _gz(f"{lake}/landing/device_fingerprints/d.csv.gz",
        header + "\r\nS1,T1,mobile,iOS,Safari,US,X,false,true,1\r\nS2,T2,,iOS,Safari,US,X,false,true,1\r\n")
    _gz(f"{lake}/landing/fraud_reports/r.json.gz", json.dumps(REPORTS))
    curate.curate_devices(spark, f"{lake}/landing/device_fingerprints", f"{lake}/curated/device_fingerprints")
    got = {(r["zone"], r["dataset"], r["partition"]): (r["n_files"], r["n_rows"])
           for r in inventory.zone_inventory(spark, lake).collect()}
    assert got[("landing", "device_fingerprints", "")] == (1, 2)
    assert got[("landing", "fraud_reports", "")] == (1, 3)
    assert got[("curated", "device_fingerprints", "device_type=mobile")][1] == 1
    assert sum(v[1] for k, v in got.items() if k[0] == "curated") == 2
