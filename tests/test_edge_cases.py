"""Inputs that once stopped a job or left stale rows, and small hand-worked results."""

import base64
import datetime as dt
import glob
from decimal import Decimal

from ledgerflow.operators import drift, ledger, reports
from ledgerflow.sources import sinks
from ledgerflow.streaming.events import parse_month_markers


def test_drift_report_with_empty_path(spark):
    body = '{"driftSkewInfo": [{"path": {"step": []}, "driftMeasurements": [{"value": 0.5, "threshold": 0.3}]}]}'
    out = drift.drift_verdict(spark.createDataFrame([(1, body)], "report_id bigint, body string")).first()
    assert out["drift"] and out["n_used"] == 1


def test_marker_with_windows_line_ends(spark):
    data = base64.b64encode(b"202503\r\neu-west\r\n").decode()
    out = parse_month_markers(spark.createDataFrame([(1, data)], "message_id bigint, data string")).first()
    assert (out["month"], out["region"]) == (202503, "eu-west")


def test_publishing_again_drops_old_months(spark, tmp_path):
    rows = spark.createDataFrame([(m, "t", "s") for m in (1, 2, 3)], "month int, type string, state string")
    sinks.publish_clustered_ledger(rows, str(tmp_path / "t"))
    assert sinks.publish_clustered_ledger(rows.where("month = 2"), str(tmp_path / "t")).count() == 1


def test_one_month_is_written_by_more_tasks_as_it_grows(spark, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        for n in (100, 200_000):
            sinks.write_partitions(spark.range(n).selectExpr("1 AS month", "uuid() AS text"), str(tmp_path / str(n)), ["month"])
    finally:
        spark.conf.set(key, before)
    small, large = (len(glob.glob(f"{tmp_path}/{n}/month=1/*.parquet")) for n in (100, 200_000))
    assert small == 1 and large > 3


def test_transactions_loaded_twice(spark):
    kind = ("type string, product string, started timestamp_ntz, completed timestamp_ntz, description string, "
            "amount decimal(18,2), fee decimal(18,2), currency string, state string, balance decimal(18,2), month int, account string")
    day = dt.datetime(2025, 1, 2)
    row = lambda text, amount, month: ("CARD_PAYMENT", "Current", day, None, text, amount, None, "CHF", "COMPLETED", None, month, "CHF")
    raw = spark.createDataFrame([row("Coffee", Decimal(-5), 202501), row("Kaffee", Decimal(-5), 202502),
                                 row("Coffee", Decimal(-5), 202501), row("Coffee", Decimal(-6), 202501)], kind)
    [found] = ledger.wallet_double_entries(raw).collect()
    assert (found["n_rows"], found["n_months"], found["excess"], found["balance"]) == (3, 2, Decimal(-10), Decimal(0))
    assert found["completed"] == dt.datetime(1970, 1, 1)


def test_flows_keep_their_cents(spark):
    flows = spark.createDataFrame([(dt.date(2025, 5, 1), Decimal("-10.55"), "food", None),
                                   (dt.date(2025, 5, 1), Decimal("-7.50"), "rent", reports.SHARED_COMMENT)],
                                  "month_date date, amount decimal(18,2), new_label string, comment string")
    out = {(r["payer"], r["category"]): r["amount"] for r in reports.allocate_flows(flows).collect()}
    assert out[("own", "food")] == Decimal("-10.55") and out[("partner", "rent")] == -3
    assert sum(v for (_, c), v in out.items() if c != "remainder") == Decimal("-18.05")
    assert sum(v for (p, _), v in out.items() if p == "own") == 0
