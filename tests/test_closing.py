"""Month and year closing jobs against their SQL statements, and growth of the stored ledger."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import ledger
from ledgerflow.plans import closing as C
from oracle import assert_same, rows_of_spark

CASES = [
    (C.add_ledger_month, C.ADD_LEDGER_MONTH_SQL),
    (C.year_close, C.YEAR_CLOSE_SQL),
    (C.budget_check, C.BUDGET_CHECK_SQL),
    (C.publish_ledger_views, C.PUBLISH_LEDGER_VIEWS_SQL),
    (C.review_accuracy, C.REVIEW_ACCURACY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_stored_ledger_equals_a_new_one(spark, tmp_path):
    # made-up rows: the second month holds an earlier sighting of "a" and of missing descriptions
    row = lambda month, day, text: ("CARD_PAYMENT", "Current", dt.datetime(2026, 1, day), None, text, None, None, "CHF",
                                    "PENDING", None, month, "CHF")
    raw = spark.createDataFrame(
        [row(202601, 5, "a"), row(202601, 6, None), row(202601, 7, "b"), row(202602, 3, "a"), row(202602, 2, None),
         row(202602, 9, "b"), row(202602, 9, "b"), row(202602, 8, "c"), row(202603, 1, "c")],
        "type string, product string, started timestamp_ntz, completed timestamp_ntz, description string, "
        "amount decimal(18,2), fee decimal(18,2), currency string, state string, balance decimal(18,2), month int, "
        "account string")
    root = str(tmp_path / "stored")

    def check(month):
        until = raw.where(F.col("month") <= month)
        assert rows_of_spark(C.stored_ledger(spark, root)) == rows_of_spark(ledger.wallet_ledger(until))
        assert rows_of_spark(C.first_seen_before(spark, root, month + 1)) == rows_of_spark(ledger.description_first_seen(until))
        assert len(list((tmp_path / "stored" / "first_seen").glob("slot=*"))) <= 2

    assert all(r["is_new"] for r in C.add_month(raw, root, 202601).collect())       # the first month needs no history
    check(202601)
    for _ in range(2):      # adding a month again changes nothing
        added = C.add_month(raw, root, 202602).collect()
        assert sorted((r["description"] or "", r["is_new"]) for r in added) == [
            ("", False), ("a", False), ("b", False), ("b", False), ("c", True)]
        check(202602)
    C.add_month(raw, root, 202603)
    check(202603)
    for month in (202601, 202602, 202603):      # from an older month on again
        C.add_month(raw, root, month)
    check(202603)
