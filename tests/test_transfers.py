"""Top-ups and the payments that funded them, against a plain search row by row."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from ledgerflow.operators import transfers
from ledgerflow.plans import ledgers
from oracle import rows_of_spark


def searched(top_ups: list, payments: list) -> tuple[Counter, Counter]:
    """Pairs and used payments, taking for each top-up in turn the first free payment that fits."""
    free = sorted(payments, key=lambda p: (p["date"], p["bank"] == "card"))
    pairs, used = Counter(), Counter()
    for t in sorted(top_ups, key=lambda t: t["started"]):
        day = t["started"].date()
        own = next((p for p in free if p["currency"] == t["currency"] and -p["amount"] == t["amount"]
                    and day - dt.timedelta(3) <= p["date"] <= day), None)
        if own:
            free.remove(own)
            used[own["date"].year, own["currency"], own["bank"]] += own["amount"]
        pairs[t["started"], t["amount"].normalize(), t["currency"], own and own["date"], own and own["bank"]] += 1
    return pairs, used


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_pairs_equal_a_search_row_by_row(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    got = rows_of_spark(ledgers.own_transfers(spark, tables, root=str(tmp_path)))
    top_ups = transfers.completed_top_ups(ledgers.wallet_ledger(spark, tables)).collect()
    payments = ledgers.unified_ledger(spark, tables).where("bank <> 'wallet' AND amount < 0 AND date IS NOT NULL").collect()
    pairs, used = searched(top_ups, payments)
    assert got == pairs and sum(got.values()) == len(top_ups)
    before = {tuple(r)[:3]: r["spend"] for r in ledgers.annual_spend(spark, tables).collect()}
    after = {tuple(r)[:3]: r["spend"] for r in spark.read.parquet(f"{tmp_path}/annual_spend").collect()}
    assert {k: v for k, v in after.items() if v} == {k: v + used[k] for k, v in before.items() if v + used[k]}


def test_payments_wait_three_days_and_serve_in_order(spark):
    # made-up transfers of equal amounts
    at = lambda day, hour=12: dt.datetime(2026, 1, day, hour)
    top_ups = spark.createDataFrame([(i, t, Decimal(50), "CHF") for i, t in enumerate(
        [at(5, 0), at(5, 1), at(5, 2), at(5, 3), at(9), at(12)])], "tid bigint, started timestamp_ntz, amount decimal(18,2), currency string")
    paid = lambda bank, day, amount=-50, currency="CHF": (bank, dt.date(2026, 1, day), Decimal(amount), currency)
    payments = spark.createDataFrame(
        [paid("card", 5), paid("giro", 5), paid("giro", 1), paid("giro", 2), paid("giro", 10, 50), paid("giro", 9, -50, "EUR"), paid("card", 6),
         paid("giro", 13)], "bank string, date date, amount decimal(18,2), currency string")
    rows = transfers.pair_top_ups(top_ups, transfers.fund_top_ups(top_ups, payments)).orderBy("started").collect()
    assert [(r["paid_date"] and r["paid_date"].day, r["paid_bank"]) for r in rows] == [
        (2, "giro"), (5, "giro"), (5, "card"), (None, None), (6, "card"), (None, None)]
    empty = top_ups.limit(0)
    assert transfers.pair_top_ups(empty, transfers.fund_top_ups(empty, payments)).count() == 0
