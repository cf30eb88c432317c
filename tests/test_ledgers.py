"""Ledger and report jobs against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.operators import reports
from ledgerflow.plans import ledgers as L
from oracle import assert_same

CASES = [
    (L.wallet_ledger, L.WALLET_LEDGER_SQL),
    (L.recurring_costs, L.RECURRING_COSTS_SQL),
    (L.description_first_seen, L.DESCRIPTION_FIRST_SEEN_SQL),
    (L.ledger_month_slice, L.LEDGER_MONTH_SLICE_SQL),
    (L.label_by_rules, L.LABEL_BY_RULES_SQL),
    (L.monthly_category_spend, L.MONTHLY_CATEGORY_SPEND_SQL),
    (L.spend_by_category, L.SPEND_BY_CATEGORY_SQL),
    (L.budget_bounds, L.BUDGET_BOUNDS_SQL),
    (L.monthly_trend, L.MONTHLY_TREND_SQL),
    (L.account_validity_intervals, L.ACCOUNT_VALIDITY_INTERVALS_SQL),
    (L.giro_ledger, L.GIRO_LEDGER_SQL),
    (L.card_ledger, L.CARD_LEDGER_SQL),
    (L.unified_ledger, L.UNIFIED_LEDGER_SQL),
    (L.annual_spend, L.ANNUAL_SPEND_SQL),
    (L.distinct_descriptions, L.DISTINCT_DESCRIPTIONS_SQL),
    (L.join_category_mapping, L.JOIN_CATEGORY_MAPPING_SQL),
    (L.filter_eligible, L.FILTER_ELIGIBLE_SQL),
    (L.select_features, L.SELECT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_publish_round_trip(spark, sf001):
    stored = L.publish_clustered_ledger(spark, sf001)
    assert_same(stored, sf001, L.PUBLISH_CLUSTERED_LEDGER_SQL)
    month = spark.sql("SELECT * FROM wallet_ledger WHERE month = 202603")
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().executedPlan().toString()


def test_conform_columns_and_head_tail(spark):
    from ledgerflow.operators import reports
    # made-up rows for the test
    df = spark.createDataFrame([(1, "a", None), (2, "b", 5), (3, "c", None), (4, "d", 7)],
                               "k int, name string, n int")
    out = reports.conform_columns(df, rename={"name": "label"}, drop=["k"], casts={"n": "bigint"},
                                  fill={"n": 0, "extra": 0})
    assert out.columns == ["label", "n", "extra"]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 0, 0), ("b", 5, 0), ("c", 0, 0), ("d", 7, 0)]
    ends = reports.head_tail(df, ["k"], n=1).collect()
    assert {(r["end"], r["k"]) for r in ends} == {("head", 1), ("tail", 4)}


def test_recurring_costs_break_at_gaps(spark):
    # made-up payments: rent over the turn of the year with a rise, a gap, and a payee seen too rarely
    row = lambda day, text, amount, bank="giro", kind=None: (bank, dt.date.fromisoformat(day), text, Decimal(amount), "CHF", kind)
    rows = [row("2025-11-30", "Rent", -100), row("2025-12-01", "Rent", -100), row("2026-01-31", "Rent", -70), row("2026-01-31", "Rent", -50),
            row("2026-03-01", "Rent", -120), row("2026-03-02", None, -1), row("2026-01-01", "rent", -9), row("2026-02-01", "Rent", 100),
            *[row(f"2026-0{m}-01", "To EUR", -5, "wallet", "EXCHANGE") for m in (1, 2, 3)],
            *[row(f"2026-0{m}-01", "Music", -5, "card") for m in (1, 2, 3)]]
    unified = spark.createDataFrame(rows, "bank string, date date, description string, amount decimal(18,2), currency string, type string")
    found = {r["payee"]: tuple(r)[3:] for r in reports.recurring_costs(unified).collect()}
    assert found == {"Rent": (202511, 202601, 3, Decimal(320), Decimal(100), Decimal(120), False),
                     "Music": (202601, 202603, 3, Decimal(15), Decimal(5), Decimal(5), True)}
    assert reports.recurring_costs(unified, least_months=1).where("payee = 'Rent'").count() == 2
