"""Lookups keep every row and find the same values, whichever way a key goes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import reports
from ledgerflow.operators.lookup import lookup
from oracle import rows_of_spark


@pytest.mark.parametrize("most_rows", [0, 10_000])
def test_lookup(spark, most_rows):
    keys = ["hot"] * 3000 + ["frequent, unknown"] * 50 + [None] * 900 + [f"k{i}" for i in range(2000)]
    table = spark.createDataFrame([("hot", 1), ("unused", 2)] + [(f"k{i}", i) for i in range(1, 2000)], "k string, v int")
    df = spark.createDataFrame([(k, i % 7) for i, k in enumerate(keys)], "k string, n int")
    known = {"hot": 1} | {f"k{i}": i for i in range(1, 2000)}
    want = spark.createDataFrame([(k, i % 7, known.get(k)) for i, k in enumerate(keys)], "k string, n int, v int")
    assert rows_of_spark(lookup(df, "k", table, "v", most_rows)) == rows_of_spark(want)


def test_planned_and_paid_costs(spark):
    costs = spark.createDataFrame([(-3.0, True, True), (-2.5, True, True), (-3.0, False, True), (-3.5, False, True), (-10.01, False, False)],
                                  "amount double, planned boolean, shared boolean")
    got = {(r["payer"], r["flow"]): float(r["amount"]) for r in reports.planned_and_paid_costs(costs, 100).collect()}
    shared = {"planned_shared": -2, "paid_shared": -2}
    assert got == ({("all", "planned"): -5.5, ("all", "paid"): -16.51} | {(p, f): a for p in ("own", "partner") for f, a in shared.items()}
                   | {("own", "planned_alone"): 0, ("own", "paid_alone"): -10.01, ("own", "budget"): 100, ("own", "remainder"): -85.99,
                      ("partner", "remainder"): 4})
    none = {tuple(r)[:2] for r in reports.planned_and_paid_costs(costs.where(F.lit(False)), 0).collect()}
    assert none == set(got)
