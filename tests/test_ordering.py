"""Ranks, sums and neighbours across slices against plain Python, with hot groups, ties and missing values."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import SLICE, numbered, quantiles, running_sums, sliced, value_slices, with_next


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Small slices stay apart instead of being merged by size."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(8)
    rows = {("hot", float(v)) for v in rng.normal(size=900)} | {("hot", v) for v in np.linspace(0.99, 1, 200).tolist()}
    rows |= {("small", 1.0), ("small", 2.0), (None, 5.0), (None, 7.0), (None, 6.0)}
    return [(k, v, int(n)) for (k, v), n in zip(sorted(rows, key=str), rng.integers(0, 9, len(rows)))]


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_and_next(spark, values, descending):
    slices = sliced(spark.createDataFrame(values, "k string, v double, n int"), ["k"], "v", descending)
    sizes = [r["count"] for r in slices.groupBy(SLICE).count().collect()]
    assert len(sizes) > 4 and max(sizes) < len(values) / 2        # the hot group is split, where its values crowd as well
    got = {(r["k"], r["v"]): r["cum_n"] for r in running_sums(slices, ["k"], "v", ["n"], descending).collect()}
    follows = (lambda a, b: a >= b) if descending else (lambda a, b: a <= b)
    assert got == {(k, v): sum(m for j, w, m in values if j == k and follows(w, v)) for k, v, _ in values}
    if not descending:
        later = {(r["k"], r["v"]): (r["next_v"], r["next_n"]) for r in with_next(slices, ["k"], "v", ["v", "n"]).collect()}
        assert later == {(k, v): min(((w, m) for j, w, m in values if j == k and w > v), default=(None, None)) for k, v, _ in values}


def test_numbered(spark):
    words = [f"w{i}é" for i in range(500)]
    got = numbered(spark.createDataFrame([(w,) for w in words], "term string"), "term", "index").collect()
    assert [r["term"] for r in sorted(got, key=lambda r: r["index"])] == sorted(words)
    assert sorted(r["index"] for r in got) == list(range(500))


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(9)
    rows = [("hot", float(v)) for v in rng.integers(0, 300, 5001)] + [("one", 4.5), ("two", 1.0), ("two", 2.0), ("none", None), ("two", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    got = {r["k"]: r[1:] for r in quantiles(value_slices(df, ["k"], "v"), ["k"], "v", {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.973, "e": 1.0}).collect()}
    for k in ("hot", "one", "two"):
        assert got.pop(k) == pytest.approx(np.quantile([v for j, v in rows if j == k and v is not None], [0, 0.25, 0.5, 0.973, 1]))
    assert not got
