"""Vector search against brute force over vectors built here."""

import numpy as np
import pytest

from ledgerflow.llm.exact_search import exact_top_k
from ledgerflow.llm.prefix_forest import PrefixForest, nearest_by_forest

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def vectors(n, dim=16, seed=3):
    return np.random.default_rng(seed).standard_normal((n, dim)).astype(np.float32)


def brute(rows, query, k):
    scores = sorted(((-float(rows[query] @ v), i) for i, v in enumerate(rows) if i != query))
    return [i for _, i in scores[:k]]


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append(r["vec_id"])
    return out


def test_exact_top_k_matches_brute_force_with_ties_and_copies(spark):
    rows = vectors(60)
    rows[30:45] = rows[7]
    whole = np.floor(rows.astype(float) * 64)
    odd = [(100, None, "x"), (120, [1.0, None], "x"), (140, [float("nan")] * 16, "x"), (160, [], "x")]
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)] * 2 + odd, SCHEMA)
    assert answers(exact_top_k(df, 5)) == {q: brute(whole, q, 5) for q in (0, 20, 40)}


def test_huge_components_do_not_fail(spark):
    df = spark.createDataFrame([(i, [1e30, float(i)], "x") for i in range(3)], SCHEMA)
    assert answers(exact_top_k(df, 5)) == {0: [1, 2]}


@pytest.mark.parametrize("search", [exact_top_k, nearest_by_forest])
def test_empty_and_single(spark, search):
    assert search(spark.createDataFrame([], SCHEMA)).count() == 0
    assert search(spark.createDataFrame([(0, [1.0], "x")], SCHEMA)).count() == 0


def test_forest_recall(spark):
    rows = vectors(3000, 32)
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)] + [(9000, [0.0] * 32, "x")], SCHEMA)
    found = answers(nearest_by_forest(df, 10, 100))
    assert len(found) == 30
    assert np.mean([len(set(found[q]) & set(brute(rows.astype(float), q, 10))) / 10 for q in found]) >= 0.9


def test_forest_starts_at_longest_prefixes():
    rows = vectors(2000).astype(float)
    found = next(PrefixForest(rows).candidates(rows[5:6], 64))
    assert 5 in found and len(found) < 200
