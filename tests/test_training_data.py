"""Training-data jobs against their SQL statements, plus split laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import labeling
from ledgerflow.operators.training import split_by_id_col
from ledgerflow.plans import training_data as T
from oracle import assert_same

CASES = [
    (T.scan_review_sheets, T.SCAN_REVIEW_SHEETS_SQL),
    (T.union_reviewed_months, T.UNION_REVIEWED_MONTHS_SQL),
    (T.propose_category_rules, T.PROPOSE_CATEGORY_RULES_SQL),
    (T.union_flow_months, T.UNION_FLOW_MONTHS_SQL),
    (T.training_set, T.TRAINING_SET_SQL),
    (T.merge_labels, T.MERGE_LABELS_SQL),
    (T.split_by_id, T.SPLIT_BY_ID_SQL),
    (T.split_random, T.SPLIT_RANDOM_SQL),
    (T.encode_labels, T.ENCODE_LABELS_SQL),
    (T.label_dictionary, T.LABEL_DICTIONARY_SQL),
    (T.group_split_legacy, T.GROUP_SPLIT_LEGACY_SQL),
    (T.class_distribution, T.CLASS_DISTRIBUTION_SQL),
    (T.numeric_profile, T.NUMERIC_PROFILE_SQL),
    (T.missing_profile, T.MISSING_PROFILE_SQL),
    (T.cardinality_profile, T.CARDINALITY_PROFILE_SQL),
    (T.snapshot_training_set, T.SNAPSHOT_TRAINING_SET_SQL),
    (T.training_label_report, T.VALIDATE_LABEL_SET_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_split_by_id_known_answers(spark):
    df = spark.createDataFrame([(17,), (-18,), (-19,), (None,)], "tid bigint")
    got = [r[0] for r in df.select(split_by_id_col(F.col("tid"))).collect()]
    assert got == ["train", "validation", "test", "unknown"]


def test_split_random_share_and_stability(spark, sf001):
    a = T.split_random(spark, sf001)
    b = T.split_random(spark, sf001).repartition(3)
    assert sorted(a.collect()) == sorted(b.collect())
    big = spark.range(20000).select(F.col("id").alias("tid"))
    from ledgerflow.operators.training import split_random_col
    share = big.select(split_random_col(F.col("tid")).alias("s")).where("s = 'test'").count() / 20000
    assert abs(share - 0.3) < 0.01


def test_snapshot_replaces_only_its_run(spark, sf001, tmp_path):
    root = str(tmp_path / "snaps")
    T.snapshot_training_set(spark, sf001, run_id="run-a", root=root)
    first = T.snapshot_training_set(spark, sf001, run_id="run-b", root=root).count()
    again = T.snapshot_training_set(spark, sf001, run_id="run-b", root=root).count()
    assert first == again
    assert spark.read.parquet(root).where("run_id = 'run-a'").count() == first


def test_label_check_fails_on_problems(spark, sf001):
    with pytest.raises(T.LabelSetError):
        T.validate_label_set(spark, sf001)


def test_proposed_rules_tell_what_the_lookup_lacks(spark):
    # made-up reviews and lookup rows
    reviews = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), ("d", "x"), ("D", "x"), (None, "x"), ("e", None)],
                                    "description string, category string")
    rules = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "x"), ("b", None), ("c", "y"), ("d", "x"), ("d", "y"), ("e", "x")],
                                  "description string, category string")
    found = {r["description"]: tuple(r)[1:] for r in labeling.propose_category_rules(reviews, rules).collect()}
    assert found == {"a": ("x", 2, 1, 2, "same"), "b": ("x", 1, 1, 2, "differs"), "c": ("x", 1, 1, 1, "differs"),
                     "d": ("x", 1, 1, 2, "differs"), "D": ("x", 1, 1, 0, "new"), "e": (None, 0, 0, 1, "unreviewed")}
