"""Evaluation, drift and message jobs against SQL statements and known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.scores import with_confidence
from ledgerflow.operators import drift, evaluation as ev
from ledgerflow.plans import evaluation as E
from ledgerflow.plans import monitoring as M

CASES = [
    (E.prediction_confidence, E.PREDICTION_CONFIDENCE_OUT_SQL),
    (E.decode_labels, E.DECODE_LABELS_SQL),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    (E.classification_report, E.CLASSIFICATION_REPORT_SQL),
    (E.log_loss, E.LOG_LOSS_SQL),
    (E.accuracy_gate, E.ACCURACY_GATE_SQL),
    (E.roc_auc, E.ROC_AUC_SQL),
    (E.average_precision, E.AVERAGE_PRECISION_SQL),
    (E.threshold_sweep, E.THRESHOLD_SWEEP_SQL),
    (E.champion_challenger, E.CHAMPION_CHALLENGER_SQL),
    (E.monitoring_baseline, E.MONITORING_BASELINE_SQL),
    (E.prediction_drift, E.PREDICTION_DRIFT_SQL),
    (E.store_predictions, E.STORE_PREDICTIONS_SQL),
    (E.prediction_lines_roundtrip, E.PREDICTION_LINES_ROUNDTRIP_SQL),
    (M.retrain_gate, M.RETRAIN_GATE_SQL),
    (M.categorical_drift, M.CATEGORICAL_DRIFT_SQL),
    (M.total_variation_drift, M.TOTAL_VARIATION_DRIFT_SQL),
    (M.numeric_drift, M.NUMERIC_DRIFT_SQL),
    (M.mean_shift_drift, M.MEAN_SHIFT_DRIFT_SQL),
    (M.drift_verdict, M.DRIFT_VERDICT_SQL),
    (M.decode_file_events, M.DECODE_FILE_EVENTS_SQL),
    (M.drop_stale_events, M.DROP_STALE_EVENTS_SQL),
]


def test_confidence_known_answers(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0],), ([1000.0, 1000.0],)], "logits array<double>")
    rows = with_confidence(df).select("pred_id", "msp", "margin", "entropy").collect()
    assert rows[0][0] == 0 and [round(x, 6) for x in rows[0][1:]] == [0.665241, 0.420512, 0.832396]
    assert rows[1][0] == 0 and [round(x, 6) for x in rows[1][1:]] == [0.5, 0.0, 0.693147]


def _two_class(spark, pairs):
    rows = [("r", "candidate", i, t, [p0, 1 - p0]) for i, (t, p0) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "run_id string, model_role string, tid bigint, true_id bigint, logits array<double>")
    return with_confidence(df.withColumn("logits", F.transform("logits", lambda x: F.log(x))))


def test_threshold_sweep_known_answer(spark):
    scored = _two_class(spark, [(0, .9), (1, .2), (0, .7), (1, .6)])
    got = {round(r["threshold"], 6): round(r["macro_f1"], 6) for r in ev.threshold_sweep(scored, 2).collect()}
    assert got[1.0] == 0.0 and got[0.9] == 0.5 and got[0.8] == 1.0 and got[0.0] == 0.733333


def _np_roc_macro(y, p, k, points=1000):
    grid = np.linspace(0, 1, points)
    curves = []
    for c in range(k):
        pos = (y == c)
        if pos.all() or not pos.any():
            continue
        s = p[:, c]
        order = np.unique(s)[::-1]
        fpr, tpr = [0.0], [0.0]
        for t in order:
            fpr.append(((s >= t) & ~pos).sum() / (~pos).sum())
            tpr.append(((s >= t) & pos).sum() / pos.sum())
        fpr, tpr = np.array(fpr), np.array(tpr)
        ys = []
        for x in grid:
            at = tpr[np.isclose(fpr, x, atol=0)]
            if at.size:
                ys.append(at.max())
                continue
            i = np.searchsorted(fpr, x, side="right") - 1
            x0, y0 = fpr[i], tpr[fpr == fpr[i]].max()
            x1 = fpr[i + 1]
            y1 = tpr[fpr == x1].min()
            ys.append(y0 + (x - x0) / (x1 - x0) * (y1 - y0))
        curves.append(ys)
    mean = np.mean(curves, axis=0)
    return float(np.sum((mean[1:] + mean[:-1]) / 2) / (points - 1))


def test_macro_roc_matches_brute_force(spark, sf001):
    scored = ev.scored_set(spark.read.parquet(f"{sf001}/scored_rows.parquet"))
    got = {(r[0], r[1]): r[2] for r in ev.macro_roc(scored).collect()}
    for (run, role), value in list(got.items())[:2]:
        rows = scored.where((F.col("run_id") == run) & (F.col("model_role") == role)).select("true_id", "probas").collect()
        y = np.array([r[0] for r in rows])
        p = np.array([r[1] for r in rows])
        assert math.isclose(value, _np_roc_macro(y, p, p.shape[1]), abs_tol=1e-9)


def test_drift_known_answers(spark):
    base = ["a"] * 5 + ["b"] * 3 + ["c"] * 2
    cur = ["a"] * 2 + ["b"] * 2 + ["c"] * 3 + ["d"] * 3
    sides = spark.createDataFrame([("f", "base", v) for v in base] + [("f", "current", v) for v in cur],
                                  "feature string, side string, value string")
    linf = drift.categorical_drift(sides).collect()[0]
    tv = drift.total_variation_drift(sides).collect()[0]
    assert round(linf["distance"], 6) == 0.3 and not linf["alert"]
    assert round(tv["distance"], 6) == 0.4 and tv["alert"]
    same = spark.createDataFrame([("amount", s, float(v)) for s in ("base", "current") for v in range(20)],
                                 "feature string, side string, value double")
    assert drift.numeric_drift(same).collect()[0]["divergence"] == 0.0
    apart = spark.createDataFrame([("amount", "base", 0.0), ("amount", "current", 10.0)],
                                  "feature string, side string, value double")
    assert drift.numeric_drift(apart).collect()[0]["divergence"] == 1.0


def test_stale_rule_boundary(spark):
    from ledgerflow.streaming.events import drop_stale_events
    df = spark.sql("""SELECT * FROM VALUES
        (1, 't', TIMESTAMP'2024-01-01 00:00:00', TIMESTAMP'2024-01-01 00:01:00'),
        (2, 't', TIMESTAMP'2024-01-01 00:00:00', TIMESTAMP'2024-01-01 00:01:00.001'),
        (3, 't', TIMESTAMP'2024-01-01 00:00:00', TIMESTAMP'2024-01-01 00:01:00.000001')
        AS m(message_id, topic, publish_ts, received_ts)""")
    assert [r[0] for r in drop_stale_events(df).collect()] == [1]


def test_month_markers(spark):
    import base64
    def enc(s):
        return base64.b64encode(s.encode()).decode()
    rows = [(1, enc("202403")), (2, enc(" 202403 \nregion=r1,cpu_limit=8")), (3, enc("2024-03")),
            (4, enc("202403\neu-west")), (5, enc("202403\nregion=r1,cpu_limit")), (6, enc("202403\nregion=,x=1"))]
    df = spark.createDataFrame(rows, "message_id bigint, data string")
    from ledgerflow.streaming.events import parse_month_markers
    got = {r[0]: tuple(r[1:]) for r in parse_month_markers(df).collect()}
    assert got[1] == (202403, "default", "4", "15G", None)
    assert got[2] == (202403, "r1", "8", "15G", None)
    assert got[3] == (None, "default", "4", "15G", "invalid month")
    assert got[4] == (202403, "eu-west", "4", "15G", None)
    assert got[5] == (202403, "default", "4", "15G", None)
    assert got[6] == (202403, "default", "4", "15G", None)


def test_drift_from_past_by_hand(spark):
    # made-up rows: month, whether later months are compared with them, kind, number
    rows = spark.createDataFrame([(1, True, "a", 0), (1, True, "a", 100), (1, False, "z", 500), (3, True, "a", 10), (3, True, "b", 100),
                                  (4, False, None, 0)], "month int, is_base boolean, kind string, number bigint")
    found = {r["month"]: r for r in drift.drift_from_past(rows, {"kind": F.col("kind")}, F.col("number")).collect()}
    assert sorted(found) == [3, 4]
    assert (found[3]["n_rows"], found[3]["kind"], found[3]["drifted"]) == (2, 0.5, True)
    assert found[3]["number"] == pytest.approx(0.5)            # 0 and 10 lie in different bins, as 10 is the edge of the second
    assert (found[4]["n_rows"], found[4]["kind"]) == (1, 0.75)     # nothing known now: the largest share of the past
    assert drift.drift_from_past(rows.limit(0), {"kind": F.col("kind")}, F.col("number")).count() == 0


def test_retrain_gate_renews_one_month(spark, sf0001, tmp_path):
    root = str(tmp_path)
    whole = {r["month"]: r for r in M.retrain_gate(spark, sf0001, root=f"{root}/whole").collect()}
    first, last = min(whole), max(whole)
    for month in (last, first, last):
        state = M.retrain_gate(spark, sf0001, month=month, root=f"{root}/single").collect()
    assert sorted(r["month"] for r in state) == [first, last]
    assert all(tuple(r)[2:6] == pytest.approx(tuple(whole[r["month"]])[2:6]) for r in state)


def test_rows_of_a_run_stay_spread_when_cut_by_recency(spark):
    # made-up scores of one run in two months
    scored = spark.range(0, 4000, numPartitions=8).select(
        F.lit("r").alias("run_id"), F.lit("candidate").alias("model_role"), (202601 + F.col("id") % 2).cast("int").alias("month"),
        (F.col("id") % 3).alias("true_id"), (F.col("id") % 2).alias("pred_id"), (F.col("id") / 4000).alias("msp"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")        # as when tables are too large to tell
    try:
        cut = E.by_recency(scored)
        assert cut.select(F.spark_partition_id()).distinct().count() > 1
        swept = ev.threshold_sweep(cut, 3, keys=["run_id", "slice", "model_role"])
        joins = swept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {(r["slice"], r["month"]): r["count"] for r in cut.groupBy("slice", "month").count().collect()} == {
        ("recent", 202602): 2000, ("historical", 202601): 2000}
    assert "BroadcastHashJoin [run_id" in joins
