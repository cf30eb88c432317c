"""Evaluation, promotion and prediction-store jobs over stored model scores.

``scored_rows`` holds one row per scored example of a training run: run id, model role
(candidate or champion), split, id, month, true class id and the logits of the 13 classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from ledgerflow.functions.scores import with_confidence
from ledgerflow.operators import drift, evaluation as ev
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources.sinks import write_partitions
from ledgerflow.sources.tables import read_table, sized_broadcast


def _scored_rows(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, d, "scored_rows")


def _k(spark: SparkSession, d: str) -> int:
    """Number of classes: the rows of the fixed label table."""
    return read_table(spark, d, "label_names").count()


def prediction_confidence(spark: SparkSession, d: str) -> DataFrame:
    """Class, top probability, margin, entropy and probabilities of every scored row."""
    return with_confidence(_scored_rows(spark, d)).select(
        "run_id", "model_role", "tid", "pred_id", "msp", "margin", "entropy", "probas")


def decode_labels(spark: SparkSession, d: str, default: str | None = None) -> DataFrame:
    """Category name of each predicted id; ``default`` when the id is unknown."""
    pc = prediction_confidence(spark, d)
    names = sized_broadcast(read_table(spark, d, "label_names").select(F.col("id").alias("_id"), "name"))
    joined = pc.join(names, pc["pred_id"] == names["_id"], "left")
    return joined.select("run_id", "model_role", "tid", "pred_id",
                         F.coalesce(F.col("name"), F.lit(default).cast("string")).alias("pred_label"))


def _test_set(spark: SparkSession, d: str) -> DataFrame:
    return ev.scored_set(_scored_rows(spark, d))


def confusion_matrix(spark: SparkSession, d: str) -> DataFrame:
    return ev.confusion_matrix(_test_set(spark, d), _k(spark, d))


def classification_report(spark: SparkSession, d: str) -> DataFrame:
    return ev.classification_report(confusion_matrix(spark, d), read_table(spark, d, "label_names"))


def log_loss(spark: SparkSession, d: str) -> DataFrame:
    return ev.log_loss(_test_set(spark, d))


def roc_auc(spark: SparkSession, d: str) -> DataFrame:
    return ev.roc_auc(_test_set(spark, d))


def macro_roc(spark: SparkSession, d: str) -> DataFrame:
    return ev.macro_roc(_test_set(spark, d))


def average_precision(spark: SparkSession, d: str) -> DataFrame:
    return ev.average_precision(_test_set(spark, d))


def threshold_sweep(spark: SparkSession, d: str) -> DataFrame:
    return ev.threshold_sweep(_test_set(spark, d), _k(spark, d))


def champion_challenger(spark: SparkSession, d: str) -> DataFrame:
    """Per run: promote the candidate only on a strictly better best swept macro F1."""
    return ev.champion_challenger(threshold_sweep(spark, d), classification_report(spark, d))


def accuracy_gate(spark: SparkSession, d: str, threshold: float = 0.88) -> DataFrame:
    return ev.accuracy_gate(_test_set(spark, d), threshold)


def by_recency(scored: DataFrame) -> DataFrame:
    """``scored`` with its ``slice``: 'recent' in the latest month of its run, else 'historical'.

    The latest months are one line per run and go to the rows, as a few runs hold all of them.
    """
    latest = sized_broadcast(scored.groupBy("run_id").agg(F.max("month").alias("_latest")).checkpoint())
    return scored.join(latest, "run_id").withColumn(
        "slice", F.when(F.col("month") == F.col("_latest"), F.lit("recent")).otherwise(F.lit("historical")))


def evaluate_recent_and_historical(spark: SparkSession, d: str) -> DataFrame:
    """Champion against candidate on the latest test month and on all earlier ones."""
    sliced = by_recency(_test_set(spark, d))
    keys = ["run_id", "slice", "model_role"]
    k = _k(spark, d)
    sweep = ev.threshold_sweep(sliced, k, keys=keys)
    best = sweep.groupBy("run_id", "slice").agg(
        F.max(F.when(F.col("model_role") == "candidate", F.col("macro_f1"))).alias("candidate_f1"),
        F.max(F.when(F.col("model_role") == "champion", F.col("macro_f1"))).alias("champion_f1"))
    best = best.fillna(0.0, ["candidate_f1", "champion_f1"]).withColumn(
        "promote", F.col("candidate_f1") > F.col("champion_f1"))
    both = best.groupBy("run_id").agg(
        ((F.sum(F.col("promote").cast("int")) == 2) & (F.count(F.lit(1)) == 2)).alias("promote_both"))
    return best.join(both, "run_id").select("run_id", "slice", "candidate_f1", "champion_f1", "promote",
                                            "promote_both")


def monitoring_baseline(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Training rows of the latest promoted candidate with its predicted labels, stored."""
    rows = _scored_rows(spark, d)
    decisions = champion_challenger(spark, d).where("promote")
    latest = decisions.agg(F.max("run_id").alias("run_id"))
    train = (rows.where((F.col("split_set") == "train") & (F.col("model_role") == "candidate"))
             .join(F.broadcast(latest), "run_id"))
    scored = with_confidence(train)
    names = sized_broadcast(read_table(spark, d, "label_names").select(F.col("id").alias("_id"), "name"))
    out = (scored.join(names, scored["pred_id"] == names["_id"], "left")
           .select("run_id", "tid", "month", "pred_id",
                   F.coalesce(F.col("name"), F.lit("unknown")).alias("pred_label")))
    target = target or work_dir(spark, "monitoring_baseline")
    out.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def prediction_drift(spark: SparkSession, d: str, month: int | None = None, threshold: float = 0.3) -> DataFrame:
    """Predicted-class share distance between each model's training rows and its scoring rows."""
    scored = with_confidence(_scored_rows(spark, d))
    base = scored.where(F.col("split_set") == "train")
    current = scored.where(F.col("split_set") == "score")
    if month is not None:
        current = current.where(F.col("month") == F.lit(month))
    sides = (base.select("run_id", "model_role", F.lit("base").alias("side"), F.col("pred_id").cast("string").alias("value"))
             .unionByName(current.select("run_id", "model_role", F.lit("current").alias("side"),
                                         F.col("pred_id").cast("string").alias("value"))))
    dist = drift.share_distances(sides, ["run_id", "model_role"])
    return dist.select("run_id", "model_role", F.col("linf").alias("distance"),
                       (F.col("linf") > F.lit(threshold)).alias("alert"))


PREDICTION_STORE_COLUMNS = ["run_id", "model_role", "tid", "month", "pred_id", "msp", "margin", "entropy", "probas"]


def append_predictions(scored: DataFrame, target: str) -> None:
    """Append scored rows partitioned by run id; storing a run again replaces only that run."""
    write_partitions(scored.select(*PREDICTION_STORE_COLUMNS), target, ["run_id"])


def latest_predictions(store: DataFrame) -> DataFrame:
    """Per (tid, model_role), the stored row of the greatest run id.

    A grouped max over a struct led by the run id: partial aggregation keeps one row per key
    and task, so ids scored in many runs never gather on one task.
    """
    best = store.groupBy("tid", "model_role").agg(
        F.max(F.struct("run_id", "month", "pred_id", "msp", "margin", "entropy")).alias("b"))
    return best.select("tid", "model_role", "b.run_id", "b.month", "b.pred_id", "b.msp", "b.margin", "b.entropy")


def store_predictions(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Store the 'score' rows of every run idempotently and read back the latest per id."""
    target = target or work_dir(spark, "predictions")
    scored = with_confidence(_scored_rows(spark, d).where(F.col("split_set") == "score"))
    append_predictions(scored, target)
    return latest_predictions(spark.read.parquet(target))


PREDICTION_LINE_SCHEMA = StructType([
    StructField("instance", StructType([StructField("tid", LongType()), StructField("month", IntegerType()),
                                        StructField("true_label_id", LongType())])),
    StructField("prediction", ArrayType(DoubleType())),
])


def write_prediction_lines(scored: DataFrame, path: str) -> None:
    """One ``{instance, prediction}`` JSON object per line, one file per task."""
    lines = scored.select(F.struct("tid", "month", "true_label_id").alias("instance"),
                          F.col("logits").alias("prediction"))
    lines.write.mode("overwrite").json(path)


def read_prediction_lines(spark: SparkSession, path: str) -> DataFrame:
    """All shards of a prediction-lines folder, with ``instance`` flattened into columns."""
    return spark.read.schema(PREDICTION_LINE_SCHEMA).json(path).select("instance.*", "prediction")


def prediction_lines_roundtrip(spark: SparkSession, d: str, path: str | None = None) -> DataFrame:
    path = path or work_dir(spark, "prediction_lines")
    write_prediction_lines(_scored_rows(spark, d), path)
    return read_prediction_lines(spark, path)


# ---------------------------------------------------------------- SQL statements of the same results

PREDICTION_CONFIDENCE_SQL = """
WITH a AS (SELECT *, list_max(logits) AS m FROM scored_rows),
b AS (SELECT *, list_transform(logits, lambda x: exp(x - m)) AS e FROM a),
c AS (SELECT *, list_transform(e, lambda x: x / list_sum(e)) AS p FROM b)
SELECT run_id, model_role, tid, CAST(list_position(logits, m) - 1 AS BIGINT) AS pred_id, list_max(p) AS msp,
  CASE WHEN len(p) > 1 THEN list_sort(p, 'DESC')[1] - list_sort(p, 'DESC')[2] ELSE list_max(p) END AS margin,
  -list_sum(list_transform(p, lambda x: CASE WHEN x > 0 THEN x * ln(x) ELSE 0 END)) AS entropy,
  p AS probas, split_set, month, true_label_id
FROM c
"""

_SCORED_TEST_SQL = f"""
SELECT * FROM ({PREDICTION_CONFIDENCE_SQL}) WHERE split_set = 'test' AND true_label_id IS NOT NULL
"""

PREDICTION_CONFIDENCE_OUT_SQL = f"""
SELECT run_id, model_role, tid, pred_id, msp, margin, entropy, probas FROM ({PREDICTION_CONFIDENCE_SQL})
"""

DECODE_LABELS_SQL = f"""
SELECT p.run_id, p.model_role, p.tid, p.pred_id, l.name AS pred_label
FROM ({PREDICTION_CONFIDENCE_SQL}) p LEFT JOIN label_names l ON p.pred_id = l.id
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({_SCORED_TEST_SQL}),
m AS (SELECT DISTINCT run_id, model_role FROM s),
ids AS (SELECT range AS i FROM range((SELECT count(*) FROM label_names)))
SELECT m.run_id, m.model_role, t.i AS true_id, p.i AS pred_id, count(s.tid) AS count
FROM m CROSS JOIN ids t CROSS JOIN ids p
LEFT JOIN s ON s.run_id = m.run_id AND s.model_role = m.model_role AND s.true_label_id = t.i AND s.pred_id = p.i
GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL}),
pc AS (
  SELECT run_id, model_role, ids.i AS class_id,
    sum(CASE WHEN true_id = ids.i AND pred_id = ids.i THEN count ELSE 0 END) AS tp,
    sum(CASE WHEN pred_id = ids.i THEN count ELSE 0 END) AS predicted,
    sum(CASE WHEN true_id = ids.i THEN count ELSE 0 END) AS support
  FROM c JOIN (SELECT DISTINCT true_id AS i FROM c) ids ON true
  GROUP BY ALL),
s AS (
  SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM s),
t AS (SELECT run_id, model_role, sum(support) AS n, sum(tp) AS right_, avg(precision) AS mp, avg(recall) AS mr,
        avg(f1) AS mf, sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
        sum(f1 * support) / sum(support) AS wf FROM f GROUP BY ALL)
SELECT f.run_id, f.model_role, l.name AS label, precision, recall, f1, CAST(support AS BIGINT) AS support
FROM f LEFT JOIN label_names l ON l.id = f.class_id
UNION ALL SELECT run_id, model_role, 'accuracy', right_ / n, right_ / n, right_ / n, n FROM t
UNION ALL SELECT run_id, model_role, 'macro avg', mp, mr, mf, n FROM t
UNION ALL SELECT run_id, model_role, 'weighted avg', wp, wr, wf, n FROM t
"""

LOG_LOSS_SQL = f"""
SELECT run_id, model_role, avg(-ln(least(greatest(probas[true_label_id + 1], 1e-15), 1 - 1e-15))) AS log_loss,
  count(*) AS n
FROM ({_SCORED_TEST_SQL}) GROUP BY ALL
"""

ACCURACY_GATE_SQL = f"""
SELECT run_id, model_role, avg(CASE WHEN pred_id = true_label_id THEN 1.0 ELSE 0.0 END) AS accuracy,
  avg(CASE WHEN pred_id = true_label_id THEN 1.0 ELSE 0.0 END) >= 0.88 AS accepted
FROM ({_SCORED_TEST_SQL}) GROUP BY ALL
"""

# ROC area as the probability that a positive outranks a negative, ties counting one half: the
# trapezoid area of the curve whose tied scores move diagonally, computed over all pairs.
_PAIRS_SQL = f"""
WITH s AS ({_SCORED_TEST_SQL}),
x AS (SELECT run_id, model_role, tid, true_label_id, unnest(range(len(probas))) AS class_id, unnest(probas) AS score FROM s),
pc AS (SELECT run_id, model_role, class_id, score, CASE WHEN true_label_id = class_id THEN 1 ELSE 0 END AS pos FROM x
       UNION ALL
       SELECT run_id, model_role, -1, score, CASE WHEN true_label_id = class_id THEN 1 ELSE 0 END FROM x)
"""

ROC_AUC_SQL = _PAIRS_SQL + """
, p AS (SELECT run_id, model_role, class_id, score FROM pc WHERE pos = 1),
n AS (SELECT run_id, model_role, class_id, score FROM pc WHERE pos = 0),
cnt AS (SELECT run_id, model_role, class_id, sum(pos) AS np, sum(1 - pos) AS nn FROM pc GROUP BY ALL),
w AS (SELECT p.run_id, p.model_role, p.class_id,
        sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM p JOIN n USING (run_id, model_role, class_id) GROUP BY ALL)
SELECT cnt.run_id, cnt.model_role, CAST(cnt.class_id AS BIGINT) AS class_id,
  CASE WHEN np > 0 AND nn > 0 THEN w.wins / (np * nn) END AS auc
FROM cnt LEFT JOIN w USING (run_id, model_role, class_id)
"""

AVERAGE_PRECISION_SQL = _PAIRS_SQL + """
, g AS (SELECT run_id, model_role, score, sum(pos) AS pos, count(*) AS cnt FROM pc WHERE class_id = -1 GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER (PARTITION BY run_id, model_role ORDER BY score DESC) AS cp,
        sum(cnt) OVER (PARTITION BY run_id, model_role ORDER BY score DESC) AS cc,
        sum(pos) OVER (PARTITION BY run_id, model_role) AS total FROM g)
SELECT run_id, model_role, sum(pos / total * cp / cc) AS average_precision FROM r GROUP BY ALL
"""

# Brute force over every (threshold, class, row) triple.
THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({_SCORED_TEST_SQL}),
t AS (SELECT DISTINCT run_id, model_role, msp AS t FROM s
      UNION SELECT DISTINCT run_id, model_role, 0.0 FROM s UNION SELECT DISTINCT run_id, model_role, 1.0 FROM s),
n AS (SELECT run_id, model_role, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT count(*) AS k FROM label_names),
ids AS (SELECT range AS c FROM range((SELECT k FROM k))),
pc AS (SELECT t.run_id, t.model_role, t.t, ids.c,
         count(s.tid) FILTER (WHERE s.pred_id = ids.c AND s.true_label_id = ids.c) AS tp,
         count(s.tid) FILTER (WHERE s.pred_id = ids.c AND s.true_label_id <> ids.c) AS fp,
         count(s.tid) FILTER (WHERE s.true_label_id = ids.c AND s.pred_id <> ids.c) AS fn
       FROM t CROSS JOIN ids
       LEFT JOIN s ON s.run_id = t.run_id AND s.model_role = t.model_role AND s.msp >= t.t
       GROUP BY ALL),
kept AS (SELECT t.run_id, t.model_role, t.t, count(s.tid) FILTER (WHERE s.pred_id = s.true_label_id) AS tp,
           count(s.tid) FILTER (WHERE s.pred_id <> s.true_label_id) AS fp
         FROM t LEFT JOIN s ON s.run_id = t.run_id AND s.model_role = t.model_role AND s.msp >= t.t GROUP BY ALL),
mf AS (SELECT run_id, model_role, t,
         sum(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END) / (SELECT k FROM k) AS macro_f1
       FROM pc GROUP BY ALL),
m AS (SELECT kept.*, n.n, mf.macro_f1,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 1.0 END AS precision, tp / n.n AS recall,
        n.n * ((SELECT k FROM k) - 1) - fp AS tn
      FROM kept JOIN n USING (run_id, model_role) JOIN mf USING (run_id, model_role, t))
SELECT run_id, model_role, t AS threshold, tp, fp, n - tp AS fn, tn, precision, recall,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS fpr,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS micro_f1,
  macro_f1
FROM m
"""

CHAMPION_CHALLENGER_SQL = f"""
WITH s AS ({THRESHOLD_SWEEP_SQL}), r AS ({CLASSIFICATION_REPORT_SQL}),
b AS (SELECT run_id, max(CASE WHEN model_role = 'candidate' THEN macro_f1 END) AS c,
        max(CASE WHEN model_role = 'champion' THEN macro_f1 END) AS h FROM s GROUP BY run_id),
p AS (SELECT run_id, max(CASE WHEN model_role = 'candidate' THEN f1 END) AS pc,
        max(CASE WHEN model_role = 'champion' THEN f1 END) AS ph FROM r WHERE label = 'macro avg' GROUP BY run_id)
SELECT run_id, coalesce(c, 0.0) AS candidate_f1, coalesce(h, 0.0) AS champion_f1, coalesce(pc, 0.0) AS plain_candidate_f1,
  coalesce(ph, 0.0) AS plain_champion_f1, coalesce(c, 0.0) > coalesce(h, 0.0) AS promote
FROM b FULL OUTER JOIN p USING (run_id)
"""

MONITORING_BASELINE_SQL = f"""
WITH cc AS ({CHAMPION_CHALLENGER_SQL}),
r AS (SELECT max(run_id) AS run_id FROM cc WHERE promote),
p AS ({PREDICTION_CONFIDENCE_SQL})
SELECT p.run_id, p.tid, p.month, p.pred_id, coalesce(l.name, 'unknown') AS pred_label
FROM p JOIN r ON p.run_id = r.run_id LEFT JOIN label_names l ON l.id = p.pred_id
WHERE p.split_set = 'train' AND p.model_role = 'candidate'
"""

PREDICTION_DRIFT_SQL = f"""
WITH p AS ({PREDICTION_CONFIDENCE_SQL}),
s AS (SELECT run_id, model_role, CASE WHEN split_set = 'train' THEN 'base' ELSE 'current' END AS side, pred_id
      FROM p WHERE split_set IN ('train', 'score')),
c AS (SELECT run_id, model_role, side, pred_id, count(*) AS n FROM s GROUP BY ALL),
t AS (SELECT run_id, model_role, side, sum(n) AS total FROM c GROUP BY ALL),
sh AS (SELECT c.run_id, c.model_role, c.side, c.pred_id, c.n / t.total AS share FROM c JOIN t USING (run_id, model_role, side)),
both_ AS (SELECT run_id, model_role FROM t GROUP BY ALL HAVING count(*) = 2),
g AS (SELECT run_id, model_role, pred_id, sum(CASE WHEN side = 'base' THEN share ELSE -share END) AS gap
      FROM sh JOIN both_ USING (run_id, model_role) GROUP BY ALL)
SELECT run_id, model_role, max(abs(gap)) AS distance, max(abs(gap)) > 0.3 AS alert FROM g GROUP BY ALL
"""

STORE_PREDICTIONS_SQL = f"""
SELECT tid, model_role, arg_max(run_id, run_id) AS run_id, arg_max(month, run_id) AS month,
  arg_max(pred_id, run_id) AS pred_id, arg_max(msp, run_id) AS msp, arg_max(margin, run_id) AS margin,
  arg_max(entropy, run_id) AS entropy
FROM ({PREDICTION_CONFIDENCE_SQL}) WHERE split_set = 'score' GROUP BY tid, model_role
"""

PREDICTION_LINES_ROUNDTRIP_SQL = "SELECT tid, month, true_label_id, logits AS prediction FROM scored_rows"
