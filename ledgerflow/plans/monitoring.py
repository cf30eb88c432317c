"""Drift jobs (training baseline against a scoring month) and message jobs.

The baseline is the training split of the reviewed history; the current sample is the model
input of one statement month. Message jobs read the queue table ``bus_messages``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import drift, training
from ledgerflow.plans import ledgers, training_data
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources.sinks import write_partitions
from ledgerflow.sources.tables import read_table
from ledgerflow.streaming import events

DEFAULT_MONTH = 202603
# Drift features: name -> type the values are compared as.
CATEGORICAL_FEATURES = {"type": "string", "started_weekday": "string", "description": "string"}
NUMERIC_FEATURES = {"amount": "double"}
MEAN_FEATURES = {"amount": "double", "started_day": "double", "started_weekday": "double"}


def _sides(spark: SparkSession, d: str, features: dict, month: int) -> DataFrame:
    base = training_data.build_training_set(spark, d).where(F.col("split_set") == "train")
    current = ledgers.select_features(spark, d, month=month)
    return drift.long_sides(base, current, {name: F.col(name).cast(t) for name, t in features.items()})


def categorical_drift(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, threshold: float = 0.3) -> DataFrame:
    return drift.categorical_drift(_sides(spark, d, CATEGORICAL_FEATURES, month), threshold)


def total_variation_drift(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, threshold: float = 0.1) -> DataFrame:
    return drift.total_variation_drift(_sides(spark, d, CATEGORICAL_FEATURES, month), threshold)


def numeric_drift(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, threshold: float = 0.3) -> DataFrame:
    return drift.numeric_drift(_sides(spark, d, NUMERIC_FEATURES, month), threshold)


def mean_shift_drift(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, threshold: float = 0.1) -> DataFrame:
    return drift.mean_shift_drift(_sides(spark, d, MEAN_FEATURES, month), threshold)


GATE_STATE = ("n_rows bigint, type_distance double, weekday_distance double, description_distance double, "
              "amount_divergence double, retrain boolean, month int")


def retrain_gate(spark: SparkSession, d: str, month: int | None = None, root: str | None = None) -> DataFrame:
    """Which reviewed months drifted from the training rows before them, so that models are trained only when it is due.

    The state table under ``root`` has a row per month. With ``month``, the one just approved, only its row is renewed;
    later months never change it. Returns the whole table.
    """
    root = root or work_dir(spark, "retrain_gate")
    reviewed = training_data.union_reviewed_months(spark, d)
    if month is not None:
        reviewed = reviewed.where(F.col("month") <= month)
    rows = (training.select_features(training.eligible_labelled(reviewed), extra=["month"])
            .withColumn("is_base", training.split_by_id_col(F.col("tid")) == "train"))
    categories = {"type_distance": F.col("type"), "weekday_distance": F.col("started_weekday"), "description_distance": F.col("description")}
    state = (drift.drift_from_past(rows, categories, F.round(F.col("amount") * 100).cast("bigint"))
             .withColumnsRenamed({"number": "amount_divergence", "drifted": "retrain"}))
    write_partitions(state if month is None else state.where(F.col("month") == month), f"{root}/months", ["month"])
    return spark.read.schema(GATE_STATE).parquet(f"{root}/months").select("month", *state.drop("month").columns)


def drift_verdict(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return drift.drift_verdict(read_table(spark, d, "monitor_reports"))


def _messages(spark: SparkSession, d: str, topic: str | None = None) -> DataFrame:
    apply_job_conf(spark)
    m = read_table(spark, d, "bus_messages")
    return m if topic is None else m.where(F.col("topic") == F.lit(topic))


def decode_file_events(spark: SparkSession, d: str) -> DataFrame:
    return events.decode_file_events(_messages(spark, d, "statement-uploads"))


def drop_stale_events(spark: SparkSession, d: str, max_age_s: float = events.MAX_AGE_S) -> DataFrame:
    return events.drop_stale_events(_messages(spark, d), max_age_s)


def parse_month_markers(spark: SparkSession, d: str) -> DataFrame:
    return events.parse_month_markers(_messages(spark, d, "month-complete"))


# ---------------------------------------------------------------- SQL statements of the same results

_SIDES_SQL = f"""
WITH b AS (SELECT * FROM ({training_data.TRAINING_SET_SQL}) WHERE split_set = 'train'),
c AS ({ledgers.SELECT_FEATURES_SQL}),
s AS (SELECT 'base' AS side, type, CAST(started_weekday AS VARCHAR) AS wd, description, amount, started_day,
             started_weekday FROM b
      UNION ALL
      SELECT 'current', type, CAST(started_weekday AS VARCHAR), description, amount, started_day, started_weekday FROM c),
cat AS (SELECT side, 'type' AS feature, type AS value FROM s UNION ALL SELECT side, 'started_weekday', wd FROM s
        UNION ALL SELECT side, 'description', description FROM s)
"""

_SHARES_SQL = _SIDES_SQL + """,
cnt AS (SELECT feature, side, value, count(*) AS n FROM cat WHERE value IS NOT NULL GROUP BY ALL),
tot AS (SELECT feature, side, sum(n) AS total FROM cnt GROUP BY ALL),
gap AS (SELECT feature, value, abs(sum(CASE WHEN side = 'base' THEN n / total ELSE -n / total END)) AS g
        FROM cnt JOIN tot USING (feature, side) GROUP BY ALL)
"""

CATEGORICAL_DRIFT_SQL = _SHARES_SQL + "SELECT feature, max(g) AS distance, max(g) > 0.3 AS alert FROM gap GROUP BY feature"

TOTAL_VARIATION_DRIFT_SQL = _SHARES_SQL + "SELECT feature, sum(g) / 2 AS distance, sum(g) / 2 > 0.1 AS alert FROM gap GROUP BY feature"

NUMERIC_DRIFT_SQL = _SIDES_SQL + """,
v AS (SELECT side, amount AS value FROM s WHERE amount IS NOT NULL),
r AS (SELECT min(value) AS lo, max(value) AS hi FROM v),
bn AS (SELECT side, CASE WHEN hi > lo THEN least(floor((value - lo) / (hi - lo) * 10), 9) ELSE 0 END AS bin FROM v, r),
cnt AS (SELECT side, bin, count(*) AS n FROM bn GROUP BY ALL),
tot AS (SELECT side, sum(n) AS total FROM cnt GROUP BY ALL),
pq AS (SELECT bin, sum(CASE WHEN side = 'base' THEN n / total ELSE 0 END) AS p,
              sum(CASE WHEN side = 'current' THEN n / total ELSE 0 END) AS q
       FROM cnt JOIN tot USING (side) GROUP BY bin),
js AS (SELECT sum((CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0 END
                 + CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0 END) / 2) AS d FROM pq)
SELECT 'amount' AS feature, d AS divergence, d > 0.3 AS alert FROM js
"""

MEAN_SHIFT_DRIFT_SQL = _SIDES_SQL + """,
m AS (SELECT 'amount' AS feature, avg(amount) FILTER (WHERE side = 'base') AS b, avg(amount) FILTER (WHERE side = 'current') AS c FROM s
      UNION ALL SELECT 'started_day', avg(started_day) FILTER (WHERE side = 'base'), avg(started_day) FILTER (WHERE side = 'current') FROM s
      UNION ALL SELECT 'started_weekday', avg(started_weekday) FILTER (WHERE side = 'base'),
                avg(started_weekday) FILTER (WHERE side = 'current') FROM s)
SELECT feature, b AS base_mean, c AS current_mean, coalesce(b <> 0 AND abs(c - b) > 0.1 * abs(b), false) AS alert FROM m
"""

RETRAIN_GATE_SQL = f"""
WITH t AS (SELECT month, type, CAST(isodow(started) AS VARCHAR) AS weekday, lower(description) AS description,
             CAST(round(amount * 100) AS BIGINT) AS cents, coalesce(abs(tid % 10) <= 7, false) AS base
           FROM ({training_data.ELIGIBLE_LABELLED_SQL})),
s AS (SELECT m, t.month = m AS now, t.* FROM (SELECT DISTINCT month AS m FROM t) JOIN t ON t.month = m OR t.month < m AND base),
v AS (SELECT m, now, unnest(['type', 'weekday', 'description']) AS f, unnest([type, weekday, description]) AS v FROM s),
c AS (SELECT m, f, v, count(*) FILTER (now) AS a, count(*) FILTER (NOT now) AS b FROM v WHERE v IS NOT NULL GROUP BY ALL),
g AS (SELECT m, f, abs(coalesce(a / nullif(sum(a) OVER w, 0), 0) - coalesce(b / nullif(sum(b) OVER w, 0), 0)) AS gap
      FROM c WINDOW w AS (PARTITION BY m, f)),
r AS (SELECT m, now, cents, min(cents) OVER (PARTITION BY m) AS lo, max(cents) OVER (PARTITION BY m) AS hi FROM s),
h AS (SELECT m, CASE WHEN hi > lo THEN least((cents - lo) * 10 // (hi - lo), 9) ELSE 0 END AS bin,
        count(*) FILTER (now) AS a, count(*) FILTER (NOT now) AS b FROM r GROUP BY ALL),
q AS (SELECT m, a / sum(a) OVER (PARTITION BY m) AS p, b / sum(b) OVER (PARTITION BY m) AS q FROM h),
j AS (SELECT m, sum((CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) ELSE 0 END) / 2) AS d
      FROM q GROUP BY m),
n AS (SELECT m, count(*) FILTER (now) AS n_rows FROM s GROUP BY m HAVING bool_or(NOT now)),
d AS (SELECT n.m AS month, n.n_rows, coalesce(max(gap) FILTER (f = 'type'), 0) AS x, coalesce(max(gap) FILTER (f = 'weekday'), 0) AS y,
        coalesce(max(gap) FILTER (f = 'description'), 0) AS z FROM n LEFT JOIN g ON g.m = n.m GROUP BY n.m, n.n_rows)
SELECT d.*, j.d, greatest(x, y, z, j.d) > 0.3 + 1e-9 AS retrain FROM d JOIN j ON j.m = d.month
"""

DRIFT_VERDICT_SQL = """
WITH j AS (SELECT report_id, try_cast(body AS JSON) AS b FROM monitor_reports),
fa AS (SELECT report_id, unnest(from_json(b -> 'featureAnomalies', '[{"deviation": "DOUBLE", "threshold": "DOUBLE"}]')) AS e
       FROM j),
ds AS (SELECT report_id, unnest(from_json(b -> 'driftSkewInfo', '[{"driftMeasurements": [{"value": "DOUBLE", "threshold": "DOUBLE"}]}]')) AS i
       FROM j),
dm AS (SELECT report_id, unnest(i.driftMeasurements) AS m FROM ds),
e AS (SELECT report_id, e.deviation AS v, e.threshold AS t FROM fa UNION ALL SELECT report_id, m.value, m.threshold FROM dm),
u AS (SELECT report_id, count(*) AS n, bool_or(v > t) AS drift FROM e WHERE v IS NOT NULL AND t IS NOT NULL GROUP BY report_id)
SELECT r.report_id, coalesce(u.drift, false) AS drift, coalesce(u.n, 0) AS n_used
FROM monitor_reports r LEFT JOIN u USING (report_id)
"""

DECODE_FILE_EVENTS_SQL = """
WITH m AS (SELECT message_id, attributes,
             try_cast(CASE WHEN data IS NOT NULL THEN decode(try(from_base64(data))) END AS JSON) AS j
           FROM bus_messages WHERE topic = 'statement-uploads'),
x AS (SELECT message_id, coalesce(attributes.bucketId, j ->> 'bucket') AS bucket,
             coalesce(attributes.objectId, j ->> 'name') AS object_name FROM m)
SELECT message_id, bucket, object_name,
  CASE WHEN bucket IS NULL THEN 'missing bucket' WHEN object_name IS NULL THEN 'missing name' END AS error FROM x
"""

DROP_STALE_EVENTS_SQL = """
SELECT message_id, topic, publish_ts, received_ts, (epoch_us(received_ts) - epoch_us(publish_ts)) / 1e6 AS age_s
FROM bus_messages WHERE epoch_us(received_ts) - epoch_us(publish_ts) <= 60000000
"""
