"""Jobs that turn reviewed monthly sheets into training data and profile it.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; ``*_SQL`` constants state the
same results in SQL for cross-checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import labeling, profile, training
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources import sheets, sinks
from ledgerflow.sources.tables import read_table, sized_broadcast

DEFAULT_RUN_ID = "run-20260105T050500"


class LabelSetError(ValueError):
    """Training labels differ from the expected category set."""


def scan_review_sheets(spark: SparkSession, d: str, month: int | None = None,
                       since: int | None = None) -> DataFrame:
    """Usable manifest entries with month and layout."""
    apply_job_conf(spark)
    return sheets.scan_review_sheets(read_table(spark, d, "sheet_index"), month=month, since=since)


def union_reviewed_months(spark: SparkSession, d: str) -> DataFrame:
    """All reviewed sheets as one labelled wallet history."""
    apply_job_conf(spark)
    return sheets.union_reviewed_months(read_table(spark, d, "sheet_rows"), read_table(spark, d, "sheet_index"))


def union_flow_months(spark: SparkSession, d: str, since: int = 202504) -> DataFrame:
    """Flow-sheet rows since a month, tagged with their sheet's month."""
    apply_job_conf(spark)
    return sheets.union_flow_months(read_table(spark, d, "sheet_rows"), read_table(spark, d, "sheet_index"),
                                    since=since)


def build_training_set(spark: SparkSession, d: str) -> DataFrame:
    """The labelled training set as a lazy plan (nothing written)."""
    return training.training_set(union_reviewed_months(spark, d))


def training_set(spark: SparkSession, d: str, target: str | None = None) -> DataFrame:
    """Build the training set, write its splits as separate folders with the label dictionary.

    Returns the stored set as read back, so later steps read exactly the written rows.
    """
    target = target or work_dir(spark, "training_set")
    built = build_training_set(spark, d)
    sinks.write_partitions(built, f"{target}/rows", ["split_set"])
    stored = spark.read.parquet(f"{target}/rows")
    training.label_dictionary(stored).write.mode("overwrite").parquet(f"{target}/label_dictionary")
    return stored.select(*training.TRAINING_COLUMNS)


def merge_labels(spark: SparkSession, d: str) -> DataFrame:
    """Reviewed labels with rare categories folded into broader ones."""
    rows = union_reviewed_months(spark, d)
    return rows.select("tid", "i1_true_label",
                       labeling.merge_labels_col(F.col("i1_true_label")).alias("label"))


def propose_category_rules(spark: SparkSession, d: str) -> DataFrame:
    """A category per description by its reviews, and where the hand-kept lookup lacks it or differs."""
    reviews = union_reviewed_months(spark, d).select("description", F.col("i1_true_label").alias("category"))
    return labeling.propose_category_rules(reviews, read_table(spark, d, "category_rules"))


def split_by_id(spark: SparkSession, d: str) -> DataFrame:
    """Stable train/validation/test split of every reviewed row from its id."""
    rows = union_reviewed_months(spark, d)
    return rows.select("tid", "month", training.split_by_id_col(F.col("tid")).alias("split_set"))


def split_random(spark: SparkSession, d: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Seeded hash holdout of reviewed rows that have an id."""
    rows = union_reviewed_months(spark, d).where(F.col("tid").isNotNull())
    return rows.select("tid", training.split_random_col(F.col("tid"), test_fraction, seed).alias("split_set"))


def encode_labels(spark: SparkSession, d: str) -> DataFrame:
    """Label ids in code-point order with row counts."""
    return training.label_ids(training.eligible_labelled(union_reviewed_months(spark, d)))


def label_dictionary(spark: SparkSession, d: str) -> DataFrame:
    """Id-name pairs of the training split."""
    return training.label_dictionary(build_training_set(spark, d))


def group_split_legacy(spark: SparkSession, d: str) -> DataFrame:
    """The older per-group split joined back on id and label."""
    return training.group_split_legacy(build_training_set(spark, d).drop("split_set"))


def class_distribution(spark: SparkSession, d: str) -> DataFrame:
    return profile.class_distribution(build_training_set(spark, d))


def numeric_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.numeric_profile(build_training_set(spark, d))


def missing_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.missing_profile(build_training_set(spark, d))


def cardinality_profile(spark: SparkSession, d: str) -> DataFrame:
    return profile.cardinality_profile(build_training_set(spark, d))


def snapshot_training_set(spark: SparkSession, d: str, run_id: str = DEFAULT_RUN_ID,
                          root: str | None = None) -> DataFrame:
    """Freeze the training set under its run id (other runs' snapshots stay) and read it back."""
    root = root or work_dir(spark, "training_snapshots")
    snap = sinks.snapshot(build_training_set(spark, d), root, run_id)
    return snap.select("run_id", "tid", "type", "description", "amount", "currency", "label", "label_id",
                       "split_set")


def label_set_report(labels: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare data labels with the expected names: missing, unexpected and NULL labels."""
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n_rows"))
    names = sized_broadcast(expected.select(F.col("name").alias("_name")).distinct())
    known = counts.where(F.col("label").isNotNull())
    both = known.join(names, known["label"] == names["_name"], "full_outer")
    rows = both.select(F.coalesce(F.col("label"), F.col("_name")).alias("label"),
                       F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                       F.col("_name").isNotNull().alias("expected"))
    rows = rows.withColumn("problem", F.when(F.col("n_rows") == 0, F.lit("missing"))
                           .when(~F.col("expected"), F.lit("unexpected")))
    nulls = counts.where(F.col("label").isNull()).select(
        "label", "n_rows", F.lit(False).alias("expected"), F.lit("null").alias("problem"))
    return rows.unionByName(nulls)


def check_label_set(report: DataFrame) -> None:
    """Raise :class:`LabelSetError` when the report has any problem row."""
    problems = report.where(F.col("problem").isNotNull()).collect()
    if problems:
        raise LabelSetError("label set problems: " + ", ".join(f"{r['label']!r}: {r['problem']}" for r in problems))


def class_count(training: DataFrame) -> int:
    """Number of classes: label ids run from 0 without gaps."""
    return (training.agg(F.max("label_id")).first()[0] or 0) + 1


def training_label_report(spark: SparkSession, d: str) -> DataFrame:
    """Per-label comparison of the training labels with the category names; problems are only named."""
    eligible = training.filter_eligible(union_reviewed_months(spark, d))
    labels = eligible.select(labeling.merge_labels_col(F.col("i1_true_label")).alias("label"))
    return label_set_report(labels, read_table(spark, d, "label_names"))


def validate_label_set(spark: SparkSession, d: str) -> DataFrame:
    """The label report of sound training data; any problem stops the run with :class:`LabelSetError`."""
    report = training_label_report(spark, d)
    check_label_set(report)
    return report


# ---------------------------------------------------------------- SQL statements of the same results

SCAN_REVIEW_SHEETS_SQL = """
WITH t AS (SELECT trim(table_name) AS table_name, trim(uri) AS uri FROM sheet_index),
m AS (SELECT *, regexp_extract(table_name, '([^_]*)$', 1) AS mt,
        CASE WHEN starts_with(table_name, 'flows_') THEN 'flow'
             WHEN starts_with(table_name, 'review_old_') THEN 'old'
             WHEN starts_with(table_name, 'review_new_') THEN 'new' END AS layout FROM t)
SELECT table_name, uri, CAST(mt AS INTEGER) AS month, layout FROM m
WHERE length(table_name) > 0 AND length(uri) > 0 AND regexp_full_match(mt, '[0-9]{6}') AND layout IS NOT NULL
"""

UNION_REVIEWED_MONTHS_SQL = f"""
WITH s AS (SELECT DISTINCT table_name, layout FROM ({SCAN_REVIEW_SHEETS_SQL}) WHERE layout IN ('old', 'new'))
SELECT CASE WHEN regexp_full_match(trim(r.tid), '[+-]?[0-9]{{1,19}}') THEN TRY_CAST(trim(r.tid) AS BIGINT) END AS tid,
  r.type, r.product, r.started, r.completed, r.description, r.amount, r.fee, r.currency, r.state, r.balance,
  r.account, r.month, r.first_started,
  CASE WHEN s.layout = 'old' THEN r.true_label END AS i0_true_label,
  CASE WHEN s.layout = 'old' THEN r.pred_label END AS i0_pred_label,
  r.i0_new_label, r.i1_true_label, r.status, r.comment
FROM sheet_rows r JOIN s ON r.sheet_name = s.table_name
WHERE r.month IS NOT NULL
"""

UNION_FLOW_MONTHS_SQL = f"""
WITH s AS (SELECT DISTINCT table_name, month FROM ({SCAN_REVIEW_SHEETS_SQL}) WHERE layout = 'flow' AND month >= 202504)
SELECT make_date(s.month // 100, s.month % 100, 1) AS month_date, r.description,
  CAST(r.amount AS DECIMAL(18,2)) AS amount, r.new_label, r.comment
FROM sheet_rows r JOIN s ON r.sheet_name = s.table_name
"""

# Eligible reviewed rows with a merged label; {labelled} adds the reviewed-label condition.
_ELIGIBLE_SQL = """
SELECT *, coalesce(CASE i1_true_label WHEN 'subscriptions' THEN 'leisure' WHEN 'insurance' THEN 'health' END,
                   i1_true_label) AS label
FROM ({reviewed})
WHERE type IS NOT NULL AND type NOT IN ('FEE', 'ATM') AND amount IS NOT NULL AND abs(amount) < 900 {labelled}
"""
ELIGIBLE_LABELLED_SQL = _ELIGIBLE_SQL.format(reviewed=UNION_REVIEWED_MONTHS_SQL,
                                             labelled="AND i1_true_label IS NOT NULL")

TRAINING_SET_SQL = f"""
WITH k AS ({ELIGIBLE_LABELLED_SQL}),
ids AS (SELECT label, dense_rank() OVER (ORDER BY label) - 1 AS label_id FROM (SELECT DISTINCT label FROM k))
SELECT tid, type,
  CAST(year(started) AS INTEGER) AS started_year, CAST(month(started) AS INTEGER) AS started_month,
  CAST(day(started) AS INTEGER) AS started_day, CAST(isodow(started) - 1 AS INTEGER) AS started_weekday,
  CAST(year(first_started) AS INTEGER) AS first_started_year,
  CAST(month(first_started) AS INTEGER) AS first_started_month,
  CAST(day(first_started) AS INTEGER) AS first_started_day,
  CAST(isodow(first_started) - 1 AS INTEGER) AS first_started_weekday,
  lower(description) AS description, CAST(amount AS DOUBLE) AS amount, currency, k.label,
  CAST(ids.label_id AS BIGINT) AS label_id,
  CASE WHEN tid IS NULL THEN 'unknown' WHEN abs(tid % 10) <= 7 THEN 'train'
       WHEN abs(tid % 10) = 8 THEN 'validation' ELSE 'test' END AS split_set
FROM k JOIN ids ON k.label = ids.label
"""

MERGE_LABELS_SQL = f"""
SELECT tid, i1_true_label,
  coalesce(CASE i1_true_label WHEN 'subscriptions' THEN 'leisure' WHEN 'insurance' THEN 'health' END,
           i1_true_label) AS label
FROM ({UNION_REVIEWED_MONTHS_SQL})
"""

PROPOSE_CATEGORY_RULES_SQL = f"""
WITH v AS (SELECT description, i1_true_label AS category, count(*) AS n FROM ({UNION_REVIEWED_MONTHS_SQL})
           WHERE description IS NOT NULL AND i1_true_label IS NOT NULL GROUP BY ALL),
b AS (SELECT *, sum(n) OVER (PARTITION BY description) AS n_reviewed,
        row_number() OVER (PARTITION BY description ORDER BY n DESC, category) AS place FROM v),
d AS (SELECT description FROM v UNION SELECT description FROM category_rules)
SELECT d.description, b.category, coalesce(b.n_reviewed, 0) AS n_reviewed, coalesce(b.n, 0) AS n_agree, count(r.description) AS n_rules,
  CASE WHEN b.n IS NULL THEN 'unreviewed' WHEN count(r.description) = 0 THEN 'new'
       WHEN bool_and(coalesce(r.category = b.category, false)) THEN 'same' ELSE 'differs' END AS status
FROM d LEFT JOIN b ON b.description = d.description AND b.place = 1 LEFT JOIN category_rules r ON r.description = d.description
GROUP BY d.description, b.category, b.n_reviewed, b.n
"""

SPLIT_BY_ID_SQL = f"""
SELECT tid, month, CASE WHEN tid IS NULL THEN 'unknown' WHEN abs(tid % 10) <= 7 THEN 'train'
                        WHEN abs(tid % 10) = 8 THEN 'validation' ELSE 'test' END AS split_set
FROM ({UNION_REVIEWED_MONTHS_SQL})
"""

SPLIT_RANDOM_SQL = f"""
SELECT tid, CASE WHEN ('0x' || substr(md5('42:' || CAST(tid AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 < 0.3
                 THEN 'test' ELSE 'train' END AS split_set
FROM ({UNION_REVIEWED_MONTHS_SQL}) WHERE tid IS NOT NULL
"""

ENCODE_LABELS_SQL = f"""
SELECT label, CAST(dense_rank() OVER (ORDER BY label) - 1 AS BIGINT) AS label_id, n_rows
FROM (SELECT label, count(*) AS n_rows FROM ({ELIGIBLE_LABELLED_SQL}) GROUP BY label)
"""

LABEL_DICTIONARY_SQL = f"""
SELECT DISTINCT label_id, label FROM ({TRAINING_SET_SQL}) WHERE split_set = 'train'
"""

GROUP_SPLIT_LEGACY_SQL = f"""
WITH t AS ({TRAINING_SET_SQL})
SELECT t.tid, t.label, g.split_set FROM t JOIN (SELECT DISTINCT tid, label, split_set FROM t) g
  ON t.tid = g.tid AND t.label = g.label
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
n AS (SELECT split_set, count(*) AS n_rows FROM t GROUP BY split_set),
c AS (SELECT split_set, label, count(*) AS cnt FROM t WHERE label IS NOT NULL GROUP BY split_set, label)
SELECT c.split_set, c.label, n.n_rows, 15 AS n_features, c.cnt AS count,
  ((20000 * c.cnt + n.n_rows) // (2 * n.n_rows)) / 100.0 AS pct
FROM c JOIN n USING (split_set)
"""

_NUMERIC_COLUMNS = ["tid", "started_year", "started_month", "started_day", "started_weekday",
                    "first_started_year", "first_started_month", "first_started_day", "first_started_weekday",
                    "amount"]

NUMERIC_PROFILE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
u AS (UNPIVOT (SELECT split_set, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC_COLUMNS)} FROM t)
      ON {", ".join(_NUMERIC_COLUMNS)} INTO NAME "column" VALUE value)
SELECT split_set, "column", round(avg(value), 2) AS mean, round(quantile_cont(value, 0.5), 2) AS median,
  round(stddev_samp(value), 2) AS std, round(min(value), 2) AS min, round(max(value), 2) AS max,
  round(quantile_cont(value, 0.25), 2) AS q25, round(quantile_cont(value, 0.75), 2) AS q75
FROM u GROUP BY split_set, "column"
"""

_ALL_COLUMNS = ["tid", "type", "started_year", "started_month", "started_day", "started_weekday",
                "first_started_year", "first_started_month", "first_started_day", "first_started_weekday",
                "description", "amount", "currency", "label", "label_id"]

MISSING_PROFILE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
f AS (SELECT split_set, {", ".join(
    (f"CAST({c} IS NULL OR isnan({c}) AS INTEGER) AS {c}" if c == "amount" else f"CAST({c} IS NULL AS INTEGER) AS {c}")
    for c in _ALL_COLUMNS)} FROM t),
u AS (UNPIVOT f ON {", ".join(_ALL_COLUMNS)} INTO NAME "column" VALUE miss)
SELECT split_set, "column", sum(miss) AS missing, 100.0 * sum(miss) / count(*) AS pct
FROM u GROUP BY split_set, "column" HAVING sum(miss) > 0
"""

_TEXT_COLUMNS = ["type", "description", "currency", "label", "split_set"]

CARDINALITY_PROFILE_SQL = f"""
WITH t AS ({TRAINING_SET_SQL}),
u AS (UNPIVOT (SELECT split_set AS s, {", ".join(_TEXT_COLUMNS)} FROM t)
      ON {", ".join(_TEXT_COLUMNS)} INTO NAME "column" VALUE value)
SELECT s AS split_set, "column", count(DISTINCT value) AS "distinct" FROM u GROUP BY s, "column"
"""

SNAPSHOT_TRAINING_SET_SQL = f"""
SELECT '{DEFAULT_RUN_ID}' AS run_id, tid, type, description, amount, currency, label, label_id, split_set
FROM ({TRAINING_SET_SQL})
"""

VALIDATE_LABEL_SET_SQL = f"""
WITH e AS ({_ELIGIBLE_SQL.format(reviewed=UNION_REVIEWED_MONTHS_SQL, labelled="")}),
c AS (SELECT label, count(*) AS n FROM e GROUP BY label),
names AS (SELECT DISTINCT name FROM label_names),
k AS (SELECT coalesce(c.label, names.name) AS label, coalesce(c.n, 0) AS n_rows, names.name IS NOT NULL AS expected
      FROM (SELECT * FROM c WHERE label IS NOT NULL) c FULL OUTER JOIN names ON c.label = names.name)
SELECT label, n_rows, expected,
  CASE WHEN n_rows = 0 THEN 'missing' WHEN NOT expected THEN 'unexpected' END AS problem FROM k
UNION ALL
SELECT label, n AS n_rows, false, 'null' FROM c WHERE label IS NULL
"""
