"""Eligible rows, model features, label ids and data splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.operators.labeling import LABEL_MERGES, merge_labels_col
from ledgerflow.sources.tables import sized_broadcast

EXCLUDED_TYPES = ["FEE", "ATM"]   # fees and cash withdrawals never reach a model
MAX_ABS_AMOUNT = 900              # larger amounts are outliers

FEATURE_COLUMNS = ["tid", "type", "started_year", "started_month", "started_day", "started_weekday",
                   "first_started_year", "first_started_month", "first_started_day", "first_started_weekday",
                   "description", "amount", "currency"]
TRAINING_COLUMNS = FEATURE_COLUMNS + ["label", "label_id", "split_set"]


def eligible_condition(excluded_types=EXCLUDED_TYPES, max_abs=MAX_ABS_AMOUNT) -> Column:
    """Type present and not excluded (exact), amount present and ``abs(amount) < max_abs``."""
    return (F.col("type").isNotNull() & ~F.col("type").isin(list(excluded_types))
            & F.col("amount").isNotNull() & (F.abs(F.col("amount")) < F.lit(max_abs)))


def filter_eligible(ledger: DataFrame, excluded_types=EXCLUDED_TYPES, max_abs=MAX_ABS_AMOUNT,
                    labelled: str | None = None) -> DataFrame:
    """Ledger rows a model may see; with ``labelled`` only rows where that column is set."""
    cond = eligible_condition(excluded_types, max_abs)
    if labelled:
        cond = cond & F.col(labelled).isNotNull()
    return ledger.where(cond)


def date_parts(prefix: str) -> dict[str, Column]:
    c = F.col(prefix)
    return {f"{prefix}_year": F.year(c), f"{prefix}_month": F.month(c),
            f"{prefix}_day": F.dayofmonth(c), f"{prefix}_weekday": F.weekday(c)}


def select_features(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The twelve model inputs: date parts (weekday Monday 0), lower-cased text, amount as double."""
    out = rows.withColumns({**date_parts("started"), **date_parts("first_started")}).withColumns({
        "description": F.lower(F.col("description")),
        "amount": F.col("amount").cast("double"),
    })
    return out.select(*FEATURE_COLUMNS, *(extra or []))


def split_by_id_col(tid: Column) -> Column:
    """train for ``|tid mod 10|`` 0-7, validation for 8, test for 9, unknown for NULL.

    The remainder takes the sign of ``tid`` and is taken before ``abs`` (so -19 gives 9).
    """
    d = F.abs(tid % F.lit(10))
    return (F.when(tid.isNull(), F.lit("unknown"))
            .when(d <= 7, F.lit("train"))
            .when(d == 8, F.lit("validation"))
            .otherwise(F.lit("test")))


def unit_interval_hash(seed: int, key: Column) -> Column:
    """A pseudo-random value in [0, 1) from ``(seed, key)`` alone."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("bigint") / F.lit(float(16 ** 13))


def split_random_col(tid: Column, test_fraction: float = 0.3, seed: int = 42) -> Column:
    """test or train by a seeded hash of the id: equal ids agree, partitioning does not matter."""
    return F.when(unit_interval_hash(seed, tid) < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def label_ids(labelled: DataFrame, label: str = "label") -> DataFrame:
    """Zero-based dense rank of each distinct non-NULL label in code-point order, with row counts.

    The label vocabulary is a few dozen categories; only that distinct set is ranked in one
    window, never the rows.
    """
    counts = labelled.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(label)
    return counts.select(label, (F.dense_rank().over(w) - 1).cast("bigint").alias("label_id"), "n_rows")


def eligible_labelled(reviewed: DataFrame, merges: dict[str, str] = LABEL_MERGES) -> DataFrame:
    """Eligible reviewed rows with a reviewed label, merged."""
    return (filter_eligible(reviewed, labelled="i1_true_label")
            .withColumn("label", merge_labels_col(F.col("i1_true_label"), merges)))


def training_set(reviewed: DataFrame, merges: dict[str, str] = LABEL_MERGES) -> DataFrame:
    """Labelled training rows: features, merged label, label id and id-based split."""
    kept = eligible_labelled(reviewed, merges)
    ids = sized_broadcast(label_ids(kept).select(F.col("label").alias("_label"), "label_id"))
    feats = select_features(kept, extra=["label"])
    return (feats.join(ids, feats["label"] == ids["_label"], "left")
            .withColumn("split_set", split_by_id_col(F.col("tid")))
            .select(*TRAINING_COLUMNS))


def label_dictionary(training: DataFrame) -> DataFrame:
    """Distinct ``(label_id, label)`` pairs of the training split."""
    return (training.where(F.col("split_set") == F.lit("train"))
            .select("label_id", "label").distinct().orderBy("label_id"))


def group_split_legacy(training: DataFrame) -> DataFrame:
    """Split per distinct (tid, label) group, joined back on both columns with plain equality."""
    groups = (training.select("tid", "label").distinct()
              .withColumn("split_set", split_by_id_col(F.col("tid")))
              .withColumnRenamed("tid", "_g_tid").withColumnRenamed("label", "_g_label"))
    rows = training.select("tid", "label")
    joined = rows.join(groups, (rows["tid"] == groups["_g_tid"]) & (rows["label"] == groups["_g_label"]), "inner")
    return joined.select("tid", "label", "split_set")
