"""Writing partitioned tables, snapshots and exports.

Writes replace whole partitions (dynamic partition overwrite), so rerunning a job for a month
replaces that month and nothing else, and a retried task or stage never leaves duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitions(df: DataFrame, path: str, keys: list[str], fmt: str = "parquet",
                     sort_within: list[str] | None = None, **options) -> None:
    """Write ``df`` partitioned by ``keys``, replacing only the partitions present in ``df``.

    Adaptive execution gathers the rows of small output partitions and splits large ones by size, so the number of
    tasks that write one month or one split follows its bytes. Rows are optionally sorted within each task for data
    skipping.
    """
    out = df.hint("rebalance", *keys)
    if sort_within:
        out = out.sortWithinPartitions(*keys, *sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(*keys).format(fmt).save(path))


def publish_clustered_ledger(ledger: DataFrame, target: str, view_name: str = "wallet_ledger") -> DataFrame:
    """Store the ledger partitioned by month and sorted by type and state within each file.

    The whole table is replaced, months that the ledger no longer has included. Partition pruning serves month queries; the sort makes Parquet min/max statistics skip row
    groups for type and state filters. The stored table is published as a temporary view and
    returned as read back, with an empty ``budget`` column.
    """
    table = ledger.withColumn("budget", F.lit(None).cast("string"))
    (table.hint("rebalance", "month").sortWithinPartitions("month", "type", "state")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(target))
    spark = ledger.sparkSession
    stored = spark.read.parquet(target).select(*table.columns)
    stored.createOrReplaceTempView(view_name)
    return stored


def snapshot(df: DataFrame, root: str, run_id: str) -> DataFrame:
    """Freeze ``df`` under ``root/run_id=<run_id>``, replacing only that run's snapshot."""
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(root))
    spark = df.sparkSession
    return spark.read.parquet(root).where(F.col("run_id") == F.lit(run_id))


# What spreadsheets and this library's own scans expect: quotes inside a text are doubled, its blanks are kept.
CSV_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str, by: list[str] | None = None, **options) -> None:
    """CSV with a header; with ``by``, a folder per value, of which only those in ``df`` are replaced."""
    writer = df.write.mode("overwrite").options(header=True, **CSV_TEXT).options(**options)
    if by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*by)
    writer.csv(path)
