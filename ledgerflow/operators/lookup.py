"""Left joins to a table with one row per key that hold up when a few keys have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import BROADCAST_MAX_ROWS

FREQUENT_SHARE = 0.001      # of the rows; so at most 1,000 keys are frequent


def lookup(df: DataFrame, key: str, table: DataFrame, value: str, most_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with the column ``value`` of the row of ``table`` (``key, value``) that has the same ``key``, or NULL.

    A small table is broadcast. Of a larger one, only the rows of frequent keys are, at most 1,000; all other rows of
    ``df`` are shuffled, together with those that were answered already, which are spread evenly.
    """
    table = table.select(F.col(key).alias("_key"), F.col(value).alias("_value"))
    if table.count() <= most_rows:
        return df.join(F.broadcast(table), F.col(key) == F.col("_key"), "left").withColumnRenamed("_value", value).drop("_key")
    counts = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).checkpoint()
    total = counts.agg(F.sum("_n")).first()[0] or 0
    frequent = counts.where(F.col("_n") > FREQUENT_SHARE * total).select("_key")
    known = (frequent.join(table, "_key", "left")
             .select(F.col("_key").alias("_frequent"), F.col("_value").alias("_frequent_value")))
    spread = F.when(F.col("_frequent").isNotNull() | F.col(key).isNull(), F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)) + 1).otherwise(0)
    marked = df.join(F.broadcast(known), F.col(key) == F.col("_frequent"), "left").withColumn("_spread", spread)
    rest = table.withColumn("_place", F.lit(0).cast("bigint"))
    return (marked.join(rest, (F.col(key) == F.col("_key")) & (F.col("_spread") == F.col("_place")), "left")
            .select(*df.columns, F.coalesce("_frequent_value", "_value").alias(value)))
