"""Re-laying out partitioned raw data between folder orders.

Statement downloads were first stored ``account=<a>/month=<m>/``; month-first folders
(``month=<m>/account=<a>/``) let month jobs prune to one folder. The copy is one distributed
read of every matching folder and one partitioned write; folders of any other shape are not
read, so stray files never enter the new layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.sinks import write_partitions


def read_partitioned(spark: SparkSession, root: str, outer: str, inner: str, fmt: str = "parquet") -> DataFrame:
    """Rows of every ``<outer>=*/<inner>=*`` folder under ``root``, with both partition columns."""
    return (spark.read.format(fmt).option("basePath", root)
            .load(f"{root.rstrip('/')}/{outer}=*/{inner}=*"))


def relayout_partitions(spark: SparkSession, source: str, target: str, outer: str = "account",
                        inner: str = "month", types: dict[str, str] | None = None) -> DataFrame:
    """Copy ``source`` from ``outer/inner`` folders to ``inner/outer`` folders and read it back.

    ``types`` pins the partition column types (folder names carry no type). Only the partitions
    present in the source are replaced in ``target``.
    """
    types = types or {"month": "int", "account": "string"}
    rows = read_partitioned(spark, source, outer, inner)
    rows = rows.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in rows.columns})
    write_partitions(rows, target, [inner, outer])
    back = spark.read.parquet(target)
    return back.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in back.columns})
