"""Reading the landed tables by name, and size-checked broadcasting of lookups."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones take a shuffle join.
BROADCAST_MAX_ROWS = 200_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """One landed table as a stream of its Parquet files, be it a single file or a folder that grows.

    The path is written as a pattern, because a stream takes no plain path of a file.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{table_path(tables_dir, name)[:-1]}[t]")


def read_existing(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there; other read errors are raised.

    A table that may be empty needs its ``schema``: a partitioned one without rows has no file to tell it.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it small.

    The count is one cheap job over a lookup table. Beyond the bound the plan keeps a
    shuffle join, which adaptive execution may still turn into a broadcast at run time.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
