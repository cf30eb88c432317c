"""Month scoring started by completion markers, as a restartable stream.

A marker message says a statement month is complete (line 1, six digits) and may carry scoring settings (line 2). A
micro-batch parses its markers, scores the months that fresh ones name for the first time, all in one pass, and logs one
row per marker. Two tables remember what was done: ``months`` (months scored, with their row counts) and ``log``. What they
hold is never done or written again, so replays, restarts and other batch sizes lead to the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.sources.tables import read_existing
from ledgerflow.streaming.events import MAX_AGE_S, message_age_us, parse_month_markers

MARKER_TOPIC = "month-complete"
LOG_COLUMNS = ["message_id", "month", "region", "cpu_limit", "memory_limit", "error", "stale", "scored", "n_rows"]


def read_markers(messages: DataFrame, max_age_s: float = MAX_AGE_S) -> DataFrame:
    """The parsed markers among ``messages``; ``stale`` if handled too late, ``scored`` if fresh and valid."""
    stale = message_age_us() > F.lit(int(round(max_age_s * 1_000_000)))
    markers = messages.where(F.col("topic") == MARKER_TOPIC).withColumn("stale", stale)
    return (parse_month_markers(markers, keep=["stale"])
            .withColumn("scored", F.col("month").isNotNull() & ~F.col("stale")))


def handle_markers(messages: DataFrame, score_months: Callable[[list[int]], DataFrame], root: str) -> None:
    """Score what the markers of one batch ask for and log them.

    ``score_months`` stores the predictions of the given months and returns ``month, n_rows`` of those with rows. It runs
    before the months are noted down: after a failure in between they are scored once more, with the same outcome.
    """
    spark = messages.sparkSession
    markers = read_markers(messages).persist()
    asked = markers.where("scored").select("month").distinct()
    known = read_existing(spark, f"{root}/months")
    if known is not None:
        asked = asked.join(known, "month", "left_anti")
    months = sorted(r["month"] for r in asked.collect())        # a statement month each: a few control values, not data
    if months:
        counts = score_months(months).select("month", "n_rows")
        noted = spark.createDataFrame([(m,) for m in months], "month int").join(counts, "month", "left").fillna(0, ["n_rows"])
        noted.coalesce(1).write.mode("append").parquet(f"{root}/months")
        known = spark.read.parquet(f"{root}/months")
    log = markers.withColumn("n_rows", F.lit(None).cast("bigint"))
    if known is not None:
        counted = F.broadcast(known.groupBy("month").agg(F.max("n_rows").alias("n")))
        log = markers.join(counted, "month", "left").withColumn("n_rows", F.when(F.col("scored"), F.col("n")))
    logged = read_existing(spark, f"{root}/log")
    if logged is not None:
        log = log.join(logged, "message_id", "left_anti")
    log.select(*LOG_COLUMNS).write.mode("append").parquet(f"{root}/log")
    markers.unpersist()


def start_month_scoring(messages: DataFrame, score_months: Callable[[list[int]], DataFrame], root: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start handling a stream of messages; see :func:`handle_markers`."""
    writer = (messages.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, _: handle_markers(df, score_months, root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
