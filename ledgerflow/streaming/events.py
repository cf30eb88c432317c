"""Stateless message transforms shared by batch jobs and streaming queries.

Messages carry a topic, publish and receive instants, optional attributes and a base64 body.
Every function here is a per-row projection or filter, so it runs unchanged on a streaming
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_AGE_S = 60.0
# Scoring settings used when a month marker has none or malformed ones.
DEFAULT_SETTINGS = {"region": "default", "cpu_limit": "4", "memory_limit": "15G"}


def body_text(data: Column) -> Column:
    """The base64 message body decoded as UTF-8 text (NULL when absent or not base64)."""
    return F.try_to_binary(data, F.lit("base64")).cast("string")


def decode_file_events(messages: DataFrame) -> DataFrame:
    """Bucket and object name from attributes, else from the JSON body; flag what is missing."""
    body = F.from_json(body_text(F.col("data")), "struct<bucket: string, name: string>")
    bucket = F.coalesce(F.col("attributes.bucketId"), body["bucket"])
    name = F.coalesce(F.col("attributes.objectId"), body["name"])
    out = messages.select("message_id", bucket.alias("bucket"), name.alias("object_name"))
    return out.withColumn("error", F.when(F.col("bucket").isNull(), F.lit("missing bucket"))
                          .when(F.col("object_name").isNull(), F.lit("missing name")))


def message_age_us() -> Column:
    """Microseconds between publish and receipt."""
    return F.unix_micros(F.col("received_ts")) - F.unix_micros(F.col("publish_ts"))


def message_age_s() -> Column:
    """Seconds between publish and receipt, to the microsecond."""
    return message_age_us() / F.lit(1_000_000.0)


def drop_stale_events(messages: DataFrame, max_age_s: float = MAX_AGE_S) -> DataFrame:
    """Keep messages handled at most ``max_age_s`` after publication (the clock decides, not a watermark)."""
    kept = messages.where(message_age_us() <= F.lit(int(round(max_age_s * 1_000_000))))
    return kept.select("message_id", "topic", "publish_ts", "received_ts", message_age_s().alias("age_s"))


BLANKS = " \t\r\n"       # trimmed from both lines of a marker


def parse_month_markers(messages: DataFrame, defaults: dict[str, str] = DEFAULT_SETTINGS, keep: list[str] = []) -> DataFrame:
    """Month line and optional scoring settings of month-completion markers, with the columns ``keep`` passed through.

    Line 1 (trimmed) must be six digits. Line 2 (trimmed) is either comma-separated ``k=v``
    pairs, all of which must be well formed or the defaults apply, or a bare region.
    """
    text = F.coalesce(body_text(F.col("data")), F.lit(""))
    df = messages.withColumn("_text", text)
    has_second = F.instr(F.col("_text"), "\n") > 0
    df = df.withColumns({
        "_first": F.trim(F.substring_index(F.col("_text"), "\n", 1), F.lit(BLANKS)),
        "_second": F.when(has_second, F.trim(F.substr(F.col("_text"), F.instr(F.col("_text"), "\n") + 1), F.lit(BLANKS))),
    })
    pairs = F.split(F.col("_second"), ",")
    is_pairs = F.col("_second").contains("=")
    well_formed = is_pairs & F.forall(pairs, lambda p: p.rlike(r"^[^=]+=.+$"))
    bare_region = F.when(~is_pairs & (F.length(F.col("_second")) > 0), F.col("_second"))

    def setting(key: str) -> Column:
        # the last pair naming the key wins; pairs only count when every pair is well formed
        values = F.transform(F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == F.lit(key)),
                             lambda p: F.substr(p, F.instr(p, "=") + 1))
        value = F.when(well_formed, F.try_element_at(values, F.lit(-1)))
        if key == "region":
            value = F.coalesce(value, bare_region)
        return F.coalesce(value, F.lit(defaults[key]))

    valid = F.col("_first").rlike(r"^[0-9]{6}$")
    return df.select(
        "message_id",
        F.when(valid, F.col("_first").cast("int")).alias("month"),
        setting("region").alias("region"),
        setting("cpu_limit").alias("cpu_limit"),
        setting("memory_limit").alias("memory_limit"),
        F.when(~valid, F.lit("invalid month")).alias("error"),
        *keep,
    )
