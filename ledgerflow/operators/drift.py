"""Drift measures between a baseline and a current sample, and monitor-report verdicts.

Both samples go into one long table ``(keys..., side, value)`` with side 'base' or 'current';
each measure is then a grouped aggregate, so a feature's values never gather on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BASE, CURRENT = "base", "current"
JS_BINS = 10


def long_sides(base: DataFrame, current: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Unpivot the named feature expressions of both samples into ``(feature, side, value)``."""
    def one(df: DataFrame, side: str) -> DataFrame:
        cols = [expr.alias(name) for name, expr in features.items()]
        wide = df.select(F.lit(side).alias("side"), *cols)
        return wide.unpivot(["side"], list(features), "feature", "value")
    return one(base, BASE).unionByName(one(current, CURRENT))


def sides_by(base: DataFrame, current: DataFrame, features: dict[str, Column], by: str, groups: list) -> DataFrame:
    """Both samples as counts ``n`` per distinct value, with one side 'current' per group and the baseline beside each.

    Rows ``(<by>, feature, side, value, n)``. The baseline is counted once and its counts are repeated, not its rows.
    """
    cols = [expr.alias(name) for name, expr in features.items()]
    count = F.count(F.lit(1)).alias("n")
    once = base.select(*cols).unpivot([], list(features), "feature", "value").groupBy("feature", "value").agg(count)
    each = current.select(by, *cols).unpivot([by], list(features), "feature", "value").groupBy(by, "feature", "value").agg(count)
    return (once.select(F.explode(F.array(*map(F.lit, groups))).alias(by), "feature", F.lit(BASE).alias("side"), "value", "n")
            .unionByName(each.withColumn("side", F.lit(CURRENT))))


def share_distances(sides: DataFrame, keys: list[str], n: str | None = None) -> DataFrame:
    """L-infinity and total-variation distance of value shares per group of ``keys``; a row stands for the number of
    values in column ``n``, or for one.

    Shares are over non-NULL values of each side; a value absent on one side has share 0.
    Groups lacking either side have no row.
    """
    rows = sides.where(F.col("value").isNotNull())
    counts = rows.groupBy(*keys, "side", "value").agg(F.sum(F.col(n) if n else F.lit(1)).alias("n"))
    totals = counts.groupBy(*keys, "side").agg(F.sum("n").alias("total"))
    both = totals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sides")).where(F.col("n_sides") == 2).drop("n_sides")
    shares = counts.join(totals, [*keys, "side"]).withColumn("share", F.col("n") / F.col("total"))
    signed = F.when(F.col("side") == BASE, F.col("share")).otherwise(-F.col("share"))
    gaps = shares.groupBy(*keys, "value").agg(F.abs(F.sum(signed)).alias("gap"))
    return (gaps.groupBy(*keys).agg(F.max("gap").alias("linf"), (F.sum("gap") / 2).alias("tv"))
            .join(both, keys))


def categorical_drift(sides: DataFrame, threshold: float = 0.3, keys: tuple[str, ...] = ("feature",),
                      n: str | None = None) -> DataFrame:
    d = share_distances(sides, list(keys), n)
    return d.select(*keys, F.col("linf").alias("distance"), (F.col("linf") > F.lit(threshold)).alias("alert"))


def total_variation_drift(sides: DataFrame, threshold: float = 0.1) -> DataFrame:
    d = share_distances(sides, ["feature"])
    return d.select("feature", F.col("tv").alias("distance"), (F.col("tv") > F.lit(threshold)).alias("alert"))


def divergence_term() -> Column:
    """What a bin with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence."""
    m = (F.col("p") + F.col("q")) / 2
    return (F.when(F.col("p") > 0, F.col("p") * F.log2(F.col("p") / m)).otherwise(0.0)
            + F.when(F.col("q") > 0, F.col("q") * F.log2(F.col("q") / m)).otherwise(0.0)) / 2


def numeric_drift(sides: DataFrame, threshold: float = 0.3, bins: int = JS_BINS, keys: tuple[str, ...] = ("feature",),
                  n: str | None = None) -> DataFrame:
    """Jensen-Shannon divergence (log base 2) over equal-width bins of the pooled range.

    The pooled minimum and maximum are one small aggregate joined back per feature. A constant
    pooled column has divergence 0.
    """
    rows = sides.where(F.col("value").isNotNull()).withColumn("value", F.col("value").cast("double"))
    rng = rows.groupBy(*keys).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.col("hi") - F.col("lo")
    b = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("lo")) / width * bins), F.lit(bins - 1))).otherwise(0)
    binned = rows.join(F.broadcast(rng), list(keys)).select(*keys, "side", b.cast("int").alias("bin"), (F.col(n) if n else F.lit(1)).alias("n"))
    counts = binned.groupBy(*keys, "side", "bin").agg(F.sum("n").alias("n"))
    totals = counts.groupBy(*keys, "side").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, [*keys, "side"]).withColumn("share", F.col("n") / F.col("total"))
    per_bin = shares.groupBy(*keys, "bin").agg(
        F.sum(F.when(F.col("side") == BASE, F.col("share")).otherwise(0.0)).alias("p"),
        F.sum(F.when(F.col("side") == CURRENT, F.col("share")).otherwise(0.0)).alias("q"))
    both = totals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_sides")).where("n_sides = 2").drop("n_sides")
    js = per_bin.groupBy(*keys).agg(F.sum(divergence_term()).alias("divergence")).join(both, list(keys))
    return js.select(*keys, "divergence", (F.col("divergence") > F.lit(threshold)).alias("alert"))


def mean_shift_drift(sides: DataFrame, threshold: float = 0.1) -> DataFrame:
    """Flag features whose mean moved by more than ``threshold`` times the absolute baseline mean."""
    v = F.col("value").cast("double")
    means = sides.groupBy("feature").agg(
        F.avg(F.when(F.col("side") == BASE, v)).alias("base_mean"),
        F.avg(F.when(F.col("side") == CURRENT, v)).alias("current_mean"))
    alert = (F.col("base_mean") != 0) & (F.abs(F.col("current_mean") - F.col("base_mean"))
                                         > F.lit(threshold) * F.abs(F.col("base_mean")))
    return means.select("feature", "base_mean", "current_mean", F.coalesce(alert, F.lit(False)).alias("alert"))


# ---------------------------------------------------------------- every month against its past

def drift_from_past(rows: DataFrame, categories: dict[str, Column], number: Column, threshold: float = 0.3, bins: int = JS_BINS) -> DataFrame:
    """How far each month lies from the training rows of all months before it, for all months at once.

    ``rows`` has ``month`` and ``is_base`` (a row that later months are compared with). ``categories`` are compared by their
    largest gap in shares, the whole ``number`` by its divergence over ``bins`` of the range that both sides span. Returns
    ``month, n_rows``, a column per category, ``number`` and ``drifted`` for the months with something before them.

    Rows are counted once per value and month. A value's line then stands for the months until its next one, in which only
    the totals change; no month reads the rows of its past again.
    """
    features = {**{name: c.cast("string") for name, c in categories.items()}, "number": number.cast("string")}
    counts = (rows.select("month", "is_base", *[c.alias(name) for name, c in features.items()])
              .unpivot(["month", "is_base"], list(features), "feature", "value").groupBy("feature", "value", "month")
              .agg(F.count("*").alias("n"), F.count_if("is_base").alias("n_base")).checkpoint())
    months = F.array(*[F.lit(r["month"]) for r in counts.select("month").distinct().orderBy("month").collect()]).cast("array<int>")

    known = lambda n: F.sum(F.when(F.col("value").isNotNull(), F.col(n)).otherwise(0))
    past = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    totals = (counts.groupBy("feature", "month").agg(F.sum("n").alias("n_rows"), known("n").alias("current_total"),
                                                     F.sum("n_base").alias("any_base"), known("n_base").alias("known_base"))
              .select("feature", "month", "n_rows", "current_total", F.sum("any_base").over(past).alias("n_past"),
                      F.sum("known_base").over(past).alias("base_total")).where("n_past > 0"))     # a line per feature and month

    own = Window.partitionBy("feature", "value").orderBy("month")
    lines = counts.where("value IS NOT NULL").select(
        "feature", "value", "n", "n_base", F.array_position(months, F.col("month")).alias("first"),
        F.coalesce(F.sum("n_base").over(own.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("month").over(own).alias("next"))
    until = F.coalesce(F.array_position(months, F.col("next")) - 1, F.size(months))
    is_first = F.col("at") == F.col("first")
    share = lambda n, total: F.coalesce(F.try_divide(n, F.col(total)), F.lit(0.0))
    shares = (lines.withColumn("at", F.explode(F.sequence(F.col("first"), until.cast("bigint"))))
              .withColumn("month", F.element_at(months, F.col("at").cast("int"))).join(F.broadcast(totals), ["feature", "month"])
              .select("feature", "month", "value",
                      share(F.when(is_first, F.col("before")).otherwise(F.col("before") + F.col("n_base")), "base_total").alias("p"),
                      share(F.when(is_first, F.col("n")).otherwise(0), "current_total").alias("q")))

    gaps = shares.where("feature <> 'number'").groupBy("feature", "month").agg(F.max(F.abs(F.col("p") - F.col("q"))).alias("distance"))
    numbers = shares.where("feature = 'number' AND p + q > 0").select("month", F.col("value").cast("bigint").alias("value"), "p", "q")
    span = numbers.groupBy("month").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    place = F.expr(f"CASE WHEN hi > lo THEN least((value - lo) * {bins} div (hi - lo), {bins - 1}) ELSE 0 END")
    binned = numbers.join(F.broadcast(span), "month").groupBy("month", place.alias("bin")).agg(F.sum("p").alias("p"), F.sum("q").alias("q"))
    spread = binned.groupBy("month").agg(F.sum(divergence_term()).alias("distance")).withColumn("feature", F.lit("number"))

    distances = totals.join(gaps.unionByName(spread), ["feature", "month"], "left")
    wide = distances.groupBy("month").agg(F.max("n_rows").alias("n_rows"), *[
        F.coalesce(F.max(F.when(F.col("feature") == name, F.col("distance"))), F.lit(0.0)).alias(name) for name in features])
    return wide.withColumn("drifted", F.greatest(*features) > threshold + 1e-9)       # what rounding adds is no drift


# ---------------------------------------------------------------- monitor reports

REPORT_SCHEMA = ("struct<featureAnomalies: array<struct<featureDisplayName: string, deviation: double, "
                 "threshold: double>>, driftSkewInfo: array<struct<path: struct<step: array<string>>, "
                 "driftMeasurements: array<struct<type: string, value: double, threshold: double>>>>>")


ANOMALY_LIST = "array<struct<featureDisplayName: string, deviation: double, threshold: double>>"
MEASUREMENT_LIST = "array<struct<type: string, value: double, threshold: double>>"
SKEW_LIST = f"array<struct<path: struct<step: array<string>>, driftMeasurements: {MEASUREMENT_LIST}>>"
ENTRY_LIST = "array<struct<feature: string, value: double, threshold: double>>"


def _empty(type_: str) -> Column:
    return F.array().cast(type_)


def report_entries(body: Column) -> Column:
    """Usable ``(feature, value, threshold)`` entries of a report body in either recorded shape."""
    parsed = F.from_json(body, REPORT_SCHEMA)
    anomalies = F.transform(F.coalesce(parsed["featureAnomalies"], _empty(ANOMALY_LIST)),
                            lambda e: F.struct(e["featureDisplayName"].alias("feature"),
                                               e["deviation"].alias("value"), e["threshold"].alias("threshold")))
    skew = F.flatten(F.transform(
        F.coalesce(parsed["driftSkewInfo"], _empty(SKEW_LIST)),
        lambda i: F.transform(F.coalesce(i["driftMeasurements"], _empty(MEASUREMENT_LIST)),
                              lambda m: F.struct(F.try_element_at(i["path"]["step"], F.lit(-1)).alias("feature"),
                                                 m["value"].alias("value"), m["threshold"].alias("threshold")))))
    entries = F.concat(anomalies.cast(ENTRY_LIST), skew.cast(ENTRY_LIST))
    return F.filter(entries, lambda e: e["value"].isNotNull() & e["threshold"].isNotNull())


def drift_verdict(reports: DataFrame, body: str = "body") -> DataFrame:
    """Per report: drift when any usable deviation is strictly above its threshold."""
    entries = report_entries(F.col(body))
    return reports.select("report_id",
                          F.exists(entries, lambda e: e["value"] > e["threshold"]).alias("drift"),
                          F.size(entries).cast("bigint").alias("n_used"))
