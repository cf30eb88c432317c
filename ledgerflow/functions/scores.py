"""Column expressions over logit and probability arrays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_confidence(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Add ``pred_id``, ``msp``, ``margin``, ``entropy`` and ``probas`` from a logits array.

    Softmax is shifted by the largest logit, so logits of 1000 stay finite.
    pred_id is the first position of the largest logit; margin is the top probability minus
    the runner-up (the top itself when there is one class); entropy is in nats over p > 0.
    """
    out = df.withColumn("_max", F.array_max(logits))
    # One pass: the accumulator carries the shifted exponentials, their sum and the maximum, so
    # no per-element lambda re-evaluates a whole-array expression once projections are collapsed.
    init = F.struct(F.array().cast("array<double>").alias("e"), F.lit(0.0).alias("s"),
                    F.col("_max").cast("double").alias("m"))
    step = lambda acc, x: F.struct(F.concat(acc["e"], F.array(F.exp(x - acc["m"]))).alias("e"),
                                   (acc["s"] + F.exp(x - acc["m"])).alias("s"), acc["m"].alias("m"))
    out = out.withColumn("probas", F.aggregate(logits, init, step,
                                               lambda acc: F.transform(acc["e"], lambda e: e / acc["s"])))
    ranked = F.sort_array("probas", asc=False)
    return (out.withColumns({
        "pred_id": (F.array_position(logits, F.col("_max")) - 1).cast("bigint"),
        "msp": F.array_max("probas"),
        "margin": F.when(F.size("probas") > 1, ranked[0] - ranked[1]).otherwise(ranked[0]),
        "entropy": -F.aggregate("probas", F.lit(0.0),
                                lambda acc, p: acc + F.when(p > 0, p * F.log(p)).otherwise(F.lit(0.0))),
    }).drop("_max"))


def true_probability(probas: str, true_id: str) -> Column:
    """Probability of the true class (ids are zero-based positions)."""
    return F.try_element_at(F.col(probas), (F.col(true_id) + 1).cast("int"))
