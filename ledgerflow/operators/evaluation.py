"""Model evaluation over scored rows: confusion, reports, ROC, precision and threshold sweeps.

A *scored set* has one row per scored example with model keys (``run_id``, ``model_role``),
``true_id``, ``pred_id``, ``msp`` and ``probas``. All metrics are grouped aggregates per model.
Curves need running sums over scores sorted from high to low; :mod:`ledgerflow.operators.ordering`
computes them slice by slice, so no task sorts a whole curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.scores import true_probability, with_confidence
from ledgerflow.operators.ordering import SLICE, running_sums, sliced, with_next
from ledgerflow.sources.tables import sized_broadcast

MODEL_KEYS = ["run_id", "model_role"]
GRID_POINTS = 1000          # false-positive grid of the macro ROC curve
LOG_LOSS_EPS = 1e-15


def scored_set(scored_rows: DataFrame, split: str = "test") -> DataFrame:
    """Rows of one split with a known true class, with their confidences."""
    rows = scored_rows.where((F.col("split_set") == F.lit(split)) & F.col("true_label_id").isNotNull())
    return with_confidence(rows).withColumnRenamed("true_label_id", "true_id")


# ---------------------------------------------------------------- confusion and reports

def class_grid(models: DataFrame, k: int) -> DataFrame:
    """Every (true_id, pred_id) pair of ``k`` classes for each model."""
    ids = F.sequence(F.lit(0), F.lit(k - 1)).cast("array<bigint>")
    return (models.select(*MODEL_KEYS, F.explode(ids).alias("true_id"))
            .select("*", F.explode(ids).alias("pred_id")))


def confusion_matrix(scored: DataFrame, k: int) -> DataFrame:
    """Counts per true and predicted class for each model, zeros included."""
    counts = scored.groupBy(*MODEL_KEYS, "true_id", "pred_id").agg(F.count(F.lit(1)).alias("count"))
    grid = class_grid(scored.select(*MODEL_KEYS).distinct(), k)
    return (grid.join(counts, [*MODEL_KEYS, "true_id", "pred_id"], "left")
            .select(*MODEL_KEYS, "true_id", "pred_id", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class_scores(confusion: DataFrame) -> DataFrame:
    """tp, fp, fn, support, precision, recall and F1 per model and class."""
    c = confusion
    as_true = c.groupBy(*MODEL_KEYS, F.col("true_id").alias("class_id")).agg(
        F.sum("count").alias("support"),
        F.sum(F.when(F.col("true_id") == F.col("pred_id"), F.col("count")).otherwise(0)).alias("tp"))
    as_pred = c.groupBy(*MODEL_KEYS, F.col("pred_id").alias("class_id")).agg(F.sum("count").alias("predicted"))
    s = as_true.join(as_pred, [*MODEL_KEYS, "class_id"], "full_outer").fillna(0, ["support", "tp", "predicted"])
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    s = s.withColumns({"precision": precision, "recall": recall})
    return s.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def classification_report(confusion: DataFrame, labels: DataFrame) -> DataFrame:
    """Per-class precision, recall, F1 and support plus accuracy, macro and weighted averages."""
    s = per_class_scores(confusion)
    names = F.broadcast(labels.select(F.col("id").alias("class_id"), F.col("name").alias("label")))
    per_class = s.join(names, "class_id", "left").select(
        *MODEL_KEYS, "label", "precision", "recall", "f1", F.col("support").cast("bigint"))
    totals = s.groupBy(*MODEL_KEYS).agg(
        F.sum("support").alias("n"), F.sum("tp").alias("right"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _ratio(F.col("right"), F.col("n"))
    summary = totals.select(*MODEL_KEYS, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("label"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
                 _ratio(F.col("wr"), F.col("n")).alias("recall"), _ratio(F.col("wf"), F.col("n")).alias("f1")),
    )).alias("r"), F.col("n").cast("bigint").alias("support")).select(*MODEL_KEYS, "r.*", "support")
    return per_class.unionByName(summary)


def log_loss(scored: DataFrame) -> DataFrame:
    """Mean of -ln p[true], p clipped to [eps, 1-eps], and the row count per model."""
    p = true_probability("probas", "true_id")
    clipped = F.least(F.greatest(p, F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    return scored.groupBy(*MODEL_KEYS).agg(F.avg(-F.log(clipped)).alias("log_loss"), F.count(F.lit(1)).alias("n"))


def accuracy_gate(scored: DataFrame, threshold: float = 0.88) -> DataFrame:
    """Test accuracy per model and whether it reaches the gate."""
    acc = scored.groupBy(*MODEL_KEYS).agg(F.avg((F.col("pred_id") == F.col("true_id")).cast("double")).alias("accuracy"))
    return acc.withColumn("accepted", F.col("accuracy") >= F.lit(threshold))


# ---------------------------------------------------------------- ROC and precision

def score_points(scored: DataFrame, keys: list[str] = MODEL_KEYS, classes: bool = True, pooled: bool = True) -> DataFrame:
    """Positive and negative counts per (model, class, distinct score) with their running sums from the highest score on.

    Class -1 pools all classes. Only the curves asked for are built.
    """
    pairs = scored.select(*keys, "true_id", F.posexplode("probas").alias("class_id", "score"))
    pairs = pairs.withColumn("pos", (F.col("true_id") == F.col("class_id")).cast("long"))
    kinds = [F.col("class_id").cast("bigint")] * classes + [F.lit(-1).cast("bigint")] * pooled
    pts = (pairs.withColumn("class_id", F.explode(F.array(*kinds))).groupBy(*keys, "class_id", "score")
           .agg(F.sum("pos").alias("pos"), F.sum(1 - F.col("pos")).alias("neg")))
    curve = [*keys, "class_id"]
    slices = sliced(pts, curve, "score", descending=True)
    totals = slices.groupBy(*curve).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return running_sums(slices, curve, "score", ["pos", "neg"], descending=True).join(totals, curve)


def roc_auc(scored: DataFrame, keys: list[str] = MODEL_KEYS) -> DataFrame:
    """Trapezoid ROC area per class and micro-averaged (class -1); NULL without both outcomes."""
    pts = score_points(scored, keys)
    area = pts.groupBy(*keys, "class_id").agg(
        F.sum(F.col("neg") * (2 * F.col("cum_pos") - F.col("pos")) / 2.0).alias("_a"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_a") / (F.col("P").cast("double") * F.col("N")))
    return area.select(*keys, "class_id", auc.alias("auc"))


def average_precision(scored: DataFrame, keys: list[str] = MODEL_KEYS) -> DataFrame:
    """Micro-averaged step-sum average precision per model."""
    pts = score_points(scored, keys, classes=False)
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    ap = pts.groupBy(*keys).agg((F.sum(F.col("pos") * precision) / F.first("P")).alias("average_precision"))
    return ap


def macro_roc(scored: DataFrame, keys: list[str] = MODEL_KEYS, points: int = GRID_POINTS) -> DataFrame:
    """Mean per-class ROC curve on an even false-positive grid, and its trapezoid area.

    Each curve segment emits the grid points it covers (integer arithmetic on counts decides
    which), so no grid point needs a search over the curve. A segment may end in the next slice.
    """
    last = points - 1
    curve = [*keys, "class_id", "P", "N"]
    pts = score_points(scored, keys, pooled=False).where((F.col("P") > 0) & (F.col("N") > 0))
    none = F.lit(0).cast("long")
    origin = pts.groupBy(*curve).agg(F.min(SLICE).alias(SLICE)).select(*curve, SLICE, none.alias("fp"), none.alias("tp"))
    by_fp = (pts.select(*curve, SLICE, F.col("cum_neg").alias("fp"), F.col("cum_pos").alias("tp")).unionByName(origin)
             .groupBy(*curve, "fp").agg(F.min("tp").alias("tmin"), F.max("tp").alias("tmax"), F.min(SLICE).alias(SLICE)))
    seg = with_next(by_fp, curve, "fp", ["fp", "tmin"]).withColumnsRenamed({"next_fp": "fp_next", "next_tmin": "tmin_next"})
    j_lo = F.floor((F.col("fp") * last + F.col("N") - 1) / F.col("N")).cast("int")
    j_hi = F.when(F.col("fp_next").isNull(), F.lit(points)).otherwise(
        F.floor((F.col("fp_next") * last + F.col("N") - 1) / F.col("N")).cast("int"))
    seg = seg.where(j_hi > j_lo).withColumn("j", F.explode(F.sequence(j_lo, j_hi - 1)))
    x = F.col("j") / F.lit(float(last))
    f0, f1 = F.col("fp") / F.col("N"), F.col("fp_next") / F.col("N")
    t0, t1 = F.col("tmax") / F.col("P"), F.col("tmin_next") / F.col("P")
    y = F.when((F.col("j") * F.col("N") == F.col("fp") * last) | F.col("fp_next").isNull(), t0).otherwise(
        t0 + (x - f0) / (f1 - f0) * (t1 - t0))
    mean = seg.select(*keys, "j", y.alias("y")).groupBy(*keys, "j").agg(F.avg("y").alias("y"))
    edge = F.when((F.col("j") == 0) | (F.col("j") == last), F.col("y") / 2).otherwise(F.col("y"))
    return mean.groupBy(*keys).agg((F.sum(edge) / F.lit(float(last))).alias("macro_auc"))


# ---------------------------------------------------------------- threshold sweep and promotion

def threshold_sweep(scored: DataFrame, k: int, keys: list[str] = MODEL_KEYS) -> DataFrame:
    """Counts, precision, recall, FPR, micro and macro F1 over rows with ``msp >= t``.

    Thresholds are 0, 1 and every distinct ``msp`` of the model. A threshold is one row that holds the counters of all
    ``k`` classes side by side; running sums over the thresholds give what is kept at each of them.
    """
    rows = scored.select(*keys, "msp", "true_id", "pred_id")
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()
    none = F.lit(None).cast("bigint")
    ends = n.select(*keys, F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("msp"), none.alias("true_id"), none.alias("pred_id"))
    true, pred = F.col("true_id"), F.col("pred_id")
    uses = lambda c: F.coalesce((true == c).cast("long") + (pred == c).cast("long"), F.lit(0))
    counters = {"tp": F.count_if(true == pred), "fp": F.count_if(true != pred)}
    for c in range(k):
        counters |= {f"tp_{c}": F.count_if((true == c) & (pred == c)), f"uses_{c}": F.sum(uses(c))}     # uses: 2 tp + fp + fn
    events = rows.unionByName(ends).groupBy(*keys, "msp").agg(*[count.alias(name) for name, count in counters.items()])
    cum = running_sums(sliced(events, keys, "msp", descending=True), keys, "msp", list(counters), descending=True)
    f1 = [_ratio(2 * F.col(f"cum_tp_{c}"), F.col(f"cum_uses_{c}")) for c in range(k)]
    at = cum.select(*keys, "msp", F.col("cum_tp").alias("tp"), F.col("cum_fp").alias("fp"),
                    (sum(f1, F.lit(0.0)) / F.lit(float(k))).alias("macro_f1"))
    at = at.join(sized_broadcast(n), keys)          # by shuffle, one task would get all thresholds of a model
    kept = F.col("tp") + F.col("fp")
    precision = F.when(kept > 0, F.col("tp") / kept).otherwise(F.lit(1.0))
    recall = F.col("tp") / F.col("n_rows")
    tn = F.col("n_rows") * (k - 1) - F.col("fp")
    out = at.select(*keys, F.col("msp").alias("threshold"), F.col("tp").cast("bigint").alias("tp"),
                    F.col("fp").cast("bigint").alias("fp"), (F.col("n_rows") - F.col("tp")).cast("bigint").alias("fn"),
                    tn.cast("bigint").alias("tn"), precision.alias("precision"), recall.alias("recall"),
                    _ratio(F.col("fp"), F.col("fp") + tn).alias("fpr"), "macro_f1")
    micro = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("micro_f1", micro).select(
        *keys, "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "fpr", "micro_f1", "macro_f1")


def champion_challenger(sweep: DataFrame, report: DataFrame, keys: list[str] = ["run_id"]) -> DataFrame:
    """Promote the candidate only if its best swept macro F1 beats the champion's; missing scores 0."""
    best = sweep.groupBy(*keys).agg(
        F.max(F.when(F.col("model_role") == "candidate", F.col("macro_f1"))).alias("candidate_f1"),
        F.max(F.when(F.col("model_role") == "champion", F.col("macro_f1"))).alias("champion_f1"))
    plain = report.where(F.col("label") == "macro avg").groupBy(*keys).agg(
        F.max(F.when(F.col("model_role") == "candidate", F.col("f1"))).alias("plain_candidate_f1"),
        F.max(F.when(F.col("model_role") == "champion", F.col("f1"))).alias("plain_champion_f1"))
    out = best.join(plain, keys, "full_outer").fillna(0.0, ["candidate_f1", "champion_f1", "plain_candidate_f1",
                                                           "plain_champion_f1"])
    return out.withColumn("promote", F.col("candidate_f1") > F.col("champion_f1")).select(
        *keys, "candidate_f1", "champion_f1", "plain_candidate_f1", "plain_champion_f1", "promote")
