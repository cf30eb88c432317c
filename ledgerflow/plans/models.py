"""Model jobs: train, save, score, compare, promote.

Models live under a models root: ``versions/<version>`` (vectoriser, model and label
dictionary), ``runs`` (one row per training run), ``production`` (the promoted version),
``baselines/<version>`` (training rows with the model's predictions, the drift reference) and
``predictions`` (scored months, one partition per run id).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scores import with_confidence
from ledgerflow.operators import drift, evaluation as ev, models as mdl, text, wide_deep as wd
from ledgerflow.plans import ledgers, training_data
from ledgerflow.plans.evaluation import append_predictions
from ledgerflow.plans.text_features import stopword_list
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources.sinks import export_csv, snapshot, write_partitions
from ledgerflow.sources.tables import read_existing, read_table

DEFAULT_MONTH = 202603


def _split_scores(model: mdl.TextClassifier, training: DataFrame, splits=("train", "test")) -> DataFrame:
    rows = training.where(F.col("split_set").isin(list(splits)))
    return model.score(rows)


def train_text_classifier(spark: SparkSession, d: str, featurizers=("tfidf", "counts"),
                          root: str | None = None, vectors: DataFrame | None = None) -> DataFrame:
    """Fit the logistic text model per featuriser; report train and test accuracy and macro F1.

    Each fitted model is saved with its vectoriser and label dictionary under ``root``.
    ``vectors`` (``token, vector``) enables the mean-word-vector featuriser.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "text_models")
    training = training_data.build_training_set(spark, d).persist()
    reports, classes = [], training_data.class_count(training)
    for name in featurizers:
        vec = mdl.EmbeddingVectorizer(vectors) if name == "embedding" else mdl.TextVectorizer(name)
        model = mdl.TextClassifier.fit(training, vec)
        model.save(f"{root}/{name}")
        scored = _split_scores(model, training)
        reports.append(mdl.accuracy_and_macro_f1(scored, ["split_set"], classes)
                       .select(F.lit(name).alias("featurizer"), "split_set", "accuracy", "macro_f1"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    out = out.checkpoint()
    training.unpersist()
    return out


def train_one_vs_rest(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """TF-IDF without stop words, one binary logistic model per class.

    The model uses every term that has a chi-square score against the classes; the scores are stored beside it, in
    ``term_scores``, to show which terms tell the classes apart.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "ovr_model")
    training = training_data.build_training_set(spark, d).persist()
    stopwords = stopword_list(spark)
    model = mdl.TextClassifier.fit(training, mdl.TextVectorizer("tfidf", stopwords=stopwords), one_vs_rest=True)
    model.save(root)
    train = training.where(F.col("split_set") == "train")
    text.chi2_term_scores(train, text.tfidf_weights(train, train, stopwords=stopwords)) \
        .write.mode("overwrite").parquet(f"{root}/term_scores")
    out = mdl.accuracy_and_macro_f1(_split_scores(model, training), ["split_set"], training_data.class_count(training)).select(
        "split_set", "accuracy", "macro_f1").checkpoint()
    training.unpersist()
    return out


def train_mlp(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Feed-forward softmax classifier (80, 40) on calendar, scaled, one-hot and crossed features."""
    apply_job_conf(spark)
    root = root or work_dir(spark, "mlp_model")
    training = training_data.build_training_set(spark, d).persist()
    model, data = mdl.train_mlp(training)
    model.write().overwrite().save(root)
    scored = model.transform(data).select("split_set", "label_id", F.col("prediction").cast("bigint").alias("pred_id"),
                                          F.col("probability"))
    p_true = F.try_element_at(vector_to_array("probability"), (F.col("label_id") + 1).cast("int"))
    clipped = F.least(F.greatest(p_true, F.lit(1e-15)), F.lit(1 - 1e-15))
    out = scored.where(F.col("split_set").isin("train", "validation", "test")).groupBy("split_set").agg(
        F.avg((F.col("pred_id") == F.col("label_id")).cast("double")).alias("accuracy"),
        F.avg(-F.log(clipped)).alias("log_loss")).checkpoint()
    training.unpersist()
    return out


def compare_featurizers(spark: SparkSession, d: str, vectors: DataFrame,
                        featurizers=("counts", "tfidf", "embedding")) -> DataFrame:
    """Report and ROC areas side by side for one classifier over several text featurisers.

    ``vectors`` (``token, vector``) feeds the mean-word-vector featuriser. Each featuriser's model
    scores the 'test' split; the scored sets are unioned and every metric is grouped by
    featuriser, so all reports come from one pass per metric.
    """
    apply_job_conf(spark)
    training = training_data.build_training_set(spark, d).persist()
    test = training.where(F.col("split_set") == "test")
    scored = None
    for name in featurizers:
        vec = mdl.EmbeddingVectorizer(vectors) if name == "embedding" else mdl.TextVectorizer(name)
        model = mdl.TextClassifier.fit(training, vec)
        part = (model.score(test).where(F.col("logits").isNotNull())
                .select(F.lit(name).alias("run_id"), F.lit("candidate").alias("model_role"),
                        F.col("label_id").alias("true_id"), "pred_id", "probas", "msp"))
        part = part.checkpoint()
        scored = part if scored is None else scored.unionByName(part)
    report = mdl.accuracy_and_macro_f1(scored, ["run_id"], training_data.class_count(training), true="true_id")
    micro = ev.roc_auc(scored).where(F.col("class_id") == -1).select("run_id", F.col("auc").alias("micro_auc"))
    macro = ev.macro_roc(scored).select("run_id", "macro_auc")
    out = (report.join(micro, "run_id", "left").join(macro, "run_id", "left")
           .select(F.col("run_id").alias("featurizer"), "accuracy", "macro_f1", "weighted_f1", "micro_auc",
                   "macro_auc")).checkpoint()
    training.unpersist()
    return out


def fit_wide_deep(spark: SparkSession, d: str, root: str, params: wd.Params | None = None):
    """Train the wide-and-deep model on the training set, save it and its epoch history under ``root``."""
    training = training_data.build_training_set(spark, d)
    labels = training.select("label_id", "label").distinct().checkpoint()
    k = max(labels.agg(F.max("label_id")).first()[0] + 1, (params or wd.Params()).classes)
    params = params or wd.Params(classes=k)
    params.classes = max(params.classes, k)
    space = wd.FeatureSpace.fit(training, params.cross_bins)
    inputs = space.inputs(training).checkpoint()
    weights, history = wd.train(inputs, space.sizes, params)
    model = wd.WideDeepModel(space, weights, labels, params)
    model.save(root)
    hist = spark.createDataFrame(history, "epoch int, loss double, accuracy double, val_loss double, "
                                          "val_accuracy double, best boolean")
    hist.write.mode("overwrite").parquet(f"{root}/history")
    return model, inputs


def train_wide_deep(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Train the joint wide-and-deep classifier with early stopping; one row per epoch run."""
    apply_job_conf(spark)
    root = root or work_dir(spark, "wide_deep")
    fit_wide_deep(spark, d, root)
    return spark.read.parquet(f"{root}/history")


def assemble_features(spark: SparkSession, d: str, model_path: str | None = None) -> DataFrame:
    """The 55 deep-model inputs per training row.

    The learned vectors come from the table ``learned_vectors``, or from a wide-and-deep model stored at ``model_path``.
    """
    apply_job_conf(spark)
    training = training_data.build_training_set(spark, d)
    if model_path is None:
        return wd.assemble_named(training, read_table(spark, d, "learned_vectors"))
    model = wd.WideDeepModel.load(spark, model_path)
    return wd.assemble(model.space.inputs(training), model.weights)


# ---------------------------------------------------------------- registry and promotion

def _version(now: dt.datetime | None = None) -> str:
    return "run-" + (now or dt.datetime.now(dt.timezone.utc)).strftime("%Y%m%dT%H%M%S%f")


def production_version(spark: SparkSession, root: str) -> str | None:
    stored = read_existing(spark, f"{root}/production")
    row = stored.first() if stored else None
    return row["version"] if row else None


def train_and_promote(spark: SparkSession, d: str, root: str | None = None, version: str | None = None) -> DataFrame:
    """Snapshot, split, train, score candidate and champion on one test set, promote on a win.

    The champion is the current production model (none on the first run, scoring 0). On
    promotion the candidate becomes production and its monitoring baseline is written.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "models")
    version = version or _version()
    snap = snapshot(training_data.build_training_set(spark, d), f"{root}/snapshots", version).drop("run_id").persist()
    candidate = mdl.TextClassifier.fit(snap, mdl.TextVectorizer("tfidf"))
    path = f"{root}/versions/{version}"
    candidate.save(path)
    k = training_data.class_count(snap)
    test = snap.where(F.col("split_set") == "test").select("tid", "description", F.col("label_id").alias("true_id"))
    scored = (mdl.TextClassifier.load(spark, path).score(test)
              .withColumn("run_id", F.lit(version)).withColumn("model_role", F.lit("candidate")))
    champion_version = production_version(spark, root)
    if champion_version:
        champ = mdl.TextClassifier.load(spark, f"{root}/versions/{champion_version}")
        scored = scored.unionByName(mdl.renumbered(champ.score(test), champ.labels, candidate.labels)
                                    .withColumn("run_id", F.lit(version)).withColumn("model_role", F.lit("champion")))
    sweep = ev.threshold_sweep(scored.where(F.col("logits").isNotNull()), k)
    best = sweep.groupBy("model_role").agg(F.max("macro_f1").alias("f1"))
    f1 = {r["model_role"]: r["f1"] for r in best.collect()}
    cand_f1, champ_f1 = f1.get("candidate", 0.0) or 0.0, f1.get("champion", 0.0) or 0.0
    promoted = cand_f1 > champ_f1
    run = spark.createDataFrame([(version, path, float(cand_f1), float(champ_f1), promoted)],
                                "version string, path string, candidate_f1 double, champion_f1 double, promoted boolean")
    run.write.mode("append").parquet(f"{root}/runs")
    if promoted:
        spark.createDataFrame([(version, path)], "version string, path string") \
            .write.mode("overwrite").parquet(f"{root}/production")
        train_rows = snap.where(F.col("split_set") == "train")
        base = candidate.score(train_rows).select(
            F.lit(version).alias("run_id"), "tid", "type", "started_weekday", "description", "amount", "pred_id")
        base.write.mode("overwrite").parquet(f"{root}/baselines/{version}")
    snap.unpersist()
    return spark.read.parquet(f"{root}/runs").where(F.col("version") == version)


# ---------------------------------------------------------------- scoring

def batch_score(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, model_path: str | None = None) -> DataFrame:
    """Logits of the saved model for every eligible wallet row of a month."""
    if model_path is None:
        root = work_dir(spark, "text_models")
        train_text_classifier(spark, d, featurizers=("tfidf",), root=root)
        model_path = f"{root}/tfidf"
    model = mdl.TextClassifier.load(spark, model_path)
    rows = ledgers.select_features(spark, d, month=month).withColumn("month", F.lit(month))
    return model.score(rows).select("tid", "month", "logits")


def score_descriptions(spark: SparkSession, d: str, month: int = DEFAULT_MONTH,
                       model_path: str | None = None) -> DataFrame:
    """Class id, name and probabilities for each distinct description of a month, scored once."""
    if model_path is None:
        root = work_dir(spark, "text_models")
        train_text_classifier(spark, d, featurizers=("tfidf",), root=root)
        model_path = f"{root}/tfidf"
    model = mdl.TextClassifier.load(spark, model_path)
    descs = ledgers.distinct_descriptions(spark, d, month=month).select("description")
    scored = with_confidence(model.logits(descs))
    labels = F.broadcast(model.labels.select(F.col("label_id").alias("pred_id"), F.col("label").alias("pred_label")))
    return scored.join(labels, "pred_id", "left").select(
        "description", F.col("pred_id").alias("y_pred"), "pred_label", F.col("probas").alias("y_proba"),
        F.lit(month).alias("month"), F.lit(model_path).alias("model_fn"))


def scoring_version(spark: SparkSession, d: str, root: str) -> str:
    """The production model's version; without one, a model is trained and must win its promotion."""
    version = production_version(spark, root)
    if version is None:
        train_and_promote(spark, d, root=root)
        version = production_version(spark, root)
    if version is None:
        raise RuntimeError(f"no model under {root} has been promoted: the last one predicts no category right")
    return version


def score_months(spark: SparkSession, d: str, months: list[int], root: str, run_ids: dict[int, str] | None = None) -> DataFrame:
    """Score several months with the production model in one pass: ``run_id, month, n_rows`` per month with rows.

    Each month has a run id of its own (by default from month and model version), under which its predictions and drift
    are stored; scoring a month again replaces them, and its exported input. A text that many months share is scored once.
    """
    apply_job_conf(spark)
    version = scoring_version(spark, d, root)
    model = mdl.TextClassifier.load(spark, f"{root}/versions/{version}")
    runs = {m: (run_ids or {}).get(m, f"score-{m}-{version}") for m in months}
    run_of = F.broadcast(spark.createDataFrame(list(runs.items()), "month int, run_id string"))
    rows = ledgers.features_of_months(spark, d, months).join(run_of, "month").checkpoint()
    export_csv(rows.drop("run_id"), f"{root}/scoring_input", by=["month"])
    append_predictions(model.score(rows).withColumn("model_role", F.lit("production")), f"{root}/predictions")
    stored = spark.read.parquet(f"{root}/predictions").where(F.col("run_id").isin(list(runs.values())))

    base = read_existing(spark, f"{root}/baselines/{version}")
    if base is not None:
        keys = ("run_id", "feature")
        sides = lambda current, features: drift.sides_by(base, current, features, "run_id", list(runs.values()))
        texts = {c: F.col(c).cast("string") for c in ("type", "started_weekday", "description")}
        measures = [drift.categorical_drift(sides(rows, texts), keys=keys, n="n"),
                    drift.numeric_drift(sides(rows, {"amount": F.col("amount").cast("double")}), keys=keys, n="n"),
                    drift.categorical_drift(sides(stored, {"prediction": F.col("pred_id").cast("string")}), keys=keys, n="n")]
        found = measures[0].withColumnRenamed("distance", "value")
        for m in measures[1:]:
            found = found.union(m)
        write_partitions(found, f"{root}/drift", ["run_id"])
    return stored.groupBy("run_id", "month").agg(F.count("*").alias("n_rows"))


def score_month(spark: SparkSession, d: str, month: int = DEFAULT_MONTH, root: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """Score a month with the production model, store predictions, export the input, measure drift."""
    root = root or work_dir(spark, "models")
    version = scoring_version(spark, d, root)
    run_id = run_id or f"score-{month}-{version}"
    score_months(spark, d, [month], root, {month: run_id})
    labels = spark.read.parquet(f"{root}/versions/{version}/labels").select(
        F.col("label_id").alias("pred_id"), F.col("label").alias("pred_label"))
    stored = spark.read.parquet(f"{root}/predictions").where(F.col("run_id") == run_id)
    return stored.join(F.broadcast(labels), "pred_id", "left").select(
        "tid", "month", "pred_id", "pred_label", "probas", "msp", "margin", "entropy", "run_id")
