"""Category models trained with MLlib on Spark, saved and loaded by path.

Every term of the training texts has a feature of its own; the vectoriser is the stored table of these terms. Scoring is a per-row ``transform``; a row's scores
never depend on other rows or on partitioning.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    OneVsRest,
    OneVsRestModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import SparseVector, Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.scores import with_confidence
from ledgerflow.functions.text import ngram_terms, word_tokens
from ledgerflow.operators import features as feats, feed_forward
from ledgerflow.operators.ordering import numbered
from ledgerflow.operators.text import without_stopwords
from ledgerflow.sources.tables import read_existing

MAX_ITER = 1000
TOL = 1e-4                    # convergence tolerance of the fitted logistic models
ROWS_PER_TRAIN_PARTITION = 100_000   # each optimiser step aggregates one gradient per partition

LEAST_ROWS_PER_TASK = 5_000   # starting a task takes longer than a pass over fewer rows


def training_partitions(rows: int) -> int:
    return max(1, -(-rows // ROWS_PER_TRAIN_PARTITION))


@F.udf(returnType=VectorUDT())
def _sparse(size, idx, val):
    """Small per-text helper: sorted (index, value) pairs as an MLlib sparse vector."""
    pairs = sorted(zip(idx, val))
    return SparseVector(size, [i for i, _ in pairs], [v for _, v in pairs])


def to_sparse_vectors(long: DataFrame, key: str, index: Column, value: Column, size: int) -> DataFrame:
    """``(key, features)`` sparse vectors from a long ``(key, index, value)`` table (duplicates summed)."""
    agg = long.groupBy(key, index.alias("_i")).agg(F.sum(value).alias("_v"))
    lists = agg.groupBy(key).agg(F.collect_list("_i").alias("_is"), F.collect_list("_v").alias("_vs"))
    return lists.select(key, _sparse(F.lit(size), "_is", "_vs").alias("features"))


# ---------------------------------------------------------------- text vectorisers

class TextVectorizer:
    """Sublinear TF-IDF of words and word pairs, or counts of words, fitted on training texts.

    Every term of the training texts has a feature of its own, numbered in the order of the terms.
    """

    def __init__(self, kind: str = "tfidf", sizes=None, stopwords: list[str] | None = None,
                 size: int = 1, idf: DataFrame | None = None, n_train: int | None = None):
        self.kind, self.stopwords, self.size = kind, stopwords, size
        self.sizes = tuple(sizes or ((1,) if kind == "counts" else (1, 2)))
        self.idf, self.n_train = idf, n_train

    def terms(self, text: Column) -> Column:
        return ngram_terms(without_stopwords(word_tokens(text), self.stopwords), self.sizes)

    def fit(self, train: DataFrame, text: str = "description") -> "TextVectorizer":
        per_text = train.groupBy(text).agg(F.count(F.lit(1)).alias("rows"))
        terms = per_text.select("rows", F.explode(F.array_distinct(self.terms(F.col(text)))).alias("term"))
        self.n_train = train.count()
        dfs = terms.groupBy("term").agg(F.sum("rows").alias("df"))
        idf = dfs.select("term", (F.log((1.0 + F.lit(self.n_train)) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
        self.idf = numbered(idf, "term", "index").checkpoint()
        self.size = max(1, self.idf.count())
        return self

    def weights(self, distinct_docs: DataFrame, text: str) -> DataFrame:
        """``(text, index, w)``: the weight of each known term of each text; unseen terms are ignored."""
        counts = (distinct_docs.select(text, F.explode(self.terms(F.col(text))).alias("term"))
                  .groupBy(text, "term").agg(F.count(F.lit(1)).alias("c")))
        known = counts.join(self.idf, "term")
        if self.kind == "counts":
            return known.select(text, "index", F.col("c").cast("double").alias("w"))
        raw = known.select(text, "index", ((1.0 + F.log("c")) * F.col("idf")).alias("w"))
        norms = raw.groupBy(text).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("n"))
        return raw.join(norms, text).select(text, "index", (F.col("w") / F.col("n")).alias("w"))

    def transform(self, docs: DataFrame, text: str = "description") -> DataFrame:
        """``(text, features)`` for every distinct non-NULL text, to train on."""
        distinct_docs = docs.select(text).distinct().where(F.col(text).isNotNull())
        vecs = to_sparse_vectors(self.weights(distinct_docs, text), text, F.col("index"), F.col("w"), self.size)
        empty = (distinct_docs.join(vecs, text, "left_anti")
                 .select(text, _sparse(F.lit(self.size), F.array().cast("array<int>"),
                                       F.array().cast("array<double>")).alias("features")))
        return vecs.unionByName(empty)

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(f"{path}/idf")
        meta = {"kind": self.kind, "sizes": list(self.sizes), "stopwords": self.stopwords, "size": self.size,
                "n_train": self.n_train}
        self.idf.sparkSession.createDataFrame([(json.dumps(meta),)], "meta string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextVectorizer":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(meta["kind"], meta["sizes"], meta["stopwords"], meta["size"],
                   spark.read.parquet(f"{path}/idf"), meta["n_train"])


class EmbeddingVectorizer:
    """Mean word vector of a text's known tokens, from a ``(token, vector)`` table."""

    kind = "embedding"

    def __init__(self, vectors: DataFrame):
        self.vectors = vectors

    def fit(self, train: DataFrame, text: str = "description") -> "EmbeddingVectorizer":
        return self

    def transform(self, docs: DataFrame, text: str = "description") -> DataFrame:
        from ledgerflow.operators.text import mean_embedding
        return mean_embedding(docs, self.vectors, text).select(text, array_to_vector("vector").alias("features"))

    def save(self, path: str) -> None:
        self.vectors.write.mode("overwrite").parquet(f"{path}/vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EmbeddingVectorizer":
        return cls(spark.read.parquet(f"{path}/vectors"))


def load_vectorizer(spark: SparkSession, path: str):
    kind = spark.read.text(f"{path}/kind").first()[0]
    return EmbeddingVectorizer.load(spark, path) if kind == "embedding" else TextVectorizer.load(spark, path)


# ---------------------------------------------------------------- text classifier

class TextClassifier:
    """Vectoriser, multinomial logistic model and label dictionary, saved together by path."""

    def __init__(self, vectorizer, model, labels: DataFrame, coefficients: DataFrame | None = None):
        self.vectorizer, self.model, self.labels, self._coefficients = vectorizer, model, labels, coefficients

    @classmethod
    def fit(cls, training: DataFrame, vectorizer, max_iter: int = MAX_ITER, one_vs_rest: bool = False,
            text: str = "description") -> "TextClassifier":
        train = training.where(F.col("split_set") == "train")
        vectorizer.fit(train, text)
        n = train.count()
        rows = (train.join(vectorizer.transform(train, text), text)
                .select("features", F.col("label_id").cast("double").alias("label"))
                .repartition(training_partitions(n)))
        # L2 penalty equal to the unit-weight penalty on the summed loss: regParam = 1 / rows
        lr = LogisticRegression(maxIter=max_iter, regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                                standardization=False, tol=TOL)
        if one_vs_rest:
            model = OneVsRest(classifier=lr.setFamily("binomial"),
                              parallelism=4).fit(rows)
        else:
            model = lr.setFamily("multinomial").fit(rows)
        labels = train.select("label_id", "label").distinct()
        return cls(vectorizer, model, labels)

    @property
    def coefficients(self) -> DataFrame:
        """``(index, c)``: a term's coefficient for each class; index -1 has the intercepts."""
        if self._coefficients is None:
            if isinstance(self.model, OneVsRestModel):
                matrix = np.vstack([m.coefficients.toArray() for m in self.model.models])
                intercepts = np.array([m.intercept for m in self.model.models])
            else:
                matrix, intercepts = self.model.coefficientMatrix.toArray(), self.model.interceptVector.toArray()
            rows = zip(range(-1, matrix.shape[1]), np.vstack([intercepts, matrix.T]).tolist())
            self._coefficients = self.labels.sparkSession.createDataFrame(list(rows), "index int, c array<double>")
        return self._coefficients

    def logits(self, docs: DataFrame, text: str = "description") -> DataFrame:
        """``(text, logits)`` per distinct text: class margins in label-id order.

        The terms of a text meet their coefficients in a join, so scoring needs neither vectors nor the model in any task. They
        are added up in the order of the terms, which makes a text's logits the same in every run.
        """
        if isinstance(self.vectorizer, EmbeddingVectorizer):
            scored = self.model.transform(self.vectorizer.transform(docs, text))
            return scored.select(text, vector_to_array("rawPrediction").alias("logits"))
        texts = docs.select(text).distinct().where(F.col(text).isNotNull())
        weights = self.vectorizer.weights(texts, text).unionByName(texts.select(text, F.lit(-1).alias("index"), F.lit(1.0).alias("w")))
        terms = weights.join(self.coefficients, "index").groupBy(text).agg(
            F.sort_array(F.collect_list(F.struct("index", "w", "c"))).alias("terms"))
        none = F.transform(F.col("terms")[0]["c"], lambda _: F.lit(0.0))
        add = lambda total, term: F.zip_with(total, term["c"], lambda a, c: a + term["w"] * c)
        return terms.select(text, F.aggregate("terms", none, add).alias("logits"))

    def score(self, docs: DataFrame, text: str = "description") -> DataFrame:
        """Rows of ``docs`` with logits and confidences; each distinct text is scored once, no text as an empty one."""
        named = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
        per_text = with_confidence(self.logits(named, "_text"))
        return named.join(per_text, "_text", "left").drop("_text")

    def save(self, path: str) -> None:
        spark = self.labels.sparkSession
        self.vectorizer.save(f"{path}/vectorizer")
        spark.createDataFrame([(self.vectorizer.kind,)], "kind string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/vectorizer/kind")
        self.model.write().overwrite().save(f"{path}/model")
        spark.createDataFrame([("ovr" if isinstance(self.model, OneVsRestModel) else "lr",)], "kind string") \
            .coalesce(1).write.mode("overwrite").text(f"{path}/model_kind")
        self.labels.write.mode("overwrite").parquet(f"{path}/labels")
        if not isinstance(self.vectorizer, EmbeddingVectorizer):
            self.coefficients.write.mode("overwrite").parquet(f"{path}/coefficients")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        vectorizer = load_vectorizer(spark, f"{path}/vectorizer")
        kind = spark.read.text(f"{path}/model_kind").first()[0]
        model = (OneVsRestModel if kind == "ovr" else LogisticRegressionModel).load(f"{path}/model")
        return cls(vectorizer, model, spark.read.parquet(f"{path}/labels"), read_existing(spark, f"{path}/coefficients"))


def renumbered(scored: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``scored`` with ``pred_id`` changed from the ids of the labels ``old`` to those of ``new``, by label name.

    A label that ``new`` lacks gets -1, so such a prediction counts as wrong.
    """
    ids = (old.select(F.col("label_id").alias("pred_id"), "label")
           .join(new.select("label", F.col("label_id").alias("new_id")), "label", "left")
           .select("pred_id", F.coalesce("new_id", F.lit(-1)).cast("bigint").alias("new_id")))
    return (scored.join(ids, "pred_id", "left").withColumn("pred_id", F.col("new_id")).drop("new_id")
            .select(*scored.columns))


def accuracy_and_macro_f1(scored: DataFrame, keys: list[str], classes: int, true: str = "label_id",
                          pred: str = "pred_id") -> DataFrame:
    """Accuracy and F1 per group of ``keys``; macro F1 is the mean over all ``classes``, seen in the group or not.

    A row without a prediction is a miss of its class, not a class of its own.
    """
    base = scored.select(*keys, F.col(true).alias("t"), F.col(pred).alias("p"))
    by_true = base.groupBy(*keys, F.col("t").alias("c")).agg(
        F.count(F.lit(1)).alias("support"), F.sum(F.col("t").eqNullSafe(F.col("p")).cast("long")).alias("tp"))
    by_pred = base.where("p is not null").groupBy(*keys, F.col("p").alias("c")).agg(F.count(F.lit(1)).alias("predicted"))
    per = by_true.join(by_pred, [*keys, "c"], "full_outer").fillna(0, ["support", "tp", "predicted"])
    f1 = F.when(F.col("support") + F.col("predicted") > 0,
                2 * F.col("tp") / (F.col("support") + F.col("predicted"))).otherwise(0.0)
    return per.groupBy(*keys).agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"), (F.sum(f1) / classes).alias("macro_f1"),
        (F.sum(f1 * F.col("support")) / F.sum("support")).alias("weighted_f1"))


# ---------------------------------------------------------------- feed-forward network

def mlp_features(training: DataFrame, cross_bins: int = 20) -> DataFrame:
    """Cyclical dates, scaled numbers, one-hot type and the one-hot description-type cross."""
    df = feats.index_categories(training)
    df = feats.hashed_description_features(df, cross_bins=cross_bins, onehot=False)
    cyclical = feats.cyclical_columns()
    cyc_cols = [f"{c}_{f}" for c in feats.CYCLICAL for f in ("sin", "cos")]
    df = df.select("*", *cyclical)
    df = feats.minmax_scale(df, ["amount", "started_year", "first_started_year"])
    n_types = df.agg(F.max("type_id")).first()[0] + 1
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0))
               for c in cyc_cols + ["amount_s", "started_year_s", "first_started_year_s"]]
    values = F.concat(F.array(*numbers), feats.one_hot(F.col("type_id"), n_types),
                      feats.one_hot(F.col("cross_bin"), cross_bins + 1))
    return df.withColumn("features", array_to_vector(values))


def train_mlp(training: DataFrame, hidden=(80, 40), max_iter: int = 200, seed: int = 42):
    """The fitted MLlib network and the rows with their features."""
    data = mlp_features(training).withColumn("label", F.col("label_id").cast("double"))
    k = training.agg(F.max("label_id")).first()[0] + 1
    n_in = len(data.select("features").first()[0])
    clf = MultilayerPerceptronClassifier(layers=[n_in, *hidden, k], maxIter=max_iter, seed=seed, blockSize=128)
    return fit_network(clf, data.where(F.col("split_set") == "train")), data


def fit_network(clf: MultilayerPerceptronClassifier, train: DataFrame) -> MultilayerPerceptronClassificationModel:
    """What ``clf.fit(train)`` gives, up to rounding, in a fraction of its time."""
    sizes = clf.getLayers()
    # without steps, MLlib returns the weights it starts from: those of the seed, or the given ones
    one_row = train.sparkSession.createDataFrame([(Vectors.dense([0.0] * sizes[0]), 0.0)], ["features", "label"])
    start = clf.copy({clf.maxIter: 0}).fit(one_row).weights.toArray()
    rows = train.select(vector_to_array("features", "float32").alias("features"), F.col("label").cast("int").alias("label_id"))
    n, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    # every core has the same share of a pass, unless there are too few rows to share
    partitions = min(cores * training_partitions(-(-n // cores)), max(1, n // LEAST_ROWS_PER_TASK))
    blocks = feed_forward.packed(rows, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    weights = feed_forward.minimize(feed_forward.mean_loss(blocks, sizes), start, clf.getMaxIter(), clf.getTol())
    blocks.unpersist()
    model = clf.copy({clf.maxIter: 0, clf.initialWeights: Vectors.dense(weights)}).fit(one_row)
    model.clear(model.initialWeights)
    return model.set(model.maxIter, clf.getMaxIter()) or model
