"""Model jobs: training reports, save-and-reload, scoring invariants, promotion and month scoring."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from ledgerflow.operators import feed_forward, models as mdl
from ledgerflow.operators import wide_deep as wd
from ledgerflow.plans import ledgers, models as M, training_data
from ledgerflow.sources.tables import read_existing


@pytest.fixture(scope="module")
def model_root(spark):
    spark.catalog.clearCache()
    return tempfile.mkdtemp(prefix="ledgerflow-models-")


@pytest.fixture(scope="module")
def text_model(spark, sf0001, model_root):
    report = M.train_text_classifier(spark, sf0001, featurizers=("tfidf",), root=f"{model_root}/text").collect()
    return f"{model_root}/text/tfidf", report


def test_every_term_has_its_own_feature(spark):
    texts = spark.createDataFrame([("coffee shop",), ("coffee bar",), ("bar",)], "description string")
    for kind, terms in (("counts", 3), ("tfidf", 5)):
        fitted = mdl.TextVectorizer(kind).fit(texts)
        assert fitted.size == terms == fitted.idf.select("index").distinct().count()
    counts = {r["description"]: r["features"].toArray().tolist()
              for r in mdl.TextVectorizer("counts").fit(texts).transform(texts).collect()}
    assert counts == {"coffee shop": [0.0, 1.0, 1.0], "coffee bar": [1.0, 1.0, 0.0], "bar": [1.0, 0.0, 0.0]}


def test_model_learns_from_text_and_scores_rows_without_one(spark, tmp_path):
    words = {0: "tram train bus", 1: "bread milk eggs"}
    rows = [(i, f"{words[i % 2].split()[i % 3]} {i % 5}", i % 2, "ab"[i % 2], "train" if i % 4 < 2 else "test")
            for i in range(120)] + [(999, None, 0, "a", "test")]
    data = spark.createDataFrame(rows, "tid bigint, description string, label_id bigint, label string, split_set string")
    model = mdl.TextClassifier.fit(data, mdl.TextVectorizer("tfidf"))
    model.save(str(tmp_path / "m"))
    scores = {r["tid"]: r for r in model.score(data).collect()}
    assert all(scores[i]["pred_id"] == i % 2 for i in range(120))
    assert len(scores[999]["logits"]) == 2
    again = {r["tid"]: r["logits"] for r in mdl.TextClassifier.load(spark, str(tmp_path / "m")).score(data).collect()}
    assert all(again[i] == pytest.approx(r["logits"]) for i, r in scores.items())


def test_predictions_follow_label_names_when_ids_change(spark):
    old = spark.createDataFrame([(0, "food"), (1, "rent"), (2, "travel")], "label_id bigint, label string")
    new = spark.createDataFrame([(0, "books"), (1, "food"), (2, "travel")], "label_id bigint, label string")
    scored = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "tid bigint, pred_id bigint")
    out = mdl.renumbered(scored, old, new)
    assert out.columns == scored.columns
    assert {r["tid"]: r["pred_id"] for r in out.collect()} == {1: 1, 2: -1, 3: 2}


def test_rows_without_a_prediction_are_misses_of_their_class(spark):
    rows = spark.createDataFrame([("a", 0, 0), ("a", 1, 1), ("a", 1, None)], "run string, label_id bigint, pred_id bigint")
    got = mdl.accuracy_and_macro_f1(rows, ["run"], 2).first()
    assert got["accuracy"] == pytest.approx(2 / 3) and got["macro_f1"] == pytest.approx((1 + 2 / 3) / 2)
    assert mdl.accuracy_and_macro_f1(rows.limit(2), ["run"], 13).first()["macro_f1"] == pytest.approx(2 / 13)


def test_only_a_missing_table_counts_as_absent(spark, tmp_path):
    assert read_existing(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a table")
    with pytest.raises(Exception):
        read_existing(spark, str(tmp_path / "broken")).count()


def test_one_vs_rest_stores_term_scores(spark, sf0001, tmp_path):
    report = M.train_one_vs_rest(spark, sf0001, root=str(tmp_path / "m")).collect()
    assert {r["split_set"] for r in report} == {"train", "test"}
    model = mdl.TextClassifier.load(spark, str(tmp_path / "m"))
    scores = spark.read.parquet(str(tmp_path / "m" / "term_scores"))
    assert scores.select("term").exceptAll(model.vectorizer.idf.select("term")).isEmpty()
    assert scores.count() == model.vectorizer.size


def test_network_report_has_only_the_three_splits(spark, odd, tmp_path):
    report = M.train_mlp(spark, odd, root=str(tmp_path / "m")).collect()
    assert sorted(r["split_set"] for r in report) == ["test", "train", "validation"]


def network_rows(spark, n):
    """Made-up rows in one partition whose class follows from their three features."""
    rng = np.random.default_rng(7)
    x = rng.random((n, 3))
    rows = pd.DataFrame({"x": x.tolist(), "label": (x[:, 0] + x[:, 1] > 1) + (x[:, 2] > 0.5).astype(float)})
    return spark.createDataFrame(rows).coalesce(1).select(array_to_vector("x").alias("features"), "label")


def test_network_learns_and_stops_when_it_gains_nothing(spark):
    rows = network_rows(spark, 700)
    fitted = mdl.fit_network(MultilayerPerceptronClassifier(layers=[3, 8, 3], maxIter=200, seed=5), rows)
    right = fitted.transform(rows).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert right > 0.95
    passes = []

    def bowl(w):
        passes.append(w)
        return 1.0 + float(w @ w), 2 * w

    assert feed_forward.minimize(bowl, np.array([3.0, -4.0]), 200, 1e-6) == pytest.approx([0, 0], abs=1e-3)
    assert len(passes) < 10


def test_network_rows_are_spread_and_each_counts_once(spark):
    rows = spark.range(50_000, numPartitions=1).selectExpr("array(float(id % 7), float(1)) as features", "int(id % 3) as label_id")
    blocks = feed_forward.packed(rows, 5)
    sizes = blocks.mapPartitions(lambda some: [sum(len(y) // 4 for _, y in some)]).collect()
    assert sizes == [10_000] * 5
    loss, gradient = feed_forward.mean_loss(blocks, [2, 3])(np.zeros(9))
    assert loss == pytest.approx(math.log(3)) and gradient[-3:] == pytest.approx([0, 0, 0], abs=1e-4)


def test_network_refuses_features_that_are_no_numbers(spark):
    rows = network_rows(spark, 20).unionByName(spark.createDataFrame([(Vectors.dense([0.0, math.nan, 1.0]), 0.0)], ["features", "label"]))
    clf = MultilayerPerceptronClassifier(layers=[3, 3], maxIter=2, seed=5)
    for fit in (clf.fit, lambda given: mdl.fit_network(clf, given)):
        with pytest.raises(Exception, match="NaN"):
            fit(rows)


def test_text_classifier_report(text_model):
    _, report = text_model
    assert {(r["featurizer"], r["split_set"]) for r in report} == {("tfidf", "train"), ("tfidf", "test")}
    for r in report:
        assert 0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["macro_f1"] <= 1.0


def test_reloaded_model_scores_equal(spark, sf0001, text_model):
    path, _ = text_model
    training = training_data.build_training_set(spark, sf0001)
    test = training.where(F.col("split_set") == "test").select("tid", "description")
    first = {r["tid"]: r["logits"] for r in mdl.TextClassifier.load(spark, path).score(test).collect()}
    again = {r["tid"]: r["logits"] for r in mdl.TextClassifier.load(spark, path).score(test).collect()}
    assert first.keys() == again.keys()
    for tid, logits in first.items():
        if logits is not None:
            assert logits == pytest.approx(again[tid], abs=1e-12)


def test_logits_are_those_of_the_model(spark, sf0001, text_model):
    model = mdl.TextClassifier.load(spark, text_model[0])
    rows = training_data.build_training_set(spark, sf0001)
    raw = model.model.transform(model.vectorizer.transform(rows)).select("description", "rawPrediction").collect()
    got = {r["description"]: r["logits"] for r in model.logits(rows).collect()}
    assert len(got) == len(raw)
    for r in raw:
        assert got[r["description"]] == pytest.approx(r["rawPrediction"].toArray().tolist(), abs=1e-9)


def test_batch_score_independent_of_partitioning(spark, sf0001, text_model):
    path, _ = text_model
    whole = {(r["tid"], tuple(r["logits"] or ())) for r in M.batch_score(spark, sf0001, model_path=path).collect()}
    model = mdl.TextClassifier.load(spark, path)
    rows = ledgers.select_features(spark, sf0001, month=M.DEFAULT_MONTH).repartition(7)
    parted = {(r["tid"], tuple(r["logits"] or ())) for r in model.score(rows).collect()}
    assert whole == parted
    k = model.labels.count()
    assert all(len(logits) == k for _, logits in whole)


def test_score_descriptions_once_each(spark, sf0001, text_model):
    path, _ = text_model
    rows = M.score_descriptions(spark, sf0001, model_path=path).collect()
    descs = [r["description"] for r in rows]
    assert len(descs) == len(set(descs))
    for r in rows:
        assert math.isclose(sum(r["y_proba"]), 1.0, rel_tol=1e-9)
        assert r["y_proba"][r["y_pred"]] == max(r["y_proba"])
        assert r["month"] == M.DEFAULT_MONTH and r["model_fn"] == path


def test_train_and_promote_then_score_month(spark, sf0001, model_root):
    root = f"{model_root}/registry"
    first = M.train_and_promote(spark, sf0001, root=root, version="run-a").collect()
    assert len(first) == 1 and first[0]["champion_f1"] == 0.0 and first[0]["promoted"] is True
    assert M.production_version(spark, root) == "run-a"
    second = M.train_and_promote(spark, sf0001, root=root, version="run-b").collect()[0]
    # the same rows give the same model, so the challenger cannot be strictly better
    assert second["promoted"] is False and M.production_version(spark, root) == "run-a"
    assert spark.read.parquet(f"{root}/baselines/run-a").count() > 0

    scored = M.score_month(spark, sf0001, root=root, run_id="month-run").collect()
    again = M.score_month(spark, sf0001, root=root, run_id="month-run").collect()
    assert len(scored) == len(again) > 0
    stored = spark.read.parquet(f"{root}/predictions").where(F.col("run_id") == "month-run").count()
    assert stored == len(scored)
    for r in scored:
        assert math.isclose(sum(r["probas"]), 1.0, rel_tol=1e-9)
    assert {r["feature"] for r in spark.read.parquet(f"{root}/drift").where("run_id = 'month-run'").collect()} == {
        "type", "started_weekday", "description", "amount", "prediction"}


def test_wide_deep_history_and_inputs(spark, sf0001, model_root):
    root = f"{model_root}/wide_deep"
    history = M.train_wide_deep(spark, sf0001, root=root).orderBy("epoch").collect()
    assert [r["epoch"] for r in history] == list(range(1, len(history) + 1))
    assert sum(r["best"] for r in history) == 1
    best = min(history, key=lambda r: r["val_loss"])
    assert best["best"]
    assert len(history) == 100 or len(history) - best["epoch"] == 3

    assembled = M.assemble_features(spark, sf0001, model_path=root).collect()
    assert assembled and all(len(r["features"]) == 55 for r in assembled)

    model = wd.WideDeepModel.load(spark, root)
    rows = training_data.build_training_set(spark, sf0001)
    first = {r["tid"]: r["logits"] for r in model.logits(rows).collect()}
    again = {r["tid"]: r["logits"] for r in model.logits(rows.repartition(5)).collect()}
    assert first.keys() == again.keys()
    assert all(first[t] == pytest.approx(again[t]) for t in first)


def test_wide_deep_gradients_match_finite_differences():
    sizes = {"text": 20, "type": 4, "currency": 2, "cross": 11}
    w = wd.init_weights(sizes, 5, seed=1)
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"num": [rng.normal(size=16) for _ in range(6)],
                        "ids": [[2, 3, 0], [4], [], [1, 5, 5], [6, 7], [0]],
                        "type_id": [0, 1, 2, 3, 1, 0], "currency_id": [0, 1, 0, 1, 1, 0],
                        "cross_bin": [0, 3, 5, 10, 3, 7], "label_id": [0, 1, 2, 3, 4, 1]})
    batch = wd._batch_arrays(pdf)
    y = pdf["label_id"].to_numpy()

    class NoDrop:
        def random(self, shape):
            return np.ones(shape)

    _, grads = wd.loss_and_grads(w, batch, y, NoDrop())
    for name, grad in grads.items():
        if isinstance(grad, tuple):         # the used rows of a table and their gradients; all others have none
            rows, parts = grad
            grads[name] = np.zeros_like(w[name])
            grads[name][rows] = parts
    eps = 1e-6
    for name in ["W1", "W3", "E_text", "E_type", "W_wide"]:
        idx = tuple(np.argwhere(np.abs(grads[name]) > 0)[0])
        plus, minus = {k: v.copy() for k, v in w.items()}, {k: v.copy() for k, v in w.items()}
        plus[name][idx] += eps
        minus[name][idx] -= eps
        lp, _ = wd.loss_and_grads(plus, batch, y, NoDrop())
        lm, _ = wd.loss_and_grads(minus, batch, y, NoDrop())
        assert grads[name][idx] == pytest.approx((lp - lm) / (2 * eps), rel=1e-4, abs=1e-8)


def test_assembled_inputs_of_a_row(spark):
    # made-up rows and vectors whose inputs are worked out by hand
    vector = lambda first, n: [float(first)] + [0.5] * (n - 1)
    vectors = spark.createDataFrame(
        [("text/[UNK]", vector(1, 32)), ("text/rent", vector(3, 32)), ("text/rent for may", vector(8, 32)), ("type/[UNK]", vector(5, 4)),
         ("type/TRANSFER", vector(6, 4)), ("currency/[UNK]", vector(7, 3)), ("currency/CHF", vector(9, 3))], "name string, vector array<double>")
    row = lambda tid, split, year, amount, text, kind, currency: (tid, split, 0, kind, year, 4, 1, 0, year, 1, 1, 6, text, amount, currency)
    rows = spark.createDataFrame(
        [row(1, "train", 2024, 0.0, "Rent, for MAY", "TRANSFER", "CHF"), row(2, "train", 2026, -1.0, None, None, None),
         row(3, "test", 2027, None, "?!", "OTHER", "XXX")],
        "tid bigint, split_set string, label_id bigint, type string, started_year int, started_month int, started_day int, started_weekday int, "
        "first_started_year int, first_started_month int, first_started_day int, first_started_weekday int, description string, amount double, currency string")
    got = {r["tid"]: r["features"] for r in wd.assemble_named(rows, vectors).collect()}
    sunday = [math.sin(12 / 7 * math.pi), math.cos(12 / 7 * math.pi)]
    dates = [1.0, 0.0] + [0.0, 1.0] * 2 + [0.0, 1.0] * 2 + sunday       # April, the 1st, Monday; January, the 1st, Sunday
    words = [(3 + 1 + 1 + 8) / 4] + [0.5] * 31                          # rent, for, may, and the run of all three
    assert got[1] == pytest.approx([-1, -1, -1, 1] + dates + words + vector(6, 4) + vector(9, 3))
    assert got[2] == pytest.approx([1, 1, 1, -1] + dates + [0] * 32 + vector(5, 4) + vector(7, 3))
    assert got[3] == pytest.approx([2, 2, 0, 0] + dates + [0] * 32 + vector(5, 4) + vector(7, 3))


def test_training_without_validation_rows(spark):
    # made-up inputs of two classes that the type tells apart
    rows = [(i, "train", i % 2, [0.1] * 16, [2 + i % 3], i % 2, 0, i % 5) for i in range(40)]
    inputs = spark.createDataFrame(rows, wd.INPUT_SCHEMA)
    weights, history = wd.train(inputs, {"text": 6, "type": 2, "currency": 1, "cross": 5}, wd.Params(classes=2, epochs=3, workers=1, learning_rate=0.01))
    assert len(history) == 3 and sum(h[5] for h in history) == 1 and history[-1][1] < history[0][1]
    assert all(np.isfinite(w).all() for w in weights.values())


def test_mini_batches_hold_the_ids_of_their_rows():
    # made-up inputs: rows without n-grams, with padding only and with repeats
    ids = [[], [2, 3, 0], [0], [4, 4, 1], [5], [], [1]]
    pdf = pd.DataFrame({"num": [np.full(16, float(i)) for i in range(7)], "ids": ids, "type_id": 0, "currency_id": 0, "cross_bin": range(7)})
    w = wd.init_weights({"text": 6, "type": 1, "currency": 1, "cross": 7}, 3, seed=1)
    parts = list(wd.mini_batches(wd._batch_arrays(pdf), 3))
    assert [start for start, _ in parts] == [0, 3, 6]
    assert np.concatenate([wd.forward(w, batch)[0] for _, batch in parts]) == pytest.approx(wd.predict_logits(w, pdf))
    means = [w["E_text"][[i for i in row if i]].mean(axis=0) if any(row) else np.zeros(wd.TEXT_DIM) for row in ids]
    assert np.concatenate([wd._pool(w, batch[1], batch[2]) for _, batch in parts]) == pytest.approx(np.array(means))
