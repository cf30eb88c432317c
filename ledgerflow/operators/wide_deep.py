"""Joint wide-and-deep category model, trained data-parallel on Spark.

Logits are a linear layer over the one-hot description-type cross (the wide part) plus a
network over 55 assembled inputs (the deep part): 16 numbers (four z-scores and twelve
cyclical values), a 32-value mean of learned n-gram vectors, a 4-value learned type vector and
a 3-value learned currency vector; then 64 ReLU units, dropout 0.2, 32 ReLU units.

Training follows parameter averaging (McDonald et al., 2010): each epoch broadcasts the
weights, every partition runs shuffled Adam mini-batches over its own rows with NumPy inside a
``mapInPandas`` task, and the partition results are averaged by row count with a tree
reduction. Losses and accuracies come from one distributed pass per epoch. Early stopping keeps
the weights of the epoch with the lowest validation loss.

Feature vocabularies and statistics are fitted on the training split with Spark and saved with
the weights, so scoring applies exactly the fitted features.
"""

from __future__ import annotations

import io
import json

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.text import ngram_terms, standardized_tokens
from ledgerflow.operators import features as feats
from ledgerflow.operators.text import apply_ngram_ids, mean_vectors, ngram_vocabulary
from ledgerflow.sources.tables import sized_broadcast

Z_COLUMNS = ["started_year", "first_started_year", "log_amount", "is_credit"]
CYCLICAL_NAMES = [f"{c}_{f}" for c in feats.CYCLICAL for f in ("sin", "cos")]
TEXT_DIM, TYPE_DIM, CURRENCY_DIM = 32, 4, 3
HIDDEN = (64, 32)
LAYERS = ["W1", "b1", "W2", "b2", "W3", "b3"]
DROPOUT = 0.2
MAX_TOKENS = 5000
INPUT_SCHEMA = ("tid bigint, split_set string, label_id bigint, num array<double>, ids array<bigint>, "
                "type_id bigint, currency_id bigint, cross_bin bigint")


class Params:
    """Training settings.

    Each of ``workers`` tasks trains on its share of the rows; their weights are averaged after every epoch. The
    method is the same for any number of rows: raise ``workers`` to train on more machines.
    """

    def __init__(self, classes: int = 13, learning_rate: float = 2e-4, batch_size: int = 16, epochs: int = 100,
                 patience: int = 3, seed: int = 42, cross_bins: int = feats.CROSS_BINS, workers: int = 4):
        self.classes, self.learning_rate, self.batch_size = classes, learning_rate, batch_size
        self.epochs, self.patience, self.seed, self.cross_bins = epochs, patience, seed, cross_bins
        self.workers = workers


# ---------------------------------------------------------------- features

class FeatureSpace:
    """Fitted vocabularies and statistics that turn training-set rows into model inputs."""

    def __init__(self, stats: dict, text_vocab: DataFrame, type_vocab: DataFrame, currency_vocab: DataFrame,
                 sizes: dict):
        self.stats, self.text_vocab, self.type_vocab, self.currency_vocab = stats, text_vocab, type_vocab, currency_vocab
        self.sizes = sizes

    @classmethod
    def fit(cls, training: DataFrame, cross_bins: int = feats.CROSS_BINS) -> "FeatureSpace":
        train = training.where(F.col("split_set") == "train")
        amounts = feats.amount_features(train)
        row = amounts.agg(*[F.avg(c).alias(f"m_{c}") for c in Z_COLUMNS],
                          *[F.stddev_pop(c).alias(f"s_{c}") for c in Z_COLUMNS]).first()
        stats = {c: (row[f"m_{c}"] or 0.0, max(row[f"s_{c}"] or 0.0, feats.SD_FLOOR)) for c in Z_COLUMNS}
        text_vocab = ngram_vocabulary(train, max_tokens=MAX_TOKENS).checkpoint()
        type_vocab = feats.category_vocabulary(training, "type", feats.OOV_SLOTS["type"]).checkpoint()
        currency_vocab = feats.category_vocabulary(training, "currency", feats.OOV_SLOTS["currency"]).checkpoint()
        sizes = {"text": MAX_TOKENS, "cross": cross_bins + 1,
                 "type": type_vocab.count() + feats.OOV_SLOTS["type"],
                 "currency": currency_vocab.count() + feats.OOV_SLOTS["currency"]}
        return cls(stats, text_vocab, type_vocab, currency_vocab, sizes)

    def inputs(self, rows: DataFrame) -> DataFrame:
        """Rows as model inputs (``INPUT_SCHEMA``); missing numbers count as 0."""
        df = feats.amount_features(rows)
        z = [((F.col(c) - F.lit(m)) / F.lit(s)) for c, (m, s) in self.stats.items()]
        df = feats.apply_vocabulary(df, sized_broadcast(self.type_vocab), "type", feats.OOV_SLOTS["type"], "type_id")
        df = feats.apply_vocabulary(df, sized_broadcast(self.currency_vocab), "currency", feats.OOV_SLOTS["currency"], "currency_id")
        df = feats.hashed_description_features(df, cross_bins=self.sizes["cross"] - 1, onehot=False)
        df = df.select("*", *feats.cyclical_columns())
        ids = apply_ngram_ids(rows, self.text_vocab)
        df = df.join(ids, "description", "left")
        num = F.array(*[F.coalesce(c.cast("double"), F.lit(0.0)) for c in z + [F.col(n) for n in CYCLICAL_NAMES]])
        label = F.col("label_id") if "label_id" in rows.columns else F.lit(None)
        split = F.col("split_set") if "split_set" in rows.columns else F.lit(None)
        return df.select("tid", split.cast("string").alias("split_set"), label.cast("bigint").alias("label_id"),
                         num.alias("num"), F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids"),
                         "type_id", "currency_id", "cross_bin")

    def save(self, path: str) -> None:
        self.text_vocab.write.mode("overwrite").parquet(f"{path}/text_vocab")
        self.type_vocab.write.mode("overwrite").parquet(f"{path}/type_vocab")
        self.currency_vocab.write.mode("overwrite").parquet(f"{path}/currency_vocab")
        meta = json.dumps({"stats": self.stats, "sizes": self.sizes})
        self.text_vocab.sparkSession.createDataFrame([(meta,)], "meta string").write.mode("overwrite").text(
            f"{path}/feature_meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        meta = json.loads(spark.read.text(f"{path}/feature_meta").first()[0])
        return cls({k: tuple(v) for k, v in meta["stats"].items()}, spark.read.parquet(f"{path}/text_vocab"),
                   spark.read.parquet(f"{path}/type_vocab"), spark.read.parquet(f"{path}/currency_vocab"),
                   meta["sizes"])


UNKNOWN = "[UNK]"


def assemble_named(training: DataFrame, vectors: DataFrame) -> DataFrame:
    """The 55 deep inputs per training row, with learned vectors looked up by name: ``tid, split_set, label_id, features``.

    ``vectors`` (``name, vector``) is what a trained model stores: ``text/<term>``, ``type/<type>`` and ``currency/<code>``,
    each kind with an entry ``[UNK]`` for everything else. Order of the inputs: four z-scores (statistics of the
    training split), twelve cyclical values, the mean vector of the description's words and three-word runs, the type's and the
    currency's vector. Missing numbers count as 0, a description without words as zeros.

    A text is looked up once, however many rows have it. The table of vectors is as large as the model's vocabulary.
    """
    named = sized_broadcast(vectors.select("name", "vector"))
    unknown = {kind: next(iter(r["vector"] for r in vectors.where(F.col("name") == f"{kind}/{UNKNOWN}").collect()), [0.0] * dim)
               for kind, dim in (("text", TEXT_DIM), ("type", TYPE_DIM), ("currency", CURRENCY_DIM))}

    def looked_up(df: DataFrame, kind: str, key: str) -> DataFrame:
        of = named.select(F.col("name").alias("_name"), F.col("vector").alias(f"{kind}_vector"))
        known = df.join(of, F.concat(F.lit(f"{kind}/"), key) == F.col("_name"), "left").drop("_name")
        return known.withColumn(f"{kind}_vector", F.coalesce(f"{kind}_vector", F.array(*map(F.lit, unknown[kind]))))

    terms = (training.select("description").distinct()
             .select("description", F.explode(ngram_terms(standardized_tokens(F.col("description")), (1, 3))).alias("term")))
    pooled = mean_vectors(looked_up(terms, "text", "term"), "description", "text_vector", TEXT_DIM)
    rows = feats.standardize(feats.amount_features(training), Z_COLUMNS).select("*", *feats.cyclical_columns())
    rows = looked_up(looked_up(rows.join(pooled, "description", "left"), "type", "type"), "currency", "currency")
    numbers = F.array(*[F.coalesce(c, F.lit(0.0)) for c in [f"{z}_z" for z in Z_COLUMNS] + CYCLICAL_NAMES])
    return rows.select("tid", "split_set", "label_id", F.concat(
        numbers, F.coalesce("text_vector", F.array_repeat(F.lit(0.0), TEXT_DIM)), "type_vector", "currency_vector").alias("features"))


def assemble(inputs: DataFrame, weights: dict[str, np.ndarray]) -> DataFrame:
    """The 55 deep inputs per row: 16 numbers, pooled text vector and the type and currency vectors.

    Small embedding tables (type and currency) are inlined as literal arrays; the n-gram table is
    joined on the ids, and the mean over non-padding ids is computed once per distinct id sequence.
    """
    seqs = inputs.select("ids").distinct()
    text = seqs.select("ids", F.explode("ids").alias("id")).where(F.col("id") != 0)
    spark = inputs.sparkSession
    # the n-gram table has at most MAX_TOKENS rows, a bounded broadcast
    table = spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in enumerate(weights["E_text"])],
                                  "id bigint, v array<double>")
    pooled = mean_vectors(text.join(F.broadcast(table), "id"), "ids", "v", TEXT_DIM).withColumnRenamed("v", "text_vec")

    def lookup(col: str, table: np.ndarray) -> Column:
        rows = F.array(*[F.array(*[F.lit(float(x)) for x in r]) for r in table])
        return F.element_at(rows, (F.col(col) + 1).cast("int"))

    out = inputs.join(pooled, "ids", "left")
    zeros = F.array_repeat(F.lit(0.0), TEXT_DIM)
    return out.select("tid", "split_set", "label_id", F.concat(
        "num", F.coalesce("text_vec", zeros), lookup("type_id", weights["E_type"]),
        lookup("currency_id", weights["E_cur"])).alias("features"))


# ---------------------------------------------------------------- NumPy model (runs inside tasks)

def init_weights(sizes: dict, classes: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def glorot(n_in, n_out):
        lim = np.sqrt(6.0 / (n_in + n_out))
        return rng.uniform(-lim, lim, (n_in, n_out))

    n_in = 16 + TEXT_DIM + TYPE_DIM + CURRENCY_DIM
    return {
        "E_text": rng.uniform(-0.05, 0.05, (sizes["text"], TEXT_DIM)),
        "E_type": rng.uniform(-0.05, 0.05, (sizes["type"], TYPE_DIM)),
        "E_cur": rng.uniform(-0.05, 0.05, (sizes["currency"], CURRENCY_DIM)),
        "W1": glorot(n_in, HIDDEN[0]), "b1": np.zeros(HIDDEN[0]),
        "W2": glorot(HIDDEN[0], HIDDEN[1]), "b2": np.zeros(HIDDEN[1]),
        "W3": glorot(HIDDEN[1], classes), "b3": np.zeros(classes),
        "W_wide": np.zeros((sizes["cross"], classes)),
    }


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **arrays)
    return buf.getvalue()


def unpack(blob: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def _batch_arrays(pdf: pd.DataFrame) -> tuple:
    """Inputs as arrays: numbers, the non-padding n-gram ids of all rows in one array, how many each row has, and the other ids."""
    lengths = pdf["ids"].str.len().to_numpy(np.int64)
    ids = np.concatenate([*pdf["ids"]]).astype(np.int64)
    real = ids != 0
    counts = np.bincount(np.repeat(np.arange(len(pdf)), lengths)[real], minlength=len(pdf))
    return np.stack(pdf["num"].to_numpy()).astype(np.float64), ids[real], counts, pdf["type_id"].to_numpy(np.int64), \
        pdf["currency_id"].to_numpy(np.int64), pdf["cross_bin"].to_numpy(np.int64)


def mini_batches(arrays: tuple, size: int):
    """Consecutive mini-batches of :func:`_batch_arrays`, each with the place of its first row."""
    num, ids, counts, *others = arrays
    ends = np.concatenate([[0], np.cumsum(counts)])
    for start in range(0, len(num), size):
        to = min(start + size, len(num))
        yield start, (num[start:to], ids[ends[start]:ends[to]], counts[start:to], *[a[start:to] for a in others])


def _pool(w, ids, counts):
    """Mean n-gram vector per row; zeros for a row without ids."""
    pooled = np.zeros((len(counts), TEXT_DIM))
    if len(ids):
        some = counts > 0
        pooled[some] = np.add.reduceat(w["E_text"][ids], (np.cumsum(counts) - counts)[some], axis=0) / counts[some, None]
    return pooled


def forward(w, batch, train: bool = False, rng=None):
    num, ids, counts, t, c, x_cross = batch
    x = np.concatenate([num, _pool(w, ids, counts), w["E_type"][t], w["E_cur"][c]], axis=1)
    a1 = x @ w["W1"] + w["b1"]
    h1 = np.maximum(a1, 0)
    mask = None
    if train:
        mask = (rng.random(h1.shape) >= DROPOUT) / (1 - DROPOUT)
        h1 = h1 * mask
    a2 = h1 @ w["W2"] + w["b2"]
    h2 = np.maximum(a2, 0)
    logits = h2 @ w["W3"] + w["b3"] + w["W_wide"][x_cross]
    return logits, (x, a1, h1, mask, a2, h2)


def softmax(logits):
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def row_gradient(ids: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table rows that a batch uses and the gradient of each, from one part per use."""
    if not len(ids):
        return ids, parts
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    return ids[first], np.add.reduceat(parts[order], first, axis=0)


def loss_and_grads(w, batch, y, rng):
    """Mean loss and gradients: arrays for the layers, :func:`row_gradient` pairs for the looked-up tables."""
    num, ids, counts, t, c, x_cross = batch
    logits, (x, a1, h1, mask, a2, h2) = forward(w, batch, True, rng)
    p = softmax(logits)
    n = len(y)
    loss = -np.log(np.clip(p[np.arange(n), y], 1e-15, None)).mean()
    d = p.copy()
    d[np.arange(n), y] -= 1
    d /= n
    g = {"W3": h2.T @ d, "b3": d.sum(0)}
    g["W_wide"] = row_gradient(x_cross, d)
    dh2 = d @ w["W3"].T * (a2 > 0)
    g["W2"], g["b2"] = h1.T @ dh2, dh2.sum(0)
    dh1 = dh2 @ w["W2"].T * mask * (a1 > 0)
    g["W1"], g["b1"] = x.T @ dh1, dh1.sum(0)
    dx = dh1 @ w["W1"].T
    n_num = num.shape[1]
    d_pool = dx[:, n_num:n_num + TEXT_DIM] / np.maximum(counts, 1)[:, None]
    g["E_text"] = row_gradient(ids, np.repeat(d_pool, counts, axis=0))
    g["E_type"] = row_gradient(t, dx[:, n_num + TEXT_DIM:n_num + TEXT_DIM + TYPE_DIM])
    g["E_cur"] = row_gradient(c, dx[:, n_num + TEXT_DIM + TYPE_DIM:])
    return loss, g


def adam_epoch(state: dict, pdf: pd.DataFrame, params: Params, seed: int) -> dict:
    """One pass of shuffled Adam mini-batches over a batch of a worker's rows; returns the new state.

    Of a looked-up table, a step touches only the rows that its mini-batch uses, moments included, so its cost
    doesn't depend on the size of the vocabulary. The layers lie in one array and are updated together.
    """
    parts = {}                  # of weights and both moments: the layers as one array, the tables, and views of the layers
    for kind in "wmv":
        flat = np.concatenate([state[f"{kind}:{k}"].ravel() for k in LAYERS])
        ends = np.cumsum([state[f"{kind}:{k}"].size for k in LAYERS])
        views = {k: part.reshape(state[f"{kind}:{k}"].shape) for k, part in zip(LAYERS, np.split(flat, ends[:-1]))}
        tables = {k[2:]: a.copy() for k, a in state.items() if k.startswith(f"{kind}:") and k[2:] not in views}
        parts[kind] = (flat, tables, views)
    (w_flat, w_tables, w_views), (m_flat, m_tables, _), (v_flat, v_tables, _) = (parts[kind] for kind in "wmv")
    w = w_views | w_tables
    step = float(state["step"])
    rng = np.random.default_rng(seed)
    pdf = pdf.iloc[rng.permutation(len(pdf))]
    b1, b2, eps, lr = 0.9, 0.999, 1e-7, params.learning_rate
    y_all = pdf["label_id"].to_numpy(np.int64)
    for start, batch in mini_batches(_batch_arrays(pdf), params.batch_size):
        _, g = loss_and_grads(w, batch, y_all[start:start + params.batch_size], rng)
        step += 1
        updates = [(w_flat, m_flat, v_flat, slice(None), np.concatenate([g[k].ravel() for k in LAYERS]))]
        updates += [(w_tables[k], m_tables[k], v_tables[k], *g[k]) for k in w_tables]
        for weights, m, v, rows, grad in updates:
            m_new = b1 * m[rows] + (1 - b1) * grad
            v_new = b2 * v[rows] + (1 - b2) * grad ** 2
            m[rows], v[rows] = m_new, v_new
            weights[rows] -= lr / (1 - b1 ** step) * m_new / (np.sqrt(v_new / (1 - b2 ** step)) + eps)
    return {f"{kind}:{k}": a for kind, (_, tables, views) in parts.items() for k, a in (views | tables).items()} | {
        "step": np.array(step)}


def predict_logits(w: dict, pdf: pd.DataFrame) -> np.ndarray:
    logits, _ = forward(w, _batch_arrays(pdf))
    return logits


# ---------------------------------------------------------------- Spark training loop

def _add_states(a: dict, b: dict) -> dict:
    return {k: a[k] + b[k] for k in a}


def _weighted(blob: bytes, n: int) -> dict:
    return {k: v * n for k, v in unpack(blob).items()}


def _weights_of(state: dict) -> dict:
    return {k[2:]: v for k, v in state.items() if k.startswith("w:")}


def evaluate(rows: DataFrame, weights: dict, by: str = "split_set") -> dict:
    """``{split: (mean loss, accuracy, rows)}`` of the weights over ``rows``, one distributed pass."""
    sc = rows.sparkSession.sparkContext
    bc = sc.broadcast(pack(weights))

    def score(batches):
        w = unpack(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            p = softmax(predict_logits(w, pdf))
            y = pdf["label_id"].to_numpy(np.int64)
            loss = -np.log(np.clip(p[np.arange(len(y)), y], 1e-15, None))
            yield pd.DataFrame({by: pdf[by], "loss": loss, "correct": (p.argmax(1) == y).astype(np.int64)})

    out = (rows.mapInPandas(score, f"{by} string, loss double, correct long")
           .groupBy(by).agg(F.avg("loss").alias("loss"), F.avg("correct").alias("acc"), F.count(F.lit(1)).alias("n"))
           .collect())
    bc.unpersist()
    return {r[by]: (r["loss"], r["acc"], r["n"]) for r in out}


def train(inputs: DataFrame, sizes: dict, params: Params) -> tuple[dict, list[tuple]]:
    """Fit on the 'train' rows with early stopping on 'validation'; return best weights and history.

    Without validation rows the loss on the training rows decides.

    History rows are ``(epoch, loss, accuracy, val_loss, val_accuracy, best)``.
    """
    spark = inputs.sparkSession
    sc = spark.sparkContext
    labelled = inputs.where(F.col("label_id").isNotNull())
    # written once to the checkpoint folder: every epoch re-reads these rows, and a lost executor
    # recomputes from the files instead of from the whole feature lineage
    train_rows = labelled.where(F.col("split_set") == "train").repartition(params.workers).checkpoint()
    eval_rows = labelled.where(F.col("split_set").isin("train", "validation")).checkpoint()
    w0 = init_weights(sizes, params.classes, params.seed)
    state = {f"w:{k}": v for k, v in w0.items()}
    state.update({f"m:{k}": np.zeros_like(v) for k, v in w0.items()})
    state.update({f"v:{k}": np.zeros_like(v) for k, v in w0.items()})
    state["step"] = np.array(0.0)
    history, best, best_loss, wait = [], None, float("inf"), 0
    for epoch in range(1, params.epochs + 1):
        bc = sc.broadcast(pack(state))
        seed = params.seed * 1_000_003 + epoch

        def run(batches, bc=bc, seed=seed):
            from pyspark import TaskContext
            new, n = unpack(bc.value), 0
            for pdf in batches:
                if len(pdf):
                    new = adam_epoch(new, pdf, params, seed + 7919 * TaskContext.get().partitionId() + n)
                    n += len(pdf)
            if n:
                yield pd.DataFrame({"blob": [pack(new)], "n": [n]})

        results = train_rows.mapInPandas(run, "blob binary, n long").rdd.map(
            lambda r: (r["n"], _weighted(bytes(r["blob"]), r["n"])))
        total_n, total = results.treeReduce(lambda a, b: (a[0] + b[0], _add_states(a[1], b[1])))
        state = {k: v / total_n for k, v in total.items()}
        bc.unpersist()
        weights = _weights_of(state)
        m = evaluate(eval_rows, weights)
        loss, acc, _ = m.get("train", (float("nan"), float("nan"), 0))
        val_loss, val_acc, _ = m.get("validation", (float("nan"), float("nan"), 0))
        watched = val_loss if "validation" in m else loss
        improved = watched < best_loss
        if improved:
            best_loss, best, wait = watched, weights, 0
        else:
            wait += 1
        history.append([epoch, float(loss), float(acc), float(val_loss), float(val_acc), improved])
        if wait >= params.patience:
            break
    best_epoch = max(h[0] for h in history if h[5])
    rows = [tuple(h[:5]) + (h[0] == best_epoch,) for h in history]
    return best if best is not None else _weights_of(state), rows


class WideDeepModel:
    """Feature space, weights and label dictionary, saved together by path."""

    def __init__(self, space: FeatureSpace, weights: dict, labels: DataFrame, params: Params):
        self.space, self.weights, self.labels, self.params = space, weights, labels, params

    def logits(self, rows: DataFrame) -> DataFrame:
        """``(tid, logits)`` per input row; a row's logits depend on that row only."""
        bc = rows.sparkSession.sparkContext.broadcast(pack(self.weights))

        def score(batches):
            w = unpack(bc.value)
            for pdf in batches:
                if len(pdf):
                    yield pd.DataFrame({"tid": pdf["tid"], "logits": list(predict_logits(w, pdf))})

        return self.space.inputs(rows).mapInPandas(score, "tid bigint, logits array<double>")

    def save(self, path: str) -> None:
        spark = self.labels.sparkSession
        self.space.save(path)
        spark.createDataFrame([(bytearray(pack(self.weights)), self.params.classes)],
                              "weights binary, classes int").write.mode("overwrite").parquet(f"{path}/weights")
        self.labels.write.mode("overwrite").parquet(f"{path}/labels")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WideDeepModel":
        row = spark.read.parquet(f"{path}/weights").first()
        return cls(FeatureSpace.load(spark, path), unpack(bytes(row["weights"])),
                   spark.read.parquet(f"{path}/labels"), Params(classes=row["classes"]))
