"""Description text statistics and term weighting, as long ``(document, term, value)`` tables.

Term tables stay long (one row per document and term) instead of wide vectors, so vocabulary
size never limits a task. Fitting (document frequencies, vocabularies) reads training rows only.
Term frequencies are aggregated per distinct document text first: a merchant text repeated on
millions of rows is tokenised once per task and weighted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.text import ngram_terms, standardized_tokens, whitespace_tokens, word_tokens

# Default stop-word lists per language, merged into one set before removal.
STOPWORDS = {
    "german": ["und", "der", "die", "das", "von", "mit"],
    "english": ["the", "and", "to", "by", "from", "of"],
    "french": ["le", "la", "de", "et"],
    "italian": ["il", "di", "e"],
    "spanish": ["el", "y"],
    "portuguese": ["o", "em"],
}


def word_counts(docs: DataFrame, text: str = "description") -> DataFrame:
    """Corpus frequency of lower-cased white-space tokens, every row counted."""
    per_text = docs.groupBy(text).agg(F.count(F.lit(1)).alias("_n"))
    return (per_text.select(F.explode(whitespace_tokens(F.col(text))).alias("token"), "_n")
            .groupBy("token").agg(F.sum("_n").alias("count")))


def word_frequency_cdf(counts: DataFrame) -> DataFrame:
    """Per frequency: words with it and the cumulative share of words at most that frequent.

    The count-of-counts table has one row per distinct frequency (a few thousand at most), so
    its running sum is a single small window.
    """
    per_f = counts.groupBy(F.col("count").alias("frequency")).agg(F.count(F.lit(1)).alias("words"))
    running = Window.orderBy("frequency").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(F.lit(1))
    return (per_f.select("frequency", "words",
                         (F.sum("words").over(running) * 100.0 / F.sum("words").over(total)).alias("cum_pct"))
            .orderBy("frequency"))


def token_length_summary(docs: DataFrame, text: str = "description") -> DataFrame:
    """Count, mean, sample deviation, extremes and interpolated quartiles of words per text."""
    n = F.size(whitespace_tokens(F.col(text))).cast("double")
    lengths = docs.where(F.col(text).isNotNull()).select(n.alias("n"))
    q = F.percentile(F.col("n"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return lengths.agg(F.count(F.lit(1)).alias("count"), F.avg("n").alias("mean"), F.stddev_samp("n").alias("std"),
                       F.min("n").alias("min"), q.alias("q"), F.max("n").alias("max")).select(
        "count", "mean", "std", "min", F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q75"), "max")


def term_table(docs: DataFrame, text: str, terms: Column) -> DataFrame:
    """``(text, term, count, rows)``: term counts per distinct text and the rows carrying it."""
    per_text = docs.groupBy(text).agg(F.count(F.lit(1)).alias("rows"))
    return (per_text.select(text, "rows", F.explode(terms).alias("term"))
            .groupBy(text, "term").agg(F.count(F.lit(1)).alias("count"), F.first("rows").alias("rows")))


def top_terms(train: DataFrame, text: str = "description", k: int = 5000, min_df: float | None = None,
              terms: Column | None = None) -> DataFrame:
    """The ``k`` most frequent terms (ties by term), optionally above a minimum document share."""
    t = term_table(train, text, word_tokens(F.col(text)) if terms is None else terms)
    stats = t.groupBy("term").agg(F.sum(F.col("count") * F.col("rows")).alias("frequency"),
                                  F.sum("rows").alias("doc_freq"))
    if min_df is not None:
        n_rows = train.count()
        stats = stats.where(F.col("doc_freq") / F.lit(n_rows) >= F.lit(min_df))
    top = stats.orderBy(F.desc("frequency"), "term").limit(k)
    return top.select("term", "frequency", "doc_freq",
                      F.row_number().over(Window.orderBy(F.desc("frequency"), "term")).alias("rank"))


def without_stopwords(tokens: Column, stopwords: list[str] | None) -> Column:
    """Tokens minus an (already merged, lower-cased) stop-word list, order kept."""
    if not stopwords:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(list(stopwords)))


def union_stopwords(spark, lists: dict[str, list[str]] = STOPWORDS) -> DataFrame:
    """The distinct union of per-language stop-word lists, trimmed and lower-cased."""
    rows = [(lang, w) for lang, words in lists.items() for w in words]
    df = spark.createDataFrame(rows, "language string, word string")
    return df.select(F.lower(F.trim("word")).alias("word")).where(F.length("word") > 0).distinct()


def vocabulary(train: DataFrame, text: str, terms: Column) -> DataFrame:
    """Distinct terms of the training texts."""
    return train.select(F.explode(terms).alias("term")).distinct()


def bag_of_words(train: DataFrame, docs: DataFrame, text: str = "description",
                 stopwords: list[str] | None = None) -> DataFrame:
    """Counts of vocabulary terms per distinct text; unseen terms (and stop words) are ignored."""
    tokens = lambda c: without_stopwords(word_tokens(c), stopwords)
    vocab = vocabulary(train, text, tokens(F.col(text)))
    distinct_docs = docs.select(text).distinct().where(F.col(text).isNotNull())
    counts = (distinct_docs.select(text, F.explode(tokens(F.col(text))).alias("term"))
              .groupBy(text, "term").agg(F.count(F.lit(1)).alias("count")))
    return counts.join(vocab, "term", "left_semi").select(text, "term", "count")


def tfidf_weights(train: DataFrame, docs: DataFrame, text: str = "description", sizes=(1, 2),
                  stopwords: list[str] | None = None) -> DataFrame:
    """Sublinear TF-IDF ``(1 + ln c) * (ln((1+N)/(1+df)) + 1)`` per distinct text, L2-normalised.

    ``N`` and the document frequencies count training rows; the vocabulary is every training
    term. Terms are n-grams of the given sizes over word tokens (stop words removed first).
    """
    terms_of = lambda c: ngram_terms(without_stopwords(word_tokens(c), stopwords), tuple(sizes))
    fit = term_table(train, text, F.array_distinct(terms_of(F.col(text))))
    df_t = fit.groupBy("term").agg(F.sum("rows").alias("df"))
    n_train = train.count()
    idf = df_t.select("term", (F.log((1.0 + F.lit(n_train)) / (1.0 + F.col("df"))) + 1.0).alias("idf"))
    distinct_docs = docs.select(text).distinct().where(F.col(text).isNotNull())
    counts = (distinct_docs.select(text, F.explode(terms_of(F.col(text))).alias("term"))
              .groupBy(text, "term").agg(F.count(F.lit(1)).alias("c")))
    raw = counts.join(idf, "term").select(text, "term", ((1.0 + F.log("c")) * F.col("idf")).alias("w"))
    norms = raw.groupBy(text).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return raw.join(norms, text).select(text, "term", (F.col("w") / F.col("norm")).alias("weight"))


def chi2_term_scores(train: DataFrame, weights: DataFrame, text: str = "description",
                     label: str = "label") -> DataFrame:
    """Chi-square score of each term against the classes over TF-IDF weights.

    With ``O`` a term's weight total in a class, ``T`` its total and ``E = share(class) * T``,
    the score sums ``(O-E)^2/E`` over all classes; this equals ``sum(O^2/E) - T`` over the
    classes where the term occurs, so no term-by-class grid is built.
    """
    per_doc = train.groupBy(text, label).agg(F.count(F.lit(1)).alias("n"))
    n_all = train.count()
    shares = (train.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
              .select(label, (F.col("n_c") / F.lit(float(n_all))).alias("share")))
    observed = (per_doc.join(weights, text)
                .groupBy("term", label).agg(F.sum(F.col("n") * F.col("weight")).alias("O")))
    totals = observed.groupBy("term").agg(F.sum("O").alias("T"))
    parts = observed.join(F.broadcast(shares), label).join(totals, "term")
    e = F.col("share") * F.col("T")
    scored = parts.groupBy("term").agg(
        (F.sum(F.when(e > 0, F.col("O") * F.col("O") / e).otherwise(0.0)) - F.first("T")).alias("score"),
        F.first("T").alias("T"))
    return scored.select("term", F.when(F.col("T") > 0, F.col("score")).otherwise(0.0).alias("score"))


def ngram_ids(train: DataFrame, docs: DataFrame, text: str = "description", sizes=(1, 3),
              max_tokens: int = 5000) -> DataFrame:
    """Id sequence of each distinct text: unigram ids in order, then trigram ids in order.

    The vocabulary holds the ``max_tokens - 2`` most frequent training terms (ids from 2; 0 pads,
    1 is unknown). It is bounded by ``max_tokens``, so it is broadcast to the lookup.
    """
    return apply_ngram_ids(docs, ngram_vocabulary(train, text, sizes, max_tokens), text, sizes)


def _ngram_terms_of(c: Column, sizes) -> Column:
    return ngram_terms(standardized_tokens(c), tuple(sizes))


def ngram_vocabulary(train: DataFrame, text: str = "description", sizes=(1, 3), max_tokens: int = 5000) -> DataFrame:
    """``(term, id)`` for the ``max_tokens - 2`` most frequent training terms, ids from 2."""
    top = top_terms(train, text, k=max_tokens - 2, terms=_ngram_terms_of(F.col(text), sizes))
    return top.select("term", (F.col("rank") + 1).cast("bigint").alias("id"))


def apply_ngram_ids(docs: DataFrame, vocabulary: DataFrame, text: str = "description", sizes=(1, 3)) -> DataFrame:
    """Id sequence per distinct text from a fitted vocabulary (bounded by its size, so broadcast)."""
    terms_of = lambda c: _ngram_terms_of(c, sizes)
    vocab = F.broadcast(vocabulary.select("term", "id"))
    distinct_docs = docs.select(text).distinct().where(F.col(text).isNotNull())
    pos = distinct_docs.select(text, F.posexplode(terms_of(F.col(text))).alias("pos", "term"))
    ids = pos.join(vocab, "term", "left").select(text, "pos", F.coalesce("id", F.lit(1)).cast("bigint").alias("id"))
    seqs = ids.groupBy(text).agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("s"))
    out = seqs.select(text, F.col("s.id").alias("ids"))
    empty = distinct_docs.join(out, text, "left_anti").select(text, F.array().cast("array<bigint>").alias("ids"))
    return out.unionByName(empty)


def mean_vectors(df: DataFrame, key: str, vector: str, dim: int) -> DataFrame:
    """``(key, vector)``: the component-wise mean of the ``dim`` values of each group's vectors.

    The partial aggregate holds whole vectors, so a task sends one row per group, not one per component.
    """
    return df.groupBy(key).agg(F.array(*[F.avg(F.col(vector)[i]) for i in range(dim)]).alias(vector))


def mean_embedding(docs: DataFrame, vectors: DataFrame, text: str = "description") -> DataFrame:
    """Component-wise mean of the vectors of a text's known tokens (repeats counted), else zeros.

    ``vectors`` is ``(token, vector array<double>)``. Tokens are joined to their vectors and averaged per text, so
    vocabulary size never limits a task.
    """
    dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    distinct_docs = docs.select(text).distinct().where(F.col(text).isNotNull())
    toks = distinct_docs.select(text, F.explode(whitespace_tokens(F.col(text))).alias("token"))
    means = mean_vectors(toks.join(vectors, "token"), text, "vector", dim)
    zeros = (distinct_docs.join(means, text, "left_anti")
             .select(text, F.array_repeat(F.lit(0.0), F.lit(dim)).alias("vector")))
    return means.unionByName(zeros)
