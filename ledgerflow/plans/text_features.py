"""Description-text statistics, term weights and model feature jobs.

Text statistics read the wallet ledger; vocabularies and fitted statistics read the training
split of the reviewed history, and are applied to every distinct description or row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import features, ledger, text
from ledgerflow.plans import ledgers, training_data
from ledgerflow.sources.tables import read_table


def _training(spark: SparkSession, d: str) -> DataFrame:
    return training_data.build_training_set(spark, d)


def _train_rows(spark: SparkSession, d: str) -> DataFrame:
    return _training(spark, d).where(F.col("split_set") == "train")


def word_counts(spark: SparkSession, d: str) -> DataFrame:
    """Frequency of every lower-cased word over all wallet descriptions."""
    # per-description row counts come from the first-seen aggregate, so rows are never re-read
    per_text = ledgers.description_first_seen(spark, d).select("description", "n_rows")
    return (per_text.select(F.explode(text.whitespace_tokens(F.col("description"))).alias("token"), "n_rows")
            .groupBy("token").agg(F.sum("n_rows").alias("count")))


def word_frequency_cdf(spark: SparkSession, d: str) -> DataFrame:
    return text.word_frequency_cdf(word_counts(spark, d))


def token_length_summary(spark: SparkSession, d: str) -> DataFrame:
    return text.token_length_summary(ledger.wallet_rows(read_table(spark, d, "wallet_rows")))


def top_terms(spark: SparkSession, d: str, k: int = 5000, min_df: float | None = None) -> DataFrame:
    return text.top_terms(_train_rows(spark, d), k=k, min_df=min_df)


def bag_of_words(spark: SparkSession, d: str) -> DataFrame:
    return text.bag_of_words(_train_rows(spark, d), _training(spark, d))


def tfidf_weights(spark: SparkSession, d: str) -> DataFrame:
    return text.tfidf_weights(_train_rows(spark, d), _training(spark, d))


def stopword_list(spark: SparkSession) -> list[str]:
    """The merged default stop words (a few dozen words)."""
    return sorted(r.word for r in text.union_stopwords(spark).collect())


def stopword_filtered_counts(spark: SparkSession, d: str) -> DataFrame:
    return text.bag_of_words(_train_rows(spark, d), _training(spark, d), stopwords=stopword_list(spark))


def chi2_term_scores(spark: SparkSession, d: str) -> DataFrame:
    train = _train_rows(spark, d)
    return text.chi2_term_scores(train, text.tfidf_weights(train, train))


def ngram_ids(spark: SparkSession, d: str, max_tokens: int = 5000) -> DataFrame:
    return text.ngram_ids(_train_rows(spark, d), _training(spark, d), max_tokens=max_tokens)


def cyclical_features(spark: SparkSession, d: str) -> DataFrame:
    return features.cyclical_features(_training(spark, d))


def amount_features(spark: SparkSession, d: str) -> DataFrame:
    return features.amount_features(_training(spark, d)).select(
        "tid", F.col("amount").cast("double").alias("amount"), "log_amount", "is_credit")


def standardize_features(spark: SparkSession, d: str) -> DataFrame:
    df = features.amount_features(_training(spark, d))
    cols = ["started_year", "first_started_year", "log_amount", "is_credit"]
    return features.standardize(df, cols).select("tid", "split_set", *[f"{c}_z" for c in cols])


def minmax_scale(spark: SparkSession, d: str) -> DataFrame:
    cols = ["amount", "started_year", "first_started_year"]
    return features.minmax_scale(_training(spark, d), cols).select("tid", "split_set", *[f"{c}_s" for c in cols])


def index_categories(spark: SparkSession, d: str) -> DataFrame:
    return features.index_categories(_training(spark, d)).select("tid", "type_id", "currency_id")


def hashed_description_features(spark: SparkSession, d: str) -> DataFrame:
    df = features.hashed_description_features(features.index_categories(_training(spark, d)))
    return df.select("tid", "desc_bin", "cross_bin", "cross_onehot")


# ---------------------------------------------------------------- SQL statements of the same results

_TRAIN_SQL = f"SELECT * FROM ({training_data.TRAINING_SET_SQL}) WHERE split_set = 'train'"
_WORDS = r"'[\p{L}\p{N}_]{2,}'"

WORD_COUNTS_SQL = f"""
WITH n AS ({ledgers.WALLET_NORMALIZED_SQL}),
t AS (SELECT unnest(regexp_split_to_array(lower(description), '\\s+')) AS token FROM n WHERE description IS NOT NULL)
SELECT token, count(*) AS count FROM t WHERE token <> '' GROUP BY token
"""

WORD_FREQUENCY_CDF_SQL = f"""
WITH c AS ({WORD_COUNTS_SQL}),
f AS (SELECT count AS frequency, count(*) AS words FROM c GROUP BY count)
SELECT frequency, words, 100.0 * sum(words) OVER (ORDER BY frequency) / sum(words) OVER () AS cum_pct FROM f
"""

TOKEN_LENGTH_SUMMARY_SQL = f"""
WITH n AS ({ledgers.WALLET_NORMALIZED_SQL}),
l AS (SELECT CAST(len(list_filter(regexp_split_to_array(lower(description), '\\s+'), lambda x: x <> '')) AS DOUBLE) AS n
      FROM n WHERE description IS NOT NULL)
SELECT count(*) AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min, quantile_cont(n, 0.25) AS q25,
  quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q75, max(n) AS max FROM l
"""

TOP_TERMS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, description FROM ({_TRAIN_SQL})),
t AS (SELECT rid, unnest(regexp_extract_all(lower(description), {_WORDS})) AS term FROM r),
s AS (SELECT term, count(*) AS frequency, count(DISTINCT rid) AS doc_freq FROM t GROUP BY term),
k AS (SELECT *, row_number() OVER (ORDER BY frequency DESC, term) AS rank FROM s)
SELECT term, frequency, doc_freq, CAST(rank AS INTEGER) AS rank FROM k WHERE rank <= 5000
"""

_BAG_SQL = """
WITH v AS (SELECT DISTINCT unnest({tokens_train}) AS term FROM ({train})),
d AS (SELECT DISTINCT description FROM ({all}) WHERE description IS NOT NULL),
t AS (SELECT description, unnest({tokens_doc}) AS term FROM d)
SELECT description, term, count(*) AS count FROM t WHERE term IN (SELECT term FROM v) GROUP BY ALL
"""

BAG_OF_WORDS_SQL = _BAG_SQL.format(
    tokens_train=f"regexp_extract_all(lower(description), {_WORDS})", train=_TRAIN_SQL,
    all=training_data.TRAINING_SET_SQL, tokens_doc=f"regexp_extract_all(lower(description), {_WORDS})")

_STOP = ", ".join(f"'{w}'" for ws in text.STOPWORDS.values() for w in ws)
_NO_STOP = f"list_filter(regexp_extract_all(lower(description), {_WORDS}), lambda x: x NOT IN ({_STOP}))"
STOPWORD_FILTERED_COUNTS_SQL = _BAG_SQL.format(tokens_train=_NO_STOP, train=_TRAIN_SQL,
                                               all=training_data.TRAINING_SET_SQL, tokens_doc=_NO_STOP)

_UNI_BI = (f"list_concat(regexp_extract_all(lower(description), {_WORDS}), "
           f"list_transform(generate_series(1, len(regexp_extract_all(lower(description), {_WORDS})) - 1), "
           f"lambda i: array_to_string(regexp_extract_all(lower(description), {_WORDS})[i:i+1], ' ')))")

_TFIDF_SQL = """
WITH tr AS ({train}),
n AS (SELECT count(*) AS n FROM tr),
dfs AS (SELECT term, count(*) AS df FROM (SELECT DISTINCT rid, term FROM
          (SELECT row_number() OVER () AS rid, unnest({terms}) AS term FROM tr)) GROUP BY term),
idf AS (SELECT term, ln((1.0 + (SELECT n FROM n)) / (1.0 + df)) + 1.0 AS idf FROM dfs),
d AS (SELECT DISTINCT description FROM ({all}) WHERE description IS NOT NULL),
c AS (SELECT description, term, count(*) AS c FROM (SELECT description, unnest({terms}) AS term FROM d) GROUP BY ALL),
w AS (SELECT description, term, (1 + ln(c)) * idf AS w FROM c JOIN idf USING (term))
SELECT description, term, w / sqrt(sum(w * w) OVER (PARTITION BY description)) AS weight FROM w
"""

TFIDF_WEIGHTS_SQL = _TFIDF_SQL.format(train=_TRAIN_SQL, all=training_data.TRAINING_SET_SQL, terms=_UNI_BI)

CHI2_TERM_SCORES_SQL = f"""
WITH tr AS ({_TRAIN_SQL}),
w AS ({_TFIDF_SQL.format(train=_TRAIN_SQL, all=_TRAIN_SQL, terms=_UNI_BI)}),
o AS (SELECT term, label, sum(weight) AS o FROM tr JOIN w USING (description) GROUP BY ALL),
sh AS (SELECT label, count(*) / (SELECT count(*) FROM tr) AS share FROM tr GROUP BY label),
tt AS (SELECT term, sum(o) AS t FROM o GROUP BY term),
g AS (SELECT tt.term, sh.label, sh.share * tt.t AS e, coalesce(o.o, 0) AS o
      FROM tt CROSS JOIN sh LEFT JOIN o ON o.term = tt.term AND o.label = sh.label)
SELECT term, sum(CASE WHEN e > 0 THEN (o - e) * (o - e) / e ELSE 0 END) AS score FROM g GROUP BY term
"""

_STD_TOKENS = ("list_filter(regexp_split_to_array(regexp_replace(lower(description), '[!-/:-@\\[-`{-~]', '', 'g'), "
               "'\\s+'), lambda x: x <> '')")

_TRIGRAM_TERMS = ("list_concat(toks, list_transform(generate_series(1, len(toks) - 2), "
                  "lambda i: array_to_string(toks[i:i+2], ' ')))")

NGRAM_IDS_SQL = f"""
WITH trk AS (SELECT {_STD_TOKENS} AS toks FROM ({_TRAIN_SQL})),
tr AS (SELECT {_TRIGRAM_TERMS} AS terms FROM trk),
f AS (SELECT term, count(*) AS n FROM (SELECT unnest(terms) AS term FROM tr) GROUP BY term),
v AS (SELECT term, row_number() OVER (ORDER BY n DESC, term) + 1 AS id FROM f QUALIFY id <= 4999),
dk AS (SELECT DISTINCT description, {_STD_TOKENS} AS toks FROM ({training_data.TRAINING_SET_SQL})
       WHERE description IS NOT NULL),
d AS (SELECT description, {_TRIGRAM_TERMS} AS terms FROM dk),
p AS (SELECT description, unnest(terms) AS term, unnest(range(len(terms))) AS pos FROM d)
SELECT d.description, coalesce(list(coalesce(v.id, 1) ORDER BY p.pos) FILTER (WHERE p.pos IS NOT NULL), []) AS ids
FROM d LEFT JOIN p USING (description) LEFT JOIN v ON v.term = p.term GROUP BY d.description
"""

CYCLICAL_FEATURES_SQL = "SELECT tid, " + ", ".join(
    f"sin((CAST({c} AS DOUBLE) - {o}) * (2 * pi() / {p})) AS {c}_sin, cos((CAST({c} AS DOUBLE) - {o}) * (2 * pi() / {p})) AS {c}_cos"
    for c, (p, o) in features.CYCLICAL.items()) + f" FROM ({training_data.TRAINING_SET_SQL})"

AMOUNT_FEATURES_SQL = f"""
SELECT tid, amount, ln(1 + abs(amount)) AS log_amount, CASE WHEN amount >= 0 THEN 1.0 ELSE 0.0 END AS is_credit
FROM ({training_data.TRAINING_SET_SQL})
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH a AS (SELECT *, ln(1 + abs(amount)) AS log_amount, CASE WHEN amount >= 0 THEN 1.0 ELSE 0.0 END AS is_credit
           FROM ({training_data.TRAINING_SET_SQL})),
s AS (SELECT {", ".join(f"avg({c}) AS m_{c}, greatest(coalesce(stddev_pop({c}), 0), 1e-7) AS s_{c}"
                        for c in ["started_year", "first_started_year", "log_amount", "is_credit"])}
      FROM a WHERE split_set = 'train')
SELECT tid, split_set, {", ".join(f"({c} - m_{c}) / s_{c} AS {c}_z"
                                  for c in ["started_year", "first_started_year", "log_amount", "is_credit"])}
FROM a, s
"""

MINMAX_SCALE_SQL = f"""
WITH t AS ({training_data.TRAINING_SET_SQL}),
s AS (SELECT {", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in ["amount", "started_year", "first_started_year"])}
      FROM t WHERE split_set = 'train')
SELECT tid, split_set, {", ".join(f"(CAST({c} AS DOUBLE) - lo_{c}) / (CAST(hi_{c} - lo_{c} AS DOUBLE) + 1e-7) AS {c}_s"
                                  for c in ["amount", "started_year", "first_started_year"])}
FROM t, s
"""

_HASH = "('0x' || substr(md5(coalesce(CAST({x} AS VARCHAR), '')), 1, 15))::BIGINT % {n}"

_INDEX_SQL = f"""
WITH t AS ({training_data.TRAINING_SET_SQL}),
vt AS (SELECT type, row_number() OVER (ORDER BY count(*) DESC, type) - 1 + 2 AS type_id
       FROM t WHERE split_set = 'train' AND type IS NOT NULL GROUP BY type),
vc AS (SELECT currency, row_number() OVER (ORDER BY count(*) DESC, currency) - 1 + 1 AS currency_id
       FROM t WHERE split_set = 'train' AND currency IS NOT NULL GROUP BY currency),
ix AS (SELECT t.*, CAST(coalesce(vt.type_id, CASE WHEN t.type IS NULL THEN 0 ELSE {_HASH.format(x="t.type", n=2)} END) AS BIGINT) AS type_id,
         CAST(coalesce(vc.currency_id, CASE WHEN t.currency IS NULL THEN 0 ELSE {_HASH.format(x="t.currency", n=1)} END) AS BIGINT) AS currency_id
       FROM t LEFT JOIN vt ON vt.type = t.type LEFT JOIN vc ON vc.currency = t.currency)
"""

INDEX_CATEGORIES_SQL = _INDEX_SQL + "SELECT tid, type_id, currency_id FROM ix"

HASHED_DESCRIPTION_FEATURES_SQL = _INDEX_SQL + f"""
, h AS (SELECT tid, CAST({_HASH.format(x="description", n=1000)} AS INTEGER) AS desc_bin, type_id FROM ix)
SELECT tid, desc_bin,
  CAST({_HASH.format(x="CAST(desc_bin AS VARCHAR) || '|' || coalesce(CAST(type_id AS VARCHAR), '')", n=5000)} AS INTEGER) AS cross_bin,
  list_transform(range(5001), lambda i: CASE WHEN i = {_HASH.format(x="CAST(desc_bin AS VARCHAR) || '|' || coalesce(CAST(type_id AS VARCHAR), '')", n=5000)} THEN 1.0 ELSE 0.0 END) AS cross_onehot
FROM h
"""
