"""Text statistics, term weights and feature jobs against SQL statements and known answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators import text
from ledgerflow.plans import text_features as X
from oracle import assert_same

CASES = [
    (X.word_counts, X.WORD_COUNTS_SQL),
    (X.word_frequency_cdf, X.WORD_FREQUENCY_CDF_SQL),
    (X.token_length_summary, X.TOKEN_LENGTH_SUMMARY_SQL),
    (X.top_terms, X.TOP_TERMS_SQL),
    (X.bag_of_words, X.BAG_OF_WORDS_SQL),
    (X.tfidf_weights, X.TFIDF_WEIGHTS_SQL),
    (X.stopword_filtered_counts, X.STOPWORD_FILTERED_COUNTS_SQL),
    (X.chi2_term_scores, X.CHI2_TERM_SCORES_SQL),
    (X.ngram_ids, X.NGRAM_IDS_SQL),
    (X.cyclical_features, X.CYCLICAL_FEATURES_SQL),
    (X.amount_features, X.AMOUNT_FEATURES_SQL),
    (X.standardize_features, X.STANDARDIZE_FEATURES_SQL),
    (X.minmax_scale, X.MINMAX_SCALE_SQL),
    (X.index_categories, X.INDEX_CATEGORIES_SQL),
    (X.hashed_description_features, X.HASHED_DESCRIPTION_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def test_tfidf_known_answer(spark):
    docs = spark.createDataFrame([("aa bb bb",), ("aa cc",)], "description string")
    got = {(r[0], r[1]): round(r[2], 6) for r in text.tfidf_weights(docs, docs, sizes=(1,)).collect()}
    assert got[("aa bb bb", "aa")] == 0.387411 and got[("aa bb bb", "bb")] == 0.921907


def test_word_tokens_keep_umlauts(spark):
    df = spark.createDataFrame([("Zürich HB, a x_1",)], "t string")
    from ledgerflow.functions.text import word_tokens
    assert df.select(word_tokens(F.col("t"))).first()[0] == ["zürich", "hb", "x_1"]


def test_mean_embedding_brute_force(spark):
    docs = spark.createDataFrame([("a b a",), ("c",), ("b zz",)], "description string")
    vecs = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 5.0])], "token string, vector array<double>")
    got = {r[0]: r[1] for r in text.mean_embedding(docs, vecs).collect()}
    assert got["a b a"] == pytest.approx([5 / 3, 3.0])
    assert got["c"] == [0.0, 0.0]
    assert got["b zz"] == [3.0, 5.0]
