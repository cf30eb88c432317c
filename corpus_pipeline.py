"""From raw documents to packed training sequences: language, near copies, repeated passages, packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.llm.language_id import UNDETERMINED, vocabulary_path, with_languages
from ledgerflow.llm.packing import pack
from ledgerflow.llm.repeats import remove_repeats
from ledgerflow.llm.simhash import near_duplicates
from ledgerflow.sources.tables import read_table

LEAST_SCORE = 0.5       # probability of its language below which a document goes


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is clear; those without a letter or with a doubtful language go."""
    return (with_languages(docs, vocabulary_path())
            .where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select("row.*"))


def row_key() -> Column:
    """What tells documents apart: their id and text, as an id can be missing or stand for several texts."""
    return F.xxhash64("doc_id", "text")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest key."""
    key = free_name(docs, "key")
    first = near_duplicates(docs.withColumn("doc_id", row_key())).where("doc_id = component_id").select(F.col("doc_id").alias(key))
    return docs.withColumn(key, row_key()).join(first, key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without its repeated passages; one that consists of them keeps an empty text.

    A character of which only some bytes were repeated goes as a whole.
    """
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\N{REPLACEMENT CHARACTER}", "")
    key, rest = free_name(docs, "key"), free_name(docs, "rest")
    left = (remove_repeats(docs.withColumn("doc_id", row_key())).where("n_removed > 0")
            .select(F.col("doc_id").alias(key), whole.alias(rest)))
    changed = {"text": F.coalesce(rest, "text"), "n_chars": F.when(F.col(rest).isNull(), F.col("n_chars")).otherwise(F.length(rest))}
    return docs.withColumn(key, row_key()).join(left, key, "left").select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Batches of training sequences over all remaining text, for byte-level models.

    ``content`` has the bytes of a sequence; those of a document's pieces, one after the other, are its remaining text.
    """
    texts = docs.select(row_key().alias("key"), F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    pieces = pack(docs.select(row_key().alias("doc_id"), "text")).withColumnRenamed("doc_id", "key")
    content = F.substring("bytes", F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return (pieces.join(texts.dropDuplicates(["key"]), "key")
            .select(F.col("id").alias("doc_id"), "piece", "start", "length", "width", "batch_id", content.alias("content")))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
