"""Mixing sources to target weights by Pareto order sampling of whole documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.sources.tables import read_table, sized_broadcast

WEIGHTS = (5, 2, 1)     # of the sources in order, repeating
TOTAL_SHARE = 1.5       # words of the mix over words of the corpus
MOST_COPIES = 2         # of a document, and of a source's words
BUCKET_ROWS = 10_000    # documents of a source that share a step of the ranking, on average
SEED = 11


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("bigint")


def shares(entries: DataFrame, amount: Column, within: Sequence[str] = ()) -> DataFrame:
    """``entries`` with ``share``: ``amount`` dealt out by ``weight``, none above ``most``, the excess dealt out again.

    All entries below their limit stand at one level of share per weight. Entries reach their limits in the order of
    ``most / weight``; taking the first of them as full gives a level each, and the largest of these is the level.
    """
    group = Window.partitionBy(*within)
    rising = group.orderBy(F.try_divide("most", "weight").asc_nulls_first(), "weight")
    full = F.coalesce(F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (entries.withColumn("level", F.try_divide(amount - full, open_weight))
            .withColumn("share", F.least("most", F.max("level").over(group) * F.col("weight"))).drop("level"))


def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extra copies (0 or 1) for rows in ranking order, each source's rows following one another.

    A document is taken if it fits into the words its source still lacks (``room``). At the end of a source the smallest
    one left is taken as well if that brings the source nearer to its target.
    """
    key, room, spare = None, 0.0, None

    def closed() -> list[dict]:
        return [] if spare is None else [spare | {"extra": int(spare["size"] < 2 * room)}]

    schema = None
    for batch in batches:
        schema = pa.schema([*batch.schema, pa.field("extra", pa.int32())])
        out = []
        for row in batch.to_pylist():
            if row["source_no"] != key:
                out += closed()
                key, room, spare = row["source_no"], row["room"], None
            if row["size"] <= room:
                room -= row["size"]
                out.append(row | {"extra": 1})
            elif spare is None or row["size"] < spare["size"]:
                if spare is not None:
                    out.append(spare | {"extra": 0})
                spare = row
            else:
                out.append(row | {"extra": 0})
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if spare is not None:
        yield pa.RecordBatch.from_pylist(closed(), schema=schema)


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE, most: int = MOST_COPIES,
        preference: str | None = None, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, taken, copies``, a row per row of ``docs``.

    Sources in code-point order, null last, have the given weights in turn and share ``total_share`` of all words; none
    gets more than ``most`` times its words. Within a source a document's expected copies are in proportion to the column
    ``preference``, a grade of few positive values (null: 1; no column: all alike), and at most ``most``. Whole expected
    copies are certain. For the rest, documents are ranked by the odds of a random number over the odds of their
    inclusion, and taken in that order until the source has its words, so the words of the mix are fixed, not the outcome of
    draws. The random number comes from id, text and ``seed``: reruns agree, and identical rows rank side by side.

    Null and empty texts have size 0. A source without words has target 0. An empty table gives no rows.

    Only the sizes are stored and read again. Each source's ranking is cut in buckets; sums per bucket tell where the
    words run out, and only that bucket is put in order, as a stream.
    """
    grade = F.coalesce(F.col(preference).cast("double"), F.lit(1.0)) if preference else F.lit(1.0)
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                               grade.alias("grade"), draw.alias("draw")), "mix-sizes")

    grades = sized.groupBy("source", "grade").agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
    sources = grades.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = (sources.withColumn("source_no", turn)
               .withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[F.col("source_no") % len(weights)])
               .withColumn("most", F.col("source_size") * float(most)))
    amount = F.sum("source_size").over(Window.partitionBy()) * total_share
    targets = shares(sources, amount).select("source", "source_no", "source_size", "source_docs", F.col("share").alias("target"))
    dealt = (grades.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("of")
             .withColumn("weight", F.col("grade") * F.col("words")).withColumn("most", F.col("words") * float(most)))
    expected = F.coalesce(F.try_divide("share", "words"), F.lit(0.0))
    plan = (shares(dealt, F.col("target"), ["source_no"]).withColumn("sure", F.floor(expected + 1e-12).cast("int"))
            .withColumn("chance", F.greatest(expected - F.col("sure"), F.lit(0.0)))
            .withColumn("room", F.col("target") - F.sum(F.col("sure") * F.col("words")).over(Window.partitionBy("source_no")))
            .select(F.col("source").alias("of"), F.col("grade").alias("graded"), "source_no", "source_size", "source_docs", "target",
                    "sure", "chance", "room"))
    plan = stored(plan, "mix-plan")

    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    steps = F.ceil(F.col("source_docs") / BUCKET_ROWS)
    ranked = (sized.join(sized_broadcast(plan), F.col("source").eqNullSafe(F.col("of")) & (F.col("grade") == F.col("graded")))
              .withColumn("odds", F.when(F.col("chance") > 0, odds))
              .withColumn("bucket", F.floor(F.col("odds") / (1 + F.col("odds")) * steps)))
    sums = ranked.where("odds is not null").groupBy("source_no", "bucket").agg(F.sum("size").alias("words"), F.first("room").alias("room"))
    before = F.sum("words").over(Window.partitionBy("source_no").orderBy("bucket")) - F.col("words")
    cuts = (sums.withColumn("before", before).where("before <= room").groupBy(F.col("source_no").alias("cut_no"))
            .agg(F.max("bucket").alias("cut"), (F.first("room") - F.max("before")).alias("left")))
    placed = ranked.join(sized_broadcast(stored(cuts, "mix-cuts")), F.col("source_no") == F.col("cut_no"), "left")

    found = ["doc_id", "size", "source_size", "target"]
    result = lambda copies: [*found, (F.col("size") * copies).alias("taken"), copies.cast("int").alias("copies")]
    whole = F.col("sure") + F.when(F.col("bucket") < F.col("cut"), 1).otherwise(0)
    last = (placed.where("bucket = cut").select(*found, "sure", "source_no", "odds", F.col("left").alias("room"))
            .repartition("source_no").sortWithinPartitions("source_no", "odds", "doc_id", "size"))
    filled = last.mapInArrow(fill, last.select("*", F.lit(0).alias("extra")).schema)
    return (placed.where("bucket is null or cut is null or bucket <> cut").select(*result(whole))
            .unionByName(filled.select(*result(F.col("sure") + F.col("extra")))))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all stored documents: 150% of the corpus, sources weighted 5, 2 and 1 in turn."""
    return mix(read_table(spark, tables_dir, "documents"))
