"""Budget categories by ordered rules, a hand-kept description lookup and label merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.codes import map_literal
from ledgerflow.sources.tables import sized_broadcast

# Default rule parameters of the historic wallet labelling.
RULE_CUTOFF = 202404                       # rules label months before this one
SUBSCRIPTIONS = ["SHOP*VIKRA"]             # descriptions that are subscriptions
REFUND_PATTERN = "Refund from %shop"       # SQL LIKE pattern of shop refunds
SHOPS = ["Markt Solten"]                   # descriptions that are online shops
DEFAULT_LABEL = "rest"

# Default label merges applied before training: label -> broader label (applied once).
LABEL_MERGES = {"subscriptions": "leisure", "insurance": "health"}


def rule_label(description: Column, type_: Column, category: Column,
               subscriptions=SUBSCRIPTIONS, refund_pattern=REFUND_PATTERN, shops=SHOPS,
               default=DEFAULT_LABEL) -> Column:
    """First match wins; a NULL description or type never matches a test on it."""
    return (F.when(description.isin(list(subscriptions)), F.lit("subscription"))
            .when(description.like(refund_pattern), F.lit("eshop"))
            .when(type_ == F.lit("CARD_REFUND"), F.lit("refund"))
            .when(description.isin(list(shops)), F.lit("eshop"))
            .when(type_ == F.lit("EXCHANGE"), F.lit("exchange"))
            .when(category.isNull(), F.lit(default))
            .otherwise(category))


def label_by_rules(ledger: DataFrame, rules: DataFrame, cutoff: int | None = RULE_CUTOFF,
                   subscriptions=SUBSCRIPTIONS, refund_pattern=REFUND_PATTERN, shops=SHOPS,
                   default=DEFAULT_LABEL, keep_columns: list[str] | None = None) -> DataFrame:
    """Ledger rows (months before ``cutoff``; all when None) with a rule-based ``label``.

    The lookup is joined on the exact description; a description with several rules yields one
    row per rule. The rules table is a hand-kept lookup and is broadcast behind a size check,
    which also makes hot descriptions free of shuffle skew.
    """
    rows = ledger if cutoff is None else ledger.where(F.col("month") < F.lit(cutoff))
    lookup = sized_broadcast(rules.select(F.col("description").alias("_rule_description"),
                                          F.col("category").alias("_rule_category")))
    joined = rows.join(lookup, rows["description"] == lookup["_rule_description"], "left")
    labelled = joined.withColumn("label", rule_label(
        F.col("description"), F.col("type"), F.col("_rule_category"),
        subscriptions, refund_pattern, shops, default))
    cols = keep_columns or ["tid", "started", "description", "type", "amount", "currency", "month"]
    return labelled.select(*cols, "label")


def merge_labels_col(col: Column, merges: dict[str, str] = LABEL_MERGES) -> Column:
    """The mapped label when listed, else the label itself; NULL stays NULL; not transitive."""
    if not merges:
        return col
    return F.coalesce(F.try_element_at(map_literal(merges), col), col)


def join_category_mapping(card: DataFrame, rules: DataFrame) -> DataFrame:
    """Card bookings with the hand-kept category of their exact booking text (left join)."""
    lookup = sized_broadcast(rules.select(F.col("description").alias("_rule_description"), "category"))
    joined = card.join(lookup, card["Buchungstext"] == lookup["_rule_description"], "left")
    return joined.select("Einkaufsdatum", "Buchungstext", "Betrag", "Belastung", "Gutschrift", "Monat", "category")


def propose_category_rules(reviews: DataFrame, rules: DataFrame) -> DataFrame:
    """What the lookup ``rules`` should say about each description, going by ``reviews`` (``description, category``).

    The category of most reviews is proposed, of equally frequent ones the first. ``status`` tells what that means for the
    lookup: 'new' (it lacks the description), 'same', 'differs' (some row says otherwise or nothing), or
    'unreviewed'. Reviews are counted per category first, so a frequent description is a few lines.
    """
    votes = (reviews.where("description IS NOT NULL AND category IS NOT NULL")
             .groupBy("description", "category").agg(F.count("*").alias("n")))
    best = F.min(F.struct(-F.col("n"), "category"))
    proposed = votes.groupBy("description").agg(F.sum("n").alias("n_reviewed"), F.max("n").alias("n_agree"), best["category"].alias("category"))
    known = rules.groupBy("description").agg(F.count("*").alias("n_rules"), F.count("category").alias("_n_named"),
                                             F.min("category").alias("_least"), F.max("category").alias("_most"))
    none = F.lit(0).cast("bigint")
    agrees = (F.col("_n_named") == F.col("n_rules")) & (F.col("_least") == F.col("category")) & (F.col("_most") == F.col("category"))
    status = (F.when(F.col("n_reviewed").isNull(), "unreviewed").when(F.col("n_rules").isNull(), "new")
              .when(agrees, "same").otherwise("differs"))
    return (proposed.join(known, "description", "full_outer")
            .select("description", "category", F.coalesce("n_reviewed", none).alias("n_reviewed"), F.coalesce("n_agree", none).alias("n_agree"),
                    F.coalesce("n_rules", none).alias("n_rules"), status.alias("status")))
