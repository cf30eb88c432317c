"""Recurring jobs at the end of a month or year: grow the stored ledger, check uploads and reviews, set budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import labeling, ledger
from ledgerflow.operators.models import TextClassifier
from ledgerflow.operators.training import eligible_condition
from ledgerflow.plans import landing, ledgers, models, training_data
from ledgerflow.plans.evaluation import append_predictions
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources.sheets import reviewed_rows, union_flow_months
from ledgerflow.sources.sinks import export_csv, write_partitions
from ledgerflow.sources.tables import read_existing, read_table

MONEY = "decimal(18,2)"
WALLET_LEDGER = ("tid bigint, type string, product string, started timestamp_ntz, completed timestamp_ntz, description string, "
                 "amount decimal(18,2), fee decimal(18,2), currency string, state string, balance decimal(18,2), month int, "
                 "account string, first_started timestamp_ntz")


# ---------------------------------------------------------------- stored ledger

FIRST_SEEN = "description string, first_started timestamp_ntz, n_rows bigint, until int, slot int"


def stored_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger stored under ``root``; empty if there is none yet."""
    path = f"{root}/ledger"
    if read_existing(spark, path, schema=WALLET_LEDGER) is None:
        return spark.createDataFrame([], WALLET_LEDGER)
    return spark.read.schema(WALLET_LEDGER).parquet(path).select(*ledger.WALLET_LEDGER_COLUMNS)


def store_first_seen(state: DataFrame, root: str, until: int, slot: int) -> None:
    """Store the first-seen table over all months up to ``until``, in place of what its slot held.

    There are two slots, so the table before the latest month and the one after it are at hand, whatever the number of months.
    """
    write_partitions(state.withColumns({"until": F.lit(until), "slot": F.lit(slot)}), f"{root}/first_seen", ["slot"])


def start_ledger(raw: DataFrame, root: str, month: int) -> None:
    """Store the ledger of all months before ``month`` and its first-seen table under ``root``."""
    history = raw.where(F.col("month") < month)
    write_partitions(ledger.wallet_ledger(history), f"{root}/ledger", ["month"])
    store_first_seen(ledger.description_first_seen(history), root, month - 1, 0)


def first_seen_slot(spark: SparkSession, root: str, month: int) -> int | None:
    """The slot whose first-seen table covers exactly the stored months before ``month``, if one does."""
    states = read_existing(spark, f"{root}/first_seen", schema=FIRST_SEEN)
    if states is None:
        return None
    covered = {r["slot"]: r["until"] for r in states.where(F.col("until") < month).groupBy("slot").agg(F.max("until").alias("until")).collect()}
    newest = max(covered, key=covered.get, default=None)
    between = (F.col("month") > covered.get(newest, 0)) & (F.col("month") < month)
    return newest if stored_ledger(spark, root).where(between).isEmpty() else None


def first_seen_before(spark: SparkSession, root: str, month: int) -> DataFrame:
    """First sightings and row counts over the stored months before ``month``; from the ledger if no slot has them."""
    slot = first_seen_slot(spark, root, month)
    if slot is None:
        past = stored_ledger(spark, root).where(F.col("month") < month)
        return past.groupBy("description").agg(F.min("started").alias("first_started"), F.count("*").alias("n_rows"))
    return spark.read.schema(FIRST_SEEN).parquet(f"{root}/first_seen").where(F.col("slot") == slot).drop("until", "slot")


def add_month(raw: DataFrame, root: str, month: int) -> DataFrame:
    """Add a month of raw wallet rows to the ledger stored under ``root``; return its rows, new descriptions marked.

    Past months are read only where the new one holds an earlier sighting of a description; those are corrected. Adding the
    latest month again gives the same tables. An older month can be added again as well; as later months may owe their first
    sightings to it, add them again after it.
    """
    spark = raw.sparkSession
    rows = raw.where(F.col("month") == month)
    slot = first_seen_slot(spark, root, month)
    before = first_seen_before(spark, root, month)
    if slot is None:
        before = before.checkpoint()
        store_first_seen(before, root, month - 1, slot := 0)
    states = (before.withColumn("old", F.col("first_started")).withColumn("known", F.lit(True))
              .unionByName(ledger.description_first_seen(rows), allowMissingColumns=True)
              .groupBy("description").agg(F.min("first_started").alias("first_started"), F.sum("n_rows").alias("n_rows"),
                                          F.max("old").alias("old"), F.max("known").isNull().alias("is_new")))
    now = states.checkpoint()
    store_first_seen(now.drop("old", "is_new"), root, month, 1 - slot)

    added = ledger.attach_first_seen(ledger.wallet_rows(rows), now).select(*ledger.WALLET_LEDGER_COLUMNS)
    write_partitions(added, f"{root}/ledger", ["month"])

    stored = stored_ledger(spark, root)
    earlier = now.where("first_started < old").select(F.col("description").alias("_d"), F.col("first_started").alias("_f"))
    past = stored.where(F.col("month") < month)
    same = F.col("description").eqNullSafe(F.col("_d"))
    months = [r[0] for r in past.join(earlier, same, "left_semi").select("month").distinct().collect()]
    if months:
        mended = (past.where(F.col("month").isin(months)).join(earlier, same, "left")
                  .withColumn("first_started", F.coalesce("_f", "first_started")).select(*ledger.WALLET_LEDGER_COLUMNS))
        write_partitions(mended.checkpoint(), f"{root}/ledger", ["month"])

    return (stored.where(F.col("month") == month).join(now.select(F.col("description").alias("_d"), "is_new"), same, "left")
            .select("tid", "type", "started", "description", "amount", "currency", "month", "account", "first_started",
                    "is_new"))


def add_ledger_month(spark: SparkSession, d: str, month: int = ledgers.DEFAULT_MONTH, root: str | None = None) -> DataFrame:
    """Add a month to the stored wallet ledger by its stored first sightings; without a ledger, store one first."""
    apply_job_conf(spark)
    root = root or work_dir(spark, "stored_ledger")
    raw = read_table(spark, d, "wallet_rows")
    if read_existing(spark, f"{root}/ledger", schema=WALLET_LEDGER) is None:
        start_ledger(raw, root, month)
    return add_month(raw, root, month)


ADD_LEDGER_MONTH_SQL = f"""
WITH l AS ({ledgers.WALLET_LEDGER_SQL}),
fs AS (SELECT description, min(started) AS first_started, min(month) AS first_month FROM l
       WHERE month <= {ledgers.DEFAULT_MONTH} GROUP BY description)
SELECT l.tid, l.type, l.started, l.description, l.amount, l.currency, l.month, l.account, fs.first_started,
  fs.first_month = {ledgers.DEFAULT_MONTH} AS is_new
FROM l JOIN fs ON l.description IS NOT DISTINCT FROM fs.description WHERE l.month = {ledgers.DEFAULT_MONTH}
"""


# ---------------------------------------------------------------- month

def close_month(spark: SparkSession, d: str, month: int | None = None, root: str | None = None) -> DataFrame:
    """From landed wallet files to the month's review sheet: land, build the ledger, score it, export it as CSV.

    ``month`` is the latest landed one by default. Rows that no model may see stay, without a prediction. Everything is
    stored under ``root``; closing a month again replaces its predictions and its sheet. Without a production model
    there, one is trained first.
    """
    apply_job_conf(spark)
    root = root or work_dir(spark, "month_close")
    landed = landing.land_wallet_downloads(spark, d, f"{root}/wallet").select(*ledger.WALLET_RAW_COLUMNS)
    month = month or landed.agg(F.max("month")).first()[0]
    model = TextClassifier.load(spark, f"{root}/models/versions/{models.scoring_version(spark, d, f'{root}/models')}")

    rows = (ledger.wallet_month_slice(landed, month=month)
            .withColumns({"eligible": eligible_condition(), "words": F.lower("description")}))
    scored = model.score(rows, text="words").checkpoint()
    run = {"run_id": F.lit(f"close-{month}"), "model_role": F.lit("production")}
    append_predictions(scored.where("eligible").withColumns(run), f"{root}/predictions")

    labels = F.broadcast(model.labels.select(F.col("label_id").alias("pred_id"), F.col("label").alias("pred_label")))
    seen = lambda column, name: F.when(F.col("eligible"), column).alias(name)
    sheet = (scored.join(labels, "pred_id", "left").orderBy("started", "tid")
             .select(F.col("tid").cast("string").alias("tid"), "type", "started", "description", "amount",
                     (-F.col("fee")).cast(MONEY).alias("fee"), "currency", "month", "account", "first_started",
                     seen(F.col("pred_label"), "pred_label"), seen(F.round("msp", 2), "c_msp"),
                     seen(F.round("margin", 2), "c_margin"), seen(F.round("entropy", 2), "c_entropy")))
    export_csv(sheet, f"{root}/sheets/month={month}")
    return sheet


# ---------------------------------------------------------------- year

def categorised_rows(spark: SparkSession, d: str, since: int) -> DataFrame:
    """Rows of the flow sheets and the giro account from the year ``since`` on: ``source, date, category, amount``."""
    flows = union_flow_months(read_table(spark, d, "sheet_rows"), read_table(spark, d, "sheet_index"), since=since * 100)
    giro = ledger.giro_rows(read_table(spark, d, "giro_rows"))
    return (flows.select(F.lit("flow").alias("source"), F.col("month_date").alias("date"),
                         F.col("new_label").alias("category"), "amount")
            .unionByName(giro.select(F.lit("giro").alias("source"), "date", "category", "amount"))
            .where(F.year("date") >= since))


def year_close(spark: SparkSession, d: str, year: int = 2025) -> DataFrame:
    """A year's spending per category from the flow sheets and the giro account, with average and largest month."""
    apply_job_conf(spark)
    rows = categorised_rows(spark, d, year).where(F.year("date") == year).withColumn("month", F.month("date"))
    n_months = rows.agg(F.count_distinct("month")).first()[0]
    part = lambda source: F.sum(F.when(F.col("source") == source, -F.col("amount")).otherwise(0)).cast(MONEY)
    monthly = (rows.where("amount < 0").groupBy("category", "month")
               .agg(part("flow").alias("flow"), part("giro").alias("giro")))
    total = F.sum(F.col("flow") + F.col("giro")).cast(MONEY)
    return monthly.groupBy("category").agg(
        F.sum("flow").cast(MONEY).alias("flow_spend"), F.sum("giro").cast(MONEY).alias("giro_spend"),
        total.alias("total"), F.round(F.try_divide(total, F.lit(n_months)), 2).cast(MONEY).alias("avg_month"),
        F.max(F.col("flow") + F.col("giro")).cast(MONEY).alias("max_month"), F.count("*").alias("n_months"))


CATEGORISED_ROWS_SQL = f"""
  SELECT 'flow' AS source, make_date(s.month // 100, s.month % 100, 1) AS date, x.new_label AS category,
    CAST(x.amount AS DECIMAL(18,2)) AS amount
  FROM sheet_rows x JOIN (SELECT DISTINCT table_name, month FROM ({training_data.SCAN_REVIEW_SHEETS_SQL})
                          WHERE layout = 'flow') s ON x.sheet_name = s.table_name
  UNION ALL SELECT 'giro', date, category, amount FROM ({ledgers.GIRO_LEDGER_SQL})
"""

YEAR_CLOSE_SQL = f"""
WITH r AS ({CATEGORISED_ROWS_SQL}),
y AS (SELECT *, month(date) AS month FROM r WHERE year(date) = 2025),
m AS (SELECT category, month, sum(-amount) AS total, coalesce(sum(-amount) FILTER (source = 'flow'), 0) AS flow,
        coalesce(sum(-amount) FILTER (source = 'giro'), 0) AS giro FROM y WHERE amount < 0 GROUP BY ALL)
SELECT category, sum(flow) AS flow_spend, sum(giro) AS giro_spend, sum(total) AS total,
  CAST(((200 * sum(total) + n.n)::BIGINT // (2 * n.n)) / 100 AS DECIMAL(18,2)) AS avg_month, max(total) AS max_month,
  count(*) AS n_months
FROM m, (SELECT count(DISTINCT month) AS n FROM y) n GROUP BY category, n.n
"""


def budget_check(spark: SparkSession, d: str, year: int = 2025) -> DataFrame:
    """Monthly spending per category in the year after ``year``, held against the average and largest month of ``year``.

    Every category of either year has a row in every month that has any data yet, so a month without spending shows as 0.
    Status: 'new' without a budget, 'over' above the largest month, 'high' above the average, else 'ok'. A category's
    twelve sums travel in one row, so categories and months are never joined.
    """
    apply_job_conf(spark)
    rows = (categorised_rows(spark, d, year).where(F.year("date") <= year + 1)
            .withColumn("month", F.year("date") * 100 + F.month("date")))
    months = sorted(r["month"] for r in rows.select("month").distinct().collect())      # 24 at most
    closed, new = ([m for m in months if m // 100 == y] for y in (year, year + 1))
    of_closed = F.when(F.col("month") < (year + 1) * 100, F.col("total"))
    sums = (rows.where("amount < 0").groupBy("category", "month").agg((-F.sum("amount")).cast(MONEY).alias("total"))
            .groupBy("category").agg(
                F.round(F.try_divide(F.sum(of_closed), F.lit(len(closed))), 2).cast(MONEY).alias("avg_month"),
                F.max(of_closed).alias("max_month"), F.map_from_entries(F.collect_list(F.struct("month", "total"))).alias("spent")))
    status = (F.when(F.col("max_month").isNull(), "new").when(F.col("spend") > F.col("max_month"), "over")
              .when(F.col("spend") > F.col("avg_month"), "high").otherwise("ok"))
    return (sums.withColumn("month", F.explode(F.array(*map(F.lit, new)).cast("array<int>")))
            .withColumn("spend", F.coalesce(F.try_element_at("spent", "month"), F.lit(0)).cast(MONEY))
            .select("month", "category", "spend", "avg_month", "max_month", status.alias("status")))


BUDGET_CHECK_SQL = f"""
WITH r AS (SELECT year(date) * 100 + month(date) AS month, category, amount FROM ({CATEGORISED_ROWS_SQL})),
c AS (SELECT DISTINCT category FROM r WHERE amount < 0 AND month BETWEEN 202501 AND 202612),
m AS (SELECT DISTINCT month FROM r WHERE month BETWEEN 202601 AND 202612),
s AS (SELECT m.month, c.category,
        coalesce((SELECT -sum(amount) FROM r WHERE r.month = m.month AND r.category IS NOT DISTINCT FROM c.category AND amount < 0), 0) AS spend
      FROM m, c)
SELECT s.month, s.category, s.spend, y.avg_month, y.max_month,
  CASE WHEN y.max_month IS NULL THEN 'new' WHEN s.spend > y.max_month THEN 'over' WHEN s.spend > y.avg_month THEN 'high' ELSE 'ok' END AS status
FROM s LEFT JOIN ({YEAR_CLOSE_SQL}) y ON s.category IS NOT DISTINCT FROM y.category
"""


# ---------------------------------------------------------------- views

LEDGER_VIEWS = {"wallet": "wallet_ledger", "card": "card_ledger", "giro": "giro_ledger", "flows": "union_flow_months",
                "labelled": "label_by_rules"}


def publish_ledger_views(spark: SparkSession, d: str) -> DataFrame:
    """Publish every ledger as a view of the session and count its rows per month, so that missing uploads show.

    ``giro_ledger`` reads the view ``account_validity_intervals``, and ``label_by_rules`` the view ``wallet_ledger``.
    """
    ledgers.wallet_ledger(spark, d).createOrReplaceTempView("wallet_ledger")
    ledgers.card_ledger(spark, d).createOrReplaceTempView("card_ledger")
    ledgers.account_validity_intervals(spark, d).createOrReplaceTempView("account_validity_intervals")
    training_data.union_flow_months(spark, d).createOrReplaceTempView("union_flow_months")
    giro = ledger.giro_rows(read_table(spark, d, "giro_rows"))
    ledger.name_accounts(giro, spark.table("account_validity_intervals")).createOrReplaceTempView("giro_ledger")
    rules = read_table(spark, d, "category_rules")
    labeling.label_by_rules(spark.table("wallet_ledger"), rules).createOrReplaceTempView("label_by_rules")

    month = {"card": ledger.month_from_text(F.col("Monat")),
             "flows": (F.year("month_date") * 100 + F.month("month_date")).cast("int")}
    counts = None
    for name, view in LEDGER_VIEWS.items():
        named = F.count("related_iban_name") if name == "giro" else F.lit(0).cast("bigint")
        part = (spark.table(view).groupBy(month.get(name, F.col("month")).alias("month"))
                .agg(F.count("*").alias("n"), named.alias("named")).withColumn("view", F.lit(name)))
        counts = part if counts is None else counts.unionByName(part)
    rows = lambda name: F.sum(F.when(F.col("view") == name, F.col("n")).otherwise(0)).alias(name)
    return counts.groupBy("month").agg(rows("wallet"), rows("card"), rows("giro"), F.sum("named").alias("giro_named"),
                                       rows("flows"), rows("labelled"))


PUBLISH_LEDGER_VIEWS_SQL = f"""
WITH c AS (
  SELECT 'wallet' AS v, month, 0 AS named FROM ({ledgers.WALLET_LEDGER_SQL})
  UNION ALL SELECT 'card', CASE WHEN regexp_full_match(Monat, '[0-9]{{4}}-[0-9]{{2}}')
    THEN CAST(replace(Monat, '-', '') AS INTEGER) END, 0 FROM card_rows
  UNION ALL SELECT 'giro', month, (related_iban_name IS NOT NULL)::INT FROM ({ledgers.GIRO_LEDGER_SQL})
  UNION ALL SELECT 'flows', year(month_date) * 100 + month(month_date), 0 FROM ({training_data.UNION_FLOW_MONTHS_SQL})
  UNION ALL SELECT 'labelled', month, 0 FROM ({ledgers.LABEL_BY_RULES_SQL}))
SELECT month, count(*) FILTER (v = 'wallet') AS wallet, count(*) FILTER (v = 'card') AS card,
  count(*) FILTER (v = 'giro') AS giro, sum(named) AS giro_named, count(*) FILTER (v = 'flows') AS flows,
  count(*) FILTER (v = 'labelled') AS labelled FROM c GROUP BY month
"""


# ---------------------------------------------------------------- reviews

def review_accuracy(spark: SparkSession, d: str) -> DataFrame:
    """How often reviewers kept the model's category per month, and how sure it was where they didn't.

    Labels are counted before months are, so the second step sees one row per label.
    """
    apply_job_conf(spark)
    rows = reviewed_rows(read_table(spark, d, "sheet_rows"), read_table(spark, d, "sheet_index"))
    old = F.col("layout") == "old"
    pred = F.when(old, F.col("pred_label")).otherwise(F.col("i1_pred_label")).alias("pred")
    true = F.when(old, F.col("true_label")).otherwise(F.col("i1_true_label")).alias("reviewed")
    labels = (rows.select("month", "layout", "c_msp", pred, true).where("pred IS NOT NULL")
              .groupBy("month", "layout", "reviewed", (F.col("pred") == F.col("reviewed")).alias("kept"))
              .agg(F.count("*").alias("n"), F.sum("c_msp").alias("msp"), F.count("c_msp").alias("n_msp")))
    count = lambda condition: F.coalesce(F.sum(F.when(F.expr(condition), F.col("n"))), F.lit(0))
    mean = lambda condition: F.try_divide(F.sum(F.when(F.expr(condition), F.col("msp"))),
                                          F.sum(F.when(F.expr(condition), F.col("n_msp"))))
    most = F.min(F.when(~F.col("kept"), F.struct(-F.col("n"), "reviewed")))["reviewed"]
    return (labels.groupBy("month", "layout")
            .agg(count("reviewed IS NOT NULL").alias("n_reviewed"), count("reviewed IS NULL").alias("n_open"),
                 F.try_divide(count("kept"), count("reviewed IS NOT NULL")).alias("accuracy"),
                 mean("kept").alias("msp_kept"), mean("NOT kept").alias("msp_corrected"), most.alias("most_corrected"))
            .where("n_reviewed > 0"))


REVIEW_ACCURACY_SQL = f"""
WITH s AS (SELECT DISTINCT table_name, layout FROM ({training_data.SCAN_REVIEW_SHEETS_SQL}) WHERE layout <> 'flow'),
r AS (SELECT month, layout, c_msp, CASE layout WHEN 'old' THEN pred_label ELSE i1_pred_label END AS p,
        CASE layout WHEN 'old' THEN true_label ELSE i1_true_label END AS t
      FROM sheet_rows JOIN s ON sheet_name = table_name WHERE month IS NOT NULL),
w AS (SELECT month, layout, t, row_number() OVER (PARTITION BY month, layout ORDER BY count(*) DESC, t) AS k
      FROM r WHERE p <> t GROUP BY month, layout, t)
SELECT r.month, r.layout, count(*) FILTER (r.t IS NOT NULL) AS n_reviewed, count(*) FILTER (r.t IS NULL) AS n_open,
  avg((p = r.t)::INT) AS accuracy, avg(c_msp) FILTER (p = r.t) AS msp_kept,
  avg(c_msp) FILTER (p <> r.t) AS msp_corrected, any_value(w.t) AS most_corrected
FROM r LEFT JOIN w ON w.month = r.month AND w.layout = r.layout AND w.k = 1
WHERE p IS NOT NULL GROUP BY r.month, r.layout HAVING n_reviewed > 0
"""
