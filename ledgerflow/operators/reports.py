"""Spending reports over labelled ledgers.

All reports aggregate with partial (map-side) aggregation, so a hot category or merchant costs
one row per task in the shuffle. Money stays decimal; currencies are never added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.sources.tables import sized_broadcast

MONEY = "decimal(18,2)"

# Category columns of the monthly trend chart, in chart order.
TREND_CATEGORIES = ["rest", "exchange", "refund", "eshop", "subscription", "groceries", "dining",
                    "transport", "housing", "utilities", "insurance", "health", "leisure", "travel",
                    "shopping"]


def _spending_rows(labelled: DataFrame) -> DataFrame:
    """Without top-ups and without rows that have no amount (a NULL type stays)."""
    return labelled.where(~F.col("type").eqNullSafe(F.lit("TOPUP")) & F.col("amount").isNotNull())


def monthly_category_spend(labelled: DataFrame) -> DataFrame:
    """Total and row count per (month, label, currency)."""
    return (_spending_rows(labelled)
            .groupBy("month", "label", "currency")
            .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("n_rows")))


def spend_by_category(labelled: DataFrame, month: int | None = None) -> DataFrame:
    """Total per (label, currency), largest spend (most negative total) first."""
    rows = labelled if month is None else labelled.where(F.col("month") == F.lit(month))
    return (_spending_rows(rows)
            .groupBy("label", "currency")
            .agg(F.sum("amount").cast(MONEY).alias("total"), F.count(F.lit(1)).alias("n_rows"))
            .orderBy("total", "label", "currency"))


def budget_bounds(monthly: DataFrame, ledger_months: DataFrame, year: int = 2025) -> DataFrame:
    """Average against largest monthly spend per (label, currency) in ``year``.

    ``ledger_months`` holds the ledger's ``month`` column; the number of months of the year is
    counted there, so a month without spend in a category counts as zero in its average.
    """
    lo, hi = year * 100 + 1, year * 100 + 12
    in_year = F.col("month").between(lo, hi)
    n_months = ledger_months.where(in_year).agg(F.count_distinct("month")).first()[0]
    spend = (monthly.where(in_year & (F.col("total") < 0))
             .withColumn("spend", (-F.col("total")).cast(MONEY))
             .groupBy("label", "currency")
             .agg(F.sum("spend").alias("_sum"), F.max("spend").cast(MONEY).alias("max_spend"),
                  F.count(F.lit(1)).alias("n_months")))
    return spend.select("label", "currency",
                        F.round(F.try_divide(F.col("_sum"), F.lit(n_months)), 2).cast(MONEY).alias("avg_spend"),
                        "max_spend", "n_months")


def monthly_trend(monthly: DataFrame, currency: str = "CHF", categories=TREND_CATEGORIES) -> DataFrame:
    """One row per month, one column per category holding the spend (minus the total), else 0."""
    zero = F.lit(0).cast(MONEY)
    aggs = [F.coalesce(-F.sum(F.when(F.col("label") == F.lit(c), F.col("total"))), zero).cast(MONEY).alias(c)
            for c in categories]
    return monthly.where(F.col("currency") == F.lit(currency)).groupBy("month").agg(*aggs)


def money_out(unified: DataFrame) -> DataFrame:
    """Dated rows that spend money; exchanges within the wallet don't."""
    return unified.where((F.col("amount") < 0) & F.col("date").isNotNull()
                         & ~((F.col("bank") == F.lit("wallet")) & F.col("type").eqNullSafe(F.lit("EXCHANGE"))))


def annual_spend(unified: DataFrame) -> DataFrame:
    """Spending per (year, currency, bank): money out, without wallet exchanges."""
    return (money_out(unified).groupBy(F.year("date").alias("year"), "currency", "bank")
            .agg((-F.sum("amount")).cast(MONEY).alias("spend"), F.count(F.lit(1)).alias("n_rows")))


def recurring_costs(unified: DataFrame, least_months: int = 3) -> DataFrame:
    """Payees that got money in at least ``least_months`` months without a gap: a row per such run.

    The payee is the ``description`` of ``unified``; rows without one are left out, but count for the latest month of their
    bank, up to which a run must last to be ``active``. ``min_month`` and ``max_month`` are the cheapest and dearest month,
    equal where the price is fixed. Rows are summed per month before runs are looked for, so even a merchant with
    most of the rows has one line per month there.
    """
    rows = money_out(unified)
    month = F.year("date") * 12 + F.month("date") - 1
    monthly = (rows.where("description IS NOT NULL").groupBy("bank", F.col("description").alias("payee"), "currency", month.alias("at"))
               .agg((-F.sum("amount")).cast(MONEY).alias("cost")))
    place = F.row_number().over(Window.partitionBy("bank", "payee", "currency").orderBy("at"))
    runs = (monthly.withColumn("run", F.col("at") - place).groupBy("bank", "payee", "currency", "run")
            .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n_months"), F.sum("cost").cast(MONEY).alias("total"),
                 F.min("cost").alias("min_month"), F.max("cost").alias("max_month"))
            .where(F.col("n_months") >= least_months))
    latest = rows.groupBy("bank").agg(F.max(month).alias("latest"))         # a row per bank
    written = lambda at: (F.floor(F.col(at) / 12) * 100 + F.col(at) % 12 + 1).cast("int")
    return (runs.join(F.broadcast(latest), "bank")
            .select("bank", "payee", "currency", written("first").alias("first_month"), written("last").alias("last_month"), "n_months",
                    "total", "min_month", "max_month", (F.col("last") == F.col("latest")).alias("active")))


def distinct_descriptions(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL descriptions with their row counts."""
    return (ledger.where(F.col("description").isNotNull())
            .groupBy("description").agg(F.count(F.lit(1)).alias("n_rows")))


# ---------------------------------------------------------------- review sheets and predictions

def latest_run_per_tid(predictions: DataFrame) -> DataFrame:
    """Per tid, the prediction of the greatest run id (a grouped max, partially aggregated)."""
    best = predictions.groupBy("tid").agg(
        F.max(F.struct("run_id", "pred_id", "msp", "margin", "entropy")).alias("b"))
    return best.select("tid", "b.run_id", "b.pred_id", "b.msp", "b.margin", "b.entropy")


def review_sheet(ledger_month: DataFrame, predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """A month's ledger with the latest predicted category and confidences rounded to 2 places.

    Every ledger row stays (unscored rows get NULLs). ``tid`` is written as decimal text, the fee
    with the sign of money out. ``labels`` is the ``(id, name)`` category dictionary, a fixed
    small table, broadcast to the lookup.
    """
    latest = latest_run_per_tid(predictions)
    names = F.broadcast(labels.select(F.col("id").alias("pred_id"), F.col("name").alias("pred_label")))
    scored = latest.join(names, "pred_id", "left")
    sheet = ledger_month.join(scored, "tid", "left")
    return sheet.select(
        F.col("tid").cast("decimal(20,0)").cast("string").alias("tid"), "type", "started", "description",
        "amount", (-F.col("fee")).cast(MONEY).alias("fee"), "currency", "month", "account", "first_started",
        "pred_label", F.round("msp", 2).alias("c_msp"), F.round("margin", 2).alias("c_margin"),
        F.round("entropy", 2).alias("c_entropy"), F.col("tid").alias("_tid_order"))


def attach_description_predictions(ledger: DataFrame, predictions: DataFrame) -> DataFrame:
    """Ledger rows joined to per-description predictions on (description, month); misses drop.

    ``predictions`` holds one row per distinct description of a month, so it is at most the
    month's vocabulary of descriptions; it is broadcast only when a count proves it small.
    """
    preds = sized_broadcast(predictions.select("description", "month", "pred_label"))
    return ledger.join(preds, ["description", "month"]).select("tid", "description", "amount", "month",
                                                               "pred_label")


# ---------------------------------------------------------------- shared-cost flows

SHARED_COMMENT = "Anteil Partner"      # flow-sheet comment marking a cost shared with the partner
DEFAULT_SHARES = {SHARED_COMMENT: {"own": 0.5, "partner": 0.5}}


def allocate_flows(flows: DataFrame, shares: DataFrame | None = None) -> DataFrame:
    """Split each month's flow costs between payers and add one balancing row per payer.

    ``flows`` has ``month_date, description, amount, new_label, comment``. A row whose trimmed
    comment appears in ``shares`` (``comment, payer, weight``) is split by weight, each payer's
    part truncated toward zero to whole units, and ``own`` also pays what truncation leaves; every other row is
    paid wholly by ``own``, cents included. Output rows per (month, payer, category) carry the summed parts; the row of
    category ``remainder`` brings the payer's month total to zero (the income a payer needs to
    cover the costs). Rows without an amount are left out.
    """
    spark = flows.sparkSession
    if shares is None:
        shares = spark.createDataFrame(
            [(c, p, float(w)) for c, parts in DEFAULT_SHARES.items() for p, w in parts.items()],
            "comment string, payer string, weight double")
    split = shares.groupBy("comment").agg(F.collect_list(F.struct("payer", "weight")).alias("shares"))
    costs = flows.where(F.col("amount").isNotNull()).select(
        "month_date", F.coalesce("new_label", F.lit("unlabelled")).alias("category"),
        F.col("amount").cast(MONEY).alias("amount"), F.trim("comment").alias("comment"))

    def whole(share: Column) -> Column:
        part = (F.col("amount") * share["weight"]).cast("decimal(38,6)")
        return F.when(part >= 0, F.floor(part)).otherwise(F.ceil(part)).cast(MONEY)

    parts = F.transform(F.coalesce("shares", F.array().cast("array<struct<payer:string,weight:double>>")),
                        lambda s: F.struct(s["payer"].alias("payer"), whole(s).alias("amount")))
    left = F.col("amount") - F.aggregate("parts", F.lit(0).cast("decimal(38,2)"),
                                         lambda total, p: (total + p["amount"]).cast("decimal(38,2)"))
    paid = (costs.join(sized_broadcast(split), "comment", "left").withColumn("parts", parts)
            .withColumn("parts", F.concat("parts", F.array(F.struct(F.lit("own").alias("payer"), left.cast(MONEY).alias("amount")))))
            .select("month_date", "category", F.explode("parts").alias("part")))
    per_category = paid.groupBy("month_date", "part.payer", "category").agg(
        F.sum("part.amount").cast(MONEY).alias("amount"), F.count(F.lit(1)).alias("n_rows"))
    remainder = per_category.groupBy("month_date", "payer").agg(
        (-F.sum("amount")).cast(MONEY).alias("amount"), F.sum("n_rows").alias("n_rows"))
    remainder = remainder.select("month_date", "payer", F.lit("remainder").alias("category"), "amount", "n_rows")
    return per_category.unionByName(remainder)


def planned_and_paid_costs(costs: DataFrame, budget: float) -> DataFrame:
    """The yearly flow chart in numbers: ``payer, flow, amount``, a row per flow.

    ``costs`` has ``amount`` (negative), ``planned`` (still to come) and ``shared`` (with a partner). Payer 'all' gets the
    totals of both kinds. Each of the two payers bears half of what is shared, whole units only: of planned costs half the total,
    of paid ones half of each. 'own' also bears all other costs and has a ``budget``. A payer's ``remainder`` brings the
    payer's flows to zero.
    """
    half = lambda x: F.ceil(x / 2).cast(MONEY)      # costs are negative, so this cuts toward zero
    total = lambda amount, *which: F.coalesce(F.sum(F.when(F.expr(" and ".join(which)), amount)), F.lit(0)).cast(MONEY)
    amount = F.col("amount").cast(MONEY)
    sums = costs.agg(total(amount, "planned").alias("planned"), total(amount, "not planned").alias("paid"),
                     half(total(amount, "planned", "shared")).alias("planned_shared"),
                     total(half(amount), "not planned", "shared").alias("paid_shared"),
                     total(amount, "planned", "not shared").alias("planned_alone"),
                     total(amount, "not planned", "not shared").alias("paid_alone"), F.lit(budget).cast(MONEY).alias("budget"))
    shared, alone = ["planned_shared", "paid_shared"], ["planned_alone", "paid_alone", "budget"]
    flows = {"all": ["planned", "paid"], "own": shared + alone, "partner": shared}
    rows = [F.struct(F.lit(payer).alias("payer"), F.lit(flow).alias("flow"), F.col(flow).alias("amount"))
            for payer, names in flows.items() for flow in names]
    rows += [F.struct(F.lit(payer).alias("payer"), F.lit("remainder").alias("flow"),
                      (-sum((F.col(flow) for flow in flows[payer]), F.lit(0))).cast(MONEY).alias("amount")) for payer in ("own", "partner")]
    return sums.select(F.explode(F.array(*rows)).alias("row")).select("row.*")


# ---------------------------------------------------------------- shaping helpers

def conform_columns(df: DataFrame, rename: dict[str, str] | None = None, drop: list[str] | None = None,
                    casts: dict[str, str] | None = None, fill: dict[str, int] | None = None) -> DataFrame:
    """Rename, drop, cast and zero-fill columns in one projection (missing fill columns are added)."""
    out = df.withColumnsRenamed(rename or {}).drop(*(drop or []))
    if casts:
        out = out.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})
    if fill:
        out = out.withColumns({c: (F.coalesce(F.col(c), F.lit(v)) if c in out.columns else F.lit(v))
                               for c, v in fill.items()})
    return out


def head_tail(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first and the last ``n`` rows by ``order`` (ties broken by all columns), tagged by end.

    Each end is a distributed top-n (per-task candidates, one merge); nothing else is sorted.
    """
    rest = [c for c in df.columns if c not in order]
    head = df.orderBy(*[F.asc_nulls_first(c) for c in order + rest]).limit(n).withColumn("end", F.lit("head"))
    tail = df.orderBy(*[F.desc_nulls_last(c) for c in order + rest]).limit(n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail)
