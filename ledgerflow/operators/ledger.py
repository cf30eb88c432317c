"""Ledgers: normalised, typed, one row per exported transaction.

Every function takes raw DataFrames and returns a DataFrame; nothing is collected. Repeated
rows are kept everywhere: a ledger is never deduplicated on its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.codes import (
    PRODUCT_CODES,
    STATE_CODES,
    TYPE_CODES,
    normalize_description_col,
    translate_code,
)
from ledgerflow.functions.hashing import fingerprint, money_text, ts_text
from ledgerflow.operators.lookup import lookup

MONEY = "decimal(18,2)"
OPEN_END = "9999-12-31"
LOCAL_ZONE = "Europe/Zurich"

WALLET_RAW_COLUMNS = ["type", "product", "started", "completed", "description", "amount", "fee",
                      "currency", "state", "balance", "month", "account"]
WALLET_LEDGER_COLUMNS = ["tid"] + WALLET_RAW_COLUMNS + ["first_started"]


# ---------------------------------------------------------------- wallet

def normalize_wallet_codes(raw: DataFrame) -> DataFrame:
    """English product, type and state codes and the unified description text."""
    return raw.withColumns({
        "product": translate_code(F.col("product"), PRODUCT_CODES),
        "type": translate_code(F.col("type"), TYPE_CODES),
        "state": translate_code(F.col("state"), STATE_CODES),
        "description": normalize_description_col(F.col("description")),
    })


def wallet_transaction_id() -> Column:
    """Id over the language-independent fields: times, money, currency and account."""
    return fingerprint(
        ts_text(F.col("started")),
        ts_text(F.col("completed")),
        money_text(F.col("amount")),
        money_text(F.col("fee")),
        F.coalesce(F.col("currency"), F.lit("")),
        money_text(F.col("balance")),
        F.coalesce(F.col("account"), F.lit("")),
    )


def description_first_seen(raw: DataFrame) -> DataFrame:
    """First start time and row count per normalised description over all history.

    A map-side partial aggregate keeps hot descriptions cheap: each task sends one row per
    description it saw, however many rows share it. NULL descriptions form one group.
    """
    return (raw.select(normalize_description_col(F.col("description")).alias("description"), "started")
            .groupBy("description")
            .agg(F.min("started").alias("first_started"), F.count(F.lit(1)).alias("n_rows")))


def attach_first_seen(ledger: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Left join on the normalised description, NULL matching NULL."""
    fs = first_seen.select(F.col("description").alias("_fs_description"), "first_started")
    joined = ledger.join(fs, ledger["description"].eqNullSafe(fs["_fs_description"]), "left")
    return joined.drop("_fs_description")


def wallet_rows(raw: DataFrame) -> DataFrame:
    """Normalised wallet rows with their id, for reports that need no first sightings."""
    return normalize_wallet_codes(raw).withColumn("tid", wallet_transaction_id()).select(
        *[c for c in WALLET_LEDGER_COLUMNS if c != "first_started"])


def wallet_ledger(raw: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """The normalised wallet ledger.

    ``history`` is the raw table that ``first_started`` is computed over; by default ``raw``
    itself. Pass the full table when ``raw`` is a slice (one month) so first sightings still
    cover all months, or pass a stored :func:`description_first_seen` table as ``first_seen``
    via :func:`attach_first_seen` to avoid rescanning history.
    """
    history = raw if history is None else history
    ledger = attach_first_seen(wallet_rows(raw), description_first_seen(history))
    return ledger.select(*WALLET_LEDGER_COLUMNS)


def wallet_month_slice(raw: DataFrame, month: int | list[int] | None = None, before: int | None = None) -> DataFrame:
    """Ledger rows of one statement month or several (or all months before ``before``).

    The month filter reaches the scan of the slice; first sightings still come from all months
    through a separate, pruned two-column aggregate.
    """
    if month is not None:
        part = raw.where(F.col("month").isin(month))
    elif before is not None:
        part = raw.where(F.col("month") < F.lit(before))
    else:
        part = raw
    return wallet_ledger(part, history=raw)


def wallet_double_entries(raw: DataFrame) -> DataFrame:
    """Transactions that the wallet ledger holds more than once, and what each adds to plain sums.

    Exports that overlap or come in another language repeat a transaction with other codes; its times, money,
    currency and account stay. Missing values count as in the transaction id. ``excess`` is the amount counted
    too much. The partial aggregate sends one row per transaction and task, however often it was loaded.
    """
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(18,2)").alias(c) for c in ("amount", "fee", "balance")}
    completed = F.coalesce("completed", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("completed")
    keys = ["started", "completed", "amount", "fee", "currency", "balance", "account"]
    own = {**money, "completed": completed}
    return (wallet_rows(raw).select(*[own.get(c, F.col(c)) for c in keys], "month").groupBy(*keys)
            .agg(F.count("*").alias("n_rows"), F.count_distinct("month").alias("n_months")).where("n_rows > 1")
            .withColumn("excess", (F.col("amount") * (F.col("n_rows") - 1)).cast("decimal(18,2)")))


def previous_month(as_of: str) -> int:
    """The calendar month before a date, as YYYYMM ('2026-03-31' and '2026-03-01' give 202602)."""
    year, month = int(as_of[0:4]), int(as_of[5:7])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return year * 100 + month


# ---------------------------------------------------------------- account names

def account_validity_intervals(versions: DataFrame) -> DataFrame:
    """Dated account names as half-open local-date intervals ``[valid_from, valid_to)``.

    The window is partitioned by IBAN, which holds a handful of versions each, so no task
    sees more than one IBAN's history at a time in memory.
    """
    local = F.from_utc_timestamp(F.col("cre_ts"), LOCAL_ZONE).cast("timestamp_ntz")
    w = Window.partitionBy("iban").orderBy("cre_ts", "name")
    return (versions
            .withColumn("cre_local", local)
            .withColumn("valid_from", F.to_date(F.col("cre_local")))
            .withColumn("valid_to", F.coalesce(F.lead("valid_from").over(w), F.lit(OPEN_END).cast("date")))
            .select("iban", "name", "cre_ts", "cre_local", "valid_from", "valid_to", "comments"))


def join_valid_at(df: DataFrame, intervals: DataFrame, key: str, date: str, out: str) -> DataFrame:
    """Left as-of join: ``out`` is the interval name of the account ``df[key]`` valid on ``df[date]``.

    An account's few intervals travel as one list in order of time, so a row meets one row of accounts, and an account with
    most of the rows (one's own) is looked up without gathering them. Intervals of one account do not overlap.
    """
    lists = intervals.groupBy(F.col("iban").alias(key)).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "name"))).alias("_versions"))
    valid = F.filter("_versions", lambda v: (v["valid_from"] <= F.col(date)) & (F.col(date) < v["valid_to"]))
    return lookup(df, key, lists, "_versions").withColumn(out, F.try_element_at(valid, F.lit(1))["name"]).drop("_versions")


# ---------------------------------------------------------------- giro

GIRO_LEDGER_COLUMNS = ["tid", "date", "type", "label", "category", "amount", "description",
                       "related_iban", "related_iban_name", "account_iban", "account_iban_name", "month"]

COUNTERPARTY_PATTERN = r"CH[A-Z0-9]{19}"


def signed_amount(credit: Column, debit: Column) -> Column:
    """Credit plus debit, NULL counting 0; debits are already negative."""
    zero = F.lit(0).cast(MONEY)
    return (F.coalesce(credit.cast(MONEY), zero) + F.coalesce(debit.cast(MONEY), zero)).cast(MONEY)


def giro_transaction_id() -> Column:
    return fingerprint(
        F.col("datum"),
        F.coalesce(F.col("avisierungstext"), F.lit("")),
        money_text(F.col("gutschrift")),
        money_text(F.col("lastschrift")),
        F.coalesce(F.col("account"), F.lit("")),
    )


def giro_rows(raw: DataFrame) -> DataFrame:
    """Typed giro rows with id, signed amount and counterparty IBAN, for reports that need no account names."""
    return raw.select(
        giro_transaction_id().alias("tid"),
        F.try_to_date(F.col("datum"), "dd.MM.yyyy").alias("date"),
        F.col("bewegungstyp").alias("type"),
        "label",
        F.col("kategorie").alias("category"),
        signed_amount(F.col("gutschrift"), F.col("lastschrift")).alias("amount"),
        F.col("avisierungstext").alias("description"),
        F.regexp_substr(F.col("avisierungstext"), F.lit(COUNTERPARTY_PATTERN)).alias("related_iban"),
        F.col("account").alias("account_iban"),
        "month",
    )


def giro_ledger(raw: DataFrame, versions: DataFrame) -> DataFrame:
    """Typed giro rows with id, signed amount, counterparty IBAN and both account names."""
    return name_accounts(giro_rows(raw), account_validity_intervals(versions))


def name_accounts(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Giro rows with the names that ``intervals`` give both accounts on the booking date."""
    ledger = join_valid_at(rows, intervals, "related_iban", "date", "related_iban_name")
    ledger = join_valid_at(ledger, intervals, "account_iban", "date", "account_iban_name")
    return ledger.select(*GIRO_LEDGER_COLUMNS)


# ---------------------------------------------------------------- card

CARD_COLUMNS = ["Kontonummer", "Kartennummer", "Inhaber", "Einkaufsdatum", "Buchungstext", "Branche",
                "Betrag", "Originalwaehrung", "Kurs", "Waehrung", "Belastung", "Gutschrift", "Buchung",
                "Monat"]


def parse_day_month_year(col: Column) -> Column:
    """``d.M.yyyy`` with or without zero padding; anything else (empty, NULL) gives NULL."""
    return F.try_to_date(col, "d.M.yyyy")


def card_ledger(raw: DataFrame) -> DataFrame:
    """Card rows with purchase and booking dates parsed; the rest unchanged."""
    return raw.withColumns({
        "Einkaufsdatum": parse_day_month_year(F.col("Einkaufsdatum")),
        "Buchung": parse_day_month_year(F.col("Buchung")),
    }).select(*CARD_COLUMNS)


# ---------------------------------------------------------------- all banks

def month_from_text(col: Column) -> Column:
    """'YYYY-MM' text as the integer month YYYYMM (NULL when not of that form)."""
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                  F.replace(col, F.lit("-"), F.lit("")).try_cast("int"))


UNIFIED_COLUMNS = ["bank", "date", "description", "amount", "currency", "month", "account", "type"]


def unified_ledger(wallet: DataFrame, giro: DataFrame, card: DataFrame) -> DataFrame:
    """One signed-amount ledger over the three banks (negative is money out)."""
    w = wallet.select(F.lit("wallet").alias("bank"), F.to_date("started").alias("date"), "description",
                      F.col("amount").cast(MONEY).alias("amount"), "currency", "month", "account", "type")
    g = giro.select(F.lit("giro").alias("bank"), "date", "description", F.col("amount").cast(MONEY),
                    F.lit("CHF").alias("currency"), "month", F.col("account_iban").alias("account"), "type")
    zero = F.lit(0).cast(MONEY)
    c = card.select(
        F.lit("card").alias("bank"),
        F.col("Einkaufsdatum").alias("date"),
        F.col("Buchungstext").alias("description"),
        (F.coalesce(F.col("Gutschrift"), zero) - F.coalesce(F.col("Belastung"), zero)).cast(MONEY).alias("amount"),
        F.col("Waehrung").alias("currency"),
        month_from_text(F.col("Monat")).alias("month"),
        F.col("Kontonummer").alias("account"),
        F.lit(None).cast("string").alias("type"),
    )
    return w.unionByName(g).unionByName(c).select(*UNIFIED_COLUMNS)
