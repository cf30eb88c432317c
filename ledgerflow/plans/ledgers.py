"""Ledger and spending-report jobs over the landed tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from ``tables_dir`` and returns
a lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import labeling, ledger, reports, training, transfers
from ledgerflow.session import apply_job_conf, work_dir
from ledgerflow.sources.sinks import publish_clustered_ledger as publish
from ledgerflow.sources.sheets import union_flow_months
from ledgerflow.sources.sinks import export_csv
from ledgerflow.sources.tables import read_table

DEFAULT_MONTH = 202603     # the latest statement month of the default reports
DEFAULT_AS_OF = "2026-03-15"


def _wallet_raw(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, d, "wallet_rows")


def wallet_ledger(spark: SparkSession, d: str) -> DataFrame:
    """The normalised wallet ledger over all months."""
    return ledger.wallet_ledger(_wallet_raw(spark, d))


def allocate_flows(spark: SparkSession, d: str, since: int = 202504) -> DataFrame:
    """Shared costs of the monthly flow sheets split between payers, with balancing remainders."""
    apply_job_conf(spark)
    flows = union_flow_months(read_table(spark, d, "sheet_rows"), read_table(spark, d, "sheet_index"), since=since)
    return reports.allocate_flows(flows)


def export_review_sheet(ledger_month: DataFrame, predictions: DataFrame, labels: DataFrame,
                        target: str) -> DataFrame:
    """Build a month's review sheet, write it as CSV with a header, return it in sheet order.

    ``ledger_month`` is the month's wallet ledger, ``predictions`` the stored scores
    (``tid, run_id, pred_id, msp, margin, entropy``) and ``labels`` the category dictionary.
    """
    sheet = reports.review_sheet(ledger_month, predictions, labels).orderBy("started", "_tid_order")
    out = sheet.drop("_tid_order")
    export_csv(out, target)
    return out


def wallet_double_entries(spark: SparkSession, d: str) -> DataFrame:
    """Wallet transactions loaded more than once, and how much they distort totals."""
    return ledger.wallet_double_entries(_wallet_raw(spark, d))


def description_first_seen(spark: SparkSession, d: str) -> DataFrame:
    """First sighting and row count of every normalised description (one small table)."""
    return ledger.description_first_seen(_wallet_raw(spark, d))


def ledger_month_slice(spark: SparkSession, d: str, month: int | None = None,
                       as_of: str = DEFAULT_AS_OF, before: int | None = None) -> DataFrame:
    """Ledger rows of one statement month, by default the month before ``as_of``."""
    if month is None and before is None:
        month = ledger.previous_month(as_of)
    rows = ledger.wallet_month_slice(_wallet_raw(spark, d), month=month, before=before)
    return rows.select("tid", "type", "started", "description", "amount", "currency", "month", "account",
                       "first_started")


def label_by_rules(spark: SparkSession, d: str, cutoff: int = labeling.RULE_CUTOFF) -> DataFrame:
    """Historic wallet rows (before the cutoff month) with rule-based budget labels."""
    raw = _wallet_raw(spark, d)
    rows = ledger.wallet_rows(raw.where(F.col("month") < cutoff))
    return labeling.label_by_rules(rows, read_table(spark, d, "category_rules"), cutoff=None)


def _labelled_all(spark: SparkSession, d: str) -> DataFrame:
    return labeling.label_by_rules(ledger.wallet_rows(_wallet_raw(spark, d)), read_table(spark, d, "category_rules"), cutoff=None)


def monthly_category_spend(spark: SparkSession, d: str) -> DataFrame:
    """Spend per month, label and currency over the whole history."""
    return reports.monthly_category_spend(_labelled_all(spark, d))


def spend_by_category(spark: SparkSession, d: str, month: int | None = None) -> DataFrame:
    """Spend per label and currency of the rule-labelled history, largest spend first."""
    return reports.spend_by_category(label_by_rules(spark, d), month=month)


def budget_bounds(spark: SparkSession, d: str, year: int = 2025) -> DataFrame:
    """Average against largest monthly spend per category in a year."""
    monthly = monthly_category_spend(spark, d)
    return reports.budget_bounds(monthly, _wallet_raw(spark, d).select("month"), year=year)


def monthly_trend(spark: SparkSession, d: str) -> DataFrame:
    """Monthly CHF spend with one column per chart category."""
    return reports.monthly_trend(monthly_category_spend(spark, d))


def account_validity_intervals(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return ledger.account_validity_intervals(read_table(spark, d, "account_versions"))


def giro_ledger(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return ledger.giro_ledger(read_table(spark, d, "giro_rows"), read_table(spark, d, "account_versions"))


def card_ledger(spark: SparkSession, d: str) -> DataFrame:
    apply_job_conf(spark)
    return ledger.card_ledger(read_table(spark, d, "card_rows"))


def unified_ledger(spark: SparkSession, d: str) -> DataFrame:
    """Wallet, giro and card ledgers as one signed-amount ledger."""
    return ledger.unified_ledger(ledger.wallet_rows(_wallet_raw(spark, d)), giro_ledger(spark, d), card_ledger(spark, d))


def annual_spend(spark: SparkSession, d: str) -> DataFrame:
    """Yearly spend per currency and bank."""
    return reports.annual_spend(unified_ledger(spark, d))


def recurring_costs(spark: SparkSession, d: str, least_months: int = 3) -> DataFrame:
    """What is paid every month, such as rent and subscriptions, with the time it ran and its price range.

    A giro payment is known by the account it went to, as its text changes from month to month.
    """
    giro = ledger.giro_rows(read_table(spark, d, "giro_rows")).withColumn("description", F.coalesce("related_iban", "description"))
    unified = ledger.unified_ledger(ledger.wallet_rows(_wallet_raw(spark, d)), giro, card_ledger(spark, d))
    return reports.recurring_costs(unified, least_months)


def own_transfers(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Wallet top-ups with the giro or card payments that funded them.

    Spending across banks counts such money twice: when it leaves the bank and when the wallet spends it. Yearly spending
    without these payments is stored in ``annual_spend`` under ``root``.
    """
    root = root or work_dir(spark, "own_transfers")
    wallet = ledger.wallet_rows(_wallet_raw(spark, d))
    unified = ledger.unified_ledger(wallet, ledger.giro_rows(read_table(spark, d, "giro_rows")), card_ledger(spark, d))
    top_ups = transfers.completed_top_ups(wallet)
    funded = transfers.fund_top_ups(top_ups, unified.where("bank <> 'wallet'")).checkpoint()
    transfers.without_transfers(reports.annual_spend(unified), funded).write.mode("overwrite").parquet(f"{root}/annual_spend")
    return transfers.pair_top_ups(top_ups, funded)


def distinct_descriptions(spark: SparkSession, d: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """A month's distinct descriptions, each to be scored once."""
    return reports.distinct_descriptions(ledger.wallet_rows(_wallet_raw(spark, d).where(F.col("month") == month)))


def join_category_mapping(spark: SparkSession, d: str) -> DataFrame:
    """Card bookings with their hand-kept category."""
    return labeling.join_category_mapping(card_ledger(spark, d), read_table(spark, d, "category_rules"))


def filter_eligible(spark: SparkSession, d: str) -> DataFrame:
    """Wallet ledger rows a model may see."""
    rows = training.filter_eligible(wallet_ledger(spark, d))
    return rows.select("tid", "type", "started", "description", "amount", "currency", "month", "first_started")


def select_features(spark: SparkSession, d: str, month: int = DEFAULT_MONTH) -> DataFrame:
    """The model inputs of a month's eligible wallet rows."""
    rows = ledger.wallet_month_slice(_wallet_raw(spark, d), month=month)
    return training.select_features(training.filter_eligible(rows))


def features_of_months(spark: SparkSession, d: str, months: list[int]) -> DataFrame:
    """The model inputs of several months at once, each row with its month."""
    rows = ledger.wallet_month_slice(_wallet_raw(spark, d), month=months)
    return training.select_features(training.filter_eligible(rows), extra=["month"])


def publish_clustered_ledger(spark: SparkSession, d: str, target: str | None = None,
                             view_name: str = "wallet_ledger") -> DataFrame:
    """Store the ledger partitioned by month, clustered by type and state, as a named view."""
    target = target or work_dir(spark, "wallet_ledger")
    return publish(wallet_ledger(spark, d), target, view_name=view_name)


# ---------------------------------------------------------------- SQL statements of the same results

# The normalised wallet rows with their id, as a CTE body over the view wallet_rows.
WALLET_NORMALIZED_SQL = """
SELECT
  ('0x' || substr(md5(concat_ws(chr(31),
      coalesce(strftime(started, '%Y-%m-%d %H:%M:%S.%f'), '1970-01-01 00:00:00.000000'),
      coalesce(strftime(completed, '%Y-%m-%d %H:%M:%S.%f'), '1970-01-01 00:00:00.000000'),
      CAST(coalesce(amount, 0)::DECIMAL(18,2) AS VARCHAR),
      CAST(coalesce(fee, 0)::DECIMAL(18,2) AS VARCHAR),
      coalesce(currency, ''),
      CAST(coalesce(balance, 0)::DECIMAL(18,2) AS VARCHAR),
      coalesce(account, ''))), 1, 15))::BIGINT AS tid,
  coalesce(CASE type WHEN 'Einzahlung' THEN 'TOPUP' WHEN 'Kartenbezahlung' THEN 'CARD_PAYMENT'
                     WHEN 'Rückerstattung' THEN 'CARD_REFUND' WHEN 'Transfer' THEN 'TRANSFER'
                     WHEN 'Umtausch' THEN 'EXCHANGE' END, type) AS type,
  coalesce(CASE product WHEN 'Giro' THEN 'Current' END, product) AS product,
  started, completed,
  CASE WHEN starts_with(description, 'Überweisung an ') THEN 'Transfer to wallet user'
       WHEN starts_with(description, 'Überweisung von ') THEN 'Transfer from wallet user'
       ELSE replace(replace(description, 'Umgetauscht in ', 'Exchange to '), 'Einzahlung von ', 'Top-Up by ')
  END AS description,
  amount, fee, currency,
  coalesce(CASE state WHEN 'ABGESCHLOSSEN' THEN 'COMPLETED' WHEN 'AUSSTEHEND' THEN 'PENDING'
                      WHEN 'ABGELEHNT' THEN 'DECLINED' WHEN 'FEHLGESCHLAGEN' THEN 'FAILED'
                      WHEN 'RÜCKGÄNGIG' THEN 'REVERTED' END, state) AS state,
  balance, month, account
FROM wallet_rows
"""

# The full wallet ledger (normalised rows plus first sighting of their description).
WALLET_LEDGER_SQL = f"""
WITH n AS ({WALLET_NORMALIZED_SQL}),
fs AS (SELECT description, min(started) AS first_started FROM n GROUP BY description)
SELECT n.*, fs.first_started FROM n LEFT JOIN fs ON n.description IS NOT DISTINCT FROM fs.description
"""

DESCRIPTION_FIRST_SEEN_SQL = f"""
WITH n AS ({WALLET_NORMALIZED_SQL})
SELECT description, min(started) AS first_started, count(*) AS n_rows FROM n GROUP BY description
"""

LEDGER_MONTH_SLICE_SQL = f"""
SELECT tid, type, started, description, amount, currency, month, account, first_started
FROM ({WALLET_LEDGER_SQL}) WHERE month = 202602
"""

# Rule labels of all ledger rows; {where} restricts the months.
_LABELLED_SQL = """
SELECT l.tid, l.started, l.description, l.type, l.amount, l.currency, l.month,
  CASE WHEN l.description IN ('SHOP*VIKRA') THEN 'subscription'
       WHEN l.description LIKE 'Refund from %shop' THEN 'eshop'
       WHEN l.type = 'CARD_REFUND' THEN 'refund'
       WHEN l.description IN ('Markt Solten') THEN 'eshop'
       WHEN l.type = 'EXCHANGE' THEN 'exchange'
       WHEN r.category IS NULL THEN 'rest'
       ELSE r.category END AS label
FROM ({ledger}) l LEFT JOIN category_rules r ON l.description = r.description
{where}
"""

LABEL_BY_RULES_SQL = _LABELLED_SQL.format(ledger=WALLET_LEDGER_SQL, where="WHERE l.month < 202404")

MONTHLY_CATEGORY_SPEND_SQL = f"""
SELECT month, label, currency, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS n_rows
FROM ({_LABELLED_SQL.format(ledger=WALLET_LEDGER_SQL, where="")})
WHERE type IS DISTINCT FROM 'TOPUP' AND amount IS NOT NULL
GROUP BY month, label, currency
"""

SPEND_BY_CATEGORY_SQL = f"""
SELECT label, currency, CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*) AS n_rows
FROM ({LABEL_BY_RULES_SQL})
WHERE type IS DISTINCT FROM 'TOPUP' AND amount IS NOT NULL
GROUP BY label, currency
ORDER BY total, label, currency
"""

BUDGET_BOUNDS_SQL = f"""
WITH m AS ({MONTHLY_CATEGORY_SPEND_SQL}),
months AS (SELECT count(DISTINCT month) AS n FROM wallet_rows WHERE month BETWEEN 202501 AND 202512),
s AS (SELECT label, currency, -total AS spend FROM m WHERE month BETWEEN 202501 AND 202512 AND total < 0)
SELECT label, currency,
  CAST(CAST((2 * CAST(sum(spend) * 100 AS BIGINT) + (SELECT n FROM months)) // (2 * (SELECT n FROM months))
       AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS avg_spend,
  CAST(max(spend) AS DECIMAL(18,2)) AS max_spend, count(*) AS n_months
FROM s GROUP BY label, currency
"""

MONTHLY_TREND_SQL = "SELECT month, " + ", ".join(
    f"CAST(coalesce(-sum(CASE WHEN label = '{c}' THEN total END), 0) AS DECIMAL(18,2)) AS {c}"
    for c in reports.TREND_CATEGORIES) + f" FROM ({MONTHLY_CATEGORY_SPEND_SQL}) WHERE currency = 'CHF' GROUP BY month"

ACCOUNT_VALIDITY_INTERVALS_SQL = """
WITH v AS (SELECT iban, name, cre_ts, timezone('Europe/Zurich', cre_ts) AS cre_local, comments FROM account_versions)
SELECT iban, name, cre_ts, cre_local, CAST(cre_local AS DATE) AS valid_from,
  coalesce(lead(CAST(cre_local AS DATE)) OVER (PARTITION BY iban ORDER BY cre_ts, name), DATE '9999-12-31') AS valid_to,
  comments
FROM v
"""

GIRO_LEDGER_SQL = f"""
WITH iv AS ({ACCOUNT_VALIDITY_INTERVALS_SQL}),
g AS (
  SELECT
    ('0x' || substr(md5(concat_ws(chr(31), datum, coalesce(avisierungstext, ''),
        CAST(coalesce(gutschrift, 0)::DECIMAL(18,2) AS VARCHAR),
        CAST(coalesce(lastschrift, 0)::DECIMAL(18,2) AS VARCHAR),
        coalesce(account, ''))), 1, 15))::BIGINT AS tid,
    CAST(try_strptime(datum, '%d.%m.%Y') AS DATE) AS date,
    bewegungstyp AS type, label, kategorie AS category,
    CAST(coalesce(gutschrift, 0) + coalesce(lastschrift, 0) AS DECIMAL(18,2)) AS amount,
    avisierungstext AS description,
    nullif(regexp_extract(avisierungstext, 'CH[A-Z0-9]{{19}}'), '') AS related_iban,
    account AS account_iban, month
  FROM giro_rows)
SELECT g.tid, g.date, g.type, g.label, g.category, g.amount, g.description, g.related_iban,
  r.name AS related_iban_name, g.account_iban, a.name AS account_iban_name, g.month
FROM g
LEFT JOIN iv r ON r.iban = g.related_iban AND r.valid_from <= g.date AND g.date < r.valid_to
LEFT JOIN iv a ON a.iban = g.account_iban AND a.valid_from <= g.date AND g.date < a.valid_to
"""

# Both date columns parse day.month.year with one- or two-digit day and month.
CARD_LEDGER_SQL = """
SELECT Kontonummer, Kartennummer, Inhaber,
  CASE WHEN regexp_full_match(Einkaufsdatum, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}')
       THEN CAST(try_strptime(Einkaufsdatum, '%d.%m.%Y') AS DATE) END AS Einkaufsdatum,
  Buchungstext, Branche, Betrag, Originalwaehrung, Kurs, Waehrung, Belastung, Gutschrift,
  CASE WHEN regexp_full_match(Buchung, '[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}')
       THEN CAST(try_strptime(Buchung, '%d.%m.%Y') AS DATE) END AS Buchung,
  Monat
FROM card_rows
"""

UNIFIED_LEDGER_SQL = f"""
SELECT 'wallet' AS bank, CAST(started AS DATE) AS date, description, CAST(amount AS DECIMAL(18,2)) AS amount,
  currency, month, account, type FROM ({WALLET_LEDGER_SQL})
UNION ALL
SELECT 'giro', date, description, amount, 'CHF', month, account_iban, type FROM ({GIRO_LEDGER_SQL})
UNION ALL
SELECT 'card', Einkaufsdatum, Buchungstext,
  CAST(coalesce(Gutschrift, 0) - coalesce(Belastung, 0) AS DECIMAL(18,2)), Waehrung,
  CASE WHEN regexp_full_match(Monat, '[0-9]{{4}}-[0-9]{{2}}') THEN CAST(replace(Monat, '-', '') AS INTEGER) END,
  Kontonummer, CAST(NULL AS VARCHAR) FROM ({CARD_LEDGER_SQL})
"""

ANNUAL_SPEND_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, currency, bank, CAST(-sum(amount) AS DECIMAL(18,2)) AS spend,
  count(*) AS n_rows
FROM ({UNIFIED_LEDGER_SQL})
WHERE amount < 0 AND date IS NOT NULL AND NOT (bank = 'wallet' AND type IS NOT DISTINCT FROM 'EXCHANGE')
GROUP BY ALL
"""

RECURRING_COSTS_SQL = f"""
WITH s AS (
  SELECT bank, date, description AS payee, currency, amount FROM ({UNIFIED_LEDGER_SQL})
  WHERE bank = 'card' OR bank = 'wallet' AND type IS DISTINCT FROM 'EXCHANGE'
  UNION ALL SELECT 'giro', date, coalesce(related_iban, description), 'CHF', amount FROM ({GIRO_LEDGER_SQL})),
m AS (SELECT bank, payee, currency, date_trunc('month', date) AS month, -sum(amount) AS cost
      FROM s WHERE amount < 0 AND date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, month - to_months(CAST(row_number() OVER (PARTITION BY bank, payee, currency ORDER BY month) AS INTEGER)) AS run
      FROM m WHERE payee IS NOT NULL)
SELECT bank, payee, currency, year(min(month)) * 100 + month(min(month)) AS first_month,
  year(max(month)) * 100 + month(max(month)) AS last_month, count(*) AS n_months, sum(cost) AS total,
  min(cost) AS min_month, max(cost) AS max_month, max(month) = (SELECT max(month) FROM m WHERE m.bank = r.bank) AS active
FROM r GROUP BY bank, payee, currency, run HAVING count(*) >= 3
"""

DISTINCT_DESCRIPTIONS_SQL = f"""
WITH n AS ({WALLET_NORMALIZED_SQL})
SELECT description, count(*) AS n_rows FROM n WHERE month = 202603 AND description IS NOT NULL GROUP BY description
"""

JOIN_CATEGORY_MAPPING_SQL = f"""
SELECT c.Einkaufsdatum, c.Buchungstext, c.Betrag, c.Belastung, c.Gutschrift, c.Monat, r.category
FROM ({CARD_LEDGER_SQL}) c LEFT JOIN category_rules r ON c.Buchungstext = r.description
"""

FILTER_ELIGIBLE_SQL = f"""
SELECT tid, type, started, description, amount, currency, month, first_started
FROM ({WALLET_LEDGER_SQL})
WHERE type IS NOT NULL AND type NOT IN ('FEE', 'ATM') AND amount IS NOT NULL AND abs(amount) < 900
"""

SELECT_FEATURES_SQL = f"""
SELECT tid, type,
  CAST(year(started) AS INTEGER) AS started_year, CAST(month(started) AS INTEGER) AS started_month,
  CAST(day(started) AS INTEGER) AS started_day, CAST(isodow(started) - 1 AS INTEGER) AS started_weekday,
  CAST(year(first_started) AS INTEGER) AS first_started_year, CAST(month(first_started) AS INTEGER) AS first_started_month,
  CAST(day(first_started) AS INTEGER) AS first_started_day, CAST(isodow(first_started) - 1 AS INTEGER) AS first_started_weekday,
  lower(description) AS description, CAST(amount AS DOUBLE) AS amount, currency
FROM ({FILTER_ELIGIBLE_SQL}) WHERE month = 202603
"""

PUBLISH_CLUSTERED_LEDGER_SQL = f"SELECT *, CAST(NULL AS VARCHAR) AS budget FROM ({WALLET_LEDGER_SQL})"
