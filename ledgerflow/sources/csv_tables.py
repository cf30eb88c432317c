"""Scans of clean bank exports: CSV folders whose names carry the partition columns.

Clean exports need none of the per-file handling of the landing jobs. A scan declares every column with its type; a
line with other columns or a value of another type fails it. Texts come back as written, with quotes, separators and
line breaks inside; CSV can't tell an empty text from a missing one, so both are NULL. As a text may hold line
breaks, a file is read by one task: exports come as a file per month and account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.statements import CARD_FIELDS, CARD_MONEY, GIRO_FIELDS, GIRO_MONEY, WALLET_FIELDS

MONEY = "decimal(18,2)"
WALLET_TYPES = {"started": "timestamp_ntz", "completed": "timestamp_ntz", "amount": MONEY, "fee": MONEY,
                "balance": MONEY}
LINES = {"header": True, "enforceSchema": False, "quote": '"', "escape": '"', "multiLine": True}
STRICT = {"mode": "FAILFAST", "columnPruning": False}       # unread columns are checked as well


def scan_csv(spark: SparkSession, path: str, fields: list[str], types: dict[str, str], folders: dict[str, str],
             **options) -> DataFrame:
    """``fields`` (strings unless ``types`` has them) and the columns of ``folders`` of all files below ``path``."""
    declared = {c: types.get(c, "string") for c in fields} | folders
    rows = spark.read.schema(", ".join(f"{c} {t}" for c, t in declared.items())).options(**LINES, **STRICT, **options).csv(path)
    return rows.select(*[F.nullif(c, F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in declared.items()])


def scan_wallet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Wallet downloads: UTF-8, commas, folders ``month=<YYYYMM>/account=<pocket>``."""
    return scan_csv(spark, path, WALLET_FIELDS, WALLET_TYPES, {"month": "int", "account": "string"},
                    timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]")


def scan_card_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Card exports: Latin-1 by default, semicolons, folders ``Monat=<YYYY-MM>``."""
    return scan_csv(spark, path, CARD_FIELDS, {c: MONEY for c in CARD_MONEY}, {"Monat": "string"}, sep=";", encoding=encoding)


def scan_giro_csv(spark: SparkSession, path: str) -> DataFrame:
    """Giro exports: UTF-8, semicolons, folders ``month=<YYYYMM>/account=<IBAN>``."""
    return scan_csv(spark, path, GIRO_FIELDS, {c: MONEY for c in GIRO_MONEY}, {"month": "int", "account": "string"}, sep=";")
