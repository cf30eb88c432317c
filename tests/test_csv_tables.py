"""Clean CSV scans: what was written comes back, and a line that doesn't fit fails the load."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerflow.sources import csv_tables as ct
from ledgerflow.sources.sinks import export_csv
from ledgerflow.sources.tables import read_table
from oracle import rows_of_spark

WALLET = ("wallet_rows", ct.scan_wallet_csv, ["month", "account"], {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
GIRO = ("giro_rows", ct.scan_giro_csv, ["month", "account"], {"sep": ";"})
CARD = ("card_rows", ct.scan_card_csv, ["Monat"], {"sep": ";", "encoding": "ISO-8859-1"})
# made-up texts with everything that CSV treats specially
TEXTS = ['say "hi"', '"', '""', 'a;b,c', 'two\nlines', 'dos\r\nlines', 'old\rmac', ' padded ', '\ttab', '\\', 'end\\"', 'é', None, "#x", "\n"]


@pytest.mark.parametrize("kind", [WALLET, GIRO, CARD], ids=["wallet", "giro", "card"])
def test_texts_come_back_exactly(spark, odd, tmp_path, kind):
    name, scan, keys, options = kind
    raw = read_table(spark, odd, name)
    text = {"wallet_rows": "description", "giro_rows": "avisierungstext", "card_rows": "Buchungstext"}[name]
    special = raw.limit(1).withColumn(text, F.explode(F.array(*map(F.lit, TEXTS))))
    rows = raw.unionByName(special)
    export_csv(rows, str(tmp_path), by=keys, **options)
    back = scan(spark, str(tmp_path))
    want = rows.select(*[F.nullif(c, F.lit("")).alias(c) if dict(rows.dtypes)[c] == "string" else c for c in back.columns])
    assert rows_of_spark(back) == rows_of_spark(want)


HEADER = "datum;bewegungstyp;avisierungstext;gutschrift;lastschrift;label;kategorie\n"
