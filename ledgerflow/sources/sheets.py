"""Monthly review and flow sheets.

Reviewed months come back as hand-edited sheets listed in a manifest of ``(table_name, uri)``.
Their rows are stored together, keyed by ``sheet_name``; the manifest decides which sheets a job
reads. Old-layout sheets (up to 2025-05) carry the text model's labels, new-layout sheets the
multi-feature model's prediction and confidences, flow sheets the shared-cost lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.tables import sized_broadcast

MONEY = "decimal(18,2)"

# Sheet name prefixes of the three layouts.
LAYOUT_PREFIXES = [("flows_", "flow"), ("review_old_", "old"), ("review_new_", "new")]

LEDGER_SHEET_COLUMNS = ["tid", "type", "product", "started", "completed", "description", "amount", "fee",
                        "currency", "state", "balance", "account", "month", "first_started"]
REVIEWED_COLUMNS = LEDGER_SHEET_COLUMNS + ["i0_true_label", "i0_pred_label", "i0_new_label", "i1_true_label",
                                           "status", "comment"]


def parse_integer_text(col: Column) -> Column:
    """Trimmed decimal integer text as a 64-bit integer; anything else gives NULL."""
    t = F.trim(col)
    return F.when(t.rlike(r"^[+-]?[0-9]{1,19}$"), t.try_cast("bigint"))


def scan_review_sheets(index: DataFrame, month: int | None = None, since: int | None = None,
                       layouts: list[str] | None = None) -> DataFrame:
    """Usable manifest entries with their month and layout, optionally one month or from a month on."""
    name, uri = F.trim(F.col("table_name")), F.trim(F.col("uri"))
    month_text = F.substring_index(name, "_", -1)
    layout = None
    for prefix, value in LAYOUT_PREFIXES:
        cond = name.startswith(prefix)
        layout = F.when(cond, F.lit(value)) if layout is None else layout.when(cond, F.lit(value))
    out = (index.select(name.alias("table_name"), uri.alias("uri"), month_text.alias("_month_text"),
                        layout.alias("layout"))
           .where((F.length("table_name") > 0) & (F.length("uri") > 0)
                  & F.col("_month_text").rlike(r"^[0-9]{6}$") & F.col("layout").isNotNull())
           .withColumn("month", F.col("_month_text").cast("int"))
           .select("table_name", "uri", "month", "layout"))
    if month is not None:
        out = out.where(F.col("month") == F.lit(month))
    if since is not None:
        out = out.where(F.col("month") >= F.lit(since))
    if layouts is not None:
        out = out.where(F.col("layout").isin(list(layouts)))
    return out


def _rows_of(sheet_rows: DataFrame, selected: DataFrame) -> DataFrame:
    """Rows of the selected sheets; the manifest is small and broadcast behind a size check."""
    pick = sized_broadcast(selected.select(F.col("table_name").alias("_sheet"), "layout",
                                           F.col("month").alias("_sheet_month")).distinct())
    return sheet_rows.join(pick, sheet_rows["sheet_name"] == pick["_sheet"], "inner")


def reviewed_rows(sheet_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Rows with a month of all reviewed sheets, with their ``layout``; a sheet listed twice counts once."""
    return _rows_of(sheet_rows, scan_review_sheets(index, layouts=["old", "new"])).where(F.col("month").isNotNull())


def union_reviewed_months(sheet_rows: DataFrame, index: DataFrame) -> DataFrame:
    """All reviewed sheets of both layouts as one labelled wallet history.

    Both layouts are read in one scan; the layout only decides which label columns are kept.
    """
    old = F.col("layout") == F.lit("old")
    return (reviewed_rows(sheet_rows, index)
            .withColumns({
                "tid": parse_integer_text(F.col("tid")),
                "i0_true_label": F.when(old, F.col("true_label")),
                "i0_pred_label": F.when(old, F.col("pred_label")),
            })
            .select(*REVIEWED_COLUMNS))


def union_flow_months(sheet_rows: DataFrame, index: DataFrame, since: int | None = 202504) -> DataFrame:
    """Flow-sheet rows since a month, tagged with the first day of their sheet's month."""
    rows = _rows_of(sheet_rows, scan_review_sheets(index, since=since, layouts=["flow"]))
    m = F.col("_sheet_month")
    return rows.select(F.make_date((m / 100).cast("int"), m % 100, F.lit(1)).alias("month_date"),
                       "description", F.col("amount").cast(MONEY).alias("amount"), "new_label", "comment")
