"""Money moved between one's own accounts: wallet top-ups and the bank payments that funded them.

Which payment funds which top-up depends only on how many of each there are per day, amount and currency. So the pairs
are found on daily counts, and an amount that most top-ups share is as many lines as there are days.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.lookup import lookup
from ledgerflow.operators.ordering import running_sums, sliced

MONEY = "decimal(18,2)"
DAYS_BEFORE = 3         # a payment arrives in the wallet on its own day or up to this many days later
GROUP = ["currency", "amount", "day"]


def completed_top_ups(wallet: DataFrame) -> DataFrame:
    """Money that arrived in the wallet, each transaction once: ``tid, started, amount, currency``."""
    return (wallet.where("type = 'TOPUP' AND state = 'COMPLETED' AND amount > 0").dropDuplicates(["tid"])
            .select("tid", "started", F.col("amount").cast(MONEY).alias("amount"), "currency"))


def funded_places(days: list[dict], days_before: int = DAYS_BEFORE) -> Iterator[tuple[int, list[dict]]]:
    """For each day, which payments fund its first, second, ... top-up, for one amount in one currency.

    ``days`` has a line per day with the numbers of top-ups and of payments by bank. Payments wait in the order in which
    they are used, and leave when used or too old. A part ``{after, upto, paid, bank}`` stands for the top-ups after place ``after`` up to
    place ``upto``.
    """
    waiting: deque = deque()
    for line in sorted(days, key=lambda line: line["day"]):
        day, place, parts = line["day"], 0, []
        waiting.extend([day, bank, line[bank]] for bank in ("giro", "card") if line[bank])
        while waiting and waiting[0][0] < day - days_before:
            waiting.popleft()
        while waiting and place < line["top_ups"]:
            paid, bank, left = waiting[0]
            used = min(left, line["top_ups"] - place)
            parts.append({"after": place, "upto": place + used, "paid": paid, "bank": bank})
            place += used
            waiting[0][2] -= used
            if used == left:
                waiting.popleft()
        if parts:
            yield day, parts


def fund_top_ups(top_ups: DataFrame, payments: DataFrame, days_before: int = DAYS_BEFORE) -> DataFrame:
    """Rows ``currency, amount, day, parts`` for days with funded top-ups; see :func:`funded_places`.

    ``payments`` has ``bank`` ('giro' or 'card'), ``date, amount`` (negative) and ``currency``. Days are numbered from 1970.
    """
    count = lambda condition: F.count_if(condition).cast("bigint")
    events = (top_ups.select("currency", "amount", F.to_date("started").alias("date"), F.lit("wallet").alias("bank"))
              .unionByName(payments.where("amount < 0 AND date IS NOT NULL")
                           .select("currency", (-F.col("amount")).cast(MONEY).alias("amount"), "date", "bank")))
    daily = events.groupBy("currency", "amount", F.unix_date("date").alias("day")).agg(
        count(F.col("bank") == "wallet").alias("top_ups"), count(F.col("bank") == "giro").alias("giro"),
        count(F.col("bank") == "card").alias("card"))
    series = (daily.groupBy("currency", "amount")
              .agg(F.collect_list(F.struct("day", "top_ups", "giro", "card")).alias("days"), F.sum("top_ups").alias("asked"),
                   F.sum(F.col("giro") + F.col("card")).alias("paid"))
              .where("asked > 0 AND paid > 0").select("currency", "amount", "days"))
    part = pa.struct([("after", pa.int64()), ("upto", pa.int64()), ("paid", pa.int32()), ("bank", pa.string())])
    schema = pa.schema([("currency", pa.string()), ("amount", pa.decimal128(18, 2)), ("day", pa.int32()), ("parts", pa.list_(part))])

    def fund(batches):
        for batch in batches:
            rows = [{"currency": row["currency"], "amount": row["amount"], "day": day, "parts": parts}
                    for row in batch.to_pylist() for day, parts in funded_places(row["days"], days_before)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return series.mapInArrow(fund, f"currency string, amount {MONEY}, day int, "
                                   "parts array<struct<after:bigint,upto:bigint,paid:int,bank:string>>")


def pair_top_ups(top_ups: DataFrame, funded: DataFrame) -> DataFrame:
    """Every top-up with the day and bank of its payment, NULL if none fits: ``started, amount, currency, paid_date, paid_bank``."""
    ordered = top_ups.withColumns({"day": F.unix_date(F.to_date("started")), "at": F.struct("started", "tid"), "one": F.lit(1)})
    placed = running_sums(sliced(ordered, GROUP, "at"), GROUP, "at", ["one"])
    key = F.struct(*GROUP).alias("key")
    known = lookup(placed.select("started", "amount", "currency", "cum_one", key), "key", funded.select(key, "parts"), "parts")
    own = F.try_element_at(F.filter("parts", lambda p: (p["after"] < F.col("cum_one")) & (F.col("cum_one") <= p["upto"])), F.lit(1))
    return known.select("started", "amount", "currency", F.date_from_unix_date(own["paid"]).alias("paid_date"), own["bank"].alias("paid_bank"))


def without_transfers(annual: DataFrame, funded: DataFrame) -> DataFrame:
    """Yearly spending per bank and currency (``year, currency, bank, spend, n_rows``) less the payments that funded top-ups."""
    part = F.col("part")
    moved = (funded.select("currency", "amount", F.explode("parts").alias("part"))
             .groupBy(F.year(F.date_from_unix_date(part["paid"])).alias("year"), "currency", part["bank"].alias("bank"))
             .agg(F.sum(F.col("amount") * (part["upto"] - part["after"])).alias("moved"), F.sum(part["upto"] - part["after"]).alias("n_moved")))
    return (annual.join(moved, ["year", "currency", "bank"], "left")
            .withColumns({"spend": (F.col("spend") - F.coalesce("moved", F.lit(0))).cast(MONEY), "n_rows": F.col("n_rows") - F.coalesce("n_moved", F.lit(0))})
            .where("n_rows > 0").select(*annual.columns))
