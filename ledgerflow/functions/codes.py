"""Export vocabularies of the wallet statements.

From mid-2024 the wallet exports arrive in German. These maps turn the German codes into the
English ones so that all months read alike; values not listed (and NULL) pass through.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# product: German export value -> English value
PRODUCT_CODES = {"Giro": "Current"}

# type: German export value -> English value
TYPE_CODES = {
    "Einzahlung": "TOPUP",
    "Kartenbezahlung": "CARD_PAYMENT",
    "Rückerstattung": "CARD_REFUND",
    "Transfer": "TRANSFER",
    "Umtausch": "EXCHANGE",
}

# state: German export value -> English value
STATE_CODES = {
    "ABGESCHLOSSEN": "COMPLETED",
    "AUSSTEHEND": "PENDING",
    "ABGELEHNT": "DECLINED",
    "FEHLGESCHLAGEN": "FAILED",
    "RÜCKGÄNGIG": "REVERTED",
}

# description: a text starting with one of these prefixes is replaced as a whole
DESCRIPTION_PREFIXES = [
    ("Überweisung an ", "Transfer to wallet user"),
    ("Überweisung von ", "Transfer from wallet user"),
]

# description: otherwise these substrings are replaced, in this order
DESCRIPTION_REPLACEMENTS = [
    ("Umgetauscht in ", "Exchange to "),
    ("Einzahlung von ", "Top-Up by "),
]


def map_literal(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def translate_code(col: Column, mapping: dict[str, str]) -> Column:
    """``mapping[col]`` when listed, else ``col`` itself (NULL stays NULL)."""
    return F.coalesce(F.try_element_at(map_literal(mapping), col), col)


def normalize_description_col(col: Column,
                              prefixes=DESCRIPTION_PREFIXES,
                              replacements=DESCRIPTION_REPLACEMENTS) -> Column:
    """Whole-text replacement by prefix, else ordered substring replacement; case-sensitive."""
    replaced = col
    for old, new in replacements:
        replaced = F.replace(replaced, F.lit(old), F.lit(new))
    expr = None
    for prefix, constant in prefixes:
        cond = col.startswith(prefix)
        expr = F.when(cond, F.lit(constant)) if expr is None else expr.when(cond, F.lit(constant))
    return replaced if expr is None else expr.otherwise(replaced)
