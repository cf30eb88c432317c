"""Tokenisers as column expressions (JVM-side, no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"\s+"
# Runs of two or more Unicode letters, digits or underscores ('zürich' stays whole).
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
# ASCII punctuation: !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"


def whitespace_tokens(text: Column) -> Column:
    """Lower-cased text split on runs of white space; empty pieces dropped, punctuation kept."""
    return F.filter(F.split(F.lower(text), WHITESPACE), lambda t: F.length(t) > 0)


def word_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD_PATTERN})"), 1)


def standardized_tokens(text: Column) -> Column:
    """Lower-case, strip ASCII punctuation, split on white space."""
    clean = F.regexp_replace(F.lower(text), ASCII_PUNCTUATION, "")
    return F.filter(F.split(clean, WHITESPACE), lambda t: F.length(t) > 0)


def ngrams(tokens: Column, n: int) -> Column:
    """Adjacent ``n``-token runs joined by one space, in order (empty when too few tokens)."""
    if n == 1:
        return tokens
    count = F.size(tokens) - (n - 1)
    runs = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(count > 0, runs).otherwise(F.array().cast("array<string>"))


def ngram_terms(tokens: Column, sizes: tuple[int, ...]) -> Column:
    """Terms of the given n-gram sizes, all n-grams of the first size before the next."""
    parts = [ngrams(tokens, n) for n in sizes]
    return parts[0] if len(parts) == 1 else F.concat(*parts)
