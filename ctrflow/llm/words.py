"""Words of texts as arrays, with SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words_of_text(text: Column) -> Column:
    """The runs of characters other than white space; none for a null or blank text."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.filter(F.split(inner, SPACE_RUN), lambda w: w != "")


def characters_of(text: Column, kind: str) -> Column:
    """How many characters of ``text`` belong to a character class, such as 'A-Z'."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("bigint")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)
