"""Normalisation of codes, keys and amounts published as text.

All helpers return native Column expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions._util import as_col


def strip_zeros(code) -> Column:
    """Trim spaces, drop leading zeros; an empty result (or NULL) is NULL.

    ' 0044672' -> '44672', '100' -> '100', '000' -> NULL.
    """
    stripped = F.ltrim(F.trim(as_col(code)), F.lit("0"))
    return F.nullif(stripped, F.lit(""))


def key_strip_decimal(key) -> Column:
    """Register key for matching: trim spaces, then drop a trailing '.0', '.00', ...

    Leading zeros stay, so '02000123' keeps its own identity.
    """
    return F.regexp_replace(F.trim(as_col(key)), r"\.0+$", "")


def key_from_label(label) -> Column:
    """The first seven characters of a label when they are all ASCII digits, else NULL."""
    return F.nullif(F.regexp_extract(as_col(label), r"^([0-9]{7})", 1), F.lit(""))


# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def amount_lenient(value) -> Column:
    """Number published as text; junk, empty text and NULL become NULL."""
    text = F.trim(as_col(value))
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def code_from_number(number) -> Column:
    """A numeric sheet cell as integer code text, truncated toward zero (2950035.0 -> '2950035')."""
    return as_col(number).cast("double").cast("long").cast("string")
