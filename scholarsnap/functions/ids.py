"""Identifier functions: short IDs, bare DOIs and ID lists.

Every function maps Column -> Column and compiles to built-in Catalyst
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal prefix removed from DOIs. Only this exact, case-sensitive
# spelling is removed; "http://doi.org/" and upper-case forms stay.
DOI_PREFIX = "https://doi.org/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def short_id(c: Column | str) -> Column:
    """Text after the last '/'.

    Null stays null, '' stays '', a value without '/' is unchanged and a
    trailing slash gives ''. Query strings and case are kept. Idempotent.
    """
    return F.substring_index(_col(c), "/", -1)


def short_key(c: Column | str) -> Column:
    """The form in which record IDs and merged IDs are compared: white space
    stripped, then the text after the last '/'."""
    return short_id(strip_ws(c))


def short_doi(c: Column | str) -> Column:
    """Remove every occurrence of the exact text 'https://doi.org/'."""
    return F.replace(_col(c), F.lit(DOI_PREFIX), F.lit(""))


def short_id_list(c: Column | str) -> Column:
    """Shorten every element of an array of IDs; order, length and repeats
    are kept, a null list stays null."""
    return F.transform(_col(c), short_id)


def json_number_text(raw_text: Column, as_double: Column) -> Column:
    """Decimal text of an ID that arrived as a JSON number.

    ``raw_text`` is the value parsed into a string field (Spark keeps the
    number's own text), ``as_double`` the same value parsed as a double,
    which is non-null only when the JSON token was a number. Integral
    values written with a fraction or exponent are rewritten as digits.
    """
    digits = raw_text.rlike(r"^-?[0-9]+$")
    integral = F.when(
        as_double.isNotNull() & (as_double == F.floor(as_double)),
        as_double.cast("decimal(38,0)").cast("string"),
    )
    return F.when(digits, raw_text).otherwise(F.coalesce(integral, raw_text))
