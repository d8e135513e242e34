"""Word tokens for text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def tokens(c: Column | str) -> Column:
    """Lower-case word tokens of a text, in order; an empty array for null."""
    col = F.col(c) if isinstance(c, str) else c
    found = F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))
