"""Text tidying for names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squeeze_spaces(c: Column | str) -> Column:
    """Trim surrounding white space and make each inner run of white space one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def normalize_name(c: Column | str) -> Column:
    """``squeeze_spaces`` then Unicode-aware lower case; accents are kept."""
    return F.lower(squeeze_spaces(c))


def fits_latin1(c: Column | str) -> Column:
    """True when every character has a code point up to 255 (Latin-1 can hold it)."""
    return ~_col(c).rlike(r"[^\x{0000}-\x{00FF}]")
