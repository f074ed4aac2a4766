"""Recoding of census category codes.

The census files carry codes as text (``'1'`` female, ``'2'`` male), and dirty
values such as ``' 1'``, ``'01'``, ``'9'`` or empty text survive landing.  The
conversion jobs keep the historical rule of the lake: exactly ``'1'`` is
``'F'`` and anything else, NULL included, is ``'M'``.  ``recode`` with no
default is the strict variant that leaves unknown codes NULL.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census sex codes: '1' is female, '2' is male.
SEX_LABELS = {"1": "F", "2": "M"}


def _as_text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def recode(c: Column | str, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map the exact text of a code to a label; unmatched codes (NULL too) get ``default``.

    Compiles to one ``CASE WHEN`` so it stays inside whole-stage code generation.
    """
    text = _as_text(c)
    expr = None
    for code, label in mapping.items():
        cond = text == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))


def recode_sex(c: Column | str = "TP_SEXO") -> Column:
    """The lake's sex recode: exactly ``'1'`` gives ``'F'``, everything else ``'M'``."""
    return recode(c, {"1": "F"}, default="M")


def sex_code_int(c: Column | str = "TP_SEXO") -> Column:
    """Read a text code as a whole number: surrounding white space ignored, leading
    zeros allowed, anything else NULL (never a failed run)."""
    text = F.regexp_replace(_as_text(c), r"^\s+|\s+$", "")
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
