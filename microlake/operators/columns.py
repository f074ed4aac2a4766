"""DataFrame-level column operations: each returns a new DataFrame with a column
changed in place or appended, so jobs chain them with ``df.transform``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.functions.codes import recode
from microlake.functions.numbers import format_two_decimals, parse_decimal_comma, replace_pattern, scale
from microlake.functions.payloads import with_payload_fields


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Change column types in place; a value that does not convert becomes NULL
    (``try_cast``), never a failed run under ANSI mode."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def recode_column(df: DataFrame, column: str, mapping: Mapping[str, str], default: str | None = None) -> DataFrame:
    """Replace a code with its label in place (exact text match, else ``default``)."""
    return df.withColumns({column: recode(column, mapping, default)})


def replace_pattern_column(df: DataFrame, column: str, pattern: str, replacement: str, output: str) -> DataFrame:
    """Append ``output``: ``column`` with every regex match replaced."""
    return df.withColumn(output, replace_pattern(column, pattern, replacement))


def parse_decimal_comma_column(df: DataFrame, column: str, output: str) -> DataFrame:
    """Append ``output``: the double parsed from decimal-comma text, keeping the original."""
    return df.withColumn(output, parse_decimal_comma(column))


def scale_column(df: DataFrame, column: str | int, factor: float, output: str) -> DataFrame:
    """Append ``output`` = ``factor`` times a column given by name or zero-based position
    (as a double, so integer columns cannot overflow)."""
    name = df.columns[column] if isinstance(column, int) else column
    return df.withColumn(output, scale(name, factor))


def parse_json_map(df: DataFrame, column: str, output: str) -> DataFrame:
    """Append ``output``: a ``map<string,double>`` of a JSON object of amounts, the last
    value winning for a repeated key; NULL unless the values are numbers or nulls."""
    parsed = with_payload_fields(df, payload=column, reason=None, entries="_json_entries")
    return parsed.withColumn(output, F.map_from_entries("_json_entries")).drop("_json_entries")


def sum_map_values(df: DataFrame, column: str, output: str) -> DataFrame:
    """Append ``output``: the sum of a map's values starting at 0 (an empty map totals
    0; a NULL value makes the total NULL).  No shuffle."""
    total = F.aggregate(F.map_values(column), F.lit(0.0).cast("double"), lambda acc, v: acc + v)
    return df.withColumn(output, total)


def format_amount(df: DataFrame, column: str, output: str, prefix: str = "") -> DataFrame:
    """Append ``output``: ``prefix`` followed by the number with exactly two decimals."""
    text = format_two_decimals(column)
    return df.withColumn(output, F.concat(F.lit(prefix), text) if prefix else text)


def preview(df: DataFrame, n: int = 20, order_by: str | Column | list | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-n sort that keeps
    only ``n`` rows per partition before merging)."""
    if order_by is None:
        return df.limit(n)
    cols = order_by if isinstance(order_by, list) else [order_by]
    return df.orderBy(*cols).limit(n)
