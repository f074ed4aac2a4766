"""Table-level building blocks composed from DataFrame operations."""

from microlake.operators.columns import (
    cast_columns,
    format_amount,
    parse_decimal_comma_column,
    parse_json_map,
    preview,
    recode_column,
    replace_pattern_column,
    scale_column,
    sum_map_values,
)
from microlake.operators.latest import distinct_rows, latest_per_key, total_order
from microlake.operators.ordering import global_running_totals
from microlake.operators.profile import (
    correlation_pairs,
    describe_columns,
    describe_schema,
    profile_columns,
    table_shape,
)

__all__ = [
    "cast_columns",
    "format_amount",
    "parse_decimal_comma_column",
    "parse_json_map",
    "preview",
    "recode_column",
    "replace_pattern_column",
    "scale_column",
    "sum_map_values",
    "correlation_pairs",
    "describe_columns",
    "describe_schema",
    "distinct_rows",
    "global_running_totals",
    "latest_per_key",
    "profile_columns",
    "table_shape",
    "total_order",
]
