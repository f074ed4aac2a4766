"""Column expressions used by the jobs; all are built-in Spark SQL functions."""

from microlake.functions.codes import recode, recode_sex, sex_code_int
from microlake.functions.payloads import (
    payload_entries,
    payload_reason,
    payload_total,
    with_payload_fields,
)
from microlake.functions.text import fits_latin1, normalize_name, squeeze_spaces

__all__ = [
    "recode",
    "recode_sex",
    "sex_code_int",
    "payload_entries",
    "payload_reason",
    "payload_total",
    "with_payload_fields",
    "fits_latin1",
    "normalize_name",
    "squeeze_spaces",
]
