"""Readers: delimited-text dialects, staged Parquet, landed raw lines, ZIP archives."""

from microlake.sources.delimited import (
    CENSUS_PIPE_LATIN1,
    COMMA_HEADERLESS,
    SEMICOLON_UTF8,
    Dialect,
    HeaderMismatchError,
    normalize_charset,
    read_delimited,
    read_headerless,
    read_pipe_latin1,
    read_semicolon,
    read_staged,
)

__all__ = [
    "CENSUS_PIPE_LATIN1",
    "COMMA_HEADERLESS",
    "SEMICOLON_UTF8",
    "Dialect",
    "HeaderMismatchError",
    "normalize_charset",
    "read_delimited",
    "read_headerless",
    "read_pipe_latin1",
    "read_semicolon",
    "read_staged",
]
