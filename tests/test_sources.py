"""Delimited readers on files written here as raw bytes, so a writer cannot hide a
reader bug."""

import pytest

from microlake.sources import (
    SEMICOLON_UTF8,
    normalize_charset,
    read_delimited,
    read_headerless,
    read_pipe_latin1,
    read_semicolon,
)


def _write(path, data: bytes):
    with open(path, "wb") as fh:
        fh.write(data)
    return str(path)


def test_charset_aliases():
    assert normalize_charset("latin1") == "ISO-8859-1"
    assert normalize_charset("UTF8") == "UTF-8"
    assert normalize_charset("windows-1252") == "windows-1252"


def test_semicolon_rows(spark, tmp_path):
    src = _write(tmp_path / "a.csv", b'a;b\n1\n2;x;y\n3;"p;q"\n4;""\n\n5;caf\xc3\xa9\n')
    rows = read_semicolon(spark, src, "a int, b string").collect()
    assert [tuple(r) for r in rows] == [(1, None), (2, "x"), (3, "p;q"), (4, None), (5, "café")]


def test_latin1_pipe_file_keeps_text_exactly(spark, tmp_path):
    src = _write(tmp_path / "s.csv", b"ID|NAME|CODE\n1|Jo\xe3o| 1\n2|In\xeas|01\n")
    rows = read_pipe_latin1(spark, src, "ID bigint, NAME string, CODE string").collect()
    assert [(r.NAME, r.CODE) for r in rows] == [("João", " 1"), ("Inês", "01")]


def test_inferred_types_follow_the_data(spark, tmp_path):
    src = _write(tmp_path / "s.csv", b"ID|CODE\n1|1\n2| 1\n")
    df = read_pipe_latin1(spark, src)
    assert dict(df.dtypes)["CODE"] in ("double", "string")


def test_strict_headers_reject_reordered_files(spark, tmp_path):
    folder = tmp_path / "dir"
    folder.mkdir()
    _write(folder / "1.csv", b"a;b\n1;x\n")
    _write(folder / "2.csv", b"b;a\ny;2\n")
    loose = read_semicolon(spark, str(folder), "a string, b string").collect()
    assert len(loose) == 2
    with pytest.raises(Exception):
        read_delimited(spark, str(folder), SEMICOLON_UTF8, "a string, b string", strict_header=True).collect()


def test_headerless_positions(spark, tmp_path):
    src = _write(tmp_path / "m.csv", b"6,148,,33.6\n1,85,66,\n")
    rows = read_headerless(spark, src, "_c0 int, _c1 int, _c2 int, _c3 double").collect()
    assert [tuple(r) for r in rows] == [(6, 148, None, 33.6), (1, 85, 66, None)]
