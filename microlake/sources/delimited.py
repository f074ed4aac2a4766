"""Delimited text in the dialects the lake receives, read with ``spark.read.csv``.

Three presets cover the inputs:

* census files: ``|`` separated, Latin-1, header line;
* exam scores and generic lists: ``;`` separated, UTF-8, header line;
* clinical measures: ``,`` separated, no header, columns named ``_c0``...

Schemas may be inferred (two passes over the input, types depend on the data)
or declared (one pass, stable types).  Declared schemas are what the jobs use:
inference turns a code column holding ``' 1'`` into a double and loses the
exact text the recodes depend on.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Spellings of the Latin-1 charset seen in job configurations; Spark only
# accepts the canonical Java name.
_CHARSET_ALIASES = {
    "latin1": "ISO-8859-1",
    "latin-1": "ISO-8859-1",
    "l1": "ISO-8859-1",
    "iso8859-1": "ISO-8859-1",
    "iso-8859-1": "ISO-8859-1",
    "iso_8859_1": "ISO-8859-1",
    "cp819": "ISO-8859-1",
    "utf8": "UTF-8",
    "utf-8": "UTF-8",
}


class HeaderMismatchError(ValueError):
    """Raised when files read together disagree on their header line."""


def normalize_charset(name: str) -> str:
    """Canonical Java charset name for common aliases (``latin1`` -> ``ISO-8859-1``)."""
    return _CHARSET_ALIASES.get(name.strip().lower(), name)


@dataclass(frozen=True)
class Dialect:
    """How a delimited file is written."""

    sep: str = ","
    header: bool = True
    encoding: str = "UTF-8"
    quote: str = '"'
    escape: str = "\\"
    timestamp_ntz_format: str | None = None
    options: dict = field(default_factory=dict)

    def with_options(self, **options) -> "Dialect":
        return replace(self, options={**self.options, **options})

    def reader_options(self) -> dict:
        opts = {
            "sep": self.sep,
            "header": str(self.header).lower(),
            "encoding": normalize_charset(self.encoding),
            "quote": self.quote,
            "escape": self.escape,
        }
        if self.timestamp_ntz_format:
            opts["timestampNTZFormat"] = self.timestamp_ntz_format
        opts.update(self.options)
        return opts


# Census microdata: pipe-separated Latin-1 with a header; quoted fields use
# doubled quotes; load timestamps carry microseconds.
CENSUS_PIPE_LATIN1 = Dialect(
    sep="|",
    header=True,
    encoding="ISO-8859-1",
    escape='"',
    timestamp_ntz_format="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
)
# Exam scores and generic lists: semicolon-separated UTF-8 with a header.
SEMICOLON_UTF8 = Dialect(
    sep=";", header=True, encoding="UTF-8", escape='"',
    timestamp_ntz_format="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
)
# Clinical measures: comma-separated, no header, columns by position.
COMMA_HEADERLESS = Dialect(sep=",", header=False, encoding="UTF-8", escape='"')


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    dialect: Dialect,
    schema: StructType | str | None = None,
    strict_header: bool = False,
) -> DataFrame:
    """Scan delimited text.

    ``schema`` (a ``StructType`` or DDL string) skips inference and fixes the
    types.  Columns are matched by position; with ``strict_header`` every
    file's header must name the schema's columns in order, so a folder whose
    files disagree fails instead of being silently misread.
    """
    reader = spark.read.options(**dialect.reader_options())
    if schema is not None:
        reader = reader.schema(schema)
        if strict_header and dialect.header:
            reader = reader.option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
        if strict_header and dialect.header:
            reader = reader.option("enforceSchema", "false")
    return reader.csv(path)


def file_headers(spark: SparkSession, path: str | list[str], dialect: Dialect) -> DataFrame:
    """``file, names``: the column names in the first line of every file under ``path``, read in one job."""
    text = spark.read.option("encoding", normalize_charset(dialect.encoding)).text(path)
    starts = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")

    def first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None  # the lines of a file follow each other
        for batch in batches:
            for at in np.flatnonzero(pc.not_equal(batch["file"], pa.concat_arrays([pa.array([seen], pa.string()), batch["file"][:-1]])).fill_null(True)):
                names = next(csv.reader([batch["value"][int(at)].as_py()], delimiter=dialect.sep, quotechar=dialect.quote), [])
                yield pa.RecordBatch.from_arrays([batch["file"].slice(int(at), 1), pa.array([names], pa.list_(pa.string()))], ["file", "names"])
            seen = batch["file"][-1].as_py()

    return starts.where("start = 0 and value <> ''").select("file", "value").mapInArrow(first_lines, "file string, names array<string>")


def read_by_header(spark: SparkSession, path: str | list[str], dialect: Dialect, schema: StructType | str) -> DataFrame:
    """Scan delimited files whose own headers say which column is which, in any case.

    The columns of ``schema`` come first, typed as it says and NULL in files that lack
    them or hold another type's text; every other column of any file follows as text.  All files are read in
    one scan.  Where their headers differ, each row is joined with its file's header; no file name passes the driver.
    """
    types = {f.name: f.dataType for f in spark.createDataFrame([], schema).schema}
    headers = file_headers(spark, path, dialect)
    layouts = [r[0] for r in headers.select("names").distinct().collect()]  # one per layout, not per file
    spelled = {n.upper() for n in types}
    for name in (n for layout in sorted(layouts) for n in layout):
        if name.upper() not in spelled:
            spelled.add(name.upper())
            types[name] = StringType()
    width = max(map(len, layouts), default=0)
    if not width:
        return spark.createDataFrame([], StructType([StructField(n, t) for n, t in types.items()]))
    by_place = StructType([StructField(f"_{i}", StringType()) for i in range(width)])
    rows = spark.read.options(**dialect.reader_options()).schema(by_place).csv(path)
    if len(layouts) == 1:
        names = [n.upper() for n in layouts[0]]
        pick = lambda name: F.col(f"_{names.index(name.upper())}") if name.upper() in names else F.lit(None)
    else:
        places = [F.array_position(F.transform("names", F.upper), n.upper()).cast("int").alias(f"_at{i}") for i, n in enumerate(types)]
        rows = rows.withColumn("_file", F.col("_metadata.file_path")).join(headers.select(F.col("file").alias("_file"), *places), "_file")
        fields, order = F.array(*(f"_{i}" for i in range(width))), list(types)
        pick = lambda name: F.get(fields, F.col(f"_at{order.index(name)}") - 1)
    return rows.select(*(pick(name).try_cast(kind).alias(name) for name, kind in types.items()))


def read_pipe_latin1(spark: SparkSession, path, schema=None, strict_header: bool = False) -> DataFrame:
    """Census dialect: ``|`` separated Latin-1 text with a header."""
    return read_delimited(spark, path, CENSUS_PIPE_LATIN1, schema, strict_header)


def read_semicolon(spark: SparkSession, path, schema=None, strict_header: bool = False) -> DataFrame:
    """``;`` separated UTF-8 text with a header."""
    return read_delimited(spark, path, SEMICOLON_UTF8, schema, strict_header)


def read_headerless(spark: SparkSession, path, schema=None) -> DataFrame:
    """``,`` separated text without a header; columns are ``_c0``, ``_c1``, ..."""
    return read_delimited(spark, path, COMMA_HEADERLESS, schema)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Scan the Parquet output of an earlier stage (schema from the file footers)."""
    return spark.read.parquet(path)
