"""Landed raw lines: one row per line of a landed file, bytes as delivered.

The landing table holds ``file_uri``, ``line_no`` (1-based) and ``line``
(binary, no newline).  Parsing happens here rather than through a combined
``spark.read.csv`` of the folder so that each file's own header decides which
field is which: a file that puts ``TP_SEXO`` before ``NO_ALUNO`` is still read
correctly, and files whose header differs can be reported before combining.

Per-file headers are joined back to the lines on ``file_uri``.  The header
side has one row per file; adaptive execution turns the join into a broadcast
when that side is small at run time and splits skewed partitions when one file
holds a large share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header line of landed student files, as the census exports it.
STUDENT_HEADER = ("ID_ALUNO", "CO_CURSO", "NO_ALUNO", "TP_SEXO", "NU_IDADE")


def decode_lines(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """Decode ``line`` bytes to ``text`` (one byte, one character for Latin-1) and drop
    one trailing carriage return."""
    text = F.regexp_replace(F.decode(F.col("line"), encoding), r"\r\z", "")
    return lines.select("file_uri", "line_no", text.alias("text"))


def file_headers(lines: DataFrame, encoding: str = "ISO-8859-1") -> DataFrame:
    """``file_uri, header``: line 1 of every file, decoded."""
    return decode_lines(lines.where(F.col("line_no") == 1), encoding).select(
        "file_uri", F.col("text").alias("header")
    )


def header_mismatches(lines: DataFrame, expected: Sequence[str] = STUDENT_HEADER, sep: str = "|") -> DataFrame:
    """Files whose header line is not exactly the expected one (case-sensitive)."""
    want = sep.join(expected)
    return file_headers(lines).where(F.col("header") != F.lit(want))


def headers_differing_from_first(lines: DataFrame) -> DataFrame:
    """Files whose header differs from the header of the first file (smallest ``file_uri``)."""
    headers = file_headers(lines)
    first = headers.agg(F.min_by("header", "file_uri")).first()[0]
    if first is None:
        return headers.limit(0)
    return headers.where(F.col("header") != F.lit(first))


def parse_landed_lines(
    lines: DataFrame,
    columns: Sequence[str] = STUDENT_HEADER,
    sep: str = "|",
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Split landed lines into text fields named by each file's own header.

    Fields are split on ``sep``; a field starting with ``"`` runs to its closing
    quote and ``""`` inside stands for one quote.  Missing trailing fields and
    empty fields are NULL, extra fields are dropped, text is not trimmed.  The
    header and lines that are empty after decoding are skipped.
    """
    decoded = decode_lines(lines, encoding)
    headers = decoded.where(F.col("line_no") == 1).select(
        "file_uri", F.split(F.col("text"), _escape_regex(sep)).alias("names")
    )
    # fields after the widest header's last have no name in any file
    widest = headers.agg(F.max(F.size("names"))).first()[0] or 1
    body = decoded.where((F.col("line_no") > 1) & (F.col("text") != ""))
    schema = ", ".join(f"f{i} string" for i in range(widest))
    parsed = F.from_csv(
        F.col("text"), schema, {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    )
    # Parse each line once into a column; fields are then picked from it by position.
    split = body.select("file_uri", "line_no", parsed.alias("p")).select(
        "file_uri", "line_no", F.array(*[F.col(f"p.f{i}") for i in range(widest)]).alias("fields")
    )
    joined = split.join(headers, "file_uri", "left")
    out = [F.col("file_uri"), F.col("line_no")]
    for name in columns:
        pos = F.array_position(F.col("names"), name).cast("int")
        out.append(F.when(pos > 0, F.get(F.col("fields"), pos - 1)).alias(name))
    return joined.select(*out)


def _escape_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


LINES_SCHEMA = "file_uri string, line_no bigint, line binary"


def _line_batches(batch_rows: int = 65536, chunk: int = 8 << 20):
    def run(batches):
        import pyarrow as pa

        from microlake.sources.archives import _open_fs

        schema = pa.schema([("file_uri", pa.string()), ("line_no", pa.int64()), ("line", pa.binary())])

        def emit(uri, nos, lines):
            return pa.RecordBatch.from_pydict(
                {"file_uri": [uri] * len(nos), "line_no": nos, "line": lines}, schema=schema
            )

        for batch in batches:
            for uri in batch.column("path").to_pylist():
                fs, path = _open_fs(uri)
                nos, lines, no, rest = [], [], 0, b""
                with fs.open_input_stream(path) as fh:
                    while True:
                        buf = fh.read(chunk)
                        if not buf:
                            break
                        parts = (rest + buf).split(b"\n")
                        rest = parts.pop()
                        for part in parts:
                            no += 1
                            nos.append(no)
                            lines.append(part)
                            if len(nos) >= batch_rows:
                                yield emit(uri, nos, lines)
                                nos, lines = [], []
                if rest:
                    no += 1
                    nos.append(no)
                    lines.append(rest)
                if nos:
                    yield emit(uri, nos, lines)

    return run


def read_line_files(paths: DataFrame) -> DataFrame:
    """Raw lines of landed files: ``file_uri, line_no, line`` for every file in
    ``paths`` (a DataFrame with a ``path`` column, e.g. a ``binaryFile`` listing with
    its content pruned).

    Line numbers are positions within a file, so each file is read by one task,
    streamed in fixed-size chunks (never held whole); files are spread over tasks
    by a hash of their path.
    """
    n = max(1, paths.sparkSession.sparkContext.defaultParallelism)
    return paths.select("path").repartition(n, "path").mapInArrow(_line_batches(), LINES_SCHEMA)


def list_files(spark, folder: str, pattern: str | None = None) -> DataFrame:
    """Paths of the files in ``folder`` (content is not read)."""
    reader = spark.read.format("binaryFile")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(folder).select("path")
