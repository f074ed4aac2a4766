"""Landed raw lines against a brute-force Python parser of the same bytes."""

import pytest

from microlake.plans import landing
from microlake.sources.landed import STUDENT_HEADER, headers_differing_from_first, parse_landed_lines
from tests.helpers import assert_same_rows, spark_rows


def split_fields(text, sep="|"):
    """Fields of one line: quoted fields may hold the separator, '""' is one quote."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            i += 1
            buf = []
            while i < n:
                if text[i] == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(text[i])
                i += 1
            j = text.find(sep, i)
            rest = text[i:] if j < 0 else text[i:j]
            fields.append("".join(buf) + rest)
        else:
            j = text.find(sep, i)
            fields.append(text[i:] if j < 0 else text[i:j])
        if j < 0:
            break
        i = j + 1
    return [f if f != "" else None for f in fields]


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r.file_uri, []).append((r.line_no, bytes(r.line).decode("latin-1")))
    out = []
    for uri, lines in files.items():
        lines = [(no, t[:-1] if t.endswith("\r") else t) for no, t in sorted(lines)]
        names = lines[0][1].split("|")
        for no, text in lines[1:]:
            if text == "":
                continue
            fields = split_fields(text)
            rec = dict(zip(names, fields))
            out.append((uri, no, *[rec.get(c) for c in STUDENT_HEADER]))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, spark, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, spark.read.parquet(f"{path}/landing_lines.parquet").collect()


def test_parse_matches_brute_force(spark, lines):
    path, rows = lines
    assert_same_rows(spark_rows(landing.parse_landed_student_lines(spark, path)), brute_force(rows))


def test_header_mismatch(spark, lines):
    path, rows = lines
    want = []
    for r in rows:
        if r.line_no == 1:
            h = bytes(r.line).decode("latin-1")
            h = h[:-1] if h.endswith("\r") else h
            if h != "|".join(STUDENT_HEADER):
                want.append((r.file_uri, h))
    assert want, "the tables hold files with another header"
    assert_same_rows(spark_rows(landing.landed_header_mismatch(spark, path)), want)


def test_edge_lines(spark):
    # Made-up landed lines: reordered header, CR endings, quotes, short and long rows.
    raw = [
        ("f1", 1, b"ID_ALUNO|CO_CURSO|TP_SEXO|NO_ALUNO|NU_IDADE\r"),
        ("f1", 2, b'1|10|1|"Silva|Jr"|20\r'),
        ("f1", 3, b"\r"),
        ("f1", 4, b'2|11|2|"He said ""hi"""|\r'),
        ("f1", 5, b"3|12"),
        ("f1", 6, b"4|13|9|Jos\xe9|30|extra|more"),
        ("f1", 7, b" "),
    ]
    df = spark.createDataFrame(raw, "file_uri string, line_no bigint, line binary")
    got = {r.line_no: r for r in parse_landed_lines(df).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7]
    assert (got[2].NO_ALUNO, got[2].TP_SEXO, got[2].NU_IDADE) == ("Silva|Jr", "1", "20")
    assert got[4].NO_ALUNO == 'He said "hi"' and got[4].NU_IDADE is None
    assert (got[5].CO_CURSO, got[5].TP_SEXO, got[5].NO_ALUNO) == ("12", None, None)
    assert got[6].NO_ALUNO == "José" and got[6].NU_IDADE == "30"
    assert got[7].ID_ALUNO == " "
    assert headers_differing_from_first(df).count() == 0


def _write_raw_files(rows, folder):
    """Write each landed file's lines back to a raw file (lines joined by newlines)."""
    import os

    files = {}
    for r in rows:
        files.setdefault(r.file_uri, []).append((r.line_no, bytes(r.line)))
    names = {}
    for i, (uri, lines) in enumerate(sorted(files.items())):
        name = os.path.join(folder, f"part-{i:03d}.CSV")
        with open(name, "wb") as fh:
            fh.write(b"\n".join(line for _, line in sorted(lines)) + b"\n")
        names[f"file:{name}"] = uri
    return names


def test_raw_files_read_back_line_by_line(spark, lines, tmp_path):
    from microlake.sources.landed import list_files, read_line_files

    path, rows = lines
    names = _write_raw_files(rows, str(tmp_path))
    got = read_line_files(list_files(spark, str(tmp_path))).collect()
    back = [(names[r.file_uri], r.line_no, bytes(r.line)) for r in got]
    want = [(r.file_uri, r.line_no, bytes(r.line)) for r in rows]
    assert sorted(back) == sorted(want)


def test_raw_landed_stream_matches_batch_parse(spark, lines, tmp_path):
    from microlake.streaming import students as student_streams

    path, rows = lines
    landing = tmp_path / "landing"
    landing.mkdir()
    names = _write_raw_files(rows, str(landing))
    target, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    student_streams.run_raw_landed_ingest(spark, str(landing), target, ck, files_per_trigger=7).awaitTermination()
    got = [(names[r[0]], *r[1:]) for r in spark_rows(student_streams.read_landed(spark, target))]
    assert_same_rows(got, brute_force(rows))
