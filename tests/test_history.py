"""Census archives of several years as one student table, cohorts and status periods."""

import csv
import datetime as dt
import io
import random
import re
import zipfile
from collections import Counter

import pytest

from microlake.plans import census, history
from microlake.plans.lake import lake_table
from microlake.session import workspace
from microlake.sinks import Lake, SnapshotTable


def plain_lines(archive_id, content):
    """Student lines of one archive, read without Spark."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = {e: [n for n in archive.namelist() if re.fullmatch(rf"([^/]+/)?dados/SUP_{e}_\d{{4}}\.CSV", n) and not n.startswith("../")]
                 for e in ("ALUNO", "DOCENTE", "CURSO")}
        if not all(names.values()):
            return
        text = archive.read(min(names["ALUNO"])).decode("latin-1")
    except zipfile.BadZipFile:
        return
    header, *lines = (next(csv.reader([x.rstrip("\r")], delimiter="|"), []) for x in text.split("\n"))
    for line in filter(None, lines):
        row = {k: v or None for k, v in zip(header, line)}
        yield archive_id, *(
            ("F" if row.get(n) == "1" else "M") if n == "TP_SEXO" else row.get(n) if t == "string" or row.get(n) is None else int(row[n])
            for n, t in history.HISTORY_TYPES.items())


def plain_cohorts(rows):
    at = {n: i + 1 for i, n in enumerate(history.HISTORY_TYPES)}
    years = sorted({r[at["NU_ANO_CENSO"]] for r in rows})
    status, entry = {}, {}
    for r in rows:
        key, year = (r[at["ID_ALUNO"]], r[at["CO_CURSO"]]), r[at["NU_ANO_CENSO"]]
        known = status.setdefault(key, {})
        known[year] = min(known.get(year, 99), r[at["TP_SITUACAO"]])
        if r[at["NU_ANO_INGRESSO"]] == year:
            entry[key] = min(entry.get(key, year), year)
    counts = Counter()
    for key, first in entry.items():
        for year in years:
            if year >= first:
                last = max(y for y in status[key] if y <= year)
                kind = {2: "in", 3: "in", 4: "out", 5: "out", 6: "done", 7: "dead"}[status[key][last]]
                counts[key[1], first, year, kind] += 1
    return {k[:3]: tuple(counts[*k[:3], s] for s in ("in", "out", "done", "dead")) for k in counts}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_and_cohorts_equal_a_plain_reading(spark, data_dir, folder):
    lake_dir = f"{data_dir}/{folder}"
    loaded = history.load_census_history(spark, lake_dir)
    want = [r for a in lake_table(spark, lake_dir, "archive_files").collect() for r in plain_lines(a.archive_id, a.content)]
    assert want and loaded.columns == ["archive_id", *history.HISTORY_TYPES]
    assert Counter(map(tuple, loaded.collect())) == Counter(want)
    cohorts = history.follow_cohorts(loaded).collect()
    assert {tuple(r[:3]): (r.n_enrolled, r.n_dropped, r.n_graduated, r.n_deceased) for r in cohorts} == plain_cohorts(want)
    assert all(sum(r[4:8]) == r.n_entrants for r in cohorts)


def plain_leavers(rows, area):
    at = {n: i + 1 for i, n in enumerate(history.HISTORY_TYPES)}
    status = {}
    for r in rows:
        student, course, year, s = (r[at[n]] for n in ("ID_ALUNO", "CO_CURSO", "NU_ANO_CENSO", "TP_SITUACAO"))
        if None not in (student, course, year, s):
            courses = status.setdefault(student, {})
            known = courses.setdefault(course, {})
            known[year] = min(known.get(year, 99), s)
    found = {}
    for courses in status.values():
        for course, known in courses.items():
            left = [y for y, s in known.items() if s in (4, 5)]
            if left:
                later = [(y, c) for c, k in courses.items() for y, s in k.items() if c != course and s in (2, 3, 6) and y >= min(left)]
                to = area.get(min(later)[1], "unknown") if later else "none"
                found.setdefault((area.get(course, "unknown"), to), []).append(min(later)[0] - min(left) if later else None)
    return {k: (len(v), None if None in v else sum(v) / len(v)) for k, v in found.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leavers_and_refresh_report_equal_a_plain_reading(spark, data_dir, folder):
    lake_dir = f"{data_dir}/{folder}"
    archives = lake_table(spark, lake_dir, "archive_files").collect()
    lines = {a.archive_id: list(plain_lines(a.archive_id, a.content)) for a in archives}
    latest = {}
    for c in lake_table(spark, lake_dir, "census_courses").collect():
        latest[c.CO_CURSO] = max(latest.get(c.CO_CURSO, (c.DT_CARGA, "")), (c.DT_CARGA, c.CO_CINE_ROTULO[:2]))
    want = plain_leavers([r for rows in lines.values() for r in rows], {k: v[1] for k, v in latest.items()})
    got = {(r.from_area, r.to_area): (r.n_leavings, r.mean_years) for r in history.trace_course_leavers(spark, lake_dir).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)

    report = {(r.archive_id, r.dataset): r for r in census.refresh_lake_from_archives(spark, lake_dir).collect()}
    assert len(report) == 3 * len(archives)
    sex = list(history.HISTORY_TYPES).index("TP_SEXO") + 1
    for archive_id, rows in lines.items():
        r = report[archive_id, "students"]
        assert (r.n_rows, r.n_female) == ((len(rows), sum(x[sex] == "F" for x in rows)) if rows else (None, None))
    assert spark.table("census_students").count() == sum(map(len, lines.values()))


def zipped(students: bytes, *others: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("Censo 2019/dados/SUP_ALUNO_2019.CSV", students)
        for name in others:
            z.writestr(f"Censo 2019/dados/SUP_{name}_2019.CSV", "A|B\n1|2\n")
    return out.getvalue()


def test_landing_keeps_bytes_rejects_bad_archives_and_is_replaced(spark, tmp_dir):
    students = b'ID_ALUNO|NOVA|NO_ALUNO|TP_SEXO\r\n1|x|"A|B"|1\r\n2||Jos\xe9 "Z"\r\n'
    whole = zipped(students, "DOCENTE", "CURSO")
    rows = [(1, whole), (2, whole[:-60]), (3, zipped(students, "CURSO")), (4, None)]
    archives = spark.createDataFrame(rows, "archive_id bigint, content binary")
    lake = Lake(spark, tmp_dir)
    table = history.load_history(archives, lake, "history_test")
    got = {r.ID_ALUNO: (r.NOVA, r.NO_ALUNO, r.TP_SEXO, r.CO_CURSO) for r in table.collect()}
    assert got == {1: ("x", "A|B", "F", None), 2: (None, 'José "Z"', "M", None)}
    landed = spark.read.parquet(f"{tmp_dir}/landing/history_test")
    assert b"".join(r.content for r in landed.where("dataset = 'students'").orderBy("part").collect()) == students
    assert {r.archive_id for r in landed.where("dataset = 'rejected'").collect()} == {2, 3, 4}
    assert history.load_history(archives.where("archive_id > 1"), lake, "history_test").count() == 0
    assert spark.table("history_test").count() == 0
    assert lake.table("history_test").read(version=0).count() == 2


def test_a_later_session_finds_the_tables(spark, tmp_dir):
    whole = zipped(b"ID_ALUNO\n7\n", "DOCENTE", "CURSO")
    history.load_history(spark.createDataFrame([(1, whole)], "archive_id bigint, content binary"), Lake(spark, tmp_dir), "lasting_history")
    spark.sql("DROP TABLE lasting_history")  # as if this session's catalog had never known it
    later = spark.newSession()
    assert Lake(later, tmp_dir).open() == ["lasting_history"]
    assert later.sql("SELECT ID_ALUNO FROM lasting_history").collect()[0][0] == 7


def test_late_loads_give_the_same_periods(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    seen = [(1, 1, 2), (1, 2, 3), (1, 3, 2), (1, 4, 2), (2, 1, 2), (2, 1, 6)]
    loads = [(i, 7, day(d), s) for i, d, s in seen]
    random.Random(3).shuffle(loads)
    table = SnapshotTable(spark, workspace(spark, "periods"))
    for row in [*loads, loads[0]]:
        load = spark.createDataFrame([row], "ID_ALUNO bigint, CO_CURSO bigint, DT_CARGA timestamp_ntz, TP_SITUACAO int")
        history.merge_status_load(table, load)
    got = {(r.ID_ALUNO, r.valid_from.day, r.valid_to and r.valid_to.day, r.TP_SITUACAO) for r in history.status_periods(table.read()).collect()}
    assert got == {(1, 1, 2, 2), (1, 2, 3, 3), (1, 3, None, 2), (2, 1, None, 2)}
