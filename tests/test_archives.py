"""Real ZIP archives built here: listing, routing and landing of members."""

import zipfile

import pytest
from pyspark.sql import functions as F

from microlake.plans import census
from microlake.plans.census import convert_members, refresh_lake
from microlake.sinks import Lake

STUDENTS = "ID_ALUNO|CO_CURSO\n1|10\n2|11\n".encode("latin-1")
FACULTY = "ID_DOCENTE|NO_DOCENTE\n5|In\xeas\n".encode("latin-1")
COURSES = "CO_CURSO|NO_CURSO\n10|Educa\xe7\xe3o\n".encode("latin-1")


def make_zip(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            if name.endswith("/"):
                zf.writestr(zipfile.ZipInfo(name), b"")
            else:
                zf.writestr(name, data)


@pytest.fixture()
def archives(tmp_path):
    src = tmp_path / "zips"
    src.mkdir()
    make_zip(src / "a.zip", {
        "Educação_2019/": b"",
        "Educação_2019/dados/SUP_ALUNO_2019.CSV": STUDENTS,
        "Educação_2019/dados/SUP_DOCENTE_2019.CSV": FACULTY,
        "Educação_2019/dados/SUP_CURSO_2019.CSV": COURSES,
        "Educação_2019/notes.txt": b"ignored",
    })
    make_zip(src / "b.zip", {  # no top folder, same member names as a.zip
        "dados/SUP_ALUNO_2019.CSV": STUDENTS,
        "dados/SUP_DOCENTE_2019.CSV": FACULTY,
        "dados/SUP_CURSO_2019.CSV": COURSES,
    })
    make_zip(src / "c.zip", {  # lacks faculty; an unsafe name and a lower-case extension
        "x/dados/SUP_ALUNO_2019.CSV": STUDENTS,
        "x/dados/SUP_CURSO_2019.csv": COURSES,
        "../dados/SUP_DOCENTE_2019.CSV": FACULTY,
    })
    return tmp_path


def _census_text(header, rows):
    return ("|".join(header) + "\n" + "".join("|".join(r) + "\n" for r in rows)).encode("latin-1")


def test_refresh_from_archives_registers_three_tables(spark, tmp_path):
    from microlake.plans.census import refresh_census_lake
    from microlake.plans.lake import COURSES_SCHEMA, FACULTY_SCHEMA, STUDENTS_SCHEMA

    def names(schema):
        return [c.split()[0] for c in schema.split(", ")]

    # Made-up census rows, including dirty sex codes and an accented name.
    students = _census_text(names(STUDENTS_SCHEMA), [
        ["1", "10", "100", "2019", "Jo\xe3o", "1", "20", "1", "2", "1", "1", "SP", "2020-02-01 10:00:00.000001"],
        ["2", "10", "100", "2019", "Ana", " 1", "21", "1", "2", "0", "2", "sp", "2020-02-01 10:00:00"],
        ["3", "11", "", "2018", "Rui", "", "", "0", "6", "0", "", "", "2020-05-01 00:00:00"],
    ])
    faculty = _census_text(names(FACULTY_SCHEMA), [
        ["5", "100", "2019", "In\xeas", "2", "40", "5", "1", "0", "2020-02-01 00:00:00"],
    ])
    courses = _census_text(names(COURSES_SCHEMA), [
        ["10", "100", "Educa\xe7\xe3o", "0113P01", "Educa\xe7\xe3o", "2", "1", "50", "3550308", "2020-02-01 00:00:00"],
        ["11", "100", "Direito", "0421D01", "Neg\xf3cios", "", "2", "", "3550308", "2020-02-01 00:00:00"],
    ])
    src = tmp_path / "zips"
    src.mkdir()
    make_zip(src / "census.zip", {
        "Microdados 2019/dados/SUP_ALUNO_2019.CSV": students,
        "Microdados 2019/dados/SUP_DOCENTE_2019.CSV": faculty,
        "Microdados 2019/dados/SUP_CURSO_2019.CSV": courses,
        "Microdados 2019/dados/SUP_IES_2019.CSV": b"ignored",
    })
    make_zip(src / "partial.zip", {"dados/SUP_ALUNO_2019.CSV": students})
    counts = dict(refresh_census_lake(spark, str(src / "*.zip"), str(tmp_path / "lake")).collect())
    assert counts == {"students": 3, "faculty": 1, "courses": 2}
    first = sorted(tuple(r) for r in spark.table("census_students").collect())
    # A rerun into the same root replaces everything and leaves the same tables.
    again = dict(refresh_census_lake(spark, str(src / "*.zip"), str(tmp_path / "lake")).collect())
    assert again == counts
    assert sorted(tuple(r) for r in spark.table("census_students").collect()) == first
    got = {r.ID_ALUNO: r for r in spark.table("census_students").collect()}
    assert (got[1].TP_SEXO, got[2].TP_SEXO, got[3].TP_SEXO) == ("F", "M", "M")
    assert got[1].NO_ALUNO == "João" and got[3].CO_IES is None
    assert str(got[1].DT_CARGA) == "2020-02-01 10:00:00.000001"
    assert spark.table("census_courses").where("CO_CINE_ROTULO = '0113P01'").count() == 1
    # Once the only complete archive has lost a member, nothing lands and no old row is left behind.
    make_zip(src / "census.zip", {"dados/SUP_ALUNO_2019.CSV": students, "dados/SUP_DOCENTE_2019.CSV": faculty})
    assert set(dict(refresh_census_lake(spark, str(src / "*.zip"), str(tmp_path / "lake")).collect()).values()) == {0}
    assert all(spark.table(f"census_{name}").isEmpty() for name in counts)
    assert spark.table("census_students").columns == ["archive_id", *names(STUDENTS_SCHEMA)]


def test_report_tells_what_became_of_each_archive(spark, tmp_path):
    good = {"Censo São 2019/dados/SUP_ALUNO_2019.CSV": b"id_aluno|tp_sexo\r\n1|1\r\n\r\n1|1\r\n2| 1",
            "Censo São 2019/dados/SUP_DOCENTE_2019.CSV": b"", "Censo São 2019/dados/SUP_CURSO_2019.CSV": COURSES}
    make_zip(tmp_path / "good.zip", good)
    make_zip(tmp_path / "part.zip", {"dados/SUP_ALUNO_2019.CSV": STUDENTS})
    whole = (tmp_path / "good.zip").read_bytes()
    with zipfile.ZipFile(tmp_path / "good.zip") as archive:
        at = archive.infolist()[2].header_offset + 30 + len("Censo São 2019/dados/SUP_CURSO_2019.CSV".encode())
    spoilt = whole[:at] + bytes([whole[at] ^ 255]) + whole[at + 1 :]
    rows = [(1, whole), (2, (tmp_path / "part.zip").read_bytes()), (3, spoilt), (4, whole[:-40]), (5, None)]
    archives = spark.createDataFrame(rows, "archive_id bigint, content binary")
    lake = Lake(spark, f"{tmp_path}/a lake é 100%")
    report = {(r.archive_id, r.dataset): tuple(r[2:]) for r in refresh_lake(archives, lake).collect()}
    assert len(report) == 15
    assert report[1, "students"] == ("landed", len(good["Censo São 2019/dados/SUP_ALUNO_2019.CSV"]), 3, 2)
    assert report[1, "faculty"] == ("landed", 0, 0, 0) and report[1, "courses"] == ("landed", len(COURSES), 1, None)
    assert [report[i, "faculty"] for i in range(2, 6)] == [(s, None, None, None) for s in ("incomplete", "damaged", "unreadable", "unreadable")]
    assert [tuple(r) for r in spark.sql("SELECT ID_ALUNO, TP_SEXO FROM census_students ORDER BY ALL").collect()] == [(1, "F"), (1, "F"), (2, "M")]
    alone = convert_members(spark, f"{lake.root}/landing/census", f"{tmp_path}/alone é %", "students")
    assert alone.count() == 3


def test_a_failed_conversion_leaves_the_last_version(spark, tmp_path, monkeypatch):
    make_zip(tmp_path / "a.zip", {f"dados/SUP_{e}_2019.CSV": t for e, t in (("ALUNO", STUDENTS), ("DOCENTE", FACULTY), ("CURSO", COURSES))})
    refresh = lambda: census.refresh_census_lake(spark, str(tmp_path / "*.zip"), str(tmp_path / "lake"))
    assert dict(refresh().collect()) == {"students": 2, "faculty": 1, "courses": 1}
    whole, fail = census.members_table, F.udf(lambda x: 1 // 0, "int")
    monkeypatch.setattr(census, "members_table", lambda landed, d: whole(landed, d).withColumn("NU_IDADE", fail("archive_id")) if d == "students" else whole(landed, d))
    with pytest.raises(RuntimeError, match="students"):
        refresh()
    assert spark.table("census_students").count() == 2
