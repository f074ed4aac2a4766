"""Parquet replacement, catalog registration and snapshot merges."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from microlake.plans.census import course_versions, current_enrolment_rows, merge_enrolment_load, publish_course_loads, with_sex_recode
from microlake.sinks import Lake, OverlapError, SnapshotTable, paths_overlap, register_table, write_parquet
from tests.helpers import assert_same_rows, spark_rows


def test_paths_overlap():
    assert paths_overlap("/a/b", "/a/b/c.parquet")
    assert paths_overlap("file:///a/b/", "/a/b")
    assert paths_overlap("/a/b/c", "/a/b")
    assert not paths_overlap("/a/bc", "/a/b")
    assert not paths_overlap("s3a://x/a", "/a")


def test_overwrite_refuses_its_own_input(spark, tmp_dir):
    target = f"{tmp_dir}/t"
    spark.range(5).write.parquet(target)
    df = spark.read.parquet(target)
    with pytest.raises(OverlapError):
        write_parquet(df.where("id > 1"), target)
    with pytest.raises(OverlapError):
        write_parquet(df, f"{target}/inner")
    assert spark.read.parquet(target).count() == 5
    write_parquet(spark.range(3), target)
    assert spark.read.parquet(target).count() == 3


def test_a_target_beside_a_single_input_file_is_allowed(spark, tmp_dir):
    spark.range(5).coalesce(1).write.parquet(f"{tmp_dir}/parts")
    (part,) = (p for p in os.listdir(f"{tmp_dir}/parts") if p.endswith(".parquet"))
    os.makedirs(f"{tmp_dir}/lake")
    os.rename(f"{tmp_dir}/parts/{part}", f"{tmp_dir}/lake/a.parquet")
    df = spark.read.parquet(f"{tmp_dir}/lake/a.parquet")
    write_parquet(df, f"{tmp_dir}/lake/b")
    assert spark.read.parquet(f"{tmp_dir}/lake/b").count() == 5
    for target in ("lake/a.parquet", "lake"):
        with pytest.raises(OverlapError):
            write_parquet(df, f"{tmp_dir}/{target}")


def test_register_refreshes_and_recreates(spark, tmp_dir):
    path = f"{tmp_dir}/courses"
    write_parquet(spark.range(4).withColumn("name", F.lit("a")), path)
    register_table(spark, "test_courses", path)
    assert spark.table("test_courses").count() == 4
    write_parquet(spark.range(6).withColumn("name", F.lit("b")), path)
    register_table(spark, "test_courses", path)
    assert spark.table("test_courses").count() == 6
    write_parquet(spark.range(2).withColumn("name", F.lit("c")).withColumn("extra", F.lit(1)), path)
    register_table(spark, "test_courses", path)
    assert spark.table("test_courses").columns == ["id", "name", "extra"]
    assert spark.sql("SELECT sum(extra) FROM test_courses").first()[0] == 2
    spark.sql("DROP TABLE test_courses")
    assert spark.read.parquet(path).count() == 2  # dropping the name kept the data


def test_enrolment_merge_is_order_and_split_independent(spark, data_dir, tmp_dir):
    students = spark.read.parquet(f"{data_dir}/odd/census_students.parquet")
    want = spark_rows(current_enrolment_rows(with_sex_recode(students)))
    loads = students.withColumn("_load", (F.abs(F.hash("ID_ALUNO", "NU_IDADE", "DT_CARGA")) % 3)).cache()
    order = [2, 0, 1]
    random.Random(5).shuffle(order)
    table = SnapshotTable(spark, f"{tmp_dir}/enrolments")
    for i in order:
        merge_enrolment_load(table, loads.where(F.col("_load") == i).drop("_load"), tag=f"load-{i}")
    merge_enrolment_load(table, loads.where(F.col("_load") == order[0]).drop("_load"), tag=f"load-{order[0]}")
    assert_same_rows(spark_rows(table.read()), want)
    # Applying a load again under a new name changes nothing either.
    merge_enrolment_load(table, loads.where(F.col("_load") == 1).drop("_load"), tag="again")
    assert_same_rows(spark_rows(table.read()), want)


def test_student_quarantine_splits_every_row(spark, data_dir, tmp_dir):
    from microlake.plans.census import processed_students, quarantine_students, quarantined_students

    path = f"{data_dir}/odd"
    students = spark.read.parquet(f"{path}/census_students.parquet")
    courses = spark.read.parquet(f"{path}/census_courses.parquet")
    counts = quarantine_students(spark, students, courses, f"{tmp_dir}/checks").first()
    assert counts.passing + counts.failing == students.count()
    assert processed_students(spark, f"{tmp_dir}/checks").columns == students.columns
    bad = quarantined_students(spark, f"{tmp_dir}/checks")
    assert bad.columns == students.columns + ["reason"] and bad.count() == counts.failing


def test_register_never_replaces_a_managed_table(spark, tmp_dir):
    spark.sql("DROP TABLE IF EXISTS test_managed")
    spark.range(3).write.saveAsTable("test_managed")
    path = f"{tmp_dir}/other"
    write_parquet(spark.range(5), path)
    with pytest.raises(ValueError):
        register_table(spark, "test_managed", path)
    assert spark.table("test_managed").count() == 3
    spark.sql("DROP TABLE test_managed")


COURSE = ("CO_CURSO bigint, NO_CURSO string, QT_VAGAS int, DT_CARGA timestamp_ntz")


def _course_loads(spark, *rows):
    return spark.createDataFrame([(c, n, s, dt.datetime(2020, 1, d, h)) for c, n, s, d, h in rows], COURSE)


def test_course_versions_stay_readable_and_late_loads_replace_nothing_newer(spark, tmp_dir):
    first = _course_loads(spark, (1, "a", 10, 1, 0), (1, "A", 10, 1, 5), (2, "b", None, 1, 0), (1, "A", 10, 3, 0), (2, "b", 7, 3, 0), (2, "b", 7, 3, 0))
    lake = Lake(spark, tmp_dir)
    table = publish_course_loads(first, lake, "course_test")
    days = lambda: [(r.version_day.day, *r[1:]) for r in course_versions(table).orderBy("version_day").collect()]
    assert days() == [(1, 2, 10, 2, 0), (3, 2, 17, 0, 1)]
    publish_course_loads(first, lake, "course_test")
    assert table.current_version() == 1
    publish_course_loads(first.union(_course_loads(spark, (1, "old", 1, 2, 0), (3, "c", 5, 2, 0), (3, "c", 6, 4, 0))), lake, "course_test")
    content = lambda version=None: sorted(tuple(r[:3]) for r in table.read(version).collect())
    assert content() == [(1, "A", 10), (2, "b", 7), (3, "c", 6)]
    assert content(0) == [(1, "A", 10), (2, "b", None)] and content(1) == [(1, "A", 10), (2, "b", 7)]
    assert spark.sql("SELECT sum(QT_VAGAS) FROM course_test").first()[0] == 23


def test_a_small_load_writes_only_its_changes(spark, tmp_dir):
    table = SnapshotTable(spark, tmp_dir, compact_after=2)
    order = [F.desc("at")]
    rows = lambda *r: spark.createDataFrame(r, "k int, at int, v string")
    table.merge(spark.range(1000).select(F.col("id").cast("int").alias("k"), F.lit(5).alias("at"), F.lit("a").alias("v")), ["k"], order)
    table.merge(rows((1, 9, "new"), (2, 1, "old"), (2000, 1, "more"), (None, 1, "no key")), ["k"], order, tag="second")
    assert table.changed_rows().count() == 3
    assert table.merge(rows((1, 99, "again")), ["k"], order, tag="second") is None
    table.upsert(rows((3, 0, "upsert")), ["k"])
    table.merge(rows((4, 6, "whole")), ["k"], order)
    assert table.whole_path() and table.read().count() == 1002
    assert {r.k: r.v for r in table.read().where("v <> 'a'").collect()} == {1: "new", 2000: "more", None: "no key", 3: "upsert", 4: "whole"}
    assert table.read(1).where("v = 'upsert'").isEmpty()


def test_a_load_finds_its_stored_rows_before_versions_are_ranked(spark, tmp_dir, monkeypatch):
    plans, add = [], SnapshotTable._add

    def seen(self, entry, rows, keys, tag):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return add(self, entry, rows, keys, tag)

    monkeypatch.setattr(SnapshotTable, "_add", seen)
    table = SnapshotTable(spark, tmp_dir)
    for load in (
        [(1, 5, "a"), (2, 5, "a"), (3, 5, "a"), (None, 5, "a")],
        [(1, 9, "b"), (None, 7, "b"), (4, 1, "b")],
        [(1, 7, "beats only the replaced row"), (None, 6, "so does this"), (2, 6, "c"), (2, 8, "c twice"), (4, 1, "equal")],
    ):
        table.merge(spark.createDataFrame(load, "k int, at int, v string"), ["k"], [F.desc("at")])
    assert {r.k: r.v for r in table.read().collect()} == {1: "b", 2: "c twice", 3: "a", None: "b", 4: "b"}
    assert table.read().count() == 5 and table.changed_rows().count() == 4
    below = plans[-1].partition("LeftSemi")[2]
    assert below and "Window" not in below


def test_a_write_that_fails_leaves_the_last_version(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    lake.publish("half_written", spark.range(5))
    fail = F.udf(lambda i: 1 // (i - 90), "bigint")
    with pytest.raises(Exception):
        lake.publish("half_written", spark.range(100).select(fail("id").alias("id")))
    assert spark.table("half_written").count() == 5 and Lake(spark, tmp_dir).table("half_written").read().count() == 5
