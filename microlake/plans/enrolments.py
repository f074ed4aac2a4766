"""Enrolment analytics over the processed census tables.

Most questions are about *current enrolments* (per student and course, the
latest load; see :func:`microlake.plans.census.current_enrolment_rows`) and
*current courses*.  Joins to the course or institution tables go through
per-course or per-institution aggregates first, so the hot courses (one holds
a tenth of the enrolments) are reduced by partial aggregation before any join
and never become a skewed join key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microlake.functions.codes import sex_code_int
from microlake.functions.text import fits_latin1, normalize_name, squeeze_spaces
from microlake.operators.latest import distinct_rows
from microlake.operators.ordering import global_running_totals
from microlake.operators.profile import profile_columns
from microlake.plans.census import CURRENT_VERSIONS_SQL as _CURRENT_SQL
from microlake.plans.census import CURRENT_ENROLMENTS_SQL, ENROLMENT_KEY, current_course_rows, current_enrolment_rows, with_sex_recode, without_last_tie_break
from microlake.plans.lake import DISTANCE, ENROLLED, STUDENTS_SCHEMA, lake_table
from microlake.session import ensure_checkpoint_dir


def _students(spark, lake_dir):
    return lake_table(spark, lake_dir, "census_students")


def _current(spark, lake_dir):
    """Current enrolments without the columns only used to break exact ties."""
    return current_enrolment_rows(without_last_tie_break(_students(spark, lake_dir)))


def _current_courses(spark, lake_dir):
    return current_course_rows(lake_table(spark, lake_dir, "census_courses"))

def _area_of_courses(spark, lake_dir) -> DataFrame:
    return _current_courses(spark, lake_dir).select(
        "CO_CURSO",
        F.substring("CO_CINE_ROTULO", 1, 2).alias("area_code"),
        F.col("NO_CINE_AREA_GERAL").alias("area_name"),
    )

# Enrolment status code of a student who left the course.
LEFT_COURSE = 4

def students_by_course_sex(students: DataFrame) -> DataFrame:
    """Enrolment rows per course and recoded sex of a processed student table (the
    DataFrame form of the flagship lake SQL)."""
    return students.groupBy("CO_CURSO", F.col("TP_SEXO").alias("sex")).agg(F.count(F.lit(1)).alias("n_students"))

def enrolments_by_institution_status(spark: SparkSession, lake_dir: str) -> DataFrame:
    return (
        _current(spark, lake_dir)
        .groupBy("CO_IES", "TP_SITUACAO")
        .agg(F.count(F.lit(1)).alias("n_enrolments"))
    )

def female_share_by_area(spark: SparkSession, lake_dir: str) -> DataFrame:
    per_course = (
        _current(spark, lake_dir)
        .groupBy("CO_CURSO")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("TP_SEXO") == "1").alias("n_f"),
        )
    )
    return (
        per_course.join(_area_of_courses(spark, lake_dir), "CO_CURSO")
        .groupBy("area_code")
        .agg(
            F.min("area_name").alias("area_name"),
            F.sum("n").alias("n_enrolments"),
            F.sum("n_f").alias("n_female"),
        )
        .withColumn("female_share", F.col("n_female") / F.col("n_enrolments"))
    )

def distance_share_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    per_ies = (
        _current(spark, lake_dir)
        .where(F.col("CO_IES").isNotNull())
        .groupBy("CO_IES")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("TP_MODALIDADE_ENSINO") == DISTANCE).alias("n_d"),
        )
    )
    inst = lake_table(spark, lake_dir, "institutions").select("CO_IES", "SG_UF")
    return (
        per_ies.join(inst, "CO_IES")
        .groupBy("SG_UF")
        .agg(F.sum("n").alias("n_enrolments"), F.sum("n_d").alias("n_distance"))
        .withColumn("distance_share", F.col("n_distance") / F.col("n_enrolments"))
    )

def seat_occupancy_by_course(spark: SparkSession, lake_dir: str) -> DataFrame:
    first_year = (
        _current(spark, lake_dir)
        .where(F.col("IN_INGRESSANTE") == 1)
        .groupBy("CO_CURSO")
        .agg(F.count(F.lit(1)).alias("n_first_year"))
    )
    courses = _current_courses(spark, lake_dir).select("CO_CURSO", "QT_VAGAS")
    n = F.coalesce(F.col("n_first_year"), F.lit(0)).cast("bigint")
    return courses.join(first_year, "CO_CURSO", "left").select(
        "CO_CURSO",
        "QT_VAGAS",
        n.alias("n_first_year"),
        F.when(F.col("QT_VAGAS") != 0, n / F.col("QT_VAGAS")).alias("occupancy"),
    )

def course_seats_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current courses per institution state: courses, seats offered (unknown seats
    count as none) and distance-learning courses."""
    courses = _current_courses(spark, lake_dir).groupBy("CO_IES").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("QT_VAGAS").alias("seats"),
        F.count_if(F.col("TP_MODALIDADE_ENSINO") == DISTANCE).alias("n_d"),
    )
    inst = lake_table(spark, lake_dir, "institutions").select("CO_IES", "SG_UF")
    return (
        courses.join(inst, "CO_IES")
        .groupBy("SG_UF")
        .agg(
            F.sum("n").alias("n_courses"),
            F.coalesce(F.sum("seats"), F.lit(0)).cast("bigint").alias("total_seats"),
            F.sum("n_d").alias("n_distance_courses"),
        )
    )

def dropout_share_by_area(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Share of current enrolments whose status is 'left the course', per knowledge area."""
    per_course = (
        _current(spark, lake_dir)
        .groupBy("CO_CURSO")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("TP_SITUACAO") == LEFT_COURSE).alias("n_left"))
    )
    return (
        per_course.join(_area_of_courses(spark, lake_dir), "CO_CURSO")
        .groupBy("area_code")
        .agg(F.min("area_name").alias("area_name"), F.sum("n").alias("n_enrolments"), F.sum("n_left").alias("n_left"))
        .withColumn("dropout_share", F.col("n_left") / F.col("n_enrolments"))
    )

def _active_per_institution(spark, lake_dir) -> DataFrame:
    return (
        _current(spark, lake_dir)
        .where((F.col("TP_SITUACAO") == ENROLLED) & F.col("CO_IES").isNotNull())
        .groupBy("CO_IES")
        .agg(F.count(F.lit(1)).alias("n_active"))
    )

def rank_institutions_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    inst = lake_table(spark, lake_dir, "institutions").select("SG_UF", "CO_IES")
    counted = inst.join(_active_per_institution(spark, lake_dir), "CO_IES", "left").select(
        "SG_UF", "CO_IES", F.coalesce(F.col("n_active"), F.lit(0)).cast("bigint").alias("n_active")
    )
    w = Window.partitionBy("SG_UF").orderBy(F.col("n_active").desc())
    return counted.withColumn("state_rank", F.rank().over(w).cast("int"))

def student_faculty_ratio(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Distinct actively enrolled students per distinct faculty member, for every
    institution (``ratio`` NULL without faculty)."""
    students = (
        _current(spark, lake_dir)
        .where((F.col("TP_SITUACAO") == ENROLLED) & F.col("CO_IES").isNotNull())
        .select("CO_IES", "ID_ALUNO")
        .distinct()
        .groupBy("CO_IES")
        .agg(F.count(F.lit(1)).alias("n_students"))
    )
    faculty = (
        lake_table(spark, lake_dir, "census_faculty")
        .select("CO_IES", "ID_DOCENTE")
        .distinct()
        .groupBy("CO_IES")
        .agg(F.count(F.lit(1)).alias("n_faculty"))
    )
    inst = lake_table(spark, lake_dir, "institutions").select("CO_IES")
    out = inst.join(students, "CO_IES", "left").join(faculty, "CO_IES", "left")
    n_students = F.coalesce(F.col("n_students"), F.lit(0)).cast("bigint")
    n_faculty = F.coalesce(F.col("n_faculty"), F.lit(0)).cast("bigint")
    return out.select(
        "CO_IES",
        n_students.alias("n_students"),
        n_faculty.alias("n_faculty"),
        F.when(n_faculty > 0, n_students / n_faculty).alias("ratio"),
    )

def _enrolments_per_course(spark, lake_dir) -> DataFrame:
    """Current enrolments are one per student and course, so counting the pairs needs no other column."""
    return _students(spark, lake_dir).select(*ENROLMENT_KEY).distinct().groupBy("CO_CURSO").agg(F.count(F.lit(1)).alias("n_enrolments"))

def course_enrolment_pareto(spark: SparkSession, lake_dir: str) -> DataFrame:
    ranked = global_running_totals(
        _enrolments_per_course(spark, lake_dir),
        [F.col("n_enrolments").desc(), F.col("CO_CURSO").asc()],
        "n_enrolments",
    )
    return ranked.select(
        "CO_CURSO",
        "n_enrolments",
        "position",
        (F.col("running_value") / F.col("grand_total")).alias("cum_share"),
    )

def top_courses_by_enrolment(spark: SparkSession, lake_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` courses with the most current enrolments (ties by course code), with
    their current names; ``position`` 1 to ``n``.  A top-n sort keeps only ``n`` rows
    per partition before the final merge."""
    top = (
        _enrolments_per_course(spark, lake_dir)
        .orderBy(F.col("n_enrolments").desc(), F.col("CO_CURSO").asc())
        .limit(n)
    )
    names = _current_courses(spark, lake_dir).select("CO_CURSO", "NO_CURSO")
    ranked = top.join(names, "CO_CURSO", "left").withColumn(
        "position",
        F.row_number().over(Window.orderBy(F.col("n_enrolments").desc(), F.col("CO_CURSO").asc())).cast("int"),
    )
    return ranked.select("position", "CO_CURSO", "NO_CURSO", "n_enrolments")

def students_multiple_enrolments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """How many students hold 1, 2, 3... distinct courses (``n_courses, n_students``)."""
    per_student = (
        _students(spark, lake_dir)
        .select("ID_ALUNO", "CO_CURSO")
        .distinct()
        .groupBy("ID_ALUNO")
        .agg(F.count(F.lit(1)).alias("n_courses"))
    )
    return per_student.groupBy("n_courses").agg(F.count(F.lit(1)).alias("n_students"))

def age_band(c: str = "NU_IDADE") -> F.Column:
    """Census age bands: '<18', '18-24', '25-29', '30-39', '40-49', '50+', 'unknown'."""
    age = F.col(c)
    return (
        F.when(age.isNull(), F.lit("unknown"))
        .when(age < 18, F.lit("<18"))
        .when(age <= 24, F.lit("18-24"))
        .when(age <= 29, F.lit("25-29"))
        .when(age <= 39, F.lit("30-39"))
        .when(age <= 49, F.lit("40-49"))
        .otherwise(F.lit("50+"))
    )

def student_age_histogram_by_modality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current enrolments per modality (NULL is its own group) and age band."""
    return (
        _current(spark, lake_dir)
        .select("TP_MODALIDADE_ENSINO", age_band().alias("age_band"))
        .groupBy("TP_MODALIDADE_ENSINO", "age_band")
        .agg(F.count(F.lit(1)).alias("n_enrolments"))
    )

def enrolment_status_transitions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Status of the first against the latest version of re-sent enrolments."""
    # the first version is the least (load time, status), the latest the greatest load time with the least status
    status, known = F.col("TP_SITUACAO"), F.col("TP_SITUACAO").isNotNull() & F.col("DT_CARGA").isNotNull()
    per_key = _students(spark, lake_dir).groupBy(*ENROLMENT_KEY).agg(
        F.min(F.when(known, F.struct("DT_CARGA", status.alias("status")))).alias("first"),
        F.max(F.when(known, F.struct("DT_CARGA", (-status).alias("status")))).alias("latest"),
    )
    return (
        per_key.where("first.DT_CARGA <> latest.DT_CARGA")
        .select(F.col("first.status").alias("from_status"), (-F.col("latest.status")).alias("to_status"))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("n_enrolments"))
    )

def approx_distinct_students_by_state(spark: SparkSession, lake_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct students per institution state with mergeable HLL sketches.

    One sketch per institution is built with partial aggregation, joined to the
    institution table and the sketches of a state are unioned; the estimate's
    relative error is about 1/sqrt(2^lg_k) (under 1% at the default).
    """
    per_ies = (
        _students(spark, lake_dir)
        .where(F.col("CO_IES").isNotNull())
        .groupBy("CO_IES")
        .agg(F.hll_sketch_agg("ID_ALUNO", lg_k).alias("sketch"))
    )
    inst = lake_table(spark, lake_dir, "institutions").select("CO_IES", "SG_UF")
    return (
        per_ies.join(inst, "CO_IES")
        .groupBy("SG_UF")
        .agg(F.hll_union_agg("sketch", True).alias("sketch"))
        .select("SG_UF", F.hll_sketch_estimate("sketch").cast("double").alias("n_students_approx"))
    )

def dedupe_student_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    return distinct_rows(_students(spark, lake_dir))

def orphan_course_references(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Course codes used by enrolments or exam registrations that no course row holds."""
    known = lake_table(spark, lake_dir, "census_courses").select("CO_CURSO").distinct()
    parts = []
    for source in ("census_students", "exam_scores"):
        counted = (
            lake_table(spark, lake_dir, source)
            .groupBy("CO_CURSO")
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .join(known, "CO_CURSO", "left_anti")
        )
        parts.append(counted.select(F.lit(source).alias("source"), "CO_CURSO", "n_rows"))
    return parts[0].unionByName(parts[1])

def profile_student_columns(spark: SparkSession, lake_dir: str) -> DataFrame:
    return profile_columns(_students(spark, lake_dir))

def clean_person_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    pairs = _students(spark, lake_dir).select("ID_ALUNO", "NO_ALUNO").distinct()
    clean = squeeze_spaces("NO_ALUNO")
    return pairs.select("ID_ALUNO", "NO_ALUNO", clean.alias("clean_name"), fits_latin1(clean).alias("latin1_ok"))

def cast_student_codes(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _students(spark, lake_dir).select(
        "ID_ALUNO", "CO_CURSO", "TP_SEXO", sex_code_int("TP_SEXO").alias("sex_code")
    )

def normalize_course_names(spark: SparkSession, lake_dir: str) -> DataFrame:
    courses = lake_table(spark, lake_dir, "census_courses").select(
        normalize_name("NO_CURSO").alias("norm_name"), "CO_CURSO", "NO_CURSO"
    )
    return courses.groupBy("norm_name").agg(
        F.count_distinct("CO_CURSO").alias("n_courses"),
        F.count_distinct("NO_CURSO").alias("n_variants"),
    )


def release_students_anonymously(spark: SparkSession, lake_dir: str, least: int = 5) -> DataFrame:
    """Current enrolments counted by student traits, no published group smaller than `least`.

    Each `level` leaves out one more trait for the enrolments that the one before could not publish.
    """
    ensure_checkpoint_dir(spark)
    traits = {
        "CO_CURSO": F.col("CO_CURSO"), "sex": F.col("TP_SEXO"), "age_band": (F.floor(F.col("NU_IDADE") / 5) * 5).cast("int"),
        "TP_COR_RACA": F.col("TP_COR_RACA"), "state": F.upper("SG_UF_NASCIMENTO"),
    }
    current = current_enrolment_rows(with_sex_recode(without_last_tie_break(_students(spark, lake_dir))))
    left = current.groupBy(*(c.alias(n) for n, c in traits.items())).agg(F.count(F.lit(1)).alias("n_students")).checkpoint()
    types, released = dict(left.dtypes), []
    for level in range(1, 5):
        kept = list(traits)[: 6 - level]
        groups = left.groupBy(*kept).agg(F.sum("n_students").alias("n_students"))
        columns = (F.col(n) if n in kept else F.lit(None).cast(types[n]).alias(n) for n in traits)
        released.append(groups.where(F.col("n_students") >= least).select(F.lit(level).alias("level"), *columns, "n_students"))
        left = groups.where(F.col("n_students") < least)
    return reduce(DataFrame.unionByName, released)


# ---------------------------------------------------------------------------
# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
# ---------------------------------------------------------------------------

ENROLMENTS_BY_INSTITUTION_STATUS_SQL = _CURRENT_SQL + """
SELECT CO_IES, TP_SITUACAO, count(*) AS n_enrolments FROM cur GROUP BY ALL"""

FEMALE_SHARE_BY_AREA_SQL = _CURRENT_SQL + """
SELECT substr(cc.CO_CINE_ROTULO, 1, 2) AS area_code, min(cc.NO_CINE_AREA_GERAL) AS area_name,
       count(*) AS n_enrolments, count(*) FILTER (WHERE cur.TP_SEXO = '1') AS n_female,
       (count(*) FILTER (WHERE cur.TP_SEXO = '1'))::DOUBLE / count(*) AS female_share
FROM cur JOIN cc ON cur.CO_CURSO = cc.CO_CURSO GROUP BY 1"""

DISTANCE_SHARE_BY_STATE_SQL = _CURRENT_SQL + """
SELECT i.SG_UF, count(*) AS n_enrolments,
       count(*) FILTER (WHERE cur.TP_MODALIDADE_ENSINO = 2) AS n_distance,
       (count(*) FILTER (WHERE cur.TP_MODALIDADE_ENSINO = 2))::DOUBLE / count(*) AS distance_share
FROM cur JOIN institutions i ON cur.CO_IES = i.CO_IES GROUP BY 1"""

SEAT_OCCUPANCY_BY_COURSE_SQL = _CURRENT_SQL + """
SELECT cc.CO_CURSO, cc.QT_VAGAS, coalesce(f.n, 0) AS n_first_year,
       CASE WHEN cc.QT_VAGAS <> 0 THEN coalesce(f.n, 0)::DOUBLE / cc.QT_VAGAS END AS occupancy
FROM cc LEFT JOIN (SELECT CO_CURSO, count(*) AS n FROM cur WHERE IN_INGRESSANTE = 1 GROUP BY 1) f
  ON cc.CO_CURSO = f.CO_CURSO"""

RANK_INSTITUTIONS_BY_STATE_SQL = _CURRENT_SQL + """
SELECT i.SG_UF, i.CO_IES, coalesce(a.n, 0) AS n_active,
       rank() OVER (PARTITION BY i.SG_UF ORDER BY coalesce(a.n, 0) DESC) AS state_rank
FROM institutions i
LEFT JOIN (SELECT CO_IES, count(*) AS n FROM cur WHERE TP_SITUACAO = 2 GROUP BY 1) a ON i.CO_IES = a.CO_IES"""

STUDENT_FACULTY_RATIO_SQL = _CURRENT_SQL + """
SELECT i.CO_IES, coalesce(a.n, 0) AS n_students, coalesce(f.n, 0) AS n_faculty,
       CASE WHEN coalesce(f.n, 0) > 0 THEN coalesce(a.n, 0)::DOUBLE / f.n END AS ratio
FROM institutions i
LEFT JOIN (SELECT CO_IES, count(DISTINCT ID_ALUNO) AS n FROM cur WHERE TP_SITUACAO = 2 GROUP BY 1) a
  ON i.CO_IES = a.CO_IES
LEFT JOIN (SELECT CO_IES, count(DISTINCT ID_DOCENTE) AS n FROM census_faculty GROUP BY 1) f ON i.CO_IES = f.CO_IES"""

COURSE_ENROLMENT_PARETO_SQL = _CURRENT_SQL + """
SELECT CO_CURSO, n AS n_enrolments, row_number() OVER w AS position,
       (sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE / sum(n) OVER () AS cum_share
FROM (SELECT CO_CURSO, count(*) AS n FROM cur GROUP BY 1)
WINDOW w AS (ORDER BY n DESC, CO_CURSO)"""

TOP_COURSES_BY_ENROLMENT_SQL = _CURRENT_SQL + """
SELECT row_number() OVER (ORDER BY t.n DESC, t.CO_CURSO)::INT AS position, t.CO_CURSO, cc.NO_CURSO,
       t.n AS n_enrolments
FROM (SELECT CO_CURSO, count(*) AS n FROM cur GROUP BY 1 ORDER BY n DESC, CO_CURSO LIMIT 20) t
LEFT JOIN cc ON t.CO_CURSO = cc.CO_CURSO"""

STUDENTS_MULTIPLE_ENROLMENTS_SQL = """
SELECT n_courses, count(*) AS n_students
FROM (SELECT ID_ALUNO, count(DISTINCT CO_CURSO) AS n_courses FROM census_students GROUP BY 1) GROUP BY 1"""

STUDENT_AGE_HISTOGRAM_BY_MODALITY_SQL = _CURRENT_SQL + """
SELECT TP_MODALIDADE_ENSINO,
       CASE WHEN NU_IDADE IS NULL THEN 'unknown' WHEN NU_IDADE < 18 THEN '<18' WHEN NU_IDADE <= 24 THEN '18-24'
            WHEN NU_IDADE <= 29 THEN '25-29' WHEN NU_IDADE <= 39 THEN '30-39' WHEN NU_IDADE <= 49 THEN '40-49'
            ELSE '50+' END AS age_band,
       count(*) AS n_enrolments
FROM cur GROUP BY ALL"""

ENROLMENT_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT ID_ALUNO, CO_CURSO, DT_CARGA, TP_SITUACAO FROM census_students),
f AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, CO_CURSO ORDER BY DT_CARGA, TP_SITUACAO) = 1),
l AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, CO_CURSO ORDER BY DT_CARGA DESC, TP_SITUACAO) = 1)
SELECT f.TP_SITUACAO AS from_status, l.TP_SITUACAO AS to_status, count(*) AS n_enrolments
FROM f JOIN l ON f.ID_ALUNO = l.ID_ALUNO AND f.CO_CURSO = l.CO_CURSO
WHERE f.DT_CARGA <> l.DT_CARGA GROUP BY ALL"""

DEDUPE_STUDENT_ROWS_SQL = "SELECT DISTINCT * FROM census_students"

ORPHAN_COURSE_REFERENCES_SQL = """
SELECT 'census_students' AS source, CO_CURSO, count(*) AS n_rows FROM census_students
WHERE CO_CURSO NOT IN (SELECT CO_CURSO FROM census_courses) GROUP BY ALL
UNION ALL
SELECT 'exam_scores' AS source, CO_CURSO, count(*) AS n_rows FROM exam_scores
WHERE CO_CURSO NOT IN (SELECT CO_CURSO FROM census_courses) GROUP BY ALL"""

_STUDENT_COLUMNS = [c.split()[0] for c in STUDENTS_SCHEMA.split(", ")]

PROFILE_STUDENT_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct FROM census_students"
    for c in _STUDENT_COLUMNS
)

_SQUEEZE = "regexp_replace(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"

CLEAN_PERSON_NAMES_SQL = f"""
SELECT ID_ALUNO, NO_ALUNO, {_SQUEEZE.format(c='NO_ALUNO')} AS clean_name,
       NOT regexp_matches({_SQUEEZE.format(c='NO_ALUNO')}, '[^\\x00-\\xFF]') AS latin1_ok
FROM (SELECT DISTINCT ID_ALUNO, NO_ALUNO FROM census_students)"""

CAST_STUDENT_CODES_SQL = """
SELECT ID_ALUNO, CO_CURSO, TP_SEXO,
       CASE WHEN regexp_matches(trim(TP_SEXO), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(TP_SEXO) AS INTEGER) END
         AS sex_code
FROM census_students"""

NORMALIZE_COURSE_NAMES_SQL = f"""
SELECT lower({_SQUEEZE.format(c='NO_CURSO')}) AS norm_name, count(DISTINCT CO_CURSO) AS n_courses,
       count(DISTINCT NO_CURSO) AS n_variants
FROM census_courses GROUP BY 1"""

COURSE_SEATS_BY_STATE_SQL = _CURRENT_SQL + """
SELECT i.SG_UF, count(*) AS n_courses, coalesce(sum(cc.QT_VAGAS), 0) AS total_seats,
       count(*) FILTER (WHERE cc.TP_MODALIDADE_ENSINO = 2) AS n_distance_courses
FROM cc JOIN institutions i ON cc.CO_IES = i.CO_IES GROUP BY 1"""

DROPOUT_SHARE_BY_AREA_SQL = _CURRENT_SQL + """
SELECT substr(cc.CO_CINE_ROTULO, 1, 2) AS area_code, min(cc.NO_CINE_AREA_GERAL) AS area_name,
       count(*) AS n_enrolments, count(*) FILTER (WHERE cur.TP_SITUACAO = 4) AS n_left,
       (count(*) FILTER (WHERE cur.TP_SITUACAO = 4))::DOUBLE / count(*) AS dropout_share
FROM cur JOIN cc ON cur.CO_CURSO = cc.CO_CURSO GROUP BY 1"""

RELEASE_STUDENTS_ANONYMOUSLY_SQL = f"""
WITH g1 AS (SELECT CO_CURSO, TP_SEXO AS sex, (floor(NU_IDADE / 5.0) * 5)::INT AS age_band, TP_COR_RACA,
                   upper(SG_UF_NASCIMENTO) AS state, count(*) AS n FROM ({CURRENT_ENROLMENTS_SQL}) GROUP BY ALL),
g2 AS (SELECT CO_CURSO, sex, age_band, TP_COR_RACA, sum(n)::BIGINT AS n FROM g1 WHERE n < 5 GROUP BY ALL),
g3 AS (SELECT CO_CURSO, sex, age_band, sum(n)::BIGINT AS n FROM g2 WHERE n < 5 GROUP BY ALL),
g4 AS (SELECT CO_CURSO, sex, sum(n)::BIGINT AS n FROM g3 WHERE n < 5 GROUP BY ALL)
SELECT 1 AS level, CO_CURSO, sex, age_band, TP_COR_RACA, state, n AS n_students FROM g1 WHERE n >= 5
UNION ALL SELECT 2, CO_CURSO, sex, age_band, TP_COR_RACA, NULL, n FROM g2 WHERE n >= 5
UNION ALL SELECT 3, CO_CURSO, sex, age_band, NULL, NULL, n FROM g3 WHERE n >= 5
UNION ALL SELECT 4, CO_CURSO, sex, NULL, NULL, NULL, n FROM g4 WHERE n >= 5"""
