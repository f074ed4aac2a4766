"""Table names, declared schemas and loading of lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the census, exam and auxiliary inputs, in file column order.
STUDENTS_SCHEMA = (
    "ID_ALUNO bigint, CO_CURSO bigint, CO_IES bigint, NU_ANO_CENSO int, NO_ALUNO string, "
    "TP_SEXO string, NU_IDADE int, TP_COR_RACA int, TP_SITUACAO int, IN_INGRESSANTE int, "
    "TP_MODALIDADE_ENSINO int, SG_UF_NASCIMENTO string, DT_CARGA timestamp_ntz"
)
FACULTY_SCHEMA = (
    "ID_DOCENTE bigint, CO_IES bigint, NU_ANO_CENSO int, NO_DOCENTE string, TP_SEXO string, "
    "NU_IDADE int, TP_ESCOLARIDADE int, TP_REGIME_TRABALHO int, IN_ATUACAO_EAD int, "
    "DT_CARGA timestamp_ntz"
)
COURSES_SCHEMA = (
    "CO_CURSO bigint, CO_IES bigint, NO_CURSO string, CO_CINE_ROTULO string, "
    "NO_CINE_AREA_GERAL string, TP_GRAU_ACADEMICO int, TP_MODALIDADE_ENSINO int, QT_VAGAS int, "
    "CO_MUNICIPIO bigint, DT_CARGA timestamp_ntz"
)
EXAM_SCHEMA = (
    "NU_INSCRICAO bigint, NU_ANO int, CO_IES bigint, CO_CURSO bigint, CO_GRUPO int, TP_PRES int, "
    "TP_SEXO string, NU_IDADE int, NT_GER string, NT_FG string, NT_CE string"
)
PASSENGERS_SCHEMA = (
    "passenger_id bigint, survived int, pclass int, name string, sex string, age double, "
    "sibsp int, parch int, ticket string, fare double, cabin string, embarked string"
)
MEASURES_SCHEMA = (
    "_c0 int, _c1 int, _c2 int, _c3 int, _c4 int, _c5 double, _c6 double, _c7 int, _c8 int"
)

# Exam presence codes: 555 present, 222 absent, 556 present with a voided result.
PRESENT = 555
# Enrolment status code for an active (enrolled) student.
ENROLLED = 2
# Course modality code for distance learning.
DISTANCE = 2


def table_path(lake_dir: str, name: str) -> str:
    return f"{lake_dir.rstrip('/')}/{name}.parquet"


def lake_table(spark: SparkSession, lake_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of the lake folder."""
    return spark.read.parquet(table_path(lake_dir, name))
