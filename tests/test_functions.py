"""Column functions on small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from microlake.functions import (
    fits_latin1,
    normalize_name,
    payload_reason,
    payload_total,
    payloads,
    recode,
    recode_sex,
    sex_code_int,
    squeeze_spaces,
)
from microlake.functions.codes import SEX_LABELS


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sex_recode_truth_table(spark):
    codes = ["1", "2", "9", "01", " 1", "", None, "F"]
    assert _one(spark, codes, recode_sex) == ["F", "M", "M", "M", "M", "M", "M", "M"]
    assert _one(spark, codes, lambda c: recode(c, SEX_LABELS)) == ["F", "M", None, None, None, None, None, None]


def test_recode_of_integer_column_uses_its_text(spark):
    assert _one(spark, [1, 2, None], recode_sex, "v int") == ["F", "M", "M"]


def test_sex_code_int(spark):
    got = _one(spark, ["1", " 1", "01", "2", "9", "", None, "x", "1.0"], sex_code_int)
    assert got == [1, 1, 1, 2, 9, None, None, None, None]


# Made-up order payloads covering each rule.
PAYLOADS = [
    ('{"1": 301.27, "2": 433.21, "3": 502.22}', None, 1236.70),
    ("{}", None, 0.0),
    ('{"a":1,"b":2,"a":5}', None, 7.0),
    ('{" 53239 ": 49}', None, 49.0),
    ('{"a": -2.5}', None, -2.5),
    ('{"a":null}', "null_value", None),
    ('{"a":"x"}', "non_numeric_value", None),
    ('{"a":"1.5"}', "non_numeric_value", None),
    ('{"a":true}', "non_numeric_value", None),
    ('{"a":{"b":1}}', "non_numeric_value", None),
    ('{"a":[1]}', "non_numeric_value", None),
    ('{"a":"x","b":null}', "non_numeric_value", None),
    ("{", "malformed", None),
    ('{"a": 1, "b": 2', "malformed", None),
    ('{"a": 1}garbage', "malformed", None),
    ("[{}]", "not_object", None),
    ("3", "not_object", None),
    (None, "null_payload", None),
]


@pytest.mark.parametrize("payload,reason,total", PAYLOADS)
def test_payload_rules(spark, payload, reason, total):
    df = spark.createDataFrame([(payload,)], "p string")
    r = df.select(payload_reason("p").alias("r"), payload_total("p").alias("t")).first()
    assert r.r == reason
    assert (r.t is None and total is None) or abs(r.t - total) < 1e-9


def test_text_tidying(spark):
    names = ["  Ana   Maria  ", "João\tda  Silva", "Nguyễn Văn", "Łukasz", "ÃO", None]
    assert _one(spark, names, squeeze_spaces)[:2] == ["Ana Maria", "João da Silva"]
    assert _one(spark, names, fits_latin1) == [True, True, False, False, True, None]
    assert _one(spark, ["  ÃO  Paulo "], normalize_name) == ["ão paulo"]


def test_plain_objects_of_amounts_are_read_without_the_json_reader(spark):
    plain = {
        '{}': {}, '{"1": 2.50}': {"1": 2.5}, '{"a b":1,"c": -3}': {"a b": 1.0, "c": -3.0},
        "{" + ", ".join(f'"{i}": {i}.5' for i in range(5000)) + "}": {str(i): i + 0.5 for i in range(5000)},
    }
    others = ['{"a":1,}', '{"a":1}\n', '{"a":01}', '{"a":1}{"b":2}', '{"a":null}', '{"a":"1"}', '{"a":1', '{"a":1e3}', '[1]', "", None]
    df = spark.createDataFrame([(p,) for p in [*plain, *others]], "p string")
    got = {r.p: r.e for r in df.select("p", payloads._plain_entries(F.col("p")).alias("e")).collect()}
    assert {p: {e.key: e.value for e in got[p]} for p in plain} == plain
    assert all(got[p] is None for p in others)
