"""DataFrame-level column operations on small rows built here."""

import random
import statistics

from pyspark.sql import functions as F

from microlake.operators import (
    cast_columns,
    distinct_rows,
    format_amount,
    parse_decimal_comma_column,
    parse_json_map,
    preview,
    recode_column,
    scale_column,
    sum_map_values,
    table_shape,
)
from microlake.operators.ordering import exact_medians


def test_cast_columns_turns_bad_values_null(spark):
    df = spark.createDataFrame([("1", "x"), ("01", " 2"), ("a", None)], "a string, b string")
    out = cast_columns(df, {"a": "int", "b": "int"}).collect()
    assert [tuple(r) for r in out] == [(1, None), (1, 2), (None, None)]


def test_recode_and_parse(spark):
    df = spark.createDataFrame([("1", "55,3"), ("2", "NA")], "TP_SEXO string, NT_GER string")
    out = parse_decimal_comma_column(recode_column(df, "TP_SEXO", {"1": "F"}, "M"), "NT_GER", "NF_GER_FMT")
    assert [tuple(r) for r in out.collect()] == [("F", "55,3", 55.3), ("M", "NA", None)]


def test_scale_by_position_widens_integers(spark):
    df = spark.createDataFrame([(2147483647, 1.5)], "a int, b double")
    out = scale_column(scale_column(df, 0, 2, "a2"), "b", 2, "b2").first()
    assert out.a2 == 4294967294.0 and out.b2 == 3.0


def test_json_map_total_and_message(spark):
    # Made-up order payloads; the three amounts total 1236.70.
    df = spark.createDataFrame(
        [('{"1": 301.27, "2": 433.21, "3": 502.22}',), ("{}",), ('{"a":1,"b":2,"a":5}',), ('{"a":null}',), ("[1]",)],
        "payload string",
    )
    out = format_amount(
        sum_map_values(parse_json_map(df, "payload", "amounts"), "amounts", "total"),
        "total", "message", "Total order value is: ",
    ).collect()
    assert out[0].message == "Total order value is: 1236.70"
    assert out[1].total == 0.0
    assert out[2].amounts == {"a": 5.0, "b": 2.0} and out[2].total == 7.0
    assert out[3].total is None and out[4].amounts is None


def test_preview_and_shape(spark):
    df = spark.range(100).select(((F.col("id") * 37) % 100).alias("k"))
    assert [r.k for r in preview(df, 5, "k").collect()] == [0, 1, 2, 3, 4]
    assert tuple(table_shape(df).first()) == (100, 1)


def test_exact_medians_of_every_key(spark):
    draw = random.Random(3)
    rows = [(key, draw.choice([None, *(float(i) for i in range(size))])) for key, size in (("a", 3), ("b", 40), ("c", 1), (None, 5)) for _ in range(61)]
    rows += [("d", 1.0), ("d", 2.0), ("e", None)]
    got = dict(exact_medians(spark.createDataFrame(rows, "key string, value double"), "key", "value").collect())
    assert got == {k: statistics.median(v for key, v in rows if key == k and v is not None) for k in "abcd"}
    assert exact_medians(spark.createDataFrame([], "key string, value double"), "key", "value").isEmpty()


def test_distinct_rows_deals_a_large_table_to_more_tasks(spark):
    df = spark.range(1000).selectExpr("nullif(id % 500, 0) AS a", "if(id % 500 < 9, NULL, 'x ') AS b")
    out = distinct_rows(df, rows_each=100)
    assert out.rdd.getNumPartitions() == 11
    assert sorted(map(str, out.collect())) == sorted(map(str, df.limit(500).collect()))
