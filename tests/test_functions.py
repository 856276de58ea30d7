"""Column expressions on small hand-built rows with known answers."""

import math

import pytest
from pyspark.sql import functions as F
from kiln.functions.hashing import uniform
from kiln.functions.text import clear_tokens, parse_double


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([(v,) for v in ["", "NA", "null", "NULL", "na", " NA", "Male"]], "v string")
    out = [r[0] for r in df.select(clear_tokens("v")).collect()]
    assert out == [None, None, None, None, "na", " NA", "Male"]


def test_clearing_twice_equals_once(spark):
    df = spark.createDataFrame([(v,) for v in ["", "NA", "x", None]], "v string")
    once = df.select(clear_tokens("v").alias("v"))
    twice = once.select(clear_tokens("v").alias("v"))
    assert once.collect() == twice.collect()


@pytest.mark.parametrize(
    "text, expected",
    [("360.0", 360.0), ("1", 1.0), ("-2.5e3", -2500.0), ("4,512", None), ("5k", None), ("n/a", None),
     ("approx 3000", None), ("NaN", None), (" 12", None), (None, None)],
)
def test_plain_number_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_double("v")).collect()[0][0] == expected


def test_uniform_is_in_unit_interval_and_key_driven(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    a = df.select("k", uniform(42, "k").alias("u"))
    b = df.repartition(7).select("k", uniform(42, "k").alias("u"))
    rows = a.collect()
    assert all(0.0 <= r["u"] < 1.0 for r in rows)
    assert sorted(rows) == sorted(b.collect())
    mean = sum(r["u"] for r in rows) / len(rows)
    assert abs(mean - 0.5) < 0.05


def test_number_with_trailing_newline_is_malformed(spark):
    from kiln.functions.text import parse_double

    assert [r[0] for r in spark.createDataFrame([("360\n",), ("360",)], "a string").select(parse_double("a")).collect()] == [None, 360.0]
