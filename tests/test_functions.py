"""Scalar column functions on edge-case values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dialnet.functions import phones, text, times
from dialnet.operators.contacts import timed_calls
from dialnet.sources import seeds


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    (20170815123045, dt.datetime(2017, 8, 15, 12, 30, 45)),
    (20171345000000, None), (20170230120000, None), (2017081512, None), (None, None),
])
def test_parse_call_time(spark, value, expected):
    assert one(spark, times.parse_call_time, value, "v bigint") == expected


@pytest.mark.parametrize("value,expected", [
    (20170815123045, dt.datetime(2017, 1, 15, 12, 30, 0)),
    (20170230120000, dt.datetime(2017, 1, 30, 12, 0, 0)),
    (201708151230, None),
])
def test_parse_call_time_folded(spark, value, expected):
    assert one(spark, times.parse_call_time_folded, value, "v bigint") == expected


@pytest.mark.parametrize("value,expected", [
    ("+86 (010) 12-3", 86010123), ("n/a", None), ("9" * 20, None), ("0012", 12), (None, None),
])
def test_digit_id(spark, value, expected):
    assert one(spark, phones.digit_id, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("13800000000", 13800000000), ("+12", 12), ("-12", -12), (" 12", None), ("1-2", None),
    ("", None), ("9223372036854775808", None), ("12\n", None),
])
def test_numeric_id(spark, value, expected):
    assert one(spark, phones.numeric_id, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("\t1 ", "1"), ("1\r", "1"), (" \t ", ""), ("　1", "　1"), ("1 2", "1 2"), (None, None),
])
def test_trim_phone(spark, value, expected):
    assert one(spark, phones.trim_phone, value) == expected


@pytest.mark.parametrize("value,expected", [
    (" +86 138-1234-5678", "13812345678"), ("86-13812345678", "13812345678"), ("138 1234 5678", "13812345678"),
    ("(010)12345678", "01012345678"), ("unknown", None), ("+", None), ("8613812345678 ", "13812345678"),
])
def test_normal_phone(spark, value, expected):
    assert one(spark, phones.normal_phone, value) == expected


def test_ordered_pair_numeric(spark):
    row = spark.createDataFrame([(10, 9)], "x bigint, y bigint").select(*phones.ordered_pair("x", "y")).first()
    assert tuple(row) == (9, 10)


@pytest.mark.parametrize("score,line", [(0.5, "(1,0.5)"), (1.0, "(1,1.0)"), (0.0, "(1,0.0)"),
                                        (1 / 3, "(1,0.3333333333333333)"), (0.0004, "(1,4.0E-4)")])
def test_score_line(spark, score, line):
    df = spark.createDataFrame([("1", score)], "phone string, score double")
    assert df.select(text.score_line("phone", "score")).first()[0] == line


def test_seed_lines(spark):
    # Made-up export lines: a good one, a short one, an empty phone, a bad cutoff.
    lines = ["u1\t2017-08-10 00:00:00\tx\ty\t1", "u2\t2017-08-10 00:00:00\tx\ty",
             "u3\t2017-08-10 00:00:00\tx\ty\t", "u4\t2017/08/10 00:00\tx\ty\t4\textra", "", "u5\t2017-08-11 00:00:00\ts\tf\t5\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = sorted(tuple(r) for r in seeds.parse_seed_lines(df).collect())
    assert parsed == [("1", "u1", dt.datetime(2017, 8, 10)), ("4", "u4", None),
                      ("5\r", "u5", dt.datetime(2017, 8, 11))]
    rejects = sorted((r["line"], r["reason"]) for r in seeds.seed_line_rejects(df).collect())
    assert rejects == sorted([(lines[1], "short"), (lines[2], "short"), ("", "short"), (lines[3], "bad_cutoff")])


def test_filtered_call_times_are_read_once(spark):
    calls = spark.range(3).selectExpr("string(id) AS caller", "string(id + 1) AS callee", "id AS first_call")
    plan = timed_calls(calls)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("make_timestamp") == 1
