"""Calls that come too late for every account of the signup window."""

import datetime as dt

from pyspark.sql import functions as F

from dialnet.plans import cohort_overlap as CO


def test_calls_after_the_signup_window_are_not_linked(spark):
    time = lambda day, hour: dt.datetime(2017, 8, day, hour, tzinfo=dt.timezone.utc)
    # Numbers and accounts are made up for the test.
    accounts = spark.createDataFrame([("u1", "13000000001", time(20, 9)), ("u2", "13000000002", time(31, 23))],
                                     "uuid string, phone_no string, created_at timestamp")
    blacklist = spark.createDataFrame([], "phone string, listed_at timestamp")
    calls = spark.createDataFrame([("13000000001", "x", 20170801120000), ("13000000002", "x", 20170831225959), ("13000000002", "y", 20170901000000),
                                   ("13000000001", "y", 20171001000000), ("x", "y", 20170701000000)], "caller string, callee string, last_call bigint")
    run = CO.build(accounts, blacklist, calls.withColumn("dt", F.lit(CO.SNAPSHOT)), cohort_size=None)
    assert sorted((r.src, r.dst) for r in run.links.where("src < dst").collect()) == [("13000000001", "x"), ("13000000002", "x"), ("x", "y")]
    assert sorted(map(tuple, run.scores().collect())) == [("13000000001", "clean", 1, 1.0), ("13000000002", "clean", 1, 1.0)]
