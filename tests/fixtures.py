"""Small hand-made tables for golden tests.

All rows are made up for the tests: phone numbers are single digits and
times are chosen to sit just before, at or after the cutoffs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

CALL_DDL = ("caller string, callee string, n_calls bigint, duration bigint, first_call bigint, "
            "last_call bigint, dt string")
ACCOUNT_DDL = "uuid string, phone_no string, created_at timestamp"
BLACKLIST_DDL = "phone string, listed_at timestamp"


def calls(spark: SparkSession, rows, ddl: str = CALL_DDL) -> DataFrame:
    return spark.createDataFrame(rows, ddl)


def overlap_tables(spark: SparkSession):
    """Calls, accounts, empty blacklist and seed lines of the overlap case.

    Accounts 2 (Jan 1), 1 (Aug 10), 7 and 8 (Aug 15), 5 (Aug 20), 2017.
    """
    def c(a, b, t):
        return (a, b, 1, 60, t, t, "20171008")
    call_rows = [
        c("1", "2", 20170701090000),   # registered contact
        c("2", "1", 20170709090000),   # reverse duplicate
        c("3", "1", 20170702090000),   # incoming call
        c("1", "4", 20170703090000),   # unregistered contact
        c("3", "4", 20170704090000),   # neither end is an account
        c("5", "2", 20170705090000),   # second seed sharing contact 2
        c("8", "9", 20170706090000),   # only contact is unregistered
        c("1", "1", 20170701090000),   # self call
        c("1", "6", 20170810000000),   # exactly at seed 1's cutoff
        c("2", "3", 20170815090000),   # after seed 1's cutoff, before seed 5's
        c("7", "2", 20170901090000),   # after every cutoff
    ]
    signup = {"2": dt.datetime(2017, 1, 1), "1": dt.datetime(2017, 8, 10), "7": dt.datetime(2017, 8, 15),
              "8": dt.datetime(2017, 8, 15), "5": dt.datetime(2017, 8, 20)}
    accounts = spark.createDataFrame([(f"u{p}", p, t) for p, t in signup.items()], ACCOUNT_DDL)
    blacklist = spark.createDataFrame([], BLACKLIST_DDL)
    lines = [f"u{p}\t{t:%Y-%m-%d %H:%M:%S}\t0.5\tf0:1\t{p}" for p, t in signup.items() if t.month == 8]
    seed_lines = spark.createDataFrame([(x,) for x in lines], "line string")
    return calls(spark, call_rows), accounts, blacklist, seed_lines


def graph_tables(spark: SparkSession):
    """Calls, accounts and blacklist of the labelled-graph case.

    Accounts 1..6; the blacklist holds ' +2' (an account) and '7' (not one).
    """
    def c(a, b, d):
        return (a, b, 1, d, 20170101000000, 20170101000000, "20170606")
    call_rows = [c("1", "2", 60), c("2", "1", 30), c("2", "3", 11), c("3", "1", 20), c("3", "4", 15),
                 c("4", "2", 40), c("4", "5", 10), c("5", "5", 99), c("6", "7", 50), c("1", "7", 25),
                 c("2", "7", 25)]
    t0 = dt.datetime(2017, 1, 1)
    accounts = spark.createDataFrame([(f"u{i}", str(i), t0) for i in range(1, 7)], ACCOUNT_DDL)
    blacklist = spark.createDataFrame([(" +2", t0), ("7", t0)], BLACKLIST_DDL)
    return calls(spark, call_rows), accounts, blacklist
