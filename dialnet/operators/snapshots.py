"""Operations across the cumulative daily call-pair snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialnet.functions.times import parse_call_time


def pick_per_snapshot(calls: DataFrame) -> DataFrame:
    """One row per (caller, callee, dt).

    Of several rows, the one with the most calls, then the longest talk, then the
    latest last call, then the latest first call (so that full ties still pick one
    row deterministically); nulls lowest, as Spark orders them in a struct.
    """
    figures = F.struct("n_calls", "duration", "last_call", "first_call")
    return (calls.where(F.col("caller").isNotNull() & F.col("callee").isNotNull())
            .groupBy("caller", "callee", "dt").agg(F.max(figures).alias("_r"))
            .select("caller", "callee", "dt", *[F.col(f"_r.{c}").alias(c) for c in ("n_calls", "duration", "first_call", "last_call")]))


def current_pairs(picked: DataFrame) -> DataFrame:
    """(caller, callee, dt, n_calls, duration, first_call, last_call, snapshots).

    ``picked`` is a ``pick_per_snapshot`` table.  A pair has the row of its latest
    snapshot and the number of snapshots that hold it.
    """
    cols = ["dt", "n_calls", "duration", "first_call", "last_call"]
    return (picked.groupBy("caller", "callee")
            .agg(F.max(F.struct(*cols)).alias("_r"),
                 F.count(F.lit(1)).cast("int").alias("snapshots"))
            .select("caller", "callee", *[F.col(f"_r.{c}").alias(c) for c in cols], "snapshots"))


def snapshot_pair_deltas(calls: DataFrame) -> DataFrame:
    """(caller, callee, dt, new_calls, new_seconds) against the previous snapshot.

    The window per pair spans only the pair's snapshots (a handful of rows).
    """
    picked = pick_per_snapshot(calls)
    w = Window.partitionBy("caller", "callee").orderBy("dt")
    prev_dt = F.lag("dt").over(w)

    def delta(c):
        return F.when(prev_dt.isNull(), F.col(c)).otherwise(F.col(c) - F.lag(c).over(w))
    return picked.select("caller", "callee", "dt", delta("n_calls").alias("new_calls"),
                         delta("duration").alias("new_seconds"))


def earliest_pair_contact(snapshot: DataFrame) -> DataFrame:
    """(x, y, first_ts, last_ts) per unordered pair with a valid first call."""
    rows = snapshot.where(F.col("caller").isNotNull() & F.col("callee").isNotNull()
                          & (F.col("caller") != F.col("callee")))
    return (rows.groupBy(F.least("caller", "callee").alias("x"), F.greatest("caller", "callee").alias("y"))
            .agg(F.min(parse_call_time("first_call")).alias("first_ts"),
                 F.max(parse_call_time("last_call")).alias("last_ts"))
            .where(F.col("first_ts").isNotNull()))


def contact_growth(calls: DataFrame, dts: tuple[str, str, str]) -> DataFrame:
    """(caller, c_<d1>, c_<d2>, c_<d3>, new_<d3>) distinct callee counts.

    ``new`` counts callees of the last snapshot absent from the middle one.
    Every caller with a qualifying row in any snapshot gets a row.  A single
    pass: flags per (caller, callee), then counts per caller.
    """
    d1, d2, d3 = dts
    rows = calls.where(F.col("caller").isNotNull() & F.col("callee").isNotNull()
                       & (F.col("caller") != F.col("callee")))
    flags = (rows.groupBy("caller", "callee")
             .agg(*[F.max((F.col("dt") == d).cast("int")).alias(f"_{i}") for i, d in enumerate(dts)]))
    return (flags.groupBy("caller")
            .agg(F.sum("_0").cast("long").alias(f"c_{d1[4:]}"),
                 F.sum("_1").cast("long").alias(f"c_{d2[4:]}"),
                 F.sum("_2").cast("long").alias(f"c_{d3[4:]}"),
                 F.sum(F.when((F.col("_2") == 1) & (F.col("_1") == 0), 1).otherwise(0)).cast("long")
                 .alias(f"new_{d3[4:]}")))
