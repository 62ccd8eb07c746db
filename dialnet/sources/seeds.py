"""The tab-separated seed export: ``uuid, cutoff, score, features, phone``.

Lines are split on tabs with no quoting.  A line carries a seed when it has
at least five fields and a non-empty fifth field (the phone, kept exactly as
written) and its second field reads as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.functions.times import parse_cutoff
from dialnet.sources.sinks import read_lines


def _fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select(
        "line",
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("_uuid"),
        F.get(parts, 1).alias("_cutoff"),
        F.get(parts, 4).alias("_phone"),
    )


def _is_short() -> F.Column:
    return (F.col("line").isNull() | (F.col("_n") < 5) | F.coalesce(F.col("_phone") == "", F.lit(True)))


def read_seed_text(spark: SparkSession, path: str) -> DataFrame:
    """The export as a text file: one ``line`` column per text line.

    A carriage return before the newline belongs to the line, as in the table
    form of the export.
    """
    return read_lines(spark, path)


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """(phone, uuid, cutoff) for every line long enough to carry a phone.

    The cutoff is null when field 2 is not a ``yyyy-MM-dd HH:mm:ss`` time
    (the header line gives such a row).
    """
    f = _fields(lines)
    return (f.where(~_is_short())
             .select(F.col("_phone").alias("phone"), F.col("_uuid").alias("uuid"),
                     parse_cutoff("_cutoff").alias("cutoff")))


def seed_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot serve as seeds, with reason 'short' or 'bad_cutoff'."""
    f = _fields(lines)
    reason = (F.when(_is_short(), F.lit("short"))
               .when(parse_cutoff("_cutoff").isNull(), F.lit("bad_cutoff")))
    return f.select("line", reason.alias("reason")).where(F.col("reason").isNotNull())


def usable_seeds(lines: DataFrame) -> DataFrame:
    """Parsed seeds with a readable cutoff."""
    return parse_seed_lines(lines).where(F.col("cutoff").isNotNull())


def latest_seed_per_phone(seeds: DataFrame) -> DataFrame:
    """One seed per phone: the latest cutoff wins, then the largest uuid.

    Returns (phone, uuid, cutoff, seeds) where ``seeds`` counts the rows of
    that phone.  A single partial aggregation, so a phone seeded many times
    never gathers its rows in one place.
    """
    return (seeds.where(F.col("cutoff").isNotNull())
            .groupBy("phone")
            .agg(F.max_by(F.struct("cutoff", "uuid"), F.struct("cutoff", "uuid")).alias("_best"),
                 F.count(F.lit(1)).alias("seeds"))
            .select("phone", F.col("_best.uuid").alias("uuid"),
                    F.col("_best.cutoff").alias("cutoff"), "seeds"))


def seed_cutoffs(lines: DataFrame) -> DataFrame:
    """(phone, cutoff): each seed phone with its latest readable cutoff."""
    return usable_seeds(lines).groupBy("phone").agg(F.max("cutoff").alias("cutoff"))
