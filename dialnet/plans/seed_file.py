"""Jobs over the tab-separated seed export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.plans import sql_fragments as Q
from dialnet.sources import seeds as S
from dialnet.sources.sinks import write_table
from dialnet.sources.tables import Tables


def seed_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, uuid, cutoff) for every line long enough to carry a phone."""
    return S.parse_seed_lines(Tables(spark, data_dir).seed_lines)


def seed_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line, reason) for lines that cannot serve as seeds."""
    return S.seed_line_rejects(Tables(spark, data_dir).seed_lines)


def duplicate_seed_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, uuid, cutoff, seeds): one seed per phone, latest cutoff first."""
    return S.latest_seed_per_phone(S.parse_seed_lines(Tables(spark, data_dir).seed_lines))


def load_seed_file(spark: SparkSession, path: str, accounts: DataFrame, rejects_path: str) -> DataFrame:
    """(phone, uuid, cutoff, lines, registered_phone, created_at) from a seed text file.

    One current seed per phone, with the account of exactly that uuid.  Lines
    that cannot serve as seeds are written to ``rejects_path`` with the reason.
    """
    lines = S.read_seed_text(spark, path)
    write_table(S.seed_line_rejects(lines), rejects_path)
    seeds = S.latest_seed_per_phone(S.parse_seed_lines(lines)).withColumnRenamed("seeds", "lines")
    registry = accounts.select("uuid", F.col("phone_no").alias("registered_phone"), "created_at")
    return seeds.join(registry, "uuid", "left").select("phone", "uuid", "cutoff", "lines", "registered_phone", "created_at")


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

def _ctes() -> str:
    return "WITH " + Q.SEED_ROWS


SEED_FILE_PARSE_SQL = _ctes() + "\nSELECT phone, uuid, cutoff FROM seed_rows"

SEED_LINE_REJECTS_SQL = _ctes() + """
SELECT line, CASE WHEN line IS NULL OR len(f) < 5 OR f[5] = '' THEN 'short' ELSE 'bad_cutoff' END AS reason
FROM seed_fields
WHERE line IS NULL OR len(f) < 5 OR f[5] = '' OR try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL"""

DUPLICATE_SEED_RESOLUTION_SQL = _ctes() + """
SELECT phone, arg_max(uuid, (cutoff, uuid)) AS uuid, max(cutoff) AS cutoff, count(*) AS seeds
FROM seed_rows WHERE cutoff IS NOT NULL GROUP BY phone"""
