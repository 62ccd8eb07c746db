"""Text sinks: one line per row, optionally as a single part file.

Writers use Spark's default ``errorifexists`` mode, so a job fails rather
than overwrite an existing output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(lines: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a one-column string DataFrame as text.

    ``single_file`` gathers the lines into one part file, as downstream
    consumers of the job outputs expect.  It shuffles the finished lines to
    one writer (``repartition(1)``) so that everything upstream still runs
    in parallel; a ``coalesce(1)`` would pull the whole computation into a
    single task.  Very large exports should pass False.
    """
    out = lines.repartition(1) if single_file else lines
    out.write.mode("errorifexists").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as a ``line`` column; only a newline ends a line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as parquet; fails if the folder already exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
