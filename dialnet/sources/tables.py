"""Access to the four raw tables.

``call_pairs`` holds daily cumulative snapshots keyed by ``dt``.  Every job
reads one snapshot: the ``dt`` predicate is applied directly on the scan so
that it becomes a partition filter on a ``dt``-partitioned layout, or a
pushed row-group filter on a flat parquet file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CALL_COLUMNS = ("caller", "callee", "n_calls", "duration", "first_call", "last_call", "dt")


# Starts the name of a catalog schema where a data folder is expected.
CATALOG = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, ``<data_dir>/<name>.parquet``, or of a schema, ``catalog:<schema>``."""
    if data_dir.startswith(CATALOG):
        return spark.table(f"{data_dir.removeprefix(CATALOG)}.{name}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def snapshot_scan(calls: DataFrame, dt: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Rows of one ``dt`` snapshot with the chosen columns, every row kept."""
    snap = calls.where(F.col("dt") == F.lit(dt))
    return snap.select(*columns) if columns else snap


@dataclass
class Tables:
    """Lazy handles on the raw tables of one data folder."""

    spark: SparkSession
    data_dir: str

    @property
    def calls(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "call_pairs")

    @property
    def accounts(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "accounts")

    @property
    def blacklist(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "blacklist")

    @property
    def seed_lines(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "seed_lines")

    def snapshot(self, dt: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
        return snapshot_scan(self.calls, dt, columns)
