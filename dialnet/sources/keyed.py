"""Keyed tables with upsert, stored as immutable versions.

A keyed table is a folder of ``version=<n>`` parquet sub-folders, each a
complete snapshot of the table written by one commit.  An upsert reads the
latest complete version, merges the incoming rows on the key and writes the
next version; nothing is ever overwritten or deleted, so a failed commit
leaves the previous version current and a repeated upsert of the same rows
writes an identical version.  Readers take the highest version whose Spark
commit marker (``_SUCCESS``) exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "version="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _version_folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Version number -> whether its commit marker exists."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return {}
    return {int(s.getPath().getName()[len(_PREFIX):]): fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
            for s in fs.listStatus(path) if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)}


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed version numbers of the table, ascending."""
    return sorted(n for n, committed in _version_folders(spark, root).items() if committed)


def next_version(spark: SparkSession, root: str) -> int:
    """One more than any version folder, so a half-written version is passed over."""
    return max(_version_folders(spark, root), default=0) + 1


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{_PREFIX}{version:08d}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version, or None for a new table."""
    vs = versions(spark, root)
    return spark.read.parquet(version_path(root, vs[-1])) if vs else None


def replace_on_key(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """MERGE semantics: matched keys take the update, the rest are kept."""
    kept = current.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def upsert(spark: SparkSession, root: str, updates: DataFrame, keys: list[str],
           merge: Callable[[DataFrame, DataFrame, list[str]], DataFrame] = replace_on_key) -> DataFrame:
    """Merge ``updates`` into the table at ``root`` and commit a new version.

    Returns the new version as read back from storage.
    """
    current = read_current(spark, root)
    merged = updates if current is None else merge(current, updates, keys)
    target = version_path(root, next_version(spark, root))
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def replace_days(spark: SparkSession, root: str, rows: DataFrame, days: DataFrame) -> None:
    """Make ``rows`` the content of every ``dt`` in ``days``, also of those without rows.

    Each load is a folder of its own, partitioned by ``dt``.  The list of days it
    covers is written last and commits it; until then readers see the earlier
    load of those days.
    """
    load = next_version(spark, f"{root}/rows")
    rows.write.partitionBy("dt").parquet(version_path(f"{root}/rows", load))
    days.select("dt", F.lit(load).alias("load")).distinct().write.parquet(version_path(f"{root}/days", load))


def read_days(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The rows of each day's latest load, in the columns of ``schema`` (which has ``dt``)."""
    loads = versions(spark, f"{root}/days")
    if not loads:
        return spark.createDataFrame([], schema)
    days = spark.read.parquet(*[version_path(f"{root}/days", n) for n in loads])
    latest = days.groupBy("dt").agg(F.max("load").alias("version"))
    rows = spark.read.schema(f"{schema}, version int").parquet(f"{root}/rows")
    return rows.join(latest, ["dt", "version"], "left_semi").drop("version")
