"""Streaming sources and sinks shared by the streaming jobs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dialnet.session import ensure_checkpoint_dir

CALL_SCHEMA = StructType([
    StructField("caller", StringType()), StructField("callee", StringType()),
    StructField("n_calls", LongType()), StructField("duration", LongType()),
    StructField("first_call", LongType()), StructField("last_call", LongType()),
    StructField("dt", StringType()),
])

ACCOUNT_SCHEMA = StructType([StructField("uuid", StringType()), StructField("phone_no", StringType()), StructField("created_at", TimestampType())])


def call_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Call-pair parquet files arriving under ``path`` (a folder or a glob)."""
    return _file_stream(spark, path, CALL_SCHEMA, max_files_per_trigger)


def account_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of new accounts arriving under ``path`` (a folder or a glob)."""
    return _file_stream(spark, path, ACCOUNT_SCHEMA, max_files_per_trigger)


def _file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(data_dir: str, name: str) -> str:
    """A glob that matches one table of a data folder, file or folder alike."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def state_root(spark: SparkSession, job: str, source: str) -> str:
    """A job's folder for one source, the same in every session.

    It lies in the folder that ``spark.checkpoint.dir`` names, not in the one
    Spark draws below it for each session, so a restarted job finds its
    progress.  A local session without that setting starts anew.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)).rstrip("/")
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{base}/dialnet-streams/{job}-{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class KeyedUpdates:
    """``foreachBatch`` sink for update-mode aggregations.

    Each micro-batch's updated rows (the full current aggregate of every key
    it touched) are written to their own ``batch=<id>-<attempt>`` folder.  A
    replayed batch whose folder is already committed is skipped, and a
    replay recomputes the same rows anyway, so the sink is idempotent.
    ``read`` keeps, per key, the row of the highest batch.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = keys

    def _committed(self, spark: SparkSession) -> dict[int, str]:
        jvm, p, fs = _fs(spark, self.root)
        out: dict[int, str] = {}
        if not fs.exists(p):
            return out
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out[int(name[6:].split("-")[0])] = st.getPath().toString()
        return out

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id in self._committed(spark):
            return
        target = f"{self.root}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("errorifexists").parquet(target)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        paths = list(self._committed(spark).values())
        if not paths:
            return spark.createDataFrame([], schema)
        rows = spark.read.parquet(*paths)
        others = [c for c in schema.fieldNames() if c not in self.keys]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), F.col("_batch")).alias("_r"))
                .select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in others]))
