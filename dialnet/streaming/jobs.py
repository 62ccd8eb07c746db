"""Streaming jobs: call ingest, running contact counts, listed-contact alerts, contacts at signup.

Each job is a ``start_*`` function that returns running queries for any
trigger, plus a batch-style ``(spark, data_dir)`` wrapper that drains the
available files with ``availableNow`` and returns the result table.
Progress and state live in checkpoint folders, so a stopped job resumes
where it stopped with no row lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from dialnet.functions.phones import normal_phone
from dialnet.functions.times import parse_call_time
from dialnet.operators import contacts as C
from dialnet.operators.iterative import BROADCAST_ROWS
from dialnet.plans import sql_fragments as Q
from dialnet.sources.tables import CALL_COLUMNS, Tables
from dialnet.streaming.sources import KeyedUpdates, account_stream, call_stream, state_root, table_glob


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


# Ingest -------------------------------------------------------------------------------

def start_call_ingest(stream: DataFrame, table_path: str, quarantine_path: str, checkpoint_root: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Clean rows to a ``dt``-partitioned table, null-endpoint rows to quarantine.

    Exact repeats are dropped with a stateful dedupe over all seven
    columns, so a repeat arriving in a later batch is still dropped.  Both
    sinks are file sinks, which commit exactly once per batch.
    """
    usable = F.col("caller").isNotNull() & F.col("callee").isNotNull()
    clean = (stream.where(usable).dropDuplicates(list(CALL_COLUMNS))
             .select("caller", "callee", "n_calls", "duration",
                     parse_call_time("first_call").alias("first_call"),
                     parse_call_time("last_call").alias("last_call"), "dt"))
    reason = F.when(F.col("caller").isNull(), F.lit("null_caller")).otherwise(F.lit("null_callee"))
    bad = stream.where(~usable).select(*CALL_COLUMNS, reason.alias("reason"))
    out = []
    for df, path, name in ((clean, table_path, "clean"), (bad, quarantine_path, "quarantine")):
        w = (df.writeStream.format("parquet").partitionBy("dt").outputMode("append")
             .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        out.append(w.start(path))
    return out


def streaming_call_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain ``call_pairs`` through the streaming ingest; returns the clean table."""
    src = table_glob(data_dir, "call_pairs")
    root = state_root(spark, "call-ingest", src)
    _await(start_call_ingest(call_stream(spark, src), f"{root}/table", f"{root}/quarantine", f"{root}/_checkpoints"))
    return read_clean_table(spark, f"{root}/table")


CLEAN_SCHEMA = StructType([
    StructField("caller", StringType()), StructField("callee", StringType()),
    StructField("n_calls", LongType()), StructField("duration", LongType()),
    StructField("first_call", TimestampType()), StructField("last_call", TimestampType()),
    StructField("dt", StringType()),
])


def read_clean_table(spark: SparkSession, path: str) -> DataFrame:
    """The clean call table with its declared schema (``dt`` stays a string)."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CALL_COLUMNS)


# Running daily contact counts -------------------------------------------------------

COUNT_KEYS = ["caller", "dt", "callee"]


def start_daily_contact_counts(stream: DataFrame, sink: KeyedUpdates, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Running row count per (caller, dt, callee), emitted in update mode.

    The state is keyed by the fine key, so a busy handset's counterparts
    spread over many state entries instead of one growing set.
    """
    rows = stream.where(F.col("caller").isNotNull() & F.col("callee").isNotNull()
                        & (F.col("caller") != F.col("callee")))
    agg = rows.groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("n"))
    w = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def daily_contact_counts(spark: SparkSession, sink: KeyedUpdates) -> DataFrame:
    """(caller, dt, contacts, rows) from the sink's current pair counts."""
    pairs = sink.read(spark, _schema(spark, "caller string, dt string, callee string, n bigint"))
    return (pairs.groupBy("caller", "dt")
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum("n").cast("long").alias("rows")))


def streaming_daily_contact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain ``call_pairs`` through the running counts; returns current counts."""
    src = table_glob(data_dir, "call_pairs")
    root = state_root(spark, "daily-contacts", src)
    sink = KeyedUpdates(f"{root}/pairs", COUNT_KEYS)
    start_daily_contact_counts(call_stream(spark, src), sink, f"{root}/_checkpoint").awaitTermination()
    return daily_contact_counts(spark, sink)


# Listed contacts ------------------------------------------------------------------------

LISTED_KEYS = ["caller", "listed"]


def listed_numbers(blacklist: DataFrame) -> DataFrame:
    """Distinct normal phones of the blacklist."""
    return (blacklist.select(normal_phone("phone").alias("listed"))
            .where(F.col("listed").isNotNull()).distinct())


def start_blacklist_contacts(stream: DataFrame, blacklist: DataFrame, sink: KeyedUpdates, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Earliest snapshot per (caller, listed number) reached, in update mode.

    A stream-static join against the listed numbers; the callee must be a
    listed number other than the caller's own.  Up to a million listed numbers are
    sent to the calls: moved by callee, all calls to a service line would be one task's.
    """
    listed = listed_numbers(blacklist)
    if listed.count() <= BROADCAST_ROWS:
        listed = F.broadcast(listed)
    rows = (C.with_normal_phones(stream.where(F.col("caller").isNotNull()).select("caller", "callee", "dt", F.col("caller").alias("_handset")))
            .where(F.col("callee").isNotNull() & ~F.col("caller").eqNullSafe(F.col("callee")))
            .select(F.col("_handset").alias("caller"), "dt", F.col("callee").alias("listed")))
    hits = rows.join(listed, "listed")
    agg = hits.groupBy(*LISTED_KEYS).agg(F.min("dt").alias("first_dt"))
    w = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def blacklist_contacts(spark: SparkSession, sink: KeyedUpdates) -> DataFrame:
    """(caller, listed_contacts, first_dt) from the sink's current pairs."""
    pairs = sink.read(spark, _schema(spark, "caller string, listed string, first_dt string"))
    return (pairs.groupBy("caller")
            .agg(F.count(F.lit(1)).alias("listed_contacts"), F.min("first_dt").alias("first_dt")))


def streaming_blacklist_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain ``call_pairs`` through the listed-contact flags; returns flagged callers."""
    src = table_glob(data_dir, "call_pairs")
    root = state_root(spark, "listed-contacts", src)
    sink = KeyedUpdates(f"{root}/pairs", LISTED_KEYS)
    bl = Tables(spark, data_dir).blacklist
    start_blacklist_contacts(call_stream(spark, src), bl, sink, f"{root}/_checkpoint").awaitTermination()
    return blacklist_contacts(spark, sink)


# Contacts at signup ---------------------------------------------------------------------

SIGNUP_CONTACT_COLUMNS = "uuid string, contact string, listed boolean"
PEOPLE_COLUMNS = "uuid string, phone string, created_at timestamp"
PAIR_COLUMNS = "x string, y string, ts timestamp"


def start_signup_contacts(accounts: DataFrame, calls: DataFrame, blacklist: DataFrame, table_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Each account's contacts from before its signup, and whether they were listed by then.

    Joins the two streams in any order of arrival.  A call of any age can belong to an
    account that has yet to sign up, so both streams are kept: as plain tables in the
    checkpoint folder, since a state store would hold and look up every call row by
    row.  A batch joins its accounts with all calls and its calls with the earlier accounts.

    A batch that is repeated after a stop adds rows to the kept tables again, which
    changes no result, and leaves out what the result table has already.
    """
    spark = accounts.sparkSession
    spark.createDataFrame([], SIGNUP_CONTACT_COLUMNS).write.mode("ignore").parquet(table_path)
    listings = blacklist.groupBy(normal_phone("phone").alias("contact")).agg(F.min("listed_at").alias("_listed"))
    both = (accounts.select("uuid", "phone_no", "created_at").where("uuid is not null")
            .unionByName(calls.select("caller", "callee", "first_call"), allowMissingColumns=True))

    def kept(batch: DataFrame, batch_id: int, name: str, columns: str) -> tuple[DataFrame, DataFrame]:
        """Adds a batch's rows to a kept table; returns these rows and the earlier ones."""
        path = f"{checkpoint}/kept/{name}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("_batch").parquet(path)
        rows = batch.sparkSession.read.schema(f"{columns}, _batch long").parquet(path)
        return rows.where(F.col("_batch") == batch_id), rows.where(F.col("_batch") < batch_id)

    def add(batch: DataFrame, batch_id: int) -> None:
        people = batch.where("uuid is not null").select("uuid", normal_phone("phone_no").alias("phone"), "created_at").dropna()
        numbers = batch.where("uuid is null").select(normal_phone("caller").alias("caller"), normal_phone("callee").alias("callee"), "first_call")
        new_people, old_people = kept(people, batch_id, "accounts", PEOPLE_COLUMNS)
        new_pairs, old_pairs = kept(C.pair_first_times(C.usable_links(C.timed_calls(numbers))), batch_id, "calls", PAIR_COLUMNS)
        met = lambda who, pairs: (who.join(C.both_ways(pairs), F.expr("phone = src and ts < created_at"))
                                  .select("uuid", F.col("dst").alias("contact"), "created_at"))
        found = met(new_people, new_pairs).unionByName(met(old_people, new_pairs))
        if not new_people.isEmpty():
            found = found.unionByName(met(new_people, old_pairs))
        written = batch.sparkSession.read.schema(SIGNUP_CONTACT_COLUMNS).parquet(table_path)
        (found.distinct().join(written, ["uuid", "contact"], "left_anti").join(listings, "contact", "left")
         .select("uuid", "contact", F.coalesce(F.col("_listed") < F.col("created_at"), F.lit(False)).alias("listed"))
         .write.mode("append").parquet(table_path))

    w = both.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def streaming_signup_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain ``accounts`` and ``call_pairs`` through the join of the two; returns its table."""
    accounts, calls = table_glob(data_dir, "accounts"), table_glob(data_dir, "call_pairs")
    root = state_root(spark, "contacts-at-signup", f"{accounts} {calls}")
    start_signup_contacts(account_stream(spark, accounts), call_stream(spark, calls), Tables(spark, data_dir).blacklist,
                          f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return spark.read.schema(SIGNUP_CONTACT_COLUMNS).parquet(f"{root}/table")


def _schema(spark: SparkSession, ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


# Result statement in SQL (DuckDB), checked against the job by the tests -------------------

STREAMING_SIGNUP_CONTACTS_SQL = f"""WITH raw AS (SELECT {Q.normal_phone('caller')} AS x, {Q.normal_phone('callee')} AS y, {Q.call_time('first_call')} AS ts
             FROM call_pairs),
e AS (SELECT x AS src, y AS dst, ts FROM raw WHERE x <> y UNION ALL SELECT y, x, ts FROM raw WHERE x <> y),
a AS (SELECT uuid, {Q.normal_phone('phone_no')} AS p, {Q.utc('created_at')} AS t FROM accounts),
b AS (SELECT {Q.normal_phone('phone')} AS p, min({Q.utc('listed_at')}) AS lo FROM blacklist GROUP BY 1)
SELECT DISTINCT a.uuid, e.dst AS contact, coalesce(b.lo < a.t, false) AS listed
FROM a JOIN e ON e.src = a.p AND e.ts < a.t LEFT JOIN b ON b.p = e.dst"""
