"""Streaming jobs: stop part-way, resume, and match the batch result."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dialnet.plans import registry as R
from dialnet.sources.tables import Tables
from dialnet.streaming import jobs as J
from dialnet.streaming.sources import ACCOUNT_SCHEMA, CALL_SCHEMA, KeyedUpdates, account_stream, call_stream, state_root
from tests.compare import duck_rows, spark_rows


@pytest.fixture(scope="module")
def landing(spark, data_root):
    """The odd call table split into six files, with repeats across files."""
    src = Tables(spark, os.path.join(data_root, "odd")).calls
    folder = tempfile.mkdtemp(prefix="dialnet-landing-")
    src.repartition(6).write.parquet(os.path.join(folder, "calls"))
    return os.path.join(folder, "calls"), src


def test_call_ingest_resumes_exactly_once(spark, landing):
    path, src = landing
    root = tempfile.mkdtemp(prefix="dialnet-stream-")
    table, quarantine, ckpt = f"{root}/table", f"{root}/quarantine", f"{root}/ckpt"
    # First run takes three batches of one file, then the job stops.
    qs = J.start_call_ingest(call_stream(spark, path, 1), table, quarantine, ckpt, available_now=False)
    for q in qs:
        while len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 3 and q.isActive:
            q.awaitTermination(1)
        q.stop()
    # The second run resumes from the checkpoint and drains the rest.
    for q in J.start_call_ingest(call_stream(spark, path, 1), table, quarantine, ckpt):
        q.awaitTermination()
    assert spark_rows(J.read_clean_table(spark, table)) == spark_rows(R.ingest_calls(src)[0])
    bad = spark.read.parquet(quarantine)
    assert bad.count() == src.where(F.col("caller").isNull() | F.col("callee").isNull()).count()


def test_daily_contact_counts_match_batch(spark, landing):
    path, src = landing
    root = tempfile.mkdtemp(prefix="dialnet-stream-")
    sink = KeyedUpdates(f"{root}/pairs", J.COUNT_KEYS)
    J.start_daily_contact_counts(call_stream(spark, path, 2), sink, f"{root}/ckpt").awaitTermination()
    # Restarting over the same files adds nothing.
    J.start_daily_contact_counts(call_stream(spark, path, 2), sink, f"{root}/ckpt").awaitTermination()
    got = J.daily_contact_counts(spark, sink)
    rows = src.where(F.col("caller").isNotNull() & F.col("callee").isNotNull() & (F.col("caller") != F.col("callee")))
    want = rows.groupBy("caller", "dt").agg(F.count_distinct("callee").alias("contacts"),
                                           F.count(F.lit(1)).alias("rows"))
    assert spark_rows(got) == spark_rows(want)


def test_blacklist_contacts_match_batch(spark, landing, data_root):
    path, src = landing
    bl = Tables(spark, os.path.join(data_root, "odd")).blacklist
    root = tempfile.mkdtemp(prefix="dialnet-stream-")
    sink = KeyedUpdates(f"{root}/pairs", J.LISTED_KEYS)
    J.start_blacklist_contacts(call_stream(spark, path, 2), bl, sink, f"{root}/ckpt").awaitTermination()
    got = J.blacklist_contacts(spark, sink)
    from dialnet.functions.phones import normal_phone
    listed = J.listed_numbers(bl)
    hits = (src.where(F.col("caller").isNotNull())
            .select("caller", "dt", normal_phone("caller").alias("own"), normal_phone("callee").alias("listed"))
            .where(~F.col("own").eqNullSafe(F.col("listed")))
            .join(listed, "listed"))
    want = hits.groupBy("caller").agg(F.count_distinct("listed").alias("listed_contacts"),
                                      F.min("dt").alias("first_dt"))
    assert spark_rows(got) == spark_rows(want)


def test_progress_folder_is_the_same_in_a_new_session(spark):
    before = state_root(spark, "job", "source")
    # A restarted driver draws another checkpoint folder below the configured one.
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    assert state_root(spark.newSession(), "job", "source") == before


def test_signup_contacts_resume_and_match_batch(spark, landing, data_root):
    """Calls come first, accounts one file at a time, with a stop in between."""
    path, _ = landing
    odd = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp(prefix="dialnet-stream-")
    t = Tables(spark, odd)
    start = lambda **kw: J.start_signup_contacts(account_stream(spark, f"{root}/accounts", 1), call_stream(spark, path, 3), t.blacklist,
                                                 f"{root}/table", f"{root}/ckpt", **kw)
    halves = t.accounts.withColumn("_half", F.pmod(F.xxhash64("uuid"), F.lit(2)))
    for half in (0, 1):
        halves.where(F.col("_half") == half).drop("_half").coalesce(1).write.mode("append").parquet(f"{root}/accounts")
        start().awaitTermination()
    got = spark.read.schema(J.SIGNUP_CONTACT_COLUMNS).parquet(f"{root}/table")
    assert spark_rows(got) == duck_rows(odd, J.STREAMING_SIGNUP_CONTACTS_SQL)


def test_signup_contacts_keep_calls_out_of_the_state_store(spark):
    """All numbers are made up.  A batch that comes again after a stop writes no row twice."""
    root = tempfile.mkdtemp(prefix="dialnet-stream-")
    first = dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("u", "13900000001", first)], ACCOUNT_SCHEMA).write.parquet(f"{root}/accounts")
    call = ("13900000001", "13900000002", 1, 60, 20170701120000, 20170701120000, "20170808")
    spark.createDataFrame([call], CALL_SCHEMA).write.parquet(f"{root}/calls")
    blacklist = spark.createDataFrame([("13900000002", first - dt.timedelta(days=1))], "phone string, listed_at timestamp")
    for checkpoint in ("ckpt", "lost"):
        query = J.start_signup_contacts(account_stream(spark, f"{root}/accounts"), call_stream(spark, f"{root}/calls"), blacklist,
                                        f"{root}/table", f"{root}/{checkpoint}")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        assert [tuple(r) for r in spark.read.parquet(f"{root}/table").collect()] == [("u", "13900000002", True)]


def test_calls_are_not_moved_to_find_listed_numbers(spark, tmp_path, capsys):
    # Numbers made up for the test.
    spark.createDataFrame([("13000000001", "13000000002", 1, 60, None, None, "20170606")], CALL_SCHEMA).write.parquet(str(tmp_path / "calls"))
    listed = spark.createDataFrame([("+86 130-0000-0002", None)], "phone string, listed_at timestamp")
    sink = KeyedUpdates(str(tmp_path / "sink"), J.LISTED_KEYS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the blacklist were large
    try:
        query = J.start_blacklist_contacts(call_stream(spark, str(tmp_path / "calls")), listed, sink, str(tmp_path / "state"))
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    query.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    assert [tuple(r) for r in J.blacklist_contacts(spark, sink).collect()] == [("13000000001", 1, "20170606")]
