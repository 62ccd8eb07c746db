"""Text sinks, keyed upsert tables and the partitioned call ingest."""

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from dialnet.plans import cohort_overlap as CO
from dialnet.plans import registry as R
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from dialnet.sources import keyed
from dialnet.sources.seeds import parse_seed_lines, read_seed_text
from dialnet.sources.sinks import read_lines, write_lines
from dialnet.sources.tables import Tables
from tests.compare import spark_rows


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="dialnet-test-")


def test_score_lines_round_trip_and_refuse_existing(spark, sf01, scratch):
    out = os.path.join(scratch, "scores")
    scores = SO.run(spark, sf01, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    back = spark_rows(read_lines(spark, out))
    expected = spark_rows(SO.score_lines(spark, sf01))
    assert back == expected and sum(back.values()) == scores.count()
    with pytest.raises(AnalysisException):
        SO.run(spark, sf01, out)


def test_triangle_export_round_trip(spark, sf01, scratch):
    out = os.path.join(scratch, "tri")
    rows = UG.run_triangle_export(spark, sf01, out)
    lines = read_lines(spark, out)
    parsed = lines.select(F.split("line", "\t").alias("p")).select(
        *[F.col("p")[i].cast("long").alias(c) for i, c in enumerate(("id", "a", "b"))])
    assert spark_rows(parsed) == spark_rows(rows)
    assert lines.where(F.col("line") == "").count() == 0


def test_write_lines_many_files(spark, scratch):
    df = spark.range(100).select(F.col("id").cast("string").alias("line")).repartition(4)
    out = os.path.join(scratch, "many")
    write_lines(df, out, single_file=False)
    assert read_lines(spark, out).count() == 100


def test_account_table_takes_parts_and_repeats(spark, sf01, scratch):
    root = os.path.join(scratch, "accounts")
    accounts = Tables(spark, sf01).accounts
    early = F.coalesce(F.col("created_at") < "2017-01-01", F.lit(True))
    R.upsert_accounts(spark, root, accounts.where(early))
    for _ in range(2):
        view = R.upsert_accounts(spark, root, accounts.where(~early))
    assert spark_rows(view) == spark_rows(R.account_phone_rows(accounts))
    assert keyed.versions(spark, root) == [1, 2, 3]
    stored = spark.read.parquet(keyed.version_path(root, 3))
    assert stored.count() == stored.select("phone").distinct().count() == view.count()


def test_an_account_leaves_its_old_phone(spark, scratch):
    root, ddl = os.path.join(scratch, "moved"), "uuid string, phone_no string, created_at timestamp"
    R.upsert_accounts(spark, root, spark.createDataFrame([("a", "138", None), ("b", "138", None), ("c", "139", None)], ddl))
    view = R.upsert_accounts(spark, root, spark.createDataFrame([("b", "+137", None), ("c", None, None)], ddl))
    assert sorted((r["phone"], r["uuid"], r["accounts"]) for r in view.collect()) == [("137", "b", 1), ("138", "a", 1)]


def test_upsert_passes_over_a_half_written_version(spark, scratch):
    root = os.path.join(scratch, "broken")
    rows = spark.createDataFrame([("a", 1)], "k string, v int")
    keyed.upsert(spark, root, rows, ["k"])
    os.makedirs(keyed.version_path(root, 2))
    out = keyed.upsert(spark, root, spark.createDataFrame([("b", 2)], "k string, v int"), ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 2)]
    assert keyed.versions(spark, root) == [1, 3]


def test_keyed_upsert_replaces_matched_keys(spark, scratch):
    root = os.path.join(scratch, "kv")
    keyed.upsert(spark, root, spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"), ["k"])
    out = keyed.upsert(spark, root, spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int"), ["k"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1), ("b", 3), ("c", 4)]


def test_new_listings_keep_earlier_dates_and_counts(spark, sf01, scratch):
    root = os.path.join(scratch, "listings")
    listings = Tables(spark, sf01).blacklist
    early = F.coalesce(F.col("listed_at") < "2017-01-01", F.lit(True))
    R.upsert_listings(spark, root, listings.where(early), "early")
    for _ in range(2):
        view = R.upsert_listings(spark, root, listings.where(~early), "late")
    assert spark_rows(view) == spark_rows(R.blacklist_merge(spark, sf01))
    stored = spark.read.parquet(keyed.version_path(root, 3))
    assert stored.count() == stored.select("phone").distinct().count() == view.count()


def test_pair_totals_are_unchanged_by_repeating_a_snapshot(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    root = os.path.join(scratch, "pairs")
    calls = Tables(spark, data_dir).calls
    for dt in ("20170606", "20171008", "20170808", "20171008"):
        table = R.upsert_pair_totals(spark, root, calls.where(F.col("dt") == dt))
    assert spark_rows(table) == spark_rows(R.latest_pair_totals(spark, data_dir))


def test_reload_replaces_only_its_days_and_clears_repaired_faults(spark, sf01, scratch):
    calls = Tables(spark, sf01).calls
    R.load_calls(spark, calls, scratch)
    assert spark_rows(R.clean_calls(spark, scratch)) == spark_rows(R.ingest_calls(calls)[0])
    bad = calls.where(F.col("caller").isNull() | F.col("callee").isNull())
    assert R.quarantined_calls(spark, scratch).count() == bad.count()
    repaired = calls.where("dt = '20170808'").fillna("13800000000", ["caller", "callee"])
    R.load_calls(spark, repaired, scratch)
    assert R.quarantined_calls(spark, scratch).where("dt = '20170808'").count() == 0
    assert R.quarantined_calls(spark, scratch).count() == bad.where("dt <> '20170808'").count()
    assert R.clean_calls(spark, scratch).where("dt = '20170808'").count() == repaired.distinct().count()


def test_seed_text_keeps_carriage_returns(spark, scratch):
    # Made-up lines: a carriage return, a blank line and a short one.
    lines = ["u1\t2017-08-01 10:00:00\t1\tf\t138\r", "", "u2\tx", "u3\t2017-08-02 10:00:00\t1\tf\t139"]
    with open(os.path.join(scratch, "seeds.txt"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    back = read_seed_text(spark, os.path.join(scratch, "seeds.txt"))
    table = spark.createDataFrame([(x,) for x in lines], "line string")
    assert spark_rows(back) == spark_rows(table)
    assert spark_rows(parse_seed_lines(back)) == spark_rows(parse_seed_lines(table))


def test_cohort_scores_are_written_once(spark, data_root, scratch):
    data_dir, out = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "cohorts")
    scores = CO.run(spark, data_dir, out)
    assert read_lines(spark, out).count() == scores.count()
    with pytest.raises(AnalysisException):
        CO.run(spark, data_dir, out)


def java_double(x: float) -> str:
    """Java's Double.toString layout for finite doubles, written out for the test.

    Plain decimals for 1e-3 <= |x| < 1e7, otherwise the shortest digits as
    d.ddd followed by E and the exponent.
    """
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    ds = "".join(map(str, digits))
    return f"{'-' if sign else ''}{ds[0]}.{ds[1:] or '0'}E{len(ds) - 1 + exponent}"


def test_score_lines_format_independently(spark, sf01):
    scores = SO.seed_overlap_job(spark, sf01).collect()
    want = {f"({r['phone']},{java_double(r['score'])})" for r in scores}
    got = {r["line"] for r in SO.score_lines(spark, sf01).collect()}
    assert got == want
    assert java_double(0.0004) == "4.0E-4" and java_double(1 / 3) == "0.3333333333333333"


def test_all_account_scores_table_round_trip(spark, sf01, scratch):
    path = os.path.join(scratch, "all_scores")
    back = CO.run_all_account_scores(spark, sf01, path)
    assert spark_rows(back) == spark_rows(CO.all_account_overlap_scores(spark, sf01))
    with pytest.raises(AnalysisException):
        CO.run_all_account_scores(spark, sf01, path)
