"""Cohort overlap: the overlap score for blacklisted and clean new accounts.

Seeds are accounts that signed up in August 2017, split by whether their
exact phone string is listed, and capped per cohort (first accounts by
signup time, then uuid).  A seed's phone is its trimmed registry phone and
its cutoff the signup time.  Links are rows of the latest snapshot whose
caller or callee is a registered phone (any signup time), read at their
last-call time.  Every contact is a candidate, and candidates' contacts are
read as of the seed's cutoff.  Seeds without contacts score 0.0.

``truncate`` reproduces an integer division (1.0 only when one contact's
circle covers the whole seed set); ``folded`` reads call times with month
01 and seconds 00.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dialnet.functions.text import score_line
from dialnet.operators import contacts as C
from dialnet.operators import overlap as O
from dialnet.operators.cohorts import cohort_seeds, seed_cohorts
from dialnet.plans import sql_fragments as Q
from dialnet.session import fresh_path, materialize, stored
from dialnet.sources.sinks import write_lines, write_table
from dialnet.sources.tables import Tables

SNAPSHOT = "20171008"
WINDOW_START = dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc)
WINDOW_END = dt.datetime(2017, 9, 1, tzinfo=dt.timezone.utc)
COHORT_SIZE = 500


@dataclass
class CohortOverlap:
    seeds: DataFrame       # (phone, cutoff, cohort), one per phone
    timed: DataFrame       # (caller, callee, ts) qualifying link rows (lazy; incident calls only)
    links: DataFrame       # (src, dst, ts) earliest per ordered pair before the last cutoff, registered or not
    registered: DataFrame  # (phone)

    @property
    def contacts(self) -> DataFrame:
        """(phone, contact, cutoff) over links that touch a registered phone."""
        contacts = C.contacts_before(self.seeds.select("phone", "cutoff"), self.links)
        return C.calls_touching_phones(contacts, self.registered, ends=(_plain(contacts, "phone"), _plain(contacts, "contact")))

    def scores(self, truncate: bool = False) -> DataFrame:
        """(phone, cohort, degree, score) for every seed."""
        pairs = stored(self.links.where("src < dst").select(F.col("src").alias("x"), F.col("dst").alias("y"), "ts"), "first-links")
        links = C.both_ways(pairs)
        contacts = materialize(replace(self, links=links).contacts)
        best = O.best_overlap(contacts, links, truncate, self.registered, _plain(contacts, "contact"))
        return (self.seeds.join(best, "phone", "left")
                .select("phone", "cohort", F.coalesce("degree", F.lit(0)).cast("long").alias("degree"),
                        F.coalesce("score", F.lit(0.0)).alias("score")))


def _plain(rows: DataFrame, column: str) -> str:
    """What the registry knows of a phone column: of phones taken with a day, the phone alone."""
    return f"{column}.phone" if isinstance(rows.schema[column].dataType, StructType) else column


def usable_rows(calls: DataFrame, snapshot: str = SNAPSHOT, folded: bool = False) -> DataFrame:
    """(caller, callee, ts): usable rows of the snapshot at their last-call time."""
    snap = calls.where(F.col("dt") == F.lit(snapshot)).select("caller", "callee", "last_call")
    return C.usable_links(C.timed_calls(snap, "last_call", folded=folded))


def cohort_links(calls: DataFrame, accounts: DataFrame, snapshot: str = SNAPSHOT,
                 folded: bool = False) -> DataFrame:
    """(caller, callee, ts): usable rows touching a registered phone."""
    return C.calls_touching_phones(usable_rows(calls, snapshot, folded),
                                   accounts.select(F.col("phone_no").alias("phone")))


def cohort_first_links(calls: DataFrame, accounts: DataFrame, snapshot: str = SNAPSHOT,
                       folded: bool = False) -> DataFrame:
    """(src, dst, ts): earliest qualifying link per pair, both directions.

    Whether a row touches a registered phone depends only on its pair, so
    the registry test runs on the per-pair minimum rather than on every row.
    """
    pairs = C.pair_first_times(usable_rows(calls, snapshot, folded))
    registered = accounts.select(F.col("phone_no").alias("phone"))
    return C.both_ways(C.calls_touching_phones(pairs, registered, ends=("x", "y")))


def build(accounts: DataFrame, blacklist: DataFrame, calls: DataFrame, *,
          cohort_size: int | None = COHORT_SIZE, folded: bool = False,
          snapshot: str = SNAPSHOT, start=WINDOW_START, end=WINDOW_END) -> CohortOverlap:
    """Assemble the cohort overlap relations from raw tables."""
    seeds = cohort_seeds(seed_cohorts(accounts, blacklist, start, end, cohort_size))
    timed = cohort_links(calls, accounts, snapshot, folded)
    return _overlap(seeds, timed, usable_rows(calls, snapshot, folded), accounts, end)


def _overlap(seeds: DataFrame, timed: DataFrame, rows: DataFrame, accounts: DataFrame, end: dt.datetime) -> CohortOverlap:
    # Every cutoff lies before the end of the window, so later calls count for nobody.
    links = C.first_links(rows.where(F.col("ts") < F.lit(end)))
    return CohortOverlap(seeds, timed, links, accounts.select(F.col("phone_no").alias("phone")))


def cohort_overlap(accounts: DataFrame, blacklist: DataFrame, calls: DataFrame, *,
                   truncate: bool = False, **kw) -> DataFrame:
    """(phone, cohort, score) for every seed of the capped cohorts."""
    return build(accounts, blacklist, calls, **kw).scores(truncate).select("phone", "cohort", "score")


def scores_by_snapshot(accounts: DataFrame, blacklist: DataFrame, calls: DataFrame, *,
                       start=WINDOW_START, end=WINDOW_END) -> DataFrame:
    """(phone, dt, cohort, degree, score): every account of the window in every snapshot.

    All snapshots are scored in one plan: a phone is taken together with the day of
    its snapshot, so phones of different days never meet.
    """
    days = [r["dt"] for r in calls.select("dt").distinct().collect()]
    seeds = cohort_seeds(seed_cohorts(accounts, blacklist, start, end, None))
    every_day = F.explode(F.array(*map(F.lit, days)).cast("array<string>"))
    on_day = lambda phone: F.struct("dt", F.col(phone).alias("phone"))
    seeds = seeds.withColumn("dt", every_day).select(on_day("phone").alias("phone"), "cutoff", "cohort")
    rows = C.usable_links(calls).select(on_day("caller").alias("caller"), on_day("callee").alias("callee"), "last_call")
    run_ = _overlap(seeds, rows, C.timed_calls(rows, "last_call"), accounts, end)
    return run_.scores().select("phone.phone", "phone.dt", "cohort", "degree", "score")


def run(spark: SparkSession, data_dir: str, output: str, **kw) -> DataFrame:
    """Score the cohorts of ``data_dir`` and write '(phone,score)' lines.

    Fails if ``output`` exists.
    """
    t = Tables(spark, data_dir)
    scores = materialize(cohort_overlap(t.accounts, t.blacklist, t.calls, **kw))
    write_lines(scores.select(score_line("phone", "score").alias("line")), output)
    return scores


# Jobs with the standard parameters --------------------------------------------------

def _build(spark: SparkSession, data_dir: str, **kw) -> CohortOverlap:
    t = Tables(spark, data_dir)
    return build(t.accounts, t.blacklist, t.calls, **kw)


def cohort_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, cohort, score): true-ratio scores of the capped cohorts, written as text."""
    return run(spark, data_dir, fresh_path(spark, "cohort-overlap"))


def cohort_overlap_truncated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, cohort, score): 1.0 when one contact covers the seed's circle."""
    return run(spark, data_dir, fresh_path(spark, "cohort-overlap-truncated"), truncate=True)


def cohort_overlap_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated scores with folded call times."""
    return run(spark, data_dir, fresh_path(spark, "cohort-overlap-folded"), truncate=True, folded=True)


def all_account_overlap_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, cohort, degree, score) for every August account, uncapped, written as a table."""
    return run_all_account_scores(spark, data_dir, fresh_path(spark, "account-scores"))


def run_all_account_scores(spark: SparkSession, data_dir: str, table_path: str, **kw) -> DataFrame:
    """Score every account of the signup window (August 2017) and write the scores as a parquet table."""
    write_table(_build(spark, data_dir, cohort_size=None, **kw).scores(), table_path)
    return spark.read.parquet(table_path)


def cohort_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort: accounts, with_contacts, mean_score, full_cover, max_degree."""
    s = all_account_overlap_scores(spark, data_dir)
    has = F.col("degree") > 0
    return (s.groupBy("cohort")
            .agg(F.count(F.lit(1)).alias("accounts"),
                 F.count(F.when(has, 1)).alias("with_contacts"),
                 F.avg(F.when(has, F.col("score"))).alias("mean_score"),
                 F.count(F.when(F.col("score") == 1.0, 1)).alias("full_cover"),
                 F.max("degree").alias("max_degree")))


def cohort_incident_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, caller, callee, ts): link rows touching each seed before its cutoff."""
    run_ = _build(spark, data_dir)
    return C.incident_calls(run_.seeds.select("phone", "cutoff"), run_.timed)


def seed_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid, phone_no, created_at, cohort): the two capped cohorts."""
    t = Tables(spark, data_dir)
    return seed_cohorts(t.accounts, t.blacklist, WINDOW_START, WINDOW_END, COHORT_SIZE)


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

def _cohort_ctes(capped: bool = True, folded: bool = False) -> str:
    ts = Q.call_time_folded("last_call") if folded else Q.call_time("last_call")
    cap = "WHERE rn <= 500" if capped else ""
    return f"""WITH win AS (SELECT uuid, phone_no, created_at FROM accounts
             WHERE created_at >= TIMESTAMPTZ '2017-08-01 00:00:00+00'
               AND created_at < TIMESTAMPTZ '2017-09-01 00:00:00+00'
               AND {Q.trim_edges('phone_no')} <> ''),
tagged AS (SELECT w.*, CASE WHEN EXISTS (SELECT 1 FROM blacklist b WHERE b.phone = w.phone_no)
                            THEN 'blacklisted' ELSE 'clean' END AS cohort FROM win w),
capped AS (SELECT uuid, phone_no, created_at, cohort FROM (
             SELECT *, row_number() OVER (PARTITION BY cohort ORDER BY created_at, uuid) AS rn FROM tagged) {cap}),
s0 AS (SELECT {Q.trim_edges('phone_no')} AS phone, {Q.utc('created_at')} AS cutoff, cohort FROM capped),
seeds AS (SELECT phone, max(cutoff) AS cutoff,
                 arg_max(cohort, (cutoff, cohort = 'blacklisted')) AS cohort FROM s0 GROUP BY phone),
raw AS (SELECT caller, callee, {ts} AS ts FROM call_pairs WHERE dt = '{SNAPSHOT}'),
ok AS (SELECT * FROM raw WHERE ts IS NOT NULL AND caller IS NOT NULL AND callee IS NOT NULL AND caller <> callee
         AND (caller IN (SELECT phone_no FROM accounts) OR callee IN (SELECT phone_no FROM accounts))),
e AS (SELECT src, dst, min(ts) AS ts FROM (SELECT caller AS src, callee AS dst, ts FROM ok
                                           UNION ALL SELECT callee, caller, ts FROM ok) GROUP BY 1, 2),
n AS (SELECT s.phone, e.dst AS contact, s.cutoff FROM seeds s JOIN e ON e.src = s.phone AND e.ts < s.cutoff),
deg AS (SELECT phone, count(*) AS d FROM n GROUP BY 1),
sh AS (SELECT c.phone, c.contact, 1 + count(n2.contact) AS shared
       FROM n c LEFT JOIN e ON e.src = c.contact AND e.ts < c.cutoff
       LEFT JOIN n n2 ON n2.phone = c.phone AND n2.contact = e.dst
       GROUP BY 1, 2)"""


def _cohort_scores(truncate: bool, folded: bool) -> str:
    ratio = "floor(sh.shared / d.d)" if truncate else "sh.shared / d.d"
    return _cohort_ctes(True, folded) + f""",
best AS (SELECT d.phone, max({ratio}) AS score FROM deg d JOIN sh USING (phone) GROUP BY d.phone)
SELECT s.phone, s.cohort, CAST(coalesce(b.score, 0.0) AS DOUBLE) AS score
FROM seeds s LEFT JOIN best b USING (phone)"""


COHORT_OVERLAP_SCORES_SQL = _cohort_scores(truncate=False, folded=False)
COHORT_OVERLAP_TRUNCATED_SCORES_SQL = _cohort_scores(truncate=True, folded=False)
COHORT_OVERLAP_AS_WRITTEN_SCORES_SQL = _cohort_scores(truncate=True, folded=True)

ALL_ACCOUNT_OVERLAP_SCORES_SQL = _cohort_ctes(capped=False) + """,
best AS (SELECT d.phone, max(sh.shared / d.d) AS score FROM deg d JOIN sh USING (phone) GROUP BY d.phone)
SELECT s.phone, s.cohort, coalesce(d.d, 0) AS degree, CAST(coalesce(b.score, 0.0) AS DOUBLE) AS score
FROM seeds s LEFT JOIN best b USING (phone) LEFT JOIN deg d USING (phone)"""

COHORT_SCORE_SUMMARY_SQL = f"""WITH s AS ({ALL_ACCOUNT_OVERLAP_SCORES_SQL})
SELECT cohort, count(*) AS accounts, count(*) FILTER (WHERE degree > 0) AS with_contacts,
       avg(score) FILTER (WHERE degree > 0) AS mean_score,
       count(*) FILTER (WHERE score = 1.0) AS full_cover, max(degree) AS max_degree
FROM s GROUP BY cohort"""

COHORT_INCIDENT_CALLS_SQL = _cohort_ctes() + """
SELECT s.phone, o.caller, o.callee, o.ts FROM seeds s
JOIN ok o ON (o.caller = s.phone OR o.callee = s.phone) AND o.ts < s.cutoff"""

SEED_COHORTS_SQL = _cohort_ctes() + "\nSELECT uuid, phone_no, created_at, cohort FROM capped"
