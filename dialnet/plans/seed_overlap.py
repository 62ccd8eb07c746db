"""Seed overlap: how much of a seed's circle one registered contact knows.

Seeds come from the tab-separated seed export (latest cutoff per phone).
Links are the rows of the latest snapshot with a readable first-call time.
Candidates are contacts registered before a fixed date.  The score of a
seed is the largest share of its contacts found in one candidate's closed
neighbourhood.

Variants:

* per-seed cutoffs (default): a candidate's contacts are read as of the
  seed's own cutoff;
* ``pooled``: as of the latest cutoff of any seed that reached the
  candidate, so one seed's score can depend on another seed;
* ``folded``: call times read with month 01 and seconds 00, which lets
  almost every call of the year precede an August cutoff.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.functions.text import score_line
from dialnet.operators import contacts as C
from dialnet.operators import overlap as O
from dialnet.operators.cohorts import registered_phones
from dialnet.plans import sql_fragments as Q
from dialnet.session import fresh_path, materialize
from dialnet.sources.seeds import read_seed_text, seed_cutoffs
from dialnet.sources.sinks import read_lines, write_lines
from dialnet.sources.tables import Tables

SNAPSHOT = "20171008"
REGISTERED_BEFORE = dt.datetime(2017, 8, 1, tzinfo=dt.timezone.utc)


@dataclass
class SeedOverlap:
    """The intermediate relations of one seed overlap run (all lazy)."""

    seeds: DataFrame        # (phone, cutoff)
    links: DataFrame        # (src, dst, ts), earliest per ordered pair
    contacts: DataFrame     # (phone, contact, cutoff)
    registered: DataFrame   # (phone) that may be candidates
    pooled: bool

    @property
    def candidates(self) -> DataFrame:
        """(phone, contact, cutoff): the registered contacts."""
        return C.restrict_contacts(self.contacts, self.registered)

    def for_scoring(self) -> SeedOverlap:
        """The same run with its contacts stored, and the links among them.

        Scoring reads both several times and no other links, so the whole
        snapshot's pairs are never stored.
        """
        contacts = materialize(self.contacts)
        return replace(self, contacts=contacts, links=materialize(O.links_among(self.links, contacts)))

    def candidate_rows(self) -> DataFrame:
        """Candidates with the cutoff their own contacts are read at (``tb``)."""
        if not self.pooled:
            return self.candidates.withColumn("tb", F.col("cutoff"))
        tb = C.pooled_cutoffs(self.candidates).withColumnRenamed("cutoff", "tb")
        return self.candidates.join(tb, "contact").select("phone", "contact", "cutoff", "tb")

    def shared(self) -> DataFrame:
        """(phone, contact, shared, degree); ask a run ``for_scoring``."""
        return O.shared_counts(self.candidate_rows(), self.contacts.select("phone", "contact"),
                               self.links, candidate_cutoff="tb")

    def scores(self, truncate: bool = False) -> DataFrame:
        """(phone, score) for every seed with at least one earlier contact."""
        run_ = self.for_scoring()
        return O.max_overlap(run_.shared(), O.seed_degrees(run_.contacts), truncate).select("phone", "score")


def seed_links(calls: DataFrame, snapshot: str = SNAPSHOT, folded: bool = False) -> DataFrame:
    """(src, dst, ts): earliest first-call link per pair of one snapshot, both ways."""
    snap = calls.where(F.col("dt") == F.lit(snapshot)).select("caller", "callee", "first_call")
    return C.first_links(C.usable_links(C.timed_calls(snap, "first_call", folded=folded)))


def build(seed_lines: DataFrame, calls: DataFrame, accounts: DataFrame, *,
          snapshot: str = SNAPSHOT, registered_before=REGISTERED_BEFORE,
          pooled: bool = False, folded: bool = False) -> SeedOverlap:
    """Assemble the seed overlap relations from raw tables."""
    seeds = seed_cutoffs(seed_lines)
    links = seed_links(calls, snapshot, folded)
    return SeedOverlap(seeds, links, C.contacts_before(seeds, links),
                       registered_phones(accounts, registered_before), pooled)


def seed_overlap(seed_lines: DataFrame, calls: DataFrame, accounts: DataFrame, **kw) -> DataFrame:
    """(phone, score) for every seed phone with an earlier contact."""
    return build(seed_lines, calls, accounts, **kw).scores()


def run(spark: SparkSession, data_dir: str, output: str, seed_file: str | None = None, **kw) -> DataFrame:
    """Score the seeds of ``data_dir`` and write '(phone,score)' lines to ``output``.

    Fails if ``output`` exists.  ``seed_file`` names a text file to read the
    seeds from instead of the folder's table.
    """
    t = Tables(spark, data_dir)
    lines = read_seed_text(spark, seed_file) if seed_file else t.seed_lines
    scores = materialize(seed_overlap(lines, t.calls, t.accounts, **kw))
    write_lines(scores.select(score_line("phone", "score").alias("line")), output)
    return scores


# Jobs with the standard parameters --------------------------------------------------

def _build(spark: SparkSession, data_dir: str, **kw) -> SeedOverlap:
    t = Tables(spark, data_dir)
    return build(t.seed_lines, t.calls, t.accounts, **kw)


def seed_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-seed-cutoff overlap scores, written as text: (phone, score)."""
    return run(spark, data_dir, fresh_path(spark, "seed-overlap"))


def seed_overlap_pooled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap scores with pooled candidate cutoffs, written as text: (phone, score)."""
    return run(spark, data_dir, fresh_path(spark, "seed-overlap-pooled"), pooled=True)


def seed_overlap_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled cutoffs and folded call times, written as text: (phone, score)."""
    return run(spark, data_dir, fresh_path(spark, "seed-overlap-folded"), pooled=True, folded=True)


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '(phone,score)' text lines of the per-seed scores, as written."""
    output = fresh_path(spark, "score-lines")
    run(spark, data_dir, output)
    return read_lines(spark, output)


def seed_contacts_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, cutoff): every seed's contacts before its cutoff."""
    return _build(spark, data_dir).contacts


def seed_contact_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contacts, degree): sorted contact list of every seed."""
    return C.contact_sets(_build(spark, data_dir).contacts)


def registered_seed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, cutoff): contacts registered before 2017-08-01."""
    return _build(spark, data_dir).candidates


def seed_second_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, other): candidates' contacts before the seed cutoff."""
    run_ = _build(spark, data_dir)
    return C.second_hop(run_.candidates, run_.links)


def contact_closed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, members, size) as of the seed's own cutoff."""
    run_ = _build(spark, data_dir)
    return C.closed_sets(run_.candidates, C.second_hop(run_.candidates, run_.links))


def contact_closed_sets_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """(contact, cutoff, members, size) as of the pooled cutoff."""
    run_ = _build(spark, data_dir)
    return C.pooled_closed_sets(run_.candidates, run_.links)


def seed_shared_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, shared, degree, ratio, truncated) per candidate."""
    return O.shared_table(_build(spark, data_dir).for_scoring().shared())


def overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of run sizes: seed_contacts, registered_contacts, max_members.

    The largest pooled neighbourhood is counted, never materialised.
    """
    run_ = _build(spark, data_dir)
    run_ = replace(run_, contacts=materialize(run_.contacts))
    tb = C.pooled_cutoffs(run_.candidates).withColumnRenamed("contact", "phone")
    sizes = C.degrees_before(tb, run_.links).select((F.col("degree") + 1).alias("size"))
    null = F.lit(None).cast("long")
    # Three one-row aggregates stacked and folded into one row.
    parts = (run_.contacts.agg(F.count(F.lit(1)).alias("a")).select("a", null.alias("b"), null.alias("c"))
             .unionByName(run_.candidates.agg(F.count_distinct("contact").alias("b"))
                          .select(null.alias("a"), "b", null.alias("c")))
             .unionByName(sizes.agg(F.max("size").alias("c")).select(null.alias("a"), null.alias("b"), "c")))
    return parts.agg(F.coalesce(F.max("a"), F.lit(0)).cast("long").alias("seed_contacts"),
                     F.coalesce(F.max("b"), F.lit(0)).cast("long").alias("registered_contacts"),
                     F.coalesce(F.max("c"), F.lit(0)).cast("long").alias("max_members"))


def seed_overlap_best_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, shared, degree, score): the contact behind each score.

    For every seed with a candidate, the candidate with the largest shared
    count (the smallest phone string on a tie), so an analyst can see which
    single contact knows most of the seed's circle.
    """
    shared = _build(spark, data_dir).for_scoring().shared()
    best = shared.groupBy("phone").agg(F.min(F.struct((-F.col("shared")).alias("n"), "contact", "degree")).alias("b"))
    return best.select("phone", "b.contact", (-F.col("b.n")).alias("shared"), F.col("b.degree").cast("long").alias("degree"),
                       (-F.col("b.n") / F.col("b.degree")).alias("score"))


def approx_seed_contact_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, contact, jaccard_est): similarity of a seed's contacts and a contact's circle."""
    run_ = _build(spark, data_dir)
    run_ = replace(run_, contacts=materialize(run_.contacts))
    return O.sketched_similarity(run_.candidates, run_.contacts, run_.links)


# Link tables of the latest snapshot ------------------------------------------------

def timed_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, ts) rows of 20171008 with a readable first call."""
    return C.timed_calls(Tables(spark, data_dir).snapshot(SNAPSHOT, ["caller", "callee", "first_call"]))


def timed_calls_last_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, ts) rows of 20171008 with a readable last call."""
    return C.timed_calls(Tables(spark, data_dir).snapshot(SNAPSHOT, ["caller", "callee", "last_call"]),
                         "last_call")


def symmetric_calls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, ts): usable timed rows in both directions, repeats kept."""
    return C.symmetric_calls(C.usable_links(timed_calls_job(spark, data_dir)))


def _parsed_times(spark: SparkSession, data_dir: str, parse) -> DataFrame:
    calls = Tables(spark, data_dir).calls
    return calls.select("first_call", "last_call", parse("first_call").alias("first_ts"),
                        parse("last_call").alias("last_ts"))


def call_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(first_call, last_call, first_ts, last_ts) for every call row."""
    from dialnet.functions.times import parse_call_time
    return _parsed_times(spark, data_dir, parse_call_time)


def call_time_parse_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``call_time_parse`` with month 01 and seconds 00 forced."""
    from dialnet.functions.times import parse_call_time_folded
    return _parsed_times(spark, data_dir, parse_call_time_folded)


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

def _seed_ctes(folded: bool = False) -> str:
    ts = Q.call_time_folded("first_call") if folded else Q.call_time("first_call")
    return f"""WITH {Q.SEED_ROWS},
seeds AS (SELECT phone, max(cutoff) AS cutoff FROM seed_rows WHERE cutoff IS NOT NULL GROUP BY phone),
raw AS (SELECT caller, callee, {ts} AS ts FROM call_pairs WHERE dt = '{SNAPSHOT}'),
ok AS (SELECT * FROM raw WHERE ts IS NOT NULL AND caller IS NOT NULL AND callee IS NOT NULL
       AND caller <> callee),
e AS (SELECT src, dst, min(ts) AS ts FROM (SELECT caller AS src, callee AS dst, ts FROM ok
                                           UNION ALL SELECT callee, caller, ts FROM ok) GROUP BY 1, 2),
n AS (SELECT s.phone, e.dst AS contact, s.cutoff FROM seeds s JOIN e ON e.src = s.phone AND e.ts < s.cutoff),
cand AS (SELECT * FROM n WHERE contact IN (SELECT phone_no FROM accounts
                                           WHERE created_at < TIMESTAMPTZ '2017-08-01 00:00:00+00')),
tb AS (SELECT contact, max(cutoff) AS tb FROM cand GROUP BY contact),
deg AS (SELECT phone, count(*) AS d FROM n GROUP BY 1)"""


def _score_sql(pooled: bool, folded: bool) -> str:
    cut = "tb.tb" if pooled else "c.cutoff"
    return _seed_ctes(folded) + f""",
sh AS (SELECT c.phone, c.contact, 1 + count(n2.contact) AS shared
       FROM cand c JOIN tb USING (contact)
       LEFT JOIN e ON e.src = c.contact AND e.ts < {cut}
       LEFT JOIN n n2 ON n2.phone = c.phone AND n2.contact = e.dst
       GROUP BY 1, 2)
SELECT d.phone, coalesce(max(sh.shared / d.d), 0.0) AS score
FROM deg d LEFT JOIN sh USING (phone) GROUP BY d.phone"""


SEED_OVERLAP_SCORES_SQL = _score_sql(pooled=False, folded=False)
SEED_OVERLAP_POOLED_SCORES_SQL = _score_sql(pooled=True, folded=False)
SEED_OVERLAP_AS_WRITTEN_SCORES_SQL = _score_sql(pooled=True, folded=True)

SEED_CONTACTS_BEFORE_SQL = _seed_ctes() + "\nSELECT phone, contact, cutoff FROM n"

SEED_CONTACT_SETS_SQL = _seed_ctes() + """
SELECT phone, list_sort(list(contact)) AS contacts, count(*) AS degree FROM n GROUP BY phone"""

REGISTERED_SEED_CONTACTS_SQL = _seed_ctes() + "\nSELECT phone, contact, cutoff FROM cand"

SEED_SECOND_HOP_SQL = _seed_ctes() + """
SELECT c.phone, c.contact, e.dst AS other FROM cand c JOIN e ON e.src = c.contact AND e.ts < c.cutoff"""

CONTACT_CLOSED_SETS_SQL = _seed_ctes() + """,
m AS (SELECT c.phone, c.contact, e.dst AS other FROM cand c JOIN e ON e.src = c.contact AND e.ts < c.cutoff
      UNION ALL SELECT phone, contact, contact FROM cand)
SELECT phone, contact, list_sort(list(other)) AS members, count(*) AS size FROM m GROUP BY 1, 2"""

CONTACT_CLOSED_SETS_POOLED_SQL = _seed_ctes() + """,
m AS (SELECT tb.contact, e.dst AS other FROM tb JOIN e ON e.src = tb.contact AND e.ts < tb.tb
      UNION ALL SELECT contact, contact FROM tb)
SELECT m.contact, any_value(tb.tb) AS cutoff, list_sort(list(other)) AS members, count(*) AS size
FROM m JOIN tb USING (contact) GROUP BY m.contact"""

SEED_SHARED_CONTACTS_SQL = _seed_ctes() + """,
sh AS (SELECT c.phone, c.contact, 1 + count(n2.contact) AS shared
       FROM cand c LEFT JOIN e ON e.src = c.contact AND e.ts < c.cutoff
       LEFT JOIN n n2 ON n2.phone = c.phone AND n2.contact = e.dst
       GROUP BY 1, 2)
SELECT sh.phone, sh.contact, sh.shared, d.d AS degree, sh.shared / d.d AS ratio, sh.shared // d.d AS truncated
FROM sh JOIN deg d USING (phone)"""

OVERLAP_STATS_SQL = _seed_ctes() + """,
sizes AS (SELECT tb.contact, 1 + count(e.dst) AS size FROM tb LEFT JOIN e ON e.src = tb.contact AND e.ts < tb.tb
          GROUP BY 1)
SELECT (SELECT count(*) FROM n) AS seed_contacts,
       (SELECT count(DISTINCT contact) FROM cand) AS registered_contacts,
       (SELECT coalesce(max(size), 0) FROM sizes) AS max_members"""

SEED_OVERLAP_BEST_CONTACT_SQL = _seed_ctes() + """,
sh AS (SELECT c.phone, c.contact, 1 + count(n2.contact) AS shared
       FROM cand c LEFT JOIN e ON e.src = c.contact AND e.ts < c.cutoff
       LEFT JOIN n n2 ON n2.phone = c.phone AND n2.contact = e.dst
       GROUP BY 1, 2),
top AS (SELECT phone, max(shared) AS m FROM sh GROUP BY phone)
SELECT sh.phone, min(sh.contact) AS contact, sh.shared, d.d AS degree, sh.shared / d.d AS score
FROM sh JOIN top ON top.phone = sh.phone AND sh.shared = top.m JOIN deg d ON d.phone = sh.phone
GROUP BY sh.phone, sh.shared, d.d"""

APPROX_SEED_CONTACT_JACCARD_SQL = _seed_ctes() + """,
hop AS (SELECT c.phone, c.contact, e.dst AS other FROM cand c JOIN e ON e.src = c.contact AND e.ts < c.cutoff),
sh AS (SELECT c.phone, c.contact,
              1 + (SELECT count(*) FROM hop h JOIN n n2 ON n2.phone = h.phone AND n2.contact = h.other
                   WHERE h.phone = c.phone AND h.contact = c.contact) AS shared,
              1 + (SELECT count(*) FROM hop h WHERE h.phone = c.phone AND h.contact = c.contact) AS m
       FROM cand c)
SELECT sh.phone, sh.contact, sh.shared / (d.d + sh.m - sh.shared) AS jaccard_est
FROM sh JOIN deg d USING (phone)"""


def _timed_sql(col: str) -> str:
    return f"""SELECT caller, callee, ts FROM (SELECT caller, callee, {Q.call_time(col)} AS ts
FROM call_pairs WHERE dt = '{SNAPSHOT}') WHERE ts IS NOT NULL"""


TIMED_CALLS_SQL = _timed_sql("first_call")
TIMED_CALLS_LAST_SQL = _timed_sql("last_call")
SYMMETRIC_CALLS_SQL = f"""WITH t AS ({TIMED_CALLS_SQL}),
ok AS (SELECT * FROM t WHERE caller IS NOT NULL AND callee IS NOT NULL AND caller <> callee)
SELECT caller AS src, callee AS dst, ts FROM ok UNION ALL SELECT callee, caller, ts FROM ok"""


def _parse_sql(folded: bool) -> str:
    f = Q.call_time_folded if folded else Q.call_time
    return (f"SELECT first_call, last_call, {f('first_call')} AS first_ts, {f('last_call')} AS last_ts "
            "FROM call_pairs")


CALL_TIME_PARSE_SQL = _parse_sql(False)
CALL_TIME_PARSE_FOLDED_SQL = _parse_sql(True)
