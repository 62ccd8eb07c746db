"""Studies on top of the overlap jobs and the user graph.

They answer questions that come up when scores turn into decisions: how stable a
score is, where to set a threshold, which accounts touch collection lines, what
was known about an account when it signed up, and whether a snapshot is fit to use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.functions.phones import normal_phone, trim_phone
from dialnet.functions.times import parse_call_time
from dialnet.operators import contacts as C
from dialnet.operators import overlap as O
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import sql_fragments as Q
from dialnet.plans import user_graph as UG
from dialnet.plans.registry import account_phone_rows
from dialnet.session import fresh_path, materialize, stored
from dialnet.sources.sinks import write_table
from dialnet.sources.tables import CALL_COLUMNS, Tables

# The collection line and the nine service lines.
SHARED_LINES = tuple(f"1990000000{i}" for i in range(10))


def _written(df: DataFrame, name: str) -> DataFrame:
    """Write a result as a new table and return it as read back."""
    path = fresh_path(df.sparkSession, name)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


# Cohorts ------------------------------------------------------------------------------

def cohort_overlap_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, dt, cohort, degree, score): every August account's score in each snapshot."""
    t = Tables(spark, data_dir)
    return _written(CO.scores_by_snapshot(t.accounts, t.blacklist, t.calls), "scores-by-snapshot")


def hub_exposure_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """(cohort, line, seeds, linked, share): August accounts linked to each shared line before signup."""
    t = Tables(spark, data_dir)
    run = CO.build(t.accounts, t.blacklist, t.calls, cohort_size=None)
    linked = (run.contacts.where(F.col("contact").isin(*SHARED_LINES)).join(run.seeds.select("phone", "cohort"), "phone")
              .groupBy("cohort", F.col("contact").alias("line")).agg(F.count("*").alias("_n")))
    lines = (run.seeds.groupBy("cohort").agg(F.count("*").alias("seeds"))
             .select("cohort", "seeds", F.explode(F.array(*map(F.lit, SHARED_LINES))).alias("line")))
    n = F.coalesce("_n", F.lit(0)).cast("long")
    return lines.join(linked, ["cohort", "line"], "left").select("cohort", "line", "seeds", n.alias("linked"),
                                                                 (n / F.col("seeds")).alias("share"))


def overlap_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rank, score, blacklisted, clean, blacklisted_share, clean_share, hit_rate) per possible cut-off.

    Accounts are counted per distinct score first; only those counts are put in
    one global order.
    """
    scores = CO.all_account_overlap_scores(spark, data_dir).where("degree > 0")
    per = scores.groupBy("score").agg(*[F.count(F.when(F.col("cohort") == c, 1)).alias(c) for c in ("blacklisted", "clean")])
    down = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy()
    share = lambda c: F.try_divide(F.sum(c).over(down), F.sum(c).over(whole)).alias(f"{c}_share")
    caught = {c: F.sum(c).over(down) for c in ("blacklisted", "clean")}
    return per.select(F.row_number().over(Window.orderBy(F.col("score").desc())).cast("long").alias("rank"), "score",
                      caught["blacklisted"].alias("blacklisted"), caught["clean"].alias("clean"),
                      share("blacklisted"), share("clean"),
                      (caught["blacklisted"] / (caught["blacklisted"] + caught["clean"])).alias("hit_rate"))


# Accounts at signup ---------------------------------------------------------------------

def contact_degree_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, cutoff, degree): distinct counterparts of each account's number at signup."""
    t = Tables(spark, data_dir)
    asked = (t.accounts.select(trim_phone("phone_no").alias("phone"), F.col("created_at").alias("cutoff"))
             .where((F.col("phone") != "") & F.col("cutoff").isNotNull()))
    return C.degrees_before(asked, materialize(SO.seed_links(t.calls)))


def signup_risk_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: its call circle as of signup, and whether it was listed afterwards.

    Columns: uuid, contacts, account_contacts, listed_contacts, overlap,
    listed_before and the label.  Nothing that happened at or after signup
    enters a feature.
    """
    t = Tables(spark, data_dir)
    calls = C.with_normal_phones(t.snapshot(SO.SNAPSHOT, ["caller", "callee", "first_call"]))
    links = C.both_ways(stored(C.pair_first_times(C.usable_links(C.timed_calls(calls))), "first-links"))
    # The accounts are numbered, since the numbers are moved with every contact.
    people = materialize(t.accounts.select("uuid", normal_phone("phone_no").alias("own"), F.col("created_at").alias("cutoff"))
                         .where(F.col("own").isNotNull() & F.col("cutoff").isNotNull()).withColumn("account", F.monotonically_increasing_id()))
    joined = t.accounts.groupBy(normal_phone("phone_no").alias("_p")).agg(F.min("created_at").alias("joined"))
    listed = t.blacklist.groupBy(normal_phone("phone").alias("_p")).agg(F.min("listed_at").alias("listed"), F.max("listed_at").alias("relisted"))

    seen = joined.join(listed, "_p", "full")
    # The overlap operators take any seed key; here it is the account, not its phone.
    contacts = materialize(people.join(links, (people["own"] == links["src"]) & (links["ts"] < people["cutoff"]))
                           .select(F.col("account").alias("phone"), F.col("dst").alias("contact"), "cutoff"))
    best = O.best_overlap(contacts, links).select(F.col("phone").alias("account"), F.col("score").alias("overlap"))
    known = (contacts.join(seen, F.col("contact") == seen["_p"], "left")
             .groupBy(F.col("phone").alias("account"))
             .agg(F.count("*").alias("contacts"), F.count(F.when(F.col("joined") < F.col("cutoff"), 1)).alias("account_contacts"),
                  F.count(F.when(F.col("listed") < F.col("cutoff"), 1)).alias("listed_contacts")))
    rows = people.join(known, "account", "left").join(best, "account", "left").join(listed, people["own"] == listed["_p"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return _written(rows.select(
        "uuid", count("contacts"), count("account_contacts"), count("listed_contacts"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce(F.col("listed") < F.col("cutoff"), F.lit(False)).alias("listed_before"),
        F.coalesce((F.col("relisted") >= F.col("cutoff")).cast("int"), F.lit(0)).alias("label")), "training-rows")


def blacklisted_triangle_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, triangles, one_listed, both_listed): listed users in each vertex's triangles."""
    graph = UG._build(spark, data_dir)
    listed = graph.vertices.where(F.col("label") == 1).select("id")
    corners = (graph.corners().join(listed.select(F.col("id").alias("a"), F.lit(1).alias("_a")), "a", "left")
               .join(listed.select(F.col("id").alias("b"), F.lit(1).alias("_b")), "b", "left"))
    n = F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))
    counts = corners.groupBy("id").agg(F.count("*").alias("triangles"), F.count(F.when(n == 1, 1)).alias("one_listed"),
                                       F.count(F.when(n == 2, 1)).alias("both_listed"))
    return graph.vertices.join(counts, "id", "left").select(
        "id", "label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("triangles", "one_listed", "both_listed")])


# Tables as a whole ------------------------------------------------------------------------

def snapshot_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of faults per snapshot: repeats, unusable ends and times, and lost pairs."""
    calls = Tables(spark, data_dir).calls
    # Equal rows become one with a count, so every figure below is a weighted sum.
    rows = calls.groupBy(*CALL_COLUMNS).agg(F.count("*").alias("n"))
    total = lambda test, name: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name)
    invalid: dict[str, Column] = {c: F.col(c).isNotNull() & parse_call_time(c).isNull() for c in ("first_call", "last_call")}
    late = parse_call_time("last_call").isNotNull() & (F.substring(F.col("last_call").cast("string"), 1, 8) > F.col("dt"))
    faults = rows.groupBy("dt").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("repeated_rows"),
        total(F.col("caller").isNull() | F.col("callee").isNull(), "null_ends"), total(F.col("caller") == F.col("callee"), "self_rows"),
        total(invalid["first_call"], "bad_first"), total(invalid["last_call"], "bad_last"), total(late, "late_rows"))

    pairs = materialize(calls.select("dt", normal_phone("caller").alias("x"), normal_phone("callee").alias("y"))
                        .where("x is not null and y is not null").distinct())
    days = faults.select("dt", F.lag("dt").over(Window.orderBy("dt")).alias("_before"))
    # A join by day alone would gather each snapshot in one task.
    following = F.broadcast(days.select(F.col("dt").alias("_next"), F.col("_before").alias("dt")))
    expected = pairs.join(following, "dt").select(F.col("_next").alias("dt"), "x", "y")
    lost = expected.join(pairs, ["dt", "x", "y"], "left_anti").groupBy("dt").agg(F.count("*").alias("_lost"))
    return (faults.join(days, "dt").join(lost, "dt", "left")
            .select(*faults.columns, F.when(F.col("_before").isNotNull(), F.coalesce("_lost", F.lit(0))).alias("lost_pairs")))


def number_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per phone number across calls, registry and blacklist.

    Columns: phone, spellings, uuid, listed, first_listed, first_dt, contacts.
    """
    t = Tables(spark, data_dir)
    pairs = materialize(t.calls.groupBy("caller", "callee").agg(F.min("dt").alias("dt")))
    ends = pairs.select("dt", F.explode(F.array("caller", "callee")).alias("raw"))
    none = F.lit(None).cast("string").alias("dt")
    spelled = (ends.unionByName(t.accounts.select(none, F.col("phone_no").alias("raw")))
               .unionByName(t.blacklist.select(none, F.col("phone").alias("raw")))
               .groupBy("raw").agg(F.min("dt").alias("dt")))
    numbers = (spelled.groupBy(normal_phone("raw").alias("phone")).agg(F.count("*").alias("spellings"), F.min("dt").alias("first_dt"))
               .where("phone is not null"))
    linked = pairs.select(normal_phone("caller").alias("x"), normal_phone("callee").alias("y")).where("x <> y")
    circles = (linked.unionByName(linked.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct()
               .groupBy(F.col("x").alias("phone")).agg(F.count("*").alias("_contacts")))
    listings = (t.blacklist.groupBy(normal_phone("phone").alias("phone"))
                .agg(F.min("listed_at").alias("first_listed"), F.lit(True).alias("_listed")))
    return (numbers.join(account_phone_rows(t.accounts).select("phone", "uuid"), "phone", "left")
            .join(listings, "phone", "left").join(circles, "phone", "left")
            .select("phone", "spellings", "uuid", F.coalesce("_listed", F.lit(False)).alias("listed"), "first_listed", "first_dt",
                    F.coalesce("_contacts", F.lit(0)).alias("contacts")))


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

HUB_EXPOSURE_BY_COHORT_SQL = CO._cohort_ctes(capped=False) + """,
lines AS (SELECT '1990000000' || i AS line FROM range(10) r(i)),
c AS (SELECT cohort, count(*) AS seeds FROM seeds GROUP BY cohort),
l AS (SELECT s.cohort, n.contact AS line, count(*) AS linked FROM n JOIN seeds s USING (phone) GROUP BY 1, 2)
SELECT c.cohort, lines.line, c.seeds, coalesce(l.linked, 0) AS linked, coalesce(l.linked, 0) / c.seeds AS share
FROM c CROSS JOIN lines LEFT JOIN l ON l.cohort = c.cohort AND l.line = lines.line"""

OVERLAP_SCORE_THRESHOLDS_SQL = f"""WITH s AS (SELECT * FROM ({CO.ALL_ACCOUNT_OVERLAP_SCORES_SQL}) WHERE degree > 0),
p AS (SELECT score, count(*) FILTER (WHERE cohort = 'blacklisted') AS b, count(*) FILTER (WHERE cohort = 'clean') AS c
      FROM s GROUP BY score),
r AS (SELECT row_number() OVER (ORDER BY score DESC) AS rank, score,
             CAST(sum(b) OVER (ORDER BY score DESC) AS BIGINT) AS b, CAST(sum(c) OVER (ORDER BY score DESC) AS BIGINT) AS c FROM p)
SELECT rank, score, b AS blacklisted, c AS clean, b / nullif((SELECT max(b) FROM r), 0) AS blacklisted_share,
       c / nullif((SELECT max(c) FROM r), 0) AS clean_share, b / (b + c) AS hit_rate FROM r"""

CONTACT_DEGREE_AS_OF_SQL = SO._seed_ctes() + f""",
q AS (SELECT DISTINCT {Q.trim_edges('phone_no')} AS phone, {Q.utc('created_at')} AS cutoff FROM accounts
      WHERE {Q.trim_edges('phone_no')} <> '' AND created_at IS NOT NULL)
SELECT q.phone, q.cutoff, count(e.dst) AS degree FROM q LEFT JOIN e ON e.src = q.phone AND e.ts < q.cutoff GROUP BY 1, 2"""

BLACKLISTED_TRIANGLE_EXPOSURE_SQL = UG._graph_ctes() + """,
k AS (SELECT c.id, (a.label = 1)::INT + (b.label = 1)::INT AS n FROM corners c JOIN uverts a ON a.id = c.a JOIN uverts b ON b.id = c.b)
SELECT u.id, u.label, count(k.n) AS triangles, count(*) FILTER (WHERE k.n = 1) AS one_listed,
       count(*) FILTER (WHERE k.n = 2) AS both_listed
FROM uverts u LEFT JOIN k USING (id) GROUP BY u.id, u.label"""

SNAPSHOT_LOAD_AUDIT_SQL = f"""WITH d AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS prev FROM (SELECT DISTINCT dt FROM call_pairs)),
u AS (SELECT dt, count(*) AS n FROM (SELECT DISTINCT * FROM call_pairs) GROUP BY dt),
f AS (SELECT dt, count(*) AS rows, count(*) FILTER (WHERE caller IS NULL OR callee IS NULL) AS null_ends,
             count(*) FILTER (WHERE caller = callee) AS self_rows,
             count(*) FILTER (WHERE first_call IS NOT NULL AND {Q.call_time('first_call')} IS NULL) AS bad_first,
             count(*) FILTER (WHERE last_call IS NOT NULL AND {Q.call_time('last_call')} IS NULL) AS bad_last,
             count(*) FILTER (WHERE {Q.call_time('last_call')} IS NOT NULL
                              AND substr(CAST(last_call AS VARCHAR), 1, 8) > dt) AS late_rows
      FROM call_pairs GROUP BY dt),
p AS (SELECT DISTINCT dt, {Q.normal_phone('caller')} AS x, {Q.normal_phone('callee')} AS y FROM call_pairs),
lost AS (SELECT d.dt, count(*) AS n FROM d JOIN p ON p.dt = d.prev LEFT JOIN p q ON q.dt = d.dt AND q.x = p.x AND q.y = p.y
         WHERE p.x IS NOT NULL AND p.y IS NOT NULL AND q.x IS NULL GROUP BY d.dt)
SELECT f.dt, f.rows, f.rows - u.n AS repeated_rows, null_ends, self_rows, bad_first, bad_last, late_rows,
       CASE WHEN d.prev IS NOT NULL THEN coalesce(lost.n, 0) END AS lost_pairs
FROM f JOIN u USING (dt) JOIN d USING (dt) LEFT JOIN lost USING (dt)"""

NUMBER_DIRECTORY_SQL = f"""WITH ends AS (SELECT caller AS raw, dt FROM call_pairs UNION ALL SELECT callee, dt FROM call_pairs
              UNION ALL SELECT phone_no, NULL FROM accounts UNION ALL SELECT phone, NULL FROM blacklist),
n AS (SELECT {Q.normal_phone('raw')} AS phone, count(DISTINCT raw) AS spellings, min(dt) AS first_dt FROM ends GROUP BY 1),
p AS (SELECT DISTINCT {Q.normal_phone('caller')} AS x, {Q.normal_phone('callee')} AS y FROM call_pairs),
c AS (SELECT x AS phone, count(DISTINCT y) AS contacts FROM (SELECT x, y FROM p UNION ALL SELECT y, x FROM p)
      WHERE x <> y GROUP BY x),
a AS (SELECT {Q.normal_phone('phone_no')} AS phone, arg_max(uuid, (created_at IS NOT NULL, created_at, uuid)) AS uuid
      FROM accounts GROUP BY 1),
b AS (SELECT {Q.normal_phone('phone')} AS phone, min(listed_at) AS first_listed FROM blacklist GROUP BY 1)
SELECT n.phone, spellings, a.uuid, b.phone IS NOT NULL AS listed, b.first_listed, first_dt, coalesce(contacts, 0) AS contacts
FROM n LEFT JOIN a USING (phone) LEFT JOIN b ON b.phone = n.phone LEFT JOIN c ON c.phone = n.phone WHERE n.phone IS NOT NULL"""

SIGNUP_RISK_TRAINING_SET_SQL = f"""WITH raw AS (SELECT {Q.normal_phone('caller')} AS x, {Q.normal_phone('callee')} AS y, {Q.call_time('first_call')} AS ts
             FROM call_pairs WHERE dt = '20171008'),
e AS (SELECT x AS src, y AS dst, min(ts) AS ts FROM (SELECT x, y, ts FROM raw UNION ALL SELECT y, x, ts FROM raw)
      WHERE x <> y AND ts IS NOT NULL GROUP BY 1, 2),
acc AS (SELECT uuid, {Q.normal_phone('phone_no')} AS p, {Q.utc('created_at')} AS t FROM accounts),
bl AS (SELECT {Q.normal_phone('phone')} AS p, min({Q.utc('listed_at')}) AS lo, max({Q.utc('listed_at')}) AS hi FROM blacklist GROUP BY 1),
ap AS (SELECT p, min(t) AS lo FROM acc GROUP BY p),
n AS (SELECT a.uuid, a.t, e.dst AS contact FROM acc a JOIN e ON e.src = a.p AND e.ts < a.t),
k AS (SELECT n.uuid, count(*) AS contacts, count(*) FILTER (WHERE ap.lo < n.t) AS ac, count(*) FILTER (WHERE bl.lo < n.t) AS lc
      FROM n LEFT JOIN ap ON ap.p = n.contact LEFT JOIN bl ON bl.p = n.contact GROUP BY n.uuid),
sh AS (SELECT c.uuid, c.contact, 1 + count(m.contact) AS shared FROM n c LEFT JOIN e ON e.src = c.contact AND e.ts < c.t
       LEFT JOIN n m ON m.uuid = c.uuid AND m.contact = e.dst GROUP BY 1, 2),
o AS (SELECT uuid, max(shared) AS shared FROM sh GROUP BY uuid)
SELECT a.uuid, coalesce(k.contacts, 0) AS contacts, coalesce(k.ac, 0) AS account_contacts, coalesce(k.lc, 0) AS listed_contacts,
       coalesce(o.shared / k.contacts, 0.0) AS overlap, coalesce(bl.lo < a.t, false) AS listed_before,
       CAST(coalesce(bl.hi >= a.t, false) AS INTEGER) AS label
FROM acc a LEFT JOIN k USING (uuid) LEFT JOIN o USING (uuid) LEFT JOIN bl ON bl.p = a.p WHERE a.p IS NOT NULL AND a.t IS NOT NULL"""
