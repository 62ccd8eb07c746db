"""Studies of who gets listed: how soon, near whom, and with which warning signs.

They help to set up and to judge a risk model: which signals carry weight, when an
account may count as clean, whether listing spreads along calls, and which new
accounts look like a listed person under another number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.functions.phones import digit_id, normal_phone
from dialnet.functions.times import parse_call_time
from dialnet.operators import contacts as C
from dialnet.operators import graph as G
from dialnet.operators.matching import closest_pairs, most_similar_listed
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import risk_studies as RS
from dialnet.plans import sql_fragments as Q
from dialnet.plans import user_graph as UG
from dialnet.session import fresh_path, materialize
from dialnet.sources.sinks import write_table
from dialnet.sources.tables import Tables

DAY_MICROS = 86_400_000_000
SIGNALS = ("contacts", "account_contacts", "listed_contacts", "overlap")
BINS = 10
DELAYS = tuple(range(30, 361, 30))


def listed_number_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid, listed_phone, common, similarity): the listed number most like each new account's, written as a table.

    Calls with a collection or service line say nothing about a person and are left out.
    """
    t = Tables(spark, data_dir)
    calls = C.with_normal_phones(t.snapshot(RS.SO.SNAPSHOT, ["caller", "callee", "first_call"]))
    personal = ~F.col("caller").isin(*RS.SHARED_LINES) & ~F.col("callee").isin(*RS.SHARED_LINES)
    links = materialize(C.first_links(C.usable_links(C.timed_calls(calls.where(personal)))))
    accounts = t.accounts.select("uuid", normal_phone("phone_no").alias("phone"), F.col("created_at").alias("cutoff")).dropna()
    listed = t.blacklist.groupBy(normal_phone("phone").alias("phone")).agg(F.min("listed_at").alias("listed_at")).dropna()
    path = fresh_path(spark, "lookalikes")
    write_table(most_similar_listed(accounts, listed, links), path)
    return spark.read.parquet(path)


def matched_cohort_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each blacklisted August account with a clean one of similar signup time and circle size.

    Circles are similar if their sizes lie between the same two powers of two.  The
    clean_ columns are null for an account that is left without a partner.
    """
    t = Tables(spark, data_dir)
    run = CO.build(t.accounts, t.blacklist, t.calls, cohort_size=None)
    people = materialize(run.scores().where("degree > 0").join(run.seeds.select("phone", F.col("cutoff").alias("signup")), "phone")
                         .select("phone", "signup", "degree", "score", "cohort"))
    size_band = F.length(F.bin("degree"))
    pairs = closest_pairs(people.select(F.col("phone").alias("id"), (F.col("cohort") == "blacklisted").alias("is_treated"),
                                        size_band.alias("stratum"), F.col("signup").alias("time")))
    columns = ("phone", "signup", "degree", "score")
    clean = people.where("cohort = 'clean'").select(*[F.col(c).alias(f"clean_{c}") for c in columns])
    return (people.where("cohort = 'blacklisted'").select(*columns)
            .join(pairs.select(F.col("treated").alias("phone"), F.col("control").alias("clean_phone")), "phone", "left")
            .join(clean, "clean_phone", "left").select(*columns, *[f"clean_{c}" for c in columns]))


def listing_spread_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dt, listed_neighbors, users, later_listed, share): clean users by how many blacklisted ones they called.

    All snapshots are one plan; users count as clean or blacklisted as of the end of
    each snapshot's day.
    """
    t = Tables(spark, data_dir)
    start = F.unix_micros(parse_call_time(F.concat("dt", F.lit("000000"))))
    edges = G.call_edges(t.calls.where(start.isNotNull()), UG.MIN_DURATION, keep=("dt",))
    pairs = edges.select("dt", F.least("src", "dst").alias("x"), F.greatest("src", "dst").alias("y")).distinct()
    both = F.array(F.struct(F.col("x").alias("id"), F.col("y").alias("nbr")), F.struct(F.col("y").alias("id"), F.col("x").alias("nbr")))
    links = pairs.select("dt", F.timestamp_micros(start + DAY_MICROS).alias("_end"), F.inline(both))

    signups = t.accounts.groupBy(digit_id("phone_no").alias("id")).agg(F.min("created_at").alias("_signup")).dropna()
    listings = t.blacklist.groupBy(digit_id("phone").alias("id")).agg(F.min("listed_at").alias("_first"), F.max("listed_at").alias("_last"))
    users = materialize(signups.join(listings, "id", "left"))
    listed = users.where("_first is not null").select(F.col("id").alias("nbr"), F.greatest("_signup", "_first").alias("_since"))
    clean = links.join(users, "id").where((F.col("_signup") < F.col("_end")) & F.coalesce(F.col("_first") >= F.col("_end"), F.lit(True)))
    per_user = (clean.join(listed, "nbr", "left").groupBy("dt", "id")
                .agg(F.count(F.when(F.col("_since") < F.col("_end"), 1)).alias("listed_neighbors"),
                     F.max(F.col("_last") >= F.col("_end")).alias("_later")))
    return (per_user.groupBy("dt", "listed_neighbors").agg(F.count("*").alias("users"), F.count(F.when(F.col("_later"), 1)).alias("later_listed"))
            .withColumn("share", F.col("later_listed") / F.col("users")))


def signal_strength(rows: DataFrame, signals: tuple[str, ...] = SIGNALS, bins: int = BINS) -> DataFrame:
    """(signal, bin, low, high, listed, clean, evidence, strength) of numeric columns beside a 0/1 ``label``.

    Each signal is cut into ``bins`` parts of about equal size; equal values stay
    together.  ``evidence`` is the log ratio of a bin's shares of listed and clean rows,
    ``strength`` the signal's information value.  Both are null if a label is missing.
    Only the counts of different values are ordered, never the rows.
    """
    values = F.inline(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("value")) for s in signals]))
    counts = rows.select("label", values).groupBy("signal", "value").agg(F.count("*").alias("_n"), F.sum("label").alias("_listed"))
    smaller = F.sum("_n").over(Window.partitionBy("signal").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("signal")
    placed = (counts.withColumns({"_before": F.coalesce(smaller, F.lit(0)), "_total": F.sum("_n").over(whole)})
              .withColumn("bin", F.expr(f"cast(1 + {bins} * _before div _total as int)")))
    binned = placed.groupBy("signal", "bin").agg(F.min("value").alias("low"), F.max("value").alias("high"), F.sum("_listed").alias("listed"),
                                                 (F.sum("_n") - F.sum("_listed")).alias("clean"))

    def share(kind: str) -> Column:
        total = F.sum(kind).over(whole)
        return F.when(total > 0, (F.col(kind) + 0.5) / total)

    return (binned.withColumns({"_a": share("listed"), "_b": share("clean")}).withColumn("evidence", F.log(F.col("_a") / F.col("_b")))
            .withColumn("strength", F.sum((F.col("_a") - F.col("_b")) * F.col("evidence")).over(whole)).drop("_a", "_b"))


def risk_signal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each call signal known at signup separates accounts that were listed later."""
    return signal_strength(RS.signup_risk_training_set(spark, data_dir).where("not listed_before"))


def listing_delay_by_signup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """(month, days, accounts, listed, share): accounts listed within so many days of signup.

    A month has a row for a delay only if all its accounts were observed that long.
    """
    t = Tables(spark, data_dir)
    utc_date = lambda time: F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    listed = t.blacklist.groupBy(normal_phone("phone").alias("phone")).agg(F.min("listed_at").alias("_listed"))
    people = (t.accounts.select(normal_phone("phone_no").alias("phone"), "created_at").dropna().where(F.unix_micros("created_at") != 0)
              .join(listed, "phone", "left").where(F.coalesce(F.col("_listed") >= F.col("created_at"), F.lit(True))))
    delay = F.unix_micros("_listed") - F.unix_micros("created_at")
    within = [F.struct(F.lit(d).alias("days"), F.col(f"_{d}").alias("listed")) for d in DELAYS]
    months = (people.groupBy(F.trunc(utc_date(F.col("created_at")), "MM").alias("_month"))
              .agg(F.count("*").alias("accounts"), *[F.count(F.when(delay < d * DAY_MICROS, 1)).alias(f"_{d}") for d in DELAYS]))
    last = t.blacklist.agg(utc_date(F.max("listed_at"))).scalar()
    return (months.select("_month", "accounts", F.inline(F.array(*within))).where(F.date_add(F.add_months("_month", 1), F.col("days")) <= last)
            .select(F.date_format("_month", "yyyy-MM").alias("month"), "days", "accounts", "listed", (F.col("listed") / F.col("accounts")).alias("share")))


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

LISTED_NUMBER_LOOKALIKES_SQL = f"""WITH raw AS (SELECT {Q.normal_phone('caller')} AS x, {Q.normal_phone('callee')} AS y, {Q.call_time('first_call')} AS ts
             FROM call_pairs WHERE dt = '20171008'),
ok AS (SELECT * FROM raw WHERE x <> y AND ts IS NOT NULL AND NOT regexp_full_match(x, '1990000000[0-9]') AND NOT regexp_full_match(y, '1990000000[0-9]')),
e AS (SELECT src, dst, min(ts) AS ts FROM (SELECT x AS src, y AS dst, ts FROM ok UNION ALL SELECT y, x, ts FROM ok) GROUP BY 1, 2),
acc AS (SELECT uuid, {Q.normal_phone('phone_no')} AS p, {Q.utc('created_at')} AS t FROM accounts),
bl AS (SELECT {Q.normal_phone('phone')} AS p, min({Q.utc('listed_at')}) AS lo FROM blacklist GROUP BY 1),
n AS (SELECT a.uuid, a.p, a.t, e.dst AS contact FROM acc a JOIN e ON e.src = a.p AND e.ts < a.t),
own AS (SELECT uuid, count(*) AS d FROM n GROUP BY 1),
k AS (SELECT n.uuid, n.t, bl.p AS x, count(*) AS common FROM n JOIN e ON e.src = n.contact AND e.ts < n.t
      JOIN bl ON bl.p = e.dst AND bl.lo < n.t AND bl.p <> n.p GROUP BY 1, 2, 3 HAVING count(*) >= 3),
s AS (SELECT k.uuid, k.x, k.common, own.d + count(*) - k.common AS whole FROM k JOIN own USING (uuid)
      JOIN e ON e.src = k.x AND e.ts < k.t GROUP BY k.uuid, k.x, k.common, own.d)
SELECT uuid, x AS listed_phone, common, common / whole AS similarity FROM s
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY common / whole DESC, common DESC, x) = 1"""

LISTING_SPREAD_BY_SNAPSHOT_SQL = f"""WITH days AS (SELECT dt, try_strptime(dt, '%Y%m%d') + INTERVAL 1 DAY AS t FROM (SELECT DISTINCT dt FROM call_pairs)
              WHERE regexp_full_match(dt, '[0-9]{{8}}')),
e AS (SELECT dt, {Q.numeric_id('caller')} AS s, {Q.numeric_id('callee')} AS d FROM call_pairs WHERE duration > 10),
c AS (SELECT DISTINCT dt, t, s AS id, d AS nbr FROM (SELECT dt, s, d FROM e UNION ALL SELECT dt, d, s FROM e) JOIN days USING (dt)
      WHERE s <> d AND t IS NOT NULL),
u AS (SELECT {Q.digit_id('phone_no')} AS id, min({Q.utc('created_at')}) AS f FROM accounts GROUP BY 1),
b AS (SELECT {Q.digit_id('phone')} AS id, min({Q.utc('listed_at')}) AS lo, max({Q.utc('listed_at')}) AS hi FROM blacklist GROUP BY 1),
v AS (SELECT c.dt, c.id, coalesce(max(b.hi >= c.t), false) AS later, count(*) FILTER (WHERE nu.f < c.t AND nb.lo < c.t) AS n
      FROM c JOIN u ON u.id = c.id AND u.f < c.t LEFT JOIN b ON b.id = c.id LEFT JOIN u nu ON nu.id = c.nbr LEFT JOIN b nb ON nb.id = c.nbr
      WHERE NOT coalesce(b.lo < c.t, false) GROUP BY 1, 2)
SELECT dt, n AS listed_neighbors, count(*) AS users, count(*) FILTER (WHERE later) AS later_listed,
       count(*) FILTER (WHERE later) / count(*) AS share FROM v GROUP BY dt, n"""

RISK_SIGNAL_STRENGTH_SQL = f"""WITH t AS (SELECT * FROM ({RS.SIGNUP_RISK_TRAINING_SET_SQL}) WHERE NOT listed_before),
v AS ({" UNION ALL ".join(f"SELECT '{s}' AS signal, CAST({s} AS DOUBLE) AS value, label FROM t" for s in SIGNALS)}),
r AS (SELECT *, rank() OVER (PARTITION BY signal ORDER BY value) - 1 AS s, count(*) OVER (PARTITION BY signal) AS n FROM v),
k AS (SELECT signal, CAST(1 + (10 * s) // n AS INTEGER) AS bin, min(value) AS low, max(value) AS high,
             count(*) FILTER (WHERE label = 1) AS listed, count(*) FILTER (WHERE label = 0) AS clean FROM r GROUP BY 1, 2),
w AS (SELECT *, (listed + 0.5) / nullif(sum(listed) OVER (PARTITION BY signal), 0) AS a,
             (clean + 0.5) / nullif(sum(clean) OVER (PARTITION BY signal), 0) AS b FROM k)
SELECT signal, bin, low, high, listed, clean, ln(a / b) AS evidence, sum((a - b) * ln(a / b)) OVER (PARTITION BY signal) AS strength FROM w"""

LISTING_DELAY_BY_SIGNUP_MONTH_SQL = f"""WITH b AS (SELECT {Q.normal_phone('phone')} AS p, min({Q.utc('listed_at')}) AS f FROM blacklist GROUP BY 1),
acc AS (SELECT {Q.normal_phone('phone_no')} AS p, {Q.utc('created_at')} AS t FROM accounts),
a AS (SELECT date_trunc('month', t) AS m, t, f FROM acc LEFT JOIN b USING (p)
      WHERE acc.p IS NOT NULL AND t IS NOT NULL AND t <> TIMESTAMP '1970-01-01' AND NOT coalesce(f < t, false))
SELECT strftime(m, '%Y-%m') AS month, CAST(d AS INTEGER) AS days, count(*) AS accounts,
       count(*) FILTER (WHERE f < t + to_hours(24 * d)) AS listed, count(*) FILTER (WHERE f < t + to_hours(24 * d)) / count(*) AS share
FROM a CROSS JOIN range(30, 361, 30) r(d)
WHERE m + INTERVAL 1 MONTH + to_hours(24 * d) <= (SELECT max({Q.utc('listed_at')}) FROM blacklist) GROUP BY m, d"""
