"""Cleaning and keyed tables: call snapshot ingest, pair totals, phone
dimensions of the registry and the blacklist, and basic account queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.functions.phones import normal_phone, trim_phone
from dialnet.functions.times import parse_call_time
from dialnet.operators import cohorts as K
from dialnet.operators import snapshots as S
from dialnet.plans import sql_fragments as Q
from dialnet.session import fresh_path, materialize
from dialnet.sources import keyed
from dialnet.sources.tables import CALL_COLUMNS, Tables, snapshot_scan

LATEST_SNAPSHOT = "20171008"


# Call snapshot ingest ---------------------------------------------------------------

def ingest_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) from raw call-pair rows.

    clean: distinct usable rows over all seven columns with parsed times;
    quarantine: rows with a null endpoint and a reason.
    """
    usable = F.col("caller").isNotNull() & F.col("callee").isNotNull()
    clean = (calls.where(usable).select(*CALL_COLUMNS).distinct()
             .select("caller", "callee", "n_calls", "duration",
                     parse_call_time("first_call").alias("first_call"),
                     parse_call_time("last_call").alias("last_call"), "dt"))
    reason = F.when(F.col("caller").isNull(), F.lit("null_caller")).otherwise(F.lit("null_callee"))
    quarantine = calls.where(~usable).select(*CALL_COLUMNS, reason.alias("reason"))
    return clean, quarantine


CLEAN_COLUMNS = ("caller string, callee string, n_calls long, duration long, first_call timestamp, "
                 "last_call timestamp, dt string")
QUARANTINE_COLUMNS = "caller string, callee string, n_calls long, duration long, first_call long, last_call long, dt string, reason string"


def load_calls(spark: SparkSession, calls: DataFrame, root: str) -> None:
    """Ingest ``calls`` into the clean table and the quarantine below ``root``.

    Both replace every ``dt`` that occurs in ``calls``: a day whose faults have
    been repaired leaves no old rows in the quarantine.  Other days stay.
    """
    clean, quarantine = ingest_calls(calls)
    days = materialize(calls.select("dt").distinct())
    keyed.replace_days(spark, f"{root}/calls", clean, days)
    keyed.replace_days(spark, f"{root}/quarantine", quarantine, days)


def clean_calls(spark: SparkSession, root: str) -> DataFrame:
    """The clean call table below ``root``."""
    return keyed.read_days(spark, f"{root}/calls", CLEAN_COLUMNS).select(*CALL_COLUMNS)


def quarantined_calls(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null endpoint, with the reason."""
    return keyed.read_days(spark, f"{root}/quarantine", QUARANTINE_COLUMNS).select(*CALL_COLUMNS, "reason")


def call_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots into a new table and return its clean rows."""
    root = fresh_path(spark, "call-ingest")
    load_calls(spark, Tables(spark, data_dir).calls, root)
    return clean_calls(spark, root)


def snapshot_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, first_call) of snapshot 20171008, every row kept."""
    return snapshot_scan(Tables(spark, data_dir).calls, LATEST_SNAPSHOT, ["caller", "callee", "first_call"])


# Pair totals --------------------------------------------------------------------------

PAIR_COLUMNS = "caller string, callee string, dt string, n_calls long, duration long, first_call long, last_call long"


def upsert_pair_totals(spark: SparkSession, root: str, calls: DataFrame) -> DataFrame:
    """Apply the snapshots in ``calls`` to the pair table at ``root``; returns its current rows.

    The table holds each snapshot's row of a pair under its ``dt``, so a new snapshot
    adds its own rows only and a repeated one replaces them.  The current row of a
    pair is picked on reading.
    """
    keyed.replace_days(spark, root, S.pick_per_snapshot(calls), calls.select("dt").distinct())
    return S.current_pairs(keyed.read_days(spark, root, PAIR_COLUMNS))


def latest_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, dt, n_calls, duration, first_call, last_call, snapshots) from a new pair table."""
    return upsert_pair_totals(spark, fresh_path(spark, "pair-totals"), Tables(spark, data_dir).calls)


def snapshot_pair_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, dt, new_calls, new_seconds)."""
    return S.snapshot_pair_deltas(Tables(spark, data_dir).calls)


def earliest_pair_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """(x, y, first_ts, last_ts) per pair of the latest snapshot."""
    return S.earliest_pair_contact(snapshot_scan(Tables(spark, data_dir).calls, LATEST_SNAPSHOT))


def snapshot_contact_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, c_0606, c_0808, c_1008, new_1008)."""
    return S.contact_growth(Tables(spark, data_dir).calls, ("20170606", "20170808", "20171008"))


# Phone dimensions ---------------------------------------------------------------------

def _account_table(rows: DataFrame) -> DataFrame:
    """One row per phone from (phone, uuid, created_at): its figures and, in ``registered``, its accounts."""
    registered = F.array_sort(F.collect_list(F.struct("created_at", "uuid")))
    return (rows.groupBy("phone").agg(registered.alias("registered"))
            # Nulls count as the smallest here, so an account without a date is never the latest of several.
            .select("phone", F.array_max("registered")["uuid"].alias("uuid"),
                    F.array_min(F.transform("registered", lambda a: a["created_at"])).alias("first_created"),
                    F.size("registered").cast("long").alias("accounts"), "registered"))


def account_phone_rows(accounts: DataFrame) -> DataFrame:
    """(phone, uuid, first_created, accounts) per normal phone."""
    return _account_table(_phone_accounts(accounts)).drop("registered")


def _phone_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(normal_phone("phone_no").alias("phone"), "uuid", "created_at").where(F.col("phone").isNotNull())


def upsert_accounts(spark: SparkSession, root: str, accounts: DataFrame) -> DataFrame:
    """Merge registry rows into the table at ``root``, which has one row per phone; returns it without the accounts.

    An account that is loaded again replaces itself, also on another phone, so
    loading part of the registry, or the same part twice, leaves every phone right.
    """
    def merge(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
        others = current.select("phone", F.inline("registered")).join(accounts.select("uuid").distinct(), "uuid", "left_anti")
        return _account_table(others.unionByName(_phone_accounts(accounts)))

    return keyed.upsert(spark, root, _account_table(_phone_accounts(accounts)), ["phone"], merge).drop("registered")


def listing_rows(blacklist: DataFrame, load: str) -> DataFrame:
    """One load's listings folded per normal phone, with the spellings seen."""
    b = blacklist.withColumn("_p", normal_phone("phone")).where(F.col("_p").isNotNull())
    return (b.groupBy(F.lit(load).alias("load"), F.col("_p").alias("phone"))
            .agg(F.min("listed_at").alias("first_listed"), F.max("listed_at").alias("last_listed"),
                 F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("phone")).alias("spellings")))


def _listing_table(rows: DataFrame) -> DataFrame:
    """One row per phone from ``listing_rows``: its figures and, in ``loads``, those of each load."""
    load = F.struct("load", "first_listed", "last_listed", "rows", "spellings")
    return (rows.groupBy("phone")
            .agg(F.min("first_listed").alias("first_listed"), F.max("last_listed").alias("last_listed"), F.sum("rows").alias("rows"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("spellings")))).cast("long").alias("spellings"),
                 F.array_sort(F.collect_list(load)).alias("loads")))


def upsert_listings(spark: SparkSession, root: str, blacklist: DataFrame, load: str) -> DataFrame:
    """Merge the listings of one ``load`` into the table at ``root``, which has one row per phone; returns it without the loads.

    Each phone keeps its loads' figures apart: a new load adds to the earlier ones,
    and repeating a load replaces only its own.
    """
    def merge(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
        others = current.select("phone", F.inline("loads")).where(F.col("load") != load)
        return _listing_table(others.unionByName(listing_rows(blacklist, load)))

    return keyed.upsert(spark, root, _listing_table(listing_rows(blacklist, load)), ["phone"], merge).drop("loads")


def account_phone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, uuid, first_created, accounts): one current account per number."""
    return upsert_accounts(spark, fresh_path(spark, "accounts"), Tables(spark, data_dir).accounts)


def blacklist_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, first_listed, last_listed, rows, spellings) per listed number."""
    return upsert_listings(spark, fresh_path(spark, "listings"), Tables(spark, data_dir).blacklist, "full")


# Account selections -------------------------------------------------------------------

def trimmed_account_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid, phone): registry phones with edge control characters stripped."""
    return Tables(spark, data_dir).accounts.select("uuid", trim_phone("phone_no").alias("phone"))


def signup_window_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created in [2017-08-01, 2017-09-01)."""
    from dialnet.plans.cohort_overlap import WINDOW_END, WINDOW_START
    return K.signup_window(Tables(spark, data_dir).accounts, WINDOW_START, WINDOW_END)


def registered_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw phones of accounts created before 2017-08-01."""
    from dialnet.plans.seed_overlap import REGISTERED_BEFORE
    return K.registered_phones(Tables(spark, data_dir).accounts, REGISTERED_BEFORE)


def blacklisted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(uuid, phone_no, created_at, listed_at) per matching listing."""
    t = Tables(spark, data_dir)
    return K.blacklisted_accounts(t.accounts, t.blacklist)


def blacklisted_accounts_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose exact phone is listed, once each."""
    t = Tables(spark, data_dir)
    return K.blacklisted_accounts_distinct(t.accounts, t.blacklist)


def clean_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose exact phone is not listed."""
    t = Tables(spark, data_dir)
    return K.clean_accounts(t.accounts, t.blacklist)


def calls_touching_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of snapshot 20171008 with a registered phone at either end."""
    from dialnet.operators.contacts import calls_touching_phones
    t = Tables(spark, data_dir)
    return calls_touching_phones(snapshot_scan(t.calls, LATEST_SNAPSHOT),
                                 t.accounts.select(F.col("phone_no").alias("phone")))


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

SNAPSHOT_SCAN_SQL = "SELECT caller, callee, first_call FROM call_pairs WHERE dt = '20171008'"

CALLS_TOUCHING_ACCOUNTS_SQL = """SELECT * FROM call_pairs WHERE dt = '20171008'
AND (caller IN (SELECT phone_no FROM accounts) OR callee IN (SELECT phone_no FROM accounts))"""

CALL_SNAPSHOT_INGEST_SQL = f"""SELECT caller, callee, n_calls, duration, {Q.call_time('first_call')} AS first_call,
       {Q.call_time('last_call')} AS last_call, dt
FROM (SELECT DISTINCT * FROM call_pairs WHERE caller IS NOT NULL AND callee IS NOT NULL)"""

_PICK = """picked AS (SELECT caller, callee, dt,
                  arg_max((n_calls, duration, first_call, last_call),
                          (n_calls IS NOT NULL, n_calls, duration IS NOT NULL, duration,
                           last_call IS NOT NULL, last_call, first_call IS NOT NULL, first_call)) AS r
           FROM call_pairs WHERE caller IS NOT NULL AND callee IS NOT NULL GROUP BY 1, 2, 3)"""

LATEST_PAIR_TOTALS_SQL = f"""WITH {_PICK},
top AS (SELECT caller, callee, arg_max((dt, r), dt) AS x, count(*) AS snapshots FROM picked GROUP BY 1, 2)
SELECT caller, callee, x[1] AS dt, x[2][1] AS n_calls, x[2][2] AS duration, x[2][3] AS first_call,
       x[2][4] AS last_call, CAST(snapshots AS INTEGER) AS snapshots FROM top"""

SNAPSHOT_PAIR_DELTAS_SQL = f"""WITH {_PICK},
w AS (SELECT caller, callee, dt, r[1] AS n, r[2] AS d,
             lag(dt) OVER p AS pdt, lag(r[1]) OVER p AS pn, lag(r[2]) OVER p AS pd
      FROM picked WINDOW p AS (PARTITION BY caller, callee ORDER BY dt))
SELECT caller, callee, dt, CASE WHEN pdt IS NULL THEN n ELSE n - pn END AS new_calls,
       CASE WHEN pdt IS NULL THEN d ELSE d - pd END AS new_seconds FROM w"""

EARLIEST_PAIR_CONTACT_SQL = f"""SELECT least(caller, callee) AS x, greatest(caller, callee) AS y,
       min({Q.call_time('first_call')}) AS first_ts, max({Q.call_time('last_call')}) AS last_ts
FROM call_pairs WHERE dt = '20171008' AND caller IS NOT NULL AND callee IS NOT NULL AND caller <> callee
GROUP BY 1, 2 HAVING min({Q.call_time('first_call')}) IS NOT NULL"""

SNAPSHOT_CONTACT_GROWTH_SQL = """WITH r AS (SELECT DISTINCT caller, callee, dt FROM call_pairs
           WHERE caller IS NOT NULL AND callee IS NOT NULL AND caller <> callee),
f AS (SELECT caller, callee, max(dt = '20170606')::INT a, max(dt = '20170808')::INT b, max(dt = '20171008')::INT c
      FROM r GROUP BY 1, 2)
SELECT caller, sum(a)::BIGINT AS c_0606, sum(b)::BIGINT AS c_0808, sum(c)::BIGINT AS c_1008,
       sum(CASE WHEN c = 1 AND b = 0 THEN 1 ELSE 0 END)::BIGINT AS new_1008 FROM f GROUP BY caller"""

ACCOUNT_PHONE_DIMENSION_SQL = f"""WITH a AS (SELECT {Q.normal_phone('phone_no')} AS p, uuid, created_at FROM accounts)
SELECT p AS phone, arg_max(uuid, (created_at IS NOT NULL, created_at, uuid)) AS uuid,
       min(created_at) AS first_created, count(*) AS accounts
FROM a WHERE p IS NOT NULL GROUP BY p"""

BLACKLIST_MERGE_SQL = f"""WITH b AS (SELECT {Q.normal_phone('phone')} AS p, phone, listed_at FROM blacklist)
SELECT p AS phone, min(listed_at) AS first_listed, max(listed_at) AS last_listed, count(*) AS rows,
       count(DISTINCT phone) AS spellings
FROM b WHERE p IS NOT NULL GROUP BY p"""

BLACKLISTED_CONTACT_EXPOSURE_SQL = f"""WITH r AS (SELECT caller, callee FROM call_pairs
           WHERE dt = '20171008' AND caller IS NOT NULL AND callee IS NOT NULL AND caller <> callee),
pairs AS (SELECT DISTINCT phone, contact FROM (SELECT caller AS phone, callee AS contact FROM r
                                               UNION ALL SELECT callee, caller FROM r)),
listed AS (SELECT DISTINCT {Q.normal_phone('phone')} AS p FROM blacklist),
f AS (SELECT phone, count(*) AS contacts,
             count(*) FILTER (WHERE {Q.normal_phone('contact')} IN (SELECT p FROM listed WHERE p IS NOT NULL))
               AS listed_contacts
      FROM pairs GROUP BY phone)
SELECT a.uuid, f.contacts, f.listed_contacts, f.listed_contacts / f.contacts AS share
FROM accounts a JOIN f ON f.phone = a.phone_no"""

TRIMMED_ACCOUNT_PHONES_SQL = f"SELECT uuid, {Q.trim_edges('phone_no')} AS phone FROM accounts"

SIGNUP_WINDOW_ACCOUNTS_SQL = """SELECT * FROM accounts WHERE created_at >= TIMESTAMPTZ '2017-08-01 00:00:00+00'
AND created_at < TIMESTAMPTZ '2017-09-01 00:00:00+00'"""

REGISTERED_PHONES_SQL = """SELECT DISTINCT phone_no AS phone FROM accounts
WHERE created_at < TIMESTAMPTZ '2017-08-01 00:00:00+00' AND phone_no IS NOT NULL"""

BLACKLISTED_ACCOUNTS_SQL = """SELECT a.uuid, a.phone_no, a.created_at, b.listed_at
FROM accounts a JOIN blacklist b ON a.phone_no = b.phone"""

BLACKLISTED_ACCOUNTS_DISTINCT_SQL = """SELECT * FROM accounts a
WHERE EXISTS (SELECT 1 FROM blacklist b WHERE b.phone = a.phone_no)"""

CLEAN_ACCOUNTS_SQL = """SELECT * FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM blacklist b WHERE b.phone = a.phone_no)"""
