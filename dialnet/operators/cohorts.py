"""Account selections: point-in-time filters, blacklist matching, cohorts, labels."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialnet.functions.phones import digit_id, trim_phone
from dialnet.functions.times import utc

TimeLike = _dt.datetime | str


def _ts(value: TimeLike):
    """A parameter time as a literal instant; naive values are UTC."""
    return F.lit(utc(value))


def as_of(df: DataFrame, time_col: str, cutoff: TimeLike) -> DataFrame:
    """Rows whose ``time_col`` is strictly before ``cutoff`` (null excluded)."""
    return df.where(F.col(time_col) < _ts(cutoff))


def signup_window(accounts: DataFrame, start: TimeLike, end: TimeLike,
                  time_col: str = "created_at") -> DataFrame:
    """Accounts created in the half-open window [start, end)."""
    t = F.col(time_col)
    return accounts.where((t >= _ts(start)) & (t < _ts(end)))


def registered_phones(accounts: DataFrame, before: TimeLike) -> DataFrame:
    """Distinct raw ``phone_no`` strings of accounts created before a time."""
    return (as_of(accounts, "created_at", before)
            .where(F.col("phone_no").isNotNull())
            .select(F.col("phone_no").alias("phone")).distinct())


def listed_phones(blacklist: DataFrame) -> DataFrame:
    """Distinct raw blacklist phone strings (the listing time is ignored)."""
    return blacklist.where(F.col("phone").isNotNull()).select("phone").distinct()


def blacklisted_accounts(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """One row per (account, matching blacklist row) on the exact phone string.

    A phone listed three times yields three rows for its account, as an
    inner join does.  The listing time is copied, not filtered on.
    """
    bl = blacklist.select(F.col("phone").alias("_bphone"), "listed_at")
    return (accounts.join(bl, accounts["phone_no"] == bl["_bphone"], "inner")
            .select("uuid", "phone_no", "created_at", "listed_at"))


def blacklisted_accounts_distinct(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Accounts whose exact phone string appears on the blacklist, once each."""
    bl = listed_phones(blacklist)
    return accounts.join(bl, accounts["phone_no"] == bl["phone"], "left_semi")


def clean_accounts(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Accounts whose exact phone string is not listed (null phones included)."""
    bl = listed_phones(blacklist)
    return accounts.join(bl, accounts["phone_no"] == bl["phone"], "left_anti")


def with_cohort(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Accounts tagged 'blacklisted' or 'clean' by exact phone match.

    A left join on the distinct listed phones: no row is duplicated by
    repeated listings.
    """
    bl = listed_phones(blacklist).select(F.col("phone").alias("_listed"))
    return (accounts.join(bl, accounts["phone_no"] == bl["_listed"], "left")
            .withColumn("cohort", F.when(F.col("_listed").isNotNull(), F.lit("blacklisted"))
                        .otherwise(F.lit("clean")))
            .drop("_listed"))


def cap_cohort(df: DataFrame, n: int, partition_col: str = "cohort",
               order_cols: tuple[str, ...] = ("created_at", "uuid")) -> DataFrame:
    """Keep the first ``n`` rows of each cohort in a total order.

    The capped size is the feature (a fixed sample), so a per-cohort
    row_number is used; Spark plans it as a window group-limit that keeps
    only the top rows per task before the shuffle.
    """
    w = Window.partitionBy(partition_col).orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def window_cohorts(accounts: DataFrame, blacklist: DataFrame, start: TimeLike, end: TimeLike) -> DataFrame:
    """Accounts signed up in [start, end) with a usable phone, tagged by cohort.

    A phone is usable when it is non-empty after stripping control
    characters and blanks from both ends.
    """
    pool = (signup_window(accounts, start, end)
            .where(F.coalesce(trim_phone("phone_no") != "", F.lit(False))))
    return with_cohort(pool, blacklist)


def seed_cohorts(accounts: DataFrame, blacklist: DataFrame, start: TimeLike, end: TimeLike,
                 n: int | None = 500) -> DataFrame:
    """The two cohorts of the overlap study, each capped at ``n`` accounts.

    ``n=None`` keeps every account of the window.
    """
    tagged = window_cohorts(accounts, blacklist, start, end)
    out = tagged if n is None else cap_cohort(tagged, n)
    return out.select("uuid", "phone_no", "created_at", "cohort")


def cohort_seeds(cohorts: DataFrame) -> DataFrame:
    """(phone, cutoff, cohort) seeds from cohort accounts, one per phone.

    The seed phone is the trimmed registry phone and the cutoff its signup
    time.  A phone in several rows keeps the later cutoff; on a tie the
    'blacklisted' row wins.
    """
    seeds = cohorts.select(trim_phone("phone_no").alias("phone"),
                           F.col("created_at").alias("cutoff"), "cohort")
    # 'blacklisted' sorts before 'clean', so the tie-break key is its inverse.
    key = F.struct(F.col("cutoff"), (F.col("cohort") == "blacklisted").alias("_bl"))
    return (seeds.groupBy("phone")
            .agg(F.max_by(F.struct("cutoff", "cohort"), key).alias("_s"))
            .select("phone", F.col("_s.cutoff").alias("cutoff"), F.col("_s.cohort").alias("cohort")))


def account_labels(accounts: DataFrame, blacklist: DataFrame, cutoff: TimeLike) -> DataFrame:
    """(id, label) for every digit id of an account created before ``cutoff``.

    label 1 when the id is also the digit id of a blacklist row listed
    before the cutoff, else 2.  Listed ids without an account get no row.
    """
    users = (as_of(accounts, "created_at", cutoff)
             .select(digit_id("phone_no").alias("id")).where(F.col("id").isNotNull()).distinct())
    listed = (as_of(blacklist, "listed_at", cutoff)
              .select(digit_id("phone").alias("id")).where(F.col("id").isNotNull()).distinct()
              .withColumn("_listed", F.lit(True)))
    return (users.join(listed, "id", "left")
            .select("id", F.when(F.col("_listed"), F.lit(1)).otherwise(F.lit(2)).alias("label")))


def label_history(accounts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """(id, label, valid_from, valid_to): each account id's periods of one label, in one plan.

    The periods that cover a cutoff, ``valid_from < cutoff`` and ``valid_to`` null or
    not before it, give the labels of ``account_labels`` at that cutoff.
    """
    first = lambda table, phone, time, name: (table.where(F.col(time).isNotNull()).groupBy(digit_id(phone).alias("id"))
                                              .agg(F.min(time).alias(name)).where("id is not null"))
    known = (first(accounts, "phone_no", "created_at", "_signup")
             .join(first(blacklist, "phone", "listed_at", "_listing"), "id", "left"))
    period = lambda label, start, end: F.struct(F.lit(label).alias("label"), start.alias("valid_from"), end.alias("valid_to"))
    signup, listing = F.col("_signup"), F.col("_listing")
    clean = period(2, signup, listing)
    listed = period(1, F.greatest(signup, listing), F.lit(None).cast("timestamp"))
    periods = (F.when(listing.isNull(), F.array(clean)).when(listing > signup, F.array(clean, listed)).otherwise(F.array(listed)))
    return known.select("id", F.inline(periods))
