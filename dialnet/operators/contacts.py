"""Call links and point-in-time contact sets.

A *link* is a call-pair row read as an undirected contact between two exact
phone strings at one time.  ``N(x, t)`` is the set of phones other than
``x`` linked to ``x`` strictly before ``t``.  Because only "some link before
t" matters, every link table is first reduced to the earliest time per
unordered pair (``first_links``); that single partial aggregation replaces
the raw rows in every later join, which keeps the joins narrow and makes
repeated call rows free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialnet.functions.phones import normal_phone
from dialnet.functions.times import parse_call_time, parse_call_time_folded


def with_normal_phones(calls: DataFrame) -> DataFrame:
    """The calls with both ends as normal phones.

    They come out of a generator, so that later filters test the finished phones
    instead of working them out again for every test.
    """
    ends = F.struct(normal_phone("caller").alias("caller"), normal_phone("callee").alias("callee"))
    return calls.select(F.inline(F.array(ends)), *[c for c in calls.columns if c not in ("caller", "callee")])


def timed_calls(snapshot: DataFrame, time_col: str = "first_call", folded: bool = False) -> DataFrame:
    """(caller, callee, ts) for rows whose call time reads as a valid time.

    Endpoints are untouched: nulls, junk and self rows stay.  ``folded``
    reads the digits with month 01 and seconds 00.  The time comes out of a
    generator, so that the filter doesn't read it a second time.
    """
    parse = parse_call_time_folded if folded else parse_call_time
    return (snapshot.select("caller", "callee", F.explode(F.array(parse(time_col))).alias("ts"))
            .where(F.col("ts").isNotNull()))


def usable_links(timed: DataFrame) -> DataFrame:
    """Timed rows with two non-null, different endpoints."""
    return timed.where(F.col("caller").isNotNull() & F.col("callee").isNotNull()
                       & (F.col("caller") != F.col("callee")))


def symmetric_calls(links: DataFrame) -> DataFrame:
    """Each link in both directions as (src, dst, ts); repeats stay."""
    both = F.array(F.struct(F.col("caller").alias("src"), F.col("callee").alias("dst")),
                   F.struct(F.col("callee").alias("src"), F.col("caller").alias("dst")))
    return links.select(F.inline(both), "ts")


def pair_first_times(links: DataFrame) -> DataFrame:
    """(x, y, ts): earliest link time per unordered pair, x < y.

    A map-side partial minimum over the raw rows, so repeats and both
    directions of a pair fold before the shuffle.
    """
    lo, hi = F.least("caller", "callee"), F.greatest("caller", "callee")
    return links.groupBy(lo.alias("x"), hi.alias("y")).agg(F.min("ts").alias("ts"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """(src, dst, ts): each unordered pair in both orientations."""
    both = F.array(F.struct(F.col("x").alias("src"), F.col("y").alias("dst")),
                   F.struct(F.col("y").alias("src"), F.col("x").alias("dst")))
    return pairs.select(F.inline(both), "ts")


def first_links(links: DataFrame) -> DataFrame:
    """Earliest link time of every pair, as (src, dst, ts) in both directions."""
    return both_ways(pair_first_times(links))


def contacts_before(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Point-in-time contacts: (phone, contact, cutoff).

    ``seeds`` is (phone, cutoff) with one row per phone; ``links`` is a
    ``first_links`` table.  Every contact with a link strictly before the
    seed's cutoff is returned, not only the nearest one; the equality key
    stays in the join and the time test is its residual condition.
    """
    s = seeds.select("phone", "cutoff")
    j = s.join(links, (s["phone"] == links["src"]) & (links["ts"] < s["cutoff"]), "inner")
    return j.select("phone", F.col("dst").alias("contact"), "cutoff")


def contact_sets(contacts: DataFrame) -> DataFrame:
    """(phone, contacts, degree): sorted distinct contacts of each seed."""
    return (contacts.groupBy("phone")
            .agg(F.array_sort(F.collect_list("contact")).alias("contacts"),
                 F.count(F.lit(1)).alias("degree")))


def restrict_contacts(contacts: DataFrame, phones: DataFrame) -> DataFrame:
    """Contacts whose phone string is in ``phones`` (a one-column 'phone' table)."""
    p = phones.select(F.col("phone").alias("_p"))
    return contacts.join(p, contacts["contact"] == p["_p"], "left_semi")


def second_hop(candidates: DataFrame, links: DataFrame, cutoff_col: str = "cutoff") -> DataFrame:
    """(phone, contact, other): each candidate's own contacts before a cutoff.

    The full expansion, hubs included; use it when the rows themselves are
    wanted.  Scores use ``overlap.shared_counts``, which avoids expanding
    hubs.
    """
    c = candidates.select("phone", "contact", F.col(cutoff_col).alias("_t"))
    j = c.join(links, (c["contact"] == links["src"]) & (links["ts"] < c["_t"]), "inner")
    return j.select("phone", "contact", F.col("dst").alias("other"))


def closed_sets(candidates: DataFrame, hop: DataFrame) -> DataFrame:
    """(phone, contact, members, size): the contact plus its second hop, sorted."""
    own = candidates.select("phone", "contact", F.col("contact").alias("other"))
    return (own.unionByName(hop.select("phone", "contact", "other"))
            .groupBy("phone", "contact")
            .agg(F.array_sort(F.collect_list("other")).alias("members"))
            .withColumn("size", F.size("members").cast("long")))


def pooled_cutoffs(candidates: DataFrame) -> DataFrame:
    """(contact, cutoff): the latest cutoff of any seed that reached the contact."""
    return candidates.groupBy("contact").agg(F.max("cutoff").alias("cutoff"))


def pooled_closed_sets(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """(contact, cutoff, members, size) with each contact's pooled cutoff."""
    tb = pooled_cutoffs(candidates)
    hop = (tb.join(links, (tb["contact"] == links["src"]) & (links["ts"] < tb["cutoff"]), "inner")
             .select("contact", F.col("dst").alias("other")))
    own = tb.select("contact", F.col("contact").alias("other"))
    members = (own.unionByName(hop).groupBy("contact")
               .agg(F.array_sort(F.collect_list("other")).alias("members")))
    return (tb.join(members, "contact")
            .select("contact", "cutoff", "members", F.size("members").cast("long").alias("size")))


def calls_touching_phones(rows: DataFrame, phones: DataFrame,
                          ends: tuple[str, str] = ("caller", "callee")) -> DataFrame:
    """Rows whose first or second end column is in ``phones`` (exact strings).

    Two left joins against the distinct phone set flag each end; neither
    can duplicate a row, and exact repeats of the input stay.
    """
    p = phones.where(F.col("phone").isNotNull()).select("phone").distinct()
    a = p.select(F.col("phone").alias("_pa"))
    b = p.select(F.col("phone").alias("_pb"))
    j = (rows.join(a, rows[ends[0]] == a["_pa"], "left")
             .join(b, F.col(ends[1]) == b["_pb"], "left"))
    return j.where(F.col("_pa").isNotNull() | F.col("_pb").isNotNull()).select(*rows.columns)


def incident_calls(seeds: DataFrame, timed: DataFrame) -> DataFrame:
    """(phone, caller, callee, ts): rows touching a seed before its cutoff.

    ``timed`` must hold (caller, callee, ts) with caller != callee, so a
    row matches a seed through exactly one of its ends.  Source repeats
    repeat.
    """
    ends = timed.select(F.inline(F.array(
        F.struct(F.col("caller").alias("_end")), F.struct(F.col("callee").alias("_end")))),
        "caller", "callee", "ts")
    s = seeds.select(F.col("phone"), F.col("cutoff"))
    j = ends.join(s, (ends["_end"] == s["phone"]) & (ends["ts"] < s["cutoff"]), "inner")
    return j.select("phone", "caller", "callee", "ts")


def degrees_before(queries: DataFrame, links: DataFrame) -> DataFrame:
    """(phone, cutoff, degree): |N(phone, cutoff)| for many (phone, cutoff) queries.

    ``links`` is a ``first_links`` table (one row per ordered pair).  The
    count is split into whole days before the cutoff's day, taken from
    per-(phone, day) counts, and the links on the cutoff's own day, found by
    an equi-join on (phone, day).  A query therefore touches at most one
    row per active day plus one day of links, never a hub's whole
    neighbourhood.
    """
    q = queries.select("phone", "cutoff").distinct().withColumn("_qday", F.to_date("cutoff"))
    daily = (links.groupBy("src", F.to_date("ts").alias("_day"))
             .agg(F.count(F.lit(1)).alias("_n")))
    earlier = (q.join(daily, (q["phone"] == daily["src"]) & (daily["_day"] < q["_qday"]), "inner")
               .groupBy("phone", "cutoff").agg(F.sum("_n").alias("_a")))
    day_links = links.select("src", F.to_date("ts").alias("_day"), "ts")
    same_day = (q.join(day_links, (q["phone"] == day_links["src"]) & (q["_qday"] == day_links["_day"])
                       & (day_links["ts"] < q["cutoff"]), "inner")
                .groupBy("phone", "cutoff").agg(F.count(F.lit(1)).alias("_b")))
    return (q.join(earlier, ["phone", "cutoff"], "left").join(same_day, ["phone", "cutoff"], "left")
            .select("phone", "cutoff",
                    (F.coalesce("_a", F.lit(0)) + F.coalesce("_b", F.lit(0))).cast("long").alias("degree")))
