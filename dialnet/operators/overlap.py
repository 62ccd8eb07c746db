"""Contact-overlap scoring.

For a seed ``A`` with cutoff ``tA`` and a candidate contact ``B`` with
candidate cutoff ``tB``::

    shared(A, B) = | N(A, tA) ∩ (N(B, tB) ∪ {B}) |
    score(A)     = max over candidates B of shared(A, B) / |N(A, tA)|

``shared - 1`` is the number of contacts C of A that a link before ``tB`` joins
with B.  Counting them by expanding B's contacts costs deg(B) per pair, which
explodes on hub numbers (a collection line linked to a tenth of all rows).
``shared_counts`` therefore takes each link B-C once, from the end that fewer
seeds have as a contact, and looks for the other end among those seeds'
contacts.  A match counts for both ends.

The work is the sum over links of the smaller number of seeds, and no hub's
neighbourhood is ever materialised per seed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialnet.functions.text import overlap_ratio
from dialnet.session import materialize


def link_degrees(links: DataFrame) -> DataFrame:
    """(src, link_degree): distinct linked phones of every phone, any time."""
    return links.groupBy("src").agg(F.count(F.lit(1)).alias("link_degree"))


def seed_degrees(contacts: DataFrame) -> DataFrame:
    """(phone, degree) = |N(A, tA)| for every seed with a contact."""
    return contacts.groupBy("phone").agg(F.count(F.lit(1)).alias("degree"))


def links_among(links: DataFrame, contacts: DataFrame) -> DataFrame:
    """The links whose two ends are both some seed's contacts: all that a score can count."""
    known = contacts.select("contact").distinct()
    return (links.join(known.withColumnRenamed("contact", "src"), "src", "left_semi")
            .join(known.withColumnRenamed("contact", "dst"), "dst", "left_semi").select("src", "dst", "ts"))


@dataclass
class ClosedCounts:
    """How many of the seed's other contacts each contact is linked to, on compact keys."""

    seeds: DataFrame       # (phone, seed, degree, latest)
    reached: DataFrame     # (contact, id, n): phones that are contacts of n seeds
    counts: DataFrame      # (seed, id, closed), where there are any


def closed_counts(members: DataFrame, links: DataFrame, bucket_rows: int = 2_000,
                  anchors: DataFrame | None = None, anchor_key: str = "contact") -> ClosedCounts:
    """The links among each seed's contacts, counted per contact.

    ``members`` is (phone, contact, cutoff) = N(A, tA) with the time before which a
    contact's links count; a contact without a time gets no count.  ``links`` is a
    ``first_links`` table.  Phones are numbered first, since the numbers are moved far
    more often than there are contacts.  The seeds of a contact that many have are
    split into groups of about ``bucket_rows``.

    With ``anchors``, a one-column 'phone' table, only links with an end among these
    count; ``anchor_key`` is what is looked up there.  This is asked of every contact
    once, not of the links.
    """
    number = F.monotonically_increasing_id()
    seeds = materialize(members.groupBy("phone").agg(F.count(F.lit(1)).alias("degree"), F.max("cutoff").alias("latest")).withColumn("seed", number))
    reached, anchored = members.groupBy("contact").agg(F.count(F.lit(1)).alias("n")), F.lit(True)
    if anchors is not None:
        known, anchored = anchors.select(F.col("phone").alias("_known")).dropna().distinct(), F.col("_known").isNotNull()
        reached = reached.join(known, F.col(anchor_key) == F.col("_known"), "left")
    reached = materialize(reached.select("contact", "n", anchored.alias("anchored"), number.alias("id")))
    groups = lambda n: F.ceil(F.col(n) / bucket_rows).cast("int")
    near = materialize(members.join(seeds, "phone").join(reached, "contact")
                       .select("seed", "id", "cutoff", "latest", F.pmod(F.xxhash64("seed"), groups("n")).cast("int").alias("k")))

    # Each link once, from the end that fewer seeds have.
    end = lambda name: reached.select(F.col("contact").alias(name), F.struct("n", "id", "anchored").alias(f"_{name}"))
    between = (links.where("src < dst").join(end("src"), "src").join(end("dst"), "dst").where("_src.anchored or _dst.anchored")
               .select(F.least("_src", "_dst").alias("_near"), F.greatest("_src", "_dst")["id"].alias("other"), "ts")
               .select(F.col("_near.id").alias("id"), "other", "ts", F.explode(F.sequence(F.lit(0), groups("_near.n") - 1)).alias("k")))
    wedges = (near.join(between, ["id", "k"]).where("ts < latest")
              .select("seed", "id", "other", "ts", (F.col("ts") < F.col("cutoff")).alias("_counts")))
    far = near.select("seed", F.col("id").alias("other"), F.col("cutoff").alias("_until"))
    ends = F.array(F.when(F.col("_counts"), F.col("id")), F.when(F.col("ts") < F.col("_until"), F.col("other")))
    counts = (wedges.join(far, ["seed", "other"]).select("seed", F.explode(ends).alias("id")).where("id is not null")
              .groupBy("seed", "id").agg(F.count(F.lit(1)).alias("closed")))
    return ClosedCounts(seeds, reached, counts)


def shared_counts(candidates: DataFrame, contacts: DataFrame, links: DataFrame,
                  candidate_cutoff: str = "cutoff", bucket_rows: int = 2_000) -> DataFrame:
    """(phone, contact, shared, degree) for every candidate row.

    ``candidates``: (phone, contact, <candidate_cutoff>) rows, a subset of
    ``contacts``; ``contacts``: (phone, contact) = N(A, tA); ``links``: a
    ``first_links`` table (src, dst, ts), one row per ordered pair.
    """
    asked = candidates.select("phone", "contact", F.col(candidate_cutoff).alias("cutoff"))
    found = closed_counts(contacts.select("phone", "contact").join(asked, ["phone", "contact"], "left"), links, bucket_rows)
    closed = found.counts.join(found.seeds, "seed").join(found.reached, "id").select("phone", "contact", "closed")
    return (asked.join(found.seeds, "phone").join(closed, ["phone", "contact"], "left")
            .select("phone", "contact", (F.lit(1) + F.coalesce("closed", F.lit(0))).cast("long").alias("shared"), "degree"))


def best_overlap(contacts: DataFrame, links: DataFrame, truncate: bool = False,
                 anchors: DataFrame | None = None, anchor_key: str = "contact") -> DataFrame:
    """(phone, degree, score) of every seed with a contact, if all its contacts are candidates.

    ``contacts`` is (phone, contact, cutoff).  The same as ``max_overlap`` of the
    ``shared_counts``, without a row for each candidate.  ``anchors`` are those of
    ``closed_counts``.
    """
    found = closed_counts(contacts, links, anchors=anchors, anchor_key=anchor_key)
    most = found.counts.groupBy("seed").agg(F.max("closed").alias("_most"))
    shared = F.lit(1) + F.coalesce("_most", F.lit(0))
    return (found.seeds.join(most, "seed", "left")
            .select("phone", "degree", overlap_ratio(shared, "degree", truncate).alias("score")))


def shared_table(shared: DataFrame) -> DataFrame:
    """Adds ``ratio`` (double) and ``truncated`` (integer quotient)."""
    return shared.select(
        "phone", "contact", "shared", F.col("degree").cast("long").alias("degree"),
        overlap_ratio("shared", "degree").alias("ratio"),
        F.floor(F.col("shared") / F.col("degree")).cast("long").alias("truncated"))


def max_overlap(shared: DataFrame, degrees: DataFrame, truncate: bool = False) -> DataFrame:
    """(phone, degree, score): best ratio per seed, 0.0 without a candidate.

    ``degrees`` lists every seed that gets a row.
    """
    best = (shared.groupBy("phone")
            .agg(F.max(overlap_ratio("shared", "degree", truncate)).alias("_s")))
    return (degrees.join(best, "phone", "left")
            .select("phone", F.col("degree").cast("long").alias("degree"),
                    F.coalesce("_s", F.lit(0.0)).alias("score")))


def sketched_similarity(candidates: DataFrame, contacts: DataFrame, links: DataFrame, lg_entries: int = 12) -> DataFrame:
    """(phone, contact, jaccard_est): similarity of N(A, tA) and N(B, tA) with B added.

    Each set is summed up in a theta sketch of at most ``2 ** lg_entries`` hashes, and
    only sketches are compared.  Sets with fewer members than that are exact; the
    standard error of the others is at most half of 2 ** (-lg_entries / 2), under 0.01.
    """
    circle = contacts.groupBy("phone").agg(F.theta_sketch_agg("contact", lg_entries).alias("_own"))
    asked = candidates.select(F.col("contact").alias("src"), "cutoff").distinct()
    met = asked.join(links, "src").where(F.col("ts") < F.col("cutoff")).select("src", "cutoff", "dst")
    members = met.unionByName(asked.withColumn("dst", F.col("src")))
    closed = members.groupBy(F.col("src").alias("contact"), "cutoff").agg(F.theta_sketch_agg("dst", lg_entries).alias("_other"))
    both = candidates.select("phone", "contact", "cutoff").join(closed, ["contact", "cutoff"]).join(circle, "phone")
    size = lambda combine: F.theta_sketch_estimate(combine("_own", "_other"))
    union = size(lambda a, b: F.theta_union(a, b, lg_entries))
    return both.select("phone", "contact", (size(F.theta_intersection) / union).alias("jaccard_est"))
