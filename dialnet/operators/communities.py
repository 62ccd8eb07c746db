"""Communities of an undirected graph by modularity.

Modularity compares the share of edges inside the groups with the share that random
edges between vertices of the same degrees would have.  Groups are merged while that
raises it; after each round of merges the graph is contracted to one vertex per
group, so later rounds work on ever smaller tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialnet.operators.graph import vertex_degrees
from dialnet.operators.iterative import _rounds
from dialnet.session import ensure_checkpoint_dir

# Steps per doubling in which groups that want to join the same one are ranked.
STEPS = 8


def persist_table(df: DataFrame) -> DataFrame:
    """Write a round's table to the checkpoint folder and reread it.

    checkpoint() would also keep what the optimizer knows about the columns, which
    doubles with every round of merges.
    """
    path = os.path.join(ensure_checkpoint_dir(df.sparkSession), f"communities-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _group_volumes(canonical: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, volume): summed degrees of every community's vertices."""
    return (vertex_degrees(canonical).join(groups, "id").groupBy(F.col("community").alias("id"))
            .agg(F.sum("degree").alias("volume")))


def _group_links(canonical: DataFrame, groups: DataFrame) -> DataFrame:
    """(a, b, n), a <= b: number of edges between, or inside, communities."""
    end = lambda vertex, name: groups.select(F.col("id").alias(vertex), F.col("community").alias(name))
    ends = canonical.select("src", "dst").join(end("src", "_a"), "src").join(end("dst", "_b"), "dst")
    return ends.groupBy(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def modularity(canonical: DataFrame, groups: DataFrame) -> float:
    """Modularity of the grouping (id, community) of all vertices; 0 without edges."""
    inside = _group_links(canonical, groups).agg(F.sum("n").alias("all"), F.sum(F.when(F.col("a") == F.col("b"), F.col("n"))).alias("inside")).first()
    if not inside["all"]:
        return 0.0
    ends = 2.0 * inside["all"]
    expected = _group_volumes(canonical, groups).agg(F.sum((F.col("volume") / ends) ** 2).alias("v")).first()["v"]
    return (inside["inside"] or 0) / inside["all"] - expected


def _picks(links: DataFrame, volumes: DataFrame, ends: int) -> DataFrame:
    """(id, to, n, gain, volume, to_volume): the merge that every group gains most from."""
    volume = lambda name, as_name: volumes.select(F.col("id").alias(name), F.col("volume").alias(as_name))
    pairs = (links.join(volume("a", "volume_a"), "a").join(volume("b", "volume_b"), "b")
             .withColumn("gain", F.col("n").cast("double") * ends - F.col("volume_a").cast("double") * F.col("volume_b")).where("gain > 0"))
    side = lambda x, y: F.struct(F.col(x).alias("id"), F.struct("gain", "a", "b", F.col(y).alias("to"), "n", F.col(f"volume_{x}").alias("volume"),
                                                                F.col(f"volume_{y}").alias("to_volume")).alias("pick"))
    return (pairs.select(F.inline(F.array(side("a", "b"), side("b", "a")))).groupBy("id").agg(F.max("pick").alias("pick"))
            .select("id", "pick.to", "pick.n", "pick.gain", "pick.volume", "pick.to_volume"))


def _with_roles(picks: DataFrame, turn: int) -> DataFrame:
    """``picks`` with ``stays``: whether a group takes others in, instead of joining one.

    Both groups of a pair see the same gain, so following the picks ends at a pair
    that picked each other; its larger group stays.  Of the remaining groups half
    stay, another half in every turn.
    """
    back = picks.select(F.col("id").alias("to"), F.col("to").alias("_back"))
    larger = F.struct("volume", "id") > F.struct(F.col("to_volume").alias("volume"), F.col("to").alias("id"))
    return picks.join(back, "to").withColumn("stays", F.when(F.col("_back") == F.col("id"), larger)
                                             .otherwise(F.xxhash64("id", F.lit(turn)) % 2 == 0)).drop("_back")


def _moves(picks: DataFrame, ends: int) -> DataFrame:
    """(id, to): merges that together raise the modularity.

    A group gains by joining another one up to some volume of that one.  Those that
    can bear most go first, and each has to bear all that go before it.  If nobody
    bears the others, the one with the largest gain goes alone.
    """
    staying = picks.where("stays").select(F.col("id").alias("to"))
    bears = F.col("n").cast("double") * ends / F.col("volume")
    asking = (picks.where("not stays").join(staying, "to").withColumn("bears", bears)
              .withColumn("step", F.floor(F.log2("bears") * STEPS)).select("id", "to", "gain", "volume", "to_volume", "bears", "step"))
    before = Window.partitionBy("to").orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joining = asking.groupBy("to", "step").agg(F.sum("volume").alias("_v")).withColumn("joining", F.sum("_v").over(before)).drop("_v")
    ranked = asking.join(joining, ["to", "step"]).withColumn("goes", F.col("to_volume") + F.col("joining") - F.col("volume") < F.col("bears"))
    first = ranked.groupBy("to").agg(F.max("goes").alias("_any"), F.max(F.struct("gain", "id"))["id"].alias("_first"))
    return ranked.join(first, "to").where(F.col("goes") | (~F.col("_any") & (F.col("id") == F.col("_first")))).select("id", "to")


def merge_groups(canonical: DataFrame, groups: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """(id, community): ``groups`` merged until no merge of two raises the modularity.

    ``groups`` (id, community) covers every vertex of the simple graph ``canonical``
    (src, dst).  The result's modularity is at least that of ``groups``.  Communities
    are named by their smallest vertex.  Equal input gives an equal result.
    """
    groups = persist_table(groups.select("id", "community"))
    links = persist_table(_group_links(canonical, groups))
    merged = persist_table(_group_volumes(canonical, groups).select(F.col("id").alias("part"), F.col("id").alias("community"), "volume"))
    ends = 2 * (links.agg(F.sum("n")).first()[0] or 0)
    links = links.where("a != b")
    for turn in _rounds(max_rounds):
        volumes = merged.groupBy(F.col("community").alias("id")).agg(F.sum("volume").alias("volume"))
        picks = persist_table(_picks(links, volumes, ends))
        if picks.isEmpty():
            break
        moves = persist_table(_moves(_with_roles(picks, turn), ends))

        def moved(df: DataFrame, name: str) -> DataFrame:
            to = moves.select(F.col("id").alias(name), F.col("to").alias("_to"))
            return df.join(to, name, "left").withColumn(name, F.coalesce("_to", name)).drop("_to")

        links = persist_table(moved(moved(links, "a"), "b").where("a != b")
                         .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("n").alias("n")))
        merged = persist_table(moved(merged, "community"))
    placed = groups.join(merged.select(F.col("part").alias("community"), F.col("community").alias("_whole")), "community")
    names = placed.groupBy("_whole").agg(F.min("id").alias("community"))
    return placed.select("id", "_whole").join(names, "_whole").select("id", "community")
