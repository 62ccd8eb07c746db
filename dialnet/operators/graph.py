"""Numeric call graph: edges, vertices, labels, induced subgraph, neighbours.

A graph is a pair of DataFrames: ``vertices(id, label)`` and
``edges(src, dst, weight)`` with 64-bit integer ids.  Edge tables stay
directed multigraphs until ``canonical_edges`` folds them into a simple
undirected edge list (src < dst).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialnet.functions.phones import numeric_id, numeric_id_reason


def drop_self_loops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Rows whose two endpoints differ (null endpoints are dropped too)."""
    return edges.where(F.col(src) != F.col(dst))


def call_edges(snapshot: DataFrame, min_duration: int = 10, keep: tuple[str, ...] = ()) -> DataFrame:
    """(src, dst, weight) and the ``keep`` columns: rows with duration > min_duration and numeric ends.

    Self loops are dropped; parallel edges and both directions stay.
    """
    e = (snapshot.where(F.col("duration") > F.lit(min_duration))
         .select(numeric_id("caller").alias("src"), numeric_id("callee").alias("dst"),
                 F.col("n_calls").alias("weight"), *keep))
    return drop_self_loops(e.where(F.col("src").isNotNull() & F.col("dst").isNotNull()))


def call_row_rejects(calls: DataFrame) -> DataFrame:
    """(caller, callee, dt, reason) for rows whose ends are not numeric ids."""
    return (calls.select("caller", "callee", "dt", numeric_id_reason("caller", "callee").alias("reason"))
            .where(F.col("reason").isNotNull()))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """(id): distinct endpoints of the edges."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def label_vertices(vertices: DataFrame, labels: DataFrame, default: int = 0) -> DataFrame:
    """(id, label): attach labels, ``default`` when an id has none."""
    return (vertices.join(labels, "id", "left")
            .select("id", F.coalesce("label", F.lit(default)).cast("int").alias("label")))


def induced_subgraph(vertices: DataFrame, edges: DataFrame,
                     keep_labels: tuple[int, ...] = (1, 2)) -> tuple[DataFrame, DataFrame]:
    """Vertices with a kept label, and the edges with both ends kept.

    Vertices left without an edge stay in the vertex table.
    """
    v = vertices.where(F.col("label").isin(*keep_labels))
    ids = v.select("id")
    e = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
              .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
              .select("src", "dst", "weight"))
    return v, e


def canonical_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) simple undirected edges with src < dst; loops removed."""
    return (drop_self_loops(edges)
            .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
            .distinct())


def both_directions(canonical: DataFrame) -> DataFrame:
    """(id, nbr): each undirected edge listed from both ends."""
    return canonical.select(F.inline(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("nbr")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("nbr")))))


def vertex_degrees(canonical: DataFrame) -> DataFrame:
    """(id, degree) over the simple undirected graph (vertices with edges)."""
    return both_directions(canonical).groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def neighbor_sets(vertices: DataFrame, canonical: DataFrame) -> DataFrame:
    """(id, neighbors, degree) with sorted neighbour ids; empty when isolated."""
    nb = (both_directions(canonical).groupBy("id")
          .agg(F.array_sort(F.collect_list("nbr")).alias("neighbors")))
    empty = F.array().cast("array<bigint>")
    return (vertices.select("id").join(nb, "id", "left")
            .select("id", F.coalesce("neighbors", empty).alias("neighbors"))
            .withColumn("degree", F.size("neighbors").cast("int")))


def top_vertices(vertices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vertices with the largest ids (a top-k, not a full sort)."""
    return vertices.orderBy(F.col("id").desc(), F.col("label").desc()).limit(k)


def wedges(adj: DataFrame, bucket_rows: int = 2_000) -> DataFrame:
    """(w, x, y) with x < y for every two neighbours x, y listed under centre w.

    ``adj`` holds (w, n) rows.  A centre with d entries yields about d^2/2
    wedges, all in the task that holds w, and adaptive skew handling cannot
    see it because the skew is in the join output.  So each centre's list is
    split into ceil(d / bucket_rows) hash buckets on one side of the
    self-join and replicated across those buckets on the other: every wedge
    is produced exactly once and a hot centre's wedges spread over tasks.
    """
    sizes = adj.groupBy("w").agg(F.count(F.lit(1)).alias("_d"))
    a = adj.join(sizes, "w").withColumn(
        "_b", F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(bucket_rows))).cast("int"))
    left = a.select("w", F.col("n").alias("x"), F.pmod(F.xxhash64("n"), F.col("_b")).cast("int").alias("_k"))
    right = a.select("w", F.col("n").alias("y"), F.explode(F.sequence(F.lit(0), F.col("_b") - 1)).alias("_k"))
    return left.join(right, ["w", "_k"]).where(F.col("x") < F.col("y")).select("w", "x", "y")
