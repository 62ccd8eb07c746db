"""Triangle listing and the measures derived from it.

Triangles are listed once each with the degree-ordering method (Schank and
Wagner; Suri and Vassilvitskii, WWW 2011): every edge is oriented from the
endpoint of lower (degree, id) rank to the higher one, wedges are formed
only from a vertex's out-edges, and each wedge is closed by an equi-join
on the edge table.  A vertex's out-degree is then at most sqrt(2m), so a
hub contributes few wedges and no single key holds a hub's neighbourhood
squared.  Counts, corner lists and common neighbours all derive from the
triangle list instead of from neighbour arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialnet.operators.graph import vertex_degrees, wedges
from dialnet.session import materialize

# Wedges that an estimate looks at.  Its relative error is about one over the root of
# the sampled triangles, so 0.3 % where a tenth of the wedges is closed.
SAMPLED_WEDGES = 1_000_000


def oriented_edges(canonical: DataFrame) -> DataFrame:
    """(u, v): each simple edge oriented from lower to higher (degree, id)."""
    deg = vertex_degrees(canonical)
    d1 = deg.select(F.col("id").alias("src"), F.col("degree").alias("_ds"))
    d2 = deg.select(F.col("id").alias("dst"), F.col("degree").alias("_dd"))
    e = canonical.join(d1, "src").join(d2, "dst")
    src_first = (F.col("_ds") < F.col("_dd")) | ((F.col("_ds") == F.col("_dd")) & (F.col("src") < F.col("dst")))
    return e.select(F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
                    F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"))


def list_triangles(canonical: DataFrame, bucket_rows: int = 2_000) -> DataFrame:
    """(x, y, z) with x < y < z: every triangle of the simple graph, once."""
    out = oriented_edges(canonical).select(F.col("u").alias("w"), F.col("v").alias("n"))
    open_wedges = wedges(out, bucket_rows).select(F.col("w").alias("u"), F.col("x").alias("p"),
                                                  F.col("y").alias("q"))
    closing = canonical.select(F.col("src").alias("p"), F.col("dst").alias("q"))
    tri = open_wedges.join(closing, ["p", "q"], "left_semi")
    corners = F.array_sort(F.array("u", "p", "q"))
    return tri.select(corners[0].alias("x"), corners[1].alias("y"), corners[2].alias("z"))


def estimate_triangles(canonical: DataFrame, sample: int = SAMPLED_WEDGES) -> float:
    """Estimated number of triangles, from the share of a wedge sample that is closed.

    Wedges are formed as in ``list_triangles``, so each triangle has just one.  Every
    vertex gives its share of the sample, drawn by number from its out-edges, so the
    other wedges are never formed.  With no more than ``sample`` wedges all are
    counted and the result is exact.
    """
    out = materialize(oriented_edges(canonical))
    degrees = out.groupBy("u").agg(F.count(F.lit(1)).alias("d")).select("u", F.expr("d * (d - 1) div 2").alias("wedges"))
    total = degrees.agg(F.sum("wedges")).first()[0] or 0
    if total <= sample:
        return float(list_triangles(canonical).count())
    share = sample / total
    unit = F.pmod(F.xxhash64("u", F.lit("share")), F.lit(1 << 30)) / float(1 << 30)
    draws = (degrees.withColumn("_n", F.floor(F.col("wedges") * share + unit)).where("_n > 0")
             .select("u", "wedges", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_i"))
             .select("u", F.pmod(F.xxhash64("u", "_i"), F.col("wedges")).alias("number")))
    # Wedge number b * (b - 1) / 2 + a is made of the out-edges a < b.
    b = F.floor((1 + F.sqrt(1 + 8 * F.col("number"))) / 2)
    drawn = draws.withColumn("b", b).withColumn("a", F.col("number") - F.expr("b * (b - 1) div 2"))
    numbered = out.withColumn("at", F.row_number().over(Window.partitionBy("u").orderBy("v")) - 1)
    end = lambda name, vertex: numbered.select("u", F.col("at").alias(name), F.col("v").alias(vertex))
    sampled = drawn.join(end("a", "p"), ["u", "a"]).join(end("b", "q"), ["u", "b"])
    closed = sampled.select(F.least("p", "q").alias("src"), F.greatest("p", "q").alias("dst")).join(canonical, ["src", "dst"], "left_semi")
    return closed.count() / share


def triangle_changes(graphs: DataFrame, days: DataFrame) -> DataFrame:
    """(dt, id, gained, lost): triangles through each vertex that came or went since the day before.

    ``graphs`` holds the simple edges (dt, src, dst) of each day's graph and ``days``
    every day, also those without edges.  A triangle comes or goes with one of its
    edges, so only edges that differ between two days are extended to triangles,
    from their end of lower degree.  Rows without a change are left out.
    """
    steps = F.broadcast(days.select("dt", F.lag("dt").over(Window.orderBy("dt")).alias("before")).where("before is not null"))
    both = (graphs.join(steps, "dt").select("dt", "src", "dst", F.lit(True).alias("now"))
            .unionByName(graphs.withColumnRenamed("dt", "before").join(steps, "before").select("dt", "src", "dst", F.lit(False).alias("now"))))
    seen = both.groupBy("dt", "src", "dst").agg(F.bool_or("now").alias("_now"), F.bool_or(~F.col("now")).alias("_was"))
    # Gained triangles lie in the day's own graph, lost ones in the graph of the day before.
    edges = materialize(seen.select("dt", "src", "dst", F.inline(F.array(
        F.struct(F.lit(True).alias("gained"), F.col("_now").alias("present"), (~F.col("_was")).alias("changed")),
        F.struct(F.lit(False).alias("gained"), F.col("_was").alias("present"), (~F.col("_now")).alias("changed"))))).where("present").drop("present"))
    graph = ["dt", "gained"]
    ends = edges.select(*graph, F.inline(F.array(F.struct(F.col("src").alias("p"), F.col("dst").alias("w")),
                                                 F.struct(F.col("dst").alias("p"), F.col("src").alias("w")))))
    changed = edges.where("changed")
    touched = changed.select(*graph, F.explode(F.array("src", "dst")).alias("p")).distinct()
    degrees = ends.join(touched, [*graph, "p"], "left_semi").groupBy(*graph, "p").agg(F.count(F.lit(1)).alias("d"))
    for end in ("src", "dst"):
        changed = changed.join(degrees.select(*graph, F.col("p").alias(end), F.col("d").alias(f"_{end}")), [*graph, end])
    low = F.col("_src") <= F.col("_dst")
    open_ = (changed.select(*graph, F.when(low, F.col("src")).otherwise(F.col("dst")).alias("p"), F.when(low, F.col("dst")).otherwise(F.col("src")).alias("q"))
             .join(ends, [*graph, "p"]).where("w != q"))
    closed = (open_.withColumn("src", F.least("q", "w")).withColumn("dst", F.greatest("q", "w"))
              .join(edges.select(*graph, "src", "dst"), [*graph, "src", "dst"], "left_semi"))
    # A triangle with several changed edges is found from each of them.
    found = closed.select(*graph, F.array_sort(F.array("p", "q", "w")).alias("corners")).distinct()
    count = lambda gained: F.count(F.when(F.col("gained") == gained, 1))
    return (found.select(*graph, F.explode("corners").alias("id")).groupBy("dt", "id")
            .agg(count(True).alias("gained"), count(False).alias("lost")))


def corner_rows(triangles: DataFrame) -> DataFrame:
    """(id, a, b): each triangle from each corner, the other two with a < b."""
    return triangles.select(F.inline(F.array(
        F.struct(F.col("x").alias("id"), F.col("y").alias("a"), F.col("z").alias("b")),
        F.struct(F.col("y").alias("id"), F.col("x").alias("a"), F.col("z").alias("b")),
        F.struct(F.col("z").alias("id"), F.col("x").alias("a"), F.col("y").alias("b")))))


def doubled(rows: DataFrame) -> DataFrame:
    """Every row twice."""
    return rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_copy")).drop("_copy")


def triangle_counts(vertices: DataFrame, corners: DataFrame) -> DataFrame:
    """(id, triangles): triangles through each vertex, 0 when none."""
    per = corners.groupBy("id").agg(F.count(F.lit(1)).alias("_t"))
    return (vertices.select("id").join(per, "id", "left")
            .select("id", F.coalesce("_t", F.lit(0)).cast("long").alias("triangles")))


def edge_common_neighbors(canonical: DataFrame, triangles: DataFrame) -> DataFrame:
    """(src, dst, common, support): third corners of the triangles on each edge."""
    thirds = triangles.select(F.inline(F.array(
        F.struct(F.col("x").alias("src"), F.col("y").alias("dst"), F.col("z").alias("w")),
        F.struct(F.col("x").alias("src"), F.col("z").alias("dst"), F.col("y").alias("w")),
        F.struct(F.col("y").alias("src"), F.col("z").alias("dst"), F.col("x").alias("w")))))
    per = thirds.groupBy("src", "dst").agg(F.array_sort(F.collect_list("w")).alias("common"))
    empty = F.array().cast("array<bigint>")
    return (canonical.select("src", "dst").join(per, ["src", "dst"], "left")
            .select("src", "dst", F.coalesce("common", empty).alias("common"))
            .withColumn("support", F.size("common").cast("int")))


def vertex_triangle_lists(vertices: DataFrame, canonical: DataFrame, corners: DataFrame) -> DataFrame:
    """(id, label, triangles): sorted (a, b) pairs; empty with edges, null without."""
    lists = (corners.groupBy("id")
             .agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("_l")))
    has_edge = vertex_degrees(canonical).select("id", F.lit(True).alias("_e"))
    empty = F.array().cast("array<struct<a:bigint,b:bigint>>")
    return (vertices.join(lists, "id", "left").join(has_edge, "id", "left")
            .select("id", "label",
                    F.when(F.col("_e"), F.coalesce("_l", empty)).alias("triangles")))


def clustering(degrees: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, degree, triangles, coefficient); coefficient null below degree 2."""
    j = degrees.join(counts, "id")
    d = F.col("degree").cast("double")
    coef = F.when(F.col("degree") >= 2, 2.0 * F.col("triangles") / (d * (d - 1.0)))
    return j.select("id", "degree", "triangles", coef.alias("coefficient"))
