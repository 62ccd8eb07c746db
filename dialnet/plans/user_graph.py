"""The labelled user call graph and its triangle report.

Edges come from one early snapshot: rows with more than 10 seconds of talk
whose two ends read as 64-bit integers, without self loops.  Vertices are
labelled from the registry and the blacklist as of a cutoff, matching on
digit ids: 1 for a listed user, 2 for any other user, 0 for the rest.  The
user graph keeps labels 1 and 2 and the edges between them.  The triangle
report lists, for every vertex, the other two corners of each triangle of
the simple undirected user graph.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.functions.phones import digit_id
from dialnet.functions.text import triangle_line
from dialnet.operators import graph as G
from dialnet.operators import triangles as T
from dialnet.operators.cohorts import account_labels, as_of, label_history
from dialnet.operators.iterative import truss_numbers
from dialnet.plans import sql_fragments as Q
from dialnet.session import fresh_path, materialize
from dialnet.sources.sinks import read_lines, write_lines
from dialnet.sources.tables import Tables

SNAPSHOT = "20170606"
LABEL_CUTOFF = dt.datetime(2017, 6, 7, tzinfo=dt.timezone.utc)
MIN_DURATION = 10


@dataclass
class UserGraph:
    labels: DataFrame          # (id, label) of users
    all_edges: DataFrame       # (src, dst, weight) numeric call graph
    all_vertices: DataFrame    # (id, label) every endpoint, label 0/1/2
    vertices: DataFrame        # (id, label) users only
    edges: DataFrame           # (src, dst, weight) both ends users

    def canonical(self) -> DataFrame:
        cached = getattr(self, "_canonical", None)
        return cached if cached is not None else G.canonical_edges(self.edges)

    def triangles(self) -> DataFrame:
        return T.list_triangles(self.canonical())

    def corners(self, doubled: bool = False) -> DataFrame:
        rows = T.corner_rows(self.triangles())
        return T.doubled(rows) if doubled else rows

    def materialized(self) -> "UserGraph":
        """The same graph with its user vertices and simple edges checkpointed.

        Iterative algorithms read these in every round; materialising them
        first keeps each round from re-deriving them from the snapshot.
        """
        g = UserGraph(self.labels, self.all_edges, self.all_vertices, materialize(self.vertices), self.edges)
        g._canonical = materialize(G.canonical_edges(self.edges))
        return g


def snapshot_edges(calls: DataFrame, snapshot: str = SNAPSHOT, min_duration: int = MIN_DURATION) -> DataFrame:
    """(src, dst, weight): numeric call edges of one snapshot."""
    snap = calls.where(F.col("dt") == F.lit(snapshot)).select("caller", "callee", "n_calls", "duration")
    return G.call_edges(snap, min_duration)


def build(calls: DataFrame, accounts: DataFrame, blacklist: DataFrame, *, snapshot: str = SNAPSHOT,
          cutoff=LABEL_CUTOFF, min_duration: int = MIN_DURATION, store_edges: bool = True) -> UserGraph:
    """Assemble the graph; ``store_edges`` keeps the edge list for jobs that read it more than once."""
    labels = account_labels(accounts, blacklist, cutoff)
    edges = snapshot_edges(calls, snapshot, min_duration)
    if store_edges:
        edges = materialize(edges)
    vertices = G.label_vertices(G.graph_vertices(edges), labels)
    users, user_edges = G.induced_subgraph(vertices, edges)
    return UserGraph(labels, edges, vertices, users, user_edges)


def _build(spark: SparkSession, data_dir: str, **kw) -> UserGraph:
    t = Tables(spark, data_dir)
    return build(t.calls, t.accounts, t.blacklist, **kw)


def run_triangle_export(spark: SparkSession, data_dir: str, output: str, doubled: bool = False, **kw) -> DataFrame:
    """Write 'id<TAB>a<TAB>b' lines for every triangle corner of the user graph.

    Fails if ``output`` exists.
    """
    rows = materialize(_build(spark, data_dir, **kw).corners(doubled))
    write_lines(rows.select(triangle_line("id", "a", "b").alias("line")), output)
    return rows


# Jobs with the standard parameters --------------------------------------------------

def account_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label) of users as of 2017-06-07."""
    t = Tables(spark, data_dir)
    return account_labels(t.accounts, t.blacklist, LABEL_CUTOFF)


def accounts_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts created before 2017-06-07, columns unchanged."""
    return as_of(Tables(spark, data_dir).accounts, "created_at", LABEL_CUTOFF)


def blacklist_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blacklist rows listed before 2017-06-07, columns unchanged."""
    return as_of(Tables(spark, data_dir).blacklist, "listed_at", LABEL_CUTOFF)


def phone_digit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """(phone, id): digit id of every distinct registry or blacklist spelling."""
    t = Tables(spark, data_dir)
    spellings = (t.accounts.select(F.col("phone_no").alias("phone"))
                 .unionByName(t.blacklist.select("phone"))
                 .where(F.col("phone").isNotNull()).distinct())
    return spellings.select("phone", digit_id("phone").alias("id"))


def call_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, weight) of the numeric call graph of 2017-06-06."""
    return _build(spark, data_dir, store_edges=False).all_edges


def call_row_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(caller, callee, dt, reason) rows whose ends are not numeric ids."""
    return G.call_row_rejects(Tables(spark, data_dir).calls)


def call_graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label) for every vertex of the numeric call graph."""
    return _build(spark, data_dir, store_edges=False).all_vertices


def vertex_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, vertices) for labels 0, 1 and 2, always three rows."""
    v = _build(spark, data_dir, store_edges=False).all_vertices
    counts = v.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    spark_ = v.sparkSession
    labels = spark_.createDataFrame([(0,), (1,), (2,)], "label int")
    return (labels.join(counts, "label", "left")
            .select("label", F.coalesce("_n", F.lit(0)).cast("long").alias("vertices")))


def user_graph_vertices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label) of the user graph: labels 1 and 2 only."""
    return _build(spark, data_dir, store_edges=False).vertices


def user_graph_edges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, weight) edges between users, parallel edges kept."""
    return _build(spark, data_dir).edges


def user_graph_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten user graph vertices with the largest ids."""
    return G.top_vertices(_build(spark, data_dir, store_edges=False).vertices, 10)


def canonical_user_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst) simple undirected user graph, src < dst."""
    return _build(spark, data_dir).canonical()


def user_neighbor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, neighbors, degree) of every user graph vertex."""
    g = _build(spark, data_dir)
    return G.neighbor_sets(g.vertices, g.canonical())


def edge_common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, common, support) for every simple user edge."""
    g = _build(spark, data_dir)
    return T.edge_common_neighbors(g.canonical(), g.triangles())


def triangle_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, a, b): three rows per triangle of the user graph, written as text."""
    return run_triangle_export(spark, data_dir, fresh_path(spark, "triangles"))


def triangle_export_doubled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, a, b): every corner row twice, six rows per triangle, written as text."""
    return run_triangle_export(spark, data_dir, fresh_path(spark, "triangles-doubled"), doubled=True)


def triangle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'id<TAB>a<TAB>b' text lines of the triangle export, as written."""
    output = fresh_path(spark, "triangle-lines")
    run_triangle_export(spark, data_dir, output)
    return read_lines(spark, output)


def vertex_triangle_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, triangles) with the sorted corner pairs of each vertex."""
    g = _build(spark, data_dir)
    return T.vertex_triangle_lists(g.vertices, g.canonical(), g.corners())


def user_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, triangles) for every user graph vertex."""
    g = _build(spark, data_dir)
    return T.triangle_counts(g.vertices, g.corners())


def _user_degrees(g: UserGraph) -> DataFrame:
    deg = G.vertex_degrees(g.canonical())
    return (g.vertices.join(deg, "id", "left")
            .select("id", "label", F.coalesce("degree", F.lit(0)).cast("int").alias("degree")))


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, degree, triangles, coefficient) for every user vertex."""
    g = _build(spark, data_dir)
    deg = _user_degrees(g)
    counts = T.triangle_counts(g.vertices, g.corners())
    return (T.clustering(deg.select("id", "degree"), counts)
            .join(deg.select("id", "label"), "id")
            .select("id", "label", "degree", "triangles", "coefficient"))


def call_graph_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, degree, triangles) over the whole numeric call graph, hubs included."""
    g = _build(spark, data_dir)
    canon = G.canonical_edges(g.all_edges)
    deg = G.vertex_degrees(canon)
    counts = T.triangle_counts(deg.select("id"), T.corner_rows(T.list_triangles(canon)))
    return deg.join(counts, "id").select("id", F.col("degree").cast("long").alias("degree"), "triangles")


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """(vertices, edges, triangles_est) of the whole numeric call graph.

    Only the triangles are estimated, from a sample of wedges.
    """
    canon = materialize(G.canonical_edges(snapshot_edges(Tables(spark, data_dir).calls)))
    estimate = T.estimate_triangles(canon)
    sizes = G.vertex_degrees(canon).agg(F.count(F.lit(1)).alias("vertices"), F.coalesce(F.expr("sum(degree) div 2"), F.lit(0)).alias("edges"))
    return sizes.select("vertices", "edges", F.lit(estimate).alias("triangles_est"))


def call_graph_truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(src, dst, truss): how tightly the circle around each call link is knit."""
    return truss_numbers(G.canonical_edges(snapshot_edges(Tables(spark, data_dir).calls)))


def triangle_changes_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """(dt, id, gained, lost): call triangles each number gained and lost since the snapshot before."""
    calls = Tables(spark, data_dir).calls
    edges = G.call_edges(calls, MIN_DURATION, keep=("dt",))
    graphs = edges.select("dt", F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    return T.triangle_changes(graphs, calls.select("dt").distinct())


def user_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, label, valid_from, valid_to): the periods in which each user id is clean or blacklisted."""
    t = Tables(spark, data_dir)
    return label_history(t.accounts, t.blacklist)


def _without_top_neighbors(adj: DataFrame, degrees: DataFrame, n: int) -> DataFrame:
    """(w, n): adjacency rows less each vertex n's ``n`` neighbours w of highest (degree, id)."""
    ranked = adj.join(degrees.select(F.col("id").alias("w"), F.struct("degree", F.col("id").alias("w")).alias("_k")), "w")
    for _ in range(n):
        # One partial maximum per vertex at a time, so no neighbour list is gathered.
        top = ranked.groupBy("n").agg(F.max("_k").alias("_top"))
        ranked = ranked.join(top, "n").where(F.col("_k") < F.col("_top")).drop("_top")
    return ranked.select("w", "n")


def common_neighbor_pairs(canonical: DataFrame, min_common: int = 1, bucket_rows: int = 2_000) -> DataFrame:
    """(x, y, common): vertex pairs x < y with at least ``min_common`` common neighbours.

    Of m or more common neighbours of x and y, the one of lowest degree is among
    neither's m - 1 neighbours of highest degree.  Pairs are therefore looked for
    around the other neighbours only, which spares most pairs around hubs, and
    their common neighbours are then counted over the full lists.
    """
    adj = materialize(G.both_directions(canonical).select(F.col("id").alias("w"), F.col("nbr").alias("n")))
    degrees = G.vertex_degrees(canonical)
    pairs = materialize(G.wedges(_without_top_neighbors(adj, degrees, min_common - 1), bucket_rows).select("x", "y").distinct())
    # Walk the shorter list of the two and probe the longer one.
    dx = degrees.select(F.col("id").alias("x"), F.col("degree").alias("_dx"))
    dy = degrees.select(F.col("id").alias("y"), F.col("degree").alias("_dy"))
    shorter = F.when(F.col("_dx") <= F.col("_dy"), F.struct(F.col("x").alias("n"), F.col("y").alias("other")))
    ends = pairs.join(dx, "x").join(dy, "y").select("x", "y", F.inline(F.array(
        F.coalesce(shorter, F.struct(F.col("y").alias("n"), F.col("x").alias("other"))))))
    shared = ends.join(adj, "n").join(adj.select("w", F.col("n").alias("other")), ["w", "other"], "left_semi")
    return (shared.groupBy("x", "y").agg(F.count(F.lit(1)).alias("common"))
            .where(F.col("common") >= min_common))


def similar_user_pairs(spark: SparkSession, data_dir: str, min_common: int = 3,
                       bucket_rows: int = 2_000) -> DataFrame:
    """(x, y, label_x, label_y, common, jaccard) for pairs with >= 3 common neighbours."""
    g = _build(spark, data_dir)
    pairs = common_neighbor_pairs(g.canonical(), min_common, bucket_rows)
    deg = _user_degrees(g)
    dx = deg.select(F.col("id").alias("x"), F.col("label").alias("label_x"), F.col("degree").alias("_dx"))
    dy = deg.select(F.col("id").alias("y"), F.col("label").alias("label_y"), F.col("degree").alias("_dy"))
    j = pairs.join(dx, "x").join(dy, "y")
    return j.select("x", "y", "label_x", "label_y", F.col("common").cast("long").alias("common"),
                    (F.col("common") / (F.col("_dx") + F.col("_dy") - F.col("common"))).alias("jaccard"))


# Result statements in SQL (DuckDB), checked against the jobs by the tests ----------

def _graph_ctes() -> str:
    return f"""WITH users AS (SELECT DISTINCT {Q.digit_id('phone_no')} AS id FROM accounts
               WHERE created_at < TIMESTAMPTZ '2017-06-07 00:00:00+00'),
listed AS (SELECT DISTINCT {Q.digit_id('phone')} AS id FROM blacklist
           WHERE listed_at < TIMESTAMPTZ '2017-06-07 00:00:00+00'),
labels AS (SELECT id, CASE WHEN id IN (SELECT id FROM listed WHERE id IS NOT NULL) THEN 1 ELSE 2 END AS label
           FROM users WHERE id IS NOT NULL),
edges0 AS (SELECT {Q.numeric_id('caller')} AS src, {Q.numeric_id('callee')} AS dst, n_calls AS weight
           FROM call_pairs WHERE dt = '{SNAPSHOT}' AND duration > 10),
edges AS (SELECT * FROM edges0 WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
verts AS (SELECT v.id, coalesce(l.label, 0) AS label
          FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges) v LEFT JOIN labels l USING (id)),
uverts AS (SELECT * FROM verts WHERE label IN (1, 2)),
uedges AS (SELECT * FROM edges WHERE src IN (SELECT id FROM uverts) AND dst IN (SELECT id FROM uverts)),
canon AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM uedges),
tri AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM canon a JOIN canon b ON a.src = b.src AND a.dst < b.dst
        JOIN canon c ON c.src = a.dst AND c.dst = b.dst),
corners AS (SELECT x AS id, y AS a, z AS b FROM tri UNION ALL SELECT y, x, z FROM tri
            UNION ALL SELECT z, x, y FROM tri),
nb AS (SELECT src AS id, dst AS nbr FROM canon UNION ALL SELECT dst, src FROM canon),
udeg AS (SELECT u.id, u.label, CAST(count(nb.nbr) AS INTEGER) AS degree FROM uverts u
         LEFT JOIN nb USING (id) GROUP BY u.id, u.label),
tcount AS (SELECT u.id, count(c.id) AS triangles FROM uverts u LEFT JOIN corners c USING (id) GROUP BY u.id)"""


ACCOUNT_LABELS_SQL = _graph_ctes() + "\nSELECT id, label FROM labels"
CALL_EDGES_SQL = _graph_ctes() + "\nSELECT src, dst, weight FROM edges"
CALL_GRAPH_VERTICES_SQL = _graph_ctes() + "\nSELECT id, label FROM verts"
VERTEX_LABEL_COUNTS_SQL = _graph_ctes() + """
SELECT l.label, count(v.id) AS vertices FROM (VALUES (0), (1), (2)) l(label)
LEFT JOIN verts v ON v.label = l.label GROUP BY l.label"""
USER_GRAPH_VERTICES_SQL = _graph_ctes() + "\nSELECT id, label FROM uverts"
USER_GRAPH_EDGES_SQL = _graph_ctes() + "\nSELECT src, dst, weight FROM uedges"
USER_GRAPH_TOP_TEN_SQL = _graph_ctes() + "\nSELECT id, label FROM uverts ORDER BY id DESC LIMIT 10"
CANONICAL_USER_EDGES_SQL = _graph_ctes() + "\nSELECT src, dst FROM canon"
USER_NEIGHBOR_SETS_SQL = _graph_ctes() + """
SELECT u.id, coalesce(list_sort(list(nb.nbr) FILTER (WHERE nb.nbr IS NOT NULL)), []) AS neighbors,
       CAST(count(nb.nbr) AS INTEGER) AS degree
FROM uverts u LEFT JOIN nb USING (id) GROUP BY u.id"""
EDGE_COMMON_NEIGHBORS_SQL = _graph_ctes() + """,
thirds AS (SELECT x AS src, y AS dst, z AS w FROM tri UNION ALL SELECT x, z, y FROM tri
           UNION ALL SELECT y, z, x FROM tri)
SELECT c.src, c.dst, coalesce(list_sort(list(t.w) FILTER (WHERE t.w IS NOT NULL)), []) AS common,
       CAST(count(t.w) AS INTEGER) AS support
FROM canon c LEFT JOIN thirds t USING (src, dst) GROUP BY c.src, c.dst"""
TRIANGLE_EXPORT_SQL = _graph_ctes() + "\nSELECT id, a, b FROM corners"
TRIANGLE_EXPORT_DOUBLED_SQL = _graph_ctes() + "\nSELECT id, a, b FROM corners UNION ALL SELECT id, a, b FROM corners"
TRIANGLE_LINES_SQL = _graph_ctes() + "\nSELECT CAST(id AS VARCHAR) || chr(9) || CAST(a AS VARCHAR) || chr(9) || CAST(b AS VARCHAR) AS line FROM corners"
VERTEX_TRIANGLE_LISTS_SQL = _graph_ctes() + """,
lists AS (SELECT id, list_sort(list({'a': a, 'b': b})) AS l FROM corners GROUP BY id)
SELECT u.id, u.label, CASE WHEN d.degree > 0 THEN coalesce(l.l, []) END AS triangles
FROM uverts u JOIN udeg d USING (id) LEFT JOIN lists l USING (id)"""
USER_TRIANGLE_COUNTS_SQL = _graph_ctes() + "\nSELECT id, triangles FROM tcount"
LOCAL_CLUSTERING_SQL = _graph_ctes() + """
SELECT d.id, d.label, d.degree, t.triangles,
       CASE WHEN d.degree >= 2 THEN 2.0 * t.triangles / (d.degree * (d.degree - 1.0)) END AS coefficient
FROM udeg d JOIN tcount t USING (id)"""
SIMILAR_USER_PAIRS_SQL = _graph_ctes() + """,
pairs AS (SELECT a.nbr AS x, b.nbr AS y, count(*) AS common FROM nb a JOIN nb b ON a.id = b.id AND a.nbr < b.nbr
          GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.x, p.y, dx.label AS label_x, dy.label AS label_y, p.common,
       p.common / (dx.degree + dy.degree - p.common) AS jaccard
FROM pairs p JOIN udeg dx ON dx.id = p.x JOIN udeg dy ON dy.id = p.y"""


def _whole_graph_ctes() -> str:
    return _graph_ctes() + """,
wcanon AS (SELECT DISTINCT least(src, dst) AS src, greatest(src, dst) AS dst FROM edges),
wnb AS (SELECT src AS id, dst AS nbr FROM wcanon UNION ALL SELECT dst, src FROM wcanon),
wtri AS (SELECT a.src AS x, a.dst AS y, b.dst AS z FROM wcanon a JOIN wcanon b ON a.src = b.src AND a.dst < b.dst
         JOIN wcanon c ON c.src = a.dst AND c.dst = b.dst)"""


CALL_GRAPH_TRIANGLE_COUNTS_SQL = _whole_graph_ctes() + """,
wc AS (SELECT x AS id FROM wtri UNION ALL SELECT y FROM wtri UNION ALL SELECT z FROM wtri),
wt AS (SELECT id, count(*) AS t FROM wc GROUP BY id)
SELECT d.id, d.degree, coalesce(wt.t, 0) AS triangles
FROM (SELECT id, count(*) AS degree FROM wnb GROUP BY id) d LEFT JOIN wt USING (id)"""

TRIANGLE_CHANGES_BY_SNAPSHOT_SQL = f"""WITH days AS (SELECT dt, lag(dt) OVER (ORDER BY dt) AS before FROM (SELECT DISTINCT dt FROM call_pairs)),
edges AS (SELECT dt, {Q.numeric_id('caller')} AS s, {Q.numeric_id('callee')} AS d FROM call_pairs WHERE duration > 10),
canon AS (SELECT DISTINCT dt, least(s, d) AS src, greatest(s, d) AS dst FROM edges WHERE s <> d),
tri AS (SELECT a.dt, a.src AS x, a.dst AS y, b.dst AS z FROM canon a JOIN canon b ON a.dt = b.dt AND a.src = b.src AND a.dst < b.dst
        JOIN canon c ON c.dt = a.dt AND c.src = a.dst AND c.dst = b.dst),
now AS (SELECT days.dt, x, y, z FROM tri JOIN days USING (dt) WHERE before IS NOT NULL),
was AS (SELECT days.dt, x, y, z FROM tri JOIN days ON tri.dt = days.before),
changes AS (SELECT *, 1 AS gained, 0 AS lost FROM (FROM now EXCEPT FROM was) UNION ALL SELECT *, 0, 1 FROM (FROM was EXCEPT FROM now)),
corners AS (SELECT dt, unnest([x, y, z]) AS id, gained, lost FROM changes)
SELECT dt, id, sum(gained)::BIGINT AS gained, sum(lost)::BIGINT AS lost FROM corners GROUP BY dt, id"""

USER_LABEL_HISTORY_SQL = f"""WITH u AS (SELECT {Q.digit_id('phone_no')} AS id, min(created_at) AS f FROM accounts GROUP BY 1),
b AS (SELECT {Q.digit_id('phone')} AS id, min(listed_at) AS l FROM blacklist GROUP BY 1),
j AS (SELECT u.id, f, l FROM u LEFT JOIN b USING (id) WHERE u.id IS NOT NULL AND f IS NOT NULL)
SELECT id, 2 AS label, f AS valid_from, l AS valid_to FROM j WHERE l IS NULL OR l > f
UNION ALL SELECT id, 1, greatest(f, l), NULL FROM j WHERE l IS NOT NULL"""

APPROX_TRIANGLE_TOTAL_SQL = _whole_graph_ctes() + """
SELECT (SELECT count(DISTINCT id) FROM wnb) AS vertices, (SELECT count(*) FROM wcanon) AS edges,
       CAST((SELECT count(*) FROM wtri) AS DOUBLE) AS triangles_est"""

PHONE_DIGIT_IDS_SQL = f"""SELECT phone, {Q.digit_id('phone')} AS id
FROM (SELECT phone_no AS phone FROM accounts UNION SELECT phone FROM blacklist) WHERE phone IS NOT NULL"""

CALL_ROW_REJECTS_SQL = f"""SELECT caller, callee, dt, CASE WHEN {Q.numeric_id('caller')} IS NULL
  THEN 'bad_caller' ELSE 'bad_callee' END AS reason
FROM call_pairs WHERE {Q.numeric_id('caller')} IS NULL
   OR {Q.numeric_id('callee')} IS NULL"""

ACCOUNTS_BEFORE_SQL = "SELECT * FROM accounts WHERE created_at < TIMESTAMPTZ '2017-06-07 00:00:00+00'"
BLACKLIST_BEFORE_SQL = "SELECT * FROM blacklist WHERE listed_at < TIMESTAMPTZ '2017-06-07 00:00:00+00'"
