"""Hand-derived results on small graphs that separate the scoring rules."""

import pytest

from dialnet.operators import graph as G
from dialnet.operators import triangles as T
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from tests.fixtures import graph_tables, overlap_tables


def scores(df):
    return {r["phone"]: r["score"] for r in df.collect()}


@pytest.fixture(scope="module")
def overlap(spark):
    return overlap_tables(spark)


@pytest.mark.parametrize("kw,expected", [
    ({}, {"1": 1 / 3, "5": 1.0, "8": 0.0}),
    ({"pooled": True}, {"1": 2 / 3, "5": 1.0, "8": 0.0}),
    ({"pooled": True, "folded": True}, {"1": 0.5, "5": 1.0, "7": 1.0, "8": 0.0}),
])
def test_seed_overlap_rules(overlap, kw, expected):
    calls, accounts, _, lines = overlap
    got = scores(SO.build(lines, calls, accounts, **kw).scores())
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("kw,truncate,expected", [
    ({}, False, {"1": 1 / 3, "5": 1.0, "7": 0.0, "8": 1.0}),
    ({}, True, {"1": 0.0, "5": 1.0, "7": 0.0, "8": 1.0}),
    ({"folded": True}, True, {"1": 0.0, "5": 1.0, "7": 1.0, "8": 1.0}),
])
def test_cohort_overlap_rules(overlap, kw, truncate, expected):
    calls, accounts, blacklist, _ = overlap
    got = scores(CO.build(accounts, blacklist, calls, **kw).scores(truncate))
    assert got == pytest.approx(expected)


def test_pooled_never_below_per_seed(overlap):
    calls, accounts, _, lines = overlap
    per = scores(SO.build(lines, calls, accounts).scores())
    pooled = scores(SO.build(lines, calls, accounts, pooled=True).scores())
    assert all(pooled[k] >= per[k] for k in per)


def test_duplicated_and_reversed_calls_change_no_score(overlap):
    calls, accounts, _, lines = overlap
    from pyspark.sql import functions as F
    noisy = calls.unionByName(calls).unionByName(
        calls.select(F.col("callee").alias("caller"), F.col("caller").alias("callee"),
                     "n_calls", "duration", "first_call", "last_call", "dt"))
    assert scores(SO.build(lines, noisy, accounts).scores()) == scores(SO.build(lines, calls, accounts).scores())


@pytest.fixture(scope="module")
def graph(spark):
    calls, accounts, blacklist = graph_tables(spark)
    return UG.build(calls, accounts, blacklist)


def test_graph_labels_and_subgraph(graph):
    assert graph.all_edges.count() == 9
    assert {tuple(r) for r in graph.all_vertices.collect()} == {(1, 2), (2, 1), (3, 2), (4, 2), (6, 2), (7, 0)}
    assert {r["id"] for r in graph.vertices.collect()} == {1, 2, 3, 4, 6}
    assert graph.edges.count() == 6
    assert [tuple(r) for r in G.top_vertices(graph.vertices, 3).collect()] == [(6, 2), (4, 2), (3, 2)]
    assert sorted(tuple(r) for r in graph.canonical().collect()) == [(1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]


def test_triangles(graph):
    corners = sorted(tuple(r) for r in graph.corners().collect())
    assert corners == sorted([(1, 2, 3), (2, 1, 3), (3, 1, 2), (2, 3, 4), (3, 2, 4), (4, 2, 3)])
    assert graph.corners(doubled=True).count() == 12
    support = {(r["src"], r["dst"]): r["support"]
               for r in T.edge_common_neighbors(graph.canonical(), graph.triangles()).collect()}
    assert support == {(1, 2): 1, (1, 3): 1, (2, 3): 2, (2, 4): 1, (3, 4): 1}
    counts = {r["id"]: r["triangles"] for r in T.triangle_counts(graph.vertices, graph.corners()).collect()}
    assert counts == {1: 1, 2: 2, 3: 2, 4: 1, 6: 0}
    lists = {r["id"]: r["triangles"] for r in
             T.vertex_triangle_lists(graph.vertices, graph.canonical(), graph.corners()).collect()}
    assert lists[6] is None
    assert [tuple(p) for p in lists[2]] == [(1, 3), (3, 4)]


def test_degrees_before_matches_brute_force(spark):
    import datetime as dt
    from dialnet.operators.contacts import degrees_before, first_links
    t = dt.datetime
    # Made-up links around a cutoff of 2017-08-10 12:00: earlier days, the
    # same day before, at and after the cutoff, and links of another phone.
    rows = [("a", "b", t(2017, 8, 1, 9)), ("a", "c", t(2017, 8, 10, 11, 59, 59)), ("a", "d", t(2017, 8, 10, 12)),
            ("a", "e", t(2017, 8, 10, 13)), ("e", "a", t(2017, 7, 1)), ("a", "f", t(2016, 1, 1)),
            ("g", "h", t(2017, 8, 9))]
    links = first_links(spark.createDataFrame(rows, "caller string, callee string, ts timestamp"))
    queries = spark.createDataFrame([("a", t(2017, 8, 10, 12)), ("a", t(2017, 8, 1)), ("g", t(2020, 1, 1)),
                                     ("z", t(2020, 1, 1)), ("h", t(2017, 8, 9))], "phone string, cutoff timestamp")
    got = {(r["phone"], r["cutoff"]): r["degree"] for r in degrees_before(queries, links).collect()}
    edges = {}
    for a, b, ts in rows:
        for x, y in ((a, b), (b, a)):
            edges[(x, y)] = min(ts, edges.get((x, y), ts))
    want = {(p, c): sum(1 for (x, _), ts in edges.items() if x == p and ts < c) for p, c in
            [(r["phone"], r["cutoff"]) for r in queries.collect()]}
    assert got == want


def test_results_do_not_depend_on_session_time_zone(spark, sf01):
    from tests.compare import spark_rows
    base = spark_rows(SO.seed_overlap_job(spark, sf01))
    cohort = spark_rows(CO.cohort_overlap_job(spark, sf01))
    labels = spark_rows(UG.user_graph_vertices_job(spark, sf01))
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        assert spark_rows(SO.seed_overlap_job(spark, sf01)) == base
        assert spark_rows(CO.cohort_overlap_job(spark, sf01)) == cohort
        assert spark_rows(UG.user_graph_vertices_job(spark, sf01)) == labels
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_common_neighbor_pairs_split_hot_centres(spark, sf01):
    from tests.compare import spark_rows
    g = UG._build(spark, sf01)
    whole = spark_rows(UG.common_neighbor_pairs(g.canonical(), 1, bucket_rows=10_000_000))
    split = spark_rows(UG.common_neighbor_pairs(g.canonical(), 1, bucket_rows=3))
    assert whole == split and sum(whole.values()) > 0


def test_common_neighbors_around_a_hub_match_all_pairs(spark):
    from collections import Counter
    from itertools import combinations
    import random
    rng = random.Random(4)
    # Made-up graph: one vertex linked to all others, and random links.
    edges = {(0, v) for v in range(1, 120)} | {tuple(sorted(rng.sample(range(1, 120), 2))) for _ in range(700)}
    around = {v: {a + b - v for a, b in edges if v in (a, b)} for v in range(120)}
    want = Counter(pair for n in around.values() for pair in combinations(sorted(n), 2))
    canonical = spark.createDataFrame(sorted(edges), "src long, dst long")
    for least in (1, 3):
        got = {(r["x"], r["y"]): r["common"] for r in UG.common_neighbor_pairs(canonical, least).collect()}
        assert got == {pair: n for pair, n in want.items() if n >= least}


def test_triangles_with_split_centres(spark, sf01):
    from tests.compare import spark_rows
    canon = G.canonical_edges(UG._build(spark, sf01).all_edges)
    assert spark_rows(T.list_triangles(canon, bucket_rows=2)) == spark_rows(T.list_triangles(canon))
