"""Properties over generated graphs and over the sf0.01 tables."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dialnet.operators import graph as G
from dialnet.operators import triangles as T
from dialnet.operators.contacts import first_links
from dialnet.operators.overlap import max_overlap, seed_degrees, shared_counts
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG

edge_lists = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=0, max_size=45)


def brute_triangles(edges):
    adj = {}
    for a, b in edges:
        if a != b:
            adj.setdefault(a, set()).add(b)
            adj.setdefault(b, set()).add(a)
    return {t for t in itertools.combinations(sorted(adj), 3)
            if t[1] in adj[t[0]] and t[2] in adj[t[0]] and t[2] in adj[t[1]]}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_triangle_listing_matches_brute_force(spark, edges):
    df = spark.createDataFrame([(a, b, 1) for a, b in edges] or [], "src bigint, dst bigint, weight bigint")
    canon = G.canonical_edges(df)
    got = {tuple(r) for r in T.list_triangles(canon).collect()}
    want = brute_triangles(edges)
    assert got == want
    corners = T.corner_rows(T.list_triangles(canon))
    assert corners.count() == 3 * len(want)
    support = T.edge_common_neighbors(canon, T.list_triangles(canon)).agg(F.sum("support")).first()[0] or 0
    assert support == 3 * len(want)


def brute_scores(rows, seeds):
    """Overlap score per seed from raw (a, b, t) links, computed directly."""
    def nbrs(x, t):
        return {b if a == x else a for a, b, ts in rows if x in (a, b) and a != b and ts < t}
    out = {}
    for s, t in seeds.items():
        n = nbrs(s, t)
        if n:
            out[s] = max(len(n & (nbrs(c, t) | {c})) / len(n) for c in n)
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from("abcdefg"), st.sampled_from("abcdefg"), st.integers(0, 9)),
                     max_size=30),
       seeds=st.dictionaries(st.sampled_from("abcdefg"), st.integers(0, 10), min_size=1, max_size=4))
def test_overlap_scores_match_brute_force(spark, rows, seeds):
    import datetime as dt
    base = dt.datetime(2017, 1, 1)
    links = spark.createDataFrame(
        [(a, b, base + dt.timedelta(days=t)) for a, b, t in rows if a != b] or [],
        "caller string, callee string, ts timestamp")
    seed_df = spark.createDataFrame([(p, base + dt.timedelta(days=t)) for p, t in seeds.items()],
                                    "phone string, cutoff timestamp")
    fl = first_links(links)
    from dialnet.operators.contacts import contacts_before
    contacts = contacts_before(seed_df, fl)
    shared = shared_counts(contacts, contacts.select("phone", "contact"), fl)
    got = {r["phone"]: r["score"] for r in max_overlap(shared, seed_degrees(contacts)).collect()}
    want = brute_scores(rows, seeds)
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) < 1e-12


def test_scores_lie_in_unit_interval(spark, sf01):
    for job in (SO.seed_overlap_job, SO.seed_overlap_pooled_job, CO.cohort_overlap_job,
                CO.cohort_overlap_truncated_job, CO.all_account_overlap_scores):
        row = job(spark, sf01).agg(F.min("score").alias("lo"), F.max("score").alias("hi")).first()
        assert 0.0 <= row["lo"] and row["hi"] <= 1.0


def test_triangle_counts_sum_to_three_times_triangles(spark, sf01):
    g = UG._build(spark, sf01)
    n = g.triangles().count()
    total = T.triangle_counts(g.vertices, g.corners()).agg(F.sum("triangles")).first()[0]
    assert total == 3 * n


def test_reversed_and_repeated_calls_change_no_triangle(spark, sf01):
    from dialnet.sources.tables import Tables
    t = Tables(spark, sf01)
    calls = t.calls
    flipped = calls.select(F.col("callee").alias("caller"), F.col("caller").alias("callee"),
                           "n_calls", "duration", "first_call", "last_call", "dt")
    noisy = calls.unionByName(calls).unionByName(flipped)
    a = {tuple(r) for r in UG.build(calls, t.accounts, t.blacklist).corners().collect()}
    b = {tuple(r) for r in UG.build(noisy, t.accounts, t.blacklist).corners().collect()}
    assert a == b
