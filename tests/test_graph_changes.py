"""Truss numbers, triangle estimates, sketched similarity and label periods against exact versions."""

import datetime as dt
import os
import random
from itertools import combinations

import pytest

from dialnet.operators import graph as G
from dialnet.operators import triangles as T
from dialnet.operators.cohorts import account_labels, label_history
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from dialnet.sources.tables import Tables
from tests.compare import duck_rows


def edge_table(spark, edges):
    return spark.createDataFrame(sorted(edges), "src long, dst long")


def peeled(edges):
    """{edge: truss} by removing the edges of lowest support one after another."""
    left, truss, k = set(edges), {}, 2
    while left:
        adjacent = {}
        for a, b in left:
            adjacent.setdefault(a, set()).add(b)
            adjacent.setdefault(b, set()).add(a)
        weak = {(a, b) for a, b in left if len(adjacent[a] & adjacent[b]) < k - 1}
        truss |= {e: k for e in weak}
        left -= weak
        k += not weak
    return truss


def test_estimated_triangles(spark, sf01):
    canonical = G.canonical_edges(UG.snapshot_edges(Tables(spark, sf01).calls)).cache()
    exact = T.list_triangles(canonical).count()
    assert T.estimate_triangles(canonical) == exact > 0
    out = T.oriented_edges(canonical).groupBy("u").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert abs(T.estimate_triangles(canonical, sample=int(out) // 2) / exact - 1) < 0.05
    # A group of 150 that all call each other, sampled at about one wedge in 20.
    clique = edge_table(spark, combinations(range(150), 2))
    assert abs(T.estimate_triangles(clique, sample=27_000) / 551_300 - 1) < 0.02
    assert T.estimate_triangles(edge_table(spark, [])) == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sketched_similarity_keeps_its_bounds(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    exact = {row[:2]: row[2] for row in duck_rows(data_dir, SO.APPROX_SEED_CONTACT_JACCARD_SQL)}
    got = {(r["phone"], r["contact"]): r["jaccard_est"] for r in SO.approx_seed_contact_jaccard(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    errors = sorted(abs(got[k] - exact[k]) for k in exact)
    assert not errors or errors[int(0.95 * (len(errors) - 1))] <= 0.05 and errors[-1] <= 0.2


def test_label_periods_cover_every_cutoff(spark, sf01):
    t = Tables(spark, sf01)
    periods = label_history(t.accounts, t.blacklist).cache()
    for cutoff in (dt.datetime(2016, 1, 1), dt.datetime(2017, 6, 7), dt.datetime(2030, 1, 1)):
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)
        covering = periods.where((periods["valid_from"] < cutoff) & (periods["valid_to"].isNull() | (periods["valid_to"] >= cutoff)))
        assert sorted(map(tuple, covering.select("id", "label").collect())) == sorted(map(tuple, account_labels(t.accounts, t.blacklist, cutoff).collect()))
