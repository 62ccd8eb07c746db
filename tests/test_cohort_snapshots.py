"""Scores of all snapshots in one plan against one run per snapshot."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dialnet.operators import overlap
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import risk_studies as RS
from dialnet.session import materialize
from dialnet.sources.tables import Tables
from tests import fixtures
from tests.compare import join_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_snapshot_scores_as_if_alone(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    t = Tables(spark, data_dir)
    scores = RS.cohort_overlap_by_snapshot(spark, data_dir).cache()
    for dt in ("20170606", "20171008"):
        alone = CO.build(t.accounts, t.blacklist, t.calls, cohort_size=None, snapshot=dt).scores()
        assert spark_rows(scores.where(F.col("dt") == dt).drop("dt")) == spark_rows(alone)
    none = CO.scores_by_snapshot(t.accounts, t.blacklist, t.calls.limit(0))
    assert none.columns == scores.columns and none.count() == 0


def test_links_are_followed_from_the_end_that_fewer_seeds_have(spark, monkeypatch):
    """Made-up phones: 20 seeds share 30 busy contacts, each linked to all contacts of one other seed."""
    steps = []
    monkeypatch.setattr(overlap, "materialize", lambda df: (steps.append(df), materialize(df))[1], raising=False)
    cutoff = dt.datetime(2017, 8, 1)
    members = [(f"a{i}", f"h{j}", cutoff) for i in range(20) for j in range(30)] + [("b", f"d{j}", cutoff) for j in range(30)]
    contacts = spark.createDataFrame(members, "phone string, contact string, cutoff timestamp")
    pairs = [(f"h{i}", f"d{j}") for i in range(30) for j in range(30)] + [("h0", "h1")]
    links = spark.createDataFrame([(x, y, dt.datetime(2017, 7, 1)) for a, b in pairs for x, y in ((a, b), (b, a))], "src string, dst string, ts timestamp")
    shared = overlap.shared_counts(contacts, contacts, links)
    assert {(r["shared"], r["degree"]) for r in shared.collect()} == {(1, 30), (2, 30)}
    assert 0 < sum(map(join_rows, [*steps, shared])) < 9_000


def test_calls_are_reduced_to_links_once(spark, tmp_path):
    calls, accounts, blacklist, _ = fixtures.overlap_tables(spark)
    calls.write.parquet(str(tmp_path / "calls"))
    scores = CO.build(accounts, blacklist, spark.read.parquet(str(tmp_path / "calls"))).scores()
    assert not [f for f in scores.inputFiles() if str(tmp_path) in f]
    assert {r["phone"]: r["score"] for r in scores.collect()} == {r["phone"]: r["score"] for r in CO.cohort_overlap(accounts, blacklist, calls).collect()}
