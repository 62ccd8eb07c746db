"""Plan shape: snapshot filters reach the scan, and no Python UDF,
cartesian product or nested-loop join appears in the headline jobs."""

import os

import pytest

from dialnet.operators import overlap as O
from dialnet.plans import risk_studies
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from tests.compare import spark_rows

JOBS = {
    "seed scores": lambda s, d: SO._build(s, d).scores(),
    "pooled seed scores": lambda s, d: SO._build(s, d, pooled=True).scores(),
    "cohort scores": lambda s, d: CO._build(s, d).scores(),
    "all account scores": lambda s, d: CO._build(s, d, cohort_size=None).scores(),
    "seed contacts": SO.seed_contacts_before,
    "triangle corners": lambda s, d: UG._build(s, d).corners(),
    "triangle counts": UG.call_graph_triangle_counts,
    "similar pairs": UG.similar_user_pairs,
    "neighbour sets": UG.user_neighbor_sets,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_no_slow_operators(spark, sf01, job):
    plan = plan_text(job(spark, sf01))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("links,dt,schema", [
    (lambda c, a: SO.seed_links(c), "20171008", "struct<caller:string,callee:string,first_call:bigint,dt:string>"),
    (lambda c, a: CO.cohort_first_links(c, a), "20171008",
     "struct<caller:string,callee:string,last_call:bigint,dt:string>"),
    (lambda c, a: UG.snapshot_edges(c), "20170606",
     "struct<caller:string,callee:string,n_calls:bigint,duration:bigint,dt:string>"),
], ids=["seed_links", "cohort_links", "graph_edges"])
def test_snapshot_filter_and_pruning_reach_the_scan(spark, sf01, links, dt, schema):
    from dialnet.sources.tables import Tables
    t = Tables(spark, sf01)
    df = links(t.calls, t.accounts)
    df.collect()
    plan = plan_text(df)
    assert f"EqualTo(dt,{dt})" in plan
    call_scans = [line for line in plan.split("\n") if "call_pairs" in line and "ReadSchema" in line]
    assert call_scans and all(f"ReadSchema: {schema}" in line for line in call_scans)


def test_hub_degrees_are_counted_before_the_shuffle(spark, sf01):
    """Without broadcasts, links are counted per task before they are dealt out by phone."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run = SO._build(spark, sf01).for_scoring()
        plan = plan_text(O.link_degrees(run.links))
        assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(src")
        assert "BroadcastHashJoin" not in plan_text(run.shared())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_splitting_a_large_seed_changes_no_score(spark, sf01):
    run = SO._build(spark, sf01).for_scoring()
    split = O.shared_counts(run.candidate_rows(), run.contacts, run.links, "tb", bucket_rows=3)
    assert spark_rows(split) == spark_rows(run.shared())


def test_load_audit_does_not_gather_a_snapshot_in_one_task(spark, data_root):
    """Too few days to deal out by: the pairs must stay where they are when days are looked up."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit = risk_studies.snapshot_load_audit(spark, os.path.join(data_root, "sf0.001"))
        assert "BroadcastHashJoin" in audit._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
