"""Empty tables give empty results (or the documented zero rows), never errors."""

import pytest
from dialnet.operators import triangles as T
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from tests.fixtures import ACCOUNT_DDL, BLACKLIST_DDL, CALL_DDL


@pytest.fixture(scope="module")
def empty(spark):
    return (spark.createDataFrame([], CALL_DDL), spark.createDataFrame([], ACCOUNT_DDL),
            spark.createDataFrame([], BLACKLIST_DDL), spark.createDataFrame([], "line string"))


def test_overlap_jobs_on_empty_tables(empty):
    calls, accounts, blacklist, lines = empty
    run = SO.build(lines, calls, accounts)
    assert run.scores().count() == 0
    assert SO.build(lines, calls, accounts, pooled=True).scores().count() == 0
    assert CO.build(accounts, blacklist, calls).scores().count() == 0


def test_fixed_row_jobs_on_an_empty_folder(spark, empty):
    import tempfile
    folder = tempfile.mkdtemp(prefix="dialnet-empty-")
    for name, df in zip(("call_pairs", "accounts", "blacklist", "seed_lines"), empty):
        df.write.parquet(f"{folder}/{name}.parquet")
    assert tuple(SO.overlap_stats(spark, folder).first()) == (0, 0, 0)
    assert sorted(tuple(r) for r in UG.vertex_label_counts(spark, folder).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert tuple(UG.approx_triangle_total(spark, folder).first()) == (0, 0, 0.0)
    assert CO.cohort_score_summary(spark, folder).count() == 0
    assert UG.user_graph_top_ten(spark, folder).count() == 0
