"""The command line writes the same rows as the library jobs."""

import os
import subprocess
import sys
import tempfile

import pytest

from dialnet import __main__ as cli
from dialnet.functions.text import score_line
from dialnet.plans import cohort_overlap as CO
from dialnet.plans import seed_overlap as SO
from dialnet.plans import user_graph as UG
from dialnet.sources.sinks import read_lines
from dialnet.sources.tables import Tables
from tests.compare import spark_rows


def test_cli_triangle_export(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="dialnet-cli-"), "tri")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-m", "dialnet", "triangles", "--data", data, "--out", out,
                           "--master", "local[2]"], cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark_rows(read_lines(spark, out)) == spark_rows(UG.triangle_lines(spark, data))


def test_options_reach_the_jobs(spark, data_root, monkeypatch):
    data, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="dialnet-cli-")
    t = Tables(spark, data)
    seeds = os.path.join(folder, "seeds.txt")
    with open(seeds, "w", newline="") as f:
        f.write("\n".join(r["line"] for r in t.seed_lines.collect()))
    # The jobs run in this session, which the command line would otherwise end.
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    monkeypatch.setattr(type(spark), "stop", lambda _: None)
    runs = {
        "seed": (["seed-overlap", "--data", data, "--snapshot", "20170808", "--registered-before", "2017-01-01", "--seed-file", seeds],
                 SO.seed_overlap(t.seed_lines, t.calls, t.accounts, snapshot="20170808", registered_before=cli.moment("2017-01-01"))),
        "cohort": (["cohort-overlap", "--data", data, "--snapshot", "20170808", "--from", "2017-06-01", "--until", "2017-07-01", "--cohort-size", "20"],
                   CO.cohort_overlap(t.accounts, t.blacklist, t.calls, snapshot="20170808", start=cli.moment("2017-06-01"),
                                     end=cli.moment("2017-07-01"), cohort_size=20)),
    }
    for name, (argv, scores) in runs.items():
        out = os.path.join(folder, name)
        assert cli.main([*argv, "--out", out]) == 0
        assert spark_rows(read_lines(spark, out)) == spark_rows(scores.select(score_line("phone", "score").alias("line")))


def test_options_of_other_jobs_are_refused():
    with pytest.raises(SystemExit):
        cli.parse(["triangles", "--data", "d", "--out", "o", "--cohort-size", "5"])


def test_catalog_tables_are_read_by_name(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{data}/accounts.parquet").createOrReplaceGlobalTempView("accounts")
    try:
        assert spark_rows(Tables(spark, "catalog:global_temp").accounts) == spark_rows(Tables(spark, data).accounts)
    finally:
        spark.catalog.dropGlobalTempView("accounts")
