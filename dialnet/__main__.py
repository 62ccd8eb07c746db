"""Command line: ``python -m dialnet <job> --data DIR --out PATH [options]``.

Jobs:
  seed-overlap     '(phone,score)' lines for the seed export (--seed-file, --registered-before, --pooled, --folded)
  cohort-overlap   '(phone,score)' lines for the capped cohorts (--from, --until, --cohort-size, --truncate, --folded)
  all-accounts     uncapped cohort scores as a parquet table (--from, --until, --folded)
  triangles        'id<TAB>a<TAB>b' lines of the user graph (--labels-at, --doubled)
  ingest           clean call table and quarantine, partitioned by dt (--out is a folder)
  stream-ingest    the same as a resumable stream over files landing in --data

--data is a folder of parquet tables or ``catalog:SCHEMA`` for tables of the session's
catalog.  --snapshot chooses the day that a scoring or graph job reads.  Options that are
left out keep the job's standard value; one that the job does not use is an error.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from dialnet.session import build_session

# The options that each job passes on, by the name of its argument.
OPTIONS = {
    "seed-overlap": {"snapshot", "registered_before", "seed_file", "pooled", "folded"},
    "cohort-overlap": {"snapshot", "start", "end", "cohort_size", "truncate", "folded"},
    "all-accounts": {"snapshot", "start", "end", "folded"},
    "triangles": {"snapshot", "cutoff", "doubled"},
    "ingest": set(),
    "stream-ingest": set(),
}


def moment(text: str) -> dt.datetime:
    """A date or time in ISO form, read as UTC unless it names a zone."""
    time = dt.datetime.fromisoformat(text)
    return time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)


def parse(argv: list[str] | None) -> tuple[argparse.Namespace, dict]:
    """The parsed arguments and those of them that go to the job."""
    p = argparse.ArgumentParser(prog="dialnet", description="Call-graph analytics jobs on Spark")
    p.add_argument("job", choices=list(OPTIONS))
    p.add_argument("--data", required=True, help="folder with call_pairs, accounts, blacklist and seed_lines, or catalog:SCHEMA")
    p.add_argument("--out", required=True, help="output folder (must not exist)")
    p.add_argument("--master")
    p.add_argument("--snapshot", metavar="YYYYMMDD", help="daily snapshot to read")
    p.add_argument("--seed-file", help="text file of seeds instead of the seed_lines table")
    p.add_argument("--registered-before", type=moment, metavar="DATE", help="candidates have an account from before this")
    p.add_argument("--from", dest="start", type=moment, metavar="DATE", help="first signup of the cohorts")
    p.add_argument("--until", dest="end", type=moment, metavar="DATE", help="end of the signup window, exclusive")
    p.add_argument("--cohort-size", type=int, help="most accounts in each cohort")
    p.add_argument("--labels-at", dest="cutoff", type=moment, metavar="DATE", help="users and listings from before this")
    for flag in ("pooled", "folded", "truncate", "doubled"):
        p.add_argument(f"--{flag}", action="store_true", default=None)
    a = p.parse_args(argv)
    given = {k: v for k, v in vars(a).items() if v is not None and k not in ("job", "data", "out", "master")}
    if unused := given.keys() - OPTIONS[a.job]:
        p.error(f"{a.job} does not use: {', '.join(sorted(unused))}")
    return a, given


def main(argv: list[str] | None = None) -> int:
    a, options = parse(argv)
    spark = build_session(a.master, f"dialnet-{a.job}")
    if a.job == "seed-overlap":
        from dialnet.plans import seed_overlap
        seed_overlap.run(spark, a.data, a.out, **options)
    elif a.job == "cohort-overlap":
        from dialnet.plans import cohort_overlap
        cohort_overlap.run(spark, a.data, a.out, **options)
    elif a.job == "all-accounts":
        from dialnet.plans import cohort_overlap
        cohort_overlap.run_all_account_scores(spark, a.data, a.out, **options)
    elif a.job == "triangles":
        from dialnet.plans import user_graph
        user_graph.run_triangle_export(spark, a.data, a.out, **options)
    elif a.job == "ingest":
        from dialnet.plans import registry
        from dialnet.sources.tables import Tables
        registry.load_calls(spark, Tables(spark, a.data).calls, a.out)
    else:
        from dialnet.streaming import jobs
        from dialnet.streaming.sources import call_stream
        for q in jobs.start_call_ingest(call_stream(spark, a.data), f"{a.out}/calls", f"{a.out}/quarantine",
                                        f"{a.out}/_checkpoints"):
            q.awaitTermination()
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
