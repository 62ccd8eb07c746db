"""Result comparison helpers: order-free multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("call_pairs", "accounts", "blacklist", "seed_lines")


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.10g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(data_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return Counter(tuple(norm(v) for v in row) for row in con.execute(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"


def join_rows(df) -> int:
    """Rows that the joins of an executed plan made, in all."""
    def total(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return total(plan.executedPlan())
        if name.endswith("QueryStage"):
            return total(plan.plan())
        metric = plan.metrics().get("numOutputRows")
        own = metric.get().value() if "Join" in name and metric.isDefined() else 0
        children = plan.children()
        return own + sum(total(children.apply(i)) for i in range(children.size()))
    return total(df._jdf.queryExecution().executedPlan())
