"""The source mix against a plain water-filling loop, and its positions."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dialnet.llm import curriculum as C
from tests.llm.rows import ODD, documents, prose


def targets(sizes):
    """Share out 150 % of all words by weight, again and again, until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    full, total = set(), 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = (total - sum(2 * sizes[s] for s in full)) / sum(weight[s] for s in rest)
        over = {s for s in rest if level * weight[s] > 2 * sizes[s]}
        if not over:
            return {s: 2.0 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


@pytest.fixture(scope="module")
def rows():
    return ODD + [(100 + i, prose(i, 20 + i % 50), "abcdefg"[i % 7 if i % 3 else 0]) for i in range(300)]


def test_sources_meet_their_targets(spark, rows, monkeypatch):
    monkeypatch.setattr(C, "BUCKET_ROWS", 7)
    plan = C.plan_mix(documents(spark, rows)).collect()
    sizes, taken = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for r in plan:
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
    want = targets(sizes)
    assert len(plan) == len(rows)
    assert all(r["target"] == pytest.approx(want[r["source"]]) for r in plan)
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    again = C.plan_mix(documents(spark, rows[::-1]).repartition(5)).collect()
    assert Counter(map(str, again)) == Counter(map(str, plan))


def test_positions_follow_the_weight_schedule(spark):
    shares = [(i / 10, lean) for i in range(11) for lean in (-0.5, 0.0, 0.5)]
    times = spark.createDataFrame(shares, "share double, lean double").select("share", "lean", C._time_of(F.col("share"), F.col("lean")).alias("t"))
    for r in times.collect():
        assert (1 + r["lean"]) * r["t"] - r["lean"] * r["t"] ** 2 == pytest.approx(r["share"])


def test_training_set_is_ordered_and_keeps_the_columns(spark, rows):
    docs = documents(spark, rows)
    mixed = C.training_set(docs)
    assert mixed.columns == docs.columns + ["words_taken", "positions"]
    first = [r["positions"][0] for r in mixed.collect()]
    assert first == sorted(first) and all(0 <= t <= 1 for t in first)


def test_empty_sources(spark):
    assert C.plan_mix(documents(spark, [])).count() == 0
    blank = C.plan_mix(documents(spark, [(1, None, "a"), (2, " ", "b")])).collect()
    assert [(r["target"], r["taken"], r["positions"]) for r in blank] == [(0.0, 0, [])] * 2
