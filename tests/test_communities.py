"""Communities by modularity against its plain definition."""

from collections import Counter
from itertools import combinations

import pytest

from dialnet.operators.communities import merge_groups, modularity


def plain_modularity(edges, group):
    inside = sum(group[a] == group[b] for a, b in edges)
    volume = Counter(group[v] for edge in edges for v in edge)
    return inside / len(edges) - sum((v / (2 * len(edges))) ** 2 for v in volume.values())


def test_planted_groups_and_a_hub(spark):
    # Five rings of callers who all know each other, one call from ring to ring, and a line that calls 30 others.
    edges = [(8 * g + a, 8 * g + b) for g in range(5) for a, b in combinations(range(8), 2)]
    edges += [(8 * g, 8 * g + 9) for g in range(4)] + [(3, 100)] + [(100, v) for v in range(101, 131)]
    graph = spark.createDataFrame(edges, "src long, dst long")
    alone = [(v, v) for v in {v for edge in edges for v in edge}]
    result = merge_groups(graph, spark.createDataFrame(alone, "id long, community long"))
    group = dict(map(tuple, result.collect()))
    assert group == {v: v // 8 * 8 if v < 40 else 100 for v, _ in alone}
    best = plain_modularity(edges, group)
    assert modularity(graph, result) == pytest.approx(best)
    for a, b in combinations(set(group.values()), 2):
        assert plain_modularity(edges, {v: a if c == b else c for v, c in group.items()}) <= best


def test_graph_without_edges(spark):
    graph = spark.createDataFrame([], "src long, dst long")
    nobody = spark.createDataFrame([], "id long, community long")
    assert merge_groups(graph, nobody).isEmpty() and modularity(graph, nobody) == 0.0
