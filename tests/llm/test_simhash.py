"""Fingerprints bit by bit, and groups against all pairs."""

import pytest
import xxhash

from dialnet.llm import simhash as S
from tests.llm.rows import ODD, documents, prose


def plain_fingerprint(text):
    w = (text or "").encode().lower().split()
    shingles = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "one two", "a b c", "A B c d", prose(1), prose(2, 3_000)])
def test_fingerprint_bits(text, monkeypatch):
    monkeypatch.setattr(S, "COUNTED_AT_ONCE", 1_000)
    assert S.simhash(text) % (1 << 64) == plain_fingerprint(text)


def components(prints):
    """Smallest id reachable over fingerprints at most two bits apart, by comparing all pairs."""
    group = {f: {f} for f in set(prints.values())}
    for a in group:
        for b in group:
            if bin((a ^ b) % (1 << 64)).count("1") <= 2 and group[a] is not group[b]:
                merged = group[a] | group[b]
                for f in merged:
                    group[f] = merged
    return {i: min(j for j, g in prints.items() if g in group[f]) for i, f in prints.items()}


def test_groups_match_all_pairs(spark):
    # A chain two bits apart each, neighbours across the sign bit, and strangers.
    base = 0x0123456789ABCDEF
    prints = {i + 1: base ^ ((1 << 2 * i) - 1) for i in range(12)} | {50: 7, 51: 7 - (1 << 63), 52: 6, 60: -1, 61: -1, 70: 1 << 40}
    table = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")
    groups = {r["fingerprint"]: r["component_id"] for r in S.group_fingerprints(table).collect()}
    assert {i: groups[f] for i, f in prints.items()} == components(prints)
    with pytest.raises(ValueError):
        S.close_pairs(table, 3)


def test_one_document_of_each_group_stays(spark):
    rows = ODD + [(20, prose(9), "a"), (21, prose(9).upper(), "a"), (22, prose(9), "b"), (23, prose(10), "a")]
    docs = documents(spark, rows)
    kept = S.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == [1, 20, 23, 3, 5, None]
    assert S.keep_one_per_group(documents(spark, [])).count() == 0
