"""Winnowing against a search for every window."""

import re
from collections import Counter, defaultdict

from dialnet.llm import decontaminate as D
from tests.llm.rows import ODD, documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def brute_force(docs, items):
    windows = defaultdict(set)
    for item_id, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[i:i + n])].add(item_id)
    for doc_id, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        yield doc_id, len(w), len(hit), tuple(sorted(str(x) for x in found if x is not None))


def test_every_shared_window_is_found(spark):
    passage = " ".join(prose(77, 40).split())
    parts = passage.split()
    items = [(1, passage), (2, " ".join(parts[5:16])), (3, "Two words"), (4, None), (5, "  "), (6, "single"), (2, "one more text with the same id as another"),
             (None, " ".join(prose(78, 12).split()))]
    docs = ODD + [(10 + n, f"{prose(n)} {' '.join(parts[n:n + n])}, {prose(n + 50)}", "a") for n in range(5, 16)]
    docs += [(40, passage.upper().replace(" ", " - "), "a"), (41, "TWO words single", "a"), (42, " ".join(parts[:9]), "a"), (43, prose(78, 12), "a"),
             (44, " ".join(["same"] * 50), "a")]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in D.find_passages(documents(spark, docs), table).collect())
    assert got == Counter(brute_force(docs, items))
    clean = D.without_passages(documents(spark, docs), table)
    assert Counter(r["doc_id"] for r in clean.collect()) == Counter(d for d, _, hit, _ in brute_force(docs, items) if not hit)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert all(r["n_hit"] == 0 for r in D.find_passages(documents(spark, ODD), none).collect())
    some = spark.createDataFrame([(1, prose(1))], "item_id long, text string")
    assert D.find_passages(documents(spark, []), some).count() == 0
