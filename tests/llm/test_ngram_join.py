"""Groups of similar texts against the comparison of all pairs."""

import random

import numpy as np
import pytest

from dialnet.llm import ngram_join as J
from tests.llm.folders import data_folder
from tests.llm.rows import ODD, documents, prose


def plain_set(text, size=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, percent=90):
    """(doc_id, n_shingles, component_id) of all rows, by comparing every pair."""
    sets = [plain_set(r[1]) for r in rows]
    group = [{i} for i in range(len(rows))]
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] is not group[j]:
                merged = group[i] | group[j]
                for k in merged:
                    group[k] = merged
    return sorted(((r[0], len(s), min((rows[k][0] for k in g if rows[k][0] is not None), default=None)) for r, s, g in zip(rows, sets, group)), key=str)


def edited(text, rng, n):
    """``text`` with ``n`` words replaced."""
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture
def rows():
    rng = random.Random(3)
    base, common = prose(100, 120), prose(101, 40)
    texts = [edited(base, rng, rng.randrange(7)) for _ in range(60)]  # a chain of near copies around the limit
    texts += [edited(prose(200 + i // 4, rng.choice([12, 60, 300])), rng, i % 4) for i in range(60)]
    texts += [common + " " + prose(300 + i, 60 + i) for i in range(30)]  # a passage that strangers share
    texts += ["one", "ONE", "one two", "two one", "one two three", "a a a a a a", "a a a", " \n", "İstanbul K one", "Ä b c"]
    return ODD + [(1000 + i * 7 % 1999, t, "a") for i, t in enumerate(texts)]


def test_registered_groups_match_all_pairs(spark, tmp_path, rows):
    folder = data_folder(spark, tmp_path / "rows", documents=documents(spark, rows).repartition(5))
    result = [tuple(r) for r in J.document_similarity_groups(spark, folder).collect()]
    assert sorted(result, key=str) == plain_groups(rows)


def test_lower_similarity_and_empty_table(spark, rows):
    result = J.similar_documents(documents(spark, rows), min_percent=60)
    assert sorted(map(tuple, result.collect()), key=str) == plain_groups(rows, 60)
    assert J.similar_documents(documents(spark, [])).count() == 0


def test_similar_sets_meet_and_strangers_with_common_ngrams_do_not():
    rng = np.random.default_rng(5)
    draw = lambda n: rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2)
    meet = lambda a, b, percent: bool(np.intersect1d(J.places(np.sort(a), percent), J.places(np.sort(b), percent)).size)
    for percent in (60, 90):
        for size in [*range(2, 40), 150, 999, 5000]:
            base = draw(size)
            apart = size * 2 * (100 - percent) // (100 + percent)  # n-grams that only one of the two may have
            for more in range(0, apart + 1, max(1, apart // 7)):
                n = (apart - more) // 2
                other = np.concatenate([base[n:], draw(n)])[:size - more]
                if 100 * len(np.intersect1d(base, other)) >= percent * len(np.union1d(base, other)) and len(np.setxor1d(base, other)):
                    assert meet(base, other, percent)
    common = draw(20)
    strangers = [np.concatenate([common, draw(980)]) for _ in range(40)]
    assert not any(meet(a, b, 90) for i, a in enumerate(strangers) for b in strangers[:i])
