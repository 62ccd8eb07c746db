"""Phrases against plain counting with Python integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dialnet.llm import collocations as C
from tests.llm.folders import data_folder


def plain_collocations(rows, top=2000):
    """All contract figures by (lang, rank)."""
    f = defaultdict(Counter)
    for lang, text in rows:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                f[lang or "und"].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    result = {}
    for lang, counts in f.items():
        n = sum(c for p, c in counts.items() if " " not in p)
        found = []
        for phrase, a in counts.items():
            w = phrase.split(" ")
            if len(w) == 1 or a < 10:
                continue
            cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(w))
                    for l, r in [(counts[" ".join(w[:k])], counts[" ".join(w[k:])])]]
            score, _, l, r = min(cuts)
            found.append((-score, -a, phrase.encode(), l, r))
        longer = Counter()
        for _, a, phrase, _, _ in found:
            w = phrase.split(b" ")
            for part in (w[:2], w[1:]) if len(w) == 3 else ():
                longer[b" ".join(part)] = max(longer[b" ".join(part)], -a)
        kept = sorted(x for x in found if 100 * longer[x[2]] < 50 * -x[1])
        for rank, (s, a, phrase, l, r) in enumerate(kept[:top], start=1):
            result[lang, rank] = (phrase.decode(), -a, l, r, n, -s)
    return result


def made_up_rows():
    """Rows of random words with repeated phrases; all made up for the test."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(60)] + ["Straße", "K", "a\x1cb", "x\x00y", " "]
    phrases = ["New york City", "red herring", "in spite of", "of spite"]
    rows = []
    for i in range(400):
        words = [rng.choice(phrases) if rng.random() < 0.1 else rng.choice(vocabulary[:rng.choice([8, 65])]) for _ in range(rng.randrange(60))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b"]) for w in words)
        rows.append((rng.choice(["en", "de", None, "und"]), text))
    return rows + [("en", None), ("en", ""), ("fr", "?!"), ("en", "of the " * 4000), ("en", rows[0][1]), ("en", rows[0][1])]


@pytest.fixture(params=[(1 << 16, 1 << 21), (16, 500)], ids=["all numbered", "mostly hashed"])
def limits(request, monkeypatch):
    monkeypatch.setattr(C, "NUMBERED", request.param[0])
    monkeypatch.setattr(C, "TILE", min(C.TILE, request.param[0] // 4))
    monkeypatch.setattr(C, "COUNTED_AT_ONCE", request.param[1])


def test_registered_phrases_match_plain_counts(spark, tmp_path, limits):
    rows = made_up_rows()
    table = spark.createDataFrame([(lang, text, 1, 2.0) for lang, text in rows], "lang string, text string, n int, score double")
    result = C.document_collocations(spark, data_folder(spark, tmp_path / "rows", documents=table.repartition(4))).collect()
    expected = plain_collocations(rows)
    assert len(expected) > 50 and {lang for lang, _ in expected} == {"en", "de", "und"}
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in result} == expected


def test_longer_phrases_and_empty_table(spark):
    table = spark.createDataFrame([("en", "one two three four five. " * 12)], "lang string, text string")
    assert [r["phrase"] for r in C.mine_collocations(table, max_words=5).collect()] == ["one two three four five"]
    assert C.mine_collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("dense", [1, 1 << 30])
def test_tiles_count_like_a_dictionary(dense, monkeypatch):
    monkeypatch.setattr(C, "DENSE", dense)
    rng = np.random.default_rng(1)
    a, b = (np.where(rng.random(5000) < 0.9, rng.integers(0, 3000, 5000) ** 2 % C.NUMBERED, C.HASHED + rng.integers(0, 9, 5000)) for _ in "ab")
    first, second, n = C.count_tiles(a, b)
    assert Counter(zip(a.tolist(), b.tolist())) == Counter(dict(zip(zip(first.tolist(), second.tolist()), n.tolist())))
