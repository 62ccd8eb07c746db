"""The fuzzy lexicon against edit distances, quotation, and held-out accuracy."""

import random

import zlib

from dialnet.llm import toxicity as T
from tests.llm.folders import data_folder
from tests.llm.rows import ODD, documents, prose

# Invented insults, so that the tests hold no real ones.
TERMS = ["grumblewort", "snotgoblin", "muckbrain", "zog"]


def within_one_edit(a, b):
    if a == b:
        return True
    edits = {b[:i] + b[i + 1:] for i in range(len(b))}
    edits |= {b[:i] + c + b[i + k:] for i in range(len(b) + 1) for k in (0, 1) for c in set(a)}
    return a in edits


def test_lexicon_finds_exactly_the_words_within_one_edit():
    lexicon, rng = T.FuzzyLexicon({t: 1.0 for t in TERMS}), random.Random(1)
    letters = "abegilmnortuwz"
    for _ in range(3_000):
        word = list(rng.choice(TERMS))
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(word))
            word[i:i + rng.randrange(2)] = rng.choice(["", rng.choice(letters)])
        word = "".join(word) or "a"
        near = [t for t in TERMS if word == t or len(t) >= T.MIN_FUZZY_CHARS and within_one_edit(word, t)]
        assert (lexicon.match(word) is not None) == bool(near), word
        assert lexicon.match(word) is None or lexicon.match(word)[1] == (word in TERMS)


def test_quoted_and_reported_words_count_apart():
    lexicon = T.FuzzyLexicon({"muckbrain": 5.0})
    used = T.hit_features("you muckbrain", lexicon)
    for text in ('the label "muckbrain" is old', "they said muckbrain once", "“muckbrain” again"):
        quoted = T.hit_features(text, lexicon)
        assert quoted[0] == 0 and quoted[3] == used[0] == 0.5
    for text in ("You're a muckbrain", '"ok" you muckbrain', "it's the dogs' muckbrain, isn't it", 'muckbrain "he is"'):
        assert T.hit_features(text, lexicon)[0] == 0.5, text


def text(i):
    """Filler in which every seventh text holds three made-up insults."""
    rng, words = random.Random(i), prose(i).split()
    for _ in range(3 * (i % 7 == 0)):
        words.insert(rng.randrange(len(words)), rng.choice(TERMS[:3]))
    return " ".join(words)


def labels(spark, ids):
    return spark.createDataFrame([(i, int(i % 7 == 0)) for i in ids], "doc_id long, toxic int")


def test_new_texts_are_told_apart(spark):
    model = T.fit_toxicity(documents(spark, [(i, text(i), "a") for i in range(400)]), labels(spark, range(400)))
    assert set(TERMS[:3]) <= set(model.terms)
    tests = [(i, text(i), "a") for i in range(1_000, 1_060)] + [(1, None, "a"), (2, "", "a"), (3, "You grumblewrt, snotgoblinn and muckbrain muckbrain", "a")]
    scores = {r["doc_id"]: r["s"] for r in documents(spark, tests).select("doc_id", model.scorer()("text").alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 7 == 0) for i in range(1_000, 1_060))
    assert scores[1] == scores[2] < 0.5 < scores[3]


def test_without_labels_nothing_is_toxic(spark):
    docs = documents(spark, [(1, "muckbrain", "a")])
    rows = docs.select(T.fit_toxicity(docs, labels(spark, [])).scorer()("text").alias("s")).collect()
    assert 0 <= rows[0]["s"] < 0.5


def test_training_stays_within_its_bound_when_one_text_repeats(spark, monkeypatch):
    monkeypatch.setattr(T, "TRAINING_ROWS", 500)
    docs = documents(spark, [(i, "same text" if i % 10 == 0 else f"text {i}", "a") for i in range(5_000)] + [(7, "again", "b")] * 3_000)
    drawn = T.training_texts(docs, labels(spark, range(5_000)).unionByName(labels(spark, [7] * 50)))
    rows = [r["text"] for r in drawn.collect()]
    assert 400 < len(rows) < 600 and 20 < rows.count("same text") < 90


def test_registered_scores(spark, tmp_path):
    rows = ODD + [(i, text(i), "a") for i in range(10, 500)]
    folder = data_folder(spark, tmp_path / "rows", documents=documents(spark, rows), labels=labels(spark, range(10, 500)))
    result = T.document_toxicity(spark, folder).collect()
    assert len(result) == len(rows)
    for r in result:
        assert r["held_out"] == (zlib.crc32(str("" if r["doc_id"] is None else r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5)
        assert r["predicted"] == ((r["doc_id"] or 0) >= 10 and r["doc_id"] % 7 == 0)
    empty = data_folder(spark, tmp_path / "none", documents=documents(spark, []), labels=labels(spark, []))
    assert T.document_toxicity(spark, empty).count() == 0
