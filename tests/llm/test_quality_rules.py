"""Text statistics against brute force, and rules learned from planted labels."""

from collections import Counter

from pyspark.sql import functions as F

from dialnet.llm import quality_rules as Q
from tests.llm.rows import ODD, documents, prose


def brute_force(text):
    words = (text or "").split()
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.split()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_statistics_match_brute_force(spark):
    texts = ["a b c a b c", "a a a a", "x y\nx y\n\nx y", "one", "a b c d a b c", "#1 *2 | é&", " \t\n", prose(2) + "\n" + prose(2)]
    rows = ODD + [(10 + i, t, "a") for i, t in enumerate(texts)]
    got = Q.text_statistics(documents(spark, rows), ["doc_id"]).collect()
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter((r["doc_id"], *[r[f] for f in fields]) for r in got) == Counter((i, *brute_force(t)) for i, t, _ in rows)


def labelled_rows():
    """Every third text is marked poor and full of symbols."""
    texts = {i: prose(i) if i % 3 else prose(i).replace(" ", " ## ") for i in range(240)}
    return [(i, t, "a") for i, t in texts.items()], [(i, int(i % 3 > 0)) for i in texts]


def test_rules_find_the_planted_fault_and_keep_good_texts(spark):
    rows, quality = labelled_rows()
    docs = documents(spark, rows + [(1000, prose(1000), "b"), (1001, "too short", "b"), (1002, None, "b")])
    labels = spark.createDataFrame(quality, "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in Q.judge_documents(docs, labels).collect()}
    assert all(kept[i] == bool(good) for i, good in quality)
    assert kept[1000] and not kept[1001] and not kept[1002]
    good = Q.keep_good(docs, labels)
    assert good.columns == docs.columns and {r["doc_id"] for r in good.collect()} == {i for i, k in kept.items() if k}


def test_a_rare_extreme_fault_gets_a_rule(spark):
    rows = [(i % 3 > 0, i % 100 == 0, 0.9 if i % 100 == 0 else (i * 37 % 1000) / 2000) for i in range(3000)]
    labelled = spark.createDataFrame(rows, "in_growing boolean, poor boolean, mark_share double")
    rules = Q.fit_rules(labelled, F.col("poor"), ("mark_share",))
    assert labelled.where(~Q.verdict(rules)).count() == labelled.where("poor").count() == 30
    assert labelled.where(~Q.verdict(rules) & ~F.col("poor")).count() == 0


def test_without_labels_only_the_fixed_limits_apply(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    judged = Q.judge_documents(documents(spark, ODD), none).collect()
    assert all(r["kept"] != r["base_failed"] for r in judged) and len(judged) == len(ODD)
    assert Q.judge_documents(documents(spark, []), none).count() == 0
