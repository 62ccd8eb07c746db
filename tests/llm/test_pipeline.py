"""The corpus pipeline on a made-up corpus with one fault of each kind."""

import os
import tempfile

import corpus_pipeline
from tests.llm.rows import prose


def test_each_stage_does_its_part(spark):
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    good = [(i, prose(i), f"s{i % 4}") for i in range(60)]
    passage = " ".join(prose(500).split()[:15])
    # Made up: a short text, a copy, a benchmark passage and an address.
    faults = [(100, "short", "s0"), (101, prose(1).upper(), "s0"), (102, f"{prose(102)} {passage}", "s1"), (103, f"{prose(103)} jo@example.com", "s1")]
    tables = {
        "documents": spark.createDataFrame([(i, t, "en", s, len(t)) for i, t, s in good + faults], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 2)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, folder)
        kept.write.parquet(f"{folder}/{i}")
        docs, columns = spark.read.parquet(f"{folder}/{i}"), docs.columns
        assert docs.columns[:5] == columns[:5], name
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    everything = {i for i, _, _ in good + faults}
    assert left[:4] == [everything - {100}, everything - {100, 101}, everything - {100, 101, 102}, everything - {100, 101, 102}]
    masked = spark.read.parquet(f"{folder}/3").where("doc_id = 103").first()
    assert masked["text"].endswith(" <email>") and masked["n_chars"] == len(masked["text"])
    assert left[4] <= left[3] and len(left[4]) > 30
