"""Group near-duplicate texts by SimHash fingerprints.

Fingerprints within ``radius`` bits of each other are found by meeting in the
middle: each distinct fingerprint emits every variant within half the radius,
and two that are close enough have a variant in common.  A variant is shared by
no more fingerprints than a ball of half the radius holds, so its group is small
however many documents are copies of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, free_name, stored, text_key
from dialnet.operators.iterative import connected_components
from dialnet.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
COUNTED_AT_ONCE = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text's word shingles, repeats included.

    A bit is set if over half of the shingle hashes have it.  Words are split at
    ASCII white space after lower-casing A-Z.  A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, n, COUNTED_AT_ONCE):
        stop = min(n, start + COUNTED_AT_ONCE)
        runs = [words[start + i:stop + i] for i in range(shingle_words)] if len(words) >= shingle_words else [[w] for w in words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*runs)], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint_rows(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, row_key, fingerprint) for every row of ``docs``."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", text_key("doc_id", "text").alias("row_key"), fingerprints("text").alias("fingerprint"))


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(src, dst) links that connect all fingerprints within ``max_distance`` bits.

    Each variant links its fingerprints to the smallest of them.  Any two of
    them are within ``max_distance`` of each other if that is even, so no
    connection is lost.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: half of it is the radius of the emitted variants")
    masks = [sum(1 << b for b in bits) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = distinct.select("fingerprint", F.explode(F.array(*[
        F.col("fingerprint").bitwiseXOR(F.lit(m).cast("long")) for m in signed])).alias("variant"))
    smallest = F.min("fingerprint").over(Window.partitionBy("variant"))
    return (variants.select(smallest.alias("src"), F.col("fingerprint").alias("dst"))
            .where("src != dst").distinct()
            .where(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_distance))


def group_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fingerprint, component_id): the smallest doc_id reachable over close fingerprints.

    A component without any doc_id has a null component_id.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = stored(close_pairs(distinct, max_distance), "close-fingerprints")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    roots = connected_components(ends, links).withColumnRenamed("id", "fingerprint")
    rooted = stored(distinct.join(roots, "fingerprint", "left")
                    .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")), "fingerprint-roots")
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(first, "root").select("fingerprint", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, row_key, fingerprint, component_id), one row per row of ``docs``.

    Null, empty and blank texts share fingerprint 0 and are linked like any
    other.  Repeated rows and ids each keep their row.
    """
    prints = stored(fingerprint_rows(docs, shingle_words), "document-fingerprints")
    groups = stored(group_fingerprints(prints, max_distance), "fingerprint-groups")
    return prints.join(broadcast_if_small(groups), "fingerprint").select("doc_id", "row_key", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stand for their group: one for each, with all columns.

    The row with the smallest doc_id stays; of several with that id, the one
    with the smallest content key.
    """
    grouped = near_duplicate_groups(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    # Groups without any id fall together here only if their fingerprints do.
    group = F.coalesce(F.col("component_id").cast("string"), F.concat(F.lit("fingerprint "), F.col("fingerprint").cast("string")))
    rows = grouped.groupBy(group.alias("group"), "doc_id", "row_key").agg(F.count("*").alias("copies"))
    chosen = stored(rows.groupBy("group").agg(F.min_by(F.struct("row_key", "copies"), order).alias("row"))
                    .select("row.row_key", "row.copies"), "group-representatives")
    key, copies = free_name("row_key", docs), free_name("copies", docs)
    kept = (docs.withColumn(key, text_key("doc_id", "text"))
            .join(broadcast_if_small(chosen.select(F.col("row_key").alias(key), F.col("copies").alias(copies))), key))
    single = kept.where(F.col(copies) == 1).select(*docs.columns)
    if chosen.where("copies > 1").isEmpty():
        return single
    return single.unionByName(kept.where(F.col(copies) > 1).dropDuplicates([key]).select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
