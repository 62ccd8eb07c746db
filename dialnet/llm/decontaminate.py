"""Find benchmark passages in a corpus by winnowing.

A passage is any window of ten consecutive words of a benchmark item, or the
whole item if it is shorter.  Winnowing hashes every k consecutive words and
keeps the smallest hash of each w neighbouring ones.  Two texts that share
k + w - 1 words share a kept hash, so with k + w - 1 set to the window length
no occurrence can be missed.  Kept hashes that meet a benchmark hash are then
extended: the windows around them are compared word by word.

Shorter items get their own k and w, so the guarantee holds for them as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import NON_WORD, broadcast_if_small, free_name, lower_ascii, split_words, stored, text_key
from dialnet.sources.tables import read_table

WINDOW_WORDS = 10


def _gram_words(window: int) -> int:
    """k for a window length; w is ``window - k + 1``."""
    return (window + 1) // 2


def _grams(words: Column, window: int) -> Column:
    """Hashes of every k consecutive words, seeded with the window length."""
    k = _gram_words(window)
    starts = F.slice(words, 1, F.greatest(F.size(words) - (k - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: F.xxhash64(
        F.lit(window), first, *[F.get(words, i + j) for j in range(1, k)]))


def _kept_hashes(grams: Column, window: int) -> Column:
    """Distinct smallest hashes of every w neighbouring grams."""
    w = window - _gram_words(window) + 1
    if w == 1:
        return F.array_distinct(grams)
    firsts = F.slice(grams, 1, F.greatest(F.size(grams) - (w - 1), F.lit(0)))
    return F.array_distinct(F.transform(firsts, lambda first, i: F.least(first, *[F.get(grams, i + j) for j in range(1, w)])))


def fingerprints(rows: DataFrame, keep: list[str], windows: list[int]) -> DataFrame:
    """The ``keep`` columns with the kept hashes of ``_words`` for every window length."""
    grams = rows.select(*keep, *[_grams(F.col("_words"), n).alias(f"_grams{n}") for n in windows])
    kept = [_kept_hashes(F.col(f"_grams{n}"), n) for n in windows]
    return grams.select(*keep, (F.concat(*kept) if kept else F.array().cast("array<bigint>")).alias("hashes"))


def _window_texts(words: Column, starts: Column, window: int) -> Column:
    return F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.lit(window).alias("length"), F.array_join(F.slice(words, s + 1, F.lit(window)), " ").alias("window")))


def _windows_near(words: Column, matched: Column, grams: Column, window: int) -> Column:
    """Windows of ``words`` that contain a gram whose hash is in ``matched``."""
    slack, last = window - _gram_words(window), F.size(words) - window
    places = F.filter(F.transform(grams, lambda h, i: F.when(F.array_contains(matched, h), i)), lambda i: i.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(F.greatest(p - slack, F.lit(0)), p))))
    return _window_texts(words, F.filter(starts, lambda s: s <= last), window)


def benchmark_windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, n, window): every window of every item; items without words have none."""
    words, n = F.col("_words"), F.least(F.size("_words"), F.lit(length))
    starts = F.sequence(F.lit(0), F.size(words) - F.col("n"))
    return (items.select("item_id", split_words(lower_ascii(F.col("text")), NON_WORD).alias("_words"))
            .withColumn("n", n).where("n > 0")
            .select("item_id", "n", F.explode(F.transform(starts, lambda s: F.array_join(F.slice(words, s + 1, F.col("n")), " "))).alias("window"))
            .distinct())


def find_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its words, the hit words and the items found.

    Returns doc_id, row_key, n_words, n_hit and the sorted ``items`` as strings.
    Null and empty texts have no words.  Repeated rows are searched once and
    each reported.  An item without an id marks words but is not listed; items
    that repeat an id count once.
    """
    passages = stored(benchmark_windows(items, length), "benchmark-windows")
    windows = sorted(r["n"] for r in passages.select("n").distinct().collect())

    keyed = docs.select("doc_id", "text", text_key("doc_id", "text").alias("row_key"))
    words = split_words(lower_ascii(F.col("text")), NON_WORD)
    prints = stored(fingerprints(keyed.select("doc_id", "row_key", words.alias("_words"))
                                 .withColumn("n_words", F.size("_words")), ["doc_id", "row_key", "n_words"], windows), "fingerprints")

    # A window holds exactly one kept hash, so distinct windows give all of the benchmark's.
    own = passages.select("n", F.split("window", " ").alias("_words"))
    wanted = [fingerprints(own.where(F.col("n") == n), [], [n]) for n in windows]
    matched = prints.select("row_key", F.explode("hashes").alias("hash"))
    if wanted:
        union = wanted[0]
        for more in wanted[1:]:
            union = union.unionByName(more)
        bench = stored(union.select(F.explode("hashes").alias("hash")).distinct(), "benchmark-hashes")
        matched = matched.join(broadcast_if_small(bench), "hash", "left_semi")
    else:
        matched = matched.limit(0)
    matched = stored(matched.groupBy("row_key").agg(F.collect_set("hash").alias("matched")), "matched-hashes")

    # Repeated rows would extend the same hits again; distinct spans below absorb them.
    near = (keyed.join(broadcast_if_small(matched), "row_key")
            .select("row_key", "matched", words.alias("_words"))
            .select("row_key", "matched", "_words", *[_grams(F.col("_words"), n).alias(f"_grams{n}") for n in windows]))
    candidates = [_windows_near(F.col("_words"), F.col("matched"), F.col(f"_grams{n}"), n) for n in windows]
    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    spans = near.select("row_key", F.explode(F.concat(*candidates) if candidates else none).alias("s")).select("row_key", "s.*")
    found = (spans.join(broadcast_if_small(passages.select("window", "item_id")), "window")
             .groupBy("row_key").agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                                     F.collect_set(F.col("item_id").cast("string")).alias("items")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))
    hits = found.select("row_key", F.size(covered).alias("n_hit"), F.array_sort("items").alias("items"))
    return (prints.select("doc_id", "row_key", "n_words").join(hits, "row_key", "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def without_passages(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` in which no passage of ``items`` occurs, with all columns."""
    key = free_name("row_key", docs)
    hit = stored(find_passages(docs, items, length).where("n_hit > 0").select(F.col("row_key").alias(key)).distinct(), "contaminated")
    return docs.withColumn(key, text_key("doc_id", "text")).join(broadcast_if_small(hit), key, "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document belong to benchmark passages, and to which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
