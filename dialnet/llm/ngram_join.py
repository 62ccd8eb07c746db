"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough differ in a limited number of n-grams.  The space of
all n-grams is cut into more parts than that, so at least one part holds the same
n-grams of both.  Sets that agree in a part meet there and are compared exactly.  A part
holds several n-grams of a set, so texts that merely share a phrase rarely meet.

Documents with equal sets are one set.  Groups of similar texts are first linked
through one member of each part; all other pairs are only formed between texts that
are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, stored, text_key
from dialnet.operators.iterative import connected_components
from dialnet.sources.tables import read_table

SHINGLE_WORDS = 3
# Smallest similarity of a link, in percent.
MIN_PERCENT = 90
# Sizes of sets are told apart in ranges, each at most so much wider than its start.
RANGE_GROWTH = 1.25
# One part in so many more is cut, so that the emptiest ones need not be looked at.
SPARE_PARTS = 4
# Bits that sum up a set, each the parity of the n-grams that fall on it.
PARITY_BITS = 512

# Words are hashed as polynomials modulo 2**64 in this odd number.
BASE = 0x9E3779B97F4A7C15
# So many bytes of text are hashed at a time; a longer word or text is taken whole.
BLOCK_BYTES = 1 << 19
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A number for each byte: the same for A-Z as for a-z."""
    codes = np.arange(256, dtype=np.uint64)
    return _scramble(_scramble(np.where((codes >= ord("A")) & (codes <= ord("Z")), codes + np.uint64(32), codes) + np.uint64(1)))


BYTE_VALUES = _byte_values()


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2**64."""
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base, np.uint64)]))


def hash_words(data: np.ndarray, row_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in the bytes of some texts, and the position where each starts.

    Words are parted by ASCII white space and by the starts of the texts.
    """
    in_word = np.concatenate([[False], ~IS_SPACE[data], [False]])
    parted = np.zeros(len(data) + 1, dtype=bool)
    parted[row_starts] = True
    starts = np.flatnonzero(in_word[1:] & (parted | ~in_word[:-1]))
    ends = np.flatnonzero(in_word[:-1] & (parted | ~in_word[1:]))
    hashes = np.empty(len(starts), dtype=np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), BLOCK_BYTES)), len(starts)))
    for first, last in zip(cuts[:-1], cuts[1:]):
        low, high = starts[first], ends[last - 1]
        size = max(BLOCK_BYTES, 1 << int(high - low).bit_length())
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * _powers(BASE, size)[:high - low], out=sums[1:])
        words = sums[ends[first:last] - low] - sums[starts[first:last] - low]
        hashes[first:last] = _scramble(words * _powers(pow(BASE, -1, 1 << 64), size)[starts[first:last] - low])
    return hashes, starts


def _joined(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words."""
    mixed = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        mixed = (mixed + words[i:i + len(mixed)]) * np.uint64(BASE)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct word n-grams.

    A-Z are lower-cased and words split at ASCII white space.  A text of fewer
    words than ``size`` is one n-gram; a null text or one without words has none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        bounds = offsets[row:stop + 1] - offsets[row]
        words, starts = hash_words(data[offsets[row]:offsets[stop]], bounds)
        mixed = _joined(words, size)
        places = np.searchsorted(starts, bounds)
        for first, last in zip(places[:-1], places[1:]):
            if first == last:
                yield words[:0]
            elif last - first < size:
                yield _joined(np.pad(words[first:last], (0, size - (last - first))), size)
            else:
                ngrams = mixed[first:last - size + 1]
                ngrams.sort()  # several times faster than np.unique
                yield ngrams[np.concatenate([[True], ngrams[1:] != ngrams[:-1]])]
        row = stop


@lru_cache(maxsize=None)
def _range_starts() -> np.ndarray:
    """The smallest size of each range of set sizes."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * RANGE_GROWTH)))
    return np.array(starts)


def _range_of(n: int) -> int:
    return int(np.searchsorted(_range_starts(), n, side="right")) - 1


@lru_cache(maxsize=256)
def _parts(size_range: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """How many parts to look at in a range of sizes, where the parts begin, and a number for each."""
    largest = int(_range_starts()[size_range + 1]) - 1
    looked_at = 2 * largest * (100 - percent) // (100 + percent) + 1
    n = looked_at + looked_at // SPARE_PARTS
    begins = np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64)
    return looked_at, begins, _scramble(_scramble(np.arange(n, dtype=np.uint64) + np.uint64(size_range << 32)) + np.uint64(1))


def places(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the parts of a set, of which any similar but different set has at least one too.

    A set is cut as in its own range of sizes and as in those of larger sets that may be
    similar.  There are some more parts than have to be looked at.  Two similar sets agree
    in more parts than these spare ones, so each can leave out as many: those with the
    fewest n-grams, in which strangers might agree.
    """
    found = [np.empty(0, np.uint64)]
    if len(ngrams):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ngrams)])
        for size_range in range(_range_of(len(ngrams)), _range_of(len(ngrams) * 100 // percent) + 1):
            looked_at, begins, numbers = _parts(size_range, percent)
            if looked_at > 1:  # otherwise only equal sets are similar
                cuts = np.concatenate([[0], np.searchsorted(ngrams, begins), [len(ngrams)]])
                fullest = np.argsort(cuts[:-1] - cuts[1:], kind="stable")[:looked_at]
                found.append(_scramble((sums[cuts[1:]] - sums[cuts[:-1]])[fullest] + numbers[fullest]))
    return np.concatenate(found)


def parity(ngrams: np.ndarray) -> np.ndarray:
    """For each of some bits whether an odd number of n-grams falls on it, as 64-bit integers."""
    odd = np.bincount((ngrams % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<i8")


def can_be_similar(percent: int) -> Column:
    """Whether two sets x and y may be similar, by their parities.

    Every bit in which these differ stands for an n-gram that only one of the sets has.
    """
    apart = sum((F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (F.col("x.n") + F.col("y.n"))


def read_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, row_key, set_id, n, parity, places) of every row's set.

    Equal sets have one ``set_id``, a 64-bit hash.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, parities, met = [], [], [], []
            for ngrams in ngram_sets(batch.column("text"), size):
                ids.append(xxhash.xxh64_intdigest(ngrams.tobytes()) - (1 << 63))
                sizes.append(len(ngrams))
                parities.append(parity(ngrams))
                met.append(places(ngrams, percent).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
                                              pa.array(parities, longs), pa.array(met, longs)],
                                             names=["doc_id", "row_key", "set_id", "n", "parity", "places"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", text_key("text").alias("row_key"))
            .mapInArrow(sets, f"doc_id {id_type}, row_key binary, set_id long, n long, parity array<long>, places array<long>"))


def whole_sets(docs: DataFrame, texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The rows of ``wanted`` (set_id, other) with all n-grams of the set, read from its text."""

    def ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(ngram_sets(batch.column("text"), size)):
                row = batch.slice(i, 1)
                yield pa.RecordBatch.from_arrays([row.column("set_id"), row.column("other"), pa.array([found.view(np.int64)], pa.list_(pa.int64()))],
                                                 names=["set_id", "other", "ngrams"])

    asked = broadcast_if_small(stored(texts.join(wanted, "set_id").select("set_id", "other", "text_id", "row_key"), "compared-texts"))
    keyed = docs.select("doc_id", "text", text_key("text").alias("row_key"))
    return (keyed.join(asked, (keyed["row_key"] == asked["row_key"]) & keyed["doc_id"].eqNullSafe(asked["text_id"]))
            .select("set_id", "other", "text").mapInArrow(ngrams, "set_id long, other long, ngrams array<long>"))


def compare(docs: DataFrame, texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b, similar) for pairs of sets, by counting their common n-grams.

    The n-grams of ``b`` are sent to those of ``a``, so they are moved once for each pair.
    """
    one = whole_sets(docs, texts, pairs.select(F.col("a").alias("set_id"), F.col("a").alias("other")).distinct(), size)
    other = whole_sets(docs, texts, pairs.select(F.col("b").alias("set_id"), F.col("a").alias("other")), size)
    both = (other.select(F.col("other").alias("a"), F.col("set_id").alias("b"), F.col("ngrams").alias("_b"))
            .join(one.select(F.col("set_id").alias("a"), F.col("ngrams").alias("_a")), "a"))
    common = F.size(F.array_intersect("_a", "_b"))
    return both.select("a", "b", (100 * common >= percent * (F.size("_a") + F.size("_b") - common)).alias("similar"))


def _mixed(members: DataFrame, column: str) -> DataFrame:
    """The rows of places with different values in a column, with the smallest as ``first``."""
    place = Window.partitionBy("place")
    return (members.withColumns({"first": F.min(column).over(place), "_last": F.max(column).over(place)})
            .where("first != _last").drop("_last"))


def unconnected_pairs(members: DataFrame, percent: int) -> DataFrame:
    """(a, b), a < b: sets of a place that may be similar and are in different components.

    Any two that are not connected have one outside the place's largest component.
    """
    largest = (members.groupBy("place", "component").agg(F.count("*").alias("_n")).groupBy("place")
               .agg(F.max(F.struct("_n", "component"))["component"].alias("_largest")))
    some = members.join(largest, "place").where("component != _largest")
    met = some.alias("x").join(members.alias("y"), (F.col("x.place") == F.col("y.place")) & (F.col("x.component") != F.col("y.component"))
                               & can_be_similar(percent))
    return met.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()


def similar_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component): the connected sets of all that have a link."""
    # One text of each set, so that copies neither meet nor are compared.
    distinct = stored(sets.where(F.size("places") > 0).groupBy("set_id")
                      .agg(F.min(F.struct("doc_id", "row_key")).alias("_text"), F.first(F.struct("n", "parity", "places")).alias("_set"))
                      .select("set_id", F.col("_text.doc_id").alias("text_id"), "_text.row_key", "_set.*"), "distinct-sets")
    texts = distinct.select("set_id", "text_id", "row_key")
    met = stored(_mixed(distinct.select("set_id", F.explode("places").alias("place")), "set_id"), "shared-places")

    def connect(compared: DataFrame) -> DataFrame:
        links = compared.where("similar").select(F.col("a").alias("src"), F.col("b").alias("dst"))
        return stored(connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links), "set-components")

    pairs = stored(met.where("first != set_id").select(F.col("first").alias("a"), F.col("set_id").alias("b")).distinct(), "first-pairs")
    compared = stored(compare(docs, texts, pairs, size, percent), "compared-pairs")
    components = broadcast_if_small(connect(compared).withColumnRenamed("id", "set_id"))
    members = met.drop("first").join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = _mixed(members, "component").drop("first").join(distinct.select("set_id", "n", "parity"), "set_id")
    left = unconnected_pairs(stored(mixed, "unconnected-places"), percent).join(compared, ["a", "b"], "left_anti")
    return connect(compared.unionByName(stored(compare(docs, texts, stored(left, "other-pairs"), size, percent), "compared-pairs")))


def similar_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row per row of ``docs`` (doc_id, text).

    Two documents are linked if they share at least ``min_percent`` percent of the
    n-grams that either has; ``component_id`` is the smallest doc_id reachable.
    Null, empty and blank texts have no n-grams and are linked with nothing, not
    even each other.  Repeated rows are linked like any equal texts.  A row without
    a doc_id gets the smallest id it is linked with, or null.
    """
    docs = docs.select("doc_id", "text")
    sets = stored(read_sets(docs, shingle_words, min_percent), "ngram-sets")
    components = similar_sets(docs, sets, shingle_words, min_percent)
    rows = stored(sets.select("doc_id", "set_id", "n").join(broadcast_if_small(components.withColumnRenamed("id", "set_id")), "set_id", "left")
                  .select("doc_id", "n", F.coalesce("component", "set_id").alias("root")), "linked-documents")
    first = stored(rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("first_id")), "first-documents")
    return (rows.join(broadcast_if_small(first), "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of word n-grams and group of similar texts of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
