"""Mine word phrases that occur together far more often than their parts suggest.

Words get numbers by frequency.  Pairs of numbers are counted in square tiles: a
tile with many pairs is an array addressed by the numbers themselves, one with few
is a sorted list of coordinates.  Frequent pairs are then ranked and numbered in
turn, and pair up with the word that follows, which counts phrases of three words
and more the same way.

Only the most frequent items have such numbers, so the tables that tasks hold are of
a fixed size; all others go by a hash, and a bit filter drops most infrequent ones
early.  Counts are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, stored
from dialnet.sources.tables import read_table

MAX_WORDS = 3
# Rarer phrases are left out.
MIN_COUNT = 10
# A phrase is left out if a longer one has at least this share of its occurrences, in percent.
CONTAINED_PERCENT = 50
TOP = 2000
SCORE_UNIT = 1_000_000

# Items numbered by frequency, and the side of a tile of their pairs.
NUMBERED = 1 << 16
TILE = 1 << 10
# Pairs in a tile from which it is counted as an array.
DENSE = TILE * TILE // 8
# Pairs, or different words, that a task collects before it passes their counts on.
COUNTED_AT_ONCE = 1 << 21
# Most bits of the filter of frequent items without a number.
MAX_FILTER_BITS = 1 << 28
# Hashed items are at least this, so they never look like a number.
HASHED = 1 << 62

PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)  # a byte no UTF-8 text has


def pieces(text: bytes | None) -> list[bytes]:
    """Words with A-Z in lower case; between two pieces of the text stands the byte FF."""
    return (text or b"").translate(PIECE_ENDS).replace(b"\xff", b" \xff ").lower().split()


def hashed(value: Column) -> Column:
    """The key of an item from its 64-bit hash."""
    return F.shiftrightunsigned(value, 2).bitwiseOR(F.lit(HASHED))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Keys of the phrases made of two items each."""
    x = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + second.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((x ^ (x >> np.uint64(32))) >> np.uint64(2)).astype(np.int64) | HASHED


class FrequentItems:
    """Turns keys into items: the number of a very frequent one, its key if it may be frequent, else -1."""

    def __init__(self, numbered: np.ndarray, bits: np.ndarray | None):
        self.numbers = np.argsort(numbered)
        self.keys = numbered[self.numbers]
        self.bits = bits

    def items(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        other = np.full(len(keys), -1)
        if self.bits is not None:
            set_ = [self.bits[p >> 6] >> (p & 63).astype(np.uint64) & np.uint64(1) for p in self.places(keys, 64 * len(self.bits))]
            other = np.where((set_[0] & set_[1]).astype(bool), keys, -1)
        return np.where(self.keys[at] == keys, self.numbers[at], other)

    @staticmethod
    def places(keys, n_bits: int):
        """The two bits of each key in a filter of that size; keys are an array or a number."""
        return (keys & (n_bits - 1), keys >> 30 & (n_bits - 1))

    @classmethod
    def of(cls, frequent: DataFrame) -> FrequentItems:
        """From a table of (key, n)."""
        numbered = frequent.orderBy(F.desc("n"), "key").select("key").limit(NUMBERED).toArrow()["key"].to_numpy()
        n = frequent.count()
        if n <= NUMBERED:
            return cls(numbered, None)
        n_bits = min(MAX_FILTER_BITS, 1 << (16 * n).bit_length())
        mask = F.lit(n_bits - 1)
        places = F.array(F.col("key").bitwiseAND(mask), F.shiftright("key", 30).bitwiseAND(mask))
        words = (frequent.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow())
        bits = np.zeros(n_bits // 64, dtype=np.uint64)
        bits[words["at"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
        return cls(numbered, bits)


class WordItems(dict):
    """Items of one language's words, remembered up to a number of words."""

    def __init__(self, lang: str, frequent: FrequentItems):
        super().__init__({b"\xff": -1})
        self.seed = xxhash.xxh64_intdigest(lang, 42)
        self.numbers = dict(zip(frequent.keys.tolist(), frequent.numbers.tolist()))
        self.bits = b"" if frequent.bits is None else frequent.bits.astype("<u8").tobytes()

    def __missing__(self, word: bytes) -> int:
        if len(self) >= COUNTED_AT_ONCE:
            self.clear()
            self[b"\xff"] = -1
        key = xxhash.xxh64_intdigest(word, self.seed) >> 2 | HASHED
        item = self.numbers.get(key, -1)
        if item < 0 and self.bits and all(self.bits[p >> 3] >> (p & 7) & 1 for p in FrequentItems.places(key, 8 * len(self.bits))):
            item = key
        self[word] = item
        return item


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}

        def counts() -> pa.RecordBatch:
            rows = [(lang, word, n) for lang, words in found.items() for word, n in words.items() if word != b"\xff"]
            columns = list(zip(*rows)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()),
                                               pa.array(columns[2], pa.int64())], names=["lang", "word", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.setdefault(lang, Counter()).update(pieces(text.as_py()))
                if sum(map(len, found.values())) >= COUNTED_AT_ONCE:
                    yield counts()
                    found = {}
        yield counts()

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def count_tiles(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of items and how often each occurs."""
    numbered = (first < NUMBERED) & (second < NUMBERED)
    a, b = first[numbered], second[numbered]
    side = NUMBERED // TILE
    tile = a // TILE * side + b // TILE
    order = np.argsort(tile.astype(np.uint16), kind="stable")
    a, b = a[order], b[order]
    ends = np.cumsum(np.bincount(tile, minlength=side * side))
    counted, sparse = [], []
    for t in np.flatnonzero(np.diff(ends, prepend=0)):
        start, stop = (ends[t - 1] if t else 0), ends[t]
        if stop - start < DENSE:
            sparse.append(a[start:stop] * NUMBERED + b[start:stop])
            continue
        cells = np.bincount(a[start:stop] % TILE * TILE + b[start:stop] % TILE, minlength=TILE * TILE)
        used = np.flatnonzero(cells)
        counted.append((t // side * TILE + used // TILE, t % side * TILE + used % TILE, cells[used]))
    if sparse:
        pairs, n = np.unique(np.concatenate(sparse), return_counts=True)
        counted.append((pairs // NUMBERED, pairs % NUMBERED, n))
    a, b = first[~numbered], second[~numbered]
    if len(a):
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
        counted.append((a[starts], b[starts], np.diff(starts, append=len(a))))
    return tuple(np.concatenate(c).astype(np.int64) for c in zip(*counted)) if counted else (np.empty(0, np.int64),) * 3


def count_longer(docs: DataFrame, levels: list[FrequentItems]) -> DataFrame:
    """(first, second, n): phrases one word longer than the last level's, as an item of that level and a word.

    Both the phrase without its last word and the one without its first must be frequent.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, WordItems] = {}
        waiting: list[np.ndarray] = []
        n = 0

        def counts() -> pa.RecordBatch:
            # Texts are parted by one -1 for each word of a phrase, so none spans two of them.
            single = np.concatenate(waiting) if waiting else np.empty(0, np.int64)
            phrase = single
            for length, level in enumerate(levels[1:], start=1):
                first, second = phrase[:-1], single[length:]
                known = np.flatnonzero((first >= 0) & (second >= 0))
                phrase = np.full(len(first), -1)
                phrase[known] = level.items(pair_keys(first[known], second[known]))
            first, second = phrase[:-1], single[len(levels):]
            both = (first >= 0) & (phrase[1:] >= 0)
            return pa.RecordBatch.from_arrays([pa.array(c) for c in count_tiles(first[both], second[both])], names=["first", "second", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if lang not in words:
                    words[lang] = WordItems(lang, levels[0])
                found = pieces(text.as_py())
                waiting += [np.fromiter(map(words[lang].__getitem__, found), np.int64, len(found)), np.full(len(levels), -1)]
                n += len(found)
                if n >= COUNTED_AT_ONCE:
                    yield counts()
                    waiting, n = [], 0
        yield counts()

    return docs.mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, words: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """(lang, phrase, n) of all phrases of one to ``max_words`` words with at least ``min_count`` occurrences."""

    def with_items(table: DataFrame, frequent: FrequentItems) -> DataFrame:
        items = F.pandas_udf(lambda keys: frequent_series(keys, frequent), "long")
        return table.withColumn("item", items("key"))

    key_of_pair = F.pandas_udf(pair_series, "long")
    singles = stored(words.where(F.col("n") >= min_count).withColumn("key", hashed(F.xxhash64("lang", "word")))
                     .select("lang", F.col("word").alias("phrase"), "n", "key"), "frequent-words")
    levels = [FrequentItems.of(singles)]
    single_items = stored(with_items(singles, levels[0]).select(F.col("item").alias("second"), F.col("phrase").alias("word")), "word-items")
    tables, last = [singles], with_items(singles, levels[0])
    for _ in range(max_words - 1):
        counts = stored(count_longer(docs, levels).where(F.col("n") >= min_count).withColumn("key", key_of_pair("first", "second")), "phrase-counts")
        longer = stored(counts.join(broadcast_if_small(single_items), "second")
                        .join(broadcast_if_small(stored(last.select("lang", "phrase", F.col("item").alias("first")), "phrase-items")), "first")
                        .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "n", "key"), "frequent-phrases")
        tables.append(longer)
        levels.append(FrequentItems.of(longer))
        last = with_items(longer, levels[-1])
    return reduce(DataFrame.unionByName, tables).drop("key")


def frequent_series(keys, frequent: FrequentItems):
    """``FrequentItems.items`` over a pandas series."""
    return keys.__class__(frequent.items(keys.to_numpy()))


def pair_series(first, second):
    """``pair_keys`` over pandas series."""
    return first.__class__(pair_keys(first.to_numpy(), second.to_numpy()))


def score_phrases(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of all phrases of two words and more.

    A phrase scores as at its weakest cut into a first part (l occurrences) and the
    rest (r): a * a / (l * r) in millionths, rounded down.
    """
    words = F.split("phrase", " ")
    cuts = (phrases.withColumn("words", words).where(F.size("words") > 1)
            .select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
            .withColumn("left", F.array_join(F.slice("words", 1, F.col("cut")), " "))
            .withColumn("right", F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ")))
    part = lambda text, n: broadcast_if_small(phrases.select("lang", F.col("phrase").alias(text), F.col("n").alias(n)))
    score = F.expr(f"(cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * {SCORE_UNIT}) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn("score", score)
    weakest = F.min(F.struct("score", "cut", "l", "r"))
    return (scored.groupBy("lang", "phrase", "a").agg(weakest.alias("_cut"))
            .select("lang", "phrase", F.split("phrase", " ").alias("words"), "a", "_cut.l", "_cut.r", "_cut.score"))


def drop_contained(scored: DataFrame, percent: int) -> DataFrame:
    """Phrases that don't owe ``percent`` percent of their occurrences to one longer phrase."""
    size = F.size("words")
    longer = (scored.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("n"))
              .select("lang", "a", "words", "n", F.explode(F.sequence(F.lit(1), size - F.col("n") + 1)).alias("start"))
              .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("n")), " ").alias("phrase")).agg(F.max("a").alias("_longer")))
    return (scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("_longer") < percent * F.col("a"), F.lit(True)))
            .drop("_longer"))


def mine_collocations(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT,
                      contained_percent: int = CONTAINED_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): each language's ``top`` phrases of ``docs`` (text, lang).

    a, l and r are the occurrences of the phrase and of its parts at its weakest
    cut, n the number of words in the language.  Phrases never span punctuation or
    a line's end.  Texts without a language are language ``und``; null and empty
    texts have no words.  Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = stored(count_words(texts), "word-counts")
    phrases = stored(frequent_phrases(texts, words, max_words, min_count), "all-phrases")
    scored = stored(score_phrases(phrases), "scored-phrases")
    kept = drop_contained(scored, contained_percent)
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # Each language is ranked in parts first, so no task sees all its phrases.
    first = kept.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    first = first.withColumn("_rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best))).where(F.col("_rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return mine_collocations(read_table(spark, data_dir, "documents"))
