"""Learn an ordered list of quality rules and apply it as one Spark expression.

Texts are reduced to a few interpretable statistics.  Sequential covering then
learns rules from labelled rows: a rule grows by the threshold that best
separates poor texts from good ones, is pruned on rows it has not seen, and the
rows it catches are set aside before the next rule grows.  Every step is one
aggregation over all labelled rows that returns a histogram of fixed size, so
fitting covers any number of labels.  The result is a ``CASE WHEN`` that readers
can check by eye.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialnet.llm.common import broadcast_if_small, split_words, stored
from dialnet.sources.tables import read_table

# Statistics that rules may test; all are ratios or lengths that do not depend
# on the language of the text.
FEATURES = ("n_words", "mean_word_chars", "symbols_per_word", "duplicate_line_share", "repeated_word_share",
            "distinct_word_share", "capital_share", "mark_share")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or at most) ``threshold``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that marks a text as poor."""

    conditions: tuple[Condition, ...]
    precision: float

    def column(self) -> Column:
        test = F.lit(True)
        for condition in self.conditions:
            test = test & condition.column()
        return test


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with word, symbol and repetition statistics of each text.

    Null, empty and blank texts count zero everywhere.  All work stays within
    the row, so equal rows get equal statistics and no key is shuffled.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(content, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    words = F.col("_words")
    # (hash, position) of every three-word window, sorted so that repeats are neighbours.
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))
    ordered, starts = F.col("_ordered"), F.col("_starts")
    repeated = F.filter(ordered, lambda g, j: (g["h"] == F.get(ordered, j - 1)["h"])
                        | (g["h"] == F.get(ordered, j + 1)["h"]))
    # A repeated window adds its three words less those of the next one.
    covered = F.aggregate(F.transform(starts, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(starts, j + 1) - p, F.lit(3)))),
                          F.lit(0), lambda total, n: total + n)
    letters = F.length(F.array_join(words, ""))
    return (docs.select(*keep, split_words(F.col(text)).alias("_words"), lines.alias("_lines"),
                        F.regexp_count(content, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
                        F.regexp_count(content, F.lit(r"[A-Z]")).alias("_capitals"),
                        F.regexp_count(content, F.lit(r"[!-/:-@\[-`{-~]")).alias("_marks"))
            .select(*keep, "n_symbols", "_capitals", "_marks", F.size(words).alias("n_words"), letters.alias("word_chars"),
                    F.size(F.array_distinct(words)).alias("_distinct_words"),
                    F.size("_lines").alias("_n_lines"), F.size(F.array_distinct("_lines")).alias("_distinct_lines"),
                    F.sort_array(windows).alias("_ordered"))
            .withColumn("_starts", F.sort_array(F.transform(repeated, lambda g: g["i"])))
            .select(*keep, *[F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
                    (F.col("_n_lines") - F.col("_distinct_lines")).cast("long").alias("n_dup_lines"),
                    covered.cast("long").alias("n_repeat_words"),
                    *[F.coalesce(ratio, F.lit(0.0)).alias(name) for name, ratio in {
                        "mean_word_chars": F.try_divide("word_chars", "n_words"),
                        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
                        "duplicate_line_share": F.try_divide(F.col("_n_lines") - F.col("_distinct_lines"), F.col("_n_lines")),
                        "repeated_word_share": F.try_divide(covered, F.col("n_words")),
                        "distinct_word_share": F.try_divide("_distinct_words", "n_words"),
                        "capital_share": F.try_divide("_capitals", "word_chars"),
                        "mark_share": F.try_divide("_marks", "word_chars")}.items()]))


def _gain(before: tuple[float, float], after: tuple[float, float]) -> float:
    """Poor rows kept times the growth of their share in bits (FOIL's gain)."""
    share = lambda poor, good: math.log2((poor + 1e-9) / (poor + good + 1e-9))
    return after[0] * (share(*after) - share(*before))


def fit_rules(labelled: DataFrame, poor: Column, features: tuple[str, ...] = FEATURES, bins: int = 32,
              max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9, min_support: int = 5) -> list[Rule]:
    """Rules that find rows where ``poor`` is true, best first.

    ``labelled`` has the features and an ``in_growing`` flag: rules grow on rows
    where it is true and are pruned and accepted on the others.  A rule is
    accepted if at least ``min_support`` held-back rows match it and at least
    ``min_precision`` of those are poor.  Without labels, or if nothing
    separates the classes, the list is empty.
    """
    shares = [i / bins for i in range(1, bins)]
    # Rare kinds of poor text lie beyond the outermost quantile of all rows, so the poor
    # rows' own quantiles are cuts too, each with the next smaller number to include its value.
    cuts = labelled.agg(*[F.percentile_approx(f, shares, 10_000).alias(f) for f in features],
                        *[F.percentile_approx(F.when(poor, F.col(f)), [0.0, *shares, 1.0], 10_000).alias(f"poor_{f}") for f in features]).first()
    edges = {f: sorted({*map(float, cuts[f] or ()), *(e for v in cuts[f"poor_{f}"] or () for e in (float(v), math.nextafter(v, -math.inf)))})
             for f in features}

    def place(f: str) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, edges[f])).cast("array<double>"), lambda e: F.col(f) > e))

    # Rows that agree on every bin are one row with a count from here on.
    cells = stored(labelled.where(poor.isNotNull()).groupBy("in_growing", poor.alias("poor"), *[place(f).alias(f) for f in features])
                   .agg(F.count("*").alias("n")), "quality-cells")

    def histogram(rows: DataFrame) -> dict:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("bin")) for f in features]))
        counts = (rows.select("in_growing", "poor", "n", pairs.alias("p")).groupBy("in_growing", "poor", "p.feature", "p.bin")
                  .agg(F.sum("n").alias("n")).collect())
        return {(r["in_growing"], r["poor"], r["feature"], r["bin"]): r["n"] for r in counts}

    def split(counts: dict, growing: bool, feature: str, above: bool, edge: int) -> tuple[int, int]:
        inside = [b for b in range(len(edges[feature]) + 1) if (b > edge) == above]
        return tuple(sum(counts.get((growing, p, feature, b), 0) for b in inside) for p in (True, False))

    rules, rest = [], cells
    first = features[0]
    everything = lambda counts, growing: tuple(
        sum(n for (g, p, f, _), n in counts.items() if (g, p, f) == (growing, wanted, first)) for wanted in (True, False))
    while len(rules) < max_rules:
        rows, chosen, versions = rest, [], []
        while len(chosen) < max_conditions:
            counts = histogram(rows)
            now = everything(counts, True)
            options = [(_gain(now, split(counts, True, f, above, e)), f, above, e)
                       for f in features for e in range(len(edges[f])) for above in (True, False)]
            gain, f, above, e = max(options, default=(0, "", True, 0))
            if gain <= 1e-6:
                break
            chosen.append((f, above, e))
            versions.append(split(counts, False, f, above, e))
            rows = rows.where(F.col(f) > e if above else F.col(f) <= e)
            if split(counts, True, f, above, e)[1] == 0:
                break
        # Prune: keep the shortest prefix that does best on the held-back rows.
        worth = [(p - g) / (p + g) if p + g >= min_support else -1.0 for p, g in versions]
        if not worth or (max(worth) + 1) / 2 < min_precision:
            break
        kept = chosen[:worth.index(max(worth)) + 1]
        rules.append(Rule(tuple(Condition(f, above, float(edges[f][e])) for f, above, e in kept), (max(worth) + 1) / 2))
        matched = F.lit(True)
        for f, above, e in kept:
            matched = matched & (F.col(f) > e if above else F.col(f) <= e)
        rest = rest.where(~matched)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """Whether a text is good: false from the first rule that matches, else true."""
    decision = F
    for rule in rules:
        decision = decision.when(rule.column(), F.lit(False))
    return decision.otherwise(F.lit(True)) if rules else F.lit(True)


def base_failed() -> Column:
    """Fixed limits: fewer than 50 words, or over half of the words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _known_labels(labels: DataFrame) -> DataFrame:
    """(doc_id, quality): 1 good, 0 poor; an id with differing labels counts as good."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return broadcast_if_small(stored(known, "quality-labels"))


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Fit rules on statistics with doc_id and quality; two thirds grow them, the rest prunes."""
    halves = labelled.withColumn("in_growing", F.pmod(F.xxhash64("doc_id"), F.lit(3)) != 0)
    return fit_rules(stored(halves, "labelled-statistics"), F.col("quality") == 0)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics, ``base_failed`` and the ``kept`` verdict for every row of ``docs``."""
    stats = stored(text_statistics(docs, ["doc_id"]), "quality-statistics")
    rules = learn_rules(stats.join(_known_labels(labels), "doc_id"))
    return (stats.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and the learned rules, with all columns.

    Labelled texts are counted again in the final pass, which costs less than
    moving every text to meet its verdict.
    """
    labelled = docs.select("doc_id", "text").join(_known_labels(labels), "doc_id")
    rules = learn_rules(text_statistics(labelled, ["doc_id", "quality"]))
    whole = docs.select(F.struct(*docs.columns).alias("_document"), "text")
    judged = text_statistics(whole, ["_document"]).withColumn("_row", F.monotonically_increasing_id())
    # Testing the row number, which is never negative, keeps Spark from moving the
    # filter below the statistics and working them out anew for every condition.
    return judged.where((F.col("_row") >= 0) & ~base_failed() & verdict(rules)).select("_document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics, fixed limits and the learned verdict for every document."""
    judged = judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
