"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight that moves in a straight line from the start to the
end of training.  The integral of that line is the source's demand for words,
capped so that no text is repeated too often.  A document's words stand at a
known place in its source's supply, and the time at which demand reaches that
place is the document's training position.  Ordering by position gives the mix.

Running totals are taken in buckets of bounded size, so a source that holds
most of the corpus is spread over as many tasks as its documents need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dialnet.llm.common import SPACES, broadcast_if_small, free_name, split_words, stored
from dialnet.sources.tables import read_table

# Weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# The mix takes this share of all words, and each word at most so many times.
MIX_SHARE = 1.5
MAX_REPEATS = 2
# How far a weight lies above its mean at the start (and below it at the end):
# heavily weighted sources come early, lightly weighted ones late.
EARLY_LEAN = {5: 0.5, 2: 0.0, 1: -0.5}

BUCKET_ROWS = 5_000


def _join_source(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
    """Inner join on ``source`` (null matches null) and further columns."""
    other = right.withColumnRenamed("source", "_source")
    for name in on:
        other = other.withColumnRenamed(name, f"_{name}")
    test = left["source"].eqNullSafe(other["_source"])
    for name in on:
        test = test & (left[name] == other[f"_{name}"])
    return left.join(other, test).drop("_source", *[f"_{name}" for name in on])


def weigh_sources(sizes: DataFrame) -> DataFrame:
    """(source, source_size, n_rows, weight, lean): one row per source, weighted in name order.

    The table has a row per source, not per document; only it is numbered in one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(SOURCE_WEIGHTS))) + 1
    leans = F.array(*[F.lit(EARLY_LEAN[w]) for w in SOURCE_WEIGHTS])
    return (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.sum("copies").alias("n_rows"))
            .select("source", "source_size", "n_rows",
                    F.element_at(F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS]), turn).alias("weight"),
                    F.element_at(leans, turn).alias("lean")))


def set_targets(sources: DataFrame, share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words wanted from each source.

    Targets are proportional to ``weight`` except where a source would pass
    ``max_repeats`` times its size; the excess goes to the others by weight.
    With sources ordered by the level at which they fill up, the common level of
    the rest follows from running totals.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    fills_at = cap / F.col("weight")
    earlier = Window.orderBy("_fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total = F.sum(F.col("source_size")).over(everything) * F.lit(float(share))
    filled = F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    level = F.min(F.when(F.col("_level") <= F.col("_fills_at") * (1 + 1e-12), F.struct("_fills_at", "_level"))).over(everything)["_level"]
    return (sources.withColumn("_cap", cap).withColumn("_fills_at", fills_at)
            .withColumn("_level", (total - filled) / weights)
            .withColumn("target", F.least("_cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")))
            .drop("_cap", "_fills_at", "_level"))


def _time_of(share: Column, lean: Column) -> Column:
    """When a source's demand reaches ``share`` of its target.

    The weight runs from (1 + lean) to (1 - lean) times its mean, so demand is
    (1 + lean) t - lean t^2; this is its inverse.
    """
    first = 1 + lean
    return 2 * share / (first + F.sqrt(F.greatest(first * first - 4 * lean * share, F.lit(0.0))))


def plan_mix(docs: DataFrame, share: float = MIX_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The part each document plays in the mix, one row per row of ``docs``.

    ``docs`` has doc_id, text and source.  Returns doc_id, draw, copy, source,
    size (words), source_size, target, taken (words, repeats counted) and
    ``positions``, the times between 0 and 1 at which the document is read.
    The last document that a source needs may be read in part.  Null and empty
    texts have size 0 and are never read.  The order within a source is drawn
    from the documents' content, so reruns agree; equal rows are numbered by
    ``copy``.
    """
    rows = docs.select("doc_id", "source", F.size(split_words(F.col("text"), SPACES)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("draw"))
    sizes = stored(rows.groupBy("doc_id", "source", "size", "draw").agg(F.count("*").alias("copies")), "document-sizes")
    targets = stored(set_targets(weigh_sources(sizes), share, max_repeats), "source-targets")

    # Buckets follow the draw, so bucket totals and running totals inside buckets add up.
    unit = (F.shiftrightunsigned("draw", 11) / F.lit(float(1 << 53)))
    n_buckets = F.ceil(F.col("n_rows") / BUCKET_ROWS)
    placed = (_join_source(sizes, broadcast_if_small(targets))
              .withColumn("bucket", F.floor(unit * n_buckets)).withColumn("_words", F.col("size") * F.col("copies")))
    totals = placed.groupBy("source", "bucket").agg(F.sum("_words").alias("_bucket_words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(totals.select("source", "bucket", F.coalesce(F.sum("_bucket_words").over(before), F.lit(0)).alias("_start")), "bucket-starts")
    inside = (Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (_join_source(placed.withColumn("_inside", F.coalesce(F.sum("_words").over(inside), F.lit(0))),
                            broadcast_if_small(starts), "bucket")
               .withColumn("copy", F.explode(F.sequence(F.lit(0), (F.col("copies") - 1).cast("int"))))
               .withColumn("_offset", F.col("_start") + F.col("_inside") + F.col("copy") * F.col("size")))

    # Reading number r of a document starts r source sizes further on.
    readings = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: F.col("_offset") + r * F.col("source_size"))
    words_read = F.transform(readings, lambda at: F.round(F.greatest(F.least(F.col("target") - at, F.col("size")), F.lit(0))).cast("long"))
    wanted = F.filter(readings, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    return offsets.select(
        "doc_id", "draw", "copy", "source", "size", "source_size", "target",
        F.aggregate(words_read, F.lit(0).cast("long"), lambda total, n: total + n).alias("taken"),
        F.transform(wanted, lambda at: _time_of(at / F.col("target"), F.col("lean"))).alias("positions"))


def in_training_order(plan: DataFrame) -> DataFrame:
    """Sort by first position; documents that are not read come last, spread by their draw."""
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "draw", "copy")


def training_set(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix reads, in training order.

    Their columns are followed by ``words_taken`` and ``positions``, with an
    underscore if a column is called so already.  Rows that are equal in doc_id,
    text and source are one document here.
    """
    draw, doc_id, source, taken, positions = (free_name(c, docs) for c in ("draw", "planned_id", "planned_source", "words_taken", "positions"))
    plan = (plan_mix(docs).where((F.col("copy") == 0) & (F.col("taken") > 0))
            .select("draw", F.col("doc_id").alias(doc_id), F.col("source").alias(source), F.col("taken").alias(taken), F.col("positions").alias(positions)))
    plan = broadcast_if_small(stored(plan, "mix-plan"))
    joined = docs.withColumn(draw, F.xxhash64("doc_id", "text")).join(
        plan.withColumnRenamed("draw", draw + "_"), (F.col(draw) == F.col(draw + "_")) & F.col("doc_id").eqNullSafe(F.col(doc_id))
        & F.col("source").eqNullSafe(F.col(source)))
    return (joined.orderBy(F.get(positions, F.lit(0)), draw).select(*docs.columns, taken, positions))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes from it, in training order."""
    plan = in_training_order(plan_mix(read_table(spark, data_dir, "documents")))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "positions")
