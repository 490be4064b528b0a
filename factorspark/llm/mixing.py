"""Mix sources to target weights along a curriculum that changes over training.

Each source has a weight schedule: a straight line from its weight at the
start of training to its weight at the end.  The schedule's integral decides
how much of the mix the source gets; inverting the source's cumulative demand
turns the place of a document within its source into a training position
between 0 and 1.  Sorting by position gives the training order.

Everything is DataFrame expressions.  Running sums inside a source go through
about sqrt(n) blocks of sqrt(n) documents, so a source that holds most of the
collection is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factorspark.llm.storage import stored
from factorspark.operators.ordinal import with_global_ordinal

WORD = r"[^\x20\x09-\x0D]+"
#: (weight at the start, weight at the end) of the sources in order, repeating.
#: Their means weigh the sources 5 : 2 : 1; the strongest sources come early.
SCHEDULES = ((7.0, 3.0), (1.5, 2.5), (0.5, 1.5))
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of words; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame,
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """One row per source: source, source_size, documents, target, begin, end.

    The targets share the words of all sources by weight.  No target passes
    ``max_repeats`` times its source's size; what is cut off there is shared
    among the others by weight, again and again until no target is above.
    """
    sources = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    order = with_global_ordinal(sources, [F.col("source").asc_nulls_last()], "_place")
    lines = F.array(*[F.struct(F.lit(float(a)).alias("begin"), F.lit(float(b)).alias("end")) for a, b in schedules])
    weighed = stored(
        order.withColumn("_line", F.element_at(lines, (F.col("_place") % len(schedules) + 1).cast("int")))
        .select("source", "source_size", "documents", "_line.begin", "_line.end")
        .withColumn("weight", (F.col("begin") + F.col("end")) / 2)
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats))),
        "sources",
    )
    share = 0.0
    while True:  # each turn settles at least one more source at its limit, or ends
        full = F.col("most") <= share * F.col("weight")
        row = weighed.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, F.col("most"))).alias("settled"),
            F.sum(F.when(~full, F.col("weight"))).alias("open"),
        ).first()
        level = ((row["words"] or 0) - (row["settled"] or 0.0)) / row["open"] if row["open"] else share
        if level <= share:
            break
        share = level
    return weighed.select(
        "source", "source_size", "documents", "begin", "end",
        F.least("most", share * F.col("weight")).alias("target"),
    )


def training_position(done: Column, begin: Column, end: Column) -> Column:
    """Time at which a source has supplied the share ``done`` of its words.

    The supply by time t is (begin t + (end - begin) t^2 / 2) / mean weight;
    this is its inverse, in the form that also holds for a flat schedule.
    """
    mean = (begin + end) / 2
    root = F.sqrt(F.greatest(begin * begin + 2 * (end - begin) * mean * done, F.lit(0.0)))
    return F.when(done <= 0, F.lit(0.0)).otherwise(F.least(2 * mean * done / (begin + root), F.lit(1.0)))


def mix_documents(
    docs: DataFrame,
    schedules: tuple[tuple[float, float], ...] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Decide how often, and when, each document is trained on.

    ``docs`` needs doc_id, text and source; other columns are ignored.
    Returns one row per input row: doc_id, source, size, source_size, target,
    copies, taken (copies x size) and positions (one per copy, ascending).
    A source's documents come in a keyed pseudo-random order; whole passes
    over the source come first, and the last, partial pass stops within half
    a document of the target.  Documents without words and sources without
    words are never taken.  A null source is a source of its own.  Repeated
    rows count as documents of their own.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes, schedules, max_repeats)
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 12) / F.lit(float(2**52))
    placed = (
        sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_place", place)
        .withColumn("_block", F.floor(F.col("_place") * F.ceil(F.sqrt("documents"))))
    )
    blocks = placed.groupBy("source", "_block").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        F.col("source").alias("_source"), F.col("_block").alias("_of"),
        F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before_block"),
    )
    within = Window.partitionBy("source", "_block").orderBy("_place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1
    )
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    done = lambda k: (k * F.col("source_size") + F.col("_before")) / F.col("target")
    return (
        placed.withColumn("_inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(blocks, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of")))
        .withColumn("_before", F.col("_before_block") + F.col("_inside"))
        .withColumn("_passes", passes)
        .withColumn("copies", F.when(
            F.col("size") > 0,
            F.col("_passes") + F.when(F.col("_before") + F.col("size") / 2 < rest, 1).otherwise(0),
        ).otherwise(0).cast("int"))
        .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
            F.sequence(F.lit(0), F.col("copies") - 1),
            lambda k: training_position(done(k), F.col("begin"), F.col("end")),
        )).otherwise(F.array().cast("array<double>")))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("copies") * F.col("size")).alias("taken"), "positions",
        )
    )


def in_training_order(plan: DataFrame) -> DataFrame:
    """Range-sort documents by their first position; those never taken come last."""
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken copy of every document, in training order.

    Keeps the columns of ``docs``; a document taken twice is there twice.
    Rows that repeat a doc_id share the copies of one of them.
    """
    plan = (
        mix_documents(docs, **options)
        .where("copies > 0")
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.max("positions").alias("_positions"))
    )
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return (
        rows.join(plan, F.col("row.doc_id").eqNullSafe(F.col("_id")))
        .select("row", F.explode("_positions").alias("_position"))
        .orderBy("_position", "row.doc_id")
        .select("row.*")
    )
