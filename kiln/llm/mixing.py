"""Mixing sources to target weights: how much of each document a training mix takes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.staging import corpus_table, staged

#: Characters that separate words: space and the ASCII controls tab to carriage return.
SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Number of words; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Sources in code point order, null last, take ``weights`` in turn, over and over. Together
    they get ``share`` times all words, by weight, but none more than ``max_epochs`` times its
    size; what exceeds that is dealt to the others by weight until none is above. In order of
    size per weight the sources that hit the limit come first, so the level of the
    others follows from running sums. The table has one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    rising = Window.orderBy(F.col("limit") / F.col("weight"), "place")
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    after = rising.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = (
        sources.withColumn("place", F.row_number().over(order))
        .withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("budget", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after),
        )
        .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
    )
    level = F.first(F.when(F.col("open"), F.col("level")), ignorenulls=True).over(
        rising.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return filled.withColumn("common", level).select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("common") * F.col("weight"), F.col("limit")), F.col("limit")).alias("target"),
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
    ranges: int = 4096,
) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``, all in words.

    Each source's words are taken in the order of a hash of ``doc_id`` and ``seed``: as many
    whole passes as fit its target (rounded to whole words), then documents up to the exact
    rest, the last one in part. A document is taken at most ``max_epochs`` times. Reruns agree.
    Documents without words take nothing; a null source is a source of its own.

    Hash keys are uniform, so ``ranges`` equal ranges of them split every source, however
    large, into sorted runs of like size. The words before a row are those of the ranges before
    its own plus a running sum inside the range; no task sees a whole source.
    """
    key = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sizes = staged(
        docs.select(
            "doc_id",
            F.col("source").cast("string").alias("source"),
            word_count(F.col("text")).alias("size"),
            key.alias("key"),
            F.floor((F.shiftrightunsigned(key, 32) * ranges) / F.lit(2**32)).cast("int").alias("range"),
        ),
        "mix-sizes",
    )
    in_range = sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(in_range.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        in_range.withColumn("before_range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .select("of", F.col("range").alias("at"), "before_range", "source_size", "target")
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    rest = budget - passes * F.col("source_size") - F.col("before")
    return (
        sizes.withColumn("through", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("before", F.col("before_range") + F.col("through") - F.col("size"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))).cast("long").alias("taken"),
        )
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as ``plan`` takes it, the last copy cut to the words taken.

    Keeps the columns of ``docs``; documents of which nothing is taken are left out.
    Keys of ``docs`` must be unique.
    """
    taken = plan.select(F.col("doc_id").alias("planned"), F.col("size").alias("words"), "taken").filter("taken > 0")
    whole = F.floor(F.col("taken") / F.col("words")).cast("int")
    part = (F.col("taken") % F.col("words")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(-1), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    pieces = F.regexp_extract_all(F.col("doc.text"), F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0))
    cut = F.when(F.col("copy") < 0, F.col("doc.text")).otherwise(F.array_join(F.slice(pieces, 1, F.greatest(F.col("copy"), F.lit(0))), ""))
    # Inside a struct, columns of any name stay apart from those of the plan.
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(taken, F.col("doc.doc_id").eqNullSafe(F.col("planned")))
        .withColumn("copy", F.explode(copies))
        .select(F.col("doc").withField("text", cut).alias("doc"))
        .select("doc.*")
    )


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every stored document the training mix takes."""
    return plan_mix(corpus_table(spark, base, "documents"))
