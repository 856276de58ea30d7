"""Reproducible splits, exact-size splits and mini-batch assignment.

Membership is a function of each row's key and a seed (``kiln.functions.hashing``),
so it does not move when the input is repartitioned, reordered or retried.
Exact sizes and batch numbers need a global rank; it is computed without a
global sort: rows fall into ranges of their hash, as many as the row count asks for,
the sizes of the ranges give each one's offset, and rows are ranked inside
their own range only. Further epochs permute the rank by a key instead of sorting anew.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.hashing import uniform


def random_split(
    df: DataFrame, key: str, weights: Sequence[float], seed: str | int = 42, names: Sequence[str] | None = None,
    col: str = "split",
) -> DataFrame:
    """Disjoint parts of approximately the given weights; membership depends on key and seed only."""
    total = float(sum(weights))
    names = list(names or [str(i) for i in range(len(weights))])
    u = uniform(seed, key)
    expr = None
    acc = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        acc += w / total
        expr = (F.when(u < F.lit(acc), F.lit(name)) if expr is None else expr.when(u < F.lit(acc), F.lit(name)))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(col, expr)


def hash_rank(
    df: DataFrame,
    u: Column,
    key: str,
    partition_by: Sequence[str] = (),
    rows_per_bucket: int = 250_000,
    col: str = "rank",
) -> DataFrame:
    """Rank from 0 of every row by ``(u, key)`` within ``partition_by`` groups.

    ``u`` must lie in [0, 1). It is cut into equal buckets of about ``rows_per_bucket`` rows of the
    whole table. Each row's rank is its bucket's offset plus its rank inside the bucket, so no task
    ever holds more than one bucket of one group. The offsets, a few bytes per bucket and
    group, are broadcast.
    """
    parts = list(partition_by)
    buckets = df.agg(F.ceil(F.count(F.lit(1)) / rows_per_bucket).alias("_buckets"))
    b = df.crossJoin(F.broadcast(buckets)).withColumn("_u", u).withColumn(
        "_bucket", F.least(F.floor(F.col("_u") * F.col("_buckets")), F.col("_buckets") - 1).cast("long")
    ).drop("_buckets")
    sizes = b.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(
                Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_size")
    inner = Window.partitionBy(*parts, "_bucket").orderBy("_u", key)
    ranked = b.withColumn("_inner", F.row_number().over(inner) - 1)
    return (
        ranked.join(F.broadcast(offsets), [*parts, "_bucket"])
        .withColumn(col, (F.col("_offset") + F.col("_inner")).cast("long"))
        .drop("_u", "_bucket", "_offset", "_inner")
    )


def permuted(rank: Column, n: Column, key: Column, rounds: int = 32) -> Column:
    """The place of ``rank`` in a permutation of 0 to ``n - 1`` that ``key`` picks; no two ranks share a place.

    Each round pairs every place with another one and swaps or keeps the pair by a hash of both
    (the swap-or-not shuffle of Hoang, Morris and Rogaway, 2012). It takes one row at a time, so
    a new order costs neither a sort nor a shuffle.
    """

    def swapped(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, turn), n) - place, n)
        return F.when(F.xxhash64(turn, key, F.greatest(place, partner)) % 2 == 0, place).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), rank.cast("long"), swapped)


def global_rank(df: DataFrame, order: Sequence[str | Column], col: str = "rank") -> DataFrame:
    """Rank from 0 of every row in the given order, ties broken arbitrarily.

    Rows are dealt to sampled ranges of the order and sorted inside each; a row's rank is its place
    there plus the sizes of all earlier ranges. The ranges are written once, as sampling them again could move rows.
    """
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.checkpoint(eager=True).withColumn("_range", F.shiftright("_place", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset"))
    inside = F.col("_place") - F.shiftleft("_range", 33)
    return placed.join(F.broadcast(offsets), "_range").withColumn(col, F.col("_offset") + inside).drop("_range", "_place", "_offset")


def exact_split(
    df: DataFrame,
    key: str,
    fraction: float | None = None,
    first_size: int | None = None,
    seed: str | int = 42,
    names: tuple[str, str] = ("fit", "validation"),
    col: str = "part",
    size_rule=None,
) -> DataFrame:
    """Two disjoint parts of exact size: ``first`` gets ``size_rule(n)`` rows.

    By default the first part has ``int(fraction * n)`` rows (or ``first_size``).
    Which rows go where depends only on the keys and the seed.
    """
    ranked = hash_rank(df, uniform(seed, key), key, col="_rank")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    if size_rule is not None:
        k = size_rule(F.col("_n"))
    elif first_size is not None:
        k = F.lit(first_size)
    else:
        k = F.floor(F.col("_n") * F.lit(fraction))
    cut = total.select(k.cast("long").alias("_k"))
    return (
        ranked.crossJoin(F.broadcast(cut))
        .withColumn(col, F.when(F.col("_rank") < F.col("_k"), F.lit(names[0])).otherwise(F.lit(names[1])))
        .drop("_rank", "_k")
    )


def assign_batches(
    df: DataFrame,
    key: str,
    batch_size: int,
    epochs: Sequence[int],
    seed: str | int = 42,
) -> DataFrame:
    """Shuffled mini-batches per epoch: ``(epoch, batch, position)`` for every row.

    Rows are ranked once by a hash of (seed, key). Each epoch permutes the ranks by its own key;
    consecutive runs of ``batch_size`` places form batches, and the short last batch is kept.
    """
    ranked = hash_rank(df, uniform(f"{seed}/batches", key), key, col="_rank")
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    placed = (
        ranked.crossJoin(F.broadcast(total))
        .withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs])))
        .withColumn("_place", epoch_place("_rank", "_n", seed, F.col("epoch")))
    )
    return placed.withColumn("batch", F.floor(F.col("_place") / batch_size).cast("int")).withColumn(
        "position", (F.col("_place") % batch_size).cast("int")
    ).drop("_rank", "_n", "_place")


def epoch_place(rank: str, n: str, seed: str | int, epoch: Column) -> Column:
    """Place of a ranked row in the order of an epoch."""
    return permuted(F.col(rank), F.col(n), F.xxhash64(F.lit(str(seed)), epoch.cast("long")))


def time_split(
    df: DataFrame,
    date_col: str,
    start_year: int = 2015,
    train_end: int = 2021,
    val_end: int = 2023,
    col: str = "split",
) -> DataFrame:
    """Train, validation and test by inclusive year ranges; earlier rows are dropped."""
    y = F.year(F.col(date_col))
    return df.filter(F.col(date_col) >= F.lit(_dt.date(start_year, 1, 1))).withColumn(
        col,
        F.when(y <= train_end, F.lit("train")).when(y <= val_end, F.lit("validation")).otherwise(F.lit("test")),
    )
