"""Image checks and augmentation on array columns (no Python workers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.functions.arrays import mirror_rows
from kiln.functions.hashing import uniform

N_CLASSES = 10


def failing_rule(n_classes: int = N_CLASSES) -> Column:
    """Name of the first rule an image breaks, null when it passes all.

    Rules in order: ``pixel_count`` (exactly height*width values), ``pixel_range``
    (every value present and in 0..255), ``label`` (present and in 0..n_classes-1).
    """
    px = F.col("pixels")
    bad_pixel = F.exists(px, lambda p: p.isNull() | (p < 0) | (p > 255))
    return (
        F.when(px.isNull() | (F.size(px) != F.col("height") * F.col("width")), F.lit("pixel_count"))
        .when(bad_pixel, F.lit("pixel_range"))
        .when(F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") >= n_classes), F.lit("label"))
    )


def validate_images(df: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Adds ``reason`` (first failing rule or null) and ``valid``."""
    return df.withColumn("reason", failing_rule(n_classes)).withColumn("valid", F.col("reason").isNull())


def random_hflip(
    df: DataFrame, key: str = "image_id", epoch: int = 1, p: float = 0.5, seed: int = 42,
    pixels: str = "pixels",
) -> DataFrame:
    """Mirror each image left-right with probability ``p``; adds ``flipped``.

    The draw depends only on (seed, epoch, key), so it is the same on every
    retry of a task and differs from epoch to epoch.
    """
    u = uniform(f"{seed}/hflip/{epoch}", key)
    flipped = u < F.lit(p)
    return df.withColumn("flipped", flipped).withColumn(
        pixels, F.when(flipped, mirror_rows(pixels, "height", "width")).otherwise(F.col(pixels))
    )
