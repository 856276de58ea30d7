"""Garment image jobs: validation, class balance, pixel transforms, splits and fixed-weight scoring.

An image id repeats only as an exact copy, so each image counts once. An image
is valid when its pixel list holds exactly height*width values, all in 0..255,
and its label is in 0..9; invalid images are set aside with the first rule they
break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.arrays import argmax, cross_entropy, normalize_pixels as normalize_expr
from kiln.operators.dedup import latest_rows, latest_stored_rows
from kiln.operators.images import random_hflip as hflip
from kiln.operators.images import validate_images
from kiln.operators.metrics import accuracy
from kiln.operators.neural.scoring import mlp_logits, mlp_spec_from_params
from kiln.operators.splits import assign_batches, exact_split
from kiln.plans import _sql
from kiln.sources.tables import read_class_names, read_garment_images, read_model_params
from kiln.sources.weights import to_arrays
from kiln.storage import new_output_dir

SEED = 42
TWO_LAYER_MODEL = 1
BATCH_NORM_MODEL = 2


# ---------------------------------------------------------------- shared steps


def image_rows(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """One row per image id, of one split if given."""
    stored = read_garment_images(spark, base)
    if split is not None:
        stored = stored.filter(F.col("split") == split)
    return latest_stored_rows(stored, ["image_id"], "ingested_at")


def checked_images(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """Every image with ``valid`` and the first failing rule as ``reason``."""
    return validate_images(image_rows(spark, base, split))


def valid_images(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """Images that pass every rule."""
    return checked_images(spark, base, split).filter(F.col("valid")).drop("valid", "reason")


def image_flags(spark: SparkSession, base: str, split: str | None = None) -> DataFrame:
    """``image_id, split, label, valid`` of each image, of one split if given.

    Copies of an image are equal, so pixels are judged where they are read and stay out of
    the shuffle that drops copies.
    """
    stored = read_garment_images(spark, base)
    if split is not None:
        stored = stored.filter(F.col("split") == split)
    flags = validate_images(stored).select("image_id", "split", "label", "valid", "ingested_at")
    return latest_rows(flags, ["image_id"], "ingested_at").drop("ingested_at")


def valid_train_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids of the valid training images."""
    return image_flags(spark, base, "train").filter("valid").select("image_id")


def exact_fit_split(valid_train: DataFrame, fraction: float = 0.8, seed: int = SEED) -> DataFrame:
    """Training images divided into exactly ``int(fraction * n)`` fit rows and the rest."""
    return exact_split(valid_train, "image_id", fraction=fraction, seed=f"{seed}/exact_split")


def score_fixed(spark: SparkSession, base: str, model_id: int) -> DataFrame:
    """Valid images scored with a stored MLP: logits, predicted class and its name."""
    params = to_arrays(read_model_params(spark, base), model_id)
    spec = mlp_spec_from_params(params)
    imgs = valid_images(spark, base).withColumn("x", normalize_expr("pixels"))
    scored = imgs.withColumn("logits", mlp_logits(spark, params, spec, "x")).withColumn(
        "predicted", argmax("logits")
    )
    # The class dictionary is fixed at ten rows, so broadcasting it is always safe.
    names = F.broadcast(read_class_names(spark, base).withColumnRenamed("label", "predicted"))
    return scored.join(names, "predicted", "left").select(
        "image_id", "split", "label", "logits", "predicted", F.col("name").alias("class_name")
    )


# ---------------------------------------------------------------- jobs


def validate_garment_images(spark: SparkSession, base: str) -> DataFrame:
    """Each image flagged valid or with its first failing rule.

    The checked images are written once, partitioned by ``valid``: the
    ``valid=true`` folder is the valid images table and ``valid=false`` the
    quarantine with its reasons.
    """
    out = new_output_dir(spark, "validate_garment_images") + "/images"
    checked_images(spark, base).write.partitionBy("valid").parquet(out)
    back = spark.read.parquet(out)
    return back.select("image_id", "split", F.col("valid").cast("boolean").alias("valid"), "reason")


def image_split_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stored, distinct and valid images per split."""
    stored = read_garment_images(spark, base).groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    checked = image_flags(spark, base).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("valid")).alias("n_valid")
    )
    return stored.join(checked, "split", "left").select(
        "split", "n_rows", F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
    )


def image_label_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid images per split and label, with class names."""
    counts = image_flags(spark, base).filter("valid").groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
    names = F.broadcast(read_class_names(spark, base))
    return counts.join(names, "label", "left").select("split", "label", "name", "n")


def normalize_pixels(spark: SparkSession, base: str) -> DataFrame:
    """Valid images' pixels mapped from 0..255 to -1..1."""
    return valid_images(spark, base).select("image_id", normalize_expr("pixels").alias("x"))


def random_hflip(spark: SparkSession, base: str) -> DataFrame:
    """Valid training images mirrored at random for epoch 1 (p = 0.5, seed 42)."""
    train = valid_images(spark, base, "train")
    return hflip(train, epoch=1, p=0.5, seed=SEED).select("image_id", "flipped", "pixels")


def image_exact_split(spark: SparkSession, base: str) -> DataFrame:
    """Valid training images divided into exact fit and validation parts."""
    return exact_fit_split(valid_train_ids(spark, base)).select("image_id", "part")


def image_batches(spark: SparkSession, base: str) -> DataFrame:
    """Fit images assigned to shuffled batches of 64 for epochs 1 and 2."""
    fit = exact_fit_split(valid_train_ids(spark, base)).filter(F.col("part") == "fit").select("image_id")
    return assign_batches(fit, "image_id", 64, [1, 2], seed=SEED).select("image_id", "epoch", "batch", "position")


def score_images_fixed_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Valid images scored with the stored two-hidden-layer network; predictions written."""
    out = new_output_dir(spark, "score_images_fixed_mlp") + "/predictions"
    score_fixed(spark, base, TWO_LAYER_MODEL).write.parquet(out)
    return spark.read.parquet(out)


def score_images_fixed_bn_mlp(spark: SparkSession, base: str) -> DataFrame:
    """Valid images scored with the stored batch-normalised network in evaluation mode."""
    return score_fixed(spark, base, BATCH_NORM_MODEL)


def _both_models(spark: SparkSession, base: str) -> DataFrame:
    """Logits of both stored networks per valid image, from one read of the images."""
    images = valid_images(spark, base).withColumn("x", normalize_expr("pixels"))
    weights = read_model_params(spark, base)
    for model_id in (TWO_LAYER_MODEL, BATCH_NORM_MODEL):
        params = to_arrays(weights, model_id)
        images = images.withColumn(f"logits{model_id}", mlp_logits(spark, params, mlp_spec_from_params(params), "x"))
    both = F.array(*[
        F.struct(F.lit(m).cast("long").alias("model_id"), F.col(f"logits{m}").alias("logits"))
        for m in (TWO_LAYER_MODEL, BATCH_NORM_MODEL)
    ])
    return images.select("image_id", "split", "label", F.inline(both))


def fixed_mlp_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the two stored networks per split."""
    predicted = _both_models(spark, base).withColumn("predicted", argmax("logits"))
    acc = accuracy(predicted, "label", "predicted", ["model_id", "split"])
    return acc.select("model_id", "split", F.col("n").alias("n_images"), "accuracy")


def fixed_mlp_cross_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Mean cross-entropy of the two stored networks per split."""
    scored = _both_models(spark, base).withColumn("loss", cross_entropy("logits", "label"))
    return scored.groupBy("model_id", "split").agg(
        F.count(F.lit(1)).alias("n_images"), F.avg("loss").alias("mean_loss")
    )


# ---------------------------------------------------------------- reference SQL

VALIDATE_GARMENT_IMAGES_SQL = (
    _sql.with_(_sql.VALID_IMAGES)
    + "SELECT image_id, split, reason IS NULL AS valid, reason FROM checked_images"
)

IMAGE_SPLIT_COUNTS_SQL = (
    _sql.with_(_sql.VALID_IMAGES)
    + """SELECT s.split, s.n_rows, c.n_distinct, c.n_valid FROM
(SELECT split, count(*) AS n_rows FROM garment_images GROUP BY split) s
JOIN (SELECT split, count(*) AS n_distinct, count(*) FILTER (WHERE reason IS NULL) AS n_valid
      FROM checked_images GROUP BY split) c USING (split)"""
)

IMAGE_LABEL_COUNTS_SQL = (
    _sql.with_(_sql.VALID_IMAGES)
    + """SELECT v.split, v.label, c.name, count(*) AS n
FROM valid_images v LEFT JOIN class_names c USING (label) GROUP BY v.split, v.label, c.name"""
)

NORMALIZE_PIXELS_SQL = (
    _sql.with_(_sql.VALID_IMAGES)
    + "SELECT image_id, list_transform(pixels, lambda p: (p / 255.0 - 0.5) / 0.5) AS x FROM valid_images"
)
