"""Weight table jobs: parameter counts and a storage round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_model_params
from kiln.sources.weights import load_model, save_model
from kiln.storage import new_output_dir


def stored_params(spark: SparkSession, base: str) -> DataFrame:
    """One row per (model_id, tensor)."""
    return read_model_params(spark, base).dropDuplicates(["model_id", "tensor"])


def model_parameter_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per model: tensors and trainable values (batch-norm running statistics excluded)."""
    p = stored_params(spark, base)
    trained = ~F.col("tensor").contains("running_")
    return p.groupBy("model_id").agg(
        F.first("preset").alias("preset"),
        F.count(F.lit(1)).cast("int").alias("n_tensors"),
        F.sum(F.when(trained, F.size("weights"))).cast("long").alias("n_parameters"),
    )


def save_and_reload_weights(spark: SparkSession, base: str) -> DataFrame:
    """Every tensor written to storage and read back, with its value count."""
    out = new_output_dir(spark, "save_and_reload_weights") + "/weights"
    save_model(stored_params(spark, base), out)
    back = load_model(spark, out)
    n_values = F.aggregate("shape", F.lit(1).cast("long"), lambda acc, s: acc * s)
    return back.select("model_id", "tensor", "preset", "shape", "weights", n_values.alias("n_values"))


MODEL_PARAMETER_COUNTS_SQL = """
SELECT model_id, any_value(preset) AS preset, count(*)::INTEGER AS n_tensors,
       sum(len(weights)) FILTER (WHERE tensor NOT LIKE '%running_%')::BIGINT AS n_parameters
FROM model_params GROUP BY model_id"""

SAVE_AND_RELOAD_WEIGHTS_SQL = """
SELECT model_id, tensor, preset, shape, weights, list_product(shape)::BIGINT AS n_values FROM model_params"""
