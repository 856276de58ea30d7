"""Model weights as tables: one row per tensor.

A model is stored as ``(model_id, preset, tensor, shape, weights)`` rows, the same
layout as the stored weight table, so any Parquet reader can inspect it. Loading
collects one model's rows (bounded by the model's size, not by any data) for
broadcasting to scoring tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.sources.tables import MODEL_PARAMS


def params_frame(
    spark: SparkSession, params: Mapping[str, np.ndarray], model_id: int, preset: str, exact: bool = False
) -> DataFrame:
    """A weight table for one model from a dict of arrays: floats, or doubles if ``exact``."""
    kind = np.float64 if exact else np.float32
    weights = T.StructField("weights", T.ArrayType(T.DoubleType() if exact else T.FloatType()))
    rows = [
        (int(model_id), preset, name, [int(s) for s in np.shape(v)] or [1],
         [float(x) for x in np.asarray(v, dtype=kind).reshape(-1)])
        for name, v in sorted(params.items())
    ]
    return spark.createDataFrame(rows, T.StructType([*MODEL_PARAMS.fields[:-1], weights]))


def save_model(df: DataFrame, path: str) -> None:
    """Write a weight table."""
    df.write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a weight table written by :func:`save_model`."""
    return spark.read.schema(MODEL_PARAMS).parquet(path)


def to_arrays(weights: DataFrame, model_id: int | None = None) -> dict[str, np.ndarray]:
    """One model's tensors as float64 arrays shaped as stored."""
    if model_id is not None:
        weights = weights.filter(F.col("model_id") == model_id)
    out = {}
    for r in weights.select("tensor", "shape", "weights").collect():
        out[r["tensor"]] = np.asarray(r["weights"], dtype=np.float64).reshape(tuple(r["shape"]))
    return out
