"""Batch scoring of array columns with fixed network weights.

Weights go to the executors once as a broadcast variable; rows reach Python as
Arrow batches and are scored a whole batch at a time with NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.operators.neural import lstm, mlp

#: Images scored at a time.
CHUNK = 256


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def score_batch(params: dict, spec: mlp.MLPSpec, inputs: pa.Array) -> pa.Array:
    """Logits of an Arrow batch, read where Arrow holds it, a few rows at a time: memory stays near the batch's own size."""
    x = inputs.flatten().to_numpy(zero_copy_only=False).reshape(len(inputs), spec.n_in)
    z = [mlp.predict_logits(params, x[i:i + CHUNK], spec) for i in range(0, len(x), CHUNK)]
    values = np.concatenate([np.empty((0, spec.n_out)), *z])
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * spec.n_out, values.ravel())


def mlp_logits(spark: SparkSession, params: dict, spec: mlp.MLPSpec, x: Column | str) -> Column:
    """Evaluation-mode logits (array<double>) of an MLP for an array<double> column."""
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in params.items()})

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def logits(col: pa.Array) -> pa.Array:
        return score_batch(bc.value, spec, col)

    return logits(F.col(x) if isinstance(x, str) else x)


def lstm_output(spark: SparkSession, params: dict, spec: lstm.LSTMSpec, window: Column | str) -> Column:
    """Evaluation-mode LSTM output (double) for an array<double> window column."""
    bc = spark.sparkContext.broadcast({k: np.asarray(v, dtype=np.float64) for k, v in params.items()})

    @F.pandas_udf(T.DoubleType())
    def output(col: pd.Series) -> pd.Series:
        if len(col) == 0:
            return pd.Series([], dtype="float64")
        return pd.Series(lstm.predict(bc.value, _stack(col), spec))

    return output(F.col(window) if isinstance(window, str) else window)


def mlp_spec_from_params(params: dict, dropout: float = 0.0) -> mlp.MLPSpec:
    """The layer sizes a stored MLP implies."""
    k = 1
    sizes = []
    while f"fc{k}.weight" in params:
        sizes.append(params[f"fc{k}.weight"].shape)
        k += 1
    hidden = tuple(s[0] for s in sizes[:-1])
    return mlp.MLPSpec(sizes[0][1], hidden, sizes[-1][0], dropout, "bn.weight" in params)


def lstm_spec_from_params(params: dict) -> lstm.LSTMSpec:
    """The sizes a stored LSTM implies."""
    layers = 0
    while f"lstm.weight_ih_l{layers}" in params:
        layers += 1
    w0 = params["lstm.weight_ih_l0"]
    return lstm.LSTMSpec(n_in=w0.shape[1], hidden=w0.shape[0] // 4, layers=layers, dropout=0.0)
