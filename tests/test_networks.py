"""Network code: gradient checks, training on Spark, checkpoints and resuming."""

import datetime as dt
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest


def _numeric_check(loss, params, grads, rng):
    worst = 0.0
    for name in grads:
        flat = params[name].reshape(-1)
        for idx in rng.choice(flat.size, min(4, flat.size), replace=False):
            old = flat[idx]
            flat[idx] = old + 1e-6
            up = loss()
            flat[idx] = old - 1e-6
            down = loss()
            flat[idx] = old
            num, ana = (up - down) / 2e-6, grads[name].reshape(-1)[idx]
            worst = max(worst, abs(num - ana) / (1e-4 + abs(num) + abs(ana)))
    return worst


def test_forecaster_steps_reuse_memory():
    # A fresh process, as earlier arrays of this one change how memory is kept.
    code = """if True:
        import resource
        import numpy as np
        from kiln.operators.neural.training import LSTMConfig, fit_lstm_local

        def new_pages(epochs):
            before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
            fit_lstm_local(LSTMConfig(epochs=epochs), np.ones((320, 30)), np.ones(320), np.ones((1, 30)), np.ones(1))
            return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before

        new_pages(1)
        print(new_pages(3) / 30)
    """
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, cwd=Path(__file__).parents[1])
    assert float(found.stdout) < 300


def _toy_images(spark, n, seed=0):
    # Made-up 4x4 images whose label is the brightest row, for training tests.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 4))
        px = rng.integers(0, 60, 16)
        px[label * 4:(label + 1) * 4] += 190
        rows.append((i, [int(v) for v in px], label, 4, 4))
    return spark.createDataFrame(rows, "image_id long, pixels array<int>, label int, height int, width int")
