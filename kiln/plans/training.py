"""Network training jobs: the three image classifier presets and the price forecasters.

Image presets (input size taken from the data, height * width):

- ``image_a``: 128 and 64 ReLU units, dropout 0.2, Adam 1e-3, 20 epochs, no
  validation; the last epoch is kept.
- ``image_b``: 256 ReLU units, dropout 0.4, Adam 1e-4, 30 epochs; training images
  split into int(0.8 n) fit and validation rows; every read is flipped at random.
- ``image_c``: 256 units with batch normalisation, dropout 0.4, Adam 5e-4 with
  weight decay 1e-4, 30 epochs; floor(5 n / 6) fit rows; fit and validation
  reads flipped, test reads not.

Forecasters: a two-layer LSTM (64 units, dropout 0.2) on 30-close windows, Adam
1e-3, batch 32, at most 200 epochs, stopping 15 epochs after the last strict
improvement of validation loss, best epoch kept; one model per ticker or one
pooled model for all.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import __version__
from kiln.functions.arrays import argmax, normalize_pixels
from kiln.operators.dedup import latest_rows
from kiln.operators.features import minmax_inverse
from kiln.operators.images import random_hflip
from kiln.operators.metrics import regression_error
from kiln.operators.neural import lstm, mlp
from kiln.operators.neural.scoring import lstm_output, lstm_spec_from_params, mlp_logits, mlp_spec_from_params
from kiln.operators.neural.training import (
    LSTMConfig,
    MLPConfig,
    MLPTrainer,
    PooledLSTMTrainer,
    TrainState,
    batch_bounds,
    evaluate_mlp,
    train_lstm_per_series,
)
from kiln.operators.splits import exact_split, global_rank
from kiln.operators.windows import window_coverage
from kiln.plans import prices
from kiln.plans.images import TWO_LAYER_MODEL, checked_images, valid_images, valid_train_ids
from kiln.sources.checkpoints import (
    checkpoint_summary,
    epoch_dir,
    latest_checkpoint,
    load_checkpoint,
    save_checkpoint,
)
from kiln.sources.tables import read_batch_losses, read_class_names, read_model_params
from kiln.sources.weights import load_model, params_frame, save_model, to_arrays
from kiln.storage import list_dirs, new_output_dir, path_exists, shared_root

SEED = 42
#: Tasks that the training of one model per series is cut into at most.
MOST_TASKS = 10_000


def image_config(preset: str, n_in: int, height: int, width: int) -> MLPConfig:
    """The configuration of an image classifier preset for ``n_in`` inputs.

    Presets train in single precision, as the forecasters do; scoring stays in double.
    """
    if preset == "image_a":
        spec = mlp.MLPSpec(n_in, (128, 64), 10, dropout=0.2)
        return MLPConfig(spec, lr=1e-3, epochs=20, seed=SEED, height=height, width=width, dtype="float32")
    if preset == "image_b":
        spec = mlp.MLPSpec(n_in, (256,), 10, dropout=0.4)
        return MLPConfig(spec, lr=1e-4, epochs=30, seed=SEED, flip_fit=True, flip_val=True, keep_best=True,
                         height=height, width=width, dtype="float32")
    if preset == "image_c":
        spec = mlp.MLPSpec(n_in, (256,), 10, dropout=0.4, batch_norm=True)
        return MLPConfig(spec, lr=5e-4, epochs=30, weight_decay=1e-4, seed=SEED, flip_fit=True, flip_val=True,
                         keep_best=True, height=height, width=width, dtype="float32")
    raise ValueError(f"unknown preset {preset!r}")


def _prepared_images(spark: SparkSession, base: str, run: str):
    """Valid images of the commonest size (checkpointed) after writing all others to a quarantine table."""
    shared_root(spark)
    checked = checked_images(spark, base).checkpoint(eager=True)
    sizes = checked.filter("valid").groupBy("height", "width").count()
    size = sizes.orderBy(F.col("count").desc(), "height", "width").first()
    height, width = (int(size["height"]), int(size["width"])) if size else (28, 28)
    other = F.col("valid") & ((F.col("height") != height) | (F.col("width") != width))
    checked = checked.withColumn("reason", F.when(other, "size").otherwise(F.col("reason"))).withColumn("valid", F.col("reason").isNull())
    checked.filter(~F.col("valid")).write.parquet(run + "/quarantine")
    return checked.filter(F.col("valid")).drop("valid", "reason"), height, width


def _split_fit(train: DataFrame, preset: str) -> tuple[DataFrame, DataFrame | None]:
    if preset == "image_a":
        return train, None
    rule = (lambda n: F.floor(n * F.lit(0.8))) if preset == "image_b" else (lambda n: F.floor(n * F.lit(5) / F.lit(6)))
    parts = exact_split(train, "image_id", seed=f"{SEED}/exact_split", size_rule=rule).checkpoint(eager=True)
    return parts.filter(F.col("part") == "fit").drop("part"), parts.filter(F.col("part") == "validation").drop("part")


def _val_flip(preset: str):
    if preset == "image_a":
        return None
    return lambda df, epoch: random_hflip(df, epoch=epoch, seed=SEED).drop("flipped")


def train_image_preset(spark: SparkSession, base: str, preset: str, run: str,
                       checkpoint_every_epoch: bool = False):
    """Train a preset on the valid images; returns (trainer, state, test rows)."""
    valid, height, width = _prepared_images(spark, base, run)
    train = valid.filter(F.col("split") == "train")
    test = valid.filter(F.col("split") == "test")
    cfg = image_config(preset, height * width, height, width)
    fit, val = _split_fit(train, preset)
    trainer = MLPTrainer(spark, cfg)
    on_epoch = None
    if checkpoint_every_epoch:
        def on_epoch(state):
            save_checkpoint(spark, epoch_dir(run + "/checkpoints", state.epoch), state, preset)
    state = trainer.fit(fit, val, on_epoch=on_epoch, val_flip=_val_flip(preset))
    return trainer, state, test


def _image_report(spark: SparkSession, base: str, preset: str) -> DataFrame:
    run = new_output_dir(spark, f"image_classification_{preset[-1]}")
    trainer, state, test = train_image_preset(spark, base, preset, run)
    kept = trainer.kept_params(state)
    if preset == "image_b":
        # This preset flips every read, test reads included, with one draw per image.
        test = random_hflip(test, epoch=0, seed=SEED).drop("flipped")
    scored = evaluate_mlp(spark, kept, trainer.cfg, test).select(
        "image_id", "split", "label", "logits", "predicted", "loss"
    )
    scored.write.parquet(run + "/predictions")
    preds = spark.read.parquet(run + "/predictions")
    history = spark.createDataFrame(
        [(h["epoch"], h["train_loss"], h["val_loss"], h["val_accuracy"]) for h in state.history],
        "epoch int, train_loss double, val_loss double, val_accuracy double",
    )
    history.write.parquet(run + "/history")
    params_frame(spark, kept, 0, preset).write.parquet(run + "/weights")
    summary = preds.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("loss").alias("test_loss"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("test_accuracy"),
    )
    if preset == "image_a":
        acc = summary.collect()[0]["test_accuracy"]
        save_checkpoint(spark, run + "/checkpoint", state, preset, accuracy=acc,
                        predictions=preds.select("image_id", "label", "predicted", "logits"))
        return summary.select(F.lit(preset).alias("preset"), F.lit(state.epoch).cast("int").alias("epochs"),
                              "n_test", "test_loss", "test_accuracy")
    return summary.select(F.lit(preset).alias("preset"), F.lit(state.best_epoch).cast("int").alias("best_epoch"),
                          "n_test", "test_loss", "test_accuracy")


def image_classification_a(spark: SparkSession, base: str) -> DataFrame:
    """Two-hidden-layer preset: test loss and accuracy of the last epoch's weights."""
    return _image_report(spark, base, "image_a")


def image_classification_b(spark: SparkSession, base: str) -> DataFrame:
    """One-hidden-layer preset with flips and validation: the best epoch's test loss and accuracy."""
    return _image_report(spark, base, "image_b")


def image_classification_c(spark: SparkSession, base: str) -> DataFrame:
    """Batch-normalised preset with weight decay: the best epoch's test loss and accuracy."""
    return _image_report(spark, base, "image_c")


def label_unlabelled_images(spark: SparkSession, base: str) -> DataFrame:
    """A proposed class for every sound image without a label, from the saved batch-normalised preset.

    Proposals are written to a table of their own, apart from the given labels.
    """
    run = new_output_dir(spark, "label_unlabelled_images")
    trainer, state, _ = train_image_preset(spark, base, "image_c", run)
    params_frame(spark, trainer.kept_params(state), 0, "image_c").write.parquet(run + "/weights")
    params = to_arrays(load_model(spark, run + "/weights"))
    # The label is the last thing checked, so these images passed every other rule.
    unlabelled = spark.read.parquet(run + "/quarantine").filter((F.col("reason") == "label") & F.col("label").isNull())
    logits = mlp_logits(spark, params, mlp_spec_from_params(params), normalize_pixels("pixels"))
    proposed = unlabelled.select("image_id", argmax(logits).cast("int").alias("predicted"))
    names = read_class_names(spark, base).select(F.col("label").alias("predicted"), F.col("name").alias("class_name"))
    proposed.join(names, "predicted", "left").select("image_id", "predicted", "class_name").write.parquet(run + "/proposed")
    return spark.read.parquet(run + "/proposed")


def image_training_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Train the two-hidden-layer preset and write a full checkpoint; describe what was stored."""
    run = new_output_dir(spark, "image_training_checkpoint")
    trainer, state, test = train_image_preset(spark, base, "image_a", run)
    scored = evaluate_mlp(spark, state.params, trainer.cfg, test).select("image_id", "label", "predicted", "logits")
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).collect()[0][0]
    save_checkpoint(spark, run + "/checkpoint", state, "image_a", accuracy=acc, predictions=scored)
    return checkpoint_summary(spark, run + "/checkpoint")


def fine_tune_image_network(spark: SparkSession, base: str) -> DataFrame:
    """One more epoch of plain mini-batch Adam for the stored two-hidden-layer network: the loss before each step.

    Training images are taken by ascending id. The updated weights are saved as a table like the one
    they came from.
    """
    run = new_output_dir(spark, "fine_tune_image_network")
    params = to_arrays(read_model_params(spark, base), TWO_LAYER_MODEL)
    cfg = MLPConfig(mlp_spec_from_params(params), lr=1e-3, epochs=1, seed=SEED)
    ranked = global_rank(valid_train_ids(spark, base), ["image_id"], "place")
    images = valid_images(spark, base, "train").select("image_id", "pixels", "label").join(ranked, "image_id")
    trainer = MLPTrainer(spark, cfg)
    rows, n, tasks = trainer.held(images)
    tuned, _, losses = trainer.run_epoch(rows, n, tasks, TrainState(params, {}), 1)
    save_model(params_frame(spark, tuned, TWO_LAYER_MODEL, "image_a"), run + "/weights")
    steps = zip(batch_bounds(n, cfg.batch_size), losses)
    return spark.createDataFrame(
        [(i + 1, end - first, loss) for i, ((first, end), loss) in enumerate(steps)], "step long, n_rows int, loss double"
    )


def interrupted_epoch(spark: SparkSession, base: str, preset: str, epochs: int) -> int:
    """The epoch a logged run of ``preset`` was resumed at: its first superseded epoch.

    Falls back to the middle of training when no run of the preset resumed.
    """
    log = read_batch_losses(spark, base).filter(F.col("preset") == preset)
    current = latest_rows(log, ["run_id", "epoch", "phase", "step"], "logged_at").select(
        "run_id", "epoch", "phase", "step", F.col("logged_at").alias("_latest")
    )
    superseded = log.join(current, ["run_id", "epoch", "phase", "step"]).filter(F.col("logged_at") < F.col("_latest"))
    first = superseded.agg(F.min("epoch")).collect()[0][0]
    point = int(first) - 1 if first is not None else epochs // 2
    return max(1, min(point, epochs - 1))


def resume_image_training(spark: SparkSession, base: str) -> DataFrame:
    """Interrupt a two-hidden-layer run where a logged run crashed, then resume it from its checkpoint.

    Returns the per-epoch history of the resumed run; ``resumed`` marks epochs
    trained after restarting from the checkpoint of ``checkpoint_epoch``.
    """
    run = new_output_dir(spark, "resume_image_training")
    valid, height, width = _prepared_images(spark, base, run)
    fit = valid.filter(F.col("split") == "train")
    cfg = image_config("image_a", height * width, height, width)
    stop = interrupted_epoch(spark, base, "image_a", cfg.epochs)
    root = run + "/checkpoints"

    def on_epoch(state):
        save_checkpoint(spark, epoch_dir(root, state.epoch), state, "image_a")

    MLPTrainer(spark, cfg).fit(fit, stop_after=stop, on_epoch=on_epoch)
    # A fresh trainer restarts from the latest complete checkpoint, as after a crash.
    path = latest_checkpoint(spark, root)
    restored = load_checkpoint(spark, path)
    resumed_from = restored.epoch
    final = MLPTrainer(spark, cfg).fit(fit, state=restored, on_epoch=on_epoch)
    rows = [(h["epoch"], float(h["train_loss"]), h["epoch"] > resumed_from, resumed_from) for h in final.history]
    return spark.createDataFrame(
        rows, "epoch int, train_loss double, resumed boolean, checkpoint_epoch int"
    ).select(F.lit("image_a").alias("preset"), "*")


# ---------------------------------------------------------------- price forecasters


def _forecast_inputs(spark: SparkSession, base: str):
    rows = prices.stored_series(spark, base)
    scaled, stats = prices.scale_series(rows)
    stats = stats.checkpoint(eager=True)
    w = prices.windows(scaled).checkpoint(eager=True)
    return rows, stats, w


def _write_forecast_outputs(spark: SparkSession, run: str, forecasts: DataFrame, stats: DataFrame) -> DataFrame:
    stats.write.parquet(run + "/scaler_stats")
    back = minmax_inverse(forecasts, stats, ["ticker"], "output", "predicted").select(
        "ticker", "split", "target_date", F.col("close").alias("actual"), "predicted"
    )
    back.write.parquet(run + "/forecasts")
    out = spark.read.parquet(run + "/forecasts")
    regression_error(out, "actual", "predicted", ["ticker", "split"]).write.parquet(run + "/rmse")
    return out


def series_per_task(w: DataFrame, n_series: int) -> DataFrame:
    """Windows with about one series per task: training takes long, and for some much longer, so a free core takes the next one."""
    return w.repartitionByRange(min(max(n_series, 1), MOST_TASKS), "ticker")


def fit_price_forecasters(spark: SparkSession, base: str, run: str) -> None:
    """Train one LSTM per ticker and write everything about the run under ``run``.

    That is window coverage, weights, losses per epoch (``history``), scaling statistics,
    dated ``forecasts``, their ``rmse``, that of the last-value ``baseline``, and each
    ticker's ``latest`` window.
    """
    rows, stats, w = _forecast_inputs(spark, base)
    prices.latest_windows(prices.scale_series(rows)[0]).write.parquet(run + "/latest")
    later = F.col("split") != "train"
    window_coverage(rows.filter(later), w.filter(later), ["ticker", "split"]).write.parquet(run + "/coverage")
    # Fewer training rows than a window is long leave a ticker's first rows without one.
    full = stats.filter(F.col("n_train") >= prices.LOOKBACK).select("ticker")
    gaps = spark.read.parquet(run + "/coverage").filter("NOT covered").join(full, "ticker")
    if not gaps.isEmpty():
        raise ValueError(f"validation or test rows without exactly one window: {gaps.first()}")
    prices.last_value_error(w, stats).write.parquet(run + "/baseline")
    result = train_lstm_per_series(series_per_task(w, stats.count()), LSTMConfig(seed=SEED)).checkpoint(eager=True)
    result.filter(F.col("kind") == "weights").select(
        "ticker", "tensor", "shape", "weights", "best_epoch", "n_epochs"
    ).write.parquet(run + "/weights")
    result.filter(F.col("kind") == "epoch").select(
        "ticker", "epoch", "train_loss", "val_loss", (F.col("epoch") == F.col("best_epoch")).alias("kept")
    ).write.parquet(run + "/history")
    forecasts = result.filter(F.col("kind") == "forecast").select("ticker", "split", "target_date", "output", "close")
    _write_forecast_outputs(spark, run, forecasts, stats)


def forecaster_run(spark: SparkSession, base: str) -> str:
    """Folder of a complete training run on the stored prices: an earlier one on equal prices, or a new one.

    Finished runs are listed in the shared folder under a digest of the series and the settings.
    """
    rows, cfg = prices.split_series(spark, base), LSTMConfig(seed=SEED)
    n, digest = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    runs = f"{shared_root(spark)}/kiln/price_forecasters/{n}-{digest}-{zlib.crc32(repr((__version__, cfg)).encode())}"
    for name in list_dirs(spark, runs):
        if path_exists(spark, f"{runs}/{name}/_SUCCESS"):
            return spark.read.parquet(f"{runs}/{name}").first()["run"]
    run = new_output_dir(spark, "fit_price_forecasters")
    fit_price_forecasters(spark, base, run)
    spark.createDataFrame([(run,)], "run string").write.parquet(f"{runs}/{run.rsplit('/', 1)[1]}")
    return run


def price_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One LSTM per ticker; dated one-step forecasts for validation and test windows."""
    return spark.read.parquet(forecaster_run(spark, base) + "/forecasts")


def price_forecast_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Error of each ticker's forecaster in price units, next to repeating the last close."""
    run = forecaster_run(spark, base)
    baseline = spark.read.parquet(run + "/baseline").select("ticker", "split", F.col("rmse").alias("baseline_rmse"))
    rmse = spark.read.parquet(run + "/rmse").select("ticker", "split", F.col("n").alias("n_windows"), "rmse")
    return rmse.join(baseline, ["ticker", "split"])


def price_forecast_history(spark: SparkSession, base: str) -> DataFrame:
    """Training and validation loss per epoch of each ticker's forecaster."""
    return spark.read.parquet(forecaster_run(spark, base) + "/history")


def forecast_next(latest: DataFrame, weights: DataFrame) -> DataFrame:
    """``ticker, last_date, last_close, output``: the scaled close after each latest window, by the ticker's own model."""

    def score(window: pd.DataFrame, tensors: pd.DataFrame) -> pd.DataFrame:
        found = window[["ticker", "last_date", "last_close"]]
        if window.empty or tensors.empty:
            return found.head(0).assign(output=[])
        params = {
            r.tensor: np.asarray(r.weights, dtype=np.float64).reshape(tuple(r.shape))
            for r in tensors[["tensor", "shape", "weights"]].itertuples(index=False)
        }
        return found.assign(output=lstm.predict(params, np.stack(window["window"]), lstm_spec_from_params(params)))

    pairs = latest.groupBy("ticker").cogroup(weights.groupBy("ticker"))
    return pairs.applyInPandas(score, "ticker string, last_date date, last_close double, output double")


def next_close_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The close after each ticker's last session, forecast by the ticker's own LSTM."""
    return next_closes(spark, forecaster_run(spark, base))


def next_closes(spark: SparkSession, run: str) -> DataFrame:
    """Forecast each ticker's next close with the models saved in ``run``, and write the result.

    Tickers without validation windows are left out: nothing chose their weights.
    """
    latest, weights, validated, stats = (
        spark.read.parquet(f"{run}/{name}") for name in ("latest", "weights", "history", "scaler_stats")
    )
    scored = forecast_next(latest.join(validated.select("ticker").distinct(), "ticker", "left_semi"), weights)
    back = minmax_inverse(scored, stats, ["ticker"], "output", "predicted")
    out = new_output_dir(spark, "next_closes")
    back.select("ticker", "last_date", "last_close", "predicted").write.parquet(out)
    return spark.read.parquet(out)


def price_forecast_pooled(spark: SparkSession, base: str) -> DataFrame:
    """One LSTM trained on every ticker's windows; forecasts through each ticker's scaler."""
    run = new_output_dir(spark, "price_forecast_pooled")
    _, stats, w = _forecast_inputs(spark, base)
    cfg = LSTMConfig(seed=SEED)
    state = PooledLSTMTrainer(spark, cfg).fit(w.filter(F.col("split") == "train"), w.filter(F.col("split") == "validation"))
    kept = state.best_params if state.best_params is not None else state.params
    kept = {k: v.astype("float64") for k, v in kept.items()}
    params_frame(spark, kept, 0, "forecast").write.parquet(run + "/weights")
    from dataclasses import replace

    spec = replace(cfg.spec, dropout=0.0)
    ev = w.filter(F.col("split") != "train").repartition(spark.sparkContext.defaultParallelism, "ticker")
    forecasts = ev.withColumn("output", lstm_output(spark, kept, spec, "window")).select(
        "ticker", "split", "target_date", "output", "close"
    )
    return _write_forecast_outputs(spark, run, forecasts, stats)
