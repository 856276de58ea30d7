"""Jobs that train: forecasters per ticker and loan scoring from a saved run."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.plans import images, training
from kiln.sources.tables import SCHEMAS
from kiln.storage import new_output_dir


def test_forecasters_report_errors_and_losses(spark):
    # Made-up closes of two tickers: 45 training, 6 validation and 6 test sessions each.
    days = [dt.date(start, 1, 1) + dt.timedelta(i) for start, n in ((2021, 45), (2022, 6), (2024, 6)) for i in range(n)]
    closes = {(t, d): 50 * k + 10 * math.sin(i / 4) for k, t in ((1, "AAA"), (2, "BBB")) for i, d in enumerate(days)}
    rows = spark.createDataFrame([(*key, close) for key, close in closes.items()], "ticker string, trade_date date, close double")
    rest = [F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS["price_bars"].fields if f.name not in rows.columns]
    base = new_output_dir(spark, "test-bars")
    rows.select("*", *rest).select(*SCHEMAS["price_bars"].names).write.parquet(base + "/price_bars.parquet")

    run = training.forecaster_run(spark, base)
    # Later jobs on the same prices use the finished run.
    assert training.forecaster_run(spark, base) == run
    assert all(run in f for f in training.price_forecast(spark, base).inputFiles())
    forecasts = spark.read.parquet(run + "/forecasts").collect()
    assert {(r["ticker"], r["target_date"]) for r in forecasts} == {k for k in closes if k[1].year > 2021}
    rmse = {(r["ticker"], r["split"]): r["rmse"] for r in spark.read.parquet(run + "/rmse").collect()}
    assert len(rmse) == 4 and spark.read.parquet(run + "/baseline").count() == 4
    history = spark.read.parquet(run + "/history").collect()
    for ticker in ("AAA", "BBB"):
        epochs = sorted((r for r in history if r["ticker"] == ticker), key=lambda r: r["epoch"])
        assert [r["epoch"] for r in epochs] == list(range(1, len(epochs) + 1))
        (kept,) = [r for r in epochs if r["kept"]]
        assert kept["val_loss"] == min(r["val_loss"] for r in epochs)
        train = [c for (t, d), c in closes.items() if t == ticker and d.year == 2021]
        assert rmse[ticker, "validation"] == pytest.approx(math.sqrt(kept["val_loss"]) * (max(train) - min(train)), rel=1e-3)
    following = {r["ticker"]: r for r in training.next_closes(spark, run).collect()}
    assert set(following) == {"AAA", "BBB"}
    for ticker, r in following.items():
        assert r["last_date"] == days[-1] and r["last_close"] == closes[ticker, days[-1]]
        assert abs(r["predicted"] - r["last_close"]) < 20


def test_no_core_is_given_several_series_at_once(spark):
    # 40 made-up series of 30 rows on a session of four cores.
    rows = spark.range(1200).select(F.format_string("T%02d", F.col("id") % 40).alias("ticker"))
    spread = training.series_per_task(rows, 40).groupBy(F.spark_partition_id()).agg(F.count_distinct("ticker").alias("n"))
    found = [r["n"] for r in spread.collect()]
    assert sum(found) == 40 and max(found) <= 3


@pytest.mark.parametrize("job", [training.image_classification_a, training.image_classification_b, training.image_classification_c])
def test_image_presets_tell_garments_apart(spark, tables, job):
    (row,) = job(spark, tables).collect()
    assert row["n_test"] == images.valid_images(spark, tables).filter("split = 'test'").count()
    assert row["test_accuracy"] >= 0.8 and row["test_loss"] > 0
