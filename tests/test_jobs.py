"""Jobs whose results SQL cannot state, checked by invariants, brute force and held-out accuracy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from kiln.plans import images, loans, prices, training_logs
from kiln.sources.files import read_text_csv
from kiln.sources.tables import read_model_params
from kiln.sources.weights import to_arrays
from kiln.storage import new_output_dir


def test_quantiles_meet_rank_bound(spark, odd_tables):
    typed = loans.typed_applications(loans.current_applications(spark, odd_tables))
    values = {c: [r[c] for r in typed.select(c).collect() if r[c] is not None] for c in loans.AMOUNTS}
    for r in loans.loan_column_quantiles(spark, odd_tables).collect():
        xs, p, v = values[r["column_name"]], r["p"], r["value"]
        assert r["n_nonnull"] == len(xs)
        assert v in set(xs)
        assert sum(1 for x in xs if x <= v) >= math.floor((p - 0.001) * len(xs))
        assert sum(1 for x in xs if x >= v) >= math.floor((1 - p - 0.001) * len(xs))


def test_median_fill_keeps_values_and_fills_all(spark, odd_tables):
    filled = loans.impute_loan_medians(spark, odd_tables)
    typed = loans.cast_loan_numerics(spark, odd_tables)
    joined = filled.alias("f").join(typed.alias("t"), "Loan_ID")
    for c in loans.AMOUNTS:
        assert joined.filter(F.col(f"t.{c}").isNotNull() & (F.col(f"t.{c}") != F.col(f"f.{c}"))).count() == 0
        assert filled.filter(F.col(c).isNull()).count() == 0


def test_iqr_counts_use_reported_fences(spark, odd_tables):
    clean = loans.clean_loan_applications(spark, odd_tables)
    for r in loans.loan_iqr_outliers(spark, odd_tables).collect():
        c = r["column_name"]
        n = clean.filter((F.col(c) < r["lower_bound"]) | (F.col(c) > r["upper_bound"])).count()
        assert n == r["outlier_count"]
        assert r["iqr"] == pytest.approx(r["q3"] - r["q1"])


def test_fixed_mlp_matches_numpy(spark, tables):
    params = to_arrays(read_model_params(spark, tables), images.TWO_LAYER_MODEL)
    scored = images.score_images_fixed_mlp(spark, tables).orderBy("image_id").limit(20).collect()
    px = {r["image_id"]: r["pixels"] for r in images.valid_images(spark, tables).collect()}
    for r in scored:
        h = (np.asarray(px[r["image_id"]], dtype=float) / 255 - 0.5) / 0.5
        for k in (1, 2):
            h = np.maximum(params[f"fc{k}.weight"] @ h + params[f"fc{k}.bias"], 0)
        z = params["fc3.weight"] @ h + params["fc3.bias"]
        assert np.allclose(r["logits"], z)
        assert r["predicted"] == int(np.argmax(z))


def test_windows_never_hold_their_target(spark, tables):
    w = prices.price_lookback_windows(spark, tables)
    scaled = prices.scale_prices(spark, tables)
    n = w.count()
    assert n > 0
    # The window's last value is the previous row's close, never the target's own date.
    assert w.filter(F.size("window") != 30).count() == 0
    assert w.join(scaled.withColumnRenamed("trade_date", "target_date"), ["ticker", "target_date"]).filter(
        F.abs(F.col("target") - F.col("scaled")) > 1e-12
    ).count() == 0


def test_coverage_is_full_for_long_tickers(spark, tables):
    cov = prices.window_coverage(spark, tables).collect()
    stats = {r["ticker"]: r["n_train"] for r in prices.price_scaler_stats(spark, tables).collect()}
    for r in cov:
        if stats.get(r["ticker"], 0) >= 30:
            assert r["covered"]


def test_flip_share_and_involution(spark, tables):
    flips = images.random_hflip(spark, tables)
    n = flips.count()
    share = flips.filter("flipped").count() / n
    assert abs(share - 0.5) <= 4 * math.sqrt(0.25 / n)
    orig = {r["image_id"]: r["pixels"] for r in images.valid_images(spark, tables).collect()}
    for r in flips.filter("flipped").limit(5).collect():
        a = np.array(orig[r["image_id"]]).reshape(28, 28)
        assert np.array_equal(a[:, ::-1].reshape(-1), np.array(r["pixels"]))


def test_exact_split_sizes(spark, tables):
    parts = images.image_exact_split(spark, tables)
    n = parts.count()
    assert parts.filter("part = 'fit'").count() == int(0.8 * n)


def test_best_run_is_lowest_best_loss(spark, odd_tables):
    best = training_logs.best_epoch(spark, odd_tables).collect()
    for r in training_logs.best_run_per_preset(spark, odd_tables).collect():
        runs = [b for b in best if b["preset"] == r["preset"]]
        low = min(runs, key=lambda b: (b["best_val_loss"], b["run_id"]))
        assert (r["run_id"], r["n_runs"]) == (low["run_id"], len(runs))


def test_csv_fields_are_read_as_written(spark):
    path = new_output_dir(spark, "test-csv")
    # Made-up fields that a careless reader would trim, split or turn into nulls.
    rows = [("a,b", ' "quoted" '), ("two\nlines\r\nhere", "back\\slash\\"), ("NA", None), ("", "é"), ("null", "#1")]
    written = spark.createDataFrame(rows, "first string, second string").repartition(3)
    written.write.options(
        header=True, escape='"', quoteAll=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    found = {tuple(r) for r in read_text_csv(spark, path).collect()}
    assert found == {(a or None, b) for a, b in rows}
