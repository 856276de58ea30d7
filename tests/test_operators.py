"""Operators on small built tables, against brute force or worked examples."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators.cleaning import impute_median, impute_mode, normalize_nulls
from kiln.operators.dedup import latest_rows, latest_stored_rows
from kiln.operators.features import bucketize, category_index_table, category_indexer, minmax_inverse, minmax_scale, minmax_stats
from kiln.operators.profiling import column_modes, column_quantiles, infer_types, iqr_outliers, value_counts
from kiln.operators.splits import (
    assign_batches,
    exact_split,
    global_rank,
    hash_rank,
    permuted,
    random_split,
    time_split,
)
from kiln.functions.hashing import uniform
from kiln.storage import new_output_dir


def test_latest_rows_keeps_greatest_version(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new"), ("b", 5, "only")], "k string, v int, x string"
    )
    out = sorted(tuple(r) for r in latest_rows(df, ["k"], "v").collect())
    assert out == [("a", 2, "new"), ("b", 5, "only")]


def test_mode_ties_go_to_lowest_value(spark):
    df = spark.createDataFrame([(2.0,), (2.0,), (1.0,), (1.0,), (3.0,)], "x double")
    assert column_modes(df, ["x"]).collect()[0]["mode_value"] == 1.0


def test_mode_imputation_leaves_all_null_column(spark):
    df = spark.createDataFrame([("a", None), (None, None), ("a", None)], "s string, t string")
    filled, values = impute_mode(df, ["s", "t"])
    assert values == {"s": "a", "t": None}
    assert [r["t"] for r in filled.collect()] == [None, None, None]


def test_median_is_observed_value(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    _, values = impute_median(df, ["x"])
    assert values["x"] == 2.0


def test_quantile_rank_bound(spark):
    xs = [float((i * 7919) % 1000) for i in range(5000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = column_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()
    n = len(xs)
    for r in rows:
        v, p = r["value"], r["p"]
        assert v in set(xs)
        assert sum(1 for x in xs if x <= v) >= math.floor((p - 0.001) * n)
        assert sum(1 for x in xs if x >= v) >= math.floor((1 - p - 0.001) * n)


def test_iqr_outliers_worked_example(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    r = iqr_outliers(df, ["x"]).collect()[0]
    assert (r["q1"], r["q3"], r["lower_bound"], r["upper_bound"], r["outlier_count"]) == (2.0, 6.0, -4.0, 12.0, 1)


def test_value_counts_rank_without_gaps(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "Y", "Y", None, "", "a"]], "v string")
    rows = sorted((r["rank"], r["value_text"], r["n"]) for r in value_counts(df, ["v"]).collect())
    assert rows == [(1, "Y", 2), (2, "a", 2), (3, "b", 1)]


def test_category_index_matches_string_indexer(spark):
    df = spark.createDataFrame([(v,) for v in ["b", "a", "Y", "Y", None]], "v string")
    table = {r["value"]: r["index"] for r in category_index_table(df, ["v"]).collect()}
    assert table == {"Y": 0.0, "a": 1.0, "b": 2.0, None: 3.0}
    model = category_indexer(["v"]).fit(df)
    out = {r["v"]: r["v_Index"] for r in model.transform(df).collect()}
    assert out == table


def test_bucketize_edges(spark):
    inf = float("inf")
    df = spark.createDataFrame([(x,) for x in [0.0, 179.0, 180.0, 300.0, 360.0, 480.0, inf, None]], "t double")
    out = [r[0] for r in bucketize(df, {"t": [0, 180, 300, 360, inf]}).select("t_Bin").collect()]
    assert out == [0.0, 0.0, 1.0, 2.0, 3.0, 3.0, 3.0, None]


def test_bucketize_rejects_negative(spark):
    df = spark.createDataFrame([(-1.0,)], "t double")
    with pytest.raises(Exception):
        bucketize(df, {"t": [0, 180, 300, 360, float("inf")]}).collect()


def test_minmax_scale_and_inverse(spark):
    rows = spark.createDataFrame(
        [("A", 10.0, "train"), ("A", 20.0, "train"), ("A", 25.0, "test"), ("B", 5.0, "train"), ("B", 5.0, "train")],
        "k string, x double, split string",
    )
    stats = minmax_stats(rows.filter("split = 'train'"), ["k"], "x")
    scaled = minmax_scale(rows, stats, ["k"], "x", "s")
    got = sorted((r["k"], r["x"], r["s"]) for r in scaled.collect())
    assert got == [("A", 10.0, 0.0), ("A", 20.0, 1.0), ("A", 25.0, 1.5), ("B", 5.0, 0.0), ("B", 5.0, 0.0)]
    back = minmax_inverse(scaled, stats, ["k"], "s", "y")
    assert all(r["x"] == pytest.approx(r["y"]) for r in back.collect())


def test_time_split_years(spark):
    df = spark.createDataFrame(
        [(dt.date(2014, 12, 31),), (dt.date(2021, 12, 31),), (dt.date(2022, 1, 1),), (dt.date(2024, 1, 1),)], "d date"
    )
    assert [r["split"] for r in time_split(df, "d").orderBy("d").collect()] == ["train", "validation", "test"]


def test_hash_rank_equals_brute_force(spark):
    df = spark.range(3000).select(F.col("id").alias("key"))
    ranked = hash_rank(df, uniform("s", "key"), "key", rows_per_bucket=200)
    got = {r["key"]: r["rank"] for r in ranked.collect()}
    u = {r["key"]: r["u"] for r in df.select("key", uniform("s", "key").alias("u")).collect()}
    expected = {k: i for i, k in enumerate(sorted(u, key=lambda k: (u[k], k)))}
    assert got == expected


def test_exact_split_sizes_and_stability(spark):
    df = spark.range(1001).select(F.col("id").alias("image_id"))
    a = exact_split(df, "image_id", fraction=0.8, seed=7)
    b = exact_split(df.repartition(5), "image_id", fraction=0.8, seed=7)
    assert a.filter("part = 'fit'").count() == int(0.8 * 1001)
    assert sorted(a.collect()) == sorted(b.collect())


def test_batches_cover_each_epoch_once(spark):
    n = 200
    df = spark.range(n).select(F.col("id").alias("image_id"))
    out = assign_batches(df, "image_id", 64, [1, 2], seed=42).collect()
    for epoch in (1, 2):
        rows = [r for r in out if r["epoch"] == epoch]
        assert sorted(r["image_id"] for r in rows) == list(range(n))
        sizes = {}
        for r in rows:
            sizes.setdefault(r["batch"], set()).add(r["position"])
        assert sorted(len(v) for v in sizes.values()) == [n - 64 * 3, 64, 64, 64]
        assert all(v == set(range(len(v))) for v in sizes.values())
    first = {r["image_id"]: (r["batch"], r["position"]) for r in out if r["epoch"] == 1}
    second = {r["image_id"]: (r["batch"], r["position"]) for r in out if r["epoch"] == 2}
    assert first != second


def test_places_of_an_epoch_are_a_permutation(spark):
    for n in (1, 2, 63, 1000):
        place = lambda key: permuted(F.col("id"), F.lit(n), F.lit(key).cast("long"))
        rows = spark.range(n).select(place(1).alias("a"), place(2).alias("b")).collect()
        assert sorted(r["a"] for r in rows) == sorted(r["b"] for r in rows) == list(range(n))
    moved = np.array([(i, r["a"], r["b"]) for i, r in enumerate(rows)])
    assert np.abs(np.corrcoef(moved.T) - np.eye(3)).max() < 0.15


def test_a_further_epoch_needs_no_sort(spark):
    df = spark.range(100).select(F.col("id").alias("image_id"))
    plans = [assign_batches(df, "image_id", 8, epochs)._jdf.queryExecution().sparkPlan().toString() for epochs in ([1], [1, 2, 3])]
    assert plans[0].count("Exchange") == plans[1].count("Exchange") and plans[0].count("Window") == plans[1].count("Window")


def test_global_rank_equals_sorting(spark):
    df = spark.range(5000).select((F.col("id") % 700).alias("a"), F.xxhash64("id").alias("b")).repartition(6)
    ranked = {r["rank"]: (r["a"], r["b"]) for r in global_rank(df, [F.col("a").desc(), "b"]).collect()}
    assert [ranked[i] for i in range(5000)] == sorted(((r["a"], r["b"]) for r in df.collect()), key=lambda r: (-r[0], r[1]))
    assert global_rank(df.limit(0), ["a"]).count() == 0


def test_types_are_inferred_from_all_values(spark):
    rows = [("1", "2147483648", "1e3", "3+", None, " 7", "-0"), ("+2", None, "-.5", "1", None, "8", "9223372036854775808")]
    found = infer_types(spark.createDataFrame(rows, "a string, b string, c string, `d.x` string, e string, f string, g string").repartition(2))
    kinds = ["int", "bigint", "double", "string", "string", "string", "double"]
    counts = [(0, 0), (1, 0), (0, 0), (0, 1), (2, 0), (0, 1), (0, 0)]
    assert [tuple(r) for r in found.orderBy("position").collect()] == [
        (c, i, kind, *n) for i, (c, kind, n) in enumerate(zip(["a", "b", "c", "d.x", "e", "f", "g"], kinds, counts))
    ]


def test_latest_stored_rows_moves_only_positions(spark):
    path = new_output_dir(spark, "test-stored")
    rows = [(i % 40, i // 40 % 3, [i] * 5) for i in range(200)]
    spark.createDataFrame(rows, "key long, version int, wide array<int>").repartition(3).write.parquet(path)
    kept = latest_stored_rows(spark.read.parquet(path), ["key"], "version")
    assert sorted((r["key"], r["version"]) for r in kept.collect()) == [(k, 2) for k in range(40)]
    assert "Exchange hash" not in kept._jdf.queryExecution().executedPlan().toString()


def test_random_split_share(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    s = random_split(df, "k", [0.8, 0.2], seed=42, names=["train", "test"])
    share = s.filter("split = 'train'").count() / 20000
    assert abs(share - 0.8) < 4 * math.sqrt(0.16 / 20000)


def _log_rows(spark, losses):
    # Made-up training log: one val batch of 10 rows per epoch.
    return spark.createDataFrame(
        [(1, "forecast", e + 1, "val", 1, 10, float(v), None) for e, v in enumerate(losses)]
        + [(1, "forecast", e + 1, "train", 1, 10, 1.0, None) for e in range(len(losses))],
        "run_id long, preset string, epoch int, phase string, step int, batch_rows int, loss double, correct int",
    )


def test_normalize_nulls_only_touches_strings(spark):
    df = spark.createDataFrame([("NA", 1)], "s string, i int")
    assert normalize_nulls(df).collect()[0] == (None, 1)


def test_csv_and_report_round_trip(spark, tmp_path):
    from kiln.sources.files import accuracy_report_lines, read_csv, write_report, write_results

    df = spark.createDataFrame([("decision_tree", 0.8125), ("logistic_regression", 0.75)], "model string, accuracy double")
    base = spark.conf.get("spark.checkpoint.dir")
    write_results(df, base + "/results-csv", "csv")
    back = read_csv(spark, base + "/results-csv", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_csv(spark, base + "/results-csv")
    assert dict(inferred.dtypes)["accuracy"] == "double"
    write_report(accuracy_report_lines(df, order="model"), base + "/report")
    lines = [r.value for r in spark.read.text(base + "/report").collect()]
    assert lines == ["1. decision_tree: 81.2500%", "2. logistic_regression: 75.0000%"]


def test_exact_quantiles_equal_sorting(spark):
    values = [(float(v), None if v % 3 else v // 2, None) for v in np.random.default_rng(5).integers(-50, 50, 999).tolist()]
    df = spark.createDataFrame(values, "a double, b long, c double").repartition(5)
    for r in column_quantiles(df, ["a", "b", "c"], [0.0, 0.25, 0.5, 1.0], rel_error=0).collect():
        own = sorted(v["abc".index(r["column_name"])] for v in values if v["abc".index(r["column_name"])] is not None)
        assert r["n_nonnull"] == len(own)
        assert r["value"] == (own[max(math.ceil(r["p"] * len(own)), 1) - 1] if own else None)
